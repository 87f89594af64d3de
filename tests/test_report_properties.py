"""Reports without an exact SQL statement, checked against brute-force Python versions."""

from __future__ import annotations

import json
import math

import numpy as np

from tripcast.plans import inputs, jobs, trips as trip_plans
from tripcast.plans.weather_profile import weather_field_profile


def _rank_ok(sorted_values, value, target_rank, slack):
    lo = np.searchsorted(sorted_values, value, side="left") + 1
    hi = np.searchsorted(sorted_values, value, side="right")
    return lo <= hi and (lo - slack) <= target_rank <= (hi + slack)


def test_trip_duration_percentiles_within_bound(spark, sf01):
    fact = trip_plans.fact_taxi_trips(inputs.trip_records(spark, sf01))
    values = np.sort(np.array([r[0] for r in fact.select("trip_duration").collect() if r[0] is not None]))
    n = len(values)
    out = jobs.trip_duration_percentiles(spark, sf01).orderBy("percentile").collect()
    assert [r.percentile for r in out] == [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
    for r in out:
        assert _rank_ok(values, r.trip_duration, math.ceil(r.percentile * n), 0.001 * n), r
    assert [r.trip_duration for r in out] == sorted(r.trip_duration for r in out)


def test_tip_percentiles_by_weather_within_bound(spark, sf01):
    enriched = jobs._enriched(spark, sf01).filter("tip_percent IS NOT NULL")
    groups = {}
    for r in enriched.select("weather_category", "tip_percent").collect():
        groups.setdefault(r.weather_category, []).append(r.tip_percent)
    out = jobs.tip_percent_percentiles_by_weather(spark, sf01).collect()
    assert {r.weather_category for r in out} == set(groups)
    for r in out:
        values = np.sort(np.array(groups[r.weather_category]))
        n = len(values)
        assert r.trip_count == n
        assert _rank_ok(values, r.median_tip_percent, math.ceil(0.5 * n), 0.01 * n)
        assert _rank_ok(values, r.p90_tip_percent, math.ceil(0.9 * n), 0.01 * n)


def _walk(value, path, seen):
    if isinstance(value, dict):
        for k, v in value.items():
            p = k if not path else f"{path}.{k}"
            seen.append((p, v))
            _walk(v, p, seen)
    elif isinstance(value, list):
        for v in value:
            seen.append((path + "[]", v))
            _walk(v, path + "[]", seen)


def _kind(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "integer"
    if isinstance(v, float):
        return "number"
    if isinstance(v, str):
        return "string"
    return "object" if isinstance(v, dict) else "array"


def test_weather_field_profile_matches_python_walk(spark, sf001):
    expected_files, expected_kinds = {}, {}
    for r in inputs.weather_files(spark, sf001).select("file_name", "body").collect():
        try:
            doc = json.loads(r.body)
        except ValueError:
            continue
        if not isinstance(doc, dict):
            continue
        seen = []
        _walk(doc, "", seen)
        with_value = set()
        for p, v in seen:
            expected_kinds.setdefault(p, set())
            k = _kind(v)
            if k:
                expected_kinds[p].add(k)
                with_value.add(p)
        for p in {p for p, _ in seen}:
            expected_files[p] = expected_files.get(p, 0) + (1 if p in with_value else 0)

    def merged(kinds):
        if not kinds:
            return "null"
        if len(kinds) == 1:
            return next(iter(kinds))
        return "number" if kinds <= {"integer", "number"} else "mixed"

    got = {r.field_path: (r.files, r.kind) for r in jobs.weather_field_profile_report(spark, sf001).collect()}
    want = {p: (expected_files[p], merged(expected_kinds[p])) for p in expected_files}
    assert got == want


def test_field_profile_kinds(spark):
    from tests.builders import landed

    # Made-up documents for the test.
    docs = landed(spark, ['{"a": 1, "b": [1, 2.5], "c": null, "d": {"e": true}}', '{"a": "x", "b": [], "c": null}'])
    got = {r.field_path: (r.files, r.kind) for r in weather_field_profile(docs).collect()}
    assert got == {"a": (2, "mixed"), "b": (2, "array"), "b[]": (1, "number"), "c": (0, "null"),
                   "d": (1, "object"), "d.e": (1, "boolean")}


def test_field_profile_of_drifting_documents(spark):
    from tests.builders import landed

    # Made-up documents: a field of two kinds, odd names, a repeated name, large numbers, deep nesting.
    deep = '{"n": ' * 40 + "1" + "}" * 40
    docs = landed(spark, ['{"a": {"b": {"c": 1}}}', '{"a": "x"}', '{"x>": {"y": {"z": 1}}}', '{"r": 1, "r": "s"}',
                          '{"big": 123456789012345678901234567890, "ten": 10.0}', deep, '{"cut": '])
    got = {r.field_path: (r.files, r.kind) for r in weather_field_profile(docs).collect()}
    assert got.pop(".".join("n" * 40)) == (1, "integer")
    assert {k: v for k, v in got.items() if k[0] != "n"} == {
        "a": (2, "mixed"), "a.b": (1, "object"), "a.b.c": (1, "integer"), "x>": (1, "object"), "x>.y": (1, "object"),
        "x>.y.z": (1, "integer"), "r": (1, "mixed"), "big": (1, "integer"), "ten": (1, "number"),
    }


def test_busiest_pickup_zones_positions(spark, sf01):
    out = jobs.busiest_pickup_zones(spark, sf01).orderBy("position").collect()
    assert [r.position for r in out] == list(range(1, len(out) + 1))
    counts = [(-r.trip_count, int(r.pickup_zone)) for r in out]
    assert counts == sorted(counts)
