"""Exact quantiles, the estimate of trip durations, and the join to the latest earlier event."""

from __future__ import annotations

import bisect
import datetime as dt
import random
from statistics import median

from pyspark.sql import functions as F

from tripcast.operators.as_of import join_as_of
from tripcast.operators.quantiles import group_quantiles
from tripcast.plans import inputs, jobs, peers, trips


def test_quantiles_are_the_smallest_value_that_reaches_the_share(spark):
    rng = random.Random(4)
    rows = [(rng.choice(["a", None, "b"]), rng.randint(0, 20)) for _ in range(500)] + [("one", 7)] + [("b", 3)] * 400
    found = group_quantiles(spark.createDataFrame(rows, "g string, v int"), ["g"], "v", {"low": 25, "mid": 50, "most": 100}, "n").collect()
    for row in found:
        values = sorted(v for g, v in rows if g == row["g"])
        at = lambda percent: values[-(-percent * len(values) // 100) - 1]
        assert (row["n"], row["low"], row["mid"], row["most"]) == (len(values), at(25), at(50), at(100))
    assert len(found) == 4


def test_latest_earlier_event(spark):
    rng = random.Random(6)
    start = dt.datetime(2031, 1, 1)
    time = lambda: start + dt.timedelta(seconds=rng.choice([rng.randint(0, 400_000), 3600 * rng.randint(0, 100)]))
    events = [(time(), rng.randint(0, 3), i) for i in range(300)] + [(None, 9, 999)]
    rows = [(i, time() - dt.timedelta(days=rng.choice([0, 0, 0, 400]))) for i in range(500)] + [(500, None), (501, start + dt.timedelta(days=900))]
    order = sorted(e for e in events if e[0])
    expected = {}
    for i, at in rows:
        place = bisect.bisect_right(order, (at, 99, 0)) if at else 0
        expected[i] = order[place - 1][2] if place else None
    for limit in (0, 1000):
        joined = join_as_of(spark.createDataFrame(rows, "id int, seen timestamp"), spark.createDataFrame(events, "at timestamp, tie int, name int"), "seen", "at", ("tie", "name"), limit)
        assert {r["id"]: r["event"] and r["event"]["name"] for r in joined.collect()} == expected


def test_duration_estimate_beats_the_distance_band(spark, sf01):
    found = jobs.trip_duration_estimate(spark, sf01).toPandas()
    raw = trips.fact_taxi_trips(inputs.trip_records(spark, sf01))
    fact = raw.select("VendorID", "pickup_time", "dropoff_time", "distance_bin", "trip_duration").toPandas()
    split = str(inputs.FILE_MONTH_END - dt.timedelta(days=7))
    learnt = fact[(fact.pickup_time >= str(inputs.FILE_MONTH)) & (fact.dropoff_time >= str(inputs.FILE_MONTH)) & (fact.pickup_time < split) & (fact.dropoff_time < split)]
    plain = learnt.groupby("distance_bin").trip_duration.median()
    both = found.merge(fact.drop(columns="trip_duration"), on=["VendorID", "pickup_time", "dropoff_time"])
    assert len(both) == len(found) == ((fact.pickup_time >= split) & (fact.pickup_time < str(inputs.FILE_MONTH_END))).sum()
    assert found.predicted_duration.notna().all() and (found.predicted_duration >= 0).all()
    error = median((both.predicted_duration - both.trip_duration).abs())
    assert error <= 0.9 * median((both.distance_bin.map(plain) - both.trip_duration).abs())


def test_duration_estimate_without_distance_or_earlier_trips(spark, odd):
    raw = inputs.trip_records(spark, odd).withColumn("trip_distance", F.lit(None).cast("double"))
    days = (inputs.FILE_MONTH, inputs.FILE_MONTH_END - dt.timedelta(days=7), inputs.FILE_MONTH_END)
    assert peers.trip_duration_estimate(raw, *days).where("predicted_duration IS NULL OR predicted_duration < 0").count() == 0
    late = raw.where(F.col("tpep_pickup_datetime") >= F.lit(str(days[1])))
    estimates = peers.trip_duration_estimate(late, *days)
    assert estimates.count() > 0 and estimates.where("predicted_duration != 0").count() == 0
