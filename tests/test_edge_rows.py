"""Hand-worked edge rows: filters, fact columns, weather parsing, the join and the summaries."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.builders import landed, trips
from tripcast.operators.checks import DataCheckError, check_key_not_null
from tripcast.plans import marts, reports, trips as trip_plans, weather
from tripcast.plans.weather_profile import weather_field_profile

# Made-up trips and weather documents for the test; the last document is cut off on purpose.
EDGE_TRIPS = [
    (1, "2023-01-01 10:05:00", "2023-01-01 10:20:00", 1, 2.0, 10, 2, 12, 1),
    (1, "2023-01-01 10:05:00", "2023-01-01 10:20:00", 1, 2.0, 10, 1, 11, 1),
    (2, "2023-01-01 10:59:59", "2023-01-01 11:00:29", 0, 5.0, 0, 1, 1, 2),
    (2, "2023-01-01 11:00:00", "2023-01-01 11:45:00", None, None, 32, 1, 33, 0),
    (1, "2023-01-07 23:50:00", "2023-01-08 00:10:00", 2, 5.01, -8, 2, -6, 4),
    (2, "2023-01-02 08:00:00", "2023-01-02 07:59:00", 1, 0.0, 60, 0, 60, 6),
]

EDGE_WEATHER = [
    '{"dt": 1672567200, "weather": [{"main": "Clear"}]}',
    '{"dt": 1672569000, "weather": [{"main": "Rain"}, {"main": "Mist"}]}',
    '{"dt": 1672570800, "weather": []}',
    '{"dt": 1672574400, "weather": [{"main": "Snow"}]}',
    '{"dt": 3,',
]


def T(text):
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")


@pytest.fixture()
def raw(spark):
    return trips(spark, EDGE_TRIPS)


@pytest.fixture()
def docs(spark):
    return landed(spark, EDGE_WEATHER)


def test_clean_trips_keeps_passengers_and_distance(raw):
    rows = trip_plans.clean_trips(raw).orderBy("VendorID", "tpep_pickup_datetime", "total_amount").collect()
    assert [(r.VendorID, r.total_amount) for r in rows] == [(1, 11.0), (1, 12.0), (1, -6.0)]
    assert rows[0].pickup_date == dt.date(2023, 1, 1)


def test_rejected_and_clean_partition_the_input(raw):
    rejected = trip_plans.rejected_trips(raw)
    assert rejected.count() + trip_plans.clean_trips(raw).count() == raw.count()
    reasons = {r.total_amount: r.reject_reason for r in rejected.collect()}
    assert reasons == {1.0: "passenger_count", 33.0: "passenger_count,trip_distance", 60.0: "trip_distance"}


def test_nan_passes_validation(spark):
    nan_row = trips(spark, [(1, "2023-01-01 10:00:00", "2023-01-01 10:10:00", float("nan"), float("nan"), 5, 1, 6, 1)])
    assert trip_plans.clean_trips(nan_row).count() == 1
    assert trip_plans.rejected_trips(nan_row).count() == 0


def test_taxi_data_keeps_best_row_per_key(raw):
    rows = trip_plans.taxi_data_batch(trip_plans.clean_trips(raw)).orderBy("tpep_pickup_datetime").collect()
    assert [(r.VendorID, r.total_amount, r.passenger_count) for r in rows] == [(1, 12.0, 1), (1, -6.0, 2)]
    assert len({r.ingestion_timestamp for r in rows}) == 1


def test_passenger_fill(spark):
    rows = trips(spark, [
        (1, "2023-01-01 10:00:00", "2023-01-01 10:10:00", 2.7, 1.0, 5, 1, 6, 1),
        (1, "2023-01-01 11:00:00", "2023-01-01 11:10:00", float("nan"), 1.0, 5, 1, 6, 1),
    ])
    out = trip_plans.taxi_data_batch(rows).orderBy("tpep_pickup_datetime").collect()
    assert [r.passenger_count for r in out] == [2, 0]


def test_fact_columns(raw):
    rows = {r.pickup_time: r for r in trip_plans.fact_taxi_trips(raw).collect()}
    assert len(rows) == 5
    expected = {
        "2023-01-01 10:05:00": (15.0, "0-2 km", "Credit card", 20.0, 10, 1),
        "2023-01-01 10:59:59": (0.5, "2-5 km", "Cash", None, 10, 1),
        "2023-01-01 11:00:00": (45.0, ">5 km", None, 3.13, 11, 1),
        "2023-01-07 23:50:00": (20.0, ">5 km", "Dispute", -25.0, 23, 7),
        "2023-01-02 08:00:00": (-1.0, "0-2 km", "Voided trip", 0.0, 8, 2),
    }
    for when, values in expected.items():
        r = rows[T(when)]
        assert (r.trip_duration, r.distance_bin, r.payment_type, r.tip_percent, r.pickup_hour, r.pickup_day_of_week) == values
    assert rows[T("2023-01-01 10:05:00")].pickup_zone == "132"


def test_fact_survivor_prefers_largest_amounts_with_nan_highest_and_null_lowest(spark):
    rows = trips(spark, [
        (1, "2023-01-01 10:00:00", "2023-01-01 10:10:00", 1, 1.0, 10, 1, None, 1),
        (1, "2023-01-01 10:00:00", "2023-01-01 10:10:00", 1, 1.0, 10, 2, 5, 1),
        (1, "2023-01-01 11:00:00", "2023-01-01 11:10:00", 1, 1.0, 10, 3, 9, 1),
        (1, "2023-01-01 11:00:00", "2023-01-01 11:10:00", 1, 1.0, 10, 4, float("nan"), 1),
    ])
    out = {r.pickup_time.hour: r.tip_percent for r in trip_plans.fact_taxi_trips(rows).collect()}
    assert out == {10: 20.0, 11: 40.0}


def test_fact_rejects_null_key(spark):
    rows = trips(spark, [(None, "2023-01-01 10:00:00", "2023-01-01 10:10:00", 1, 1.0, 10, 1, 11, 1)])
    with pytest.raises(DataCheckError):
        check_key_not_null(rows, ("VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime"))


def test_dim_weather_rows(docs):
    rows = weather.dim_weather(docs).collect()
    got = [(r.timestamp, r.weather_condition, r.weather_category) for r in rows]
    assert got == [
        (T("2023-01-01 10:00:00"), "Clear", "Clair"),
        (T("2023-01-01 10:30:00"), "Rain", "Pluvieux/Orageux"),
        (T("2023-01-01 11:00:00"), None, "Autre"),
        (T("2023-01-01 12:00:00"), "Snow", "Autre"),
        (None, None, "Autre"),
    ]
    assert rows[0].hour == 10 and rows[0].day_of_week == 1
    assert rows[4].hour is None and rows[4].city is None


def test_weather_parsing_details(spark):
    # Made-up bodies for the test: blank, trailing text, truncated and non-object documents.
    bodies = [
        "",
        "  \n ",
        '{"dt": 10, "main": {"temp": null, "humidity": 80, "pressure": 1000}, "name": "Vélizy-Nord"}',
        '{"dt": 10} trailing',
        '{"main": {"temp": 1.5}}',
        '[{"dt": 10}]',
        '{"dt": 10, "weather": [{"id": 800}]}',
    ]
    rows = weather.weather_data(landed(spark, bodies)).collect()
    assert len(rows) == 5
    assert (rows[0].temperature, rows[0].humidity, rows[0].pressure, rows[0].city) == (None, 80.0, 1000.0, "Vélizy-Nord")
    assert all(v is None for v in rows[1])
    assert rows[2].timestamp is None and rows[2].temperature == 1.5
    assert all(v is None for v in rows[3])
    bad = {r.file_name: r.problem for r in weather.weather_bad_documents(landed(spark, bodies)).collect()}
    assert bad == {"weather_0000.json": "empty", "weather_0001.json": "empty", "weather_0003.json": "unparseable",
                   "weather_0004.json": "no_dt", "weather_0005.json": "unparseable"}
    dim = weather.dim_weather(landed(spark, bodies[-1:])).collect()
    assert dim[0].weather_condition is None and dim[0].weather_category == "Autre"


def test_only_one_strict_json_object_gives_an_observation(spark):
    # Made-up bodies for the test: content after the object, loose JSON, and times beyond any calendar.
    bodies = ['{"dt": 10}', '{"dt": 10}] junk', '{"dt": 10}} junk', '{"dt": 10}, {"dt": 11}', "{'dt': 10}", '{"dt": NaN}',
              '{"dt": 1924971631000000, "name": "a"}', '{"dt": 9223372036854775807, "name": "a"}']
    files = landed(spark, bodies)
    rows = weather.weather_data(files).collect()
    assert [r.timestamp is not None for r in rows] == [True] + [False] * 7
    assert [r.city for r in rows] == [None] * 6 + ["a"] * 2
    bad = {r.file_name[8:12]: r.problem for r in weather.weather_bad_documents(files).collect()}
    assert bad == {f"{i:04d}": "unparseable" for i in range(1, 6)}
    assert weather.late_weather_files(files).count() == 1
    assert weather.dim_weather(files).count() == 8


def test_correlation_of_a_constant_is_null(spark):
    same = [(1, f"2031-01-01 10:{m}:00", "2031-01-01 11:00:00", 1, 2.0, 10, m - 9, 12, 1) for m in range(10, 14)]
    row = reports.distance_tip_correlation(trip_plans.fact_survivors(trips(spark, same))).first()
    assert (row.pair_count, row.correlation) == (4, None)


def test_corrections_name_every_changed_key(spark):
    # Made-up deliveries: a negative zero, a row that mixes two monthly rows, and a new tip.
    key = lambda m: (1, f"2031-01-01 10:{m}:00", "2031-01-01 11:00:00", 1, 2.0)
    monthly = trips(spark, [(*key(10), 10, -0.0, 12, 1), (*key(20), 10, 1, 12, 1), (*key(20), 20, 2, 12, 1), (*key(30), 10, 1, 12, 1)])
    late = trips(spark, [(*key(10), 10, 0.0, 12, 1), (*key(20), 10, 2, 12, 1), (*key(30), 10, 5, 12, 1)])
    found = {r.tpep_pickup_datetime.minute: r.changed_columns for r in reports.resend_corrections(monthly, late).collect()}
    assert found == {20: "", 30: "tip_amount"}


def test_trip_enriched_fans_out_and_keeps_unmatched(raw, docs):
    fact = trip_plans.fact_taxi_trips(raw)
    enriched = marts.trip_enriched(fact, weather.dim_weather(docs), weather_row_bound=5)
    assert enriched.count() == 7
    counts = {r.pickup_time: r["count"] for r in enriched.groupBy("pickup_time").count().collect()}
    assert counts[T("2023-01-01 10:05:00")] == 2 and counts[T("2023-01-01 10:59:59")] == 2
    assert counts[T("2023-01-01 11:00:00")] == 1
    unmatched = enriched.filter(F.col("matched_weather_hour").isNull()).count()
    assert unmatched == 2


def test_trip_summary_per_hour(raw, docs):
    enriched = marts.trip_enriched(trip_plans.fact_taxi_trips(raw), weather.dim_weather(docs), weather_row_bound=5)
    rows = [tuple(r) for r in marts.trip_summary_per_hour(enriched).collect()]
    assert rows == [
        (T("2023-01-01 10:00:00"), "Clair", 2, 7.75, 20.0),
        (T("2023-01-01 10:00:00"), "Pluvieux/Orageux", 2, 7.75, 20.0),
        (T("2023-01-01 11:00:00"), "Autre", 1, 45.0, 3.13),
        (T("2023-01-02 08:00:00"), None, 1, -1.0, 0.0),
        (T("2023-01-07 23:00:00"), None, 1, 20.0, -25.0),
    ]
    assert marts.high_value_customers(enriched).count() == 0


def test_high_value_thresholds_are_strict(spark):
    def enriched(n, tip_percent):
        return spark.createDataFrame([("Cash", tip_percent)] * n, "payment_type string, tip_percent double")

    assert marts.high_value_customers(enriched(10, 20.0)).count() == 0
    assert marts.high_value_customers(enriched(11, 15.0)).count() == 0
    assert marts.high_value_customers(enriched(11, 15.01)).count() == 1


def test_latest_weather_per_hour_breaks_ties_by_landing(spark):
    # Made-up documents for the test.
    same = '{"dt": 1672567200, "weather": [{"main": "Clear"}]}'
    other = '{"dt": 1672567200, "weather": [{"main": "Rain"}]}'
    rows = weather.weather_latest_per_hour(landed(spark, [other, same])).collect()
    assert len(rows) == 1 and rows[0].weather_condition == "Clear" and rows[0].observations == 2


def test_field_profile_takes_lone_surrogates(spark):
    """Made up for the test: names and values with half of a surrogate pair, which JSON allows."""
    bodies = [r'{"\ud800": 1, "a": "\udfff"}', r'{"a": {"\ud800b": null}}']
    found = {(r["field_path"], r["files"], r["kind"]) for r in weather_field_profile(landed(spark, bodies)).collect()}
    assert found == {("?", 1, "integer"), ("a", 2, "mixed"), ("a.?b", 0, "null")}
