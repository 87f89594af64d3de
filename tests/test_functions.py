"""Band boundaries, labels and rounding of the column functions."""

from __future__ import annotations

from pyspark.sql import functions as F

from tripcast.functions import bands, trip_functions as tf, weather_functions as wf


def _apply(spark, values, fn, data_type="double"):
    df = spark.createDataFrame([(v,) for v in values], f"x {data_type}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_distance_bins(spark):
    values = [0.0, 2.0, 2.0001, 5.0, 5.0001, -1.0, float("nan"), None]
    assert _apply(spark, values, tf.distance_bin) == [
        "0-2 km", "0-2 km", "2-5 km", "2-5 km", ">5 km", "0-2 km", ">5 km", ">5 km"]


def test_payment_labels(spark):
    got = _apply(spark, [0, 1, 2, 3, 4, 5, 6, 7, 9, None], tf.payment_label, "bigint")
    assert got == [None, "Credit card", "Cash", "No charge", "Dispute", "Unknown", "Voided trip", None, None, None]


def test_tip_percent_rounding_and_nulls(spark):
    df = spark.createDataFrame(
        [(1.0, 32.0), (0.01005, 1.0), (2.0, 0.0), (2.0, None), (None, 10.0), (-2.0, 8.0), (1.0, -0.0)],
        "tip double, fare double")
    got = [r[0] for r in df.select(tf.tip_percent("tip", "fare")).collect()]
    assert got == [3.13, 1.01, None, None, None, -25.0, None]


def test_duration_minutes_cut_to_whole_seconds(spark):
    df = spark.createDataFrame([("2031-01-01 10:00:00.900", "2031-01-01 10:01:00.100")], "a string, b string")
    df = df.select(F.col("a").cast("timestamp_ntz").alias("a"), F.col("b").cast("timestamp_ntz").alias("b"))
    assert df.select(tf.trip_duration_minutes("a", "b")).first()[0] == 1.0


def test_duration_bands(spark):
    values = [-3.0, 0.0, 4.99, 5.0, 14.99, 15.0, 29.99, 30.0, 600.0, None]
    assert _apply(spark, values, bands.duration_band_quarters) == [
        "<5 min", "<5 min", "<5 min", "5-15 min", "5-15 min", "15-30 min", "15-30 min", ">=30 min", ">=30 min", None]
    values = [-1.0, 9.99, 10.0, 40.0, 40.01, None]
    assert _apply(spark, values, bands.duration_band_tipping) == [
        "<10 min", "<10 min", "10-40 min", "10-40 min", ">40 min", None]


def test_wind_bands(spark):
    values = [0.0, 4.99, 5.0, 10.0, 10.01, None]
    assert _apply(spark, values, wf.wind_band) == ["<5 m/s", "<5 m/s", "5-10 m/s", "5-10 m/s", ">10 m/s", None]


def test_weather_category_and_group_are_case_sensitive(spark):
    values = ["Clear", "Rain", "Drizzle", "Thunderstorm", "Snow", "Mist", "clear", "", None]
    assert _apply(spark, values, wf.weather_category, "string") == [
        "Clair", "Pluvieux/Orageux", "Pluvieux/Orageux", "Pluvieux/Orageux", "Autre", "Autre", "Autre", "Autre", "Autre"]
    assert _apply(spark, values, wf.weather_group, "string") == [
        "Clear", "Rainy", "Rainy", "Rainy", "Snowy", "Other", "Other", "Other", None]


def test_passenger_fill(spark):
    assert _apply(spark, [2.7, -1.5, 0.0, float("nan"), None], tf.fill_passenger_count) == [2, -1, 0, 0, 0]


def test_validation_predicate(spark):
    df = spark.createDataFrame(
        [(1.0, 1.0), (0.0, 1.0), (1.0, 0.0), (None, 1.0), (float("nan"), 1.0), (1.0, -2.0)], "p double, d double")
    rows = df.select(
        F.coalesce(tf.passes_trip_validation("p", "d"), F.lit(False)).alias("ok"),
        tf.trip_reject_reason("p", "d").alias("why"),
    ).collect()
    assert [(r.ok, r.why) for r in rows] == [
        (True, None), (False, "passenger_count"), (False, "trip_distance"), (False, "passenger_count"),
        (True, None), (False, "trip_distance")]


def test_json_object_check(spark):
    # Made-up texts for the test.
    texts = ['{"a": 1}', ' {"a": 1} \n', '{"a": 1} x', '{"a": 1}{"b": 2}', '{"a": ', '[{"a": 1}]', '"{x"', "", None]
    assert _apply(spark, texts, wf.is_one_json_object, "string") == [True, True, False, False, False, False, False, False, False]
    assert _apply(spark, texts, wf.is_blank, "string") == [False, False, False, False, False, False, False, True, True]


def test_observation_time_and_first_condition(spark):
    df = spark.createDataFrame([(1924971631,)], "dt bigint")
    assert df.select(wf.observation_time("dt")).first()[0].isoformat() == "2030-12-31T18:20:31"
    w = spark.createDataFrame([([("Rain",), ("Mist",)],), ([],), (None,)], "w array<struct<main: string>>")
    assert [r[0] for r in w.select(wf.first_condition("w")).collect()] == ["Rain", None, None]
