"""Physical plan checks: filters reach the scan, columns are pruned, no Python runs per row,
broadcast only within the proven bound, and the dedup combines rows before its shuffle."""

from __future__ import annotations

import pytest

from tripcast.plans import inputs, jobs, marts, trips as trip_plans, weather
from tripcast.plans.restatement import late_fact_rows


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_filter_is_pushed_into_the_scan(spark, sf01):
    p = plan(trip_plans.clean_trips(inputs.trip_records(spark, sf01)))
    assert "PushedFilters: [IsNotNull(passenger_count), IsNotNull(trip_distance), GreaterThan(passenger_count,0.0)" in p


def test_fact_scan_reads_only_needed_columns(spark, sf01):
    p = plan(trip_plans.fact_taxi_trips(inputs.trip_records(spark, sf01)))
    read = [line for line in p.splitlines() if "ReadSchema" in line or "FileScan" in line]
    assert read
    for unused in ("RatecodeID", "store_and_fwd_flag", "mta_tax", "airport_fee", "passenger_count"):
        assert unused not in " ".join(read)


def test_dedup_combines_before_the_shuffle(spark, sf01):
    p = plan(trip_plans.fact_taxi_trips(inputs.trip_records(spark, sf01)))
    assert p.index("partial_max") > p.index("Exchange hashpartitioning(tpep_pickup_datetime")


def test_trips_are_sorted_by_time_before_vendor(spark, sf01):
    """Nearly all trips share their vendor with others, so sorts by it first compare every column."""
    raw = inputs.trip_records(spark, sf01)
    for df in (trip_plans.fact_taxi_trips(raw), trip_plans.taxi_data_batch(trip_plans.clean_trips(raw))):
        assert "Sort [tpep_pickup_datetime" in plan(df) and "Sort [VendorID" not in plan(df)


def test_late_trips_are_looked_up_by_time_before_vendor(spark, sf01):
    """With more late trips than can be broadcast, all delivered rows are sorted to find theirs."""
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        p = plan(late_fact_rows(inputs.trip_records(spark, sf01), inputs.trip_resends(spark, sf01)))
    finally:
        spark.conf.set(threshold, before)
    assert "SortMergeJoin [tpep_pickup_datetime" in p and "Sort [VendorID" not in p


@pytest.mark.parametrize("name", ["trip_summary_per_hour_latest_weather", "zone_pair_flows", "weather_latest_per_hour",
                                  "resend_diff", "trip_key_violations", "busiest_pickup_zones", "dim_weather_distinct"])
def test_no_python_evaluation(spark, sf01, name):
    p = plan(getattr(jobs, name)(spark, sf01))
    assert "EvalPython" not in p and "PythonUDF" not in p


def test_weather_is_broadcast_only_within_bound(spark, sf01):
    fact = trip_plans.fact_taxi_trips(inputs.trip_records(spark, sf01))
    dim = weather.dim_weather(inputs.weather_files(spark, sf01))
    bounded = plan(marts.trip_enriched(fact, dim, weather_row_bound=2206))
    assert "BroadcastHashJoin" in bounded
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        unbounded = plan(marts.trip_enriched(fact, dim, weather_row_bound=10**9, broadcast_limit=1000))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" not in unbounded and "SortMergeJoin" in unbounded


def test_key_only_reports_use_hash_aggregation(spark, sf01):
    p = plan(jobs.hour_of_week_demand(spark, sf01))
    assert "SortAggregate" not in p and "HashAggregate" in p


def test_both_join_strategies_give_equal_rows(spark, sf001):
    fact = trip_plans.fact_taxi_trips(inputs.trip_records(spark, sf001))
    dim = weather.dim_weather(inputs.weather_files(spark, sf001))
    small, large = (marts.trip_enriched(fact, dim, weather_row_bound=n, broadcast_limit=5000) for n in (2206, 10**9))
    assert sorted(map(tuple, small.collect()), key=str) == sorted(map(tuple, large.collect()), key=str)


def test_key_violations_count_keys_before_comparing_rows(spark, sf01):
    p = plan(jobs.trip_key_violations(spark, sf01))
    assert "keys=[VendorID" in p and "LeftSemi" in p
    narrow = [line for line in p.splitlines() if "ReadSchema" in line and "fare_amount" not in line]
    assert narrow
