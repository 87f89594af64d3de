"""Every job against its DuckDB statement, on the sf0.01 tables and the odd copy."""

from __future__ import annotations

import pytest

from tests.oracle import compare
from tripcast.plans import jobs
from tripcast.plans.sql import is_partial, statements

JOBS = {
    "clean_trips": jobs.clean_trips,
    "clean_trips_by_date": jobs.clean_trips_by_date,
    "rejected_trips": jobs.rejected_trips,
    "load_taxi_data": jobs.load_taxi_data,
    "taxi_data_late_file_skip": jobs.taxi_data_late_file_skip,
    "taxi_data_late_file_reject": jobs.taxi_data_late_file_reject,
    "taxi_data_upsert": jobs.taxi_data_upsert,
    "taxi_data_csv_export": jobs.taxi_data_csv_export,
    "fact_taxi_trips": jobs.fact_taxi_trips,
    "fact_taxi_trips_all_files": jobs.fact_taxi_trips_all_files,
    "weather_data": jobs.weather_data,
    "dim_weather": jobs.dim_weather,
    "dim_weather_distinct": jobs.dim_weather_distinct,
    "weather_latest_per_hour": jobs.weather_latest_per_hour,
    "weather_bad_documents": jobs.weather_bad_documents,
    "late_weather_files": jobs.late_weather_files,
    "weather_observations_by_city": jobs.weather_observations_by_city,
    "trip_enriched": jobs.trip_enriched,
    "trip_enriched_latest_weather": jobs.trip_enriched_latest_weather,
    "trip_summary_per_hour": jobs.trip_summary_per_hour,
    "trip_summary_per_hour_latest_weather": jobs.trip_summary_per_hour_latest_weather,
    "high_value_customers": jobs.high_value_customers,
    "tips_by_payment_type": jobs.tips_by_payment_type,
    "weather_hour_coverage": jobs.weather_hour_coverage,
    "weather_outages": jobs.weather_outages,
    "trip_summary_per_hour_service_city": jobs.trip_summary_per_hour_service_city,
    "duration_distribution": jobs.duration_distribution,
    "tip_by_duration": jobs.tip_by_duration,
    "busiest_pickup_hours": jobs.busiest_pickup_hours,
    "busiest_pickup_zones": jobs.busiest_pickup_zones,
    "tip_by_distance": jobs.tip_by_distance,
    "daily_trip_summary": jobs.daily_trip_summary,
    "hour_of_week_demand": jobs.hour_of_week_demand,
    "zone_hourly_demand": jobs.zone_hourly_demand,
    "zone_pair_flows": jobs.zone_pair_flows,
    "preview_fact_trips": jobs.preview_fact_trips,
    "distance_tip_correlation": jobs.distance_tip_correlation,
    "peak_hour_temperature": jobs.peak_hour_temperature,
    "trips_by_weather_and_wind": jobs.trips_by_weather_and_wind,
    "behaviour_by_weather": jobs.behaviour_by_weather,
    "tip_by_weather": jobs.tip_by_weather,
    "zone_weather_demand": jobs.zone_weather_demand,
    "high_value_trips_by_hour": jobs.high_value_trips_by_hour,
    "trips_by_pickup_month": jobs.trips_by_pickup_month,
    "trip_key_violations": jobs.trip_key_violations,
    "resend_diff": jobs.resend_diff,
    "resend_corrections": jobs.resend_corrections,
    "ingest_row_counts": jobs.ingest_row_counts,
    "refresh_warehouse": jobs.refresh_warehouse,
    "taxi_data_history": jobs.taxi_data_history,
    "trip_weather_as_of_pickup": jobs.trip_weather_as_of_pickup,
    "trip_cube": jobs.trip_cube,
    "trips_under_way": jobs.trips_under_way,
    "daily_taxis_needed": jobs.daily_taxis_needed,
    "unusual_fares": jobs.unusual_fares,
    "late_trip_restatement": jobs.late_trip_restatement,
    "hourly_figures_by_difference": jobs.hourly_figures_by_difference,
}

STATEMENTS = {name: sql for name, sql in statements().items() if name in JOBS}
ORDERED = {"trip_summary_per_hour", "weather_outages"}


def test_every_statement_has_a_job():
    assert not set(statements()) - set(JOBS)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_duckdb_sf01(spark, sf01, name):
    sql = STATEMENTS[name]
    drop = ("ingestion_timestamp",) if is_partial(sql) else ()
    problems = compare(JOBS[name](spark, sf01), sf01, sql, drop=drop, ordered=name in ORDERED)
    assert not problems, problems


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_duckdb_odd(spark, odd, name):
    sql = STATEMENTS[name]
    drop = ("ingestion_timestamp",) if is_partial(sql) else ()
    problems = compare(JOBS[name](spark, odd), odd, sql, drop=drop, ordered=name in ORDERED)
    assert not problems, problems
