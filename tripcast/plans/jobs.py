"""Job entry points: each takes a session and a source folder and returns a DataFrame.

The source folder layout is described in :mod:`tripcast.plans.inputs`. Jobs
that write tables do so in a fresh folder under the session's shared folder
(``spark.checkpoint.dir``) and return the table as read back; report jobs
return their plan without writing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.operators.warehouse import Warehouse
from tripcast.plans import demand, fleet, history, hourly_sums, inputs, loads, marts, peers, reports, trips, weather
from tripcast.plans.exports import read_export_lines, write_taxi_data_csv
from tripcast.plans.restatement import apply_late_trips
from tripcast.plans.restatement import close_month as apply_late_files
from tripcast.plans.weather_profile import weather_field_profile
from tripcast.schemas import (
    DIM_WEATHER,
    FACT_TAXI_TRIPS,
    HIGH_VALUE_CUSTOMERS,
    HOURLY_TRIP_SUMS,
    REFRESHED_TABLES,
    REJECTED_TRIPS,
    TAXI_DATA,
    TAXI_DATA_HISTORY,
    TRIP_ENRICHED,
    TRIP_KEY,
    TRIP_SUMMARY_PER_HOUR,
    WEATHER_DATA,
    WEATHER_QUARANTINE,
)
from tripcast.session import new_run_dir, use_utc
from tripcast.sources.trips import read_trip_files


def _warehouse(spark: SparkSession, job: str) -> Warehouse:
    use_utc(spark)
    return Warehouse(spark, new_run_dir(spark, job))


def _fact(spark: SparkSession, source_dir: str) -> DataFrame:
    return trips.fact_taxi_trips(inputs.trip_records(spark, source_dir))


def _fact_times(spark: SparkSession, source_dir: str) -> DataFrame:
    return trips.fact_trip_times(inputs.trip_records(spark, source_dir))


def _landed(spark: SparkSession, source_dir: str) -> DataFrame:
    return inputs.weather_files(spark, source_dir)


def _enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    landed = _landed(spark, source_dir)
    bound = landed.count()
    return marts.trip_enriched(_fact(spark, source_dir), weather.dim_weather(landed), weather_row_bound=bound)


def _enriched_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Joined trips with only the key-derived trip columns, for reports that need no survivor."""
    landed = _landed(spark, source_dir)
    bound = landed.count()
    return marts.trip_enriched(_fact_times(spark, source_dir), weather.dim_weather(landed), weather_row_bound=bound)


def _enriched_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    landed = _landed(spark, source_dir)
    bound = landed.count()
    latest = weather.weather_latest_per_hour(landed)
    return marts.trip_enriched_latest_weather(_fact(spark, source_dir), latest, weather_row_bound=bound)


def _taxi_data_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return trips.taxi_data_batch(trips.clean_trips(inputs.trip_records(spark, source_dir)))


# Trip cleaning and loading


def clean_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the processed trip folder and return it as read back."""
    out = f"{new_run_dir(spark, 'clean_trips')}/processed_trips"
    loads.write_processed_trips(inputs.trip_records(spark, source_dir), out)
    return loads.read_processed_trips(spark, out)


def clean_trips_by_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the processed trips partitioned by pickup date and return the folder read back."""
    out = f"{new_run_dir(spark, 'clean_trips_by_date')}/processed_trips"
    loads.write_processed_trips_by_date(inputs.trip_records(spark, source_dir), out)
    return spark.read.schema(trips.processed_trip_schema()).parquet(out).select(*trips.PROCESSED_COLUMNS)


def rejected_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the quarantine table of dropped rows and return it."""
    wh = _warehouse(spark, "rejected_trips")
    loads.quarantine_rejected_trips(wh, inputs.trip_records(spark, source_dir))
    return wh.table(REJECTED_TRIPS.name)


def _load_monthly_file(spark: SparkSession, source_dir: str, job: str) -> Warehouse:
    wh = _warehouse(spark, job)
    processed_dir = f"{wh.root}/processed_trips"
    loads.write_processed_trips(inputs.trip_records(spark, source_dir), processed_dir)
    loads.load_taxi_data(wh, loads.read_processed_trips(spark, processed_dir), on_conflict="reject")
    return wh


def _offer_late_file(spark: SparkSession, source_dir: str, wh: Warehouse, on_conflict: str) -> None:
    late_dir = f"{wh.root}/processed_resends"
    loads.write_processed_trips(inputs.trip_resends(spark, source_dir), late_dir)
    loads.load_taxi_data(wh, loads.read_processed_trips(spark, late_dir), on_conflict=on_conflict)


def load_taxi_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the monthly file's processed trips into an empty taxi_data and return it."""
    return _load_monthly_file(spark, source_dir, "load_taxi_data").table(TAXI_DATA.name)


def taxi_data_late_file_skip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the monthly file, then append the late file's trips whose key is new."""
    wh = _load_monthly_file(spark, source_dir, "taxi_data_late_file_skip")
    _offer_late_file(spark, source_dir, wh, "skip")
    return wh.table(TAXI_DATA.name)


def taxi_data_late_file_reject(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the monthly file, then offer the late file under the strict rule."""
    wh = _load_monthly_file(spark, source_dir, "taxi_data_late_file_reject")
    _offer_late_file(spark, source_dir, wh, "reject")
    return wh.table(TAXI_DATA.name)


def taxi_data_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the monthly file, then merge the late file by key."""
    wh = _load_monthly_file(spark, source_dir, "taxi_data_upsert")
    _offer_late_file(spark, source_dir, wh, "upsert")
    return wh.table(TAXI_DATA.name)


def taxi_data_csv_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the loaded taxi_data as headerless CSV and return its lines."""
    wh = _load_monthly_file(spark, source_dir, "taxi_data_csv_export")
    out = f"{wh.root}/taxi_data_export"
    write_taxi_data_csv(wh.table(TAXI_DATA.name), out)
    return read_export_lines(spark, out)


def taxi_data_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of each loaded trip: the monthly file is delivery 1, the late file delivery 2."""
    wh = _warehouse(spark, "taxi_data_history")
    for delivery, raw in enumerate((inputs.trip_records(spark, source_dir), inputs.trip_resends(spark, source_dir)), start=1):
        history.add_delivery(wh, trips.clean_trips(raw), delivery)
    return wh.table(TAXI_DATA_HISTORY.name)


def fact_taxi_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the fact table from the monthly file and return it."""
    wh = _warehouse(spark, "fact_taxi_trips")
    loads.build_fact_table(wh, inputs.trip_records(spark, source_dir))
    return wh.table(FACT_TAXI_TRIPS.name)


def fact_taxi_trips_all_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the fact table from the monthly file and the late file together."""
    wh = _warehouse(spark, "fact_taxi_trips_all_files")
    both = read_trip_files(spark, [inputs.trip_file_path(source_dir), inputs.resend_file_path(source_dir)])
    loads.build_fact_table(wh, both)
    return wh.table(FACT_TAXI_TRIPS.name)


# Weather tables


def weather_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild weather_data from the landed files and return it."""
    wh = _warehouse(spark, "weather_data")
    loads.load_weather_data(wh, _landed(spark, source_dir))
    return wh.table(WEATHER_DATA.name)


def dim_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild dim_weather from the landed files and return it."""
    wh = _warehouse(spark, "dim_weather")
    loads.load_dim_weather(wh, _landed(spark, source_dir))
    return wh.table(DIM_WEATHER.name)


def dim_weather_distinct(spark: SparkSession, source_dir: str) -> DataFrame:
    """dim_weather with identical document texts counted once."""
    return weather.dim_weather_distinct(_landed(spark, source_dir))


def weather_latest_per_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest observation of every calendar hour, with the hour's observation count."""
    return weather.weather_latest_per_hour(_landed(spark, source_dir))


def weather_bad_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine the landed files that give no observation, by name, and return the table."""
    wh = _warehouse(spark, "weather_bad_documents")
    loads.quarantine_weather_files(wh, _landed(spark, source_dir))
    return wh.table(WEATHER_QUARANTINE.name)


def late_weather_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weather files that landed more than an hour after their observation time."""
    return weather.late_weather_files(_landed(spark, source_dir))


def weather_observations_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Observations per city name, exposing documents of other cities."""
    return weather.weather_observations_by_city(weather.dim_weather(_landed(spark, source_dir)))


def weather_field_profile_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every field path of the landed documents with the documents holding it and its value kind."""
    return weather_field_profile(_landed(spark, source_dir))


# Joined trips and marts


def trip_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build dim_weather first, then rebuild trip_enriched from the fact rows and that table."""
    wh = _warehouse(spark, "trip_enriched")
    dim_rows = loads.load_dim_weather(wh, _landed(spark, source_dir))["dim_weather"]
    enriched = marts.trip_enriched(_fact(spark, source_dir), wh.table(DIM_WEATHER.name), dim_rows)
    wh.full_refresh(TRIP_ENRICHED, enriched)
    return wh.table(TRIP_ENRICHED.name)


def trip_enriched_latest_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every trip once, with the latest observation of its pickup hour."""
    return _enriched_latest(spark, source_dir)


def trip_weather_as_of_pickup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every trip once, with the weather last observed when it began."""
    seen = weather.dim_weather(_landed(spark, source_dir), carry=("landed_at", "file_name"))
    return marts.trip_weather_as_of_pickup(_fact(spark, source_dir), seen)


def trip_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trip totals by day, pickup zone and weather, with every subtotal."""
    return marts.trip_cube(_enriched_latest(spark, source_dir))


def trip_summary_per_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the hourly summary table and return it in its stored order."""
    wh = _warehouse(spark, "trip_summary_per_hour")
    wh.full_refresh(TRIP_SUMMARY_PER_HOUR, marts.trip_summary_per_hour(_enriched(spark, source_dir)))
    return wh.table(TRIP_SUMMARY_PER_HOUR.name).orderBy(
        F.asc_nulls_last("pickup_hour"), F.asc_nulls_last("weather_category")
    )


def trip_summary_per_hour_latest_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly trip summary, each trip once, labelled by the hour's latest category."""
    return marts.trip_summary_per_hour_latest_weather(_enriched_latest(spark, source_dir))


def high_value_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the high-value payment type table and return it."""
    wh = _warehouse(spark, "high_value_customers")
    wh.full_refresh(HIGH_VALUE_CUSTOMERS, marts.high_value_customers(_enriched(spark, source_dir)))
    return wh.table(HIGH_VALUE_CUSTOMERS.name)


def tips_by_payment_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tip statistics of joined trips per payment label, before any threshold."""
    return marts.tips_by_payment_type(_enriched(spark, source_dir))


def weather_hour_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Observations and trips for every hour of the file month, empty hours included."""
    landed = _landed(spark, source_dir)
    return marts.weather_hour_coverage(spark, _fact_times(spark, source_dir), weather.dim_weather(landed), inputs.FILE_MONTH)


def weather_outages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs of hours of the file month without weather, with the trips they leave unmatched."""
    return marts.weather_outages(weather_hour_coverage(spark, source_dir))


def trip_summary_per_hour_service_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly summary labelled by the latest observation of the service city only."""
    landed = _landed(spark, source_dir)
    latest = weather.weather_latest_per_hour(landed, city=inputs.SERVICE_CITY)
    enriched = marts.trip_enriched_latest_weather(_fact(spark, source_dir), latest, weather_row_bound=landed.count())
    return marts.trip_summary_per_hour_latest_weather(enriched)


# Reports over the fact table


def duration_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips and share of all trips per duration band."""
    return reports.duration_distribution(_fact_times(spark, source_dir))


def tip_by_duration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean tip percent per duration band."""
    return reports.tip_by_duration(_fact(spark, source_dir))


def busiest_pickup_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hours of the day ranked by pickups."""
    return reports.busiest_pickup_hours(_fact_times(spark, source_dir))


def busiest_pickup_zones(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten busiest pickup zones with their share of all trips."""
    return reports.busiest_pickup_zones(_fact(spark, source_dir))


def tip_by_distance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips and mean tip percent per distance band."""
    return reports.tip_by_distance(_fact(spark, source_dir))


def daily_trip_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips, mean duration and mean tip percent per pickup date."""
    return reports.daily_trip_summary(_fact(spark, source_dir))


def hour_of_week_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips and mean duration per weekday and hour of day."""
    return reports.hour_of_week_demand(_fact_times(spark, source_dir))


def zone_hourly_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips and mean tip percent per pickup zone and calendar hour."""
    return reports.zone_hourly_demand(_fact(spark, source_dir))


def zone_pair_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips, mean duration and mean tip percent per pickup and drop-off zone pair."""
    return reports.zone_pair_flows(_fact(spark, source_dir))


def trip_duration_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate trip duration percentiles over all fact trips."""
    return reports.trip_duration_percentiles(_fact_times(spark, source_dir))


def preview_fact_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first ten fact rows in key order."""
    return reports.preview_fact_trips(inputs.trip_records(spark, source_dir))


def distance_tip_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Correlation of distance and tip percent over deduplicated trips."""
    return reports.distance_tip_correlation(trips.fact_survivors(inputs.trip_records(spark, source_dir)))


# Reports over joined trips


def peak_hour_temperature(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean temperature in the busiest pickup hour of the day."""
    return reports.peak_hour_temperature(_enriched_times(spark, source_dir))


def trips_by_weather_and_wind(spark: SparkSession, source_dir: str) -> DataFrame:
    """Joined trips per weather group and wind band."""
    return reports.trips_by_weather_and_wind(_enriched_times(spark, source_dir))


def behaviour_by_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips, mean duration and mean tip percent per weather group."""
    return reports.behaviour_by_weather(_enriched(spark, source_dir))


def zone_weather_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips and mean tip percent per pickup zone and weather group, each trip once."""
    return reports.zone_weather_demand(_enriched_latest(spark, source_dir))


def tip_by_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean tip percent per weather group."""
    return reports.tip_by_weather(_enriched(spark, source_dir))


def tip_percent_percentiles_by_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of tip percent per weather category."""
    return reports.tip_percent_percentiles_by_weather(_enriched(spark, source_dir))


def weather_demand_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips per weather group and wind band against those usual for the same weekday and hour."""
    latest = weather.weather_latest_per_hour(_landed(spark, source_dir))
    return demand.weather_demand_effect(_fact_times(spark, source_dir), latest, inputs.FILE_MONTH, inputs.FILE_MONTH_END)


def zone_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly pickups per zone in the month's last week, forecast from the weeks before."""
    last_week = inputs.FILE_MONTH_END - dt.timedelta(days=7)
    return demand.zone_demand_forecast(_fact(spark, source_dir), inputs.FILE_MONTH, last_week, inputs.FILE_MONTH_END)


def trips_under_way(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips on the road at every minute of the file month."""
    return fleet.trips_under_way(_fact_times(spark, source_dir), inputs.FILE_MONTH, inputs.FILE_MONTH_END)


def daily_taxis_needed(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fewest taxis that each zone must hold at the start of each day."""
    return fleet.daily_taxis_needed(_fact(spark, source_dir))


def unusual_fares(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips whose fare is far from that of trips with their length and rate code."""
    return peers.unusual_fares(inputs.trip_records(spark, source_dir))


def trip_duration_estimate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected minutes of the trips of the month's last week, learnt from the weeks before."""
    last_week = inputs.FILE_MONTH_END - dt.timedelta(days=7)
    return peers.trip_duration_estimate(inputs.trip_records(spark, source_dir), inputs.FILE_MONTH, last_week, inputs.FILE_MONTH_END)


# Reports over the trip table and the raw files


def high_value_trips_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per hour of day, loaded trips charging more than 50 and the mean charge."""
    return reports.high_value_trips_by_hour(_taxi_data_rows(spark, source_dir))


def trips_by_pickup_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows per pickup month, flagging the month the file covers."""
    return reports.trips_by_pickup_month(inputs.trip_records(spark, source_dir), inputs.FILE_MONTH)


def trip_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trip keys that repeat or hold a NULL, with their distinct row versions."""
    return reports.trip_key_violations(inputs.trip_records(spark, source_dir))


def resend_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each key of the late file as new, a plain repeat or changed."""
    return reports.resend_diff(inputs.trip_records(spark, source_dir), inputs.trip_resends(spark, source_dir))


def resend_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each changed key of the late file, the columns it amends."""
    return reports.resend_corrections(inputs.trip_records(spark, source_dir), inputs.trip_resends(spark, source_dir))


def ingest_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows at each stage of the trip and weather loads, each over the whole input."""
    raw = inputs.trip_records(spark, source_dir)
    landed = _landed(spark, source_dir)
    stages = [
        ("trips_read", raw),
        ("trips_clean", trips.clean_trips(raw)),
        # One row per distinct key in both tables, so counting keys counts their rows.
        ("taxi_data_ready", trips.clean_trips(raw).select(*TRIP_KEY).distinct()),
        ("fact_ready", raw.select(*TRIP_KEY).distinct()),
        ("weather_files_read", landed),
        ("weather_rows_ready", weather.weather_data(landed)),
        ("dim_weather_ready", weather.dim_weather(landed)),
    ]
    counts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("stage"), "row_count") for name, df in stages]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def refresh_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the whole warehouse and return each relation's rows as read back."""
    root = new_run_dir(spark, "refresh_warehouse")
    wh, _ = loads.refresh_warehouse(
        spark, inputs.trip_file_path(source_dir), inputs.weather_landing_path(source_dir), root
    )
    return warehouse_row_counts(spark, wh)


def late_trip_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh the warehouse from the monthly file, apply the late file, and return the hourly figures it restates."""
    root = new_run_dir(spark, "late_trip_restatement")
    trip_files = [inputs.trip_file_path(source_dir), inputs.resend_file_path(source_dir)]
    wh, _ = loads.refresh_warehouse(spark, trip_files[0], inputs.weather_landing_path(source_dir), root)
    return apply_late_trips(wh, read_trip_files(spark, trip_files), inputs.trip_resends(spark, source_dir), inputs.RESEND_FILE)


def hourly_figures_by_difference(spark: SparkSession, source_dir: str) -> DataFrame:
    """The hourly summary of both trip files, from stored sums to which the late file adds only what it changes."""
    wh = _warehouse(spark, "hourly_figures_by_difference")
    monthly = inputs.trip_records(spark, source_dir)
    hourly_sums.add_delivery(wh, monthly, 1)
    hourly_sums.add_delivery(wh, inputs.trip_resends(spark, source_dir), 2, earlier=monthly)
    return hourly_sums.hourly_summary(wh.table(HOURLY_TRIP_SUMS.name), weather.weather_latest_per_hour(_landed(spark, source_dir)))


def close_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh a provisional warehouse, close the month with the late files, and return every relation's rows after each.

    The provisional load has the weather files that landed within the month. The
    final rows are counted in a session of their own, as a report would read them.
    """
    root = new_run_dir(spark, "close_month")
    trip_files = [inputs.trip_file_path(source_dir), inputs.resend_file_path(source_dir)]
    wh, _ = loads.refresh_warehouse(spark, trip_files[0], inputs.weather_landing_path(source_dir), root, landed_before=inputs.FILE_MONTH_END)
    relations = [*(t.name for t in REFRESHED_TABLES), *(f"source_{name}" for name in loads.STAGED_TABLES)]
    count = lambda session: [session.table(f"{wh.database}.{name}").count() for name in relations]
    provisional = count(spark)
    apply_late_files(wh, read_trip_files(spark, trip_files), inputs.trip_resends(spark, source_dir), _landed(spark, source_dir))
    return spark.createDataFrame(list(zip(relations, provisional, count(spark.newSession()))), "relation string, provisional_rows long, final_rows long")


def warehouse_row_counts(spark: SparkSession, wh: Warehouse, views: Sequence[str] = ()) -> DataFrame:
    """Rows of every relation of a refreshed warehouse and of the given views, counted from what is stored."""
    relations = [("processed_trips", loads.read_processed_trips(spark, f"{wh.root}/processed_trips"))]
    relations += [(spec.name, wh.table(spec.name)) for spec in REFRESHED_TABLES]
    relations += [(view, spark.table(f"{wh.database}.{view}")) for view in views]
    counts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("relation"), "row_count") for n, df in relations]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
