"""Warehouse loads: the processed trip folder, taxi_data, the fact table,
both weather tables and the marts, and the refresh that runs them in order.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.operators.checks import check_key_not_null, check_not_empty, check_required_columns, observe_rows, observed_rows
from tripcast.operators.warehouse import LoadReport, Warehouse
from tripcast.plans import marts, trips, weather
from tripcast.schemas import (
    DIM_WEATHER,
    FACT_TAXI_TRIPS,
    HIGH_VALUE_CUSTOMERS,
    REJECTED_TRIPS,
    REQUIRED_TRIP_COLUMNS,
    TAXI_DATA,
    TRIP_ENRICHED,
    TRIP_KEY,
    TRIP_SUMMARY_PER_HOUR,
    WAREHOUSE_TABLES,
    WEATHER_DATA,
    WEATHER_QUARANTINE,
)
from tripcast.session import size_shuffles, use_utc
from tripcast.sources.trips import read_parquet_parts, read_trip_file
from tripcast.sources.weather import read_landing_folder, read_landing_table

log = logging.getLogger(__name__)

WEATHER_READERS = {"table": read_landing_table, "json": read_landing_folder}

# Tables that a refresh publishes as views for summary models.
STAGED_TABLES = (FACT_TAXI_TRIPS.name, DIM_WEATHER.name)


def write_processed_trips(raw: DataFrame, output_dir: str) -> int:
    """Validate and clean a raw trip file into a Parquet folder, replacing its content.

    Fails naming missing columns, and fails on an empty input. Returns the rows written.
    """
    check_required_columns(raw, REQUIRED_TRIP_COLUMNS)
    check_not_empty(raw, "trip file")
    cleaned, obs = observe_rows(trips.clean_trips(raw), "processed_trips")
    cleaned.write.mode("overwrite").parquet(output_dir)
    return observed_rows(obs)


def write_processed_trips_by_date(raw: DataFrame, output_dir: str) -> int:
    """The processed trips as one partition per pickup date, replacing all earlier content.

    The rebalance hint lets adaptive execution size the write tasks, so a busy
    date is split over several files and quiet dates are not scattered over
    every task.
    """
    check_required_columns(raw, REQUIRED_TRIP_COLUMNS)
    cleaned, obs = observe_rows(trips.clean_trips(raw), "processed_trips_by_date")
    (
        cleaned.hint("rebalance", "pickup_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("pickup_date")
        .parquet(output_dir)
    )
    return observed_rows(obs)


def read_processed_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Every Parquet part of a processed trip folder."""
    return read_parquet_parts(spark, folder, trips.processed_trip_schema())


def quarantine_rejected_trips(wh: Warehouse, raw: DataFrame) -> dict[str, int]:
    """Replace the quarantine table with the rows the cleaning drops.

    One scan counts the rows read and the rows rejected; the rest are clean.
    """
    counted, read_obs = observe_rows(raw, "trips_read")
    rejected = trips.rejected_trips(counted)
    written = wh.full_refresh(REJECTED_TRIPS, rejected)
    rows_read = observed_rows(read_obs)
    counts = {"rows_read": rows_read, "rows_rejected": written, "rows_clean": rows_read - written}
    log.info("quarantine: %s", counts)
    return counts


def load_taxi_data(wh: Warehouse, processed: DataFrame, on_conflict: str = "reject") -> LoadReport:
    """Load processed trips into taxi_data, one row per key, under a key-clash rule.

    An empty batch is skipped without failing; one with a NULL key is refused.
    """
    wh.ensure(TAXI_DATA)
    if processed.isEmpty():
        log.info("taxi_data: empty batch skipped")
        return LoadReport(TAXI_DATA.name, "skipped_empty")
    check_key_not_null(processed, TRIP_KEY, "processed trips")
    rows_read = processed.count()
    batch = trips.taxi_data_batch(processed)
    report = wh.keyed_load(TAXI_DATA, batch, on_conflict, rows_read=rows_read)
    log.info("taxi_data: read %d rows, loaded %d (%s)", report.rows_read, report.rows_loaded, report.status)
    return report


def build_fact_table(wh: Warehouse, raw: DataFrame) -> int:
    """Rebuild fact_taxi_trips from all raw rows; returns rows written.

    The key is checked for NULLs first; uniqueness holds because the table is
    an aggregation by that key.
    """
    check_key_not_null(raw, TRIP_KEY, "trip file")
    return wh.full_refresh(FACT_TAXI_TRIPS, trips.fact_taxi_trips(raw))


def load_weather_data(wh: Warehouse, landed: DataFrame) -> dict[str, int]:
    """Rebuild weather_data from the landed files; reports files read and rows ready."""
    counted, read_obs = observe_rows(landed, "weather_files_read")
    ready = wh.full_refresh(WEATHER_DATA, weather.weather_data(counted))
    counts = {"weather_files_read": observed_rows(read_obs), "weather_data": ready}
    log.info("weather_data: %s", counts)
    return counts


def load_dim_weather(wh: Warehouse, landed: DataFrame) -> dict[str, int]:
    """Rebuild dim_weather from the landed files; reports files read and rows ready."""
    counted, read_obs = observe_rows(landed, "weather_files_read")
    ready = wh.full_refresh(DIM_WEATHER, weather.dim_weather(counted))
    counts = {"weather_files_read": observed_rows(read_obs), "dim_weather": ready}
    log.info("dim_weather: %s", counts)
    return counts


def quarantine_weather_files(wh: Warehouse, landed: DataFrame) -> int:
    """Replace the weather quarantine table with the landed files that give no observation."""
    rows = wh.full_refresh(WEATHER_QUARANTINE, weather.weather_bad_documents(landed))
    log.info("weather quarantine: %d files", rows)
    return rows


def build_weather_tables(wh: Warehouse, landed: DataFrame) -> dict[str, int]:
    """Rebuild weather_data and dim_weather from the landed files."""
    rows = load_weather_data(wh, landed)
    rows.update(load_dim_weather(wh, landed))
    return rows


def build_marts(wh: Warehouse, weather_row_bound: int | None = None) -> dict[str, int]:
    """Rebuild trip_enriched from the fact and weather tables, then both summaries from it."""
    fact = wh.table(FACT_TAXI_TRIPS.name)
    dim = wh.table(DIM_WEATHER.name)
    if weather_row_bound is None:
        weather_row_bound = dim.count()
    rows = {"trip_enriched": wh.full_refresh(TRIP_ENRICHED, marts.trip_enriched(fact, dim, weather_row_bound))}
    enriched = wh.table(TRIP_ENRICHED.name)
    rows["trip_summary_per_hour"] = wh.full_refresh(TRIP_SUMMARY_PER_HOUR, marts.trip_summary_per_hour(enriched))
    rows["high_value_customers"] = wh.full_refresh(HIGH_VALUE_CUSTOMERS, marts.high_value_customers(enriched))
    return rows


@dataclass
class RefreshResult:
    """Rows of every relation after a refresh, and the taxi_data load report."""

    row_counts: dict[str, int] = field(default_factory=dict)
    taxi_data_load: LoadReport | None = None


def refresh_warehouse(
    spark: SparkSession,
    trip_file: str,
    weather_landing: str,
    warehouse_root: str,
    database: str | None = None,
    processed_dir: str | None = None,
    weather_format: str = "table",
    landed_before: dt.date | None = None,
) -> tuple[Warehouse, RefreshResult]:
    """Rebuild the whole warehouse, in order, from a trip file and the landed weather files.

    ``weather_landing`` is a Parquet table of landed files or, with
    ``weather_format`` ``json``, the landing folder of JSON files itself. With
    ``landed_before``, only the files landed before that day are taken.

    Order: processed trip folder; taxi_data (keys already loaded are skipped,
    so a rerun adds nothing); the fact table; both weather tables; then
    trip_enriched and both summaries, which need the weather tables complete.
    Last, the fact table and the weather dimension are published as the views
    ``source_fact_taxi_trips`` and ``source_dim_weather``.
    """
    if weather_format not in WEATHER_READERS:
        raise ValueError(f"weather_format must be one of {tuple(WEATHER_READERS)}")
    use_utc(spark)
    size_shuffles(spark, [trip_file])
    wh = Warehouse(spark, warehouse_root, database)
    wh.ensure_all(WAREHOUSE_TABLES)
    processed_dir = processed_dir or f"{wh.root}/processed_trips"
    raw = read_trip_file(spark, trip_file)
    result = RefreshResult()
    result.row_counts["processed_trips"] = write_processed_trips(raw, processed_dir)
    result.taxi_data_load = load_taxi_data(wh, read_processed_trips(spark, processed_dir), on_conflict="skip")
    result.row_counts["fact_taxi_trips"] = build_fact_table(wh, raw)
    landed = WEATHER_READERS[weather_format](spark, weather_landing)
    if landed_before:
        landed = landed.where(F.col("landed_at") < F.lit(str(landed_before)).cast("timestamp"))
    weather_rows = build_weather_tables(wh, landed)
    result.row_counts["weather_data"] = weather_rows["weather_data"]
    result.row_counts["dim_weather"] = weather_rows["dim_weather"]
    result.row_counts.update(build_marts(wh, weather_rows["dim_weather"]))
    result.row_counts["taxi_data"] = wh.table(TAXI_DATA.name).count()
    wh.publish_staging_views(STAGED_TABLES)
    return wh, result
