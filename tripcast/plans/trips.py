"""Trip table builders: cleaning, quarantine, the keyed trip table and the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripcast.functions import trip_functions as tf
from tripcast.operators.checks import check_required_columns
from tripcast.operators.dedup import keep_best_per_key
from tripcast.schemas import FACT_SOURCE_COLUMNS, RAW_TRIP_SCHEMA, REQUIRED_TRIP_COLUMNS, TRIP_KEY, TRIP_KEY_BY_TIME

# Survivor order among rows sharing a trip key in the fact table.
FACT_SURVIVOR_ORDER = (
    "total_amount",
    "tip_amount",
    "fare_amount",
    "trip_distance",
    "payment_type",
    "PULocationID",
    "DOLocationID",
)

# Survivor order among processed rows sharing a trip key in taxi_data.
LOAD_SURVIVOR_ORDER = ("total_amount", "tip_amount", "fare_amount", "trip_distance", "passenger_count")

PROCESSED_COLUMNS = REQUIRED_TRIP_COLUMNS + ("pickup_date",)


def processed_trip_schema() -> T.StructType:
    """Schema of the processed trip folder."""
    fields = [f for f in RAW_TRIP_SCHEMA.fields if f.name in REQUIRED_TRIP_COLUMNS]
    ordered = sorted(fields, key=lambda f: REQUIRED_TRIP_COLUMNS.index(f.name))
    return T.StructType(ordered + [T.StructField("pickup_date", T.DateType())])


def clean_trips(raw: DataFrame) -> DataFrame:
    """Trips with passengers and distance, the eight checked columns and the pickup date.

    Fails naming the missing columns when a required column is absent. No
    deduplication and no other filter.
    """
    check_required_columns(raw, REQUIRED_TRIP_COLUMNS)
    kept = raw.filter(tf.passes_trip_validation("passenger_count", "trip_distance"))
    return kept.select(
        *[F.col(c) for c in REQUIRED_TRIP_COLUMNS],
        tf.pickup_date("tpep_pickup_datetime").alias("pickup_date"),
    )


def rejected_trips(raw: DataFrame) -> DataFrame:
    """Rows the cleaning drops, all columns unchanged, with the failing checks named."""
    check_required_columns(raw, REQUIRED_TRIP_COLUMNS)
    return raw.filter(tf.fails_trip_validation("passenger_count", "trip_distance")).withColumn(
        "reject_reason", tf.trip_reject_reason("passenger_count", "trip_distance")
    )


def taxi_data_batch(processed: DataFrame, loaded_at=None) -> DataFrame:
    """Processed trips ready for taxi_data: one row per key, passengers filled, stamped.

    ``loaded_at`` is the load time column; it defaults to the time the query runs,
    which is one value for every row of the load.
    """
    best = keep_best_per_key(processed, TRIP_KEY_BY_TIME, LOAD_SURVIVOR_ORDER)
    stamp = loaded_at if loaded_at is not None else F.current_timestamp()
    return best.select(
        F.col("VendorID").cast("int").alias("VendorID"),
        tf.as_utc_timestamp("tpep_pickup_datetime").alias("tpep_pickup_datetime"),
        tf.as_utc_timestamp("tpep_dropoff_datetime").alias("tpep_dropoff_datetime"),
        tf.fill_passenger_count("passenger_count").alias("passenger_count"),
        F.col("trip_distance"),
        F.col("fare_amount"),
        F.col("tip_amount"),
        F.col("total_amount"),
        tf.pickup_date("tpep_pickup_datetime").alias("pickup_date"),
        stamp.alias("ingestion_timestamp"),
    )


def fact_survivors(raw: DataFrame) -> DataFrame:
    """One raw row per trip key by the fact survivor rule (fact source columns only)."""
    return keep_best_per_key(raw.select(*FACT_SOURCE_COLUMNS), TRIP_KEY_BY_TIME, FACT_SURVIVOR_ORDER)


def fact_columns(survivors: DataFrame) -> DataFrame:
    """The fact table's derived columns from survivor rows."""
    return survivors.select(
        F.col("VendorID").cast("int").alias("VendorID"),
        tf.as_utc_timestamp("tpep_pickup_datetime").alias("pickup_time"),
        tf.as_utc_timestamp("tpep_dropoff_datetime").alias("dropoff_time"),
        tf.trip_duration_minutes("tpep_pickup_datetime", "tpep_dropoff_datetime").alias("trip_duration"),
        tf.distance_bin("trip_distance").alias("distance_bin"),
        tf.payment_label("payment_type").alias("payment_type"),
        tf.tip_percent("tip_amount", "fare_amount").alias("tip_percent"),
        tf.hour_of_day("tpep_pickup_datetime").alias("pickup_hour"),
        tf.day_of_week("tpep_pickup_datetime").alias("pickup_day_of_week"),
        tf.zone_text("PULocationID").alias("pickup_zone"),
        tf.zone_text("DOLocationID").alias("dropoff_zone"),
    )


def fact_taxi_trips(raw: DataFrame) -> DataFrame:
    """The trip fact table from all raw rows (the cleaning filter is not applied)."""
    return fact_columns(fact_survivors(raw))


def fact_trip_times(raw: DataFrame) -> DataFrame:
    """The fact table's key and the columns derived from the key alone.

    One row per fact row: the trip key, ``pickup_time``, ``dropoff_time``,
    ``trip_duration``, ``pickup_hour`` and ``pickup_day_of_week``. These depend
    only on the key, so they need no survivor: a hash aggregation of the three
    key columns replaces the sort-based survivor aggregation and shuffles
    three columns instead of ten.
    """
    keys = raw.select(*TRIP_KEY).distinct()
    return keys.select(
        F.col("VendorID").cast("int").alias("VendorID"),
        tf.as_utc_timestamp("tpep_pickup_datetime").alias("pickup_time"),
        tf.as_utc_timestamp("tpep_dropoff_datetime").alias("dropoff_time"),
        tf.trip_duration_minutes("tpep_pickup_datetime", "tpep_dropoff_datetime").alias("trip_duration"),
        tf.hour_of_day("tpep_pickup_datetime").alias("pickup_hour"),
        tf.day_of_week("tpep_pickup_datetime").alias("pickup_day_of_week"),
    )
