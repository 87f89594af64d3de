"""Declared schemas: raw inputs, weather documents and warehouse tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Trip identity: vendor, meter start and meter stop.
TRIP_KEY = ("VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime")
FACT_KEY = ("VendorID", "pickup_time", "dropoff_time")

# The same keys for grouping and joining: sorts compare the first column first,
# and nearly all trips share their vendor with others, but few their pickup time.
TRIP_KEY_BY_TIME = ("tpep_pickup_datetime", "tpep_dropoff_datetime", "VendorID")
FACT_KEY_BY_TIME = ("pickup_time", "dropoff_time", "VendorID")

# Columns a raw trip file must carry for the cleaning job (exact, case-sensitive).
REQUIRED_TRIP_COLUMNS = (
    "VendorID",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "tip_amount",
    "total_amount",
)

# Columns the fact builder reads from a raw trip file.
FACT_SOURCE_COLUMNS = TRIP_KEY + (
    "trip_distance",
    "payment_type",
    "fare_amount",
    "tip_amount",
    "total_amount",
    "PULocationID",
    "DOLocationID",
)

# The delivered monthly trip file, as the meters send it.
RAW_TRIP_SCHEMA = T.StructType(
    [
        T.StructField("VendorID", T.LongType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.DoubleType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("RatecodeID", T.DoubleType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("PULocationID", T.LongType()),
        T.StructField("DOLocationID", T.LongType()),
        T.StructField("payment_type", T.LongType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
        T.StructField("airport_fee", T.DoubleType()),
    ]
)

# One landed weather file: its name, landing time and full text.
LANDED_WEATHER_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

# The fields of a weather document the jobs use. Declaring them skips schema
# inference and keeps measures at full double precision.
WEATHER_DOCUMENT_SCHEMA = T.StructType(
    [
        T.StructField("dt", T.LongType()),
        T.StructField(
            "main",
            T.StructType(
                [
                    T.StructField("temp", T.DoubleType()),
                    T.StructField("humidity", T.DoubleType()),
                    T.StructField("pressure", T.DoubleType()),
                ]
            ),
        ),
        T.StructField("wind", T.StructType([T.StructField("speed", T.DoubleType())])),
        T.StructField("weather", T.ArrayType(T.StructType([T.StructField("main", T.StringType())]))),
        T.StructField("name", T.StringType()),
    ]
)


@dataclass(frozen=True)
class TableSpec:
    """A warehouse table: its name, column DDL, key (empty for none) and partition columns."""

    name: str
    columns: tuple[tuple[str, str], ...]
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    def ddl(self) -> str:
        return ", ".join(f"`{c}` {t}" for c, t in self.columns)


TAXI_DATA = TableSpec(
    "taxi_data",
    (
        ("VendorID", "INT"),
        ("tpep_pickup_datetime", "TIMESTAMP"),
        ("tpep_dropoff_datetime", "TIMESTAMP"),
        ("passenger_count", "INT"),
        ("trip_distance", "DOUBLE"),
        ("fare_amount", "DOUBLE"),
        ("tip_amount", "DOUBLE"),
        ("total_amount", "DOUBLE"),
        ("pickup_date", "DATE"),
        ("ingestion_timestamp", "TIMESTAMP"),
    ),
    key=("VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime"),
    # The pickup date follows from the key, so a key can only clash within its date.
    partition_by=("pickup_date",),
)

TAXI_DATA_HISTORY = TableSpec(
    "taxi_data_history",
    TAXI_DATA.columns[:-1] + (("valid_from", "INT"), ("valid_to", "INT")),
    key=TAXI_DATA.key + ("valid_from",),
    partition_by=TAXI_DATA.partition_by,
)

HOURLY_TRIP_SUMS = TableSpec(
    "hourly_trip_sums",
    (
        ("pickup_hour", "TIMESTAMP"),
        ("delivery", "INT"),
        ("trips", "BIGINT"),
        ("timed_trips", "BIGINT"),
        ("seconds", "BIGINT"),
        ("tipped_trips", "BIGINT"),
        ("tip_percents", "DECIMAL(38,2)"),
        ("nonfinite_tips", "BIGINT"),
    ),
    key=("pickup_hour", "delivery"),
)

FACT_TAXI_TRIPS = TableSpec(
    "fact_taxi_trips",
    (
        ("VendorID", "INT"),
        ("pickup_time", "TIMESTAMP"),
        ("dropoff_time", "TIMESTAMP"),
        ("trip_duration", "DOUBLE"),
        ("distance_bin", "VARCHAR(10)"),
        ("payment_type", "VARCHAR(20)"),
        ("tip_percent", "DOUBLE"),
        ("pickup_hour", "INT"),
        ("pickup_day_of_week", "INT"),
        ("pickup_zone", "VARCHAR(50)"),
        ("dropoff_zone", "VARCHAR(50)"),
    ),
    key=FACT_KEY,
)

WEATHER_DATA = TableSpec(
    "weather_data",
    (
        ("timestamp", "TIMESTAMP"),
        ("temperature", "DOUBLE"),
        ("humidity", "DOUBLE"),
        ("pressure", "DOUBLE"),
        ("city", "VARCHAR(50)"),
    ),
)

DIM_WEATHER = TableSpec(
    "dim_weather",
    (
        ("timestamp", "TIMESTAMP"),
        ("temperature", "DOUBLE"),
        ("humidity", "DOUBLE"),
        ("wind_speed", "DOUBLE"),
        ("weather_condition", "VARCHAR(50)"),
        ("weather_category", "VARCHAR(20)"),
        ("hour", "INT"),
        ("day_of_week", "INT"),
        ("city", "VARCHAR(50)"),
    ),
)

TRIP_ENRICHED = TableSpec(
    "trip_enriched",
    FACT_TAXI_TRIPS.columns
    + (
        ("temperature", "DOUBLE"),
        ("humidity", "DOUBLE"),
        ("weather_condition", "STRING"),
        ("weather_category", "STRING"),
        ("wind_speed", "DOUBLE"),
        ("matched_weather_hour", "TIMESTAMP"),
    ),
)

TRIP_SUMMARY_PER_HOUR = TableSpec(
    "trip_summary_per_hour",
    (
        ("pickup_hour", "TIMESTAMP"),
        ("weather_category", "STRING"),
        ("trip_count", "BIGINT"),
        ("avg_trip_duration", "DOUBLE"),
        ("avg_tip_percent", "DOUBLE"),
    ),
)

HIGH_VALUE_CUSTOMERS = TableSpec(
    "high_value_customers",
    (
        ("customer_type", "STRING"),
        ("trip_count", "BIGINT"),
        ("total_tip_percent", "DOUBLE"),
        ("avg_tip_percent", "DOUBLE"),
    ),
)

WEATHER_LATEST_PER_HOUR = TableSpec(
    "weather_latest_per_hour",
    (
        ("weather_hour", "TIMESTAMP"),
        ("timestamp", "TIMESTAMP"),
        ("temperature", "DOUBLE"),
        ("humidity", "DOUBLE"),
        ("wind_speed", "DOUBLE"),
        ("weather_condition", "STRING"),
        ("weather_category", "STRING"),
        ("city", "STRING"),
        ("observations", "BIGINT"),
    ),
    key=("weather_hour",),
)

WEATHER_QUARANTINE = TableSpec(
    "weather_quarantine",
    (
        ("file_name", "STRING"),
        ("landed_at", "TIMESTAMP"),
        ("problem", "STRING"),
    ),
    key=("file_name",),
)

REJECTED_TRIPS = TableSpec(
    "rejected_trips",
    tuple((f.name, f.dataType.simpleString().upper()) for f in RAW_TRIP_SCHEMA.fields)
    + (("reject_reason", "STRING"),),
)

# The tables that every refresh brings up to date, in the order of their dependence.
REFRESHED_TABLES = (TAXI_DATA, FACT_TAXI_TRIPS, WEATHER_DATA, DIM_WEATHER, TRIP_ENRICHED, TRIP_SUMMARY_PER_HOUR, HIGH_VALUE_CUSTOMERS)

WAREHOUSE_TABLES = (*REFRESHED_TABLES, REJECTED_TRIPS, WEATHER_QUARANTINE)
