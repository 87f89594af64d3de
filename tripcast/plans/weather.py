"""Weather table builders and landing-zone reports.

Every builder takes landed-file rows ``(file_name, landed_at, body)``, batch or
streaming, so the same code serves the batch tables and the incremental ingest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.functions import weather_functions as wf
from tripcast.functions.trip_functions import hour_start

_DOC = "__doc"


def parsed_documents(landed: DataFrame) -> DataFrame:
    """Landed files with a non-blank body and their parsed document fields."""
    return landed.filter(~wf.is_blank("body")).withColumn(_DOC, wf.parse_document("body"))


def weather_readings(parsed: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """weather_data columns from parsed documents."""
    return parsed.select(
        wf.observation_time(F.col(f"{_DOC}.dt")).alias("timestamp"),
        F.col(f"{_DOC}.main.temp").alias("temperature"),
        F.col(f"{_DOC}.main.humidity").alias("humidity"),
        F.col(f"{_DOC}.main.pressure").alias("pressure"),
        F.col(f"{_DOC}.name").alias("city"),
        *[F.col(c) for c in carry],
    )


def weather_dimension(parsed: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """dim_weather columns from parsed documents."""
    ts = wf.observation_time(F.col(f"{_DOC}.dt"))
    condition = wf.first_condition(F.col(f"{_DOC}.weather"))
    return parsed.select(
        ts.alias("timestamp"),
        F.col(f"{_DOC}.main.temp").alias("temperature"),
        F.col(f"{_DOC}.main.humidity").alias("humidity"),
        F.col(f"{_DOC}.wind.speed").alias("wind_speed"),
        condition.alias("weather_condition"),
        wf.weather_category(condition).alias("weather_category"),
        F.hour(ts).alias("hour"),
        F.dayofweek(ts).alias("day_of_week"),
        F.col(f"{_DOC}.name").alias("city"),
        *[F.col(c) for c in carry],
    )


def weather_data(landed: DataFrame) -> DataFrame:
    """One reading per non-blank landed file: time, temperature, humidity, pressure, city."""
    return weather_readings(parsed_documents(landed))


def dim_weather(landed: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One observation per non-blank landed file with its condition, category, hour and weekday."""
    return weather_dimension(parsed_documents(landed), carry)


def distinct_bodies(landed: DataFrame) -> DataFrame:
    """Landed files with identical text kept once (the earliest landed, then smallest name)."""
    non_blank = landed.filter(~wf.is_blank("body"))
    best = non_blank.groupBy("body").agg(F.min(F.struct("landed_at", "file_name")).alias("__first"))
    return best.select(F.col("__first.file_name").alias("file_name"), F.col("__first.landed_at").alias("landed_at"), "body")


def dim_weather_distinct(landed: DataFrame) -> DataFrame:
    """dim_weather with documents that landed twice under different names counted once."""
    return dim_weather(distinct_bodies(landed))


LATEST_MEASURES = ("temperature", "humidity", "wind_speed", "weather_condition", "weather_category", "city")


def latest_per_hour_from_dim(dim: DataFrame) -> DataFrame:
    """Per calendar hour, the latest dim_weather row and the hour's row count.

    ``dim`` carries ``landed_at`` and ``file_name``; rows without a timestamp
    are skipped. Works on batch and streaming frames alike.
    """
    timed = dim.filter(F.col("timestamp").isNotNull())
    latest = timed.groupBy(hour_start("timestamp").alias("weather_hour")).agg(
        F.max(F.struct("timestamp", "landed_at", "file_name", *LATEST_MEASURES)).alias("__latest"),
        F.count(F.lit(1)).alias("observations"),
    )
    return latest.select(
        "weather_hour",
        F.col("__latest.timestamp").alias("timestamp"),
        *[F.col(f"__latest.{m}").alias(m) for m in LATEST_MEASURES],
        "observations",
    )


def weather_latest_per_hour(landed: DataFrame, city: str | None = None) -> DataFrame:
    """The latest observation of each calendar hour with the hour's observation count.

    Latest means the greatest timestamp, then the file landed last, then the
    greatest file name. With ``city``, only observations named for that city
    (exact match) are considered.
    """
    dim = dim_weather(landed, carry=("landed_at", "file_name"))
    if city is not None:
        dim = dim.filter(F.col("city") == F.lit(city))
    return latest_per_hour_from_dim(dim)


def weather_bad_documents(landed: DataFrame) -> DataFrame:
    """Landed files that give no observation: ``empty``, ``unparseable`` or ``no_dt``."""
    parsed = landed.withColumn(_DOC, wf.parse_document("body"))
    problem = (
        F.when(wf.is_blank("body"), "empty")
        .when(~wf.is_one_json_object("body"), "unparseable")
        .when(F.col(f"{_DOC}.dt").isNull(), "no_dt")
    )
    return parsed.select("file_name", "landed_at", problem.alias("problem")).filter(F.col("problem").isNotNull())


def late_weather_files(landed: DataFrame, max_lag_seconds: int = 3600) -> DataFrame:
    """Files that landed more than ``max_lag_seconds`` after their observation time."""
    parsed = landed.filter(~wf.is_blank("body")).withColumn(_DOC, wf.parse_document("body"))
    observed = parsed.withColumn("observed_at", wf.observation_time(F.col(f"{_DOC}.dt")))
    lag_micros = F.unix_micros("landed_at") - F.unix_micros("observed_at")
    return observed.filter(lag_micros > F.lit(max_lag_seconds * 1_000_000)).select(
        "file_name",
        "observed_at",
        "landed_at",
        (lag_micros / F.lit(1_000_000)).cast("long").alias("lag_seconds"),
    )


def weather_observations_by_city(dim: DataFrame) -> DataFrame:
    """Observations per exact city name (NULL is its own group) with first and last time."""
    return dim.groupBy("city").agg(
        F.count(F.lit(1)).alias("observations"),
        F.min("timestamp").alias("first_observed"),
        F.max("timestamp").alias("last_observed"),
    )
