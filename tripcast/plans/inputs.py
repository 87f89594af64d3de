"""The raw input folder of the jobs.

A source folder holds the monthly trip file ``trip_records.parquet``, the late
re-delivery ``trip_resends.parquet`` and the weather landing table
``weather_files.parquet`` (one row per landed file with its text).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tripcast.session import size_shuffles, use_utc
from tripcast.sources.trips import read_trip_file
from tripcast.sources.weather import read_landing_table

TRIP_FILE = "trip_records.parquet"
RESEND_FILE = "trip_resends.parquet"
WEATHER_LANDING = "weather_files.parquet"

# The month the delivered trip file covers.
FILE_MONTH = dt.date(2031, 1, 1)
FILE_MONTH_END = dt.date(2031, 2, 1)

# The city the trips run in, as weather documents name it.
SERVICE_CITY = "Port Velar"


def trip_file_path(source_dir: str) -> str:
    return f"{source_dir.rstrip('/')}/{TRIP_FILE}"


def resend_file_path(source_dir: str) -> str:
    return f"{source_dir.rstrip('/')}/{RESEND_FILE}"


def weather_landing_path(source_dir: str) -> str:
    return f"{source_dir.rstrip('/')}/{WEATHER_LANDING}"


def _trip_file(spark: SparkSession, path: str) -> DataFrame:
    """A trip file, with the session's shuffles sized for it."""
    use_utc(spark)
    size_shuffles(spark, [path])
    return read_trip_file(spark, path)


def trip_records(spark: SparkSession, source_dir: str) -> DataFrame:
    return _trip_file(spark, trip_file_path(source_dir))


def trip_resends(spark: SparkSession, source_dir: str) -> DataFrame:
    return _trip_file(spark, resend_file_path(source_dir))


def weather_files(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return read_landing_table(spark, weather_landing_path(source_dir))
