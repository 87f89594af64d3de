"""Keep the hourly trip summary current while trips, re-sent trips and weather files keep arriving.

Arriving rows are appended to two folders by the file sink, which takes each
input file once. What is new in those folders then names the dates to
recompute, each from all of its rows so far. A batch that is replayed after a
failure recomputes the same figures, so neither the order of arrival nor the
division into runs changes the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.functions.trip_functions import pickup_date
from tripcast.operators.warehouse import Warehouse
from tripcast.plans import marts, trips
from tripcast.plans.weather import dim_weather
from tripcast.schemas import FACT_SOURCE_COLUMNS, LANDED_WEATHER_SCHEMA, RAW_TRIP_SCHEMA, TRIP_SUMMARY_PER_HOUR
from tripcast.session import size_shuffles, use_utc
from tripcast.sources.trips import stream_trip_folder
from tripcast.streaming.weather_ingest import ingest, stream_landed_files


def dated_trips(raw: DataFrame) -> DataFrame:
    """The columns that the fact table is built from, and the pickup date."""
    return raw.select(*FACT_SOURCE_COLUMNS, pickup_date("tpep_pickup_datetime").alias("pickup_date"))


def summary_of_dates(taken_trips: DataFrame, taken_weather: DataFrame, dates: list) -> DataFrame:
    """The hourly summary of the given pickup dates, from all trips and observations taken so far."""
    fact = trips.fact_taxi_trips(taken_trips.where(F.col("pickup_date").isin(dates)))
    observed = taken_weather.where(F.to_date("timestamp").isin(dates))
    return marts.trip_summary_per_hour(marts.trip_enriched(fact, observed, weather_row_bound=observed.count()))


def stream_trip_summary_per_hour(
    spark: SparkSession,
    trip_dir: str,
    weather_dir: str,
    warehouse: Warehouse,
    state_dir: str,
    landing_format: str = "table",
    max_files_per_trigger: int | None = None,
) -> None:
    """Take all that is new in both landing folders, bring trip_summary_per_hour up to date, then stop.

    ``trip_dir`` holds delivered trip files, first versions and re-sent ones
    alike; ``state_dir`` keeps the rows taken and the progress. A trip key that
    arrives again counts once, with the version that the fact table prefers. A
    late observation joins the trips of its hour that were counted before it.
    Nothing is dropped for lateness. Only the pickup dates of new rows are
    computed anew; the summary is small and replaced as a whole, so readers
    never see half of a change.
    """
    use_utc(spark)
    trips_taken, weather_taken, progress = f"{state_dir}/trips", f"{state_dir}/dim_weather", f"{state_dir}/_progress"
    raw = stream_trip_folder(spark, trip_dir, max_files_per_trigger)
    ingest(raw, dated_trips, trips_taken, f"{progress}/trips", partition_by=("pickup_date",))
    landed = stream_landed_files(spark, weather_dir, landing_format, max_files_per_trigger)
    ingest(landed, dim_weather, weather_taken, f"{progress}/weather")

    size_shuffles(spark, [trips_taken])
    warehouse.ensure(TRIP_SUMMARY_PER_HOUR)
    trip_schema = dated_trips(spark.createDataFrame([], RAW_TRIP_SCHEMA)).schema
    weather_schema = dim_weather(spark.createDataFrame([], LANDED_WEATHER_SCHEMA)).schema

    def update(new: DataFrame, batch_id: int) -> None:
        dates = [row[0] for row in new.distinct().collect()]  # one row per calendar day
        if dates:
            taken = spark.read.schema(trip_schema).parquet(trips_taken), spark.read.schema(weather_schema).parquet(weather_taken)
            changed = summary_of_dates(*taken, dates)
            kept = warehouse.table(TRIP_SUMMARY_PER_HOUR.name).where(~F.to_date("pickup_hour").isin(dates))
            warehouse.full_refresh(TRIP_SUMMARY_PER_HOUR, kept.unionByName(changed))

    new_trips = spark.readStream.schema(trip_schema).parquet(trips_taken).select("pickup_date")
    new_weather = spark.readStream.schema(weather_schema).parquet(weather_taken).select(F.to_date("timestamp").alias("pickup_date"))
    query = (
        new_trips.union(new_weather).where("pickup_date IS NOT NULL")
        .writeStream.foreachBatch(update)
        .option("checkpointLocation", f"{progress}/summary")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
