"""Incremental weather ingest with Structured Streaming.

New files in the landing folder are read as a stream, flattened by the same
builders as the batch tables and appended to a Parquet folder by the file
sink. The checkpoint records which files were taken and the sink's log
records which outputs were committed, so a stopped run resumes where it
stopped and no file is taken twice or missed. The ingest is stateless: late
and out-of-order observations are kept, and nothing is dropped for lateness.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tripcast.operators.warehouse import Warehouse
from tripcast.plans.weather import dim_weather, latest_per_hour_from_dim, weather_data
from tripcast.schemas import LANDED_WEATHER_SCHEMA, WEATHER_LATEST_PER_HOUR
from tripcast.session import use_utc
from tripcast.sources.weather import stream_landing_folder

LANDING_FORMATS = ("table", "json")


def stream_landed_files(
    spark: SparkSession, landing_dir: str, landing_format: str = "table", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Landed-file rows ``(file_name, landed_at, body)`` as a stream.

    ``table``: the folder holds Parquet parts of landed-file rows, each part
    one delivery. ``json``: the folder holds the landed JSON files themselves.
    """
    if landing_format not in LANDING_FORMATS:
        raise ValueError(f"landing_format must be one of {LANDING_FORMATS}")
    if landing_format == "json":
        return stream_landing_folder(spark, landing_dir, max_files_per_trigger=max_files_per_trigger)
    reader = spark.readStream.schema(LANDED_WEATHER_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def ingest(
    landed: DataFrame,
    builder: Callable[[DataFrame], DataFrame],
    output_dir: str,
    checkpoint_dir: str,
    query_name: str | None = None,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append ``builder(landed)`` to ``output_dir``, taking every available file, then stop."""
    writer = (
        builder(landed)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", output_dir)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if query_name:
        writer = writer.queryName(query_name)
    query = writer.start()
    query.awaitTermination()
    return query


def stream_weather_data(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    landing_format: str = "table",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Bring weather_data at ``output_dir`` up to date with the landing folder.

    ``max_files_per_trigger`` bounds each micro-batch, so a large backlog is
    taken in several commits instead of one.
    """
    use_utc(spark)
    landed = stream_landed_files(spark, landing_dir, landing_format, max_files_per_trigger)
    return ingest(landed, weather_data, output_dir, checkpoint_dir)


def stream_dim_weather(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    landing_format: str = "table",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Bring dim_weather at ``output_dir`` up to date with the landing folder."""
    use_utc(spark)
    landed = stream_landed_files(spark, landing_dir, landing_format, max_files_per_trigger)
    return ingest(landed, dim_weather, output_dir, checkpoint_dir)


def stream_weather_latest_per_hour(
    spark: SparkSession,
    landing_dir: str,
    warehouse: Warehouse,
    checkpoint_dir: str,
    landing_format: str = "table",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the warehouse table weather_latest_per_hour up to date with the landing folder.

    A streaming aggregation per calendar hour holds the hour's latest
    observation and its count in the state store; no watermark is set, so a
    file landing days late still updates its hour (the state is one row per
    hour). Each micro-batch emits the hours it changed, which replace those
    hours in the table; replacing by hour is idempotent, so a batch replayed
    after a failure leaves the same table.
    """
    use_utc(spark)
    landed = stream_landed_files(spark, landing_dir, landing_format, max_files_per_trigger)
    hourly = latest_per_hour_from_dim(dim_weather(landed, carry=("landed_at", "file_name")))
    warehouse.ensure(WEATHER_LATEST_PER_HOUR)

    def merge(batch: DataFrame, batch_id: int) -> None:
        warehouse.keyed_load(WEATHER_LATEST_PER_HOUR, batch, on_conflict="upsert")

    query = (
        hourly.writeStream.outputMode("update")
        .foreachBatch(merge)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def read_ingested(spark: SparkSession, output_dir: str, schema) -> DataFrame:
    """The committed output of an ingest (the sink log hides uncommitted files)."""
    return spark.read.schema(schema).parquet(output_dir)
