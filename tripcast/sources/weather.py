"""Readers for the weather landing zone.

A landed weather file is one row ``(file_name, landed_at, body)``. It can come
from a landing table that records each file with its text, or straight from a
folder of JSON files, where the file's name and modification time stand in
for the recorded name and landing time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.schemas import LANDED_WEATHER_SCHEMA, WEATHER_DOCUMENT_SCHEMA


def read_landing_table(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table of landed files with their name, landing time and text."""
    return spark.read.schema(LANDED_WEATHER_SCHEMA).parquet(path)


def read_landing_folder(spark: SparkSession, folder: str, pattern: str = "*.json") -> DataFrame:
    """A folder of landed JSON files, one document per file, as landed-file rows.

    Spark takes files whose names begin with ``_`` or ``.`` for hidden and skips them.
    """
    raw = spark.read.text(folder, wholetext=True, pathGlobFilter=pattern)
    return _as_landed_files(raw)


def stream_landing_folder(
    spark: SparkSession, folder: str, pattern: str = "*.json", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Newly landed JSON files of a folder as a stream of landed-file rows."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _as_landed_files(reader.text(folder, wholetext=True, pathGlobFilter=pattern))


def _as_landed_files(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("body"),
    )


def read_json_documents(spark: SparkSession, path: str, schema=WEATHER_DOCUMENT_SCHEMA) -> DataFrame:
    """Multi-line JSON documents, one per file, read with a declared schema.

    Fields outside the schema are ignored and missing ones are NULL; a file
    that does not parse gives one row of NULLs.
    """
    return spark.read.schema(schema).option("multiLine", True).json(path)


def read_json_documents_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Multi-line JSON documents with the schema inferred from every file."""
    return spark.read.option("multiLine", True).json(path)
