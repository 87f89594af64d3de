"""Readers for trip files and processed trip folders."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tripcast.schemas import RAW_TRIP_SCHEMA


def read_trip_file(spark: SparkSession, path: str) -> DataFrame:
    """A delivered trip file (or folder of parts); the schema comes from the footer."""
    return spark.read.parquet(path)


def read_trip_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Several delivered trip files read as one input, matched by column name."""
    frames = [read_trip_file(spark, p) for p in paths]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def stream_trip_folder(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Newly delivered trip files of a folder as a stream of raw trip rows."""
    reader = spark.readStream.schema(RAW_TRIP_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def read_parquet_parts(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Every ``*.parquet`` part of a folder; a missing or empty folder gives no rows."""
    try:
        return spark.read.schema(schema).option("pathGlobFilter", "*.parquet").parquet(folder)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
