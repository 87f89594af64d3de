"""Bulk-load text export of taxi_data.

Headerless comma-separated lines of the nine loaded columns, NULL as an
empty field: integers in plain decimal, timestamps as ``yyyy-MM-dd HH:mm:ss``,
dates as ``yyyy-MM-dd`` and doubles as the shortest decimal that reads back
to the same value. Lines are built with column expressions and written as
text, so every executor writes its own part files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

EXPORT_COLUMNS = (
    "VendorID",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "tip_amount",
    "total_amount",
    "pickup_date",
)


def format_double(c: Column) -> Column:
    """Shortest round-trip decimal text, never in exponent form (``3.0``, ``12.5``)."""
    text = c.cast("string")
    # A text such as -1.25E-7: sign, digits without the point, and how far the point moves.
    sign = F.regexp_extract(text, "^-?", 0)
    digits = F.rtrim(F.regexp_replace(F.substring_index(text, "E", 1), "[-.]", ""), F.lit("0"))
    moves = F.substring_index(text, "E", -1).try_cast("int")
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -moves - 1), digits)
    padded = F.concat(digits, F.repeat(F.lit("0"), moves + 2 - F.length(digits)))
    large = F.concat(sign, F.substring(padded, F.lit(1), moves + 1), F.lit("."), F.substring(padded, moves + 2, F.length(padded)))
    return F.when(~text.contains("E"), text).when(moves < 0, small).otherwise(large)


def format_field(c: Column, data_type: T.DataType) -> Column:
    """One field of an export line; NULL becomes the empty string."""
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        text = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    elif isinstance(data_type, T.DateType):
        text = F.date_format(c, "yyyy-MM-dd")
    elif isinstance(data_type, (T.DoubleType, T.FloatType)):
        text = format_double(c)
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(""))


def export_lines(df: DataFrame, columns=EXPORT_COLUMNS) -> DataFrame:
    """One ``line`` per row."""
    types = {f.name: f.dataType for f in df.schema.fields}
    fields = [format_field(F.col(c), types[c]) for c in columns]
    return df.select(F.concat_ws(",", *fields).alias("line"))


def write_taxi_data_csv(taxi_data: DataFrame, output_dir: str) -> None:
    """Write the export as text files in ``output_dir``, replacing earlier content."""
    export_lines(taxi_data).write.mode("overwrite").text(output_dir)


def read_export_lines(spark: SparkSession, output_dir: str) -> DataFrame:
    """The exported lines as read back."""
    return spark.read.text(output_dir).select(F.col("value").alias("line"))
