"""The history of taxi_data: every version of each trip, with the deliveries between which it held."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.operators.warehouse import Warehouse
from tripcast.plans import trips
from tripcast.schemas import TAXI_DATA_HISTORY, TRIP_KEY

VALUES = ("passenger_count", "trip_distance", "fare_amount", "tip_amount", "total_amount")


def as_of_delivery(history: DataFrame, delivery: int) -> DataFrame:
    """The rows of taxi_data after ``delivery``, without the load time."""
    held = (F.col("valid_from") <= delivery) & (F.col("valid_to").isNull() | (F.col("valid_to") > delivery))
    return history.where(held).drop("valid_from", "valid_to")


def before_delivery(history: DataFrame, delivery: int) -> DataFrame:
    """The history as it was before ``delivery``: its versions gone, those that it replaced current again."""
    return history.where(F.col("valid_from") < delivery).withColumn("valid_to", F.when(F.col("valid_to") < delivery, F.col("valid_to")))


def with_delivery(history: DataFrame, batch: DataFrame, delivery: int) -> DataFrame:
    """``history`` after a delivery: a key that is new or has other values opens a version and ends the one before.

    Both sides have at most one current row per key. NULL equals NULL, NaN equals NaN.
    """
    keys = list(TRIP_KEY)
    offered = batch.select(*keys, F.struct(*VALUES).alias("offered"), F.col("pickup_date").alias("offered_date"))
    current = history.where(F.col("valid_to").isNull())
    both = current.join(offered, keys, "full")
    known = F.col("valid_from").isNotNull()
    same = F.struct(*VALUES).eqNullSafe(F.col("offered"))
    version = lambda date, values, start, stop: F.struct(
        *values, date.alias("pickup_date"), start.cast("int").alias("valid_from"), stop.cast("int").alias("valid_to")
    )
    replaced = F.col("offered").isNotNull() & ~same
    old = F.when(known, version(F.col("pickup_date"), [F.col(v) for v in VALUES], F.col("valid_from"), F.when(replaced, F.lit(delivery))))
    new = F.when(
        F.col("offered").isNotNull() & (~known | ~same),
        version(F.col("offered_date"), [F.col(f"offered.{v}").alias(v) for v in VALUES], F.lit(delivery), F.lit(None)),
    )
    versions = both.select(*keys, F.inline(F.array_compact(F.array(old, new))))
    return history.where(F.col("valid_to").isNotNull()).unionByName(versions)


def add_delivery(wh: Warehouse, processed: DataFrame, delivery: int) -> None:
    """Add processed trips to the stored history as delivery number ``delivery``, the latest.

    Only the pickup dates that the delivery reaches into are rewritten. Adding the
    latest delivery again, also after a failure, leaves the same history.
    """
    batch = trips.taxi_data_batch(processed).drop("ingestion_timestamp")
    wh.rewrite_partitions(TAXI_DATA_HISTORY, batch, lambda stored, offered: with_delivery(before_delivery(stored, delivery), offered, delivery))
