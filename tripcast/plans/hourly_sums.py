"""Hourly trip figures kept as sums, to which each trip file adds only what it changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.functions.trip_functions import hour_start
from tripcast.operators.checks import check_key_not_null
from tripcast.operators.warehouse import Warehouse
from tripcast.plans import trips
from tripcast.plans.restatement import late_fact_rows
from tripcast.schemas import HOURLY_TRIP_SUMS, TRIP_KEY

SUMS = tuple(c for c in HOURLY_TRIP_SUMS.column_names if c not in HOURLY_TRIP_SUMS.key)


def sums_per_hour(fact: DataFrame) -> DataFrame:
    """Sums of fact rows per pickup hour, a row counted ``weight`` times; hours in which all are zero are left out.

    Seconds and tip percents of two places add up exactly, so a row taken back
    leaves no trace. A tip percent that isn't a finite number is only counted.
    """
    seconds = F.unix_timestamp("dropoff_time") - F.unix_timestamp("pickup_time")
    tip = F.col("tip_percent").try_cast("decimal(20,2)")
    weight = F.col("weight")
    values = (
        weight,
        F.when(seconds.isNotNull(), weight),
        seconds * weight,
        F.when(tip.isNotNull(), weight),
        tip * weight,
        F.when(tip.isNull() & F.col("tip_percent").isNotNull(), weight),
    )
    sums = fact.groupBy(hour_start("pickup_time").alias("pickup_hour")).agg(
        *(F.coalesce(F.sum(value), F.lit(0)).alias(name) for name, value in zip(SUMS, values))
    )
    return sums.where(" OR ".join(f"{name} != 0" for name in SUMS))


def add_delivery(wh: Warehouse, raw: DataFrame, delivery: int, earlier: DataFrame | None = None) -> None:
    """Store what the raw trips of delivery number ``delivery`` change in each hour.

    ``earlier`` holds the raw trips of all deliveries before. Only trips that ``raw``
    names are chosen anew: the rows chosen before count against the hour, the
    new ones for it. Adding a delivery again replaces its own sums, so the
    table stays the same. It has a row per hour and delivery at most.
    """
    if earlier is None:
        rows = trips.fact_taxi_trips(raw).withColumn("weight", F.lit(1))
    else:
        check_key_not_null(raw, TRIP_KEY, "late trip file")
        before = late_fact_rows(earlier, raw).withColumn("weight", F.lit(-1))
        rows = late_fact_rows(earlier.unionByName(raw), raw).withColumn("weight", F.lit(1)).unionByName(before)
    changes = sums_per_hour(rows).withColumn("delivery", F.lit(delivery))
    wh.ensure(HOURLY_TRIP_SUMS)
    others = wh.table(HOURLY_TRIP_SUMS.name).where(F.col("delivery") != delivery)
    wh.full_refresh(HOURLY_TRIP_SUMS, others.unionByName(changes))


def hourly_summary(sums: DataFrame, latest: DataFrame) -> DataFrame:
    """Trips, mean duration and mean tip percent per hour, labelled by the hour's latest weather category.

    The weather is joined to the finished hours, so late observations change no
    stored sum. The mean tip of an hour with a tip percent that isn't finite is NaN.
    """
    hours = sums.groupBy("pickup_hour").agg(*(F.sum(name).alias(name) for name in SUMS)).where("trips > 0")
    weather = latest.select(F.col("weather_hour").alias("pickup_hour"), "weather_category")
    mean_tip = F.try_divide(F.col("tip_percents").cast("double"), F.col("tipped_trips"))
    return hours.join(weather, "pickup_hour", "left").select(
        "pickup_hour",
        "weather_category",
        F.col("trips").alias("trip_count"),
        F.try_divide(F.col("seconds") / 60, F.col("timed_trips")).alias("avg_trip_duration"),
        F.when(F.col("nonfinite_tips") > 0, F.lit(float("nan"))).otherwise(mean_tip).alias("avg_tip_percent"),
    )
