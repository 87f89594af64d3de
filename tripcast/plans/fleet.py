"""How many taxis are busy at once, and how many each zone needs in the morning."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def next_minute(time: str) -> Column:
    """The first full minute at or after ``time``."""
    start = F.date_trunc("minute", time)
    return F.when(start == F.col(time), start).otherwise(start + F.expr("INTERVAL 1 MINUTE"))


def trips_under_way(trips: DataFrame, first: dt.date, end: dt.date) -> DataFrame:
    """Trips on the road at every full minute from ``first`` up to ``end``.

    A trip is under way from its pickup up to, not including, its drop-off. Each
    trip adds one at its first full minute and takes one off at the first minute
    after it; the running sum within a day starts from the sum of the days before.
    """
    midnight = lambda day: F.to_timestamp(F.lit(str(day)))
    last = midnight(end) - F.expr("INTERVAL 1 MINUTE")
    spans = trips.select(F.greatest(next_minute("pickup_time"), midnight(first)).alias("begin"), next_minute("dropoff_time").alias("stop"))
    steps = spans.where("begin < stop").select(F.inline(F.array(
        F.struct(F.col("begin").alias("minute_start"), F.lit(1).alias("step")), F.struct(F.col("stop").alias("minute_start"), F.lit(-1).alias("step"))
    )))
    changes = steps.where(F.col("minute_start") <= last).groupBy("minute_start").agg(F.sum("step").alias("change"))
    minutes = trips.sparkSession.range(1).select(F.explode(F.sequence(midnight(first), last, F.expr("INTERVAL 1 MINUTE"))).alias("minute_start"))
    counted = minutes.join(changes, "minute_start", "left").fillna(0).withColumn("day", F.to_date("minute_start"))
    within = counted.withColumn("so_far", F.sum("change").over(Window.partitionBy("day").orderBy("minute_start")))
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)  # over one row a day
    days = counted.groupBy("day").agg(F.sum("change").alias("change")).select("day", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("before"))
    return within.join(days, "day").select("minute_start", (F.col("before") + F.col("so_far")).alias("trips_under_way"))


def daily_taxis_needed(fact: DataFrame) -> DataFrame:
    """The fewest taxis that each zone must hold at the start of each day so that no passenger waits.

    Within a day taxis move with passengers only. The need is the most by which
    pickups ever exceed drop-offs. Pickups and drop-offs of one second are netted
    first: a taxi can serve a passenger as it arrives, and a zone's day has
    no more than 86,400 rows to run through.
    """
    move = lambda time, zone, pickups, dropoffs: F.struct(
        F.to_date(time).alias("service_date"), F.col(zone).alias("zone"), F.col(time).alias("time"), F.lit(pickups).alias("pickup"), F.lit(dropoffs).alias("dropoff")
    )
    moves = fact.select(F.inline(F.array(move("pickup_time", "pickup_zone", 1, 0), move("dropoff_time", "dropoff_zone", 0, 1))))
    netted = moves.groupBy("service_date", "zone", "time").agg(F.sum("pickup").alias("pickup"), F.sum("dropoff").alias("dropoff"))
    so_far = Window.partitionBy("service_date", "zone").orderBy("time")
    short = netted.withColumn("short", F.sum(F.col("pickup") - F.col("dropoff")).over(so_far))
    # The greatest shortage, and of equal ones the first.
    worst = F.max(F.struct("short", (-F.unix_micros("time")).alias("early"), "time"))
    days = short.groupBy("service_date", "zone").agg(F.sum("pickup").alias("pickups"), F.sum("dropoff").alias("dropoffs"), worst.alias("worst"))
    needed = days.withColumn("taxis_needed", F.greatest("worst.short", F.lit(0)))
    return needed.select(
        "service_date", "zone", "pickups", "dropoffs", "taxis_needed", F.when(F.col("taxis_needed") > 0, F.col("worst.time")).alias("needed_by"),
        (F.col("taxis_needed") - F.col("pickups") + F.col("dropoffs")).alias("taxis_left"),
    )
