"""Compare trips with their peers: unusual fares, and durations to expect."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcast.functions import trip_functions as tf
from tripcast.operators.dedup import keep_best_per_key
from tripcast.operators.quantiles import group_quantiles
from tripcast.plans.trips import FACT_SURVIVOR_ORDER, fact_survivors
from tripcast.schemas import FACT_SOURCE_COLUMNS, TRIP_KEY, TRIP_KEY_BY_TIME


def fact_key() -> list[Column]:
    """The trip key under its fact table names."""
    vendor, pickup, dropoff = TRIP_KEY
    return [F.col(vendor).cast("int").alias(vendor), tf.as_utc_timestamp(pickup).alias("pickup_time"), tf.as_utc_timestamp(dropoff).alias("dropoff_time")]


def unusual_fares(raw: DataFrame, reach: int = 3) -> DataFrame:
    """Trips whose fare lies more than ``reach`` quartile distances outside the middle half of their peers.

    Peers share the rate code and the whole number of distance units. Trips
    without a finite fare and distance are left out. Quartiles are exact, in cents.
    """
    trips = keep_best_per_key(raw.select(*FACT_SOURCE_COLUMNS, "RatecodeID"), TRIP_KEY_BY_TIME, (*FACT_SURVIVOR_ORDER, "RatecodeID"))
    finite = lambda c: F.abs(c) < float("inf")  # NaN is above infinity
    priced = trips.where(finite("fare_amount") & finite("trip_distance")).withColumn("units", F.floor("trip_distance"))
    priced = priced.withColumn("cents", F.round(F.col("fare_amount") * 100).cast("long"))
    peers = group_quantiles(priced, ["RatecodeID", "units"], "cents", {"q1": 25, "q2": 50, "q3": 75}, "peer_trips")
    peers = peers.select(F.col("RatecodeID").alias("peer_code"), F.col("units").alias("peer_units"), "q1", "q2", "q3", "peer_trips")
    same = F.col("RatecodeID").eqNullSafe(F.col("peer_code")) & (F.col("units") == F.col("peer_units"))
    far = reach * (F.col("q3") - F.col("q1"))
    odd = priced.join(peers, same).where((F.col("cents") < F.col("q1") - far) | (F.col("cents") > F.col("q3") + far))
    return odd.select(*fact_key(), "RatecodeID", "trip_distance", "fare_amount", (F.col("q2") / 100).alias("usual_fare"), "peer_trips")


def trip_duration_estimate(raw: DataFrame, first: dt.date, split: dt.date, end: dt.date) -> DataFrame:
    """Estimate the minutes of each trip picked up from ``split`` to ``end`` from the trips between ``first`` and ``split``.

    The estimate is the median duration of the most specific group of earlier
    trips that is large enough: same route and distance, same distance and hour
    of day, same distance, same route, all. Distances are alike within about a
    fifth. It uses nothing of the trip that is known only after its start.
    """
    midnight = lambda day: F.lit(str(day)).cast("timestamp")
    pickup, dropoff = tf.as_utc_timestamp(TRIP_KEY[1]), tf.as_utc_timestamp(TRIP_KEY[2])
    sound = (F.col("trip_distance") > 0) & (F.col("trip_distance") < float("inf"))
    trips = fact_survivors(raw).withColumns({
        "step": F.when(sound, F.round(5 * F.log(F.greatest("trip_distance", F.lit(0.1))))),
        "hour": F.hour(TRIP_KEY[1]),
        "seconds": F.unix_timestamp(TRIP_KEY[2]) - F.unix_timestamp(TRIP_KEY[1]),
    })
    learnt = trips.where((pickup >= midnight(first)) & (pickup < midnight(split)) & (dropoff >= midnight(first)) & (dropoff < midnight(split)))
    asked = trips.where((pickup >= midnight(split)) & (pickup < midnight(end)))
    route = ("PULocationID", "DOLocationID")
    levels = [((*route, "step"), 30), (("step", "hour"), 100), (("step",), 10), (route, 10), ((), 0)]
    found = []
    for i, (keys, least) in enumerate(levels):
        known = learnt.where(F.col("step").isNotNull()) if "step" in keys else learnt
        usual = group_quantiles(known, keys, "seconds", {f"usual{i}": 50}, "trips").where(F.col("trips") >= least).drop("trips")
        found.append(f"usual{i}")
        asked = asked.join(usual, list(keys), "left") if keys else asked.join(F.broadcast(usual), how="left")  # one row at most
    estimate = F.greatest(F.coalesce(*found, F.lit(0)), F.lit(0)) / 60.0
    return asked.select(*fact_key(), tf.trip_duration_minutes(*TRIP_KEY[1:]).alias("trip_duration"), estimate.alias("predicted_duration"))
