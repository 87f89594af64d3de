"""Demand compared with what is usual for the weekday and hour, and forecast from it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripcast.functions.trip_functions import hour_start
from tripcast.functions.weather_functions import weather_group, wind_band


def hours_between(first: dt.date, end: dt.date):
    """Every calendar hour (UTC) from ``first`` up to, not including, ``end``, as an array."""
    last = F.to_timestamp(F.lit(str(end))) - F.expr("INTERVAL 1 HOUR")
    return F.sequence(F.to_timestamp(F.lit(str(first))), last, F.expr("INTERVAL 1 HOUR"))


def weather_demand_effect(fact: DataFrame, latest: DataFrame, first: dt.date, end: dt.date) -> DataFrame:
    """Trips per weather group and wind band against those usual for the same hours.

    An hour's usual count is the mean of all hours from ``first`` to ``end`` with
    its weekday and hour of day, so a rainy rush hour is compared with other
    rush hours. Hours without trips count; hours without an observation are a
    group of their own. ``latest`` has one observation per hour.
    """
    trips = fact.groupBy(hour_start("pickup_time").alias("hour")).agg(F.count(F.lit(1)).alias("trips"))
    weather = latest.select(
        F.col("weather_hour").alias("hour"),
        weather_group("weather_condition").alias("weather_group"),
        wind_band("wind_speed").alias("wind_band"),
    )
    same_hour = Window.partitionBy(F.dayofweek("hour"), F.hour("hour"))
    hours = fact.sparkSession.range(1).select(F.explode(hours_between(first, end)).alias("hour"))
    counted = hours.join(trips, "hour", "left").join(weather, "hour", "left").fillna(0, ["trips"])
    grouped = counted.withColumn("usual", F.avg("trips").over(same_hour)).groupBy("weather_group", "wind_band").agg(
        F.count(F.lit(1)).alias("hours"), F.sum("trips").alias("trip_count"), F.sum("usual").alias("expected_trips")
    )
    return grouped.withColumn("demand_index", F.try_divide("trip_count", "expected_trips"))


def zone_demand_forecast(fact: DataFrame, first: dt.date, split: dt.date, end: dt.date, trust: float = 10.0) -> DataFrame:
    """Forecast pickups per zone and hour from ``split`` to ``end``, beside the trips that came.

    Learns from trips picked up from ``first`` up to ``split`` only. A zone's trips
    at an hour of day are drawn towards its share of the city's trips at that
    hour, as far as ``trust`` trips would, so that quiet zones follow the city
    and busy ones themselves. The city's weekday pattern scales the result.
    """
    midnight = lambda day: F.to_timestamp(F.lit(str(day)))
    days = (split - first).days
    learnt = fact.filter((F.col("pickup_time") >= midnight(first)) & (F.col("pickup_time") < midnight(split))).select(
        "pickup_zone", F.hour("pickup_time").alias("hour"), F.dayofweek("pickup_time").alias("weekday")
    )
    count = lambda name, *keys: learnt.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
    calendar = fact.sparkSession.range(1).select(F.explode(hours_between(first, split)).alias("at"))
    weekdays = calendar.groupBy(F.dayofweek("at").alias("weekday"), F.hour("at").alias("hour")).agg(F.count(F.lit(1)).alias("times"))
    # City tables have a row per hour of the day or week, so they are broadcast.
    by_hour = count("city_hour", "hour").withColumn("city_all", F.sum("city_hour").over(Window.partitionBy()))
    pattern = weekdays.join(by_hour, "hour").join(count("city_weekday", "weekday", "hour"), ["weekday", "hour"], "left")
    grid = count("zone_all", "pickup_zone").withColumn("pickup_hour_start", F.explode(hours_between(split, end)))
    grid = grid.withColumn("hour", F.hour("pickup_hour_start")).withColumn("weekday", F.dayofweek("pickup_hour_start"))
    came = fact.groupBy("pickup_zone", hour_start("pickup_time").alias("pickup_hour_start")).agg(F.count(F.lit(1)).alias("trip_count"))
    known = (
        grid.join(count("zone_hour", "pickup_zone", "hour"), ["pickup_zone", "hour"], "left")
        .join(F.broadcast(pattern), ["weekday", "hour"], "left")
        .join(came, ["pickup_zone", "pickup_hour_start"], "left")
        .fillna(0)
    )
    share = F.col("zone_all") * F.try_divide("city_hour", "city_all")
    expected = share * (F.col("zone_hour") + trust) / (share + trust) / days
    usual = F.col("city_hour") * F.col("times") / days
    weekday_factor = (F.col("city_weekday") + trust) / (usual + trust)
    return known.select(
        "pickup_zone", "pickup_hour_start", "trip_count", F.coalesce(expected * weekday_factor, F.lit(0.0)).alias("predicted_trips")
    )
