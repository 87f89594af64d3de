"""Joined trips and their summaries."""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripcast.functions.trip_functions import hour_start
from tripcast.operators.as_of import join_as_of
from tripcast.operators.joins import DEFAULT_BROADCAST_ROWS, WEATHER_COLUMNS, join_weather_by_hour


def trip_enriched(fact: DataFrame, dim: DataFrame, weather_row_bound: int | None = None,
                  broadcast_limit: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Every trip paired with every observation of its pickup hour; trips without weather kept."""
    weather = dim.withColumn("weather_hour", hour_start("timestamp"))
    return join_weather_by_hour(fact, weather, weather_row_bound, broadcast_limit=broadcast_limit)


def trip_enriched_latest_weather(fact: DataFrame, latest: DataFrame, weather_row_bound: int | None = None,
                                 broadcast_limit: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Every trip once, with the latest observation of its pickup hour."""
    return join_weather_by_hour(fact, latest, weather_row_bound, broadcast_limit=broadcast_limit)


def _trip_measures():
    return (
        F.count(F.lit(1)).alias("trip_count"),
        F.avg("trip_duration").alias("avg_trip_duration"),
        F.avg("tip_percent").alias("avg_tip_percent"),
    )


def trip_summary_per_hour(enriched: DataFrame) -> DataFrame:
    """Per calendar hour and weather category: trips, mean duration, mean tip percent.

    Rows are ordered by hour, then category, NULL last.
    """
    summary = enriched.groupBy(
        hour_start("pickup_time").alias("pickup_hour"), F.col("weather_category")
    ).agg(*_trip_measures())
    return summary.orderBy(F.asc_nulls_last("pickup_hour"), F.asc_nulls_last("weather_category"))


def trip_summary_per_hour_latest_weather(enriched_latest: DataFrame) -> DataFrame:
    """Per calendar hour, trips counted once and labelled by the hour's latest category."""
    summary = enriched_latest.groupBy(
        hour_start("pickup_time").alias("pickup_hour"), F.col("weather_category")
    ).agg(*_trip_measures())
    return summary.orderBy(F.asc_nulls_last("pickup_hour"))


def trip_cube(enriched_latest: DataFrame) -> DataFrame:
    """Trip totals by pickup date, zone and weather category, with every subtotal.

    ``all_dates``, ``all_zones`` and ``all_weather`` say which dimensions a row adds up;
    a NULL category without its mark means trips without weather. Trips are
    summed once to the finest level, and only its rows go into the subtotals.
    """
    finest = enriched_latest.groupBy(F.to_date("pickup_time").alias("pickup_date"), "pickup_zone", "weather_category").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("trip_duration").alias("minutes"), F.count("tip_percent").alias("tipped"), F.sum("tip_percent").alias("tips")
    )
    return finest.cube("pickup_date", "pickup_zone", "weather_category").agg(
        (F.grouping("pickup_date") == 1).alias("all_dates"),
        (F.grouping("pickup_zone") == 1).alias("all_zones"),
        (F.grouping("weather_category") == 1).alias("all_weather"),
        F.sum("trips").alias("trip_count"),
        F.try_divide(F.sum("minutes"), F.sum("trips")).alias("avg_trip_duration"),
        F.try_divide(F.sum("tips"), F.sum("tipped")).alias("avg_tip_percent"),
    )


def trip_weather_as_of_pickup(fact: DataFrame, observations: DataFrame) -> DataFrame:
    """Every trip once, with the weather last observed when it began.

    ``observations`` are rows of the weather dimension with ``landed_at`` and
    ``file_name``, which decide between observations of one time.
    """
    seen = observations.select("timestamp", "landed_at", "file_name", *WEATHER_COLUMNS)
    joined = join_as_of(fact, seen, "pickup_time", "timestamp", ties=("landed_at", "file_name"))
    age = F.unix_timestamp("pickup_time") - F.unix_timestamp("event.timestamp")
    return joined.select(
        *fact.columns, *(F.col(f"event.{c}") for c in WEATHER_COLUMNS), F.col("event.timestamp").alias("observed_at"), age.alias("weather_age_seconds")
    )


def tips_by_payment_type(enriched: DataFrame) -> DataFrame:
    """Per payment label, over rows with a tip percent: rows, summed and mean tip percent."""
    tipped = enriched.filter(F.col("tip_percent").isNotNull())
    return tipped.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.sum("tip_percent").alias("total_tip_percent"),
        F.avg("tip_percent").alias("avg_tip_percent"),
    )


def high_value_customers(enriched: DataFrame, min_trips: int = 10, min_avg_tip: float = 15) -> DataFrame:
    """Payment labels with more than ``min_trips`` tipped rows and a mean above ``min_avg_tip``."""
    groups = tips_by_payment_type(enriched)
    kept = groups.filter((F.col("trip_count") > min_trips) & (F.col("avg_tip_percent") > min_avg_tip))
    return kept.select(
        F.col("payment_type").alias("customer_type"), "trip_count", "total_tip_percent", "avg_tip_percent"
    )


def month_hours(spark: SparkSession, month_start: dt.date) -> DataFrame:
    """One row per hour start of a calendar month (UTC)."""
    days = calendar.monthrange(month_start.year, month_start.month)[1]
    start = int(dt.datetime(month_start.year, month_start.month, 1, tzinfo=dt.timezone.utc).timestamp())
    return spark.range(0, days * 24).select(F.timestamp_seconds(F.lit(start) + F.col("id") * 3600).alias("hour_start"))


def weather_hour_coverage(spark: SparkSession, fact: DataFrame, dim: DataFrame, month_start: dt.date) -> DataFrame:
    """Observations and trips for every hour of the month, hours without data included."""
    hours = month_hours(spark, month_start)
    days = calendar.monthrange(month_start.year, month_start.month)[1]
    lo = dt.datetime(month_start.year, month_start.month, 1)
    hi = lo + dt.timedelta(days=days)
    lo_ts = F.lit(lo.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")
    hi_ts = F.lit(hi.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")

    def per_hour(df: DataFrame, ts: str, name: str) -> DataFrame:
        in_month = df.filter((F.col(ts) >= lo_ts) & (F.col(ts) < hi_ts))
        return in_month.groupBy(hour_start(ts).alias("hour_start")).agg(F.count(F.lit(1)).alias(name))

    obs = per_hour(dim, "timestamp", "observation_count")
    trips = per_hour(fact, "pickup_time", "trip_count")
    out = hours.join(obs, "hour_start", "left").join(trips, "hour_start", "left")
    return out.select(
        "hour_start",
        F.coalesce("observation_count", F.lit(0)).cast("long").alias("observation_count"),
        F.coalesce("trip_count", F.lit(0)).cast("long").alias("trip_count"),
    ).orderBy("hour_start")


def weather_outages(coverage: DataFrame) -> DataFrame:
    """Runs of consecutive hours without any observation in an hourly coverage table.

    ``coverage`` has one row per hour of a period (``hour_start``,
    ``observation_count``, ``trip_count``), so the runs are found over a
    bounded spine of hours: an empty hour's position minus its rank among
    empty hours is constant within a run.
    """
    empty = coverage.filter(F.col("observation_count") == 0).withColumn(
        "__run", F.unix_seconds("hour_start") / 3600 - F.row_number().over(Window.orderBy("hour_start"))
    )
    runs = empty.groupBy("__run").agg(
        F.min("hour_start").alias("outage_start"),
        F.max("hour_start").alias("__last"),
        F.count(F.lit(1)).alias("hours"),
        F.sum("trip_count").alias("trips_without_weather"),
    )
    return runs.select(
        "outage_start",
        (F.col("__last") + F.expr("INTERVAL 1 HOUR")).alias("outage_end"),
        F.col("hours").cast("long"),
        F.col("trips_without_weather").cast("long"),
    ).orderBy("outage_start")
