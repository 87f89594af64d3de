"""Reports over the fact table, joined trips, the trip table and the raw files.

Each is one aggregation (partial aggregation before the shuffle); rankings
and shares are taken afterwards over the few aggregated groups.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripcast.functions import trip_functions as tf
from tripcast.functions.bands import duration_band_quarters, duration_band_tipping
from tripcast.functions.weather_functions import weather_group, wind_band
from tripcast.operators.checks import primary_key_violations
from tripcast.operators.ranking import top_k, with_share
from tripcast.plans.trips import fact_taxi_trips
from tripcast.schemas import TRIP_KEY

DURATION_PROBABILITIES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def _avg_tip():
    return F.avg("tip_percent").alias("avg_tip_percent")


def _count():
    return F.count(F.lit(1)).alias("trip_count")


def duration_distribution(fact: DataFrame) -> DataFrame:
    """Trips and share of all trips per duration band (<5, 5-15, 15-30, >=30 minutes)."""
    counts = fact.groupBy(duration_band_quarters(F.col("trip_duration")).alias("duration_band")).agg(_count())
    return with_share(counts, "trip_count")


def tip_by_duration(fact: DataFrame) -> DataFrame:
    """Mean tip percent per duration band (<10, 10-40, >40 minutes)."""
    return fact.groupBy(duration_band_tipping(F.col("trip_duration")).alias("duration_band")).agg(_count(), _avg_tip())


def busiest_pickup_hours(fact: DataFrame, k: int = 24) -> DataFrame:
    """Hours of the day by pickups, busiest first, earlier hour on ties."""
    counts = fact.groupBy("pickup_hour").agg(_count())
    return top_k(counts, [F.desc("trip_count"), F.asc("pickup_hour")], k)


def busiest_pickup_zones(fact: DataFrame, k: int = 10) -> DataFrame:
    """Top pickup zones by trips with their share of all trips; smaller zone number on ties."""
    counts = fact.groupBy("pickup_zone").agg(_count())
    shared = with_share(counts, "trip_count")
    ranked = top_k(shared, [F.desc("trip_count"), F.col("pickup_zone").cast("long").asc(), F.asc("pickup_zone")], k)
    return ranked.select("pickup_zone", "trip_count", "share", "position")


def tip_by_distance(fact: DataFrame) -> DataFrame:
    """Trips and mean tip percent per distance band."""
    return fact.groupBy("distance_bin").agg(_count(), _avg_tip())


def daily_trip_summary(fact: DataFrame) -> DataFrame:
    """Trips, mean duration and mean tip percent per pickup date (UTC)."""
    return fact.groupBy(F.to_date("pickup_time").alias("pickup_date")).agg(
        _count(), F.avg("trip_duration").alias("avg_trip_duration"), _avg_tip()
    )


def hour_of_week_demand(fact: DataFrame) -> DataFrame:
    """Trips and mean duration per weekday and hour of day."""
    return fact.groupBy("pickup_day_of_week", "pickup_hour").agg(
        _count(), F.avg("trip_duration").alias("avg_trip_duration")
    )


def zone_hourly_demand(fact: DataFrame) -> DataFrame:
    """Trips and mean tip percent per pickup zone and calendar hour."""
    return fact.groupBy("pickup_zone", tf.hour_start("pickup_time").alias("pickup_hour_start")).agg(
        _count(), _avg_tip()
    )


def zone_pair_flows(fact: DataFrame) -> DataFrame:
    """Trips, mean duration and mean tip percent per pickup and drop-off zone pair."""
    return fact.groupBy("pickup_zone", "dropoff_zone").agg(
        _count(), F.avg("trip_duration").alias("avg_trip_duration"), _avg_tip()
    )


def trip_duration_percentiles(fact: DataFrame, probabilities=DURATION_PROBABILITIES, accuracy: int = 10_000) -> DataFrame:
    """Approximate trip duration percentiles (relative rank error 1/accuracy)."""
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    values = fact.agg(F.percentile_approx("trip_duration", probs, accuracy).alias("values"))
    zipped = values.select(F.explode(F.arrays_zip(probs.alias("percentile"), F.col("values").alias("trip_duration"))).alias("z"))
    return zipped.select(F.col("z.percentile").alias("percentile"), F.col("z.trip_duration").alias("trip_duration"))


def _with_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows whose trip key is among ``keys``; NULL equals NULL."""
    named = keys.select(*[F.col(c).alias(f"__{c}") for c in TRIP_KEY])
    return rows.join(named, [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in TRIP_KEY], "left_semi")


def preview_fact_trips(raw: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` fact rows in key order.

    The ``n`` smallest keys are found first; only their rows are deduplicated.
    """
    first = raw.select(*TRIP_KEY).distinct().orderBy(*TRIP_KEY).limit(n)
    fact = fact_taxi_trips(_with_keys(raw, F.broadcast(first)))
    return fact.orderBy("VendorID", "pickup_time", "dropoff_time").limit(n)


def peak_hour_temperature(enriched: DataFrame) -> DataFrame:
    """Mean temperature in the busiest hour of the day of joined trips; ties all returned."""
    per_hour = enriched.groupBy(F.hour("pickup_time").alias("pickup_hour")).agg(
        _count(), F.avg("temperature").alias("avg_temperature")
    )
    ranked = per_hour.withColumn("__rank", F.rank().over(Window.orderBy(F.desc("trip_count"))))
    return ranked.filter(F.col("__rank") == 1).drop("__rank")


def trips_by_weather_and_wind(enriched: DataFrame) -> DataFrame:
    """Joined trips per weather group and wind band."""
    return enriched.groupBy(
        weather_group("weather_condition").alias("weather_group"), wind_band("wind_speed").alias("wind_band")
    ).agg(_count())


def behaviour_by_weather(enriched: DataFrame) -> DataFrame:
    """Trips, mean duration and mean tip percent per weather group."""
    return enriched.groupBy(weather_group("weather_condition").alias("weather_group")).agg(
        _count(), F.avg("trip_duration").alias("avg_trip_duration"), _avg_tip()
    )


def zone_weather_demand(enriched_latest: DataFrame) -> DataFrame:
    """Trips and mean tip percent per pickup zone and weather group, each trip counted once.

    Takes trips joined to the latest observation of their hour, so an hour
    with several observations does not count its trips several times.
    """
    return enriched_latest.groupBy(
        "pickup_zone", weather_group("weather_condition").alias("weather_group")
    ).agg(_count(), _avg_tip())


def tip_by_weather(enriched: DataFrame) -> DataFrame:
    """Mean tip percent per weather group."""
    return enriched.groupBy(weather_group("weather_condition").alias("weather_group")).agg(_avg_tip())


def tip_percent_percentiles_by_weather(enriched: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of tip percent per weather category."""
    tipped = enriched.filter(F.col("tip_percent").isNotNull())
    stats = tipped.groupBy("weather_category").agg(
        _count(),
        F.percentile_approx("tip_percent", F.array(F.lit(0.5), F.lit(0.9)), accuracy).alias("__p"),
    )
    return stats.select(
        "weather_category",
        "trip_count",
        F.get("__p", 0).alias("median_tip_percent"),
        F.get("__p", 1).alias("p90_tip_percent"),
    )


def high_value_trips_by_hour(taxi_data: DataFrame, min_total: float = 50) -> DataFrame:
    """Per hour of day: loaded trips charging more than ``min_total`` and the mean charge of all."""
    per_hour = taxi_data.groupBy(F.hour("tpep_pickup_datetime").alias("pickup_hour")).agg(
        F.count_if(F.col("total_amount") > min_total).alias("high_value_trips"),
        F.avg("total_amount").alias("avg_total_amount"),
    )
    return per_hour.orderBy(F.desc("high_value_trips"), F.asc("pickup_hour"))


def distance_tip_correlation(survivors: DataFrame) -> DataFrame:
    """Pearson correlation of distance and tip percent over deduplicated trips."""
    pairs = survivors.select(
        F.col("trip_distance").alias("x"), tf.tip_percent("tip_amount", "fare_amount").alias("y")
    ).filter(F.col("x").isNotNull() & F.col("y").isNotNull() & ~F.isnan("x") & ~F.isnan("y"))
    # Not the built-in correlation, which fails when a variable is constant.
    spread = F.stddev_pop("x") * F.stddev_pop("y")
    return pairs.agg(F.count(F.lit(1)).alias("pair_count"), F.try_divide(F.covar_pop("x", "y"), spread).alias("correlation"))


def trips_by_pickup_month(raw: DataFrame, file_month: dt.date) -> DataFrame:
    """Raw rows per pickup month, flagging the month the file covers."""
    month = F.trunc(F.to_date("tpep_pickup_datetime"), "month")
    counts = raw.groupBy(month.alias("pickup_month")).agg(_count())
    return counts.withColumn("in_file_month", F.coalesce(F.col("pickup_month") == F.lit(file_month), F.lit(False)))


def trip_key_violations(raw: DataFrame) -> DataFrame:
    """Trip keys that repeat or contain a NULL, with rows and distinct row versions.

    Counting the three key columns finds the keys; whole rows are compared for those alone.
    """
    versions = _with_keys(raw, primary_key_violations(raw, TRIP_KEY)).groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("__n"))
    return versions.groupBy(*TRIP_KEY).agg(
        F.sum("__n").cast("long").alias("row_count"), F.count(F.lit(1)).cast("long").alias("distinct_versions")
    )


def resend_diff(records: DataFrame, resends: DataFrame) -> DataFrame:
    """Each key of the re-delivery as ``new``, a plain ``repeat`` or ``changed``.

    Both files are unioned with a source flag and reduced by full-row version,
    then by key: two aggregations and partial aggregation keeps a key with many
    rows from landing whole in one task.
    """
    columns = [c for c in resends.columns if c in records.columns]
    # Only monthly rows of resent keys can differ from them.
    records = _with_keys(records, resends.select(*TRIP_KEY).distinct())
    tagged = records.select(*columns, F.lit(0).alias("__resend")).unionByName(
        resends.select(*columns, F.lit(1).alias("__resend"))
    )
    versions = tagged.groupBy(*columns).agg(
        F.sum("__resend").alias("__resend_rows"),
        F.max(1 - F.col("__resend")).alias("__in_records"),
    )
    per_key = versions.groupBy(*TRIP_KEY).agg(
        F.sum("__resend_rows").alias("resend_rows"),
        F.max("__in_records").alias("__key_in_records"),
        F.min(F.when(F.col("__resend_rows") > 0, F.col("__in_records"))).alias("__all_matched"),
    )
    status = (
        F.when(F.col("__key_in_records") == 0, "new")
        .when(F.col("__all_matched") == 1, "repeat")
        .otherwise("changed")
    )
    return per_key.filter(F.col("resend_rows") > 0).select(
        *TRIP_KEY, F.col("resend_rows").cast("long"), status.alias("status")
    )


def resend_corrections(records: DataFrame, resends: DataFrame) -> DataFrame:
    """For each changed key of the re-delivery, the columns it amends.

    A column is amended when a resent row holds a value in it (NULL and NaN
    included, 0 equal to -0) that no monthly row of the same key holds. A resent
    row can also mix values of several monthly rows; its key amends no column
    and has an empty text. Values are compared per (key, column, value) after
    unpivoting both files' rows of changed keys, so the work is aggregations
    only; the set of amended names per key is bounded by the number of columns.
    """
    columns = [c for c in resends.columns if c in records.columns]
    doubles = {c for c, kind in resends.dtypes if kind == "double"}
    changed = resend_diff(records, resends).filter("status = 'changed'")
    tagged = _with_keys(records, changed).select(*columns, F.lit(0).alias("__resend")).unionByName(
        _with_keys(resends, changed).select(*columns, F.lit(1).alias("__resend"))
    )

    def text(c: str):
        return (F.when(F.col(c) == 0, F.lit(0.0)).otherwise(F.col(c)) if c in doubles else F.col(c)).cast("string")

    cells = F.array(*[F.struct(F.lit(c).alias("column"), text(c).alias("value")) for c in columns if c not in TRIP_KEY])
    unpivoted = tagged.select(*TRIP_KEY, "__resend", F.explode(cells).alias("__cell")).select(
        *TRIP_KEY, "__resend", F.col("__cell.column").alias("column"), F.col("__cell.value").alias("value")
    )
    per_value = unpivoted.groupBy(*TRIP_KEY, "column", "value").agg(
        F.max("__resend").alias("__in_resend"), F.max(1 - F.col("__resend")).alias("__in_records")
    )
    amended = F.when((F.col("__in_resend") == 1) & (F.col("__in_records") == 0), F.col("column"))
    return per_value.groupBy(*TRIP_KEY).agg(F.array_join(F.array_sort(F.collect_set(amended)), ",").alias("changed_columns"))
