"""The hourly trip-to-weather join.

Weather grows with the number of landed files, not with the trips: a month
holds a few thousand observations per city however many trips there are.
The join broadcasts the weather side only when a proven bound on its rows
(the number of landed files, each giving at most one observation) is under
the limit. Past the limit it falls back to a shuffle join, where adaptive
execution splits hours that hold too many trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.functions.trip_functions import hour_start

# Largest number of weather rows sent to every executor (about 100 bytes each,
# so at most about 100 MB); a month of one city's polls is a few thousand.
DEFAULT_BROADCAST_ROWS = 1_000_000

WEATHER_COLUMNS = ("temperature", "humidity", "weather_condition", "weather_category", "wind_speed")


def broadcast_if_bounded(df: DataFrame, row_bound: int | None, limit: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark the frame for broadcast when its proven row bound is within the limit."""
    if row_bound is not None and row_bound <= limit:
        return F.broadcast(df)
    return df


def join_weather_by_hour(
    trips: DataFrame,
    weather: DataFrame,
    weather_row_bound: int | None = None,
    hour_column: str = "weather_hour",
    broadcast_limit: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Left join trips to weather rows of the same calendar hour of ``pickup_time``.

    ``weather`` carries the hour start in ``hour_column`` and the weather columns.
    Trips with no match keep NULL weather columns; n matches give n rows. The
    output has the trip columns, the weather columns and ``matched_weather_hour``.
    """
    w = weather.filter(F.col(hour_column).isNotNull()).select(
        F.col(hour_column).alias("__w_hour"), *[F.col(c) for c in WEATHER_COLUMNS]
    )
    w = broadcast_if_bounded(w, weather_row_bound, broadcast_limit)
    t = trips.withColumn("__t_hour", hour_start("pickup_time"))
    joined = t.join(w, F.col("__t_hour") == F.col("__w_hour"), "left")
    return joined.select(
        *[F.col(c) for c in trips.columns],
        *[F.col(c) for c in WEATHER_COLUMNS],
        F.col("__w_hour").alias("matched_weather_hour"),
    )
