"""Join rows to the latest event at or before their time.

Time is cut into hours. An hour's events, at most one per second, travel as one
array beside the last event of any earlier hour, so each row finds its match by
an equality join on the hour. An hour that holds very many rows is split like any
other join key, which a window over time could not do.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripcast.functions.trip_functions import hour_start
from tripcast.operators.joins import DEFAULT_BROADCAST_ROWS, broadcast_if_bounded
from tripcast.session import shared_dir


def events_by_hour(rows: DataFrame, events: DataFrame, time: str, at: str, ties: Sequence[str]) -> DataFrame:
    """One row per hour of ``rows`` and ``events``: the hour's events and the last one before it.

    Carrying the last event forward needs one row per hour only, whatever the
    number of rows and events.
    """
    rest = [c for c in events.columns if c != at and c not in ties]
    event = F.struct(F.date_trunc("second", at).alias("second"), *(F.col(c) for c in (at, *ties, *rest)))
    latest = events.where(F.col(at).isNotNull()).groupBy(F.date_trunc("second", at).alias("__second")).agg(F.max(event).alias("event"))
    per_hour = latest.groupBy(hour_start("__second").alias("__hour")).agg(F.collect_list("event").alias("events"), F.max("event").alias("last"))
    hours = rows.select(hour_start(time).alias("__hour")).distinct().join(per_hour, "__hour", "full")
    before = Window.orderBy("__hour").rowsBetween(Window.unboundedPreceding, -1)
    return hours.where(F.col("__hour").isNotNull()).select("__hour", "events", F.last("last", ignorenulls=True).over(before).alias("carried"))


def join_as_of(rows: DataFrame, events: DataFrame, time: str, at: str, ties: Sequence[str] = (), broadcast_limit: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Add to each row the struct ``event``: the event with the greatest ``at`` not after ``time``, or NULL.

    ``at`` holds whole seconds. Events of one time are told apart by ``ties``, the
    greatest winning. Events without a time never match; the number of rows stays.
    """
    shared_dir(rows.sparkSession)  # where checkpoints go
    hours = events_by_hour(rows, events, time, at, ties).checkpoint()
    hours = broadcast_if_bounded(hours, hours.count(), broadcast_limit)
    joined = rows.withColumn("__hour", hour_start(time)).join(hours, "__hour", "left")
    within = F.array_max(F.filter("events", lambda e: e["second"] <= F.col(time)))
    return joined.select(*rows.columns, F.coalesce(within, "carried").alias("event"))
