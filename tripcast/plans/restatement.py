"""Apply a late trip file to a finished warehouse and say which published figures it changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.functions.trip_functions import hour_start
from tripcast.operators.checks import check_key_not_null
from tripcast.operators.warehouse import Warehouse
from tripcast.plans import loads, trips
from tripcast.schemas import FACT_KEY_BY_TIME, FACT_TAXI_TRIPS, TRIP_KEY, TRIP_KEY_BY_TIME, TRIP_SUMMARY_PER_HOUR
from tripcast.session import shared_dir

SUMMARY_KEY = ("pickup_hour", "weather_category")
FIGURES = ("trip_count", "avg_trip_duration", "avg_tip_percent")


def late_fact_rows(delivered: DataFrame, late: DataFrame) -> DataFrame:
    """The fact rows of the trips in ``late``, each chosen among all ``delivered`` rows of its key."""
    return trips.fact_taxi_trips(delivered.join(late.select(*TRIP_KEY_BY_TIME).distinct(), list(TRIP_KEY_BY_TIME), "left_semi"))


def restated_hours(fact: DataFrame, rows: DataFrame) -> DataFrame:
    """Pickup hours in which ``rows`` add a trip to ``fact`` or change the tip percent of one."""
    known = fact.select(*FACT_KEY_BY_TIME, F.col("tip_percent").alias("known_tip"), F.lit(True).alias("known"))
    changed = rows.join(known, list(FACT_KEY_BY_TIME), "left").where(F.col("known").isNull() | ~F.col("tip_percent").eqNullSafe(F.col("known_tip")))
    return changed.select(hour_start("pickup_time").alias("pickup_hour")).distinct()


def close_month(wh: Warehouse, delivered: DataFrame, late: DataFrame, landed: DataFrame) -> None:
    """Bring a provisional warehouse to its final state with the late trips and all landed weather files.

    ``delivered`` holds every raw trip row so far, those of ``late`` included. Each
    table changes over when its new rows are complete, so reports can go on
    reading tables and staging views. Doing it again leaves the same tables.
    """
    check_key_not_null(late, TRIP_KEY, "late trip file")
    loads.load_taxi_data(wh, trips.clean_trips(late), on_conflict="upsert")
    wh.keyed_load(FACT_TAXI_TRIPS, late_fact_rows(delivered, late), on_conflict="upsert")
    loads.build_marts(wh, loads.build_weather_tables(wh, landed)["dim_weather"])


def restatement_notes(wh: Warehouse, name: str) -> str:
    """The folder for what the load of late file ``name`` must remember: that of an unfinished load, or a new one."""
    attempt = 1
    while wh.is_written(f"{(folder := f'{wh.root}/_restated/{name}/{attempt:04d}')}/finished") or (
        wh.exists(folder) and not wh.is_written(f"{folder}/before")
    ):
        attempt += 1
    return folder


def apply_late_trips(wh: Warehouse, delivered: DataFrame, late: DataFrame, name: str = "late") -> DataFrame:
    """Bring the fact table and the marts up to date with ``late``; return the hourly figures it restates.

    ``delivered`` holds every raw trip row so far, those of ``late`` included:
    only trips that ``late`` names are chosen anew and replaced in the fact
    table. The result has one row per hour and weather category of the new
    summary in the restated hours, with its figures before and after; a row that
    is new had no trips before. Applying the same file again changes no table
    and returns no rows.

    The restated hours and the old summary are written under the file's ``name``
    before any table changes. If the load fails after that, the next call with
    this name goes on from them and still returns the whole answer.
    """
    check_key_not_null(late, TRIP_KEY, "late trip file")
    shared_dir(wh.spark)  # where checkpoints go
    rows = late_fact_rows(delivered, late).checkpoint()
    notes = restatement_notes(wh, name)
    if not wh.exists(notes):
        restated_hours(wh.table(FACT_TAXI_TRIPS.name), rows).write.parquet(f"{notes}/hours")
        wh.table(TRIP_SUMMARY_PER_HOUR.name).write.parquet(f"{notes}/before")
    wh.keyed_load(FACT_TAXI_TRIPS, rows, on_conflict="upsert")
    loads.build_marts(wh)
    before, hours = wh.spark.read.parquet(f"{notes}/before"), wh.spark.read.parquet(f"{notes}/hours")
    restated = restated_figures(before, wh.table(TRIP_SUMMARY_PER_HOUR.name), hours).checkpoint()
    hours.limit(0).write.parquet(f"{notes}/finished")
    return restated


def restated_figures(before: DataFrame, after: DataFrame, hours: DataFrame) -> DataFrame:
    """The rows of the summary ``after`` in ``hours``, beside their figures in ``before``."""
    old = before.select(*(F.col(c).alias(f"{c}_before") for c in (*SUMMARY_KEY, *FIGURES)))
    same = [F.col(c).eqNullSafe(F.col(f"{c}_before")) for c in SUMMARY_KEY]
    figures = [
        column
        for c in FIGURES
        for column in (
            F.coalesce(f"{c}_before", F.lit(0)).alias(f"{c}_before") if c == "trip_count" else F.col(f"{c}_before"),
            F.col(c).alias(f"{c}_after"),
        )
    ]
    return after.join(hours, "pickup_hour", "left_semi").join(old, same[0] & same[1], "left").select(*SUMMARY_KEY, *figures)
