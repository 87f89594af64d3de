"""Small hand-built inputs for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tripcast.schemas import LANDED_WEATHER_SCHEMA, RAW_TRIP_SCHEMA

TRIP_FIELDS = ("VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count", "trip_distance",
               "fare_amount", "tip_amount", "total_amount", "payment_type", "PULocationID", "DOLocationID")


def ts(text: str) -> dt.datetime:
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")


def trips(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Raw trip rows given as (vendor, pickup, dropoff, passengers, distance, fare, tip, total, payment[, pu, do])."""
    full = []
    for r in rows:
        r = list(r) + [None] * (len(TRIP_FIELDS) - len(r))
        values = dict(zip(TRIP_FIELDS, r))
        values["tpep_pickup_datetime"] = ts(values["tpep_pickup_datetime"])
        values["tpep_dropoff_datetime"] = ts(values["tpep_dropoff_datetime"])
        if values["PULocationID"] is None:
            values["PULocationID"] = 132
        if values["DOLocationID"] is None:
            values["DOLocationID"] = 1
        for k in ("passenger_count", "trip_distance", "fare_amount", "tip_amount", "total_amount"):
            if values[k] is not None:
                values[k] = float(values[k])
        full.append(tuple(values.get(f.name) for f in RAW_TRIP_SCHEMA.fields))
    return spark.createDataFrame(full, RAW_TRIP_SCHEMA)


def landed(spark: SparkSession, bodies: list[str], start: str = "2023-01-01 12:00:00") -> DataFrame:
    """Landed weather files, one per body, named and stamped in order."""
    t0 = ts(start).replace(tzinfo=dt.timezone.utc)
    rows = [
        (f"weather_{i:04d}.json", t0 + dt.timedelta(minutes=20 * i), b) for i, b in enumerate(bodies)
    ]
    return spark.createDataFrame(rows, LANDED_WEATHER_SCHEMA)
