"""The keyed load rules against a dictionary model, over random sequences of batches."""

from __future__ import annotations

import random
import tempfile

from pyspark.sql import functions as F

from tripcast.operators.warehouse import Warehouse
from tripcast.schemas import TAXI_DATA

KEY = ("VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime")


def _batch(spark, rnd, batch_no):
    """A made-up batch of loaded trips for the test."""
    keys = rnd.sample(range(12), rnd.randrange(0, 6))
    rows = []
    for k in keys:
        day = 1 + k % 3
        rows.append((1 + k % 2, f"2031-01-0{day} 10:{k:02d}:00", f"2031-01-0{day} 10:{k + 30:02d}:00",
                     1, 1.0, 10.0, float(batch_no), 10.0 + batch_no, f"2031-01-0{day}"))
    df = spark.createDataFrame(rows, "VendorID int, p string, d string, passenger_count int, trip_distance double, "
                                     "fare_amount double, tip_amount double, total_amount double, pickup_date string")
    return df.select(
        "VendorID",
        F.col("p").cast("timestamp").alias("tpep_pickup_datetime"),
        F.col("d").cast("timestamp").alias("tpep_dropoff_datetime"),
        "passenger_count", "trip_distance", "fare_amount", "tip_amount", "total_amount",
        F.col("pickup_date").cast("date").alias("pickup_date"),
        F.lit(batch_no).cast("timestamp").alias("ingestion_timestamp"),
    ), rows


def _model_key(r):
    return (r[0], r[1], r[2])


def test_keyed_load_matches_model(spark):
    rnd = random.Random(11)
    for trial in range(3):
        wh = Warehouse(spark, tempfile.mkdtemp(prefix="tripcast-model-"))
        model: dict = {}
        for batch_no in range(1, 6):
            mode = rnd.choice(["reject", "skip", "upsert"])
            df, rows = _batch(spark, rnd, batch_no)
            report = wh.keyed_load(TAXI_DATA, df, mode)
            present = [r for r in rows if _model_key(r) in model]
            if mode == "reject" and present:
                assert report.status == "rejected" and report.clashing_keys == len(present)
            elif mode == "reject" or mode == "upsert":
                for r in rows:
                    model[_model_key(r)] = batch_no
            else:
                for r in rows:
                    model.setdefault(_model_key(r), batch_no)
            table = {
                (r.VendorID, r.tpep_pickup_datetime.strftime("%Y-%m-%d %H:%M:%S"),
                 r.tpep_dropoff_datetime.strftime("%Y-%m-%d %H:%M:%S")): int(r.tip_amount)
                for r in wh.table("taxi_data").collect()
            }
            assert table == model, (trial, batch_no, mode)
            assert wh.table("taxi_data").groupBy(*KEY).count().filter("count > 1").count() == 0
