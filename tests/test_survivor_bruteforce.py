"""The survivor rule against a brute-force Python version on random rows with
repeated keys, NULLs and NaNs."""

from __future__ import annotations

import math
import random
from decimal import ROUND_HALF_UP, Decimal

from tests.builders import trips
from tripcast.plans import trips as trip_plans

LABELS = {1: "Credit card", 2: "Cash", 3: "No charge", 4: "Dispute", 5: "Unknown", 6: "Voided trip"}
ORDER = ("total_amount", "tip_amount", "fare_amount", "trip_distance", "payment_type", "PULocationID", "DOLocationID")


def _rank(v):
    """Sort rank of a value: NULL lowest, NaN highest."""
    if v is None:
        return (0, 0.0)
    if isinstance(v, float) and math.isnan(v):
        return (2, 0.0)
    return (1, v)


def _tip_percent(tip, fare):
    if tip is None or fare is None or fare == 0:
        return None
    x = tip / fare * 100
    if math.isnan(x) or math.isinf(x):
        return x
    return float(Decimal(repr(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def _random_rows(seed: int, n: int):
    """Made-up trips for the test, with repeated keys, NULLs and NaNs."""
    rnd = random.Random(seed)
    amounts = [None, float("nan"), 0.0, -5.0, 10.0, 12.5, 12.5, 20.0]
    rows = []
    for _ in range(n):
        minute = rnd.randrange(6)
        rows.append((
            rnd.choice([1, 2]),
            f"2031-01-02 10:{minute:02d}:00",
            f"2031-01-02 10:{minute + rnd.choice([0, 5, 30]):02d}:00",
            rnd.choice([None, 1.0]),
            rnd.choice([None, float("nan"), 1.5, 2.0, 4.0, 7.0]),
            rnd.choice(amounts),
            rnd.choice(amounts),
            rnd.choice(amounts),
            rnd.choice([None, 0, 1, 2, 4, 6, 9]),
            rnd.choice([1, 132, 264]),
            rnd.choice([7, 265]),
        ))
    return rows


def test_fact_survivor_matches_brute_force(spark):
    rows = _random_rows(7, 400)
    df = trips(spark, rows)
    got = {}
    for r in trip_plans.fact_taxi_trips(df).collect():
        got[(r.VendorID, r.pickup_time.strftime("%H:%M"), r.dropoff_time.strftime("%H:%M"))] = (
            r.distance_bin, r.payment_type, r.tip_percent, r.pickup_zone, r.dropoff_zone)
    fields = ("VendorID", "pickup", "dropoff", "passenger_count", "trip_distance", "fare_amount", "tip_amount",
              "total_amount", "payment_type", "PULocationID", "DOLocationID")
    groups = {}
    for row in rows:
        d = dict(zip(fields, row))
        groups.setdefault((d["VendorID"], d["pickup"][-8:-3], d["dropoff"][-8:-3]), []).append(d)
    assert len(got) == len(groups)
    for key, members in groups.items():
        best = max(members, key=lambda d: tuple(_rank(d[c]) for c in ORDER))
        dist = best["trip_distance"]
        band = "0-2 km" if dist is not None and not math.isnan(dist) and dist <= 2 else (
            "2-5 km" if dist is not None and not math.isnan(dist) and dist <= 5 else ">5 km")
        expected = (band, LABELS.get(best["payment_type"]), _tip_percent(best["tip_amount"], best["fare_amount"]),
                    str(best["PULocationID"]), str(best["DOLocationID"]))
        actual = got[key]
        assert actual[:2] == expected[:2] and actual[3:] == expected[3:], (key, actual, expected)
        a, e = actual[2], expected[2]
        assert (a is None and e is None) or (a is not None and e is not None and (
            (math.isnan(a) and math.isnan(e)) or a == e)), (key, a, e)


def test_all_files_fact_has_each_key_once(spark, sf01):
    from pyspark.sql import functions as F

    from tripcast.plans import inputs
    from tripcast.sources.trips import read_trip_files

    both = read_trip_files(spark, [inputs.trip_file_path(sf01), inputs.resend_file_path(sf01)])
    fact = trip_plans.fact_taxi_trips(both)
    keys = both.select("VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime").distinct().count()
    assert fact.count() == keys
    assert fact.groupBy("VendorID", "pickup_time", "dropoff_time").count().filter(F.col("count") > 1).count() == 0


def test_hot_key_holding_a_third_of_rows(spark):
    from pyspark.sql import functions as F

    from tripcast.schemas import RAW_TRIP_SCHEMA

    # Made-up rows: one key repeated in many versions next to ordinary trips.
    def rows(vendor, shift_seconds):
        ids = spark.range(0, 30000)
        pickup = F.lit("2031-01-03 18:00:00").cast("timestamp_ntz") + F.make_interval(secs=shift_seconds)
        values = {
            "VendorID": F.lit(vendor).cast("long"),
            "tpep_pickup_datetime": pickup,
            "tpep_dropoff_datetime": pickup + F.make_interval(mins=F.lit(20)),
            "passenger_count": F.lit(1.0),
            "trip_distance": F.lit(3.0),
            "PULocationID": F.lit(132).cast("long"),
            "DOLocationID": F.lit(1).cast("long"),
            "payment_type": F.lit(1).cast("long"),
            "fare_amount": F.lit(20.0),
            "tip_amount": F.col("id") % 997 / 100,
            "total_amount": F.lit(20.0) + F.col("id") % 997 / 100,
        }
        return ids.select(*[values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in RAW_TRIP_SCHEMA.fields])

    hot = rows(1, F.lit(0))
    raw = hot.unionByName(rows(1, F.col("id") + 1)).unionByName(rows(2, F.col("id") + 1))
    fact = trip_plans.fact_taxi_trips(raw)
    assert fact.count() == 1 + 2 * 30000
    first = fact.filter((F.col("VendorID") == 1) & (F.col("pickup_time") == F.lit("2031-01-03 18:00:00").cast("timestamp")))
    got = first.collect()
    assert len(got) == 1 and got[0].tip_percent == round(9.96 / 20 * 100, 2)
