"""Hourly sums to which late trip files add what they change."""

from __future__ import annotations

import math

import pytest

from tests.builders import landed, trips
from tripcast.operators.checks import DataCheckError
from tripcast.operators.warehouse import Warehouse
from tripcast.plans.hourly_sums import add_delivery, hourly_summary
from tripcast.plans.weather import weather_latest_per_hour
from tripcast.schemas import HOURLY_TRIP_SUMS

FIRST = [
    (1, "2023-01-01 08:00:00", "2023-01-01 08:10:00", 1, 1, 10, 1, 11, 1),
    (1, "2023-01-01 08:30:00", "2023-01-01 08:50:00", 1, 1, 10, 3, 13, 1),
    (2, "2023-01-01 09:00:00", "2023-01-01 09:06:00", 1, 1, 10, 2, 12, 1),
    (2, "2023-01-01 10:00:00", "2023-01-01 10:06:00", 1, 1, 10, 2, 12, 1),
]
LATE = [
    (1, "2023-01-01 08:00:00", "2023-01-01 08:10:00", 1, 1, 10, 5, 15, 1),  # a higher tip
    (2, "2023-01-01 09:00:00", "2023-01-01 09:06:00", 1, 1, 10, 2, 12, 1),  # the same again
    (2, "2023-01-01 10:00:00", "2023-01-01 10:06:00", 1, 1, 10, 0, 10, 1),  # loses to the first one
    (2, "2023-01-01 11:00:00", "2023-01-01 11:06:00", 1, 1, 10, float("nan"), 12, 1),  # new
]


def stored(wh) -> set:
    return {tuple(map(str, r)) for r in wh.table(HOURLY_TRIP_SUMS.name).collect()}


def test_a_late_file_changes_only_the_hours_it_touches(spark, tmp_dir):
    wh = Warehouse(spark, f"{tmp_dir}/wh")
    first, late = trips(spark, FIRST), trips(spark, LATE)
    add_delivery(wh, first, 1)
    before = stored(wh)
    add_delivery(wh, late, 2, earlier=first)
    once = stored(wh)
    assert once - before == {
        ("2023-01-01 08:00:00", "2", "0", "0", "0", "0", "40.00", "0"),
        ("2023-01-01 11:00:00", "2", "1", "1", "360", "0", "0.00", "1"),
    }
    assert before <= once
    add_delivery(wh, late, 2, earlier=first)
    add_delivery(wh, first, 1)
    assert stored(wh) == once

    weather = weather_latest_per_hour(landed(spark, ['{"dt": 1672560000, "weather": [{"main": "Clear"}]}']))  # 08:00
    rows = {r.pickup_hour.hour: tuple(r)[1:] for r in hourly_summary(wh.table(HOURLY_TRIP_SUMS.name), weather).collect()}
    assert rows[8] == ("Clair", 2, 15.0, 40.0)
    assert rows[9] == rows[10] == (None, 1, 6.0, 20.0)
    assert rows[11][:3] == (None, 1, 6.0) and math.isnan(rows[11][3])


def test_empty_files_and_missing_keys(spark, tmp_dir):
    wh = Warehouse(spark, f"{tmp_dir}/wh")
    first = trips(spark, FIRST)
    add_delivery(wh, first.limit(0), 1)
    assert stored(wh) == set()
    add_delivery(wh, first, 1)
    before = stored(wh)
    add_delivery(wh, first.limit(0), 2, earlier=first)
    assert stored(wh) == before
    with pytest.raises(DataCheckError):
        add_delivery(wh, first.selectExpr("* EXCEPT (VendorID)", "CAST(NULL AS BIGINT) AS VendorID"), 2, earlier=first)
    assert stored(wh) == before
