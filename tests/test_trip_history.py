"""The stored history of taxi_data, read as of each delivery."""

from __future__ import annotations

import pytest

from tripcast.operators.warehouse import Warehouse
from tripcast.plans import inputs, jobs, trips
from tripcast.plans.history import add_delivery, as_of_delivery
from tripcast.schemas import TAXI_DATA_HISTORY


def as_set(df) -> set:
    rows = [tuple(str(v + 0.0 if isinstance(v, float) else v) for v in r) for r in df.collect()]  # -0 is 0
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.fixture(scope="module")
def deliveries(spark, odd):
    return [trips.clean_trips(inputs.trip_records(spark, odd)), trips.clean_trips(inputs.trip_resends(spark, odd))]


def test_each_delivery_can_be_read_again(spark, odd, deliveries, tmp_dir):
    wh = Warehouse(spark, f"{tmp_dir}/wh")
    for number, batch in enumerate(deliveries, start=1):
        add_delivery(wh, batch, number)
    history = wh.table(TAXI_DATA_HISTORY.name)
    for number, job in ((1, jobs.load_taxi_data), (2, jobs.taxi_data_upsert)):
        assert as_set(as_of_delivery(history, number)) == as_set(job(spark, odd).drop("ingestion_timestamp"))


def test_the_latest_delivery_again_changes_nothing(spark, deliveries, tmp_dir):
    wh = Warehouse(spark, f"{tmp_dir}/wh")
    add_delivery(wh, deliveries[0], 1)
    add_delivery(wh, deliveries[1], 2)
    once = as_set(wh.table(TAXI_DATA_HISTORY.name))
    # Half of the delivery alone, as a failure between two partitions would leave it.
    add_delivery(wh, deliveries[1].where("day(pickup_date) % 2 = 0"), 2)
    add_delivery(wh, deliveries[1], 2)
    assert as_set(wh.table(TAXI_DATA_HISTORY.name)) == once
    add_delivery(wh, deliveries[1].limit(0), 3)
    assert as_set(wh.table(TAXI_DATA_HISTORY.name)) == once
