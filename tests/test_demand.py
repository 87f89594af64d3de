"""Demand against the usual hour, and the zone forecast, checked with pandas."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tripcast.plans import inputs, jobs, trips as trip_plans


@pytest.fixture(scope="module")
def fact(spark, sf01):
    rows = trip_plans.fact_taxi_trips(inputs.trip_records(spark, sf01)).select("pickup_zone", "pickup_time").toPandas()
    return rows.assign(hour=rows["pickup_time"].dt.floor("h"))


def test_every_hour_counts_once_and_totals_agree(spark, sf01, fact):
    found = jobs.weather_demand_effect(spark, sf01).toPandas()
    month = fact[(fact["hour"] >= "2031-01-01") & (fact["hour"] < "2031-02-01")]
    assert found["hours"].sum() == 744 and found["trip_count"].sum() == len(month)
    assert found["expected_trips"].sum() == pytest.approx(len(month))
    assert not found.duplicated(["weather_group", "wind_band"]).any()


def test_forecast_beats_the_mean_of_the_hour(spark, sf01, fact):
    found = jobs.zone_demand_forecast(spark, sf01).toPandas()
    learnt = fact[(fact["hour"] >= "2031-01-01") & (fact["hour"] < "2031-01-25")]
    assert len(found) == 168 * learnt["pickup_zone"].nunique() and (found["predicted_trips"] >= 0).all()
    plain = (learnt.groupby(["pickup_zone", learnt["hour"].dt.hour]).size() / 24).to_dict()
    guess = [plain.get((z, h.hour), 0.0) for z, h in zip(found["pickup_zone"], found["pickup_hour_start"])]
    came = fact.groupby(["pickup_zone", "hour"]).size().to_dict()
    assert list(found["trip_count"]) == [came.get(k, 0) for k in zip(found["pickup_zone"], found["pickup_hour_start"])]
    assert ((found["predicted_trips"] - found["trip_count"]) ** 2).mean() < ((guess - found["trip_count"]) ** 2).mean()


def test_forecast_ignores_later_trips(spark, sf001):
    import datetime as dt

    from tripcast.plans.demand import zone_demand_forecast

    fact = trip_plans.fact_taxi_trips(inputs.trip_records(spark, sf001))
    forecast = lambda rows: {
        tuple(r)[:2]: r.predicted_trips
        for r in zone_demand_forecast(rows, dt.date(2031, 1, 1), dt.date(2031, 1, 25), dt.date(2031, 2, 1)).collect()
    }
    assert forecast(fact) == pytest.approx(forecast(fact.filter(F.col("pickup_time") < "2031-01-25")))
