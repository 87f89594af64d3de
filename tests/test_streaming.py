"""Incremental weather ingest: resumes after a stop, takes each file once, equals the batch tables."""

from __future__ import annotations

import json
import os

from tests.builders import landed
from tripcast.plans import weather
from tripcast.schemas import LANDED_WEATHER_SCHEMA
from tripcast.streaming import weather_ingest
from tripcast.plans import inputs


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def _deliver(df, landing):
    df.coalesce(1).write.mode("append").parquet(landing)


def test_resume_and_late_files(spark, sf001, tmp_dir):
    files = inputs.weather_files(spark, sf001)
    landing, out, cp = f"{tmp_dir}/landing", f"{tmp_dir}/out", f"{tmp_dir}/cp"
    ordered = files.orderBy("landed_at", "file_name")
    n = files.count()
    _deliver(ordered.limit(n // 2), landing)
    weather_ingest.stream_weather_data(spark, landing, out, cp)
    first = spark.read.parquet(out).count()
    weather_ingest.stream_weather_data(spark, landing, out, cp)
    assert spark.read.parquet(out).count() == first
    rest = files.subtract(ordered.limit(n // 2))
    _deliver(rest, landing)
    weather_ingest.stream_weather_data(spark, landing, out, cp)
    streamed = weather_ingest.read_ingested(spark, out, weather.weather_data(files).schema)
    assert _rows(streamed) == _rows(weather.weather_data(files))


def test_dim_weather_stream_equals_batch(spark, sf001, tmp_dir):
    files = inputs.weather_files(spark, sf001)
    landing = f"{tmp_dir}/landing"
    files.repartition(3).write.parquet(landing)
    weather_ingest.stream_dim_weather(spark, landing, f"{tmp_dir}/out", f"{tmp_dir}/cp")
    streamed = spark.read.parquet(f"{tmp_dir}/out")
    assert _rows(streamed) == _rows(weather.dim_weather(files))


def test_json_landing_folder(spark, tmp_dir):
    landing = f"{tmp_dir}/landing"
    os.makedirs(landing)
    # Made-up documents for the test.
    docs = [{"dt": 1924971631 + 1200 * i, "main": {"temp": 1.5 + i, "humidity": 70, "pressure": 1020},
             "weather": [{"main": "Clear"}], "name": "Port Velar"} for i in range(3)]
    for i, d in enumerate(docs[:2]):
        with open(f"{landing}/weather_{i}.json", "w") as f:
            json.dump(d, f, indent=2)
    out, cp = f"{tmp_dir}/out", f"{tmp_dir}/cp"
    weather_ingest.stream_weather_data(spark, landing, out, cp, landing_format="json")
    assert spark.read.parquet(out).count() == 2
    with open(f"{landing}/weather_2.json", "w") as f:
        json.dump(docs[2], f)
    weather_ingest.stream_weather_data(spark, landing, out, cp, landing_format="json")
    temps = sorted(r.temperature for r in spark.read.parquet(out).collect())
    assert temps == [1.5, 2.5, 3.5]


def test_landing_rows_from_hand_built_files(spark, tmp_dir):
    # Made-up files for the test: one good, one empty, one cut off.
    files = landed(spark, ['{"dt": 1672567200, "weather": [{"main": "Clear"}]}', "", '{"dt": 5'])
    assert files.schema == LANDED_WEATHER_SCHEMA
    files.write.parquet(f"{tmp_dir}/landing")
    weather_ingest.stream_weather_data(spark, f"{tmp_dir}/landing", f"{tmp_dir}/out", f"{tmp_dir}/cp")
    rows = spark.read.parquet(f"{tmp_dir}/out").collect()
    assert len(rows) == 2 and sum(1 for r in rows if r.timestamp is None) == 1


def test_batch_json_landing_folder(spark, tmp_dir):
    from tripcast.sources.weather import read_landing_folder

    # A made-up landed file and an unrelated file for the test.
    with open(f"{tmp_dir}/weather_a.json", "w") as f:
        json.dump({"dt": 1672567200, "weather": [{"main": "Rain"}]}, f, indent=2)
    with open(f"{tmp_dir}/notes.txt", "w") as f:
        f.write("not a landed file")
    rows = weather.dim_weather(read_landing_folder(spark, tmp_dir), carry=("file_name",)).collect()
    assert [(r.file_name, r.weather_condition) for r in rows] == [("weather_a.json", "Rain")]


def test_bounded_micro_batches(spark, sf001, tmp_dir):
    files = inputs.weather_files(spark, sf001)
    landing = f"{tmp_dir}/landing"
    files.repartition(4).write.parquet(landing)
    query = weather_ingest.stream_weather_data(spark, landing, f"{tmp_dir}/out", f"{tmp_dir}/cp", max_files_per_trigger=1)
    assert len(query.recentProgress) >= 4
    assert _rows(spark.read.parquet(f"{tmp_dir}/out")) == _rows(weather.weather_data(files))


def test_latest_per_hour_survives_a_failed_merge(spark, sf001, tmp_dir):
    import pytest

    from tripcast.operators.warehouse import Warehouse

    class Failing(Warehouse):
        """Breaks off while the merged table is being written, as a lost cluster would."""

        def full_refresh(self, spec, df):
            return super().full_refresh(spec, df.selectExpr("* EXCEPT (observations)", "CAST(raise_error('stopped') AS BIGINT) AS observations"))

    files = inputs.weather_files(spark, sf001)
    landing, cp = f"{tmp_dir}/landing", f"{tmp_dir}/cp"
    ordered = files.orderBy("landed_at", "file_name")
    n = files.count()
    _deliver(ordered.limit(n // 2), landing)
    weather_ingest.stream_weather_latest_per_hour(spark, landing, Warehouse(spark, f"{tmp_dir}/wh"), cp)
    _deliver(files.subtract(ordered.limit(n // 2)), landing)
    with pytest.raises(Exception, match="stopped"):
        weather_ingest.stream_weather_latest_per_hour(spark, landing, Failing(spark, f"{tmp_dir}/wh"), cp)
    wh = Warehouse(spark, f"{tmp_dir}/wh")
    weather_ingest.stream_weather_latest_per_hour(spark, landing, wh, cp)
    assert _rows(wh.table("weather_latest_per_hour")) == _rows(weather.weather_latest_per_hour(files))


def test_latest_per_hour_stream_equals_batch(spark, sf001, tmp_dir):
    from tripcast.operators.warehouse import Warehouse

    files = inputs.weather_files(spark, sf001)
    landing, cp = f"{tmp_dir}/landing", f"{tmp_dir}/cp"
    ordered = files.orderBy("landed_at", "file_name")
    n = files.count()
    _deliver(ordered.limit(n // 2), landing)
    wh = Warehouse(spark, f"{tmp_dir}/wh")
    weather_ingest.stream_weather_latest_per_hour(spark, landing, wh, cp, max_files_per_trigger=1)
    _deliver(files.subtract(ordered.limit(n // 2)), landing)
    weather_ingest.stream_weather_latest_per_hour(spark, landing, wh, cp)
    weather_ingest.stream_weather_latest_per_hour(spark, landing, wh, cp)
    assert _rows(wh.table("weather_latest_per_hour")) == _rows(weather.weather_latest_per_hour(files))
