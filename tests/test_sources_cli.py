"""Direct JSON readers, staging views and the command line."""

from __future__ import annotations

import json

from tripcast.__main__ import main
from tripcast.operators.warehouse import Warehouse
from tripcast.plans import inputs
from tripcast.schemas import FACT_TAXI_TRIPS, TAXI_DATA
from tripcast.sources.weather import read_json_documents, read_json_documents_inferred


def test_declared_json_reader(spark, tmp_dir):
    # Made-up files for the test; the second is cut off on purpose.
    with open(f"{tmp_dir}/weather_1.json", "w") as f:
        json.dump({"dt": 1672567200, "main": {"temp": 20.87, "feels_like": 20.1}, "name": "Port Velar"}, f, indent=2)
    with open(f"{tmp_dir}/weather_2.json", "w") as f:
        f.write('{"dt": 1672567200, "main": {')
    rows = read_json_documents(spark, f"{tmp_dir}/*.json").collect()
    assert len(rows) == 2
    good = [r for r in rows if r.dt is not None][0]
    assert good.main.temp == 20.87 and good.name == "Port Velar" and good.wind is None
    assert sum(1 for r in rows if all(v is None for v in r)) == 1
    inferred = read_json_documents_inferred(spark, f"{tmp_dir}/weather_1.json")
    assert "feels_like" in inferred.schema["main"].dataType.fieldNames()


def test_staging_views(spark, tmp_dir):
    wh = Warehouse(spark, tmp_dir)
    wh.ensure_all([TAXI_DATA, FACT_TAXI_TRIPS])
    assert sorted(wh.publish_staging_views()) == ["source_fact_taxi_trips", "source_taxi_data"]
    assert spark.sql(f"SELECT count(*) AS n FROM {wh.database}.source_fact_taxi_trips").first().n == 0


def test_cli_clean_trips(spark, sf001, tmp_dir, capsys):
    assert main(["clean-trips", "--input_path", inputs.trip_file_path(sf001), "--output_path", f"{tmp_dir}/out"]) == 0
    printed = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert printed["processed_rows"] == spark.read.parquet(f"{tmp_dir}/out").count() > 0


def test_shuffle_partitions_are_only_raised(spark, sf01):
    from tripcast.session import input_bytes, size_shuffles

    path = inputs.trip_file_path(sf01)
    assert input_bytes(spark, [path]) > 0
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        assert size_shuffles(spark, [path]) == int(before)
        assert size_shuffles(spark, [path], target_bytes=1024) > int(before)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
