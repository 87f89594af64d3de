"""Warehouse loads: key rules, reruns, quarantine, partitioned output and the text export."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.builders import trips
from tripcast.operators.checks import DataCheckError
from tripcast.operators.warehouse import Warehouse
from tripcast.plans import exports, inputs, jobs, loads, weather, trips as trip_plans
from tripcast.plans.restatement import apply_late_trips
from tripcast.schemas import FACT_TAXI_TRIPS, TAXI_DATA, TRIP_KEY

# Made-up trips for the test: a monthly file and a late file sharing one key.
MONTHLY = [
    (1, "2031-01-05 10:00:00", "2031-01-05 10:10:00", 1, 1.0, 10, 1, 11, 1),
    (1, "2031-01-05 11:00:00", "2031-01-05 11:10:00", 2, 3.0, 20, 2, 22, 1),
]
LATE = [
    (1, "2031-01-05 11:00:00", "2031-01-05 11:10:00", 2, 3.0, 20, 5, 25, 1),
    (2, "2031-01-30 09:00:00", "2031-01-30 09:30:00", 1, 8.0, 40, 4, 44, 2),
]


def _load(spark, root, rows, on_conflict):
    wh = Warehouse(spark, root)
    report = loads.load_taxi_data(wh, trip_plans.clean_trips(trips(spark, rows)), on_conflict)
    return wh, report


def _content(wh):
    return sorted((r.VendorID, str(r.tpep_pickup_datetime), r.total_amount) for r in wh.table("taxi_data").collect())


def test_reject_leaves_table_unchanged(spark, tmp_dir):
    wh, first = _load(spark, tmp_dir, MONTHLY, "reject")
    assert first.status == "loaded" and first.rows_loaded == 2 and first.rows_read == 2
    before = wh.table("taxi_data").collect()
    report = loads.load_taxi_data(wh, trip_plans.clean_trips(trips(spark, LATE)), "reject")
    assert report.status == "rejected" and report.clashing_keys == 1
    assert sorted(map(tuple, wh.table("taxi_data").collect())) == sorted(map(tuple, before))


def test_skip_appends_new_keys_once(spark, tmp_dir):
    wh, _ = _load(spark, tmp_dir, MONTHLY, "reject")
    late = trip_plans.clean_trips(trips(spark, LATE))
    assert loads.load_taxi_data(wh, late, "skip").rows_loaded == 1
    assert loads.load_taxi_data(wh, late, "skip").rows_loaded == 0
    assert _content(wh) == [(1, "2031-01-05 10:00:00", 11.0), (1, "2031-01-05 11:00:00", 22.0), (2, "2031-01-30 09:00:00", 44.0)]


def test_upsert_replaces_and_adds(spark, tmp_dir):
    wh, _ = _load(spark, tmp_dir, MONTHLY, "reject")
    late = trip_plans.clean_trips(trips(spark, LATE))
    loads.load_taxi_data(wh, late, "upsert")
    expected = [(1, "2031-01-05 10:00:00", 11.0), (1, "2031-01-05 11:00:00", 25.0), (2, "2031-01-30 09:00:00", 44.0)]
    assert _content(wh) == expected
    loads.load_taxi_data(wh, late, "upsert")
    assert _content(wh) == expected


def test_empty_batch_is_skipped(spark, tmp_dir):
    wh, _ = _load(spark, tmp_dir, MONTHLY, "reject")
    empty = trip_plans.clean_trips(trips(spark, MONTHLY)).limit(0)
    assert loads.load_taxi_data(wh, empty, "reject").status == "skipped_empty"
    assert wh.table("taxi_data").count() == 2


def test_processed_folder_checks(spark, tmp_dir):
    raw = trips(spark, MONTHLY)
    with pytest.raises(DataCheckError, match="fare_amount, tip_amount"):
        loads.write_processed_trips(raw.drop("fare_amount", "tip_amount"), f"{tmp_dir}/p")
    with pytest.raises(DataCheckError, match="empty"):
        loads.write_processed_trips(raw.limit(0), f"{tmp_dir}/p")
    assert loads.write_processed_trips(raw, f"{tmp_dir}/p") == 2
    assert loads.write_processed_trips(raw.limit(1), f"{tmp_dir}/p") == 1
    assert loads.read_processed_trips(spark, f"{tmp_dir}/p").count() == 1
    assert loads.read_processed_trips(spark, f"{tmp_dir}/missing").count() == 0


def test_long_city_is_rejected(spark, tmp_dir):
    from tripcast.schemas import WEATHER_DATA

    wh = Warehouse(spark, tmp_dir)
    row = spark.createDataFrame([(None, 1.0, 2.0, 3.0, "x" * 51)], "timestamp timestamp, temperature double, humidity double, pressure double, city string")
    with pytest.raises(Exception, match="(?i)length|exceeds"):
        wh.full_refresh(WEATHER_DATA, row)
    wh.full_refresh(WEATHER_DATA, row.withColumn("city", F.lit("y" * 50)))
    assert wh.table("weather_data").count() == 1


def test_rejected_refresh_keeps_the_old_rows(spark, tmp_dir):
    from tripcast.schemas import WEATHER_DATA

    wh = Warehouse(spark, tmp_dir)
    row = spark.createDataFrame([(None, 1.0, 2.0, 3.0, "y")], "timestamp timestamp, temperature double, humidity double, pressure double, city string")
    wh.full_refresh(WEATHER_DATA, row)
    with pytest.raises(Exception, match="(?i)length|exceeds"):
        wh.full_refresh(WEATHER_DATA, row.withColumn("city", F.lit("x" * 51)))
    assert [r.city for r in wh.table("weather_data").collect()] == ["y"]
    reopened = Warehouse(spark, tmp_dir)
    reopened.ensure(WEATHER_DATA)
    assert [r.city for r in reopened.table("weather_data").collect()] == ["y"]


def test_null_key_is_refused(spark, tmp_dir):
    wh = Warehouse(spark, tmp_dir)
    batch = trip_plans.clean_trips(trips(spark, MONTHLY)).withColumn("VendorID", F.lit(None).cast("long"))
    with pytest.raises(DataCheckError, match="NULL key"):
        loads.load_taxi_data(wh, batch, "skip")
    with pytest.raises(DataCheckError, match="NULL key"):
        loads.build_fact_table(wh, trips(spark, MONTHLY).withColumn("VendorID", F.lit(None).cast("long")))


def test_relative_root_is_found_again(spark, sf001, tmp_dir):
    import os

    relative = os.path.relpath(f"{tmp_dir}/wh")
    counts = [
        loads.refresh_warehouse(spark, inputs.trip_file_path(sf001), inputs.weather_landing_path(sf001), relative)[1].row_counts
        for _ in range(2)
    ]
    assert counts[0] == counts[1]


def test_drop_removes_only_a_root_made_here(spark, tmp_dir):
    import os

    made, found = Warehouse(spark, f"{tmp_dir}/new"), Warehouse(spark, tmp_dir)
    for wh in (made, found):
        wh.ensure(TAXI_DATA)
        wh.drop()
        assert not spark.catalog.databaseExists(wh.database)
    assert not os.path.exists(f"{tmp_dir}/new") and os.path.exists(tmp_dir)


def test_refresh_from_a_folder_of_json_files(spark, sf001, tmp_dir):
    import os

    os.makedirs(f"{tmp_dir}/landing")
    for row in inputs.weather_files(spark, sf001).limit(300).collect():
        with open(f"{tmp_dir}/landing/{row.file_name}", "w", encoding="utf-8", newline="") as f:
            f.write(row.body)
    inputs.weather_files(spark, sf001).limit(300).write.parquet(f"{tmp_dir}/table")
    refresh = lambda path, kind: loads.refresh_warehouse(spark, inputs.trip_file_path(sf001), path, f"{tmp_dir}/warehouse-{kind}", weather_format=kind)
    (first, counts), (second, same) = refresh(f"{tmp_dir}/table", "table"), refresh(f"{tmp_dir}/landing", "json")
    assert counts.row_counts == same.row_counts
    for name in ("weather_data", "dim_weather", "trip_summary_per_hour"):
        assert sorted(map(tuple, first.table(name).collect()), key=str) == sorted(map(tuple, second.table(name).collect()), key=str)
    for name in ("fact_taxi_trips", "dim_weather"):
        assert spark.table(f"{second.database}.source_{name}").count() == same.row_counts[name]


def test_quarantine_counts_add_up(spark, sf01):
    wh = Warehouse(spark, jobs.new_run_dir(spark, "test_quarantine"))
    counts = loads.quarantine_rejected_trips(wh, inputs.trip_records(spark, sf01))
    assert counts["rows_read"] == inputs.trip_records(spark, sf01).count()
    assert counts["rows_clean"] == trip_plans.clean_trips(inputs.trip_records(spark, sf01)).count()


def test_partitioned_folder_law(spark, sf01):
    out = jobs.clean_trips_by_date(spark, sf01)
    clean = trip_plans.clean_trips(inputs.trip_records(spark, sf01))
    assert out.count() == clean.count()
    day = out.select(F.min("pickup_date")).first()[0]
    one = out.filter(F.col("pickup_date") == F.lit(day))
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, clean.filter(F.col("pickup_date") == F.lit(day)).collect()))
    assert "PartitionFilters: [isnotnull(pickup_date" in one._jdf.queryExecution().executedPlan().toString()


def test_partitioned_rerun_replaces_content(spark, tmp_dir):
    raw = trips(spark, MONTHLY + LATE)
    loads.write_processed_trips_by_date(raw, tmp_dir)
    loads.write_processed_trips_by_date(trips(spark, MONTHLY), tmp_dir)
    back = spark.read.parquet(tmp_dir)
    assert back.count() == 2 and back.select("pickup_date").distinct().count() == 1


def test_csv_export_round_trip(spark, sf001, tmp_dir):
    taxi = trip_plans.taxi_data_batch(trip_plans.clean_trips(inputs.trip_records(spark, sf001)))
    exports.write_taxi_data_csv(taxi, tmp_dir)
    schema = ",".join(f"`{c}` {t}" for c, t in TAXI_DATA.columns if c != "ingestion_timestamp")
    back = spark.read.schema(schema).option("timestampFormat", "yyyy-MM-dd HH:mm:ss").csv(tmp_dir)
    left = sorted(map(tuple, back.collect()), key=str)
    right = sorted(map(tuple, taxi.drop("ingestion_timestamp").collect()), key=str)
    assert left == right
    lines = exports.read_export_lines(spark, tmp_dir).collect()
    assert all('"' not in r.line and r.line.count(",") == 8 for r in lines)


def test_double_format_has_no_exponent(spark):
    df = spark.createDataFrame([(3.0,), (12.5,), (-7.25,), (1.5e7,), (0.0001,), (None,)], "x double")
    out = [r[0] for r in df.select(exports.format_field(F.col("x"), df.schema["x"].dataType)).collect()]
    assert out == ["3.0", "12.5", "-7.25", "15000000.0", "0.0001", ""]


def test_double_format_reads_back_to_the_same_value(spark):
    values = [1.2345678901234567e-05, 1e-19, -1e20, 1.5e-7, 123456789.125, 9.007199254740993e15, 5e-324, 1.7976931348623157e308, -0.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    out = [r[0] for r in df.select(exports.format_field(F.col("x"), df.schema["x"].dataType)).collect()]
    assert [float(t) for t in out] == values and not any("E" in t or t.endswith(".") for t in out)


def test_refresh_warehouse_rerun_is_stable(spark, sf001):
    root = jobs.new_run_dir(spark, "test_refresh")
    wh, first = loads.refresh_warehouse(spark, inputs.trip_file_path(sf001), inputs.weather_landing_path(sf001), root)
    snapshot = {t: sorted(map(tuple, wh.table(t).drop("ingestion_timestamp").collect()), key=str)
                for t in ("taxi_data", "fact_taxi_trips", "dim_weather", "trip_summary_per_hour")}
    wh2, second = loads.refresh_warehouse(spark, inputs.trip_file_path(sf001), inputs.weather_landing_path(sf001), root,
                                          database=wh.database)
    assert first.row_counts == second.row_counts
    assert second.taxi_data_load.rows_loaded == 0
    for t, rows in snapshot.items():
        assert sorted(map(tuple, wh2.table(t).drop("ingestion_timestamp").collect()), key=str) == rows
    keys = wh2.table("taxi_data").groupBy(*TRIP_KEY).count().filter("count > 1").count()
    assert keys == 0


def test_csv_export_matches_python_formatting(spark, sf01):
    taxi = trip_plans.taxi_data_batch(trip_plans.clean_trips(inputs.trip_records(spark, sf01)))
    lines = {r.line for r in exports.export_lines(taxi).collect()}

    def field(v):
        if v is None:
            return ""
        if isinstance(v, float):
            return repr(v)
        if hasattr(v, "hour"):
            return v.strftime("%Y-%m-%d %H:%M:%S")
        if hasattr(v, "isoformat"):
            return v.isoformat()
        return str(v)

    expected = {",".join(field(getattr(r, c)) for c in exports.EXPORT_COLUMNS) for r in taxi.collect()}
    assert lines == expected


def test_full_refresh_replaces_every_partition_whatever_the_session_mode(spark, tmp_dir):
    wh = Warehouse(spark, tmp_dir)
    first = trip_plans.taxi_data_batch(trip_plans.clean_trips(trips(spark, MONTHLY + LATE)))
    wh.full_refresh(TAXI_DATA, first)
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        wh.full_refresh(TAXI_DATA, trip_plans.taxi_data_batch(trip_plans.clean_trips(trips(spark, MONTHLY))))
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert wh.table("taxi_data").count() == 2
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode") == "STATIC"


def test_late_file_applied_again_changes_nothing(spark, sf001, tmp_dir):
    raw, late = inputs.trip_records(spark, sf001), inputs.trip_resends(spark, sf001)
    wh = Warehouse(spark, f"{tmp_dir}/warehouse")
    loads.build_fact_table(wh, raw)
    loads.load_dim_weather(wh, inputs.weather_files(spark, sf001))
    loads.build_marts(wh)
    delivered = raw.unionByName(late)
    assert not apply_late_trips(wh, delivered, late).isEmpty()
    assert apply_late_trips(wh, delivered, late).isEmpty()
    stored, rebuilt = wh.table("fact_taxi_trips"), trip_plans.fact_taxi_trips(delivered)
    assert stored.count() == rebuilt.count() and stored.exceptAll(rebuilt).isEmpty()


def summary_warehouse(spark, source, root):
    wh = Warehouse(spark, root)
    loads.build_fact_table(wh, inputs.trip_records(spark, source))
    loads.load_dim_weather(wh, inputs.weather_files(spark, source))
    loads.build_marts(wh)
    return wh


def test_restatement_survives_a_failure_after_each_write(spark, sf001, tmp_dir, monkeypatch):
    late = inputs.trip_resends(spark, sf001)
    delivered = inputs.trip_records(spark, sf001).unionByName(late)
    content = lambda df: sorted(map(str, df.collect()))
    whole = content(apply_late_trips(summary_warehouse(spark, sf001, f"{tmp_dir}/whole"), delivered, late))
    wh = summary_warehouse(spark, sf001, f"{tmp_dir}/broken")
    refresh, written = wh.full_refresh, []

    def fail_after(spec, df):
        refresh(spec, df)
        written.append(spec.name)
        raise OSError(f"made to fail after {spec.name}")

    monkeypatch.setattr(wh, "full_refresh", fail_after)
    with pytest.raises(OSError):
        apply_late_trips(wh, delivered, late)
    monkeypatch.setattr(wh, "full_refresh", lambda spec, df: fail_after(spec, df) if spec.name == "trip_summary_per_hour" else refresh(spec, df))
    with pytest.raises(OSError):
        apply_late_trips(wh, delivered, late)
    monkeypatch.setattr(wh, "full_refresh", refresh)
    assert written == ["fact_taxi_trips", "trip_summary_per_hour"]
    assert content(apply_late_trips(wh, delivered, late)) == whole
    assert apply_late_trips(wh, delivered, late).isEmpty()


def test_tables_and_views_stay_readable_through_loads(spark, tmp_dir):
    fact = lambda rows: trip_plans.fact_taxi_trips(trips(spark, rows))
    wh = Warehouse(spark, f"{tmp_dir}/wh")
    wh.full_refresh(FACT_TAXI_TRIPS, fact(MONTHLY))
    wh.publish_staging_views([FACT_TAXI_TRIPS.name])
    view = f"{wh.database}.source_fact_taxi_trips"
    reader = wh.table(FACT_TAXI_TRIPS.name)
    wh.full_refresh(FACT_TAXI_TRIPS, fact(MONTHLY + LATE[1:]))
    assert reader.count() == 2  # planned before the refresh, run after it
    assert spark.table(view).count() == 3 and spark.newSession().table(view).count() == 3
    wh.keyed_load(FACT_TAXI_TRIPS, fact(LATE[:1]), on_conflict="upsert")
    assert spark.newSession().table(view).columns == reader.columns and spark.table(view).count() == 3
    again = Warehouse(spark, f"{tmp_dir}/wh")  # another catalog database over the same files
    again.ensure(FACT_TAXI_TRIPS)
    again.publish_staging_views()
    assert spark.table(f"{again.database}.source_fact_taxi_trips").count() == 3


def test_closing_a_month_ends_like_a_full_rebuild(spark, sf001):
    found = {r["relation"]: (r["provisional_rows"], r["final_rows"]) for r in jobs.close_month(spark, sf001).collect()}
    early = inputs.weather_files(spark, sf001).where("landed_at < timestamp'2031-02-01'")
    assert found["weather_data"] == (weather.weather_data(early).count(), jobs.weather_data(spark, sf001).count())
    assert found["taxi_data"] == (jobs.load_taxi_data(spark, sf001).count(), jobs.taxi_data_upsert(spark, sf001).count())
    assert found["fact_taxi_trips"][1] == jobs.fact_taxi_trips_all_files(spark, sf001).count()
    for name in ("fact_taxi_trips", "dim_weather"):
        assert found[f"source_{name}"] == found[name]
    assert len(found) == 9
