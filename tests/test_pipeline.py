"""Stored pipeline: round trips, reruns and single-month replacement."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from compare import normalise
from conftest import folder
from pyspark.sql import functions as F

from hrlens import jobs
from hrlens.plans import pipeline as PL
from hrlens.session import settle
from hrlens.sources.extracts import SNAPSHOTS, read_extract
from hrlens.sources.store import TableStore

JAN, FEB = dt.date(2024, 1, 1), dt.date(2024, 2, 1)


def fresh_store(spark) -> TableStore:
    return TableStore(spark, tempfile.mkdtemp(prefix="store-"))


def reader(spark, where):
    return lambda name: read_extract(spark, where, name)


def test_refresh_stores_every_stage_and_reruns_identically(spark):
    where = folder("sf0.001")
    store = fresh_store(spark)
    first = PL.refresh_hr_reporting(spark, reader(spark, where), store).collect()
    assert [r.stage for r in first].count("raw") == 8 and len(first) == 23
    published = {name: normalise(PL.read_dataset(store, name).collect()) for name in PL.DISPLAY_ORDER}
    second = PL.refresh_hr_reporting(spark, reader(spark, where), store).collect()
    assert normalise(first) == normalise(second)
    assert PL.ask(store, "SELECT count(*) FROM workforce_monthly_region").first()[0] == len(published["workforce_monthly_region"])
    for name, rows in published.items():
        stored = PL.read_dataset(store, name)
        assert normalise(stored.collect()) == rows
        assert normalise(stored.drop("display_position").collect()) == normalise(getattr(jobs, name)(spark, where).collect())


def test_clean_layer_keeps_row_counts_and_matches_jobs(spark):
    where = folder("odd")
    store = fresh_store(spark)
    raw = {r.table_name: r.rows_written for r in PL.load_raw_extracts(spark, reader(spark, where), store).collect()}
    clean = PL.build_clean_layer(spark, PL.stored_raw(store), store).collect()
    for r in clean:
        extract, _ = PL.CLEANERS[r.table_name]
        assert r.rows_written == raw[extract]
        stored = store.read(f"{PL.CLEAN_AREA}/{r.table_name}")
        assert normalise(stored.collect()) == normalise(getattr(jobs, r.table_name)(spark, where).collect())


def test_csv_extracts_round_trip_as_text(spark):
    where = folder("sf0.001")
    csv_root = tempfile.mkdtemp(prefix="csv-")
    for name in ("dim_location", "fct_requisitions"):
        read_extract(spark, where, name).write.option("header", True).csv(os.path.join(csv_root, f"{name}.csv"))
    from_csv = read_extract(spark, csv_root, "fct_requisitions")
    assert all(t == "string" for _, t in from_csv.dtypes)
    regions = {r.region for r in read_extract(spark, csv_root, "dim_location").select("region").collect()}
    assert any(r is not None and r.strip().upper() == "NA" for r in regions)


def test_interrupted_write_is_never_read(spark):
    store = fresh_store(spark)
    store.write(spark.range(3).toDF("x"), "t")
    spark.range(100).toDF("x").write.parquet(f"{store.table_path('t')}/data/00000002-unfinished")
    assert store.read("t").count() == 3
    store.write(spark.range(5).toDF("x"), "t")
    assert store.read("t").count() == 5


def test_published_rows_are_numbered_in_display_order(spark):
    store = fresh_store(spark)
    published = spark.createDataFrame([(JAN, 1), (None, 5), (JAN, 9), (FEB, 7), (JAN, None)], "month_start date, active_headcount bigint")
    store.write(published.repartition(3), "datasets/headcount_segments")
    found = [tuple(row) for row in PL.read_dataset(store, "headcount_segments").collect()]
    assert found == [(1, None, 5), (2, JAN, None), (3, JAN, 9), (4, JAN, 1), (5, FEB, 7)]
    with pytest.raises(ValueError):
        PL.read_dataset(store, "salaries")


def test_rows_without_one_clear_key_are_set_apart(spark):
    table = spark.createDataFrame([("a", 1), ("a", 1), ("b", 1), ("b", 2), ("b", 2), ("", 3), (None, 3), ("c", None)], "id string, x int")
    found = {tuple(row) for row in PL.judged_rows(table, ["id"]).collect()}
    assert found == {
        ("a", 1, 2, None),
        ("b", 1, 1, "conflicting rows"),
        ("b", 2, 2, "conflicting rows"),
        ("", 3, 1, "missing key"),
        (None, 3, 1, "missing key"),
        ("c", None, 1, None),
    }


def test_few_shared_keys_never_shuffle_the_rows(spark):
    table = spark.range(1000).select(F.col("id").cast("string"), F.lit(1).alias("x")).union(spark.createDataFrame([("7", 2)], "id string, x int"))
    plan = PL.judged_rows(table, ["id"])._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_checks_read_tables_that_were_cleaned_once(spark):
    tables = jobs.tables_cleaned_once(spark, folder("sf0.001"))
    assert all("settled-" in file for file in tables.applications.inputFiles())
    assert tables.applications.inputFiles() == tables.table("clean_applications").inputFiles()
    assert tables.applications.exceptAll(jobs.clean_applications(spark, folder("sf0.001"))).isEmpty()


def test_deduplicated_tables_have_one_row_per_key(spark):
    store = fresh_store(spark)
    tables = jobs.tables(spark, folder("odd"))
    for row in PL.build_deduplicated_layer(spark, tables, store).collect():
        assert row.rows_read == row.repeated_rows + row.missing_key_rows + row.conflicting_rows + row.rows_kept
        assert row.rows_read == tables.table(row.table_name).count()
        kept = store.read(f"deduplicated/{row.table_name}")
        assert kept.select(PL.FACT_KEYS[row.table_name]).distinct().count() == kept.count() == row.rows_kept
        assert store.read(f"quarantine/{row.table_name}").count() == row.missing_key_rows + row.conflicting_rows


def test_deduplicated_tables_of_odd_rows(spark, monkeypatch):
    store = fresh_store(spark)
    settled = []
    monkeypatch.setattr(PL, "FACT_KEYS", {"clean_requisitions": ["req_id"], "clean_stage_events": ["stage_event_id"]})
    monkeypatch.setattr(PL, "settle", lambda df: settled.append(df.columns) or settle(df))
    rows = spark.createDataFrame([("a", 1), ("a", 1), ("b", 1), ("b", 2), ("b", 2), ("", 3), (None, 3), (None, 3), ("c", None)], "req_id string, x int")
    clean = {"clean_requisitions": rows, "clean_stage_events": rows.withColumnRenamed("req_id", "stage_event_id").limit(0)}
    found = PL.build_deduplicated_layer(spark, PL.CleanTables.from_clean(clean.__getitem__), store).collect()
    assert [tuple(row) for row in found] == [("clean_requisitions", 9, 3, 2, 2, 2), ("clean_stage_events", 0, 0, 0, 0, 0)]
    assert {tuple(row) for row in store.read("deduplicated/clean_requisitions").collect()} == {("a", 1), ("c", None)}
    assert store.read("quarantine/clean_requisitions").count() == 4
    # Whole rows are written once before they are stored.
    assert sum("x" in columns for columns in settled) == 2


def test_csv_values_survive_exactly(spark):
    # Made-up locations with everything that CSV can get wrong.
    rows = [(1, ' pad, "quoted" ', "line\nbreak", "", "NULL", "NA"), (2, None, "\r\n", "Zürich 🏔", '""', " "), (2, None, "\r\n", "Zürich 🏔", '""', " ")]
    schema = "location_id bigint, location_name string, city string, state_province string, country string, region string"
    root = tempfile.mkdtemp(prefix="csv-")
    made = spark.createDataFrame(rows, schema)
    made.write.csv(f"{root}/dim_location.csv", header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    read = read_extract(spark, f"file://{root}", "dim_location")
    assert read.dtypes == made.dtypes
    assert sorted(map(repr, read.collect())) == sorted(map(repr, made.collect()))


def test_csv_files_may_order_their_columns_differently(spark):
    root = tempfile.mkdtemp(prefix="csv orders-")
    rows = spark.createDataFrame([("R1", "Open"), ("R2", None)], "req_id string, req_status string")
    for frame in (rows, rows.select("req_status", "req_id")):
        frame.write.mode("append").csv(f"{root}/fct_requisitions.csv", header=True)
    found = read_extract(spark, root, "fct_requisitions").groupBy("req_id", "req_status").count().collect()
    assert {tuple(row) for row in found} == {("R1", "Open", 2), ("R2", None, 2)}
