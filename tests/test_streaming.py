"""Streams over shuffled, split and re-sent input equal the batch results, across a restart."""

from __future__ import annotations

import os
import tempfile

import pytest
from compare import normalise
from conftest import folder
from helpers import tables_with
from pyspark.sql import functions as F

from hrlens import jobs
from hrlens.plans.recruiting import applications_with_region
from hrlens.sources.extracts import APPLICATIONS, EMPLOYEE_EVENTS, STAGE_EVENTS
from hrlens.sources.store import TableStore
from hrlens.streaming import feeds as S

PARTS = 6


def split_feed(spark, name: str, target: str) -> list[str]:
    """Writes an extract as PARTS files in shuffled order, the last one re-sending a slice of rows."""
    raw = spark.read.parquet(os.path.join(folder("sf0.01"), f"{name}.parquet"))
    shuffled = raw.withColumn("__part", F.pmod(F.xxhash64(*raw.columns), F.lit(PARTS - 1)))
    staging = tempfile.mkdtemp(prefix="feed-parts-")
    files = []
    for part in range(PARTS - 1):
        path = os.path.join(staging, f"part-{part}")
        shuffled.where(F.col("__part") == part).drop("__part").coalesce(1).write.parquet(path)
        files.append(path)
    resend = os.path.join(staging, "resend")
    shuffled.where(F.col("__part") == 0).drop("__part").limit(500).coalesce(1).write.parquet(resend)
    files.append(resend)
    os.makedirs(target, exist_ok=True)
    return files


def publish(files: list[str], target: str) -> None:
    """Moves part files into the watched folder, as an upstream system would drop them."""
    for i, src in enumerate(files):
        for f in os.listdir(src):
            if f.endswith(".parquet"):
                os.replace(os.path.join(src, f), os.path.join(target, f"{os.path.basename(src)}-{i}.parquet"))


def run_in_two_halves(spark, name, files, run):
    root = tempfile.mkdtemp(prefix="feed-")
    watched = os.path.join(root, f"{name}.parquet")
    os.makedirs(watched)
    publish(files[: len(files) // 2], watched)
    run(S.read_feed(spark, root, name, files_per_batch=1), root)
    publish(files[len(files) // 2 :], watched)
    return run(S.read_feed(spark, root, name, files_per_batch=1), root)


def test_stage_event_dedup(spark):
    files = split_feed(spark, STAGE_EVENTS, tempfile.mkdtemp())
    result = run_in_two_halves(
        spark,
        STAGE_EVENTS,
        files,
        lambda feed, root: S.stream_stage_event_dedup(feed, f"{root}/table", f"{root}/nulls", f"{root}/ck"),
    )
    ids = [r.stage_event_id for r in result.select("stage_event_id").collect()]
    expected = jobs.clean_stage_events(spark, folder("sf0.01")).where("stage_event_id is not null")
    assert len(ids) == len(set(ids)) == expected.select("stage_event_id").distinct().count()


def test_employee_movements(spark):
    files = split_feed(spark, EMPLOYEE_EVENTS, tempfile.mkdtemp())
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    result = run_in_two_halves(
        spark, EMPLOYEE_EVENTS, files, lambda feed, root: S.stream_employee_movements(feed, store, "moves", f"{root}/ck")
    )
    expected = (
        jobs.clean_employee_events(spark, folder("sf0.01"))
        .where("event_id is not null and event_month is not null and event_type_clean is not null")
        .groupBy("event_month", "event_type_clean")
        .agg(F.countDistinct("event_id").alias("events"))
    )
    assert normalise(result.collect()) == normalise(expected.select(*result.columns).collect())


def test_application_intake(spark):
    files = split_feed(spark, APPLICATIONS, tempfile.mkdtemp())
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    result = run_in_two_halves(
        spark, APPLICATIONS, files, lambda feed, root: S.stream_application_intake(feed, store, "intake", f"{root}/ck")
    )
    expected = (
        jobs.clean_applications(spark, folder("sf0.01"))
        .where("candidate_app_id is not null and application_date is not null")
        .groupBy("application_date", "source_clean")
        .agg(F.countDistinct("candidate_app_id").alias("applications"), F.countDistinct("candidate_id").alias("candidates"))
    )
    assert normalise(result.collect()) == normalise(expected.select(*result.columns).collect())


def test_funnel_stage_reach(spark):
    files = split_feed(spark, STAGE_EVENTS, tempfile.mkdtemp())
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    tables = jobs.tables(spark, folder("sf0.01"))
    result = run_in_two_halves(
        spark,
        STAGE_EVENTS,
        files,
        lambda feed, root: S.stream_funnel_stage_reach(feed, tables, store, "reach", f"{root}/reached", f"{root}/ck"),
    )
    expected = jobs.funnel_stages_region(spark, folder("sf0.01"))
    assert normalise(result.select(*expected.columns).collect()) == normalise(expected.collect())


def test_stage_events_may_come_before_their_application(spark):
    root = tempfile.mkdtemp(prefix="feed-")
    base = jobs.tables(spark, folder("sf0.01"))
    app = base.raw(APPLICATIONS).join(applications_with_region(base).select("candidate_app_id"), "candidate_app_id", "left_semi").orderBy("candidate_app_id").limit(1)
    # A made-up event of that application.
    event = [("S1", app.first().candidate_app_id, "applied", "2024-01-02", None)]
    schema = "stage_event_id string, candidate_app_id string, stage_name string, stage_date string, stage_status string"
    spark.createDataFrame(event, schema).write.parquet(f"{root}/{STAGE_EVENTS}.parquet")
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    for applications, counted in ((app.limit(0), []), (app, [1]), (app, [1])):
        tables = tables_with(base, **{APPLICATIONS: applications})
        found = S.stream_funnel_stage_reach(S.read_feed(spark, root, STAGE_EVENTS), tables, store, "reach", f"{root}/reached", f"{root}/ck")
        assert [row.candidate_apps for row in found.collect()] == counted


@pytest.mark.parametrize("name", ["stream_employee_movements", "stream_stage_event_dedup"])
def test_registered_streams_are_rerunnable(spark, name):
    first = getattr(jobs, name)(spark, folder("sf0.001")).collect()
    second = getattr(jobs, name)(spark, folder("sf0.001")).collect()
    assert normalise(first) == normalise(second)


def test_stage_events_without_an_id_are_counted_once_across_runs(spark):
    root = tempfile.mkdtemp(prefix="feed-")
    # Made-up events: two without an id in the first file, one in the second.
    schema = "stage_event_id string, candidate_app_id string, stage_name string, stage_date string, stage_status string"
    for ids, total in ((["S1", None, None], 2), (["S1", "S2", None], 3), ([], 3)):
        events = [(i, "A1", "applied", "2024-01-02", None) for i in ids]
        if events:
            spark.createDataFrame(events, schema).coalesce(1).write.mode("append").parquet(f"{root}/{STAGE_EVENTS}.parquet")
        unique = jobs.stream_stage_event_dedup(spark, root)
        assert jobs._store(spark, root).read(jobs.NULL_ID_COUNT).first().null_id_rows == total
    assert sorted(row.stage_event_id for row in unique.collect()) == ["S1", "S2"]
