"""New deliveries change stored tables exactly, questions only read, and streams catch up after a stop."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter

import pytest
from conftest import folder
from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import functions as F

from hrlens import jobs
from hrlens.plans import deliveries as D
from hrlens.plans import pipeline as PL
from hrlens.sources.extracts import read_extract
from hrlens.sources.store import TableStore
from hrlens.streaming import feeds as S


@pytest.fixture
def store(spark) -> TableStore:
    return TableStore(spark, tempfile.mkdtemp(prefix="store-"))


def rows_of(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def test_a_delivery_changes_only_what_differs(spark, store):
    old = spark.createDataFrame([("a", None), ("a", None), ("b", "1"), ("c", "2"), (None, "c")], "id string, x string")
    new = spark.createDataFrame([("c", None), ("a", None), ("b", "1"), ("b", "1"), ("b", "1"), (None, "c")], "id string, x string")
    store.write(old, "raw/t")
    apply = lambda: tuple(D.apply_delivery_changes(spark, {"t": new}.__getitem__, store, ("t",)).first())
    assert apply() == ("t", 5, 6, 3, 2)
    assert rows_of(store.read("raw/t")) == rows_of(new)
    assert rows_of(store.read("changes/t")) == Counter([("a", None, -1), ("c", "2", -1), ("c", None, 1), ("b", "1", 2)])
    versions = len(store._commits("raw/t"))
    assert apply() == ("t", 6, 6, 0, 0)
    assert len(store._commits("raw/t")) == versions
    assert tuple(D.apply_delivery_changes(spark, {"u": new}.__getitem__, store, ("u",)).first()) == ("u", 0, 6, 6, 0)


def test_rows_of_a_changed_table_are_counted_as_they_are_written(spark, store, monkeypatch):
    old = spark.createDataFrame([("a", None), ("b", "1"), (None, None)], "id string, x string")
    new = old.unionByName(old.where("id = 'b'"))
    store.write(old, "raw/t")
    counted = []
    count = type(old).count
    monkeypatch.setattr(type(old), "count", lambda df: counted.append(df.columns) or count(df))
    apply = lambda delivery: tuple(D.apply_delivery_changes(spark, {"t": delivery}.__getitem__, store, ("t",)).first())
    assert apply(new) == ("t", 3, 4, 1, 0) and not counted
    assert apply(new.limit(0)) == ("t", 4, 0, 0, 4) and not counted
    assert apply(new.limit(0)) == ("t", 0, 0, 0, 0)


def test_rows_without_changes_are_dropped_before_the_join(spark):
    rows = spark.range(200_000).select("id", F.xxhash64("id").alias("hash"))
    wanted = rows.where("id % 50 = 7").select("hash")
    near = D.probably_among(rows, wanted, "hash")
    assert near.columns == rows.columns
    assert near.where("id % 50 = 7").count() == 4_000
    # With eight bits for each hash that is looked for, an eighth of the others may remain.
    assert near.count() < 4_000 + 200_000 / 6
    assert D.probably_among(rows, wanted.limit(0), "hash").isEmpty()


def test_unreadable_deliveries_are_refused(spark, store):
    where = folder("odd")
    read = lambda name: read_extract(spark, where, name)
    earlier = spark.range(3)
    store.write(earlier, "raw/fct_candidates")
    for share in (0.0, 0.0, 1.0):
        report = {r.table_name: r for r in D.load_readable_extracts(spark, read, store, share).collect()}
        assert len(report) == 5
        for name, row in report.items():
            assert row.accepted == (row.unreadable_dates <= share * row.date_values)
            assert row.rows_read == read(name).count()
        refused = not report["fct_candidates"].accepted
        assert store.read("raw/fct_candidates").count() == (3 if refused else report["fct_candidates"].rows_read)
    assert refused is False and report["fct_candidates"].unreadable_dates > 0


def test_questions_only_read_published_datasets(spark, store):
    for name in PL.DISPLAY_ORDER:
        store.write(spark.createDataFrame([(name,)], "dataset string"), f"datasets/{name}")
    spark.range(1).createOrReplaceTempView("someone_elses_table")
    question = "WITH w AS (SELECT * FROM headcount_segments) SELECT dataset FROM w -- all of them\n;"
    assert PL.ask(store, question).first().dataset == "headcount_segments"
    with pytest.raises(AnalysisException):
        PL.ask(store, "SELECT * FROM someone_elses_table")
    with pytest.raises(AnalysisException):
        PL.ask(store, f"SELECT * FROM parquet.`{store.root}`")
    for statement in ("DROP VIEW headcount_segments", "CREATE TABLE copied AS SELECT 1", "INSERT INTO headcount_segments SELECT 'x'"):
        with pytest.raises(ParseException):
            PL.ask(store, statement)
    assert not spark.catalog.tableExists("copied")


def test_stalled_applications_after_any_split_of_the_feed(spark):
    where = folder("odd")
    tables, as_of = jobs.tables(spark, where), dt.date(2025, 12, 31)
    events = read_extract(spark, where, "fct_candidate_stage_events")
    root = tempfile.mkdtemp(prefix="feed-")
    parts = events.orderBy(F.hash("stage_event_id")).repartition(3).randomSplit([0.5, 0.5], 3)
    for part in (*parts, parts[0]):
        part.write.mode("append").parquet(f"{root}/fct_candidate_stage_events.parquet")
        feed = S.read_feed(spark, root, "fct_candidate_stage_events", files_per_batch=2)
        found = S.stream_stalled_applications(feed, tables, f"{root}/activity", f"{root}/checkpoint", as_of, 14).collect()
    moves: dict[str, list] = {}
    for row in tables.stages.where(F.col("stage_date") <= as_of).collect():
        moves.setdefault(row.candidate_app_id, []).append((row.stage_date, row.stage_order))
    expected = {}
    same: dict[str, set] = {}
    for row in tables.applications.where("candidate_app_id <> ''").collect():
        same.setdefault(row.candidate_app_id, set()).add(row)
    for key, versions in same.items():
        row = next(iter(versions))
        if len(versions) > 1 or row.final_outcome_clean != "In Process":
            continue
        own = moves.get(key, [])
        dates = [day for day, _ in own] + [row.application_date] * bool(row.application_date and row.application_date <= as_of)
        if dates and (as_of - max(dates)).days > 14:
            stages = [order for _, order in own if order != 99]
            expected[key] = (row.req_id, max(dates), (as_of - max(dates)).days, max(stages, default=1))
    assert expected
    assert {r.candidate_app_id: tuple(r)[1:] for r in found} == expected
