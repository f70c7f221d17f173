"""Incremental jobs over the fact feeds, with Structured Streaming.

Each job reads an extract folder as a file stream (new files are new
batches, in any order and any split), cleans rows with the batch cleaning
rules, and keeps its result current:

* exactly-once progress comes from the query's checkpoint, so a restart after
  a stop resumes where it left off without losing or double-counting rows;
* repeated and re-sent rows are removed with streaming deduplication, whose
  state lives in the state store (RocksDB when the session has no other
  choice configured), so late rows for any past period still update it;
* aggregated results are emitted in complete mode and written through
  ``TableStore``, so each micro-batch atomically replaces the stored result.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hrlens.functions.vocab import UNKNOWN_STAGE_ORDER
from hrlens.plans.clean import CleanTables, clean_applications, clean_employee_events, clean_stage_events
from hrlens.plans.employment import trusted
from hrlens.plans.recruiting import DEFAULT_START, funnel_counts, reached_stages, with_outcomes
from hrlens.sources.extracts import extract_path
from hrlens.sources.store import TableStore

STATE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_scalable_state(spark: SparkSession) -> None:
    """Keeps streaming state in RocksDB unless the session already chose a provider."""
    current = spark.conf.get(STATE_PROVIDER_CONF, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_PROVIDER_CONF, ROCKSDB_PROVIDER)


def read_feed(spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A file stream over one extract: a folder of Parquet files, or a single file.

    A single file is watched through its parent folder with a file-name
    filter, since a file stream always watches a folder.
    """
    path = extract_path(folder, name, "parquet")
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _write_result(store: TableStore, name: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        store.write(batch, name)

    return write


def _complete(df: DataFrame, store: TableStore, name: str, checkpoint: str):
    return (
        df.writeStream.outputMode("complete")
        .foreachBatch(_write_result(store, name))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def stream_stage_event_dedup(feed: DataFrame, table_path: str, null_id_path: str, checkpoint_root: str) -> DataFrame:
    """Appends each distinct stage event id once to a Parquet table; NULL-id rows go to a side table.

    Uses the exactly-once file sink: files of an interrupted batch are never
    listed in the sink's log, so readers never see them.
    """
    use_scalable_state(feed.sparkSession)
    clean = clean_stage_events(feed)
    unique = clean.where(F.col("stage_event_id").isNotNull()).dropDuplicates(["stage_event_id"])
    nulls = clean.where(F.col("stage_event_id").isNull())
    q1 = (
        unique.writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint_root}/unique")
        .trigger(availableNow=True)
        .start(table_path)
    )
    q2 = (
        nulls.writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint_root}/null_ids")
        .trigger(availableNow=True)
        .start(null_id_path)
    )
    _run(q1)
    _run(q2)
    return feed.sparkSession.read.parquet(table_path)


def null_id_rows(spark: SparkSession, null_id_path: str) -> DataFrame:
    """How many stage-event rows without an id the dedup stream has kept out so far, as one row."""
    kept_out = spark.read.schema("stage_event_id string").parquet(null_id_path)
    return kept_out.agg(F.count(F.lit(1)).alias("null_id_rows"))


def stream_employee_movements(feed: DataFrame, store: TableStore, name: str, checkpoint: str) -> DataFrame:
    """Running counts of distinct employee events per month and type."""
    use_scalable_state(feed.sparkSession)
    keys = ["event_id", "event_month", "event_type_clean"]
    clean = clean_employee_events(feed).where(
        F.col("event_id").isNotNull() & F.col("event_month").isNotNull() & F.col("event_type_clean").isNotNull()
    )
    counts = (
        clean.select(*keys)
        .dropDuplicates(keys)
        .groupBy("event_month", "event_type_clean")
        .agg(F.count(F.lit(1)).alias("events"))
    )
    _run(_complete(counts, store, name, checkpoint))
    return store.read(name)


def _distinct_counts(rows: DataFrame, group: list[str], kinds: dict) -> DataFrame:
    """Distinct counts of several id columns per group, maintained with one dedup state.

    Each row is split into one (group, kind, id) record per id column, so a
    single streaming dedup followed by a single count serves every measure.
    """
    records = rows.select(
        *group,
        F.explode(
            F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(col).alias("id")) for kind, col in kinds.items()])
        ).alias("r"),
    ).select(*group, "r.kind", "r.id")
    return (
        records.where(F.col("id").isNotNull())
        .dropDuplicates([*group, "kind", "id"])
        .groupBy(*group, "kind")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def stream_application_intake(feed: DataFrame, store: TableStore, name: str, checkpoint: str) -> DataFrame:
    """Daily applications and candidates per source, kept current as rows arrive."""
    use_scalable_state(feed.sparkSession)
    clean = clean_applications(feed).where(
        F.col("candidate_app_id").isNotNull() & F.col("application_date").isNotNull()
    )
    counts = _distinct_counts(
        clean, ["application_date", "source_clean"], {"applications": "candidate_app_id", "candidates": "candidate_id"}
    )
    _run(_complete(counts, store, name, checkpoint))
    stored = store.read(name)
    return stored.groupBy("application_date", "source_clean").agg(
        F.sum(F.when(F.col("kind") == "applications", F.col("n")).otherwise(0)).cast("long").alias("applications"),
        F.sum(F.when(F.col("kind") == "candidates", F.col("n")).otherwise(0)).cast("long").alias("candidates"),
    )


def stream_stalled_applications(
    feed: DataFrame, tables: CleanTables, activity_path: str, checkpoint: str, as_of: _dt.date, idle_limit: int
) -> DataFrame:
    """Applications in process that nobody has moved for more than ``idle_limit`` days before ``as_of``.

    The stream only adds the dates of stage events to a table; the list takes each
    application's latest. So the order, lateness and repetition of events don't matter, no
    state is kept, and the list can be drawn up for any date.
    """
    events = clean_stage_events(feed).select("candidate_app_id", "stage_date", "stage_order")
    query = events.where("stage_date is not null and candidate_app_id <> ''").writeStream.format("parquet")
    _run(query.option("checkpointLocation", checkpoint).trigger(availableNow=True).start(activity_path))
    seen = feed.sparkSession.read.schema(events.schema).parquet(activity_path).where(F.col("stage_date") <= F.lit(as_of))
    known_stage = F.when(F.col("stage_order") != UNKNOWN_STAGE_ORDER, F.col("stage_order"))
    seen = seen.groupBy("candidate_app_id").agg(F.max("stage_date").alias("moved"), F.max(known_stage).alias("furthest"))
    apps = trusted(tables, "clean_applications").where(F.col("final_outcome_clean") == "In Process")
    applied = F.when(F.col("application_date") <= F.lit(as_of), F.col("application_date"))
    apps = apps.select("candidate_app_id", "req_id", applied.alias("applied")).join(seen, "candidate_app_id", "left")
    apps = apps.withColumn("last_activity_date", F.greatest("applied", "moved"))
    idle = F.datediff(F.lit(as_of), "last_activity_date")
    return apps.where(idle > idle_limit).select(
        "candidate_app_id", "req_id", "last_activity_date", idle.alias("idle_days"), F.coalesce("furthest", F.lit(1)).alias("furthest_stage_order")
    )


def stream_funnel_stage_reach(
    feed: DataFrame,
    tables: CleanTables,
    store: TableStore,
    name: str,
    reached_path: str,
    checkpoint: str,
    start: _dt.date = DEFAULT_START,
) -> DataFrame:
    """The funnel-stage dataset kept current as stage events arrive.

    The stream adds each stage that an application newly reached to
    ``reached_path``; repeated and re-sent events add nothing. Applications are
    read once after it, not in every batch. An event that came before its
    application counts from the next run after the application has arrived.
    """
    use_scalable_state(feed.sparkSession)
    reached = reached_stages(clean_stage_events(feed), start)
    _run(reached.writeStream.format("parquet").option("checkpointLocation", checkpoint).trigger(availableNow=True).start(reached_path))
    stored = feed.sparkSession.read.schema(reached.schema).parquet(reached_path)
    store.write(funnel_counts(with_outcomes(stored, tables)), name)
    return store.read(name)
