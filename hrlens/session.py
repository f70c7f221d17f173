"""Session helpers: defaults for a new session and the shared storage folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on. Adaptive execution re-plans joins and shuffles
# from runtime sizes and splits skewed join partitions; dates are compared as
# calendar days, so the session time zone is pinned to UTC.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A hot key is split even where that costs one more shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

CHECKPOINT_CONF = "spark.checkpoint.dir"
WAREHOUSE_CONF = "spark.hrlens.warehouse"


def build_session(master: str | None = None, app_name: str = "hrlens", conf: dict | None = None) -> SparkSession:
    """Creates (or returns) a session with the library defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


# Private folders given to local sessions that name no checkpoint folder, per application.
_LOCAL_FALLBACK: dict[str, str] = {}


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    On a cluster this must be set (``spark.checkpoint.dir``) to a folder every
    executor can reach. Only a local session without one gets a fresh private
    folder, so single-machine runs and tests work out of the box.
    """
    sc = spark.sparkContext
    value = spark.conf.get(CHECKPOINT_CONF, None) or _LOCAL_FALLBACK.get(sc.applicationId)
    if not value:
        value = sc.getCheckpointDir()
    if not value:
        if not _is_local(spark):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
        value = tempfile.mkdtemp(prefix="hrlens-checkpoint-")
        _LOCAL_FALLBACK[sc.applicationId] = value
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(value)
    return value


def warehouse_dir(spark: SparkSession) -> str:
    """Root folder for stored tables: ``spark.hrlens.warehouse``, else under the checkpoint folder."""
    value = spark.conf.get(WAREHOUSE_CONF, None)
    if value:
        return value
    root = checkpoint_dir(spark).rstrip("/")
    return f"{root}/hrlens-tables" if "://" in root else os.path.join(root, "hrlens-tables")


def settle(df: DataFrame) -> DataFrame:
    """Writes ``df`` once to the shared checkpoint folder and reads it back.

    Neither a lost executor nor a second use of the result (a total, then a
    join) recomputes the plan that produced it, and later joins are planned by
    the size of the files. They are left to the folder's retention rule.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/settled-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Deals rows out by ``keys`` over all shuffle partitions, however small they are.

    Adaptive execution merges partitions by their compressed size. Columns that repeat
    a lot take many times that in memory, so a task that sorts or joins them would need
    gigabytes. Partitions asked for by number are not merged.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
