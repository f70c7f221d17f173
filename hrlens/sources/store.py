"""Stored tables that are replaced whole, or one part at a time.

Each write of a table goes to a fresh version folder
``<root>/<name>/data/<version>``. Once Spark has committed every task of
that write, a one-row record naming the version is appended to
``<root>/<name>/commits``. Readers take the latest version listed there, so a
replacement is atomic from their point of view: they see the previous table
or the new one, never a mix, and an interrupted write is never listed. A
rerun after a stop simply commits a newer version.

Older versions are left in place for the table owner's retention policy; the
library never deletes data it did not create in the same run.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

DATA_FOLDER = "data"
COMMIT_FOLDER = "commits"
# ``part_column`` and ``part`` are null for a version that replaces the whole table.
COMMIT_SCHEMA = "number bigint, version string, rows bigint, part_column string, part string"


class TableStore:
    """Named Parquet tables under one root folder, replaced atomically."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _commits(self, name: str) -> list[Row]:
        """One row per write of the table, oldest first."""
        try:
            commits = self.spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.table_path(name)}/{COMMIT_FOLDER}")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        # A few short records, which Spark would shuffle to sort them.
        return sorted(commits.collect(), key=lambda commit: (commit.number, commit.version))

    def exists(self, name: str) -> bool:
        return bool(self._commits(name))

    def write(self, df: DataFrame, name: str) -> int:
        """Writes ``df`` as the new content of ``name`` and returns its row count."""
        return self._add(df, name, None, None)

    def replace_part(self, df: DataFrame, name: str, column: str, value) -> int:
        """Writes ``df`` in place of the rows of ``name`` whose ``column`` is ``value``; no rows empty that part."""
        return self._add(df, name, column, str(value))

    def _add(self, df: DataFrame, name: str, column: str | None, part: str | None) -> int:
        """The rows are counted while they are written, so the data is computed once."""
        number = max((commit.number for commit in self._commits(name)), default=0) + 1
        version = f"{number:08d}-{uuid.uuid4().hex[:8]}"
        observation = Observation(f"write-{version}")
        observed = df.observe(observation, F.count(F.lit(1)).alias("rows"))
        observed.write.parquet(f"{self.table_path(name)}/{DATA_FOLDER}/{version}")
        rows = int(observation.get["rows"])
        record = self.spark.createDataFrame([(number, version, rows, column, part)], COMMIT_SCHEMA)
        record.coalesce(1).write.mode("append").parquet(f"{self.table_path(name)}/{COMMIT_FOLDER}")
        return rows

    def read(self, name: str) -> DataFrame:
        """The last whole version of the table, with the parts that were replaced since."""
        whole, parts = None, {}
        for commit in self._commits(name):
            if commit.part_column is None:
                whole, parts = commit, {}
            else:
                parts[commit.part_column, commit.part] = commit
        if whole is None and not parts:
            raise FileNotFoundError(f"table {name} has no committed version under {self.root}")
        frames = []
        if whole is not None:
            rows = self._version(name, whole)
            for column, part in parts:
                value = F.lit(part).cast(rows.schema[column].dataType)
                rows = rows.where(~F.col(column).eqNullSafe(value))
            frames.append(rows)
        return reduce(DataFrame.unionByName, [*frames, *(self._version(name, commit) for commit in parts.values())])

    def _version(self, name: str, commit: Row) -> DataFrame:
        return self.spark.read.parquet(f"{self.table_path(name)}/{DATA_FOLDER}/{commit.version}")
