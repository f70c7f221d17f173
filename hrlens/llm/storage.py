"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from hrlens.session import checkpoint_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` once to the folder that all executors share and reads it back.

    The result no longer depends on what produced it: a lost executor, or a
    second use, costs a read of these files instead of the work behind them.
    The folder is left to the retention rule of the checkpoint folder.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
