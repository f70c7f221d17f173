"""Naming DataFrames for SQL users.

Clean tables and datasets can be exposed to ``spark.sql`` under fixed names,
so analysts can query them directly; registering replaces any earlier view
of the same name for the session.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame


def register(df: DataFrame, name: str) -> DataFrame:
    """Makes ``df`` queryable as ``name`` in this session, replacing an earlier view."""
    df.createOrReplaceTempView(name)
    return df


def register_all(frames: Mapping[str, DataFrame]) -> list[str]:
    """Registers several frames under their keys; returns the names."""
    for name, df in frames.items():
        register(df, name)
    return list(frames)
