"""Helpers to compare a Spark result with a DuckDB statement as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

from hrlens.sources.extracts import ALL_EXTRACTS

FLOAT_DIGITS = 9


def data_dir(scale: str) -> str:
    """Folder of the named scale under ``TEST_DATA_DIR`` (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, folder: str, clean: dict | None = None) -> tuple[list[str], list[tuple]]:
    """Runs ``sql`` over the extracts in ``folder`` and the ``clean`` tables (Arrow tables by name)."""
    con = duckdb.connect()
    for name, table in (clean or {}).items():
        con.register(name, table)
    for name in ALL_EXTRACTS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    rows = rel.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, FLOAT_DIGITS)
    if isinstance(v, dt.datetime):
        return v.date() if v.time() == dt.time() else v
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def diff(spark_df, sql: str, folder: str, clean: dict | None = None, limit: int = 5) -> str:
    """Empty string when equal; otherwise a short description of the difference."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(sql, folder, clean)
    if s_cols != d_cols:
        return f"columns differ: spark={s_cols} duckdb={d_cols}"
    a, b = normalise(s_rows), normalise(d_rows)
    if a == b:
        return ""
    only_spark = list((a - b).elements())[:limit]
    only_duck = list((b - a).elements())[:limit]
    return (
        f"rows spark={sum(a.values())} duckdb={sum(b.values())}\n"
        f"only in spark: {only_spark}\nonly in duckdb: {only_duck}"
    )
