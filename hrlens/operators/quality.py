"""Reusable data-quality operators.

Each operator takes any DataFrame and returns a small report DataFrame. They
fuse the measures of one table into a single aggregation pass where the
report allows, and use key-level pre-aggregation for relationship checks so
that a hot key never has to be shuffled row by row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType



def key_uniqueness(df: DataFrame, keys: Sequence[str], label: str) -> DataFrame:
    """Rows, distinct non-null keys and the difference; a composite key needs every part."""
    return df.agg(
        F.lit(label).alias("table_name"),
        F.count(F.lit(1)).alias("rows_total"),
        F.countDistinct(*keys).alias("distinct_keys"),
    ).select("table_name", "rows_total", "distinct_keys", (F.col("rows_total") - F.col("distinct_keys")).alias("duplicate_key_rows"))


def is_missing(df: DataFrame, column: str) -> Column:
    """NULL, or blank after trimming for text columns."""
    c = F.col(column)
    if isinstance(df.schema[column].dataType, StringType):
        return c.isNull() | (F.trim(c) == "")
    return c.isNull()


def missing_counts(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """One row per column with its count of missing values, measured in one pass."""
    counts = df.agg(*[F.count_if(is_missing(df, c)).alias(c) for c in columns])
    return long_format(counts, columns, "column_name", "missing_rows").select(
        F.lit(label).alias("table_name"), "column_name", "missing_rows"
    )


def long_format(one_row: DataFrame, columns: Sequence[str], name_col: str, value_col: str) -> DataFrame:
    """Turns a one-row report with one column per measure into one row per measure."""
    return one_row.unpivot([], list(columns), name_col, value_col)


def rule_counts(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Rows matching each rule, as (rule_name, violating_rows); one pass over ``df``."""
    counts = df.agg(*[F.count_if(cond).alias(name) for name, cond in rules.items()])
    return long_format(counts, list(rules), "rule_name", "violating_rows")


def value_frequency(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """Rows per value of each column, as text; NULL is its own value. One pass."""
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
    )
    return (
        df.select(pairs.alias("p"))
        .groupBy(F.col("p.column_name").alias("column_name"), F.col("p.value").alias("value"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(label).alias("table_name"), "column_name", "value", "row_count")
    )


def agreed_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row for each complete key whose rows are all equal; keys with different rows are left out.

    The lowest and the highest row of a key are equal only if all of them are.
    Both are found map-side, so a key repeated many times costs one row per task.
    """
    present = reduce(lambda a, b: a & b, [F.coalesce(F.col(c).cast("string"), F.lit("")) != "" for c in keys])
    row = F.struct(*df.columns)
    found = df.where(present).groupBy(*keys).agg(F.min(row).alias("low"), F.max(row).alias("high"))
    return found.where(F.col("low").eqNullSafe(F.col("high"))).select("low.*")


def key_counts(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Rows per key value (map-side combined, so a hot key costs one row per task)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def fk_coverage(
    child: DataFrame,
    parents: Mapping[str, tuple[DataFrame, str, str]],
    check_name: str,
) -> DataFrame:
    """Joined and unmatched row counts when ``child`` is left-joined to every parent at once.

    ``parents`` maps a parent name to ``(parent_df, child_key, parent_key)``.
    Each child row is repeated once per matching parent row, so duplicated
    parent keys inflate the counts exactly as the joins would; NULL keys never
    match. Child rows are first counted per key combination and parents per
    key, so the work is a join of counts, not of rows.
    """
    child_keys = [ck for _, ck, _ in parents.values()]
    grouped = key_counts(child, list(dict.fromkeys(child_keys)), "child_rows")
    mult_cols = []
    for name, (parent, ck, pk) in parents.items():
        counts = key_counts(parent.where(F.col(pk).isNotNull()), [pk], f"n_{name}").withColumnRenamed(pk, f"k_{name}")
        grouped = grouped.join(counts, grouped[ck] == counts[f"k_{name}"], "left").drop(f"k_{name}")
        mult_cols.append(name)
    mult = {n: F.coalesce(F.col(f"n_{n}"), F.lit(1)) for n in mult_cols}
    joined = F.col("child_rows")
    for n in mult_cols:
        joined = joined * mult[n]
    aggs = [F.sum(joined).alias("joined_rows")]
    for n in mult_cols:
        aggs.append(F.sum(F.when(F.col(f"n_{n}").isNull(), joined).otherwise(0)).alias(f"unmatched_{n}"))
    totals = grouped.agg(*aggs)
    return totals.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(check_name).alias("check_name"),
                        F.lit(n).alias("parent"),
                        F.coalesce(F.col("joined_rows"), F.lit(0)).cast("long").alias("joined_rows"),
                        F.coalesce(F.col(f"unmatched_{n}"), F.lit(0)).cast("long").alias("unmatched_rows"),
                    )
                    for n in mult_cols
                ]
            )
        ).alias("r")
    ).select("r.*")


def orphans(child: DataFrame, parent_keys: DataFrame, on: str) -> DataFrame:
    """Child rows whose key matches no parent key; NULL keys count as orphans."""
    keys = parent_keys.select(on).where(F.col(on).isNotNull())
    found = child.where(F.col(on).isNotNull()).join(keys, on, "left_anti")
    # Rows without a key are orphans by definition and never enter the shuffle.
    return found.select(*child.columns).unionByName(child.where(F.col(on).isNull()))


def first_rows(df: DataFrame, n: int) -> DataFrame:
    """The first ``n`` rows ordered by every column ascending, NULLs first.

    Planned as a per-partition top-n followed by a merge, never a full sort.
    """
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in df.columns]).limit(n)
