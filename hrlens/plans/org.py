"""Reporting structure of the latest month: chain depth and subtree sizes.

The structure is taken from the active employees of the latest snapshot
month; each employee's manager is the smallest non-null manager id among its
rows, and a link counts only when that manager is itself active that month.
Joins of employees merge sorted rows, so no list of employees passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hrlens.operators.graph import hierarchy
from hrlens.plans.clean import CleanTables
from hrlens.plans.people import snapshot_bounds
from hrlens.session import settle


def manager_links(t: CleanTables) -> DataFrame:
    """(employee_id, manager_id, parent) for active employees of the latest month.

    ``parent`` is the manager when the manager is an active employee of that
    month, else NULL (the chain stops there).
    """
    _, last = snapshot_bounds(t)
    active = t.snapshots.where(
        (F.col("month_start") == last) & (F.col("is_active_flag") == 1) & F.col("employee_id").isNotNull()
    )
    links = active.groupBy("employee_id").agg(F.min("manager_id").alias("manager_id"))
    present = links.select(F.col("employee_id").alias("manager_id"), F.lit(True).alias("manager_present"))
    return settle(
        links.join(present.hint("merge"), "manager_id", "left").select(
            "employee_id", "manager_id", F.when(F.col("manager_present"), F.col("manager_id")).alias("parent")
        )
    )


def _standing(links: DataFrame) -> DataFrame:
    return hierarchy(links.select(F.col("employee_id").alias("node"), "parent")).withColumnRenamed("node", "employee_id")


def reporting_chain_depth(t: CleanTables) -> DataFrame:
    """Length of each active employee's management chain, its top, and loop detection."""
    links = manager_links(t)
    return links.join(_standing(links).hint("merge"), "employee_id").select(
        "employee_id",
        "manager_id",
        F.col("depth").cast("int").alias("depth"),
        F.col("top").alias("top_manager_id"),
        F.col("looped").cast("int").alias("in_cycle"),
    )


def org_subtree_headcount(t: CleanTables) -> DataFrame:
    """Direct and total (direct plus indirect) reports of every active employee."""
    links = manager_links(t)
    direct = links.where(F.col("parent").isNotNull()).groupBy(F.col("parent").alias("employee_id")).agg(F.count(F.lit(1)).alias("direct_reports"))
    return _standing(links).join(direct.hint("merge"), "employee_id", "left").select(
        "employee_id", F.coalesce("direct_reports", F.lit(0)).cast("long").alias("direct_reports"), F.col("below").alias("total_reports")
    )
