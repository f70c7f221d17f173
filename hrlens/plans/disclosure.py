"""Headcount tables that can be published without giving small groups away.

Hiding a small count isn't enough where it follows from a total and the counts beside it. In a
table with totals, every count belongs to one row and one column, so it joins two
points of a graph. A hidden count can be worked out exactly when no circle of
hidden counts runs through it. So each small count gets such a circle, with as few
others hidden as possible.
"""

from __future__ import annotations

import heapq
from collections import defaultdict

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hrlens.plans.clean import CleanTables
from hrlens.plans.employment import UNKNOWN, trusted, with_label

ALL = "All"
# Counts below this are never shown.
SMALLEST_SHOWN = 5

Cell = tuple[str, str]


def hidden_cells(counts: dict[Cell, int], smallest: int = SMALLEST_SHOWN) -> set[Cell]:
    """The cells of a table with totals to hide, so that no count below ``smallest`` can be worked out.

    ``counts`` holds the cells above 0 by row and column, totals under All. The total
    over everything is hidden only if it is small itself.
    """
    small = sorted(cell for cell, count in counts.items() if count < smallest)
    hidden = set(small)
    beside = defaultdict(list)
    for cell in sorted(counts):
        ends = (0, cell[0]), (1, cell[1])
        if cell != (ALL, ALL) or cell in hidden:
            beside[ends[0]].append((ends[1], cell))
            beside[ends[1]].append((ends[0], cell))
    for cell in small:
        hidden |= _way_around(cell, counts, beside, hidden)
    return hidden


def _way_around(cell: Cell, counts: dict[Cell, int], beside: dict, hidden: set[Cell]) -> set[Cell]:
    """The cells that close a circle with ``cell``: the fewest that aren't hidden yet, then the smallest."""
    start, goal = (0, cell[0]), (1, cell[1])
    waiting, done = [(0, 0, start, ())], set()
    while waiting:
        extra, people, point, way = heapq.heappop(waiting)
        if point == goal:
            return set(way)
        if point in done:
            continue
        done.add(point)
        for other, via in beside[point]:
            if via != cell and other not in done:
                shown = via not in hidden
                heapq.heappush(waiting, (extra + shown, people + shown * counts[via], other, (*way, via)))
    return set()


def public_headcount_release(t: CleanTables) -> DataFrame:
    """Monthly headcount per region and department with totals; counts are null where they or others need protection.

    Employees are counted by Spark. What to hide is decided month by month, on a
    table no larger than regions times departments.
    """
    people = trusted(t, "clean_employee_snapshots").where(F.col("is_active_flag") == 1).select("month_start", "location_id", "department_id")
    people = with_label(people, t.locations, "location_id", "region")
    people = people.withColumn("department", F.coalesce(F.col("department_id").cast("string"), F.lit(UNKNOWN)))
    cells = people.groupBy("month_start", "region", "department").agg(F.count(F.lit(1)).alias("headcount"))
    either = [F.explode(F.array(F.col(c), F.lit(ALL))).alias(c) for c in ("region", "department")]
    totals = cells.select("month_start", either[0], "department", "headcount").select("month_start", "region", either[1], "headcount")
    totals = totals.groupBy("month_start", "region", "department").agg(F.sum("headcount").alias("headcount"))

    def protect(month: pd.DataFrame) -> pd.DataFrame:
        keys = list(zip(month["region"], month["department"], strict=True))
        hidden = hidden_cells(dict(zip(keys, month["headcount"].tolist(), strict=True)))
        return month.assign(headcount=month["headcount"].astype("Int64").mask([key in hidden for key in keys]))

    return totals.groupBy("month_start").applyInPandas(protect, "month_start date, region string, department string, headcount bigint")
