"""Builders of small raw extracts for tests."""

from __future__ import annotations

from hrlens.plans.clean import CleanTables

SNAPSHOT_COLUMNS = [
    "month_start",
    "employee_id",
    "department_id",
    "location_id",
    "job_id",
    "employment_status",
    "fte",
    "hire_date",
    "termination_date",
    "termination_type",
    "manager_id",
    "tenure_months",
    "base_salary_usd",
]


def snapshot_rows(spark, rows: list[dict]):
    """A raw snapshot extract from dicts; missing columns are NULL."""
    data = [tuple(r.get(c) for c in SNAPSHOT_COLUMNS) for r in rows]
    return spark.createDataFrame(data, ", ".join(f"{c} string" for c in SNAPSHOT_COLUMNS))


def tables_with(base: CleanTables, **raw_overrides) -> CleanTables:
    """Clean tables reading the given raw extracts instead of the base ones."""
    return CleanTables(lambda name: raw_overrides[name] if name in raw_overrides else base.raw(name))
