"""Reports without a DuckDB statement, checked by brute force over the raw rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from conftest import folder
from helpers import tables_with
from pyspark.sql import functions as F

from hrlens import jobs
from hrlens.functions import vocab as V
from hrlens.functions.parsing import parse_date
from hrlens.plans import checks
from hrlens.plans.checks import UNMAPPED_SCOPE


def test_unrecognised_events_carry_raw_type(spark):
    where = folder("odd")
    got = jobs.unrecognised_event_rows(spark, where).collect()
    raw = jobs.tables(spark, where).raw("fct_employee_events").collect()
    known = set(V.all_spellings(V.EVENT_TYPE))
    expected = Counter(r.event_type for r in raw if r.event_type is None or r.event_type.strip(" ").lower() not in known)
    assert Counter(r.raw_event_type for r in got) == expected
    assert all(r.event_type_clean is None for r in got)


def test_unmapped_values_are_unrecognised_and_counted(spark):
    where = folder("odd")
    got = {(r.table_name, r.column_name, r.raw_value): r.row_count for r in jobs.unmapped_value_report(spark, where).collect()}
    t = jobs.tables(spark, where)
    # Open vocabularies: a value is reported exactly when no spelling matches it.
    for table, column, vocab in [
        ("fct_candidates", "source", V.SOURCE),
        ("fct_candidate_stage_events", "stage_status", V.STAGE_STATUS),
        ("fct_employee_snapshot_monthly", "termination_type", V.TERMINATION_TYPE),
    ]:
        known = set(V.all_spellings(vocab))
        values = [r[0] for r in t.raw(table).select(column).collect()]
        expected = Counter(
            v for v in values if v is not None and v.strip(" ") not in ("", "NULL") and v.strip(" ").lower() not in known
        )
        reported = {k[2]: n for k, n in got.items() if k[0] == table and k[1] == column}
        assert reported == dict(expected)
    # Every reported column is one the cleaning rules interpret.
    assert {(k[0], k[1]) for k in got} <= {(tb, c) for tb, cols in UNMAPPED_SCOPE.items() for c in cols}
    # Blank, NULL text and nulls never appear.
    assert all(k[2] is not None and k[2].strip(" ") not in ("", "NULL") for k in got)


def _made_up_departments(spark):
    # Made-up department rows: exact repeats, rows that differ only by padding
    # or case, and rows whose NULLs sit in different columns.
    rows = [
        ("1", "Sales", "Commercial", "CC1"),
        ("1", "Sales", "Commercial", "CC1"),
        ("1", "Sales", "Commercial", "CC1"),
        ("1", "Sales ", "Commercial", "CC1"),
        ("1", "sales", "Commercial", "CC1"),
        ("2", None, "Support", None),
        ("2", None, "Support", None),
        ("2", "Support", None, None),
        (None, None, None, None),
        (None, None, None, None),
    ]
    return spark.createDataFrame(rows, "department_id string, department_name string, org_group string, cost_center string")


def _department_counts(spark, t):
    row = [r for r in checks.duplicate_extract_rows(t).collect() if r.table_name == "dim_department"][0]
    return row.rows_total, row.distinct_rows, row.repeated_rows


def test_duplicate_rows_compare_whole_rows_as_stored(spark):
    t = tables_with(jobs.tables(spark, folder("odd")), dim_department=_made_up_departments(spark))
    # Distinct rows: Sales x3 padded/cased variants, 2 Support variants, the all-NULL row.
    assert _department_counts(spark, t) == (10, 6, 4)


def test_duplicate_rows_survive_fingerprint_collisions(spark, monkeypatch):
    t = tables_with(jobs.tables(spark, folder("odd")), dim_department=_made_up_departments(spark))
    # Every row gets the same fingerprint, so only the full-row comparison separates them.
    monkeypatch.setattr(checks, "row_fingerprint", lambda df: F.lit(7).cast("long"))
    assert _department_counts(spark, t) == (10, 6, 4)


def test_duplicate_rows_of_an_empty_extract(spark):
    t = tables_with(jobs.tables(spark, folder("odd")), dim_department=_made_up_departments(spark).limit(0))
    assert _department_counts(spark, t) == (0, 0, 0)


def test_duplicate_rows_are_compared_in_one_more_read_of_each_extract(spark):
    plan = checks.duplicate_extract_rows(jobs.tables(spark, folder("odd")))._jdf.queryExecution().optimizedPlan()
    files = [scan for scan in plan.collectLeaves().mkString("\n").splitlines() if "department_name" in scan]
    assert len(files) == 1


def test_close_dates_that_can_be_read_are_recognised(spark):
    tables = jobs.tables(spark, folder("sf0.01"))
    listed = [r.raw_value for r in checks.unmapped_value_report(tables).where("column_name = 'closed_date'").collect()]
    readable = spark.createDataFrame([(v,) for v in listed], "v string").where(parse_date(F.col("v")).isNotNull())
    assert readable.count() == 0


def test_a_start_within_a_month_counts_from_its_first_day(spark):
    where = folder("odd")
    found = [
        [tuple(r) for r in jobs.recruiting_monthly_region(spark, where, dt.date(2023, 3, day)).orderBy("month_start", "region").collect()]
        for day in (1, 15)
    ]
    assert found[0] == found[1] != []


def test_backlog_before_its_start_is_empty(spark):
    assert jobs.requisition_backlog_ageing(spark, folder("odd"), dt.date(2024, 3, 5), dt.date(2024, 1, 31)).count() == 0
