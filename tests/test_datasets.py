"""The dashboard datasets on a small company worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from hrlens.plans import checks, recruiting
from hrlens.plans.clean import CleanTables

JAN, FEB, MAR = (dt.date(2024, month, 1) for month in (1, 2, 3))

# Made-up extracts: one department, two sites, all staff in the first.
EXTRACTS = {
    "dim_department": ("department_id bigint, department_name string, org_group string, cost_center string", [(1, "Sales", "Revenue", "CC-1")]),
    "dim_location": (
        "location_id bigint, location_name string, city string, state_province string, country string, region string",
        [(1, "Austin", "Austin", "TX", "US", "NA"), (2, "Paris", "Paris", "", "France", "EMEA")],
    ),
    "dim_job": ("job_id bigint, job_title string, job_family string, job_level string, exempt_flag string", [(1, "Seller", "Sales", "L3", "Y")]),
    "fct_employee_snapshot_monthly": (
        "month_start string, employee_id string, department_id string, location_id string, job_id string, employment_status string, fte string,"
        " hire_date string, termination_date string, termination_type string, manager_id string, tenure_months string, base_salary_usd string",
        [
            (month, who, "1", "1", "1", status, "1", None, None, None, None, tenure, None)
            for month, who, status, tenure in (
                ("2024-01-01", "E1", "Active", "1"),
                ("2024-02-01", "E1", "Active", "2"),
                ("2024-03-01", "E1", "Active", "3"),
                ("2024-01-01", "E2", "Active", "12"),
                ("2024-02-01", "E2", "Active", "13"),
                ("2024-03-01", "E2", "Terminated", "14"),
                ("2024-01-01", "E3", "Terminated", "3"),
                ("2024-01-01", "E4", "Active", "5"),
                ("2024-02-01", "E4", "Active", "6"),
            )
        ],
    ),
    "fct_employee_events": (
        "event_id string, employee_id string, event_date string, event_type string, from_department_id string, to_department_id string,"
        " from_job_id string, to_job_id string, termination_type string, termination_reason string",
        [
            ("V1", "E1", "2024-01-08", "Hire", None, None, None, None, None, None),
            ("V2", "E2", "2024-03-05", "Termination", None, None, None, None, "voluntary", None),
            ("V3", "E3", "2024-01-20", "Termination", None, None, None, None, "", None),
            ("V4", "E4", "2024-03-09", "Termination", None, None, None, None, "voluntary", None),
        ],
    ),
    "fct_requisitions": (
        "req_id string, department_id string, location_id string, job_id string, opened_date string, closed_date string, target_start_date string,"
        " req_status string, headcount_type string, hiring_manager_id string, recruiter_id string",
        [
            ("R1", "1", "1", "1", "2024-01-10", "2024-02-29", None, "Closed", "New", None, None),
            ("R2", "1", "1", "1", "2024-01-31", "2024-01-05", None, "Closed", "New", None, None),
            ("R3", "1", "1", "1", "2023-12-22", "2024-01-11", None, "Closed", "New", None, None),
        ],
    ),
    "fct_candidates": (
        "candidate_app_id string, candidate_id string, req_id string, application_date string, offer_date string, accept_date string,"
        " rejection_date string, source string, current_stage string, final_outcome string",
        [
            ("A1", "C1", "R1", "2024-01-12", "2024-02-10", "2024-02-12", None, "LinkedIn", "hired", "Hired"),
            ("A2", "C2", "R1", "2024-01-15", "2024-02-01", "2024-02-03", None, "LinkedIn", "offer", "Withdrawn"),
            ("A3", "C3", "R9", "2024-01-16", None, None, None, "LinkedIn", "applied", "Rejected"),
        ],
    ),
    "fct_candidate_stage_events": (
        "stage_event_id string, candidate_app_id string, stage_name string, stage_date string, stage_status string",
        [
            ("S1", "A1", "onsite", "2024-01-20", "Passed"),
            ("S2", "A1", "hm interview", "2024-01-25", "Passed"),
            ("S3", "A1", "interview", "2024-02-02", "Passed"),
            ("S4", "A2", "interview", "2024-01-22", "Passed"),
            ("S5", "A3", "applied", "2024-01-16", "Passed"),
        ],
    ),
}


@pytest.fixture(scope="module")
def company(spark) -> CleanTables:
    return CleanTables.from_frames({name: spark.createDataFrame(rows, schema) for name, (schema, rows) in EXTRACTS.items()})


def rows(df, *columns: str) -> set[tuple]:
    found = [tuple(row) for row in df.select(*columns).collect()]
    assert len(set(found)) == len(found)
    return set(found)


def test_monthly_recruiting(company):
    out = recruiting.recruiting_monthly_region(company, start=JAN)
    columns = (
        "month_start", "open_reqs_end_of_month", "total_reqs_opened", "applications", "offers", "accepts", "hires",
        "offer_acceptance_rate", "hire_start_rate", "hire_conversion_rate", "avg_time_to_fill_days",
    )
    assert rows(out.where("region = 'NA'"), *columns) == {
        (JAN, 2, 2, 2, 2, 2, 1, 1.0, 0.5, 0.5, 20.0),
        (FEB, 1, 0, 0, 0, 0, 0, None, None, None, 50.0),
    }
    assert rows(out.where("region = 'EMEA'"), *columns) == {(month, *[0] * 6, *[None] * 4) for month in (JAN, FEB)}


def test_funnel_stages(company):
    out = recruiting.funnel_stages_region(company, start=JAN)
    # The first application reached its interviews in both months, so it counts in each.
    assert rows(out, "month_start", "region", "stage_name_clean", "candidate_apps", "accepts", "hires", "accepted_not_hired") == {
        (JAN, "NA", "Interview", 2, 2, 1, 1),
        (FEB, "NA", "Interview", 1, 1, 1, 0),
    }


def test_requisition_ageing_at_a_given_date(company):
    out = recruiting.open_requisition_priority(company, start=JAN, as_of=MAR)
    assert rows(out, "req_id", "req_age_days", "req_age_bucket", "is_currently_open_by_dates") == {("R1", 51, "31-60", 0), ("R2", 30, "0-30", 1)}


def test_unrecognised_event_types_are_listed_as_written(company, spark):
    schema, events = EXTRACTS["fct_employee_events"]
    # Made-up events: one type outside the vocabulary, one missing.
    odd = [("V5", "E1", "2024-02-01", " LOA", *[None] * 6), ("V6", "E1", "2024-02-02", None, *[None] * 6)]
    tables = CleanTables.from_frames({"fct_employee_events": spark.createDataFrame([*events, *odd], schema)})
    found = rows(checks.unrecognised_event_rows(tables), "event_id", "raw_event_type")
    assert found == {("V5", " LOA"), ("V6", None)}


def test_application_stage_timeline(company):
    day = dt.date
    assert {tuple(row) for row in recruiting.application_stage_timeline(company).collect()} == {
        ("A1", day(2024, 1, 12), None, day(2024, 1, 20), None, None, None, 3, 1, 8, 1),
        ("A2", day(2024, 1, 15), None, day(2024, 1, 22), None, None, None, 3, 1, 7, 1),
        ("A3", day(2024, 1, 16), None, None, None, None, None, 1, 0, None, 1),
    }


def test_requisition_backlog_ageing(company):
    out = recruiting.requisition_backlog_ageing(company, start=dt.date(2023, 12, 1), as_of=dt.date(2024, 2, 10))
    columns = ("as_of_date", "open_reqs", "avg_age_days", "max_age_days", "aged_0_30", "aged_31_60")
    assert rows(out, *columns) == {
        (dt.date(2023, 12, 31), 1, 9.0, 9, 1, 0),
        (dt.date(2024, 1, 31), 2, 10.5, 21, 2, 0),
        (dt.date(2024, 2, 10), 2, 20.5, 31, 1, 1),
    }


def test_requisition_fill_curve(company):
    # Filled after 20 and 50 days; the third has no usable close date and is left out.
    out = recruiting.requisition_fill_curve(company, as_of=MAR)
    assert rows(out, "region", "within_days", "requisitions", "share_filled") == {
        ("NA", days, 2, share) for days, share in ((30, 0.5), (60, 1.0), (90, 1.0), (120, 1.0), (180, 1.0))
    }
    # Ten days earlier the first is still open, and was watched for 42 days.
    early = recruiting.requisition_fill_curve(company, as_of=dt.date(2024, 2, 21))
    assert {row.share_filled for row in early.collect()} == {0.5}


def altered(spark, **added: list[tuple]) -> CleanTables:
    """The company with more rows in some extracts."""
    return CleanTables.from_frames({name: spark.createDataFrame([*rows, *added.get(name, [])], schema) for name, (schema, rows) in EXTRACTS.items()})


def test_source_quality_repeats_applications_of_repeated_requisitions(spark):
    again = EXTRACTS["fct_requisitions"][1][0]
    unsourced = ("A4", "C4", "R1", "2024-02-03", None, None, None, None, "applied", None)
    out = recruiting.source_quality_region(altered(spark, fct_requisitions=[again], fct_candidates=[unsourced]), start=JAN)
    assert {tuple(row) for row in out.collect()} == {
        (JAN, "NA", "LinkedIn", 4, 4, 4, 2, 1.0, 0.5, 0.5),
        (FEB, "NA", None, 2, 0, 0, 0, None, None, 0.0),
    }


def test_foreign_key_coverage_with_repeated_and_missing_parents(spark):
    again = EXTRACTS["fct_requisitions"][1][0]
    astray = ("R4", "7", None, "1", "2024-01-10", None, None, "Open", "New", None, None)
    out = checks.foreign_key_coverage(altered(spark, fct_requisitions=[again, astray], dim_location=[(2, "Paris", "Paris", "", "France", "EMEA")]))
    assert {tuple(row) for row in out.collect()} == {
        ("applications_to_requisitions", "requisitions", 5, 1),
        ("stage_events_to_applications", "applications", 5, 0),
        *[("snapshots_to_dimensions", parent, 9, 0) for parent in ("departments", "locations", "jobs")],
        ("requisitions_to_dimensions", "departments", 5, 1),
        ("requisitions_to_dimensions", "locations", 5, 1),
        ("requisitions_to_dimensions", "jobs", 5, 0),
    }
