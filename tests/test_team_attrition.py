"""Yearly team attrition per manager, checked on small hand-built extracts."""

from __future__ import annotations

from conftest import folder
from helpers import snapshot_rows, tables_with

from hrlens import jobs
from hrlens.plans.people import manager_team_attrition

EVENT_COLUMNS = [
    "event_id",
    "employee_id",
    "event_date",
    "event_type",
    "from_department_id",
    "to_department_id",
    "from_job_id",
    "to_job_id",
    "termination_type",
    "termination_reason",
]


def _snap(month, emp, manager, status="Active"):
    return {"month_start": month, "employee_id": emp, "manager_id": manager, "employment_status": status}


def _exit(event_id, emp, date):
    return (event_id, emp, date, "Termination", None, None, None, None, "Voluntary", None)


def test_team_attrition_by_hand(spark):
    # Made-up employees and managers.
    snaps = snapshot_rows(
        spark,
        [
            _snap("2024-01-01", "A", "M1"),
            _snap("2024-02-01", "A", "M1"),
            # Two rows in one month: the smaller manager id wins.
            _snap("2024-03-01", "A", "M1"),
            _snap("2024-03-01", "A", "M0"),
            _snap("2024-01-01", "B", "M1"),
            _snap("2024-02-01", "B", "M1", "Terminated"),
            # No manager: belongs to no team.
            _snap("2024-01-01", "C", None),
            # The only member of M2's team is not active.
            _snap("2024-02-01", "D", "M2", "Terminated"),
            _snap("2024-01-01", "E", "M1"),
            _snap("2025-01-01", "A", "M1"),
        ],
    )
    events = spark.createDataFrame(
        [
            _exit("X1", "B", "2024-02-10"),
            _exit("X1", "B", "2024-02-10"),  # repeated row counts once
            _exit("X2", "D", "2024-02-20"),
            _exit("X3", "E", "2024-04-05"),  # no snapshot row in April: not credited
            _exit("X4", "C", "2024-01-15"),  # no manager: not credited
        ],
        ", ".join(f"{c} string" for c in EVENT_COLUMNS),
    )
    t = tables_with(
        jobs.tables(spark, folder("odd")), fct_employee_snapshot_monthly=snaps, fct_employee_events=events
    )
    got = {
        (r.year, r.manager_id): (r.team_months, r.avg_team_headcount, r.exits, r.attrition_rate)
        for r in manager_team_attrition(t).collect()
    }
    assert got == {
        (2024, "M1"): (2, 2.0, 1, 0.5),
        (2024, "M0"): (1, 1.0, 0, 0.0),
        (2024, "M2"): (1, 0.0, 1, None),
        (2025, "M1"): (1, 1.0, 0, 0.0),
    }


def test_team_attrition_keys_and_ranges(spark):
    out = jobs.manager_team_attrition(spark, folder("sf0.01"))
    assert out.columns == ["year", "manager_id", "team_months", "avg_team_headcount", "exits", "attrition_rate"]
    assert out.where("exits < 0 OR avg_team_headcount < 0 OR team_months < 1 OR team_months > 12").count() == 0
    assert out.groupBy("year", "manager_id").count().where("count > 1").count() == 0
