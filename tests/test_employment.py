"""Jobs on trusted rows: worked out by hand, and against plain versions of the same rules."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from conftest import folder
from helpers import snapshot_rows, tables_with
from pyspark.sql import functions as F

from hrlens import jobs
from hrlens.functions import vocab as V
from hrlens.operators.quality import agreed_rows
from hrlens.plans import checks as K
from hrlens.plans import employment as E

EVENT_COLUMNS = ["event_id", "employee_id", "event_date", "event_type", "from_department_id", "to_department_id", "termination_type"]


@pytest.fixture(scope="module")
def base(spark):
    return jobs.tables(spark, folder("odd"))


def month(employee: str, start: str, department: str | None, **more) -> dict:
    return {"employee_id": employee, "month_start": start, "department_id": department, "employment_status": "Active", **more}


def events(spark, rows: list[tuple]):
    schema = ", ".join(f"{c} string" for c in EVENT_COLUMNS)
    nulls = {c: F.lit(None).cast("string") for c in ("from_job_id", "to_job_id", "termination_reason")}
    return spark.createDataFrame(rows, schema).withColumns(nulls)


def test_keys_with_different_rows_are_left_out(spark):
    rows = spark.createDataFrame([("a", None), ("a", None), ("b", 1), ("b", None), ("", 1), (None, 1), ("c", 2)], "id string, x int")
    assert {tuple(r) for r in agreed_rows(rows, ["id"]).collect()} == {("a", None), ("c", 2)}


def test_exits_go_to_the_latest_earlier_assignment(spark, base):
    snapshots = snapshot_rows(
        spark,
        [
            month("E1", "2024-01-01", "1", manager_id="M1", tenure_months="3"),
            month("E1", "2024-03-01", None, manager_id="M2"),
            month("E1", "2024-05-01", "9"),
            month("E2", "2024-06-01", "2"),
            month("E3", "2024-02-01", "3"),
            month("E3", "2024-02-01", "4"),
            month("E3", "2024-01-01", "5"),
        ],
    )
    exits = [
        ("X1", "E1", "2024-04-20", "term", "7", "8", "Voluntary"),
        ("X1", "E1", "2024-04-20", "term", "7", "8", "Voluntary"),
        ("X2", "E2", "2024-05-31", "term", None, "8", None),
        # Contradicting rows of E3's February don't count.
        ("X3", "E3", "2024-02-10", "term", None, None, None),
        ("X4", None, "2024-02-10", "term", None, None, None),
        ("X5", "E1", "soon", "term", None, None, None),
        ("X6", "E1", "2024-04-20", "Hire", None, None, None),
        ("X7", "E1", "2024-01-31", "term", None, None, None),
    ]
    t = tables_with(base, fct_employee_snapshot_monthly=snapshots, fct_employee_events=events(spark, exits))
    found = {r.event_id: (r.snapshot_month, r.months_back, r.department_id, r.manager_id, r.tenure_band) for r in E.exits_by_last_assignment(t).collect()}
    assert found == {
        "X1": (dt.date(2024, 3, 1), 1, 7, "M2", "Unknown"),
        "X2": (None, None, 8, None, "Unknown"),
        "X3": (dt.date(2024, 1, 1), 1, 5, None, "Unknown"),
        "X4": (None, None, None, None, "Unknown"),
        "X7": (dt.date(2024, 1, 1), 0, 1, "M1", "0-6 months"),
    }


def changes(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_suggested_labels_need_the_fewest_changes(spark, base):
    spellings = ["canceled", "Clsoed", "opne", "OPEN ", "on hold", "-", "_ _", "clo sed", "xpen", "Éopen"]
    columns = base.raw("fct_requisitions").columns
    reqs = spark.createDataFrame([(s,) for s in spellings], "req_status string").select(
        *[F.col(c) if c == "req_status" else F.lit(None).cast("string").alias(c) for c in columns]
    )
    stages = base.raw("fct_candidate_stage_events").limit(1).withColumn("stage_name", F.lit("panel_interview"))
    found = {(r.column_name, r.raw_value): (r.suggested_label, r.changes) for r in K.label_suggestions(tables_with(base, fct_requisitions=reqs, fct_candidate_stage_events=stages)).collect()}
    assert found["stage_name", "panel_interview"] == ("Interview", 0)
    for raw in spellings:
        if raw == "OPEN ":
            assert ("req_status", raw) not in found
            continue
        text = " ".join(raw.lower().replace("_", " ").replace("-", " ").split())
        least, label = min((changes(text, s), label) for label, own in V.REQ_STATUS.items() for s in own)
        assert found["req_status", raw] == ((label, least) if least <= 2 and least * 2 < len(text) else (None, None)), raw


def test_people_of_any_mix_are_close_to_exact_counts(spark, base):
    found = E.people_employed_any_mix(E.employment_sketches(base)).collect()
    assert len({(r.period, r.period_start, r.grouped_by, r.region, r.department_name_clean, r.job_family, r.job_level) for r in found}) == len(found)
    assert {r.grouped_by for r in found} >= {"", "region", "department_name_clean,job_level", ",".join(E.MIX_LABELS)}
    people = base.snapshots.where("is_active_flag = 1 and month_start is not null and trim(employee_id) <> ''")
    people = E.with_label(people, base.locations, "location_id", "region")
    exact = {(r[0], r[1]): r[2] for r in people.groupBy(F.trunc("month_start", "quarter"), "region").agg(F.countDistinct("employee_id")).collect()}
    quarters = {(r.period_start, r.region): r.people for r in found if r.period == "quarter" and r.grouped_by == "region"}
    assert quarters.keys() == exact.keys()
    assert all(abs(quarters[k] - n) <= max(3, 0.05 * n) for k, n in exact.items())


def test_risk_factors_maximise_the_penalised_likelihood(spark):
    rng = np.random.default_rng(4)
    rows = [(f"t{i % 4}", f"l{i % 3}", f"r{i % 2}", str(i % 5), "yes" if i % 7 == 0 else "no", int(n), int(n * rng.random() * 0.3)) for i, n in enumerate(rng.integers(1, 200, 60))]
    cases = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in E.RISK_FACTORS) + ", cases bigint, exits bigint")
    names = sorted({(factor, row[i]) for row in rows for i, factor in enumerate(E.RISK_FACTORS)})
    x = np.array([[1.0, *[float(row[E.RISK_FACTORS.index(factor)] == value) for factor, value in names]] for row in rows])
    n, y = (np.array([row[i] for row in rows], dtype=float) for i in (5, 6))
    penalty, beta = np.diag([0.0, *[1.0] * len(names)]), np.zeros(len(names) + 1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ beta))
        beta += np.linalg.solve(x.T @ (x * (n * p * (1 - p))[:, None]) + penalty, x.T @ (y - n * p) - penalty @ beta)
    found = {(r.factor, r.value): r for r in E.leaving_risk_factors(cases).collect()}
    assert [found[name].odds_ratio for name in names] == pytest.approx(np.exp(beta[1:]).tolist(), rel=1e-4)
    assert sum(r.cases for r in found.values()) == 5 * n.sum()
    assert E.leaving_risk_factors(cases.withColumn("exits", F.lit(0))).count() == 0


def test_a_blank_label_is_a_value_of_its_risk_factor(spark):
    rows = [("0-6 months", level, "NA", "1", "no", 10, exits) for level, exits in (("", 4), ("L1", 1), ("=L1", 2))]
    cases = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in E.RISK_FACTORS) + ", cases bigint, exits bigint")
    levels = {r.value: r for r in E.leaving_risk_factors(cases).collect() if r.factor == "job_level"}
    assert {value: (r.cases, r.exits) for value, r in levels.items()} == {"": (10, 4), "L1": (10, 1), "=L1": (10, 2)}
    assert levels[""].odds_ratio > levels["=L1"].odds_ratio > levels["L1"].odds_ratio


def test_a_leaver_counts_in_the_month_before(spark, base):
    rows = [month("E1", "2024-01-01", "1", fte="0.5"), month("E1", "2024-02-01", "1"), {**month("E1", "2024-03-01", "1"), "employment_status": "Terminated"}, month("E2", "2024-03-01", "1")]
    cases = E.leaving_cases(tables_with(base, fct_employee_snapshot_monthly=snapshot_rows(spark, rows))).collect()
    assert {(r.part_time, r.cases, r.exits) for r in cases} == {("yes", 1, 0), ("no", 1, 1)}


def test_budget_of_open_requisitions(spark, base):
    snapshots = snapshot_rows(spark, [month("E1", "2024-01-01", "1", base_salary_usd="1,000"), month("E2", "2024-01-01", "1"), month("E3", "2023-12-01", "2", base_salary_usd="5")])
    columns = base.raw("fct_requisitions").columns
    made = {"req_id": ["R1", "R2", "R3", "R4", "R5"], "department_id": ["1", "1", None, "3", "1"], "req_status": ["Open", "open", "Open", "Open", "Closed"]}
    reqs = spark.createDataFrame([tuple(made[c][i] if c in made else None for c in columns) for i in range(5)], ", ".join(f"{c} string" for c in columns))
    approvals = spark.createDataFrame(
        [("R1 ", "2", "$90,000", "80 000", None, None), ("R1", "2", "$90,000", "80 000", None, None), ("R2", "1.5", "1", "2", None, None), ("R3", "3", "10", "20", None, None), ("R4", "1", "1", "2", None, None), ("R4", "2", "1", "2", None, None)],
        "req_id string, openings string, salary_min_usd string, salary_max_usd string, work_arrangement string, min_years_experience string",
    )
    t = tables_with(base, fct_employee_snapshot_monthly=snapshots, fct_requisitions=reqs, fct_requisition_approvals=approvals)
    found = {r.department_id: tuple(r)[2:] for r in E.hiring_budget_outlook(t).collect()}
    assert found == {
        1: (2, 1000.0, 1, 2, 1, 2, 160000.0, 180000.0),
        None: (0, 0.0, 0, 1, 0, 3, 30.0, 60.0),
        3: (0, 0.0, 0, 1, 1, 0, 0.0, 0.0),
    }
