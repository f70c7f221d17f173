"""Physical plans stay on the JVM, prune columns and avoid nested-loop joins."""

from __future__ import annotations

import pytest
from conftest import folder

from hrlens import jobs

DATASETS = [
    "workforce_monthly_region",
    "headcount_segments",
    "attrition_drivers_region",
    "recruiting_monthly_region",
    "source_quality_region",
    "funnel_stages_region",
    "open_requisition_priority",
]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", DATASETS + ["foreign_key_coverage", "recruiter_workload", "unmapped_value_report"])
def test_no_python_and_no_nested_loops(spark, name):
    plan = plan_of(getattr(jobs, name)(spark, folder("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_dimensions_are_broadcast_and_scans_pruned(spark):
    plan = plan_of(jobs.open_requisition_priority(spark, folder("sf0.001")))
    assert "BroadcastHashJoin" in plan
    headcount = plan_of(jobs.workforce_monthly_region(spark, folder("sf0.001")))
    snapshot_scans = [line for line in headcount.splitlines() if "fct_employee_snapshot_monthly" in line and "ReadSchema" in line]
    assert snapshot_scans and all("base_salary_usd" not in line for line in snapshot_scans)


@pytest.mark.parametrize("name", ["workforce_monthly_region", "funnel_stages_region", "period_workforce_summary", "trend_breaks", "rolling_attrition_12m"])
def test_rows_of_large_joins_use_all_partitions(spark, name):
    # Adaptive execution would merge them into few tasks, by their compressed size.
    assert "REPARTITION_BY_NUM" in plan_of(getattr(jobs, name)(spark, folder("sf0.001")))


def test_raw_values_are_counted_before_they_are_parsed(spark):
    plan = jobs.unmapped_value_report(spark, folder("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    lines = plan.splitlines()
    parsing = [number for number, line in enumerate(lines) if "gettimestamp" in line]
    assert parsing and all("Aggregate" in lines[number + 1] for number in parsing)


def test_rows_of_headcount_segments_use_all_partitions(spark):
    plan = plan_of(jobs.headcount_segments(spark, folder("sf0.001")))
    assert "REPARTITION_BY_NUM" in plan


def test_applications_meet_their_requisitions_without_a_sort(spark):
    joins = [line for line in plan_of(jobs.funnel_stages_region(spark, folder("sf0.001"))).splitlines() if "Join" in line and "req_id" in line]
    assert joins and all("ShuffledHashJoin" in line for line in joins)
