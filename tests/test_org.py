"""Reporting chains and subtree sizes, including loops, against a direct walk."""

from __future__ import annotations

from conftest import folder
from helpers import snapshot_rows, tables_with
from test_plans import plan_of

from hrlens import jobs
from hrlens.operators import graph
from hrlens.operators.graph import hierarchy
from hrlens.plans.org import org_subtree_headcount, reporting_chain_depth


def made_up_org(spark):
    # Made-up org for the test: E1 at the top, a chain E1<-E2<-E3<-E4, a loop
    # E5<->E6 with E7 hanging below it, E8 reporting to a manager who left,
    # and E9 reporting to itself.
    links = {"E1": None, "E2": "E1", "E3": "E2", "E4": "E3", "E5": "E6", "E6": "E5", "E7": "E5", "E8": "GONE", "E9": "E9"}
    rows = [
        {"month_start": "2025-12-01", "employee_id": e, "employment_status": "Active", "manager_id": m}
        for e, m in links.items()
    ]
    rows.append({"month_start": "2025-12-01", "employee_id": "GONE", "employment_status": "Terminated"})
    rows.append({"month_start": "2025-11-01", "employee_id": "E1", "employment_status": "Active", "manager_id": "E4"})
    return snapshot_rows(spark, rows)


def test_chain_depth_with_loops(spark):
    t = tables_with(jobs.tables(spark, folder("sf0.001")), fct_employee_snapshot_monthly=made_up_org(spark))
    got = {r.employee_id: (r.manager_id, r.depth, r.top_manager_id, r.in_cycle) for r in reporting_chain_depth(t).collect()}
    assert got == {
        "E1": (None, 0, "E1", 0),
        "E2": ("E1", 1, "E1", 0),
        "E3": ("E2", 2, "E1", 0),
        "E4": ("E3", 3, "E1", 0),
        "E5": ("E6", None, None, 1),
        "E6": ("E5", None, None, 1),
        "E7": ("E5", None, None, 1),
        "E8": ("GONE", 0, "E8", 0),
        "E9": ("E9", None, None, 1),
    }


def test_subtree_sizes_with_loops(spark):
    t = tables_with(jobs.tables(spark, folder("sf0.001")), fct_employee_snapshot_monthly=made_up_org(spark))
    got = {r.employee_id: (r.direct_reports, r.total_reports) for r in org_subtree_headcount(t).collect()}
    assert got == {
        "E1": (1, 3),
        "E2": (1, 2),
        "E3": (1, 1),
        "E4": (0, 0),
        "E5": (2, 2),
        "E6": (1, 2),
        "E7": (0, 0),
        "E8": (0, 0),
        "E9": (1, 0),
    }


def test_long_chain_and_large_loop(spark):
    chain = spark.range(11_000).selectExpr("id AS node", "nullif(id, 0) - 1 AS parent")
    loop = spark.range(20_000, 30_000).selectExpr("id AS node", "20000 + (id + 1) % 10000 AS parent")
    # One node hangs below the loop.
    links = chain.union(loop).union(spark.createDataFrame([(30_000, 20_000)], chain.schema))
    for r in hierarchy(links).collect():
        if r.node < 11_000:
            assert (r.top, r.depth, r.below, r.looped) == (0, r.node, 10_999 - r.node, False)
        else:
            assert (r.top, r.depth, r.below, r.looped) == (None, None, 10_000 if r.node < 30_000 else 0, True)


def brute_force(snapshot_pdf):
    last = snapshot_pdf.month_start.dropna().max()
    act = snapshot_pdf[(snapshot_pdf.month_start == last) & (snapshot_pdf.is_active_flag == 1) & snapshot_pdf.employee_id.notna()]
    managers = act.groupby("employee_id").manager_id.min()
    ids = set(managers.index)
    parent = {e: (m if isinstance(m, str) and m in ids else None) for e, m in managers.items()}
    chains = {}
    for e in ids:
        seen, cur = [e], e
        while parent[cur] is not None and parent[cur] not in seen:
            cur = parent[cur]
            seen.append(cur)
        chains[e] = (None, None, 1) if parent[cur] is not None else (len(seen) - 1, cur, 0)
    return chains


def test_chain_depth_matches_walk_on_tables(spark):
    where = folder("sf0.01")
    expected = brute_force(jobs.clean_employee_snapshots(spark, where).toPandas())
    got = {r.employee_id: (r.depth, r.top_manager_id, r.in_cycle) for r in jobs.reporting_chain_depth(spark, where).collect()}
    assert got == expected


def test_no_list_of_employees_is_broadcast(spark, monkeypatch):
    t = tables_with(jobs.tables(spark, folder("sf0.001")), fct_employee_snapshot_monthly=made_up_org(spark))
    written = []
    monkeypatch.setattr(graph, "settle", lambda df, settle=graph.settle: written.append(df) or settle(df))
    plans = [plan_of(df) for df in (org_subtree_headcount(t), reporting_chain_depth(t), *written)]
    assert sum("SortMergeJoin" in plan for plan in plans) > 4
    assert not any("BroadcastHashJoin" in plan for plan in plans)
