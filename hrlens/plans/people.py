"""Employee-level workforce analyses from the monthly snapshot and events.

Per-employee windows (assignment intervals, month gaps) partition by
employee, so each window holds one person's few dozen months; organisation-
wide bounds (first and last snapshot month) enter as scalar subqueries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hrlens.plans.clean import CleanTables
from hrlens.plans.workforce import TERMINATION


def snapshot_bounds(t: CleanTables):
    """(first, last) snapshot month as scalar-subquery columns."""
    snap = t.snapshots
    return snap.select(F.min("month_start")).scalar(), snap.select(F.max("month_start")).scalar()


def internal_mobility_flows(t: CleanTables) -> DataFrame:
    """Monthly transfer flows between departments: moves and distinct employees."""
    return (
        t.events.where(F.col("event_type_clean") == "Transfer")
        .groupBy("event_month", "from_department_id", "to_department_id")
        .agg(F.count(F.lit(1)).alias("transfers"), F.countDistinct("employee_id").alias("employees"))
    )


def promotion_level_moves(t: CleanTables) -> DataFrame:
    """Promotions per year by job level before and after."""
    promos = t.events.where(F.col("event_type_clean") == "Promotion").select(
        F.year("event_date").alias("event_year"), "employee_id", "from_job_id", "to_job_id"
    )
    levels = t.jobs.select("job_id", "job_level")
    joined = promos.join(levels.withColumnRenamed("job_id", "from_job_id").withColumnRenamed("job_level", "from_level"), "from_job_id", "left")
    joined = joined.join(levels.withColumnRenamed("job_id", "to_job_id").withColumnRenamed("job_level", "to_level"), "to_job_id", "left")
    return joined.groupBy("event_year", "from_level", "to_level").agg(
        F.count(F.lit(1)).alias("promotions"), F.countDistinct("employee_id").alias("employees")
    )


def manager_span_of_control(t: CleanTables) -> DataFrame:
    """Direct reports per manager and month, and whether the manager is active that month."""
    active = t.snapshots.where(F.col("is_active_flag") == 1)
    spans = (
        active.where(F.col("manager_id").isNotNull())
        .groupBy("month_start", "manager_id")
        .agg(F.countDistinct("employee_id").alias("direct_reports"))
    )
    active_ids = (
        active.where(F.col("employee_id").isNotNull() & F.col("month_start").isNotNull())
        .select("month_start", F.col("employee_id").alias("manager_id"), F.lit(1).alias("manager_active"))
        .distinct()
    )
    return spans.join(active_ids, ["month_start", "manager_id"], "left").select(
        "month_start", "manager_id", "direct_reports", F.coalesce(F.col("manager_active"), F.lit(0)).alias("manager_active")
    )


def manager_team_attrition(t: CleanTables) -> DataFrame:
    """Yearly exits from each manager's direct team over the team's mean monthly headcount.

    Each employee-month counts once: its manager is the smallest non-null
    manager id among that month's rows, and it is active when any of them is.
    Team headcount is the number of active employee-months per manager and
    month, averaged over the months of the year in which the manager has any
    team row. An exit is a distinct Termination event in a month where the
    employee has a snapshot row, credited to that month's manager. The rate is
    NULL when the mean headcount is 0. A year where the team never had a
    row does not appear.
    """
    monthly = (
        t.snapshots.where(F.col("employee_id").isNotNull() & F.col("month_start").isNotNull())
        .groupBy("employee_id", "month_start")
        .agg(F.min("manager_id").alias("manager_id"), F.max("is_active_flag").alias("is_active_flag"))
        .where(F.col("manager_id").isNotNull())
    )
    year = F.year("month_start").alias("year")
    team = (
        monthly.groupBy("manager_id", "month_start")
        .agg(F.count_if(F.col("is_active_flag") == 1).alias("team_headcount"))
        .groupBy(year, "manager_id")
        .agg(F.count(F.lit(1)).alias("team_months"), F.sum("team_headcount").alias("headcount_months"))
    )
    term = t.events.where(F.col("event_type_clean") == TERMINATION).select(
        "event_id", "employee_id", F.col("event_month").alias("month_start")
    )
    # Exits need the manager of exit months only: the few termination events
    # meet the raw snapshot rows first (broadcast when small), so the
    # snapshot is not shuffled a second time for them.
    exit_rows = t.snapshots.select("employee_id", "month_start", "manager_id")
    exits = (
        term.join(exit_rows, ["employee_id", "month_start"], "inner")
        .groupBy("event_id", "employee_id", "month_start")
        .agg(F.min("manager_id").alias("manager_id"))
        .where(F.col("manager_id").isNotNull())
        .groupBy(year, "manager_id")
        .agg(F.countDistinct("event_id").alias("exits"))
    )
    avg_hc = F.col("headcount_months") / F.col("team_months")
    n_exits = F.coalesce(F.col("exits"), F.lit(0)).cast("long")
    return team.join(exits, ["year", "manager_id"], "left").select(
        "year",
        "manager_id",
        F.col("team_months").cast("int").alias("team_months"),
        avg_hc.cast("double").alias("avg_team_headcount"),
        n_exits.alias("exits"),
        F.when(avg_hc > 0, n_exits / avg_hc).cast("double").alias("attrition_rate"),
    )


def employee_assignment_history(t: CleanTables) -> DataFrame:
    """Department, location and job validity intervals per employee (gaps do not split, changes do)."""
    monthly = (
        t.snapshots.where(F.col("employee_id").isNotNull() & F.col("month_start").isNotNull())
        .groupBy("employee_id", "month_start")
        .agg(F.min(F.struct("department_id", "location_id", "job_id")).alias("a"))
    )
    w = Window.partitionBy("employee_id").orderBy("month_start")
    changed = ~F.lag("a").over(w).eqNullSafe(F.col("a"))
    marked = monthly.withColumn("start_flag", F.when(F.lag("a").over(w).isNull() | changed, 1).otherwise(0))
    marked = marked.withColumn("interval", F.sum("start_flag").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return marked.groupBy("employee_id", "interval").agg(
        F.min("month_start").alias("valid_from"),
        F.max("month_start").alias("valid_to"),
        F.first("a").alias("a"),
        F.count(F.lit(1)).alias("months"),
    ).select(
        "employee_id",
        "valid_from",
        "valid_to",
        F.col("a.department_id").alias("department_id"),
        F.col("a.location_id").alias("location_id"),
        F.col("a.job_id").alias("job_id"),
        "months",
    )


def events_without_snapshot(t: CleanTables) -> DataFrame:
    """Events with no same-employee same-month snapshot row, flagged if inside the snapshot range."""
    first, last = snapshot_bounds(t)
    keys = (
        t.snapshots.where(F.col("employee_id").isNotNull() & F.col("month_start").isNotNull())
        .select("employee_id", F.col("month_start").alias("event_month"))
        .distinct()
    )
    events = t.events
    # Events with a missing key can never match, so they skip the shuffle join
    # instead of all hashing to one partition.
    has_keys = F.col("employee_id").isNotNull() & F.col("event_month").isNotNull()
    missing = events.where(has_keys).join(keys, ["employee_id", "event_month"], "left_anti").unionByName(
        events.where(~has_keys)
    )
    in_range = F.col("event_month").isNotNull() & (F.col("event_month") >= first) & (F.col("event_month") <= last)
    return missing.select(
        "event_id",
        "employee_id",
        "event_date",
        "event_type_clean",
        F.when(in_range, 1).otherwise(0).alias("in_snapshot_range"),
    )


def snapshot_month_gaps(t: CleanTables) -> DataFrame:
    """Months missing inside each employee's run of snapshot months.

    Only the gaps are generated: consecutive present months more than one
    month apart emit the months between them.
    """
    months = (
        t.snapshots.where(F.col("employee_id").isNotNull() & F.col("month_start").isNotNull())
        .select("employee_id", "month_start")
        .distinct()
    )
    w = Window.partitionBy("employee_id").orderBy("month_start")
    steps = months.withColumn("prev", F.lag("month_start").over(w)).where(
        F.col("prev").isNotNull() & (F.add_months(F.col("prev"), 1) < F.col("month_start"))
    )
    return steps.select(
        "employee_id",
        F.explode(
            F.sequence(F.add_months(F.col("prev"), 1), F.add_months(F.col("month_start"), -1), F.expr("interval 1 month"))
        ).alias("missing_month"),
    )


def current_roster(t: CleanTables) -> DataFrame:
    """One row per employee with the state recorded in its latest snapshot month.

    Rows are first collapsed to one per employee and month (so repeated rows
    of one employee cost nothing downstream); the latest month is then taken
    within each employee's few monthly rows.
    """
    _, last = snapshot_bounds(t)
    status = F.col("employment_status_clean")
    monthly = (
        t.snapshots.where(F.col("employee_id").isNotNull() & F.col("month_start").isNotNull())
        .groupBy("employee_id", "month_start")
        .agg(
            F.max(F.when(status == "Active", 1)).alias("any_active"),
            F.max(F.when(status == "Terminated", 1)).alias("any_terminated"),
            F.min("department_id").alias("department_id"),
            F.min("location_id").alias("location_id"),
            F.min("job_id").alias("job_id"),
            F.max("fte").alias("fte"),
        )
    )
    latest = monthly.withColumn("last_month", F.max("month_start").over(Window.partitionBy("employee_id"))).where(
        F.col("month_start") == F.col("last_month")
    )
    out = latest.select(
        "employee_id",
        "last_month",
        F.when(F.col("any_active") == 1, F.lit("Active"))
        .when(F.col("any_terminated") == 1, F.lit("Terminated"))
        .alias("employment_status_clean"),
        "department_id",
        "location_id",
        "job_id",
        "fte",
    )
    is_current = (F.col("last_month") == last) & (F.col("employment_status_clean") == "Active")
    return out.withColumn("is_current", F.when(is_current, 1).otherwise(0))


def dimension_review_listing(t: CleanTables) -> DataFrame:
    """Clean departments and locations with their key labels, for review."""
    depts = t.departments.select(
        F.lit("department").alias("dimension"),
        F.col("department_id").alias("id"),
        F.col("department_name_clean").alias("name"),
        F.col("cost_center_clean").alias("detail_1"),
        F.lit(None).cast("string").alias("detail_2"),
    )
    locs = t.locations.select(
        F.lit("location").alias("dimension"),
        F.col("location_id").alias("id"),
        F.col("location_name_clean").alias("name"),
        F.col("country_clean").alias("detail_1"),
        F.col("region").alias("detail_2"),
    )
    return depts.unionByName(locs)


def hire_cohort_retention(t: CleanTables) -> DataFrame:
    """Share of each monthly hire cohort still active 3, 6 and 12 months after the hire month."""
    first, last = snapshot_bounds(t)
    snap = t.snapshots.where(F.col("employee_id").isNotNull())
    hires = (
        snap.groupBy("employee_id")
        .agg(F.trunc(F.min("hire_date"), "month").alias("cohort_month"))
        .where((F.col("cohort_month") >= first) & (F.col("cohort_month") <= last))
    )
    sizes = hires.groupBy("cohort_month").agg(F.countDistinct("employee_id").alias("cohort_size"))
    active = snap.where(F.col("is_active_flag") == 1).select("employee_id", "month_start").distinct()
    horizons = (3, 6, 12)
    targets = hires.select(
        "employee_id",
        "cohort_month",
        F.explode(F.array(*[F.lit(k) for k in horizons])).alias("k"),
    ).withColumn("month_start", F.add_months(F.col("cohort_month"), F.col("k")))
    kept = (
        targets.join(active, ["employee_id", "month_start"], "inner")
        .groupBy("cohort_month")
        .pivot("k", list(horizons))
        .agg(F.countDistinct("employee_id"))
    )
    out = sizes.join(kept, "cohort_month", "left")
    cols = []
    for k in horizons:
        observable = F.add_months(F.col("cohort_month"), k) <= last
        cols.append(F.when(observable, F.coalesce(F.col(str(k)), F.lit(0))).cast("long").alias(f"retained_{k}m"))
    out = out.select("cohort_month", "cohort_size", *cols)
    return out.withColumn(
        "retention_12m_rate", F.when(F.col("retained_12m").isNotNull(), F.col("retained_12m") / F.col("cohort_size"))
    )


def approx_salary_quantiles_by_level(t: CleanTables, accuracy: int = 10_000) -> DataFrame:
    """Approximate salary quartiles per job level in the latest snapshot month."""
    _, last = snapshot_bounds(t)
    rows = t.snapshots.where(
        (F.col("month_start") == last) & (F.col("is_active_flag") == 1) & F.col("base_salary_usd").isNotNull()
    ).select("job_id", "base_salary_usd")
    joined = rows.join(t.jobs.select("job_id", "job_level"), "job_id", "left")
    q = joined.groupBy("job_level").agg(
        F.count(F.lit(1)).alias("salary_rows"),
        F.percentile_approx("base_salary_usd", [0.25, 0.5, 0.75], accuracy).alias("q"),
    )
    return q.select(
        "job_level",
        "salary_rows",
        F.col("q")[0].alias("p25_salary"),
        F.col("q")[1].alias("p50_salary"),
        F.col("q")[2].alias("p75_salary"),
    )

