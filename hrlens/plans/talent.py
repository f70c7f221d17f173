"""Recruiting analyses beyond the dashboard datasets.

Skew note: applications concentrate on a few evergreen requisitions, so
every requisition-level measure starts with a ``groupBy("req_id")`` whose
map-side partial aggregation collapses the hot key before the shuffle.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hrlens.operators.series import OPEN_END, open_interval_deltas
from hrlens.plans.clean import CleanTables
from hrlens.plans.insights import funnel_stage_frame
from hrlens.plans.recruiting import DEFAULT_AS_OF, DEFAULT_START
from hrlens.plans.workforce import region_lookup


def funnel_reach_by_source(t: CleanTables, start: _dt.date = DEFAULT_START) -> DataFrame:
    """Applications reaching each funnel stage per source, and their share of the source's applications."""
    stages = (
        t.stages.where(
            F.col("stage_order").between(1, 6)
            & F.col("stage_month").isNotNull()
            & (F.col("stage_month") >= F.lit(start))
            & F.col("candidate_app_id").isNotNull()
        )
        .select("candidate_app_id", "stage_order")
        .distinct()
    )
    apps = t.applications.where(F.col("candidate_app_id").isNotNull()).select("candidate_app_id", "source_clean").distinct()
    reach = (
        stages.join(apps, "candidate_app_id", "inner")
        .groupBy("source_clean", "stage_order")
        .agg(F.countDistinct("candidate_app_id").alias("candidate_apps"))
    )
    totals = (
        t.applications.where(F.col("application_date") >= F.lit(start))
        .groupBy(F.col("source_clean").alias("src"))
        .agg(F.countDistinct("candidate_app_id").alias("source_apps"))
    )
    joined = reach.join(totals, reach["source_clean"].eqNullSafe(totals["src"]), "left")
    names = funnel_stage_frame(t.stages.sparkSession)
    joined = joined.join(F.broadcast(names), "stage_order", "left")
    return joined.select(
        "source_clean",
        "stage_order",
        "stage_name",
        "candidate_apps",
        F.when(F.col("source_apps") > 0, F.col("candidate_apps") / F.col("source_apps")).alias("share_of_source"),
    )


def stage_durations(t: CleanTables) -> DataFrame:
    """Days between successive funnel stages reached by each application."""
    entries = (
        t.stages.where(
            F.col("candidate_app_id").isNotNull() & F.col("stage_date").isNotNull() & (F.col("stage_order") != 99)
        )
        .groupBy("candidate_app_id", "stage_order")
        .agg(F.min("stage_date").alias("entered"))
    )
    w = Window.partitionBy("candidate_app_id").orderBy("stage_order")
    steps = entries.select(
        F.col("stage_order").alias("from_stage_order"),
        F.lead("stage_order").over(w).alias("to_stage_order"),
        F.datediff(F.lead("entered").over(w), F.col("entered")).alias("days"),
    ).where(F.col("to_stage_order").isNotNull())
    return steps.groupBy("from_stage_order", "to_stage_order").agg(
        F.count(F.lit(1)).alias("transitions"),
        F.avg("days").alias("avg_days"),
        F.min("days").cast("int").alias("min_days"),
        F.max("days").cast("int").alias("max_days"),
    )


def top_requisitions_by_volume(t: CleanTables, n: int = 20) -> DataFrame:
    """The ``n`` requisitions with the most applications, with their hires."""
    per_req = (
        t.applications.where(F.col("req_id").isNotNull())
        .groupBy("req_id")
        .agg(F.count(F.lit(1)).alias("applications"), F.count_if(F.col("is_hired_flag") == 1).alias("hired_applications"))
    )
    top = per_req.orderBy(F.desc("applications"), F.asc("req_id")).limit(n)
    position = F.row_number().over(Window.orderBy(F.desc("applications"), F.asc("req_id")))
    return top.select(position.cast("int").alias("position"), "req_id", "applications", "hired_applications")


def recruiter_workload(
    t: CleanTables, start: _dt.date = DEFAULT_START, as_of: _dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Open requisitions at each month end and new openings per recruiter.

    The backlog is expanded only over the months in which a recruiter has
    open requisitions (from the running total of +1/-1 deltas), so the cost
    follows the output, not recruiters x months.
    """
    last_month = _dt.date(as_of.year, as_of.month, 1)
    reqs = t.requisitions.where(F.col("recruiter_id").isNotNull() & F.col("opened_date").isNotNull())
    intervals = reqs.where(F.col("req_id").isNotNull() & (F.col("opened_date") >= F.lit(start))).select(
        "req_id", "recruiter_id", F.col("opened_month").alias("start_month"), F.col("closed_month").alias("end_month")
    )
    deltas = open_interval_deltas(intervals, ["req_id"], ["recruiter_id"])
    w = Window.partitionBy("recruiter_id").orderBy("month_start")
    runs = deltas.select(
        "recruiter_id",
        "month_start",
        F.sum("delta").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("open_reqs"),
        F.coalesce(F.lead("month_start").over(w), F.lit(OPEN_END)).alias("next_change"),
    ).where(F.col("open_reqs") > 0)
    run_end = F.least(F.add_months(F.col("next_change"), -1), F.lit(last_month))
    run_start = F.greatest(F.col("month_start"), F.lit(start))
    backlog = runs.where(run_start <= run_end).select(
        "recruiter_id",
        F.explode(F.sequence(run_start, run_end, F.expr("interval 1 month"))).alias("month_start"),
        F.col("open_reqs").cast("long"),
        F.lit(0).cast("long").alias("opened_in_month"),
    )
    openings = (
        reqs.where((F.col("opened_month") >= F.lit(start)) & (F.col("opened_month") <= F.lit(last_month)))
        .groupBy("recruiter_id", F.col("opened_month").alias("month_start"))
        .agg(F.count(F.lit(1)).alias("opened_in_month"))
        .select("recruiter_id", "month_start", F.lit(0).cast("long").alias("open_reqs"), "opened_in_month")
    )
    return (
        backlog.unionByName(openings)
        .groupBy("month_start", "recruiter_id")
        .agg(F.sum("open_reqs").cast("long").alias("open_reqs"), F.sum("opened_in_month").cast("long").alias("opened_in_month"))
        .where((F.col("open_reqs") > 0) | (F.col("opened_in_month") > 0))
    )


def repeat_applicants(t: CleanTables) -> DataFrame:
    """Candidates with two or more applications."""
    return (
        t.applications.where(F.col("candidate_id").isNotNull())
        .groupBy("candidate_id")
        .agg(
            F.count(F.lit(1)).alias("applications"),
            F.countDistinct("req_id").alias("distinct_reqs"),
            F.count_if(F.col("is_hired_flag") == 1).alias("hires"),
            F.min("application_date").alias("first_application"),
            F.max("application_date").alias("last_application"),
        )
        .where(F.col("applications") >= 2)
    )


def offer_acceptance_by_department(t: CleanTables) -> DataFrame:
    """Offers and accepted offers per hiring department and offer year."""
    per_req = (
        t.applications.where(F.col("offer_date").isNotNull())
        .groupBy("req_id", F.year("offer_date").alias("offer_year"))
        .agg(F.count(F.lit(1)).alias("offers"), F.count_if(F.col("has_accept_flag") == 1).alias("accepts"))
    )
    req_depts = t.requisitions.where(F.col("req_id").isNotNull()).select("req_id", "department_id")
    joined = per_req.join(req_depts, "req_id", "left")
    per_dept = joined.groupBy("department_id", "offer_year").agg(
        F.sum("offers").cast("long").alias("offers"), F.sum("accepts").cast("long").alias("accepts")
    )
    names = t.departments.groupBy("department_id").agg(F.min("department_name_clean").alias("department_name_clean"))
    out = per_dept.join(names, "department_id", "left")
    return out.select(
        "department_id",
        "offer_year",
        "department_name_clean",
        "offers",
        "accepts",
        (F.col("accepts") / F.col("offers")).alias("acceptance_rate"),
    )


def approx_time_to_fill_quantiles(t: CleanTables, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of time to fill per region and close year."""
    closed = t.requisitions.where(
        (F.col("req_status_clean") == "Closed") & F.col("time_to_fill_days").isNotNull()
    ).select("location_id", "closed_date", "time_to_fill_days")
    joined = closed.join(region_lookup(t.locations), "location_id", "left")
    q = joined.groupBy("region", F.year("closed_date").alias("closed_year")).agg(
        F.count(F.lit(1)).alias("closed_reqs"),
        F.percentile_approx("time_to_fill_days", [0.5, 0.9], accuracy).alias("q"),
    )
    return q.select(
        "region",
        "closed_year",
        "closed_reqs",
        F.col("q")[0].cast("int").alias("median_days"),
        F.col("q")[1].cast("int").alias("p90_days"),
    )


def approx_distinct_candidates_by_source(t: CleanTables, relative_sd: float = 0.01) -> DataFrame:
    """Approximate distinct candidates per source and application year (HyperLogLog++)."""
    return (
        t.applications.where(F.col("application_date").isNotNull())
        .groupBy("source_clean", F.year("application_date").alias("application_year"))
        .agg(
            F.count(F.lit(1)).alias("applications"),
            F.approx_count_distinct("candidate_id", relative_sd).alias("approx_candidates"),
        )
    )


# Current-stage columns of the open-requisition pipeline, in funnel order.
PIPELINE_STAGES = {
    "at_application": "Application",
    "at_phone_screen": "Phone Screen",
    "at_interview": "Interview",
    "at_final_interview": "Final Interview",
    "at_offer": "Offer",
}


def open_requisition_pipeline(
    t: CleanTables, start: _dt.date = DEFAULT_START, as_of: _dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Where the live pipeline of every open requisition stands, as of ``as_of``.

    For each requisition row opened since ``start`` and still open by its
    dates (no close date, or one after ``as_of``): its applications still in
    process, split by current stage, and the days since the latest stage
    event on or before ``as_of`` of any of its applications. Stalled
    requisitions (many in process, long silence) are the bottlenecks.

    Applications and stage events are reduced per application and then per
    requisition before meeting the requisitions, so a requisition holding a
    large share of applications costs a handful of rows.
    """
    reqs = t.requisitions.where(
        F.col("opened_date").isNotNull()
        & (F.col("opened_date") >= F.lit(start))
        & (F.col("closed_date").isNull() | (F.col("closed_date") > F.lit(as_of)))
    )
    apps = t.applications.where(F.col("req_id").isNotNull())
    in_process = F.col("final_outcome_clean") == "In Process"
    stage = F.col("current_stage_clean")
    counts = apps.groupBy("req_id").agg(
        F.count_if(in_process).alias("in_process_apps"),
        *[F.count_if(in_process & (stage == label)).alias(name) for name, label in PIPELINE_STAGES.items()],
        F.count_if(in_process & (stage.isNull() | ~stage.isin(*PIPELINE_STAGES.values()))).alias("at_other_stage"),
    )
    last_stage = (
        t.stages.where(F.col("candidate_app_id").isNotNull() & (F.col("stage_date") <= F.lit(as_of)))
        .groupBy("candidate_app_id")
        .agg(F.max("stage_date").alias("last_stage_date"))
    )
    activity = (
        apps.where(F.col("candidate_app_id").isNotNull())
        .select("candidate_app_id", "req_id")
        .join(last_stage, "candidate_app_id", "inner")
        .groupBy("req_id")
        .agg(F.max("last_stage_date").alias("last_stage_date"))
    )
    region = region_lookup(t.locations)
    out = reqs.join(region, "location_id", "left")
    out = out.join(counts, "req_id", "left").join(activity, "req_id", "left")
    zero = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ["in_process_apps", *PIPELINE_STAGES, "at_other_stage"]]
    return out.select(
        "req_id",
        "department_id",
        "region",
        "req_status_clean",
        "opened_date",
        F.datediff(F.lit(as_of), F.col("opened_date")).alias("req_age_days"),
        *zero,
        "last_stage_date",
        F.datediff(F.lit(as_of), F.col("last_stage_date")).alias("days_since_activity"),
    )
