"""Recruiting datasets: backlog, openings, conversion, funnel and ageing.

Design notes for scale:

* Applications are heavily skewed by requisition (one evergreen requisition
  can hold a tenth of them). Every application-to-requisition join that only
  needs counts first aggregates applications by ``req_id`` (and month or
  source), so the hot key collapses to a handful of rows before any shuffle.
  Where rows must be kept (the funnel), adaptive execution splits the
  partition of a hot requisition.
* The end-of-month backlog is computed from merged open intervals as +1/-1
  deltas and a running sum over the month grid, instead of a requisitions x
  months nested-loop join.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hrlens.functions import vocab as V
from hrlens.functions.bands import band, flag
from hrlens.functions.parsing import month_of
from hrlens.operators.series import month_spine, open_interval_deltas, running_total, with_values
from hrlens.plans.clean import CleanTables
from hrlens.plans.workforce import known_regions, region_lookup, zero_filled
from hrlens.session import settle, spread

# Reporting floor of the recruiting datasets and the fixed "today" for ageing.
DEFAULT_START = _dt.date(2023, 3, 1)
DEFAULT_AS_OF = _dt.date(2025, 12, 31)


def requisitions_with_region(t: CleanTables, *columns: str) -> DataFrame:
    reqs = t.requisitions.select(*dict.fromkeys(("location_id", *columns)))
    return reqs.join(region_lookup(t.locations), "location_id", "left")


def requisition_regions(t: CleanTables) -> DataFrame:
    """(req_id, region) for every requisition row with a known region; repeats kept."""
    return (
        requisitions_with_region(t, "req_id")
        .where(F.col("req_id").isNotNull() & F.col("region").isNotNull())
        .select("req_id", "region")
    )


def _ratio(num, den):
    return F.when(den > 0, num / den.cast("double"))


def conversion_rates(df: DataFrame) -> list:
    """accepts/offers, hires/accepts and hires/applications; NULL on a zero divisor."""
    return [
        _ratio(F.col("accepts"), F.col("offers")).alias("offer_acceptance_rate"),
        _ratio(F.col("hires"), F.col("accepts")).alias("hire_start_rate"),
        _ratio(F.col("hires"), F.col("applications")).alias("hire_conversion_rate"),
    ]


def outcomes_by_requisition(t: CleanTables, start: _dt.date, *by: str) -> DataFrame:
    """Applications, offers, accepts and hires per requisition, application month and ``by``."""
    apps = t.applications.where(F.col("application_date").isNotNull() & (F.col("application_date") >= F.lit(start)))
    return apps.groupBy("req_id", month_of(F.col("application_date")).alias("month_start"), *by).agg(
        F.count(F.lit(1)).alias("applications"),
        F.sum("has_offer_flag").alias("offers"),
        F.sum("has_accept_flag").alias("accepts"),
        F.sum("is_hired_flag").alias("hires"),
    )


def outcomes_by_region(per_req: DataFrame, regions: DataFrame, *by: str) -> DataFrame:
    """Sums outcomes per month, region and ``by``.

    The join moves outcomes summed per requisition; one listed twice in
    ``regions`` repeats its applications, because each row re-adds the sums.
    """
    return per_req.join(regions, "req_id").groupBy("month_start", "region", *by).agg(
        *[F.sum(c).cast("long").alias(c) for c in ("applications", "offers", "accepts", "hires")]
    )


def recruiting_months(reqs: DataFrame, per_req: DataFrame, start: _dt.date) -> DataFrame:
    """Months from ``start`` to the latest opened, application or closed month on or after it."""
    latest = F.greatest(*[F.when(F.col(f"{what}_date") >= F.lit(start), F.col(f"{what}_month")) for what in ("opened", "closed")])
    return month_spine(reqs.select(latest.alias("m")).unionByName(per_req.select(F.col("month_start").alias("m"))), start)


def recruiting_monthly_region(t: CleanTables, start: _dt.date = DEFAULT_START) -> DataFrame:
    """Monthly backlog, openings, application outcomes, conversion and time to fill per region."""
    start = start.replace(day=1)
    # Both serve several measures below, so each extract is read and cleaned once.
    listed = settle(
        requisitions_with_region(
            t, "req_id", "opened_date", "opened_month", "closed_date", "closed_month", "req_status_clean", "time_to_fill_days"
        )
    )
    per_req = settle(outcomes_by_requisition(t, start))
    grid = with_values(recruiting_months(listed, per_req, start), "region", known_regions(t))
    reqs = listed.where(F.col("region").isNotNull())

    # Open at a month end: opened by then and not closed by then, any status.
    intervals = reqs.where(
        F.col("req_id").isNotNull() & F.col("opened_date").isNotNull() & (F.col("opened_date") >= F.lit(start))
    ).select(
        "req_id",
        "region",
        F.col("opened_month").alias("start_month"),
        F.col("closed_month").alias("end_month"),
    )
    backlog = running_total(
        grid.select("month_start", "region"),
        open_interval_deltas(intervals, ["req_id"], ["region"]),
        ["region"],
        "open_reqs_end_of_month",
    )

    status = F.col("req_status_clean")
    openings = (
        reqs.where(F.col("opened_month").isNotNull() & (F.col("opened_month") >= F.lit(start)))
        .groupBy(F.col("opened_month").alias("month_start"), "region")
        .agg(
            F.count(F.lit(1)).alias("total_reqs_opened"),
            F.count_if(status == "Open").alias("open_reqs_opened"),
            F.count_if(status == "Closed").alias("closed_reqs_opened"),
            F.count_if(status == "Cancelled").alias("cancelled_reqs_opened"),
        )
    )
    fill = (
        reqs.where(
            (status == "Closed")
            & F.col("time_to_fill_days").isNotNull()
            & F.col("closed_month").isNotNull()
            & (F.col("closed_month") >= F.lit(start))
        )
        .groupBy(F.col("closed_month").alias("month_start"), "region")
        .agg(F.avg("time_to_fill_days").alias("avg_time_to_fill_days"))
    )
    cohorts = outcomes_by_region(per_req, reqs.select("req_id", "region"))

    keys = ["month_start", "region"]
    out = backlog.join(openings, keys, "left").join(cohorts, keys, "left").join(fill, keys, "left")
    counts = [
        "open_reqs_end_of_month",
        "total_reqs_opened",
        "open_reqs_opened",
        "closed_reqs_opened",
        "cancelled_reqs_opened",
        "applications",
        "offers",
        "accepts",
        "hires",
    ]
    filled = out.select(*keys, *[zero_filled(c).alias(c) for c in counts], "avg_time_to_fill_days")
    return filled.select(*keys, *counts, *conversion_rates(filled), F.col("avg_time_to_fill_days").cast("double"))


def source_quality_region(t: CleanTables, start: _dt.date = DEFAULT_START) -> DataFrame:
    """Applications, offers, accepts, hires and conversion per month, region and source."""
    start = start.replace(day=1)
    agg = outcomes_by_region(outcomes_by_requisition(t, start, "source_clean"), requisition_regions(t), "source_clean")
    return agg.select(
        "month_start",
        "region",
        "source_clean",
        "applications",
        "offers",
        "accepts",
        "hires",
        *conversion_rates(agg),
    )


def applications_with_region(t: CleanTables) -> DataFrame:
    """Applications with their outcome flags and requisition region (known regions only)."""
    apps = t.applications.where(F.col("candidate_app_id").isNotNull() & F.col("req_id").isNotNull()).select(
        "candidate_app_id", "req_id", "has_accept_flag", "is_hired_flag", "source_clean", "application_date"
    )
    # Requisitions are few beside their applications. Hashed, they spare each task the sort of its applications.
    return apps.join(requisition_regions(t).hint("shuffle_hash"), "req_id", "inner")


def reached_stages(stage_events: DataFrame, start: _dt.date = DEFAULT_START) -> DataFrame:
    """The months in which applications reached each stage, once each, from clean stage events (a table or a stream)."""
    known = F.col("stage_name_clean").isNotNull() & F.col("candidate_app_id").isNotNull()
    stages = stage_events.where((F.col("stage_month") >= F.lit(start.replace(day=1))) & known)
    return stages.select(F.col("stage_month").alias("month_start"), "stage_order", "stage_name_clean", "candidate_app_id").dropDuplicates()


def with_outcomes(reached: DataFrame, t: CleanTables) -> DataFrame:
    """Distinct (month, region, stage, application, outcome flags) tuples of the funnel, from ``reached_stages``."""
    apps = applications_with_region(t).select("candidate_app_id", "region", "has_accept_flag", "is_hired_flag")
    columns = ["month_start", "region", "stage_order", "stage_name_clean", "candidate_app_id", "has_accept_flag", "is_hired_flag"]
    return spread(reached, "candidate_app_id").join(apps, "candidate_app_id", "inner").select(*columns).distinct()


def stage_reach(t: CleanTables, start: _dt.date = DEFAULT_START) -> DataFrame:
    """Distinct (month, region, stage, application, outcome flags) tuples of the funnel.

    Repeated stage events collapse before the join to applications, so a
    duplicated event can never change a count.
    """
    return with_outcomes(reached_stages(t.stages, start), t)


def funnel_counts(reach: DataFrame) -> DataFrame:
    """Applications, accepts and hires per month, region and stage, from the tuples of ``stage_reach``."""
    accepted = F.col("has_accept_flag") == 1
    hired = F.col("is_hired_flag") == 1
    return reach.groupBy("month_start", "region", "stage_order", "stage_name_clean").agg(
        F.countDistinct("candidate_app_id").alias("candidate_apps"),
        F.count_if(accepted).alias("accepts"),
        F.count_if(hired).alias("hires"),
        F.count_if(accepted & (F.col("is_hired_flag") == 0)).alias("accepted_not_hired"),
    )


def funnel_stages_region(t: CleanTables, start: _dt.date = DEFAULT_START) -> DataFrame:
    """Applications reaching each stage per month and region, with accept and hire outcomes."""
    return funnel_counts(stage_reach(t, start))


def open_requisition_priority(
    t: CleanTables, start: _dt.date = DEFAULT_START, as_of: _dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Every requisition opened since ``start``, labelled and aged as of ``as_of``."""
    reqs = t.requisitions.where(F.col("opened_date").isNotNull() & (F.col("opened_date") >= F.lit(start)))
    reqs = reqs.join(t.departments.select("department_id", "department_name_clean", "org_group"), "department_id", "left")
    reqs = reqs.join(t.locations.select("location_id", "region", "location_name_clean"), "location_id", "left")
    reqs = reqs.join(t.jobs.select("job_id", "job_title_clean", "job_level"), "job_id", "left")
    age = F.datediff(F.lit(as_of), F.col("opened_date"))
    return reqs.select(
        "req_id",
        "opened_date",
        "opened_month",
        "req_status_clean",
        "headcount_type_clean",
        "department_id",
        "department_name_clean",
        "org_group",
        "location_id",
        "region",
        "location_name_clean",
        "job_id",
        "job_title_clean",
        "job_level",
        "hiring_manager_id",
        "recruiter_id",
        age.alias("req_age_days"),
        band(age, V.AGE_BUCKETS).alias("req_age_bucket"),
        flag(F.col("closed_date").isNull() | (F.col("closed_date") > F.lit(as_of))).alias(
            "is_currently_open_by_dates"
        ),
    )


def requisition_backlog_ageing(
    t: CleanTables, start: _dt.date = DEFAULT_START, as_of: _dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Open requisitions and their age per department at every month end up to ``as_of``, and at ``as_of``.

    Only requisitions opened since ``start`` count, open by their dates
    whatever their status. Rows that repeat a requisition in a department count
    once, from the earliest opening. A requisition is repeated only for the
    dates at which it was open.
    """
    month_ends = F.transform(
        F.sequence(F.trunc(F.lit(start), "month"), F.greatest(F.lit(as_of), F.lit(start)), F.expr("interval 1 month")), F.last_day
    )
    dates = F.array_append(F.filter(month_ends, lambda day: day < F.lit(as_of)), F.lit(as_of))
    opened, closed = F.col("opened_date"), F.col("closed_date")
    reqs = t.requisitions.where((F.col("req_id") != "") & opened.between(F.lit(start), F.lit(as_of)))
    reqs = reqs.select("req_id", "department_id", "opened_date", "closed_date").distinct()
    open_at = F.filter(dates, lambda day: (day >= opened) & (closed.isNull() | (closed > day)))
    held = reqs.select("req_id", "department_id", "opened_date", F.explode(open_at).alias("as_of_date"))
    held = held.groupBy("as_of_date", "department_id", "req_id").agg(F.min("opened_date").alias("opened_date"))
    age = F.datediff("as_of_date", "opened_date")
    ages = held.groupBy("as_of_date", "department_id").agg(
        F.count(F.lit(1)).alias("open_reqs"),
        F.avg(age).alias("avg_age_days"),
        F.max(age).alias("max_age_days"),
        F.count_if(age <= 30).alias("aged_0_30"),
        F.count_if(age.between(31, 60)).alias("aged_31_60"),
        F.count_if(age.between(61, 90)).alias("aged_61_90"),
        F.count_if(age > 90).alias("aged_over_90"),
    )
    names = t.departments.groupBy("department_id").agg(F.min("department_name_clean").alias("department_name_clean"))
    measures = [c for c in ages.columns if c not in ("as_of_date", "department_id")]
    return ages.join(names, "department_id", "left").select("as_of_date", "department_id", "department_name_clean", *measures)


FILL_DAYS = (30, 60, 90, 120, 180)


def requisition_fill_curve(t: CleanTables, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Share of requisitions filled within 30 to 180 days per region, by the Kaplan-Meier estimate.

    Requisitions that are still open, or were cancelled, count as long as they
    were watched. They are summed per region and number of days first, so the
    running counts go over days and not over requisitions.
    """
    status, closed = F.col("req_status_clean"), F.col("closed_date")
    reqs = requisitions_with_region(t, "req_id", "opened_date", "closed_date", "req_status_clean").drop("location_id")
    reqs = reqs.where(F.col("region").isNotNull() & (F.col("opened_date") <= F.lit(as_of))).distinct()
    reqs = reqs.where(closed.isNotNull() | ~F.coalesce(status.isin("Closed", "Cancelled"), F.lit(False)))
    watched = F.datediff(F.least(closed, F.lit(as_of)), "opened_date")
    days = reqs.groupBy("region", watched.alias("days")).agg(
        F.count(F.lit(1)).alias("ended"), F.count_if((status == "Closed") & (closed <= F.lit(as_of))).alias("filled")
    )
    longest_first = Window.partitionBy("region").orderBy(F.desc("days"))
    days = days.withColumn("at_risk", F.sum("ended").over(longest_first))
    days = days.withColumn("within_days", F.explode(F.array(*map(F.lit, FILL_DAYS))))
    left = F.when((F.col("days") <= F.col("within_days")) & (F.col("filled") > 0), 1 - F.col("filled") / F.col("at_risk"))
    return days.groupBy("region", "within_days").agg(
        F.sum("ended").alias("requisitions"), (1 - F.coalesce(F.product(left), F.lit(1.0))).alias("share_filled")
    )


# Date column of each funnel stage after the application.
STAGE_DATES = {
    "Phone Screen": "phone_screen_date",
    "Interview": "interview_date",
    "Final Interview": "final_interview_date",
    "Offer": "offer_stage_date",
    "Hired": "hired_stage_date",
}


def application_stage_timeline(t: CleanTables) -> DataFrame:
    """When each application first entered every funnel stage, which ones it skipped, and how long it took.

    Both tables are summed per application before they meet. Events of stages
    outside the funnel, and of unknown applications, are left out.
    """
    apps = t.applications.where(F.col("candidate_app_id") != "").groupBy("candidate_app_id")
    stage, order = F.col("stage_name_clean"), F.col("stage_order")
    events = t.stages.where(order != V.UNKNOWN_STAGE_ORDER).groupBy("candidate_app_id")
    entered = events.agg(
        F.min(F.when(stage == "Application", F.col("stage_date"))).alias("application_stage_date"),
        *[F.min(F.when(stage == name, F.col("stage_date"))).alias(column) for name, column in STAGE_DATES.items()],
        F.max(order).alias("furthest"),
        F.count_distinct(F.when(order > 1, order)).alias("later_stages"),
    )
    joined = apps.agg(F.min("application_date").alias("application_date")).join(entered, "candidate_app_id", "left")
    joined = joined.withColumn("applied_date", F.coalesce("application_date", "application_stage_date"))
    later = list(STAGE_DATES.values())
    dates = F.array_compact(F.array("applied_date", *later))
    return joined.select(
        "candidate_app_id",
        "applied_date",
        *later,
        F.coalesce("furthest", F.lit(1)).alias("furthest_stage_order"),
        F.coalesce(F.col("furthest") - 1 - F.col("later_stages"), F.lit(0)).cast("int").alias("skipped_stages"),
        F.datediff(F.greatest(*later), "applied_date").alias("days_in_funnel"),
        flag(dates == F.array_sort(dates)).alias("dates_in_order"),
    )
