"""Relations between datasets that must hold whatever the data."""

from __future__ import annotations

from compare import normalise
from conftest import folder
from pyspark.sql import functions as F

from hrlens import jobs
from hrlens.plans import recruiting as R
from hrlens.plans.clean import CleanTables


def test_monthly_grid_is_months_by_regions(spark):
    where = folder("odd")
    monthly = jobs.workforce_monthly_region(spark, where)
    months = jobs.clean_employee_snapshots(spark, where).select("month_start").distinct().count()
    regions = jobs.clean_locations(spark, where).where("region is not null").select("region").distinct().count()
    assert monthly.count() == months * regions
    assert monthly.select("month_start", "region").distinct().count() == months * regions


def test_source_rows_sum_to_monthly_cohorts(spark):
    where = folder("sf0.01")
    by_source = (
        jobs.source_quality_region(spark, where)
        .groupBy("month_start", "region")
        .agg(*[F.sum(c).alias(c) for c in ("applications", "offers", "accepts", "hires")])
    )
    monthly = jobs.recruiting_monthly_region(spark, where).where("applications > 0")
    cols = ["month_start", "region", "applications", "offers", "accepts", "hires"]
    assert normalise(by_source.select(*cols).collect()) == normalise(monthly.select(*cols).collect())


def test_repeated_stage_events_change_nothing(spark):
    where = folder("sf0.01")
    base = jobs.tables(spark, where)
    doubled = CleanTables(
        lambda name: base.raw(name).unionByName(base.raw(name)) if name == "fct_candidate_stage_events" else base.raw(name)
    )
    assert normalise(R.funnel_stages_region(doubled).collect()) == normalise(R.funnel_stages_region(base).collect())


def test_driver_groups_sum_to_department_exits(spark):
    drivers = jobs.attrition_drivers_region(spark, folder("sf0.01"))
    keys = ["month_start", "department_id", "region", "department_name_clean"]
    per_group = (
        drivers.where("driver_group is not null")
        .groupBy(*keys, "driver_group")
        .agg(F.sum("driver_terminations").alias("s"), F.first("department_terminations").alias("d"))
    )
    assert per_group.where(F.col("s") != F.col("d")).count() == 0
