"""Approximate jobs stay within their stated tolerance of brute-force answers."""

from __future__ import annotations

import math

import pytest
from conftest import folder
from pyspark.sql import functions as F

from hrlens import jobs


def within_rank(values: list, got, q: float) -> bool:
    values = sorted(values)
    n = len(values)
    if n <= 100:
        return got == values[max(math.ceil(q * n), 1) - 1]
    target = q * n
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - target) <= 0.01 * n for r in ranks)


@pytest.mark.parametrize("scale", ["odd", "sf0.1"])
def test_time_to_fill_quantiles(spark, scale):
    where = folder(scale)
    t = jobs.tables(spark, where)
    reqs = t.requisitions.where((F.col("req_status_clean") == "Closed") & F.col("time_to_fill_days").isNotNull())
    locs = t.locations.select("location_id", "region")
    pdf = reqs.join(locs, "location_id", "left").select("region", F.year("closed_date").alias("y"), "time_to_fill_days").toPandas()
    got = jobs.approx_time_to_fill_quantiles(spark, where).collect()
    assert len(got) == pdf.groupby(["region", "y"], dropna=False).ngroups
    for r in got:
        sel = pdf[(pdf.region.isna() if r.region is None else pdf.region == r.region) & (pdf.y == r.closed_year)]
        values = sel.time_to_fill_days.tolist()
        assert r.closed_reqs == len(values)
        assert within_rank(values, r.median_days, 0.5) and within_rank(values, r.p90_days, 0.9)


@pytest.mark.parametrize("scale", ["odd", "sf0.1"])
def test_salary_quantiles(spark, scale):
    where = folder(scale)
    t = jobs.tables(spark, where)
    last = t.snapshots.agg(F.max("month_start")).first()[0]
    rows = t.snapshots.where((F.col("month_start") == last) & (F.col("is_active_flag") == 1) & F.col("base_salary_usd").isNotNull())
    pdf = rows.join(t.jobs.select("job_id", "job_level"), "job_id", "left").select("job_level", "base_salary_usd").toPandas()
    for r in jobs.approx_salary_quantiles_by_level(spark, where).collect():
        values = pdf[pdf.job_level.isna() if r.job_level is None else pdf.job_level == r.job_level].base_salary_usd.tolist()
        assert r.salary_rows == len(values)
        for q, got in ((0.25, r.p25_salary), (0.5, r.p50_salary), (0.75, r.p75_salary)):
            assert within_rank(values, got, q)


@pytest.mark.parametrize("scale", ["odd", "sf0.1"])
def test_distinct_candidates(spark, scale):
    where = folder(scale)
    apps = jobs.clean_applications(spark, where).where(F.col("application_date").isNotNull())
    exact = apps.groupBy("source_clean", F.year("application_date").alias("application_year")).agg(
        F.count(F.lit(1)).alias("applications"), F.countDistinct("candidate_id").alias("exact")
    )
    got = jobs.approx_distinct_candidates_by_source(spark, where)
    joined = got.join(exact, [got.source_clean.eqNullSafe(exact.source_clean), got.application_year.eqNullSafe(exact.application_year)], "full")
    for r in joined.select(got.applications.alias("a"), exact.applications.alias("b"), "approx_candidates", "exact").collect():
        assert r.a == r.b
        assert abs(r.approx_candidates - r.exact) <= 0.05 * r.exact
        assert (r.approx_candidates == 0) == (r.exact == 0)


def test_raw_column_profile_counts(spark):
    where = folder("odd")
    t = jobs.tables(spark, where)
    prof = {(r.table_name, r.column_name): r for r in jobs.raw_column_profile(spark, where).collect()}
    raw = t.raw("fct_requisitions")
    for c in raw.columns:
        r = prof[("fct_requisitions", c)]
        exact = raw.agg(
            F.count(F.lit(1)), F.count_if(F.col(c).isNull()), F.count_if(F.col(c).isNotNull() & (F.trim(c) == "")),
            F.max(F.char_length(c)), F.countDistinct(c),
        ).first()
        assert (r.rows, r.null_rows, r.blank_rows, r.max_length) == tuple(exact[:4])
        assert r.approx_distinct == exact[4] if exact[4] < 1000 else abs(r.approx_distinct - exact[4]) <= 0.05 * exact[4]
