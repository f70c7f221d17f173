"""Cleaning expressions on edge values."""

from __future__ import annotations

import datetime as dt
from functools import partial

import pytest
from pyspark.sql import functions as F

from hrlens.functions import band, ordinal, parse_date, parse_int, parse_number, strict_date, title_case
from hrlens.functions import vocab as V
from hrlens.functions.parsing import iso_date
from hrlens.functions.text import map_label, map_open_label, squeeze, trimmed


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_dates_accept_three_layouts_and_reject_the_rest(spark):
    values = ["2024-04-05", "4/5/24", "04/05/24", "4/5/95", " 2024-01-05 ", "NULL", "", None, "4/5/2024", "2024-4-5", "2024-02-30", "2024-01-05 00:00:00"]
    expected = [dt.date(2024, 4, 5)] * 3 + [dt.date(2095, 4, 5), dt.date(2024, 1, 5)] + [None] * 7
    assert one_col(spark, values, parse_date) == expected


def test_iso_month_is_strict(spark):
    assert one_col(spark, [" 2024-03-01", "3/1/24", None], iso_date) == [dt.date(2024, 3, 1), None, None]


def test_strict_date_raises_only_when_no_layout_fits(spark):
    assert one_col(spark, ["4/5/24", "NULL"], strict_date) == [dt.date(2024, 4, 5), None]
    with pytest.raises(Exception):
        one_col(spark, ["4/5/2024"], strict_date)


def test_integers_and_numbers(spark):
    values = [" 14 ", "14.0", "", "abc", "-1", "3.7", "$5", "85,000.50", "1e3", None]
    assert one_col(spark, values, parse_int) == [14, 14, None, None, -1, 3, None, None, 1000, None]
    salaries = one_col(spark, values, lambda c: parse_number(c, strip_commas=True))
    assert salaries == [14.0, 14.0, None, None, -1.0, 3.7, None, 85000.5, 1000.0, None]


def test_department_names_tidy_then_title_case_with_acronyms(spark):
    got = one_col(
        spark,
        [" hr ", "customer__success", "HR Ops", "_hr", "it", None],
        lambda c: title_case(squeeze(trimmed(c)), V.DEPARTMENT_ACRONYMS),
    )
    assert got == ["HR", "Customer Success", "Hr Ops", " Hr", "IT", None]


def test_location_names_trim_after_squeeze(spark):
    assert one_col(spark, ["_north__HQ_"], lambda c: F.trim(squeeze(c))) == ["north HQ"]


def test_country_vocabulary_with_title_case_fallback(spark):
    got = one_col(spark, [" USA", "ca", "FR", " ", "united kingdom", None], lambda c: map_open_label(c, V.COUNTRY))
    assert got == ["United States", "Canada", "Fr", "", "United Kingdom", None]


def test_closed_vocabularies(spark):
    assert one_col(spark, ["TERM", "rehire", " Hire "], lambda c: map_label(c, V.EVENT_TYPE)) == ["Termination", None, "Hire"]
    assert one_col(spark, ["cancelled", "canceled"], lambda c: map_label(c, V.REQ_STATUS)) == ["Cancelled", None]
    assert one_col(spark, [" y", "yes", "N"], lambda c: map_label(c, V.EXEMPT_FLAG)) == ["Y", None, "N"]


def test_open_vocabularies(spark):
    term = partial(map_open_label, vocab=V.TERMINATION_TYPE, blank_as_null=True)
    assert one_col(spark, ["", "retired", "NULL", "VOLUNTARY", None], term) == [None, "Retired", "Null", "Voluntary", None]
    source = partial(map_open_label, vocab=V.SOURCE)
    assert one_col(spark, ["linked in", "job_fair", ""], source) == ["LinkedIn", "Job_fair", ""]
    stage = partial(map_open_label, vocab=V.STAGE_NAME, space_underscores=True)
    assert one_col(spark, ["hm interview", "panel_interview", None], stage) == ["Interview", "Panel Interview", None]
    current = partial(map_open_label, vocab=V.CURRENT_STAGE, space_underscores=True)
    assert one_col(spark, ["hm interview", "screen"], current) == ["Hm Interview", "Phone Screen"]


def test_bands_and_orders(spark):
    tenure = one_col(spark, [0, 6, 7, 12, 13, 24, 25, 36, 37, -1, None], lambda c: band(c, V.TENURE_BANDS), "int")
    assert tenure == ["0-6 months"] * 2 + ["7-12 months"] * 2 + ["13-24 months"] * 2 + ["25-36 months"] * 2 + ["37+ months", "Unknown", "Unknown"]
    ages = one_col(spark, [0, 30, 31, 60, 61, 90, 91, -1], lambda c: band(c, V.AGE_BUCKETS), "int")
    assert ages == ["0-30", "0-30", "31-60", "31-60", "61-90", "61-90", "90+", "Unknown"]
    orders = one_col(spark, ["Interview", "Hired", "Panel Interview", None], lambda c: ordinal(c, V.STAGE_ORDER))
    assert orders == [3, 6, 99, 99]
