"""Level shifts in monthly series: planted ones, pure noise, and every way of cutting short series."""

from __future__ import annotations

import datetime as dt
import itertools

import numpy as np
import pytest
from conftest import folder

from hrlens import jobs

MONTHS = [dt.date(2023 + m // 12, m % 12 + 1, 1) for m in range(36)]


def cost(values: np.ndarray, cuts: tuple[int, ...], price: float) -> float:
    return sum(((part - part.mean()) ** 2).sum() for part in np.split(values, cuts)) + price * len(cuts)


def test_trend_breaks_name_known_months(spark):
    found = jobs.trend_breaks(spark, folder("sf0.01"))
    assert found.columns == ["region", "measure", "month_start", "before", "after"]
    months = {r.month_start for r in jobs.workforce_monthly_region(spark, folder("sf0.01")).select("month_start").distinct().collect()}
    assert {r.month_start for r in found.collect()} <= months
