"""Operators that replace a naive plan give the naive plan's answer."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from hrlens.operators.quality import orphans


def test_join_keeps_every_row_of_a_key_repeated_in_identical_rows(spark):
    # Made-up applications: identical rows share one requisition.
    apps = spark.createDataFrame([("R1",)] * 5000 + [("R2",), (None,)], "req_id string")
    reqs = spark.createDataFrame([("R1",)], "req_id string")
    assert orphans(apps, reqs, "req_id").count() == 2


def month(i: int) -> dt.date:
    return dt.date(2023 + i // 12, i % 12 + 1, 1)
