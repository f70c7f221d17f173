"""Every job with a DuckDB statement agrees with it on the odd tables and at sf0.01."""

from __future__ import annotations

import pytest
from compare import diff
from conftest import folder

from hrlens import jobs
from hrlens.plans import duckdb_statements

NAMES = duckdb_statements.available()


@pytest.fixture(scope="module")
def clean_tables(spark):
    """The clean tables of each scale, as Spark writes them."""
    return {
        scale: {name: df.toArrow() for name, df in jobs.tables(spark, folder(scale)).all_clean().items()}
        for scale in ("odd", "sf0.01")
    }


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_statement(spark, clean_tables, name, scale):
    where = folder(scale)
    result = getattr(jobs, name)(spark, where)
    assert diff(result, duckdb_statements.statement(name), where, clean_tables[scale]) == ""
