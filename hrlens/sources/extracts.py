"""Reading the raw HR extracts.

An extract is one file (or folder of files) per entity, named after the
entity: ``<folder>/<name>.parquet`` or ``<folder>/<name>.csv``. Columns are
taken by name, fact columns stay text, and nothing is trimmed, typed or
filtered here; the cleaning jobs do that.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEPARTMENTS = "dim_department"
LOCATIONS = "dim_location"
JOBS = "dim_job"
SNAPSHOTS = "fct_employee_snapshot_monthly"
EMPLOYEE_EVENTS = "fct_employee_events"
REQUISITIONS = "fct_requisitions"
APPLICATIONS = "fct_candidates"
STAGE_EVENTS = "fct_candidate_stage_events"
# The terms approved for requisitions. Only some jobs need them, so they are no part of ALL_EXTRACTS.
APPROVALS = "fct_requisition_approvals"

DIMENSIONS = (DEPARTMENTS, LOCATIONS, JOBS)
FACTS = (SNAPSHOTS, EMPLOYEE_EVENTS, REQUISITIONS, APPLICATIONS, STAGE_EVENTS)
ALL_EXTRACTS = DIMENSIONS + FACTS
# Integer columns; all others are text.
DIMENSION_KEYS = {DEPARTMENTS: "department_id", LOCATIONS: "location_id", JOBS: "job_id"}
# Stands for a missing CSV value while it is read, so that it differs from a blank one.
MISSING = "\u0001missing\u0001"


def extract_path(folder: str, name: str, fmt: str = "parquet") -> str:
    return f"{folder.rstrip('/')}/{name}.{fmt}"


def read_extract(spark: SparkSession, folder: str, name: str, fmt: str | None = None) -> DataFrame:
    """Reads one extract by name.

    ``fmt`` is ``parquet`` or ``csv``; when omitted, Spark looks for Parquet
    first, on whatever storage the folder is, then for CSV with a header. CSV values
    may hold line breaks, and quotes written twice; nothing between separators
    is null, two quotes are a blank. Only the dimensions' own keys become
    integers, so identifiers such as ``007`` and the region ``NA`` keep their
    exact spelling.
    """
    if fmt != "csv":
        try:
            return spark.read.parquet(extract_path(folder, name, "parquet"))
        except AnalysisException as missing:
            if fmt == "parquet" or missing.getCondition() != "PATH_NOT_FOUND":
                raise
    rows = _read_csv(spark, extract_path(folder, name, "csv"))
    key = DIMENSION_KEYS.get(name)
    return rows.withColumn(key, F.col(key).cast("bigint")) if key else rows


def _read_csv(spark: SparkSession, path: str) -> DataFrame:
    """All files of an export as text. Files may order their columns differently, so each order is read apart."""
    options = {"header": True, "inferSchema": False, "multiLine": True, "escape": '"', "nullValue": MISSING}
    rows = spark.read.csv(path, **options)
    files = [unquote(file) for file in rows.inputFiles()]
    if len(files) < 2:
        return rows
    by_columns: dict[tuple, list[str]] = {}
    for file in files:
        by_columns.setdefault(tuple(spark.read.csv(file, **options).columns), []).append(file)
    if len(by_columns) == 1:
        return rows
    return reduce(DataFrame.unionByName, [spark.read.csv(own, **options) for own in by_columns.values()])


def read_extracts(spark: SparkSession, folder: str, names=ALL_EXTRACTS, fmt: str | None = None) -> dict:
    """Reads several extracts into a ``{name: DataFrame}`` dictionary."""
    return {name: read_extract(spark, folder, name, fmt) for name in names}
