"""The monthly reporting pipeline: load, clean, validate, publish.

Every stage stores whole tables through ``TableStore``, whose versioned
writes make each replacement atomic for readers, and every stage reads what
the previous one stored, so a rerun from the start after a stop at any
point produces the same stored tables. Validation findings are stored and
reported, never fatal: bad rows stay in and flow on.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from hrlens.functions.parsing import iso_date
from hrlens.plans import checks as K
from hrlens.plans import people as P
from hrlens.plans import recruiting as R
from hrlens.plans import workforce as W
from hrlens.plans.clean import CLEANERS, CleanTables, clean_employee_snapshots
from hrlens.plans.recruiting import DEFAULT_AS_OF, DEFAULT_START
from hrlens.sources.extracts import ALL_EXTRACTS, SNAPSHOTS
from hrlens.sources.catalog import register_all
from hrlens.session import settle
from hrlens.sources.store import TableStore

RAW_AREA = "raw"
CLEAN_AREA = "clean"
QUALITY_AREA = "quality"
DATASET_AREA = "datasets"
DEDUPLICATED_AREA = "deduplicated"
QUARANTINE_AREA = "quarantine"


def _result(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A small report of what a stage wrote (one row per stored table)."""
    return spark.createDataFrame(rows, schema)


def load_raw_extracts(spark: SparkSession, read_raw, store: TableStore) -> DataFrame:
    """Stores each raw extract unchanged, replacing the previous load."""
    rows = [(name, store.write(read_raw(name), f"{RAW_AREA}/{name}")) for name in ALL_EXTRACTS]
    return _result(spark, rows, "table_name string, rows_written bigint")


def stored_raw(store: TableStore):
    return lambda name: store.read(f"{RAW_AREA}/{name}")


def stored_clean(store: TableStore) -> CleanTables:
    return CleanTables.from_clean(lambda name: store.read(f"{CLEAN_AREA}/{name}"), stored_raw(store))


def build_clean_layer(spark: SparkSession, read_raw, store: TableStore) -> DataFrame:
    """Cleans every raw table and stores it under its clean table name."""
    rows = []
    for clean_name, (extract, cleaner) in CLEANERS.items():
        rows.append((clean_name, store.write(cleaner(read_raw(extract)), f"{CLEAN_AREA}/{clean_name}")))
    return _result(spark, rows, "table_name string, rows_written bigint")


# Checks stored by the validation suite, each under its own name.
QUALITY_CHECKS = {
    "key_uniqueness_report": K.key_uniqueness_report,
    "null_key_report": K.null_key_report,
    "blank_dimension_labels": K.blank_dimension_labels,
    "domain_violation_rows": K.domain_violation_rows,
    "label_frequency_report": K.label_frequency_report,
    "chronology_rule_counts": K.chronology_rule_counts,
    "event_termination_type_by_type": K.event_termination_type_by_type,
    "snapshot_measure_profile": K.snapshot_measure_profile,
    "requisition_fill_profile": K.requisition_fill_profile,
    "foreign_key_coverage": K.foreign_key_coverage,
    "hire_stage_reconciliation": K.hire_stage_reconciliation,
    "applications_by_requisition_status": K.applications_by_requisition_status,
    "orphan_application_sample": K.orphan_application_sample,
    "orphan_stage_event_sample": K.orphan_stage_event_sample,
    "unknown_stage_event_sample": K.unknown_stage_event_sample,
    "active_headcount_by_month": K.active_headcount_by_month,
    "event_counts_by_month_type": K.event_counts_by_month_type,
    "requisitions_opened_closed_by_month": K.requisitions_opened_closed_by_month,
    "stage_events_by_month_stage": K.stage_events_by_month_stage,
    "application_outcome_profile": K.application_outcome_profile,
    "dimension_review_listing": P.dimension_review_listing,
    "unrecognised_event_rows": K.unrecognised_event_rows,
    "unmapped_value_report": K.unmapped_value_report,
    "duplicate_extract_rows": K.duplicate_extract_rows,
    "raw_column_profile": K.raw_column_profile,
}

# Headline measure of each check: how many findings it reports.
FINDING_MEASURES = {
    "unmapped_value_report": "row_count",
    "duplicate_extract_rows": "repeated_rows",
    "key_uniqueness_report": "duplicate_key_rows",
    "null_key_report": "missing_rows",
    "chronology_rule_counts": "violating_rows",
    "foreign_key_coverage": "unmatched_rows",
}


def run_quality_suite(spark: SparkSession, tables: CleanTables, store: TableStore) -> DataFrame:
    """Runs every check over the clean tables, stores each report, and summarises them.

    Output: one row per check with the rows stored and its number of findings
    (problem rows for counting checks, listed rows for listings; NULL for
    profiles that only describe).
    """
    rows = []
    for name, check in QUALITY_CHECKS.items():
        written = store.write(check(tables), f"{QUALITY_AREA}/{name}")
        findings = None
        if name in FINDING_MEASURES:
            findings = store.read(f"{QUALITY_AREA}/{name}").agg(F.sum(FINDING_MEASURES[name])).first()[0]
        elif name in ("blank_dimension_labels", "domain_violation_rows", "unrecognised_event_rows") or name.endswith(
            "_sample"
        ):
            findings = written
        rows.append((name, written, None if findings is None else int(findings)))
    return _result(spark, rows, "check_name string, rows_written bigint, findings bigint")


def dashboard_datasets(tables: CleanTables, start: _dt.date, as_of: _dt.date) -> dict:
    return {
        "workforce_monthly_region": W.workforce_monthly_region(tables),
        "headcount_segments": W.headcount_segments(tables),
        "attrition_drivers_region": W.attrition_drivers_region(tables),
        "recruiting_monthly_region": R.recruiting_monthly_region(tables, start),
        "source_quality_region": R.source_quality_region(tables, start),
        "funnel_stages_region": R.funnel_stages_region(tables, start),
        "open_requisition_priority": R.open_requisition_priority(tables, start, as_of),
    }


# Display order of each published dataset, applied when it is read; a
# leading "-" sorts that column descending.
DISPLAY_ORDER = {
    "workforce_monthly_region": ["month_start", "region"],
    "headcount_segments": ["month_start", "-active_headcount"],
    "attrition_drivers_region": ["month_start", "department_name_clean", "region", "driver_group", "driver_value"],
    "recruiting_monthly_region": ["month_start", "region"],
    "source_quality_region": ["month_start", "region", "-applications"],
    "funnel_stages_region": ["month_start", "region", "stage_order"],
    "open_requisition_priority": ["-is_currently_open_by_dates", "-req_age_days", "opened_date"],
}


def publish_dashboard_datasets(
    spark: SparkSession,
    tables: CleanTables,
    store: TableStore,
    start: _dt.date = DEFAULT_START,
    as_of: _dt.date = DEFAULT_AS_OF,
) -> DataFrame:
    """Computes the seven datasets and stores each under its name, replaced whole."""
    rows = [
        (name, store.write(df, f"{DATASET_AREA}/{name}"))
        for name, df in dashboard_datasets(tables, start, as_of).items()
    ]
    return _result(spark, rows, "dataset_name string, rows_written bigint")


def ask(store: TableStore, question: str) -> DataFrame:
    """The answer to an SQL query over the published datasets, which go by their names.

    The query runs in a session of its own that knows no other temporary names and
    reads no files by path. In parentheses only a query is valid SQL, so a statement that would
    write is refused before anything runs.
    """
    apart = store.spark.newSession()
    apart.conf.set("spark.sql.runSQLOnFiles", "false")
    published = TableStore(apart, store.root)
    register_all({name: published.read(f"{DATASET_AREA}/{name}") for name in DISPLAY_ORDER})
    return apart.sql(f"SELECT * FROM (\n{question.strip().rstrip(';')}\n)")


def read_dataset(store: TableStore, name: str) -> DataFrame:
    """A published dataset in its display order, nulls first, with each row's ``display_position`` from 1.

    The sorted rows are numbered within their partitions, and each partition
    starts where the one before it ends, so no task holds the whole dataset.
    """
    if name not in DISPLAY_ORDER:
        raise ValueError(f"no dataset named {name}; there are {', '.join(DISPLAY_ORDER)}")
    order = [F.desc_nulls_first(c[1:]) if c.startswith("-") else F.asc_nulls_first(c) for c in DISPLAY_ORDER[name]]
    stored = store.read(f"{DATASET_AREA}/{name}")
    numbered = settle(stored.orderBy(*order).withColumn("row_number", F.monotonically_increasing_id()))
    # The id holds the partition's number above its lowest 33 bits, and the row's place in it below.
    numbered = numbered.withColumn("slice", F.shiftright("row_number", 33))
    before = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = numbered.groupBy("slice").agg(F.count(F.lit(1)).alias("rows"))
    starts = slices.select("slice", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    place = F.col("row_number") - F.shiftleft("slice", 33)
    placed = numbered.join(starts, "slice").select((F.col("start") + place + 1).alias("display_position"), *stored.columns)
    return placed.orderBy("display_position")


def refresh_hr_reporting(
    spark: SparkSession,
    read_raw,
    store: TableStore,
    start: _dt.date = DEFAULT_START,
    as_of: _dt.date = DEFAULT_AS_OF,
) -> DataFrame:
    """Load, clean, validate and publish, each stage reading what the previous one stored."""
    raw = load_raw_extracts(spark, read_raw, store).collect()
    clean = build_clean_layer(spark, stored_raw(store), store).collect()
    run_quality_suite(spark, stored_clean(store), store).collect()
    published = publish_dashboard_datasets(spark, stored_clean(store), store, start, as_of).collect()
    rows = (
        [("raw", r.table_name, r.rows_written) for r in raw]
        + [("clean", r.table_name, r.rows_written) for r in clean]
        + [("dataset", r.dataset_name, r.rows_written) for r in published]
    )
    return _result(spark, rows, "stage string, name string, rows_written bigint")


def load_snapshot_month(spark: SparkSession, read_raw, store: TableStore, month: _dt.date) -> DataFrame:
    """Cleans one month of the raw snapshot and replaces only that month of the stored clean snapshot table.

    A rerun for the same month replaces its rows instead of adding to them, a
    month with no raw rows becomes empty, and other months are never touched.
    """
    month_rows = read_raw(SNAPSHOTS).where(iso_date(F.col("month_start")) == F.lit(month))
    table = f"{CLEAN_AREA}/clean_employee_snapshots"
    written = store.replace_part(clean_employee_snapshots(month_rows), table, "month_start", month)
    return _result(spark, [(month, written)], "month date, rows_written bigint")


def column_profile(store: TableStore) -> DataFrame:
    """Rows, values, blanks and characters of every column of the stored raw tables, to compare with their source."""
    profiles = []
    for name in ALL_EXTRACTS:
        table = store.read(f"{RAW_AREA}/{name}")
        columns = []
        for column in table.columns:
            text = F.col(column).cast("string")
            columns.append(
                F.struct(
                    F.lit(column).alias("column_name"),
                    F.count(F.lit(1)).alias("rows_written"),
                    F.count(text).alias("non_null_values"),
                    F.count_if(text == "").alias("blank_values"),
                    F.coalesce(F.sum(F.char_length(text)), F.lit(0)).cast("bigint").alias("characters"),
                )
            )
        profiles.append(table.agg(F.array(*columns).alias("c")).select(F.lit(name).alias("table_name"), F.inline("c")))
    return reduce(DataFrame.unionByName, profiles)


# Key of each clean fact table.
FACT_KEYS = {
    "clean_employee_snapshots": ["employee_id", "month_start"],
    "clean_employee_events": ["event_id"],
    "clean_requisitions": ["req_id"],
    "clean_applications": ["candidate_app_id"],
    "clean_stage_events": ["stage_event_id"],
}


def judged_rows(table: DataFrame, keys: list[str]) -> DataFrame:
    """The distinct rows of ``table`` with their number of ``copies`` and the ``reason`` not to trust them, if any.

    A row is untrusted when a part of its key is missing, or when different
    rows share its key: nothing says which of them is right.
    """
    rows = table.groupBy(*table.columns).agg(F.count(F.lit(1)).alias("copies"))
    missing = reduce(lambda a, b: a | b, [F.coalesce(F.col(c).cast("string"), F.lit("")) == "" for c in keys])
    rows = settle(rows.withColumn("keyless", missing))
    shared = rows.where(~F.col("keyless")).groupBy(*keys).agg(F.count(F.lit(1)).alias("versions")).where("versions > 1")
    # Few keys are shared. Once written, their list is known to be short, and the rows needn't be shuffled to meet it.
    shared = settle(shared)
    reason = F.when(F.col("keyless"), "missing key").when(F.col("versions").isNotNull(), "conflicting rows")
    return rows.join(shared, keys, "left").select(*table.columns, "copies", reason.alias("reason"))


def build_deduplicated_layer(spark: SparkSession, tables: CleanTables, store: TableStore) -> DataFrame:
    """Stores every clean fact table with one row per key, and apart from it the rows that can't be trusted."""
    found = []
    for name, keys in FACT_KEYS.items():
        rows = judged_rows(tables.table(name), keys)
        # Everything is counted while the kept rows are written.
        counts = Observation()
        counted = rows.observe(
            counts,
            F.coalesce(F.sum("copies"), F.lit(0)).alias("rows_read"),
            F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("repeated_rows"),
            F.count_if(F.col("reason") == "missing key").alias("missing_key_rows"),
            F.count_if(F.col("reason") == "conflicting rows").alias("conflicting_rows"),
        )
        kept = counted.where(F.col("reason").isNull()).drop("copies", "reason")
        rows_kept = store.write(kept, f"{DEDUPLICATED_AREA}/{name}")
        untrusted = rows.where(F.col("reason").isNotNull()).withColumn("table_name", F.lit(name))
        store.write(untrusted.drop("copies"), f"{QUARANTINE_AREA}/{name}")
        seen = counts.get
        found.append((name, seen["rows_read"], seen["repeated_rows"], seen["missing_key_rows"], seen["conflicting_rows"], rows_kept))
    return _result(
        spark,
        found,
        "table_name string, rows_read bigint, repeated_rows bigint, missing_key_rows bigint, conflicting_rows bigint, rows_kept bigint",
    )
