"""Validation jobs over the clean (and raw) tables.

Findings are reported, never fatal: bad rows stay in the tables and these
jobs measure them. Every job reads whole tables; the only row caps are the
fixed-size review samples, whose size is part of what they report.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from hrlens.functions import vocab as V
from hrlens.functions.parsing import iso_date, parse_date, parse_int, parse_number
from hrlens.functions.text import map_label, match_key, trimmed
from hrlens.operators import quality as Q
from hrlens.plans.clean import CleanTables, clean_employee_events
from hrlens.plans.recruiting import DEFAULT_AS_OF
from hrlens.session import settle
from hrlens.sources import extracts as X

# Intended key of each clean table.
TABLE_KEYS = {
    "clean_departments": ["department_id"],
    "clean_locations": ["location_id"],
    "clean_jobs": ["job_id"],
    "clean_employee_snapshots": ["employee_id", "month_start"],
    "clean_employee_events": ["event_id"],
    "clean_requisitions": ["req_id"],
    "clean_applications": ["candidate_app_id"],
    "clean_stage_events": ["stage_event_id"],
}

# Key and key-date columns whose absence the null report counts.
NULL_KEY_COLUMNS = {
    "clean_departments": ["department_id"],
    "clean_locations": ["location_id"],
    "clean_jobs": ["job_id"],
    "clean_employee_snapshots": ["month_start", "employee_id"],
    "clean_employee_events": ["event_id", "employee_id", "event_date"],
    "clean_requisitions": ["req_id", "opened_date"],
    "clean_applications": ["candidate_app_id", "candidate_id", "req_id", "application_date"],
    "clean_stage_events": ["stage_event_id", "candidate_app_id", "stage_date"],
}

# Standardised label columns reviewed by the frequency report.
LABEL_COLUMNS = {
    "clean_employee_snapshots": ["employment_status_clean", "termination_type_clean", "tenure_band"],
    "clean_employee_events": ["event_type_clean", "termination_type_clean"],
    "clean_requisitions": ["req_status_clean", "headcount_type_clean"],
    "clean_applications": ["final_outcome_clean", "source_clean", "current_stage_clean"],
    "clean_stage_events": ["stage_name_clean", "stage_status_clean", "stage_order"],
}


def _union(frames) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def key_uniqueness_report(t: CleanTables) -> DataFrame:
    return _union(Q.key_uniqueness(t.table(name), keys, name) for name, keys in TABLE_KEYS.items())


def null_key_report(t: CleanTables) -> DataFrame:
    return _union(Q.missing_counts(t.table(name), cols, name) for name, cols in NULL_KEY_COLUMNS.items())


def blank_dimension_labels(t: CleanTables) -> DataFrame:
    specs = [
        ("clean_departments", "department_id", "department_name_clean"),
        ("clean_locations", "location_id", "location_name_clean"),
        ("clean_jobs", "job_id", "job_title_clean"),
    ]
    return _union(
        t.table(name)
        .where(F.col(label).isNull() | (F.trim(F.col(label)) == ""))
        .select(F.lit(name).alias("table_name"), F.col(key).alias("id"), F.col(label).alias("label"))
        for name, key, label in specs
    )


def domain_violation_rows(t: CleanTables) -> DataFrame:
    specs = [
        ("region", t.locations, "location_id", "region", V.ALLOWED_REGIONS),
        ("job_level", t.jobs, "job_id", "job_level", V.ALLOWED_JOB_LEVELS),
        ("exempt_flag", t.jobs, "job_id", "exempt_flag", V.ALLOWED_EXEMPT_FLAGS),
    ]
    return _union(
        df.where(F.col(col).isNotNull() & ~F.col(col).isin(*allowed)).select(
            F.lit(check).alias("check_name"), F.col(key).alias("id"), F.col(col).alias("value")
        )
        for check, df, key, col, allowed in specs
    )


def label_frequency_report(t: CleanTables) -> DataFrame:
    return _union(Q.value_frequency(t.table(name), cols, name) for name, cols in LABEL_COLUMNS.items())


def chronology_rule_counts(t: CleanTables) -> DataFrame:
    snap = Q.rule_counts(
        t.snapshots, {"termination_before_hire_rows": F.col("termination_date") < F.col("hire_date")}
    )
    status = F.col("req_status_clean")
    reqs = Q.rule_counts(
        t.requisitions,
        {
            "closed_or_cancelled_missing_closed_date_rows": status.isin("Closed", "Cancelled")
            & F.col("closed_date").isNull(),
            "open_with_closed_date_rows": (status == "Open") & F.col("closed_date").isNotNull(),
            "closed_before_opened_rows": F.col("closed_date") < F.col("opened_date"),
        },
    )
    outcome = F.col("final_outcome_clean")
    apps = Q.rule_counts(
        t.applications,
        {
            "offer_before_application_rows": F.col("offer_date") < F.col("application_date"),
            "accept_before_offer_rows": F.col("accept_date") < F.col("offer_date"),
            "rejection_before_application_rows": F.col("rejection_date") < F.col("application_date"),
            "hired_without_accept_rows": (outcome == "Hired") & F.col("accept_date").isNull(),
            "rejected_without_rejection_date_rows": (outcome == "Rejected") & F.col("rejection_date").isNull(),
        },
    )
    return _union([snap, reqs, apps])


def event_termination_type_by_type(t: CleanTables) -> DataFrame:
    return t.events.groupBy("event_type_clean").agg(
        F.count_if(F.col("termination_type_clean").isNotNull()).alias("rows_with_termination_type")
    )


def unrecognised_event_rows(t: CleanTables) -> DataFrame:
    raw = t.raw(X.EMPLOYEE_EVENTS)
    cleaned = clean_employee_events(raw, keep={"event_type": "raw_event_type"})
    return cleaned.where(F.col("event_type_clean").isNull())


def snapshot_measure_profile(t: CleanTables) -> DataFrame:
    return t.snapshots.agg(
        F.count(F.lit(1)).alias("rows_total"),
        F.count_if(F.col("fte").isNull()).alias("fte_null_rows"),
        F.count_if(F.col("base_salary_usd").isNull()).alias("salary_null_rows"),
        F.min("fte").alias("min_fte"),
        F.max("fte").alias("max_fte"),
        F.min("base_salary_usd").alias("min_salary"),
        F.max("base_salary_usd").alias("max_salary"),
    )


def requisition_fill_profile(t: CleanTables, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Time to fill of Closed requisitions and age of Open ones, in one pass; both rows always appear."""
    status = F.col("req_status_clean")
    sets = {
        "closed": (status == "Closed", F.col("time_to_fill_days")),
        "open": ((status == "Open") & F.col("opened_date").isNotNull(), F.datediff(F.lit(as_of), F.col("opened_date"))),
    }
    measures = []
    for name, (member, days) in sets.items():
        value = F.when(member, days)
        measures.append(
            F.struct(
                F.lit(name).alias("profile"),
                F.count_if(member).alias("req_rows"),
                F.avg(value).alias("avg_days"),
                F.min(value).cast("int").alias("min_days"),
                F.max(value).cast("int").alias("max_days"),
            )
        )
    return t.requisitions.agg(F.array(*measures).alias("p")).select(F.explode("p").alias("r")).select("r.*")


def foreign_key_coverage(t: CleanTables) -> DataFrame:
    dims = {
        "departments": (t.departments, "department_id", "department_id"),
        "locations": (t.locations, "location_id", "location_id"),
        "jobs": (t.jobs, "job_id", "job_id"),
    }
    return _union(
        [
            Q.fk_coverage(
                t.applications.select("req_id"),
                {"requisitions": (t.requisitions, "req_id", "req_id")},
                "applications_to_requisitions",
            ),
            Q.fk_coverage(
                t.stages.select("candidate_app_id"),
                {"applications": (t.applications, "candidate_app_id", "candidate_app_id")},
                "stage_events_to_applications",
            ),
            Q.fk_coverage(t.snapshots.select("department_id", "location_id", "job_id"), dims, "snapshots_to_dimensions"),
            Q.fk_coverage(
                t.requisitions.select("department_id", "location_id", "job_id"), dims, "requisitions_to_dimensions"
            ),
        ]
    )


def hire_stage_reconciliation(t: CleanTables) -> DataFrame:
    hired = t.applications.agg(
        F.count_if(F.col("final_outcome_clean") == "Hired").alias("hired_candidate_apps"),
        F.lit(None).cast("long").alias("candidate_apps_with_hired_stage"),
    )
    staged = t.stages.where(F.col("stage_name_clean") == "Hired").agg(
        F.lit(None).cast("long").alias("hired_candidate_apps"),
        F.countDistinct("candidate_app_id").alias("candidate_apps_with_hired_stage"),
    )
    # Two one-row aggregates placed side by side.
    return hired.unionByName(staged).agg(
        F.max("hired_candidate_apps").alias("hired_candidate_apps"),
        F.max("candidate_apps_with_hired_stage").alias("candidate_apps_with_hired_stage"),
    )


def applications_by_requisition_status(t: CleanTables) -> DataFrame:
    """Applications per status of their requisition, counted without a row-level skewed join."""
    per_req = Q.key_counts(t.applications, ["req_id"], "apps")
    statuses = Q.key_counts(t.requisitions.where(F.col("req_id").isNotNull()), ["req_id", "req_status_clean"], "reqs")
    joined = per_req.join(statuses, "req_id", "left")
    return joined.groupBy("req_status_clean").agg(
        F.sum(F.col("apps") * F.coalesce(F.col("reqs"), F.lit(1))).cast("long").alias("candidate_apps")
    )


def orphan_application_sample(t: CleanTables, n: int = 25) -> DataFrame:
    return Q.first_rows(Q.orphans(t.applications, t.requisitions, "req_id"), n)


def orphan_stage_event_sample(t: CleanTables, n: int = 25) -> DataFrame:
    return Q.first_rows(Q.orphans(t.stages, t.applications, "candidate_app_id"), n)


def unknown_stage_event_sample(t: CleanTables, n: int = 50) -> DataFrame:
    return Q.first_rows(t.stages.where(F.col("stage_order") == V.UNKNOWN_STAGE_ORDER), n)


def active_headcount_by_month(t: CleanTables) -> DataFrame:
    active = F.col("employment_status_clean") == "Active"
    return t.snapshots.groupBy("month_start").agg(
        F.countDistinct(F.when(active, F.col("employee_id"))).alias("active_headcount")
    )


def event_counts_by_month_type(t: CleanTables) -> DataFrame:
    return t.events.groupBy("event_month", "event_type_clean").agg(F.count(F.lit(1)).alias("event_count"))


def requisitions_opened_closed_by_month(t: CleanTables) -> DataFrame:
    reqs = t.requisitions
    opened = reqs.select(F.col("opened_month").alias("month"), F.lit(1).alias("o"), F.lit(0).alias("c"))
    closed = reqs.where(F.col("closed_month").isNotNull()).select(
        F.col("closed_month").alias("month"), F.lit(0).alias("o"), F.lit(1).alias("c")
    )
    return (
        opened.unionByName(closed)
        .groupBy("month")
        .agg(F.sum("o").cast("long").alias("reqs_opened"), F.sum("c").cast("long").alias("reqs_closed"))
    )


def stage_events_by_month_stage(t: CleanTables) -> DataFrame:
    return t.stages.groupBy("stage_month", "stage_name_clean").agg(F.count(F.lit(1)).alias("stage_events"))


def application_outcome_profile(t: CleanTables) -> DataFrame:
    return t.applications.agg(
        F.coalesce(F.sum("is_hired_flag"), F.lit(0)).cast("long").alias("hired_apps"),
        F.coalesce(F.sum("has_offer_flag"), F.lit(0)).cast("long").alias("apps_with_offer"),
        F.coalesce(F.sum("has_accept_flag"), F.lit(0)).cast("long").alias("apps_with_accept"),
        F.avg("days_app_to_offer").alias("avg_days_app_to_offer"),
        F.avg("days_offer_to_accept").alias("avg_days_offer_to_accept"),
    )


# How each raw fact column is interpreted by the cleaning rules:
# ("date" | "iso" | "int" | "number" | "money" | "closed", vocabulary) or ("open", vocabulary).
UNMAPPED_SCOPE = {
    X.SNAPSHOTS: {
        "month_start": ("iso", None),
        "department_id": ("int", None),
        "location_id": ("int", None),
        "job_id": ("int", None),
        "employment_status": ("closed", V.EMPLOYMENT_STATUS),
        "fte": ("number", None),
        "hire_date": ("date", None),
        "termination_date": ("date", None),
        "termination_type": ("open", V.TERMINATION_TYPE),
        "tenure_months": ("int", None),
        "base_salary_usd": ("money", None),
    },
    X.EMPLOYEE_EVENTS: {
        "event_date": ("date", None),
        "event_type": ("closed", V.EVENT_TYPE),
        "from_department_id": ("int", None),
        "to_department_id": ("int", None),
        "from_job_id": ("int", None),
        "to_job_id": ("int", None),
        "termination_type": ("open", V.TERMINATION_TYPE),
    },
    X.REQUISITIONS: {
        "department_id": ("int", None),
        "location_id": ("int", None),
        "job_id": ("int", None),
        "opened_date": ("date", None),
        "closed_date": ("date", None),
        "target_start_date": ("date", None),
        "req_status": ("closed", V.REQ_STATUS),
        "headcount_type": ("closed", V.HEADCOUNT_TYPE),
    },
    X.APPLICATIONS: {
        "application_date": ("date", None),
        "offer_date": ("date", None),
        "accept_date": ("date", None),
        "rejection_date": ("date", None),
        "source": ("open", V.SOURCE),
        "current_stage": ("open", V.CURRENT_STAGE),
        "final_outcome": ("open", V.FINAL_OUTCOME),
    },
    X.STAGE_EVENTS: {
        "stage_name": ("open", V.STAGE_NAME),
        "stage_date": ("date", None),
        "stage_status": ("open", V.STAGE_STATUS),
    },
}


def _unrecognised(c: Column, kind: str, vocab) -> Column:
    if kind == "iso":
        return iso_date(c).isNull()
    if kind == "date":
        return parse_date(c).isNull()
    if kind == "int":
        return parse_int(c).isNull()
    if kind == "number":
        return parse_number(c).isNull()
    if kind == "money":
        return parse_number(c, strip_commas=True).isNull()
    if kind == "closed":
        return map_label(c, vocab).isNull()
    return ~match_key(c).isin(*V.all_spellings(vocab))


def unmapped_value_report(t: CleanTables, kinds: tuple[str, ...] | None = None) -> DataFrame:
    """Raw values the cleaning rules do not recognise, with their row counts, in one pass per extract.

    Equal values are counted first, so each different value is parsed once and
    not in every row that holds it. ``kinds`` limits the report to columns that
    are read in these ways.
    """
    frames = []
    for table, scope in UNMAPPED_SCOPE.items():
        read = {column: how for column, how in scope.items() if not kinds or how[0] in kinds}
        counted = Q.value_frequency(t.raw(table), list(read), table).withColumnRenamed("value", "raw_value")
        value = F.col("raw_value")
        bad = F.lit(False)
        for column, (kind, vocab) in read.items():
            bad = F.when(F.col("column_name") == column, _unrecognised(value, kind, vocab)).otherwise(bad)
        present = value.isNotNull() & ~trimmed(value).isin("", "NULL")
        # A condition on the values alone would be moved before the count, back to every row.
        frames.append(counted.where(F.when(F.col("row_count") > 0, present & bad)))
    return _union(frames)


LABEL_KINDS = ("closed", "open")
# A suggestion needs at most so many changed characters.
MAX_CHANGES = 2


def _compared(c: Column) -> Column:
    """A label without the differences that never matter: case, separators and padding."""
    return F.trim(F.regexp_replace(F.lower(c), r"(?U)[\s_-]+", " "))


def label_suggestions(t: CleanTables) -> DataFrame:
    """The known label that each unrecognised spelling probably means, by the number of changed characters.

    A suggestion may change at most ``MAX_CHANGES`` characters and fewer than half of
    them. Known spellings are a short list for each column, so every unrecognised
    value is compared with all of its column's.
    """
    known = []
    for table, scope in UNMAPPED_SCOPE.items():
        for column, (kind, vocab) in scope.items():
            if kind in LABEL_KINDS:
                pairs = [F.struct(_compared(F.lit(s)).alias("spelling"), F.lit(label).alias("label")) for label, own in vocab.items() for s in own]
                known += [F.lit(f"{table}.{column}"), F.array(*pairs)]
    found = unmapped_value_report(t, LABEL_KINDS)
    found = found.withColumn("compared", _compared(F.col("raw_value")))
    spellings = F.create_map(*known)[F.concat_ws(".", "table_name", "column_name")]
    near = F.array_min(F.transform(spellings, lambda s: F.struct(F.levenshtein(F.col("compared"), s["spelling"]).alias("changes"), s["label"].alias("label"))))
    found = found.withColumn("near", near)
    close = (F.col("near.changes") <= MAX_CHANGES) & (F.col("near.changes") * 2 < F.char_length("compared"))
    return found.select(
        "table_name",
        "column_name",
        "raw_value",
        "row_count",
        F.when(close, F.col("near.label")).alias("suggested_label"),
        F.when(close, F.col("near.changes")).alias("changes"),
    )


def row_fingerprint(df: DataFrame, salt: int = 0) -> F.Column:
    """A 64-bit hash of a whole row, NULL positions included (Spark's hash skips NULLs)."""
    nulls = F.array(*[F.col(c).isNull() for c in df.columns])
    return F.xxhash64(F.lit(salt), nulls, *[F.col(c) for c in df.columns])


def duplicate_extract_rows(t: CleanTables) -> DataFrame:
    """Exact repeated rows per raw extract: whole rows as stored, NULLs equal, text untouched.

    Rows are first grouped by a 64-bit fingerprint, so the one full-table
    shuffle moves eight bytes per row instead of whole (possibly very wide)
    rows. All rows, and those with a fingerprint of their own, are counted
    while the few fingerprints held by more than one row are written. Rows carrying
    such a fingerprint (true repeats plus rare hash collisions) are then compared
    column by column in a second, small shuffle. Every other row is distinct.
    """
    frames = []
    for table in X.ALL_EXTRACTS:
        raw = t.raw(table)
        keyed = raw.withColumn("__fp", row_fingerprint(raw))
        totals = Observation()
        counted = keyed.groupBy("__fp").agg(F.count(F.lit(1)).alias("n"))
        counted = counted.observe(
            totals, F.coalesce(F.sum("n"), F.lit(0)).alias("rows_total"), F.count_if(F.col("n") == 1).alias("single_rows")
        )
        shared = settle(counted.where(F.col("n") > 1))
        # The rows of a fingerprint that a third of all rows share collapse map-side after the semi join.
        shared_distinct = (
            keyed.join(shared.select("__fp"), "__fp", "left_semi")
            .groupBy(*raw.columns)
            .agg(F.count(F.lit(1)).alias("c"))
            .agg(F.count(F.lit(1)).alias("shared_distinct"))
        )
        rows_total, single_rows = (F.lit(totals.get[name]).cast("long") for name in ("rows_total", "single_rows"))
        frames.append(
            shared_distinct.select(
                F.lit(table).alias("table_name"),
                rows_total.alias("rows_total"),
                (single_rows + F.col("shared_distinct")).alias("distinct_rows"),
                (rows_total - single_rows - F.col("shared_distinct")).alias("repeated_rows"),
            )
        )
    return _union(frames)


# Columns whose approximate distinct count is below this are counted exactly.
EXACT_DISTINCT_BELOW = 1_000
# Relative standard deviation of the distinct-count sketch (HyperLogLog++);
# 1% keeps the 5% error allowance at 5 standard deviations, over dozens of columns.
DISTINCT_RSD = 0.01

PROFILE_SCHEMA = (
    "table_name string, column_name string, rows bigint, null_rows bigint, "
    "blank_rows bigint, max_length int, approx_distinct bigint"
)


def _column_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """A row for each value of ``columns``, as text, with the name of its column."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v")) for c in columns]))
    return df.select(pairs.alias("p")).select("p.column_name", "p.v")


def raw_column_profile(t: CleanTables, exact_below: int = EXACT_DISTINCT_BELOW) -> DataFrame:
    """Profile of every raw fact column: nulls, blanks, longest value, distinct values.

    Each extract is turned into (column, value) pairs and aggregated per
    column in one pass, with a HyperLogLog++ sketch for distinct values.
    Columns whose sketch shows few values are then counted exactly in a
    second pass that reads just those columns, where map-side combining keeps the
    shuffle to a few rows per task. Only the per-column summaries (one row
    per column) reach the Spark driver.
    """
    frames = []
    for table in X.FACTS:
        raw = t.raw(table)
        profile = _column_values(raw, raw.columns).groupBy("column_name").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("v").isNull()).alias("null_rows"),
            F.count_if(F.col("v").isNotNull() & (F.trim(F.col("v")) == "")).alias("blank_rows"),
            F.max(F.char_length("v")).cast("int").alias("max_length"),
            F.approx_count_distinct("v", DISTINCT_RSD).alias("approx_distinct"),
        )
        summary = profile.collect()
        small = [r.column_name for r in summary if r.approx_distinct < exact_below * 2]
        exact = {}
        if small:
            exact = {
                r.column_name: r.n
                for r in _column_values(raw, small)
                .where(F.col("v").isNotNull())
                .groupBy("column_name", "v")
                .count()
                .groupBy("column_name")
                .agg(F.count(F.lit(1)).alias("n"))
                .collect()
            }
        rows = [
            (
                table,
                r.column_name,
                r.rows,
                r.null_rows,
                r.blank_rows,
                r.max_length,
                int(exact.get(r.column_name, 0) if r.column_name in small else r.approx_distinct),
            )
            for r in summary
        ]
        frames.append(raw.sparkSession.createDataFrame(rows, PROFILE_SCHEMA))
    return _union(frames)
