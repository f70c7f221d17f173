"""Cleaning jobs: one raw extract in, one typed clean table out.

Each job is a pure projection (no shuffle, no filter, no deduplication), so
it keeps every input row, runs as a single pipelined stage and lets Catalyst
prune columns and push filters from downstream jobs into the raw scan.
Repeated rows, orphan keys and odd values are kept on purpose: the quality
checks report them and the datasets decide how to treat them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from hrlens.functions import vocab as V
from hrlens.functions.bands import band, flag, ordinal
from hrlens.functions.parsing import (
    elapsed_days,
    iso_date,
    month_of,
    parse_date,
    parse_int,
    parse_number,
    repair_end,
)
from hrlens.functions.text import (
    blank_to_null,
    map_label,
    map_open_label,
    squeeze,
    title_case,
    trimmed,
)


def _int_key(df: DataFrame, name: str) -> Column:
    """A key column as INT, whether the extract stores it as a number or as text."""
    if isinstance(df.schema[name].dataType, NumericType):
        return F.col(name).try_cast("int")
    return parse_int(F.col(name))


def _termination_type(c: Column) -> Column:
    return map_open_label(c, V.TERMINATION_TYPE, blank_as_null=True)


def clean_departments(raw: DataFrame) -> DataFrame:
    name = squeeze(trimmed(F.col("department_name")))
    return raw.select(
        _int_key(raw, "department_id").alias("department_id"),
        title_case(name, V.DEPARTMENT_ACRONYMS).alias("department_name_clean"),
        trimmed(F.col("org_group")).alias("org_group"),
        blank_to_null(F.col("cost_center")).alias("cost_center_clean"),
    )


def clean_locations(raw: DataFrame) -> DataFrame:
    return raw.select(
        _int_key(raw, "location_id").alias("location_id"),
        F.trim(squeeze(F.col("location_name").cast("string"))).alias("location_name_clean"),
        trimmed(F.col("city")).alias("city"),
        trimmed(F.col("state_province")).alias("state_province"),
        map_open_label(F.col("country"), V.COUNTRY).alias("country_clean"),
        F.upper(trimmed(F.col("region"))).alias("region"),
    )


def clean_jobs(raw: DataFrame) -> DataFrame:
    return raw.select(
        _int_key(raw, "job_id").alias("job_id"),
        title_case(squeeze(trimmed(F.col("job_title")))).alias("job_title_clean"),
        trimmed(F.col("job_family")).alias("job_family"),
        F.upper(trimmed(F.col("job_level"))).alias("job_level"),
        map_label(F.col("exempt_flag"), V.EXEMPT_FLAG).alias("exempt_flag"),
    )


def clean_employee_snapshots(raw: DataFrame) -> DataFrame:
    status = map_label(F.col("employment_status"), V.EMPLOYMENT_STATUS)
    tenure = parse_int(F.col("tenure_months"))
    return raw.select(
        iso_date(F.col("month_start")).alias("month_start"),
        trimmed(F.col("employee_id")).alias("employee_id"),
        _int_key(raw, "department_id").alias("department_id"),
        _int_key(raw, "location_id").alias("location_id"),
        _int_key(raw, "job_id").alias("job_id"),
        status.alias("employment_status_clean"),
        flag(status == "Active").alias("is_active_flag"),
        parse_number(F.col("fte")).alias("fte"),
        parse_date(F.col("hire_date")).alias("hire_date"),
        parse_date(F.col("termination_date")).alias("termination_date"),
        _termination_type(F.col("termination_type")).alias("termination_type_clean"),
        blank_to_null(F.col("manager_id")).alias("manager_id"),
        tenure.alias("tenure_months"),
        band(tenure, V.TENURE_BANDS).alias("tenure_band"),
        parse_number(F.col("base_salary_usd"), strip_commas=True).alias("base_salary_usd"),
    )


def clean_employee_events(raw: DataFrame, keep: dict | None = None) -> DataFrame:
    """Clean employee events; ``keep`` maps raw columns to carry along unchanged to their output names."""
    extra = [F.col(src).alias(dst) for src, dst in (keep or {}).items()]
    parsed = raw.select(
        trimmed(F.col("event_id")).alias("event_id"),
        trimmed(F.col("employee_id")).alias("employee_id"),
        parse_date(F.col("event_date")).alias("event_date"),
        map_label(F.col("event_type"), V.EVENT_TYPE).alias("event_type_clean"),
        _int_key(raw, "from_department_id").alias("from_department_id"),
        _int_key(raw, "to_department_id").alias("to_department_id"),
        _int_key(raw, "from_job_id").alias("from_job_id"),
        _int_key(raw, "to_job_id").alias("to_job_id"),
        _termination_type(F.col("termination_type")).alias("termination_type_clean"),
        blank_to_null(F.col("termination_reason")).alias("termination_reason"),
        *extra,
    )
    return parsed.select(
        "event_id",
        "employee_id",
        "event_date",
        month_of(F.col("event_date")).alias("event_month"),
        "event_type_clean",
        "from_department_id",
        "to_department_id",
        "from_job_id",
        "to_job_id",
        "termination_type_clean",
        "termination_reason",
        *(keep or {}).values(),
    )


def clean_requisitions(raw: DataFrame) -> DataFrame:
    parsed = raw.select(
        trimmed(F.col("req_id")).alias("req_id"),
        _int_key(raw, "department_id").alias("department_id"),
        _int_key(raw, "location_id").alias("location_id"),
        _int_key(raw, "job_id").alias("job_id"),
        parse_date(F.col("opened_date")).alias("opened_date"),
        parse_date(F.col("closed_date")).alias("closed_parsed"),
        map_label(F.col("req_status"), V.REQ_STATUS).alias("req_status_clean"),
        map_label(F.col("headcount_type"), V.HEADCOUNT_TYPE).alias("headcount_type_clean"),
        parse_date(F.col("target_start_date")).alias("target_start_date"),
        blank_to_null(F.col("hiring_manager_id")).alias("hiring_manager_id"),
        blank_to_null(F.col("recruiter_id")).alias("recruiter_id"),
    )
    closed = repair_end(F.col("opened_date"), F.col("closed_parsed"))
    return parsed.select(
        "req_id",
        "department_id",
        "location_id",
        "job_id",
        "opened_date",
        closed.alias("closed_date"),
        "req_status_clean",
        "headcount_type_clean",
        "target_start_date",
        "hiring_manager_id",
        "recruiter_id",
        flag(F.col("req_status_clean") == "Open").alias("is_open_flag"),
        elapsed_days(
            F.col("opened_date"), F.col("closed_parsed"), F.col("req_status_clean") == "Closed"
        ).alias("time_to_fill_days"),
        month_of(F.col("opened_date")).alias("opened_month"),
        month_of(closed).alias("closed_month"),
    )


def clean_applications(raw: DataFrame) -> DataFrame:
    parsed = raw.select(
        trimmed(F.col("candidate_app_id")).alias("candidate_app_id"),
        trimmed(F.col("candidate_id")).alias("candidate_id"),
        trimmed(F.col("req_id")).alias("req_id"),
        parse_date(F.col("application_date")).alias("application_date"),
        map_open_label(F.col("source"), V.SOURCE).alias("source_clean"),
        map_open_label(F.col("current_stage"), V.CURRENT_STAGE, space_underscores=True).alias(
            "current_stage_clean"
        ),
        map_open_label(
            F.col("final_outcome"), V.FINAL_OUTCOME, space_underscores=True, blank_as_null=True
        ).alias("final_outcome_clean"),
        parse_date(F.col("offer_date")).alias("offer_date"),
        parse_date(F.col("accept_date")).alias("accept_date"),
        parse_date(F.col("rejection_date")).alias("rejection_date"),
    )
    return parsed.select(
        "*",
        flag(F.col("final_outcome_clean") == "Hired").alias("is_hired_flag"),
        flag(F.col("offer_date").isNotNull()).alias("has_offer_flag"),
        flag(F.col("accept_date").isNotNull()).alias("has_accept_flag"),
        elapsed_days(F.col("application_date"), F.col("offer_date")).alias("days_app_to_offer"),
        elapsed_days(F.col("offer_date"), F.col("accept_date")).alias("days_offer_to_accept"),
    )


def clean_stage_events(raw: DataFrame) -> DataFrame:
    parsed = raw.select(
        trimmed(F.col("stage_event_id")).alias("stage_event_id"),
        trimmed(F.col("candidate_app_id")).alias("candidate_app_id"),
        map_open_label(F.col("stage_name"), V.STAGE_NAME, space_underscores=True).alias("stage_name_clean"),
        parse_date(F.col("stage_date")).alias("stage_date"),
        map_open_label(F.col("stage_status"), V.STAGE_STATUS, blank_as_null=True).alias("stage_status_clean"),
    )
    return parsed.select(
        "*",
        month_of(F.col("stage_date")).alias("stage_month"),
        ordinal(F.col("stage_name_clean"), V.STAGE_ORDER).alias("stage_order"),
    )


# Clean table name -> (raw extract it reads, cleaning function).
CLEANERS = {
    "clean_departments": ("dim_department", clean_departments),
    "clean_locations": ("dim_location", clean_locations),
    "clean_jobs": ("dim_job", clean_jobs),
    "clean_employee_snapshots": ("fct_employee_snapshot_monthly", clean_employee_snapshots),
    "clean_employee_events": ("fct_employee_events", clean_employee_events),
    "clean_requisitions": ("fct_requisitions", clean_requisitions),
    "clean_applications": ("fct_candidates", clean_applications),
    "clean_stage_events": ("fct_candidate_stage_events", clean_stage_events),
}


class CleanTables:
    """The eight clean tables, cleaned lazily from a mapping of raw extracts.

    Attribute access (``t.snapshots``) returns the clean DataFrame; nothing is
    computed until an action runs, and each table is cleaned at most once per
    instance.
    """

    _ALIASES = {
        "departments": "clean_departments",
        "locations": "clean_locations",
        "jobs": "clean_jobs",
        "snapshots": "clean_employee_snapshots",
        "events": "clean_employee_events",
        "requisitions": "clean_requisitions",
        "applications": "clean_applications",
        "stages": "clean_stage_events",
    }

    def __init__(self, raw_reader):
        """``raw_reader(extract_name) -> DataFrame`` supplies the raw extracts."""
        self._raw_reader = raw_reader
        self._cache: dict[str, DataFrame] = {}

    @classmethod
    def from_frames(cls, frames: dict) -> CleanTables:
        return cls(frames.__getitem__)

    @classmethod
    def from_clean(cls, clean_reader, raw_reader=None) -> CleanTables:
        """Wraps already-clean tables (``clean_reader(clean_name) -> DataFrame``).

        ``raw_reader`` optionally supplies the raw extracts for checks that
        read them as stored.
        """
        tables = cls(raw_reader or (lambda name: None))
        tables._clean_reader = clean_reader
        return tables

    def table(self, clean_name: str) -> DataFrame:
        if clean_name not in self._cache:
            reader = getattr(self, "_clean_reader", None)
            if reader is not None:
                self._cache[clean_name] = reader(clean_name)
            else:
                extract, cleaner = CLEANERS[clean_name]
                self._cache[clean_name] = cleaner(self._raw_reader(extract))
        return self._cache[clean_name]

    def raw(self, extract_name: str) -> DataFrame:
        return self._raw_reader(extract_name)

    def all_clean(self) -> dict:
        """Every clean table by name."""
        return {name: self.table(name) for name in CLEANERS}

    def __getattr__(self, item: str) -> DataFrame:
        if item.startswith("_") or item not in self._ALIASES:
            raise AttributeError(item)
        return self.table(self._ALIASES[item])
