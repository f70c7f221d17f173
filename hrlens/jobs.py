"""Named jobs: one function per job, each taking ``(spark, folder)``.

``folder`` holds the raw extracts (``<folder>/<extract>.parquet`` or
``.csv``). Every job reads the raw extracts, cleans them lazily and returns a
DataFrame; jobs that store tables also write them (see ``hrlens.plans.pipeline``).
Jobs that depend on dates take them as ``start`` (the reporting floor), ``as_of``
(the ageing date) and ``month``, with the library's defaults.
"""

from __future__ import annotations

import datetime
import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from hrlens.plans import checks as K
from hrlens.plans import deliveries as D
from hrlens.plans import disclosure
from hrlens.plans import employment as E
from hrlens.plans import insights as I
from hrlens.plans import models as M
from hrlens.plans import org as O
from hrlens.plans import people as P
from hrlens.plans import pipeline as PL
from hrlens.plans import recruiting as R
from hrlens.plans import talent as T
from hrlens.plans import workforce as W
from hrlens.plans.clean import CleanTables
from hrlens.session import settle, warehouse_dir
from hrlens.streaming import feeds as S
from hrlens.sources.extracts import APPLICATIONS, EMPLOYEE_EVENTS, STAGE_EVENTS, read_extract
from hrlens.sources.store import TableStore


def tables(spark: SparkSession, folder: str) -> CleanTables:
    """The eight clean tables over the raw extracts in ``folder``."""
    return CleanTables(lambda name: read_extract(spark, folder, name))


def tables_cleaned_once(spark: SparkSession, folder: str) -> CleanTables:
    """The clean tables for jobs that read them many times: each is written when it is first used."""
    lazy = tables(spark, folder)
    return CleanTables.from_clean(lambda name: settle(lazy.table(name)), lazy.raw)


def _clean(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return tables(spark, folder).table(name)


# Cleaning


def clean_departments(spark: SparkSession, folder: str) -> DataFrame:
    return _clean(spark, folder, "clean_departments")


def clean_locations(spark: SparkSession, folder: str) -> DataFrame:
    return _clean(spark, folder, "clean_locations")


def clean_jobs(spark: SparkSession, folder: str) -> DataFrame:
    return _clean(spark, folder, "clean_jobs")


def clean_employee_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return _clean(spark, folder, "clean_employee_snapshots")


def clean_employee_events(spark: SparkSession, folder: str) -> DataFrame:
    return _clean(spark, folder, "clean_employee_events")


def clean_requisitions(spark: SparkSession, folder: str) -> DataFrame:
    return _clean(spark, folder, "clean_requisitions")


def clean_applications(spark: SparkSession, folder: str) -> DataFrame:
    return _clean(spark, folder, "clean_applications")


def clean_stage_events(spark: SparkSession, folder: str) -> DataFrame:
    return _clean(spark, folder, "clean_stage_events")


# Dashboard datasets


def workforce_monthly_region(spark: SparkSession, folder: str) -> DataFrame:
    return W.workforce_monthly_region(tables(spark, folder))


def headcount_segments(spark: SparkSession, folder: str) -> DataFrame:
    return W.headcount_segments(tables(spark, folder))


def attrition_drivers_region(spark: SparkSession, folder: str) -> DataFrame:
    return W.attrition_drivers_region(tables(spark, folder))


def recruiting_monthly_region(spark: SparkSession, folder: str, start: datetime.date = R.DEFAULT_START) -> DataFrame:
    return R.recruiting_monthly_region(tables(spark, folder), start)


def source_quality_region(spark: SparkSession, folder: str, start: datetime.date = R.DEFAULT_START) -> DataFrame:
    return R.source_quality_region(tables(spark, folder), start)


def funnel_stages_region(spark: SparkSession, folder: str, start: datetime.date = R.DEFAULT_START) -> DataFrame:
    return R.funnel_stages_region(tables(spark, folder), start)


def open_requisition_priority(
    spark: SparkSession, folder: str, start: datetime.date = R.DEFAULT_START, as_of: datetime.date = R.DEFAULT_AS_OF
) -> DataFrame:
    return R.open_requisition_priority(tables(spark, folder), start, as_of)


# Validation


def key_uniqueness_report(spark: SparkSession, folder: str) -> DataFrame:
    return K.key_uniqueness_report(tables(spark, folder))


def null_key_report(spark: SparkSession, folder: str) -> DataFrame:
    return K.null_key_report(tables(spark, folder))


def blank_dimension_labels(spark: SparkSession, folder: str) -> DataFrame:
    return K.blank_dimension_labels(tables(spark, folder))


def domain_violation_rows(spark: SparkSession, folder: str) -> DataFrame:
    return K.domain_violation_rows(tables(spark, folder))


def label_frequency_report(spark: SparkSession, folder: str) -> DataFrame:
    return K.label_frequency_report(tables(spark, folder))


def chronology_rule_counts(spark: SparkSession, folder: str) -> DataFrame:
    return K.chronology_rule_counts(tables(spark, folder))


def event_termination_type_by_type(spark: SparkSession, folder: str) -> DataFrame:
    return K.event_termination_type_by_type(tables(spark, folder))


def unrecognised_event_rows(spark: SparkSession, folder: str) -> DataFrame:
    return K.unrecognised_event_rows(tables(spark, folder))


def snapshot_measure_profile(spark: SparkSession, folder: str) -> DataFrame:
    return K.snapshot_measure_profile(tables(spark, folder))


def requisition_fill_profile(spark: SparkSession, folder: str) -> DataFrame:
    return K.requisition_fill_profile(tables(spark, folder))


def foreign_key_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return K.foreign_key_coverage(tables(spark, folder))


def hire_stage_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return K.hire_stage_reconciliation(tables(spark, folder))


def applications_by_requisition_status(spark: SparkSession, folder: str) -> DataFrame:
    return K.applications_by_requisition_status(tables(spark, folder))


def orphan_application_sample(spark: SparkSession, folder: str) -> DataFrame:
    return K.orphan_application_sample(tables(spark, folder))


def orphan_stage_event_sample(spark: SparkSession, folder: str) -> DataFrame:
    return K.orphan_stage_event_sample(tables(spark, folder))


def unknown_stage_event_sample(spark: SparkSession, folder: str) -> DataFrame:
    return K.unknown_stage_event_sample(tables(spark, folder))


def active_headcount_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return K.active_headcount_by_month(tables(spark, folder))


def event_counts_by_month_type(spark: SparkSession, folder: str) -> DataFrame:
    return K.event_counts_by_month_type(tables(spark, folder))


def requisitions_opened_closed_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return K.requisitions_opened_closed_by_month(tables(spark, folder))


def stage_events_by_month_stage(spark: SparkSession, folder: str) -> DataFrame:
    return K.stage_events_by_month_stage(tables(spark, folder))


def application_outcome_profile(spark: SparkSession, folder: str) -> DataFrame:
    return K.application_outcome_profile(tables(spark, folder))


def unmapped_value_report(spark: SparkSession, folder: str) -> DataFrame:
    return K.unmapped_value_report(tables(spark, folder))


def duplicate_extract_rows(spark: SparkSession, folder: str) -> DataFrame:
    return K.duplicate_extract_rows(tables(spark, folder))


def raw_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return K.raw_column_profile(tables(spark, folder))


# Analyses


def period_workforce_summary(spark: SparkSession, folder: str) -> DataFrame:
    return I.period_workforce_summary(W.workforce_monthly_region(tables(spark, folder)))


def exit_contributors(spark: SparkSession, folder: str) -> DataFrame:
    return I.exit_contributors(W.attrition_drivers_region(tables(spark, folder)))


def source_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return I.source_ranking(R.source_quality_region(tables(spark, folder)))


def funnel_dropoff(spark: SparkSession, folder: str) -> DataFrame:
    return I.funnel_dropoff(tables(spark, folder))


def hiring_pressure(spark: SparkSession, folder: str) -> DataFrame:
    return I.hiring_pressure(R.open_requisition_priority(tables(spark, folder)))


def hire_definition_alignment(spark: SparkSession, folder: str) -> DataFrame:
    return I.hire_definition_alignment(tables(spark, folder))


def rolling_attrition_12m(spark: SparkSession, folder: str) -> DataFrame:
    return I.rolling_attrition_12m(W.workforce_monthly_region(tables(spark, folder)))


def trend_breaks(spark: SparkSession, folder: str) -> DataFrame:
    return I.trend_breaks(W.workforce_monthly_region(tables(spark, folder)))


def internal_mobility_flows(spark: SparkSession, folder: str) -> DataFrame:
    return P.internal_mobility_flows(tables(spark, folder))


def promotion_level_moves(spark: SparkSession, folder: str) -> DataFrame:
    return P.promotion_level_moves(tables(spark, folder))


def manager_span_of_control(spark: SparkSession, folder: str) -> DataFrame:
    return P.manager_span_of_control(tables(spark, folder))


def employee_assignment_history(spark: SparkSession, folder: str) -> DataFrame:
    return P.employee_assignment_history(tables(spark, folder))


def events_without_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return P.events_without_snapshot(tables(spark, folder))


def snapshot_month_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return P.snapshot_month_gaps(tables(spark, folder))


def current_roster(spark: SparkSession, folder: str) -> DataFrame:
    return P.current_roster(tables(spark, folder))


def dimension_review_listing(spark: SparkSession, folder: str) -> DataFrame:
    return P.dimension_review_listing(tables(spark, folder))


def hire_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return P.hire_cohort_retention(tables(spark, folder))


def approx_salary_quantiles_by_level(spark: SparkSession, folder: str) -> DataFrame:
    return P.approx_salary_quantiles_by_level(tables(spark, folder))


def funnel_reach_by_source(spark: SparkSession, folder: str) -> DataFrame:
    return T.funnel_reach_by_source(tables(spark, folder))


def stage_durations(spark: SparkSession, folder: str) -> DataFrame:
    return T.stage_durations(tables(spark, folder))


def top_requisitions_by_volume(spark: SparkSession, folder: str) -> DataFrame:
    return T.top_requisitions_by_volume(tables(spark, folder))


def recruiter_workload(spark: SparkSession, folder: str) -> DataFrame:
    return T.recruiter_workload(tables(spark, folder))


def repeat_applicants(spark: SparkSession, folder: str) -> DataFrame:
    return T.repeat_applicants(tables(spark, folder))


def offer_acceptance_by_department(spark: SparkSession, folder: str) -> DataFrame:
    return T.offer_acceptance_by_department(tables(spark, folder))


def approx_time_to_fill_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return T.approx_time_to_fill_quantiles(tables(spark, folder))


def approx_distinct_candidates_by_source(spark: SparkSession, folder: str) -> DataFrame:
    return T.approx_distinct_candidates_by_source(tables(spark, folder))


# Reporting structure


def reporting_chain_depth(spark: SparkSession, folder: str) -> DataFrame:
    return O.reporting_chain_depth(tables(spark, folder))


def org_subtree_headcount(spark: SparkSession, folder: str) -> DataFrame:
    return O.org_subtree_headcount(tables(spark, folder))


# Stored pipeline stages. Tables go under the session's warehouse folder
# (``spark.hrlens.warehouse``, else inside ``spark.checkpoint.dir``), in a
# sub-folder per input folder so different extract sets never mix.


def _store(spark: SparkSession, folder: str) -> TableStore:
    where = folder if "://" in folder else os.path.abspath(folder)
    token = hashlib.sha1(where.encode()).hexdigest()[:12]
    return TableStore(spark, f"{warehouse_dir(spark).rstrip('/')}/{token}")


def _raw_reader(spark: SparkSession, folder: str):
    return lambda name: read_extract(spark, folder, name)


def load_raw_extracts(spark: SparkSession, folder: str) -> DataFrame:
    return PL.load_raw_extracts(spark, _raw_reader(spark, folder), _store(spark, folder))


def build_clean_layer(spark: SparkSession, folder: str) -> DataFrame:
    return PL.build_clean_layer(spark, _raw_reader(spark, folder), _store(spark, folder))


def run_quality_suite(spark: SparkSession, folder: str) -> DataFrame:
    return PL.run_quality_suite(spark, tables_cleaned_once(spark, folder), _store(spark, folder))


def publish_dashboard_datasets(
    spark: SparkSession, folder: str, start: datetime.date = R.DEFAULT_START, as_of: datetime.date = R.DEFAULT_AS_OF
) -> DataFrame:
    return PL.publish_dashboard_datasets(spark, tables(spark, folder), _store(spark, folder), start, as_of)


def refresh_hr_reporting(
    spark: SparkSession, folder: str, start: datetime.date = R.DEFAULT_START, as_of: datetime.date = R.DEFAULT_AS_OF
) -> DataFrame:
    return PL.refresh_hr_reporting(spark, _raw_reader(spark, folder), _store(spark, folder), start, as_of)


LOAD_MONTH = datetime.date(2025, 12, 1)


def load_snapshot_month(spark: SparkSession, folder: str, month: datetime.date = LOAD_MONTH) -> DataFrame:
    return PL.load_snapshot_month(spark, _raw_reader(spark, folder), _store(spark, folder), month)


def build_deduplicated_layer(spark: SparkSession, folder: str) -> DataFrame:
    return PL.build_deduplicated_layer(spark, tables(spark, folder), _store(spark, folder))


def load_csv_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Stores the CSV exports in ``folder`` as the raw tables and describes what was stored."""
    store = _store(spark, folder)
    PL.load_raw_extracts(spark, lambda name: read_extract(spark, folder, name, "csv"), store)
    return PL.column_profile(store)


def show_published_dataset(spark: SparkSession, folder: str, dataset: str = "workforce_monthly_region") -> DataFrame:
    """A dataset as it was last published for ``folder``, in display order."""
    return PL.read_dataset(_store(spark, folder), dataset)


# How headcount and hiring develop together: people employed and leaving beside open requisitions and accepted offers.
HIRING_AND_EXITS = """
SELECT month_start, region, w.active_headcount, w.separations, r.open_reqs_end_of_month, r.accepts,
       r.open_reqs_end_of_month / nullif(w.active_headcount, 0) AS open_share
FROM workforce_monthly_region w JOIN recruiting_monthly_region r USING (month_start, region)
"""


def ask_stored_datasets(spark: SparkSession, folder: str, question: str = HIRING_AND_EXITS) -> DataFrame:
    """The answer to an SQL query over the datasets as they were last published for ``folder``."""
    return PL.ask(_store(spark, folder), question)


def ask_published_datasets(spark: SparkSession, folder: str, question: str = HIRING_AND_EXITS) -> DataFrame:
    """Publishes the datasets, then answers an SQL query over them."""
    publish_dashboard_datasets(spark, folder)
    return ask_stored_datasets(spark, folder, question)


def read_published_dataset(spark: SparkSession, folder: str, dataset: str = "workforce_monthly_region") -> DataFrame:
    """Publishes the datasets, then reads one back."""
    publish_dashboard_datasets(spark, folder)
    return show_published_dataset(spark, folder, dataset)


# Streams. Each keeps its checkpoint and result under the stored-table folder,
# so running the job again resumes from where the previous run stopped.


# Bumped whenever a stream's query changes shape, so a restart never tries to
# resume from state written by an incompatible earlier query.
STREAM_LAYOUT = "v2"
# Table with the number of stage events that had no id.
NULL_ID_COUNT = f"streams/{STREAM_LAYOUT}/stage_event_dedup/null_id_count"


def _stream_root(spark: SparkSession, folder: str, job: str) -> tuple[TableStore, str]:
    store = _store(spark, folder)
    return store, f"{store.root}/streams/{STREAM_LAYOUT}/{job}"


def stream_stage_event_dedup(spark: SparkSession, folder: str) -> DataFrame:
    store, root = _stream_root(spark, folder, "stage_event_dedup")
    feed = S.read_feed(spark, folder, STAGE_EVENTS)
    unique = S.stream_stage_event_dedup(feed, f"{root}/table", f"{root}/null_ids", f"{root}/checkpoint")
    store.write(S.null_id_rows(spark, f"{root}/null_ids"), NULL_ID_COUNT)
    return unique


def stream_employee_movements(spark: SparkSession, folder: str) -> DataFrame:
    store, root = _stream_root(spark, folder, "employee_movements")
    feed = S.read_feed(spark, folder, EMPLOYEE_EVENTS)
    return S.stream_employee_movements(feed, store, f"streams/{STREAM_LAYOUT}/employee_movements/result", f"{root}/checkpoint")


def stream_application_intake(spark: SparkSession, folder: str) -> DataFrame:
    store, root = _stream_root(spark, folder, "application_intake")
    feed = S.read_feed(spark, folder, APPLICATIONS)
    return S.stream_application_intake(feed, store, f"streams/{STREAM_LAYOUT}/application_intake/result", f"{root}/checkpoint")


def stream_funnel_stage_reach(spark: SparkSession, folder: str) -> DataFrame:
    store, root = _stream_root(spark, folder, "funnel_stage_reach")
    feed = S.read_feed(spark, folder, STAGE_EVENTS)
    result = f"streams/{STREAM_LAYOUT}/funnel_stage_reach/result"
    return S.stream_funnel_stage_reach(feed, tables(spark, folder), store, result, f"{root}/reached", f"{root}/checkpoint")


# Models


def attrition_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    return M.attrition_risk_model(tables(spark, folder))


def time_to_fill_model(spark: SparkSession, folder: str) -> DataFrame:
    return M.time_to_fill_model(tables(spark, folder))


def offer_acceptance_model(spark: SparkSession, folder: str) -> DataFrame:
    return M.offer_acceptance_model(tables(spark, folder))


def headcount_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return M.headcount_forecast(tables(spark, folder))


def tenure_band_attrition(spark: SparkSession, folder: str) -> DataFrame:
    return W.tenure_band_attrition(tables(spark, folder))


def open_requisition_pipeline(spark: SparkSession, folder: str) -> DataFrame:
    return T.open_requisition_pipeline(tables(spark, folder))


def manager_team_attrition(spark: SparkSession, folder: str) -> DataFrame:
    return P.manager_team_attrition(tables(spark, folder))


def headcount_bridge(spark: SparkSession, folder: str) -> DataFrame:
    return W.headcount_bridge(tables(spark, folder))


def application_stage_timeline(spark: SparkSession, folder: str) -> DataFrame:
    return R.application_stage_timeline(tables(spark, folder))


def requisition_fill_curve(spark: SparkSession, folder: str, as_of: datetime.date = R.DEFAULT_AS_OF) -> DataFrame:
    return R.requisition_fill_curve(tables(spark, folder), as_of)


def requisition_backlog_ageing(
    spark: SparkSession, folder: str, start: datetime.date = R.DEFAULT_START, as_of: datetime.date = R.DEFAULT_AS_OF
) -> DataFrame:
    return R.requisition_backlog_ageing(tables(spark, folder), start, as_of)


def label_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    return K.label_suggestions(tables(spark, folder))


def exits_by_last_assignment(spark: SparkSession, folder: str) -> DataFrame:
    return E.exits_by_last_assignment(tables(spark, folder))


EMPLOYMENT_SKETCHES = "summaries/people_employed"


def people_employed_any_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Stores the sketches of who was employed, then counts people from them."""
    store = _store(spark, folder)
    store.write(E.employment_sketches(tables(spark, folder)), EMPLOYMENT_SKETCHES)
    return E.people_employed_any_mix(store.read(EMPLOYMENT_SKETCHES))


def leaving_risk_factors(spark: SparkSession, folder: str) -> DataFrame:
    return E.leaving_risk_factors(E.leaving_cases(tables(spark, folder)))


def exits_explained(spark: SparkSession, folder: str, months: int = 12) -> DataFrame:
    return E.exits_explained(tables(spark, folder), months)


def hiring_budget_outlook(spark: SparkSession, folder: str) -> DataFrame:
    return E.hiring_budget_outlook(tables(spark, folder))


def public_headcount_release(spark: SparkSession, folder: str) -> DataFrame:
    return disclosure.public_headcount_release(tables(spark, folder))


def apply_delivery_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Brings the raw tables stored for ``folder`` up to date with the extracts that it holds now."""
    return D.apply_delivery_changes(spark, _raw_reader(spark, folder), _store(spark, folder))


def load_readable_extracts(spark: SparkSession, folder: str, max_unreadable_share: float = 0.015) -> DataFrame:
    return D.load_readable_extracts(spark, _raw_reader(spark, folder), _store(spark, folder), max_unreadable_share)


def stream_stalled_applications(
    spark: SparkSession, folder: str, as_of: datetime.date = R.DEFAULT_AS_OF, idle_limit: int = 14
) -> DataFrame:
    _, root = _stream_root(spark, folder, "stalled_applications")
    feed = S.read_feed(spark, folder, STAGE_EVENTS)
    return S.stream_stalled_applications(feed, tables(spark, folder), f"{root}/activity", f"{root}/checkpoint", as_of, idle_limit)
