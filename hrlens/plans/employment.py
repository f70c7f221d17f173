"""Who is employed, who leaves, and what hiring would add, from rows that can be trusted.

A clean table keeps repeated rows and rows that contradict each other. These jobs
take one row per key instead, and none where the rows of a key differ.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hrlens.functions.parsing import parse_number
from hrlens.functions.text import trimmed
from hrlens.functions.vocab import UNKNOWN_BAND
from hrlens.operators.combinations import explain_rise
from hrlens.operators.quality import agreed_rows
from hrlens.plans.checks import TABLE_KEYS
from hrlens.plans.clean import CleanTables
from hrlens.session import settle
from hrlens.sources.extracts import APPROVALS

UNKNOWN = "Unknown"


def trusted(t: CleanTables, name: str) -> DataFrame:
    """The rows of a clean fact table that have a key of their own."""
    return agreed_rows(t.table(name), TABLE_KEYS[name])


def with_label(df: DataFrame, dimension: DataFrame, key: str, label: str) -> DataFrame:
    """Adds the smallest ``label`` that the dimension lists for ``key``, or Unknown."""
    names = dimension.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(label).alias(label))
    return df.join(names, key, "left").withColumn(label, F.coalesce(label, F.lit(UNKNOWN)))


def latest_before(events: DataFrame, states: DataFrame, on: str, event_key: str, at: str, state_at: str) -> DataFrame:
    """Joins to each event the last state of the same ``on`` whose ``state_at`` is not after the event's ``at``.

    ``event_key`` must be unique, and so must ``on`` with ``state_at``. Events
    without such a state keep nulls. The work grows with the states of those
    that have an event, not with all states.
    """
    carried = [c for c in states.columns if c != on]
    seen = events.select(event_key, on, F.col(at).alias("__at")).join(states, on).where(F.col(state_at) <= F.col("__at"))
    last = seen.groupBy(event_key).agg(F.max_by(F.struct(*carried), state_at).alias("state"))
    return events.join(last.select(event_key, "state.*"), event_key, "left")


def _months(day: str) -> Column:
    return F.year(day) * 12 + F.month(day)


def exits_by_last_assignment(t: CleanTables) -> DataFrame:
    """Every exit with the department, location, job and manager that the employee last had.

    The assignment is that of the latest snapshot up to the month of the exit. An
    exit without one gets its department from the event itself.
    """
    exits = trusted(t, "clean_employee_events").where((F.col("event_type_clean") == "Termination") & F.col("event_date").isNotNull())
    exits = exits.select("event_id", "employee_id", "event_date", "event_month", "termination_type_clean", "from_department_id", "to_department_id")
    months = trusted(t, "clean_employee_snapshots").select(
        "employee_id", F.col("month_start").alias("snapshot_month"), "department_id", "location_id", "job_id", "manager_id", "tenure_band"
    )
    found = latest_before(exits, months, "employee_id", "event_id", "event_month", "snapshot_month")
    return found.select(
        "event_id",
        "employee_id",
        "event_date",
        "termination_type_clean",
        "snapshot_month",
        (_months("event_month") - _months("snapshot_month")).alias("months_back"),
        F.coalesce("department_id", "from_department_id", "to_department_id").alias("department_id"),
        "location_id",
        "job_id",
        "manager_id",
        F.coalesce("tenure_band", F.lit(UNKNOWN_BAND)).alias("tenure_band"),
    )


# Labels by which employment is counted, in the order in which reports name them.
MIX_LABELS = ("region", "department_name_clean", "job_family", "job_level")
# Sketches of 2^14 counters miss by 0.8% as a rule, so a miss of 5% is out of the question.
SKETCH_SIZE = 14


def employment_sketches(t: CleanTables) -> DataFrame:
    """Per month and combination of labels, a sketch of the different people employed.

    Sketches of any months and groups can be merged, and people in several of
    them still count once.
    """
    people = t.snapshots.where((F.col("is_active_flag") == 1) & F.col("month_start").isNotNull() & (F.trim("employee_id") != ""))
    people = people.select("month_start", "employee_id", "location_id", "department_id", "job_id")
    people = with_label(people, t.locations, "location_id", "region")
    people = with_label(people, t.departments, "department_id", "department_name_clean")
    people = with_label(with_label(people, t.jobs, "job_id", "job_family"), t.jobs, "job_id", "job_level")
    return people.groupBy("month_start", *MIX_LABELS).agg(F.hll_sketch_agg("employee_id", SKETCH_SIZE).alias("people"))


def _mixes(labels: Sequence[str]) -> Column:
    """Every choice of ``labels``: its name, and the labels with those left out as null."""
    choices = []
    for number in range(1 << len(labels)):
        used = [label for i, label in enumerate(labels) if number >> i & 1]
        columns = [(F.col(label) if label in used else F.lit(None).cast("string")).alias(label) for label in labels]
        choices.append(F.struct(F.lit(",".join(used)).alias("grouped_by"), *columns))
    return F.array(*choices)


def people_employed_any_mix(sketches: DataFrame) -> DataFrame:
    """Different people employed per month, quarter and year for every mix of labels, from ``employment_sketches``."""
    mixes = sketches.select("month_start", "people", F.explode(_mixes(MIX_LABELS)).alias("mix")).select("month_start", "mix.*", "people")
    group = ["grouped_by", *MIX_LABELS]
    monthly = mixes.groupBy("month_start", *group).agg(F.hll_union_agg("people").alias("people"))
    periods = [F.struct(F.lit(p).alias("period"), F.trunc("month_start", p).alias("period_start")) for p in ("month", "quarter", "year")]
    merged = monthly.select(*group, "people", F.explode(F.array(*periods)).alias("p")).groupBy("p.period", "p.period_start", *group)
    return merged.agg(F.hll_sketch_estimate(F.hll_union_agg("people")).alias("people"))


RISK_FACTORS = ("tenure_band", "job_level", "region", "department_id", "part_time")


def months_at_risk(t: CleanTables) -> DataFrame:
    """Months of active employees, with ``left`` set where the employee leaves in the month after.

    The latest month is left out, as nobody knows yet who leaves after it.
    """
    months = trusted(t, "clean_employee_snapshots")
    left = months.where(F.col("employment_status_clean") == "Terminated")
    left = left.select("employee_id", F.add_months("month_start", -1).alias("month_start"), F.lit(1).alias("left"))
    latest = months.agg(F.max("month_start")).scalar()
    cases = months.where((F.col("is_active_flag") == 1) & (F.col("month_start") < latest))
    cases = cases.withColumn("part_time", F.when(F.col("fte") < 1, "yes").otherwise("no"))
    return cases.join(left, ["employee_id", "month_start"], "left")


def leaving_cases(t: CleanTables) -> DataFrame:
    """Months of active employees and exits in the month after, summed per combination of factors."""
    cases = with_label(with_label(months_at_risk(t), t.jobs, "job_id", "job_level"), t.locations, "location_id", "region")
    factors = [F.coalesce(F.col(c).cast("string"), F.lit(UNKNOWN)).alias(c) for c in RISK_FACTORS]
    return cases.groupBy(*factors).agg(F.count(F.lit(1)).alias("cases"), F.count("left").alias("exits"))


def leaving_risk_factors(cases: DataFrame) -> DataFrame:
    """How much each factor's values raise or lower the odds of leaving within a month, the others held equal.

    A logistic regression on ``leaving_cases`` with a penalty of half the sum of the
    squared effects. There are no rows if everybody or nobody leaves.
    """
    spark = cases.sparkSession
    cases = settle(cases)
    total, exits = cases.agg(F.coalesce(F.sum("cases"), F.lit(0)), F.coalesce(F.sum("exits"), F.lit(0))).first()
    effects = []
    if 0 < exits < total:
        outcomes = F.array(
            F.struct(F.lit(1.0).alias("label"), F.col("exits").cast("double").alias("weight")),
            F.struct(F.lit(0.0).alias("label"), (F.col("cases") - F.col("exits")).cast("double").alias("weight")),
        )
        # The encoder refuses blank values, so each is marked while it is learned from.
        marked = [F.concat(F.lit("="), c).alias(c) for c in RISK_FACTORS]
        rows = cases.select(*marked, F.explode(outcomes).alias("o")).select(*RISK_FACTORS, "o.*").where("weight > 0")
        numbers, flags = [f"{c}_number" for c in RISK_FACTORS], [f"{c}_flags" for c in RISK_FACTORS]
        # The learner averages over cases, so the penalty is divided by their number.
        learner = LogisticRegression(weightCol="weight", regParam=1 / total, standardization=False, tol=1e-14, maxIter=1000)
        stages = [
            StringIndexer(inputCols=list(RISK_FACTORS), outputCols=numbers, stringOrderType="alphabetAsc"),
            OneHotEncoder(inputCols=numbers, outputCols=flags, dropLast=False),
            VectorAssembler(inputCols=flags, outputCol="features"),
            learner,
        ]
        model = Pipeline(stages=stages).fit(rows)
        values = [(factor, value.removeprefix("=")) for factor, own in zip(RISK_FACTORS, model.stages[0].labelsArray, strict=True) for value in own]
        effects = [(*named, float(effect)) for named, effect in zip(values, model.stages[-1].coefficients, strict=True)]
    fitted = spark.createDataFrame(effects, "factor string, value string, effect double")
    each = F.explode(F.array(*[F.struct(F.lit(c).alias("factor"), F.col(c).alias("value")) for c in RISK_FACTORS]))
    sums = cases.select("cases", "exits", each.alias("f")).groupBy("f.factor", "f.value").agg(F.sum("cases").alias("cases"), F.sum("exits").alias("exits"))
    return sums.join(fitted, ["factor", "value"]).select("factor", "value", "cases", "exits", F.exp("effect").alias("odds_ratio"))


# What may explain a rise in exits, alone or together.
EXIT_TRAITS = ("department_name_clean", "location_name_clean", "region", "job_family", "job_level", "tenure_band", "part_time", "manager_id")


def exits_explained(t: CleanTables, months: int = 12) -> DataFrame:
    """Which groups of employees explain a rise in exits over the last ``months`` months, against as many before.

    A group is any combination of department, location, region, job family and
    level, tenure, part-time work and manager. Exits are set against the months
    that its members were employed, so growth alone is no rise.
    """
    ids = ["department_id", "location_id", "job_id", "tenure_band", "part_time", "manager_id"]
    at_risk = months_at_risk(t)
    newest = at_risk.agg(F.max("month_start").alias("day")).select(_months("day")).scalar()
    age = newest - _months("month_start")
    late, left = age < months, F.col("left").isNotNull()
    cases = at_risk.where(age < 2 * months).groupBy(*ids).agg(
        F.count_if(~late).alias("cases_before"),
        F.count_if(~late & left).alias("events_before"),
        F.count_if(late).alias("cases_after"),
        F.count_if(late & left).alias("events_after"),
    )
    cases = with_label(cases, t.departments, "department_id", "department_name_clean")
    for key, dimension, labels in (("location_id", t.locations, ("location_name_clean", "region")), ("job_id", t.jobs, ("job_family", "job_level"))):
        for label in labels:
            cases = with_label(cases, dimension, key, label)
    found = explain_rise(cases, EXIT_TRAITS)
    return found.withColumnsRenamed({"events_before": "exits_before", "events_after": "exits_after", "excess_events": "excess_exits"})


def money(c: str) -> Column:
    """An amount in dollars, written with or without spaces, commas and a leading sign."""
    return parse_number(F.regexp_replace(F.regexp_replace(F.col(c), "[ ,]", ""), r"^\$", ""))


def approved_terms(approvals: DataFrame) -> DataFrame:
    """Openings and pay band of every requisition whose approval is clear: one row, whole openings and both salaries."""
    rows = agreed_rows(approvals.withColumn("req_id", trimmed(F.col("req_id"))), ["req_id"])
    openings, low, high = parse_number(F.col("openings")), money("salary_min_usd"), money("salary_max_usd")
    terms = rows.select("req_id", openings.alias("openings"), F.least(low, high).alias("lowest"), F.greatest(low, high).alias("highest"))
    return terms.where((openings > 0) & (openings == F.floor(openings)) & low.isNotNull() & high.isNotNull())


def hiring_budget_outlook(t: CleanTables) -> DataFrame:
    """Per department, today's headcount and payroll, and what its open requisitions would add if all openings were filled."""
    months = trusted(t, "clean_employee_snapshots").select("month_start", "is_active_flag", "department_id", "base_salary_usd")
    latest = months.agg(F.max("month_start")).scalar()
    people = months.where((F.col("month_start") == latest) & (F.col("is_active_flag") == 1)).groupBy("department_id")
    people = people.agg(
        F.count(F.lit(1)).alias("active_headcount"),
        F.sum("base_salary_usd").alias("payroll_usd"),
        F.count_if(F.col("base_salary_usd").isNull()).alias("salaries_missing"),
    )
    reqs = trusted(t, "clean_requisitions").where(F.col("is_open_flag") == 1).select("req_id", "department_id")
    reqs = reqs.join(approved_terms(t.raw(APPROVALS)), "req_id", "left").groupBy("department_id")
    reqs = reqs.agg(
        F.count(F.lit(1)).alias("open_requisitions"),
        F.count_if(F.col("openings").isNull()).alias("without_terms"),
        F.sum("openings").cast("bigint").alias("openings"),
        F.sum(F.col("openings") * F.col("lowest")).alias("added_payroll_min_usd"),
        F.sum(F.col("openings") * F.col("highest")).alias("added_payroll_max_usd"),
    )
    # Adding up both sides keeps the row without a department, which a join would lose.
    measures = [c for c in (*people.columns, *reqs.columns) if c != "department_id"]
    both = people.unionByName(reqs, allowMissingColumns=True).groupBy("department_id")
    both = both.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in measures])
    names = t.departments.groupBy("department_id").agg(F.min("department_name_clean").alias("department_name_clean"))
    return both.join(names.where("department_id is not null"), "department_id", "left").select("department_id", "department_name_clean", *measures)
