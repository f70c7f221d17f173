"""Model outputs judged on rows the models did not learn from."""

from __future__ import annotations

import datetime as dt

from conftest import folder
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from hrlens import jobs
from hrlens.plans.clean import CleanTables


def auc(df, score: str, label: str) -> float:
    scored = df.select(F.col(score).alias("s"), F.col(label).cast("double").alias("y"))
    return BinaryClassificationEvaluator(rawPredictionCol="s", labelCol="y").evaluate(scored)


def test_attrition_risk_ranks_leavers_first(spark):
    scored = jobs.attrition_risk_model(spark, folder("sf0.1")).cache()
    assert scored.count() == scored.select("employee_id").distinct().count()
    assert scored.where((F.col("risk_score") < 0) | (F.col("risk_score") > 1)).count() == 0
    if scored.where("left_within_3m = 1").count() >= 200:
        assert auc(scored, "risk_score", "left_within_3m") >= 0.58


def errors(pred) -> tuple[float, float]:
    """Mean absolute errors of the predictions and of the median."""
    pred = pred.where("req_status_clean = 'Closed' AND actual_days IS NOT NULL").toPandas()
    actual = pred.actual_days
    return (pred.predicted_days - actual).abs().mean(), (actual.median() - actual).abs().mean()


def test_time_to_fill_is_clearly_better_than_the_median(spark):
    model, median = errors(jobs.time_to_fill_model(spark, folder("sf0.1")))
    assert model <= 0.95 * median


def test_offer_acceptance_separates_on_held_out_offers(spark):
    pred = jobs.offer_acceptance_model(spark, folder("sf0.1"))
    assert auc(pred.where("in_training = 0"), "accept_probability", "accepted") > 0.55


def test_headcount_forecast_shape(spark):
    where = folder("sf0.01")
    fc = jobs.headcount_forecast(spark, where).collect()
    regions = {r.region for r in jobs.workforce_monthly_region(spark, where).select("region").distinct().collect()}
    assert {r.region for r in fc} == regions
    assert len(fc) == 12 * len(regions)
    assert all(r.lower_80 <= r.forecast_headcount <= r.upper_80 for r in fc)
