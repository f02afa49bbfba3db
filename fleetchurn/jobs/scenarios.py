"""What-if scenarios, churn predictions and alerts."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from fleetchurn.functions.timeutil import as_utc_datetime
from fleetchurn.jobs.inputs import Inputs
from fleetchurn.operators import segments
from fleetchurn.plans import scoring, training
from fleetchurn.sources.store import TableStore


def _cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    return segments.retained_cohort(Inputs(spark, source_dir).features())


def retained_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    return _cohort(spark, source_dir)


def segment_decline(spark: SparkSession, source_dir: str) -> DataFrame:
    return segments.segment_decline(_cohort(spark, source_dir))


def segment_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return segments.segment_growth(_cohort(spark, source_dir))


def merge_adjusted(spark: SparkSession, source_dir: str) -> DataFrame:
    cohort = _cohort(spark, source_dir)
    return segments.merge_adjusted(cohort, segments.segment_decline(cohort))


def churn_predictions(spark: SparkSession, source_dir: str, run_ts=None) -> DataFrame:
    """Score the adjusted cohort with the saved model and replace the stored predictions."""
    run_ts = as_utc_datetime(run_ts) if run_ts is not None else _dt.datetime.now(tz=_dt.timezone.utc)
    store = TableStore.for_source(spark, source_dir)
    features = Inputs(spark, source_dir).features()
    model = training.saved_final_model(spark, store, features)
    return scoring.churn_predictions(store, features, model, run_ts)


def daily_alerts(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Today's stored predictions (a scoring run is made first when none is stored)."""
    store = TableStore.for_source(spark, source_dir)
    now = _dt.datetime.now(tz=_dt.timezone.utc)
    if not store.exists(scoring.PREDICTIONS_TABLE):
        churn_predictions(spark, source_dir, now)
    return scoring.daily_alerts(store, as_of if as_of is not None else now.date())


def scenario_sweep(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many retained customers of each country would look lost as their spending falls."""
    store = TableStore.for_source(spark, source_dir)
    features = Inputs(spark, source_dir).features()
    return scoring.scenario_sweep(features, training.saved_final_model(spark, store, features))


def alert_reasons(spark: SparkSession, source_dir: str, run_ts=None) -> DataFrame:
    """Score the cohort anew, and rank what drives the prediction of each customer found."""
    run_ts = as_utc_datetime(run_ts) if run_ts is not None else _dt.datetime.now(tz=_dt.timezone.utc)
    store = TableStore.for_source(spark, source_dir)
    features = Inputs(spark, source_dir).features().checkpoint(eager=True)
    model = training.saved_final_model(spark, store, features)
    predicted = scoring.churn_predictions(store, features, model, run_ts)
    return scoring.alert_reasons(store, predicted, features, model)
