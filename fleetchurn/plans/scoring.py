"""Scoring the adjusted retained cohort and publishing churn alerts."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetchurn.operators import importance, models, segments
from fleetchurn.plans.training import batch_score
from fleetchurn.sources.schemas import NUMERIC_FEATURES, ONE_HOT_VALUES
from fleetchurn.sources.store import TableStore

PREDICTIONS_TABLE = "churn_predictions"
REASONS_TABLE = "alert_reasons"
SPENDING_CUTS = [0, *range(50, 100, 5)]


def adjusted_cohort(features: DataFrame, fraction: float = 0.1, seed: int = 0, **decline) -> DataFrame:
    """The retained cohort with the declining segment's adjustments merged in."""
    cohort = segments.retained_cohort(features, fraction, seed)
    return segments.merge_adjusted(cohort, segments.segment_decline(cohort, seed=seed, **decline))


def churn_predictions(
    store: TableStore, features: DataFrame, model: PipelineModel, run_ts, table: str = PREDICTIONS_TABLE, **decline
) -> DataFrame:
    """Score the adjusted cohort, keep predicted churners, stamp the run and replace the stored table."""
    merged = adjusted_cohort(features, **decline)
    scored = batch_score(model, merged)
    return store.overwrite(segments.stamp_predictions(scored, run_ts), table)


def daily_alerts(store: TableStore, as_of, table: str = PREDICTIONS_TABLE) -> DataFrame:
    """Stored predictions made on the UTC day ``as_of``."""
    return segments.daily_alerts(store.read(table), as_of)


def scenario_sweep(features: DataFrame, model: PipelineModel, cuts: list[int] | None = None) -> DataFrame:
    """Per country, spending cut and fate of the cards: how many retained customers the model would call churners.

    ``lost_monthly_value`` is what those customers spent a month before the cut.
    """
    retained = features.where(F.col("churn") == F.lit("N"))
    scored = batch_score(model, segments.decline_cases(retained, cuts or SPENDING_CUTS))
    lost = F.col("predictions") == F.lit(1.0)
    return scored.groupBy("registered_country", "cut_percent", "cards_closed").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(lost).alias("lost_customers"),
        F.sum(F.when(lost, F.col("lost_value")).otherwise(F.lit(0.0))).alias("lost_monthly_value"),
    )


def alert_reasons(store: TableStore, predicted: DataFrame, features: DataFrame, model: PipelineModel) -> DataFrame:
    """Per predicted churner, every feature by how far the churn probability drops once it is as usual.

    What is usual comes from the customers labelled as retained.  The reasons are
    stored beside the predictions.
    """
    usual = importance.typical_values(features.where(F.col("churn") == F.lit("N")), NUMERIC_FEATURES, list(ONE_HOT_VALUES))
    cases = importance.cases_with_typical_values(predicted, usual)
    return store.overwrite(importance.ranked_drops(models.churn_probability(model, cases), "customer_id"), REASONS_TABLE)
