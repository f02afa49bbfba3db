"""What-if adjustments of a customer segment, and scoring of the adjusted cohort.

A reproducible sample of retained customers is drawn by a keyed hash, part of
one country's sample is adjusted as if those customers were leaving (or
growing), and the adjusted rows replace the originals by customer id before
scoring.  Factors are arguments; nothing here draws them at random.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetchurn.functions.hashing import uniform
from fleetchurn.functions.timeutil import lit_utc_timestamp, lit_date, utc_midnight
from fleetchurn.sources.schemas import FEATURE_COLUMNS

SCORED_COLUMNS = [c for c in FEATURE_COLUMNS if c not in ("customer_created_date", "churn")]
PREDICTION_COLUMNS = SCORED_COLUMNS + ["predictions", "prediction_date_time"]


def retained_cohort(features: DataFrame, fraction: float = 0.1, seed: int = 0) -> DataFrame:
    """Feature rows labelled 'N' whose ``u(seed, 'cohort', customer_id)`` is below ``fraction``."""
    return features.filter(
        (F.col("churn") == F.lit("N")) & (uniform(seed, "cohort", F.col("customer_id")) < F.lit(fraction))
    )


def _closed_cards() -> dict[str, Column]:
    """The card counts of a customer whose active cards all become inactive."""
    return {
        "active_card_count": F.when(F.col("active_card_count").isNotNull(), F.lit(0)).cast("bigint"),
        "inactive_card_count": (F.col("total_card_count") - F.col("suspended_card_count")).cast("bigint"),
    }


def _segment(cohort: DataFrame, country: str, fraction: float, seed: int) -> DataFrame:
    return cohort.filter(
        (F.col("registered_country") == F.lit(country))
        & (uniform(seed, "segment", F.col("customer_id")) < F.lit(fraction))
    )


def segment_decline(
    cohort: DataFrame,
    country: str = "Netherlands",
    fraction: float = 0.5,
    value_cut: float = 0.5,
    count_cut: float = 0.5,
    site_cut: float = 0.7,
    seed: int = 0,
) -> DataFrame:
    """Cut monthly spend, purchase counts and visits; move active cards to inactive."""
    rows = _segment(cohort, country, fraction, seed)
    return rows.select(
        "customer_id",
        (F.col("avg_mnthly_txn_value") - F.lit(value_cut) * F.col("avg_mnthly_txn_value")).alias("avg_mnthly_txn_value"),
        (F.col("avg_mnthly_txn_count") - F.lit(count_cut) * F.col("avg_mnthly_txn_count")).alias("avg_mnthly_txn_count"),
        (F.col("visiting_site_count").cast("double") - F.lit(site_cut) * F.col("visiting_site_count").cast("double")).alias("visiting_site_count"),
        *[value.alias(name) for name, value in _closed_cards().items()],
    )


def decline_cases(customers: DataFrame, cuts: list[int], site_cut: float = 0.7) -> DataFrame:
    """Every customer once per spending cut (in percent) with its cards kept, and once with them closed.

    Adds ``cut_percent``, ``cards_closed`` and ``lost_value``, the monthly spend before the cut.
    A cut of 0 leaves spending and visits as they are.
    """
    left = 1 - F.col("cut_percent") / 100
    visits = F.col("visiting_site_count").cast("double")
    cases = (
        customers.withColumn("lost_value", F.coalesce("avg_mnthly_txn_value", F.lit(0.0)))
        .withColumn("cut_percent", F.explode(F.array(*[F.lit(cut) for cut in cuts])))
        .withColumn("cards_closed", F.explode(F.array(F.lit(False), F.lit(True))))
    )
    changed = {
        "avg_mnthly_txn_value": F.col("avg_mnthly_txn_value") * left,
        "avg_mnthly_txn_count": F.col("avg_mnthly_txn_count") * left,
        "visiting_site_count": F.when(F.col("cut_percent") == 0, visits).otherwise(visits - F.lit(site_cut) * visits),
    }
    closed = {name: F.when(F.col("cards_closed"), value).otherwise(F.col(name)) for name, value in _closed_cards().items()}
    return cases.withColumns(changed | closed)


def segment_growth(
    cohort: DataFrame,
    country: str = "Germany",
    fraction: float = 0.5,
    value_gain: float = 0.1,
    count_gain: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Raise monthly spend and purchase counts."""
    rows = _segment(cohort, country, fraction, seed)
    return rows.select(
        "customer_id",
        (F.col("avg_mnthly_txn_value") + F.lit(value_gain) * F.col("avg_mnthly_txn_value")).alias("avg_mnthly_txn_value"),
        (F.col("avg_mnthly_txn_count") + F.lit(count_gain) * F.col("avg_mnthly_txn_count")).alias("avg_mnthly_txn_count"),
    )


def merge_adjusted(cohort: DataFrame, adjusted: DataFrame) -> DataFrame:
    """Cohort rows with adjusted columns replaced by customer id; others kept.

    One left join on the customer key (the adjusted rows are a subset of the
    cohort).  The site count becomes a double throughout; label and creation
    date are dropped.
    """
    changed = [c for c in adjusted.columns if c != "customer_id"]
    adj = adjusted.select("customer_id", F.lit(True).alias("_adjusted"), *[F.col(c).alias(f"_adj_{c}") for c in changed])
    joined = cohort.join(adj, "customer_id", "left")
    out = []
    for c in SCORED_COLUMNS:
        col = F.col(c)
        if c in changed:
            col = F.when(F.col("_adjusted"), F.col(f"_adj_{c}")).otherwise(F.col(c))
        if c == "visiting_site_count":
            col = col.cast("double")
        elif c in changed:
            col = col.cast(dict((f.name, f.dataType) for f in cohort.schema.fields)[c])
        out.append(col.alias(c))
    return joined.select(*out)


def stamp_predictions(scored: DataFrame, run_ts) -> DataFrame:
    """Keep rows predicted to churn, with ``predictions`` 1.0 and the run time in whole seconds."""
    return scored.filter(F.col("predictions") == F.lit(1.0)).select(
        *SCORED_COLUMNS,
        F.col("predictions").cast("double").alias("predictions"),
        F.date_trunc("second", lit_utc_timestamp(run_ts)).alias("prediction_date_time"),
    )


def daily_alerts(predictions: DataFrame, as_of) -> DataFrame:
    """Stored predictions stamped on the UTC day ``as_of``."""
    start = utc_midnight(lit_date(as_of))
    end = utc_midnight(F.date_add(lit_date(as_of), 1))
    return predictions.filter(
        (F.col("prediction_date_time") >= start) & (F.col("prediction_date_time") < end)
    ).select(*PREDICTION_COLUMNS)
