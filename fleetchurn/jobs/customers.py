"""Customer features and the per-customer measures they are built from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetchurn.jobs.inputs import DEFAULT_AS_OF, Inputs
from fleetchurn.operators import features
from fleetchurn.sources.store import TableStore


def customer_features(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Build the 29-column customer feature table and replace the stored one."""
    table = Inputs(spark, source_dir).features(as_of)
    return TableStore.for_source(spark, source_dir).overwrite(table, "customer_features")


def build_transaction_wide(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join every purchase to its card and customer and replace the stored wide table."""
    table = Inputs(spark, source_dir).wide()
    return TableStore.for_source(spark, source_dir).overwrite(table, "transaction_wide")


def total_transaction_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum of purchase amounts per customer with at least one purchase."""
    return features.total_transaction_value(Inputs(spark, source_dir).activity())


def total_transaction_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of purchases per customer with at least one purchase."""
    return features.total_transaction_count(Inputs(spark, source_dir).activity())


def card_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct purchasing cards per customer, overall and by status."""
    return features.card_counts(Inputs(spark, source_dir).activity())


def site_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct filling sites visited per customer."""
    return features.site_count(Inputs(spark, source_dir).activity())


def product_type_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchases per customer and product type, one column per type."""
    return features.product_type_pivot(Inputs(spark, source_dir).activity())


def age_months(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each current customer's age in 30-day months at ``as_of``."""
    customers = Inputs(spark, source_dir).customers
    return customers.select(
        "customer_id", features.age_months(F.col("created_date"), as_of).alias("age_months")
    )


def monthly_averages(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Average monthly purchase value and count per purchasing customer."""
    inputs = Inputs(spark, source_dir)
    base = features.base_features(inputs.activity(), inputs.customers, as_of)
    return base.select("customer_id", "avg_mnthly_txn_value", "avg_mnthly_txn_count")


def buy_strength(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean buying strength of each current customer."""
    customers = Inputs(spark, source_dir).customers
    return customers.select("customer_id", features.buy_strength(customers).alias("buy_strength"))


def company_stage_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ordinal company-stage score of each current customer."""
    customers = Inputs(spark, source_dir).customers
    return customers.select(
        "customer_id",
        features.company_stage_score(F.col("company_stage")).alias("company_stage_score"),
    )


def churn_label(spark: SparkSession, source_dir: str, threshold: float = features.CHURN_THRESHOLD) -> DataFrame:
    """Churn label from purchasing-card counts."""
    counts = features.card_counts(Inputs(spark, source_dir).activity())
    return counts.select(
        "customer_id",
        features.churn_label(F.col("inactive_card_count"), F.col("total_card_count"), threshold).alias("churn"),
    )


MINMAX_COLUMNS = ["avg_mnthly_txn_value", "avg_mnthly_txn_count", "age_months", "total_card_count"]


def minmax_scale(spark: SparkSession, source_dir: str) -> DataFrame:
    """The numeric importance inputs rescaled to [0, 1] over all customers."""
    table = Inputs(spark, source_dir).features()
    bounds = features.minmax_bounds(table, MINMAX_COLUMNS)
    return table.select(
        "customer_id",
        *[features.minmax_scaled(F.col(c), bounds[c]).alias(c) for c in MINMAX_COLUMNS],
    )


def importance_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """Importance score of each customer of the feature table."""
    return Inputs(spark, source_dir).features().select("customer_id", "importance_score")
