"""Operational reports and dashboard feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetchurn.jobs.inputs import DEFAULT_AS_OF, Inputs
from fleetchurn.operators import reports
from fleetchurn.sources.schemas import FREQUENCY_COLUMNS, INACTIVE


def churn_rate_by_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churn rate and average importance per country, band and company stage."""
    return reports.churn_rate_by_segment(Inputs(spark, source_dir).features())


def country_product_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly purchases, quantity and value per transaction country and product type."""
    return reports.country_product_monthly(Inputs(spark, source_dir).purchases)


def site_activity_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top ten filling sites per country by purchase value."""
    i = Inputs(spark, source_dir)
    return reports.site_activity_ranking(i.purchases, i.cards, i.sites)


def late_arrival_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Late arrivals and longest delay per purchase day."""
    return reports.late_arrival_report(Inputs(spark, source_dir).purchases)


def customer_rolling_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trailing 30-day spend per customer and purchase day."""
    i = Inputs(spark, source_dir)
    return reports.customer_rolling_spend(i.purchases, i.cards, i.customers)


def top_churners_by_importance(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten most important churned customers per country."""
    return reports.top_churners_by_importance(Inputs(spark, source_dir).features())


def approx_distinct_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct cards, owners and sites per transaction country."""
    i = Inputs(spark, source_dir)
    return reports.approx_distinct_counts(i.raw_transactions, i.cards)


def dormant_active_cards(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, days: int = 90) -> DataFrame:
    """Active cards without a purchase in the last ``days`` days."""
    i = Inputs(spark, source_dir)
    return reports.dormant_active_cards(i.cards, i.purchases, as_of, days)


def distinct_country_sites(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct (transaction country, site) pairs."""
    return reports.distinct_country_sites(Inputs(spark, source_dir).raw_transactions)


def transactions_by_card_status(spark: SparkSession, source_dir: str, status: str = INACTIVE) -> DataFrame:
    """Purchases made with cards of a given status."""
    i = Inputs(spark, source_dir)
    return reports.transactions_by_card_status(i.purchases, i.cards, status, sample_source=i.raw_transactions)


def transactions_with_churn(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every wide purchase row with its customer's churn label."""
    i = Inputs(spark, source_dir)
    return reports.transactions_with_churn(i.purchases, i.cards, i.customers, i.features(), sample_source=i.raw_transactions)


def class_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count and share of churned and retained customers."""
    return reports.class_balance(Inputs(spark, source_dir).features())


def value_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Frequency of each categorical feature value, most frequent first."""
    return reports.value_counts(Inputs(spark, source_dir).features(), FREQUENCY_COLUMNS)


def label_encode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Categorical feature values replaced by their sorted position."""
    return reports.label_encode(Inputs(spark, source_dir).features(), FREQUENCY_COLUMNS)
