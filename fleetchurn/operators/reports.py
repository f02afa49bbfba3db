"""Operational reports over purchases, cards and customer features.

Where a report ranks rows within a group (top sites, top churners) it uses
``row_number() <= k``; Spark turns that filter into a partial group limit that
runs before the shuffle, so no task ever holds a whole group.  Purchase-grain
inputs are reduced by a partial aggregate before any join with cards, so the
one very busy card is combined map-side.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml.feature import StringIndexer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetchurn.functions.timeutil import (
    as_date,
    lit_utc_timestamp,
    utc_date,
    utc_month_start,
)
from fleetchurn.operators.skew import skew_safe_join
from fleetchurn.operators.wide import transaction_wide
from fleetchurn.sources.schemas import ACTIVE, INACTIVE, TRANSACTION_COLUMNS

MICROS_PER_HOUR = 3_600_000_000.0


def churn_rate_by_segment(features: DataFrame) -> DataFrame:
    """Churn rate and mean importance per country, band and company stage."""
    return features.groupBy("registered_country", "banding", "company_stage").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.count_if(F.col("churn") == F.lit("Y")).cast("bigint").alias("churned"),
        (F.count_if(F.col("churn") == F.lit("Y")) / F.count(F.lit(1))).cast("double").alias("churn_rate"),
        F.avg("importance_score").alias("avg_importance"),
    )


def country_product_monthly(purchases: DataFrame) -> DataFrame:
    """Monthly purchase count, quantity and value per country and product type."""
    return (
        purchases.filter(F.col("transaction_date_time").isNotNull())
        .groupBy(
            utc_month_start(F.col("transaction_date_time")).alias("month"),
            "transaction_country",
            "product_type",
        )
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("txn_count"),
            F.sum("purchase_quantity").cast("bigint").alias("total_quantity"),
            F.sum("transaction_amount").cast("bigint").alias("total_amount"),
        )
    )


def top_k_per_group(df: DataFrame, group: str, order: list, k: int) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered in column ``rank``."""
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def site_activity_ranking(purchases: DataFrame, cards: DataFrame, sites: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` sites per country by purchase value, with purchase and customer counts.

    ``sites`` is a fixed reference table (one row per filling site), so it is
    broadcast; purchases are first reduced to one row per (site, card).
    """
    per_site_card = (
        purchases.filter(F.col("site_id").isNotNull())
        .groupBy("site_id", "card_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("transaction_amount").alias("amount"))
    )
    owners = cards.select("card_id", "customer_id")
    per_site = (
        per_site_card.join(owners, "card_id", "left")
        .groupBy("site_id")
        .agg(
            F.sum("n").cast("bigint").alias("txn_count"),
            F.sum("amount").cast("bigint").alias("total_amount"),
            F.count_distinct("customer_id").cast("bigint").alias("customers"),
        )
    )
    ranked_input = per_site.join(
        F.broadcast(sites.select("site_id", "site_name", "site_country")), "site_id"
    )
    ranked = top_k_per_group(
        ranked_input, "site_country", [F.col("total_amount").desc(), F.col("site_id").asc()], k
    )
    return ranked.select(
        "site_country", F.col("rank").cast("int").alias("rank"), "site_id", "site_name",
        "txn_count", "total_amount", "customers",
    )


def late_arrival_report(purchases: DataFrame, late_hours: float = 48.0) -> DataFrame:
    """Per purchase day: purchases, those that arrived late, and the longest delay.

    ``purchases`` holds each purchase's first delivery, so its
    ``insert_timestamp`` is the arrival and re-deliveries never count as late.
    """
    delay_hours = (
        F.unix_micros("insert_timestamp") - F.unix_micros("transaction_date_time")
    ) / F.lit(MICROS_PER_HOUR)
    return (
        purchases.filter(F.col("transaction_date_time").isNotNull())
        .withColumn("_delay", delay_hours)
        .groupBy(utc_date(F.col("transaction_date_time")).alias("purchase_date"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("txn_count"),
            F.count_if(F.col("_delay") > F.lit(late_hours)).cast("bigint").alias("late_count"),
            F.max("_delay").cast("double").alias("max_delay_hours"),
        )
    )


def customer_rolling_spend(
    purchases: DataFrame, cards: DataFrame, customers: DataFrame, days: int = 30
) -> DataFrame:
    """Per customer and purchase day: that day's spend and the trailing ``days``-day spend.

    Purchases are reduced to (card, day) first; the window then runs over one
    row per customer and day, so a customer's window partition is bounded by
    the calendar, not by its purchase count.
    """
    per_card_day = (
        purchases.filter(F.col("transaction_date_time").isNotNull())
        .groupBy("card_id", utc_date(F.col("transaction_date_time")).alias("purchase_date"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("transaction_amount").alias("amount"))
    )
    owners = cards.select("card_id", "customer_id").filter(F.col("customer_id").isNotNull())
    per_day = (
        per_card_day.join(owners, "card_id")
        .join(customers.select("customer_id"), "customer_id", "left_semi")
        .groupBy("customer_id", "purchase_date")
        .agg(F.sum("amount").alias("day_amount"), F.sum("n").alias("day_count"))
    )
    w = (
        Window.partitionBy("customer_id")
        .orderBy(F.unix_date("purchase_date"))
        .rangeBetween(-(days - 1), 0)
    )
    return per_day.select(
        "customer_id",
        "purchase_date",
        F.col("day_amount").cast("bigint").alias("day_amount"),
        F.sum("day_amount").over(w).cast("bigint").alias("rolling_30d_amount"),
        F.sum("day_count").over(w).cast("bigint").alias("rolling_30d_count"),
    )


def top_churners_by_importance(features: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most important churned customers in each registered country."""
    ranked = top_k_per_group(
        features.filter(F.col("churn") == F.lit("Y")),
        "registered_country",
        [F.col("importance_score").desc(), F.col("customer_id").asc()],
        k,
    )
    return ranked.select(
        "registered_country", F.col("rank").cast("int").alias("rank"), "customer_id",
        "importance_score", "total_transaction_value",
    )


def approx_distinct_counts(transactions: DataFrame, cards: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct cards, card owners and sites per transaction country.

    Sites are counted with a HyperLogLog aggregate straight off the purchases.
    Cards come from the distinct (country, card) pairs - a partial aggregate
    that collapses the busy card map-side - which are then joined to the card
    owners for an approximate owner count.  ``rsd`` is the relative standard
    deviation of the HyperLogLog estimates.
    """
    base = transactions.select("transaction_country", "card_id", "site_id")
    sites = base.groupBy("transaction_country").agg(
        F.approx_count_distinct("site_id", rsd).cast("bigint").alias("sites")
    )
    owners = cards.select("card_id", F.col("customer_id").alias("_owner"))
    per_country = (
        base.select("transaction_country", "card_id")
        .distinct()
        .join(owners, "card_id", "left")
        .groupBy("transaction_country")
        .agg(
            F.count("card_id").cast("bigint").alias("cards"),
            F.approx_count_distinct("_owner", rsd).cast("bigint").alias("customers"),
        )
    )
    sites = sites.withColumnRenamed("transaction_country", "_country")
    # a NULL country is a group of its own, so match it null-safely
    joined = per_country.join(sites, per_country["transaction_country"].eqNullSafe(sites["_country"]))
    return joined.select("transaction_country", "cards", "customers", "sites")


def dormant_active_cards(cards: DataFrame, purchases: DataFrame, as_of, days: int = 90) -> DataFrame:
    """Cards marked Active with no purchase in the ``days`` days before ``as_of``."""
    end = lit_utc_timestamp(_dt.datetime.combine(as_date(as_of), _dt.time()))
    start = lit_utc_timestamp(_dt.datetime.combine(as_date(as_of), _dt.time()) - _dt.timedelta(days=days))
    per_card = (
        purchases.filter(F.col("transaction_date_time").isNotNull() & (F.col("transaction_date_time") < end))
        .groupBy("card_id")
        .agg(
            F.max("transaction_date_time").alias("last_purchase"),
            F.max((F.col("transaction_date_time") >= start).cast("int")).alias("_recent"),
        )
    )
    active = cards.filter(F.col("card_status") == F.lit(ACTIVE)).select("card_id", "customer_id")
    return (
        active.join(per_card, "card_id", "left")
        .filter(F.coalesce(F.col("_recent"), F.lit(0)) == 0)
        .select("card_id", "customer_id", "last_purchase")
    )


def distinct_country_sites(transactions: DataFrame) -> DataFrame:
    """Distinct (transaction country, site) pairs, as written."""
    return transactions.select("transaction_country", "site_id").distinct()


def transactions_by_card_status(
    purchases: DataFrame, cards: DataFrame, status: str = INACTIVE, sample_source: DataFrame | None = None
) -> DataFrame:
    """Purchases made with cards whose status is exactly ``status``; a busy card's rows are spread by salt."""
    chosen = cards.filter(F.col("card_status") == F.lit(status)).select("card_id")
    found = skew_safe_join(purchases, chosen, "card_id", "transaction_id", "left_semi", sample_source=sample_source)
    return found.select(*TRANSACTION_COLUMNS)


def transactions_with_churn(
    purchases: DataFrame, cards: DataFrame, customers: DataFrame, features: DataFrame, sample_source: DataFrame | None = None
) -> DataFrame:
    """Every wide purchase row with its customer's churn label.

    The label is attached to the customers first (customer grain), so the
    purchase-grain joins are those of the wide table and no join meets the
    busiest customer's purchases a second time.
    """
    labelled = customers.join(features.select("customer_id", "churn"), "customer_id", "left")
    return transaction_wide(purchases, cards, labelled, extra_customer_columns=["churn"], sample_source=sample_source)


def class_balance(features: DataFrame, label: str = "churn") -> DataFrame:
    """Count and share of each label value."""
    counts = features.groupBy(label).agg(F.count(F.lit(1)).cast("bigint").alias("customers"))
    # one row per label value, so the total is a sum over a handful of rows
    total = F.sum("customers").over(Window.partitionBy(F.lit(1)))
    return counts.select(label, "customers", (F.col("customers") / total).cast("double").alias("share"))


def unpivot_text(df: DataFrame, columns: list[str], id_cols: list[str] | None = None) -> DataFrame:
    """Long form (``*id_cols``, column_name, value) of text-valued columns."""
    ids = id_cols or []
    return df.select(*ids, *[F.col(c).cast("string").alias(c) for c in columns]).unpivot(
        ids, columns, "column_name", "value"
    )


def value_counts(features: DataFrame, columns: list[str]) -> DataFrame:
    """Frequency of each non-NULL value per column, ranked most frequent first.

    The ranking window holds one row per distinct value of a column, which for
    these categorical columns is a short declared list.
    """
    counts = (
        unpivot_text(features, columns)
        .filter(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).cast("bigint").alias("count"))
    )
    w = Window.partitionBy("column_name").orderBy(F.col("count").desc(), F.col("value").asc())
    return counts.withColumn("rank", F.row_number().over(w).cast("int"))


def label_encode(df: DataFrame, columns: list[str], key: str = "customer_id") -> DataFrame:
    """Each value replaced by its 0-based position among the column's sorted distinct values.

    Uses MLlib's ``StringIndexer`` with alphabetical order (its vocabulary is
    fitted once and kept as model state); NULL stays NULL.
    """
    indexer = StringIndexer(
        inputCols=columns,
        outputCols=[f"{c}__code" for c in columns],
        stringOrderType="alphabetAsc",
        handleInvalid="keep",
    )
    out = df.select(key, *[F.col(c).cast("string").alias(c) for c in columns])
    out = indexer.fit(out).transform(out)
    return out.select(
        key,
        *[
            F.when(F.col(c).isNull(), F.lit(None)).otherwise(F.col(f"{c}__code")).cast("int").alias(c)
            for c in columns
        ],
    )
