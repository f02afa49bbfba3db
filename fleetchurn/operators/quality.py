"""Validation of purchase records against cards, products and sites."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetchurn.operators import skew

# Rules in the order they are checked; the first that fails is the reason.
REASONS = ["unknown_card", "missing_time", "bad_product", "bad_site"]


def with_rejection_reason(
    purchases: DataFrame, cards: DataFrame, products: DataFrame, sites: DataFrame, sample_source: DataFrame | None = None
) -> DataFrame:
    """Purchases with a ``reason`` column: the first failed rule, NULL when valid.

    Products and sites are fixed reference tables, so they are broadcast; the
    card check is a left join on the card key, where adaptive execution splits
    the busiest card's partition.
    """
    known_cards = cards.select("card_id", F.lit(True).alias("_card_known")).dropDuplicates(["card_id"])
    product_types = products.select("product_name", F.col("product_type").alias("_declared_type"))
    site_countries = sites.select("site_id", F.col("site_country").alias("_site_country"))
    j = (
        skew.skew_safe_join(purchases, known_cards, "card_id", "transaction_id", "left", sample_source=sample_source)
        .join(F.broadcast(product_types), "product_name", "left")
        .join(F.broadcast(site_countries), "site_id", "left")
    )
    bad_product = (
        F.col("product_type").isNull()
        | F.col("_declared_type").isNull()
        | (F.col("product_type") != F.col("_declared_type"))
    )
    bad_site = (
        F.col("site_id").isNull()
        | F.col("_site_country").isNull()
        | F.col("transaction_country").isNull()
        | (F.col("_site_country") != F.col("transaction_country"))
    )
    reason = (
        F.when(F.col("_card_known").isNull(), F.lit("unknown_card"))
        .when(F.col("transaction_date_time").isNull(), F.lit("missing_time"))
        .when(bad_product, F.lit("bad_product"))
        .when(bad_site, F.lit("bad_site"))
    )
    return j.select(*purchases.columns, reason.alias("reason"))
