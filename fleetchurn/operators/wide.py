"""The wide transaction table: every purchase with its card and customer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetchurn.operators import skew
from fleetchurn.sources.schemas import WIDE_COLUMNS

# Country spellings shortened in the raw extracts, and how reports show them.
COUNTRY_RECODE = {"UK": "United Kingdom"}


def recode_country(col: Column) -> Column:
    """Spell out a shortened country name; any other value passes through."""
    out = col
    for short, full in COUNTRY_RECODE.items():
        out = F.when(col == F.lit(short), F.lit(full)).otherwise(out)
    return out


def transaction_wide(
    transactions: DataFrame,
    cards: DataFrame,
    customers: DataFrame,
    extra_customer_columns: list[str] | None = None,
    sample_source: DataFrame | None = None,
) -> DataFrame:
    """Join cards to their customer, then purchases to both (left joins), so purchases are shuffled once.

    ``transactions`` holds one record per purchase, ``cards`` one row per card and
    ``customers`` one current row per customer.  Every purchase is kept;
    ``customer_id`` is taken from the customer side, so it is NULL when the card
    or its owner is unknown.  Registered and transaction countries are recoded
    (``UK`` becomes ``United Kingdom``); the head-office country is not.
    ``extra_customer_columns`` are further columns of ``customers`` appended at
    the end (a customer-grain label, for instance).  ``sample_source`` is the
    table the hot keys are sampled from (default ``transactions``); the raw
    purchase scan keeps the sample clear of the de-duplication shuffle.

    Both joins meet skew: one card carries about a tenth of all purchases and
    one fleet customer owns many cards.  The hot cards and owners are found in
    a 1% sample of the purchases and their rows are salted across tasks (see
    ``fleetchurn.operators.skew``).
    """
    t = transactions.select(
        "transaction_id", "card_id", "product_name", "product_type", "purchase_quantity", "unit",
        "transaction_amount", "transaction_currency", "transaction_country", "transaction_city",
        "site_id", "transaction_date_time",
    )
    c = cards.select(
        "card_id",
        F.col("customer_id").alias("_owner_id"),
        "card_status", "card_inactive_date", "card_suspend_date",
    )
    extras = extra_customer_columns or []
    cu = customers.select(
        F.col("customer_id").alias("_cust_id"),
        *extras,
        "registered_country", "region", "account_manager", "SIC_code",
        F.col("created_date").alias("customer_created_date"),
        "banding", "office_head_quarter", "employee_count", "net_worth_million_dollar",
        "profit_loss_million_dollar", "energy_buying_strength", "transportation_buying_strength",
        "IT_buying_strength", "company_stage", "legal_structure",
    )
    cu = cu.withColumn("_owner_id", F.col("_cust_id"))
    source = transactions if sample_source is None else sample_source
    sample = source.select("card_id").sample(fraction=skew.SAMPLE_FRACTION, seed=17)
    hot = skew.sampled_hot_keys_by_column(
        sample.join(c.select("card_id", "_owner_id"), "card_id", "left"), ["card_id", "_owner_id"]
    )
    hot_cards, hot_owners = hot["card_id"], hot["_owner_id"]
    owned = skew.salted_join(c, cu, "_owner_id", hot_owners, "card_id", "left")
    joined = skew.salted_join(t, owned, "card_id", hot_cards, "transaction_id", "left")
    return joined.select(
        *[
            F.col("_cust_id").alias("customer_id")
            if name == "customer_id"
            else recode_country(F.col(name)).alias(name)
            if name in ("registered_country", "transaction_country")
            else F.col(name)
            for name in WIDE_COLUMNS
        ],
        *extras,
    )
