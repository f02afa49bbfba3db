"""Seeded synthetic customers, cards and purchases, generated on the cluster.

Rows come from ``spark.range`` and every value from a keyed hash of the row
id, so a table of any size is generated in parallel, identically on every run,
without row data on the driver.  Owners and cards are drawn with replacement
by joining a hashed index to a dense row index of the parent table.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetchurn.functions.hashing import hash32, hash60, pick, uuid_from
from fleetchurn.functions.timeutil import lit_date, lit_utc_timestamp
from fleetchurn.operators import skew
from fleetchurn.operators.indexing import hashed_row_index
from fleetchurn.sources import schemas

# Value domains of the generated customer attributes.
COUNTRIES = ["Poland", "Ukraine", "UK", "Germany", "Netherlands"]
BANDS = ["Gold", "Silver", "Bronze"]
SIC_CODES = [
    "transportation", "agriculture", "manufacturing", "service", "real estate",
    "whole sale trading", "delivery", "business process", "energy",
]
STAGES = ["decline", "stable", "growing"]
LEGAL_STRUCTURES = ["Private ltd.", "cooperation", "government", "partnership", "NGO", "proprietary"]
CARD_STATUSES = ["Active", "Suspended", "Inactive"]

# Products by type, with the unit and the inclusive quantity and amount ranges of each type.
PRODUCTS = {
    "Fuel": ["petrol", "Hydrogen", "diesel", "CNG"],
    "Fee": ["telematics", "toll fee"],
    "Service": ["lubricant", "coolant", "food", "vehicle servicing"],
}
UNITS = {"Fuel": "Litre", "Fee": "Count", "Service": "Count"}
QUANTITY_RANGES = {"Fuel": (50, 199), "Fee": (1, 1), "Service": (1, 9)}
AMOUNT_RANGES = {"Fuel": (100, 499), "Fee": (20, 79), "Service": (100, 999)}

# Filling-site id ranges (inclusive) per country.
SITE_RANGES = {"Poland": (1, 49), "Ukraine": (51, 64), "UK": (66, 79), "Germany": (81, 104), "Netherlands": (110, 137)}

FAR_PAST = _dt.date(1900, 1, 1)
FAR_FUTURE = _dt.date(2099, 1, 1)


def _between(seed: int, salt: str, key: Column, lo: int, hi: int) -> Column:
    """Uniform integer in [lo, hi]."""
    return (F.lit(lo) + F.pmod(hash32(seed, salt, key), F.lit(hi - lo + 1))).cast("bigint")


def _days_back(seed: int, salt: str, key: Column, as_of, span: int) -> Column:
    return F.date_sub(lit_date(as_of), F.pmod(hash32(seed, salt, key), F.lit(span)).cast("int"))


def generate_customers(spark: SparkSession, n: int, seed: int = 0, as_of=_dt.date(2026, 1, 1)) -> DataFrame:
    """``n`` customers with the customer schema and value domains."""
    i = F.col("id")
    country = pick(COUNTRIES, hash32(seed, "country", i))
    ts = lit_utc_timestamp(_dt.datetime.combine(as_of, _dt.time()))
    df = spark.range(n).select(
        uuid_from(seed, "customer", i).alias("customer_id"),
        country.alias("registered_country"),
        F.lit("EU").alias("region"),
        _between(seed, "manager", i, 100, 499).alias("account_manager"),
        pick(SIC_CODES, hash32(seed, "sic", i)).alias("SIC_code"),
        _days_back(seed, "created", i, as_of, 3 * 365 + 1).alias("created_date"),
        F.date_add(F.date_sub(lit_date(as_of), 2 * 365), F.pmod(hash32(seed, "valid", i), F.lit(7 * 365 + 1)).cast("int")).alias("valid_upto_date"),
        pick(BANDS, hash32(seed, "band", i)).alias("banding"),
        country.alias("office_head_quarter"),
        _between(seed, "staff", i, 100, 4999).alias("employee_count"),
        _between(seed, "worth", i, 1000, 49999).alias("net_worth_million_dollar"),
        _between(seed, "profit", i, -1000, 49999).alias("profit_loss_million_dollar"),
        _between(seed, "energy", i, 1, 99).alias("energy_buying_strength"),
        _between(seed, "transport", i, 1, 99).alias("transportation_buying_strength"),
        _between(seed, "it", i, 1, 99).alias("IT_buying_strength"),
        pick(STAGES, hash32(seed, "stage", i)).alias("company_stage"),
        pick(LEGAL_STRUCTURES, hash32(seed, "legal", i)).alias("legal_structure"),
        ts.alias("insert_timestamp"),
        ts.alias("update_timestamp"),
    )
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schemas.CUSTOMERS.fields])


def generate_cards(customers: DataFrame, ratio: float = 2.5, seed: int = 0, as_of=_dt.date(2026, 1, 1)) -> DataFrame:
    """``int(ratio * customers)`` cards, owners drawn with replacement, three equally likely statuses.

    Lifecycle dates are left empty; ``card_lifecycle_dates`` derives them.
    """
    spark = customers.sparkSession
    owners = hashed_row_index(customers.select("customer_id"), "customer_id", seed=seed, salt="owner-index")
    n_customers = customers.count()
    n_cards = int(ratio * n_customers)
    i = F.col("id")
    ts = lit_utc_timestamp(_dt.datetime.combine(as_of, _dt.time()))
    draws = spark.range(n_cards).select(
        i, F.pmod(hash60(seed, "owner", i), F.lit(max(n_customers, 1))).alias("_idx")
    )
    cards = draws.join(owners.select("_idx", "customer_id"), "_idx").select(
        "customer_id",
        uuid_from(seed, "card", i).alias("card_id"),
        pick(CARD_STATUSES, hash32(seed, "status", i)).alias("card_status"),
        F.lit(FAR_PAST).alias("effective_start_date"),
        F.lit(FAR_FUTURE).alias("effective_end_date"),
        ts.alias("insert_timestamp"),
        ts.alias("update_timestamp"),
    )
    for c in ("card_start_date", "customer_valid_upto_date", "card_inactive_date", "card_suspend_date", "card_valid_upto_date"):
        cards = cards.withColumn(c, F.lit(None).cast("date"))
    return cards


def generate_transactions(cards: DataFrame, batches: int = 5, seed: int = 0, as_of=_dt.date(2026, 1, 1)) -> DataFrame:
    """``batches`` batches of one purchase per card each, cards drawn with replacement.

    Name, unit, quantity and amount depend on the product type; the site lies in
    the purchase country's id range.  Purchase times are left empty;
    ``transaction_dates`` assigns them.
    """
    spark = cards.sparkSession
    indexed = hashed_row_index(cards.select("card_id"), "card_id", seed=seed, salt="card-index")
    n_cards = cards.count()
    i = F.col("id")
    ptype = pick(list(PRODUCTS), hash32(seed, "type", i))
    names = F.create_map(*[x for t, ns in PRODUCTS.items() for x in (F.lit(t), F.array(*[F.lit(n) for n in ns]))])
    name_list = names[ptype]
    name = F.element_at(name_list, (F.pmod(hash32(seed, "name", i), F.size(name_list)) + 1).cast("int"))

    def by_type(ranges: dict, salt: str) -> Column:
        out = F.lit(None).cast("bigint")
        for t, (lo, hi) in ranges.items():
            out = F.when(ptype == F.lit(t), _between(seed, salt, i, lo, hi)).otherwise(out)
        return out

    country = pick(list(SITE_RANGES), hash32(seed, "country", i))
    site = F.lit(None).cast("bigint")
    for c, (lo, hi) in SITE_RANGES.items():
        site = F.when(country == F.lit(c), _between(seed, "site", i, lo, hi)).otherwise(site)
    unit = F.lit(None).cast("string")
    for t, u in UNITS.items():
        unit = F.when(ptype == F.lit(t), F.lit(u)).otherwise(unit)
    ts = lit_utc_timestamp(_dt.datetime.combine(as_of, _dt.time()))
    draws = spark.range(batches * n_cards).select(
        i, F.pmod(hash60(seed, "card", i), F.lit(max(n_cards, 1))).alias("_idx")
    )
    return draws.join(indexed.select("_idx", "card_id"), "_idx").select(
        uuid_from(seed, "transaction", i).alias("transaction_id"),
        "card_id",
        name.alias("product_name"),
        ptype.alias("product_type"),
        by_type(QUANTITY_RANGES, "quantity").alias("purchase_quantity"),
        unit.alias("unit"),
        by_type(AMOUNT_RANGES, "amount").alias("transaction_amount"),
        F.lit("EUR").alias("transaction_currency"),
        country.alias("transaction_country"),
        F.lit("").alias("transaction_city"),
        site.alias("site_id"),
        F.lit(None).cast("timestamp").alias("transaction_date_time"),
        ts.alias("insert_timestamp"),
        ts.alias("update_timestamp"),
    )


def card_lifecycle_dates(cards: DataFrame, customers: DataFrame, seed: int = 0, as_of=_dt.date(2026, 1, 1)) -> DataFrame:
    """Each card's start, inactive, suspend and validity dates from its status and owner.

    Inactive and suspended cards get a seeded day between the owner's creation
    and ``as_of``; validity is the owner's, or 1900-01-01 for inactive cards.
    """
    owners = customers.select(
        F.col("customer_id").alias("_owner"),
        F.col("created_date").alias("card_start_date"),
        F.col("valid_upto_date").alias("customer_valid_upto_date"),
    )
    j = cards.select("card_id", "customer_id", "card_status").join(owners, F.col("customer_id") == F.col("_owner"), "left")
    start = F.col("card_start_date")
    span = F.lit(1) + F.datediff(lit_date(as_of), start)

    def random_day(salt: str) -> Column:
        u = hash32(seed, salt, F.col("card_id")) / F.lit(float(2**32))
        return F.date_add(start, F.floor(u * span).cast("int"))

    status = F.col("card_status")
    return j.select(
        "card_id",
        "customer_id",
        "card_status",
        "card_start_date",
        "customer_valid_upto_date",
        F.when(status == F.lit("Inactive"), random_day("inactive")).alias("card_inactive_date"),
        F.when(status == F.lit("Suspended"), random_day("suspend")).alias("card_suspend_date"),
        F.when(status.isin("Active", "Suspended"), F.col("customer_valid_upto_date"))
        .when(status == F.lit("Inactive"), F.lit(FAR_PAST))
        .alias("card_valid_upto_date"),
    )


def transaction_dates(
    purchases: DataFrame,
    cards: DataFrame,
    seed: int = 0,
    as_of=_dt.date(2026, 1, 1),
    sample_source: DataFrame | None = None,
    more: list[str] | None = None,
) -> DataFrame:
    """A seeded purchase day (midnight UTC) within the period the card was usable.

    ``more`` are further columns of ``purchases`` to return with it.
    """
    more = more or []
    c = cards.select(
        "card_id", F.col("card_status").alias("_status"), F.col("card_start_date").alias("_start"),
        F.col("card_inactive_date").alias("_inactive"), F.col("card_suspend_date").alias("_suspend"),
    )
    j = skew.skew_safe_join(
        purchases.select("transaction_id", "card_id", *more), c, "card_id", "transaction_id", "left", sample_source=sample_source
    )
    status = F.col("_status")
    end = (
        F.when(status == F.lit("Active"), lit_date(as_of))
        .when(status == F.lit("Inactive"), F.col("_inactive"))
        .when(status == F.lit("Suspended"), F.col("_suspend"))
    )
    u = hash32(seed, "txn_date", F.col("transaction_id")) / F.lit(float(2**32))
    day = F.date_add(F.col("_start"), F.floor(u * (F.lit(1) + F.datediff(end, F.col("_start")))).cast("int"))
    midnight = F.timestamp_seconds(F.unix_date(day).cast("bigint") * F.lit(86400))
    return j.select("transaction_id", "card_id", midnight.alias("transaction_date_time"), *more)
