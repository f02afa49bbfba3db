"""Per-customer features, churn label and importance score.

The plan never materialises the wide table at purchase grain.  Purchases are
first reduced to one row per card, which holds the distinct sites it was used
at - an aggregate whose partial step runs before the shuffle, so the one card
that carries a tenth of all purchases is combined map-side - and only that
small table is joined to cards and customers.  So each purchase is shuffled
once, and the joins and the customer-level aggregates work on cards.  The
result equals aggregating the wide table row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetchurn.functions.timeutil import lit_date
from fleetchurn.operators.wide import recode_country
from fleetchurn.sources.schemas import (
    ACTIVE,
    FEATURE_COLUMNS,
    INACTIVE,
    PRODUCT_TYPES,
    SUSPENDED,
)

# Ordinal score of each company stage; any other value, NULL included, scores 0.
STAGE_SCORES = {"decline": 1, "stable": 2, "growing": 3}

# The six importance measures, in the order they are summed.
IMPORTANCE_TERMS = [
    "buy_strength",
    "company_stage_score",
    "avg_mnthly_txn_value",
    "avg_mnthly_txn_count",
    "age_months",
    "total_card_count",
]

CHURN_THRESHOLD = 0.5


# ---------------------------------------------------------------- scalar rules
def age_months(created: Column, as_of) -> Column:
    """Days from ``created`` to ``as_of`` (a day or a column) over 30, rounded half away from zero (a double)."""
    day = as_of if isinstance(as_of, Column) else lit_date(as_of)
    return F.round(F.datediff(day, created) / F.lit(30.0), 0).cast("double")


def monthly_average(total: Column, age: Column) -> Column:
    """``total / age`` rounded half away from zero to 2 places; NULL when age is 0 or NULL."""
    return F.round(F.try_divide(total.cast("double"), age), 2)


def buy_strength(df: DataFrame) -> Column:
    """Mean of the energy, transportation and IT buying strengths; NULL if any is NULL."""
    total = (
        F.col("energy_buying_strength")
        + F.col("transportation_buying_strength")
        + F.col("IT_buying_strength")
    )
    return total.cast("double") / F.lit(3.0)


def company_stage_score(stage: Column) -> Column:
    """1 for decline, 2 for stable, 3 for growing, 0 for anything else."""
    out = F.lit(0)
    for name, score in STAGE_SCORES.items():
        out = F.when(stage == F.lit(name), F.lit(score)).otherwise(out)
    return out.cast("int")


def churn_label(inactive: Column, total: Column, threshold: float = CHURN_THRESHOLD) -> Column:
    """'Y' when inactive / total cards is at least ``threshold``, else 'N'."""
    ratio = F.try_divide(inactive.cast("double"), total.cast("double"))
    return F.when(ratio >= F.lit(threshold), F.lit("Y")).otherwise(F.lit("N"))


# ---------------------------------------------------------------- activity
ACTIVITY_SUMS = ["txn_count", "amount", "Fee_n", "Fuel_n", "Service_n"]


def _activity_aggs(count_expr: Column, amount: Column, product_type: Column) -> list[Column]:
    return [
        F.sum(count_expr).alias("txn_count"),
        F.sum(amount).alias("amount"),
        *[
            F.sum(F.when(product_type == F.lit(t), count_expr).otherwise(F.lit(0))).alias(f"{t}_n")
            for t in PRODUCT_TYPES
        ],
    ]


def card_site_activity(purchases: DataFrame, *more: str) -> DataFrame:
    """Purchase count, amount and product-type counts per (card_id, site_id), and per ``more`` columns.

    ``purchases`` holds one record per purchase.  A NULL site is its own group.
    """
    return purchases.groupBy("card_id", "site_id", *more).agg(
        *_activity_aggs(F.lit(1).cast("bigint"), F.col("transaction_amount"), F.col("product_type"))
    )


def _totals_and_sites() -> list[Column]:
    """What one row per card holds: its totals, and the distinct ``sites`` it was used at, a NULL site included."""
    sums = _activity_aggs(F.lit(1).cast("bigint"), F.col("transaction_amount"), F.col("product_type"))
    return [*sums, F.collect_set(F.struct("site_id")).alias("sites")]


def activity_from_purchases(
    purchases: DataFrame, cards: DataFrame, customers: DataFrame
) -> DataFrame:
    """Known-customer activity: one row per card, with its ``customer_id``, ``card_status`` and ``sites``.

    ``cards`` has one row per card and ``customers`` one current row per
    customer; purchases on unknown cards or of unknown owners are left out, as
    their wide rows carry no customer.
    """
    per_card = purchases.groupBy("card_id").agg(*_totals_and_sites())
    return owned_activity(per_card, cards, customers)


def activity_per_card(per_card_site: DataFrame, *more: str) -> DataFrame:
    """One row per card, with its ``sites`` and its ``more`` columns, from activity per card and site."""
    sums = [F.sum(c).alias(c) for c in ACTIVITY_SUMS]
    return per_card_site.groupBy("card_id", *more).agg(*sums, F.collect_set(F.struct("site_id")).alias("sites"))


def owned_activity(activity: DataFrame, cards: DataFrame, customers: DataFrame) -> DataFrame:
    """Activity of cards with each card's owner and current status, for known customers."""
    owners = cards.select("card_id", "customer_id", "card_status").join(
        customers.select("customer_id"), "customer_id", "left_semi"
    )
    return activity.join(owners, "card_id")


def activity_from_wide(wide: DataFrame) -> DataFrame:
    """The same activity per card, from wide rows with a known customer."""
    known = wide.filter(F.col("customer_id").isNotNull())
    return known.groupBy("customer_id", "card_id", "card_status").agg(*_totals_and_sites())


def customer_totals(counted: Column, status: Column, of: str = "") -> list[Column]:
    """Totals, cards by status and products of a customer, over its card rows for which ``counted`` holds.

    The names of the summed columns and of the totals end in ``of``.
    """

    def total(name: str) -> Column:
        return F.sum(F.when(counted, F.col(name + of))).cast("bigint")

    totals = {
        "total_txn_count": total("txn_count"),
        "total_transaction_value": total("amount"),
        "total_card_count": F.count_if(counted),
        "active_card_count": F.count_if(counted & (status == F.lit(ACTIVE))),
        "inactive_card_count": F.count_if(counted & (status == F.lit(INACTIVE))),
        "suspended_card_count": F.count_if(counted & (status == F.lit(SUSPENDED))),
        **{f"{t}_txn_cnt": total(f"{t}_n") for t in PRODUCT_TYPES},
    }
    return [value.alias(name + of) for name, value in totals.items()]


def _per_customer(activity: DataFrame) -> DataFrame:
    """Totals, purchasing-card counts by status, sites and product counts per customer."""
    # a NULL site counts as one value of its own
    sites = F.size(F.array_distinct(F.flatten(F.collect_list("sites")))).cast("bigint").alias("visiting_site_count")
    return activity.groupBy("customer_id").agg(*customer_totals(F.lit(True), F.col("card_status")), sites)


def total_transaction_value(activity: DataFrame) -> DataFrame:
    """Sum of purchase amounts per customer."""
    return activity.groupBy("customer_id").agg(
        F.sum("amount").cast("bigint").alias("total_transaction_value")
    )


def total_transaction_count(activity: DataFrame) -> DataFrame:
    """Number of purchases per customer."""
    return activity.groupBy("customer_id").agg(
        F.sum("txn_count").cast("bigint").alias("total_txn_count")
    )


def card_counts(activity: DataFrame) -> DataFrame:
    """Distinct purchasing cards per customer, overall and per status."""
    return _per_customer(activity).select(
        "customer_id", "total_card_count", "active_card_count", "inactive_card_count",
        "suspended_card_count",
    )


def site_count(activity: DataFrame) -> DataFrame:
    """Distinct sites visited per customer; a NULL site counts as one value."""
    return _per_customer(activity).select("customer_id", "visiting_site_count")


def product_type_pivot(activity: DataFrame) -> DataFrame:
    """Purchases per customer for each declared product type, zero-filled."""
    return activity.groupBy("customer_id").agg(
        *[F.sum(f"{t}_n").cast("bigint").alias(f"{t}_txn_cnt") for t in PRODUCT_TYPES]
    )


# ---------------------------------------------------------------- the table
def customer_profile(customers: DataFrame, *more: str | Column) -> DataFrame:
    """Descriptive customer columns as the feature table shows them, and ``more`` columns as they are."""
    return customers.select(
        "customer_id",
        recode_country(F.col("registered_country")).alias("registered_country"),
        "SIC_code", "banding", "office_head_quarter", "employee_count",
        "net_worth_million_dollar", "profit_loss_million_dollar", "energy_buying_strength",
        "transportation_buying_strength", "IT_buying_strength", "company_stage",
        "legal_structure", F.col("created_date").alias("customer_created_date"), *more,
    )


def base_features(activity: DataFrame, customers: DataFrame, as_of) -> DataFrame:
    """All feature columns except ``importance_score``, one row per active customer."""
    joined = customer_profile(customers).join(_per_customer(activity), "customer_id")
    return with_derived(joined, as_of).select(*[c for c in FEATURE_COLUMNS if c != "importance_score"])


def with_derived(totals: DataFrame, as_of) -> DataFrame:
    """Customers' profiles and totals with their age, monthly averages and churn label."""
    return (
        totals.withColumn("age_months", age_months(F.col("customer_created_date"), as_of))
        .withColumn("avg_mnthly_txn_value", monthly_average(F.col("total_transaction_value"), F.col("age_months")))
        .withColumn("avg_mnthly_txn_count", monthly_average(F.col("total_txn_count"), F.col("age_months")))
        .withColumn("churn", churn_label(F.col("inactive_card_count"), F.col("total_card_count")))
    )


def minmax_bounds(df: DataFrame, columns: list[str]) -> dict[str, tuple]:
    """(min, max) of each column over its non-NULL values: one small aggregate job."""
    return minmax_bounds_by(df, columns)[()]


def minmax_bounds_by(df: DataFrame, columns: list[str], *groups: str) -> dict[tuple, dict[str, tuple]]:
    """The bounds of each column for every combination of ``groups``, of which there are few."""
    aggs = []
    for c in columns:
        aggs += [F.min(c).alias(f"{c}__min"), F.max(c).alias(f"{c}__max")]
    rows = df.groupBy(*groups).agg(*aggs).collect()
    return {tuple(r[g] for g in groups): {c: (r[f"{c}__min"], r[f"{c}__max"]) for c in columns} for r in rows}


def minmax_scaled(col: Column, bounds: tuple) -> Column:
    """``(x - min) / (max - min)``; 0 for a constant column; NULL stays NULL."""
    lo, hi = bounds
    x = col.cast("double")
    if lo is None or hi is None:
        return F.lit(None).cast("double")
    if hi == lo:
        return F.when(x.isNotNull(), F.lit(0.0))
    return (x - F.lit(float(lo))) / F.lit(float(hi) - float(lo))


def importance_inputs(features: DataFrame) -> DataFrame:
    """The feature rows with the two derived importance measures added."""
    return features.withColumn("buy_strength", buy_strength(features)).withColumn(
        "company_stage_score", company_stage_score(F.col("company_stage"))
    )


def importance_score_column(bounds: dict[str, tuple]) -> Column:
    """Sum of the six scaled measures in their fixed order, rounded half to even."""
    total = None
    for term in IMPORTANCE_TERMS:
        scaled = F.coalesce(minmax_scaled(F.col(term), bounds[term]), F.lit(0.0))
        total = scaled if total is None else total + scaled
    return F.rint(total * F.lit(100.0)) / F.lit(100.0)


def add_importance_score(base: DataFrame) -> DataFrame:
    """Add ``importance_score``, scaling each measure over all rows of ``base``.

    ``base`` is read twice (bounds, then scores), so callers pass a
    checkpointed or stored table rather than a long lineage.
    """
    inputs = importance_inputs(base)
    bounds = minmax_bounds(inputs, IMPORTANCE_TERMS)
    return inputs.withColumn("importance_score", importance_score_column(bounds)).select(
        *FEATURE_COLUMNS
    )


def customer_features(
    purchases: DataFrame, cards: DataFrame, customers: DataFrame, as_of, checkpoint: bool = True
) -> DataFrame:
    """The 29-column customer feature table.

    ``purchases`` holds one record per purchase, ``cards`` one row per card and
    ``customers`` one current row per customer.  The customer-grain table is
    checkpointed (a reliable checkpoint in the session's shared checkpoint
    folder) before the global min-max scaling reads it twice.
    """
    base = base_features(activity_from_purchases(purchases, cards, customers), customers, as_of)
    if checkpoint:
        base = base.checkpoint(eager=True)
    return add_importance_score(base)
