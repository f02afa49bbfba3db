"""Observed churn: which customers really stopped buying, seen from past days."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetchurn.functions.timeutil import lit_date, lit_utc_timestamp, utc_midnight
from fleetchurn.operators.features import (
    IMPORTANCE_TERMS,
    customer_profile,
    customer_totals,
    importance_inputs,
    importance_score_column,
    minmax_bounds_by,
    with_derived,
)
from fleetchurn.sources.schemas import ACTIVE, FEATURE_COLUMNS, PRODUCT_TYPES

NEVER = _dt.date.max


def _bought_between(start: _dt.date, days: int) -> Column:
    """Whether a purchase was made in the ``days`` from the UTC midnight of ``start`` on; a null time counts as not."""
    at = F.col("transaction_date_time")
    end = start + _dt.timedelta(days=days)
    return F.coalesce((at >= lit_utc_timestamp(start)) & (at < lit_utc_timestamp(end)), F.lit(False))


def _known_from(loaded: Column, days: list[_dt.date]) -> Column:
    """The first of ``days`` by whose start a record was ``loaded``, or ``NEVER``."""
    return F.coalesce(*[F.when(loaded < lit_utc_timestamp(day), lit_date(day)) for day in days], lit_date(NEVER))


def _per_card(purchases: DataFrame, days: list[_dt.date], window: int) -> DataFrame:
    """One row per card: its totals for each of ``days`` (by number), and each site with the day it was known from."""
    known_from = _known_from(F.col("insert_timestamp"), days)
    sums = []
    for n, day in enumerate(days):
        known = F.col("known_from") <= lit_date(day)
        recent = _bought_between(day - _dt.timedelta(days=window), window)
        sums += [
            F.count_if(known).alias(f"txn_count_{n}"),
            F.sum(F.when(known, F.col("transaction_amount"))).alias(f"amount_{n}"),
            *[F.count_if(known & (F.col("product_type") == F.lit(t))).alias(f"{t}_n_{n}") for t in PRODUCT_TYPES],
            F.count_if(known & recent).alias(f"recent_{n}"),
            F.max(_bought_between(day, window)).alias(f"later_{n}"),
        ]
    site = F.when(F.col("known_from") < lit_date(NEVER), F.struct("site_id", "known_from"))
    return purchases.withColumn("known_from", known_from).groupBy("card_id").agg(*sums, F.collect_set(site).alias("sites"))


def customer_snapshots(purchases: DataFrame, cards: DataFrame, days: list[_dt.date], window: int) -> DataFrame:
    """Each customer's totals as known at the start of each of ``days``, and what it bought around that day.

    ``recent_txn_count`` counts the known purchases made in the ``window`` days before;
    ``bought_later`` tells of any purchase, known then or not, in the ``window`` days
    from the day on.  A card updated since had been active.  All days come from one pass
    over the purchases, which are shuffled once and summed up per card.
    """
    days = sorted(days)
    owners = cards.where(F.col("customer_id").isNotNull()).select(
        "card_id", "customer_id", "card_status", _known_from(F.col("insert_timestamp"), days).alias("card_from"), "update_timestamp"
    )
    totals = []
    for n, day in enumerate(days):
        known = (F.col("card_from") <= lit_date(day)) & (F.col(f"txn_count_{n}") > 0)
        status = F.when(F.col("update_timestamp") < lit_utc_timestamp(day), F.col("card_status")).otherwise(F.lit(ACTIVE))
        totals += [
            *customer_totals(known, status, of=f"_{n}"),
            F.sum(F.when(known, F.col(f"recent_{n}"))).alias(f"recent_txn_count_{n}"),
            F.max(f"later_{n}").alias(f"bought_later_{n}"),
        ]
    # a site is known once both its purchase and the card are
    sites = F.transform("sites", lambda s: F.struct(s["site_id"], F.greatest(s["known_from"], F.col("card_from")).alias("known_from")))
    customers = (
        _per_card(purchases, days, window)
        .join(owners, "card_id")
        .withColumn("sites", sites)
        .groupBy("customer_id")
        .agg(*totals, F.flatten(F.collect_list("sites")).alias("sites"))
    )

    def snapshot(n: int, day: _dt.date) -> Column:
        visited = F.transform(F.filter("sites", lambda s: s["known_from"] <= lit_date(day)), lambda s: s["site_id"])
        own = [F.col(c).alias(c.removesuffix(f"_{n}")) for c in customers.columns if c.endswith(f"_{n}")]
        # a NULL site counts as one value of its own
        return F.struct(lit_date(day).alias("snapshot_date"), *own, F.size(F.array_distinct(visited)).cast("bigint").alias("visiting_site_count"))

    snapshots = F.explode(F.array(*[snapshot(n, day) for n, day in enumerate(days)]))
    return customers.select("customer_id", snapshots.alias("s")).select("customer_id", "s.*").where(F.col("total_txn_count") > 0)


def labelled_snapshots(totals: DataFrame, versions: DataFrame) -> DataFrame:
    """The customers who had bought recently on each day, with their features then and whether they stopped.

    ``versions`` holds every loaded version of each customer, of which the latest one
    before a day counts for it.  Importance is scaled over all buying customers of its day.
    """
    loaded = versions.where(F.col("update_timestamp").isNotNull())
    # of identical copies only the last one has a period
    following = F.lead("update_timestamp").over(Window.partitionBy("customer_id").orderBy("update_timestamp"))
    periods = loaded.withColumn("_until", following)
    profiles = customer_profile(periods, "_until", F.col("update_timestamp").alias("_from"))
    day = F.col("snapshot_date")
    midnight = utc_midnight(day)
    current = (F.col("_from") < midnight) & (F.col("_until").isNull() | (F.col("_until") >= midnight))
    joined = profiles.join(totals, "customer_id").where(current).drop("_from", "_until")
    base = importance_inputs(with_derived(joined, day)).checkpoint(eager=True)
    score = F.lit(None).cast("double")
    for (of,), bounds in minmax_bounds_by(base, IMPORTANCE_TERMS, "snapshot_date").items():
        score = F.when(day == lit_date(of), importance_score_column(bounds)).otherwise(score)
    return (
        base.where(F.col("recent_txn_count") > 0)
        .withColumn("importance_score", score)
        .select("snapshot_date", *FEATURE_COLUMNS, "recent_txn_count", (~F.col("bought_later")).cast("int").alias("stopped_buying"))
    )
