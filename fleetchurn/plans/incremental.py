"""Keeping the stored customer feature table current as purchases arrive.

Besides the feature table, the store keeps the activity per card and site it is
built from and the ids already counted.  A refresh counts only first deliveries
of new ids, adds their activity to the stored activity, joins it to the cards
and customers as they are now (a card may have changed its status, or arrived
after its purchases), rebuilds the customer-grain features (importance is
rescaled over all customers, so every score is current) and publishes the
three tables in one commit: readers see the old or the new state, never a mix,
and a rerun with the same records finds every id counted and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetchurn.operators import dedup, features
from fleetchurn.sources.store import TableStore

ACTIVITY_TABLE = "card_site_activity"
COUNTED_TABLE = "feature_counted_ids"
FEATURES_TABLE = "customer_features"

_KEYS = ["card_id", "site_id"]


def refresh_features(
    store: TableStore, records: DataFrame, cards: DataFrame, customers: DataFrame, as_of, tag: str | None = None
) -> DataFrame:
    """Add the purchases in ``records`` to the stored features; returns the stored table.

    ``records`` are raw deliveries (re-deliveries allowed), ``cards`` one row per
    card and ``customers`` one current row per customer.
    """
    spark = store.spark
    fresh = dedup.first_deliveries(records)
    if store.exists(COUNTED_TABLE):
        fresh = fresh.join(store.read(COUNTED_TABLE), "transaction_id", "left_anti")
    fresh = fresh.checkpoint(eager=True)
    delta = features.card_site_activity(fresh)
    if store.exists(ACTIVITY_TABLE):
        delta = delta.unionByName(store.read(ACTIVITY_TABLE))
    # purchases without a site are a group of their own
    activity = delta.groupBy(*_KEYS).agg(*[F.sum(c).alias(c) for c in features.ACTIVITY_SUMS])
    activity_path = store.write_files(activity, ACTIVITY_TABLE)
    activity = spark.read.parquet(activity_path)
    base = features.base_features(
        features.owned_activity(features.activity_per_card(activity), cards, customers), customers, as_of
    )
    base_path = store.write_files(base, FEATURES_TABLE + "_base")
    table = features.add_importance_score(spark.read.parquet(base_path))
    features_path = store.write_files(table, FEATURES_TABLE)
    counted_path = store.write_files(fresh.select("transaction_id"), COUNTED_TABLE)
    store.commit(
        [
            (ACTIVITY_TABLE, activity_path, "overwrite"),
            (FEATURES_TABLE, features_path, "overwrite"),
            (COUNTED_TABLE, counted_path, "append"),
        ],
        tag=tag,
    )
    return spark.read.parquet(features_path)
