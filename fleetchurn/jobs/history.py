"""How customers change between extracts, and whether a refresh stored every purchase."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetchurn.functions.timeutil import lit_utc_timestamp, utc_midnight
from fleetchurn.jobs.inputs import DEFAULT_AS_OF, Inputs
from fleetchurn.operators import dedup, drift, features, graph, history, observed, spending, survival
from fleetchurn.plans import ingest
from fleetchurn.plans import observed as observed_plans
from fleetchurn.sources import raw, schemas
from fleetchurn.sources.store import TableStore

EARLIER_DAY = _dt.date(2025, 7, 1)
SNAPSHOT_DAYS = [_dt.date(2025, month, 1) for month in (1, 4, 7, 10)]
BUYING_WINDOW = 90


def customer_version_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of each customer with its period, added to the versions stored before."""
    store = TableStore.for_source(spark, source_dir)
    known = store.read("customer_versions", schemas.CUSTOMERS)
    versions = history.version_periods(known.unionByName(raw.customers(spark, source_dir)))
    return store.overwrite(versions, "customer_versions")


def _tables_as_known(i: Inputs, day: _dt.date) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Purchases, cards and customers as loaded by the start of ``day``; a card updated since had been active."""
    midnight = lit_utc_timestamp(_dt.datetime.combine(day, _dt.time()))
    unchanged = F.col("update_timestamp") < midnight
    cards = i.raw_cards.where(F.col("insert_timestamp") < midnight)
    cards = cards.withColumn("card_status", F.when(unchanged, F.col("card_status")).otherwise(F.lit("Active")))
    return (
        dedup.first_deliveries(i.raw_transactions.where(F.col("insert_timestamp") < midnight)),
        dedup.unique_cards(cards),
        dedup.current_customers(i.raw_customers.where(unchanged)),
    )


def features_as_known(spark: SparkSession, source_dir: str, day: _dt.date) -> DataFrame:
    """The feature table as it could be built at the start of ``day``, from what was loaded by then."""
    return features.customer_features(*_tables_as_known(Inputs(spark, source_dir), day), day)


def customer_feature_changes(
    spark: SparkSession, source_dir: str, earlier: _dt.date = EARLIER_DAY, later: _dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """What changed for each customer between two days; both feature tables stay stored."""
    store = TableStore.for_source(spark, source_dir)
    old = store.overwrite(features_as_known(spark, source_dir, earlier), f"customer_features_{earlier:%Y%m%d}")
    new = store.overwrite(Inputs(spark, source_dir).features(later), "customer_features")
    return history.feature_changes(old, new)


def cohort_retention(spark: SparkSession, source_dir: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The share of each month's new customers who still buy in each later month."""
    i = Inputs(spark, source_dir)
    months = spending.customer_months(i.purchases, i.cards, i.customers)
    bought = months.select("customer_id", utc_midnight(F.col("month")).alias("transaction_date_time"))
    return history.cohort_retention(bought, i.customers, as_of)


def spend_drop_months(spark: SparkSession, source_dir: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The month from which each customer's spending fell, and how clearly."""
    i = Inputs(spark, source_dir)
    return spending.spend_drops(i.purchases, i.cards, i.customers, as_of)


def card_survival(spark: SparkSession, source_dir: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """For each customer segment, the share of cards still in use after each number of days."""
    i = Inputs(spark, source_dir)
    return survival.survival_by_segment(survival.card_lives(i.cards, as_of), i.customers, list(schemas.ONE_HOT_VALUES))


def refresh_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the delivered purchases and those in each stored table; tables never stored are built first."""
    store = TableStore.for_source(spark, source_dir)
    i = Inputs(spark, source_dir)
    if not store.exists(ingest.TRANSACTIONS_TABLE):
        ingest.append_transaction_batches(store, i.raw_transactions)
    if not store.exists("transaction_wide"):
        store.overwrite(i.wide(), "transaction_wide")
    if not store.exists("customer_features"):
        store.overwrite(i.features(), "customer_features")
    return history.reconciliation(
        i.purchases,
        store.read(ingest.TRANSACTIONS_TABLE),
        store.read("transaction_wide"),
        store.read("customer_features"),
    )


def observed_churn_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers as known on past days, labelled by whether they bought in the months after; stored for training."""
    i = Inputs(spark, source_dir)
    totals = observed.customer_snapshots(i.purchases, i.cards, SNAPSHOT_DAYS, BUYING_WINDOW)
    store = TableStore.for_source(spark, source_dir)
    return store.overwrite(observed.labelled_snapshots(totals, i.raw_customers), observed_plans.OBSERVED_TABLE)


def observed_churn_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Learn from the earlier snapshots which customers stop buying, and foretell it for the latest."""
    snapshots = observed_churn_table(spark, source_dir)
    return observed_plans.backtest(TableStore.for_source(spark, source_dir), snapshots, SNAPSHOT_DAYS[-1])


def feature_drift_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far each feature has moved since the earlier feature table."""
    old = features_as_known(spark, source_dir, EARLIER_DAY)
    new = Inputs(spark, source_dir).features()
    return drift.population_stability(old, new, schemas.NUMERIC_FEATURES, list(schemas.ONE_HOT_VALUES))


def entity_graph_updates(
    spark: SparkSession, source_dir: str, earlier: _dt.date = EARLIER_DAY
) -> DataFrame:
    """What has changed in the entity graph since ``earlier``.

    ``entity_graph_changes`` stores the changes by the step to apply them in; the
    present graph stays stored for the next comparison.
    """
    i = Inputs(spark, source_dir)
    store = TableStore.for_source(spark, source_dir)

    def entity_graph(purchases: DataFrame, cards: DataFrame, customers: DataFrame) -> tuple[DataFrame, DataFrame]:
        bought = graph.card_products(purchases, cards, customers).checkpoint(eager=True)
        buyers = graph.buying_customers(bought, customers)
        return graph.entity_vertices(buyers, bought, i.products, customers), graph.entity_edges(buyers, bought, i.products)

    old = entity_graph(*_tables_as_known(i, earlier))
    vertices, edges = entity_graph(i.purchases, i.cards, i.customers)
    new = store.overwrite(vertices, "entity_vertices"), store.overwrite(edges, "entity_edges")
    return store.overwrite(graph.graph_changes(old, new), "entity_graph_changes", partition_by=["step"]).drop("step")


def model_promotion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Retrain the observed-churn model with the newer snapshots, and use it if it foresees more."""
    snapshots = observed_churn_table(spark, source_dir)
    return observed_plans.promote_better(TableStore.for_source(spark, source_dir), snapshots, SNAPSHOT_DAYS[-2], SNAPSHOT_DAYS[-1])
