"""Loading the raw extracts into stored tables, safely rerunnable.

Each load writes a new version through the table store, so a stopped load
leaves the previous table in place and rerunning it is harmless.  Purchases
are appended in load batches (calendar days of ``insert_timestamp``); the
commit log records each day with a sum over its records, and a rerun skips the
days that have not changed, so nothing is lost or stored twice.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetchurn.functions.timeutil import lit_utc_timestamp, utc_date
from fleetchurn.operators import dedup, generate, quality
from fleetchurn.sources import raw, schemas
from fleetchurn.sources.store import TableStore

CUSTOMERS_TABLE = "customers"
CARDS_TABLE = "cards"
TRANSACTIONS_TABLE = "transactions"
# Only a table with derived purchase times has this column, which holds the delivered ones.
DELIVERED_TIME = "delivered_date_time"


class RejectedRows(ValueError):
    """Raised when raw rows break a promise the load depends on."""


def require_present(df: DataFrame, column: str, table: str) -> None:
    """Reject an extract holding rows without ``column``."""
    bad = df.filter(F.col(column).isNull()).limit(1).count()
    if bad:
        raise RejectedRows(f"{table}: rows without {column}")


def _load_with_rejects(store: TableStore, raw_rows: DataFrame, kept: DataFrame, key: str, table: str) -> DataFrame:
    """Replace ``table`` with ``kept`` and ``<table>_rejected`` with the rows lacking ``key``, in one commit."""
    kept_path = store.write_files(kept, table)
    rejected_path = store.write_files(raw_rows.filter(F.col(key).isNull()), f"{table}_rejected")
    store.commit([(table, kept_path, "overwrite"), (f"{table}_rejected", rejected_path, "overwrite")])
    return store.spark.read.parquet(kept_path)


def load_customer_master(spark: SparkSession, source_dir: str, store: TableStore, table: str = CUSTOMERS_TABLE) -> DataFrame:
    """One current row per customer, all 19 columns unchanged, replacing the stored table.

    Rows without a customer id are set aside in ``<table>_rejected``.
    """
    customers = raw.customers(spark, source_dir)
    return _load_with_rejects(store, customers, dedup.current_customers(customers), "customer_id", table)


def load_card_master(spark: SparkSession, source_dir: str, store: TableStore, table: str = CARDS_TABLE) -> DataFrame:
    """One row per card, all 12 columns unchanged, replacing the stored table.

    Rows without a card id are set aside in ``<table>_rejected``.
    """
    cards = raw.cards(spark, source_dir)
    return _load_with_rejects(store, cards, dedup.unique_cards(cards), "card_id", table)


def loaded_batches(store: TableStore, prefix: str) -> set[str]:
    """The load days appended under ``prefix``, each as it was then (see ``_load_days``)."""
    return {mark for tag in store.tags(prefix + ":") for mark in tag.removeprefix(prefix + ":").split("|")}


def _load_days(records: DataFrame) -> list[tuple[_dt.date, str]]:
    """Each load day, oldest first, with a mark that changes when records are added to it."""
    ids = F.sum(F.xxhash64("transaction_id").cast("decimal(38,0)"))
    # one row per calendar day, however many records there are
    days = records.groupBy("_load_date").agg(F.count(F.lit(1)).alias("n"), ids.alias("ids")).collect()
    return sorted((r["_load_date"], f"{r['_load_date']}={r['n']}/{r['ids']}") for r in days if r["_load_date"])


def append_new_records(store: TableStore, records: DataFrame, table: str, tag: str) -> None:
    """Store the earliest record of each purchase in ``records``, as one commit.

    Purchases already stored are skipped, unless the record here was delivered
    before the stored one: then it takes its place.
    """
    if not store.exists(table):
        fresh = dedup.first_deliveries_of_many(records).select(*schemas.TRANSACTION_COLUMNS)
        store.append(fresh, table, tag=tag)
        return
    stored = store.read(table, schemas.TRANSACTIONS)
    records = records.where(F.col("transaction_id").isNotNull()).select(*schemas.TRANSACTION_COLUMNS)
    # most purchases come once and are new; only the others are shuffled and compared
    shared = dedup.shared_ids(records, stored)
    fresh, seen = dedup.apart_from(records, stored, shared)
    _, known = dedup.apart_from(stored, records, shared)
    known = known.select("transaction_id", F.col("insert_timestamp").alias("_stored_at"))
    news = dedup.first_deliveries(seen).join(known, "transaction_id", "left").where(
        F.col("_stored_at").isNull() | (F.col("insert_timestamp") < F.col("_stored_at"))
    )
    news = news.checkpoint(eager=True)
    older = news.where(F.col("_stored_at").isNotNull()).select("transaction_id")
    news = fresh.unionByName(news.select(*schemas.TRANSACTION_COLUMNS))
    if older.isEmpty():
        store.append(news, table, tag=tag)
    else:
        store.overwrite(stored.join(older, "transaction_id", "left_anti").unionByName(news), table, tag=tag)


def restore_delivered_times(store: TableStore, table: str = TRANSACTIONS_TABLE) -> None:
    """Give purchases whose times were derived (``dated_transactions``) their delivered times back."""
    if store.exists(table):
        stored = store.read(table)
        if DELIVERED_TIME in stored.columns:
            delivered = stored.withColumn("transaction_date_time", F.col(DELIVERED_TIME))
            store.overwrite(delivered.select(*schemas.TRANSACTION_COLUMNS), table)


def append_transaction_batches(
    store: TableStore,
    records: DataFrame,
    table: str = TRANSACTIONS_TABLE,
    days_per_commit: int = 366,
    stop_after: int | None = None,
) -> DataFrame:
    """Append load batches (calendar days of ``insert_timestamp``), oldest first.

    Days are committed in groups of ``days_per_commit``, so a stop costs one
    group at most.  A day is skipped only while it holds exactly the records it
    was loaded with; one that has gained records is loaded again and adds what is
    new.  ``stop_after`` ends the run after that many commits, as a stop would.
    Purchase times that were derived in the stored table are restored first.
    Returns the stored table.
    """
    restore_delivered_times(store, table)
    prefix = f"batch-{table}"
    dated = records.withColumn("_load_date", utc_date(F.col("insert_timestamp")))
    done = loaded_batches(store, prefix)
    pending = [(day, mark) for day, mark in _load_days(dated) if mark not in done]
    for commits, start in enumerate(range(0, len(pending), days_per_commit), 1):
        days, marks = zip(*pending[start : start + days_per_commit], strict=True)
        # a range on the stored column, by which files of other days can be skipped
        loaded = F.col("insert_timestamp")
        within = dated.where((loaded >= lit_utc_timestamp(days[0])) & (loaded < lit_utc_timestamp(days[-1] + _dt.timedelta(1))))
        batch = within.where(F.col("_load_date").isin(*days)).drop("_load_date")
        append_new_records(store, batch, table, f"{prefix}:{'|'.join(marks)}")
        if commits == stop_after:
            break
    return store.read(table, schemas.TRANSACTIONS)


def quarantine_invalid_transactions(
    spark: SparkSession, source_dir: str, store: TableStore
) -> DataFrame:
    """Split first deliveries into clean and quarantined records, stored in one commit."""
    records = raw.transactions(spark, source_dir)
    checked = quality.with_rejection_reason(
        dedup.first_deliveries(records), raw.cards(spark, source_dir), raw.products(spark, source_dir),
        raw.sites(spark, source_dir), sample_source=records,
    )
    checked = checked.checkpoint(eager=True)
    clean = checked.filter(F.col("reason").isNull()).select(*schemas.TRANSACTION_COLUMNS)
    rejected = checked.filter(F.col("reason").isNotNull()).select("transaction_id", "card_id", "reason")
    clean_path = store.write_files(clean, "clean_transactions")
    rejected_path = store.write_files(rejected, "quarantined_transactions")
    store.commit([("clean_transactions", clean_path, "overwrite"), ("quarantined_transactions", rejected_path, "overwrite")])
    return spark.read.parquet(rejected_path)


def _replace_columns(rows: DataFrame, values: DataFrame, key: str) -> DataFrame:
    """``rows`` with the columns that ``values`` holds for the same ``key`` in place of their own.

    If ``values`` has brought all columns of ``rows`` along, there is nothing to join.
    """
    if set(rows.columns) <= set(values.columns):
        return values.select(*rows.columns)
    new = [c for c in values.columns if c != key]
    return rows.drop(*new).join(values, key).select(*rows.columns)


def dated_cards(spark: SparkSession, source_dir: str, store: TableStore, seed: int = 0, as_of=_dt.date(2026, 1, 1)) -> DataFrame:
    """Replace the stored card table with one whose lifecycle dates are derived; returns the dates."""
    cards = dedup.unique_cards(raw.cards(spark, source_dir))
    customers = dedup.current_customers(raw.customers(spark, source_dir))
    dates = generate.card_lifecycle_dates(cards, customers, seed, as_of)
    stored = store.overwrite(_replace_columns(cards, dates, "card_id"), CARDS_TABLE)
    return stored.select(*dates.columns)


def dated_transactions(spark: SparkSession, source_dir: str, store: TableStore, seed: int = 0, as_of=_dt.date(2026, 1, 1)) -> DataFrame:
    """Replace the stored transaction table with one whose purchase days are derived; returns the days.

    New deliveries are appended first.  The delivered times stay in a column of
    their own, from which the next load restores them.
    """
    records = raw.transactions(spark, source_dir)
    purchases = append_transaction_batches(store, records)
    cards = dedup.unique_cards(raw.cards(spark, source_dir))
    kept = purchases.withColumn(DELIVERED_TIME, F.col("transaction_date_time"))
    # the days are derived beside the other columns, as joining them later would shuffle all purchases again
    more = [c for c in kept.columns if c not in ("transaction_id", "card_id", "transaction_date_time")]
    dates = generate.transaction_dates(kept, cards, seed, as_of, sample_source=records, more=more)
    stored = store.overwrite(_replace_columns(kept, dates, "transaction_id"), TRANSACTIONS_TABLE)
    return stored.select("transaction_id", "card_id", "transaction_date_time")
