"""Loading, validating, dating and generating the raw tables."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetchurn.functions.timeutil import lit_utc_timestamp
from fleetchurn.jobs.inputs import DEFAULT_AS_OF, Inputs
from fleetchurn.operators import dedup, generate
from fleetchurn.plans import incremental, ingest, refresh, training
from fleetchurn.sources import raw
from fleetchurn.sources.store import TableStore
from fleetchurn.streaming.card_activity import stream_card_activity as _card_activity
from fleetchurn.streaming.common import transaction_stream
from fleetchurn.streaming.ingest import stream_transaction_ingest as _stream_ingest
from fleetchurn.streaming.volume import stream_daily_country_volume as _volume


def _store(spark: SparkSession, source_dir: str) -> TableStore:
    return TableStore.for_source(spark, source_dir)


def _transaction_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """The extract folder's transaction files, read as a stream."""
    return transaction_stream(spark, source_dir, name_glob="card_transactions*.parquet")


def load_customer_master(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest.load_customer_master(spark, source_dir, _store(spark, source_dir))


def load_card_master(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest.load_card_master(spark, source_dir, _store(spark, source_dir))


def append_transaction_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest.append_transaction_batches(_store(spark, source_dir), raw.transactions(spark, source_dir))


def stream_transaction_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    store = _store(spark, source_dir)
    return _stream_ingest(store, _transaction_deliveries(spark, source_dir))


def stream_daily_country_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    store = _store(spark, source_dir)
    return _volume(store, _transaction_deliveries(spark, source_dir))


def stream_card_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    store = _store(spark, source_dir)
    return _card_activity(store, _transaction_deliveries(spark, source_dir))


def quarantine_invalid_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest.quarantine_invalid_transactions(spark, source_dir, _store(spark, source_dir))


def card_lifecycle_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest.dated_cards(spark, source_dir, _store(spark, source_dir))


def transaction_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest.dated_transactions(spark, source_dir, _store(spark, source_dir))


def generate_customers(spark: SparkSession, source_dir: str, seed: int = 0) -> DataFrame:
    """As many synthetic customers as the extract holds."""
    n = dedup.current_customers(raw.customers(spark, source_dir)).count()
    return generate.generate_customers(spark, n, seed)


def generate_cards(spark: SparkSession, source_dir: str, seed: int = 0) -> DataFrame:
    """2.5 synthetic cards per customer of the extract."""
    return generate.generate_cards(dedup.current_customers(raw.customers(spark, source_dir)), 2.5, seed)


def generate_transactions(spark: SparkSession, source_dir: str, seed: int = 0) -> DataFrame:
    """Five batches of one synthetic purchase per card of the extract."""
    return generate.generate_transactions(dedup.unique_cards(raw.cards(spark, source_dir)), 5, seed)


INCREMENTAL_CUTOFF = _dt.datetime(2025, 7, 1, tzinfo=_dt.timezone.utc)


def incremental_customer_features(spark: SparkSession, source_dir: str, cutoff=INCREMENTAL_CUTOFF) -> DataFrame:
    """Build features from deliveries before ``cutoff``, then refresh them with the rest."""
    i = Inputs(spark, source_dir)
    store = TableStore(spark, f"{_store(spark, source_dir).root}/incremental-{int(cutoff.timestamp())}")
    before = i.raw_transactions.filter(F.col("insert_timestamp") < lit_utc_timestamp(cutoff))
    after = i.raw_transactions.filter(F.col("insert_timestamp") >= lit_utc_timestamp(cutoff))
    if not store.has_tag("initial"):
        incremental.refresh_features(store, before, i.cards, i.customers, DEFAULT_AS_OF, tag="initial")
    return incremental.refresh_features(store, after, i.cards, i.customers, DEFAULT_AS_OF, tag="refresh")


def churn_refresh_run(spark: SparkSession, source_dir: str, run_ts=None) -> DataFrame:
    """Run the whole refresh for today, or continue a run that stopped."""
    store = _store(spark, source_dir)
    # only a first run needs features before the refresh builds them: to train the model
    if not store.exists(training.FINAL_MODEL):
        training.churn_model_training(store, Inputs(spark, source_dir).features())
    model = training.load_model(store)
    return refresh.churn_refresh_run(spark, source_dir, store, model, run_ts=run_ts)
