"""Customer versions, feature changes, retention and reconciliation on small made-up tables."""

import datetime as dt

from fleetchurn.jobs import history as jobs
from fleetchurn.operators import history
from fleetchurn.plans import ingest
from fleetchurn.sources import raw, schemas
from fleetchurn.sources.store import TableStore
from tests.fixtures import customer, frame


def _version(cid, day, stage):
    return customer(cid, "UK", dt.date(2023, 1, 1), (1, 2, 3), stage, update_timestamp=day)


def test_versions_follow_each_other_and_survive_later_extracts(spark):
    first, second = dt.datetime(2024, 1, 1), dt.datetime(2024, 3, 1)
    rows = [_version("a", first, "stable"), _version("a", second, "decline"), _version("a", first, "stable")]
    periods = history.version_periods(frame(spark, rows, schemas.CUSTOMERS)).orderBy("effective_start").collect()
    assert [(r.company_stage, r.effective_end, r.is_current) for r in periods] == [
        ("stable", second, False),
        ("decline", dt.datetime(2099, 1, 1), True),
    ]
    assert [r.effective_start for r in periods] == [dt.datetime(1900, 1, 1), second]


def test_history_is_the_same_after_loading_twice(spark, odd):
    once = jobs.customer_version_history(spark, odd)
    twice = jobs.customer_version_history(spark, odd)
    assert once.exceptAll(twice).isEmpty() and twice.exceptAll(once).isEmpty()


def test_changes_are_negated_when_versions_swap(spark, sf001):
    changes = jobs.customer_feature_changes(spark, sf001)
    store = TableStore.for_source(spark, sf001)
    old, new = store.read("customer_features_20250701"), store.read("customer_features")
    swapped = {r.customer_id: r for r in history.feature_changes(new, old).collect()}
    rows = changes.collect()
    assert len(rows) == len(swapped) == old.select("customer_id").union(new.select("customer_id")).distinct().count()
    for r in rows:
        other = swapped[r.customer_id]
        assert (r.churn_before, r.churn_after) == (other.churn_after, other.churn_before)
        assert r.total_txn_count_change is None or r.total_txn_count_change == -other.total_txn_count_change
    same = history.feature_changes(new, new).collect()
    assert all(not r.importance_score_change and r.churn_before == r.churn_after for r in same)


def test_retention_counts_buyers_per_month(spark):
    customers = [
        customer("a", "UK", dt.date(2025, 10, 5), (1, 2, 3), "stable"),
        customer("b", "UK", dt.date(2025, 10, 9), (1, 2, 3), "stable"),
        customer("c", "UK", None, (1, 2, 3), "stable"),
        customer("d", "UK", dt.date(2026, 1, 1), (1, 2, 3), "stable"),
    ]
    bought = [
        ("a", dt.datetime(2025, 10, 31, 23, 59)),
        ("a", dt.datetime(2025, 12, 1)),
        ("b", dt.datetime(2025, 12, 31)),
        ("b", dt.datetime(2025, 12, 30)),
        ("b", None),
        ("a", dt.datetime(2025, 9, 1)),
        (None, dt.datetime(2025, 11, 1)),
    ]
    wide = spark.createDataFrame(bought, "customer_id string, transaction_date_time timestamp")
    table = history.cohort_retention(wide, frame(spark, customers, schemas.CUSTOMERS), dt.date(2026, 1, 1))
    got = sorted((r.months_since, r.customers, r.active_customers, r.retention) for r in table.collect())
    assert got == [(0, 2, 1, 0.5), (1, 2, 0, 0.0), (2, 2, 2, 1.0)]


def test_reconciliation_agrees_after_a_load_and_shows_a_doubled_purchase(spark, odd, tmp_path, monkeypatch):
    monkeypatch.setattr(TableStore, "for_source", lambda spark, source_dir: TableStore(spark, str(tmp_path / "store")))
    rows = {r.stage: (r.txn_count, r.txn_value) for r in jobs.refresh_reconciliation(spark, odd).collect()}
    assert rows["delivered"] == rows["stored"] == rows["wide"]
    assert rows["wide"] == tuple(a + b for a, b in zip(rows["no_customer"], rows["features"], strict=True))
    store = TableStore.for_source(spark, odd)
    store.append(store.read("transactions").limit(1), "transactions")
    again = {r.stage: r.txn_count for r in jobs.refresh_reconciliation(spark, odd).collect()}
    assert again["stored"] == again["delivered"] + 1


def test_dated_cards_replace_the_stored_ones(spark, sf001, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    dates = ingest.dated_cards(spark, sf001, store)
    stored = store.read("cards")
    assert stored.columns == raw.cards(spark, sf001).columns
    assert stored.count() == dates.count() == raw.cards(spark, sf001).select("card_id").distinct().count()
    assert stored.where("card_status = 'Inactive' and card_start_date is not null and card_inactive_date is null").isEmpty()


def test_dated_purchases_replace_the_stored_ones_until_the_next_load(spark, sf001, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    records = raw.transactions(spark, sf001)
    delivered = ingest.append_transaction_batches(store, records)
    dates = ingest.dated_transactions(spark, sf001, store)
    stored = store.read("transactions")
    same = stored.select(*dates.columns)
    assert same.exceptAll(dates).isEmpty() and dates.exceptAll(same).isEmpty()
    assert stored.where("transaction_date_time != date_trunc('day', transaction_date_time)").isEmpty()
    assert dates.count() == delivered.count()
    again = ingest.append_transaction_batches(store, records)
    assert again.columns == delivered.columns == store.read("transactions").columns
    assert again.exceptAll(delivered).isEmpty() and delivered.exceptAll(again).isEmpty()


def test_dated_purchases_are_joined_to_their_cards_only(spark, sf001, tmp_path, monkeypatch):
    store = TableStore(spark, str(tmp_path / "store"))
    delivered = ingest.append_transaction_batches(store, raw.transactions(spark, sf001)).drop("transaction_date_time")
    written, overwrite = [], store.overwrite
    monkeypatch.setattr(store, "overwrite", lambda rows, *names: written.append(rows) or overwrite(rows, *names))
    ingest.dated_transactions(spark, sf001, store)
    assert written[0]._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1
    stored = store.read("transactions").select(*delivered.columns)
    assert stored.exceptAll(delivered).isEmpty() and delivered.exceptAll(stored).isEmpty()
