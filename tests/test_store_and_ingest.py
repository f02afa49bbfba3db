"""The table store and the resumable loads."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from fleetchurn.plans import ingest
from fleetchurn.sources import raw
from fleetchurn.sources.store import TableStore


@pytest.fixture()
def store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="store-test-"))


def test_overwrite_append_and_read(spark, store):
    a = spark.createDataFrame([(1,), (2,)], "x int")
    b = spark.createDataFrame([(3,)], "x int")
    store.overwrite(a, "t")
    store.append(b, "t")
    assert sorted(r.x for r in store.read("t").collect()) == [1, 2, 3]
    store.overwrite(b, "t")
    assert [r.x for r in store.read("t").collect()] == [3]


def test_unpublished_files_are_invisible(spark, store):
    store.overwrite(spark.createDataFrame([(1,)], "x int"), "t")
    # a write that stopped before its commit leaves a folder nobody reads
    store.write_files(spark.createDataFrame([(9,)], "x int"), "t")
    assert [r.x for r in store.read("t").collect()] == [1]


def test_multi_table_commit_and_tags(spark, store):
    p1 = store.write_files(spark.createDataFrame([(1,)], "x int"), "a")
    p2 = store.write_files(spark.createDataFrame([(2,)], "x int"), "b")
    assert not store.exists("a")
    store.commit([("a", p1, "overwrite"), ("b", p2, "overwrite")], tag="both")
    assert store.has_tag("both") and store.exists("a") and store.exists("b")
    assert store.tags("bo") == {"both"}


def test_missing_table_reads_empty_with_schema(spark, store):
    assert store.read("nothing", spark.createDataFrame([], "x int").schema).count() == 0
    with pytest.raises(FileNotFoundError):
        store.read("nothing")


def test_master_loads_keep_current_rows(spark, odd, store):
    customers = ingest.load_customer_master(spark, odd, store)
    assert customers.count() == raw.customers(spark, odd).select("customer_id").distinct().count()
    assert customers.groupBy("customer_id").count().filter("count > 1").count() == 0
    cards = ingest.load_card_master(spark, odd, store)
    assert cards.count() == raw.cards(spark, odd).select("card_id").distinct().count()


def test_quarantine_partitions_ids(spark, sf001, store):
    rejected = ingest.quarantine_invalid_transactions(spark, sf001, store)
    clean = store.read("clean_transactions")
    ids = raw.transactions(spark, sf001).select("transaction_id").distinct().count()
    assert clean.count() + rejected.count() == ids
    assert set(r.reason for r in rejected.select("reason").distinct().collect()) <= {
        "unknown_card", "missing_time", "bad_product", "bad_site"
    }


def test_rows_without_a_key_are_set_aside(spark, store, tmp_path):
    from tests.fixtures import customer, frame
    from fleetchurn.sources import schemas
    import datetime as dt

    # made-up extract: one customer twice (two versions) and one row without an id
    rows = [
        customer("a", "Poland", dt.date(2024, 1, 1), (1, 2, 3), "stable"),
        customer("a", "Poland", dt.date(2024, 1, 1), (1, 2, 3), "growing", update_timestamp=dt.datetime(2024, 2, 1)),
        customer(None, "Poland", dt.date(2024, 1, 1), (1, 2, 3), "stable"),
    ]
    folder = tmp_path / "extract"
    frame(spark, rows, schemas.CUSTOMERS).write.parquet(str(folder / "fleet_customers.parquet"))
    loaded = ingest.load_customer_master(spark, str(folder), store)
    assert [(r.customer_id, r.company_stage) for r in loaded.collect()] == [("a", "growing")]
    assert store.read("customers_rejected").count() == 1


def _delivery(transaction_id, loaded, amount=100, card="c1", site=1):
    """A made-up purchase record delivered at ``loaded``."""
    import datetime as dt

    at = dt.datetime(2025, 1, 1)
    return (transaction_id, card, "diesel", "Fuel", 50, "Litre", amount, "EUR", "Poland", "", site, at, loaded, loaded)


def test_records_added_to_loaded_and_skipped_days_are_stored(spark, store):
    from datetime import datetime

    first = [_delivery("a", datetime(2025, 1, 1, 8)), _delivery("b", datetime(2025, 1, 5, 8))]
    later = [
        _delivery("c", datetime(2025, 1, 1, 9)),  # on a day already loaded
        _delivery("d", datetime(2025, 1, 3, 9)),  # on an empty day between loaded ones
        _delivery("b", datetime(2025, 1, 2, 8), amount=7),  # an earlier record of a stored purchase
    ]
    schema = ingest.schemas.TRANSACTIONS
    ingest.append_transaction_batches(store, spark.createDataFrame(first, schema))
    table = ingest.append_transaction_batches(store, spark.createDataFrame(first + later, schema))
    expected = [("a", 100), ("b", 7), ("c", 100), ("d", 100)]
    assert sorted((r.transaction_id, r.transaction_amount) for r in table.collect()) == expected


def test_stores_see_each_other_and_a_damaged_log_raises(spark, store):
    other = TableStore(spark, store.root)
    assert not store.exists("t")
    other.overwrite(spark.createDataFrame([(1,)], "x int"), "t")
    assert store.exists("t")
    with open(os.path.join(store.log_path, "part-damaged.parquet"), "w") as file:
        file.write("not a parquet file")
    with pytest.raises(Exception):
        store.exists("t")


def test_refreshed_features_follow_cards_as_they_are_now(spark, store):
    import datetime as dt

    from fleetchurn.operators import features
    from fleetchurn.plans import incremental
    from tests.fixtures import customer, frame

    schema = ingest.schemas.TRANSACTIONS
    customers = frame(spark, [customer("u", "Poland", dt.date(2024, 1, 1), (1, 2, 3), "stable")], ingest.schemas.CUSTOMERS)
    kind = "card_id string, customer_id string, card_status string"
    old = spark.createDataFrame([("c1", "u", "Active")], kind)
    new = spark.createDataFrame([("c1", "u", "Inactive"), ("c2", "u", "Active")], kind)
    first = spark.createDataFrame(
        [_delivery("a", dt.datetime(2025, 1, 1)), _delivery("b", dt.datetime(2025, 1, 1), card="c2")], schema
    )
    more = spark.createDataFrame([_delivery("c", dt.datetime(2025, 1, 2))], schema)
    as_of = dt.date(2026, 1, 1)
    incremental.refresh_features(store, first, old, customers, as_of)
    got = incremental.refresh_features(store, more, new, customers, as_of)
    rebuilt = features.customer_features(first.union(more), new, customers, as_of)
    assert got.collect() == rebuilt.select(*got.columns).collect()
    assert got.first().total_txn_count == 3 and got.first().inactive_card_count == 1


def test_later_loads_write_their_records_from_one_read(spark, sf001, store, monkeypatch):
    records, loaded = raw.transactions(spark, sf001), F.col("insert_timestamp")
    half = records.agg(F.percentile_approx(loaded.cast("double"), 0.5).cast("timestamp")).first()[0]
    ingest.append_new_records(store, records.where(loaded < F.lit(half)), "t", "first")
    written = []
    monkeypatch.setattr(store, "append", lambda rows, *_, **__: written.append(rows))
    ingest.append_new_records(store, records.where(loaded >= F.lit(half)), "t", "second")
    assert written[0]._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 1
