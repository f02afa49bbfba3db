"""Observed churn, feature drift and feature importance on small made-up tables."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from fleetchurn.jobs import history as jobs
from fleetchurn.operators import drift, importance, metrics
from fleetchurn.operators import observed as observed_churn
from fleetchurn.plans import observed, training
from fleetchurn.sources import schemas
from fleetchurn.sources.store import TableStore
from tests.fixtures import card, customer, frame, purchase

LOADED = dt.datetime(2024, 6, 1)


def _extract(spark, folder, purchases):
    customers = [customer(c, "UK", dt.date(2023, 1, 1), (1, 2, 3), "stable") for c in ("a", "b", "c")]
    cards = [card(f"k{c}", c, "Active") for c in ("a", "b", "c")]
    for name, rows, schema in (
        ("fleet_customers", customers, schemas.CUSTOMERS),
        ("fuel_cards", cards, schemas.CARDS),
        ("card_transactions", purchases, schemas.TRANSACTIONS),
    ):
        frame(spark, rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def _bought(number, card_id, at, loaded=None):
    return purchase(number, card_id, "Fuel", 100, 1, transaction_date_time=at, insert_timestamp=loaded or at or LOADED)


def test_later_deliveries_change_only_the_label(spark, tmp_path):
    rows = [
        _bought("1", "ka", dt.datetime(2024, 12, 31, 23)),
        _bought("2", "ka", dt.datetime(2024, 10, 3)),  # the first day of the 90 before
        _bought("3", "ka", dt.datetime(2024, 10, 2, 23)),
        _bought("4", "ka", None),
        _bought("5", "kb", dt.datetime(2024, 12, 1)),
        _bought("6", "kb", dt.datetime(2025, 4, 1)),  # the first day after the window
        _bought("7", "kc", dt.datetime(2024, 9, 1)),
    ]
    late = [
        _bought("8", "ka", dt.datetime(2025, 1, 1)),
        _bought("9", "kb", dt.datetime(2024, 12, 20), loaded=dt.datetime(2025, 1, 1)),
        _bought("1", "ka", dt.datetime(2024, 12, 31, 23), loaded=dt.datetime(2025, 2, 1)),
    ]
    first_day = F.col("snapshot_date") == F.lit(jobs.SNAPSHOT_DAYS[0])
    before = jobs.observed_churn_table(spark, _extract(spark, tmp_path / "x", rows)).where(first_day).orderBy("customer_id").collect()
    after = jobs.observed_churn_table(spark, _extract(spark, tmp_path / "y", rows + late)).where(first_day).orderBy("customer_id").collect()
    assert [(r.customer_id, r.recent_txn_count, r.total_txn_count, r.stopped_buying) for r in before] == [("a", 2, 4, 1), ("b", 1, 1, 1)]
    assert [r.stopped_buying for r in after] == [0, 1]
    assert [r.asDict() | {"stopped_buying": 1} for r in after] == [r.asDict() for r in before]


def test_backtest_foresees_customers_and_ignores_test_labels(spark, sf01):
    rows = jobs.observed_churn_backtest(spark, sf01)
    shared = TableStore.for_source(spark, sf01)
    report = {r.judge: r for r in shared.read("observed_churn_metrics").collect()}
    assert report["model"].roc_auc >= 0.7 and report["model"].roc_auc > report["card_status_rule"].roc_auc
    found = {r.customer_id: r.probability for r in rows.collect()}
    assert all(0 <= p <= 1 for p in found.values())

    snapshots = shared.read(observed.OBSERVED_TABLE)
    last = F.col("snapshot_date") == F.lit(jobs.SNAPSHOT_DAYS[-1])
    turned = snapshots.withColumn("stopped_buying", F.when(last, 1 - F.col("stopped_buying")).otherwise(F.col("stopped_buying")))
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-observed-"))
    again = {r.customer_id: r.probability for r in observed.backtest(store, turned, jobs.SNAPSHOT_DAYS[-1]).collect()}
    assert again == pytest.approx(found, abs=1e-9)


def test_drift_is_zero_for_equal_versions_and_follows_the_old_groups(spark):
    old = spark.createDataFrame([(i, "x" if i % 2 else None) for i in range(1, 11)], "n long, t string")
    new = spark.createDataFrame([(i + 5, "y" if i % 2 else None) for i in range(1, 11)], "n long, t string")

    def psi(a, b):
        return {r.feature: r.psi for r in drift.population_stability(a, b, ["n"], ["t"]).collect()}

    assert psi(old, old) == {"n": 0.0, "t": 0.0}
    # half of the groups lose all their rows, and the last one gets six
    least = drift.LEAST_SHARE
    import math

    expected = 5 * (least - 0.1) * math.log(least / 0.1) + (0.6 - 0.1) * math.log(0.6 / 0.1)
    moved = psi(old, new)
    assert moved["n"] == pytest.approx(expected)
    assert moved["t"] == pytest.approx(2 * (least - 0.5) * math.log(least / 0.5))
    doubled = [t.withColumn("n", F.col("n") * 2) for t in (old, new)]
    assert psi(*doubled)["n"] == pytest.approx(expected)
    assert psi(old, new.limit(0)) == {"n": None, "t": None}


def test_shuffling_deals_out_every_value_of_one_feature(spark):
    rows = spark.createDataFrame([(str(i), i if i % 5 else None, f"t{i}", 1.5) for i in range(40)], "id string, n long, t string, d double")
    cases = importance.shuffled_features(rows, ["n", "t", "d"], "id").collect()
    assert len(cases) == 160
    own = {r.id: r for r in rows.collect()}
    for case in (None, "n", "t", "d"):
        group = [r for r in cases if r.shuffled == case]
        for name in ("n", "t", "d"):
            assert sorted(map(str, (r[name] for r in group))) == sorted(str(r[name]) for r in own.values())
            moved = sum(r[name] != own[r.id][name] for r in group)
            assert moved > 20 if name == case != "d" else moved == 0


def test_unused_features_have_no_drop(spark, sf01):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-drivers-"))
    from fleetchurn.jobs.inputs import Inputs

    trained = training.churn_model_training(store, Inputs(spark, sf01).features()).first()
    model = training.load_model(store)
    drivers = {r.feature: r for r in training.churn_drivers(store, model).collect()}
    assert len(drivers) == 26 and {r.driver_rank for r in drivers.values()} == set(range(1, 27))
    assert all(r.baseline_auc == pytest.approx(trained.roc_auc, abs=1e-9) for r in drivers.values())
    weights = model.stages[-1].featureImportances
    names = [c.removeprefix("p_") for c in model.stages[1].getInputCols()]
    used = {n for n, w in zip(names, weights.toArray(), strict=True) if w > 0}
    for feature, row in drivers.items():
        if not any(n == feature or n.startswith(feature + "_") for n in used):
            assert row.auc_drop == 0.0
    assert min(drivers.values(), key=lambda r: r.driver_rank).auc_drop > 0.05


def test_a_card_closed_later_was_active_and_unloaded_cards_count_only_for_the_label(spark):
    day = jobs.SNAPSHOT_DAYS[0]
    late = dt.datetime.combine(day, dt.time())
    cards = [card("k1", "a", "Inactive", update_timestamp=late), card("k2", "a", "Inactive", insert_timestamp=late, update_timestamp=late)]
    purchases = [
        _bought("1", "k1", dt.datetime(2024, 12, 1)),
        _bought("2", "k1", dt.datetime(2024, 12, 2)),
        _bought("3", "k2", dt.datetime(2024, 12, 3)),
        _bought("4", "k2", dt.datetime(2025, 1, 3)),
    ]
    totals = observed_churn.customer_snapshots(frame(spark, purchases, schemas.TRANSACTIONS), frame(spark, cards, schemas.CARDS), [day], 90)
    row = totals.collect()
    assert [(r.total_txn_count, r.total_card_count, r.active_card_count, r.inactive_card_count) for r in row] == [(2, 1, 1, 0)]
    assert [(r.recent_txn_count, r.bought_later) for r in row] == [(2, True)]


def test_areas_of_all_groups_equal_those_of_each(spark):
    rows = [(f"g{i % 3}" if i % 3 else None, i * 7 % 5 / 5, int(i * 11 % 13 > 5)) for i in range(90)] + [("one class", 0.5, 1)]
    scored = spark.createDataFrame(rows, "name string, score double, label int")
    areas = metrics.roc_auc_by_group(scored, "name")
    assert set(areas) == {None, "g1", "g2", "one class"} and areas["one class"] is None
    for name in (None, "g1", "g2"):
        assert areas[name] == pytest.approx(metrics.roc_auc_value(scored.where(F.col("name").eqNullSafe(F.lit(name)))), abs=1e-12)


def test_snapshots_shuffle_purchases_once(spark):
    days = jobs.SNAPSHOT_DAYS
    purchases = frame(spark, [_bought("1", "k1", dt.datetime(2024, 12, 1))], schemas.TRANSACTIONS)
    cards = frame(spark, [card("k1", "a", "Active")], schemas.CARDS)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = observed_churn.customer_snapshots(purchases, cards, days, 90)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # purchases by card, cards by card, and the cards' totals by customer
    assert plan.count("Exchange hashpartitioning") == 3


def test_steps_too_long_for_the_jvm_compiler_are_split(spark, sf001):
    spark.conf.unset("spark.sql.codegen.hugeMethodLimit")
    jobs.observed_churn_table(spark, sf001)
    assert int(spark.conf.get("spark.sql.codegen.hugeMethodLimit")) <= 8000
