"""Spending drops, card survival, graph changes, what-if sweeps, alert reasons and model promotion."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from fleetchurn.jobs import history, scenarios
from fleetchurn.operators import graph, importance, spending, survival
from fleetchurn.plans import observed, scoring, training
from fleetchurn.sources import schemas
from fleetchurn.sources.store import TableStore
from tests.fixtures import card, customer, frame, purchase


def _clearest_fall(spend):
    """(split, share explained) by trying every split of a list of monthly sums."""
    def error(part):
        return sum((x - sum(part) / len(part)) ** 2 for x in part)

    falls = [
        (round(error(spend[:k]) + error(spend[k:]), 6), k)
        for k in range(1, len(spend))
        if sum(spend[:k]) * (len(spend) - k) > sum(spend[k:]) * k
    ]
    return (min(falls)[1], 1 - min(falls)[0] / error(spend)) if falls else (None, None)


def test_spending_drops_equal_those_of_trying_every_split(spark):
    draw = random.Random(3)
    expected, customers, cards, purchases = {}, [], [], []
    for c in range(60):
        months = draw.randint(1, 12)
        spend = [draw.choice([0, 0, 0, 5, 20, -7]) for _ in range(months)]
        bought = [m for m in range(months) if spend[m]]
        if not bought:
            continue
        created = draw.choice([None, dt.date(2025, 13 - months, 20)])
        if created is None:  # months then start with the first purchase
            spend = spend[bought[0]:]
        customers.append(customer(str(c), "UK", created, (1, 2, 3), "stable"))
        cards.append(card(f"k{c}", str(c), "Active"))
        first = 13 - len(spend)
        for m, amount in enumerate(spend):
            if amount:
                purchases.append(purchase(f"{c}-{m}", f"k{c}", "Fuel", amount, 1, transaction_date_time=dt.datetime(2025, first + m, 3)))
        split, explained = _clearest_fall(spend)
        expected[str(c)] = (None if split is None else dt.date(2025, first + split, 1), explained)
    tables = (frame(spark, purchases, schemas.TRANSACTIONS), frame(spark, cards, schemas.CARDS), frame(spark, customers, schemas.CUSTOMERS))
    found = {r.customer_id: r for r in spending.spend_drops(*tables, dt.date(2026, 1, 1)).collect()}
    assert found.keys() == expected.keys() and len(found) > 40
    for c, (month, explained) in expected.items():
        assert found[c].drop_month == month
        assert found[c].explained == (None if explained is None else pytest.approx(explained))


def test_suspended_and_active_cards_only_count_as_at_risk(spark):
    start = dt.date(2025, 12, 1)
    cards = [
        card("1", "a", "Inactive", card_start_date=start, card_inactive_date=start + dt.timedelta(10)),
        card("2", "a", "Suspended", card_start_date=start, card_suspend_date=start + dt.timedelta(10)),
        card("3", "a", "Active", card_start_date=start),
        card("4", "a", "Inactive", card_start_date=start, card_inactive_date=start + dt.timedelta(20)),
        card("5", "a", "Inactive", card_start_date=start, card_inactive_date=start - dt.timedelta(1)),
        card("6", "a", "Inactive", card_start_date=start),
        card("7", "a", None, card_start_date=start),
        card("8", "unknown", "Active", card_start_date=start),
    ]
    owner = frame(spark, [customer("a", "UK", None, (1, 2, 3), None)], schemas.CUSTOMERS)
    lives = survival.card_lives(frame(spark, cards, schemas.CARDS), dt.date(2026, 1, 1))
    found = survival.survival_by_segment(lives, owner, ["banding", "company_stage"]).collect()
    rows = sorted((r.feature, r.value, r.days, r.at_risk, r.closed, round(r.survival, 9)) for r in found)
    assert rows == [
        (*segment, *point)
        for segment in (("banding", "Gold"), ("company_stage", None))
        for point in ((10, 4, 1, 0.75), (20, 2, 1, 0.375))
    ]


def _applied(old, changes):
    vertices = {(r.entity_type, r.entity_id): dict(r.properties) for r in old[0].collect()}
    edges = {tuple(r) for r in old[1].select("src_type", "src_id", "relationship", "dst_type", "dst_id").collect()}
    for r in sorted(changes.collect(), key=lambda r: r.step):
        source = (r.entity_type, r.entity_id)
        if r.relationship is None:
            if r.change == "delete":
                assert not any(source in (e[:2], e[3:]) for e in edges)
                del vertices[source]
            else:
                assert (source in vertices) == (r.change == "update")
                merged = vertices.get(source, {}) | r.properties
                vertices[source] = {k: v for k, v in merged.items() if v is not None}
        else:
            edge = (*source, r.relationship, r.target_type, r.target_id)
            assert source in vertices and edge[3:] in vertices
            (edges.add if r.change == "create" else edges.remove)(edge)
    return vertices, edges


def test_graph_changes_turn_one_graph_into_the_other(spark):
    vertex = "entity_type string, entity_id string, properties map<string,string>"
    edge = "src_type string, src_id string, relationship string, dst_type string, dst_id string"
    old = (
        spark.createDataFrame([("C", "1", {"a": "x", "b": "y"}), ("C", "2", {"a": "x"}), ("K", "1", {"s": "on"})], vertex),
        spark.createDataFrame([("C", "1", "owns", "K", "1"), ("C", "2", "owns", "K", "1")], edge),
    )
    new = (
        spark.createDataFrame([("C", "1", {"a": "X", "c": "z"}), ("C", "3", {}), ("K", "1", {"s": "on"})], vertex),
        spark.createDataFrame([("C", "1", "owns", "K", "1"), ("C", "3", "owns", "K", "1")], edge),
    )
    changes = graph.graph_changes(old, new)
    update = changes.where("change = 'update'").collect()
    assert [r.properties for r in update] == [{"a": "X", "c": "z", "b": None}]
    assert changes.count() == 5
    assert _applied(old, changes) == _applied(new, graph.graph_changes(new, new))
    assert graph.graph_changes(new, new).isEmpty()


def test_stored_graph_changes_can_be_replayed(spark, sf001):
    changes = history.entity_graph_updates(spark, sf001)
    store = TableStore.for_source(spark, sf001)
    new = store.read("entity_vertices"), store.read("entity_edges")
    nothing = new[0].limit(0), new[1].limit(0)
    assert _applied(nothing, graph.graph_changes(nothing, new)) == _applied(new, graph.graph_changes(new, new))
    assert store.read("entity_graph_changes").count() == changes.count() > 0


def test_typical_values_are_medians_and_modes(spark):
    rows = spark.createDataFrame([(1, "b"), (2, "a"), (7, "a"), (8, "b"), (None, None), (None, None)], "n long, t string")
    assert importance.typical_values(rows, ["n"], ["t"]) == {"n": 4.5, "t": "a"}
    assert importance.typical_values(rows.limit(0), ["n"], ["t"]) == {"n": None, "t": None}


def test_sweeps_and_reasons_agree_with_scoring(spark, sf01):
    reasons = scenarios.alert_reasons(spark, sf01).collect()
    store = TableStore.for_source(spark, sf01)
    model, features = training.load_model(store), scenarios.Inputs(spark, sf01).features()
    predicted = {r.customer_id for r in store.read(scoring.PREDICTIONS_TABLE).collect()}
    ranks = {}
    for r in reasons:
        assert r.probability > 0.5 and r.drop == r.probability - r.typical_probability
        ranks.setdefault((r.customer_id, r.probability), []).append((r.reason_rank, -r.drop))
    assert {c for c, _ in ranks} == predicted and len(ranks) == len(predicted) > 0
    for found in ranks.values():
        assert [rank for rank, _ in sorted(found)] == list(range(1, 27))
        assert [drop for _, drop in sorted(found)] == sorted(drop for _, drop in found)

    swept = scenarios.scenario_sweep(spark, sf01).collect()
    retained = features.where("churn = 'N'")
    plain = training.batch_score(model, retained).groupBy("registered_country").agg(F.count("*").alias("n"), F.sum("predictions").alias("lost"))
    expected = {r.registered_country: (r.n, r.lost) for r in plain.collect()}
    assert len(swept) == 22 * len(expected)
    for r in swept:
        assert r.customers == expected[r.registered_country][0] >= r.lost_customers
        if r.cut_percent == 0 and not r.cards_closed:
            assert r.lost_customers == expected[r.registered_country][1]


def test_the_better_model_is_put_into_use_and_the_other_kept(spark, sf01):
    found = {r.model: r for r in history.model_promotion(spark, sf01).collect()}
    better = found["retrained"].roc_auc > found["current"].roc_auc
    assert (found["current"].in_use, found["retrained"].in_use) == (not better, better)
    assert found["current"].train_rows < found["retrained"].train_rows
    store = TableStore.for_source(spark, sf01)
    in_use = training.load_model(store, observed.MODEL_IN_USE)
    assert store.exists(observed.REPLACED_MODEL) == better
    snapshots = store.read(observed.OBSERVED_TABLE)
    assert observed.models.churn_probability(in_use, snapshots.limit(5)).where("probability between 0 and 1").count() == 5

    one_class = snapshots.where("stopped_buying = 0")
    alone = observed.promote_better(store, one_class, history.SNAPSHOT_DAYS[-2], history.SNAPSHOT_DAYS[-1]).collect()
    assert [(r.model, r.roc_auc, r.in_use) for r in alone] == [("current", None, True), ("retrained", None, False)]
