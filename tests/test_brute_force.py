"""Queries without reference SQL, checked against direct computations and held-out accuracy."""

import json
import math
import tempfile

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from fleetchurn.jobs import graph as graph_jobs
from fleetchurn.jobs.inputs import Inputs
from fleetchurn.operators import metrics, models, profile
from fleetchurn.plans import training
from fleetchurn.sources.store import TableStore


def test_density_matches_direct_kernel_sum(spark, sf001):
    feats = Inputs(spark, sf001).features()
    column = "avg_mnthly_txn_value"
    curve = profile.density_curve(feats, [column]).orderBy("point").collect()
    x = np.array([r[0] for r in feats.select(column).collect() if r[0] is not None], dtype=float)
    h = x.std(ddof=1) * len(x) ** (-0.2)
    for r in curve[::37]:
        expected = np.exp(-0.5 * ((r["x"] - x) / h) ** 2).sum() / (len(x) * h * math.sqrt(2 * math.pi))
        assert r["density"] == pytest.approx(expected, rel=1e-9, abs=1e-15)


def test_correlations_match_numpy_and_constant_columns_have_none(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(1e6, 1.0, (200, 3))
    rows = [(float(a), float(b) if i % 7 else None, float(a + c), 0.1) for i, (a, b, c) in enumerate(x)]
    table = spark.createDataFrame(rows, "a double, b double, c double, d double").repartition(5)
    got = {(r.column_a, r.column_b): r.correlation for r in profile.correlation_matrix(table, list("abcd")).collect()}
    assert len(got) == 16 and all(got[p, q] == got[q, p] for p, q in got)
    values = np.array([[np.nan if v is None else v for v in row] for row in rows])
    for p, q in [("a", "b"), ("a", "c"), ("b", "c")]:
        both = values[:, ["abcd".index(p), "abcd".index(q)]]
        both = both[~np.isnan(both).any(axis=1)]
        assert got[p, q] == pytest.approx(np.corrcoef(both.T)[0, 1], abs=1e-9)
    assert got["a", "a"] == 1.0 and all(got["d", c] is None for c in "abcd")


def test_histogram_values_lie_within_the_printed_bounds(spark):
    rng = np.random.default_rng(2)
    values = [20.40, 21.25, 20.74, *np.round(rng.uniform(20.40, 21.25, 3000), 2).tolist()]
    bins = profile.histogram(spark.createDataFrame([(v,) for v in values], "v double"), ["v"]).orderBy("bin").collect()
    expected = [sum(b.lower <= v and (v < b.upper or b.bin == 10) for v in values) for b in bins]
    assert [b["count"] for b in bins] == expected and sum(expected) == len(values)


@pytest.fixture(scope="module")
def data(spark, sf01):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-families-"))
    return store, training.prepare_training_data(store, Inputs(spark, sf01).features())


@pytest.mark.parametrize(
    "family, params",
    [("random_forest", {}), ("decision_tree", {}), ("logistic", {"penalty": "l1", "c": 0.5}), ("neural_net", {})],
)
def test_model_family_held_out_quality_and_reload(spark, data, family, params):
    store, prepared = data
    model, path = training.train_family(store, prepared, family, **params)
    scored = training.test_predictions(model, prepared)
    rows = scored.select("customer_id", "probability", "label").collect()
    assert all(0.0 <= r.probability <= 1.0 for r in rows)
    auc = metrics.roc_auc_value(scored.select(F.col("label").cast("int").alias("label"), F.col("probability").alias("score")))
    assert auc >= 0.7
    again = {r.customer_id: r.probability for r in training.test_predictions(PipelineModel.load(path), prepared).collect()}
    assert all(again[r.customer_id] == pytest.approx(r.probability, abs=1e-12) for r in rows)


def test_grid_search_reports_each_family(spark, data):
    store, prepared = data
    feats_store = store
    result = training.model_grid_search(feats_store, prepared.rows.drop("split"), grids={"decision_tree": {"maxDepth": [2, 4]}}).collect()
    assert len(result) == 1 and result[0].model_family == "decision_tree"
    assert result[0].candidates == 2
    assert 0.0 <= result[0].cv_roc_auc <= 1.0 and 0.0 <= result[0].test_roc_auc <= 1.0
    assert json.loads(result[0].best_params)["maxDepth"] in (2, 4)


def test_default_search_compares_every_setting(spark, sf001):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-search-"))
    found = {r.model_family: r for r in training.model_grid_search(store, Inputs(spark, sf001).features()).collect()}
    assert {family: r.candidates for family, r in found.items()} == {"random_forest": 9, "boosted_trees": 162}
    tried = {family: set() for family in found}
    last = {family: {} for family in found}
    for r in store.read("model_search").collect():
        params = json.loads(r.params)
        if params.get("maxIter") in (None, 75):  # lengths of one fit are told apart in the last round only
            tried[r.model_family].add(json.dumps({k: v for k, v in params.items() if k != "maxIter"}, sort_keys=True))
        last[r.model_family].setdefault(r.last_round, []).append(r.roc_auc)
    assert {family: len(settings) for family, settings in tried.items()} == {"random_forest": 9, "boosted_trees": 54}
    for family, rounds in last.items():
        assert found[family].cv_roc_auc == max(rounds[max(rounds)])


def test_halving_keeps_the_best_third(spark, data):
    _, prepared = data
    train = models.prepared(prepared.prep, models.with_weights(prepared.train, "balanced"))
    found = models.halving_search(models.decision_tree(), {"maxDepth": [1, 2, 3], "minInstancesPerNode": [1, 50]}, train)
    rounds = [number for _, number, _ in found]
    assert len(found) == 6 and rounds.count(1) == 4 and rounds.count(2) == 2
    every = dict((json.dumps(s), auc) for s, auc in models.grid_search(models.decision_tree(), {"maxDepth": [1, 2, 3], "minInstancesPerNode": [1, 50]}, train))
    assert all(auc == pytest.approx(every[json.dumps(s)]) for s, number, auc in found if number == 2)


def test_search_gives_each_task_many_customers(spark, monkeypatch):
    tasks = []

    def scores(classifier, settings, lengths, parts, folds, parallelism):
        tasks.append(parts.rdd.getNumPartitions())
        return [[0.5] for _ in settings]

    monkeypatch.setattr(models, "_scores", scores)
    for rows in (60_000, 200_000):
        train = spark.range(0, rows, 1, 12).select(F.col("id").cast("string").alias("customer_id"))
        models.halving_search(models.decision_tree(), {"maxDepth": [1, 2]}, train)
    assert tasks == [1, 2]


def test_shorter_boosted_models_come_from_one_fit(spark, data):
    _, prepared = data
    train = models.prepared(prepared.prep, models.with_weights(prepared.train, "ratio")).cache()
    longest = models.boosted_trees(maxIter=5).fit(train)
    alone = models.boosted_trees(maxIter=2).fit(train)
    rows = [m.transform(train).orderBy("customer_id").select("probability").collect() for m in (models.first_trees(longest, 2), alone)]
    assert rows[0] == rows[1]
    scores = models.grid_search(models.boosted_trees(), {"maxDepth": [2, 3], "maxIter": [2, 4]}, train)
    assert [s for s, _ in scores] == [{"maxDepth": d, "maxIter": n} for d in (2, 3) for n in (2, 4)]
    apart = models.grid_search(models.boosted_trees(maxIter=2), {"maxDepth": [2, 3]}, train)
    assert [auc for _, auc in apart] == pytest.approx([auc for s, auc in scores if s["maxIter"] == 2])


def test_entity_documents_written_per_type(spark, sf001):
    docs = graph_jobs.export_entities_json(spark, sf001)
    store = TableStore.for_source(spark, sf001)
    written = spark.read.text(store.paths("entity_documents_json")[-1])
    assert written.count() == docs.count()
    assert set(r.entity_type for r in written.select("entity_type").distinct().collect()) == {"Customer", "Card", "Product", "Country"}
    for r in written.limit(20).collect():
        assert json.loads(r.value)["type"] == r.entity_type
