"""Statistics, preparation and metrics on small made-up columns with known values."""

import pytest
from pyspark.sql import functions as F

from fleetchurn.operators import metrics, prepare, profile

X = [1, 2, 2, 3, 5, 8, 40]
Y = [9, 1, 2, 3, 4, 5, 6]


@pytest.fixture(scope="module")
def xy(spark):
    return spark.createDataFrame([(f"r{i}", float(x), float(y)) for i, (x, y) in enumerate(zip(X, Y))], "customer_id string, x double, y double")


def test_describe_numeric(xy):
    r = profile.describe_numeric(xy, ["x"]).first()
    assert r["count"] == 7
    assert r["mean"] == pytest.approx(8.714286, abs=1e-6)
    assert r["std"] == pytest.approx(13.996598, abs=1e-6)
    assert (r["q25"], r["q50"], r["q75"]) == (2.0, 3.0, 6.5)


def test_box_stats(xy):
    r = profile.box_stats(xy, ["x"]).first()
    assert (r["lower_whisker"], r["upper_whisker"], r["outliers"]) == (1.0, 8.0, 1)


def test_skew_kurtosis_are_bias_corrected(xy):
    r = profile.skew_kurtosis(xy, ["x"]).first()
    assert (r["skew"], r["kurtosis"]) == (2.49, 6.36)


def test_constant_column_has_zero_shape(spark):
    df = spark.createDataFrame([(3.0,)] * 5, "c double")
    r = profile.skew_kurtosis(df, ["c"]).first()
    assert (r["skew"], r["kurtosis"]) == (0.0, 0.0)


def test_histogram(xy):
    rows = profile.histogram(xy, ["x"]).orderBy("bin").collect()
    assert [r["count"] for r in rows] == [4, 2, 0, 0, 0, 0, 0, 0, 0, 1]


def test_correlation(xy):
    rows = {(r["column_a"], r["column_b"]): r["correlation"] for r in profile.correlation_matrix(xy, ["x", "y"]).collect()}
    assert rows[("x", "y")] == pytest.approx(0.276943, abs=1e-6)
    assert rows[("x", "y")] == rows[("y", "x")]
    assert rows[("x", "x")] == 1.0


def test_density_integrates_to_one(xy):
    pts = profile.density_curve(xy, ["x"]).orderBy("point").collect()
    assert len(pts) == 200
    step = pts[1]["x"] - pts[0]["x"]
    assert sum(p["density"] for p in pts) * step == pytest.approx(1.0, abs=0.02)


def test_trim_outliers_uses_untrimmed_cuts(xy):
    both, cuts = prepare.trim_outliers(xy, ["x", "y"])
    assert cuts["x"] == pytest.approx(30.4) and cuts["y"] == pytest.approx(8.1)
    assert both.count() == 5
    only_y, _ = prepare.trim_outliers(xy, ["y"])
    assert only_y.count() == 6


def test_log_transform(spark):
    df = spark.createDataFrame([("a", 0.0, 1.0), ("b", 1.0, 1.0), ("c", 0.5, 1.0), ("d", None, 1.0)], "customer_id string, v double, ones double")
    rows = {r["customer_id"]: r for r in prepare.log_transform(df, ["v", "ones"]).collect()}
    assert rows["a"]["v_log"] == 0.0 and rows["b"]["v_log"] == 0.0
    assert rows["c"]["v_log"] == pytest.approx(-0.693147, abs=1e-6)
    assert rows["d"]["v_log"] is None
    assert rows["a"]["ones_log"] == pytest.approx(0.693147, abs=1e-6)


@pytest.fixture(scope="module")
def scored(spark):
    rows = [(1, s) for s in (0.9, 0.7, 0.5, 0.2)] + [(0, s) for s in (0.6, 0.5, 0.3, 0.1)]
    return spark.createDataFrame(rows, "label int, score double")


def test_confusion_matrix(scored):
    cells = {(r["actual"], r["predicted"]): r["count"] for r in metrics.confusion_matrix(scored).collect()}
    assert cells == {(1, 1): 2, (1, 0): 2, (0, 1): 1, (0, 0): 3}


def test_classification_metrics(scored):
    r = metrics.classification_metrics(scored).first()
    assert r["precision"] == pytest.approx(2 / 3)
    assert r["recall"] == pytest.approx(1 / 2)
    assert r["f1"] == pytest.approx(4 / 7)
    assert r["accuracy"] == pytest.approx(5 / 8)


def test_roc_auc_exact_and_binned(scored):
    assert metrics.roc_auc_value(scored) == pytest.approx(0.71875)
    assert metrics.roc_auc_value(scored, bins=1000) == pytest.approx(0.71875, abs=0.01)
    negated = scored.withColumn("score", -F.col("score"))
    assert metrics.roc_auc_value(negated) == pytest.approx(1 - 0.71875)


def test_roc_auc_undefined_for_one_class(spark):
    df = spark.createDataFrame([(1, 0.3), (1, 0.6)], "label int, score double")
    assert metrics.roc_auc_value(df) is None


def test_threshold_is_strict(spark):
    df = spark.createDataFrame([(0.5,), (0.50001,), (None,)], "score double")
    assert [r[0] for r in df.select(metrics.threshold(F.col("score"))).collect()] == [0, 1, None]
