"""Approximate queries stay within their stated error of the exact answers."""

import pytest
from pyspark.sql import functions as F

from fleetchurn.jobs import modelling, profiling, reports
from fleetchurn.jobs.inputs import Inputs
from fleetchurn.operators import metrics, profile
from fleetchurn.sources.schemas import NUMERIC_FEATURES


def test_approx_distinct_counts_within_five_percent(spark, sf01):
    got = {r.transaction_country: r for r in reports.approx_distinct_counts(spark, sf01).collect()}
    i = Inputs(spark, sf01)
    exact = (
        i.raw_transactions.join(i.cards.select("card_id", "customer_id"), "card_id", "left")
        .groupBy("transaction_country")
        .agg(F.countDistinct("card_id").alias("cards"), F.countDistinct("customer_id").alias("customers"), F.countDistinct("site_id").alias("sites"))
        .collect()
    )
    assert set(got) == {r.transaction_country for r in exact}
    for r in exact:
        for k in ("cards", "customers", "sites"):
            assert abs(got[r.transaction_country][k] - r[k]) <= 0.05 * r[k]


def test_approx_quartiles_rank_error(spark, sf01):
    feats = Inputs(spark, sf01).features()
    approx = {r.column_name: r for r in profile.approx_describe_numeric(feats, NUMERIC_FEATURES).collect()}
    for c in ("total_transaction_value", "avg_mnthly_txn_value", "age_months"):
        values = sorted(v[0] for v in feats.select(F.col(c).cast("double")).collect() if v[0] is not None)
        n = len(values)
        for p, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            q = approx[c][name]
            assert q in values
            lo = values.index(q)
            hi = n - 1 - values[::-1].index(q)
            assert lo - 0.01 * n <= p * n <= hi + 1 + 0.01 * n


def test_approx_roc_auc_close_to_exact(spark, sf01):
    exact = modelling.roc_auc(spark, sf01).first()[0]
    approx = modelling.approx_roc_auc(spark, sf01).first()[0]
    assert approx == pytest.approx(exact, abs=0.01)


def test_column_info_roles(spark, sf001):
    rows = profiling.column_info(spark, sf001).collect()
    assert len(rows) == 29
    assert sum(r.role == "numeric" for r in rows) == 20
    assert {r.data_type for r in rows} == {"string", "bigint", "double", "date"}
    assert [r.position for r in sorted(rows, key=lambda r: r.position)] == list(range(1, 30))


def test_entity_vertices_properties_are_text_without_nulls(spark, sf001):
    from fleetchurn.jobs import graph

    vertices = graph.entity_vertices(spark, sf001)
    kinds = {r.entity_type for r in vertices.select("entity_type").distinct().collect()}
    assert kinds == {"Customer", "Card", "Product", "Country"}
    nulls = vertices.select(F.explode("properties")).filter(F.col("value").isNull()).count()
    assert nulls == 0
    assert vertices.groupBy("entity_type", "entity_id").count().filter("count > 1").count() == 0
