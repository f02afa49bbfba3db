"""Plan shape, generated tables and the entity graph."""

import json
import tempfile

import pytest
from pyspark.sql import functions as F

from fleetchurn.jobs import graph as graph_jobs
from fleetchurn.jobs import reports as report_jobs
from fleetchurn.jobs.inputs import Inputs
from fleetchurn.operators import generate, graph
from fleetchurn.sources import raw


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["country_product_monthly", "site_activity_ranking", "customer_rolling_spend", "late_arrival_report"])
def test_report_plans_have_no_python_or_cartesian_steps(spark, sf001, name):
    text = plan_text(getattr(report_jobs, name)(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_scan_reads_only_needed_columns(spark, sf001):
    df = raw.transactions(spark, sf001).select("transaction_country", "site_id").filter(F.col("site_id") > 5)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<transaction_country:string,site_id:bigint>" in text
    assert "PushedFilters: [IsNotNull(site_id), GreaterThan(site_id,5)]" in text


def test_generated_tables_are_seeded_and_sized(spark):
    customers = generate.generate_customers(spark, 200, seed=7)
    assert customers.count() == 200
    assert customers.select("customer_id").distinct().count() == 200
    again = generate.generate_customers(spark, 200, seed=7)
    assert customers.exceptAll(again).count() == 0
    cards = generate.generate_cards(customers, 2.5, seed=7)
    assert cards.count() == 500
    assert cards.join(customers, "customer_id", "left_anti").count() == 0
    txns = generate.generate_transactions(cards, batches=2, seed=7)
    assert txns.count() == 1000
    by_type = {r.product_type: r for r in txns.groupBy("product_type").agg(
        F.min("transaction_amount").alias("lo"), F.max("transaction_amount").alias("hi"), F.countDistinct("unit").alias("units")).collect()}
    assert by_type["Fee"].lo >= 20 and by_type["Fee"].hi <= 79 and by_type["Fee"].units == 1
    assert by_type["Service"].hi <= 999 and by_type["Fuel"].lo >= 100


def test_graph_edges_end_at_vertices(spark, sf001):
    vertices = graph_jobs.entity_vertices(spark, sf001)
    edges = graph_jobs.entity_edges(spark, sf001)
    keys = vertices.select(F.col("entity_type").alias("t"), F.col("entity_id").alias("i"))
    src = edges.select(F.col("src_type").alias("t"), F.col("src_id").alias("i"))
    dst = edges.select(F.col("dst_type").alias("t"), F.col("dst_id").alias("i"))
    assert src.union(dst).distinct().join(keys, ["t", "i"], "left_anti").count() == 0


def test_documents_parse(spark, sf001):
    docs = graph_jobs.export_entities_json(spark, sf001)
    for row in docs.filter(F.col("entity_type") == "Customer").limit(5).collect():
        doc = json.loads(row.document)
        assert doc["type"] == "Customer" and doc["id"] == row.entity_id
        assert set(doc["telemetry"]) >= {"churn", "importance_score"}
        names = [(r["name"], r["target"]) for r in doc["relationships"]]
        assert names == sorted(names)
