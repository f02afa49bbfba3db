"""Entity-graph tables and documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetchurn.jobs.inputs import DEFAULT_AS_OF, Inputs
from fleetchurn.operators import features, graph
from fleetchurn.sources.store import TableStore


def entity_vertices(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    # cards, customers and countries all come from these rows: compute them once
    card_products = graph.card_products(i.purchases, i.cards, i.customers).checkpoint(eager=True)
    return graph.entity_vertices(graph.buying_customers(card_products, i.customers), card_products, i.products, i.customers)


def entity_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs(spark, source_dir)
    card_products = graph.card_products(i.purchases, i.cards, i.customers).checkpoint(eager=True)
    return graph.entity_edges(graph.buying_customers(card_products, i.customers), card_products, i.products)


def entity_telemetry(spark: SparkSession, source_dir: str) -> DataFrame:
    return graph.entity_telemetry(Inputs(spark, source_dir).features())


def export_entities_json(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write one JSON document per entity, one folder per entity type, and return what was written."""
    i = Inputs(spark, source_dir)
    # one pass over the purchases serves both the features and the (card, product) rows
    per_product = features.card_site_activity(i.purchases, "product_name")
    activity = features.owned_activity(per_product, i.cards, i.customers).checkpoint(eager=True)
    per_card = features.activity_per_card(activity, "customer_id", "card_status")
    base = features.base_features(per_card, i.customers, DEFAULT_AS_OF).checkpoint(eager=True)
    table = features.add_importance_score(base)
    card_products = activity.select("customer_id", "card_id", "card_status", "product_name").distinct()
    vertices = graph.entity_vertices(table, card_products, i.products, i.customers)
    edges = graph.entity_edges(table, card_products, i.products)
    documents = graph.entity_documents(vertices, edges, table)
    store = TableStore.for_source(spark, source_dir)
    path = store.new_path("entity_documents")
    documents.select("entity_type", "document").write.partitionBy("entity_type").text(path)
    store.commit([("entity_documents_json", path, "overwrite")])
    return spark.read.text(path).select(
        "entity_type", F.get_json_object("value", "$.id").alias("entity_id"), F.col("value").alias("document")
    )
