"""Entity graph of customers, cards, products and countries.

Vertices carry their string properties as a map (NULL values left out),
edges are distinct (source, relationship, target) rows, and customer telemetry
is the fifteen customer measures in long form.  Documents join the three into
one JSON object per vertex.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetchurn.operators.features import customer_profile
from fleetchurn.sources.schemas import TELEMETRY_MEASURES

CUSTOMER_PROPERTIES = [
    "customer_id", "registered_country", "SIC_code", "banding", "office_head_quarter",
    "legal_structure", "customer_created_date", "company_stage",
]
PRODUCT_PROPERTIES = ["product_id", "product_name", "product_type", "product_unit"]


def property_map(names: list[str], values: list[Column] | None = None) -> Column:
    """A string map of the given properties, leaving NULL values out."""
    values = values or [F.col(n) for n in names]
    pairs = []
    for n, v in zip(names, values):
        pairs += [F.lit(n), v.cast("string")]
    return F.map_filter(F.create_map(*pairs), lambda k, v: v.isNotNull())


def card_products(purchases: DataFrame, cards: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct (customer_id, card_id, card_status, product_name) of purchases with a known customer.

    Purchases are reduced to distinct (card, product) pairs before the join,
    which collapses the busiest card map-side.
    """
    pairs = purchases.select("card_id", "product_name").distinct()
    owners = cards.select("card_id", "customer_id", "card_status").filter(F.col("customer_id").isNotNull())
    return pairs.join(owners, "card_id").join(customers.select("customer_id"), "customer_id", "left_semi")


def buying_customers(card_products_df: DataFrame, customers: DataFrame) -> DataFrame:
    """The profiles of the customers in the (card, product) rows: those in the feature table."""
    return customer_profile(customers).join(card_products_df.select("customer_id").distinct(), "customer_id", "left_semi")


def entity_vertices(features: DataFrame, card_products_df: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per Customer, Card, Product and Country vertex.

    ``features`` are the customers to show: the feature table or ``buying_customers``.
    """
    customer_v = features.select(
        F.lit("Customer").alias("entity_type"),
        F.col("customer_id").alias("entity_id"),
        property_map(CUSTOMER_PROPERTIES).alias("properties"),
    )
    card_v = (
        card_products_df.select("card_id", "card_status")
        .distinct()
        .select(
            F.lit("Card").alias("entity_type"),
            F.col("card_id").alias("entity_id"),
            property_map(["card_id", "card_status"]).alias("properties"),
        )
    )
    product_v = products.select(
        F.lit("Product").alias("entity_type"),
        F.col("product_id").cast("string").alias("entity_id"),
        property_map(PRODUCT_PROPERTIES).alias("properties"),
    )
    regions = (
        features.filter(F.col("registered_country").isNotNull())
        .select("customer_id", "registered_country")
        .join(customers.select("customer_id", "region"), "customer_id", "left")
        .groupBy("registered_country")
        .agg(F.min("region").alias("region"))
    )
    country_v = regions.select(
        F.lit("Country").alias("entity_type"),
        F.col("registered_country").alias("entity_id"),
        property_map(["name", "region"], [F.col("registered_country"), F.col("region")]).alias("properties"),
    )
    return customer_v.unionByName(card_v).unionByName(product_v).unionByName(country_v)


def entity_edges(features: DataFrame, card_products_df: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct owns, belongs_to and purchases edges.

    Owns and purchases edges both come from one pass over the (card, product)
    rows: each row yields its owns edge and, when the product is listed, its
    purchases edge.
    """
    listed = card_products_df.join(products.select("product_name", "product_id"), "product_name", "left")

    def edge(src_type, src_id, rel, dst_type, dst_id):
        return F.struct(
            F.lit(src_type).alias("src_type"), src_id.alias("src_id"), F.lit(rel).alias("relationship"),
            F.lit(dst_type).alias("dst_type"), dst_id.alias("dst_id"),
        )

    owns = edge("Customer", F.col("customer_id"), "owns", "Card", F.col("card_id"))
    buys = edge("Card", F.col("card_id"), "purchases", "Product", F.col("product_id").cast("string"))
    card_edges = listed.select(
        F.explode(F.array(owns, F.when(F.col("product_id").isNotNull(), buys))).alias("e")
    ).filter(F.col("e").isNotNull()).select("e.*")
    belongs = features.filter(F.col("registered_country").isNotNull()).select(
        F.lit("Customer").alias("src_type"), F.col("customer_id").alias("src_id"),
        F.lit("belongs_to").alias("relationship"), F.lit("Country").alias("dst_type"),
        F.col("registered_country").alias("dst_id"),
    )
    return card_edges.unionByName(belongs).distinct()


def entity_telemetry(features: DataFrame) -> DataFrame:
    """The fifteen customer measures in long form, NULL values kept."""
    numeric = [m for m in TELEMETRY_MEASURES if m != "churn"]
    entries = [
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("numeric_value"), F.lit(None).cast("string").alias("text_value"))
        for m in numeric
    ]
    entries.insert(
        TELEMETRY_MEASURES.index("churn"),
        F.struct(F.lit("churn").alias("measure"), F.lit(None).cast("double").alias("numeric_value"), F.col("churn").alias("text_value")),
    )
    return features.select("customer_id", F.explode(F.array(*entries)).alias("t")).select(
        "customer_id", "t.measure", "t.numeric_value", "t.text_value"
    )


def entity_documents(vertices: DataFrame, edges: DataFrame, features: DataFrame) -> DataFrame:
    """One JSON document per vertex: type, id, properties, telemetry (customers) and relationships."""
    rel = F.struct(F.col("relationship").alias("name"), F.col("dst_type").alias("target_type"), F.col("dst_id").alias("target"))
    outgoing = edges.groupBy(F.col("src_type").alias("entity_type"), F.col("src_id").alias("entity_id")).agg(
        F.sort_array(F.collect_list(rel)).alias("relationships")
    )
    telemetry = features.select(
        F.lit("Customer").alias("entity_type"),
        F.col("customer_id").alias("entity_id"),
        F.struct(*[F.col(m) for m in TELEMETRY_MEASURES]).alias("telemetry"),
    )
    empty = F.array().cast(T.ArrayType(rel_type()))
    joined = (
        vertices.join(outgoing, ["entity_type", "entity_id"], "left")
        .join(telemetry, ["entity_type", "entity_id"], "left")
        .withColumn("relationships", F.coalesce(F.col("relationships"), empty))
    )
    opts = {"ignoreNullFields": "false"}
    with_telemetry = F.to_json(
        F.struct(
            F.col("entity_type").alias("type"), F.col("entity_id").alias("id"), F.col("properties"),
            F.col("telemetry"), F.col("relationships"),
        ),
        opts,
    )
    without = F.to_json(
        F.struct(F.col("entity_type").alias("type"), F.col("entity_id").alias("id"), F.col("properties"), F.col("relationships")),
        opts,
    )
    document = F.when(F.col("entity_type") == F.lit("Customer"), with_telemetry).otherwise(without)
    return joined.select("entity_type", "entity_id", document.alias("document"))


def rel_type() -> T.StructType:
    return T.StructType(
        [
            T.StructField("name", T.StringType(), False),
            T.StructField("target_type", T.StringType(), False),
            T.StructField("target", T.StringType(), True),
        ]
    )


def graph_changes(old: tuple[DataFrame, DataFrame], new: tuple[DataFrame, DataFrame]) -> DataFrame:
    """What turns one graph, given as its vertices and edges, into another.

    A created vertex comes with all its properties, an updated one with the new and
    changed ones, and null for those it lost.  ``step`` gives the order to apply
    the changes in: vertices are there before their edges come, and go after them.
    """
    was_there, is_there = F.bool_or(~F.col("later")), F.bool_or("later")

    def both(before: DataFrame, after: DataFrame) -> DataFrame:
        return before.withColumn("later", F.lit(False)).unionByName(after.withColumn("later", F.lit(True)))

    def side(later: bool) -> Column:
        return F.any_value(F.when(F.col("later") == F.lit(later), F.col("properties")), ignoreNulls=True)

    none = F.create_map().cast("map<string,string>")
    vertices = both(old[0], new[0]).groupBy("entity_type", "entity_id").agg(
        was_there.alias("was"),
        is_there.alias("is"),
        F.coalesce(side(False), none).alias("before"),
        F.coalesce(side(True), none).alias("after"),
    )
    changed = F.map_filter("after", lambda name, value: ~value.eqNullSafe(F.col("before")[name]))
    lost = F.map_filter("before", lambda name, value: ~F.map_contains_key(F.col("after"), name))
    lost = F.transform_values(lost, lambda name, value: F.lit(None).cast("string"))
    kind = F.when(~F.col("was"), "create").when(~F.col("is"), "delete").otherwise("update")
    absent = F.lit(None).cast("string")
    vertex_changes = vertices.select(
        kind.alias("change"),
        "entity_type",
        "entity_id",
        absent.alias("relationship"),
        absent.alias("target_type"),
        absent.alias("target_id"),
        F.when(F.col("is"), F.map_concat(changed, lost)).otherwise(none).alias("properties"),
        F.when(F.col("is"), 1).otherwise(4).alias("step"),
    ).where((F.col("change") != "update") | (F.size("properties") > 0))
    edges = both(old[1], new[1]).groupBy("src_type", "src_id", "relationship", "dst_type", "dst_id")
    edge_changes = edges.agg(was_there.alias("was"), is_there.alias("is")).where("was != is").select(
        kind.alias("change"),
        F.col("src_type").alias("entity_type"),
        F.col("src_id").alias("entity_id"),
        "relationship",
        F.col("dst_type").alias("target_type"),
        F.col("dst_id").alias("target_id"),
        none.alias("properties"),
        F.when(F.col("is"), 2).otherwise(3).alias("step"),
    )
    return vertex_changes.unionByName(edge_changes)
