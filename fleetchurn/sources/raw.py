"""Readers for the raw extracts.

Each reader applies the declared schema, so the scan reads only the columns a
query uses (Parquet column pruning) and filters reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetchurn.sources import schemas


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw table ``<source_dir>/<name>.parquet`` with its declared schema."""
    schema = schemas.RAW[name]
    return spark.read.schema(schema).parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_raw(spark, source_dir, "fleet_customers")


def cards(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_raw(spark, source_dir, "fuel_cards")


def transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_raw(spark, source_dir, "card_transactions")


def sites(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_raw(spark, source_dir, "fuel_sites")


def countries(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_raw(spark, source_dir, "countries")


def products(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_raw(spark, source_dir, "fuel_products")
