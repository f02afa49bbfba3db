"""From raw documents to a sharded training corpus, in five stages.

Every stage takes all documents that the one before kept and returns them with
the same columns; the last adds the shard.  ``run`` writes each stage's result
to the shared checkpoint folder and reads it again, so a stage starts from files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetchurn.llm import decontaminate, quality, shard_tree, simhash, source_mix
from fleetchurn.llm.common import free_name, row_keyed
from fleetchurn.session import checkpoint_dir

SHARDS = 40


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality.keep_good(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each near-duplicate group."""
    return simhash.keep_one_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    keyed, row = row_keyed(docs)
    leaks = decontaminate.contained_items(keyed, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), doc_id=row)
    key = free_name(keyed, "leaked_row")
    leaked = leaks.select(F.col("doc_id").alias(key)).distinct()
    return keyed.join(leaked, F.col(row) == F.col(key), "left_anti").drop(row)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources' words come in the target proportions."""
    return source_mix.mixed(docs)


def place_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's shard."""
    return shard_tree.with_shard(docs, shard_tree.even_tree(SHARDS))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        written = f"{folder}/stage{number}"
        stage(spark, docs, sf_dir).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
