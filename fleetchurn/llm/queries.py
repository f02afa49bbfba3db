"""The operators applied to a folder of tables.

Each function takes a session and a folder holding ``documents``, ``pages``,
``embeddings``, ``benchmark`` and ``labels`` as ``<name>.parquet``, and works on
whole tables.  Tokenizer files are looked up in the folder that the environment
variable ``TOKENIZER_DIR`` names, at the same path on every machine.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetchurn.llm import (
    decontaminate,
    main_text,
    prefix_counts,
    quality,
    shard_tree,
    simhash,
    source_mix,
    text_likelihood,
    token_files,
    url_rules,
    vector_codes,
)
from fleetchurn.session import checkpoint_dir

#: Which hosts and paths the crawl takes.
RULES = [
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
]
SHARDS = 40


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by the longest rule that fits its url."""
    return url_rules.judge_urls(_table(spark, folder, "pages"), url_rules.rule_table(spark, RULES))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold at least 80% of a benchmark item's five-word shingles, with the item."""
    return decontaminate.contained_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    return simhash.near_duplicates(_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of good quality, learnt from the labels not held out."""
    return quality.score_documents(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's exact token count, and how much of it fits 1,024 tokens."""
    return prefix_counts.token_counts(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract_pages(_table(spark, folder, "pages"))


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as compressed token files in the shared folder, and read them back."""
    files = f"{checkpoint_dir(spark)}/token-files-{uuid.uuid4().hex}"
    token_files.write_tokens(_table(spark, folder, "documents"), files, _tokenizer("word_bpe_49k.json"))
    return token_files.read_tokens(spark, files)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and slot among 40 shards, and its shard once there are 41."""
    return shard_tree.sharded(_table(spark, folder, "documents"), shard_tree.even_tree(SHARDS))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How often a mix with source weights 1, 2, 3 in turn takes each document."""
    return source_mix.mix_counts(_table(spark, folder, "documents"))


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log probability, learnt from six sevenths of the documents."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return text_likelihood.score_documents(_table(spark, folder, "documents"), _tokenizer("piece_bpe_32k.model"), held_out)


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every complete vector as a code of 16 bytes, with its error and that of its label."""
    codes, codebooks = vector_codes.compress(_table(spark, folder, "embeddings"))
    digest = F.lit(vector_codes.codebooks_digest(codebooks)).alias("codebooks_sha256")
    return vector_codes.error_by_label(codes).select("vec_id", "code", "error", "label_error", digest)
