"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

A fingerprint has 64 bits, each the majority vote of the document's shingle
hashes.  Documents link when their fingerprints differ in at most ``radius``
bits.  Structured bit masks find the links: every bit position gets a non-zero
vector of ``radius + 1`` bits, and each of the ``2^(radius+1) - 1`` tables keeps
the positions whose vector has odd overlap with the table's number.  Any
``radius`` positions leave some table untouched, so every pair within the
radius agrees on the kept bits of at least one table - none is missed.

Equal fingerprints are merged first, so a group of copies is one entry.  Inside
the tables no pairs are listed: fingerprints that share a bucket are linked
through the patterns half-way between them, a fixed number for each.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetchurn.llm.common import free_name, kept, row_keyed
from fleetchurn.llm.components import smallest_reachable

#: The eight bits of every byte value, most significant first.
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
_COLUMN = np.arange(8, dtype=np.int64) * 256
_BLOCK = 1 << 18  # shingles hashed at a time


def text_fingerprint(text: str | None, words: int = 3) -> int:
    """The SimHash of one text as a signed 64-bit number; zero where it has no word.

    Words are runs of non-white-space (ASCII), A-Z lower-cased; a text of fewer
    than ``words`` words is one shingle.
    """
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    if len(tokens) < words:
        shingles = iter([b" ".join(tokens)])
    else:
        shingles = map(b" ".join, zip(*(islice(tokens, k, None) for k in range(words)), strict=False))
    digests = map(partial(xxhash.xxh64_digest, seed=42), shingles)
    ones, total = np.zeros(64, dtype=np.int64), 0
    while block := b"".join(islice(digests, _BLOCK)):
        values = np.frombuffer(block, dtype=np.uint8).reshape(-1, 8)
        counts = np.bincount((values + _COLUMN).ravel(), minlength=2048).reshape(8, 256)
        ones += (counts @ _BITS).ravel()
        total += len(values)
    return int.from_bytes(np.packbits(ones * 2 > total).tobytes(), "big", signed=True)


def fingerprint(text: Column, words: int = 3) -> Column:
    """Column of SimHash fingerprints (long) for a text column."""

    @F.pandas_udf("long")
    def marks(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([text_fingerprint(t, words) for t in texts], dtype="int64")

    return marks(text)


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def covering_masks(radius: int) -> list[int]:
    """Bit masks such that any two 64-bit values within ``radius`` agree under one of them."""
    vectors = (1 << (radius + 1)) - 1
    return [
        sum(1 << i for i in range(64) if ((1 + i % vectors) & table).bit_count() % 2) for table in range(1, vectors + 1)
    ]


def _colliding(prints: DataFrame, radius: int) -> DataFrame:
    """The fingerprints that share a bucket with another one in some table."""
    keys = [
        F.struct(F.lit(n).alias("table"), F.col("fp").bitwiseAND(F.lit(_signed(mask))).alias("key"))
        for n, mask in enumerate(covering_masks(radius))
    ]
    entries = prints.select("fp", "first", F.explode(F.array(*keys)).alias("k")).select("fp", "first", "k.*")
    shared = F.count(F.lit(1)).over(Window.partitionBy("table", "key"))
    return entries.withColumn("n", shared).where("n > 1").select("fp", "first").distinct()


def _halfway(fp: Column, steps: int) -> Column:
    """All patterns within ``steps`` bits of ``fp``."""
    flips = [sum(1 << i for i in chosen) for k in range(steps + 1) for chosen in combinations(range(64), k)]
    return F.transform(F.array(*[F.lit(_signed(x)) for x in flips]), lambda x: fp.bitwiseXOR(x))


def linked_documents(prints: DataFrame, radius: int = 2) -> DataFrame:
    """(a, b) links between the first documents of fingerprints at most ``radius`` bits apart.

    ``prints`` has one row per distinct fingerprint: ``fp`` and ``first``, its
    smallest document id.  Two fingerprints are within ``2 * h`` bits exactly if
    some pattern lies within ``h`` bits of both, so grouping by pattern links
    them without comparing pairs.  The links connect what is within the radius;
    they do not list every such pair.  ``radius`` must be even (0, 2 or 4).
    """
    if radius % 2 or not 0 <= radius <= 4:
        raise ValueError("radius must be 0, 2 or 4")
    near = _colliding(prints, radius).select("first", F.explode(_halfway(F.col("fp"), radius // 2)).alias("pattern"))
    # distinct fingerprints around one pattern: 65 at most for radius 2
    groups = near.groupBy("pattern").agg(F.min("first").alias("b"), F.collect_list("first").alias("members"))
    return (
        groups.where(F.size("members") > 1).select(F.explode("members").alias("a"), "b").where("a <> b").distinct()
    )


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 3, radius: int = 2
) -> DataFrame:
    """One row per document: ``doc_id, fingerprint, component_id``.

    ``fingerprint`` is 16 lower-case hex digits; ``component_id`` is the smallest
    document id reachable over links.  Null and empty texts have fingerprint
    zero and link like any other.  A repeated id gives a row each time.  Rows
    without an id are returned with their fingerprint; they never lead a group.
    """
    marked = kept(docs.select(F.col(doc_id).alias("doc_id"), fingerprint(F.col(text), words).alias("fp")))
    prints = marked.groupBy("fp").agg(F.min("doc_id").alias("first"))
    links = linked_documents(prints.where(F.col("first").isNotNull()), radius)
    roots = smallest_reachable(links)
    classes = prints.join(roots, F.col("first") == F.col("node"), "left").select(
        "fp", F.coalesce("root", "first").alias("component_id")
    )
    return marked.join(classes, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )


def keep_one_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 3, radius: int = 2) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest id.

    Exactly one row stays of each group, also where ids repeat or are null (these come last).
    """
    keyed, key = row_keyed(docs)
    # no two rows are equal in this order, and none is null
    ranked = F.struct(F.col(doc_id).isNull().alias("unnamed"), F.col(doc_id).alias("id"), F.col(key).alias("row"))
    groups = near_duplicates(keyed.select(ranked.alias("doc_id"), F.col(text).alias("text")), "doc_id", "text", words, radius)
    drop = free_name(keyed, "dropped_row")
    others = groups.where("doc_id.row <> component_id.row").select(F.col("doc_id.row").alias(drop))
    return keyed.join(others, F.col(key) == F.col(drop), "left_anti").drop(key)
