"""Find test items that stand inside training documents.

A test item is short and a document may be long, so their plain similarity is
tiny; what counts is containment, the share of the item's word shingles that
the document holds.  The search works on MinHash signatures of the items,
partitioned by size:

1. An item's signature is its smallest shingle hashes.  Its length is fixed per
   size class (powers of two) so that a document which holds the wanted share
   of the shingles must hold at least one hash of the signature: an item of
   ``n`` shingles may miss ``m = n - ceil(share * n)`` of them, and a signature
   has more than ``m`` hashes.  No true match is lost, whatever the document's
   length.
2. Documents that hold a signature hash become candidates.  Shingles above the
   largest signature hash cannot match and are dropped inside the document row.
3. Candidates are verified on the shingles' own text.

Everything is built-in DataFrame functions.  Documents never meet each other,
so copies and popular passages cost one row per shingle, not per pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetchurn.llm.common import kept

#: Words are runs of letters and digits, lower-cased; everything else separates them.
SEPARATORS = r"[^\p{L}\p{N}]+"


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def _shingles(words: Column, size: int, make) -> Column:
    """``make`` applied to each run of ``size`` words; a shorter text is one run, an empty text none.

    Words are fetched one by one: ``slice`` would copy the whole array for every run.
    """
    starts = F.when(F.size(words) > 0, F.sequence(F.lit(0), F.greatest(F.size(words) - size, F.lit(0))))
    return F.transform(starts, lambda i: make(*[F.get(words, i + k) for k in range(size)]))


def _as_text(*words: Column) -> Column:
    return F.concat_ws(" ", *words)


def _as_text_and_hash(*words: Column) -> Column:
    return F.struct(_as_text(*words).alias("run"), F.xxhash64(*words).alias("h"))


def _missable(shingles: Column, share: float) -> Column:
    """How many of an item's shingles a matching document may lack."""
    return shingles - F.ceil(shingles * F.lit(share) - F.lit(1e-9))


def item_signatures(items: DataFrame, item_id: str, share: float) -> DataFrame:
    """(item_id, h): the smallest shingle hashes of each item, their number set by its size class."""
    size_class = F.floor(F.log2(F.size("hashes")))
    largest = F.pow(F.lit(2), size_class + 1) - 1
    length = (_missable(largest, share) + 1).cast("int")
    return items.where(F.size("hashes") > 0).select(
        item_id, F.explode(F.slice(F.array_sort("hashes"), F.lit(1), length)).alias("h")
    )


def contained_items(
    docs: DataFrame,
    items: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    words: int = 5,
    share: float = 0.8,
) -> DataFrame:
    """Pairs of document and test item where the document holds ``share`` of the item.

    Returns ``doc_id, item_id, shared, shingles, containment``: distinct shingles
    the document shares, distinct shingles of the item, and their ratio.

    Texts are compared as lower-cased runs of letters and digits.  An item of
    fewer than ``words`` words is one shingle of them all, and is looked for among
    the documents' runs of its own length.  Null and empty texts match nothing.
    Repeated document or item ids count as one text holding all their shingles.
    """
    doc_words, item_words = _words(F.col(text)), _words(F.col(item_text))
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).where(F.col("text").isNotNull())
    wanted = (
        items.select(F.col(item_id).alias("item_id"), item_words.alias("words"))
        .select("item_id", F.explode(_shingles(F.col("words"), words, _as_text_and_hash)).alias("s"))
        .select("item_id", "s.run", "s.h")
        .distinct()
    )
    wanted = kept(wanted)
    sized = wanted.groupBy("item_id").agg(F.collect_list("h").alias("hashes"))
    signatures = kept(item_signatures(sized, "item_id", share).distinct())
    ceiling = signatures.agg(F.max("h")).first()[0]
    if ceiling is None:  # no item has a word
        ceiling = -(2**63)

    # at most ``words - 1`` lengths
    counted = items.select(F.size(item_words).alias("n")).where((F.col("n") > 0) & (F.col("n") < words))
    lengths = [words, *(r["n"] for r in counted.distinct().collect())]

    def runs(column: Column, make) -> Column:
        return F.flatten(F.array(*[_shingles(column, n, make) for n in lengths])) if lengths[1:] else _shingles(column, words, make)

    def run_hashes(column: Column) -> Column:
        return F.filter(runs(column, F.xxhash64), lambda h: h <= F.lit(ceiling))

    candidates = kept(
        texts.select("doc_id", _words(F.col("text")).alias("words"))
        .select("doc_id", F.explode(run_hashes(F.col("words"))).alias("h"))
        .join(signatures, "h")
        .select("doc_id", "item_id")
        .distinct()
    )
    suspects = texts.join(candidates.select("doc_id").distinct(), "doc_id", "left_semi")
    shared = (
        suspects.select("doc_id", _words(F.col("text")).alias("words"))
        .select("doc_id", F.explode(runs(F.col("words"), _as_text)).alias("run"))
        .join(wanted.select("run", "item_id"), "run")
        .distinct()
        .groupBy("doc_id", "item_id")
        .agg(F.count(F.lit(1)).alias("shared"))
    )
    sizes = sized.select("item_id", F.size("hashes").cast("long").alias("shingles"))
    return (
        shared.join(sizes, "item_id")
        .where(F.col("shingles") - F.col("shared") <= _missable(F.col("shingles"), share))
        .select("doc_id", "item_id", "shared", "shingles", (F.col("shared") / F.col("shingles")).alias("containment"))
    )
