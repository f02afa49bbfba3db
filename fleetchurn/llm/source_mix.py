"""Mix sources to target weights by systematic sampling.

Every source gets a target of words.  Its documents, ordered by size, are laid
on a line, each as long as its expected number of copies; one random offset per
source shifts a grid of whole numbers over the line, and a document is emitted
once for every grid point in it.  Since neighbours on the line have similar
sizes, the words taken stay close to the target.

Where a few large documents hold much of a source, the grid can still miss the
target.  The source's rate, the length of each document on the line, is therefore
chosen among many near the plain one, as the one whose words come closest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetchurn.llm.common import free_name, numbered, row_keyed

WORD = r"[^\x20\x09-\x0D]+"
#: Rates tried for a source, as parts of the plain one: from 30% below to 30% above.
RATES = [1 + step / 200 for step in range(-60, 61)]


def _weight_of(place: Column, weights: tuple[float, ...]) -> Column:
    return F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most_copies: float = 3.0
) -> DataFrame:
    """(source, source_size, target) from (source, size) rows.

    Sources in code-point order, null last, take ``weights`` in turn and share the
    total size by them.  A target stops at ``most_copies`` times its source's
    size, and the rest is shared among the others by weight: all targets below
    their limit are one common level times their weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    # from here on one row per source
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weighed = totals.select(
        "source",
        "source_size",
        _weight_of(F.row_number().over(by_name) - 1, weights).alias("weight"),
        (F.col("source_size") * F.lit(float(most_copies))).alias("most"),
    )
    fullest = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    everyone = Window.partitionBy()
    capped = F.coalesce(F.sum("most").over(fullest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    sharing = F.sum("weight").over(fullest.rowsBetween(0, Window.unboundedFollowing))
    # with the k fullest sources at their limit, what the others get per weight; the largest of these levels holds
    return (
        weighed.withColumn("level", (F.sum("source_size").over(everyone) - capped) / sharing)
        .withColumn("level", F.max("level").over(everyone))
        .select("source", "source_size", F.least("most", F.col("level") * F.col("weight")).alias("target"))
    )


def _source_rates(placed: DataFrame, targets: DataFrame, offset: Column, most_copies: float) -> DataFrame:
    """``targets`` with the ``rate`` of each source whose words come closest to the target; ties to the plain rate."""
    plain = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    targets = targets.withColumn("plain", plain)

    def tried(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, place, plain, offset = (batch.column(c).to_numpy() for c in ("size", "place", "plain", "offset"))
            source = batch.column("source").dictionary_encode("encode")
            which, names = source.indices.to_numpy(), source.dictionary
            for step, part in enumerate(RATES):
                rate = np.minimum(plain * part, most_copies)
                copies = np.floor((place + 1) * rate + offset) - np.floor(place * rate + offset)
                columns = [names, pa.array(np.full(len(names), step)), pa.array(np.bincount(which, size * copies, len(names)))]
                yield pa.RecordBatch.from_arrays(columns, names=["source", "step", "taken"])

    rows = placed.join(targets, F.col("source").eqNullSafe(F.col("_source")))
    # a row for every rate of a source
    taken = (
        rows.select("source", "size", "place", "plain", offset.alias("offset"))
        .mapInArrow(tried, "source string, step long, taken double")
        .groupBy(F.col("source").alias("_tried"), "step")
        .agg(F.sum("taken").alias("taken"))
    )
    part = F.element_at(F.array(*[F.lit(p) for p in RATES]), (F.col("step") + 1).cast("int"))
    miss = F.struct(F.abs(F.col("taken") - F.col("target")), F.abs(part - 1), part)
    return (
        taken.join(targets, F.col("_tried").eqNullSafe(F.col("_source")))
        .groupBy("_source", "source_size", "target")
        .agg(F.min_by(F.least(F.col("plain") * part, F.lit(float(most_copies))), miss).alias("rate"))
    )


def mix_counts(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: tuple[float, ...] = (1, 2, 3),
    most_copies: float = 3.0,
    seed: int = 0,
    row_key: str | None = None,
) -> DataFrame:
    """How often the mix takes each document: ``doc_id, size, source_size, target, copies, taken``.

    ``size`` is the number of words (null text: 0) and ``taken`` is ``copies``
    times it.  Documents without a source form a source of their own.  The result
    depends on the rows and ``seed`` only, given unique ids.  Where they are not,
    ``row_key`` names a column that is; it orders rows of equal ids and is added
    to the result as ``row_key``.
    """
    keys = [F.col(row_key).alias("row_key")] if row_key else []
    names = ["row_key"] if row_key else []
    sized = docs.select(
        F.col(doc_id).alias("doc_id"),
        F.col(source).alias("source"),
        F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        *keys,
    )
    placed = numbered(sized, ["source"], ["size", "doc_id", *names])
    targets = source_targets(placed, weights, most_copies).select(F.col("source").alias("_source"), "source_size", "target")
    offset = F.pmod(F.xxhash64(F.lit(seed), F.coalesce("source", F.lit(""))), F.lit(1 << 30)) / F.lit(float(1 << 30))
    crossed = F.floor((F.col("place") + 1) * F.col("rate") + offset) - F.floor(F.col("place") * F.col("rate") + offset)
    copies = F.least(crossed, F.ceil("rate"))  # rounding on a long line could add one
    return (
        placed.join(_source_rates(placed, targets, offset, most_copies), F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("copies", copies.cast("long"))
        .select("doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"), *names)
    )


def mixed(docs: DataFrame, doc_id: str = "doc_id", **options) -> DataFrame:
    """``docs`` as the mix takes them: every row as often as ``mix_counts`` says, same columns.

    Ids may be null or repeat: every row is counted and taken by itself.
    """
    keyed, row = row_keyed(docs)
    key, times = free_name(keyed, "mix_row"), free_name(keyed, "mix_copies")
    counts = mix_counts(keyed, doc_id, row_key=row, **options).where("copies > 0")
    counts = counts.select(F.col("row_key").alias(key), F.col("copies").alias(times))
    return (
        keyed.join(counts, F.col(row) == F.col(key))
        .withColumn(times, F.explode(F.sequence(F.lit(1), F.col(times))))
        .drop(row, key, times)
    )
