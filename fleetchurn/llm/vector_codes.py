"""Compress vectors to short codes: one byte for each of several parts of a vector.

Components are scaled to whole numbers, so all results are exact and do not depend
on how Spark deals out the rows.  Each part has a codebook, refined in rounds:
every part goes to its nearest entry, and the entry moves to the mean of its parts.
The parts of a block of vectors lie in metric trees (``ball_tree``), built once,
written with the block and used in every round; the rounds exchange only sums per
codebook entry.
"""

from __future__ import annotations

import hashlib
import math
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetchurn.llm.ball_tree import BallTree
from fleetchurn.llm.common import kept

BLOCK_ROWS = 1 << 14


def _whole_vectors(df: DataFrame, vec_id: str, vector: str, label: str, scale: int) -> DataFrame:
    """``vec_id, label, vector`` of rows whose vector is complete, with scaled whole-number components."""
    complete = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    return df.where(F.col(vector).isNotNull() & complete).select(
        F.col(vec_id).alias("vec_id"), F.col(label).alias("label"), scaled.alias("vector")
    )


def _blocks(rows: DataFrame, parts: int, width: int) -> DataFrame:
    """Blocks of vectors: their ids and labels, and their parts with a tree for each."""

    def grown(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, BLOCK_ROWS):
                block = batch.slice(first, BLOCK_ROWS)
                points = block.column("vector").flatten().to_numpy().reshape(-1, parts, width).astype(float)
                split = [np.ascontiguousarray(points[:, p]) for p in range(parts)]
                ends = pa.array([0, len(points)], pa.int32())
                columns = [
                    pa.ListArray.from_arrays(ends, block.column("vec_id")),
                    pa.ListArray.from_arrays(ends, block.column("label")),
                    pa.array([pickle.dumps([(p, BallTree.of(p)) for p in split])], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["vec_ids", "labels", "trees"])

    kind = {f.name: f.dataType.simpleString() for f in rows.schema}
    return rows.mapInArrow(grown, f"vec_ids array<{kind['vec_id']}>, labels array<{kind['label']}>, trees binary")


def _moved(blocks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks after one round: every used entry at the rounded-down mean of its parts."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, entries, width = codebooks.shape
        totals = np.zeros((parts, entries, width + 1), dtype=np.int64)
        for batch in batches:
            for trees in batch.column("trees"):
                for part, (points, tree) in enumerate(pickle.loads(trees.as_py())):
                    _, sums, sizes = tree.nearest(points, codebooks[part])
                    totals[part] += np.column_stack([sums, sizes]).astype(np.int64)
        place = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(totals.ravel()[place])], names=["place", "total"])

    # at most one row per component of the codebooks
    found = blocks.select("trees").mapInArrow(summed, "place long, total long").groupBy("place").agg(F.sum("total")).collect()
    totals = np.zeros((*codebooks.shape[:2], codebooks.shape[2] + 1), dtype=np.int64)
    for place, total in found:
        totals.flat[place] = total
    sizes = totals[..., -1:]
    return np.where(sizes > 0, totals[..., :-1] // np.maximum(sizes, 1), codebooks).astype(float)


def _coded(blocks: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``vec_id, label, code, error`` of every vector in the blocks."""

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                codes, error = [], 0
                for part, (points, tree) in enumerate(pickle.loads(batch.column("trees")[row].as_py())):
                    nearest = tree.nearest(points, codebooks[part])[0]
                    codes.append(nearest.astype(np.uint8))
                    error = error + ((points - codebooks[part][nearest]) ** 2).sum(axis=1)
                columns = [
                    batch.column("vec_ids")[row].values,
                    batch.column("labels")[row].values,
                    pa.array([code.tobytes().hex() for code in np.column_stack(codes)]),
                    pa.array(error.astype(np.int64)),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "label", "code", "error"])

    kind = {f.name: f.dataType.elementType.simpleString() for f in blocks.schema if f.name != "trees"}
    return blocks.mapInArrow(coded, f"vec_id {kind['vec_ids']}, label {kind['labels']}, code string, error long")


def compress(
    df: DataFrame,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    parts: int = 16,
    entries: int = 64,
    rounds: int = 2,
    scale: int = 256,
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all complete vectors, and the codebooks (part, entry, component) that decode them.

    The codes have ``vec_id, label, code, error``: two hex digits a part, and the
    squared distance between the scaled vector and its decoded form.  Codebooks
    start from the vectors with the smallest ids; with fewer vectors than
    ``entries`` they are as short.  Rows whose vector is null or holds null or
    non-finite components are left out; an empty table gives no codes.  Vectors
    of different lengths, lengths that ``parts`` does not divide, and components
    too large for exact sums raise an error.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code has one byte a part: 1 to 256 entries")
    rows = _whole_vectors(df, vec_id, vector, label, scale)
    largest = F.array_max(F.transform("vector", F.abs))
    shape = rows.agg(F.min(F.size("vector")), F.max(F.size("vector")), F.max(largest)).first()
    length = shape[1] or parts
    if shape[0] != shape[1] or length % parts:
        raise ValueError(f"vectors of {shape[0]} to {length} components cannot be cut into {parts} equal parts")
    width = length // parts
    if 4 * (shape[2] or 0) ** 2 * width >= 1 << 53 or (shape[2] or 0) * BLOCK_ROWS >= 1 << 53:
        raise ValueError("the vectors' components are too large for exact distances")
    # as many rows as a codebook has entries
    first = rows.orderBy("vec_id", "vector").limit(entries).select("vector").collect()
    codebooks = np.array([r["vector"] for r in first], dtype=float).reshape(-1, parts, width).transpose(1, 0, 2)
    blocks = kept(_blocks(rows, parts, width))
    for _ in range(rounds if first else 0):
        codebooks = _moved(blocks, codebooks)
    return _coded(blocks, codebooks), codebooks


def codebooks_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components as decimal numbers, by part, entry and position."""
    return hashlib.sha256(",".join(str(int(x)) for x in codebooks.ravel()).encode()).hexdigest()


def error_by_label(codes: DataFrame) -> DataFrame:
    """``codes`` with ``label_error``, the sum of errors over all vectors of the same label; nulls count together."""
    codes = kept(codes)
    totals = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(totals, F.col("label").eqNullSafe(F.col("_label"))).drop("_label")
