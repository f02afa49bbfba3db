"""A quality score for documents, from statistics of their text.

Each text becomes a short row of statistics.  Random Fourier features of it
approximate a Gaussian kernel, and a ridge regression on them is fitted through
its normal equations, which partitions sum up on their own.  An isotonic curve
over the raw scores turns them into probabilities.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetchurn.llm.common import kept

FEATURES, RIDGE, BINS = 256, 1e-3, 2000

#: Character classes whose shares are measured; other ASCII marks and non-ASCII bytes follow.
CLASSES = (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n", b".,", b"!?", b"|<>{}[]=_/\\", b"*#$%&@~^+")
_CLASS_OF = np.full(256, len(CLASSES))
_CLASS_OF[128:] = len(CLASSES) + 1
for _n, _chars in enumerate(CLASSES):
    _CLASS_OF[list(_chars)] = _n
_MEMBERS = np.eye(len(CLASSES) + 2)[_CLASS_OF]


def text_statistics(text: str | None) -> list[float]:
    """The statistics of a whole text; a null text counts as empty."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    shares = np.bincount(np.frombuffer(raw, dtype=np.uint8), minlength=256) @ _MEMBERS / max(len(raw), 1)
    words, lines = raw.split(), raw.split(b"\n")
    n = max(len(words), 1)
    distinct = Counter(words)
    return [
        *np.sqrt(shares).tolist(),
        np.log1p(len(words)),
        np.log1p(len(raw) / n),
        np.log1p(n / len(lines)),
        len(distinct) / n ** 0.9,
        max(distinct.values(), default=0) / n,
        1 - len(set(lines)) / len(lines),
    ]


def statistics(text: Column) -> Column:
    """Column of ``text_statistics`` (array of doubles)."""

    @F.pandas_udf("array<double>")
    def measured(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([text_statistics(t) for t in texts], dtype="object")

    return measured(text)


@dataclass(frozen=True)
class QualityModel:
    """A fitted model: scaling, random features, weights and the calibration curve."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    curve: tuple[np.ndarray, np.ndarray]

    def lifted(self, stats: np.ndarray) -> np.ndarray:
        waves = np.cos((stats - self.mean) / self.scale @ self.directions + self.phases)
        return np.hstack([waves * np.sqrt(2 / len(self.phases)), np.ones((len(stats), 1))])

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return self.lifted(stats) @ self.weights

    def probability(self, stats: np.ndarray) -> np.ndarray:
        """Probability of label 1, between 0 and 1."""
        return np.interp(self.raw(stats), *self.curve)

    def score(self, stats: Column) -> Column:
        """Column of probabilities for a column of statistics."""

        @F.pandas_udf("double")
        def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for rows in batches:
                yield pd.Series(self.probability(np.stack(rows.to_numpy())) if len(rows) else [], dtype="float64")

        return scored(stats)


def _summed(labelled: DataFrame, sums_of) -> np.ndarray | None:
    """The sum over all rows of what ``sums_of(stats, labels)`` gives for a batch, added up in a tree."""

    def of_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            if len(batch):
                part = sums_of(np.stack(batch["stats"].to_numpy()), batch["label"].to_numpy(dtype=float))
                total = part if total is None else total + part
        if total is not None:
            yield pd.DataFrame({"sums": [total.tobytes()]})

    sums = labelled.mapInPandas(of_partition, "sums binary").rdd.map(lambda r: np.frombuffer(r.sums))
    return None if sums.isEmpty() else sums.treeReduce(lambda a, b: a + b)


def rising_curve(at: np.ndarray, ones: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Isotonic regression of ``ones / counts`` over the ascending points ``at``: its blocks' centres and levels."""
    blocks: list[list[float]] = []
    for x, one, n in zip(at, ones, counts, strict=True):
        if n:
            blocks.append([x * n, one, n])
            while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
                last = blocks.pop()
                blocks[-1] = [a + b for a, b in zip(blocks[-1], last, strict=True)]
    merged = np.array(blocks)
    return merged[:, 0] / merged[:, 2], merged[:, 1] / merged[:, 2]


def fit_quality(labelled: DataFrame, seed: int = 0) -> QualityModel:
    """Fit on rows of ``stats`` and ``label`` (0 or 1); all rows are used.

    Without any row the model gives 0.5 to every text; with one class only, that class.
    """
    labelled = labelled.where(F.col("label").isin(0, 1) & F.col("stats").isNotNull())
    size = len(text_statistics(""))
    moments = _summed(labelled, lambda x, y: np.r_[x.sum(0), (x**2).sum(0), len(x)])
    if moments is None:
        return QualityModel(
            np.zeros(size), np.ones(size), np.zeros((size, 1)), np.zeros(1), np.zeros(2), (np.zeros(1), np.full(1, 0.5))
        )
    n = moments[-1]
    mean = moments[:size] / n
    spread = np.sqrt(np.maximum(moments[size : 2 * size] / n - mean**2, 0))
    draw = np.random.default_rng(seed)
    # a kernel as wide as the typical distance between two scaled rows
    directions = draw.normal(size=(size, FEATURES)) / np.sqrt(2 * size)
    model = QualityModel(
        mean, np.maximum(spread, 1e-3), directions, draw.uniform(0, 2 * np.pi, FEATURES), np.zeros(FEATURES + 1), ()
    )

    def equations(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        lifted = model.lifted(x)
        return np.hstack([lifted.T @ lifted, (lifted.T @ y)[:, None]]).ravel()

    normal = _summed(labelled, equations).reshape(FEATURES + 1, FEATURES + 2)
    ridge = RIDGE * np.eye(FEATURES + 1)
    ridge[-1, -1] = 0
    weights = np.linalg.solve(normal[:, :-1] / n + ridge / FEATURES, normal[:, -1] / n)
    model = QualityModel(model.mean, model.scale, directions, model.phases, weights, ())

    low, high = -0.5, 1.5

    def binned(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        place = ((np.clip(model.raw(x), low, high) - low) / (high - low) * (BINS - 1)).round().astype(int)
        return np.r_[np.bincount(place, y, BINS), np.bincount(place, minlength=BINS)]

    counts = _summed(labelled, binned)
    curve = rising_curve(np.linspace(low, high, BINS), counts[:BINS], counts[BINS:])
    return QualityModel(model.mean, model.scale, directions, model.phases, weights, curve)


def is_held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning: crc32 of its id as text leaves 1 when divided by 3."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def measured_and_fitted(
    docs: DataFrame, labels: DataFrame, doc_id: str, text: str, label: str
) -> tuple[DataFrame, QualityModel]:
    """Every document's ``doc_id, stats``, and the model learnt from those not held out."""
    measured = kept(docs.select(F.col(doc_id).alias("doc_id"), statistics(F.col(text)).alias("stats")))
    known = labels.select(F.col(doc_id).alias("_id"), F.col(label).alias("label")).where(~is_held_out(F.col("_id")))
    return measured, fit_quality(measured.join(known, F.col("doc_id") == F.col("_id")).select("stats", "label"))


def score_documents(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality"
) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document.

    Null and empty texts are scored like others, by their statistics.  Labels
    that are neither 0 nor 1 are ignored; repeated ones count each time.
    """
    measured, model = measured_and_fitted(docs, labels, doc_id, text, label)
    scored = measured.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), model.score(F.col("stats")).alias("score"))
    return scored.withColumn("predicted", F.when(F.col("score") >= 0.5, 1).otherwise(0))


def keep_good(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality"
) -> DataFrame:
    """The rows of ``docs`` that ``score_documents`` would predict to be good, same columns."""
    _, model = measured_and_fitted(docs, labels, doc_id, text, label)
    return docs.where(model.score(statistics(F.col(text))) >= 0.5)
