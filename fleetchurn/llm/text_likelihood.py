"""How probable a text is: word counts backed by a lattice of vocabulary pieces.

A text is a run of words and an end.  A word's probability comes from all its
segmentations: as a whole word, by how often the training documents hold it, or
as any run of pieces of an existing unigram vocabulary, whose scores are fitted
to the distinct training words (``piece_lattice``).  The words seen give up a
part of their counts to the pieces (absolute discounting), so every text has a
probability above zero.

Training documents are counted by group, such as their language.  A text's own
group is never looked at: its probability is the average over all groups, by
their share of the training documents.

The commonest words, a bounded number, are sent to every task.  All others are
too rare to make a hot key, and meet their probabilities in a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetchurn.llm.common import kept
from fleetchurn.llm.piece_lattice import PieceLattice

#: UTF-8 bytes of text worked on at once.
RUN_BYTES = 8 << 20


def _word_runs(texts: pa.Array) -> Iterator[tuple[slice, pa.Array, np.ndarray, np.ndarray]]:
    """Runs of texts: (which texts, distinct words, each word's place among them, each word's text in the run).

    A-Z are lower-cased; words end at ASCII white space.
    """
    size = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    lower, first = pc.ascii_lower(texts), 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(size, (size[first - 1] if first else 0) + RUN_BYTES, "right")))
        split = pc.ascii_split_whitespace(lower[first:last])
        words, owner = split.flatten(), pc.list_parent_indices(split)
        full = pc.not_equal(words, "")  # around leading and trailing space
        coded = words.filter(full).dictionary_encode()
        yield slice(first, last), coded.dictionary, coded.indices.to_numpy(), owner.filter(full).to_numpy()
        first = last


def _count_words(docs: DataFrame, groups: int) -> DataFrame:
    """Every word of ``docs`` (text, group) with its count in each group; group -1 adds words, but no counts."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group = batch.column("group").to_numpy()
            for run, words, which, owner in _word_runs(batch.column("text")):
                key = which.astype(np.int64) * (groups + 1) + group[run][owner] + 1
                found = np.bincount(key, minlength=len(words) * (groups + 1))
                at = np.flatnonzero(found)
                own = at % (groups + 1) - 1
                columns = [words.take(pa.array(at // (groups + 1))), own.astype(np.int32), found[at]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["word", "group", "n"])

    found = docs.select("text", "group").mapInArrow(counted, "word string, group int, n long")
    return found.groupBy("word").agg(
        F.array(*[F.sum(F.when(F.col("group") == g, F.col("n")).otherwise(0)) for g in range(groups)]).alias("counts")
    )


class _Groups:
    """What is known of each group of training documents: documents, words, distinct words and the discount."""

    def __init__(self, words: DataFrame, documents: list[int]) -> None:
        of = [F.col("counts")[g] for g in range(len(documents))]
        every = F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b)
        sums = [x for c in of for x in (F.sum(c), F.count_if(c > 0), F.count_if(c == 1), F.count_if(c == 2))]
        found = [x or 0 for x in words.agg(F.count_if(every > 0), *sums).first()]
        self.documents = np.array(documents, dtype=float)
        self.words, self.distinct, once, twice = np.array(found[1:], dtype=float).reshape(-1, 4).T
        self.discount = np.where(once > 0, once / np.maximum(once + 2 * twice, 1), 0.5)
        self.train_tokens = int(self.words.sum()) + sum(documents)
        self.vocabulary = found[0] + (sum(documents) > 0)

    def log_probabilities(self, counts: np.ndarray, by_pieces: np.ndarray) -> np.ndarray:
        """Natural log of each word's probability in each group, from its counts and its lattice likelihood."""
        whole = np.maximum(counts - self.discount, 0.0)
        with np.errstate(divide="ignore"):
            seen = np.log(whole / np.maximum(self.words, 1))
            backed = np.log(np.where(self.words > 0, self.discount * self.distinct / np.maximum(self.words, 1), 1.0))
        return np.logaddexp(seen, backed + by_pieces)


def _fit_pieces(words: DataFrame, lattice: PieceLattice, rounds: int) -> PieceLattice:
    """The lattice with scores fitted to the distinct words of each group, by expectation maximisation."""
    groups = len(lattice.scores)
    for _ in range(rounds):

        def expected(batches: Iterator[pa.RecordBatch], current: PieceLattice = lattice) -> Iterator[pa.RecordBatch]:
            counts, sizes = np.zeros(current.scores.shape), np.zeros(groups)
            for batch in batches:
                texts = batch.column("word").to_pylist()
                seen = np.ascontiguousarray(batch.column("counts").flatten().to_numpy().reshape(-1, groups).T) > 0
                for g in range(groups):
                    own = list(compress(texts, seen[g]))
                    counts[g] += current.expected_counts(own, g)
                    sizes[g] += len(own)
            group, piece = np.nonzero(counts)
            columns = [np.r_[group, np.arange(groups)], np.r_[piece, np.full(groups, -1)], np.r_[counts[group, piece], sizes]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["group", "piece", "n"])

        found = words.mapInArrow(expected, "group long, piece long, n double").groupBy("group", "piece").agg(F.sum("n").alias("n"))
        # at most one row per group and piece of the vocabulary
        table = found.toPandas()
        counts = np.zeros((groups, len(lattice.pieces) + 1))
        counts[table["group"], table["piece"]] = table["n"]
        lattice = lattice.refitted(counts[:, :-1], counts[:, -1])
    return lattice


def _word_table(words: DataFrame, lattice: PieceLattice, groups: _Groups) -> DataFrame:
    """``word, n, logs``: training count and natural log probability in each group."""

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("word")
            counts = batch.column("counts").flatten().to_numpy().reshape(len(texts), -1)
            logs = groups.log_probabilities(counts, lattice.log_likelihood(texts.to_pylist()))
            ends = pa.array(np.arange(len(texts) + 1, dtype=np.int32) * logs.shape[1])
            columns = [texts, pa.array(counts.sum(axis=1)), pa.ListArray.from_arrays(ends, pa.array(logs.ravel()))]
            yield pa.RecordBatch.from_arrays(columns, names=["word", "n", "logs"])

    return words.mapInArrow(weighed, "word string, n long, logs array<double>")


def _common(table: DataFrame, most: int) -> pa.Table:
    """The commonest words of up to 64 bytes, ``most`` at most."""
    level = F.floor(F.log2(F.col("n") + 1) * 8)
    short = table.where(F.octet_length("word") <= 64)
    # a few hundred levels, however many words there are
    sizes = short.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect()
    held, lowest = 0, math.inf
    for size in sizes:
        held += size["count"]
        if held > most:
            break
        lowest = size["level"]
    return short.where(level >= F.lit(float(lowest))).toArrow().combine_chunks()


def _first_sums(docs: DataFrame, common: pa.Table, groups: int, tokens: float) -> DataFrame:
    """Per document: its sums over the common words, and its other words with their counts.

    Counts are taken relative to ``tokens``.
    """
    n = common.column("n").to_numpy()
    logs = common.column("logs").combine_chunks().flatten().to_numpy().reshape(-1, groups)
    # per word: seen in training, log10 of its share, log probabilities; the last row is for all other words
    values = np.vstack([np.column_stack([n > 0, np.log10((n + 1.0) / tokens), logs]), np.zeros(groups + 2)])
    shared = docs.sparkSession.sparkContext.broadcast((common.column("word").combine_chunks(), values))

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, values = shared.value
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for run, words, which, owner in _word_runs(batch.column("text")):
                count = run.stop - run.start
                distinct = max(len(words), 1)
                place = pc.fill_null(pc.index_in(words, known), len(known)).to_numpy()
                at = place[which]
                sums = [np.bincount(owner, values[:, v][at], count).astype(float) for v in range(values.shape[1])]
                other = np.flatnonzero(at == len(known))
                pairs, times = np.unique(owner[other].astype(np.int64) * len(words) + which[other], return_counts=True)
                ends = np.searchsorted(pairs, np.arange(count + 1) * distinct).astype(np.int32)
                others = words.take(pa.array(pairs % distinct))
                rare = pa.StructArray.from_arrays([others, pa.array(times)], names=["word", "times"])
                columns = {
                    "row": pa.array(np.arange(row, row + count)),
                    "doc_id": batch.column("doc_id")[run],
                    "held_out": batch.column("held_out")[run],
                    "n_words": pa.array(np.bincount(owner, minlength=count)),
                    **{f"sum{v}": pa.array(s) for v, s in enumerate(sums)},
                    "rare": pa.ListArray.from_arrays(pa.array(ends), rare),
                }
                row += count
                yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    kind = docs.schema["doc_id"].dataType.simpleString()
    sums = "".join(f"sum{v} double, " for v in range(groups + 2))
    return docs.select("doc_id", "text", "held_out").mapInArrow(
        summed,
        f"row long, doc_id {kind}, held_out boolean, n_words long, {sums} rare array<struct<word: string, times: long>>",
    )


def score_documents(
    docs: DataFrame,
    vocabulary_file: str,
    held_out: Column,
    doc_id: str = "doc_id",
    text: str = "text",
    group: str = "lang",
    most_groups: int = 8,
    common_words: int = 300_000,
    rounds: int = 2,
) -> DataFrame:
    """The base-10 log probability of every text, learnt from the documents where ``held_out`` is not true.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score``, a row per document.  Tokens are the words and the end; known ones
    occur in training.  ``base_score`` is a plain word count with one added to
    every count, for comparison.  Null and empty texts hold the end alone, and
    null ids are kept.  ``group`` names a column with few values; those beyond the
    ``most_groups`` commonest are counted with the last of them.  Without any
    training document, words have their probability from the vocabulary file.
    """
    rows = docs.select(
        F.col(doc_id).alias("doc_id"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.col(group).alias("value"),
    )
    training = rows.where(~F.col("held_out"))
    values = training.groupBy("value").count().orderBy(F.desc("count"), "value").limit(most_groups).collect()
    documents = [v["count"] for v in values] or [0]
    if len(values) == most_groups:
        documents[-1] = training.count() - sum(documents[:-1])
    group_of = F.lit(len(documents) - 1)
    for place, value in enumerate(values[:-1]):
        group_of = F.when(F.col("value").eqNullSafe(F.lit(value["value"])), place).otherwise(group_of)
    group_of = F.when(F.col("held_out"), F.lit(-1)).otherwise(group_of).cast("int").alias("group")

    words = kept(_count_words(rows.select("text", group_of), len(documents)))
    known = _Groups(words, documents)
    lattice = _fit_pieces(words, PieceLattice.from_file(vocabulary_file, len(documents)), rounds)
    table = kept(_word_table(words, lattice, known))
    tokens = float(known.train_tokens + known.vocabulary + 1)
    first = kept(_first_sums(rows, _common(table, common_words), len(documents), tokens))

    names = [f"sum{v}" for v in range(len(documents) + 2)]
    of_word = [(F.col("n") > 0).cast("double"), F.log10((F.col("n") + 1) / tokens), *[F.col("logs")[g] for g in range(len(documents))]]
    rare = first.select("row", F.explode("rare").alias("rare")).select("row", "rare.word", "rare.times")
    rest = (
        rare.join(table, "word")
        .groupBy(F.col("row").alias("_row"))
        .agg(*[F.sum(F.col("times") * value).alias(f"_{name}") for name, value in zip(names, of_word, strict=True)])
    )
    both = first.join(rest, F.col("row") == F.col("_row"), "left")
    seen, base, *logs = [F.col(name) + F.coalesce(f"_{name}", F.lit(0.0)) for name in names]

    # the end: how many documents there are to a token
    n_tokens, all_documents = F.col("n_words") + 1, sum(documents)
    ends = (known.documents + 1) / (known.words + known.documents + 2)
    shares = (known.documents + 1) / (known.documents + 1).sum()
    each = F.array(
        *[
            log + F.col("n_words") * float(math.log1p(-end)) + float(math.log(end) + math.log(share))
            for log, end, share in zip(logs, ends, shares, strict=True)
        ]
    )
    highest = F.array_max("each")
    total = highest + F.log(F.aggregate("each", F.lit(0.0), lambda a, x: a + F.exp(x - highest)))
    return both.withColumn("each", each).select(
        "doc_id",
        "held_out",
        n_tokens.cast("long").alias("n_tokens"),
        (F.round(seen) + int(all_documents > 0)).cast("long").alias("n_known"),
        F.lit(known.train_tokens).cast("long").alias("train_tokens"),
        (base + math.log10((all_documents + 1) / tokens)).alias("base_score"),
        (total / math.log(10)).alias("score"),
    )
