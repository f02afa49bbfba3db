"""Tokenised documents in compact files: static range asymmetric numeral systems.

Documents are range-partitioned by id, tokenised in order and written as one
table of a partition's token frequencies and many blocks that share it.  A block
holds whole documents, about ``BLOCK_TOKENS`` tokens, and can be decoded alone:

* its tokens are dealt over ``LANES`` interleaved coder states, which move together
  as vectors;
* every ``CHECKPOINT_STEPS`` steps the states and the place in the code are kept, so
  decoding can start inside a block;
* a crc32 of the tokens guards the result.

The files are Parquet tables with one row per block, written and read by Spark
alone, so any file system that Spark reaches will do.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

LANES, BLOCK_TOKENS, CHECKPOINT_STEPS = 2048, 1 << 19, 128
#: Frequencies of a table add up to ``2 ** PRECISION``.
PRECISION = 20
_LOW = np.uint64(1 << 31)
_MASK = np.uint64((1 << PRECISION) - 1)
#: UTF-8 bytes of text per partition, and so per file.
FILE_BYTES = 32 << 20
#: Words that a worker remembers at least; those not seen since twice as many are forgotten.
REMEMBERED = 250_000

FORMAT = (
    "part int, block int, doc_ids array<long>, lengths array<long>, first_token long, tokens long, crc32 long, "
    "code binary, states binary, places array<long>, symbols binary, frequencies binary"
)


def frequency_table(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids, ascending, and their frequencies scaled to ``2 ** PRECISION``, none below one."""
    symbols, counts = np.unique(ids, return_counts=True)
    spare = (1 << PRECISION) - len(symbols)
    if spare < 0:
        raise ValueError(f"more than {1 << PRECISION} distinct tokens in one file")
    scaled = (counts.astype(float) / max(counts.sum(), 1) * spare).astype(np.int64) + 1
    if len(scaled):
        scaled[np.argmax(scaled)] += (1 << PRECISION) - scaled.sum()
    return symbols.astype(np.uint32), scaled.astype(np.uint32)


def encode(places: np.ndarray, frequencies: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Code for tokens given as places in the table: (words, states at checkpoints, words before each)."""
    widths = frequencies.astype(np.uint64)
    starts = np.cumsum(widths) - widths
    states = np.full(LANES, _LOW, dtype=np.uint64)
    words, kept, steps = [], [], -(-len(places) // LANES)
    for step in range(steps - 1, -1, -1):
        now = places[step * LANES : (step + 1) * LANES]
        width, state = widths[now], states[: len(now)]
        full = state >= width << np.uint64(63 - PRECISION)
        words.append((state[full] & np.uint64(0xFFFFFFFF)).astype(np.uint32))
        state[full] >>= np.uint64(32)
        whole = state // width
        state[:] = (whole << np.uint64(PRECISION)) + (state - whole * width) + starts[now]
        if step % CHECKPOINT_STEPS == 0:
            kept.append((states.copy(), len(words)))
    words.reverse()
    before = np.cumsum([0, *map(len, words)])
    kept.reverse()
    return (
        np.concatenate(words) if words else np.zeros(0, np.uint32),
        np.concatenate([s for s, _ in kept]) if kept else np.zeros(0, np.uint64),
        [int(before[steps - n]) for _, n in kept],
    )


def decode(
    words: np.ndarray,
    states: np.ndarray,
    checkpoints: list[int],
    frequencies: np.ndarray,
    tokens: int,
    first: int = 0,
    end: int | None = None,
) -> np.ndarray:
    """Tokens ``first`` to ``end`` of a block as places in the table, starting at the checkpoint before them."""
    end = tokens if end is None else min(end, tokens)
    if first >= end:
        return np.zeros(0, dtype=np.int64)
    widths = frequencies.astype(np.uint64)
    starts = np.cumsum(widths) - widths
    owner = np.repeat(np.arange(len(widths), dtype=np.int32), frequencies)
    at = first // (LANES * CHECKPOINT_STEPS)
    state_of, place = states.reshape(-1, LANES)[at].copy(), int(checkpoints[at])
    begin = at * CHECKPOINT_STEPS
    out = []
    for step in range(begin, -(-end // LANES)):
        state = state_of[: min(LANES, tokens - step * LANES)]
        slot = state & _MASK
        found = owner[slot]
        out.append(found)
        state[:] = widths[found] * (state >> np.uint64(PRECISION)) + slot - starts[found]
        low = np.flatnonzero(state < _LOW)
        state[low] = state[low] << np.uint64(32) | words[place : place + len(low)]
        place += len(low)
    return np.concatenate(out)[first - begin * LANES : end - begin * LANES]


class WordEncoder:
    """Token ids of texts as the tokenizers library gives them, remembering words.

    For tokenizers that drop white space and case, each word's ids do not depend
    on its neighbours or capitals.  Texts beyond Latin-1, or with special tokens or control
    characters that count as space in some places only, go to the library whole.
    """

    _controls = b"\x1c\x1d\x1e\x1f"
    _closing = "</w>"  # ends the last token of every run of letters
    _marks = ",.;:!?"

    def __init__(self, path: str) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        self._known: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}
        joined, lower, upper, *apart = map(self._library, ["a b c\nd", "word", "Word", "a", "b", "c", "d"])
        self._splits = joined.tolist() == np.concatenate(apart).tolist() and lower.tolist() == upper.tolist()
        tokens = self._tokenizer.get_vocab()
        self._closes = np.zeros(max(tokens.values()) + 1, dtype=bool)
        self._closes[[i for token, i in tokens.items() if token.endswith(self._closing)]] = True
        # marks behind a word that are tokens of their own
        self._mark_ids = {
            m: self._library(m).tobytes()
            for m in self._marks
            if self._closes.any() and self._library(f"word{m}").tolist() == [*lower.tolist(), *self._library(m).tolist()]
        }

    def _library(self, text: str) -> np.ndarray:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4")

    def _learn_letters(self, words: list[str]) -> None:
        """Encode new words of letters alone in one call; a closing token ends each."""
        if words:
            found = self._tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0]
            ids = np.array(found.ids, dtype="<u4")
            cuts = [0, *((np.flatnonzero(self._closes[ids]) + 1) * 4).tolist()]
            raw = ids.tobytes()
            self._known.update(zip(words, (raw[a:b] for a, b in zip(cuts, cuts[1:])), strict=True))

    def _learn_others(self, words: list[str]) -> None:
        """Encode other new words in one call, and tell their ids apart by their places."""
        if words:
            found = self._tokenizer.encode(" ".join(words), add_special_tokens=False)
            ids = np.array(found.ids, dtype="<u4").tobytes()
            begins = np.cumsum([0, *(len(w) + 1 for w in words)])
            firsts = np.fromiter((first for first, _ in found.offsets), dtype=np.int64, count=len(found.ids))
            cuts = (np.searchsorted(firsts, begins) * 4).tolist()
            self._known.update(zip(words, (ids[a:b] for a, b in zip(cuts, cuts[1:])), strict=True))

    def _learn(self, words: list[str]) -> None:
        if not self._closes.any():
            return self._learn_others(words)
        marked = [w for w in words if w[-1] in self._mark_ids and w[:-1].isalpha()]
        stems = {w[:-1] for w in marked} | {w for w in words if w.isalpha()}
        self._learn_letters([w for w in stems if not self._recall(w)])
        self._known.update((w, self._known[w[:-1]] + self._mark_ids[w[-1]]) for w in marked)
        self._learn_others([w for w in words if w not in self._known])

    def _recall(self, word: str) -> bool:
        """Whether the word is remembered; one not seen for long becomes recent again."""
        if word not in self._known and word in self._older:
            self._known[word] = self._older[word]
        return word in self._known

    def _plain(self, text: str) -> bool:
        try:
            raw = text.encode("latin-1")
        except UnicodeEncodeError:
            return False
        return self._splits and b"<|" not in raw and len(raw.translate(None, self._controls)) == len(raw)

    def _by_words(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of plain texts: each distinct word is looked up once, the rest is array work."""
        split = pc.utf8_split_whitespace(pc.utf8_lower(pa.array(texts, pa.large_string())))
        words = split.flatten()
        full = pc.not_equal(words, "")  # around leading and trailing space
        numbered = words.filter(full).dictionary_encode()
        distinct, which = numbered.dictionary.to_numpy(zero_copy_only=False).tolist(), numbered.indices.to_numpy()
        if len(self._known) > REMEMBERED:
            self._known, self._older = {}, self._known
        self._learn([w for w in distinct if not (w in self._known or self._recall(w))])
        ids = [self._known[w] for w in distinct]
        lengths = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids)) // 4
        starts = np.cumsum(lengths) - lengths
        each = lengths[which]
        ends = np.cumsum(each)
        total = int(ends[-1]) if len(ends) else 0
        tokens = np.frombuffer(b"".join(ids), dtype="<u4")[np.repeat(starts[which] - ends + each, each) + np.arange(total)]
        # words, then tokens, up to the end of each text
        until = np.r_[0, np.cumsum(full.to_numpy(zero_copy_only=False))][split.offsets.to_numpy()[1:]]
        return np.split(tokens, np.r_[0, ends][until][:-1])

    def encode(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """Ids of each text as little-endian unsigned 32-bit integers; null counts as empty."""
        for group in _by_length(texts):
            plain = [self._plain(t) for t in group]
            found = iter(self._by_words([t for t, p in zip(group, plain, strict=True) if p]) if any(plain) else [])
            for text, is_plain in zip(group, plain, strict=True):
                yield next(found) if is_plain else self._library(text.encode("utf-8", "replace").decode())


def _by_length(texts: list[str | None]) -> Iterator[list[str]]:
    """The texts in groups of a few million characters."""
    group, size = [], 0
    for text in texts:
        group.append(text or "")
        size += len(group[-1])
        if size > 4_000_000:
            yield group
            group, size = [], 0
    yield group


@cache
def _encoder(path: str) -> WordEncoder:
    """One encoder per worker process and file."""
    return WordEncoder(path)


def _block_rows(part: int, tokens: np.ndarray, lengths: list[int], doc_ids: list[int]) -> Iterator[dict]:
    """The table row (block -1) and the block rows of one partition."""
    symbols, frequencies = frequency_table(tokens)
    place_of = np.zeros(int(symbols[-1]) + 1, dtype=np.int32)
    place_of[symbols] = np.arange(len(symbols))
    empty = {"doc_ids": [], "lengths": [], "first_token": 0, "crc32": 0, "code": b"", "states": b"", "places": []}
    yield {
        **empty,
        "part": part,
        "block": -1,
        "tokens": len(tokens),
        "symbols": zlib.compress(np.diff(symbols, prepend=np.uint32(0)).tobytes()),
        "frequencies": zlib.compress(frequencies.tobytes()),
    }
    first = block = begin = size = 0
    for k, length in enumerate(lengths):
        size += length
        if size < BLOCK_TOKENS and k + 1 < len(lengths):
            continue
        own = tokens[first : first + size]
        words, states, places = encode(place_of[own], frequencies)
        yield {
            "part": part,
            "block": block,
            "doc_ids": doc_ids[begin : k + 1],
            "lengths": lengths[begin : k + 1],
            "first_token": first,
            "tokens": size,
            "crc32": zlib.crc32(own.tobytes()),
            "code": words.tobytes(),
            "states": states.tobytes(),
            "places": places,
            "symbols": None,
            "frequencies": None,
        }
        first, block, begin, size = first + size, block + 1, k + 1, 0


def write_tokens(
    docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 1, doc_id: str = "doc_id", text: str = "text"
) -> None:
    """Write every document's token ids, each followed by ``end_id``, to a new ``folder``.

    Documents are in ascending order of their id over files and blocks; null and
    empty texts have the end id alone.  Documents without an id come first, as id
    -1 is given to them.  The tokenizer file must be at the same path on every machine.
    """
    rows = docs.select(F.coalesce(F.col(doc_id), F.lit(-1)).cast("long").alias("doc_id"), F.col(text).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    schema = pa.schema(
        [
            ("part", pa.int32()),
            ("block", pa.int32()),
            ("doc_ids", pa.list_(pa.int64())),
            ("lengths", pa.list_(pa.int64())),
            *[(c, pa.int64()) for c in ("first_token", "tokens", "crc32")],
            *[(c, pa.binary()) for c in ("code", "states")],
            ("places", pa.list_(pa.int64())),
            *[(c, pa.binary()) for c in ("symbols", "frequencies")],
        ]
    )
    end = np.array([end_id], dtype="<u4")

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, doc_ids = [], []
        for batch in batches:
            for own in _encoder(tokenizer_file).encode(batch.column("text").to_pylist()):
                ids += [own, end]
            doc_ids += batch.column("doc_id").to_pylist()
        if ids:
            lengths = [len(own) + 1 for own in ids[::2]]
            for row in _block_rows(TaskContext.get().partitionId(), np.concatenate(ids), lengths, doc_ids):
                yield pa.RecordBatch.from_pylist([row], schema=schema)

    ordered = rows.repartitionByRange(int(size // FILE_BYTES) + 1, "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encoded, FORMAT).write.parquet(folder)


def read_tokens(spark: SparkSession, folder: str, with_ids: bool = False) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of the documents written to ``folder``.

    ``start`` is the number of ids in all documents before, ``ids_crc32`` the crc32
    of the ids as little-endian unsigned 32-bit integers.  ``with_ids`` adds the ids
    themselves.  A block whose checksum does not match raises an error.
    """
    rows = spark.read.schema(FORMAT).parquet(folder)
    # one row per file
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    tables = rows.where("block = -1").select("part", "tokens", "symbols", "frequencies")
    before = tables.select("part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("before"))
    tables = tables.drop("tokens").join(before, "part")
    blocks = rows.where("block >= 0").drop("symbols", "frequencies").join(tables, "part")
    names = ["doc_id", "start", "n_tokens", "ids_crc32"] + ["ids"] * with_ids
    kinds = [pa.int64()] * 4 + [pa.list_(pa.int64())] * with_ids

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                symbols = np.cumsum(np.frombuffer(zlib.decompress(row["symbols"]), dtype=np.uint32), dtype=np.uint32)
                frequencies = np.frombuffer(zlib.decompress(row["frequencies"]), dtype=np.uint32)
                words = np.frombuffer(row["code"], dtype=np.uint32)
                states = np.frombuffer(row["states"], dtype=np.uint64)
                ids = symbols[decode(words, states, row["places"], frequencies, row["tokens"])].astype("<u4")
                if zlib.crc32(ids.tobytes()) != row["crc32"]:
                    raise ValueError(f"block {row['block']} of file {row['part']} is damaged")
                ends = np.cumsum(row["lengths"])
                texts = np.split(ids, ends[:-1])
                columns = [
                    row["doc_ids"],
                    row["before"] + row["first_token"] + ends - row["lengths"],
                    row["lengths"],
                    [zlib.crc32(x.tobytes()) for x in texts],
                    [x.tolist() for x in texts],
                ]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, kinds, strict=False)], names=names
                )

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<long>" * with_ids
    return blocks.mapInArrow(decoded, schema)
