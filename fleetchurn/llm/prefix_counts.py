"""Exact token counts for every prefix of a text, for byte-level BPE vocabularies.

The encoding of a word's prefix ends in exactly one token that fits onto the
encoding of a shorter prefix.  Dynamic programming over the word therefore
gives the token count at every byte in one pass.  Words do not influence each
other, so a text's counts are sums over its words, and the counts at word starts
together with one word's table answer where a text must be cut to fit a budget -
without encoding anything again.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Iterator
from functools import cache
from itertools import accumulate

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Unicode white space.
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
#: The split pattern of byte-level BPE: contractions, words, numbers, marks, white space.
PIECES = rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
#: Words remembered per worker.
REMEMBERED = 1_000_000
#: Bytes up to which a word's prefixes are remembered.
SHORT = 24
_NEVER = 1 << 60


def _byte_letters() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}


class PrefixCounter:
    """Token counts of texts and all their prefixes under one tokenizer file."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        if (described["pre_tokenizer"] or {}).get("type") != "ByteLevel" or described["normalizer"]:
            raise ValueError("only byte-level BPE without a normalizer is supported")
        letters = _byte_letters()

        def raw(token: str) -> bytes:
            return bytes(letters[c] for c in token)

        model = described["model"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self._rank = {(raw(a), raw(b)): n for n, (a, b) in enumerate(pairs)}
        self._tokens = {raw(t): _NEVER for t in model["vocab"]} | {bytes([b]): -1 for b in range(256)}
        self._halves: dict[bytes, tuple[bytes, bytes]] = {}
        for (left, right), n in self._rank.items():
            if self._tokens.get(left + right) == _NEVER:
                self._tokens[left + right], self._halves[left + right] = n, (left, right)
        self._longest = max(map(len, self._tokens))
        special = [regex.escape(t["content"]) for t in described["added_tokens"]]
        self._special = regex.compile("|".join(special)) if special else None
        self._pieces = regex.compile(PIECES)
        self._words = regex.compile(rf"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
        self._leading = regex.compile(rf"[{SPACE}]*")
        self._fits: dict[tuple[bytes, bytes], bool] = {}
        self._prefixes: dict[bytes, tuple[int, bytes]] = {}
        self._known: dict[str, int] = {}

    def _follows(self, left: bytes, right: bytes) -> bool:
        """Whether token ``right`` can stand after token ``left`` in an encoding.

        Goes back through the merges that made the two tokens, latest first.  The
        parts that then touched must not have had a merge of their own that came
        before the merge which consumed either of them.
        """
        left_used = right_used = _NEVER
        while True:
            rank = self._rank.get((left, right), _NEVER)
            if rank < left_used and rank <= right_used:
                return False
            left_made, right_made = self._tokens[left], self._tokens[right]
            if left_made > right_made:
                left_used, left = left_made, self._halves[left][1]
            elif right_made >= 0:
                right_used, right = right_made, self._halves[right][0]
            else:
                return True

    def piece_counts(self, piece: bytes) -> list[int]:
        """Token counts of all byte prefixes of one piece, from the empty one on."""
        known, fits, tokens = self._prefixes, self._fits, self._tokens
        if len(known) > REMEMBERED or len(fits) > REMEMBERED:
            known.clear()
            fits.clear()
        counts, last = [0], [b""]
        for end in range(1, len(piece) + 1):
            # words share their beginnings; only short ones are remembered
            if end <= SHORT and (found := known.get(piece[:end])):
                counts.append(found[0])
                last.append(found[1])
                continue
            for start in range(max(0, end - self._longest), end):
                token = piece[start:end]
                if token in tokens:
                    if start:
                        pair = (last[start], token)
                        if (fit := fits.get(pair)) is None:
                            fit = fits[pair] = self._follows(*pair)
                        if not fit:
                            continue
                    counts.append(counts[start] + 1)
                    last.append(token)
                    break
            if end <= SHORT:
                known[piece[:end]] = counts[end], last[end]
        return counts

    def _word_table(self, word: str) -> list[int]:
        """Counts at all character prefixes of a word with the white space before it."""
        blank = self._leading.match(word).end()
        table = [0]
        if blank:  # a text that ends in white space keeps it as one piece
            table += self._at_characters(word[:blank])
        done = base = 0
        for piece in self._pieces.findall(word):
            counts = self._at_characters(piece)
            if piece in ("'re", "'ve", "'ll"):  # an unfinished contraction is a mark and a letter
                counts[1] = 2
            table[max(done, blank) + 1 :] = [base + c for c in counts[max(0, blank - done) :]]
            done, base = done + len(piece), base + counts[-1]
        return table

    def _at_characters(self, piece: str) -> list[int]:
        raw = piece.encode("utf-8", "replace")
        counts = self.piece_counts(raw)
        if len(raw) == len(piece):
            return counts[1:]
        return [counts[end] for end in accumulate(len(c.encode("utf-8", "replace")) for c in piece)]

    def _word_count(self, word: str) -> int:
        if (n := self._known.get(word)) is None:
            n = sum(self.piece_counts(p.encode("utf-8", "replace"))[-1] for p in self._pieces.findall(word))
            if len(self._known) >= REMEMBERED:
                self._known.clear()
            if len(word) < 100:
                self._known[word] = n
        return n

    def _parts(self, text: str) -> Iterator[tuple[str, str]]:
        """Ordinary stretches of text, each with the special token after it (or nothing)."""
        at = 0
        for found in self._special.finditer(text) if self._special else ():
            yield text[at : found.start()], found[0]
            at = found.end()
        yield text[at:], ""

    def count(self, text: str | None) -> int:
        """Tokens of the whole text; null counts as empty."""
        return sum(
            sum(map(self._word_count, self._words.findall(part))) + bool(special)
            for part, special in self._parts(text or "")
        )

    def table(self, text: str | None) -> list[int]:
        """Tokens of every prefix: entry ``i`` is for the first ``i`` characters."""
        table = [0]
        for part, special in self._parts(text or ""):
            base, whole = table[-1], part + special[:-1]  # an unfinished special token is ordinary text
            counts = [0]
            for word in self._words.findall(whole):
                counts += [counts[-1] + c for c in self._word_table(word)[1:]]
            if special:
                counts.append(self.count(part) + 1)
            table += [base + c for c in counts[1:]]
        return table

    def longest_within(self, text: str | None, budget: int) -> tuple[int, int]:
        """(tokens of the whole text, length of its longest prefix of at most ``budget`` tokens)."""
        text = text or ""
        if self._special and self._special.search(text):
            table = self.table(text)
            return table[-1], max((i for i, n in enumerate(table) if n <= budget), default=0)
        words = self._words.findall(text)
        after = list(accumulate(map(self._word_count, words)))
        total = after[-1] if after else 0
        if total <= budget:
            return total, len(text)
        # the last word that starts below the budget holds the cut
        cut = bisect_left(after, budget)
        if after[cut] == budget:
            cut += 1
            start, base = sum(map(len, words[:cut])), budget
        else:
            start, base = sum(map(len, words[:cut])), after[cut - 1] if cut else 0
        table = self._word_table(words[cut])
        return total, start + max(i for i, n in enumerate(table) if base + n <= budget)


@cache
def _counter(path: str) -> PrefixCounter:
    """One counter per worker process and file."""
    return PrefixCounter(path)


def prefix_table(text: Column, tokenizer_file: str) -> Column:
    """Column of the token counts at every prefix (array of ints, one longer than the text)."""

    @F.pandas_udf("array<int>")
    def tables(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([_counter(tokenizer_file).table(t) for t in texts], dtype="object")

    return tables(text)


def token_counts(
    docs: DataFrame, tokenizer_file: str, limit: int = 1024, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit, fit_chars`` for every document.

    ``n_tokens`` counts the whole text, without added special tokens; a special
    token's string inside a text is that token.  ``fit_chars`` is how many leading
    characters fit ``limit`` tokens.  Null texts count as empty.  The tokenizer
    file must be at the same path on every machine.
    """

    @F.pandas_udf("struct<n_tokens: long, fit_chars: long>")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = [_counter(tokenizer_file).longest_within(t, limit) for t in texts]
            yield pd.DataFrame(found, columns=["n_tokens", "fit_chars"], dtype="int64")

    return docs.select(
        F.col(doc_id).alias("doc_id"),
        F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
        counted(F.col(text)).alias("c"),
    ).select("doc_id", "n_bytes", "c.n_tokens", (F.col("c.n_tokens") > limit).alias("over_limit"), "c.fit_chars")
