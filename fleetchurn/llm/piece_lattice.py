"""The likelihood of words under a unigram vocabulary, over all their segmentations.

A word can be cut into vocabulary pieces in many ways.  Its probability is the
sum over all of them, which a forward recursion over the lattice of pieces gives
without listing any: the weight of reaching a character is the sum, over the
pieces that end there, of the weight of reaching their start times their own
probability.  All weights are logarithms, so long words do not underflow.

The words of a batch are laid end to end and every step works on all of them.
Several vocabularies with the same pieces but scores of their own, such as those
of different languages, share the search for pieces.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import sentencepiece

START = "▁"  # how vocabulary files write the beginning of a word
_END = "\n"  # between the words of a batch; no word holds it
_BYTES = 0xF0000  # private characters that stand for single bytes
BATCH_CHARACTERS = 1 << 19


class PieceLattice:
    """Vocabulary pieces; per vocabulary, their natural-log scores and the score of ending a word."""

    def __init__(self, pieces: list[str], scores: np.ndarray, end_scores: np.ndarray) -> None:
        total = np.logaddexp(np.logaddexp.reduce(scores, axis=1), end_scores)
        self.pieces, self.scores, self.end_scores = pieces, scores - total[:, None], end_scores - total

    @classmethod
    def from_file(cls, path: str, vocabularies: int = 1) -> "PieceLattice":
        """The pieces and scores of a vocabulary file of the sentencepiece library, ``vocabularies`` times.

        A unigram vocabulary holds log probabilities.  Where the file holds merge
        ranks instead (whole numbers from 0 down), the piece of rank k starts from
        a weight of 1 / (k + 1).
        """
        file = sentencepiece.SentencePieceProcessor(model_file=path)
        usable = [i for i in range(len(file)) if not (file.is_control(i) or file.is_unknown(i) or file.is_unused(i))]
        names = [file.id_to_piece(i) for i in usable]
        is_byte = np.array([file.is_byte(i) for i in usable])
        pieces = [chr(_BYTES + int(n[3:5], 16)) if b else n for n, b in zip(names, is_byte, strict=True)]
        scores = np.array([file.get_score(i) for i in usable], dtype=float)
        if (scores == np.floor(scores)).all():
            scores = -np.log1p(-np.where(is_byte, scores.min(), scores))
        return cls(pieces, np.tile(scores, (vocabularies, 1)), np.full(vocabularies, -1.0))

    def refitted(self, counts: np.ndarray, words: np.ndarray, floor: float = 0.01) -> "PieceLattice":
        """The same pieces with probabilities in proportion to expected ``counts``; none is zero."""
        return PieceLattice(self.pieces, np.log(counts + floor), np.log(words + floor))

    def __getstate__(self) -> dict:
        return {"pieces": self.pieces, "scores": self.scores, "end_scores": self.end_scores}

    @cached_property
    def _tree(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Prefix tree of the pieces: sorted edges (node and character), their ends, piece of each node, characters."""
        alone = {p for p in self.pieces if len(p) == 1}
        code = np.full(0x110000, -1, dtype=np.int64)
        for number, letter in enumerate(sorted(alone)):
            code[ord(letter)] = number
        edges: dict[tuple[int, int], int] = {}
        piece_of = [-1]
        for place, piece in enumerate(self.pieces):
            letters = [int(code[ord(c)]) for c in piece]
            if min(letters) < 0:
                continue  # holds a character that cannot stand alone
            node = 0
            for letter in letters:
                node = edges.setdefault((node, letter), len(piece_of))
                if node == len(piece_of):
                    piece_of.append(-1)
            piece_of[node] = place
        keys = np.array([node * len(alone) + letter for node, letter in edges], dtype=np.int64)
        order = np.argsort(keys)
        return keys[order], np.fromiter(edges.values(), np.int64, len(edges))[order], np.array(piece_of), code

    def _laid_out(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Character codes of all words end to end, and each word's start followed by the total length."""
        code = self._tree[3]
        text = "".join([START + w + _END for w in words])
        points = np.frombuffer(text.encode("utf-32-le", "replace"), dtype="<u4")
        strange = np.unique(points[code[points] < 0])
        if len(strange) > 1:
            spelt = {int(c): "".join(chr(_BYTES + b) for b in chr(c).encode("utf-8", "replace")) for c in strange if c != ord(_END)}
            points = np.frombuffer(text.translate(spelt).encode("utf-32-le", "replace"), dtype="<u4")
        return code[points], np.r_[0, np.flatnonzero(points == ord(_END)) + 1]

    def _arcs(self, codes: np.ndarray, starts: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(begins, pieces, ends) of the arcs, grouped so that no two of a group end at one place.

        The groups are in the order of the places in the words where they end.
        """
        keys, after, piece_of, code = self._tree
        letters = int(code.max()) + 1
        inside = np.arange(len(codes)) - np.repeat(starts[:-1], np.diff(starts))
        at, node, length = np.flatnonzero(codes >= 0), np.int64(0), 0
        found = []
        while len(at):
            letter = codes[at + length]
            wanted = node * letters + letter
            edge = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            on = np.flatnonzero((letter >= 0) & (keys[edge] == wanted))
            at, node, length = at[on], after[edge[on]], length + 1
            piece = piece_of[node]
            whole = np.flatnonzero(piece >= 0)
            found.append((at[whole], piece[whole], np.full(len(whole), length)))
        begins, pieces, lengths = (np.concatenate(column) for column in zip(*found, strict=True))
        place = (inside[begins] + lengths) * (length + 1) + lengths
        order = np.argsort(place.astype(np.uint16) if place.max() < 1 << 16 else place, kind="stable")
        begins, pieces, ends, place = begins[order], pieces[order], (begins + lengths)[order], place[order]
        cuts = np.r_[0, np.flatnonzero(np.diff(place)) + 1, len(place)].tolist()
        return [(begins[a:b], pieces[a:b], ends[a:b]) for a, b in zip(cuts, cuts[1:])]

    def _forward(self, vocabulary: int, codes: np.ndarray, starts: np.ndarray, arcs: list) -> np.ndarray:
        """The log weight of reaching each place from the start of its word."""
        reach = np.full(len(codes), -np.inf)
        reach[starts[:-1]] = 0.0
        scores = self.scores[vocabulary]
        for begins, pieces, ends in arcs:
            reach[ends] = np.logaddexp(reach[ends], reach[begins] + scores[pieces])
        return reach

    def log_likelihood(self, words: list[str]) -> np.ndarray:
        """Natural log of each word's probability (rows) in each vocabulary (columns), over all segmentations."""
        found = [np.zeros((0, len(self.scores)))]
        for part in _by_length(words):
            codes, starts = self._laid_out(part)
            arcs = self._arcs(codes, starts)
            ends = starts[1:] - 1
            own = [self._forward(v, codes, starts, arcs)[ends] + end for v, end in enumerate(self.end_scores)]
            found.append(np.stack(own, axis=1))
        return np.concatenate(found)

    def expected_counts(self, words: list[str], vocabulary: int = 0) -> np.ndarray:
        """How often each piece is expected in one copy of each word, over all segmentations by their weight."""
        counts = np.zeros(len(self.pieces))
        scores = self.scores[vocabulary]
        for part in _by_length(words):
            codes, starts = self._laid_out(part)
            arcs = self._arcs(codes, starts)
            reach = self._forward(vocabulary, codes, starts, arcs)
            rest = np.full(len(codes), -np.inf)
            rest[starts[1:] - 1] = -reach[starts[1:] - 1]
            used = []
            for begins, pieces, ends in reversed(arcs):
                ahead = rest[ends] + scores[pieces]
                rest[begins] = np.logaddexp(rest[begins], ahead)
                used.append((pieces, np.exp(reach[begins] + ahead)))
            pieces, weights = (np.concatenate(column) for column in zip(*used, strict=True))
            counts += np.bincount(pieces, weights, len(counts))
        return counts


def _by_length(words: list[str]) -> Iterator[list[str]]:
    """The words in runs of about ``BATCH_CHARACTERS`` characters."""
    part, size = [], 0
    for word in words:
        part.append(word)
        size += len(word) + 2
        if size >= BATCH_CHARACTERS:
            yield part
            part, size = [], 0
    if part:
        yield part
