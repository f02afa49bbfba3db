"""Text likelihoods, conversation repair and vector codes against brute force, on small made-up rows."""

import hashlib
import itertools
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetchurn.llm import conversation_repair, text_likelihood, vector_codes
from fleetchurn.llm.lightest_edits import ASSISTANT, NOTHING, SYSTEM, USER, lightest, row_links, whole
from fleetchurn.llm.piece_lattice import START, PieceLattice


def _lattice():
    pieces = [START, START + "a", "a", "b", "ab", "ba", "aba", START + "ab"]
    return PieceLattice(pieces, np.log(np.arange(1.0, 9.0))[None, :], np.array([0.5]))


def _by_enumeration(lattice, word):
    """The summed weight of all cuts of a word, and the expected number of each piece."""
    text, total, counts = START + word, 0.0, np.zeros(len(lattice.pieces))
    for marks in itertools.product([0, 1], repeat=len(text) - 1):
        cuts = [0, *(i + 1 for i, m in enumerate(marks) if m), len(text)]
        parts = [text[a:b] for a, b in zip(cuts, cuts[1:])]
        if all(p in lattice.pieces for p in parts):
            places = [lattice.pieces.index(p) for p in parts]
            weight = math.exp(lattice.scores[0][places].sum() + lattice.end_scores[0])
            total += weight
            np.add.at(counts, places, weight)
    return total, counts / total


def test_lattice_sums_over_all_segmentations():
    lattice, words = _lattice(), ["a", "ab", "abab", "babba", "aaaaaaab"]
    expected = [_by_enumeration(lattice, w) for w in words]
    assert np.exp(lattice.log_likelihood(words)[:, 0]) == pytest.approx([t for t, _ in expected])
    assert lattice.expected_counts(words) == pytest.approx(sum(c for _, c in expected))
    assert np.exp(lattice.scores).sum() + np.exp(lattice.end_scores).sum() == pytest.approx(1.0)
    long = lattice.log_likelihood(["ab" * 5000])[0, 0]
    assert -20_000 < long < -5_000  # far below what a plain product could hold


@pytest.fixture()
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_strange_characters_are_spelt_in_bytes(vocabulary):
    lattice = PieceLattice.from_file(vocabulary)
    found = lattice.log_likelihood(["word", "\U00012000\U00012001", "日本", "w￿ord"])
    assert np.isfinite(found).all() and found[0] > found[1]


@pytest.mark.parametrize("common_words", [0, 3, 1000])
def test_text_scores_match_direct_sums(spark, vocabulary, common_words):
    texts = ["the cat sat", "The cat  ran\n", None, "", "a dog", "unheard\x1cof é", "the the the", "the cat sat", "x " * 30_000]
    rows = [(i, t, [None, "en", "fr"][i % 3], i in (1, 5), 9) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, test boolean, word int")
    got = {r.doc_id: r for r in text_likelihood.score_documents(docs, vocabulary, F.col("test"), common_words=common_words).collect()}
    tokens = [[*(t or "").encode().lower().split(), None] for t in texts]
    train = [w for own, row in zip(tokens, rows, strict=True) if not row[3] for w in own]
    counts = {w: train.count(w) for w in set(train)} if len(train) < 100 else dict(zip(*np.unique([str(w) for w in train], return_counts=True), strict=True))
    for i, own in enumerate(tokens):
        seen = [int(counts.get(str(w), 0)) for w in own]
        base = sum(math.log10((c + 1) / (len(train) + len(counts) + 1)) for c in seen)
        r = got[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (rows[i][3], len(own), sum(c > 0 for c in seen), len(train))
        assert r.base_score == pytest.approx(base, rel=1e-9) and -math.inf < r.score < 0
    assert got[0].score == pytest.approx(got[7].score) and got[6].score > got[5].score
    assert len(got) == len(texts)


def test_text_scores_without_training_documents(spark, vocabulary):
    docs = spark.createDataFrame([(1, "a b", None), (2, None, "en")], "doc_id long, text string, lang string")
    rows = text_likelihood.score_documents(docs, vocabulary, F.lit(True)).collect()
    assert [(r.n_known, r.train_tokens, r.base_score) for r in rows] == [(0, 0, 0.0)] * 2 and all(r.score < 0 for r in rows)
    assert text_likelihood.score_documents(docs.limit(0), vocabulary, F.lit(False)).count() == 0


def _cheapest_by_enumeration(rows):
    """The least (cost, edits) over all edit sequences with up to three inserted rows."""
    best, turn = None, {NOTHING: USER, SYSTEM: USER, ASSISTANT: USER, USER: ASSISTANT}
    for edits in itertools.product("KRD", repeat=len(rows)):
        for inserts in itertools.product(range(3), repeat=len(rows) + 1):
            if sum(inserts) > 3:
                continue
            state, cost, audit, legal = NOTHING, 0, "", True
            for place in range(len(rows) + 1):
                for _ in range(inserts[place]):
                    state, cost, audit = turn[state], cost + 5, audit + "I"
                if place < len(rows):
                    (role, fault), edit = rows[place], edits[place]
                    audit += edit
                    if edit == "D":
                        cost += 2
                        continue
                    legal &= fault not in "bd"
                    cost += (edit == "R") + 5 * (fault == "t")
                    after = SYSTEM if edit == "K" and role == "s" else turn[state]
                    legal &= edit == "R" or role == "-sua"[after] and (after != SYSTEM or state == NOTHING)
                    state = after
            if legal and state in (NOTHING, ASSISTANT):
                best = min(best or (cost, audit), (cost, audit))
    return best


def test_repairs_are_the_cheapest_and_do_not_depend_on_blocks():
    draw = np.random.default_rng(4)
    for _ in range(60):
        rows = [("sua-"[draw.integers(4)], "---tbd"[draw.integers(6)]) for _ in range(draw.integers(0, 5))]
        links = [row_links(*row) for row in rows]
        assert whole(lightest(links)) == _cheapest_by_enumeration(rows)
        for cut in range(len(rows) + 1):
            assert whole(lightest([lightest(links[:cut]), lightest(links[cut:])])) == whole(lightest(links))


def test_conversations_are_repaired(spark, monkeypatch):
    monkeypatch.setattr(conversation_repair, "BLOCK_ROWS", 3)
    monkeypatch.setattr(conversation_repair, "FAN_IN", 2)
    # chat rows made up for the test
    chat = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello."), (1, 2, "assistant", "Hi!"), (1, 2, "assistant", "Hi!"), (1, 5, "user", " \n"),
        (2, 1, "assistant", "Yes."), (2, None, "user", "Really?"), (3, 0, None, None), (None, 0, "user", "Lost."),
        *[(4, n, "user" if n % 2 else "assistant", f"Row {n}.") for n in range(1, 41)],
    ]
    rows = spark.createDataFrame(chat, "conv_id long, turn long, role string, text string").withColumn("place", F.lit(1))
    every = spark.createDataFrame([(n,) for n in (1, 2, 3, 4, 5)], "conv_id long")
    got = {r.conv_id: r for r in conversation_repair.repair_report(rows, every).collect()}
    columns = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    assert tuple(got[1][c] for c in columns) == (2, 1, 1, 0, 1, 4, "KKKDD")
    assert tuple(got[2][c] for c in columns) == (0, 0, 0, 0, 0, 0, "KK")
    assert tuple(got[3][c] for c in columns) == (0, 1, 0, 0, 0, 2, "D")
    assert tuple(got[4][c] for c in columns) == (0, 0, 0, 0, 0, 0, "K" * 40)
    assert tuple(got[5][c] for c in columns) == (0, 0, 0, 0, 0, 0, "")
    digests = ["system:Be kind.\nuser:Hello.\nassistant:Hi!", "user:Really?\nassistant:Yes.", ""]
    digests += ["\n".join(f"{role}:{text}" for _, _, role, text in chat[9:]), ""]
    assert [got[n].repaired_sha256 for n in range(1, 6)] == [hashlib.sha256(d.encode()).hexdigest() for d in digests]
    assert conversation_repair.repair_report(rows.limit(0), every.limit(0)).count() == 0


def test_vector_codes_match_brute_force(spark):
    draw = np.random.default_rng(6)
    vectors = np.vstack([draw.normal(size=(700, 8)) * 0.2, np.tile([0.5, -0.25] * 4, (300, 1))])
    rows = [(i, v.tolist(), [None, 1, 2][i % 3], "x") for i, v in enumerate(vectors)]
    rows += [(2000, None, 1, "x"), (2001, [None] * 8, 1, "x"), (2002, [float("nan")] * 8, 1, "x"), (2003, [float("inf")] * 8, 1, "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, error string").repartition(3)
    codes, codebooks = vector_codes.compress(table, parts=4, entries=8)
    got = {r.vec_id: r for r in vector_codes.error_by_label(codes).collect()}
    points = np.floor(vectors * 256).astype(int).reshape(-1, 4, 2)
    books = points[:8].transpose(1, 0, 2).copy()
    for last in (False, False, True):
        nearest = ((points[:, :, None] - books) ** 2).sum(axis=3).argmin(axis=2)
        for part, entry in itertools.product(range(4), range(8)):
            own = points[nearest[:, part] == entry, part]
            if len(own) and not last:
                books[part, entry] = own.sum(axis=0) // len(own)
    error = ((points - np.take_along_axis(books, nearest.T[..., None], axis=1).transpose(1, 0, 2)) ** 2).sum(axis=(1, 2))
    assert (codebooks == books).all() and len(got) == 1000
    assert [got[i].code for i in range(1000)] == ["".join(f"{c:02x}" for c in row) for row in nearest]
    assert [got[i].error for i in range(1000)] == error.tolist()
    assert [got[i].label_error for i in range(3)] == [int(error[i::3].sum()) for i in range(3)]
    text = ",".join(str(x) for x in books.ravel())
    assert vector_codes.codebooks_digest(codebooks) == hashlib.sha256(text.encode()).hexdigest()


def test_vector_codes_of_small_tables(spark):
    table = spark.createDataFrame([(1, [0.5, 0.5], 1), (2, [-0.001, 1.0], 1)], "vec_id long, embedding array<float>, label int")
    codes, codebooks = vector_codes.compress(table, parts=2)
    assert sorted((r.vec_id, r.code, r.error) for r in codes.collect()) == [(1, "0000", 0), (2, "0101", 0)]
    assert codebooks.tolist() == [[[128], [-1]], [[128], [256]]]
    assert vector_codes.compress(table.limit(0), parts=2)[0].count() == 0
    with pytest.raises(ValueError):
        vector_codes.compress(table, parts=3)
