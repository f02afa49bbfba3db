"""The text operators against brute force, round trips and held-out labels, on small made-up rows."""

import os
import random
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from fleetchurn.llm import (
    components,
    decontaminate,
    main_text,
    prefix_counts,
    quality,
    shard_tree,
    simhash,
    source_mix,
    token_files,
    url_rules,
)

DOCS = "doc_id long, text string, source string, fp long, place int, words string"


def documents(spark, texts, sources=None):
    """Made-up documents, with columns named like some that the operators use inside."""
    rows = [(i, t, (sources or ["a"])[i % len(sources or ["a"])], 7, 7, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def prose(seed, length=60):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=4)) for _ in range(length))


ODD = [None, "", "  \n ", "word", "word", "Word two", "é 日本 😀", prose(1), prose(1), "long " * 3000]


def test_urls_follow_the_longest_fitting_rule(spark):
    rules = [("org/", "allow"), ("b.org/x/", "block"), ("b.org", "block"), ("a.b.org/x/y", "allow"), ("com/", "block")]
    urls = [None, "", "no scheme", "http://", "http://ORG/", "http://a.b.org/x/yz?q", "https://a.b.org/x/z#f",
            "http://b.org", "http://xb.org/x/", "http://c.com/", "http://c.com", "http://a.b.org/x/yz?q"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("host", F.lit(1))
    got = {r.page_id: r for r in url_rules.judge_urls(pages, url_rules.rule_table(spark, rules)).collect()}
    assert len(got) == len(urls)
    for page_id, url in enumerate(urls):
        rest = (url or "").partition("://")[2].split("?")[0].split("#")[0]
        host, slash, path = rest.partition("/")
        host, path = host.lower(), slash + path
        fits = []
        for rule, verdict in rules:
            own, mark, below = rule.partition("/")
            if (host == own or host.endswith("." + own)) and path.startswith(mark + below):
                fits.append((len(rule), rule, verdict))
        best = max(fits, default=(0, None, "allow"))
        row = got[page_id]
        assert (row.host, row.path, row.rule, row.verdict) == (host, path, *best[1:])
    assert url_rules.judge_urls(pages.limit(0), url_rules.rule_table(spark, rules)).count() == 0


def test_contained_items_match_brute_force(spark):
    items = [prose(n, size) for n, size in enumerate((5, 6, 15, 40, 57))] + ["tiny item", None, "", "three Short words"]
    cut = items[3].split()
    texts = [*ODD, "tiny item", *[f"{prose(90 + n, 300)} {t}. {prose(70 + n)}" for n, t in enumerate(items[:5])],
             " ".join([*cut[:20], "changed", *cut[21:]]), " ".join(cut[:20]),
             f"{prose(80)} the three, short WORDS {prose(81)}", "three short", f"{prose(82)} a tiny item"]

    def split(text):
        return "".join(c.lower() if c.isalnum() else " " for c in text or "").split()

    def runs(text, size=5):
        words = split(text)
        return {tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))} if words else set()

    expected = {
        (d, i)
        for d, text in enumerate(texts)
        for i, item in enumerate(items)
        if (own := runs(item)) and len(own & runs(text, min(5, len(split(item))))) >= 0.8 * len(own) - 1e-9
    }
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = decontaminate.contained_items(documents(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in got} == expected and len(got) == len(expected) > 6
    assert decontaminate.contained_items(documents(spark, ODD), benchmark.limit(0)).count() == 0


def test_masks_cover_every_pair_of_bits():
    masks = simhash.covering_masks(2)
    assert all(any(not m >> a & 1 and not m >> b & 1 for m in masks) for a in range(64) for b in range(64))


def test_fingerprint_is_the_majority_of_shingle_hashes():
    words = "the Quick brown fox jumps over it".lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), seed=42) for i in range(5)]
    expected = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 2.5)
    assert simhash.text_fingerprint("the Quick  brown\nfox jumps over it") % (1 << 64) == expected


def test_near_duplicate_groups_match_brute_force(spark):
    long = prose(3, 900)
    texts = [*ODD, long, *[long.replace(w, "new", 1) for w in long.split()[:40]], *[prose(n, 30) for n in range(50, 90)]]
    got = simhash.near_duplicates(documents(spark, texts)).orderBy("doc_id").collect()
    marks = [int(r.fingerprint, 16) for r in got]
    root = list(range(len(marks)))
    for _ in root:  # smallest id over links, until nothing changes
        new = [min(root[j] for j, n in enumerate(marks) if (m ^ n).bit_count() <= 2) for m in marks]
        if new == root:
            break
        root = new
    assert [r.component_id for r in got] == root and len(set(root)) < len(texts) - 10
    docs = documents(spark, texts)
    kept = simhash.keep_one_each(docs)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(root)) and kept.columns == docs.columns


def test_components_join_long_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(50)] + [(100, 101), (100, 101), (7, 7)], "a long, b long")
    found = {r.node: r.root for r in components.smallest_reachable(links).collect()}
    assert found == {i: 0 for i in range(51)} | {100: 100, 101: 100}


def test_quality_on_held_out_rows(spark):
    texts = [prose(n, 40) if n % 3 else " ".join(w + "!!" for w in prose(n, 40).upper().split()) for n in range(400)]
    docs = documents(spark, [*texts, *ODD])
    labels = spark.createDataFrame([(n, int(n % 3 > 0)) for n in range(400)] + [(5, None)], "doc_id long, quality int")
    got = {r.doc_id: r for r in quality.score_documents(docs, labels).collect()}
    held = [n for n in range(400) if zlib.crc32(str(n).encode()) % 3 == 1]
    assert held == [n for n in range(400) if got[n].held_out] and len(got) == len(texts) + len(ODD)
    assert np.mean([got[n].predicted == (n % 3 > 0) for n in held]) > 0.95
    assert all(0 <= r.score <= 1 for r in got.values())
    assert quality.score_documents(docs, labels.limit(0)).where("score = 0.5").count() == len(got)
    at, level = quality.rising_curve(np.arange(4.0), np.array([0, 3, 1, 4]), np.full(4, 4))
    assert level.tolist() == [0, 0.5, 1] and at.tolist() == [0, 1.5, 3]


@pytest.fixture()
def tokenizer():
    pytest.importorskip("tokenizers")
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_prefix_counts_equal_the_tokenizer(spark, tokenizer):
    from tokenizers import Tokenizer

    path = tokenizer("byte_bpe_50k.json")
    library, counter = Tokenizer.from_file(path), prefix_counts.PrefixCounter(path)

    def count(text):
        return len(library.encode(text, add_special_tokens=False).ids)

    draw = random.Random(0)
    parts = [" ", "  ", "\n", "a", "the", "'re", "'r", "don't", "é", "12", "!!", "<|endoftext|>", "<|endo", "\x1c", "日", "😀"]
    for _ in range(300):
        text, budget = "".join(draw.choices(parts, k=draw.randint(0, 8))), draw.randint(0, 8)
        table = [count(text[:i]) for i in range(len(text) + 1)]
        assert counter.table(text) == table
        assert counter.longest_within(text, budget) == (table[-1], max(i for i, n in enumerate(table) if n <= budget))
    got = prefix_counts.token_counts(documents(spark, ODD), path, 5).orderBy("doc_id").collect()
    assert [r.n_tokens for r in got] == [count(t or "") for t in ODD]
    assert [r.n_bytes for r in got] == [len((t or "").encode()) for t in ODD]


def test_main_text_keeps_the_article_alone(spark):
    page = """<html><head><title>T</title></head><body><header><a href=/>Site</a></header><nav><a href=1>Home</a></nav>
    <div class="cookie-notice">We use cookies.</div><article><h1>Head &amp; line</h1><p>One <b>bo</b>ld
    <a href="x>y">link</a>.<p>Short.</p><div class="ad">Buy now</div><script>var t = "</p>";</script><p>End&nbsp;here
    <section id="comments"><p>A reader wrote this comment, which is quite long.</p></section></article>
    <aside>More</aside><form>Name <input></form><footer>&copy; us</footer>"""  # made-up page
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "v", "")], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in main_text.extract_pages(pages).collect()}
    assert got == {1: "Head & line One bold link. Short. End here", 2: "", 3: ""}


def test_main_text_of_other_layouts():
    # pages made up for the test
    post = [prose(seed) for seed in range(4)]
    body = "".join(f"<p>{p}</p>" for p in post)
    said = "<p>I never liked that colour much, to be honest.</p>"
    short = "<h3><a href='/x'>Ten more things</a></h3><p>What else happened by the lake this week.</p>"
    pages = [
        f"<div class='layout has-sidebar'><article>{body}</article><div class='sidebar'>{said}</div></div>",
        f"<div class='layout has-sidebar'><div class='post'>{body}</div><div class='site-footer'>{said}</div></div>",
        f"<div class='post'>{body}</div><article class='comment' id='comment-12'>{said}</article>",
        f"<div class='post'>{body}</div><article class='teaser-card'>{short}</article>",
        f"<article class='post'>{body}<article class='comment'>{said}</article></article>",
        f"<article class='post'>{body}<div class='comment-list'>{said}</div></article>",
        f"<article title='a hidden gem'>{body}</article>",
        f"<div data-id='menu'><article>{body}</article></div>",
        f"<form action='/x'><nav><a href='/'>Home</a></nav><article>{body}</article><div class='footer'>us</div></form>",
        f"<div class='post has-comments'>{body}</div><ol class='commentlist'><li>{said}</li></ol>",
        f"<main>{body}<div class='comment-thread'>{said}</div></main>",
        f"<div class='cookiebar'>{said}</div><article>{body}<div class='newsletter-signup-inline'>{said}</div></article>",
    ]
    for page in pages:
        assert main_text.main_text(f"<html><body class='sidebar'>{page}</body></html>") == " ".join(post)
    plain = main_text.main_text(f"<div class='post'>{body}</div><article>{short}</article>")
    assert plain.startswith(" ".join(post))


def test_token_files_round_trip(spark, tokenizer, tmp_path):
    from tokenizers import Tokenizer

    path = tokenizer("word_bpe_49k.json")
    library, at = Tokenizer.from_file(path), 0
    texts = [*ODD, "It's <|endoftext|> É\x1cb", *[prose(n) for n in range(30)]]
    token_files.write_tokens(documents(spark, texts), str(tmp_path / "files"), path)
    got = token_files.read_tokens(spark, str(tmp_path / "files"), with_ids=True).orderBy("doc_id").collect()
    for text, row in zip(texts, got, strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert (row.ids, row.start, row.n_tokens) == (ids, at, len(ids))
        assert row.ids_crc32 == zlib.crc32(np.array(ids, dtype="<u4").tobytes())
        at += len(ids)


def test_tokens_decode_from_checkpoints():
    places = np.random.default_rng(1).zipf(1.5, 700_000) % 1000
    symbols, frequencies = token_files.frequency_table(places)
    places = np.searchsorted(symbols, places)
    code = token_files.encode(places, frequencies)
    for first, end in ((0, 700_000), (300_000, 300_007), (699_999, 700_000)):
        assert (token_files.decode(*code, frequencies, 700_000, first, end) == places[first:end]).all()


def test_shards_are_stable_and_gapless(spark):
    docs = documents(spark, [*ODD, *["same"] * 990])
    tree = shard_tree.even_tree(40)
    got = shard_tree.sharded(docs, tree).collect()
    slots = {}
    for r in got:
        slots.setdefault(r.shard, []).append(r.slot)
        assert r.grown_shard in (r.shard, 40)
    assert len(got) == 1000 and set(slots) == set(range(40))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert got[0].size == 16 + len((ODD[got[0].doc_id] if got[0].doc_id < len(ODD) else "same") or "")


def test_mix_meets_its_targets(spark):
    texts = [prose(n, n % 50) for n in range(900)] + [None, ""]
    docs = documents(spark, texts, ["a", "b", "b", "b", "b", None])
    got = source_mix.mix_counts(docs).collect()
    sources = {r.doc_id: r.source for r in docs.collect()}
    size = {s: sum(len((t or "").split()) for i, t in enumerate(texts) if sources[i] == s) for s in ("a", "b", None)}
    total = sum(size.values())
    target, free = {}, {"a": 1, "b": 2, None: 3}
    while free:  # hand out by weight, fixing what is above its limit
        share = {s: (total - sum(target.values())) * w / sum(free.values()) for s, w in free.items()}
        over = {s: 3 * size[s] for s in free if share[s] > 3 * size[s]}
        target |= over or share
        free = {s: w for s, w in free.items() if over and s not in over}
    taken = dict.fromkeys(size, 0)
    for r in got:
        assert abs(r.target - target[sources[r.doc_id]]) < 1e-6 and r.taken <= 3 * r.size
        taken[sources[r.doc_id]] += r.taken
    assert all(abs(taken[s] - target[s]) < 100 for s in size)
    copies = {r.doc_id: r.copies for r in got}
    mixed = source_mix.mixed(docs)
    assert mixed.count() == sum(copies.values()) and mixed.columns == docs.columns
    assert source_mix.mix_counts(docs.limit(0)).count() == 0


def test_mix_samples_every_document_systematically(spark):
    texts = [prose(n, 400 if n % 30 == 0 else n % 20 + 1) for n in range(120)]
    docs = documents(spark, texts, ["a", "b", "c"])
    got = source_mix.mix_counts(docs).join(docs.select("doc_id", "source"), "doc_id").collect()
    for source in "abc":
        rows = sorted((r for r in got if r.source == source), key=lambda r: (r.size, r.doc_id))
        target, words = rows[0].target, rows[0].source_size
        assert abs(sum(r.taken for r in rows) - target) < 0.05 * target
        # one offset and one rate near the plain one explain all copies
        explained = False
        for part in source_mix.RATES:
            rate = min(target / words * part, 3)
            ends = np.cumsum([r.copies for r in rows])
            low = max(e - rate * (i + 1) for i, e in enumerate(ends))
            high = min(e + 1 - rate * (i + 1) for i, e in enumerate(ends))
            explained |= low < high + 1e-9
        assert explained
    alone = source_mix.mix_counts(documents(spark, ["one two three"])).collect()
    assert [r.copies for r in alone] == [1]


@pytest.mark.parametrize("stored", [True, False])
def test_stages_keep_rows_with_null_and_repeated_ids_apart(spark, tmp_path, stored):
    def table(rows):
        docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
        if not stored:
            return docs
        folder = str(tmp_path / f"docs{len(rows)}")
        docs.write.parquet(folder)
        return spark.read.parquet(folder)

    # made-up documents
    near = table([(1, prose(1), "a"), (1, prose(1), "a"), (None, prose(1), "a"), (None, prose(2), "a"), (None, prose(2), "a")])
    assert sorted((r.doc_id or 0, r.text) for r in simhash.keep_one_each(near).collect()) == [(0, prose(2)), (1, prose(1))]

    item = prose(3, 20)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    leaky = table([(None, f"{prose(4)} {item} {prose(5)}", "a"), (None, prose(6), "a"), (2, item, "a"), (2, prose(7), "a")])
    clean = corpus_pipeline.drop_benchmark_leaks(spark, leaky, str(tmp_path)).collect()
    assert sorted((r.doc_id or 0, r.text) for r in clean) == [(0, prose(6)), (2, prose(7))]

    # one source takes each of its rows once
    even = table([(None, prose(8), "a"), (None, prose(9), "a"), (3, prose(10), "a"), (3, prose(10), "a"), (4, prose(11), "a"), (5, None, "a")])
    mixed = source_mix.mixed(even)
    assert mixed.columns == even.columns
    assert sorted(r.text for r in mixed.where("text is not null").collect()) == sorted(prose(n) for n in (8, 9, 10, 10, 11))
