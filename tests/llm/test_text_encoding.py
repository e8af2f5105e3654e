"""Pieces, packing, languages, likelihoods, search and page text, by round trips, brute force and held-out rows."""

import hashlib
import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ballpark.llm import bm25_search, html_text, language_id, pseudo_likelihood, sentencepiece_codec, token_packing
from ballpark.llm.jobs import tokenizer_file

#: Made-up texts: literal word marks, runs of spaces, scripts without pieces, control characters.
ODD = ["", "Hello  world\nfoo ▁ é 😀 ", " lead", "\n\n x", "\0a \0", "日本語テキスト", "a" * 3000, "tab\tand\r\nreturn", "information theory is international"]


@pytest.fixture(scope="module")
def pieces():
    return sentencepiece_codec.Pieces.load(tokenizer_file("piece_bpe_32k.model"))


def segmentations(text, pieces):
    """Every segmentation of a short text into whole pieces, best first."""
    if not text:
        return [0.0]
    return sorted(
        (pieces.scores[text[:k]][1] + rest for k in range(1, len(text) + 1) if text[:k] in pieces.scores for rest in segmentations(text[k:], pieces)), reverse=True
    )


def test_n_best_match_all_segmentations(pieces):
    text = "the cat informs"
    found = sentencepiece_codec.Codec(pieces, 8).encode([text])
    assert np.allclose([found.scores[0], *(s for s, _ in found.runners_up[0])], segmentations(" " + text, pieces)[:8])
    assert len({tuple(i) for _, i in found.runners_up[0]}) == 7


def test_pieces_round_trip(spark, pieces):
    docs = spark.createDataFrame([*enumerate(ODD), (99, None)], "doc_id long, text string").withColumn("ids", F.lit("x"))
    encoded = sentencepiece_codec.encode(docs, pieces, n_best=3).cache()
    rows = {r.doc_id: r for r in encoded.collect()}
    assert all(r.round_trip for r in rows.values()) and rows[99].ids == [] and rows[0].score == 0
    assert all(s.score <= r.score + 1e-9 for r in rows.values() for s in r.runners_up)
    assert {r.doc_id: r.text for r in sentencepiece_codec.decode(encoded, pieces).collect()} == dict(enumerate(ODD)) | {99: ""}
    second = encoded.select("doc_id", F.coalesce(F.get("runners_up", F.lit(0))["ids"], "ids").alias("ids"))
    assert {r.doc_id: r.text for r in sentencepiece_codec.decode(second, pieces).collect()} == dict(enumerate(ODD)) | {99: ""}
    assert sentencepiece_codec.encode(docs.limit(0), pieces).count() == 0


def test_best_fit_uses_the_fullest_row():
    rng = np.random.default_rng(0)
    lengths = rng.integers(1, 101, 400)
    room, want = [], 0
    for need in sorted(lengths, reverse=True):
        fits = [r for r in room if r >= need]
        if fits:
            room.remove(min(fits))
        else:
            want += 1
        room.append((min(fits) if fits else 100) - need)
    rows = token_packing.best_fit_decreasing(lengths, 100)
    assert len(rows) == want and sorted(k for r in rows for k in r) == list(range(400))
    assert all(lengths[r].sum() <= 100 for r in rows)


def test_packed_rows_give_every_text_back(spark):
    encode = token_packing.BytePairEncoder(tokenizer_file("byte_bpe_50k.tiktoken"))
    texts = [*ODD, "many words in one text " * 300]
    docs = spark.createDataFrame([*enumerate(texts), (99, None)], "doc_id long, text string").withColumn("shard", F.lit("x"))
    rows = token_packing.pack_tokens(docs, encode, 50_257, seq_len=64, pad_id=50_256, shard_bytes=2000).collect()
    parts = {}
    for r in rows:
        ids = np.frombuffer(r.ids, "<u2")
        assert len(ids) == 64 and r.cu_seqlens[0] == 0 and r.position_resets == r.cu_seqlens[:-1]
        assert (ids[r.cu_seqlens[-1] :] == 50_256).all()
        positions = token_packing.position_ids(r.cu_seqlens, 64)
        for d, at, a, b in zip(r.doc_ids, r.doc_offsets, r.cu_seqlens, r.cu_seqlens[1:]):
            parts.setdefault(d, []).append((at, ids[a:b].tolist()))
            assert positions[a:b].tolist() == list(range(b - a))
    got = {d: [i for _, ids in sorted(p) for i in ids] for d, p in parts.items()}
    assert got == {d: encode([t])[0].tolist() for d, t in enumerate(texts) if t}
    assert token_packing.pack_tokens(docs.limit(0), encode, 50_257).count() == 0


def test_languages_of_held_out_documents(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    found = language_id.identify_languages(docs).where("held_out").join(docs, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98


def test_languages_of_odd_rows(spark):
    rows = [(i, "the house and the garden" if i % 2 else "das haus und der garten", "en" if i % 2 else "de") for i in range(40)]
    docs = spark.createDataFrame([*rows, (50, None, "en"), (51, "123 ...", None), (52, "", "de"), (53, "und das", None)], "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in language_id.identify_languages(docs.withColumn("score", F.lit(7))).collect()}
    assert [got[i].lang_pred for i in (0, 1, 50, 51, 52, 53)] == ["de", "en", "und", "und", "und", "de"]
    assert all(0 <= r.score <= 1 for r in got.values()) and len(got) == docs.count()
    nothing = language_id.identify_languages(docs.withColumn("lang", F.lit(None).cast("string"))).collect()
    assert {r.lang_pred for r in nothing} == {"und"}


def test_symbol_chances_sum_to_one():
    import pandas as pd

    gram = [((1 * 128 + 2) * 128 + 3) * 128 + s for s in (4, 5, 6)] + [((9 * 128 + 2) * 128 + 3) * 128 + 7]
    model = language_id.build_model(pd.DataFrame({"lang": ["a", "a", "a", "b"], "gram": gram, "n": [5, 2, 1, 3]}))
    assert np.allclose(np.exp(-model.cost.astype(float)).sum(1), 1, atol=1e-5)


def test_words_in_order_are_likelier_than_shuffled(spark):
    rng = random.Random(2)
    phrase = "the old man and the sea went to a small house by the river in the dark".split()
    texts = [" ".join(phrase * 5) for _ in range(60)] + [" ".join(rng.sample(phrase * 5, len(phrase) * 5)) for _ in range(3)] + [None, "", "unseen"]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").withColumn("n_words", F.lit("x"))
    got = {r.doc_id: r for r in pseudo_likelihood.score_documents(docs).collect()}
    assert max(got[i].mean_log_likelihood for i in (60, 61, 62)) < got[0].mean_log_likelihood < 0
    assert got[63].n_words == got[64].n_words == 0 == got[63].log_likelihood and got[65].log_likelihood < 0
    assert pseudo_likelihood.score_documents(docs.limit(0)).count() == 0


def test_likelihoods_match_counting_by_hand(spark, monkeypatch):
    """With a network that is not trained, so that its chances are the frequencies of the classes."""
    rng = random.Random(3)
    texts = [" ".join("w%d" % int(rng.paretovariate(0.6)) for _ in range(rng.randint(1, 60))) for _ in range(80)] + [None, "", "one"]
    monkeypatch.setattr(pseudo_likelihood, "CHUNK_WORDS", 300)
    monkeypatch.setattr(pseudo_likelihood, "ROUNDS", 0)
    got = {r.doc_id: r for r in pseudo_likelihood.score_documents(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").repartition(3)).collect()}
    padded = [["<", *t.split(), ">"] if t else [] for t in texts]
    pairs = Counter(pair for p in padded for pair in zip(p, p[1:]))
    words = Counter(w for p in padded for w in p)
    plain = Counter(w for p in padded for w in p[1:-1])
    hashed = lambda w: int.from_bytes(hashlib.blake2b(w.encode(), digest_size=8).digest(), "little", signed=True)
    frequent = {w: w for w in sorted(plain, key=lambda w: (-plain[w], hashed(w)))[:128]}
    class_of = {w: frequent.get(w, zlib.crc32(w[-2:].encode()) % 128) for w in plain}
    assert len(plain) > 200
    occurrences, distinct = Counter(), Counter(class_of.values())
    for w, n in plain.items():
        occurrences[class_of[w]] += n
    every = plain.total() + 0.01 * pseudo_likelihood.CLASSES
    for d, p in enumerate(padded):
        want = 0.0
        for before, word, after in zip(p, p[1:], p[2:]):
            c = class_of[word]
            prior = 30 * (occurrences[c] + 0.01) / every * (words[word] - 0.5) / (occurrences[c] - 1 + distinct[c] / 2)
            want += math.log(sum((pairs[pair] - 1 + prior) / (words[n] - 1 + 30) for pair, n in (((before, word), before), ((word, after), after))) / 2)
        assert math.isclose(got[d].log_likelihood, want, abs_tol=1e-3) and got[d].n_words == max(0, len(p) - 2)


def test_window_network_learns_and_has_the_right_gradient():
    rng = np.random.default_rng(1)
    net = pseudo_likelihood.WindowNetwork.untrained(np.ones(pseudo_likelihood.CLASSES))
    net = pseudo_likelihood.WindowNetwork(net.weights + rng.normal(0, 0.1, len(net.weights)))
    classes = rng.integers(0, pseudo_likelihood.CLASSES, 60)
    at = np.arange(2, 58)
    windows = net.windows(classes, at)
    loss = lambda weights: -np.log(pseudo_likelihood.WindowNetwork(weights).chances(windows, classes[at])).mean()
    slope = net.gradient(windows, classes[at])
    for k in [*np.argsort(-np.abs(slope))[:20], *rng.integers(0, len(slope), 20)]:
        step = np.zeros(len(slope))
        step[k] = 1e-5
        assert math.isclose((loss(net.weights + step) - loss(net.weights - step)) / 2e-5, slope[k], abs_tol=1e-7)
    assert loss(net.weights - slope) < loss(net.weights)


def test_window_network_keeps_one_array_for_all_batches():
    net = pseudo_likelihood.WindowNetwork.untrained(np.ones(pseudo_likelihood.CLASSES))
    classes = np.random.default_rng(2).integers(0, pseudo_likelihood.CLASSES, 60)
    long, short = np.arange(2, 58), np.arange(2, 20)
    first, held = net.chances(net.windows(classes, long), classes[long]), net.scratch
    again = net.chances(net.windows(classes, short), classes[short])
    assert net.scratch is held and len(held) == len(long)
    assert np.allclose(first[: len(short)], again)


def test_misplaced_rare_words_are_noticed(spark):
    """Two words of equal ending and frequency, swapped in one text."""
    texts = ["we saw the quick zebra run over the plain"] * 9 + ["she put a cold umbra down on her table"] * 9 + ["we saw the quick umbra run over the plain", "she put a cold zebra down on her table"]
    texts += [" ".join(f"common{k}" for k in range(70))] * 30
    got = {r.doc_id: r.log_likelihood for r in pseudo_likelihood.score_documents(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()}
    assert got[18] < got[0] - 3 and got[19] < got[9] - 3


def test_search_matches_scoring_every_document(spark):
    rng = random.Random(4)
    words = ["w%d" % int(rng.paretovariate(0.7)) for _ in range(6000)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 80))) for _ in range(300)] + [None, "", "w1", "w1"]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").withColumn("term", F.lit("x"))
    rows = bm25_search.search(docs, docs.where("doc_id % 20 = 0"), k=5, shard_docs=100, block_queries=6).collect()
    counts = [Counter((t or "").split()) for t in texts]
    df, mean = Counter(w for c in counts for w in c), sum(c.total() for c in counts) / len(counts)
    idf = {w: math.log(1 + (len(texts) - n + 0.5) / (n + 0.5)) for w, n in df.items()}
    for q in range(0, len(texts), 20):
        score = lambda c: sum(n * idf[w] * c[w] * 2.2 / (c[w] + 1.2 * (0.25 + 0.75 * c.total() / mean)) for w, n in counts[q].items() if w in c)
        want = sorted((-round(score(c), 6), d) for d, c in enumerate(counts) if score(c) > 0)[:5]
        got = sorted((r.rank, r.doc_id, r.score) for r in rows if r.query_id == q)
        assert np.allclose([-s for s, _ in want], [s for *_, s in got], atol=1e-5) and [r for r, *_ in got] == list(range(1, len(want) + 1))


def test_search_finds_documents_without_id(spark):
    big = 9007199254740993
    docs = spark.createDataFrame([(None, "w1 w2"), (big, "w1 w2"), (20, "w1 w2")], "doc_id long, text string")
    rows = bm25_search.search(docs, docs.where("doc_id = 20")).collect()
    assert [(r.query_id, r.doc_id) for r in sorted(rows)] == [(20, 20), (20, big), (20, None)]


def test_search_copies_no_query_per_shard(spark):
    docs = spark.createDataFrame([(i, f"w{i % 7} w{i % 11}") for i in range(200)], "doc_id long, text string")
    plan = bm25_search.search(docs, docs, shard_docs=10)._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate explode" not in plan


#: A made-up page with every kind of furniture.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header><a href=/>Home</a></header><nav><ul><li><a href=a>One</a></li><li><a href=b>Two</a></li></ul></nav>
<div class="cookie-notice">We use cookies to make this page work better for all of you.</div>
<article><header><h1>A &amp; B</h1></header><p>First <b>bold
 text</b>.<br><p>Short.</p><aside>Read also this</aside><div class="ad">Buy this now</div><p>Last&nbsp;one &copy; &am</article>
<section id="comments"><p>I liked this article very much and want to say so here at length.</p></section>
<form><label>Name</label><input></form><footer>&copy; 2020 All rights</footer><p cla"""


def test_main_text_of_pages(spark):
    pages = [(1, "u", PAGE), (2, None, None), (3, "u", ""), (4, "u", "<nav><a>x</a></nav>"), (5, "u", "plain words " * 20), (5, "u", "<p>unclosed <i>" + "word " * 30_000)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("text", F.lit("x"))
    got = html_text.extract_main_text(df).orderBy("page_id", "n_chars").collect()
    assert got[0].text == "A & B\nFirst bold text.\nShort.\nLast one © &am"
    assert [r.text for r in got[1:4]] == ["", "", ""] and all(r.n_chars == len(r.text) for r in got)
    assert got[4].text == ("plain words " * 20).strip() and got[5].n_chars == len("unclosed ") + 5 * 30_000 - 1


def test_articles_in_named_wrappers_are_kept():
    tree = html_text.grow_tree(html_text.LABELLED_BLOCKS[:, :-1], html_text.LABELLED_BLOCKS[:, -1])
    long = ("many words of a story " * 12).strip()
    for name in ("layout has-sidebar", "with-header", "no-comments", "sidebar", "search"):
        assert html_text.main_text(f"<div class='{name}'><article><h1>Title</h1><p>{long}</article></div>", tree) == f"Title\n{long}"
        assert html_text.main_text(f"<div class='{name}'><p>{long}</p></div>", tree) == long
    assert html_text.main_text(f"<article><p class='notice'>Read this<p>Short.<p>{long}</article>", tree) == f"Short.\n{long}"
    for around in ("nav", "aside", "footer", "div class='comments'"):
        assert html_text.main_text(f"<{around}><article><p>{long}</p></article></{around.split()[0]}>", tree) == ""


@pytest.fixture(scope="module")
def block_tree():
    return html_text.grow_tree(html_text.LABELLED_BLOCKS[:, :-1], html_text.LABELLED_BLOCKS[:, -1])


STORY, LONG_NOTICE = ("many words of a story " * 12).strip(), ("buy this thing today now " * 9).strip()


def test_pages_without_the_end_of_their_head(block_tree):
    for start in ("<head><title>T</title>", "<head><meta charset=utf-8><style>p{}</style>", "<head><title>T</title><body>"):
        assert html_text.main_text(f"<!DOCTYPE html><html>{start}<article><h1>A</h1><p>{STORY}</article>", block_tree) == f"A\n{STORY}"
        assert html_text.main_text(f"<html>{start}<p>{STORY}", block_tree) == STORY
    assert html_text.main_text(f"<head><title>T</title>{STORY}", block_tree) == STORY


@pytest.mark.parametrize("around", ["div class='ad'", "form", "div class='cookie-notice'", "div class='sidebar'", "div class='footer'", "section id='page-header'", "aside", "footer"])
def test_long_furniture_is_no_main_text(block_tree, around):
    furniture = f"<{around}><p>{LONG_NOTICE}</p></{around.split()[0]}>"
    assert html_text.main_text(f"{furniture}<article><p>{STORY}</p>{furniture}<p>End.</p></article>{furniture}", block_tree) == f"{STORY}\nEnd."
    assert html_text.main_text(f"{furniture}<div><p>{STORY}</p></div>{furniture}", block_tree) == STORY


def test_links_around_blocks_headers_of_articles_and_short_pages(block_tree):
    linked = f"<a href=x><div><p>{LONG_NOTICE}</p></div></a>"
    assert html_text.main_text(f"<p>{STORY}</p>{linked}<p>{STORY}</p>", block_tree) == f"{STORY}\n{STORY}"
    assert html_text.main_text(f"<div><a href=x>Home</div><p>{STORY}</p>", block_tree) == STORY  # the link ends with its element
    assert html_text.main_text(f"<article><div class=header><h1>A</h1></div><p>{STORY}</article>", block_tree) == f"A\n{STORY}"
    notice = "<div class=notice>We use cookies to make this page work better for all of you.</div>"
    assert html_text.main_text(f"<h1>Small page</h1><p>One short line.</p>{notice}<nav><a href=x>Home</a></nav>", block_tree) == "Small page\nOne short line."


def test_large_page_ids_stay_exact(spark):
    pages = spark.createDataFrame([(9007199254740993, "u", PAGE), (None, None, PAGE)], "page_id long, url string, html string")
    assert {r.page_id for r in html_text.extract_main_text(pages).collect()} == {9007199254740993, None}


def test_training_takes_in_every_word():
    words = np.random.default_rng(2).integers(0, 9, 1000)
    turns = [pseudo_likelihood._turn(words, k) for k in range(pseudo_likelihood.ROUNDS)]
    assert sorted(np.concatenate(turns)) == [*np.flatnonzero(words > 1)]


def test_pipeline_keeps_the_second_best_segmentation(spark):
    docs = spark.createDataFrame([(1, "information theory is international")], "doc_id long, text string")
    (row,) = corpus_pipeline.pieces(spark, docs, "").collect()
    assert row.runners_up[0].ids != row.ids and row.runners_up[0].score <= row.score and row.round_trip
