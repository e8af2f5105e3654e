"""Quality, lines, near-duplicates and benchmark leaks, against brute force and on odd rows made up for the tests."""

import os
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ballpark.llm import decontamination, line_dedup, quality_classifier, simhash
from ballpark.llm.components import connected_components

DOCS = "doc_id long, text string, n_chars long"
#: Columns that clash with names the operators use themselves.
CLASHING = ("d", "t", "row", "gone", "bits", "copy_id", "leaked_id", "good", "score", "component_id", "s")


def documents(spark, texts):
    return spark.createDataFrame([(i, t, len(t or "")) for i, t in enumerate(texts)], DOCS)


def with_extra(docs):
    return docs.withColumns({c: F.lit("x") for c in CLASHING})


def sentence(rng, n):
    return " ".join("".join(rng.choices("aeioustrn", k=rng.randint(2, 8))) for _ in range(n)) + "."


def earlier_runs(texts, min_words):
    """Lines inside runs with enough words that also start earlier, by trying every run."""
    seen, gone = set(), set()
    for d, text in enumerate(texts):
        lines = [(p, x.strip(" \t\r")) for p, x in enumerate((text or "").split("\n"))]
        lines = [x for x in lines if x[1]]
        for i in range(len(lines)):
            for j in range(i + 1, len(lines) + 1):
                run = tuple(x for _, x in lines[i:j])
                if sum(len(x.split()) for x in run) >= min_words:
                    if run in seen:
                        gone |= {(d, p) for p, _ in lines[i:j]}
                    seen.add(run)
    return gone


@pytest.mark.parametrize("min_words", [1, 5, 9])
def test_repeated_runs_match_brute_force(spark, min_words):
    rng = random.Random(min_words)
    pool = ["a b", "c", "d e f g h i", "j k l", "m n o p q r s", "x", "", " c "]
    texts = ["\n".join(rng.choices(pool, k=rng.randint(0, 9))) for _ in range(50)] + [None, "", "\n\n"]
    found = line_dedup.repeated_lines(documents(spark, texts), min_words).collect()
    assert {(r.d, r.p) for r in found} == earlier_runs(texts, min_words)
    assert len(found) == len(set(found))


def test_line_removal_keeps_rows_columns_and_first_copies(spark):
    run = "one two three four five six"
    docs = with_extra(documents(spark, [f"{run}\nkeep this", f"other\n{run}", None, "", run]))
    got = {r.doc_id: r for r in line_dedup.deduplicate_lines(docs.union(docs.where("doc_id = 0"))).dropDuplicates(["doc_id"]).collect()}
    assert [got[i].text for i in range(5)] == [f"{run}\nkeep this", "other", None, "", ""]
    assert got[1].n_chars == 5 and got[1].lines_removed == 1 and got[1].row == "x"
    assert line_dedup.deduplicate_lines(docs.limit(0)).count() == 0


def test_lines_of_a_very_long_document_go_in_little_time(spark):
    lines = [f"this is line number {k // 2} of many" for k in range(200_000)]
    start = time.monotonic()
    row = line_dedup.deduplicate_lines(documents(spark, ["\n".join(lines)])).first()
    assert row.lines_removed == 100_000 and row.text == "\n".join(lines[::2])
    assert time.monotonic() - start < 60


def test_near_duplicates_match_all_pairs(spark):
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2**63, 40, dtype=np.uint64)
    some = [int(b) ^ sum(1 << int(i) for i in rng.choice(64, k, replace=False)) for b in base for k in (1, 2, 3, 3, 3, 4, 5, 6)]
    some += [int(base[0]) ^ 7 << at for at in range(0, 60, 4)] + [0, 1, 2**64 - 1]
    bits = np.unique(np.array([*some, *map(int, base)], np.uint64))
    label = np.arange(len(bits))
    for _ in range(len(bits)):
        near = np.bitwise_count(bits[:, None] ^ bits[None]) <= 3
        label = np.where(near, label[None], len(bits)).min(1)
    prints = spark.createDataFrame([(int(b),) for b in bits.view(np.int64)], "bits long")
    found = {r.node: r.component for r in connected_components(simhash.linked_fingerprints(prints)).collect()}
    classes = lambda names: sorted(Counter(names).values())
    own = [found.get(int(b), int(b)) for b in bits.view(np.int64)]
    assert len(set(zip(own, label.tolist()))) == len(set(own)) == len(set(label.tolist()))
    assert classes(own) == classes(label.tolist())


def test_fingerprint_follows_its_definition():
    import xxhash

    text = "Éa B\tc\x0bd  a b c d é"
    words = re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower())
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text.encode()) == want
    assert simhash.fingerprint(b" \n") == 0
    assert simhash.fingerprint(b"Two words") == xxhash.xxh64_intdigest(b"two words", 42)


def test_one_of_each_group_stays(spark):
    rng = random.Random(3)
    long, other = sentence(rng, 400), sentence(rng, 300)
    docs = with_extra(documents(spark, [long, other, long, long.upper().replace("  ", " "), None, "", " "]))
    groups = {r.doc_id: (r.component_id, r.fingerprint) for r in simhash.near_duplicates(docs).collect()}
    assert [groups[i][0] for i in range(7)] == [0, 1, 0, 0, 4, 4, 4] and groups[4][1] == "0" * 16
    kept = simhash.keep_one_of_each_group(docs)
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 4] and kept.columns == docs.columns
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def shingles(text):
    words = [w for w in re.split(r"[\W_]+", (text or "").lower()) if w]
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def test_leaks_match_brute_force(spark):
    rng = random.Random(5)
    items = [sentence(rng, rng.randint(3, 50)) for _ in range(30)] + [None, "", "too short"]
    texts = [None, ""]
    for _ in range(40):
        words = rng.choice(items[:30]).split()
        cut = rng.randint(0, len(words) // 3)
        texts.append(f"{sentence(rng, rng.randint(0, 900))}\n{' '.join(words[cut:]).upper()}, {sentence(rng, 20)}")
    docs = with_extra(documents(spark, texts))
    bench = spark.createDataFrame([*enumerate(items), (0, items[0])], "item_id long, text string").withColumn("shared", F.lit(1))
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, bench).collect()}
    want = {(d, i) for d, t in enumerate(texts) for i, q in enumerate(map(shingles, items)) if q and len(shingles(t) & q) >= 0.8 * len(q) - 1e-9}
    assert found == want and len(want) > 10
    clean = decontamination.remove_leaked(docs, bench)
    assert clean.columns == docs.columns and clean.count() == len(texts) - len({d for d, _ in want})
    assert decontamination.find_leaks(docs, bench.limit(0)).count() == 0 == decontamination.find_leaks(docs.limit(0), bench).count()


def test_quality_on_held_out_documents(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{path}/{t}.parquet") for t in ("documents", "labels"))
    scored = quality_classifier.quality_scores(docs, labels)
    assert scored.count() == docs.count()
    held_out = scored.where("held_out").join(labels, "doc_id")
    right = {r.quality: r.share for r in held_out.groupBy("quality").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")).alias("share")).collect()}
    assert right[0] > 0.9 and right[1] > 0.95


def test_quality_of_odd_rows(spark):
    docs = with_extra(documents(spark, [None, "", "a", "word " * 50_000]))
    labels = spark.createDataFrame([(0, 1, None), (None, None, 1)], "doc_id long, quality int, toxic int")
    rows = quality_classifier.quality_scores(docs, labels).collect()
    assert len(rows) == 4 and all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5) for r in rows)
    assert quality_classifier.keep_good_documents(docs, labels).columns == docs.columns
    assert quality_classifier.quality_scores(docs.limit(0), labels).count() == 0
