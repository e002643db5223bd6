"""Quality rules, near duplicates and contamination against plain Python versions."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from riskloom.llm.components import connected_components
from riskloom.llm.contamination import document_contamination, find_contamination
from riskloom.llm.near_duplicates import Signer, alike, band_count, document_classes, least_agreement, near_duplicate_classes
from riskloom.llm.text_quality import document_quality, judge_quality, text_statistics

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def folded(text):
    return WORD.findall((text or "").translate(SMALL))


def plain_statistics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    again = {r for r, n in Counter(runs).items() if n > 1}
    inside = {i + k for i, r in enumerate(runs) if r in again for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(inside)


ODD = [None, "", " \n\t\n", "a", "x y z x y z x y z x y z", "l é\nl é\n\n  \nl é ", "a b ## <|>", "w " * 4000]


def test_statistics_equal_plain_python(spark, odd):
    stored = [r.text for r in spark.read.parquet(f"{odd}/documents.parquet").select("text").collect()]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD + stored)], "doc_id long, text string, n_words string")
    for r in text_statistics(docs).collect():
        found = r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words
        assert found == plain_statistics(r.text), r.doc_id


def test_quality_rejects_outliers_and_keeps_clean_documents(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    verdicts = document_quality(spark, sf001)
    assert verdicts.count() == spark.read.parquet(f"{sf001}/documents.parquet").count()
    rows = verdicts.join(labels, "doc_id").where("not base_failed").collect()
    good, poor = ([r.kept for r in rows if r.quality == q] for q in (1, 0))
    assert sum(good) >= 0.98 * len(good)
    assert sum(poor) <= 0.05 * len(poor)


def made_up_text(pick, words, symbols=0):
    """Random words, made up for the test, with symbols after the first of them."""
    return " ".join("".join(pick.choices("aeinorst", k=pick.randrange(2, 10))) + "#" * (i < symbols) for i in range(words))


def test_small_groups_are_judged_by_their_language_or_all_documents(spark):
    pick = random.Random(2)
    rows = [(i, made_up_text(pick, 150), "en", "large") for i in range(150)]
    rows += [(200 + i, made_up_text(pick, 150, 150 * (i == 0)), "en", "new") for i in range(5)]
    rows += [(300 + i, made_up_text(pick, 150, 150 * (i == 0)), "fr", "new") for i in range(5)]
    judged = judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert len(judged) == len(rows) and all(r.distance is not None for r in judged)
    assert {r.doc_id for r in judged if not r.kept} == {200, 300}


def test_texts_with_many_symbols_are_rejected(spark):
    pick = random.Random(4)
    rows = [(i, made_up_text(pick, 110, {0: 50, 1: 40, 2: 2}.get(i, 0)), "en", "web") for i in range(200)]
    judged = judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert {r.doc_id for r in judged.where("not kept").collect()} == {0, 1}


def test_quality_of_odd_and_empty_tables(spark):
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(ODD)], "doc_id long, text string, lang string, source string")
    kept = {r.doc_id: r.kept for r in judge_quality(docs).collect()}
    assert kept == {i: False for i in range(len(ODD))}
    assert judge_quality(docs.limit(0)).count() == 0


def plain_classes(texts):
    """Class and links of each (id, text) from all pairs."""
    sets = {i: {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if (w := folded(t)) else set() for i, t in texts}
    linked = {i: set() for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                linked[a].add(b)
                linked[b].add(a)
    found = {}
    for a in sorted(sets):
        todo = [a]
        while todo:
            if (b := todo.pop()) not in found:
                found[b] = a
                todo += linked[b]
    return {i: (found[i], len(linked[i])) for i in sets}


def test_classes_equal_all_pairs(spark, odd):
    stored = spark.read.parquet(f"{odd}/documents.parquet").where("length(text) < 1500").select("doc_id", "text").collect()
    expected = plain_classes([tuple(r) for r in stored])
    docs = spark.createDataFrame(stored, "doc_id long, text string")
    assert {r.doc_id: (r.class_id, r.n_links) for r in near_duplicate_classes(docs).collect()} == expected


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr("riskloom.llm.near_duplicates.BLOCK", 7)
    pick = random.Random(5)
    base = [f"w{pick.randrange(10**6)}" for _ in range(120)]
    texts = []
    for i in range(60):  # copies with one to four changed words
        words = list(base)
        for _ in range(pick.randrange(5)):
            words[pick.randrange(len(words))] = f"v{pick.randrange(10**6)}"
        texts.append((i, " ".join(words)))
    texts += [(90, None), (91, ""), (92, "Short text"), (93, "short, text!"), (94, "other")]
    found = near_duplicate_classes(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.class_id, r.n_links) for r in found} == plain_classes(texts)


def test_repeated_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, "a b c"), (2, "a b c")], "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.class_id, r.n_links) for r in near_duplicate_classes(docs).collect())
    assert found == [(0, None, 0), (1, 1, 2), (1, 1, 2), (2, 1, 2)]
    assert near_duplicate_classes(docs.limit(0)).count() == 0


@pytest.mark.parametrize("bucket", [2048, 2])
def test_buckets_of_any_size_lose_no_link(spark, monkeypatch, bucket):
    monkeypatch.setattr("riskloom.llm.near_duplicates.BUCKET", bucket)
    pick = random.Random(8)
    shared = [f"s{i}" for i in range(60)]  # a passage that all documents hold
    texts = []
    for group in range(12):
        own = [f"g{group}w{i}" for i in range(70)]
        texts += [(len(texts) + i, " ".join(shared + own[: 70 - i])) for i in range(pick.randrange(1, 5))]
    found = near_duplicate_classes(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.class_id, r.n_links) for r in found} == plain_classes(texts)


def test_signatures_tell_close_documents_from_chance_mates():
    bands = band_count()
    signer, random_grams = Signer(bands, 6), np.random.default_rng(1).integers(0, 2**63, 4000).astype(np.uint64)
    sets = [random_grams[0:1000], random_grams[100:1100], random_grams[600:1600]]  # similarity 0.82, 0.33 and 0.25
    marks = np.array([list(signer(np.sort(s))[1]) for s in sets], np.uint8)
    assert alike(np.array([4, 5, 9]), marks, least_agreement(0.8, bands * 6)).tolist() == [4, 4, 9]


def test_band_count_reaches_recall():
    assert (1 - 0.8**6) ** band_count(0.8, 0.9999, 6) <= 1e-4


def test_components_of_paths_and_loops(spark):
    spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    edges = [(i, i + 1) for i in range(40)] + [(100, 100), (101, 102), (102, 101)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {i: 0 for i in range(41)} | {100: 100, 101: 101, 102: 101}


def plain_contamination(text, items):
    words = folded(text)
    hit, found = set(), set()
    for item, passage in items:
        own = folded(passage)
        size = min(13, len(own))
        for i in range(len(own) - size + 1) if own else []:
            for k in range(len(words) - size + 1):
                if words[k : k + size] == own[i : i + size]:
                    hit |= set(range(k, k + size))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("limit", [200_000, 3])
def test_contamination_equals_plain_search(spark, monkeypatch, limit):
    monkeypatch.setattr("riskloom.llm.contamination.BROADCAST_WINDOWS", limit)
    pick = random.Random(3)
    text = lambda n: " ".join(pick.choice(["the", "of", "And", "é", "É", "x1", "no-one"]) for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([30, 13, 14, 4, 5, 40])] + [(6, None), (7, ""), (8, "Unseen"), (2, "twice here")]
    docs = [text(50) + "! " + items[i % 6][1].upper() * (i % 2) + " " + text(30) for i in range(24)]
    docs += [None, "", "...", "é", "one twice, HERE", items[0][1]]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(docs)], "doc_id long, text string")
    found = find_contamination(frame, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(found) == len(docs)
    for r in found:
        assert (r.n_words, r.n_hit, r["items"]) == plain_contamination(docs[r.doc_id], items), r.doc_id
        assert r.contaminated == (r.n_hit > 0 and 20 * r.n_hit >= r.n_words)


def test_stored_contamination_digest(spark, sf001):
    rows = document_contamination(spark, sf001).collect()
    hit = [r for r in rows if r.n_items]
    assert hit and len(rows) == spark.read.parquet(f"{sf001}/documents.parquet").count()
    assert {r.items_sha256 for r in rows if not r.n_items} <= {hashlib.sha256(b"").hexdigest()}
    assert document_classes(spark, sf001).count() == len(rows)
