"""Near-copy groups, spelling variants and ranked search against brute-force versions on small made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from riskloom.llm import spelling_variants
from riskloom.llm.copy_components import near_copy_components
from riskloom.llm.lexical_search import search_documents
from riskloom.llm.spelling_variants import SubTrie, one_edit_apart, spelling_forms, with_typing_errors, word_counts

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, component string, place long, node long"


def texts(seed: int) -> list[tuple]:
    """Random texts with edited copies, odd rows, and columns whose names the operators use themselves."""
    draw = random.Random(seed)
    rows = []
    for _ in range(60):
        words = [draw.choice(["Alpha", "beta", "Émile", "gamma", "x1", "delta,", "ÉMILE", "omega"]) for _ in range(draw.randint(1, 90))]
        rows.append(" ".join(words))
        for _ in range(draw.choice([0, 0, 1, 4])):
            words[draw.randrange(len(words))] = draw.choice(["new", "beta"])
            rows.append("\n".join(words))
    rows += [None, "", " \t ", "one two", "ONE  two", "one two three four five", rows[0], rows[0]]
    draw.shuffle(rows)
    return [(i * 3, text, "x", 1, 2) for i, text in enumerate(rows)] + [(None, rows[0], "x", 1, 2)]


def shingles(text: str | None) -> set:
    words = [w.translate(LOWER) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_components_equal_all_pairs(spark):
    rows = texts(1)
    sets = {i: shingles(text) for i, text, *_ in rows if i is not None}
    group = {i: i for i in sets}
    for _ in range(len(sets)):
        before = dict(group)
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if group == before:
            break
    found = near_copy_components(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found if r.doc_id is not None} == {
        i: (len(sets[i]), group[i], i == group[i]) for i in sets
    }
    assert [(r.component_id, r.kept) for r in found if r.doc_id is None] == [(None, True)]


def test_large_nodes_are_cut_into_blocks(spark, monkeypatch):
    monkeypatch.setattr("riskloom.llm.copy_components.BLOCK", 4)
    monkeypatch.setattr("riskloom.llm.copy_components.LEVELS", 2)
    base = [f"w{i}" for i in range(200)]
    rows = [(i, " ".join(base[:i] + [f"new{i}"] + base[i + 1 :])) for i in range(40)]
    found = near_copy_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in found} == {0} and sum(r.kept for r in found) == 1


@pytest.mark.parametrize("operator", [near_copy_components, lambda d: search_documents(d, d.selectExpr("doc_id item_id", "text"))])
def test_empty_tables(spark, operator):
    assert operator(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def near_words(counts: dict[str, int]) -> dict[str, tuple]:
    out = {}
    for word, n in counts.items():
        near = [x for x in counts if one_edit_apart(word.encode("latin-1"), x.encode("latin-1"))]
        best = min(near, key=lambda x: (-counts[x], x), default=None)
        form = best if best and counts[best] >= 10 * n else None
        out[word] = form, n, len(near), counts[form] if form else None
    return out


@pytest.mark.parametrize("subtree", [20_000, 8])
def test_spelling_forms_equal_all_pairs(spark, monkeypatch, subtree):
    monkeypatch.setattr(spelling_variants, "SUBTREE", subtree)
    monkeypatch.setattr(spelling_variants, "LEAF", 2)
    draw = random.Random(3)
    counts = {"aaaaaaaa" * 40: 5, "aaaaaaaa" * 40 + "b": 70, "Éternité": 3, "éternité": 30, "eternité": 300}
    for _ in range(150):
        word = "".join(draw.choice("etnaé") for _ in range(7))
        counts[word] = draw.choice([2, 30, 400])
        at = draw.randrange(7)
        counts[word[:at] + draw.choice("etx") + word[at:]] = draw.choice([2, 3, 40])
    expected = near_words(counts)
    found = spelling_forms(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert {r.word: (r.form, r.n, r.n_near, r.form_n) for r in found} == expected
    for row in found:
        root = row.word
        while expected[root][0]:
            root = expected[root][0]
        assert row.root == root


def test_one_edit():
    assert one_edit_apart(b"colour", b"color") and one_edit_apart(b"abc", b"abd") and one_edit_apart(b"", b"a")
    assert not one_edit_apart(b"abc", b"abc") and not one_edit_apart(b"abc", b"acb") and not one_edit_apart(b"a", b"abc")
    assert SubTrie([], np.zeros(0, np.int64), 0).table.words == []


def test_typing_errors_follow_from_id_and_word(spark):
    docs = spark.createDataFrame([(i, "Spelling spelling short ÉCLAIRES") for i in range(200)] + [(None, None)], "doc_id long, text string")
    counts = {r.word: r.n for r in word_counts(with_typing_errors(docs), 1).collect()}
    assert sum(counts.values()) == 600 and counts["spelling"] < 400 and "Éclaires" in counts and "éclaires" not in counts


def test_search_equals_scoring_all_documents(spark):
    def terms(text: str | None) -> list[str]:
        return [w.translate(LOWER) for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]

    rows = texts(5)
    wide = " ".join(f"t{i}" for i in range(150))  # more terms than one mask column holds
    rows += [(10_000 + i, " ".join(f"t{j}" for j in range(i, 150, 7)), "x", 1, 2) for i in range(20)]
    items = [(1, "alpha émile x1"), (2, wide), (3, None), (4, "unheard"), (5, "one two"), (5, "ALPHA alpha")]
    docs = [(i, Counter(terms(text))) for i, text, *_ in rows]
    n_docs, total = sum(1 for _, c in docs if c), sum(sum(c.values()) for _, c in docs)
    holding = Counter(t for _, c in docs for t in c)
    expected = []
    for item, text in items:
        scores = []
        for i, c in docs:
            size = 10 + (90 * sum(c.values()) * n_docs) // total
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * ((10**9 * c[t]) // (1000 * c[t] + 8 * size))
                for t in set(terms(text)) & set(c)
            )
            if score > 0 and i is not None:
                scores.append((-score, i))
        expected += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:10], 1)]
    found = search_documents(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == sorted(expected)
