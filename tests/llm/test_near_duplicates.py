"""Weighted MinHash against exact multiset overlap, on generated texts."""

from collections import Counter

import numpy as np
import pyarrow as pa

from geointake.llm import near_duplicates as nd
from geointake.llm.words import slices


def overlap(a: str, b: str) -> float:
    """Weighted Jaccard similarity of five-word shingles, counted plainly."""
    one, two = (Counter(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) for w in (a.split(), b.split()))
    return (one & two).total() / (one | two).total()


def random_text(random, words):
    return " ".join(f"w{n}" for n in random.integers(0, 10**6, words))


def test_components_agree_as_often_as_multisets_overlap():
    random, errors = np.random.default_rng(3), []
    for _ in range(150):
        words = random_text(random, 30).split()
        a, b = (" ".join(words * random.integers(1, 4) + words[: random.integers(0, 25)]) for _ in range(2))
        for piece in slices(pa.array([a, b])):
            row, shingle, counts = nd.multiset(piece)
            signature = nd.signatures(row, shingle, counts, 2)
            errors.append((signature[0] == signature[1]).mean() - overlap(a, b))
    assert abs(np.mean(errors)) < 0.015
    assert np.std(errors) < 0.07


def test_classes_equal_chains_of_exact_links(spark):
    random, rows = np.random.default_rng(4), []
    for group in range(30):
        words = random_text(random, 120).split()
        for copy in range(group % 4 + 1):
            changed = list(words)
            for at in random.integers(0, 120, copy):
                changed[at] = "other"
            rows.append((len(rows), " ".join(changed)))
    parent = list(range(len(rows)))
    for i, a in rows:
        for j, b in rows[:i]:
            if overlap(a, b) >= 0.8:
                old, new = max(parent[i], parent[j]), min(parent[i], parent[j])
                parent = [new if p == old else p for p in parent]
    got = {r.doc_id: r.class_id for r in nd.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == dict(enumerate(parent))


def test_odd_rows(spark):
    rows = [
        (1, None, "x"), (2, "", "x"), (3, "two words", "x"), (4, "Two, WORDS!", "x"), (5, "words two", "x"), (6, "?!", "x"),
        (7, "word " * 5000, "x"), (8, "word " * 4900, "x"), (None, "two words", "x"), (9, "alone here", None), (9, "alone here", None),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id string")
    got = sorted((r.doc_id, r.class_id) for r in nd.near_duplicate_classes(docs).collect())
    assert got == [(1, 1), (2, 1), (3, 3), (4, 3), (5, 5), (6, 6), (7, 7), (8, 7), (9, 9), (9, 9)]
    assert nd.near_duplicate_classes(docs.limit(0)).count() == 0


def test_edited_copies_stay_with_their_original(spark):
    """Copies here are like their original, but seldom like each other."""
    random = np.random.default_rng(5)
    original = random_text(random, 304).split()
    rows = [(1000, " ".join(original))]
    for copy in range(1000):
        changed, at = list(original), random.integers(0, 280)
        for i in range(20):
            changed[at + i] = f"new{copy}x{i}"
        rows.append((copy, " ".join(changed)))
    assert all(overlap(rows[0][1], text) >= 0.8 for _, text in rows[1:])
    assert np.mean([overlap(rows[i][1], rows[i + 1][1]) >= 0.8 for i in range(1, 1000)]) < 0.2
    got = nd.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {(r.class_id, r.class_size) for r in got.collect()} == {(0, 1001)}
