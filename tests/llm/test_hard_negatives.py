"""Hard negatives against a plain search over all pairs."""

import random

import numpy as np

from geointake.llm import hard_negatives

SCHEMA = "id long, label int, v array<long>, score string"


def plain_negatives(rows, anchors, positives, negatives):
    rows = {i: (label, v) for i, label, v in sorted((r for r in rows if None not in r), reverse=True)}
    out = []
    for a in sorted(set(anchors) & set(rows)):
        label, v = rows[a]
        scores = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, (other, w) in rows.items() if i != a and len(w) == len(v))
        for p, i, _ in [s for s in scores if s[2] == label][:positives]:
            fits = [(n, j) for n, j, other in scores if other != label and 30 * -p <= 100 * -n <= 90 * -p]
            out += [(a, i, rank + 1, j, -p, -n) for rank, (n, j) in enumerate(fits[:negatives])]
    return out


def mined(spark, rows, anchors, *k):
    table = spark.createDataFrame([(*r, "mine") for r in rows], SCHEMA)
    found = hard_negatives.hard_negatives(table, table.where(table.id.isin(anchors)), *k)
    return sorted(map(tuple, found.collect()))


def test_against_plain_search(spark, monkeypatch):
    rng = random.Random(3)
    monkeypatch.setattr(hard_negatives, "PROBES", 40)
    rows = [(i, rng.choice([0, 0, 0, 1, 2]), [rng.randint(-6, 9) for _ in range(20)]) for i in range(400)]
    rows += rows[:30]  # repeated rows
    rows += [(500, 1, [1, 2]), (501, 2, [1, 1]), (502, 1, [3, 3]), (503, 9, [5] * 20), (504, 1, []), (505, 2, []), (506, 1, [0] * 20), (507, 1, [0] * 20)]
    rows += [(None, 1, [1] * 20), (600, None, [1] * 20), (601, 1, None), (399, 5, [9] * 20)]
    anchors = [0, 7, 50, 100, 399, 500, 503, 504, 506, 600, 601, 9999]
    want = plain_negatives(rows, anchors, 5, 10)
    assert want and mined(spark, rows, anchors) == sorted(want)
    assert mined(spark, rows, anchors, 2, 3) == sorted(plain_negatives(rows, anchors, 2, 3))
    assert mined(spark, [], [1]) == []


def test_segment_bounds_hold():
    rng = np.random.default_rng(1)
    for width in (1, 3, 16, 50):
        left, right = rng.integers(-300, 300, (30, width)), rng.integers(-300, 300, (40, width))
        products, before = left @ right.T, np.inf
        for level in range(len(hard_negatives.SEGMENTS)):
            low, high = hard_negatives.score_bounds(hard_negatives.summarize(left), hard_negatives.summarize(right), width, level)
            assert (low <= products).all() and (products <= high).all()
            assert (high - low).mean() <= before + 1e-3
            before = (high - low).mean()
