"""Phrase mining against a plain count over all runs of words."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from geointake.llm import collocations


def plain_collocations(rows, max_words, min_count, absorbed, top):
    f, n = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            n[lang] += len(words)
            for size in range(1, max_words + 1):
                for i in range(len(words) - size + 1):
                    f[lang, tuple(words[i : i + size])] += 1
    phrases = {k: a for k, a in f.items() if a >= min_count and len(k[1]) > 1}
    found = []
    for (lang, p), a in phrases.items():
        runs = lambda q: {q[i : i + len(p)] for i in range(len(q) - len(p) + 1)}
        if any(lq == lang and len(q) > len(p) and p in runs(q) and 100 * b >= absorbed * a for (lq, q), b in phrases.items()):
            continue
        cuts = [(1_000_000 * a * a // (f[lang, p[:k]] * f[lang, p[k:]]), k, f[lang, p[:k]], f[lang, p[k:]]) for k in range(1, len(p))]
        score, _, left, right = min(cuts)
        found.append((lang, -score, -a, " ".join(p).encode(), left, right))
    rank, out = Counter(), []
    for lang, score, a, phrase, left, right in sorted(found):
        rank[lang] += 1
        if rank[lang] <= top:
            out.append((lang, rank[lang], phrase.decode(), -a, left, right, n[lang], -score))
    return out


def mined(spark, rows, *limits):
    table = spark.createDataFrame([(*r, "mine", 1) for r in rows], "lang string, text string, phrase string, n int")
    return sorted(map(tuple, collocations.collocations(table, *limits).collect()))


def test_against_plain_counts(spark):
    rng = random.Random(5)
    vocabulary = ["the", "The", "é", "É", "a-b", "New", "York", "x y", "'", "ß"]
    text = lambda: "".join(rng.choice(vocabulary) + rng.choice([" ", " ", " ", "\t ", ". ", ",", "\n", "\r\n", "!?"]) for _ in range(rng.randint(0, 60)))
    rows = [(rng.choice(["en", "en", "de", None, ""]), text()) for _ in range(300)]
    rows += [("en", None), ("en", ""), (None, " .,; "), ("en", "aa " * 500), ("fr", "new york city " * 12), ("fr", "new york city")] + [("en", "same words here")] * 15
    for limits in ((3, 10, 50, 2000), (4, 5, 90, 7), (2, 10, 50, 2000)):
        want = plain_collocations(rows, *limits)
        assert want and mined(spark, rows, *limits) == sorted(want)


def test_large_counts_stay_exact_and_empty_tables_pass(spark):
    assert mined(spark, []) == []
    rows = [("en", "of the " * 60_000)]  # the counts' products times a million pass 64 bits
    assert mined(spark, rows) == sorted(plain_collocations(rows, 3, 10, 50, 2000))


def test_the_number_of_a_word_takes_four_bytes():
    text = next(collocations.slices(pa.array(["b a b, a"]), is_word=collocations._IN_WORD, accents=False))
    slots = collocations._numbered(text)[2]
    assert slots.dtype == np.int32
    assert (slots < 0).tolist() == [True, False, False, False, True, False]


def test_groups_counted_in_many_parts(spark, monkeypatch):
    monkeypatch.setattr(collocations, "PART_BYTES", 16)
    rng = random.Random(3)
    rows = [(rng.choice(["en", "de"]), " ".join(rng.choices("abcdefgh", k=40))) for _ in range(60)]
    want = plain_collocations(rows, 4, 10, 50, 2000)
    assert want and mined(spark, rows, 4, 10, 50, 2000) == sorted(want)


def test_words_without_frequent_phrases_are_stored_once(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(collocations, "new_work_dir", lambda *_: str(tmp_path))
    rng = random.Random(4)
    text = " ".join(str(rng.randrange(1000)) for _ in range(50_000))
    counts, _ = collocations.phrase_counts(spark.createDataFrame([("en", text)], "lang string, text string"))
    assert counts.where("size = 1").count() == 1000
    size = {folder.name: sum(f.stat().st_size for f in folder.glob("*.parquet")) for folder in tmp_path.iterdir()}
    assert sum(size.values()) < 1.5 * size["occurrences"]
