"""Secrets: patterns against plain matching, the tagger against all paths, and what it adds."""

import hashlib
import itertools
import random
import re

import numpy as np

from geointake.llm import chain_tagger, secret_spans

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def plain_spans(text):
    found = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text or "") if len(m[2]) >= 12]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 18]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 16]
    return [f"{kind}:{a}:{b}" for a, _, kind, b in sorted(found)]


def made_up_texts():
    """Prose with secrets made up for the test."""
    rng = random.Random(9)
    random_text = lambda chars, n: "".join(rng.choice(chars) for _ in range(n))
    words = "the of über and in Straße for 12 2024-05-01 well-known example.com x=1 https://example.com/a/b mail@example.com +49-30-1234567 counterrevolutionaries".split()
    texts = []
    for i in range(600):
        text = [rng.choice(words) for _ in range(rng.randint(0, 80))]
        if i % 3 == 0:
            alphabet = "0123456789abcdef" if i % 2 else "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
            text.insert(rng.randint(0, len(text)), rng.choice(['token = "{}"', "API_KEY:{}", "password={}", "{}" if i % 2 else "secret: {}"]).format(random_text(alphabet, rng.randint(20, 40))))
        texts.append(" ".join(text))
    return texts


ODD = [
    None, "", "token=short", "secret=token=abcdefghijklmnop", "password: secret: abcdefghijklmnop", "PASSWD' = 'ünï", "éé token = \"0123456789abcdef\" é", "ſecret=abcdefghijklmnop",
    "AKIA" + "A" * 13, "AKIA" + "A" * 14, "AKIAKIA" + "B" * 14, "0123456789abcde", "f" * 40_000, "a-" * 20_000, "=" * 100, "token   :   '+/_.=-+/_.=-'", "Token=" + "x" * 11 + "é" * 5,
]


def test_patterns_and_digests(spark):
    texts = ODD + made_up_texts() + ODD
    table = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], "doc_id long, text string, secrets string")
    for tagger in (None, secret_spans.learn_tagger(table)):
        for row in secret_spans.secret_digests(secret_spans.find_secrets(table, tagger)).collect():
            want = plain_spans(texts[row.doc_id])
            assert [s for s in row.spans.split(",") if s and not s.startswith("tagged")] == want
            assert row.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest()
            assert (row.n_assign, row.n_access, row.n_hex) == tuple(sum(s.startswith(k) for s in want) for k in ("assign", "access", "hex"))


def test_tagger_adds_what_no_pattern_knows_and_leaves_prose_alone(spark):
    texts = made_up_texts()
    learned = secret_spans.learn_tagger(spark.createDataFrame([(t,) for t in texts], "text string"))
    # Credentials made up for the test.
    rows = [
        (1, "the of login key: Zq8vB2nM4kXw7RtY1pLs9DfG3hJc and in", 1), (2, 'use "Hh7dKq20LmZx81PoWv55TrYe" for the example', 1),
        (3, "counterrevolutionaries for the well-known Straße in 2024-05-01 and example.com", 0), (4, "the of and +49-30-1234567 for 12 https://example.com/a/b", 0),
    ]
    found = secret_spans.find_secrets(spark.createDataFrame(rows, "doc_id long, text string, n int"), learned).collect()
    assert {r.doc_id: len(r.secrets) for r in found} == {1: 1, 2: 1, 3: 0, 4: 0}
    assert [r.text[s.start : s.end] for r in found for s in r.secrets] == ["Zq8vB2nM4kXw7RtY1pLs9DfG3hJc", "Hh7dKq20LmZx81PoWv55TrYe"]


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert secret_spans.learn_tagger(empty) is None and secret_spans.find_secrets(empty, None).count() == 0
    assert secret_spans.learn_tagger(spark.createDataFrame([(1, "no secret"), (2, None)], "doc_id long, text string")) is None


def path_score(tagger, features, path):
    if path[0] == 2 or any(a == 0 and b == 2 for a, b in zip(path, path[1:])):
        return -np.inf
    return sum(tagger.weights[f, s].sum() for f, s in zip(features, path)) + sum(tagger.moves[a, b] for a, b in zip(path, path[1:]))


def test_best_path_and_fit_against_all_paths():
    rng = np.random.default_rng(4)
    lengths = [1, 1, 2, 3, 5, 4, 1, 5]
    ends = np.cumsum(lengths)
    starts = ends - lengths
    features = rng.integers(0, 6, (ends[-1], 2))
    for _ in range(20):
        tagger = chain_tagger.Tagger(rng.normal(size=(6, 3)), rng.normal(size=(3, 3)))
        got = chain_tagger.decode(tagger, features, starts, ends)
        for a, b in zip(starts, ends):
            best = max(itertools.product(range(3), repeat=b - a), key=lambda path: path_score(tagger, features[a:b], path))
            assert tuple(got[a:b]) == best
    # Learning raises the likelihood of the given states over all paths.
    states = got.astype(int)
    learned = chain_tagger.learn(features, 6, states, starts, ends, np.ones(len(starts)))

    def likelihood(tagger):
        total = 0
        for a, b in zip(starts, ends):
            scores = [path_score(tagger, features[a:b], path) for path in itertools.product(range(3), repeat=b - a)]
            total += path_score(tagger, features[a:b], states[a:b]) - np.logaddexp.reduce(scores)
        return total

    nothing = chain_tagger.Tagger(np.zeros((6, 3)), np.zeros((3, 3)))
    assert likelihood(learned) > 0.5 * likelihood(nothing)
    for i, j in ((0, 0), (1, 1), (1, 2)):  # no small step of a move's weight makes it much likelier
        for step in (-0.3, 0.3):
            moved = chain_tagger.Tagger(learned.weights, learned.moves.copy())
            moved.moves[i, j] += step
            assert likelihood(moved) < likelihood(learned) + 0.1
