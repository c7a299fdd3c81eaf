"""URL rules, preference records and top-k search against plain versions."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from geointake.llm import preference_format, top_products, url_filter

URLS = [
    "https://www.Example.com/en/1?x=/fr/", "http://example.com/en", "http://example.com/en/", "ftp://a.b.net/fr/x#y", "http://net/es/",
    "no scheme", None, "", "http://", "http://com", "HTTP://COM/", "x://evilexample.com/en/", "http://example.com/english/page",
    "http://a.example.com/deep/er/" + "x/" * 2000, "http://example.com/en/1\n/fr/",
]
RULES = [
    ("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"),
    ("example.com", "/eng", "block"), ("example.com", "/eng", "allow"), ("a.example.com", "/deep/er/x/x/", "block"), (None, "/", "block"), ("org", None, "block"),
]


def plain_verdict(url):
    rest = url.partition("://")[2] if url and "://" in url else ""
    ends = [i for i, c in enumerate(rest) if c in "/?#"] + [len(rest)]
    host, path = rest[: ends[0]].lower(), rest[ends[0] :].partition("#")[0].partition("?")[0]
    fits = [
        (len(h + (p or "")), action, h + (p or "")) for h, p, action in RULES
        if h and host and f".{host}".endswith(f".{h}") and path.startswith(p or "")]
    best = max(fits, default=(0, "allow", None))
    return host, path, best[2], best[1]


def test_rules_against_plain_matching(spark):
    urls = spark.createDataFrame([(i, u, "mine") for i, u in enumerate(URLS + URLS[:2])], "n long, url string, verdict string")
    got = url_filter.judge_urls(urls, url_filter.rule_table(spark, RULES)).collect()
    assert sorted((r.n, r.host, r.path, r.rule, r.verdict) for r in got if r.n >= 0) == sorted(
        ((i, *plain_verdict(u)) for i, u in enumerate(URLS + URLS[:2])), key=lambda r: r[0])
    assert url_filter.judge_urls(urls, url_filter.rule_table(spark, RULES).limit(0)).where("rule IS NULL").count() == len(URLS) + 2
    assert url_filter.judge_urls(urls.limit(0), url_filter.rule_table(spark)).count() == 0


# Chat turns made up for the test.
CHOSEN = [(0, "system", "Be kind"), (1, "user", "Hi <|end|>"), (2, "assistant", "Hello"), (3, "user", "More"), (4, "assistant", "Sure")]
REJECTED = CHOSEN[:2] + [(2, "assistant", "Go away"), (3, "user", "More")]


def preference_turns(spark, chosen, rejected):
    rows = [(7, side, *t) for side, turns in (("chosen", chosen), ("rejected", rejected)) for t in turns]
    return spark.createDataFrame(rows, "pair_id long, side string, turn long, role string, text string")


@pytest.mark.parametrize("per_record", [1, 2, 256])
def test_common_turns_are_the_prompt(spark, per_record):
    records = preference_format.format_preferences(preference_turns(spark, CHOSEN, REJECTED), per_record).orderBy("part").collect()
    render = lambda turns: "".join(f"<|{r}|>\n{t.replace('<|', '< |')}<|end|>\n" for _, r, t in turns)
    assert "".join(r.prompt for r in records) == render(CHOSEN[:2])
    assert "".join(r.chosen for r in records) == render(CHOSEN[2:])
    assert "".join(r.rejected for r in records) == render(REJECTED[2:])
    learned = [r.chosen[s.start : s.end] for r in records for s in r.chosen_mask]
    assert learned == ["Hello<|end|>\n", "Sure<|end|>\n"]
    assert [r.rejected[s.start : s.end] for r in records for s in r.rejected_mask] == ["Go away<|end|>\n"]


def test_odd_conversations(spark):
    odd = [(None, None, None), (0, "user", ""), (0, "user", ""), (0, "user", "twice")]
    (record,) = preference_format.format_preferences(preference_turns(spark, odd, odd)).collect()
    assert record.diverges_at is None and record.chosen == record.rejected == "" and record.chosen_mask == []
    assert record.prompt == "<|unknown|>\n<|end|>\n<|user|>\n<|end|>\n<|user|>\ntwice<|end|>\n"
    (record,) = preference_format.format_preferences(preference_turns(spark, CHOSEN, [])).collect()
    assert record.prompt == "" and record.rejected == "" and len(record.chosen_mask) == 2
    assert preference_format.format_preferences(preference_turns(spark, CHOSEN, []).limit(0)).count() == 0


@pytest.mark.parametrize("spread", [0.0, 1.5])
def test_search_against_all_products(spark, monkeypatch, spread):
    monkeypatch.setattr(top_products, "PROBES", 50)
    monkeypatch.setattr(top_products, "BLOCK_ROWS", 64)
    random = np.random.default_rng(6)
    vectors = random.normal(size=(700, 8)) * np.exp(spread * random.normal(size=(700, 1)))
    vectors[100:180] = vectors[100]  # ties
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    rows += [(1000, None), (1001, [None] * 8), (1002, [float("nan")] * 8), (1003, [float("inf")] * 8), (1004, [1.0, 2.0]), (1005, []), (5, rows[5][1])]
    table = spark.createDataFrame(rows, "id long, v array<float>").select("id", top_products.whole_numbers(F.col("v"), 64).alias("v"))
    got = top_products.top_products(table.where("id % 7 = 2 OR id > 999"), table, 5).collect()
    whole = np.floor(np.float32(vectors).astype(float) * 64).astype(int)
    expected = []
    for q in range(2, 700, 7):
        scores = whole @ whole[q]
        best = sorted((-s, i) for i, s in enumerate(scores.tolist()) if i != q)[:5]
        expected += [(q, n, i, -s) for n, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, got)) == expected
    assert top_products.top_products(table.limit(0), table, 5).count() == top_products.top_products(table.limit(0), table.limit(0), 5).count() == 0
