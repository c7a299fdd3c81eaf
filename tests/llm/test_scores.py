"""Quality, toxicity and mixing: held-out accuracy, odd rows, targets that are met."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from geointake.llm import mixing, quality, toxicity


@pytest.mark.parametrize("job, label, least", [
    (quality.document_quality, "quality", 0.95), (toxicity.document_toxicity, "toxic", 0.93)])
def test_held_out_accuracy(spark, sf01, job, label, least):
    labels = spark.read.parquet(os.path.join(sf01, "labels.parquet"))
    scored = job(spark, sf01).join(labels, "doc_id").where("held_out").toPandas()
    assert (scored["predicted"] == scored[label]).mean() >= least


@pytest.mark.parametrize("score", [quality.score_quality, toxicity.score_toxicity])
def test_odd_texts_and_missing_labels_have_scores(spark, score):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "word " * 30_000), (3, "again"), (None, "no id")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None, None)], "doc_id long, quality int, toxic int")
    for rows in (labels, labels.limit(0)):
        found = score(docs, rows).toPandas()
        assert len(found) == 5 and found["score"].between(0, 1).all()
    assert score(docs.limit(0), labels).count() == 0


def test_mix_reaches_its_targets(spark):
    random = np.random.default_rng(1)
    letters = {"low": "abcde", "high": "vwxyz"}
    rows = [
        (i, " ".join("".join(random.choice(list(letters[d]), 6)) for _ in range(int(random.integers(5, 60)))), d)
        for i, d in enumerate(random.choice(["low", "high"], 600, p=[0.8, 0.2]))
    ]
    docs = spark.createDataFrame([(i, t, d, "mine") for i, t, d in rows], "doc_id long, text string, domain string, words string")
    labelled = docs.where("doc_id % 3 = 0").select("doc_id", "domain")
    mixer = mixing.fit_mix(docs, labelled, {"low": 0.5, "high": 0.5, "never seen": 0.2}, epochs=1.0)
    rated = mixing.with_rates(docs, mixer)
    share = rated.groupBy("domain").agg(F.sum(F.col("rate") * F.col("words")).alias("w")).toPandas().set_index("domain")["w"]
    assert abs(share["low"] / share.sum() - 0.5) < 0.02
    assert abs(share.sum() / rated.agg(F.sum("words")).first()[0] - 1) < 0.02
    assert rated.where(F.abs(F.col("copies") - F.col("rate")) >= 1).count() == 0


def test_targets_of_nothing_and_out_of_reach(spark):
    rows = [(i, "aaa bb ab " * 20 if i % 5 else "xyz yy zx " * 20, "high" if i % 5 == 0 else "low") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    none = mixing.fit_mix(docs, docs, {"low": 0.0, "high": 1.0}, epochs=0.2)
    rates = {r.domain: r.rate for r in mixing.with_rates(docs, none).groupBy("domain").agg(F.avg("rate").alias("rate")).collect()}
    assert rates["low"] < 0.05 and abs(rates["high"] - 1) < 0.05
    far = mixing.fit_mix(docs, docs, {"low": 0.5, "high": 0.5}, max_rate=1.5)
    assert far.reached["high"] < 0.45 and abs(sum(far.reached.values()) - 1) < 1e-9


def test_nothing_is_toxic_without_labels(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    scored = toxicity.score_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int")).collect()
    assert [(r.score, r.predicted) for r in scored] == [(0.0, 0)] * 2


def test_mix_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (2, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, domain string")
    assert [r.rate for r in mixing.with_rates(docs, mixing.fit_mix(docs, none, {"x": 1.0})).collect()] == [1.0] * 3
    one = spark.createDataFrame([(2, "x"), (None, "x"), (1, None)], "doc_id long, domain string")
    assert mixing.with_rates(docs, mixing.fit_mix(docs, one, {"x": 1.0})).count() == 3
    assert mixing.with_rates(docs.limit(0), mixing.fit_mix(docs.limit(0), one, {"x": 1.0})).count() == 0
