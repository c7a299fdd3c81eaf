"""Toxicity scores from hashed words, by follow-the-regularized-leader learning.

Features are hashes of words, word stems, word pairs and pairs that skip a word.
FTRL-proximal gives each its own learning rate, and its L1 term leaves all but the
telling ones at zero, so the model is a short list that is cheap to send to tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geointake.llm.quality import fold
from geointake.llm.words import Slice, mix, slices
from geointake.sources.tables import read_table

BITS = 20
STEM_BYTES = (5, 7)
SAMPLE_ROWS = 24_000
SHARD_ROWS = 6_000
PASSES = 12
TOXIC_FROM = 0.5


def grams(piece: Slice) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row, feature) arrays: words, stems, neighbouring pairs, pairs around one word."""
    top = np.uint64(64 - BITS)
    yield piece.row, piece.hashes >> top
    for n in STEM_BYTES:
        yield piece.row, mix(piece.prefix_hashes(n) + np.uint64(n)) >> top
    for gap in (1, 2):
        same = piece.row[gap:] == piece.row[:-gap]
        yield piece.row[gap:][same], mix(piece.hashes[:-gap] * np.uint64(2 * gap + 1) + piece.hashes[gap:])[same] >> top


class Ftrl:
    """FTRL-proximal logistic regression over sets of feature numbers."""

    def __init__(self, size: int, alpha: float = 1.0, beta: float = 1.0, l1: float = 8.0, l2: float = 1.0):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z, self.n = np.zeros(size), np.zeros(size)

    def weights(self, at=slice(None)) -> np.ndarray:
        z = self.z[at]
        return -np.sign(z) * np.maximum(np.abs(z) - self.l1, 0) / ((self.beta + np.sqrt(self.n[at])) / self.alpha + self.l2)

    def learn(self, at: np.ndarray, label: float) -> None:
        w, n = self.weights(at), self.n[at]
        slope = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
        self.z[at] += slope - (np.sqrt(n + slope * slope) - np.sqrt(n)) / self.alpha * w
        self.n[at] = n + slope * slope


BIAS = (1 << BITS) - 1  # a feature that every text has


def _train(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("doc_id")
    examples: list[np.ndarray] = []
    for piece in slices(pa.array(rows["text"], pa.string())):
        found = list(grams(piece))
        keys = np.unique(np.concatenate([r.astype(np.uint64) << np.uint64(BITS) | f for r, f in found]))
        cuts = np.searchsorted(keys, np.arange(1, piece.rows, dtype=np.uint64) << np.uint64(BITS))
        examples += [np.union1d(k & np.uint64(BIAS), [BIAS]).astype(np.int64) for k in np.split(keys, cuts)]
    labels, model, random = rows["toxic"].to_numpy(float), Ftrl(1 << BITS), np.random.default_rng(5)
    for _ in range(PASSES):
        for i in random.permutation(len(examples)):
            model.learn(examples[i], labels[i])
    weights = model.weights()
    kept = np.flatnonzero(weights)
    return pd.DataFrame({"feature": kept, "weight": weights[kept]})


def fit_toxicity(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> pd.DataFrame:
    """(feature, weight) of the features that matter.

    Learns from at most ``sample_rows`` labelled documents outside fold 0, those with the
    smallest hashes of their ids.  Tasks learn from SHARD_ROWS of them each; their
    weights are averaged.
    """
    usable = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").where(fold(F.col("doc_id")) != 0)
    sample = usable.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    sample = sample.persist()
    shards = max(1, -(-sample.count() // SHARD_ROWS))
    trained = (
        documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")  # bounded by sample_rows
        .groupBy(F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(shards)).alias("shard"))
        .applyInPandas(_train, "feature long, weight double")
        .groupBy("feature").agg((F.sum("weight") / shards).alias("weight")).toPandas()
    )
    sample.unpersist()
    return trained


def score_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of ``documents``.

    ``labels`` has ``doc_id`` and ``toxic`` (1 or 0).  The score is the chance of label 1,
    from the whole text alone.  A null or empty text scores as one without any telling
    word; without labels nothing can be told and every score is 0.
    """
    model = fit_toxicity(documents, labels)
    features, weights = model["feature"].to_numpy(np.int64), model["weight"].to_numpy(np.float32)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << BITS, np.float32)
        table[features] = weights
        for batch in batches:
            total = np.full(batch.num_rows, float(table[BIAS]))
            for piece in slices(batch.column(1)):
                telling = [(r.astype(np.uint64) << np.uint64(BITS) | f)[table[f] != 0] for r, f in grams(piece)]
                keys = np.unique(np.concatenate(telling))
                keys = keys[keys & np.uint64(BIAS) != BIAS]
                total[piece.first : piece.first + piece.rows] += np.bincount(
                    (keys >> np.uint64(BITS)).astype(np.int64), table[keys & np.uint64(BIAS)], minlength=piece.rows)
            chance = 1 / (1 + np.exp(-np.clip(total, -30, 30))) if len(features) else np.zeros(batch.num_rows)
            yield pa.record_batch([batch.column(0), pa.array(chance)], ["doc_id", "score"])

    rows = documents.select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(score, f"doc_id {kind}, score double").select(
        "doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
