"""Mix documents so that domains reach target shares of the words.

Documents belong to domains softly: a classifier learned from a labelled table gives each
a chance for every domain.  Projected-gradient least squares then finds how often
each document should be read, so that the expected words of every domain match its target.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from geointake.llm.kernel_ridge import KernelRidge, fit_kernel_ridge
from geointake.llm.statistics import text_statistics, with_statistics
from geointake.session import new_work_dir
from geointake.sources.tables import read_table

CELL_TASKS = 8
STEPS = 32  # chances are rounded to this fraction, so documents fall into a bounded number of cells
TOLERANCE = 0.001
MAX_ROUNDS = 60
MAX_RATE = 4.0  # how often a text may be read, where the caller sets no other bound
FAINT = 0.1  # chances below this are noise of the regression

# Shares of the words in the training mix, by language; "rough" is text labelled as poor.
TARGETS = {"en": 0.56, "de": 0.155, "fr": 0.155, "es": 0.12, "rough": 0.01}
EPOCHS = 1.25  # words in the mix, as a multiple of those in the documents


@dataclass
class Mixer:
    """The fitted mix: a document's rate follows from its text alone."""

    domains: list[str]
    model: KernelRidge | None
    max_rate: float = MAX_RATE
    gradients: list[np.ndarray] = field(default_factory=list)
    reached: dict[str, float] = field(default_factory=dict)  # expected share of each domain in the mix

    def cells(self, statistics: np.ndarray) -> np.ndarray:
        """Chances for the domains in whole STEPS."""
        chances = self.model.predict(statistics.astype(float))
        chances[chances < FAINT] = 0
        return np.round(chances / np.maximum(chances.sum(1, keepdims=True), 1e-9) * STEPS).astype(np.int32)

    def rates(self, cells: np.ndarray) -> np.ndarray:
        """Replay the gradient steps; each is projected back to rates from 0 to ``max_rate``."""
        chances = cells / np.maximum(cells.sum(1, keepdims=True), 1)
        rate = np.ones(len(cells))
        for gradient in self.gradients:
            rate = np.clip(rate - chances @ gradient, 0, self.max_rate)
        return rate


def fit_mix(documents: DataFrame, labelled: DataFrame, targets: Mapping[str, float], epochs: float = 1.0, max_rate: float = MAX_RATE) -> Mixer:
    """Learn domains from ``labelled`` (doc_id, domain) and the steps that lead to ``targets``.

    Targets of domains without labelled documents are spread over the others.  Without any
    labels or words every rate is 1.  Targets out of reach are approached as far as rates up to
    ``max_rate`` allow; ``reached`` of the result tells how far.  A target of 0 leaves a domain out.  Each round sums over cells of documents with equal
    chances, in Spark; their number is set by STEPS and the domains, not by the corpus.
    """
    spark = documents.sparkSession
    path = f"{new_work_dir(spark, 'mixing')}/statistics"
    with_statistics(documents).write.parquet(path)
    measured = spark.read.parquet(path)
    known = measured.join(
        labelled.where(F.col("domain").isin(*targets)).groupBy("doc_id").agg(F.min("domain").alias("domain")), "doc_id")
    domains = sorted(r["domain"] for r in known.select("domain").distinct().collect())  # at most one for each target
    if not domains:
        return Mixer([], None, max_rate)
    one_hot = F.array(*[(F.col("domain") == d).cast("double") for d in domains])
    mixer = Mixer(domains, fit_kernel_ridge(known.select(F.col("statistics").alias("x"), one_hot.alias("targets"))), max_rate)

    def to_cells(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                yield pd.DataFrame({"cell": list(mixer.cells(np.stack(frame["statistics"]))), "words": frame["words"]})

    cells = measured.select("words", "statistics").mapInPandas(to_cells, "cell array<int>, words long").groupBy("cell").agg(
        F.sum("words").cast("double").alias("words")).coalesce(CELL_TASKS).persist()
    shares = np.array([targets[d] for d in domains])
    wanted = shares / shares.sum() * epochs * (cells.agg(F.sum("words")).first()[0] or 0)

    def sums(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                cell = np.stack(frame["cell"])
                chance = cell / np.maximum(cell.sum(1, keepdims=True), 1)
                words = frame["words"].to_numpy()
                yield pd.DataFrame({"at": np.arange(len(domains) * (len(domains) + 1)), "value": np.r_[
                    (words * mixer.rates(cell)) @ chance, ((chance * words[:, None]).T @ chance).ravel()]})

    before = np.inf
    for _ in range(MAX_ROUNDS if wanted.any() else 0):
        # A few numbers from each of CELL_TASKS tasks.
        value = cells.mapInPandas(sums, "at int, value double").toPandas().groupby("at")["value"].sum().to_numpy()
        off, gram = value[: len(domains)] - wanted, value[len(domains) :].reshape(len(domains), -1)
        mixer.reached = dict(zip(domains, (off + wanted) / max((off + wanted).sum(), 1e-9)))
        worst = np.abs(off).max() / wanted.sum()
        if worst <= TOLERANCE or worst > 0.99 * before:  # reached, or as near as the bounds allow
            break
        before = worst
        # The documents' own second moments scale the step, so few rounds are needed.
        mixer.gradients.append(np.linalg.solve(gram + 1e-6 * np.trace(gram) * np.eye(len(domains)), off))
    cells.unpersist()
    return mixer


def with_rates(documents: DataFrame, mixer: Mixer) -> DataFrame:
    """``documents`` with ``words``, ``rate`` and ``copies`` after its own columns (which lose these names).

    ``rate`` is how often the document should be read on average, ``copies`` a whole number
    with that mean, drawn from a hash of ``doc_id``, so reruns agree.  Null and
    empty texts have no words and a rate like any other.
    """
    rows = documents.drop("words", "rate", "copies")
    names = [*rows.columns, "words", "rate"]
    at = names.index("text")

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            statistics, words = text_statistics(batch.column(at))
            rates = mixer.rates(mixer.cells(statistics)) if mixer.model else np.ones(batch.num_rows)
            yield pa.record_batch([*batch.columns, pa.array(words), pa.array(rates)], names)

    schema = StructType([*rows.schema.fields, StructField("words", LongType()), StructField("rate", DoubleType())])
    draw = F.pmod(F.xxhash64("doc_id", F.lit("copies")), F.lit(1 << 30)) / F.lit(1 << 30)
    return rows.mapInArrow(rate, schema).withColumn("copies", F.floor(F.col("rate") + draw).cast("int"))


def language_domains(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, domain) of labelled documents: the language of good ones, ``rough`` for poor ones."""
    return documents.select("doc_id", "lang").join(labels.where("quality IS NOT NULL").select("doc_id", "quality"), "doc_id").select(
        "doc_id", F.when(F.col("quality") == 0, "rough").otherwise(F.col("lang")).alias("domain"))


def document_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    documents = read_table(spark, data_dir, "documents")
    labelled = language_domains(documents, read_table(spark, data_dir, "labels"))
    mixer = fit_mix(documents, labelled, TARGETS, EPOCHS)
    return with_rates(documents.select("doc_id", "text"), mixer).drop("text")
