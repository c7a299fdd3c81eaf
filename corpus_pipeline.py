"""Turn raw documents into a training mix, stage by stage.

Each stage takes what the one before kept, and its result is stored before the
next begins, so a failed run can go on from the last stored stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geointake.llm import decontamination, mixing, near_duplicates, pseudonyms, quality
from geointake.session import new_work_dir
from geointake.sources.tables import read_table


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a number of their own in each row, and that column's name.

    They are stored with it, so that all later reads agree.  Decisions by number also reach rows whose ``doc_id`` is null or repeated.
    """
    name = "row_number"
    while name in map(str.lower, docs.columns):
        name += "_"
    path = f"{new_work_dir(docs.sparkSession, 'numbered')}/documents"
    docs.withColumn(name, F.monotonically_increasing_id()).write.parquet(path)
    return docs.sparkSession.read.parquet(path), name


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Without the rows whose text the quality classifier rejects.

    Labels of the held-out fold are not learned from.  Without labels nothing is rejected.
    """
    rows, number = numbered(docs)
    labels = read_table(spark, data_dir, "labels").where(quality.fold(F.col("doc_id")) != 0).select("doc_id", "quality")
    known = rows.select("doc_id", number).join(labels, "doc_id").select(F.col(number).alias("doc_id"), "quality")
    if known.where("quality IS NOT NULL").isEmpty():
        return rows.select(docs.columns)
    scores = quality.score_quality(rows.select(F.col(number).alias("doc_id"), "text"), known)
    rejected = scores.where("predicted = 0").select(F.col("doc_id").alias(number))
    return rows.join(rejected, number, "left_anti").select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each class of near duplicates; of repeated rows one stays."""
    rows, number = numbered(docs)
    classes = near_duplicates.near_duplicate_classes(rows.select(F.col(number).alias("doc_id"), "text"))
    copies = classes.where("doc_id != class_id").select(F.col("doc_id").alias(number))
    return rows.join(copies, number, "left_anti").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Without the rows whose text holds a benchmark passage; null and empty texts hold none."""
    return decontamination.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every row, with pseudonyms for personal data; nulls stay null."""
    return pseudonyms.pseudonymize(docs, pseudonyms.pseudonym_key(spark))


def mixed_to_targets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document as often as the mix reads it; ``copy`` counts its appearances from 1.

    Rough text has no target of its own here: an earlier stage has removed it.
    """
    labelled = mixing.language_domains(docs, read_table(spark, data_dir, "labels"))
    languages = {domain: share for domain, share in mixing.TARGETS.items() if domain != "rough"}
    rated = mixing.with_rates(docs, mixing.fit_mix(docs, labelled, languages, mixing.EPOCHS))
    return rated.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).drop("copies")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("good_quality", good_quality),
    ("without_near_duplicates", without_near_duplicates),
    ("without_benchmarks", without_benchmarks),
    ("without_personal_data", without_personal_data),
    ("mixed_to_targets", mixed_to_targets),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read_table(spark, data_dir, "documents")
    folder = new_work_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
