"""Quality scores of documents from their surface statistics."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geointake.llm.kernel_ridge import fit_kernel_ridge
from geointake.llm.statistics import SURFACE, with_statistics
from geointake.session import new_work_dir
from geointake.sources.tables import read_table

REJECT_BELOW = 0.3
STEPS = 1000  # scores are rounded to so many steps before calibration


def fold(doc_id: Column) -> Column:
    """0 to 4 by the id's checksum; fold 0 is held out of all learning."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5


def score_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of ``documents``.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad).  The ridge fit learns
    from folds 2 to 4, the isotonic calibration from fold 1, so that it corrects
    scores of texts the fit hasn't seen; fold 0 is held out.  The score is the
    chance of label 1.  Only the text enters it.  Null and empty texts have a
    score too, that of an empty text.  Without labels all scores are equal.
    """
    spark = documents.sparkSession
    path = f"{new_work_dir(spark, 'quality')}/statistics"
    with_statistics(documents).write.parquet(path)
    measured = spark.read.parquet(path).select("doc_id", F.slice("statistics", 1, SURFACE).alias("x"))
    labelled = measured.join(
        labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("quality").alias("quality")), "doc_id"
    ).withColumns({"fold": fold(F.col("doc_id")), "targets": F.array(F.col("quality").cast("double"))})
    model = fit_kernel_ridge(labelled.where("fold > 1"))

    @F.pandas_udf("double")
    def raw_score(x: pd.Series) -> pd.Series:
        return pd.Series(model.predict(np.stack(x).astype(float))[:, 0] if len(x) else [], dtype=float)

    step = F.round(F.least(F.greatest(raw_score("x"), F.lit(-0.5)), F.lit(1.5)) * STEPS) / STEPS
    # At most 2 * STEPS + 1 weighted points, however many rows are labelled.
    points = labelled.where("fold = 1").withColumn("raw", step).groupBy("raw").agg(
        F.avg("quality").alias("label"), F.count(F.lit(1)).cast("double").alias("weight")
    ).select(array_to_vector(F.array("raw")).alias("features"), "label", "weight").persist()
    if points.isEmpty():
        bounds, levels = np.array([0.0, 1.0]), np.array([0.0, 1.0])
    else:
        fitted = IsotonicRegression(weightCol="weight").fit(points)
        bounds, levels = fitted.boundaries.toArray(), fitted.predictions.toArray()
    points.unpersist()

    def calibrated(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            raw = model.predict(np.stack(frame.pop("x")).astype(float))[:, 0] if len(frame) else np.zeros(0)
            # A trace of the raw score keeps the order within a level of the calibration.
            frame["score"] = 0.98 * np.interp(raw, bounds, levels) + 0.02 / (1 + np.exp(-4 * (raw - 0.5)))
            yield frame

    kind = measured.schema["doc_id"].dataType.simpleString()
    return measured.mapInPandas(calibrated, f"doc_id {kind}, score double").select(
        "doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), "score",
        (F.col("score") >= REJECT_BELOW).cast("int").alias("predicted"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
