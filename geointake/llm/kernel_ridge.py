"""Ridge regression on random Fourier features, fitted from partition sums.

Cosines of random projections approximate a Gaussian kernel, so a linear fit on
them is a smooth nonlinear fit on the inputs.  Every partition sums its share of
the normal equations; Spark adds the sums; only one matrix whose size is set by
the number of features, not by the data, reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class KernelRidge:
    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray  # (features + 1, targets), or one row if there was nothing to learn from

    def features(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((x - self.mean) * self.scale, -8, 8)
        waves = np.cos(z @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.column_stack([waves, np.ones(len(x))])

    def predict(self, x: np.ndarray) -> np.ndarray:
        if len(self.weights) == 1:
            return np.repeat(self.weights, len(x), axis=0)
        return self.features(x) @ self.weights


def fit_kernel_ridge(
    rows: DataFrame, features: int = 256, width: float = 1.0, penalty: float = 1e-3, seed: int = 7
) -> KernelRidge:
    """Fit ``targets`` (array<double>) on ``x`` (array<float>).

    ``width`` scales the kernel: 1 means that points one standard deviation apart in
    every input are barely alike.  ``penalty`` is per row.  With no rows, every
    prediction is 0.5.
    """
    summary = rows.select(array_to_vector(F.col("x").cast("array<double>")).alias("x")).groupBy(F.lit(1)).agg(
        Summarizer.metrics("mean", "std", "count").summary(F.col("x")).alias("s")).first()
    if not summary:
        return KernelRidge(*[np.zeros(0)] * 4, np.array([[0.5]]))
    summary = summary["s"]
    mean, std = summary["mean"].toArray(), summary["std"].toArray()
    random = np.random.default_rng(seed)
    inputs = len(mean)
    blank = KernelRidge(
        mean, np.where(std > 1e-9, 1 / np.maximum(std, 1e-9), 0),
        random.normal(size=(inputs, features)) / (width * np.sqrt(inputs)), random.uniform(0, 2 * np.pi, features), np.zeros((1, 1)),
    )

    def sums(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0.0
        for frame in frames:
            for at in range(0, len(frame), 4096):
                some = frame.iloc[at : at + 4096]
                phi = blank.features(np.stack(some["x"]).astype(float))
                total = total + phi.T @ np.column_stack([phi, np.stack(some["targets"]).astype(float)])
        if not np.isscalar(total):
            yield pd.DataFrame({"i": np.arange(len(total)), "sums": list(total)})

    added = (
        rows.select("x", "targets").mapInPandas(sums, "i int, sums array<double>")
        .groupBy("i").agg(Summarizer.sum(array_to_vector("sums")).alias("sums")).collect()
    )
    table = np.stack([r["sums"].toArray() for r in sorted(added, key=lambda r: r["i"])])
    left, right = table[:, : features + 1], table[:, features + 1 :]
    keep = np.eye(features + 1) * penalty * summary["count"]
    keep[-1, -1] = 1e-9
    return KernelRidge(blank.mean, blank.scale, blank.directions, blank.phases, np.linalg.solve(left + keep, right))
