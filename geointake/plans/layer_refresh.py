"""Bring a stored map layer up to date from a newer delivery and keep a list of what changed.

Each refresh writes a new version of the layer beside the old ones.  A version counts once Spark has marked it complete,
so a refresh that fails leaves readers with the version before it, and nothing is ever deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geointake.plans.layers import layer_rows
from geointake.sources.tables import table_exists


def layer_changes(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """One row per feature that differs: ``key``, change ('added', 'removed' or 'changed') and changed_columns.

    Null equals null and NaN equals NaN.  Repeated rows of a feature are taken as copies.
    """
    columns = [name for name in new.columns if name != key]
    packed = lambda rows, name: rows.dropDuplicates([key]).select(key, F.struct(F.lit(1).alias("_"), *columns).alias(name))
    both = packed(old, "old").join(packed(new, "new"), key, "full")
    differing = F.filter(
        F.array(*[F.when(~F.col(f"old.`{c}`").eqNullSafe(F.col(f"new.`{c}`")), F.lit(c)) for c in columns]),
        lambda name: name.isNotNull(),
    )
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    found = both.select(key, change.alias("change"), differing.alias("changed_columns"))
    return found.where((F.col("change") != "changed") | (F.size("changed_columns") > 0)).withColumn(
        "changed_columns", F.when(F.col("change") == "changed", F.col("changed_columns")).otherwise(F.array().cast("array<string>")))


class LayerVersions:
    """The versions of one layer under ``path``, and the changes that led to each."""

    def __init__(self, spark: SparkSession, path: str, key: str):
        self.spark, self.path, self.key = spark, path.rstrip("/"), key

    def latest(self) -> int | None:
        """The number of the last complete version."""
        number = None
        while table_exists(self.spark, f"{self._folder(0 if number is None else number + 1)}/_SUCCESS"):
            number = 0 if number is None else number + 1
        return number

    def _folder(self, number: int) -> str:
        return f"{self.path}/version={number}"

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self._folder(self.latest()))

    def changes(self, number: int | None = None) -> DataFrame:
        """What a version, by default the last, changed in the one before it."""
        return self.spark.read.parquet(f"{self.path}_changes/version={self.latest() if number is None else number}")

    def refresh(self, delivery: DataFrame) -> DataFrame:
        """Make the layer equal to ``delivery``; returns the changes.  The first delivery only loads it."""
        last = self.latest()
        number = 0 if last is None else last + 1
        stored = delivery.limit(0) if last is None else self.read()
        layer_changes(stored, delivery, self.key).write.mode("overwrite").parquet(f"{self.path}_changes/version={number}")
        layer_rows(delivery).write.mode("overwrite").parquet(self._folder(number))
        return self.changes(number)
