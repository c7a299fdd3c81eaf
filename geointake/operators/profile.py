"""Profile the columns of a table: rows, nulls and exact numbers of different values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def column_profile(table: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per column: column_name, row_count, nulls and distinct_values.

    Values are counted before they are shuffled, so a value on most rows costs one row per task.
    Floating-point NaN is one value and 0 equals -0.  A table without rows has zeros.
    """
    columns = list(columns or table.columns)
    floating = {name for name, kind in table.dtypes if kind in ("double", "float")}
    values = [
        F.struct(F.lit(name).alias("column_name"),
                 (F.col(name) + F.lit(0.0) if name in floating else F.col(name)).cast("string").alias("value"))
        for name in columns
    ]
    counted = table.select(F.inline(F.array(*values))).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    found = counted.groupBy("column_name").agg(
        F.sum("n").alias("row_count"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        F.count("value").alias("distinct_values"),
    )
    wanted = table.sparkSession.createDataFrame([(name,) for name in columns], "column_name string")
    return wanted.join(found, "column_name", "left").fillna(0)
