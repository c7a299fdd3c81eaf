"""The previous row of the same key in a global order, without one task per key.

A window ``PARTITION BY key ORDER BY ...`` puts a whole key in one task; a
key holding a third of all rows would make that task the job.  Here rows are
range-partitioned on (key, order), so a large key spans several ranges.
Inside a range a window finds each row's predecessor; the first row of a key
in a range takes the last row of the previous range when that range ends
with the same key.  The per-range last rows are one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geointake.session import ensure_checkpoint_dir

_PART = "_range_part"


def with_previous(
    df: DataFrame,
    key: str,
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    prefix: str = "prev_",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``prev_<c>`` for each value column and ``has_prev``.

    ``order_cols`` must order the rows of a key totally.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, key, *order_cols)
        .withColumn(_PART, F.spark_partition_id())
        .checkpoint(eager=True)
    )
    order_struct = F.struct(*[F.col(c) for c in order_cols])
    lasts = ranged.groupBy(_PART).agg(
        F.max_by(F.struct(F.col(key).alias("k"), *[F.col(c) for c in value_cols]),
                 F.struct(F.col(key), order_struct)).alias("last")
    ).collect()
    boundary = {r[_PART]: r["last"] for r in lasts}
    parts = sorted(boundary)
    carry_rows = []
    for i, p in enumerate(parts):
        if i == 0:
            continue
        prev = boundary[parts[i - 1]]
        carry_rows.append((p, prev["k"], *[prev[c] for c in value_cols]))
    w = Window.partitionBy(_PART, key).orderBy(*order_cols)
    local = ranged.withColumns(
        {f"{prefix}{c}": F.lag(c).over(w) for c in value_cols}
    ).withColumn("_first", F.row_number().over(w) == 1)
    if carry_rows:
        schema = ranged.select(
            F.col(_PART), F.col(key).alias("_carry_key"), *[F.col(c).alias(f"_carry_{c}") for c in value_cols]
        ).schema
        carry = spark.createDataFrame(carry_rows, schema)
        # One carry row per range partition: a bounded side, broadcast by design.
        local = local.join(F.broadcast(carry), _PART, "left")
    else:
        local = local.withColumn("_carry_key", F.lit(None).cast(df.schema[key].dataType))
        for c in value_cols:
            local = local.withColumn(f"_carry_{c}", F.lit(None).cast(df.schema[c].dataType))
    from_prev_range = F.col("_first") & F.col("_carry_key").eqNullSafe(F.col(key))
    result = local.withColumns(
        {f"{prefix}{c}": F.when(from_prev_range, F.col(f"_carry_{c}")).otherwise(F.col(f"{prefix}{c}"))
         for c in value_cols}
    ).withColumn("has_prev", ~F.col("_first") | from_prev_range)
    return result.drop(_PART, "_first", "_carry_key", *[f"_carry_{c}" for c in value_cols])
