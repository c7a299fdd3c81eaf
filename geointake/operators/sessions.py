"""Join moments of a key into episodes: a gap of a given length starts a new one.

Moments are first summed up per calendar day.  Within a day no gap can reach 24 hours, so for gaps
of a day or more the days decide everything.  A key then has one row a day, however many moments it has, and days can
be counted apart and merged in any order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY = "day"


def day_summary(moment: str) -> list[Column]:
    """Aggregates of one key and day: first and last moment and their number."""
    return [F.min(moment).alias("first"), F.max(moment).alias("last"), F.count(moment).alias("n")]


def episodes(days: DataFrame, key: str, gap_days: int = 1) -> DataFrame:
    """One row per episode: key, started_at, last_at and n.

    ``days`` has one row per key and ``day`` with the columns of :func:`day_summary`.  A moment
    ``gap_days`` times 24 hours or more after the one before it starts a new episode.
    """
    if gap_days < 1:
        raise ValueError("a gap is at least one day")
    order = Window.partitionBy(key).orderBy(DAY)
    gap = F.make_dt_interval(F.lit(gap_days))
    begins = F.coalesce(F.col("first") - F.lag("last").over(order) >= gap, F.lit(True))
    numbered = days.withColumn("begins", begins).withColumn("episode", F.count_if("begins").over(order))
    return numbered.groupBy(key, "episode").agg(
        F.min("first").alias("started_at"), F.max("last").alias("last_at"), F.sum("n").alias("n")
    ).drop("episode")
