"""Connected components of an edge list, by contraction with DataFrame joins.

Each round every node moves to the neighbour that comes first in a random order, or stays, and then on to where
that one went.  Edges follow their ends; those within one
place vanish.  What remains shrinks by a constant factor a round, so wide
meshes and long chains settle in a logarithmic number of rounds, and all rounds together
shuffle little more than the first.  An order serves two rounds: the first moves the centre of a star to the first of
its neighbours, the second all others after it.  Edges are checkpointed each round so the lineage stays short.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geointake.session import ensure_checkpoint_dir

log = logging.getLogger(__name__)


def _distinct_links(edges: DataFrame) -> DataFrame:
    """Each edge between two different nodes once, whatever its direction."""
    return edges.where(F.col("src") != F.col("dst")).select(
        F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct().checkpoint(eager=True)


def _moves(links: DataFrame, order: int) -> DataFrame:
    """(v, head): where each node that has an edge moves to, a node of its own component."""
    place = lambda c: F.xxhash64(F.lit(order), c)
    ends = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    first = ends.groupBy("src").agg(F.min_by("dst", place("dst")).alias("dst"))
    step = first.select(
        F.col("src").alias("v"), F.when(place("dst") < place("src"), F.col("dst")).otherwise(F.col("src")).alias("head")
    ).checkpoint(eager=True)
    return step.join(step.toDF("head", "next"), "head").select("v", F.col("next").alias("head")).checkpoint(eager=True)


def connected_components(
    nodes: DataFrame, edges: DataFrame, node: str = "id", max_rounds: int = 200
) -> DataFrame:
    """Label every node with the smallest node id of its component.

    ``nodes`` has column ``node``; ``edges`` has ``src`` and ``dst`` (either
    direction is enough).  Returns (node, component, component_size).
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    links = _distinct_links(edges)
    rounds: list[DataFrame] = []
    while not links.isEmpty():
        if len(rounds) == max_rounds:
            raise RuntimeError(f"components did not settle in {max_rounds} rounds")
        moved = _moves(links, len(rounds) // 2)
        rounds.append(moved)
        links = _distinct_links(links.join(moved.toDF("src", "a"), "src").join(moved.toDF("dst", "b"), "dst").select(
            F.col("a").alias("src"), F.col("b").alias("dst")))
    log.info("components settled after %d rounds", len(rounds))

    # From the last round, which moved few nodes, back to the first: where each node ended.
    ended = nodes.select(F.col(node).alias("v")).limit(0).withColumn("head", F.col("v"))
    for moved in reversed(rounds):
        ended = moved.join(ended.toDF("head", "end"), "head", "left").select("v", F.coalesce("end", "head").alias("head"))
    labels = nodes.select(F.col(node).alias("v")).where(F.col("v").isNotNull()).distinct().join(ended, "v", "left").select(
        "v", F.coalesce("head", "v").alias("head")).checkpoint(eager=True)
    found = labels.groupBy("head").agg(F.min("v").alias("component"), F.count(F.lit(1)).alias("component_size"))
    return labels.join(found, "head").select(F.col("v").alias(node), "component", "component_size")
