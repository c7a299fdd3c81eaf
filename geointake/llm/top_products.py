"""Exact search for the vectors with the largest inner products.

Vectors are grouped by length into blocks, longest first, and the queries into blocks
too.  What a query already reaches among the longest vectors of all turns into a
cosine that a block's vectors would have to exceed.  Blocks where this is above 1 are never
read for the query; where it is high, a few strong coordinates rule out most vectors; all
that remain are multiplied out exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geointake.session import new_work_dir
from geointake.sources.tables import read_table

BLOCK_ROWS = 4096
PROBES = 4096  # longest vectors that give every query its first threshold
STEEP = 0.5  # local cosine from which coordinates are tried first
SCALE = 1024
QUERY_EVERY = 100

PACKED = "block long, size int, longest double, ids array<long>, vectors binary, floors array<double>"


def whole_numbers(vector: Column, scale: int) -> Column:
    """floor(scale * x) for every component; null if the vector or a component is null or not finite."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(sound, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(row) -> np.ndarray:
    return np.frombuffer(row.vectors, np.int64).reshape(len(row.ids), -1)


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows; in floating point where its 53 bits suffice."""
    largest = float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * max(left.shape[1], 1)
    if largest < 2**53:
        return (left.astype(float) @ right.T.astype(float)).astype(np.int64)
    return left @ right.T


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors.astype(float) ** 2).sum(1)) * (1 + 1e-12)


def _pack(vectors: DataFrame, k: int, probes: list | None) -> DataFrame:
    """Blocks of vectors of one dimension and similar length; for queries also their first thresholds."""
    by_size: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for size in {len(p["v"]) for p in probes or ()}:
        some = [p for p in probes if len(p["v"]) == size]
        by_size[size] = np.array([p["id"] for p in some]), np.array([p["v"] for p in some], np.int64).reshape(len(some), size)

    def floors(ids: np.ndarray, matrix: np.ndarray) -> list[float]:
        """The k-th best product of each query with the probes."""
        if probes is None:
            return []
        others, probe = by_size.get(matrix.shape[1], (np.zeros(0, np.int64), np.zeros((0, matrix.shape[1]), np.int64)))
        scores = inner_products(matrix, probe).astype(float)
        scores[ids[:, None] == others[None, :]] = -np.inf
        return (np.partition(scores, -k, axis=1)[:, -k] if scores.shape[1] >= k else np.full(len(ids), -np.inf)).tolist()

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId() << 32
        for frame in frames:
            for size, same in frame.groupby(frame["v"].map(len)):
                for at in range(0, len(same), BLOCK_ROWS):
                    part = same.iloc[at : at + BLOCK_ROWS]
                    matrix, ids = np.array(list(part["v"]), np.int64).reshape(len(part), size), part["id"].to_numpy()
                    number += 1
                    yield pd.DataFrame([{
                        "block": number, "size": size, "longest": _lengths(matrix).max(), "ids": ids,
                        "vectors": matrix.tobytes(), "floors": floors(ids, matrix)}])

    return vectors.repartitionByRange(F.size("v"), F.desc("length"), "id").sortWithinPartitions(
        F.size("v"), F.desc("length")).select("id", "v").mapInPandas(pack, PACKED)


def _candidates(query: np.ndarray, floor: np.ndarray, block: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, vector, product) of all pairs that reach the query's floor."""
    lengths, others = _lengths(query), _lengths(block)
    needed = floor / np.maximum(lengths * others.max(), 1e-300)  # the local cosine
    if len(query) and np.median(needed) > STEEP:
        strong = np.argsort(-(query.astype(float) ** 2).sum(0))[: max(1, query.shape[1] // 4)]
        weak = np.setdiff1d(np.arange(query.shape[1]), strong)
        bound = inner_products(query[:, strong], block[:, strong]) + np.outer(_lengths(query[:, weak]), _lengths(block[:, weak]))
        q, c = np.nonzero(bound >= floor[:, None] - 1)
        if len(q) < 0.05 * bound.size:
            score = np.concatenate([np.zeros(0, np.int64), *(
                np.einsum("ij,ij->i", query[q[i : i + 65536]], block[c[i : i + 65536]]) for i in range(0, len(q), 65536))])
            reached = score >= floor[q]
            return q[reached], c[reached], score[reached]
    scores = inner_products(query, block)
    q, c = np.nonzero(scores >= floor[:, None])
    return q, c, scores[q, c]


def top_products(queries: DataFrame, vectors: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` vectors with the largest inner products for each query.

    Both tables have ``id`` (long) and ``v`` (array<long>).  A query never finds its own id.  Ties
    go to the smaller id; a query with fewer than ``k`` other vectors gets them all.  Null ids and
    vectors take no part, repeated rows count once, and only vectors of equal dimension are
    compared.  Scores are exact as long as they fit a long.
    """
    path = new_work_dir(vectors.sparkSession, "top_products")

    def measured(rows: DataFrame) -> DataFrame:
        return rows.where("id IS NOT NULL AND v IS NOT NULL").select("id", "v").distinct().withColumn(
            "length", F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x)))

    usable = measured(vectors)
    probes = usable.orderBy(F.desc("length"), "id").limit(PROBES).select("id", "v").collect()
    _pack(usable, k, None).write.parquet(f"{path}/vectors")
    _pack(measured(queries), k, probes).write.parquet(f"{path}/queries")
    blocks = vectors.sparkSession.read.parquet(f"{path}/vectors")
    asked = vectors.sparkSession.read.parquet(f"{path}/queries")

    # Which blocks of queries have to read which blocks of vectors, decided on one short row each.
    reach = F.forall("floors", lambda floor: floor > F.col("q_longest") * F.col("longest"))
    pairs = (
        asked.select(F.col("block").alias("q_block"), "size", F.col("longest").alias("q_longest"), "floors")
        .join(blocks.select("block", "size", "longest"), "size").where(~reach).select("q_block", "block")
    )
    work = pairs.join(blocks.select("block", "ids", "vectors"), "block").join(
        asked.select(F.col("block").alias("q_block"), F.col("ids").alias("q_ids"), F.col("vectors").alias("q_vectors"), "floors"), "q_block")

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                ids, q_ids = np.asarray(row.ids), np.asarray(row.q_ids)
                query = np.frombuffer(row.q_vectors, np.int64).reshape(len(q_ids), -1)
                q, c, score = _candidates(query, np.asarray(row.floors, float), _matrix(row))
                other = q_ids[q] != ids[c]
                q, c, score = q[other], c[other], score[other]
                order = np.lexsort((ids[c], -score, q))
                q, c, score = q[order], c[order], score[order]
                best = np.arange(len(q)) - np.searchsorted(q, q) < k
                yield pd.DataFrame({"query_id": q_ids[q[best]], "vec_id": ids[c[best]], "score": score[best]})

    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return work.select("ids", "vectors", "q_ids", "q_vectors", "floors").mapInPandas(
        search, "query_id long, vec_id long, score long"
    ).withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best partners of every hundredth embedding among all embeddings."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        F.col("vec_id").alias("id"), whole_numbers(F.col("embedding"), SCALE).alias("v"))
    return top_products(vectors.where(F.col("id") % QUERY_EVERY == 0), vectors)
