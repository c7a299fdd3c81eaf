"""Mine hard negatives: vectors of other labels that score close to an anchor's positives, but not too close.

Vectors are stored in blocks of one label, with the mean and deviation of each segment of their
components.  Two segments' inner product lies within the product of their means, plus or minus the product of their
deviations, times their length.  These bounds rule out blocks, then single vectors, on ever finer segments;
what remains is multiplied out exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geointake.llm.top_products import inner_products, whole_numbers
from geointake.session import new_work_dir
from geointake.sources.tables import read_table

BLOCK_ROWS = 2048
SEGMENTS = (1, 4, 16)  # per vector, from coarse to fine
PROBES = 2048  # vectors that give every anchor a first lower limit
POSITIVES = 5
NEGATIVES = 10
FROM_PERCENT, TO_PERCENT = 30, 90  # of the positive's score
SCALE = 256
ANCHOR_EVERY = 100
RELABEL_EVERY, LABELS = 7, 10

PACKED = (
    "block long, label int, size int, ids array<long>, vectors binary, summaries binary, low_mean double, high_mean double, "
    "deviation double, positives array<array<long>>, scores array<array<long>>, floors array<array<long>>, lowest long, highest long"
)


def _edges(size: int, parts: int) -> np.ndarray:
    """Where the segments of a vector begin, and the end; short vectors have fewer of them."""
    return np.unique(np.linspace(0, size, parts + 1).astype(int))


def summarize(matrix: np.ndarray) -> np.ndarray:
    """Means, then deviations, of the segments of each row, for every entry of SEGMENTS; times the root of their length."""
    found = []
    for parts in SEGMENTS:
        edges = _edges(matrix.shape[1], parts)
        starts, root = edges[:-1], np.sqrt(np.diff(edges))
        if not len(starts):
            found.append(np.zeros((2, len(matrix), 0)))
            continue
        values = matrix.astype(float)
        means = np.add.reduceat(values, starts, axis=1) / root
        rest = values - np.repeat(means / root, np.diff(edges), axis=1)
        found.append(np.stack([means, np.sqrt(np.add.reduceat(rest**2, starts, axis=1))]))
    return np.concatenate(found, axis=2)


def score_bounds(left: np.ndarray, right: np.ndarray, size: int, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Between what limits the inner products of all rows of two blocks lie, by their segments of one level.  ``size`` is the vectors' dimension."""
    ends = list(accumulate((len(_edges(size, parts)) - 1 for parts in SEGMENTS), initial=0))
    part = slice(ends[level], ends[level + 1])
    middle = left[0][:, part] @ right[0][:, part].T
    spread = left[1][:, part] @ right[1][:, part].T
    slack = 1e-9 * (np.abs(middle) + spread) + 1e-6
    return middle - spread - slack, middle + spread + slack


def _summaries(data: bytes, rows: int) -> np.ndarray:
    return np.frombuffer(data).reshape(2, rows, -1)


def _matrix(data: bytes, rows: int) -> np.ndarray:
    return np.frombuffer(data, np.int64).reshape(rows, -1)


def _windows(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and the greatest score of a negative for each positive's score."""
    return -(-FROM_PERCENT * scores // 100), TO_PERCENT * scores // 100


def _best_in_windows(products: np.ndarray, low: np.ndarray, high: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """(row, window, place, column) of the k largest products in each window of each row, earlier columns first among equals."""
    order = np.argsort(-products, axis=1, kind="stable")
    ranked = np.take_along_axis(products, order, axis=1)
    start = np.stack([(products > high[:, j, None]).sum(1) for j in range(low.shape[1])], 1)
    rank = start[:, :, None] + np.arange(k)
    row, window, place = np.nonzero(rank < products.shape[1])
    at = rank[row, window, place]
    fits = ranked[row, at] >= low[row, window]
    row, window, place, at = row[fits], window[fits], place[fits], at[fits]
    return row, window, place, order[row, at]


def _pack(rows: DataFrame, probes: list | None = None, k: int = 0) -> DataFrame:
    """Blocks of vectors of one label and dimension; anchors bring their positives and get first lower limits from the probes."""
    known = {}
    for size in {len(p["v"]) for p in probes or ()}:
        some = [p for p in probes if len(p["v"]) == size]
        known[size] = np.array([p["label"] for p in some]), np.array([p["v"] for p in some], np.int64).reshape(len(some), size)

    def floors(label: int, matrix: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """The k-th best product with the probes in each window, or the window's lower end."""
        low, high = _windows(scores)
        labels, vectors = known.get(matrix.shape[1], (np.zeros(0), np.zeros((0, matrix.shape[1]), np.int64)))
        products = inner_products(matrix, vectors[labels != label])
        if products.shape[1] >= k:
            row, window, place, column = _best_in_windows(products, low, high, k)
            last = place == k - 1
            low[row[last], window[last]] = products[row[last], column[last]]
        return low

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId() << 32
        for frame in frames:
            for (label, size), same in frame.groupby([frame["label"], frame["v"].map(len)]):
                for at in range(0, len(same), BLOCK_ROWS):
                    part = same.iloc[at : at + BLOCK_ROWS]
                    matrix = np.array(list(part["v"]), np.int64).reshape(len(part), size)
                    summary = summarize(matrix)
                    means = summary[0][:, 0] if size else np.zeros(len(part))
                    number += 1
                    row = {
                        "block": number, "label": label, "size": size, "ids": part["id"].to_numpy(), "vectors": matrix.tobytes(), "summaries": summary.tobytes(),
                        "low_mean": means.min(), "high_mean": means.max(), "deviation": summary[1][:, 0].max() if size else 0.0,
                        "positives": [], "scores": [], "floors": [], "lowest": 0, "highest": 0}
                    if "scores" in part:
                        width = max(map(len, part["scores"]))
                        # Anchors with fewer positives get windows that nothing fits.
                        scores = np.array([[*s, *[-100] * (width - len(s))] for s in part["scores"]], np.int64)
                        low = floors(label, matrix, scores)
                        row |= {"positives": [[*p, *[0] * (width - len(p))] for p in part["positives"]], "scores": scores.tolist(), "floors": low.tolist(),
                                "lowest": low.min(), "highest": _windows(scores)[1].max()}
                    yield pd.DataFrame([row])

    keys = ["label", F.size("v"), "id"]
    return rows.repartitionByRange(*keys).sortWithinPartitions(*keys).mapInPandas(pack, PACKED)


def _within_reach(anchors: DataFrame, blocks: DataFrame, on, known_range: bool) -> DataFrame:
    """Each block of anchors beside each block of vectors that may hold a fitting score."""
    short = ["block", "label", "size", "low_mean", "high_mean", "deviation", "lowest", "highest"]
    a, b = anchors.select(short).alias("a"), blocks.select(short).alias("b")
    pairs = a.join(b, (F.col("a.size") == F.col("b.size")) & on(F.col("a.label"), F.col("b.label")))
    if known_range:
        corners = [F.col(f"a.{x}") * F.col(f"b.{y}") for x in ("low_mean", "high_mean") for y in ("low_mean", "high_mean")]
        spread = F.col("a.deviation") * F.col("b.deviation") * (1 + 1e-9) + 1
        pairs = pairs.where((F.greatest(*corners) + spread >= F.col("a.lowest")) & (F.least(*corners) - spread <= F.col("a.highest")))
    pairs = pairs.select(F.col("a.block").alias("anchors"), F.col("b.block").alias("block"))
    asked = anchors.select(F.col("block").alias("anchors"), *(F.col(c).alias(f"a_{c}") for c in ("ids", "vectors", "summaries", "positives", "scores", "floors")))
    return pairs.join(blocks.select("block", "ids", "vectors", "summaries"), "block").join(asked, "anchors").drop("block", "anchors")


def _find_positives(frames: Iterator[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for row in frame.itertuples():
            ids, a_ids = np.asarray(row.ids), np.asarray(row.a_ids)
            products = inner_products(_matrix(row.a_vectors, len(a_ids)), _matrix(row.vectors, len(ids)))
            best = np.argsort(-products, axis=1, kind="stable")[:, : k + 1]  # one more, as the anchor itself may be among them
            a = np.repeat(np.arange(len(a_ids)), best.shape[1])
            found = pd.DataFrame({"anchor_id": a_ids[a], "positive_id": ids[best.ravel()], "score": products[a, best.ravel()]})
            yield found[found["anchor_id"] != found["positive_id"]]


def _find_negatives(frames: Iterator[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for row in frame.itertuples():
            ids, a_ids = np.asarray(row.ids), np.asarray(row.a_ids)
            low, scores = np.array(list(row.a_floors), np.int64), np.array(list(row.a_scores), np.int64)
            high = _windows(scores)[1]
            left, right = _summaries(row.a_summaries, len(a_ids)), _summaries(row.summaries, len(ids))
            anchors, vectors = _matrix(row.a_vectors, len(a_ids)), _matrix(row.vectors, len(ids))
            for level in range(len(SEGMENTS)):
                least, most = score_bounds(left, right, vectors.shape[1], level)
                maybe = ((most >= low.min(1)[:, None]) & (least <= high.max(1)[:, None])).any(0)
                ids, right, vectors = ids[maybe], right[:, maybe], vectors[maybe]
            products = inner_products(anchors, vectors)
            a, j, _, c = _best_in_windows(products, low, high, k)
            if len(a):
                positives = np.array(list(row.a_positives), np.int64)
                yield pd.DataFrame({"anchor_id": a_ids[a], "positive_id": positives[a, j], "negative_id": ids[c],
                                    "positive_score": scores[a, j], "negative_score": products[a, c]})


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for each anchor and positive.

    ``vectors`` has ``id`` (long), ``label`` (int) and ``v`` (array<long>); ``anchors`` has the ``id`` of those asked for.  An
    anchor's positives are the vectors of its label with the largest inner products, its negatives the best of other
    labels whose score is 30 to 90 % of the positive's.  Ties go to the smaller id; where fewer fit, all are
    returned.  Rows with a null take no part; of rows that share an id, the one with the smallest label and vector
    counts.  Only vectors of equal dimension are compared.  Scores are exact as long as a hundred times their value fits a long.
    """
    spark, path = vectors.sparkSession, new_work_dir(vectors.sparkSession, "hard_negatives")

    def stored(name: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    usable = stored("usable", vectors.where("id IS NOT NULL AND label IS NOT NULL AND v IS NOT NULL").groupBy("id").agg(
        F.min(F.struct("label", "v")).alias("r")).select("id", "r.label", "r.v"))
    asked = usable.join(anchors.select("id").distinct(), "id", "left_semi")
    blocks = stored("blocks", _pack(usable))

    first = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "positive_id")
    found = _within_reach(stored("asked", _pack(asked)), blocks, lambda a, b: a == b, False).mapInPandas(
        lambda frames: _find_positives(frames, positives), "anchor_id long, positive_id long, score long")
    nearest = found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= positives).groupBy("anchor_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", "positive_id", "score"))).alias("p"))
    with_positives = asked.join(nearest, F.col("id") == F.col("anchor_id")).select(
        "id", "label", "v", F.col("p.positive_id").alias("positives"), F.col("p.score").alias("scores"))

    probes = usable.orderBy(F.xxhash64("id"), "id").limit(PROBES).select("label", "v").collect()
    work = _within_reach(stored("anchors", _pack(with_positives, probes, negatives)), blocks, lambda a, b: a != b, True)
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return work.mapInPandas(
        lambda frames: _find_negatives(frames, negatives),
        "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long",
    ).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def embedding_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding; every seventh first moves on to the next label."""
    moved = F.when(F.col("vec_id") % RELABEL_EVERY == 0, (F.col("label") + 1) % LABELS).otherwise(F.col("label"))
    vectors = read_table(spark, data_dir, "embeddings").select(
        F.col("vec_id").alias("id"), moved.alias("label"), whole_numbers(F.col("embedding"), SCALE).alias("v"))
    return hard_negatives(vectors, vectors.where(F.col("id") % ANCHOR_EVERY == 0))
