"""Split large GeoJSON FeatureCollections into features, several tasks to a file.

Spark's text reader cuts a file into blocks, and each block into fragments at every ``}``.  Whether a
bracket counts depends on all text before it: it may stand inside a string.  So one pass sums up each
block for both cases, running sums over the blocks of a file settle which case holds, and a second pass
cuts the features out.  A feature that reaches over a block's end is put together from its pieces.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK = ["path", "start", "length"]
FEATURE_DEPTH = 3  # the collection, its list of features, the feature

_STEP = np.zeros(256, np.int8)
_STEP[list(b"{[")], _STEP[list(b"}]")] = 1, -1


def _by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, Iterator[bytes]]]:
    """The text of each block, batch by batch, with the block's other columns."""

    def runs():
        for batch in batches:
            same = [batch[name].dictionary_encode().indices.to_numpy() for name in BLOCK]
            changes = np.flatnonzero(np.any([np.diff(column) != 0 for column in same], axis=0)) + 1
            for first, end in pairwise([0, *changes, batch.num_rows]):
                if first < end:
                    rows = batch.slice(first, end - first)
                    block = rows.drop_columns(["value"]).slice(0, 1).to_pylist()[0]
                    yield block, b"}".join(rows["value"].cast(pa.binary()).to_pylist()) + b"}"

    for block, parts in groupby(runs(), key=lambda run: run[0]):
        yield block, (text for _, text in parts)


def _brackets(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Where brackets stand, whether each opens (1) or closes (-1), and if the quotes before it and in all are odd."""
    data = np.frombuffer(text, np.uint8)
    quotes = np.flatnonzero(data == ord('"'))
    if b"\\" in text:
        others = np.append(-1, np.flatnonzero(data != ord("\\")))
        quotes = quotes[(quotes - others[np.searchsorted(others, quotes) - 1]) % 2 == 1]
    at = np.flatnonzero(_STEP[data])
    return at, _STEP[data[at]].astype(np.int64), np.searchsorted(quotes, at) % 2, len(quotes) % 2


def _block_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block, texts in _by_block(batches):
        odd, steps = 0, [0, 0]
        for text in texts:
            _, step, quoted, turned = _brackets(text)
            for case in (0, 1):
                steps[case] += int(step[quoted == odd ^ case].sum())
            odd ^= turned
        yield pa.RecordBatch.from_pylist([block | {"odd": odd, "if_outside": steps[0], "if_inside": steps[1]}])


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole features, and the pieces of those that reach over an end of the block."""
    for block, texts in _by_block(batches):
        inside, depth = block["inside"], block["depth"]
        under_way, begins = [b""] if depth >= FEATURE_DEPTH else [], False
        for text in texts:
            at, step, quoted, turned = _brackets(text)
            counts = quoted == inside
            at, step = at[counts], step[counts]
            depths = depth + np.cumsum(step)
            opens = at[(step > 0) & (depths == FEATURE_DEPTH)].tolist()
            closes = (at[(step < 0) & (depths == FEATURE_DEPTH - 1)] + 1).tolist()
            inside, depth = inside ^ turned, int(depths[-1]) if len(depths) else depth
            if under_way:
                under_way.append(text[: closes[0]] if closes else text)
                if not closes:
                    continue
                yield _piece(block, begins, True, [b"".join(under_way)])
                closes, under_way = closes[1:], []
            begins = True
            yield _piece(block, True, True, [text[a:b] for a, b in zip(opens, closes)])
            if len(opens) > len(closes):
                under_way = [text[opens[-1]:]]
        if under_way:
            yield _piece(block, begins, False, [b"".join(under_way)])


def _piece(block: dict, begins: bool, ends: bool, texts: list[bytes]) -> pa.RecordBatch:
    n = len(texts)
    columns = [[block["path"]] * n, [block["start"]] * n, [begins] * n, [ends] * n]
    types = [pa.string(), pa.int64(), pa.bool_(), pa.bool_()]
    arrays = [pa.array(column, kind) for column, kind in zip(columns, types)]
    return pa.record_batch([*arrays, pa.array(texts, pa.binary()).cast(pa.string())], ["path", "start", "begins", "ends", "value"])


def feature_texts(spark: SparkSession, path: str) -> DataFrame:
    """The text of every feature of the FeatureCollection files at ``path``, as column ``value``.

    The files are scanned three times and parsed by whoever reads the texts.  Objects as deep as a
    feature in other members of the collection come too; their ``type`` isn't ``Feature``.
    """
    block = {"path": "file_path", "start": "file_block_start", "length": "file_block_length"}
    lines = spark.read.option("lineSep", "}").text(path).select(
        *[F.col(f"_metadata.{field}").alias(name) for name, field in block.items()], "value")
    sums = lines.mapInArrow(_block_sums, "path string, start long, length long, odd long, if_outside long, if_inside long")
    before = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    so_far = lambda column: F.coalesce(F.sum(column).over(before), F.lit(0))
    starts = (
        sums.withColumn("inside", so_far("odd") % 2)
        .withColumn("step", F.when(F.col("inside") == 1, F.col("if_inside")).otherwise(F.col("if_outside")))
        .withColumn("depth", so_far("step")).select(*BLOCK, "inside", "depth")
    )
    # One row for each block, thousands of times smaller than the text.  Both scans must cut the files alike.
    known = lines.join(F.broadcast(starts), BLOCK, "left").withColumn(
        "depth", F.coalesce("depth", F.raise_error(F.lit("the files were cut differently between two scans")).cast("long")))
    pieces = known.mapInArrow(_pieces, "path string, start long, begins boolean, ends boolean, value string")
    number = F.count_if("begins").over(Window.partitionBy("path").orderBy("start", "begins"))
    joined = (
        pieces.where("not (begins and ends)").withColumn("number", number).groupBy("path", "number")
        .agg(F.array_sort(F.collect_list(F.struct("start", "begins", "value"))).alias("parts"))
        .select(F.array_join("parts.value", "").alias("value"))
    )
    return pieces.where("begins and ends").select("value").unionByName(joined)
