"""Surface statistics of whole texts: shares of kinds of characters, letters and words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geointake.llm.words import Slice, slices

# Kinds of characters whose share is measured, each as the bytes that belong to it.
KINDS = (
    range(97, 123), range(65, 91), range(48, 58), b" ", b"\n", b".,", b"!", b"|", b"#$%&*+<=>@^_~", b"\"'()-/:;?[]{}", range(128, 256),
)
# Letters, and second bytes of accented ones, whose share tells languages apart.
LETTERS = (*range(97, 123), *range(0xA0, 0xC0))
SURFACE = len(KINDS) + 5  # the first so many statistics describe form, the rest letters
WIDTH = SURFACE + len(LETTERS)

_KIND_OF_BYTE = np.zeros((256, len(KINDS)), np.float32)
for _kind, _bytes in enumerate(KINDS):
    _KIND_OF_BYTE[list(_bytes), _kind] = 1


def _of_slice(piece: Slice) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.diff(piece.offsets)
    at = np.repeat(np.arange(piece.rows) * 256, lengths)
    count = lambda data: np.bincount(at + data, minlength=piece.rows * 256).reshape(-1, 256)
    size = np.maximum(lengths, 1)[:, None]
    folded = count(piece.data)[:, LETTERS]

    words = np.bincount(piece.row, minlength=piece.rows)
    repeated = np.zeros(len(piece.hashes), bool)
    repeated[1:] = (piece.hashes[1:] == piece.hashes[:-1]) & (piece.row[1:] == piece.row[:-1])
    length = np.bincount(piece.row, piece.ends - piece.starts, minlength=piece.rows)
    gaps = np.zeros(len(piece.hashes))
    gaps[1:] = np.where(piece.row[1:] == piece.row[:-1], piece.starts[1:] - piece.ends[:-1] > 1, 0)
    some = np.maximum(words, 1)
    values = np.column_stack([
        count(piece.raw) @ _KIND_OF_BYTE / size,
        np.bincount(piece.row, repeated, minlength=piece.rows) / some,  # words that repeat the one before
        np.bincount(piece.row, gaps, minlength=piece.rows) / some,  # words after more than one separator
        length / some / 10,
        np.log1p(words) / 10,
        lengths == 0,
        folded / np.maximum(folded.sum(1, keepdims=True), 1),
    ])
    return values.astype(np.float32), words


def text_statistics(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """WIDTH statistics and the number of words of each text; nulls and empty texts have zeros and a mark."""
    values, words = [np.zeros((0, WIDTH), np.float32)], [np.zeros(0, np.int64)]
    for piece in slices(column):
        of_piece = _of_slice(piece)
        values.append(of_piece[0])
        words.append(of_piece[1])
    return np.concatenate(values), np.concatenate(words)


def with_statistics(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, words, statistics) of every row, computed in one pass over the texts."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, words = text_statistics(batch.column(1))
            lists = pa.ListArray.from_arrays(
                np.arange(0, values.size + 1, WIDTH, dtype=np.int32), pa.array(values.ravel()))
            yield pa.record_batch([batch.column(0), pa.array(words), lists], ["doc_id", "words", "statistics"])

    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(measure, f"doc_id {kind}, words long, statistics array<float>")
