"""Words of whole texts as arrays of hashes, for vectorised work inside tasks.

An Arrow string column is one buffer of UTF-8 bytes with row offsets.  The
helpers here walk that buffer in slices of bounded size (a longer text gets a
slice of its own, so no text is ever cut) and find and hash all words of a
slice with a handful of NumPy passes instead of a loop over rows.

A word is a run of ASCII letters, digits and non-ASCII characters.  Case is
folded for ASCII and Latin-1 letters.  Nulls count as empty texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
SLICE_ROWS = 4096

_ODD_BASE = 0x9E3779B97F4A7C15
_BYTES = np.arange(256)
IS_WORD = (
    (_BYTES >= 128)
    | ((_BYTES >= 48) & (_BYTES <= 57))
    | ((_BYTES >= 65) & (_BYTES <= 90))
    | ((_BYTES >= 97) & (_BYTES <= 122))
)
_FOLD = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def unit(x: np.ndarray) -> np.ndarray:
    """Hashes as numbers strictly between 0 and 1."""
    return ((x >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53


class Slice(NamedTuple):
    """Some consecutive rows of a column, as folded bytes and hashed words."""

    first: int  # row number of the first text within the column
    rows: int
    raw: np.ndarray  # bytes as written
    data: np.ndarray  # bytes with case folded
    offsets: np.ndarray  # start of each text within data, and the end
    starts: np.ndarray  # of each word within data
    ends: np.ndarray
    row: np.ndarray  # of each word, from 0 within the slice
    hashes: np.ndarray  # of each word

    def prefix_hashes(self, n: int) -> np.ndarray:
        """Hashes of the first n bytes of each word (of the whole word if shorter)."""
        return _hash_ranges(self.data, self.starts, np.minimum(self.starts + n, self.ends))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the odd base and of its inverse modulo 2**64, at least n of each."""
    global _powers
    if len(_powers[0]) < n:
        size = 1 << (n - 1).bit_length()
        base = np.full(size, _ODD_BASE, np.uint64)
        inverse = np.full(size, pow(_ODD_BASE, -1, 2**64), np.uint64)
        base[0] = inverse[0] = 1
        _powers = (np.cumprod(base), np.cumprod(inverse))
    return _powers


def _hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash data[start:end] for every range: differences of one running polynomial sum."""
    power, inverse = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * power[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def _buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    column = pc.fill_null(column, "")
    if pa.types.is_large_string(column.type):
        width = np.int64
    else:
        column, width = column.cast(pa.string()), np.int32
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def _fold(raw: np.ndarray) -> np.ndarray:
    data = _FOLD[raw]
    if len(data) > 1:  # capital Latin-1 letters are C3 80 to C3 9E in UTF-8
        capital = np.flatnonzero(raw[:-1] == 0xC3) + 1
        capital = capital[(raw[capital] >= 0x80) & (raw[capital] <= 0x9E)]
        data[capital] += 0x20
    return data


def slices(
    column: pa.Array, slice_bytes: int = SLICE_BYTES, is_word: np.ndarray = IS_WORD, accents: bool = True
) -> Iterator[Slice]:
    """Walk a string column; every row is in exactly one slice.

    ``is_word`` tells the bytes that words are made of; without ``accents`` only ASCII letters are folded.
    """
    data, offsets = _buffers(column)
    rows, first = len(offsets) - 1, 0
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + slice_bytes, "right")) - 1
        last = min(rows, first + SLICE_ROWS, max(last, first + 1))
        raw = data[offsets[first] : offsets[last]]
        yield _words(first, raw, offsets[first : last + 1] - offsets[first], is_word, accents)
        first = last


def _words(first: int, raw: np.ndarray, offsets: np.ndarray, is_word: np.ndarray, accents: bool) -> Slice:
    folded = _fold(raw) if accents else _FOLD[raw]
    word = is_word[raw]
    begins, stops = word.copy(), word.copy()
    begins[1:] &= ~word[:-1]
    stops[:-1] &= ~word[1:]
    # Neighbouring texts touch in the buffer: a word ends where its text ends.
    filled = offsets[1:] > offsets[:-1]
    heads, tails = offsets[:-1][filled], offsets[1:][filled] - 1
    begins[heads] = word[heads]
    stops[tails] = word[tails]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    row = np.searchsorted(offsets, starts, "right") - 1
    return Slice(first, len(offsets) - 1, raw, folded, offsets, starts, ends, row, _hash_ranges(folded, starts, ends))


def shingles(piece: Slice, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of every run of ``width`` words; a shorter text is one shingle of all its words."""
    n = len(piece.hashes)
    counts = np.bincount(piece.row, minlength=piece.rows)
    total = np.zeros(n, np.uint64)
    left = counts[piece.row] - (np.arange(n) - (np.cumsum(counts) - counts)[piece.row])  # words up to the text's end
    for k in range(width):
        part = np.zeros(n, np.uint64)
        part[: max(n - k, 0)] = piece.hashes[k:]
        part[left <= k] = 0
        total = mix(total * np.uint64(3) + part)
    short = counts < width
    same = (left >= width) | (short[piece.row] & (left == counts[piece.row]))
    return piece.row[same], total[same]


def text_hashes(column: pa.Array) -> np.ndarray:
    """A hash of each whole text, bytes as written."""
    data, offsets = _buffers(column)
    return _hash_ranges(data, offsets[:-1], offsets[1:])
