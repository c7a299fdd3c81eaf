"""Hashed words against a plain tokenizer, on odd texts made up for the test."""

import re

import numpy as np
import pyarrow as pa
import pytest

from geointake.llm.words import shingles, slices

TEXTS = ["Hello, world! École à-la", "", None, "x", "hello WORLD école À la carte", "a b c d e f", " !? ", "one\ttwo\nthree" * 50]


def plain_words(text):
    return re.findall(r"\w+", (text or "").lower())


@pytest.mark.parametrize("slice_bytes", [1, 10, 1 << 20])
def test_words_equal_a_plain_tokenizer_in_slices_of_any_size(slice_bytes):
    found, names = {i: [] for i in range(len(TEXTS))}, {}
    for piece in slices(pa.array(TEXTS), slice_bytes):
        for row, start, end, value in zip(piece.row, piece.starts, piece.ends, piece.hashes):
            word = bytes(piece.data[start:end]).decode()
            found[piece.first + row].append(word)
            assert names.setdefault(word, value) == value
    assert found == {i: plain_words(t) for i, t in enumerate(TEXTS)}
    assert len(set(names.values())) == len(names)


def test_sliced_and_large_columns_read_the_same():
    column = pa.array(["zero", *TEXTS, "last"])
    expected = [h for p in slices(pa.array(TEXTS)) for h in p.hashes.tolist()]
    for other in (column[1:-1], column.cast(pa.large_string())[1:-1]):
        assert [h for p in slices(other) for h in p.hashes.tolist()] == expected


def test_shingles_stay_within_texts_and_short_texts_are_one_shingle():
    for piece in slices(pa.array(["a b c d e f", "a b", "", "b a", "a b c d e"])):
        row, value = shingles(piece, 5)
        assert np.bincount(row, minlength=5).tolist() == [2, 1, 0, 1, 1]
        assert value[0] == value[-1]
        assert value[2] != value[3]
