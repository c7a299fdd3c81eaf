"""Find benchmark passages in documents with spaced seeds.

A spaced seed hashes some of a window's words and ignores the others at fixed
places, so a replaced word breaks only the seeds that look at it.  Seeds of the
benchmark and of the documents are joined by hash inside the tasks; around each
hit the words are compared one by one.

The benchmark travels to the tasks in blocks of bounded size, and every block meets every
document, so neither side has to fit anywhere whole and no text is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geointake.llm.words import Slice, mix, slices
from geointake.sources.tables import read_table

WINDOW = 13  # words compared around a hit
AGREEMENT = 0.8  # share of them that must be equal
EXACT_BELOW = 8  # items of fewer words must occur word for word
# 1: the word is hashed, 0: it may be anything.  Whichever words of a window the agreement allows to be replaced (one of
# 8 or 9, two of 10 to 13), one mask of its length ignores them all.
MASKS = {8: ("00011111", "11100011", "11111100"), 10: ("0001110011", "0010011110", "0011100101", "1100001011", "1101101000", "1110010100")}
BLOCK_CHARS = 8_000_000
FILTER_BITS = 22
PAIRS = 1 << 20  # hits compared at a time


class Seeds(NamedTuple):
    """A block of benchmark items, with the seeds of each mask in hash order."""

    items: list
    words: np.ndarray  # of all items, one after the other
    bounds: np.ndarray  # where each item begins, and the end
    masks: dict[str, tuple[np.ndarray, np.ndarray]]  # hashes, and places within words
    seen: np.ndarray  # bit table of the hashes' upper bits


def _seeds(words: np.ndarray, row: np.ndarray, mask: str) -> tuple[np.ndarray, np.ndarray]:
    """(first word, hash) of every window that lies within one text."""
    span = len(mask)
    n = max(len(words) - span + 1, 0)
    total = np.full(n, int("1" + mask, 2), np.uint64)
    for k, bit in enumerate(mask):
        if bit == "1":
            total = total * np.uint64(0x9E3779B97F4A7C15) + words[k : k + n]
    whole = np.flatnonzero(row[:n] == row[span - 1 : span - 1 + n])
    return whole, mix(total[whole])


def masks_for(words: int) -> tuple[str, ...]:
    """The masks that find an item of so many words."""
    if words < EXACT_BELOW:
        return ("1" * words,) if words else ()
    return MASKS[max(length for length in MASKS if length <= words)]


def _needed(size: np.ndarray) -> np.ndarray:
    """How many words of an item's window must be equal."""
    return np.where(size < EXACT_BELOW, size, np.ceil(AGREEMENT * np.minimum(size, WINDOW) - 1e-9)).astype(int)


def _first_of_equal(words: np.ndarray, row: np.ndarray, places: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The places without those whose window repeats an earlier one of the same text: the words from there on are equal."""
    key = mix(row[places].astype(np.uint64))
    for k in range(WINDOW):
        key = mix(key * np.uint64(3) + np.where(places + k < last, words[np.minimum(places + k, len(words) - 1)], np.uint64(0)))
    return places[np.sort(np.unique(key, return_index=True)[1])]


def index_items(items: list, texts: list[str | None]) -> Seeds:
    pieces = list(slices(pa.array(texts, pa.string())))
    empty = np.zeros(0, np.int64)
    words = np.concatenate([empty.astype(np.uint64), *(p.hashes for p in pieces)])
    row = np.concatenate([empty, *(p.row + p.first for p in pieces)])
    bounds = np.searchsorted(row, np.arange(len(items) + 1))
    size = np.diff(bounds)
    found, seen = {}, np.zeros(1 << FILTER_BITS, bool)
    for masks in {masks_for(n) for n in np.unique(size).tolist()}:
        fitting = np.array([masks_for(n) == masks for n in range(int(size.max(initial=0)) + 1)])[size]
        for mask in masks:
            places, hashes = _seeds(words, row, mask)
            # A window is as long as the item allows; it has to lie within the item.
            whole = fitting[row[places]] & (places + np.minimum(size, WINDOW)[row[places]] <= bounds[1:][row[places]])
            first = np.isin(places, _first_of_equal(words, row, places[whole], bounds[1:][row[places[whole]]])) & whole
            places, hashes = places[first], hashes[first]
            order = np.argsort(hashes, kind="stable")
            found[mask] = hashes[order], places[order]
            seen[hashes >> np.uint64(64 - FILTER_BITS)] = True
    return Seeds(items, words, bounds, found, seen)


def passages(piece: Slice, seeds: Seeds) -> list[tuple[int, int, int, int]]:
    """(row, item number, equal words, first word) of the best passage that a text shares with each item, the earliest of equal ones."""
    begins = np.searchsorted(piece.row, np.arange(piece.rows + 1))
    size = np.diff(seeds.bounds)
    best: dict[tuple[int, int], tuple[int, int]] = {}
    for mask, (hashes, places) in seeds.masks.items():
        place, found = _seeds(piece.hashes, piece.row, mask)
        likely = seeds.seen[found >> np.uint64(64 - FILTER_BITS)]
        place, found = place[likely], found[likely]
        low, high = np.searchsorted(hashes, found, "left"), np.searchsorted(hashes, found, "right")
        hit = high > low
        if not hit.any():
            continue
        # Equal windows of one text share their result, so the first stands for all.
        first = np.isin(place, _first_of_equal(piece.hashes, piece.row, place[hit], begins[1:][piece.row[place[hit]]])) & hit
        place, low, many = place[first], low[first], (high - low)[first]
        ends = np.cumsum(many)
        for start in range(0, int(ends[-1]), PAIRS):
            pair = np.arange(start, min(start + PAIRS, int(ends[-1])))
            which = np.searchsorted(ends, pair, "right")
            mine, other = place[which], places[low[which] + pair - (ends - many)[which]]
            item, row = np.searchsorted(seeds.bounds, other, "right") - 1, piece.row[mine]
            length = np.minimum(size[item], WINDOW)
            equal = np.zeros(len(pair), int)
            for k in range(WINDOW):
                inside = (k < length) & (mine + k < begins[row + 1])
                equal += inside & (piece.hashes[np.minimum(mine + k, len(piece.hashes) - 1)] == seeds.words[np.minimum(other + k, len(seeds.words) - 1)])
            good = np.flatnonzero(equal >= _needed(size[item]))
            for r, i, count, at in zip(row[good].tolist(), item[good].tolist(), equal[good].tolist(), (mine - begins[row])[good].tolist()):
                if (count, -at) > best.get((r, i), (0, 0)):
                    best[r, i] = count, -at
    return [(*key, count, -at) for key, (count, at) in sorted(best.items())]


def benchmark_blocks(benchmark: DataFrame, block_chars: int = BLOCK_CHARS) -> Iterator[Seeds]:
    """The benchmark's items in blocks of about ``block_chars`` characters."""
    items = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text").distinct()
    chars = items.agg(F.sum(F.length("text").cast("long"))).first()[0] or 0
    blocks = max(1, -(-chars // block_chars))
    for block in range(blocks if chars else 0):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        yield index_items([r["item_id"] for r in part], [r["text"] for r in part])


def find_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, equal_words, first_word) for each document that holds a passage of an item.

    A passage is WINDOW neighbouring words, or the whole item if it is shorter, of
    which at least AGREEMENT are equal in place; ``first_word`` counts from 0.  Items of fewer than EXACT_BELOW words
    must occur word for word.  The best window of each item is reported, the earliest of equal ones.  Case and
    punctuation don't matter.  Null and empty texts hold nothing.  Repeated documents are each reported.
    The documents are read once for every BLOCK_CHARS characters of the benchmark.
    """
    rows = documents.select("doc_id", "text")
    schema = (
        f"doc_id {rows.schema['doc_id'].dataType.simpleString()},"
        f" item_id {benchmark.schema['item_id'].dataType.simpleString()}, equal_words int, first_word int"
    )
    found = None
    for seeds in benchmark_blocks(benchmark):
        sent = documents.sparkSession.sparkContext.broadcast(seeds)  # bounded by BLOCK_CHARS

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for piece in slices(batch.column(1)):
                    hits = passages(piece, sent.value)
                    if hits:
                        row, item, count, start = zip(*hits)
                        yield pa.record_batch([
                            batch.column(0).take(pa.array([piece.first + r for r in row])),
                            pa.array([sent.value.items[i] for i in item]), pa.array(count, pa.int32()), pa.array(start, pa.int32()),
                        ], ["doc_id", "item_id", "equal_words", "first_word"])

        part = rows.mapInArrow(search, schema)
        found = part if found is None else found.unionByName(part)
    return documents.sparkSession.createDataFrame([], schema) if found is None else found


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``documents``, unchanged, whose text holds no passage of the benchmark (see find_passages)."""
    at = documents.columns.index("text")
    for seeds in benchmark_blocks(benchmark):
        sent = documents.sparkSession.sparkContext.broadcast(seeds)

        def clean(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(batch.num_rows, bool)
                for piece in slices(batch.column(at)):
                    keep[[piece.first + hit[0] for hit in passages(piece, sent.value)]] = False
                yield batch.filter(pa.array(keep))

        documents = documents.mapInArrow(clean, documents.schema)
    return documents


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return find_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
