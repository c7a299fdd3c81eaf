"""Mine phrases whose words keep company: set-oriented mining of runs of words.

Texts become relations of occurrences: for chunks of text of one language, the word at each
position, stored in order of piece and position.  Single words all stay.  Each later round counts the groups of k words,
keeps the occurrences of frequent groups only, and merges the kept relation with itself one position on, which gives
the groups of k+1 words.  A group that is frequent has frequent parts, so nothing is lost on the way.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geointake.llm.words import Slice, mix, slices, text_hashes
from geointake.session import new_work_dir
from geointake.sources.tables import read_table

PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
SPACES = b" \t"
CHUNK_BYTES = 16 << 20  # of text whose occurrences one row holds; a longer text has a row of its own
PART_BYTES = 2 << 20  # of packed text whose groups are counted together, about two million words
MAX_WORDS = 3
MIN_COUNT = 10
ABSORBED_PERCENT = 50
TOP = 2000
SCALE = 1_000_000
UNKNOWN_LANGUAGE = "und"

RELATION = "chunk long, lang string, words array<string>, width int, groups binary, slots binary"

_ENDS_PIECE = np.isin(np.arange(256), list(PIECE_ENDS))
_IN_WORD = ~_ENDS_PIECE & ~np.isin(np.arange(256), list(SPACES))


def _packed(numbers: np.ndarray) -> bytes:
    """Whole numbers from -1 up, compressed byte by byte: high bytes are mostly equal."""
    split = np.ascontiguousarray(numbers.astype("<i4").reshape(-1, 1).view(np.uint8).T)
    return len(numbers.ravel()).to_bytes(8, "little") + (pa.compress(split, codec="zstd", asbytes=True) if split.size else b"")


def _unpacked(data: bytes) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    if not size:
        return np.zeros(0, np.int32)
    split = np.frombuffer(pa.decompress(data[8:], 4 * size, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(split.reshape(4, size).T).view("<i4").ravel()


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each chunk: its words, and which of them stands at each position; -1 between pieces."""
    chunk = TaskContext.get().partitionId() << 32
    for batch in batches:
        languages, texts = batch.column(0), batch.column(1)
        for lang in pc.unique(languages):
            parts, size = [], 0
            for piece in slices(texts.filter(pc.equal(languages, lang)), is_word=_IN_WORD, accents=False):
                if parts and size + len(piece.data) > CHUNK_BYTES:
                    chunk += 1
                    yield _merged(chunk, lang.as_py(), parts)
                    parts, size = [], 0
                if len(piece.hashes):
                    parts.append(_numbered(piece))
                    size += len(piece.data)
            if parts:
                chunk += 1
                yield _merged(chunk, lang.as_py(), parts)


def _numbered(piece: Slice) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """The distinct words of a slice as hashes and as text, and their numbers by position; -1 before each piece."""
    distinct, first, which = np.unique(piece.hashes, return_index=True, return_inverse=True)
    ended = np.cumsum(_ENDS_PIECE[piece.raw])[piece.starts] + piece.row
    breaks = np.cumsum(np.diff(ended, prepend=-1) > 0)
    slots = np.full(len(which) + breaks[-1], -1, np.int32)  # a chunk has one for each word of its text
    slots[np.arange(len(which)) + breaks] = which
    words = pa.array([piece.data[a:b].tobytes() for a, b in zip(piece.starts[first], piece.ends[first])], pa.binary())
    return distinct, words.view(pa.string()), slots


def _merged(chunk: int, lang: str, parts: list[tuple[np.ndarray, pa.Array, np.ndarray]]) -> pa.RecordBatch:
    hashes, words, slots = zip(*parts)
    distinct, first, which = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
    which = np.append(which, -1).astype(np.int32)  # for the number -1
    starts = np.cumsum([0, *map(len, hashes)]).tolist()
    slots = np.concatenate([which[np.where(part < 0, np.int32(-1), part + start)] for part, start in zip(slots, starts)])
    order = np.argsort(-np.bincount(slots[slots >= 0], minlength=len(distinct)), kind="stable")  # small numbers for frequent words pack well
    number = np.empty(len(order) + 1, np.int32)
    number[order], number[-1] = np.arange(len(order)), -1
    return _row(chunk, lang, pa.concat_arrays(words).take(pa.array(first[order])), np.arange(len(order)).reshape(-1, 1), number[slots])


def _row(chunk: int, lang: str, words: pa.Array, groups: np.ndarray, slots: np.ndarray) -> pa.RecordBatch:
    steps = np.diff(groups.ravel(order="F"), prepend=0)  # groups come in order, so neighbours differ little
    columns = {
        "chunk": pa.array([chunk]), "lang": pa.array([lang], pa.string()),
        "words": pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words.cast(pa.string())),
        "width": pa.array([groups.shape[1]], pa.int32()), "groups": pa.array([_packed(steps)], pa.binary()),
        "slots": pa.array([_packed(slots)], pa.binary()),
    }
    return pa.record_batch(list(columns.values()), list(columns))


class _Chunk:
    """The groups of ``width`` words of one row, as stored or merged from its shorter groups."""

    def __init__(self, batch, i: int, width: int):
        self.chunk, self.lang = batch["chunk"][i].as_py(), batch["lang"][i].as_py()
        self.words = batch["words"][i].values
        groups = np.cumsum(_unpacked(batch["groups"][i].as_py()), dtype=np.int64).reshape(batch["width"][i].as_py(), -1).T
        slots = _unpacked(batch["slots"][i].as_py())
        if groups.shape[1] < width:
            left, right = slots[:-1], slots[1:]
            at = np.flatnonzero((left >= 0) & (right >= 0))
            pairs, which = np.unique(left[at] * np.int64(len(groups)) + right[at], return_inverse=True)
            first, second = np.divmod(pairs, max(len(groups), 1))
            groups = np.column_stack([groups[first], groups[second][:, -1:]])
            slots = np.full(len(slots), -1, np.int32)
            slots[at] = which
        self.groups, self.slots = groups, slots
        self.counts = np.bincount(slots[slots >= 0], minlength=len(groups))

    def keys(self) -> np.ndarray:
        """A hash of each group with its language."""
        hashes = text_hashes(self.words)
        total = np.repeat(text_hashes(pa.array([self.lang])), len(self.groups))
        for column in self.groups.T:
            total = mix(total * np.uint64(3) + hashes[column])
        return total

    def dealt(self, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The groups ordered by part and hash, their hashes of 31 bits, the parts present and where each starts."""
        keys = self.keys()
        keys = (keys % np.uint64(parts) << np.uint64(31) | keys >> np.uint64(33)).view(np.int64)
        order = np.argsort(keys)
        present, starts = np.unique(keys[order] >> 31, return_index=True)
        return order, keys[order] & (1 << 31) - 1, present, starts

    def only(self, bits: dict[int, bytes], parts: int) -> pa.RecordBatch:
        """The row without the groups whose bit isn't set; ``bits`` has those of each part, in order of hash."""
        order, _, present, starts = self.dealt(parts)
        kept = np.zeros(len(order), bool)
        for part, groups in zip(present.tolist(), np.split(order, starts[1:])):
            if part in bits:
                kept[groups] = np.unpackbits(np.frombuffer(bits[part], np.uint8), count=len(groups))
        number = np.append(np.where(kept, np.cumsum(kept) - 1, -1), -1)
        used, codes = np.unique(self.groups[kept], return_inverse=True)
        codes = codes.reshape(-1, self.groups.shape[1])
        return _row(self.chunk, self.lang, self.words.take(pa.array(used)), codes, number[self.slots])

    def phrases(self) -> pa.RecordBatch:
        """The text of each group and its occurrences here."""
        texts = pc.binary_join_element_wise(*(self.words.take(pa.array(column)) for column in self.groups.T), " ")
        langs = pa.array([self.lang] * len(texts), pa.string())
        return pa.record_batch([langs, texts, pa.array(self.counts, pa.int64())], ["lang", "phrase", "n"])


def _frequent_only(relation: DataFrame, width: int, min_count: int) -> DataFrame:
    """The occurrences of groups of ``width`` words that may be frequent over all chunks of a language.

    Groups are counted by a hash here, so two that share one may both stay; none is lost.
    The hashes are dealt into parts.  A chunk sends those of a part in order, packed, and gets back a bit for each.
    """
    # What packs well repeats itself, so the packed size bounds the groups of a part.
    parts = 1 + (relation.agg(F.sum(F.length("slots"))).first()[0] or 0) // PART_BYTES

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                found = _Chunk(batch, i, width)
                order, hashes, present, starts = found.dealt(parts)
                counts = np.split(found.counts[order], starts[1:])
                packed = [[_packed(np.diff(part, prepend=0)) for part in np.split(hashes, starts[1:])], [_packed(n) for n in counts]]
                if len(present):
                    yield pa.record_batch([pa.array(present), pa.array([found.chunk] * len(present)), *(pa.array(x, pa.binary()) for x in packed)],
                                          ["part", "chunk", "hashes", "counts"])

    def frequent(group: pa.Table) -> pa.Table:
        hashes = [np.cumsum(_unpacked(x.as_py()), dtype=np.int32) for x in group["hashes"]]
        counts = np.concatenate([_unpacked(x.as_py()) for x in group["counts"]])
        _, which = np.unique(np.concatenate(hashes), return_inverse=True)
        kept = (np.bincount(which, counts) >= min_count)[which]
        bits = [np.packbits(x).tobytes() if x.any() else None for x in np.split(kept, np.cumsum([len(x) for x in hashes])[:-1])]
        return pa.table({"chunk": group["chunk"], "part": group["part"], "bits": pa.array(bits, pa.binary())}).drop_null()

    def keep(left: pa.Table, right: pa.Table) -> pa.Table:
        bits = dict(zip(right["part"].to_pylist(), right["bits"].to_pylist()))
        rows = [_Chunk(left, i, width).only(bits, parts) for i in range(left.num_rows if bits else 0)]
        return pa.Table.from_batches(rows, rows[0].schema if rows else _row(0, "", pa.array([], pa.string()), np.zeros((0, 1)), np.zeros(0)).schema)

    sent = relation.mapInArrow(keys, "part long, chunk long, hashes binary, counts binary")
    marked = sent.groupBy("part").applyInArrow(frequent, "chunk long, part long, bits binary")
    return relation.groupBy("chunk").cogroup(marked.groupBy("chunk")).applyInArrow(keep, RELATION)


def _texts(relation: DataFrame, width: int) -> DataFrame:
    """(lang, phrase, n) of every group of ``width`` words, for each chunk."""

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield _Chunk(batch, i, width).phrases()

    return relation.mapInArrow(texts, "lang string, phrase string, n long")


def phrase_counts(
    documents: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT
) -> tuple[DataFrame, DataFrame]:
    """How often each frequent run of 1 to ``max_words`` words occurs, and how many words each language has.

    ``documents`` has ``lang`` and ``text``.  A null language counts as ``und``, a null text as empty.
    Returns (lang, phrase, size, f), where f is at least ``min_count``, and (lang, n).
    """
    spark, path = documents.sparkSession, new_work_dir(documents.sparkSession, "collocations")
    rows = documents.select(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"), "text")
    rows.mapInArrow(_occurrences, RELATION).write.parquet(f"{path}/occurrences")
    relation = spark.read.parquet(f"{path}/occurrences")
    counted = []
    for width in range(1, max_words + 1):
        if 1 < width < max_words:
            _frequent_only(relation, width, min_count).write.parquet(f"{path}/frequent-{width}")
            relation = spark.read.parquet(f"{path}/frequent-{width}")
        counted.append(_texts(relation, width).groupBy("lang", "phrase").agg(F.sum("n").alias("f"))
                       .where(F.col("f") >= min_count).withColumn("size", F.lit(width)))
    reduce(DataFrame.unionByName, counted).write.parquet(f"{path}/counts")

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = [int((_unpacked(slots.as_py()) >= 0).sum()) for slots in batch["slots"]]
            yield pa.record_batch([batch["lang"], pa.array(n, pa.int64())], ["lang", "n"])

    words = spark.read.parquet(f"{path}/occurrences").select("lang", "slots").mapInArrow(sizes, "lang string, n long")
    return spark.read.parquet(f"{path}/counts"), words.groupBy("lang").agg(F.sum("n").alias("n"))


def _exact(number: str) -> Column:
    return F.col(number).cast("decimal(13,0)")


def collocations(
    documents: DataFrame,
    max_words: int = MAX_WORDS,
    min_count: int = MIN_COUNT,
    absorbed_percent: int = ABSORBED_PERCENT,
    top: int = TOP,
) -> DataFrame:
    """The ``top`` phrases of 2 to ``max_words`` words of each language whose parts keep company most.

    Text is lower-cased (A-Z) and cut into pieces at punctuation marks and line ends, and pieces into words at spaces and tabs.
    A phrase cut in two scores f(phrase)^2 / (f(first part) * f(rest)), in millionths; its weakest cut counts,
    of equal ones the first.  A phrase is left out if a longer frequent one holds it and has at least
    ``absorbed_percent`` of its occurrences.  Returns (lang, rank, phrase, a, l, r, n, score): a, l and r
    are the occurrences of the phrase and of its parts, n the words of the language.  Equal scores are
    ordered by a, then by phrase.
    """
    counts, totals = phrase_counts(documents, max_words, min_count)
    part = lambda start, length: F.array_join(F.slice(F.split("phrase", " "), start, length), " ")
    phrases = counts.where("size > 1").withColumnRenamed("f", "a")
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.withColumns({"first": part(F.lit(1), F.col("k")), "rest": part(F.col("k") + 1, F.col("size") - F.col("k"))})
    scored = (
        cuts.join(counts.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l")), ["lang", "first"])
        .join(counts.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r")), ["lang", "rest"])
        .withColumns({"a2": _exact("a") * _exact("a") * F.lit(SCALE).cast("decimal(7,0)"), "lr": _exact("l") * _exact("r")})
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct(F.expr("a2 div lr").alias("score"), "k", "l", "r")).alias("cut"))
    )
    inner = phrases.select("lang", F.col("a").alias("longer"), "phrase", "size", F.explode(F.sequence(F.lit(2), F.col("size"))).alias("length"))
    inner = inner.where("length < size").select("*", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)).alias("start"))
    held = inner.select("lang", "longer", part(F.col("start"), F.col("length")).alias("phrase")).groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    free = scored.join(held, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < absorbed_percent * F.col("a")))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = free.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return best.join(F.broadcast(totals), "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language of the document collection."""
    return collocations(read_table(spark, data_dir, "documents"))
