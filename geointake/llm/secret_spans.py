"""Find secrets in whole texts: fixed patterns, and a sequence tagger that learns from what they find.

The patterns know three kinds of secrets.  The tagger learns from their finds in a sample how secrets look: shape of
the token, words and signs around it, and kind of file.  It then adds strings that look the same but fit no pattern.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geointake.llm.chain_tagger import BEGIN, INSIDE, OUTSIDE, Tagger, decode, learn
from geointake.llm.words import Slice, slices
from geointake.sources.tables import read_table

# Kind, pattern and least length of its last group (or of the whole).
PATTERNS = (
    ("assign", re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I), 12),
    ("access", re.compile(rb"AKIA[A-Z0-9]+"), 18),
    ("hex", re.compile(rb"[0-9a-f]{16,}"), 16),
)
# Every text with a find matches this, which needs no step back.
HINT = r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=])|AKIA[A-Z0-9]{14}|[0-9a-f]{16}"""
TAGGED = "tagged"
MIN_LENGTH = 12  # of a string that the tagger adds
SAMPLE_DOCUMENTS = 10_000  # about so many texts teach the tagger
PLAIN_SHARE = 256  # of words without a digit, one in so many is learned from
LONGEST_LEARNED = 64  # tokens of a run

SPANS = "array<struct<kind:string,start:long,end:long>>"

_BYTES = np.arange(256)
_of = lambda chars: np.isin(_BYTES, list(chars))
_DIGIT, _UPPER, _LOWER = _of(b"0123456789"), _of(range(65, 91)), _of(range(97, 123))
_KIND = np.select([_DIGIT, _UPPER, _LOWER, _BYTES >= 128], [1, 2, 3, 4], 0)
_GLUE, _ASSIGNS, _QUOTES = _of(b"+/_.=-"), _of(b"=:"), _of(b"\"'")
_CODE = _of(b"{}()[]<>=;#$&|\\\"")

NEIGHBOURS = 4096  # hashed values of a neighbouring word
# Numbers of values: length and kinds of characters; switches between kinds; share of digits; signs before; signs after; kind of file; two words before, one after.
SIZES = (8 * 16, 8 * 6, 6, 16, 16, 5, NEIGHBOURS, NEIGHBOURS, NEIGHBOURS)
_FIRST = np.cumsum([0, *SIZES])


def pattern_spans(text: bytes) -> list[tuple[int, int, int, int]]:
    """(start, number of the pattern, end, start of the secret itself) of each find, in bytes; matches of a pattern don't overlap."""
    found = []
    for number, (_, pattern, least) in enumerate(PATTERNS):
        for match in pattern.finditer(text):
            secret = match.start(match.lastindex or 0)
            if match.end() - secret >= least:
                found.append((match.start(), number, match.end(), secret))
    return sorted(found)


def _counts(flags: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    total = np.zeros(len(flags) + 1, np.int32)
    np.cumsum(flags, out=total[1:])
    return total[ends] - total[starts]


def _features(piece: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The rows of weights of each token, and where the runs of tokens joined by signs like - and = start and end."""
    starts, ends, n = piece.starts, piece.ends, len(piece.starts)
    length = ends - starts
    kind = _KIND[piece.raw].astype(np.int8)
    amount = [_counts(kind == k, starts, ends) for k in (1, 2, 3, 4)]
    switched = np.zeros(len(kind), bool)
    switched[1:] = kind[1:] != kind[:-1]
    switches = _counts(switched, np.minimum(starts + 1, ends), ends)
    long = np.searchsorted([4, 8, 12, 16, 20, 32, 64], length, "right")
    mixed = sum((a > 0) << i for i, a in enumerate(amount))

    head = np.flatnonzero(np.diff(piece.row, prepend=-1))  # first token of each text
    before = np.concatenate([[0], ends[:-1]])[:n]
    before[head] = piece.offsets[piece.row[head]]
    after = np.concatenate([starts[1:], [0]])[-n:] if n else starts
    tail = np.append(head[1:], n)[: len(head)] - 1
    after[tail] = piece.offsets[piece.row[tail] + 1]

    def signs(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return sum((_counts(table[piece.raw], a, b) > 0).astype(int) << i for i, table in enumerate((_ASSIGNS, _QUOTES, _GLUE, ~(_GLUE | _QUOTES | _ASSIGNS))))

    gap = signs(before, starts)
    joined = (starts > before) & (_counts(~_GLUE[piece.raw], before, starts) == 0)
    joined[head] = False
    text_bytes = np.maximum(np.diff(piece.offsets), 1)
    code = _counts(_CODE[piece.raw], piece.offsets[:-1], piece.offsets[1:]) / text_bytes
    word = (piece.hashes % np.uint64(NEIGHBOURS - 1)).astype(int) + 1  # 0: none
    position = np.arange(n) - np.repeat(head, np.diff(np.append(head, n)))

    def neighbour(distance: int) -> np.ndarray:
        other = np.zeros(n, int)
        if distance > 0:
            other[distance:] = word[:-distance][: max(n - distance, 0)]
            other[position < distance] = 0
        else:
            other[:-1] = word[1:]
            other[tail] = 0
        return other

    values = (
        long * 16 + mixed, long * 6 + np.searchsorted([1, 2, 4, 8, 16], switches, "right"), (amount[0] * 5 // np.maximum(length, 1)), gap,
        signs(ends, after), np.searchsorted([0.002, 0.01, 0.03, 0.1], code, "right")[piece.row], neighbour(1), neighbour(2), neighbour(-1))
    run = np.flatnonzero(~joined)
    return np.column_stack(values) + _FIRST[:-1], run, np.append(run[1:], n)[: len(run)]


def _sample(texts: DataFrame) -> tuple[np.ndarray, ...]:
    """Runs of tokens with their states and counts from about SAMPLE_DOCUMENTS texts, chosen by hash."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch.column(0)):
                features, starts, ends = _features(piece)
                states = np.full(len(features), OUTSIDE)
                for i in range(piece.rows):
                    a, b = piece.offsets[i : i + 2]
                    for _, _, end, secret in pattern_spans(piece.raw[a:b].tobytes()):
                        tokens = np.arange(*np.searchsorted(piece.starts, [a + secret, a + end]))
                        states[tokens], states[tokens[:1]] = INSIDE, BEGIN
                states[starts[states[starts] == INSIDE]] = BEGIN
                plain = (features[starts, 0] % 2 == 0) & (ends - starts == 1) & (states[starts] == OUTSIDE)
                chosen = piece.hashes[starts] // np.uint64(NEIGHBOURS) % np.uint64(PLAIN_SHARE) == 0
                kept = (chosen | ~plain) & (ends - starts <= LONGEST_LEARNED)
                lists = lambda values: pa.array([values[a:b].ravel() for a, b in zip(starts[kept], ends[kept])], pa.list_(pa.int32()))
                yield pa.record_batch([lists(features), lists(states), pa.array(np.where(plain, PLAIN_SHARE, 1)[kept], pa.int32())], ["features", "states", "n"])

    every = max(1, texts.count() // SAMPLE_DOCUMENTS)
    some = texts.where(F.pmod(F.xxhash64("text"), F.lit(every)) == 0)
    # Equal runs are learned from once, with their number.
    found = some.mapInArrow(runs, "features array<int>, states array<int>, n int").groupBy("features", "states").agg(F.sum("n").alias("n")).toArrow()
    states = found["states"].combine_chunks()
    lengths = np.array(pc.list_value_length(states).fill_null(0), int)
    ends = np.cumsum(lengths)
    features = np.asarray(pc.list_flatten(found["features"].combine_chunks()), int).reshape(-1, len(SIZES))
    return features, np.asarray(pc.list_flatten(states), int), ends - lengths, ends, np.asarray(found["n"], float)


def learn_tagger(documents: DataFrame) -> Tagger | None:
    """A tagger taught by the patterns' finds in a sample; none if the sample holds no secret."""
    features, states, starts, ends, counts = _sample(documents.select("text"))
    if not (states == BEGIN).any():
        return None
    return learn(features, int(_FIRST[-1]), states, starts, ends, counts)


def _tagged(piece: Slice, tagger: Tagger) -> Iterator[tuple[int, int, int]]:
    """(row, start, end) of each string that the tagger takes for a secret, in bytes of its text."""
    features, starts, ends = _features(piece)
    states = decode(tagger, features, starts, ends)
    first = np.flatnonzero(states == BEGIN)
    stop = np.flatnonzero(np.append(states[1:] != INSIDE, True) & (states != OUTSIDE)) if len(states) else first
    for a, b in zip(first, stop):
        text = piece.offsets[piece.row[a]]
        if piece.ends[b] - piece.starts[a] >= MIN_LENGTH:
            yield int(piece.row[a]), int(piece.starts[a] - text), int(piece.ends[b] - text)


def _spans(column: pa.Array, tagger: Tagger | None) -> list[list[dict]]:
    hints = np.flatnonzero(np.asarray(pc.fill_null(pc.match_substring_regex(column, HINT), False)))
    found = {int(i): pattern_spans(column[i].as_py().encode()) for i in hints}
    if tagger:
        for piece in slices(column):
            for row, start, end in _tagged(piece, tagger):
                known = found.setdefault(piece.first + row, [])
                if all(end <= a or b <= start for a, _, b, _ in known):
                    known.append((start, len(PATTERNS), end, start))
    kinds = [*(kind for kind, _, _ in PATTERNS), TAGGED]
    rows: list[list[dict]] = [[] for _ in range(len(column))]
    for i, spans in found.items():
        if spans:
            # Characters before each byte: those bytes that don't continue one.
            characters = np.append(0, np.cumsum(np.frombuffer(column[i].as_py().encode(), np.uint8) & 0xC0 != 0x80))
            rows[i] = [{"kind": kinds[k], "start": int(characters[a]), "end": int(characters[b])} for a, k, b, _ in sorted(spans)]
    return rows


def find_secrets(documents: DataFrame, tagger: Tagger | None) -> DataFrame:
    """The documents with ``secrets``: kind, start and end of each, in characters, by start.

    A pattern's finds are whole matches, with the name that a secret is assigned to.  The tagger adds strings of at least MIN_LENGTH
    characters that overlap no find.  Null and empty texts have none.  A column named ``secrets`` is replaced.
    """
    rest = documents.drop("secrets")
    names = rest.columns

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            spans = pa.array(_spans(batch.column(names.index("text")), tagger), kind)
            yield pa.record_batch([*batch.columns, spans], [*names, "secrets"])

    return rest.mapInArrow(find, rest.select("*", F.lit(None).cast(SPANS).alias("secrets")).schema)


def secret_digests(found: DataFrame) -> DataFrame:
    """Counts per pattern, a digest of the patterns' finds and all spans as text, for each document."""
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    known = F.filter("secrets", lambda s: s["kind"] != TAGGED)
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *(count(kind) for kind, _, _ in PATTERNS), F.sha2(text(known), 256).alias("base_sha256"), text(F.col("secrets")).alias("spans"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets of each document, without their text."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return secret_digests(find_secrets(documents, learn_tagger(documents)))
