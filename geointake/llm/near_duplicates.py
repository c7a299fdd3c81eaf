"""Near-duplicate documents by weighted MinHash over multisets of five-word shingles.

Each signature component is the earliest arrival of random points thrown on the
text's shingles.  A shingle that occurs w times owns the heights (0, w], cut into slabs
(0, 1], (1, 2], (2, 4], (4, 8] and so on; every slab has a Poisson process of its own whose
points fall at random heights and components, and a point counts if its height
is within w.  Two texts therefore agree on a component with exactly their weighted
Jaccard similarity, and a shingle costs as many processes as its count has binary digits.

Components are banded, and texts that share a band are compared on their whole multisets.
First comes one text of each band, the one that shares bands with the most others: among edited copies
that is the original, which joins them into one class.  Then all texts of a band that still
holds several classes are compared with each other, in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geointake.llm.words import Slice, mix, shingles, slices, unit
from geointake.operators.components import connected_components
from geointake.session import new_work_dir
from geointake.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
COMPONENTS = 80
BANDS = (16, 5)  # bands and components a band
BLOCK = 256  # texts; two blocks are compared at a time
COLUMNS = 4096  # elements of a block that are multiplied at a time
ELEMENT_BITS = 44
TABLE_BITS = 25  # of the table that tells tasks which texts to compare: 4 MB


def multiset(piece: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, shingle, count) of a slice's distinct shingles, ordered by row."""
    row, found = shingles(piece, SHINGLE_WORDS)
    keys = np.sort(row.astype(np.uint64) << np.uint64(ELEMENT_BITS) | found >> np.uint64(64 - ELEMENT_BITS))
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, int)
    counts = np.diff(np.r_[first, len(keys)])
    keys = keys[first]
    return (keys >> np.uint64(ELEMENT_BITS)).astype(np.int64), keys & np.uint64((1 << ELEMENT_BITS) - 1), counts


def signatures(row: np.ndarray, shingle: np.ndarray, counts: np.ndarray, rows: int) -> np.ndarray:
    """(rows, COMPONENTS) earliest arrivals; infinite for rows without shingles."""
    arrivals = np.full(rows * COMPONENTS, np.inf)
    mass = np.bincount(row, counts, minlength=rows)
    # By this time all components of a text are filled but for a chance of exp(-3) in all.
    horizon = COMPONENTS * (np.log(COMPONENTS) + 3) / np.maximum(mass, 1)
    open_rows = mass > 0
    while open_rows.any():
        chosen = open_rows[row]
        _throw_points(arrivals, row[chosen], shingle[chosen], counts[chosen], horizon)
        open_rows &= np.isinf(arrivals.reshape(rows, COMPONENTS)).any(1)
        horizon = horizon * 2
    return arrivals.reshape(rows, COMPONENTS)


def _throw_points(arrivals, row, shingle, counts, horizon) -> None:
    slabs = 1 + np.ceil(np.log2(counts)).astype(np.int64)
    at = np.repeat(np.arange(len(row)), slabs)
    slab = np.arange(len(at)) - np.repeat(np.cumsum(slabs) - slabs, slabs)
    row, counts = row[at], counts[at]
    seed = mix(shingle[at] * np.uint64(64) + slab.astype(np.uint64))
    low = np.where(slab == 0, 0, 1 << np.maximum(slab - 1, 0))
    wide = np.maximum(low, 1)
    time, until = np.zeros(len(at)), horizon[row]
    while len(row):
        seed = mix(seed + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log(unit(seed)) / wide
        live = time <= until
        row, counts, seed, low, wide, time, until = (x[live] for x in (row, counts, seed, low, wide, time, until))
        spot = mix(seed ^ np.uint64(0xD1B54A32D192ED03))
        height = low + 1 + ((spot >> np.uint64(32)) % wide.astype(np.uint64)).astype(np.int64)
        counted = height <= counts
        component = ((spot & np.uint64(0xFFFFFFFF)) % np.uint64(COMPONENTS)).astype(np.int64)
        np.minimum.at(arrivals, (row * COMPONENTS + component)[counted], time[counted])


def bands(signature: np.ndarray, shape: tuple[int, int]) -> np.ndarray:
    """(rows, bands) hashes; a band takes components spread evenly over the signature."""
    count, width = shape
    bits = np.ascontiguousarray(signature).view(np.uint64).reshape(len(signature), -1)
    total = np.broadcast_to(np.arange(count, dtype=np.uint64) + np.uint64(1000 * width), (len(bits), count))
    for k in range(width):
        total = mix(total * np.uint64(3) + bits[:, k * count : (k + 1) * count])
    return total.view(np.int64)


def _lists(values: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, values)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, pa.array(np.concatenate([np.zeros(0, int), *values]), kind))


def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bands of each text; none for texts without words."""
    for batch in batches:
        found = []
        for piece in slices(batch.column(1)):
            row, shingle, counts = multiset(piece)
            made = bands(signatures(row, shingle, counts, piece.rows), BANDS)
            filled = np.bincount(row, minlength=piece.rows) > 0
            found += [made[i] if filled[i] else made[i, :0] for i in range(piece.rows)]
        yield pa.record_batch([batch.column(0), batch.column(2), _lists(found, pa.int64())], ["id", "digest", "bands"])


def elements(column: pa.Array) -> pa.ListArray:
    """Each text's multiset as a set: the n-th copy of a shingle is an element of its own."""
    found = []
    for piece in slices(column):
        row, shingle, counts = multiset(piece)
        copy = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        each = mix(np.repeat(shingle, counts) + mix(copy.astype(np.uint64) + np.uint64(1))) >> np.uint64(32)
        cuts = np.cumsum(np.bincount(row, counts, minlength=piece.rows).astype(np.int64))[:-1]
        found += np.split(each.astype(np.uint32).view(np.int32), cuts)
    return _lists(found, pa.int32())


def _multisets(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """(id, elements) of the texts in ``ids``, and of few others.

    A bit table of the wanted ids' hashes goes to the tasks, so that only wanted texts
    are hashed and written.  Its size is fixed; in a corpus that fills it, more
    texts pass than are wanted, which later joins ignore.
    """
    slot = F.xxhash64("id").bitwiseAND(F.lit((1 << TABLE_BITS) - 1))
    marked = ids.select(slot.alias("slot")).groupBy(F.shiftright("slot", 5).alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(slot & 31 AS int)))").alias("bits")).toPandas()
    table = np.zeros(1 << (TABLE_BITS - 5), np.uint32)
    table[marked["word"].to_numpy()] = marked["bits"].to_numpy().astype(np.uint32)
    sent = rows.sparkSession.sparkContext.broadcast(table)

    def wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column(2).to_numpy()
            batch = batch.filter(pa.array(sent.value[at >> 5] >> (at & 31).astype(np.uint32) & 1 == 1))
            yield pa.record_batch([batch.column(0), elements(batch.column(1))], ["id", "elements"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.select("id", "text", slot.alias("slot")).mapInArrow(wanted, f"id {kind}, elements array<int>")


def _members(texts: DataFrame) -> DataFrame:
    """(key, id, reach) for every band that several texts share; ``reach`` counts the texts in all bands of a text."""
    keys = texts.select("id", F.explode("bands").alias("key")).distinct()
    shared = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return keys.join(shared, "key").groupBy("id").agg(F.sum("n").alias("reach"), F.collect_list("key").alias("keys")).select(
        F.explode("keys").alias("key"), "id", "reach")


def _alike(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs (id, hub) whose multisets overlap enough."""
    both = pairs.join(texts, "id").join(texts.select(F.col("id").alias("hub"), F.col("elements").alias("others")), "hub")
    common = F.size(F.array_intersect("elements", "others"))
    return both.where(common >= similarity * (F.size("elements") + F.size("others") - common)).select(pairs.columns)


def _links_within(group: pa.Table, similarity: float) -> pa.Table:
    """(src, dst) links between the classes of a group's texts, at most one for each class."""
    texts, sizes = group.num_rows, pc.list_value_length(group["elements"]).to_numpy()
    _, column, counts = np.unique(pc.list_flatten(group["elements"]).to_numpy(), return_inverse=True, return_counts=True)
    row, several = np.repeat(np.arange(texts), sizes), counts > 1
    row, column = row[several[column]], (np.cumsum(several) - 1)[column[several[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((texts, texts), np.float32)
    for start in range(0, int(several.sum()), COLUMNS):
        low, high = np.searchsorted(column, (start, start + COLUMNS))
        held = np.zeros((texts, min(COLUMNS, int(several.sum()) - start)), np.float32)
        held[row[low:high], column[low:high] - start] = 1
        common += held @ held.T
    alike = common >= similarity * (sizes[:, None] + sizes - common)

    classes = group["class"].combine_chunks().dictionary_encode()
    own = classes.indices.to_numpy()
    label, before = own, None
    while before is None or (label != before).any():
        least = np.full(len(classes.dictionary), texts)
        np.minimum.at(least, own, np.where(alike, label, texts).min(1, initial=texts))
        label, before = np.minimum(label, least[own]), label
    src, at = np.unique(own[label != own], return_index=True)
    return pa.table({"src": classes.dictionary.take(pa.array(src)), "dst": classes.dictionary.take(pa.array(label[label != own][at]))})


def _links(members: DataFrame, texts: DataFrame, similarity: float, path: str) -> DataFrame:
    """(src, dst) links that join all texts which a chain of similar pairs connects."""
    spark = members.sparkSession
    members.groupBy("key").agg(F.max(F.struct("reach", F.xxhash64("id").alias("order"), F.col("id").alias("hub"))).alias("first")).select(
        "key", "first.hub").write.parquet(f"{path}/hubs")
    hubs = spark.read.parquet(f"{path}/hubs")
    pairs = members.join(hubs, "key").where("id != hub").select(F.least("id", "hub").alias("id"), F.greatest("id", "hub").alias("hub")).distinct()
    _alike(pairs, texts, similarity).select(F.col("id").alias("src"), F.col("hub").alias("dst")).write.parquet(f"{path}/first")
    first = spark.read.parquet(f"{path}/first")
    classes = connected_components(first.select(F.col("src").alias("id")).union(first.select("dst")).distinct(), first)

    # A hub has met all texts of its band.
    left = members.join(hubs.withColumnRenamed("hub", "id"), ["key", "id"], "left_anti").join(classes, "id", "left").select(
        "key", "id", F.coalesce("component", "id").alias("class"))
    left.write.parquet(f"{path}/left")
    left = spark.read.parquet(f"{path}/left")
    blocks = left.groupBy("key").agg(F.min("class").alias("low"), F.max("class").alias("high"), F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks")).where(
        "low != high").select("key", "blocks")
    dealt = left.join(blocks, "key").withColumn("block", F.pmod(F.xxhash64("id"), "blocks")).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).where("blocks = 1 OR block != other")
    groups = dealt.select("id", "class", "key", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"))
    kind = members.schema["id"].dataType.simpleString()
    more = groups.join(texts, "id").groupBy("key", "one", "two").applyInArrow(
        lambda group: _links_within(group, similarity), f"src {kind}, dst {kind}")
    return classes.where("id != component").select(F.col("id").alias("src"), F.col("component").alias("dst")).union(more)


def near_duplicate_classes(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(doc_id, class_id, class_size) for every row: near duplicates share a class, named after its smallest id.

    Texts are linked when the weighted Jaccard similarity of their multisets of
    five-word shingles is at least ``similarity``; classes are chains of links.  Words are compared without
    case and punctuation; a text of fewer than five words is one shingle.  Texts
    without any word match only exact copies; null and empty texts are copies of each other.
    Rows with one ``doc_id`` are one document if their texts are equal, and are
    linked in any case, since later steps can't tell them apart.  Rows
    with a null id are left out.  A band is shared by a pair at the threshold
    with a chance of 0.998.
    """
    spark = documents.sparkSession
    path = new_work_dir(spark, "near_duplicates")
    rows = documents.where("doc_id IS NOT NULL").select(
        F.col("doc_id").alias("id"), "text", F.md5(F.coalesce("text", F.lit(""))).alias("digest"))
    kind = rows.schema["id"].dataType.simpleString()
    rows.mapInArrow(
        sketch, f"id {kind}, digest string, bands array<bigint>").write.parquet(f"{path}/sketches")
    sketches = spark.read.parquet(f"{path}/sketches")

    # Exact copies first: only the smallest id of each distinct text goes on.
    first = sketches.groupBy("digest").agg(F.min("id").alias("hub"))
    sketches.select("id", "digest").join(first, "digest").select("id", "hub").write.parquet(f"{path}/copies")
    copies = spark.read.parquet(f"{path}/copies")
    distinct = sketches.join(copies.where("id = hub").select("id").distinct(), "id", "left_semi")

    _members(distinct).write.parquet(f"{path}/members")
    members = spark.read.parquet(f"{path}/members")
    _multisets(rows, members.select("id")).write.parquet(f"{path}/texts")
    _links(members, spark.read.parquet(f"{path}/texts"), similarity, f"{path}/compared").union(
        copies.where("id != hub").select("id", "hub")).distinct().write.parquet(f"{path}/links")
    links = spark.read.parquet(f"{path}/links")
    linked = links.select("src").union(links.select("dst")).distinct().withColumnRenamed("src", "id")
    classes = connected_components(linked, links).select(F.col("id").alias("doc_id"), "component", "component_size")
    return documents.where("doc_id IS NOT NULL").select("doc_id").join(classes, "doc_id", "left").select(
        "doc_id", F.coalesce("component", "doc_id").alias("class_id"), F.coalesce("component_size", F.lit(1)).alias("class_size"))


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))
