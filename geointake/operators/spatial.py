"""Spatial joins as grid equi-joins plus an exact test on Arrow batches.

A pure range condition between two layers plans as a nested-loop join.
Instead every feature gets grid cells from its bounding box, the layers are
equi-joined on the cell, candidate pairs whose boxes fit are kept with
native expressions, and only those survivors cross into Python, where the
exact planar predicate runs in NumPy (``geointake.functions.planar``).

Containment has its own way, without whole polygons: ``geointake.operators.containment``.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geointake.functions import geometry as G
from geointake.functions import planar
from geointake.session import new_work_dir

DEFAULT_CELL = 0.01

# A layer side is broadcast only below these checked sizes; above them the
# join shuffles both sides on the cell.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_VERTICES = 5_000_000
# Positions that one vectorised test takes at a time, which bounds its memory.
CHUNK_POSITIONS = 1_000_000


def with_geometry(df: DataFrame, text_col: str = "geometry", geom_col: str = "geom") -> DataFrame:
    """Add the parsed geometry struct and its bounding box columns."""
    # Parse once into a VARIANT column, then read the type and coordinates from it.
    staged = df.withColumn("_doc", F.try_parse_json(text_col)).withColumn(
        "_kind", F.try_variant_get("_doc", "$.type", "string")
    )
    parsed = staged.withColumn(geom_col, G.geometry_from_variant("_doc", "_kind")).drop("_doc", "_kind")
    return parsed.withColumns(G.bounds(geom_col))


def cell_cover(
    df: DataFrame, keys: Sequence[str], cell_size: float = DEFAULT_CELL, margin: int = 0
) -> DataFrame:
    """One row per grid cell a feature's box touches, or has within ``margin`` cells: keys, cell_x, cell_y.

    ``df`` needs xmin, ymin, xmax, ymax; features without a box are skipped.
    """
    boxed = df.where(F.col("xmin").isNotNull())
    return (
        boxed.select(
            *keys,
            F.explode(
                F.sequence(G.cell_index("xmin", cell_size) - margin, G.cell_index("xmax", cell_size) + margin)
            ).alias("cell_x"),
            (G.cell_index("ymin", cell_size) - margin).alias("_y0"),
            (G.cell_index("ymax", cell_size) + margin).alias("_y1"),
        )
        .select(*keys, "cell_x", F.explode(F.sequence("_y0", "_y1")).alias("cell_y"))
    )


def _shape(xs, ys, rings, parts) -> planar.Shape | None:
    if xs is None or ys is None or rings is None or parts is None:
        return None
    return planar.Shape(xs, ys, rings, parts)


def _pair_udf(test, return_type=T.BooleanType()):
    """A pandas UDF over (key_a, shape_a..., key_b, shape_b...) running ``test``.

    Shapes are built once per key within an Arrow batch, so a district
    meeting many footprints is assembled once, not once per pair.
    """

    @F.pandas_udf(return_type)
    def run(ka: pd.Series, ax: pd.Series, ay: pd.Series, ar: pd.Series, ap: pd.Series,
            kb: pd.Series, bx: pd.Series, by: pd.Series, br: pd.Series, bp: pd.Series) -> pd.Series:
        cache_a: dict = {}
        cache_b: dict = {}
        out = []
        for row in zip(ka, ax, ay, ar, ap, kb, bx, by, br, bp):
            if row[0] not in cache_a:
                cache_a[row[0]] = _shape(*row[1:5])
            if row[5] not in cache_b:
                cache_b[row[5]] = _shape(*row[6:10])
            a, b = cache_a[row[0]], cache_b[row[5]]
            out.append(None if a is None or b is None else test(a, b))
        return pd.Series(out, dtype="object")

    return run


@F.pandas_udf(T.BooleanType())
def intersects_udf(ka: pd.Series, ax: pd.Series, ay: pd.Series, ar: pd.Series, ap: pd.Series,
                   kb: pd.Series, bx: pd.Series, by: pd.Series, br: pd.Series, bp: pd.Series) -> pd.Series:
    """Whether closed areas meet, for many pairs of an Arrow batch at once."""
    lengths = ax.map(len, na_action="ignore").fillna(0) + bx.map(len, na_action="ignore").fillna(0)
    decided = []
    for rows in _chunks(lengths):
        decided += planar.intersects_many(list(zip(ax[rows], ay[rows], ar[rows])),
                                          list(zip(bx[rows], by[rows], br[rows])))
    out = []
    for i, verdict in enumerate(decided):
        if verdict is None:
            a = _shape(ax.iloc[i], ay.iloc[i], ar.iloc[i], ap.iloc[i])
            b = _shape(bx.iloc[i], by.iloc[i], br.iloc[i], bp.iloc[i])
            verdict = None if a is None or b is None else planar.intersects(a, b)
        out.append(verdict)
    return pd.Series(out, dtype="object")


interiors_meet_udf = _pair_udf(planar.interiors_meet)
shares_segment_udf = _pair_udf(planar.shares_segment)


def _chunks(lengths: pd.Series) -> list[pd.Index]:
    """Consecutive rows grouped so that a group holds about ``CHUNK_POSITIONS`` positions."""
    groups = lengths.cumsum() // CHUNK_POSITIONS
    return list(lengths.groupby(groups).groups.values())


@F.pandas_udf(T.IntegerType())
def locate_point_udf(px: pd.Series, py: pd.Series, xs: pd.Series, ys: pd.Series,
                     rings: pd.Series, parts: pd.Series) -> pd.Series:
    """Location of a point in a shape with closed rings: -1 outside, 0 boundary, 1 interior."""
    lengths = xs.map(len, na_action="ignore").fillna(0)
    known = lengths[(lengths > 0) & px.notna() & py.notna()]
    out = pd.Series(pd.NA, index=px.index, dtype="Int32")
    for rows in _chunks(known):
        shapes = list(zip(xs[rows], ys[rows], rings[rows], parts[rows]))
        out[rows] = planar.locate_many(px[rows].to_numpy(), py[rows].to_numpy(), shapes)
    return out


@F.pandas_udf(T.DoubleType())
def distance_udf(px: pd.Series, py: pd.Series, xs: pd.Series, ys: pd.Series,
                 rings: pd.Series, parts: pd.Series) -> pd.Series:
    """Planar distance from a point to a shape's closed area."""
    lengths = xs.map(len, na_action="ignore").fillna(0)
    known = lengths[(lengths > 0) & px.notna() & py.notna()]
    out = pd.Series(float("nan"), index=px.index)
    for rows in _chunks(known):
        shapes = list(zip(xs[rows], ys[rows], rings[rows], parts[rows]))
        out[rows] = planar.distance_many(px[rows].to_numpy(), py[rows].to_numpy(), shapes)
    return out


FLAT_PARTS = ("xs", "ys", "rings", "parts")


def flat_args(prefix: str) -> list[Column]:
    return [F.col(f"{prefix}_{k}") for k in FLAT_PARTS]


def polygon_layer(df: DataFrame, key: str, text_col: str = "geometry") -> DataFrame:
    """Distinct features with a non-empty geometry, parsed once and written.

    Columns: key, xmin, ymin, xmax, ymax and the flat kernel arrays
    ``g_xs``, ``g_ys``, ``g_rings``, ``g_parts``.  The layer is written as
    Parquet in the shared work folder and read back, so the parse is not
    re-inlined into later filters and join branches, and each later step
    reads only the columns it needs.
    """
    spark = df.sparkSession
    # Hash-partitioning by the key first serves the deduplication with the
    # same shuffle and keeps the parse spread over all partitions.
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    distinct = df.select(key, text_col).repartition(partitions, key).dropDuplicates([key])
    parsed = with_geometry(distinct, text_col)
    layer = parsed.select(
        key, "xmin", "ymin", "xmax", "ymax",
        *[v.alias(k) for k, v in G.flat_columns("geom", "g").items()],
    )
    path = f"{new_work_dir(spark, 'layers')}/{key}"
    layer.write.parquet(path)
    # Filter only after materializing: pushed below the projection, the test
    # on xmin would parse every geometry a second time.
    return spark.read.parquet(path).where(F.col("xmin").isNotNull())


def _small_enough(layer: DataFrame) -> bool:
    """Whether a polygon layer fits the broadcast bounds (one small job, remembered per layer)."""
    cached = getattr(layer, "_geointake_small", None)
    if cached is not None:
        return cached
    stats = layer.agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.size("g_xs")).alias("vertices")
    ).first()
    small = stats["rows"] <= BROADCAST_MAX_ROWS and (stats["vertices"] or 0) <= BROADCAST_MAX_VERTICES
    layer._geointake_small = small
    return small


def _maybe_broadcast(df: DataFrame, small: bool) -> DataFrame:
    return F.broadcast(df) if small else df


def candidate_pairs(
    inner: DataFrame, outer: DataFrame, inner_key: str, outer_key: str, cell_size: float = DEFAULT_CELL
) -> DataFrame:
    """Pairs (inner_key, outer_key) whose boxes meet.

    Both sides cover all their cells and the pair is kept only in the cell holding the lower-left corner of the two
    boxes' overlap, so it appears once.
    """
    inner_cells = cell_cover(inner, [inner_key], cell_size).join(
        inner.select(inner_key, "xmin", "ymin", "xmax", "ymax"), inner_key
    )
    outer_boxes = outer.select(
        outer_key, *[F.col(c).alias(f"o_{c}") for c in ("xmin", "ymin", "xmax", "ymax")]
    )
    outer_side = cell_cover(outer, [outer_key], cell_size).join(outer_boxes, outer_key)
    return inner_cells.join(outer_side, ["cell_x", "cell_y"]).where(
        (F.col("xmin") <= F.col("o_xmax")) & (F.col("xmax") >= F.col("o_xmin"))
        & (F.col("ymin") <= F.col("o_ymax")) & (F.col("ymax") >= F.col("o_ymin"))
        & (G.cell_index(F.greatest("xmin", "o_xmin"), cell_size) == F.col("cell_x"))
        & (G.cell_index(F.greatest("ymin", "o_ymin"), cell_size) == F.col("cell_y"))
    ).select(inner_key, outer_key)


def pair_test(
    pairs: DataFrame,
    inner: DataFrame,
    outer: DataFrame,
    inner_key: str,
    outer_key: str,
    udf,
    result: str,
) -> DataFrame:
    """Attach both geometries to candidate pairs and run an exact pair test."""
    small = _small_enough(outer)
    # Spread candidates over all tasks before the Python test; the pair keys
    # are two numbers, so this shuffle is cheap even when pairs are many.
    pairs = pairs.repartition(inner_key)
    inner_geo = inner.select(inner_key, *[F.col(f"g_{k}").alias(f"a_{k}") for k in FLAT_PARTS])
    outer_geo = outer.select(outer_key, *[F.col(f"g_{k}").alias(f"b_{k}") for k in FLAT_PARTS])
    joined = pairs.join(inner_geo, inner_key).join(_maybe_broadcast(outer_geo, small), outer_key)
    return joined.select(
        inner_key, outer_key,
        udf(F.col(inner_key), *flat_args("a"), F.col(outer_key), *flat_args("b")).alias(result),
    )
