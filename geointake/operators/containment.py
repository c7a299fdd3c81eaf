"""Containment without whole polygons: edges by slab, and cells that fit each shape's size.

An outer polygon is stored as slabs, the edges that pass each horizontal strip of it, on several levels of
fineness.  An inner shape meets the one finest slab that covers its height.  If none of the slab's
edges comes near its bounding box, it lies wholly inside or wholly outside, which the number of edges to its
right tells natively.  Only shapes near an edge take the exact test, with the slab's edges.

Candidates meet on grid cells whose size follows the outer shape's, so a shape of any extent has at most four.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geointake.functions import planar
from geointake.session import new_work_dir

EDGES_PER_SLAB = 16
FINEST = 6  # levels; each has strips a quarter as high as the one before
MARGIN = 1e-6  # of a strip's height, against rounding

EDGE_FIELDS = ("x0", "y0", "x1", "y1", "part", "ring")
BOX = ("xmin", "ymin", "xmax", "ymax")


def sized_cells(shapes: DataFrame, key: str) -> DataFrame:
    """``key``, box and the cells of each shape's box: (size, cell_x, cell_y), at most four.

    ``size`` is the power of two that gives the side of the cells; a cell is no smaller than the shape's box.
    """
    side = F.greatest(F.col("xmax") - F.col("xmin"), F.col("ymax") - F.col("ymin"), F.lit(1e-9))
    sized = shapes.select(key, *BOX, F.ceil(F.log2(side)).cast("int").alias("size"))
    cells = lambda low, high: F.explode(F.array_distinct(F.array(cell(low, "size"), cell(high, "size"))))
    return sized.withColumn("cell_x", cells("xmin", "xmax")).withColumn("cell_y", cells("ymin", "ymax"))


def cell(value: str, size: str) -> Column:
    """The cell of a coordinate on the grid of a size."""
    return F.floor(F.col(value) / F.pow(F.lit(2.0), F.col(size))).cast("long")


def nested_boxes(inner: DataFrame, outer: DataFrame, inner_key: str, outer_key: str) -> DataFrame:
    """Pairs whose inner box lies within the outer box, with the inner box and ``low`` and ``height`` of the outer.

    An inner shape looks up its lower-left corner on the grid of every size that outer shapes have.
    """
    cells = sized_cells(outer, outer_key)
    sizes = [r["size"] for r in cells.select("size").distinct().collect()]  # at most one for each power of two
    asked = inner.select(inner_key, *BOX, F.explode(F.array(*map(F.lit, sizes)).cast("array<int>")).alias("size"))
    asked = asked.withColumns({"cell_x": cell("xmin", "size"), "cell_y": cell("ymin", "size")})
    held = cells.select(outer_key, "size", "cell_x", "cell_y", *[F.col(c).alias(f"o_{c}") for c in BOX])
    return asked.join(held, ["size", "cell_x", "cell_y"]).where(
        (F.col("xmin") >= F.col("o_xmin")) & (F.col("xmax") <= F.col("o_xmax"))
        & (F.col("ymin") >= F.col("o_ymin")) & (F.col("ymax") <= F.col("o_ymax"))
    ).select(inner_key, *BOX, outer_key, F.col("o_ymin").alias("low"), (F.col("o_ymax") - F.col("o_ymin")).alias("height"))


def slabs(polygons: DataFrame, key: str) -> DataFrame:
    """(key, finest, level, strip, edges): the edges that pass each strip of each polygon.

    On level n the polygon's height is cut in 4**n strips; strip k also covers the next one, so that whatever is no higher than a
    strip fits in one row.  ``polygons`` has the flat arrays of a polygon layer.  Levels go as deep as the polygon has
    edges for, so rows of the finest level have about EDGES_PER_SLAB edges, unless more pass one height.  Only
    shapes about as high as the polygon itself meet the long rows of the first levels.
    """
    kind = polygons.schema[key].dataType.simpleString()

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples(index=False):
                shape = planar.Shape(*row[1:5])
                edges = np.column_stack([shape.x0, shape.y0, shape.x1, shape.y1, shape.edge_part, shape.edge_ring])
                if not len(edges):
                    continue
                low, high = np.minimum(shape.y0, shape.y1), np.maximum(shape.y0, shape.y1)
                finest = min(FINEST, max(0, round(math.log(len(edges) / EDGES_PER_SLAB, 4))))
                for level in range(finest + 1):
                    height = max(high.max() - low.min(), 1e-12) / 4**level
                    first = np.maximum(np.floor((low - low.min()) / height - 1 - MARGIN), 0).astype(int)
                    last = np.minimum(np.floor((high - low.min()) / height + MARGIN), 4**level).astype(int)
                    which = np.repeat(np.arange(len(edges)), last - first + 1)
                    strip = np.arange(len(which)) - np.repeat(np.cumsum(last - first + 1) - (last - first + 1), last - first + 1) + first[which]
                    order = np.argsort(strip, kind="stable")
                    found, starts = np.unique(strip[order], return_index=True)
                    parts = np.split(edges[which[order]], starts[1:])
                    yield pd.DataFrame({key: row[0], "finest": finest, "level": level, "strip": found,
                                        "edges": [[dict(zip(EDGE_FIELDS, e)) for e in part.tolist()] for part in parts]})

    fields = ", ".join(f"{f}: double" for f in EDGE_FIELDS)
    return polygons.select(key, "g_xs", "g_ys", "g_rings", "g_parts").mapInPandas(
        cut, f"{key} {kind}, finest int, level int, strip long, edges array<struct<{fields}>>")


def _wholly_inside() -> Column:
    """Whether a box that no edge comes near lies inside: whether an odd number of some part's edges passes to its right."""
    passing = F.filter("edges", lambda e: ((e["y0"] <= F.col("ymin")) != (e["y1"] <= F.col("ymin"))) & (e["x0"] > F.col("xmax")))
    parts = F.array_distinct(F.transform(passing, lambda e: e["part"]))
    return F.exists(parts, lambda p: F.size(F.filter(passing, lambda e: e["part"] == p)) % 2 == 1)


def beside_slabs(pairs: DataFrame, outer: DataFrame, outer_key: str) -> DataFrame:
    """Pairs of nested boxes with ``near``, whether an edge comes near the inner box, ``inside``, if none does, and the edges."""
    spark = outer.sparkSession
    path = f"{new_work_dir(spark, 'slabs')}/{outer_key}"
    slabs(outer, outer_key).write.parquet(path)
    stored = spark.read.parquet(path)  # its size is known, so Spark can choose how to join
    finest = stored.where("level = 0").groupBy(outer_key).agg(F.first("finest").alias("finest"))
    fits = F.floor(F.log(F.col("height") / F.greatest(F.col("ymax") - F.col("ymin"), F.lit(1e-300))) / math.log(4))
    placed = pairs.join(finest, outer_key).withColumn("level", F.greatest(F.least("finest", fits), F.lit(0)).cast("int"))
    strip = F.floor((F.col("ymin") - F.col("low")) / F.greatest("height", F.lit(1e-12)) * F.pow(F.lit(4.0), F.col("level")))
    near = F.exists("edges", lambda e: (F.least(e["x0"], e["x1"]) <= F.col("xmax")) & (F.greatest(e["x0"], e["x1"]) >= F.col("xmin"))
                    & (F.least(e["y0"], e["y1"]) <= F.col("ymax")) & (F.greatest(e["y0"], e["y1"]) >= F.col("ymin")))
    return (
        placed.withColumn("strip", strip).join(stored.drop("finest"), [outer_key, "level", "strip"])
        .withColumn("near", near).withColumn("inside", F.when(~F.col("near"), _wholly_inside()))
    )


@F.pandas_udf(T.BooleanType())
def _within_edges(slab: pd.Series, edges: pd.Series, xs: pd.Series, ys: pd.Series, rings: pd.Series, parts: pd.Series) -> pd.Series:
    """Containment in the polygon whose edges are given; all shapes at one slab are decided together."""
    out = pd.Series([None] * len(slab), dtype="object")
    for rows in slab.groupby(slab).groups.values():
        some = np.array(edges[rows[0]], dtype=float).reshape(-1, len(EDGE_FIELDS))
        outer = planar.Shape.of_edges(*some.T)
        decided = planar.within_many(outer, *(list(column[rows]) for column in (xs, ys, rings, parts)))
        for row, verdict in zip(rows, decided):
            out[row] = planar.within(planar.Shape(xs[row], ys[row], rings[row], parts[row]), outer) if verdict is None else verdict
    return out


def within_join(inner: DataFrame, outer: DataFrame, inner_key: str, outer_key: str) -> DataFrame:
    """Pairs (inner_key, outer_key) where the inner geometry lies within the outer.

    Both sides are polygon layers (see ``geointake.operators.spatial.polygon_layer``).  Touching the border from inside counts.
    """
    spark = inner.sparkSession
    path = f"{new_work_dir(spark, 'containment')}/{inner_key}"
    beside_slabs(nested_boxes(inner, outer, inner_key, outer_key), outer, outer_key).where("near OR inside").select(
        inner_key, outer_key, "near", F.concat_ws(" ", outer_key, "level", "strip").alias("slab"),
        F.when(F.col("near"), F.flatten(F.transform("edges", lambda e: F.array(*(e[f] for f in EDGE_FIELDS))))).alias("edges"),
    ).write.parquet(path)
    found = spark.read.parquet(path)
    exact = found.where("near").join(inner.select(inner_key, "g_xs", "g_ys", "g_rings", "g_parts"), inner_key).where(
        _within_edges("slab", "edges", "g_xs", "g_ys", "g_rings", "g_parts"))
    return found.where("NOT near").select(inner_key, outer_key).unionByName(exact.select(inner_key, outer_key))


@F.pandas_udf(T.BooleanType())
def _point_within_edges(slab: pd.Series, edges: pd.Series, xs: pd.Series, ys: pd.Series) -> pd.Series:
    out = pd.Series(False, index=slab.index)
    for rows in slab.groupby(slab).groups.values():
        some = np.array(edges[rows[0]], dtype=float).reshape(-1, len(EDGE_FIELDS))
        out[rows] = planar.Shape.of_edges(*some.T).locate(xs[rows].to_numpy(), ys[rows].to_numpy()) >= planar.BOUNDARY
    return out


def points_in_polygons(
    points: DataFrame, polygons: DataFrame, point_key: list[str], polygon_key: str, x: str = "longitude", y: str = "latitude"
) -> DataFrame:
    """Pairs of point keys and polygon key where the point is in the closed area.

    Points with a null or NaN coordinate match nothing.
    """
    known = points.where(F.col(x).isNotNull() & F.col(y).isNotNull() & ~F.isnan(x) & ~F.isnan(y))
    boxed = known.select(F.struct(*point_key).alias("point"), F.col(x).alias("xmin"), F.col(y).alias("ymin"), F.col(x).alias("xmax"), F.col(y).alias("ymax"))
    placed = beside_slabs(nested_boxes(boxed, polygons, "point", polygon_key), polygons, polygon_key)
    slab = F.concat_ws(" ", polygon_key, "level", "strip")
    edges = F.flatten(F.transform("edges", lambda e: F.array(*(e[f] for f in EDGE_FIELDS))))
    inside = placed.where("inside").unionByName(placed.where("near").where(_point_within_edges(slab, edges, F.col("xmin"), F.col("ymin"))))
    return inside.select("point.*", polygon_key)
