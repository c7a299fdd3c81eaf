"""Exact nearest polygon for each point: a grid for near ones, a tree of boxes for the rest.

First every point looks at the 3x3 block of grid cells around it.  Every
polygon outside that block is at least one cell away, so a candidate nearer
than one cell is the true nearest, and the point is settled.  Cells are made
so small that each holds few polygons.

The other points go down a tree.  Its leaves are the grid cells, each with
the box around its polygons; four neighbours make the node above.  A point
keeps the nodes that can hold its nearest polygon: those whose box is no
farther than some corner already known.  So a remote point meets a few nodes
per level, never all polygons around it.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geointake.functions import geometry as G
from geointake.operators.spatial import FLAT_PARTS, cell_cover, distance_udf, flat_args
from geointake.session import ensure_checkpoint_dir

log = logging.getLogger(__name__)

BOX = ("xmin", "ymin", "xmax", "ymax")
CORNER = ("vx", "vy")
# Tree levels up to this many nodes are broadcast; the top has at most TOP_NODES.
BROADCAST_NODES = 100_000
TOP_NODES = 16


def _least_distance(x: Column, y: Column, node: Column | None = None) -> Column:
    """From a point to a box."""
    xmin, ymin, xmax, ymax = (F.col(c) if node is None else node[c] for c in BOX)
    dx = F.greatest(xmin - x, F.lit(0.0), x - xmax)
    dy = F.greatest(ymin - y, F.lit(0.0), y - ymax)
    return F.sqrt(dx * dx + dy * dy)


def _corner_distance(x: Column, y: Column, node: Column | None = None) -> Column:
    """From a point to a polygon's corner; the nearest polygon is no farther."""
    vx, vy = (F.col(c) if node is None else node[c] for c in CORNER)
    return F.sqrt((vx - x) * (vx - x) + (vy - y) * (vy - y))


def _cell_size(boxes: DataFrame, cell: float) -> float | None:
    """``cell``, or less where its cells would hold several polygons; None without polygons."""
    corner = F.struct(G.cell_index("xmin", cell), G.cell_index("ymin", cell))
    found = boxes.agg(F.count(F.lit(1)).alias("n"), F.approx_count_distinct(corner).alias("cells")).first()
    return cell / math.sqrt(max(1.0, found["n"] / found["cells"])) if found["n"] else None


def _near_pairs(points: DataFrame, boxes: DataFrame, key: str, x: str, y: str, cell: float) -> DataFrame:
    """(x, y, key) of the polygons around each point that may be its nearest."""
    listed = cell_cover(boxes, [key, *BOX, *CORNER], cell, margin=1).groupBy("cell_x", "cell_y").agg(
        F.collect_list(F.struct(key, *BOX, *CORNER)).alias("around"))
    px, py = F.col(x), F.col(y)
    bound = F.array_min(F.transform("around", lambda p: _corner_distance(px, py, p)))
    met = points.withColumns({"cell_x": G.cell_index(x, cell), "cell_y": G.cell_index(y, cell)}).join(
        listed, ["cell_x", "cell_y"]).withColumn("bound", bound)
    kept = F.filter("around", lambda p: _least_distance(px, py, p) <= F.col("bound"))
    return met.select(x, y, F.explode(F.transform(kept, lambda p: p[key])).alias(key))


def _tree(boxes: DataFrame, cell: float) -> list[tuple[DataFrame, int]]:
    """Levels of nodes with their numbers, leaves first: cell_x, cell_y, the box around all polygons and a corner."""
    around = [F.min("xmin").alias("xmin"), F.min("ymin").alias("ymin"), F.max("xmax").alias("xmax"), F.max("ymax").alias("ymax")]
    corner = F.min(F.struct(*CORNER)).alias("corner")
    cells = [G.cell_index("xmin", cell).alias("cell_x"), G.cell_index("ymin", cell).alias("cell_y")]
    levels: list[tuple[DataFrame, int]] = []
    while not levels or levels[-1][1] > TOP_NODES:
        below = levels[-1][0] if levels else boxes
        nodes = below.groupBy(*cells).agg(*around, corner).select("cell_x", "cell_y", *BOX, "corner.*").checkpoint(eager=True)
        levels.append((nodes, nodes.count()))
        cells = [F.shiftright(c, 1).alias(c) for c in ("cell_x", "cell_y")]
    return levels


def _far_pairs(points: DataFrame, boxes: DataFrame, key: str, x: str, y: str, cell: float) -> DataFrame:
    """As ``_near_pairs``, for points with any distance to the polygons."""
    per_point = Window.partitionBy(x, y)

    def promising(met: DataFrame) -> DataFrame:
        px, py = F.col(x), F.col(y)
        bound = met.withColumn("bound", F.min(_corner_distance(px, py)).over(per_point))
        return bound.where(_least_distance(px, py) <= F.col("bound"))

    levels = _tree(boxes, cell)
    kept = promising(points.repartition(x, y).crossJoin(F.broadcast(levels[-1][0]))).select(x, y, "cell_x", "cell_y")
    for nodes, count in levels[-2::-1]:
        above = nodes.withColumns({"up_x": F.shiftright("cell_x", 1), "up_y": F.shiftright("cell_y", 1)})
        kept = promising(
            kept.select(x, y, F.col("cell_x").alias("up_x"), F.col("cell_y").alias("up_y"))
            .join(F.broadcast(above) if count <= BROADCAST_NODES else above, ["up_x", "up_y"])
        ).select(x, y, "cell_x", "cell_y")
    leaves = boxes.withColumns({"cell_x": G.cell_index("xmin", cell), "cell_y": G.cell_index("ymin", cell)})
    return promising(kept.join(leaves, ["cell_x", "cell_y"])).select(x, y, key)


def nearest_polygons(
    points: DataFrame,
    polygons: DataFrame,
    polygon_key: str,
    x: str = "x",
    y: str = "y",
    base_cell: float = 0.001,
) -> DataFrame:
    """(x, y, polygon_key, distance) of the nearest polygon to each distinct point.

    ``polygons`` is a layer from ``polygon_layer``.  Ties go to the smaller key.
    """
    spark = points.sparkSession
    ensure_checkpoint_dir(spark)
    boxes = polygons.select(polygon_key, *BOX, F.col("g_xs")[0].alias("vx"), F.col("g_ys")[0].alias("vy"))
    cell = _cell_size(boxes, base_cell)
    if cell is None:
        return spark.createDataFrame([], f"{x} double, {y} double, {polygon_key} long, distance double")
    shapes = polygons.select(polygon_key, *[F.col(f"g_{k}") for k in FLAT_PARTS])

    def nearest(pairs: DataFrame) -> DataFrame:
        exact = pairs.join(shapes, polygon_key).select(
            x, y, polygon_key, distance_udf(F.col(x), F.col(y), *flat_args("g")).alias("distance"))
        return exact.groupBy(x, y).agg(F.min(F.struct("distance", polygon_key)).alias("b")).select(
            x, y, F.col(f"b.{polygon_key}").alias(polygon_key), F.col("b.distance").alias("distance"))

    places = points.select(x, y).distinct().checkpoint(eager=True)
    near = nearest(_near_pairs(places, boxes, polygon_key, x, y, cell)).where(
        F.col("distance") < F.lit(cell)).checkpoint(eager=True)
    far = places.join(near, [x, y], "left_anti").checkpoint(eager=True)
    if far.isEmpty():
        return near
    log.info("nearest search: cells of %.6f settled the near points", cell)
    return near.unionByName(nearest(_far_pairs(far, boxes, polygon_key, x, y, cell)))


def nearest_for_points(
    points: DataFrame, keys: Sequence[str], polygons: DataFrame, polygon_key: str,
    x: str = "longitude", y: str = "latitude",
) -> DataFrame:
    """Attach the nearest polygon and its distance to each keyed point row."""
    coords = points.select(*keys, F.col(x).alias("x"), F.col(y).alias("y"))
    nearest = nearest_polygons(coords, polygons, polygon_key)
    return coords.join(nearest, ["x", "y"]).select(*keys, polygon_key, "distance")
