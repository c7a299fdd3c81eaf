"""Containment by slabs of edges: large polygons, holes, borders and sizes of cells, against JTS."""

from __future__ import annotations

import json
import math
import random

from jts import Jts, geojson_to_wkt

from geointake.functions import planar
from geointake.operators import containment
from geointake.operators.spatial import polygon_layer


def ring(x, y, radius, corners, wobble=0.0, seed=1):
    rng = random.Random(seed)
    at = [(2 * math.pi * i / corners, radius * (1 + wobble * rng.uniform(-1, 1))) for i in range(corners)]
    points = [[x + r * math.cos(a), y + r * math.sin(a)] for a, r in at]
    return [*points, points[0]]


def square(x, y, side):
    return [[x, y], [x + side, y], [x + side, y + side], [x, y + side], [x, y]]


def layer(spark, shapes, key):
    rows = [(i, json.dumps({"type": "MultiPolygon", "coordinates": s})) for i, s in enumerate(shapes)]
    return polygon_layer(spark.createDataFrame(rows, f"{key} long, geometry string"), key), [r[1] for r in rows]


LARGE = [
    [[ring(0, 0, 5, 10_000, 0.02), square(-1, -1, 2)], [square(20, 0, 3)]],
    [[square(0, 0, 4)]],
    [[[[0, 0], [10, 0], [10, 10], [6, 10], [6, 4], [4, 4], [4, 10], [0, 10], [0, 0]]]],
    [[square(0.25, 0.25, 0.5)]],
]


def small_shapes():
    rng = random.Random(2)
    spots = [(rng.uniform(-6, 24), rng.uniform(-6, 11), rng.choice([0.01, 0.1, 0.7, 3])) for _ in range(500)]
    shapes = [[[square(*s)]] for s in spots]
    shapes += [[[square(0, 0, 1)]], [[square(0, 0, 4)]], [[square(-1, -1, 2)]], [[square(1, 0, 0.5)]], [[square(-2, -2, 4)]], [[square(20, 1, 1)], [square(2, 2, 0.1)]]]
    return shapes


def test_large_polygons_against_jts(spark):
    outer, outer_text = layer(spark, LARGE, "b")
    inner, inner_text = layer(spark, small_shapes(), "a")
    jts = Jts(spark)
    large, small = ([jts.read(geojson_to_wkt(t)) for t in texts] for texts in (outer_text, inner_text))
    want = {(i, j) for i, a in enumerate(small) for j, b in enumerate(large) if a.within(b)}
    found = [tuple(r) for r in containment.within_join(inner, outer, "a", "b").collect()]
    assert sorted(found) == sorted(want) and len(want) > 100


def test_points_against_the_whole_polygon(spark):
    outer, _ = layer(spark, LARGE, "b")
    rng = random.Random(3)
    spots = [(rng.uniform(-6, 24), rng.uniform(-6, 11)) for _ in range(800)] + [(0.0, 0.0), (4.0, 2.0), (-1.0, 0.0), (20.0, 3.0), (float("nan"), 0.0)]
    points = spark.createDataFrame([(i, x, y) for i, (x, y) in enumerate(spots)] + [(9000, None, 1.0)], "n long, longitude double, latitude double")
    want = set()
    for j, parts in enumerate(LARGE):
        rings = [r for part in parts for r in part]
        flat = [p for r in rings for p in r]
        shape = planar.Shape([p[0] for p in flat], [p[1] for p in flat], [len(r) for r in rings], [len(p) for p in parts])
        want |= {(i, j) for i, (x, y) in enumerate(spots) if x == x and shape.locate(x, y)[0] >= 0}
    found = [tuple(r) for r in containment.points_in_polygons(points, outer, ["n"], "b").collect()]
    assert sorted(found) == sorted(want) and len(want) > 100


def test_rows_stay_short(spark):
    """Small shapes meet a few edges of a large polygon, and no shape covers more than four cells."""
    outer, _ = layer(spark, LARGE, "b")
    inner, _ = layer(spark, [[[square(x / 10, 4.9, 0.001)]] for x in range(-20, 20)], "a")
    met = containment.beside_slabs(containment.nested_boxes(inner, outer, "a", "b"), outer, "b")
    assert met.where("b = 0").selectExpr("max(size(edges))").first()[0] < 1000
    assert containment.slabs(outer, "b").where("level = finest AND b = 0").selectExpr("avg(size(edges))").first()[0] < 100
    assert containment.sized_cells(outer, "b").groupBy("b").count().selectExpr("max(count)").first()[0] <= 4
