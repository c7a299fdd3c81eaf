"""Polygon containment and related predicates, exact kernel and Spark joins."""

from __future__ import annotations

import json

import numpy as np
import pytest

from jts import Jts, geojson_to_wkt

from geointake.functions.planar import Shape, distance_many, distance_to, interiors_meet, intersects, shares_segment, within
from geointake.plans import districts
from geointake.sources.tables import DataFolder


def shape(parts):
    xs, ys, rings, counts = [], [], [], []
    for part in parts:
        counts.append(len(part))
        for ring in part:
            rings.append(len(ring))
            for x, y in ring:
                xs.append(x)
                ys.append(y)
    return Shape(xs, ys, rings, counts)


def box(a, b, c, d):
    return [[(a, b), (c, b), (c, d), (a, d), (a, b)]]


SQUARE = shape([box(0, 0, 10, 10)])
HOLED = shape([box(0, 0, 10, 10) + box(4, 4, 6, 6)])
U_SHAPE = shape([[[(0, 0), (10, 0), (10, 10), (6, 10), (6, 4), (4, 4), (4, 10), (0, 10), (0, 0)]]])
ISLANDS = shape([box(0, 0, 4, 4), box(6, 0, 10, 4)])

CASES = [
    ("plain", shape([box(1, 1, 2, 2)]), SQUARE, True),
    ("touching from inside", shape([box(0, 1, 2, 2)]), SQUARE, True),
    ("equal shapes", SQUARE, SQUARE, True),
    ("straddling", shape([box(9, 1, 11, 2)]), SQUARE, False),
    ("touching from outside", shape([box(10, 1, 11, 2)]), SQUARE, False),
    ("inside the hole", shape([box(4.5, 4.5, 5.5, 5.5)]), HOLED, False),
    ("filling the hole", shape([box(4, 4, 6, 6)]), HOLED, False),
    ("enclosing the hole", shape([box(3, 3, 7, 7)]), HOLED, False),
    ("vertices inside, edges cross the gap", shape([box(2, 6, 8, 7)]), U_SHAPE, False),
    ("vertices on boundary, interior outside", shape([box(4, 4, 6, 10)]), U_SHAPE, False),
    ("one part on each island", shape([box(1, 1, 2, 2), box(7, 1, 8, 2)]), ISLANDS, True),
    ("one part outside", shape([box(1, 1, 2, 2), box(11, 1, 12, 2)]), ISLANDS, False),
    ("interior point", Shape([5], [5], [1], [1]), SQUARE, True),
    ("boundary point", Shape([0], [5], [1], [1]), SQUARE, False),
    ("empty polygon", Shape([], [], [], []), SQUARE, False),
]


@pytest.mark.parametrize("name,a,b,expected", CASES, ids=[c[0] for c in CASES])
def test_within_cases(name, a, b, expected):
    assert within(a, b) is expected


def test_other_predicates():
    outside_touch = shape([box(10, 1, 11, 2)])
    corner_touch = shape([box(10, 10, 11, 12)])
    assert intersects(outside_touch, SQUARE) and shares_segment(outside_touch, SQUARE)
    assert not interiors_meet(outside_touch, SQUARE)
    assert intersects(corner_touch, SQUARE) and not shares_segment(corner_touch, SQUARE)
    assert interiors_meet(shape([box(9, 1, 11, 2)]), SQUARE)
    assert interiors_meet(SQUARE, SQUARE)
    assert not interiors_meet(shape([box(4, 4, 6, 6)]), HOLED)
    assert not intersects(shape([box(11, 11, 12, 12)]), SQUARE)
    assert distance_to(SQUARE, 13, 14) == 5.0
    assert distance_to(SQUARE, 5, 5) == 0.0
    assert distance_to(HOLED, 5, 5) == 1.0


def _brute_force_within(spark, folder: DataFolder) -> set[tuple[int, int]]:
    jts = Jts(spark)
    fps = {r.doitt_id: r.geometry for r in folder.footprints.select("doitt_id", "geometry").collect()}
    dis = {r.object_id: r.geometry for r in folder.districts.select("object_id", "geometry").collect()}
    dgeo = {k: jts.read(geojson_to_wkt(v)) for k, v in dis.items()}
    found = set()
    for fid, text in fps.items():
        if text is None or not json.loads(text)["coordinates"]:
            continue
        g = jts.read(geojson_to_wkt(text))
        env = g.getEnvelopeInternal()
        for did, d in dgeo.items():
            if d.getEnvelopeInternal().contains(env) and g.within(d):
                found.add((fid, did))
    return found


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_within_join_matches_jts(spark, request, folder_name):
    folder = DataFolder(spark, request.getfixturevalue(folder_name))
    got = {
        (r.doitt_id, r.object_id)
        for r in districts.footprints_within_districts(folder.footprints, folder.districts).collect()
    }
    assert got == _brute_force_within(spark, folder)


def test_within_join_plan_has_no_nested_loop(spark, sf001):
    folder = DataFolder(spark, sf001)
    plan = districts.footprints_within_districts(folder.footprints, folder.districts)
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in text and "Cartesian" not in text


def _jts_layer(spark, df, key):
    jts = Jts(spark)
    out = {}
    for r in df.select(key, "geometry").collect():
        if r.geometry is None or not json.loads(r.geometry)["coordinates"]:
            continue
        out[r[key]] = jts.read(geojson_to_wkt(r.geometry))
    return out


def _valid_points(spark, data_dir):
    from geointake.plans.ingest import valid_file_reports

    rows = valid_file_reports(DataFolder(spark, data_dir)).select(
        "file_id", "line_no", "bin", "longitude", "latitude"
    ).collect()
    return rows


def _point(spark, x, y):
    return Jts(spark).read(f"POINT ({x!r} {y!r})")


def test_point_in_footprint_matches_jts(spark, sf001):
    import math

    from geointake.plans import placement

    folder = DataFolder(spark, sf001)
    shapes = _jts_layer(spark, folder.footprints.dropDuplicates(["doitt_id"]), "doitt_id")
    by_bin = {}
    for r in folder.footprints.select("bin", "doitt_id").distinct().collect():
        if r.bin is not None:
            by_bin.setdefault(r.bin, set()).add(r.doitt_id)
    want = {}
    for r in _valid_points(spark, sf001):
        if r.bin not in by_bin:
            continue
        if r.longitude is None or r.latitude is None or math.isnan(r.longitude) or math.isnan(r.latitude):
            want[(r.file_id, r.line_no)] = None
            continue
        p = _point(spark, r.longitude, r.latitude)
        want[(r.file_id, r.line_no)] = any(shapes[d].covers(p) for d in by_bin[r.bin] if d in shapes)
    got = {(r.file_id, r.line_no): r.inside for r in placement.report_point_in_footprint(spark, sf001).collect()}
    assert got == want


def test_point_district_matches_jts(spark, sf001):
    import math

    from geointake.plans import placement

    folder = DataFolder(spark, sf001)
    shapes = _jts_layer(spark, folder.districts, "object_id")
    want = set()
    for r in _valid_points(spark, sf001):
        if r.longitude is None or r.latitude is None or math.isnan(r.longitude) or math.isnan(r.latitude):
            continue
        p = _point(spark, r.longitude, r.latitude)
        want |= {(r.file_id, r.line_no, d) for d, g in shapes.items() if g.covers(p)}
    got = {tuple(r) for r in placement.report_point_district(spark, sf001).collect()}
    assert got == want


def test_footprint_distance_matches_jts(spark, sf001):
    import math

    from geointake.plans import placement

    folder = DataFolder(spark, sf001)
    shapes = _jts_layer(spark, folder.footprints.dropDuplicates(["doitt_id"]), "doitt_id")
    by_bin = {}
    for r in folder.footprints.select("bin", "doitt_id").distinct().collect():
        if r.bin is not None:
            by_bin.setdefault(r.bin, set()).add(r.doitt_id)
    want = {}
    for r in _valid_points(spark, sf001):
        if r.longitude is None or r.latitude is None or math.isnan(r.longitude) or math.isnan(r.latitude):
            continue
        p = _point(spark, r.longitude, r.latitude)
        for d in by_bin.get(r.bin, ()):
            if d in shapes:
                want[(r.file_id, r.line_no, d)] = shapes[d].distance(p)
    got = {(r.file_id, r.line_no, r.doitt_id): r.distance for r in placement.report_footprint_distance(spark, sf001).collect()}
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert abs(got[k] - v) <= 1e-12


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_district_adjacency_matches_jts(spark, request, folder_name):
    from geointake.plans import placement

    folder = DataFolder(spark, request.getfixturevalue(folder_name))
    shapes = _jts_layer(spark, folder.districts, "object_id")
    want = {}
    ids = sorted(shapes)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            if shapes[a].intersects(shapes[b]):
                want[(a, b)] = shapes[a].intersection(shapes[b]).getDimension() >= 1
    got = {(r.object_id_a, r.object_id_b): r.shares_edge for r in placement.district_adjacency(spark, folder.data_dir).collect()}
    assert got == want


def test_building_clusters_match_jts(spark, sf001):
    from geointake.plans import placement

    folder = DataFolder(spark, sf001)
    shapes = _jts_layer(spark, folder.footprints.dropDuplicates(["doitt_id"]), "doitt_id")
    parent = {k: k for k in shapes}

    def find(k):
        while parent[k] != k:
            parent[k] = parent[parent[k]]
            k = parent[k]
        return k

    ids = sorted(shapes)
    for i, a in enumerate(ids):
        ea = shapes[a].getEnvelopeInternal()
        for b in ids[i + 1:]:
            if ea.intersects(shapes[b].getEnvelopeInternal()) and shapes[a].intersects(shapes[b]):
                ra, rb = find(a), find(b)
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for k in ids:
        groups.setdefault(find(k), []).append(k)
    want = {k: (min(g), len(g)) for g in groups.values() for k in g}
    got = {r.doitt_id: (r.cluster_id, r.cluster_size) for r in placement.building_clusters(spark, sf001).collect()}
    assert got == want


@pytest.mark.parametrize("folder_name", ["sf001"])
def test_nearest_footprint_matches_brute_force(spark, request, folder_name):
    import math

    from geointake.plans import placement

    data_dir = request.getfixturevalue(folder_name)
    folder = DataFolder(spark, data_dir)
    shapes = _jts_layer(spark, folder.footprints.dropDuplicates(["doitt_id"]), "doitt_id")
    known = {r.bin for r in folder.footprints.select("bin").distinct().collect() if r.bin is not None}
    want = {}
    for r in _valid_points(spark, data_dir):
        if r.bin in known or r.longitude is None or r.latitude is None:
            continue
        if math.isnan(r.longitude) or math.isnan(r.latitude):
            continue
        p = _point(spark, r.longitude, r.latitude)
        want[(r.file_id, r.line_no)] = min((shapes[d].distance(p), d) for d in shapes)
    got = {(r.file_id, r.line_no): (r.distance, r.doitt_id)
           for r in placement.nearest_footprint_for_unmatched(spark, data_dir).collect()}
    assert got.keys() == want.keys()
    for k, (dist, fid) in want.items():
        assert got[k][1] == fid and abs(got[k][0] - dist) <= 1e-12


def test_distances_of_many_points_equal_those_of_each():
    flat = [
        ([0, 4, 4, 0, 0, 1, 1, 3, 3, 1], [0, 0, 4, 4, 0, 1, 3, 3, 1, 1], [5, 5], [2]),  # with a hole
        ([0, 4, 4, 0], [0, 0, 4, 4], [4], [1]),  # not closed
        ([2], [2], [1], [1]),  # one position
        ([0, 4, 4, 4, 0], [0, 0, 0, 4, 0], [5], [1]),  # a position twice
    ]
    places = [(2.0, 2.0), (0.5, 0.5), (4.0, 1.0), (7.0, 8.0), (-1.0, 2.0)]
    cases = [(x, y, f) for f in flat for x, y in places]
    px, py, shapes = zip(*cases)
    got = distance_many(np.array(px), np.array(py), list(shapes))
    assert got.tolist() == [distance_to(Shape(*f), x, y) for x, y, f in cases]


def test_a_remote_point_meets_few_polygons(spark):
    from geointake.operators import nearest

    squares = [(20 * i + j, 0.001 * i, 0.001 * j, 0.001 * i + 0.0005, 0.001 * j + 0.0005) for i in range(20) for j in range(20)]
    boxes = spark.createDataFrame([(*s, *s[1:3]) for s in squares], "k long, xmin double, ymin double, xmax double, ymax double, vx double, vy double")
    points = spark.createDataFrame([(5.0, 7.0), (-3.0, 0.01), (0.00975, -2.0)], "x double, y double")
    pairs = nearest._far_pairs(points, boxes, "k", "x", "y", 0.001).collect()
    away = lambda p, s: max(s[1] - p.x, 0, p.x - s[3]) ** 2 + max(s[2] - p.y, 0, p.y - s[4]) ** 2
    for p in points.collect():
        met = {r.k for r in pairs if (r.x, r.y) == (p.x, p.y)}
        assert min(squares, key=lambda s: away(p, s))[0] in met and len(met) <= 40
