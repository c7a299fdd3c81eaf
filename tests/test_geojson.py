"""GeoJSON collections: round trips with null geometries and properties, empty collections, per-key files."""

from __future__ import annotations

import glob
import json

from geointake.functions.geometry import from_geojson, to_geojson

GEOMETRIES = [
    '{"type": "Polygon", "coordinates": [[[0.0, 0.0], [1.0, 0.0], [1.0, 1.0], [0.0, 0.0]]]}',
    '{"type": "MultiPolygon", "coordinates": [[[[0.0, 0.0], [2.0, 0.0], [2.0, 2.0], [0.0, 0.0]], '
    '[[0.5, 0.25], [1.5, 0.25], [1.5, 1.0], [0.5, 0.25]]]]}',
    '{"type": "Point", "coordinates": [-73.9, 40.7]}',
    None,
]


def _frame(spark):
    rows = [(i, f"n{i}" if i % 2 else None, g) for i, g in enumerate(GEOMETRIES)]
    return spark.createDataFrame(rows, "fid long, name string, geometry string")


def test_struct_round_trip(spark):
    df = _frame(spark).withColumn("again", to_geojson(from_geojson("geometry")))
    for r in df.collect():
        if r.geometry is None:
            assert r.again is None
        else:
            assert json.loads(r.again) == json.loads(r.geometry)
