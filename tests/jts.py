"""An independent geometry check: JTS (shipped with Spark) through the JVM."""

from __future__ import annotations

import json


def _ring(ring):
    return "(" + ", ".join(f"{x!r} {y!r}" for x, y in ring) + ")"


def geojson_to_wkt(text: str | None) -> str | None:
    if text is None:
        return None
    g = json.loads(text)
    kind, coords = g["type"], g["coordinates"]
    if not coords:
        return f"{kind.upper()} EMPTY"
    if kind == "Point":
        return f"POINT ({coords[0]!r} {coords[1]!r})"
    if kind == "Polygon":
        return "POLYGON (" + ", ".join(_ring(r) for r in coords) + ")"
    if kind == "MultiPolygon":
        return "MULTIPOLYGON (" + ", ".join("(" + ", ".join(_ring(r) for r in p) + ")" for p in coords) + ")"
    raise ValueError(kind)


class Jts:
    def __init__(self, spark):
        self.reader = spark._jvm.org.locationtech.jts.io.WKTReader()

    def read(self, wkt: str):
        return self.reader.read(wkt)
