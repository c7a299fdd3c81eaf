"""Geometry columns as JVM-side expressions.

A geometry is ``struct<type: string, coords: array<array<array<array<double>>>>>``:
parts, then rings (ring 0 is the shell, the rest are holes), then positions
``[x, y]``.  Simpler GeoJSON types are wrapped to that depth and ``type``
restores them on output.  x is longitude and y latitude, read planar.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

COORDS_TYPE = T.ArrayType(T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType()))))
GEOMETRY_TYPE = T.StructType(
    [T.StructField("type", T.StringType()), T.StructField("coords", COORDS_TYPE)]
)

def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def geometry_from_variant(doc: str | Column, kind: str | Column) -> Column:
    """The geometry struct from a parsed GeoJSON VARIANT and its ``type`` string."""
    doc, kind = _col(doc), _col(kind)

    def coords_as(schema: str) -> Column:
        return F.try_variant_get(doc, "$.coordinates", schema)

    point = coords_as("array<double>")
    coords = (
        F.when(kind == "Point", F.when(F.size(point) == 0, F.array().cast(COORDS_TYPE)).otherwise(
            F.array(F.array(F.array(point)))))
        .when(kind == "MultiPoint", F.transform(coords_as("array<array<double>>"), lambda p: F.array(F.array(p))))
        .when(kind == "LineString", F.array(F.array(coords_as("array<array<double>>"))))
        .when(kind == "MultiLineString", F.transform(coords_as("array<array<array<double>>>"), lambda ln: F.array(ln)))
        .when(kind == "Polygon", F.array(coords_as("array<array<array<double>>>")))
        .when(kind == "MultiPolygon", coords_as("array<array<array<array<double>>>>"))
    )
    return F.when(kind.isNotNull(), F.struct(kind.alias("type"), coords.alias("coords")))


def from_geojson(text: str | Column) -> Column:
    """Parse GeoJSON geometry text into the geometry struct; null stays null.

    Malformed text gives null.  For whole layers prefer
    ``geointake.operators.spatial.with_geometry``, which parses each text once.
    """
    doc = F.try_parse_json(_col(text))
    return geometry_from_variant(doc, F.try_variant_get(doc, "$.type", "string"))


def positions(geom: str | Column) -> Column:
    """All positions of all rings, closing ones included."""
    return F.flatten(F.flatten(_col(geom)["coords"]))


def vertex_count(geom: str | Column) -> Column:
    return F.size(positions(geom))


def is_empty(geom: str | Column) -> Column:
    """TRUE for a geometry without positions, NULL for a null geometry."""
    return F.when(_col(geom).isNotNull(), vertex_count(geom) == 0)


def xs(geom: str | Column) -> Column:
    return F.transform(positions(geom), lambda p: p[0])


def ys(geom: str | Column) -> Column:
    return F.transform(positions(geom), lambda p: p[1])


def ring_sizes(geom: str | Column) -> Column:
    """Positions per ring, in ring order across all parts."""
    return F.flatten(F.transform(_col(geom)["coords"], lambda part: F.transform(part, F.size)))


def part_rings(geom: str | Column) -> Column:
    """Rings per part."""
    return F.transform(_col(geom)["coords"], F.size)


def bounds(geom: str | Column) -> dict[str, Column]:
    """xmin, ymin, xmax, ymax over all positions; null when null or empty."""
    x, y = xs(geom), ys(geom)
    return {
        "xmin": F.array_min(x),
        "ymin": F.array_min(y),
        "xmax": F.array_max(x),
        "ymax": F.array_max(y),
    }


def flat_columns(geom: str | Column, prefix: str) -> dict[str, Column]:
    """The flattened arrays the planar kernels take, named ``<prefix>_<part>``."""
    return {
        f"{prefix}_xs": xs(geom),
        f"{prefix}_ys": ys(geom),
        f"{prefix}_rings": ring_sizes(geom),
        f"{prefix}_parts": part_rings(geom),
    }


def to_geojson(geom: str | Column) -> Column:
    """Geometry struct back to GeoJSON geometry text; null stays null."""
    g = _col(geom)
    kind, coords = g["type"], g["coords"]

    def doc(inner: Column) -> Column:
        return F.concat(F.lit('{"type": "'), kind, F.lit('", "coordinates": '), inner, F.lit("}"))

    inner = (
        F.when(kind == "Point", F.when(F.size(coords) == 0, F.lit("[]")).otherwise(
            F.to_json(coords[0][0][0])))
        .when(kind == "MultiPoint", F.to_json(F.transform(coords, lambda p: p[0][0])))
        .when(kind == "LineString", F.to_json(coords[0][0]))
        .when(kind == "MultiLineString", F.to_json(F.transform(coords, lambda ln: ln[0])))
        .when(kind == "Polygon", F.when(F.size(coords) == 0, F.lit("[]")).otherwise(
            F.to_json(coords[0])))
        .when(kind == "MultiPolygon", F.to_json(coords))
    )
    return F.when(g.isNotNull(), doc(inner))


def cell_index(value: str | Column, cell_size: float) -> Column:
    """Grid cell of a coordinate: floor(value / cell_size), as an integer."""
    return F.floor(_col(value) / F.lit(cell_size)).cast("int")


def curve_position(longitude: Column, latitude: Column) -> Column:
    """Where a point lies on a Z-shaped curve over the globe (cells of about a metre); null for a null point.

    The bits of both coordinates take turns, so points near each other mostly have close positions.
    """

    def spread(degrees: Column, span: int) -> Column:
        cell = F.floor((degrees + span / 2) / span * (1 << 25)).cast("long")
        bits = F.when(cell < 0, 0).when(cell >= 1 << 25, (1 << 25) - 1).otherwise(cell).cast("long")
        for shift in (16, 8, 4, 2, 1):
            kept = sum(1 << bit for bit in range(0, 64, 2 * shift) for bit in range(bit, bit + shift) if bit < 63)
            bits = bits.bitwiseOR(F.shiftleft(bits, shift)).bitwiseAND(F.lit(kept).cast("long"))
        return bits

    return spread(longitude, 360).bitwiseOR(F.shiftleft(spread(latitude, 180), 1))
