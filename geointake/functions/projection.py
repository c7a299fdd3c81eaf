"""Project longitude and latitude to a conic grid, and measure areas there, as JVM-side expressions."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

US_SURVEY_FOOT = 1200 / 3937  # metres


@dataclass(frozen=True)
class Lambert:
    """A Lambert conformal conic projection with two standard parallels.

    Angles are in degrees; the ellipsoid's axis and the false origin are in the grid's unit.
    """

    axis: float
    inverse_flattening: float
    parallels: tuple[float, float]
    origin: tuple[float, float]  # longitude, latitude
    false_origin: tuple[float, float]

    def project(self, longitude: Column, latitude: Column) -> tuple[Column, Column]:
        """East and north of a point."""
        flattening = 1 / self.inverse_flattening
        e = math.sqrt(flattening * (2 - flattening))

        def circle(degrees: float) -> float:
            sine = math.sin(math.radians(degrees))
            return math.cos(math.radians(degrees)) / math.sqrt(1 - (e * sine) ** 2)

        def cone(degrees: float) -> float:
            sine = e * math.sin(math.radians(degrees))
            return math.tan(math.pi / 4 - math.radians(degrees) / 2) / ((1 - sine) / (1 + sine)) ** (e / 2)

        first, second = self.parallels
        n = math.log(circle(first) / circle(second)) / math.log(cone(first) / cone(second))
        scale = self.axis * circle(first) / (n * cone(first) ** n)
        sine = F.sin(F.radians(latitude)) * e
        t = F.tan(math.pi / 4 - F.radians(latitude) / 2) / F.pow((1 - sine) / (1 + sine), F.lit(e / 2))
        radius = F.pow(t, F.lit(n)) * scale
        angle = F.radians(longitude - self.origin[0]) * n
        east, north = self.false_origin
        return F.sin(angle) * radius + east, (north + scale * cone(self.origin[1]) ** n) - F.cos(angle) * radius


# The State Plane zone "New York Long Island" on NAD83, in US survey feet.
LONG_ISLAND_FEET = Lambert(
    axis=6378137 / US_SURVEY_FOOT, inverse_flattening=298.257222101,
    parallels=(41 + 2 / 60, 40 + 40 / 60), origin=(-74, 40 + 10 / 60), false_origin=(984250, 0),
)


def projected(geom: str, projection: Lambert) -> Column:
    """The geometry struct with every position projected."""
    position = lambda p: F.array(*projection.project(p[0], p[1]))
    coords = F.transform(F.col(geom)["coords"], lambda part: F.transform(part, lambda ring: F.transform(ring, position)))
    return F.when(F.col(geom).isNotNull(), F.struct(F.col(geom)["type"].alias("type"), coords.alias("coords")))


def planar_area(geom: str) -> Column:
    """Each polygon's shell minus its holes, summed; rings may run either way and start anywhere."""

    def ring_area(ring: Column) -> Column:
        # Seen from the ring's first position, so that large coordinates cost no digits.
        x, y = F.get(F.get(ring, F.lit(0)), F.lit(0)), F.get(F.get(ring, F.lit(0)), F.lit(1))
        cross = F.zip_with(ring, F.slice(ring, 2, F.size(ring)), lambda p, q: (p[0] - x) * (q[1] - y) - (q[0] - x) * (p[1] - y))
        return F.abs(F.aggregate(cross, F.lit(0.0), lambda total, c: total + F.coalesce(c, F.lit(0.0)))) / 2

    def polygon_area(rings: Column) -> Column:
        areas = F.transform(rings, ring_area)
        return F.aggregate(areas, F.lit(0.0), lambda total, a: total - a) + 2 * F.coalesce(F.get(areas, F.lit(0)), F.lit(0.0))

    return F.aggregate(F.transform(F.col(geom)["coords"], polygon_area), F.lit(0.0), lambda total, a: total + a)
