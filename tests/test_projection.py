"""Projection against a published example, and measured layers against plain arithmetic."""

from __future__ import annotations

import json
import math
import os

import pytest
from pyspark.sql import functions as F

from geointake.functions.projection import LONG_ISLAND_FEET, Lambert


def test_published_example_and_origin(spark):
    # The worked example for two standard parallels: Texas South Central on Clarke 1866, in US survey feet.
    texas = Lambert(20925832.16, 294.97870, (28 + 23 / 60, 30 + 17 / 60), (-99, 27 + 50 / 60), (2000000, 0))
    at = lambda grid, x, y: spark.range(1).select(*grid.project(F.lit(x), F.lit(y))).first()
    assert at(texas, -96.0, 28.5) == pytest.approx((2963503.91, 254759.80), abs=0.02)
    assert at(LONG_ISLAND_FEET, -74.0, 40 + 10 / 60) == pytest.approx((984250, 0), abs=1e-6)


def _area(ring):
    return abs(sum(a[0] * b[1] - b[0] * a[1] for a, b in zip(ring, ring[1:] + ring[:1]))) / 2


def _parts(shape):
    coords = shape.get("coordinates") or []
    return [coords] if shape.get("type") == "Polygon" and coords else coords
