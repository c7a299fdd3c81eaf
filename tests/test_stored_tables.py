"""Withdrawn files, tables named in SQL, column profiles, layer versions and episodes."""

from __future__ import annotations

import datetime as dt
import os
import pathlib
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from helpers import duck_rows

from geointake.functions.geometry import curve_position
from geointake.operators.profile import column_profile
from geointake.operators.sessions import DAY, day_summary, episodes
from geointake.plans.ingest import REPORT_COLUMNS
from geointake.plans.layer_refresh import LayerVersions
from geointake.plans.quality import redelivered_files


@pytest.fixture(params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_profile_of_odd_values(spark):
    rows = [(0.0, ""), (-0.0, " "), (float("nan"), None), (float("nan"), "a"), (None, "A")]
    table = spark.createDataFrame(rows, "x double, y string")
    assert sorted(map(tuple, column_profile(table).collect())) == [("x", 5, 1, 2), ("y", 5, 1, 4)]
    assert sorted(map(tuple, column_profile(table.limit(0)).collect())) == [("x", 0, 0, 0), ("y", 0, 0, 0)]


def test_a_failed_refresh_keeps_the_layer(spark, tmp_path):
    layer = LayerVersions(spark, f"{tmp_path}/layer", "id")
    square = '{"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [1, 1], [0, 0]]]}'
    made = lambda *rows: spark.createDataFrame([(*r, square) for r in rows], "id long, height double, name string, geometry string")
    nan = float("nan")
    layer.refresh(made((1, nan, None), (2, 1.0, "b"), (2, 1.0, "b"), (3, 1.0, "c")))
    newer = made((1, nan, None), (2, None, "B"), (4, 1.0, "d"))
    with pytest.raises(Exception, match="broken"):
        layer.refresh(newer.withColumn("name", F.when(F.col("id") == 4, F.raise_error(F.lit("broken"))).otherwise(F.col("name"))))
    assert sorted(r.id for r in layer.read().collect()) == [1, 2, 2, 3]
    assert sorted(map(tuple, layer.refresh(newer).collect())) == [
        (2, "changed", ["height", "name"]), (3, "removed", []), (4, "added", [])]
    assert sorted(r.id for r in layer.read().collect()) == [1, 2, 4]
    assert layer.refresh(newer).isEmpty()


def test_episodes_equal_a_plain_loop(spark):
    rng = random.Random(1)
    start, day = dt.datetime(2026, 1, 1), dt.timedelta(days=1)
    moments = {(k, start + rng.random() * 40 * day) for k in "abc" for _ in range(30)}
    moments |= {("d", start), ("d", start + day), ("e", start), ("e", start + day - dt.timedelta(microseconds=1))}
    want, last = [], None
    for key, moment in sorted(moments):
        if last is None or last[0] != key or moment - last[2] >= day:
            last = [key, moment, moment, 0]
            want.append(last)
        last[2:] = moment, last[3] + 1
    table = spark.createDataFrame(sorted(moments), "k string, t timestamp_ntz")
    days = table.groupBy("k", F.to_date("t").alias(DAY)).agg(*day_summary("t"))
    assert sorted(map(tuple, episodes(days, "k").collect())) == sorted(map(tuple, want))


def test_curve_position_takes_bits_in_turn(spark):
    rng = random.Random(2)
    points = [(rng.uniform(-180, 180), rng.uniform(-90, 90)) for _ in range(50)] + [(180.0, 90.0), (-180.0, -90.0), (None, 1.0)]

    def place(x, y):
        if x is None:
            return None
        cells = [min(int((v + span / 2) / span * 2**25), 2**25 - 1) for v, span in ((x, 360), (y, 180))]
        return sum((cell >> bit & 1) << 2 * bit + turn for turn, cell in enumerate(cells) for bit in range(25))

    table = spark.createDataFrame(points, "x double, y double")
    assert [r[0] for r in table.select(curve_position(F.col("x"), F.col("y"))).collect()] == [place(*p) for p in points]
