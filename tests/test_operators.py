"""Operators that must stay exact when one key holds a large share of the rows."""

from __future__ import annotations

import random
from pathlib import Path

import pandas as pd
from pyspark.sql import functions as F

from geointake.operators.components import connected_components
from geointake.operators.previous import with_previous


def _skewed_rows(n=3000, seed=5):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if i % 3 == 0 else f"k{rng.randint(0, 40)}"
        rows.append((key, rng.randint(0, 10_000), i, rng.choice([True, False, None])))
    return rows


def test_previous_row_across_range_partitions(spark):
    rows = _skewed_rows()
    df = spark.createDataFrame(rows, "key string, t int, seq int, flag boolean")
    got = {r.seq: (r.has_prev, r.prev_flag) for r in with_previous(df, "key", ["t", "seq"], ["flag"], partitions=16).collect()}
    pdf = pd.DataFrame(rows, columns=["key", "t", "seq", "flag"]).sort_values(["key", "t", "seq"])
    pdf["prev"] = pdf.groupby("key")["flag"].shift(1)
    pdf["first"] = pdf.groupby("key").cumcount() == 0
    for r in pdf.itertuples():
        has_prev, prev = got[r.seq]
        assert has_prev == (not r.first)
        if not r.first:
            want = None if pd.isna(r.prev) else bool(r.prev)
            assert prev == want


def test_components_on_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(0, 199)]
    nodes = spark.createDataFrame([(i,) for i in range(250)], "id long")
    edges = spark.createDataFrame(chain, "src long, dst long")
    got = {r.id: (r.component, r.component_size) for r in connected_components(nodes, edges).collect()}
    for i in range(200):
        assert got[i] == (0, 200)
    for i in range(200, 250):
        assert got[i] == (i, 1)


def test_components_of_a_wide_mesh_settle_in_few_rounds(spark):
    side = 60
    at = lambda x, y: F.xxhash64(x, y)
    cells = spark.range(side * side).select((F.col("id") % side).alias("x"), F.floor(F.col("id") / side).alias("y"))
    nodes = cells.select(at("x", "y").alias("id"))
    right = cells.where(F.col("x") < side - 1).select(at("x", "y").alias("src"), at(F.col("x") + 1, F.col("y")).alias("dst"))
    up = cells.where(F.col("y") < side - 1).select(at("x", "y").alias("src"), at(F.col("x"), F.col("y") + 1).alias("dst"))
    found = connected_components(nodes, right.union(up), max_rounds=12).groupBy("component").count().collect()
    assert [(r["component"], r["count"]) for r in found] == [(nodes.agg(F.min("id")).first()[0], side * side)]


def test_components_of_a_star_settle_in_two_rounds(spark):
    edges = spark.range(1, 2000).select(F.lit(1000000).cast("long").alias("src"), F.col("id").alias("dst"))
    nodes = edges.select(F.col("dst").alias("id")).union(edges.select("src").distinct())
    found = connected_components(nodes, edges, max_rounds=2).groupBy("component", "component_size").count().collect()
    assert [tuple(r) for r in found] == [(1, 2000, 2000)]
