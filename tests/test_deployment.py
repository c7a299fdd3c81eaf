"""Stored tables over time: layer downloads, weekly runs, repairs and building states."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_bag, spark_rows

from geointake.plans.buildings import BuildingStatusTable
from geointake.plans.districts import district_summary
from geointake.plans.ingest import valid_file_reports
from geointake.plans.placement import (
    flooded_buildings,
    distinct_points_in_own_footprint,
    footprint_point_mismatch_by_source,
    report_point_in_footprint,
)
from geointake.sources.tables import DataFolder


def square(x, y, size):
    ring = [[x, y], [x + size, y], [x + size, y + size], [x, y + size], [x, y]]
    return json.dumps({"type": "Polygon", "coordinates": [ring]})


def stand_in(total, fail_from=None):
    """Answers requests like a service that holds ``total`` features made up for the test."""
    geometry = json.loads(square(0, 0, 1))

    def answer(url, params):
        assert params["returnGeometry"] == "true" and params["where"] == "1=1"
        start, size = params["resultOffset"], params["resultRecordCount"]
        if fail_from is not None and start >= fail_from:
            raise RuntimeError("status 500")
        features = [{"type": "Feature", "properties": {"object_id": i}, "geometry": geometry}
                    for i in range(start, min(start + size, total))]
        return json.dumps({"type": "FeatureCollection", "features": features})

    return answer


def test_building_status_after_each_file(spark, sf001, tmp_path):
    folder = DataFolder(spark, sf001)
    valid = valid_file_reports(folder).checkpoint()
    status = BuildingStatusTable(spark, f"{tmp_path}/status", folder.report_files)
    status.merge_files(valid)
    now = spark_rows(status.table())
    status.merge_files(valid)
    assert_same_bag(spark_rows(status.table()), now)
    files = [r.file_id for r in valid.select("time_updated", "file_id").distinct().orderBy("time_updated", "file_id").collect()]
    middle = files[len(files) // 2]
    early = BuildingStatusTable(spark, f"{tmp_path}/early", folder.report_files)
    early.merge_files(valid.where(F.col("file_id").isin(files[:len(files) // 2 + 1])))
    assert_same_bag(spark_rows(status.table(after_file=middle)), spark_rows(early.table()))
    # After a file without valid lines the table is as it was before it.
    later = folder.report_files.where(F.col("file_id") == middle).select(F.lit(-1).cast("long").alias("file_id"), (
        F.col("delivered_at") + F.expr("INTERVAL 1 MICROSECOND")).alias("delivered_at"))
    status.report_files = folder.report_files.select("file_id", "delivered_at").union(later)
    assert_same_bag(spark_rows(status.table(after_file=-1)), spark_rows(early.table()))


def test_mismatch_counts_equal_the_single_points(spark, sf001):
    sources = DataFolder(spark, sf001).report_files.select("file_id", "source")
    want = report_point_in_footprint(spark, sf001).join(sources, "file_id").groupBy("source").agg(
        F.count(F.lit(1)).alias("judged"), F.count_if(~F.col("inside")).alias("outside"))
    got = footprint_point_mismatch_by_source(spark, sf001).where("source != 'app'")
    assert_same_bag(spark_rows(got, want.columns), spark_rows(want))


def test_distinct_points_are_judged_in_one_pass(spark):
    footprints = spark.createDataFrame(
        [(1, "A", square(0, 0, 1)), (2, "A", square(5, 5, 1)), (3, "B", None), (4, None, square(0, 0, 9))], "doitt_id long, bin string, geometry string")
    rows = [("A", 5.5, 5.5), ("A", 3.0, 3.0), ("A", None, 5.5), ("B", 0.5, 0.5), ("C", 0.5, 0.5)]
    points = spark.createDataFrame(rows, "bin string, longitude double, latitude double").crossJoin(spark.range(7, 8).withColumnRenamed("id", "n"))
    got = distinct_points_in_own_footprint(points, footprints)
    assert_same_bag(spark_rows(got.select("bin", "longitude", "n", "inside")),
                    [("A", 5.5, 7, True), ("A", 3.0, 7, False), ("A", None, 7, None), ("B", 0.5, 7, False)])
    assert got._jdf.queryExecution().optimizedPlan().toString().count("Range (") == 1


def test_flooded_buildings_touching_inside_and_in_parts(spark):
    parts = json.dumps({"type": "MultiPolygon", "coordinates": [
        json.loads(square(9, 9, 0.1))["coordinates"], json.loads(square(0.01, 0.01, 0.01))["coordinates"]]})
    footprints = spark.createDataFrame(
        [(1, "A", square(0.1, 0.0, 0.1)), (2, "A", parts), (2, "A", parts), (3, "B", square(0.2, 0.2, 0.1)),
         (4, None, square(0, 0, 0.1)), (5, "C", None)], "doitt_id long, bin string, geometry string")
    extents = spark.createDataFrame([(7, square(0.0, 0.0, 0.1)), (8, None)], "extent_id int, geometry string")
    assert spark_rows(flooded_buildings(footprints, extents)) == [(7, "A", 2)]
