"""Placing reports by their own coordinates, and relations among map features.

Reports name a building, but they also carry coordinates.  These jobs test
those coordinates against the named footprint and against districts, and
relate features of one layer to each other (touching districts, clusters
of touching buildings).  Candidate pairs always come from a grid equi-join
and a box filter; the exact planar test runs only on survivors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geointake.operators.components import connected_components
from geointake.operators.containment import points_in_polygons
from geointake.operators.spatial import (
    FLAT_PARTS,
    candidate_pairs,
    distance_udf,
    flat_args,
    intersects_udf,
    locate_point_udf,
    pair_test,
    polygon_layer,
    shares_segment_udf,
    interiors_meet_udf,
)
from geointake.plans.districts import district_polygons, footprint_polygons, footprints_within_districts
from geointake.plans.ingest import valid_app_reports, valid_file_reports
from geointake.sources.tables import DataFolder

# Footprints are small; a finer grid keeps building-to-building candidates few.
BUILDING_CELL = 0.002


def _has_point():
    return (
        F.col("longitude").isNotNull() & F.col("latitude").isNotNull()
        & ~F.isnan("longitude") & ~F.isnan("latitude")
    )


def points_in_own_footprint(points: DataFrame, keys: list[str], footprints: DataFrame) -> DataFrame:
    """``points`` whose BIN a footprint carries, with ``inside``: whether one of those footprints holds the point.

    ``keys`` identify a point.  A point without coordinates gets null.
    """
    bins = footprints.where(F.col("bin").isNotNull()).select("bin", "doitt_id").distinct()
    matched = points.join(bins.select("bin").distinct(), "bin", "left_semi")
    shapes = footprint_polygons(footprints).select("doitt_id", *[F.col(f"g_{k}") for k in FLAT_PARTS])
    candidates = matched.where(_has_point()).join(bins, "bin").repartition(*keys)
    located = (
        candidates.join(shapes, "doitt_id")
        .withColumn("loc", locate_point_udf(F.col("longitude"), F.col("latitude"), *flat_args("g")))
        .groupBy(*keys)
        .agg(F.max(F.col("loc") >= 0).alias("hit"))
    )
    return matched.join(located, keys, "left").withColumn(
        "inside", F.when(_has_point(), F.coalesce("hit", F.lit(False)))).drop("hit")


def distinct_points_in_own_footprint(points: DataFrame, footprints: DataFrame) -> DataFrame:
    """As :func:`points_in_own_footprint`, for ``points`` without repeated rows.

    The points carry all their columns through the test, so they are read and shuffled for one branch only.
    """
    bins = footprints.where(F.col("bin").isNotNull()).select("bin", "doitt_id").distinct()
    shapes = footprint_polygons(footprints).select("doitt_id", *[F.col(f"g_{k}") for k in FLAT_PARTS])
    # A building without a shape, or a point without coordinates, has no location but stays.
    located = points.join(bins, "bin").repartition(*points.columns).join(shapes, "doitt_id", "left").withColumn(
        "loc", locate_point_udf(F.col("longitude"), F.col("latitude"), *flat_args("g")))
    return located.groupBy(*points.columns).agg(F.max(F.col("loc") >= 0).alias("hit")).withColumn(
        "inside", F.when(_has_point(), F.coalesce("hit", F.lit(False)))).drop("hit")


def report_point_in_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each valid line's point lies in a footprint carrying its BIN."""
    folder = DataFolder(spark, data_dir)
    lines = valid_file_reports(folder).select("file_id", "line_no", "bin", "longitude", "latitude")
    placed = points_in_own_footprint(lines, ["file_id", "line_no"], folder.footprints)
    return placed.select("file_id", "line_no", "bin", "inside")


def footprint_point_mismatch_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel: valid reports whose point misses their building, ranked from the smallest share.

    Reports are first counted per building and point, so a point that many
    reports share is tested once.
    """
    folder = DataFolder(spark, data_dir)
    place = ["source", "bin", "longitude", "latitude"]
    reports = valid_file_reports(folder).select(*place).unionByName(
        valid_app_reports(folder.app_reports).withColumn("source", F.lit("app")).select(*place))
    points = reports.groupBy(*place).agg(F.count(F.lit(1)).alias("n"))
    per_source = distinct_points_in_own_footprint(points, folder.footprints).groupBy("source").agg(
        F.sum("n").alias("judged"),
        F.sum(F.when(F.col("inside"), 0).otherwise(F.col("n"))).alias("outside"),
    ).withColumn("share", F.col("outside") / F.col("judged"))
    # One row per channel: a handful of rows in one window.
    return per_source.withColumn("rank", F.rank().over(Window.orderBy("share")))


def _point_districts(folder: DataFolder) -> DataFrame:
    lines = valid_file_reports(folder).select("file_id", "line_no", "longitude", "latitude")
    return points_in_polygons(lines, district_polygons(folder.districts), ["file_id", "line_no"], "object_id")


def report_point_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """(file_id, line_no, object_id) for districts whose closed area holds the line's point."""
    return _point_districts(DataFolder(spark, data_dir)).select("file_id", "line_no", "object_id")


def district_assignment_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per district: lines placed by footprint, by point, and by both."""
    folder = DataFolder(spark, data_dir)
    valid = valid_file_reports(folder).select("file_id", "line_no", "bin")
    within = footprints_within_districts(folder.footprints, folder.districts)
    fp_bins = folder.footprints.where(F.col("bin").isNotNull()).select("bin", "doitt_id").distinct()
    by_fp = valid.join(fp_bins, "bin").join(within, "doitt_id").select(
        "object_id", "file_id", "line_no"
    ).distinct().withColumn("f", F.lit(True))
    by_pt = _point_districts(folder).select("object_id", "file_id", "line_no").distinct().withColumn("p", F.lit(True))
    both = by_fp.join(by_pt, ["object_id", "file_id", "line_no"], "full_outer")
    per = both.groupBy("object_id").agg(
        F.count_if(F.col("f")).alias("by_footprint"),
        F.count_if(F.col("p")).alias("by_point"),
        F.count_if(F.col("f") & F.col("p")).alias("both"),
    )
    return folder.districts.select("object_id").join(per, "object_id", "left").select(
        "object_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("by_footprint", "by_point", "both")]
    )


def report_footprint_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance from each valid line's point to each footprint carrying its BIN."""
    folder = DataFolder(spark, data_dir)
    lines = valid_file_reports(folder).where(_has_point()).select(
        "file_id", "line_no", "bin", "longitude", "latitude"
    )
    fp = folder.footprints.where(F.col("bin").isNotNull()).select("bin", "doitt_id").distinct()
    shapes = footprint_polygons(folder.footprints).select("doitt_id", *[F.col(f"g_{k}") for k in FLAT_PARTS])
    return lines.join(fp, "bin").repartition("file_id", "line_no").join(shapes, "doitt_id").select(
        "file_id", "line_no", "doitt_id",
        distance_udf(F.col("longitude"), F.col("latitude"), *flat_args("g")).alias("distance"),
    )


def district_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of districts whose closed areas meet, and whether they share an edge or area."""
    dis = district_polygons(DataFolder(spark, data_dir).districts)
    left = dis.withColumnRenamed("object_id", "object_id_a")
    right = dis.withColumnRenamed("object_id", "object_id_b")
    pairs = candidate_pairs(left, right, "object_id_a", "object_id_b").where(
        F.col("object_id_a") < F.col("object_id_b")
    )
    touching = pair_test(pairs, left, right, "object_id_a", "object_id_b", intersects_udf, "meets").where("meets")
    seg = pair_test(touching.select("object_id_a", "object_id_b"), left, right, "object_id_a", "object_id_b",
                    shares_segment_udf, "seg")
    area = pair_test(touching.select("object_id_a", "object_id_b"), left, right, "object_id_a", "object_id_b",
                     interiors_meet_udf, "area")
    return seg.join(area, ["object_id_a", "object_id_b"]).select(
        F.col("object_id_a").cast("int"), F.col("object_id_b").cast("int"),
        (F.col("seg") | F.col("area")).alias("shares_edge"),
    )


def building_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of footprints whose closed areas touch."""
    fps = footprint_polygons(DataFolder(spark, data_dir).footprints)
    left = fps.withColumnRenamed("doitt_id", "a")
    right = fps.withColumnRenamed("doitt_id", "b")
    pairs = candidate_pairs(left, right, "a", "b", cell_size=BUILDING_CELL).where(
        F.col("a") < F.col("b")
    )
    links = pair_test(pairs, left, right, "a", "b", intersects_udf, "touch").where("touch").select(
        F.col("a").alias("src"), F.col("b").alias("dst")
    )
    comps = connected_components(fps.select(F.col("doitt_id").alias("id")), links)
    return comps.select(
        F.col("id").alias("doitt_id"), F.col("component").alias("cluster_id"),
        F.col("component_size").alias("cluster_size"),
    )


def nearest_footprint_for_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """For valid lines whose BIN no footprint carries: the nearest footprint to the point."""
    from geointake.operators.nearest import nearest_for_points

    folder = DataFolder(spark, data_dir)
    known = folder.footprints.where(F.col("bin").isNotNull()).select("bin").distinct()
    lines = valid_file_reports(folder).join(known, "bin", "left_anti").where(_has_point()).select(
        "file_id", "line_no", "longitude", "latitude"
    )
    fps = footprint_polygons(folder.footprints)
    nearest = nearest_for_points(lines, ["file_id", "line_no"], fps, "doitt_id")
    bins = folder.footprints.select("doitt_id", F.col("bin").alias("footprint_bin")).dropDuplicates(["doitt_id"])
    return nearest.join(bins, "doitt_id").select("file_id", "line_no", "doitt_id", "footprint_bin", "distance")


def flooded_buildings(footprints: DataFrame, extents: DataFrame) -> DataFrame:
    """Per flood extent and BIN: how many distinct footprints the extent reaches.

    ``extents`` has extent_id and GeoJSON geometry text.  Sharing a single
    point counts, so partly flooded buildings are listed.
    """
    buildings = footprint_polygons(footprints)
    floods = polygon_layer(extents, "extent_id")
    pairs = candidate_pairs(buildings, floods, "doitt_id", "extent_id")
    reached = pair_test(pairs, buildings, floods, "doitt_id", "extent_id", intersects_udf, "reached").where("reached")
    bins = footprints.where(F.col("bin").isNotNull()).select("doitt_id", "bin").distinct()
    return reached.join(bins, "doitt_id").groupBy("extent_id", "bin").agg(F.count(F.lit(1)).alias("footprints"))
