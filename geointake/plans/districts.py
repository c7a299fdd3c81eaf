"""District placement of buildings and reports.

A report is placed by its building: valid report lines join footprint rows
on BIN text, and a footprint counts for every district that wholly contains
it (polygon containment, see ``geointake.operators.spatial``).  The
containment test runs once per distinct footprint, never per report, and
report counts are aggregated per BIN before they meet the footprints, so a
building named on a large share of all lines costs one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geointake.operators.containment import within_join
from geointake.operators.hot_keys import spread_join
from geointake.operators.spatial import (
    candidate_pairs,
    interiors_meet_udf,
    pair_test,
    polygon_layer,
)
from geointake.plans.ingest import REPORT_COLUMNS, valid_file_reports
from geointake.session import new_work_dir
from geointake.sources.geojson import write_feature_collections, write_feature_collections_by
from geointake.sources.tables import DataFolder

INT32_MAX = 2**31 - 1

# Damage flags and the names of their counts in district summaries.
FLAG_COUNTS = {
    "no_electricity": "power_outages",
    "basement_flooded": "flooded_basements",
    "roof_damaged": "roof_damage",
    "insurance": "with_insurance",
}
COUNT_COLUMNS = ("total_reports", *FLAG_COUNTS.values())


def narrow_int(c: Column, name: str) -> Column:
    """Cast a count to a 32-bit integer; a value that does not fit is an error."""
    return F.when(c > F.lit(INT32_MAX), F.raise_error(F.lit(f"{name} overflows int32"))).otherwise(
        c.cast("int")
    ).alias(name)


def footprint_polygons(footprints: DataFrame) -> DataFrame:
    return polygon_layer(footprints, "doitt_id")


def district_polygons(districts: DataFrame) -> DataFrame:
    return polygon_layer(districts, "object_id")


def footprints_within_districts(footprints: DataFrame, districts: DataFrame) -> DataFrame:
    """(doitt_id, object_id) for each distinct footprint wholly inside a district."""
    return within_join(footprint_polygons(footprints), district_polygons(districts), "doitt_id", "object_id")


def flag_counts_by(df: DataFrame, keys: list[str]) -> DataFrame:
    """Per key: total_reports and the four TRUE-flag counts (null counts as not)."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_reports"),
        *[F.count_if(F.col(flag)).alias(name) for flag, name in FLAG_COUNTS.items()],
    )


def placed_counts(
    valid: DataFrame, footprints: DataFrame, within: DataFrame, keys: list[str] | None = None
) -> DataFrame:
    """Report-footprint pairs placed in districts, counted per object_id and ``keys``.

    Lines are first counted per (bin, keys); each footprint row with that BIN
    gives one pair, so repeated footprint rows and shared BINs multiply.
    """
    keys = keys or []
    return place_counts(flag_counts_by(valid.where(F.col("bin").isNotNull()), ["bin", *keys]), footprints, within, keys)


def place_counts(
    per_bin: DataFrame, footprints: DataFrame, within: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Counts per BIN and ``keys`` summed per object_id of the districts that hold the BIN's footprints."""
    fp_rows = footprints.where(F.col("bin").isNotNull()).select("bin", "doitt_id")
    placed = per_bin.join(fp_rows, "bin").join(within, "doitt_id")
    return placed.groupBy("object_id", *keys).agg(
        *[F.sum(c).cast("long").alias(c) for c in COUNT_COLUMNS]
    )


def district_summary_rows(
    valid: DataFrame, footprints: DataFrame, districts: DataFrame, within: DataFrame | None = None
) -> DataFrame:
    """One row per distinct district geometry text holding at least one pair.

    ``within`` gives the footprints of each district where they are already known.
    """
    within = footprints_within_districts(footprints, districts) if within is None else within
    return counts_by_geometry(placed_counts(valid, footprints, within), districts)


def counts_by_geometry(per_district: DataFrame, districts: DataFrame) -> DataFrame:
    """Counts per object_id summed per distinct district geometry text."""
    by_geometry = per_district.join(districts.select("object_id", "geometry"), "object_id").groupBy(
        "geometry"
    ).agg(*[F.sum(c).alias(c) for c in COUNT_COLUMNS])
    return by_geometry.select("geometry", *[narrow_int(F.col(c), c) for c in COUNT_COLUMNS])


def district_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid reports and damage flags per district, written as GeoJSON.

    Returns geometry (district GeoJSON text) and the five int32 counts.
    """
    folder = DataFolder(spark, data_dir)
    rows = district_summary_rows(valid_file_reports(folder), folder.footprints, folder.districts)
    rows = rows.checkpoint(eager=True)
    out = new_work_dir(spark, "district_summary")
    # One row per district: a bounded result, written as a single collection.
    write_feature_collections(rows.coalesce(1), f"{out}/district_damage_counts.geojson")
    return rows


def footprint_district_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doitt_id, object_id, boro_cd) for footprints wholly within a district."""
    folder = DataFolder(spark, data_dir)
    within = footprints_within_districts(folder.footprints, folder.districts)
    boro = folder.districts.select("object_id", "boro_cd")
    return within.join(boro, "object_id").select(
        "doitt_id", "object_id", "boro_cd"
    )


def footprints_outside_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Footprints within no district: 'straddles' a border or lies 'outside' all."""
    folder = DataFolder(spark, data_dir)
    fps = footprint_polygons(folder.footprints)
    dis = district_polygons(folder.districts)
    within = within_join(fps, dis, "doitt_id", "object_id").select("doitt_id").distinct()
    loose = fps.join(within, "doitt_id", "left_anti")
    pairs = candidate_pairs(loose, dis, "doitt_id", "object_id")
    meets = (
        pair_test(pairs, loose, dis, "doitt_id", "object_id", interiors_meet_udf, "meets")
        .where("meets").select("doitt_id").distinct()
        .withColumn("straddles", F.lit(True))
    )
    bins = folder.footprints.select("doitt_id", "bin").dropDuplicates(["doitt_id"])
    return (
        loose.select("doitt_id")
        .join(meets, "doitt_id", "left")
        .join(bins, "doitt_id")
        .select(
            "doitt_id", "bin",
            F.when(F.col("straddles"), F.lit("straddles")).otherwise(F.lit("outside")).alias("reason"),
        )
    )


def _district_buildings(folder: DataFolder) -> DataFrame:
    """(object_id, doitt_id, bin) for distinct footprints within each district."""
    within = footprints_within_districts(folder.footprints, folder.districts)
    bins = folder.footprints.select("doitt_id", "bin").dropDuplicates(["doitt_id"])
    return within.join(bins, "doitt_id")


def district_footprint_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per district row: distinct footprints and distinct BINs within it (zeros kept)."""
    folder = DataFolder(spark, data_dir)
    counts = _district_buildings(folder).groupBy("object_id").agg(
        F.count_distinct("doitt_id").alias("footprints"), F.count_distinct("bin").alias("bins")
    )
    return folder.districts.select("object_id", "boro_cd").join(counts, "object_id", "left").select(
        "object_id", "boro_cd",
        F.coalesce("footprints", F.lit(0)).cast("long").alias("footprints"),
        F.coalesce("bins", F.lit(0)).cast("long").alias("bins"),
    )


def district_damage_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per district: buildings (distinct BINs within it), those with a valid report, and the share."""
    folder = DataFolder(spark, data_dir)
    buildings = _district_buildings(folder).where(F.col("bin").isNotNull()).select(
        "object_id", "bin"
    ).distinct()
    reported_bins = valid_file_reports(folder).select("bin").distinct().withColumn("hit", F.lit(True))
    per = buildings.join(reported_bins, "bin", "left").groupBy("object_id").agg(
        F.count(F.lit(1)).alias("buildings"), F.count_if(F.col("hit")).alias("reported")
    )
    return folder.districts.select("object_id").join(per, "object_id", "left").select(
        "object_id",
        F.coalesce("buildings", F.lit(0)).cast("long").alias("buildings"),
        F.coalesce("reported", F.lit(0)).cast("long").alias("reported"),
        F.when(F.col("buildings") > 0, F.col("reported") / F.col("buildings")).alias("rate"),
    )


def lower_median(values: DataFrame, key: str, value: str) -> DataFrame:
    """Per key, the smallest v with at least half of the values <= v.

    Values are first counted per (key, value), so the ordered pass runs over
    distinct values only, never over a whole group's rows.
    """
    from pyspark.sql import Window

    counts = values.where(F.col(value).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy(key).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.withColumns(
        {"cum": F.sum("n").over(w), "total": F.sum("n").over(Window.partitionBy(key))}
    )
    return ranked.where(F.col("cum") * 2 >= F.col("total")).groupBy(key).agg(
        F.min(value).alias("median")
    )


def district_building_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per district with footprints: count, lower-median year, mean roof height and elevation."""
    folder = DataFolder(spark, data_dir)
    within = footprints_within_districts(folder.footprints, folder.districts)
    attrs = folder.footprints.select(
        "doitt_id", "construction_year", "roof_height", "ground_elevation"
    ).dropDuplicates(["doitt_id"])
    rows = within.join(attrs, "doitt_id")
    stats = rows.groupBy("object_id").agg(
        F.count_distinct("doitt_id").alias("footprints"),
        F.avg("roof_height").alias("avg_roof_height"),
        F.avg("ground_elevation").alias("avg_ground_elevation"),
    )
    years = rows.where(F.col("construction_year") != 0).select("object_id", "construction_year")
    median = lower_median(years, "object_id", "construction_year")
    return stats.join(median, "object_id", "left").select(
        "object_id", F.col("footprints").cast("long"),
        F.col("median").cast("int").alias("median_year"),
        "avg_roof_height", "avg_ground_elevation",
    )


def _valid_and_within(folder: DataFolder):
    valid = valid_file_reports(folder)
    within = footprints_within_districts(folder.footprints, folder.districts)
    return valid, within


def daily_district_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Placed pairs and damage flags per district and delivery day."""
    folder = DataFolder(spark, data_dir)
    valid, within = _valid_and_within(folder)
    dated = valid.withColumn("day", F.to_date("time_updated"))
    return placed_counts(dated, folder.footprints, within, ["day"]).select(
        "object_id", "day", *COUNT_COLUMNS
    )


def cumulative_district_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per district and day with pairs: that day's pairs and the running total."""
    from pyspark.sql import Window

    daily = daily_district_counts(spark, data_dir).select(
        "object_id", "day", F.col("total_reports").alias("day_reports")
    )
    w = Window.partitionBy("object_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("running_reports", F.sum("day_reports").over(w).cast("long"))


def insurance_coverage_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per district with pairs: damaged pairs (flooded or roof) and how many are insured."""
    folder = DataFolder(spark, data_dir)
    valid, within = _valid_and_within(folder)
    marked = valid.withColumns(
        {
            "damaged": F.coalesce(F.col("basement_flooded") | F.col("roof_damaged"), F.lit(False)),
        }
    ).withColumn("insured", F.col("damaged") & F.coalesce(F.col("insurance"), F.lit(False)))
    per_bin = marked.where(F.col("bin").isNotNull()).groupBy("bin").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_if("damaged").alias("damaged"),
        F.count_if("insured").alias("insured"),
    )
    fp_rows = folder.footprints.where(F.col("bin").isNotNull()).select("bin", "doitt_id")
    per = per_bin.join(fp_rows, "bin").join(within, "doitt_id").groupBy("object_id").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("pairs", "damaged", "insured")]
    )
    return per.withColumn(
        "share", F.when(F.col("damaged") > 0, F.col("insured") / F.col("damaged"))
    )


def district_rank_by_damage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank districts within each borough by placed pairs (ties share a rank)."""
    from pyspark.sql import Window

    folder = DataFolder(spark, data_dir)
    valid, within = _valid_and_within(folder)
    per = placed_counts(valid, folder.footprints, within).select("object_id", "total_reports")
    rows = folder.districts.select("object_id", F.floor(F.col("boro_cd") / 100).cast("int").alias("boro")).join(
        per, "object_id", "left"
    ).withColumn("total_reports", F.coalesce("total_reports", F.lit(0)).cast("long"))
    w = Window.partitionBy("boro").orderBy(F.col("total_reports").desc())
    return rows.withColumn("rank", F.rank().over(w).cast("int")).select(
        "object_id", "boro", "total_reports", "rank"
    )


def zip_district_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ZIP's district with the most placed pairs (ties to the smaller id), and its share."""
    from pyspark.sql import Window

    folder = DataFolder(spark, data_dir)
    valid, within = _valid_and_within(folder)
    per = placed_counts(valid, folder.footprints, within, ["zip"]).select("zip", "object_id", "total_reports")
    w = Window.partitionBy("zip").orderBy(F.col("total_reports").desc(), F.col("object_id"))
    ranked = per.withColumns(
        {"pos": F.row_number().over(w), "all": F.sum("total_reports").over(Window.partitionBy("zip"))}
    )
    return ranked.where(F.col("pos") == 1).select(
        "zip", "object_id", F.col("total_reports").alias("pairs"),
        (F.col("total_reports") / F.col("all")).alias("share"),
    )


def approx_distinct_bins_by_district(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct BINs among each district's placed pairs."""
    folder = DataFolder(spark, data_dir)
    valid, within = _valid_and_within(folder)
    bins = valid.where(F.col("bin").isNotNull()).select("bin").distinct()
    fp_rows = folder.footprints.where(F.col("bin").isNotNull()).select("bin", "doitt_id")
    placed = bins.join(fp_rows, "bin").join(within, "doitt_id")
    return placed.groupBy("object_id").agg(F.approx_count_distinct("bin", rsd).alias("approx_bins"))


def placed_report_pairs(folder: DataFolder) -> DataFrame:
    """Distinct (object_id, file_id, line_no, doitt_id) for placed valid lines."""
    valid, within = _valid_and_within(folder)
    fp_rows = folder.footprints.where(F.col("bin").isNotNull()).select("bin", "doitt_id").distinct()
    lines = valid.where(F.col("bin").isNotNull())
    return spread_join(lines, fp_rows, "bin", ["file_id", "line_no"]).join(within, "doitt_id")


def export_reports_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Placed valid reports per district, written as GeoJSON collections per district.

    Returns the distinct (object_id, file_id, line_no, doitt_id) placements.
    """
    folder = DataFolder(spark, data_dir)
    out = new_work_dir(spark, "export_reports_by_district")
    placed_report_pairs(folder).dropDuplicates(["object_id", "file_id", "line_no", "doitt_id"]).select(
        "object_id", *REPORT_COLUMNS, "file_id", "line_no", "doitt_id"
    ).write.parquet(f"{out}/placed")
    pairs = spark.read.parquet(f"{out}/placed")
    geometry = folder.footprints.select("doitt_id", "geometry").dropDuplicates(["doitt_id"])
    # A building may have a tenth of all reports, and each of them carries its outline.
    features = spread_join(pairs, geometry, "doitt_id", ["file_id", "line_no"]).select(
        "object_id", "geometry", *REPORT_COLUMNS, "file_id", "line_no", "doitt_id")
    write_feature_collections_by(features, "object_id", f"{out}/by_district")
    return pairs.select("object_id", "file_id", "line_no", "doitt_id")


def sample_reports_by_district(
    spark: SparkSession, data_dir: str, per_district: int = 100, seed: int = 17
) -> DataFrame:
    """Uniform sample without replacement of up to ``per_district`` placed pairs per district.

    Every pair gets a seeded random key; the smallest keys per district win.
    The per-district top-k keeps at most ``per_district`` rows per task group.
    """
    from pyspark.sql import Window

    folder = DataFolder(spark, data_dir)
    pairs = placed_report_pairs(folder).select("object_id", "file_id", "line_no", "doitt_id").distinct()
    keyed = pairs.withColumn(
        "u", F.xxhash64(F.lit(seed), "object_id", "file_id", "line_no", "doitt_id")
    )
    w = Window.partitionBy("object_id").orderBy("u", "file_id", "line_no", "doitt_id")
    return keyed.withColumn("k", F.row_number().over(w)).where(F.col("k") <= per_district).select(
        "object_id", "file_id", "line_no", "doitt_id"
    )


def duplicate_district_geometries(spark: SparkSession, data_dir: str) -> DataFrame:
    """District rows whose geometry (type and coordinates in order) repeats."""
    from pyspark.sql import Window

    from geointake.functions.geometry import from_geojson

    districts = DataFolder(spark, data_dir).districts
    keyed = districts.select("object_id", F.to_json(from_geojson("geometry")).alias("shape"))
    w = Window.partitionBy("shape")
    grouped = keyed.withColumns(
        {"first_object_id": F.min("object_id").over(w), "group_size": F.count(F.lit(1)).over(w)}
    )
    return grouped.where(F.col("group_size") >= 2).select(
        "object_id", "first_object_id", F.col("group_size").cast("long")
    )
