"""Report counts by ZIP, borough, flags, building attributes and delivery timing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geointake.plans.districts import COUNT_COLUMNS, flag_counts_by
from geointake.plans.ingest import FLAG_FIELDS, distinct_app_reports, valid_file_reports
from geointake.sources.tables import DataFolder


def _as_long(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.select(*keys, *[F.col(c).cast("long") for c in COUNT_COLUMNS])


def damage_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid reports and damage flags per ZIP text."""
    return _as_long(flag_counts_by(valid_file_reports(DataFolder(spark, data_dir)), ["zip"]), ["zip"])


def damage_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid reports and damage flags per borough digit (the BIN's first character)."""
    valid = valid_file_reports(DataFolder(spark, data_dir)).withColumn(
        "boro", F.substring("bin", 1, 1).try_cast("int")
    )
    return _as_long(flag_counts_by(valid, ["boro"]), ["boro"])


def flag_combination_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid reports per combination of flag values, with '*' subtotals (a cube)."""
    valid = valid_file_reports(DataFolder(spark, data_dir))
    cubed = valid.cube(*FLAG_FIELDS).agg(
        F.count(F.lit(1)).alias("reports"), *[F.grouping(f).alias(f"g_{f}") for f in FLAG_FIELDS]
    )
    return cubed.select(
        *[
            F.when(F.col(f"g_{f}") == 1, F.lit("*"))
            .otherwise(F.coalesce(F.lower(F.col(f).cast("string")), F.lit("null")))
            .alias(f)
            for f in FLAG_FIELDS
        ],
        "reports",
    )


def top_damaged_buildings(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The ``top`` BINs with most valid reports (ties by BIN text), with their position."""
    per_bin = valid_file_reports(DataFolder(spark, data_dir)).groupBy("bin").agg(
        F.count(F.lit(1)).alias("reports")
    )
    # A top-k report: Spark keeps the best k of each partition, then merges them.
    best = per_bin.orderBy(F.col("reports").desc(), F.col("bin")).limit(top)
    w = Window.orderBy(F.col("reports").desc(), F.col("bin"))
    return best.withColumn("position", F.row_number().over(w).cast("int"))


def heavy_hitter_bins(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """BINs named on at least ``share`` of all delivered lines with a BIN, with counts.

    Counts are exact: a map-side combined count per BIN.
    """
    lines = DataFolder(spark, data_dir).report_rows.where(F.col("bin").isNotNull()).select("bin")
    per_bin = lines.groupBy("bin").agg(F.count(F.lit(1)).alias("approx_lines"))
    total = lines.count()
    return per_bin.where(F.col("approx_lines") >= F.lit(share * total))


def _seconds_between(later: str, earlier: str):
    """Seconds between two zone-free times, whatever the session's time zone."""
    return F.expr(f"cast(cast({later} - {earlier} AS INTERVAL SECOND) AS decimal(18, 6))").cast("double")


def nearest_rank(df: DataFrame, key: str, value: str, quantiles: dict[str, float]) -> DataFrame:
    """Per key, the smallest value with at least q of the key's rows at or below it."""
    # Equal values are counted before they meet, so a key with many rows sends few.
    counted = df.groupBy(key, value).agg(F.count(F.lit(1)).alias("_rows"))
    ranked = counted.withColumns({
        "_rn": F.sum("_rows").over(Window.partitionBy(key).orderBy(value)),
        "_n": F.sum("_rows").over(Window.partitionBy(key)),
    })
    aggs = [
        F.min(F.when(F.col("_rn") >= F.ceil(F.col("_n") * q), F.col(value))).alias(name)
        for name, q in quantiles.items()
    ]
    return ranked.groupBy(key).agg(*aggs)


def delivery_latency_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source: files and export-to-delivery latency min, p50, p90 and max in seconds."""
    files = DataFolder(spark, data_dir).report_files.select(
        "source", _seconds_between("delivered_at", "exported_at").alias("latency")
    )
    stats = files.groupBy("source").agg(
        F.count(F.lit(1)).alias("files"), F.min("latency").alias("min_s"), F.max("latency").alias("max_s")
    )
    ranks = nearest_rank(files, "source", "latency", {"p50_s": 0.5, "p90_s": 0.9})
    return stats.join(ranks, "source").select("source", "files", "min_s", "p50_s", "p90_s", "max_s")


def late_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files delivered more than 24 hours after export, with the delay in hours."""
    files = DataFolder(spark, data_dir).report_files
    hours = _seconds_between("delivered_at", "exported_at") / 3600.0
    return files.select("file_id", "source", hours.alias("late_hours")).where(F.col("late_hours") > 24)


def _app_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_app_reports(DataFolder(spark, data_dir).app_reports).select(
        "report_id", "submitted_at", _seconds_between("received_at", "submitted_at").alias("delay")
    )


def late_app_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per submission hour: distinct reports, those over an hour late, worst delay."""
    delays = _app_delays(spark, data_dir)
    return delays.groupBy(F.date_trunc("hour", "submitted_at").cast("timestamp_ntz").alias("hour")).agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_if(F.col("delay") > 3600).alias("late"),
        F.max("delay").alias("max_delay_s"),
    )


def approx_latency_quantiles(
    spark: SparkSession, data_dir: str, accuracy: int = 10_000
) -> DataFrame:
    """App delivery delay at q = 0.5, 0.9, 0.99 from a mergeable quantile sketch.

    ``percentile_approx`` with this accuracy has rank error at most 1/accuracy.
    """
    qs = [0.5, 0.9, 0.99]
    delays = _app_delays(spark, data_dir)
    est = delays.agg(F.percentile_approx("delay", qs, accuracy).alias("v"))
    return est.select(
        F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("delay_s")))
    )


def _per_bin_with_footprints(valid: DataFrame, footprints: DataFrame, counts: dict) -> DataFrame:
    """Count valid lines per BIN first, then meet every footprint row with that BIN."""
    per_bin = valid.where(F.col("bin").isNotNull()).groupBy("bin").agg(
        *[v.alias(k) for k, v in counts.items()]
    )
    return per_bin.join(footprints.where(F.col("bin").isNotNull()), "bin")


def damage_by_building_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid report-footprint pairs and damage flags per construction decade."""
    folder = DataFolder(spark, data_dir)
    joined = _per_bin_with_footprints(
        valid_file_reports(folder),
        folder.footprints.select("bin", "construction_year"),
        {
            "reports": F.count(F.lit(1)),
            "roof_damage": F.count_if("roof_damaged"),
            "flooded_basements": F.count_if("basement_flooded"),
        },
    )
    year = F.col("construction_year")
    decade = F.when(year.isNotNull() & (year != 0), F.floor(year / 10) * 10).cast("int")
    return joined.groupBy(decade.alias("decade")).agg(
        *[F.sum(c).cast("long").alias(c) for c in ("reports", "roof_damage", "flooded_basements")]
    )


def elevation_flood_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per 10-foot ground-elevation band: pairs with a known flood flag and the flooded share."""
    folder = DataFolder(spark, data_dir)
    valid = valid_file_reports(folder).where(F.col("basement_flooded").isNotNull())
    joined = _per_bin_with_footprints(
        valid,
        folder.footprints.where(F.col("ground_elevation").isNotNull()).select("bin", "ground_elevation"),
        {"reports": F.count(F.lit(1)), "flooded": F.count_if("basement_flooded")},
    )
    per_band = joined.groupBy((F.floor(F.col("ground_elevation") / 10) * 10).cast("int").alias("band")).agg(
        F.sum("reports").cast("long").alias("reports"), F.sum("flooded").cast("long").alias("flooded")
    )
    return per_band.withColumn("share", F.col("flooded") / F.col("reports"))
