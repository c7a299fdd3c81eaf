"""Data-quality reports over delivered files and the app feed.

These jobs explain what ingest did: which files were rejected and why, which
rules fail and for whom, which lines vanish with an undecided verdict, how
BINs and ZIPs go wrong and which deliveries repeat.  All are aggregations
with map-side combine; none collects a group to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geointake.functions import rules as R
from geointake.operators.validation import report_validator
from geointake.plans.ingest import (
    TEXT_FIELDS,
    app_report_fields,
    checked_file_lines,
    distinct_app_reports,
    file_counts,
    file_rejections,
    routed_file_counts,
    routed_file_reports,
)
from geointake.session import new_work_dir
from geointake.sources.tables import DataFolder

RULE_COLUMNS = [f"{name}_ok" for name in R.RULE_NAMES]


def validate_app_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct app report with each rule's result and the verdict."""
    reports = app_report_fields(distinct_app_reports(DataFolder(spark, data_dir).app_reports))
    checked = report_validator().rule_columns(reports)
    return checked.select("report_id", *RULE_COLUMNS, "verdict")


def _rule_outcomes(checked: DataFrame, source: str | None = None) -> DataFrame:
    """One row per report and rule: source, day of delivery, rule, result."""
    src = F.lit(source) if source else F.col("source")
    stacked = F.explode(
        F.array(*[F.struct(F.lit(n).alias("rule"), F.col(f"{n}_ok").alias("ok")) for n in R.RULE_NAMES])
    )
    return checked.select(src.alias("source"), F.to_date("time_updated").alias("day"), stacked.alias("r")).select(
        "source", "day", "r.rule", "r.ok")


def _failures_by(spark: SparkSession, data_dir: str, *keys: str) -> DataFrame:
    folder = DataFolder(spark, data_dir)
    files = _rule_outcomes(checked_file_lines(folder.report_files, folder.report_rows))
    app = _rule_outcomes(
        report_validator().rule_columns(app_report_fields(distinct_app_reports(folder.app_reports))),
        source="app",
    )
    return files.unionByName(app).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("checked"),
        F.count_if(F.col("ok") == F.lit(False)).alias("failed"),
        F.count_if(F.col("ok").isNull()).alias("unknown"),
    )


def rule_failure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source and rule: reports checked, failed (FALSE) and undecided (NULL)."""
    return _failures_by(spark, data_dir, "source", "rule")


def rule_failure_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same per delivery day, with the share that failed, to show a channel's quality drifting."""
    return _failures_by(spark, data_dir, "source", "rule", "day").withColumn(
        "failed_share", F.col("failed") / F.col("checked"))


def file_batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: accepted or rejected, and lines to valid, invalid or nowhere."""
    folder = DataFolder(spark, data_dir)
    routed = routed_file_reports(folder.report_files, folder.report_rows)
    counts = file_counts(folder.report_files, folder.report_rows, routed_file_counts(routed))
    return counts.select("file_id", "status", "lines", "valid_rows", "invalid_rows", "dropped_rows")


def rejected_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files with an unparseable cell: first bad line and bad-cell count.

    The rejected files' lines are also written to a review table.
    """
    folder = DataFolder(spark, data_dir)
    rejected = file_rejections(folder.report_rows).join(
        folder.report_files.select("file_id", "file_name"), "file_id"
    ).select("file_id", "file_name", F.col("first_bad_line").cast("int"), "bad_cells")
    rejected = rejected.checkpoint(eager=True)
    out = new_work_dir(spark, "rejected_files")
    folder.report_rows.join(rejected.select("file_id"), "file_id", "left_semi").write.parquet(
        f"{out}/rejected_lines"
    )
    return rejected


def null_verdict_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted lines whose verdict is undecided, with the undecided rules named.

    The lines and their stored columns are written to a quarantine table.
    """
    folder = DataFolder(spark, data_dir)
    checked = checked_file_lines(folder.report_files, folder.report_rows)
    undecided = checked.where(F.col("verdict").isNull()).withColumn(
        "null_rules", R.null_rules(report_validator().rules)
    ).drop(*RULE_COLUMNS, "verdict").checkpoint(eager=True)
    out = new_work_dir(spark, "null_verdict_quarantine")
    undecided.write.parquet(f"{out}/quarantine")
    return undecided.select("file_id", "line_no", "null_rules")


def bin_format_category(bin_: str = "bin"):
    """How a BIN is written, first match wins."""
    b = F.col(bin_)
    return (
        F.when(b.isNull(), "missing")
        .when(b.rlike(R.PLACEHOLDER_BIN_PATTERN), "placeholder")
        .when(b.rlike(R.BIN_PATTERN), "well_formed")
        .when(b.rlike(r"\A[0-9]+\.0\z"), "decimal")
        .when(b.rlike(r"\A\s+[0-9]+\s+\z"), "padded")
        .when(b.rlike(r"\A[0-9]{1,6}\z"), "short")
        .otherwise("other")
    )


def bin_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source and BIN format category: lines and distinct BIN texts."""
    folder = DataFolder(spark, data_dir)
    lines = folder.report_rows.select("file_id", "bin").join(
        folder.report_files.select("file_id", "source"), "file_id"
    )
    return lines.withColumn("category", bin_format_category()).groupBy("source", "category").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("bin").alias("distinct_bins")
    )


def zip_location_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per Manhattan-prefix ZIP: accepted lines and those outside the expected box."""
    folder = DataFolder(spark, data_dir)
    checked = checked_file_lines(folder.report_files, folder.report_rows)
    prefixed = checked.where(F.col("zip").startswith(R.LOCATION_ZIP_PREFIX))
    return prefixed.groupBy("zip").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_if(F.col("location_ok") == F.lit(False)).alias("mismatched"),
    )


def source_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sending channel: files, rejected files, lines and verdict shares."""
    folder = DataFolder(spark, data_dir)
    routed = routed_file_reports(folder.report_files, folder.report_rows)
    per_file = file_counts(folder.report_files, folder.report_rows, routed_file_counts(routed)).join(
        folder.report_files.select("file_id", "source"), "file_id"
    )
    per_source = per_file.groupBy("source").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("status") == "rejected").alias("rejected_files"),
        F.sum("lines").cast("long").alias("lines"),
        F.sum("valid_rows").cast("long").alias("valid"),
        F.sum("invalid_rows").cast("long").alias("invalid"),
        F.sum("dropped_rows").cast("long").alias("dropped"),
    )
    return per_source.withColumn(
        "invalid_share",
        F.when(F.col("valid") + F.col("invalid") > 0, F.col("invalid") / (F.col("valid") + F.col("invalid"))),
    )


def dedupe_app_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per report_id of the app feed, columns unchanged."""
    return distinct_app_reports(DataFolder(spark, data_dir).app_reports)


def _line_hash(seed: int):
    return F.xxhash64(
        F.lit(seed), "line_no", *[F.coalesce(F.col(c), F.lit("\u0000null")) for c in TEXT_FIELDS],
        *[F.col(c).isNull() for c in TEXT_FIELDS],
    )


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files whose lines repeat an earlier file's lines exactly, with the original.

    Files are grouped by line count and two independent content hashes; each
    file is then verified line by line against the earliest file of its
    group only, so work stays linear in the number of files.
    """
    from pyspark.sql import Window

    folder = DataFolder(spark, data_dir)
    rows = folder.report_rows
    prints = rows.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(_line_hash(1).cast("decimal(38,0)")).alias("h1"),
        F.sum(_line_hash(2).cast("decimal(38,0)")).alias("h2"),
    ).join(folder.report_files.select("file_id", "delivered_at"), "file_id")
    group = Window.partitionBy("n", "h1", "h2").orderBy("delivered_at", "file_id")
    ranked = prints.withColumn("original_file_id", F.first("file_id").over(group))
    candidates = ranked.where(F.col("file_id") != F.col("original_file_id")).select("file_id", "original_file_id", "n")
    a = rows.select("file_id", "line_no", *[F.col(c).alias(f"a_{c}") for c in TEXT_FIELDS])
    b = rows.select(F.col("file_id").alias("original_file_id"), "line_no", *[F.col(c).alias(f"b_{c}") for c in TEXT_FIELDS])
    same = F.lit(True)
    for c in TEXT_FIELDS:
        same = same & F.col(f"a_{c}").eqNullSafe(F.col(f"b_{c}"))
    checked = candidates.join(a, "file_id").join(b, ["original_file_id", "line_no"]).groupBy(
        "file_id", "original_file_id", "n"
    ).agg(F.count_if(same).alias("equal"))
    return checked.where(F.col("equal") == F.col("n")).select("file_id", "original_file_id")


def duplicate_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of identical lines within one file: first line and number of copies."""
    rows = DataFolder(spark, data_dir).report_rows
    return rows.groupBy("file_id", *TEXT_FIELDS).agg(
        F.min("line_no").alias("first_line"), F.count(F.lit(1)).alias("copies")
    ).where(F.col("copies") >= 2).select("file_id", "first_line", "copies")
