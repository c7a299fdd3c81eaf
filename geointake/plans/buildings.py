"""Per-building history of valid reports.

Valid lines carry their file's source and delivery time.  "Latest" and
"first" are aggregations over a struct ordering key, so they combine
map-side and a building named on a large share of all lines never lands
whole in one task.  Status changes need each line's predecessor, found with
the range-partitioned helper in ``geointake.operators.previous``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geointake.functions import rules as R
from geointake.operators.previous import with_previous
from geointake.plans.ingest import FLAG_FIELDS, checked_file_lines, valid_file_reports
from geointake.session import new_work_dir
from geointake.sources.tables import DataFolder, table_exists

ORDER = ("time_updated", "file_id", "line_no")


def _order_key():
    return F.struct(*[F.col(c) for c in ORDER])


def latest_status_per_building(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (bin, source): the last valid line by delivery time, file and line."""
    valid = valid_file_reports(DataFolder(spark, data_dir))
    state = F.struct("time_updated", "address", *FLAG_FIELDS, "file_id", "line_no")
    latest = valid.groupBy("bin", "source").agg(F.max_by(state, _order_key()).alias("s"))
    return latest.select("bin", "source", "s.*")


def first_report_per_building(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bin: first valid report time, its source (ties to the smaller), and source count."""
    valid = valid_file_reports(DataFolder(spark, data_dir))
    per = valid.groupBy("bin").agg(
        F.min(F.struct("time_updated", "source")).alias("first"),
        F.count_distinct("source").alias("sources"),
    )
    return per.select(
        "bin",
        F.col("first.time_updated").alias("first_time"),
        F.col("first.source").alias("first_source"),
        "sources",
    )


def building_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines whose damage flags differ from the building's previous valid line."""
    valid = valid_file_reports(DataFolder(spark, data_dir)).select(
        "bin", *ORDER, *FLAG_FIELDS
    )
    paired = with_previous(valid, "bin", ORDER, FLAG_FIELDS)
    changed = F.filter(
        F.array(*[F.when(~F.col(f).eqNullSafe(F.col(f"prev_{f}")), F.lit(f)) for f in FLAG_FIELDS]),
        lambda x: x.isNotNull(),
    )
    return (
        paired.where("has_prev")
        .withColumn("changed", changed)
        .where(F.size("changed") > 0)
        .select("file_id", "line_no", "bin", "time_updated", "changed")
    )


# -- keyed status table ---------------------------------------------------

STATUS_FIELDS = ("address", *FLAG_FIELDS)


class BuildingStatusTable:
    """Building states keyed by BIN, with the state after every merged file.

    Merging appends one row per building and file: what that file alone says.
    These rows combine in any order, so the table after a file is one
    aggregation over the rows up to it, and late files need no rewrite.
    """

    def __init__(self, spark: SparkSession, path: str, report_files: DataFrame):
        self.spark = spark
        self.path = path
        self.report_files = report_files

    def merge_files(self, valid_lines: DataFrame) -> None:
        """Merge all files that ``valid_lines`` holds; files merged before change nothing."""
        if table_exists(self.spark, self.path):
            merged = self.spark.read.parquet(self.path).select("file_id").distinct()
            valid_lines = valid_lines.join(merged, "file_id", "left_anti")
        per_file = valid_lines.groupBy("bin", "time_updated", "file_id").agg(
            F.count(F.lit(1)).alias("reports"),
            F.max_by(F.struct(*STATUS_FIELDS), "line_no").alias("state"),
        )
        per_file.write.mode("append").parquet(self.path)

    def table(self, after_file: int | None = None) -> DataFrame:
        """The status table now, or as it was after ``after_file`` in delivery order.

        The manifest gives that file's place, as a file without valid lines has no entry of its own.
        """
        entries = self.spark.read.parquet(self.path)
        order = F.struct("time_updated", "file_id")
        if after_file is not None:
            place = F.struct(F.col("delivered_at").cast("timestamp_ntz").alias("time_updated"), "file_id")
            last = self.report_files.where(F.col("file_id") == after_file).select(place.alias("last")).limit(1)
            entries = entries.join(F.broadcast(last), order <= F.col("last"))
        return entries.groupBy("bin").agg(
            F.min("time_updated").alias("first_seen"),
            F.max("time_updated").alias("last_seen"),
            F.sum("reports").alias("reports"),
            F.max_by("state", order).alias("state"),
        ).select("bin", "first_seen", "last_seen", "reports", "state.*")


def merge_building_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every file's valid lines into a building status table and return the table."""
    folder = DataFolder(spark, data_dir)
    status = BuildingStatusTable(spark, f"{new_work_dir(spark, 'merge_building_status')}/status", folder.report_files)
    status.merge_files(valid_file_reports(folder))
    return status.table()


# -- BIN repair and gaps --------------------------------------------------


def bin_evidence(checked: DataFrame) -> DataFrame:
    """Per address and ZIP of valid lines: the BIN most of them name (ties to the smaller) and how many do."""
    return (
        checked.where(F.col("verdict") & ~R.is_placeholder_bin("bin"))
        .groupBy("address", "zip", "bin").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("address", "zip").agg(F.min(F.struct((-F.col("n")).alias("neg"), "bin")).alias("best"))
        .select("address", "zip", F.col("best.bin").alias("proposed_bin"), (-F.col("best.neg")).alias("support"))
    )


def infer_bin_from_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a BIN for lines whose BIN fails, from valid lines at the same address and ZIP."""
    folder = DataFolder(spark, data_dir)
    checked = checked_file_lines(folder.report_files, folder.report_rows)
    candidates = checked.where(~F.coalesce("bin_ok", F.lit(False))).select("file_id", "line_no", "address", "zip")
    return candidates.join(bin_evidence(checked), ["address", "zip"]).select(
        "file_id", "line_no", "proposed_bin", "support")


def reports_without_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """BINs of valid lines that no footprint carries, with their line counts."""
    folder = DataFolder(spark, data_dir)
    per_bin = valid_file_reports(folder).groupBy("bin").agg(F.count(F.lit(1)).alias("reports"))
    known = folder.footprints.where(F.col("bin").isNotNull()).select("bin").distinct()
    return per_bin.join(known, "bin", "left_anti")


def address_variants_per_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bin: valid reports, distinct cleaned addresses and the most common one."""
    valid = valid_file_reports(DataFolder(spark, data_dir))
    per_address = valid.groupBy("bin", "address").agg(F.count(F.lit(1)).alias("n"))
    per_bin = per_address.groupBy("bin").agg(
        F.sum("n").alias("reports"),
        F.count("address").alias("distinct_addresses"),
        F.min(F.when(F.col("address").isNotNull(), F.struct((-F.col("n")).alias("neg"), "address"))).alias("top"),
    )
    return per_bin.select(
        "bin", F.col("reports").cast("long"), F.col("distinct_addresses").cast("long"),
        F.col("top.address").alias("top_address"),
    )
