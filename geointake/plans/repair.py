"""Repair of reports that failed ingest, and the damage history built from all sources.

Most failed reports fail for how a value is written: a building number with
``.0`` after it, a nine-digit ZIP, latitude and longitude swapped.  The repairs
mend those, propose a building number from valid reports at the same address,
and check the line again.  Values that no repair covers stay as they are.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geointake.functions import rules as R
from geointake.operators.previous import with_previous
from geointake.plans.buildings import bin_evidence
from geointake.plans.ingest import (
    FILE_STORE_SCHEMA,
    FLAG_FIELDS,
    STORED_FIELDS,
    checked_file_lines,
    routed_file_reports,
    valid_app_reports,
)
from geointake.session import new_work_dir
from geointake.sources.report_store import ReportStore
from geointake.sources.tables import DataFolder

log = logging.getLogger(__name__)

LONG_ZIP_PATTERN = r"\A[0-9]{5}-[0-9]{4}\z"
REPAIRED_FIELDS = {"bin": ("bin",), "zip": ("zip",), "coordinates": ("latitude", "longitude")}


def repaired_lines(checked: DataFrame) -> DataFrame:
    """The lines of ``checked`` without a TRUE verdict, repaired and checked again.

    Adds ``repairs`` (which of bin, zip and coordinates changed), the new
    ``verdict`` and ``was_invalid`` (the old verdict was FALSE, not undecided).
    """
    failed = checked.where(~F.coalesce("verdict", F.lit(False)))
    proposed = bin_evidence(checked).select("address", "zip", "proposed_bin")
    bin_text = F.regexp_replace(F.trim("bin"), r"\.0\z", "")
    zip_text = F.trim("zip")
    swapped = F.col("latitude").between(*R.LONGITUDE_RANGE) & F.col("longitude").between(*R.LATITUDE_RANGE)
    new = {
        "bin": F.when(R.bin_rule(bin_text), bin_text).otherwise(F.coalesce("proposed_bin", bin_text)),
        "zip": F.when(zip_text.rlike(LONG_ZIP_PATTERN), F.substring(zip_text, 1, 5)).otherwise(zip_text),
        "latitude": F.when(swapped, F.col("longitude")).otherwise(F.col("latitude")),
        "longitude": F.when(swapped, F.col("latitude")).otherwise(F.col("longitude")),
    }
    changes = F.array(*[
        F.when(~F.forall(F.array(*[F.col(f"new_{f}").eqNullSafe(F.col(f)) for f in fields]), lambda same: same),
               F.lit(name))
        for name, fields in REPAIRED_FIELDS.items()
    ])
    repaired = (
        failed.join(proposed, ["address", "zip"], "left")
        .withColumns({f"new_{f}": value for f, value in new.items()})
        .withColumns({"repairs": F.filter(changes, lambda c: c.isNotNull()),
                      "was_invalid": F.col("verdict").isNotNull()})
        .withColumns({f: F.col(f"new_{f}") for f in new})
    )
    return repaired.withColumn("verdict", R.verdict(R.report_rules())).select(
        "file_id", "line_no", "source", *STORED_FIELDS, "time_updated", "repairs", "verdict", "was_invalid")


def repair_failed_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all files, then move the failed lines that repairs make valid to the valid table.

    Lines that still fail are written to a review table.  Returns every line
    that failed ingest, as repaired, with its repairs and new verdict.
    """
    folder = DataFolder(spark, data_dir)
    root = new_work_dir(spark, "repair_failed_reports")
    store = ReportStore(spark, f"{root}/reports", FILE_STORE_SCHEMA, key=("file_id", "line_no"))
    store.write_batch(routed_file_reports(folder.report_files, folder.report_rows), batch_id=0)
    repaired_lines(checked_file_lines(folder.report_files, folder.report_rows)).write.parquet(f"{root}/repaired")
    repaired = spark.read.parquet(f"{root}/repaired")
    store.write_repairs(repaired.where("verdict"), "all")
    repaired.where("NOT coalesce(verdict, false)").write.parquet(f"{root}/review")
    log.info("after repairs the tables hold %s", store.counts())
    return repaired.select("file_id", "line_no", "bin", "zip", "latitude", "longitude", "repairs", "verdict")


def building_damage_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per building number and timestamped source (a file, or a day of the app feed).

    A flag is TRUE where any of the row's reports says so.  ``changed`` tells
    whether a flag differs from the building's row before.
    """
    folder = DataFolder(spark, data_dir)
    checked = checked_file_lines(folder.report_files, folder.report_rows)
    observed = F.col("time_updated").alias("observed_at")
    file_source = F.concat(F.lit("file-"), F.col("file_id")).alias("source_id")
    app_source = F.concat(F.lit("app-"), F.date_format("time_updated", "yyyy-MM-dd")).alias("source_id")
    reports = [
        lines.select("bin", source, observed, F.lit(repaired).alias("was_repaired"), *FLAG_FIELDS)
        for lines, source, repaired in (
            (checked.where("verdict"), file_source, False),
            (repaired_lines(checked).where("verdict"), file_source, True),
            (valid_app_reports(folder.app_reports), app_source, False),
        )
    ]
    rows = reports[0].unionByName(reports[1]).unionByName(reports[2]).groupBy("bin", "source_id").agg(
        F.max("observed_at").alias("observed_at"),
        F.count(F.lit(1)).alias("reports"),
        F.count_if("was_repaired").alias("repaired"),
        *[F.bool_or(flag).alias(flag) for flag in FLAG_FIELDS],
    )
    paired = with_previous(rows, "bin", ["observed_at", "source_id"], FLAG_FIELDS)
    same = F.lit(True)
    for flag in FLAG_FIELDS:
        same = same & F.col(flag).eqNullSafe(F.col(f"prev_{flag}"))
    path = f"{new_work_dir(spark, 'building_damage_history')}/history"
    paired.select(*rows.columns, F.when(F.col("has_prev"), ~same).alias("changed")).write.parquet(path)
    return spark.read.parquet(path)
