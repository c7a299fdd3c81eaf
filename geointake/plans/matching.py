"""Matching reports across channels and repairing BINs from addresses.

Cross-channel matching is an as-of join: each valid app report takes the
valid CSV line for the same building and damage flags whose file export
time is nearest its submission, within a window.  It runs as ordered
windows over (BIN, flags, time bucket), never as all pairs of a building.

The address matcher learns, from valid lines of one set of files, which BIN
a normalized address and ZIP most often name, measures its accuracy on the
other files' valid lines, and proposes BINs for lines whose BIN fails.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geointake.functions import rules as R
from geointake.plans.ingest import FLAG_FIELDS, checked_file_lines, valid_app_reports, valid_file_reports
from geointake.session import new_work_dir
from geointake.sources.tables import DataFolder

log = logging.getLogger(__name__)

MATCH_WINDOW_HOURS = 48


def _epoch_hours(c: str) -> Column:
    """Hours since 1970 of a zone-free time, whatever the session's time zone."""
    since = f"cast(cast({c} - timestamp_ntz'1970-01-01 00:00:00' AS INTERVAL SECOND) AS decimal(18, 6))"
    return F.expr(since).cast("double") / 3600.0


def cross_channel_matches(spark: SparkSession, data_dir: str, window_hours: int = MATCH_WINDOW_HOURS) -> DataFrame:
    """Each valid app report with its nearest valid CSV line (same BIN and flags).

    Columns: report_id, file_id, line_no, bin, hours_apart (app submission
    minus file export, in hours).  Reports without a line within the window
    are absent.  Ties in distance go to the earlier line.
    """
    folder = DataFolder(spark, data_dir)
    flags = [F.coalesce(F.col(f).cast("string"), F.lit("null")).alias(f) for f in FLAG_FIELDS]
    exported = folder.report_files.select("file_id", _epoch_hours("exported_at").alias("t"))
    lines = valid_file_reports(folder).join(exported, "file_id").select(
        "bin", *flags, "t", "file_id", "line_no", F.lit(None).cast("long").alias("report_id")
    )
    apps = valid_app_reports(folder.app_reports).select(
        "bin", *flags, _epoch_hours("submitted_at").alias("t"),
        F.lit(None).cast("long").alias("file_id"), F.lit(None).cast("int").alias("line_no"), "report_id",
    )
    width = float(window_hours)
    # A line joins its own bucket and both neighbours, so every app report
    # sees all lines within the window inside its own bucket.
    line_copies = lines.withColumn(
        "bucket", F.explode(F.array(*[F.floor(F.col("t") / width) + k for k in (-1, 0, 1)]))
    )
    app_rows = apps.withColumn("bucket", F.floor(F.col("t") / width))
    both = line_copies.unionByName(app_rows).withColumn("is_app", F.col("report_id").isNotNull())
    key = ["bin", *FLAG_FIELDS, "bucket"]
    line_key = F.when(~F.col("is_app"), F.struct("t", "file_id", "line_no"))
    order = ["t", "is_app", "file_id", "line_no", "report_id"]
    # The next line is the last one seen when reading backwards: a frame up to the end of the
    # group would be gone through again for each row.
    before, after = (
        F.last(line_key, ignorenulls=True).over(
            Window.partitionBy(*key).orderBy(*directed).rowsBetween(Window.unboundedPreceding, 0))
        for directed in (order, [F.desc(c) for c in order])
    )
    near = both.withColumns({"prev": before, "next": after}).where("is_app")
    gap_prev = F.col("t") - F.col("prev.t")
    gap_next = F.col("next.t") - F.col("t")
    pick = F.when(F.col("next").isNull() | (F.col("prev").isNotNull() & (gap_prev <= gap_next)), F.col("prev")).otherwise(
        F.col("next")
    )
    chosen = near.withColumn("m", pick).where(F.col("m").isNotNull() & (F.abs(F.col("t") - F.col("m.t")) <= width))
    return chosen.select(
        "report_id", F.col("m.file_id").alias("file_id"), F.col("m.line_no").alias("line_no"), "bin",
        (F.col("t") - F.col("m.t")).alias("hours_apart"),
    )


# Common street-suffix spellings and their standard abbreviations.
SUFFIXES = {
    "STREET": "ST", "AVENUE": "AVE", "AV": "AVE", "ROAD": "RD", "BOULEVARD": "BLVD", "LANE": "LN",
    "PLACE": "PL", "DRIVE": "DR", "COURT": "CT", "TERRACE": "TER", "PARKWAY": "PKWY", "AVENIDA": "AVE",
    "STRASSE": "ST", "STRAẞE": "ST",
}


def normalized_address(c: str = "address") -> Column:
    """Address key: letters and digits only, suffixes abbreviated."""
    text = F.upper(F.translate(F.col(c), "ß", "ẞ"))
    text = F.regexp_replace(text, r"[^\p{L}\p{N} ]", " ")
    words = F.filter(F.split(F.trim(text), r"\s+"), lambda w: w != "")
    mapping = F.create_map(*[F.lit(x) for kv in SUFFIXES.items() for x in kv])
    words = F.transform(words, lambda w: F.coalesce(F.element_at(mapping, w), w))
    return F.array_join(words, " ")


def address_model(lines: DataFrame) -> DataFrame:
    """Per (address key, zip): the BIN named most often, its support and share."""
    evidence = lines.where(~R.is_placeholder_bin("bin")).withColumn("akey", normalized_address()).where(
        F.col("akey") != ""
    )
    counts = evidence.groupBy("akey", "zip", "bin").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("akey", "zip").agg(
        F.min(F.struct((-F.col("n")).alias("neg"), "bin")).alias("best"), F.sum("n").alias("total")
    ).select("akey", "zip", F.col("best.bin").alias("proposed_bin"), (-F.col("best.neg")).alias("support"),
             ((-F.col("best.neg")) / F.col("total")).alias("confidence"))


def held_out_accuracy(valid: DataFrame) -> DataFrame:
    """Train on files with file_id % 5 != 0; on the rest count lines, covered and correct."""
    trained = address_model(valid.where(F.col("file_id") % 5 != 0))
    held = valid.where(F.col("file_id") % 5 == 0).withColumn("akey", normalized_address())
    scored = held.join(trained, ["akey", "zip"], "left")
    return scored.agg(
        F.count(F.lit(1)).alias("held_out"),
        F.count("proposed_bin").alias("covered"),
        F.count_if(F.col("proposed_bin") == F.col("bin")).alias("correct"),
    )


def address_bin_matcher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose BINs for lines whose BIN fails, from an address model; held-out accuracy is saved.

    The model learns from valid lines of files with file_id % 5 != 0 and is
    scored on valid lines of the others.  Proposals use a model learned
    from all valid lines.
    """
    folder = DataFolder(spark, data_dir)
    valid = valid_file_reports(folder).select("file_id", "line_no", "address", "zip", "bin")
    stats = held_out_accuracy(valid)
    out = new_work_dir(spark, "address_bin_matcher")
    stats.write.parquet(f"{out}/held_out_accuracy")
    model = address_model(valid)
    model.write.parquet(f"{out}/model")
    checked = checked_file_lines(folder.report_files, folder.report_rows)
    candidates = checked.where(
        (F.col("bin_ok").isNull() | ~F.col("bin_ok")) & F.col("address").isNotNull() & F.col("zip").isNotNull()
    ).withColumn("akey", normalized_address())
    proposals = candidates.join(spark.read.parquet(f"{out}/model"), ["akey", "zip"])
    return proposals.select("file_id", "line_no", "address", "bin", "proposed_bin", "support", "confidence")
