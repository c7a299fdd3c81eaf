"""Report ingest: parse delivered files by position, validate, route and store.

A delivered CSV file is its manifest row in ``report_files`` plus its data
lines in ``report_rows``: ten text fields in file order, bound by position
whatever the header spells.  A file with any cell that is neither a known
boolean spelling nor a decimal number is rejected whole.  Accepted lines are
typed, cleaned, checked against the six rules and routed to the valid or
invalid table, stamped with the file's delivery time.

The whole batch is one scan-and-project plan: rejected files are found by a
small pre-aggregated table (one row per bad file) that the line scan
anti-joins, so line data is never shuffled.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geointake.functions.parsing import boolean_ok, number_ok, parse_boolean, parse_double
from geointake.operators.running import running_totals
from geointake.operators.validation import TARGET, Validator, report_validator
from geointake.session import new_work_dir
from geointake.sources.report_store import BATCH, ReportStore
from geointake.sources.tables import DataFolder

log = logging.getLogger(__name__)

# The ten delivered fields, in file order.
TEXT_FIELDS = (
    "address", "city", "zip_code", "no_electricity", "basement_flooded",
    "roof_damaged", "insurance", "bin", "latitude", "longitude",
)
BOOLEAN_FIELDS = ("no_electricity", "basement_flooded", "roof_damaged", "insurance")
NUMBER_FIELDS = ("latitude", "longitude")
FLAG_FIELDS = BOOLEAN_FIELDS

# Stored names, bound to the delivered fields by position (zip_code is stored as zip).
STORED_FIELDS = (
    "address", "city", "zip", "no_electricity", "basement_flooded",
    "roof_damaged", "insurance", "bin", "latitude", "longitude",
)
REPORT_COLUMNS = (*STORED_FIELDS, "time_updated")

_TYPES = {
    "no_electricity": T.BooleanType(), "basement_flooded": T.BooleanType(),
    "roof_damaged": T.BooleanType(), "insurance": T.BooleanType(),
    "latitude": T.DoubleType(), "longitude": T.DoubleType(),
}

STORED_SCHEMA = T.StructType(
    [T.StructField(c, _TYPES.get(c, T.StringType())) for c in STORED_FIELDS]
    + [T.StructField("time_updated", T.TimestampNTZType())]
)

# The file-report tables also keep where each row came from.
FILE_STORE_SCHEMA = T.StructType(
    list(STORED_SCHEMA.fields)
    + [
        T.StructField("source", T.StringType()),
        T.StructField("file_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
    ]
)
APP_STORE_SCHEMA = T.StructType(
    [T.StructField("report_id", T.LongType())] + list(STORED_SCHEMA.fields)
)


def bad_cell_count(fields_ok: dict[str, Column] | None = None) -> Column:
    """Number of malformed boolean or number cells on a line."""
    checks = fields_ok or {
        **{c: boolean_ok(c) for c in BOOLEAN_FIELDS},
        **{c: number_ok(c) for c in NUMBER_FIELDS},
    }
    return sum((F.when(ok, 0).otherwise(1) for ok in checks.values()), F.lit(0))


def file_rejections(lines: DataFrame) -> DataFrame:
    """One row per file holding a bad cell: first_bad_line and bad_cells.

    Aggregated map-side, so even a file holding most lines shuffles one row
    per task.
    """
    bad = bad_cell_count()
    if "malformed" in lines.columns:
        # A row with the wrong number of fields is a bad line of its file.
        bad = bad + F.when(F.col("malformed"), 1).otherwise(0)
    return (
        lines.select("file_id", "line_no", bad.alias("bad"))
        .where(F.col("bad") > 0)
        .groupBy("file_id")
        .agg(
            F.min("line_no").alias("first_bad_line"),
            F.sum("bad").cast("long").alias("bad_cells"),
        )
    )


def stored_rejections(lines: DataFrame) -> DataFrame:
    """The ``file_id`` of every file with a bad cell, kept as a table for use in several plans.

    Spark knows the size of a stored table, so it sends a small one to the lines instead of shuffling them.
    Line numbers aren't asked for, as lines read from CSV files are shuffled and sorted to number them.
    """
    spark = lines.sparkSession
    path, found = new_work_dir(spark, "file_rejections"), file_rejections(lines).select("file_id")
    found.write.parquet(path)
    return spark.read.schema(found.schema).parquet(path)


def accepted_lines(lines: DataFrame, rejections: DataFrame | None = None) -> DataFrame:
    """Lines of files without any bad cell."""
    rejections = file_rejections(lines) if rejections is None else rejections
    return lines.join(rejections.select("file_id"), "file_id", "left_anti")


def typed_lines(lines: DataFrame, accepted: bool = True) -> DataFrame:
    """Bind the ten fields by position to the stored names and parse them.

    Lines of accepted files hold only decimal text, NaN or nothing in their
    number cells, so a plain cast parses them; ``accepted=False`` applies
    the strict parser (malformed text becomes null) to unchecked lines.
    """
    keep = [c for c in lines.columns if c not in TEXT_FIELDS]
    typed = []
    for field, stored in zip(TEXT_FIELDS, STORED_FIELDS):
        if field in BOOLEAN_FIELDS:
            typed.append(parse_boolean(field).alias(stored))
        elif field in NUMBER_FIELDS:
            value = F.col(field).try_cast("double") if accepted else parse_double(field)
            typed.append(value.alias(stored))
        else:
            typed.append(F.col(field).alias(stored))
    return lines.select(*keep, *typed)


def stamp_from_manifest(typed: DataFrame, report_files: DataFrame) -> DataFrame:
    """Attach source and time_updated (= the file's delivered_at) to each line."""
    manifest = report_files.select(
        "file_id", "source", F.col("delivered_at").cast("timestamp_ntz").alias("time_updated")
    )
    return typed.join(manifest, "file_id")


def checked_file_lines(
    report_files: DataFrame,
    report_rows: DataFrame,
    validator: Validator | None = None,
    rejections: DataFrame | None = None,
) -> DataFrame:
    """Accepted lines, typed, cleaned and stamped, with every rule as a column.

    Columns: file_id, line_no, source, the stored fields, time_updated, one
    ``<rule>_ok`` column per rule and ``verdict``.
    """
    validator = validator or report_validator()
    lines = report_rows.select("file_id", "line_no", *TEXT_FIELDS)
    stamped = stamp_from_manifest(typed_lines(accepted_lines(lines, rejections)), report_files)
    return validator.rule_columns(stamped)


def routed_file_reports(
    report_files: DataFrame,
    report_rows: DataFrame,
    validator: Validator | None = None,
    keep_unrouted: bool = False,
    rejections: DataFrame | None = None,
) -> DataFrame:
    """Accepted lines with ``target`` 'valid' or 'invalid' and their provenance."""
    validator = validator or report_validator()
    lines = report_rows.select("file_id", "line_no", *TEXT_FIELDS)
    stamped = stamp_from_manifest(typed_lines(accepted_lines(lines, rejections)), report_files)
    return validator.route(stamped, keep_unrouted=keep_unrouted)


def valid_file_reports(folder: DataFolder, validator: Validator | None = None) -> DataFrame:
    """Valid lines: file_id, line_no, source, stored fields and time_updated."""
    routed = routed_file_reports(folder.report_files, folder.report_rows, validator)
    return routed.where(F.col(TARGET) == "valid").drop(TARGET)


def app_report_fields(app_reports: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The typed app feed in stored names; time_updated is received_at.

    ``keep`` names further columns to pass through unchanged.
    """
    return app_reports.select(
        "report_id",
        "address", "city", F.col("zip_code").alias("zip"),
        *BOOLEAN_FIELDS, "bin", "latitude", "longitude",
        F.col("received_at").cast("timestamp_ntz").alias("time_updated"),
        "submitted_at",
        *keep,
    )


def routed_app_reports(app_reports: DataFrame, validator: Validator | None = None) -> DataFrame:
    validator = validator or report_validator()
    return validator.route(app_report_fields(app_reports))


def distinct_app_reports(app_reports: DataFrame) -> DataFrame:
    """One row per report_id; repeated deliveries of a report are identical."""
    return app_reports.dropDuplicates(["report_id"])


def valid_app_reports(app_reports: DataFrame, validator: Validator | None = None) -> DataFrame:
    routed = routed_app_reports(distinct_app_reports(app_reports), validator)
    return routed.where(F.col(TARGET) == "valid").drop(TARGET)


def file_counts(
    report_files: DataFrame,
    report_rows: DataFrame,
    routed_counts: DataFrame,
    rejections: DataFrame | None = None,
) -> DataFrame:
    """Per file: status, lines and how many went to valid, invalid or nowhere.

    ``routed_counts`` holds per file the valid_rows and invalid_rows; lines
    of an accepted file that reached neither table had an undecided verdict.
    """
    lines = report_rows.groupBy("file_id").agg(F.count(F.lit(1)).alias("lines"))
    rejections = file_rejections(report_rows) if rejections is None else rejections
    rejected = rejections.select("file_id", F.lit(True).alias("rejected"))
    joined = (
        report_files.select("file_id", "delivered_at")
        .join(lines, "file_id", "left")
        .join(rejected, "file_id", "left")
        .join(routed_counts, "file_id", "left")
    )
    n = F.coalesce("lines", F.lit(0)).cast("long")
    v = F.coalesce("valid_rows", F.lit(0)).cast("long")
    i = F.coalesce("invalid_rows", F.lit(0)).cast("long")
    is_rejected = F.coalesce("rejected", F.lit(False))
    return joined.select(
        "file_id",
        "delivered_at",
        F.when(is_rejected, F.lit("rejected")).otherwise(F.lit("accepted")).alias("status"),
        n.alias("lines"),
        v.alias("valid_rows"),
        i.alias("invalid_rows"),
        F.when(is_rejected, F.lit(0).cast("long")).otherwise(n - v - i).alias("dropped_rows"),
    )


def routed_file_counts(routed: DataFrame) -> DataFrame:
    """Per file_id: valid_rows and invalid_rows of routed lines."""
    return routed.groupBy("file_id").agg(
        F.count_if(F.col(TARGET) == "valid").alias("valid_rows"),
        F.count_if(F.col(TARGET) == "invalid").alias("invalid_rows"),
    )


def ingest_file_batch(
    report_files: DataFrame,
    report_rows: DataFrame,
    store: ReportStore,
    batch_id: str | int,
    validator: Validator | None = None,
    rejections: DataFrame | None = None,
    lines_path: str | None = None,
) -> DataFrame:
    """Ingest one batch of delivered files into ``store``; return per-file counts.

    The counts carry cumulative table totals after each file in delivery
    order; the totals after the batch are logged.  ``lines_path`` also keeps every accepted line there as it
    was checked, undecided ones with a null ``target``.
    """
    # One small table of rejected files serves both the routing and the counts.
    rejections = stored_rejections(report_rows) if rejections is None else rejections
    routed = routed_file_reports(report_files, report_rows, validator, lines_path is not None, rejections)
    if lines_path:
        routed.write.parquet(lines_path)
        routed = report_rows.sparkSession.read.parquet(lines_path).where(F.col(TARGET).isNotNull())
    store.write_batch(routed, batch_id)
    stored = store.read().where(F.col(BATCH) == str(batch_id))
    counts = file_counts(report_files, report_rows, routed_file_counts(stored), rejections)
    before = store.counts(before_batch=batch_id)
    cumulative = running_totals(
        counts, ["delivered_at", "file_id"], ["valid_rows", "invalid_rows"]
    ).withColumns(
        {
            "valid_total": F.col("valid_rows_running") + F.lit(before["valid"]),
            "invalid_total": F.col("invalid_rows_running") + F.lit(before["invalid"]),
        }
    ).drop("valid_rows_running", "invalid_rows_running")
    log.info("batch %s stored; tables now hold %s", batch_id, store.counts())
    return cumulative


def csv_report_lines(lines: DataFrame, report_files: DataFrame, by_folder: bool = False) -> DataFrame:
    """Attach file ids to lines read from CSV files.

    By default a file's name is matched to the manifest's file_name; with
    ``by_folder`` the id comes from a ``file_id=<id>`` folder in the path.
    """
    if by_folder:
        found = F.regexp_extract("file_path", r"file_id=(\d+)", 1).cast("long")
        return lines.withColumn("file_id", found).drop("file_path")
    named = lines.withColumn("file_name", F.element_at(F.split("file_path", "/"), -1))
    return named.join(report_files.select("file_id", "file_name"), "file_name").drop("file_name", "file_path")


def ingest_csv_files(
    spark: SparkSession,
    paths,
    report_files: DataFrame,
    store: ReportStore,
    batch_id: str | int,
    validator: Validator | None = None,
    by_folder: bool = False,
) -> DataFrame:
    """Ingest delivered CSV files (named in the manifest) into ``store``; per-file counts."""
    from geointake.sources.csv_reports import read_report_csv

    lines = csv_report_lines(read_report_csv(spark, paths, TEXT_FIELDS), report_files, by_folder)
    return ingest_file_batch(report_files, lines, store, batch_id, validator)


def _with_target_first(df: DataFrame, columns) -> DataFrame:
    return df.select(TARGET, *columns)


def ingest_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every delivered file of ``data_dir`` into new valid/invalid tables.

    Returns the stored rows: target plus the eleven stored report columns.
    Per-file counts with cumulative totals are written beside the tables.
    """
    folder = DataFolder(spark, data_dir)
    root = new_work_dir(spark, "ingest_reports")
    store = ReportStore(spark, f"{root}/reports", FILE_STORE_SCHEMA)
    counts = ingest_file_batch(folder.report_files, folder.report_rows, store, batch_id=0)
    counts.write.mode("overwrite").parquet(f"{root}/file_counts")
    return _with_target_first(store.read(), REPORT_COLUMNS)


def ingest_app_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the app feed (every delivered row) into new valid/invalid tables."""
    folder = DataFolder(spark, data_dir)
    root = new_work_dir(spark, "ingest_app_reports")
    store = ReportStore(spark, f"{root}/app_reports", APP_STORE_SCHEMA)
    store.write_batch(routed_app_reports(folder.app_reports), batch_id=0)
    log.info("app tables now hold %s", store.counts())
    return _with_target_first(store.read(), ("report_id", *REPORT_COLUMNS))
