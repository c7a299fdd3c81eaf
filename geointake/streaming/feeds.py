"""Structured Streaming jobs for delivered report files and the app feed.

File ingest: a file stream over a landing folder (one ``file_id=<id>``
folder per delivered CSV file), handled per micro-batch exactly as batch
ingest.  A micro-batch always holds whole files, so whole-file rejection
still works.  Each batch writes its valid and invalid rows as one
partition per batch id, which a replayed batch overwrites.

App feed: a stream of typed rows.  Repeated deliveries are dropped by
streaming deduplication whose state is kept in the checkpoint, so restarts
continue where they stopped.  Only the watermarked counts drop late reports.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geointake.operators.sessions import DAY, day_summary, episodes
from geointake.operators.validation import TARGET, report_validator
from geointake.plans.districts import FLAG_COUNTS
from geointake.plans.ingest import (
    TEXT_FIELDS,
    app_report_fields,
    ingest_file_batch,
    routed_app_reports,
)
from geointake.sources.csv_reports import CORRUPT
from geointake.sources.report_store import ReportStore

log = logging.getLogger(__name__)

# The delivered CSV fields, all read as text and bound by position; the
# landing folder layout supplies file_id.
LANDING_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in (*TEXT_FIELDS, CORRUPT)] + [T.StructField("file_id", T.LongType())]
)
# RFC 4180 files: fields quoted with '"', quotes inside doubled.  A line with a wrong
# number of fields is kept and marked, so it rejects its own file, not the run.
CSV_OPTIONS = {"header": "true", "escape": '"', "multiLine": "true", "mode": "PERMISSIVE",
               "columnNameOfCorruptRecord": CORRUPT}

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _use_rocksdb(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    # Counting the rows of the state would look every key up once more as it is written.
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", "false")


# How much a micro-batch of report files holds.  Files are small and many, so a bound on
# their number would make as many batches as there are files.
BATCH_BYTES = 1 << 30


def report_file_stream(spark: SparkSession, landing: str, max_bytes_per_trigger: int = BATCH_BYTES) -> DataFrame:
    return spark.readStream.schema(LANDING_SCHEMA).options(
        **CSV_OPTIONS, maxBytesPerTrigger=max_bytes_per_trigger).csv(landing)


def run_file_ingest(
    spark: SparkSession,
    landing: str,
    manifest: DataFrame,
    store: ReportStore,
    checkpoint: str,
    max_bytes_per_trigger: int = BATCH_BYTES,
) -> None:
    """Ingest every file not yet processed, then stop (a restartable run)."""
    stream = report_file_stream(spark, landing, max_bytes_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = batch.withColumns(
            {"line_no": F.lit(None).cast("int"), "malformed": F.col(CORRUPT).isNotNull()}
        ).drop(CORRUPT)
        files = manifest.join(lines.select("file_id").distinct(), "file_id", "left_semi")
        ingest_file_batch(files, lines, store, batch_id)

    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def app_stream(spark: SparkSession, landing: str, schema: T.StructType) -> DataFrame:
    """The app feed as a stream, with event times as TIMESTAMP for watermarks.

    All files that have arrived since the last run are one micro-batch, read in parallel.
    """
    return spark.readStream.schema(schema).parquet(landing).withColumns(
        {
            "received_ts": F.col("received_at").cast("timestamp"),
            "submitted_ts": F.col("submitted_at").cast("timestamp"),
        }
    )


def deduplicated(stream: DataFrame) -> DataFrame:
    """Drop repeated deliveries of a report, however late; the checkpoint keeps every id seen."""
    return stream.dropDuplicates(["report_id"])


def run_app_ingest(spark: SparkSession, landing: str, schema: T.StructType, store: ReportStore,
                   checkpoint: str) -> None:
    """Route every new, not yet seen app report to the valid or invalid table."""
    _use_rocksdb(spark)
    stream = deduplicated(app_stream(spark, landing, schema)).drop("received_ts", "submitted_ts")

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.write_batch(routed_app_reports(batch), batch_id)

    (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def _valid_only(stream: DataFrame, keep: str = "submitted_ts") -> DataFrame:
    """Valid app reports, keeping an event-time column (and its watermark)."""
    routed = report_validator().route(app_report_fields(stream, keep=(keep,)))
    return routed.where(F.col(TARGET) == "valid")


def _distinct_valid(stream: DataFrame, *columns: str) -> DataFrame:
    """Valid app reports, each once, with only these columns.

    Copies of a report are equal, so checking before the repeats are dropped keeps the other columns out of the
    shuffle and invalid reports out of the state.
    """
    return deduplicated(_valid_only(stream).select("report_id", *columns))


HOURLY_COLUMNS = ("total_reports", *FLAG_COUNTS.values())


def run_hourly_counts(spark: SparkSession, landing: str, schema: T.StructType, results: str,
                      checkpoint: str) -> None:
    """Maintain valid app reports and flags per submission hour; no row is late.

    Changed windows of each batch are written under ``batch=<id>``; the
    current table is the newest row per window (see :func:`hourly_table`).
    """
    _use_rocksdb(spark)
    valid = _distinct_valid(app_stream(spark, landing, schema), "submitted_ts", *FLAG_COUNTS)
    counts = valid.groupBy(F.window("submitted_ts", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("total_reports"),
        *[F.count_if(F.col(flag)).alias(name) for flag, name in FLAG_COUNTS.items()],
    ).select(F.col("w.start").cast("timestamp_ntz").alias("window_start"), *HOURLY_COLUMNS)

    _keep_changed_groups(counts, results, checkpoint)


def _keep_changed_groups(counts: DataFrame, results: str, checkpoint: str) -> None:
    """Write the groups that each batch changes under ``batch=<id>``, until all new input is read."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("batch").parquet(results)

    (
        counts.writeStream.outputMode("update").foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def hourly_table(spark: SparkSession, results: str) -> DataFrame:
    """The newest count row per window across all written batches."""
    updates = spark.read.parquet(results)
    latest = updates.groupBy("window_start").agg(
        F.max_by(F.struct(*HOURLY_COLUMNS), F.col("batch")).alias("s")
    )
    return latest.select("window_start", *[F.col(f"s.{c}").cast("long").alias(c) for c in HOURLY_COLUMNS])


def run_watermarked_counts(spark: SparkSession, landing: str, schema: T.StructType, results: str,
                           checkpoint: str, lateness: str = "1 hour") -> None:
    """Valid app reports per submission hour; reports for an hour that the watermark has passed are dropped.

    Append mode: an hour is written once the watermark passes its end.
    """
    _use_rocksdb(spark)
    # Repeats are looked for within their hour, so a late report for an open hour still counts.
    hours = app_stream(spark, landing, schema).withWatermark("submitted_ts", lateness).withColumn(
        "w", F.window("submitted_ts", "1 hour"))
    # Every report moves the watermark on, so invalid ones are left out only after the repeats.
    checked = report_validator().route(app_report_fields(hours, keep=("w",)), keep_unrouted=True)
    deduped = checked.select("report_id", "w", TARGET).dropDuplicates(["report_id", "w"])
    counts = deduped.where(F.col(TARGET) == "valid").groupBy("w").agg(
        F.count(F.lit(1)).alias("total_reports")
    ).select(F.col("w.start").cast("timestamp_ntz").alias("window_start"), "total_reports")
    (
        counts.writeStream.outputMode("append").format("parquet")
        .option("path", results)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def run_outage_days(spark: SparkSession, landing: str, schema: T.StructType, results: str, checkpoint: str) -> None:
    """Maintain each building's power-outage reports per day of submission; no report is too late."""
    _use_rocksdb(spark)
    outages = app_stream(spark, landing, schema).where("no_electricity")
    days = _distinct_valid(outages, "bin", "submitted_at").groupBy("bin", F.to_date("submitted_at").alias(DAY)).agg(*day_summary("submitted_at"))
    _keep_changed_groups(days, results, checkpoint)


def outage_table(spark: SparkSession, results: str) -> DataFrame:
    """The outages as of the last batch: a building's reports less than 24 hours apart are one.

    A late report may join two outages, so they are put together from the days when read.
    """
    columns = ["first", "last", "n"]
    latest = spark.read.parquet(results).groupBy("bin", DAY).agg(F.max_by(F.struct(*columns), "batch").alias("s"))
    found = episodes(latest.select("bin", DAY, "s.*"), "bin")
    return found.select("bin", F.col("started_at").cast("timestamp_ntz"), F.col("last_at").cast("timestamp_ntz").alias("last_reported_at"),
                        F.col("n").alias("reports"))
