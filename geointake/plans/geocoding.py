"""Ingest with a geocoding step: addresses are looked up before the rules run.

A missing coordinate is taken from the answer, and a report far from its address fails a rule of its own.
Each distinct address is asked once.  A failing lookup fails the job before anything is stored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geointake.operators.validation import TARGET, VALID, Validator, report_validator
from geointake.plans.ingest import FILE_STORE_SCHEMA, checked_file_lines, ingest_file_batch, stored_rejections
from geointake.sources.report_store import ReportStore

# Takes address and zip columns; returns found_latitude and found_longitude for the same rows, null without an answer.
Lookup = Callable[[pd.DataFrame], pd.DataFrame]

NEAR_ADDRESS = "near_address"
MAX_DEGREES = 0.01


def look_up(lines: DataFrame, lookup: Lookup, table_path: str) -> DataFrame:
    """Ask for every distinct address and zip of ``lines`` and keep the answers as a table."""

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.concat([batch, lookup(batch)], axis=1)

    known = lines.where("address is not null and zip is not null").select("address", "zip").distinct()
    known.mapInPandas(ask, "address string, zip string, found_latitude double, found_longitude double").where(
        "found_latitude is not null and found_longitude is not null").write.parquet(table_path)
    return lines.sparkSession.read.parquet(table_path)


def geocoding_validator(answers: DataFrame, max_degrees: float = MAX_DEGREES) -> Validator:
    """The storm-report rules and ``near_address``, after coordinates are filled in from ``answers``."""

    def fill(lines: DataFrame) -> DataFrame:
        both = lines.join(answers, ["address", "zip"], "left").select(*lines.columns, "found_latitude", "found_longitude")
        missing = F.expr("latitude is null or isnan(latitude) or longitude is null or isnan(longitude)")
        replaced = missing & F.col("found_latitude").isNotNull()
        filled = both.withColumns({c: F.when(replaced, F.col(f"found_{c}")).otherwise(F.col(c)) for c in ("latitude", "longitude")})
        far = [F.abs(F.col(c) - F.col(f"found_{c}")) > max_degrees for c in ("latitude", "longitude")]
        return filled.withColumn(NEAR_ADDRESS, ~F.coalesce(far[0] | far[1], F.lit(False))).drop("found_latitude", "found_longitude")

    validator = report_validator(extra_pre_steps=[fill])
    validator.row_rules[NEAR_ADDRESS] = F.col(NEAR_ADDRESS)
    return validator


def ingest_with_geocoding(
    spark: SparkSession, report_files: DataFrame, report_rows: DataFrame, lookup: Lookup, root: str
) -> DataFrame:
    """Ingest files into new tables under ``root``; returns each accepted line's coordinates and verdict."""
    rejections = stored_rejections(report_rows)
    answers = look_up(checked_file_lines(report_files, report_rows, rejections=rejections), lookup, f"{root}/answers")
    # The lines meet the answers once; the tables and the result are both taken from what is kept then.
    store, checked = ReportStore(spark, f"{root}/reports", FILE_STORE_SCHEMA), f"{root}/checked"
    ingest_file_batch(report_files, report_rows, store, 0, geocoding_validator(answers), rejections, checked)
    return spark.read.parquet(checked).select(
        "file_id", "line_no", "latitude", "longitude", NEAR_ADDRESS, (F.col(TARGET) == VALID).alias("verdict"))
