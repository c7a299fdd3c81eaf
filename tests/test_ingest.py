"""Report ingest compared with its plain-SQL statement, plus store behaviour."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_bag, duck_rows, duckdb_views, spark_rows

from geointake.plans import ingest, statement_sql

COLUMNS = ["target", *ingest.REPORT_COLUMNS]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_ingest_reports_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = ingest.ingest_reports(spark, data_dir)
    want = duck_rows(duckdb_views(data_dir), statement_sql("ingest_reports"), COLUMNS)
    assert_same_bag(spark_rows(got, COLUMNS), want)


def test_rejected_files_are_left_out_without_shuffling_the_lines(spark, capsys):
    # Made-up lines, too many for Spark to take a table made from them for small.
    lines = spark.range(300_000).select(
        (F.col("id") % 1000).alias("file_id"), F.col("id").cast("int").alias("line_no"),
        *[F.when(F.col("id") == 5, "?").alias(c) for c in ingest.TEXT_FIELDS])
    accepted = ingest.accepted_lines(lines, ingest.stored_rejections(lines))
    accepted.explain()
    assert "SortMergeJoin" not in capsys.readouterr().out
    assert accepted.count() == 300_000 - 300


def test_files_are_rejected_without_numbering_their_lines(spark):
    # Made-up lines: the second file has a word where a number belongs.
    lines = spark.createDataFrame([(1, "40.7"), (2, "north"), (2, "40.8")], "file_id long, latitude string").select(
        "*", F.raise_error(F.lit("lines were numbered")).cast("int").alias("line_no"),
        *[F.lit(None).cast("string").alias(c) for c in ingest.TEXT_FIELDS if c != "latitude"])
    assert [r.file_id for r in ingest.stored_rejections(lines).collect()] == [2]
