"""The report store, rule names, number cells, time zones and late stream rows, on made-up reports."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from geointake.functions.parsing import number_ok
from geointake.operators.validation import Validator
from geointake.plans import matching, reports
from geointake.streaming import feeds


def routed(spark, *rows):
    return spark.createDataFrame(list(rows), "n long, target string")


def test_rules_of_one_name_all_count(spark):
    validator = Validator(column_rules={"size": "n > 0"}, row_rules={"size": "n < 10"})
    rows = spark.createDataFrame([(5,), (50,), (-5,)], "n long")
    assert {r.n: r.target for r in validator.route(rows).collect()} == {5: "valid", 50: "invalid", -5: "invalid"}


def test_a_line_break_after_a_number_is_no_number(spark):
    cells = spark.createDataFrame([("40.7",), ("40.7\n",), (".5",), ("4e1",), (None,)], "c string")
    assert [r.ok for r in cells.select(number_ok("c").alias("ok")).collect()] == [True, False, True, False, True]


def test_time_differences_ignore_the_session_time_zone(spark):
    times = spark.createDataFrame(
        [(dt.datetime(2026, 11, 1, 0, 30), dt.datetime(2026, 11, 1, 3, 30))], "a timestamp_ntz, b timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")  # clocks go back in this span
        row = times.select(
            reports._seconds_between("b", "a").alias("s"), (matching._epoch_hours("b") - matching._epoch_hours("a")).alias("h")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row.s == 3 * 3600 and row.h == pytest.approx(3)


def land(spark, sf001, folder, *reports):
    """Append one file of valid reports: (report_id, submitted_at, received_at)."""
    model = spark.read.parquet(f"{sf001}/app_reports.parquet")
    good = {
        "address": "1 MAIN ST", "city": "NEW YORK", "zip_code": "11201", "bin": "3000001", "no_electricity": True,
        "basement_flooded": False, "roof_damaged": False, "insurance": True, "latitude": 40.7, "longitude": -73.95}
    rows = spark.createDataFrame(
        [tuple({**good, "report_id": r, "submitted_at": s, "received_at": t}[c] for c in model.columns) for r, s, t in reports], model.schema)
    rows.coalesce(1).write.mode("append").parquet(folder)
    return model.schema


def test_late_files_count_and_open_hours_stay_open(spark, sf001, tmp_path):
    at = lambda day, hour, minute: dt.datetime(2026, 11, day, hour, minute)
    hourly, open_hours = f"{tmp_path}/hourly", f"{tmp_path}/open"
    run = lambda: (
        feeds.run_hourly_counts(spark, f"{tmp_path}/in", schema, hourly, f"{tmp_path}/c1"),
        feeds.run_watermarked_counts(spark, f"{tmp_path}/in", schema, open_hours, f"{tmp_path}/c2"))
    schema = land(spark, sf001, f"{tmp_path}/in", (1, at(9, 11, 30), at(9, 11, 31)))
    run()
    # The watermark stands at 10:30; the second report's hour is open, the third is six days late.
    land(spark, sf001, f"{tmp_path}/in", (2, at(9, 10, 10), at(9, 11, 40)), (3, at(3, 8, 0), at(3, 8, 1)), (1, at(9, 11, 30), at(9, 11, 31)))
    run()
    land(spark, sf001, f"{tmp_path}/in", (4, at(12, 1, 0), at(12, 1, 0)))
    run()
    got = {r.window_start: r.total_reports for r in feeds.hourly_table(spark, hourly).collect()}
    assert got == {at(9, 11, 0): 1, at(9, 10, 0): 1, at(3, 8, 0): 1, at(12, 1, 0): 1}
    closed = {r.window_start: r.total_reports for r in spark.read.parquet(open_hours).where(F.col("total_reports") > 0).collect()}
    assert closed == {at(9, 11, 0): 1, at(9, 10, 0): 1}


def test_files_that_came_together_are_one_batch(spark, sf001, tmp_path):
    at = dt.datetime(2026, 11, 9, 11, 30)
    for report in range(3):
        schema = land(spark, sf001, f"{tmp_path}/in", (report, at, at))
    feeds.run_hourly_counts(spark, f"{tmp_path}/in", schema, f"{tmp_path}/out", f"{tmp_path}/c")
    assert [(r.total_reports, r.batch) for r in spark.read.parquet(f"{tmp_path}/out").collect()] == [(3, 0)]


def test_only_what_is_counted_is_compared_for_repeats(spark, sf001, tmp_path, monkeypatch):
    at, compared, drop_repeats = dt.datetime(2026, 11, 9, 11, 30), [], feeds.deduplicated
    monkeypatch.setattr(feeds, "deduplicated", lambda stream: compared.append(stream.columns) or drop_repeats(stream))
    schema = land(spark, sf001, f"{tmp_path}/in", (1, at, at), (1, at, at), (2, at, at))
    feeds.run_outage_days(spark, f"{tmp_path}/in", schema, f"{tmp_path}/out", f"{tmp_path}/c")
    assert compared == [["report_id", "bin", "submitted_at"]]
    assert [(r.bin, r.reports) for r in feeds.outage_table(spark, f"{tmp_path}/out").collect()] == [("3000001", 2)]
