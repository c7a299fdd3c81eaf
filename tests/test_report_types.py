"""Report types by declaration: types of cells, whole-file rejection, rules, steps and replays."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geointake.functions.cells import is_faulty, parse_cell
from geointake.plans.report_types import ReportType, ingest_files

INSPECTION = ReportType(
    "inspection", "number bigint, inspector string, `visited on` date, cost decimal(8,2)",
    {"number": "number > 0 OR inspector = 'chief'", "visited": "`visited on` >= DATE'2026-01-01'"},
    steps=[lambda lines: lines.withColumn("inspector", F.lower("inspector"))])

# Inspection files made up for the test.
FILES = {
    "good.csv": 'No,Who,When,Cost\n1,"Ann, ""A""\n line two ",2026-02-03,12.50\n0,Bo,2026-02-03,\n-1,CHIEF,2026-02-03,7\n2,Cy,,1\n0,Di,,1\n',
    "bad_date.csv": "a,b,c,d\n3,Ann,03/02/2026,1\n4,Ann,2026-02-03,1\n",
    "no_such_day.csv": "a,b,c,d\n5,Ann,2026-02-30,1\n",
    "short_line.csv": "a,b,c,d\n6,Ann\n",
    "header_only.csv": "a,b,c,d\n",
}


def test_files_of_a_declared_type(spark, tmp_path):
    for name, text in FILES.items():
        (tmp_path / name).write_text(text)
    store = INSPECTION.store(spark, str(tmp_path / "tables"))
    paths, stamp = [str(tmp_path / name) for name in FILES], dt.datetime(2026, 3, 1)
    for _ in range(2):  # the second time changes nothing
        lines = ingest_files(spark, paths, INSPECTION, store, "march", stamp=stamp)
        found = {(r.file, r.number): r.target for r in lines.collect()}
        assert found == {
            ("good.csv", 1): "valid", ("good.csv", 0): "invalid", ("good.csv", -1): "valid", ("good.csv", 2): "neither",
            ("bad_date.csv", 3): "rejected", ("bad_date.csv", 4): "rejected", ("no_such_day.csv", 5): "rejected", ("short_line.csv", 6): "rejected",
        }
        valid = {r.number: r for r in store.table("valid").collect()}
        assert set(valid) == {1, -1} and store.table("invalid").count() == 2
        assert store.counts() == {"valid": 2, "invalid": 2}
    assert valid[1].asDict() == {
        "number": 1, "inspector": 'ann, "a"\n line two ', "visited on": dt.date(2026, 2, 3), "cost": Decimal("12.50"), "file": "good.csv", "time_updated": stamp}


@pytest.mark.parametrize("kind, good, bad", [
    (T.IntegerType(), {"12": 12, "-3": -3, "+0": 0}, ["1.5", " 1", "", "x", "99999999999", "1\n"]),
    (T.LongType(), {"99999999999": 99999999999}, ["1e3", "99999999999999999999"]),
    (T.DoubleType(), {"1.5": 1.5, ".5": 0.5, "-2.": -2.0}, ["1,5", "1e3", "N/A", "40.71.3"]),
    (T.BooleanType(), {"Yes": True, " f ": False, "1": True}, ["maybe", ""]),
    (T.DateType(), {"2024-02-29": dt.date(2024, 2, 29)}, ["2023-02-29", "2024-2-9", "29/02/2024", "2024-02-29 "]),
    (T.TimestampNTZType(), {"2024-02-29 01:02:03.5": dt.datetime(2024, 2, 29, 1, 2, 3, 500000), "2024-02-29T23:00:00": dt.datetime(2024, 2, 29, 23)}, ["2024-02-29", "2024-02-29 25:00:00"]),
    (T.StringType(), {"": "", " x ": " x "}, []),
])
def test_cells_of_each_type(spark, kind, good, bad):
    cells = spark.createDataFrame([(t,) for t in [*good, *bad, None]], "cell string")
    found = {r.cell: (r.value, r.faulty) for r in cells.select("cell", parse_cell(F.col("cell"), kind).alias("value"), is_faulty(F.col("cell"), kind).alias("faulty")).collect()}
    assert found == {**{t: (v, False) for t, v in good.items()}, **{t: (None, True) for t in bad}, None: (None, False)}
