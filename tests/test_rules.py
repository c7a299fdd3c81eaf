"""The six rules and the three-valued verdict on hand-built report rows."""

from __future__ import annotations

import pytest

from geointake.operators.validation import report_validator

# Made-up report rows for the test: a base row and one change per case.
BASE = {"address": " 1 a st ", "city": "x", "zip": "11201", "bin": "3000001", "latitude": 40.7, "longitude": -73.95}
CASES = [
    ({}, True),
    ({"latitude": 40.0, "longitude": -74.5}, True),
    ({"latitude": 42.0, "longitude": -72.5}, True),
    ({"latitude": 39.999}, False),
    ({"longitude": -72.499}, False),
    ({"latitude": float("nan")}, False),
    ({"address": "   "}, False),
    ({"address": None}, None),
    ({"bin": "123456"}, False),
    ({"bin": "12345678"}, True),
    ({"bin": "3000001.0"}, False),
    ({"bin": "3000001\n"}, False),
    ({"bin": None}, None),
    ({"bin": None, "latitude": 39.0}, False),
    ({"zip": "1120"}, False),
    ({"zip": "11201-1234"}, False),
    ({"zip": "01234"}, True),
    ({"zip": "10001", "latitude": 40.6, "longitude": -74.1}, True),
    ({"zip": "10001", "latitude": 40.95}, False),
    ({"zip": "10101", "latitude": 40.95}, True),
    ({"zip": "10001", "latitude": None}, None),
    ({"zip": "10001", "latitude": None, "longitude": -73.5}, False),
    ({"zip": None}, None),
]

SCHEMA = "address string, city string, zip string, bin string, latitude double, longitude double"


@pytest.fixture(scope="module")
def verdicts(spark):
    rows = [tuple({**BASE, **change}[c] for c in BASE) for change, _ in CASES]
    df = spark.createDataFrame(rows, SCHEMA)
    return [r.verdict for r in report_validator().rule_columns(df).select("verdict").collect()]


@pytest.mark.parametrize("i", range(len(CASES)))
def test_verdict(verdicts, i):
    assert verdicts[i] is CASES[i][1]


def test_null_policy_routes_undecided_rows(spark):
    rows = [tuple({**BASE, **change}[c] for c in BASE) for change, _ in CASES]
    df = spark.createDataFrame(rows, SCHEMA)
    dropped = report_validator().route(df).count()
    kept = report_validator(null_verdict="quarantine").route(df)
    undecided = sum(1 for _, v in CASES if v is None)
    assert dropped == len(CASES) - undecided
    assert kept.count() == len(CASES)
    assert kept.where("target = 'invalid'").count() == sum(1 for _, v in CASES if v is not True)


def test_no_rules_means_every_row_is_valid(spark):
    from geointake.operators.validation import Validator

    df = spark.createDataFrame([(None,), ("x",)], "address string")
    assert Validator().route(df).where("target = 'valid'").count() == 2


def test_sanitized_names_and_cleaning(spark):
    df = spark.createDataFrame([("  straße 5 ", "ZIP Code")], "`Address` string, `City` string").toDF("Address", "ZIP Code")
    out = report_validator(sanitize=True).prepare(df.withColumnRenamed("ZIP Code", "City"))
    assert out.columns == ["address", "city"]
    assert out.first().address == "STRAẞE 5"
