"""Validation rules for storm-damage reports.

Every rule is a boolean ``Column`` with SQL three-valued logic: TRUE passes,
FALSE fails and NULL leaves the rule undecided (a null input makes a
comparison null).  The verdict of a report is the AND of all its rules.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# The area the reports must fall in, in degrees (inclusive bounds).
LATITUDE_RANGE = (40.0, 42.0)
LONGITUDE_RANGE = (-74.5, -72.5)

# ZIP codes starting with this prefix must lie in the box below (inclusive).
LOCATION_ZIP_PREFIX = "100"
LOCATION_LATITUDE_RANGE = (40.6, 40.9)
LOCATION_LONGITUDE_RANGE = (-74.1, -73.9)

# Whole-string patterns: a BIN is seven or more ASCII digits, a ZIP exactly five.
BIN_PATTERN = r"\A[0-9]{7,}\z"
ZIP_PATTERN = r"\A[0-9]{5}\z"

# A borough placeholder BIN: one borough digit then six zeros.
PLACEHOLDER_BIN_PATTERN = r"\A[1-5]000000\z"

RULE_NAMES = ("latitude", "longitude", "address", "bin", "zip", "location")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def latitude_rule(latitude: str | Column = "latitude") -> Column:
    """Latitude within the area; NaN fails (it sorts above every number)."""
    lo, hi = LATITUDE_RANGE
    return _col(latitude).between(lo, hi)


def longitude_rule(longitude: str | Column = "longitude") -> Column:
    lo, hi = LONGITUDE_RANGE
    return _col(longitude).between(lo, hi)


def address_rule(address: str | Column = "address") -> Column:
    """The cleaned address is not empty."""
    return F.length(_col(address)) > 0


def bin_rule(bin_: str | Column = "bin") -> Column:
    return _col(bin_).rlike(BIN_PATTERN)


def zip_rule(zip_: str | Column = "zip") -> Column:
    return _col(zip_).rlike(ZIP_PATTERN)


def location_outside(
    latitude: str | Column = "latitude", longitude: str | Column = "longitude"
) -> Column:
    """Whether a coordinate lies outside the box expected for the ZIP prefix."""
    lat, lon = _col(latitude), _col(longitude)
    (lat_lo, lat_hi), (lon_lo, lon_hi) = LOCATION_LATITUDE_RANGE, LOCATION_LONGITUDE_RANGE
    return (lat < lat_lo) | (lat > lat_hi) | (lon < lon_lo) | (lon > lon_hi)


def location_rule(
    zip_: str | Column = "zip",
    latitude: str | Column = "latitude",
    longitude: str | Column = "longitude",
) -> Column:
    """FALSE only when the ZIP has the prefix and a coordinate is outside the box.

    Written as CASE WHEN so it is never NULL: an undecided condition passes.
    """
    mismatch = _col(zip_).startswith(LOCATION_ZIP_PREFIX) & location_outside(latitude, longitude)
    return F.when(mismatch, F.lit(False)).otherwise(F.lit(True))


def report_column_rules() -> dict[str, Column]:
    """The per-column rules of the storm-report preset, by rule name."""
    return {
        "latitude": latitude_rule(),
        "longitude": longitude_rule(),
        "address": address_rule(),
        "bin": bin_rule(),
        "zip": zip_rule(),
    }


def report_row_rules() -> dict[str, Column]:
    """The cross-column rules of the storm-report preset."""
    return {"location": location_rule()}


def report_rules() -> dict[str, Column]:
    return {**report_column_rules(), **report_row_rules()}


def as_column(rule: str | Column) -> Column:
    """A rule given as SQL text or as a Column, as a Column."""
    return F.expr(rule) if isinstance(rule, str) else rule


def verdict(rules: Mapping[str, str | Column]) -> Column:
    """Three-valued AND of the rules; TRUE when there are none.

    Each rule stays its own operand, so a rule written with a top-level OR
    cannot leak into its neighbours.
    """
    return reduce(lambda acc, rule: acc & as_column(rule), rules.values(), F.lit(True))


def rules_where(rules: Mapping[str, str | Column], outcome: str) -> Column:
    """Array of the rule names, in order, whose result is NULL or FALSE."""
    tests = []
    for name, rule in rules.items():
        r = as_column(rule)
        hit = r.isNull() if outcome == "null" else (r == F.lit(False))
        tests.append(F.when(hit, F.lit(name)))
    if not tests:
        return F.array().cast("array<string>")
    return F.filter(F.array(*tests), lambda x: x.isNotNull())


def null_rules(rules: Mapping[str, str | Column]) -> Column:
    return rules_where(rules, "null")


def is_placeholder_bin(bin_: str | Column = "bin") -> Column:
    return _col(bin_).rlike(PLACEHOLDER_BIN_PATTERN)
