"""Cleaning steps applied to a report batch before its rules are checked."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sanitize_name(name: str) -> str:
    """Lower-case a column name and turn each space into an underscore."""
    return name.lower().replace(" ", "_")


def sanitize_column_names(df: DataFrame) -> DataFrame:
    """Rename every column by :func:`sanitize_name`; refuse names that collide."""
    new_names = [sanitize_name(c) for c in df.columns]
    if len(set(new_names)) != len(new_names):
        raise ValueError(f"sanitized column names collide: {new_names}")
    if new_names == df.columns:
        return df
    return df.toDF(*new_names)


def upper_simple(c: str | Column) -> Column:
    """Upper-case with one-to-one letter mapping.

    Java's full case mapping turns the sharp s into two letters; SQL engines
    map it to the single capital sharp s, which this keeps.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.upper(F.translate(c, "ß", "ẞ"))


def clean_text(c: str | Column) -> Column:
    """Upper-case, then trim spaces from both ends (inner spaces and tabs stay)."""
    return F.trim(upper_simple(c))


def normalize_text(df: DataFrame, columns: Iterable[str] = ("address", "city")) -> DataFrame:
    """Upper-case and trim the given text columns; nulls stay null."""
    return df.withColumns({c: clean_text(c) for c in columns})
