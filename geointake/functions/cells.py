"""Delivered text cells as values of a declared type.

Each type has one spelling that is accepted, so a cell either has its declared type or
marks its file as faulty; nothing is guessed.  Null cells fit every type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geointake.functions.parsing import boolean_ok, number_ok, parse_boolean, parse_double

WHOLE = r"\A[+-]?[0-9]+\z"
DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIMESTAMP = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"


def parse_cell(cell: Column, kind: T.DataType) -> Column:
    """The value of type ``kind`` that a text cell spells; null if it spells none."""
    if isinstance(kind, T.StringType):
        return cell
    if isinstance(kind, T.BooleanType):
        return parse_boolean(cell)
    if isinstance(kind, (T.DoubleType, T.FloatType)):
        return parse_double(cell).cast(kind)
    if isinstance(kind, T.DecimalType):
        return F.when(number_ok(cell), cell.try_cast(kind))
    if isinstance(kind, T.IntegralType):
        return F.when(cell.rlike(WHOLE), cell.try_cast(kind))
    if isinstance(kind, T.DateType):
        return F.when(cell.rlike(DATE), cell.try_cast(kind))
    if isinstance(kind, (T.TimestampType, T.TimestampNTZType)):
        return F.when(cell.rlike(TIMESTAMP), cell.try_cast(kind))
    raise ValueError(f"no spelling is defined for cells of type {kind.simpleString()}")


def is_faulty(cell: Column, kind: T.DataType) -> Column:
    """Whether a cell holds text that isn't of type ``kind``."""
    if isinstance(kind, T.BooleanType):
        return ~boolean_ok(cell)
    return cell.isNotNull() & parse_cell(cell, kind).isNull()
