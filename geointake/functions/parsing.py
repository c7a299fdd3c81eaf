"""Text-to-value parsing of delivered CSV cells, as JVM-side expressions.

Delivered files spell booleans many ways and sometimes hold cells no reader
can interpret.  Each parser comes with a check that says whether a non-null
cell is well formed, so a whole file can be rejected on one bad cell.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted boolean spellings, compared after trimming spaces and lower-casing.
TRUE_WORDS = ("true", "t", "yes", "y", "1")
FALSE_WORDS = ("false", "f", "no", "n", "0")

# A decimal number: optional sign, digits with an optional fraction, or a
# bare fraction.  NaN is accepted separately.  No exponent, no padding,
# no line break after it.
DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
NAN_TEXT = "NaN"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def boolean_word(c: str | Column) -> Column:
    return F.lower(F.trim(_col(c)))


def boolean_ok(c: str | Column) -> Column:
    """TRUE when the cell is null or a recognised boolean spelling."""
    word = boolean_word(c)
    return _col(c).isNull() | word.isin(*TRUE_WORDS, *FALSE_WORDS)


def parse_boolean(c: str | Column) -> Column:
    """The boolean a cell spells, or null for an empty or unknown cell."""
    word = boolean_word(c)
    return F.when(word.isin(*TRUE_WORDS), F.lit(True)).when(
        word.isin(*FALSE_WORDS), F.lit(False)
    )


def number_ok(c: str | Column) -> Column:
    """TRUE when the cell is null, decimal text or ``NaN``."""
    c = _col(c)
    return c.isNull() | c.rlike(DECIMAL_PATTERN) | (c == F.lit(NAN_TEXT))


def parse_double(c: str | Column) -> Column:
    """The double a well-formed cell holds; null for empty or malformed text."""
    c = _col(c)
    return F.when(c == F.lit(NAN_TEXT), F.lit(float("nan"))).when(
        c.rlike(DECIMAL_PATTERN), c.try_cast("double")
    )
