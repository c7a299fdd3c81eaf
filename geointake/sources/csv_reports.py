"""Delivered CSV report files as text lines bound by position.

Every field is read as text, whatever the header spells, and bound to the
declared names by position; typing happens later, so identifiers keep their
text and a bad cell can reject its own file instead of the batch.  A row with
too many or too few fields is kept as a corrupt row and counts as a bad cell
of its file.  Files are RFC 4180: fields quoted with '"', quotes doubled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_line"


def read_report_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    fields: Sequence[str],
    multiline: bool = True,
    numbered: bool = True,
) -> DataFrame:
    """One row per data line: ``file_path``, ``line_no`` (1-based), the fields as text, ``malformed``.

    ``multiline`` allows quoted line breaks; it makes each file one task,
    which also keeps line numbers exact.  Without ``numbered`` there is no ``line_no``, and no shuffle.
    """
    schema = T.StructType(
        [T.StructField(f, T.StringType()) for f in fields] + [T.StructField(CORRUPT, T.StringType())]
    )
    reader = spark.read.schema(schema).options(
        header="true",
        enforceSchema="true",
        escape='"',
        mode="PERMISSIVE",
        columnNameOfCorruptRecord=CORRUPT,
        multiLine=str(multiline).lower(),
    )
    raw = reader.csv(list(paths) if not isinstance(paths, str) else paths)
    lines = raw.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.monotonically_increasing_id().alias("_order"),
        *fields,
        F.col(CORRUPT).isNotNull().alias("malformed"),
    )
    if not numbered:
        return lines.drop("_order")
    per_file = Window.partitionBy("file_path").orderBy("_order")
    return lines.withColumn("line_no", F.row_number().over(per_file).cast("int")).drop("_order")
