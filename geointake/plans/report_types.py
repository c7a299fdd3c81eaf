"""Ingest CSV files of any report type from its declaration.

A report type is a name, columns with types, and rules.  Files bind to the columns by position.
Every line is parsed once and stored with its number of faults; files without a fault then go
to the type's own valid and invalid tables, and a file with any fault leaves no row there.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geointake.functions.cells import is_faulty, parse_cell
from geointake.operators.validation import TARGET, Step, Validator
from geointake.session import new_work_dir
from geointake.sources.csv_reports import read_report_csv
from geointake.sources.report_store import ReportStore

REJECTED, NEITHER = "rejected", "neither"
FILE, STAMP = "file", "time_updated"


@dataclass(frozen=True)
class ReportType:
    """``columns`` is a StructType or DDL text; rules are SQL predicates or Columns over the typed columns.

    ``steps`` run on the typed lines before the rules and may change their values.
    """

    name: str
    columns: T.StructType | str
    rules: Mapping[str, str | Column] = field(default_factory=dict)
    steps: Iterable[Step] = ()

    @property
    def schema(self) -> T.StructType:
        return self.columns if isinstance(self.columns, T.StructType) else T.StructType.fromDDL(self.columns)

    @property
    def stored_schema(self) -> T.StructType:
        """The declared columns, the file and the time stamp of the batch."""
        return T.StructType([*self.schema.fields, T.StructField(FILE, T.StringType()), T.StructField(STAMP, T.TimestampNTZType())])

    def store(self, spark: SparkSession, root: str) -> ReportStore:
        """The type's own valid and invalid tables under ``root``."""
        return ReportStore(spark, f"{root.rstrip('/')}/{self.name}", self.stored_schema)


def checked_lines(spark: SparkSession, paths: str | Sequence[str], kind: ReportType, file: Column) -> DataFrame:
    """Every line with its typed columns, ``file``, ``target`` and ``faults``; stored, so it is parsed only once."""
    fields = kind.schema.fields
    names = [f"_{i}" for i in range(len(fields))]  # so that no declared name meets one of the reader's
    lines = read_report_csv(spark, paths, names, numbered=False)
    faults = sum((is_faulty(F.col(n), f.dataType).cast("int") for n, f in zip(names, fields)), F.col("malformed").cast("int"))
    typed = lines.select(
        *(parse_cell(F.col(n), f.dataType).alias(f.name) for n, f in zip(names, fields)),
        file.alias(FILE), F.col("file_path").alias("_path"), faults.alias("_faults"))
    routed = Validator(column_rules=kind.rules, pre_steps=kind.steps).route(typed, keep_unrouted=True)
    path = f"{new_work_dir(spark, 'checked_lines')}/{kind.name}"
    routed.write.parquet(path)
    return spark.read.parquet(path)


def ingest_files(
    spark: SparkSession,
    paths: str | Sequence[str],
    kind: ReportType,
    store: ReportStore,
    batch_id: str | int,
    file: Column | None = None,
    stamp: dt.datetime | None = None,
) -> DataFrame:
    """Ingest CSV files into ``store``; return every line with ``file`` and ``target``.

    ``target`` is valid, invalid, neither (no rule fails, but some can't be decided) or rejected: a cell of the
    line's file isn't of its declared type, or a line has the wrong number of fields.  ``file`` names a line's file from the
    reader's ``file_path``, by default its last part.  Ingesting a batch again replaces its rows.
    """
    name = F.element_at(F.split("file_path", "/"), -1) if file is None else file
    lines = checked_lines(spark, paths, kind, name)
    # One row per faulty file; each task sends at most one for each file it read.
    rejected = lines.where("_faults > 0").select("_path").distinct().withColumn("_rejected", F.lit(True))
    judged = lines.join(rejected, "_path", "left")
    accepted = judged.where(F.col("_rejected").isNull() & F.col(TARGET).isNotNull())
    store.write_batch(accepted.withColumn(STAMP, F.lit(stamp or dt.datetime.now()).cast("timestamp_ntz")), batch_id)
    target = F.when(F.col("_rejected"), F.lit(REJECTED)).otherwise(F.coalesce(TARGET, F.lit(NEITHER)))
    return judged.select(*kind.schema.names, FILE, target.alias(TARGET))
