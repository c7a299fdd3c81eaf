"""Comparison helpers for tests: bags of rows, compared through Arrow."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("report_files", "report_rows", "app_reports", "footprints", "districts")


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def spark_rows(df, columns=None) -> list[tuple]:
    columns = list(columns or df.columns)
    table = df.select(*columns).toArrow()
    return [tuple(_norm(r[c]) for c in columns) for r in table.to_pylist()]


def duck_rows(con, sql: str, columns) -> list[tuple]:
    table = con.execute(sql).to_arrow_table()
    return [tuple(_norm(r[c]) for c in columns) for r in table.to_pylist()]


def _key(row):
    return tuple((x is None, repr(type(x)), x if x is not None else 0) for x in row)


def assert_same_bag(got: list[tuple], want: list[tuple]):
    got, want = sorted(got, key=_key), sorted(want, key=_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"


def duckdb_views(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con
