"""Comparing a Spark result with the same question asked in SQL (DuckDB) over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB connection with every table of ``root`` as a view of its name."""
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value, places: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, places)
    if isinstance(value, decimal.Decimal):
        return round(float(value), places)
    if isinstance(value, (dt.date, dt.datetime)):
        return value.isoformat()
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v, places)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, places) for v in value)
    return value


def rows_of_spark(df, columns: list[str], places: int = 6) -> list[tuple]:
    out = []
    for row in df.select(*columns).collect():
        d = row.asDict(recursive=True)
        out.append(tuple(_norm(d[c], places) for c in columns))
    return sorted(out, key=repr)


def rows_of_sql(con, sql: str, columns: list[str], places: int = 6) -> list[tuple]:
    rel = con.sql(sql)
    names = rel.columns
    out = []
    for r in rel.fetchall():
        d = dict(zip(names, r))
        out.append(tuple(_norm(d[c], places) for c in columns))
    return sorted(out, key=repr)


def assert_same(df, con, sql: str, places: int = 6) -> None:
    columns = df.columns
    got = rows_of_spark(df, columns, places)
    want = rows_of_sql(con, sql, columns, places)
    assert len(got) == len(want), f"rows: spark {len(got)} vs sql {len(want)}"
    diff = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diff, f"{len(diff)} differing rows, first: {diff[:3]}"
