"""Run check SQL in DuckDB over the same tables and compare with Spark output."""

from __future__ import annotations

import datetime
import math

import duckdb
from pyspark.sql import DataFrame

from tidewire.sources.schemas import TABLES


def duck_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(df: DataFrame, sql: str, tables_dir: str, ordered: bool = False) -> int:
    """Spark and DuckDB give the same multiset (or sequence) of rows; returns the row count."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(sql, tables_dir)
    assert s_cols == d_cols, (s_cols, d_cols)
    s = [tuple(_norm(x) for x in r) for r in s_rows]
    d = [tuple(_norm(x) for x in r) for r in d_rows]
    if not ordered:
        s, d = sorted(s, key=_key), sorted(d, key=_key)
    if s != d:
        extra = [r for r in s if r not in d][:5]
        missing = [r for r in d if r not in s][:5]
        raise AssertionError(f"{len(s)} vs {len(d)} rows; only in Spark {extra}; only in DuckDB {missing}")
    return len(s)
