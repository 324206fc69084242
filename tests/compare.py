"""Helpers that compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

TABLES = ("shop_events", "order_messages", "order_lines", "order_file_topic")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, float)):
        return round(float(v), digits)
    return v


def normalized(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def spark_rows(df: DataFrame) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> list[tuple]:
    return [tuple(r) for r in con.execute(sql).fetchall()]


def assert_same_rows(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str, digits: int = 6) -> None:
    ours = normalized(spark_rows(df), digits)
    theirs = normalized(duck_rows(con, sql), digits)
    only_ours = ours - theirs
    only_theirs = theirs - ours
    assert not only_ours and not only_theirs, (
        f"{sum(only_ours.values())} rows only in Spark, e.g. {list(only_ours)[:3]}; "
        f"{sum(only_theirs.values())} rows only in DuckDB, e.g. {list(only_theirs)[:3]}"
    )


def assert_same_ordered(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str, digits: int = 6) -> None:
    ours = [tuple(_norm(v, digits) for v in r) for r in spark_rows(df)]
    theirs = [tuple(_norm(v, digits) for v in r) for r in duck_rows(con, sql)]
    assert ours == theirs
