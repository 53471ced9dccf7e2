"""Run reference SQL in DuckDB over a tables folder and compare with a Spark result."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, decimal.Decimal):
        return ("num", str(value.quantize(decimal.Decimal("0.0001"))))
    if isinstance(value, float):
        if math.isnan(value):
            return ("num", "nan")
        return ("num", str(decimal.Decimal(repr(round(value, 9))).quantize(decimal.Decimal("0.0001"))))
    if isinstance(value, int):
        return ("num", str(decimal.Decimal(value).quantize(decimal.Decimal("0.0001"))))
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value.isoformat())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    return value


def spark_rows(df: DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(tables_dir)
    try:
        cur = con.execute(sql)
        cols = [d[0] for d in cur.description]
        return cols, [tuple(_norm(v) for v in row) for row in cur.fetchall()]
    finally:
        con.close()


def diff(spark_df: DataFrame, tables_dir: str, sql: str, limit: int = 8) -> str:
    """Empty string when equal as multisets (columns compared by name), else a short report."""
    cols, expected = duck_rows(tables_dir, sql)
    if list(spark_df.columns) != cols:
        return f"columns differ: spark {spark_df.columns} vs sql {cols}"
    got = Counter(spark_rows(spark_df))
    want = Counter(expected)
    if got == want:
        return ""
    extra = list((got - want).elements())[:limit]
    missing = list((want - got).elements())[:limit]
    return (
        f"spark {sum(got.values())} rows, sql {sum(want.values())} rows\n"
        f"only in spark: {extra}\nonly in sql: {missing}"
    )
