"""Comparison of Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ["products", "product_updates", "storage_files", "part", "product_sales"]


def data_dir(scale: str) -> str:
    """Folder of one scale's tables under the suite's data folder."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        delta = value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
        return ("ts", (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds)
    if isinstance(value, dt.date):
        return ("date", value.isoformat())
    if isinstance(value, float):
        return ("f", None if math.isnan(value) else round(value, 6))
    if isinstance(value, decimal.Decimal):
        return ("d", str(value.normalize()) if value == value else None)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, bool) or value is None or isinstance(value, (int, str)):
        return value
    return value


def spark_rows(df: DataFrame) -> list[tuple]:
    """Rows with timestamps read as epoch microseconds (independent of local time zone)."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            cols.append(F.unix_micros(F.col(f"`{f.name}`").cast("timestamp")).alias(f.name))
        else:
            cols.append(F.col(f"`{f.name}`"))
    out = []
    kinds = [isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)) for f in df.schema.fields]
    for row in df.select(*cols).collect():
        out.append(tuple(("ts", v) if k and v is not None else _norm(v) for v, k in zip(row, kinds)))
    return out


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(_norm(v) for v in row) for row in cur.fetchall()]


def assert_same_rows(df: DataFrame, sql: str, folder: str) -> None:
    """The Spark result and the SQL result hold the same rows, as multisets."""
    names, expected = duckdb_rows(sql, folder)
    assert [n.lower() for n in df.columns] == [n.lower() for n in names], (df.columns, names)
    got = spark_rows(df)
    a, b = Counter(got), Counter(expected)
    if a != b:
        extra = list((a - b).items())[:5]
        missing = list((b - a).items())[:5]
        raise AssertionError(f"{len(got)} rows vs {len(expected)} expected; "
                             f"unexpected {extra}; missing {missing}")
