"""Comparing a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ("click_events", "topic_records", "log_lines", "registry_profiles", "blocklist_entries",
          "rule_presets", "ip_labels")


def spark_rows(df: DataFrame) -> list[tuple]:
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.TimestampType):
            c = F.unix_micros(c)
        elif isinstance(f.dataType, T.DateType):
            c = F.unix_date(c).cast("long")
        cols.append(c.alias(f.name))
    return [_norm(tuple(r)) for r in df.select(*cols).collect()]


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    names, types = rel.columns, [str(t) for t in rel.types]
    exprs = []
    for n, t in zip(names, types):
        q = f'"{n}"'
        if t.startswith("TIMESTAMP"):
            exprs.append(f"epoch_us({q})")
        elif t == "DATE":
            exprs.append(f"datediff('day', DATE '1970-01-01', {q})")
        else:
            exprs.append(q)
    con.execute("CREATE TEMP TABLE result AS " + sql)
    rows = con.execute(f"SELECT {', '.join(exprs)} FROM result").fetchall()
    return names, [_norm(tuple(r)) for r in rows]


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bytearray):
        return bytes(v)
    if isinstance(v, float):
        return round(v, 9) if math.isfinite(v) else v
    return v


def _key(row):
    return tuple((x is None, repr(type(x)), x if not isinstance(x, tuple) else repr(x)) for x in row)


def assert_same_rows(df: DataFrame, sql: str, folder: str) -> int:
    """Same column names and the same multiset of rows; returns the row count."""
    got = spark_rows(df)
    names, want = duckdb_rows(sql, folder)
    assert list(df.columns) == list(names), (df.columns, names)
    got_sorted = sorted(got, key=_key)
    want_sorted = sorted(want, key=_key)
    if got_sorted != want_sorted:
        got_set, want_set = set(got_sorted), set(want_sorted)
        missing = [r for r in want_sorted if r not in got_set][:5]
        extra = [r for r in got_sorted if r not in want_set][:5]
        raise AssertionError(
            f"rows differ: spark {len(got)} duckdb {len(want)}\nmissing {missing}\nextra {extra}")
    return len(got)
