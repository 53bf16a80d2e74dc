"""Order-insensitive comparison of a Spark result with a DuckDB reference statement."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

SOURCE_TABLES = ("breed_records", "breed_payloads", "weight_bands", "part", "orders", "lineitem", "events")


def normal(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return float(f"{f:.9g}")
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(normal(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(normal(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(normal(x) for x in v)
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(normal(x) for x in r) for r in df.collect())


def duckdb_rows(sql: str, source_dir: str) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    for name in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    rel = con.sql(sql)
    cols = rel.columns
    rows = Counter(tuple(normal(x) for x in r) for r in rel.fetchall())
    con.close()
    return cols, rows


def diff(spark_df, sql: str, source_dir: str) -> str | None:
    """None when equal, else a short description of the difference."""
    cols, expected = duckdb_rows(sql, source_dir)
    got = spark_rows(spark_df)
    if list(spark_df.columns) != list(cols):
        return f"columns differ: spark {spark_df.columns} vs sql {cols}"
    if got == expected:
        return None
    missing = expected - got
    extra = got - expected
    return (
        f"{sum(got.values())} rows vs {sum(expected.values())} expected; "
        f"missing {list(missing.items())[:3]}; extra {list(extra.items())[:3]}"
    )
