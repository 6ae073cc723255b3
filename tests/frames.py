"""Helpers to compare Spark results with DuckDB reference results."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ["disclosures", "mapping_responses", "price_bars", "index_bars"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else value
    if isinstance(value, pd.Timestamp):
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return value.to_pydatetime()
    if hasattr(value, "tolist"):
        value = value.tolist()
    if isinstance(value, list):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None and hasattr(value, "astimezone"):
        import datetime as dt

        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def _sort_key(value):
    if isinstance(value, float):
        return (value is None, f"{value:.6g}")
    return (value is None, str(value))


def rows(records: list, columns: list[str]) -> list[tuple]:
    out = [tuple(_norm(r[c]) for c in columns) for r in records]
    return sorted(out, key=lambda t: tuple(_sort_key(x) for x in t))


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    return cols, rows([r.asDict() for r in df.collect()], cols)


def duck_rows(con, sql: str, columns: list[str]) -> list[tuple]:
    result = con.sql(sql)
    names = result.columns
    data = [dict(zip(names, t)) for t in result.fetchall()]
    return rows(data, columns)


def assert_same(df, con, sql: str) -> None:
    cols, got = spark_rows(df)
    want = duck_rows(con, sql, cols)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs reference {len(want)}"
    for a, b in zip(got, want):
        same = len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
        assert same, f"first difference:\n spark     {a}\n reference {b}"
