"""Helpers for comparing Spark results with DuckDB and with plain Python."""

from __future__ import annotations

import datetime
import decimal

import duckdb

TABLES = ["listings", "consumption", "landing_lines", "member_docs", "text_lines"]


def _norm(v):
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, decimal.Decimal):
        return int(v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def bag(rows) -> list:
    """Rows as a sorted list of tuples, so order never matters."""
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def duck(tables_dir: str, sql: str) -> list:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return bag(con.execute(sql).fetchall())
