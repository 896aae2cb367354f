"""Helpers shared by the tests: data folders, DuckDB views and result comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from pathlib import Path

import duckdb

TABLES = ("purchase_line", "customer_month", "store_item", "store", "campaign",
          "campaign_target", "campaign_response", "allowance_limit", "allowance_use",
          "allowance_cancel", "discount_line", "gift_payout", "lounge_visit", "tier_perk",
          "service_use", "perk_catalog")


def data_root() -> Path:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return Path(os.environ["TEST_DATA_DIR"])


def scale_dir(name: str) -> str:
    return str(data_root() / name)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per table of the folder ``root``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(root) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def spark_rows(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols = rel.columns
    rows = sorted((tuple(_norm(v) for v in r) for r in rel.fetchall()), key=_key)
    return cols, rows


def assert_same_rows(df, con, sql: str) -> None:
    """The Spark result equals the SQL result as a multiset, with the same column names."""
    cols, expected = duck_rows(con, sql)
    assert list(df.columns) == list(cols), (df.columns, cols)
    got = spark_rows(df)
    assert len(got) == len(expected), (len(got), len(expected))
    for g, e in zip(got, expected):
        assert g == e, (g, e)
