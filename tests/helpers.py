"""Shared test helpers: data folders and order-insensitive comparison with DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

from paddock.sources.schemas import RAW_SCHEMAS


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str) -> str:
    return os.path.join(data_root(), sf)


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item(), digits)
        except (AttributeError, ValueError):
            pass
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if v.__class__.__name__ == "Decimal":
        return round(float(v), digits)
    if isinstance(v, list):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def normalize(rows, digits: int = 6):
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=_key)


def duckdb_rows(data_dir: str, sql: str, tables=None):
    import duckdb

    con = duckdb.connect()
    for name in tables or RAW_SCHEMAS:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def assert_same_rows(df, expected_rows, digits: int = 6, columns=None):
    got = normalize([tuple(r) for r in df.collect()], digits)
    exp = normalize(expected_rows, digits)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    for i, (g, e) in enumerate(zip(got, exp)):
        assert g == e, f"row {i} differs:\n got {g}\n exp {e}"


def assert_matches_sql(df, data_dir: str, sql: str, digits: int = 6):
    cols, rows = duckdb_rows(data_dir, sql)
    assert list(df.columns) == list(cols), f"columns {df.columns} != {cols}"
    assert_same_rows(df, rows, digits)
