"""Test helpers: where the tables are, SQL over them, and a row comparer."""

from __future__ import annotations

import math
import os
from collections import Counter
from datetime import datetime, timezone
from decimal import Decimal
from pathlib import Path

import duckdb
import pandas as pd

TABLE_NAMES = ["feed_captures", "seed_arrays", "stored_alerts", "lookup_requests", "served_log",
               "access_lines", "cache_entries"]


def data_dir(name: str) -> str:
    """A folder of tables below TEST_DATA_DIR: sf0.001, sf0.01, sf0.1 or odd."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if v is pd.NaT or v is pd.NA:
        return None
    return v


def rows(pdf: pd.DataFrame) -> Counter:
    pdf = pdf.astype(object).where(pd.notna(pdf), None)
    return Counter(tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False, name=None))


def duck(root: str, sql: str, tables=TABLE_NAMES) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.sql(sql).df()


def assert_same_rows(actual, expected: pd.DataFrame) -> None:
    """Spark result equals the expected rows as a multiset, column order as given."""
    got = actual.toPandas() if hasattr(actual, "toPandas") else actual
    assert list(got.columns) == list(expected.columns)
    a, e = rows(got), rows(expected)
    missing, extra = e - a, a - e
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
