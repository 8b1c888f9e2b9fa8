"""Where the test tables are, and how rows of Spark and DuckDB are compared."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import pytest


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 9)
    if isinstance(value, Decimal):
        return value.normalize()
    if hasattr(value, "to_pydatetime"):
        return value.to_pydatetime().replace(tzinfo=None)
    if isinstance(value, (list, tuple)) or (hasattr(value, "tolist") and not isinstance(value, str)):
        items = value.tolist() if hasattr(value, "tolist") else value
        return tuple(_norm(v) for v in items)
    return value


def normalize_rows(rows):
    """Rows as a sorted list of tuples with comparable values."""
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(type(v)), str(v)) for v in r))


def spark_rows(df):
    return normalize_rows([tuple(r) for r in df.collect()])


def duckdb_rows(sql: str, tables_dir: str, names=("raw_shop_events", "topic_messages", "outgoing_events", "export_checkpoint_log")):
    import duckdb

    con = duckdb.connect()
    for name in names:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return normalize_rows(con.execute(sql).fetchall())
