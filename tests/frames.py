"""Helpers to compare a Spark result with rows computed another way."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLE_FILES = [
    "mp_customers", "mp_geolocation", "mp_sellers", "mp_products", "mp_category_translation",
    "mp_orders", "mp_order_items", "mp_order_payments", "mp_customer_feed", "mp_lake_orders",
    "mp_lake_products", "mp_lake_log",
]


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each source table registered as a view by name."""
    con = duckdb.connect()
    for name in TABLE_FILES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            return v
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def normalize(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def same_rows(left, right, rel: float = 1e-9, abs_: float = 1e-6) -> str | None:
    """None when the two row lists are equal as multisets (floats compared with a
    tolerance); otherwise a short description of the first difference."""
    a, b = normalize(left), normalize(right)
    if len(a) != len(b):
        return f"row counts differ: {len(a)} vs {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        if len(x) != len(y):
            return f"row {i}: widths differ {x} vs {y}"
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                if u is None or v is None:
                    if u is not v:
                        return f"row {i}: {x} vs {y}"
                elif not math.isclose(float(u), float(v), rel_tol=rel, abs_tol=abs_):
                    return f"row {i}: {x} vs {y}"
            elif u != v:
                return f"row {i}: {x} vs {y}"
    return None
