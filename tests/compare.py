"""Helpers to compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ("raw_extract", "staged_sale", "shopper", "shop_purchase", "payment_method",
          "sales_channel", "erasure_request")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 4)) if isinstance(v, float) else repr(v))
                 for v in row)


def same_rows(left, right, tol: float = 1e-6):
    """Return a list of differences between two collections of rows (empty when equal)."""
    a = sorted((tuple(_norm(v) for v in r) for r in left), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in right), key=_key)
    problems = []
    if len(a) != len(b):
        problems.append(f"row counts differ: {len(a)} vs {len(b)}")
    for ra, rb in zip(a, b):
        if len(ra) != len(rb):
            problems.append(f"width differs: {ra} vs {rb}")
            continue
        for va, vb in zip(ra, rb):
            if isinstance(va, (int, float)) and isinstance(vb, (int, float)) and not isinstance(va, bool):
                if not math.isclose(float(va), float(vb), rel_tol=tol, abs_tol=tol):
                    problems.append(f"{ra} vs {rb}")
                    break
            elif va != vb:
                problems.append(f"{ra} vs {rb}")
                break
        if len(problems) > 5:
            break
    return problems
