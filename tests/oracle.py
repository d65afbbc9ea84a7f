"""Compare a Spark result with the DuckDB twin of the same query.

Both sides are turned into lists of rows with normalised values (floats to a
relative tolerance, decimals exact, timestamps as wall times) and compared as
multisets, or in order when the query defines one."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

RAW_TABLES = ["shop_orders", "order_items", "products", "category_translation", "customers", "sellers", "order_reviews"]


def duck(table_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in [*RAW_TABLES, "zip_places", "parcels"]:
        p = os.path.join(table_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v) if isinstance(v, float) else str(v)) for v in row)


def _close(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (float, int, decimal.Decimal)) and isinstance(b, (float, int, decimal.Decimal)):
        if isinstance(a, float) or isinstance(b, float):
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
        return decimal.Decimal(a) == decimal.Decimal(b)
    return a == b


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def _sort(rows, float_cols):
    def k(row):
        return tuple((0, "") if v is None else (1, "" if i in float_cols else str(v)) for i, v in enumerate(row))
    return sorted(rows, key=k)


def assert_same(got: list[tuple], want: list[tuple], ordered: bool = False, rel: float = 1e-9) -> None:
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if not got:
        return
    float_cols = {i for i, v in enumerate(want[0]) if isinstance(v, float)} | {i for i, v in enumerate(got[0]) if isinstance(v, float)}
    if not ordered:
        got, want = _sort(got, float_cols), _sort(want, float_cols)
    for g, w in zip(got, want):
        assert len(g) == len(w), f"width {len(g)} != {len(w)}"
        assert all(_close(a, b, rel) for a, b in zip(g, w)), f"row differs:\n spark {g}\n duckdb {w}"
