"""Result comparison helpers for tests: rows as multisets, floats with tolerance."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

RAW_AND_STAR_TABLES = (
    "order_lines",
    "export_files",
    "dim_customer",
    "dim_product",
    "dim_region",
    "dim_shipping",
    "dim_date",
    "fact_sales",
)


def duckdb_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_AND_STAR_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return ("f", None if math.isnan(v) else v)
    if isinstance(v, Decimal):
        return ("d", v.normalize() if v == v else v)
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("d", Decimal(v))
    return ("o", v)


def _key(row):
    return tuple((k, "" if x is None else str(x)) for k, x in row)


def normalized(rows) -> list:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(actual, expected, rel=1e-9):
    a, e = normalized(actual), normalized(expected)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_), f"widths differ: {ra} vs {re_}"
        for (ka, va), (ke, ve) in zip(ra, re_):
            if ka == "f" or ke == "f":
                if va is None or ve is None:
                    assert va is None and ve is None, f"{ra} vs {re_}"
                else:
                    assert math.isclose(float(va), float(ve), rel_tol=rel, abs_tol=1e-9), f"{ra} vs {re_}"
            else:
                assert va == ve, f"{ra} vs {re_}"
