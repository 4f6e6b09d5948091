"""Comparison helpers: a Spark result against DuckDB reference SQL."""

from __future__ import annotations

import decimal
import math
import os

import duckdb
import pandas as pd

SOURCE_TABLES = ("sale_facts", "sale_codes", "offer_kinds", "product_master", "markets",
                 "segment_centres", "late_sale_lines")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SOURCE_TABLES:
        path = os.path.join(source_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(source_dir: str, sql: str) -> pd.DataFrame:
    return duck(source_dir).execute(sql).df()


def _normal(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, (list, tuple)) or type(value).__name__ == "ndarray":
        return tuple(_normal(v) for v in value)
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        try:
            value = value.item()
        except (ValueError, AttributeError):
            pass
    if value is pd.NaT:
        return None
    if isinstance(value, pd.Timestamp):
        return value.tz_localize(None) if value.tzinfo else value
    return value


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_normal(v) for v in rec))
    return out


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if not isinstance(v, float) else round(v, 6))
                 if v is not None else (True, "", 0) for v in row)


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if hasattr(a, "to_pydatetime"):
        a = a.to_pydatetime()
    if hasattr(b, "to_pydatetime"):
        b = b.to_pydatetime()
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, *, rel: float = 1e-9,
                     abs_tol: float = 1e-9, allowed_mismatches: int = 0,
                     keys: list[str] | None = None) -> None:
    """Multiset equality of two frames, numbers within a tolerance.

    Rows are matched after sorting on ``keys`` (all columns by default).
    """
    assert list(actual.columns) == list(expected.columns), (
        f"columns differ:\n{list(actual.columns)}\n{list(expected.columns)}")
    assert len(actual) == len(expected), f"row counts differ: {len(actual)} != {len(expected)}"
    columns = list(actual.columns)
    order = [columns.index(k) for k in (keys or columns)]
    a_rows = sorted(_rows(actual, columns), key=lambda r: _sort_key([r[i] for i in order]))
    e_rows = sorted(_rows(expected, columns), key=lambda r: _sort_key([r[i] for i in order]))
    bad = []
    for a, e in zip(a_rows, e_rows):
        if not all(_close(x, y, rel, abs_tol) for x, y in zip(a, e)):
            bad.append((a, e))
    assert len(bad) <= allowed_mismatches, (
        f"{len(bad)} rows differ, first: {bad[:2]}")
