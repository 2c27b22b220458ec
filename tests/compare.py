"""Comparison of Spark results with reference results, as multisets of rows."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

from farebox.plans.replay import TABLE_NAMES, table_path


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with the landed tables of ``folder`` as views."""
    con = duckdb.connect()
    for name in TABLE_NAMES.values():
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(folder, name)}')")
    return con.execute(sql).df()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6)
    if hasattr(value, "isoformat"):
        return pd.Timestamp(value).isoformat()
    if isinstance(value, (bool,)):
        return bool(value)
    if hasattr(value, "item"):
        return _norm(value.item())
    return value


def rows(frame: pd.DataFrame) -> list[tuple]:
    """Rows as normalized tuples (floats to 6 decimals, NULLs and NaNs as None), sorted."""
    out = []
    for record in frame.astype(object).where(frame.notna(), None).itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in record))
    return sorted(out, key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0) for v in r))


def spark_rows(df) -> list[tuple]:
    return rows(df.toPandas())


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for a, e in zip(actual, expected):
        assert a == e, f"row {a} != expected {e}"
