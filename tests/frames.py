"""Helpers that compare Spark results with DuckDB reference results."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "telemetry_rows", "step_records", "archive_members", "cycle_stats", "incident_log",
    "fleet_timeline", "replay_cursors", "maintenance_notes",
]


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.execute(sql).df()


def _norm(value):
    if value is None or value is pd.NaT or value is pd.NA:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime().replace(tzinfo=None)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dt.date):
        return dt.datetime.combine(value, dt.time())
    if isinstance(value, np.ndarray):
        return tuple(_norm(v) for v in value.tolist())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "item"):
        return value.item()
    return value


def _key(row):
    return tuple((v is None, str(type(v).__name__) if v is None else "", v if not isinstance(v, float) else round(v, 6))
                 if not isinstance(v, tuple) else (False, "t", str(v)) for v in row)


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def rows_of(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in frame[columns].itertuples(index=False)), key=_key)


def compare(spark_rows: pd.DataFrame, reference: pd.DataFrame, tol: float = 1e-9) -> list[str]:
    """Differences between two results as multisets of rows over the reference's columns."""
    problems = []
    columns = list(reference.columns)
    missing = [c for c in columns if c not in spark_rows.columns]
    if missing:
        return [f"missing columns {missing}"]
    left, right = rows_of(spark_rows, columns), rows_of(reference, columns)
    if len(left) != len(right):
        problems.append(f"row counts differ: spark {len(left)} reference {len(right)}")
    for a, b in zip(left, right):
        if not all(_close(x, y, tol) for x, y in zip(a, b)):
            problems.append(f"first differing row: spark {a} reference {b}")
            break
    return problems
