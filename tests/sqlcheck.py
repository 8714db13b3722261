"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

COLLECTOR_TABLES = ["aq_locations", "aq_readings_raw", "aq_responses", "aq_landed", "aq_backfill_ranges"]


def run_sql(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in COLLECTOR_TABLES:
        path = Path(tables_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return int(v) if v.is_integer() and abs(v) < 2**53 else v
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").tz_localize(None).value if v.tzinfo else v.value
    if isinstance(v, datetime.datetime):
        return _norm(pd.Timestamp(v))
    if isinstance(v, datetime.date):
        return pd.Timestamp(v).value
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _scalar_missing(x) -> bool:
    return not isinstance(x, (np.ndarray, list, tuple)) and pd.isna(x)


def _rows(df: pd.DataFrame) -> list[tuple]:
    return [
        tuple(None if _scalar_missing(x) else _norm(x) for x in rec)
        for rec in df.itertuples(index=False, name=None)
    ]


def _sort_key(row: tuple):
    # Floats are coarsened for ordering only; values are compared with a tolerance.
    return tuple(
        (0, "") if v is None else (1, float(f"{v:.5g}")) if isinstance(v, float) else (2, repr(v))
        for v in row
    )


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, sql: str, tables_dir: str) -> int:
    """Assert the Spark DataFrame holds the same bag of rows as the SQL; return the row count."""
    got = spark_df.toPandas()
    want = run_sql(sql, tables_dir)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g = sorted(_rows(got), key=_sort_key)
    w = sorted(_rows(want), key=_sort_key)
    assert len(g) == len(w), f"{len(g)} rows in Spark, {len(w)} in SQL"
    bad = [(x, y) for x, y in zip(g, w) if not _close(x, y)]
    assert not bad, f"{len(bad)} rows differ, e.g. Spark {bad[0][0]} vs SQL {bad[0][1]}"
    return len(g)
