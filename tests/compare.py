"""Comparing a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = (
    "labelled_images",
    "image_messages",
    "tuning_grid",
    "classifier_weights",
    "cluster_centroids",
    "model_versions",
)


def duckdb_frame(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("set TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"create view {t} as select * from read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return [_norm(x) for x in v]
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    return v


def close(a, b, rel: float = 1e-6, abs_: float = 1e-6) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) or isinstance(b, list):
        return isinstance(a, list) and isinstance(b, list) and len(a) == len(b) and all(
            close(x, y, rel, abs_) for x, y in zip(a, b)
        )
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(a - b) <= max(abs_, rel * max(abs(a), abs(b)))
    return a == b


def assert_same(spark_df, expected: pd.DataFrame, key: list[str], rel: float = 1e-6) -> None:
    """Same rows (matched on ``key``) and the same values within a tolerance."""
    got = spark_df.toPandas()
    cols = list(got.columns)
    assert set(cols) == set(expected.columns), (cols, list(expected.columns))
    exp = expected[cols]
    assert len(got) == len(exp), f"{len(got)} rows, expected {len(exp)}"

    def keyed(df):
        out = {}
        for row in df.itertuples(index=False):
            d = dict(zip(cols, row))
            k = tuple(_norm(d[c]) for c in key)
            assert k not in out, f"duplicate key {k}"
            out[k] = d
        return out

    g, e = keyed(got), keyed(exp)
    assert set(g) == set(e), f"keys differ: {sorted(set(g) ^ set(e), key=str)[:5]}"
    for k, row in g.items():
        for c in cols:
            assert close(row[c], e[k][c], rel), f"{k} {c}: {str(row[c])[:200]} != {str(e[k][c])[:200]}"
