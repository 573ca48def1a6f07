"""Comparison helpers for the tests: Spark results against DuckDB results, as multisets with
a floating-point tolerance."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd

ROLL_TABLES = ("parcels", "transfers", "land_use_types")


def duckdb_over(tables_dir: str, tables=ROLL_TABLES):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _sorted(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = out[c].map(lambda v: None if pd.isna(v) else v.date())
        if out[c].dtype == object:
            out[c] = out[c].map(lambda v: "\x00null" if v is None else str(v))
    return out.sort_values(list(out.columns), na_position="first").reset_index(drop=True)


def assert_frames_match(spark_df: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9) -> None:
    assert list(spark_df.columns) == list(expected.columns), (list(spark_df.columns), list(expected.columns))
    assert len(spark_df) == len(expected), (len(spark_df), len(expected))
    a, b = _sorted(spark_df), _sorted(expected)
    for c in a.columns:
        x, y = a[c], b[c]
        if pd.api.types.is_numeric_dtype(x) and pd.api.types.is_numeric_dtype(y):
            xv, yv = x.astype(float).to_numpy(), y.astype(float).to_numpy()
            ok = np.isclose(xv, yv, rtol=rel, atol=1e-9) | (np.isnan(xv) & np.isnan(yv))
            assert ok.all(), f"column {c}: {xv[~ok][:5]} != {yv[~ok][:5]}"
        else:
            assert (x.astype(str).to_numpy() == y.astype(str).to_numpy()).all(), f"column {c} differs"
