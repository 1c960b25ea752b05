"""Run reference SQL in DuckDB over the same Parquet tables and compare results."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("pitches", "players", "run_expectancy", "feed_rows")


def duckdb_frame(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _text(v) -> str:
    if v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NaT:
        return "<null>"
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(v, dt.date):
        return v.strftime("%Y-%m-%d 00:00:00.000000")
    if isinstance(v, (float, np.floating)):
        return f"{float(v):.6f}"
    if isinstance(v, (bool, np.bool_)):
        return str(bool(v))
    if isinstance(v, (int, np.integer)):
        return str(int(v))
    return str(v)


def _sorted(df: pd.DataFrame) -> pd.DataFrame:
    keys = df.apply(lambda col: col.map(_text))
    order = keys.sort_values(list(df.columns)).index
    return df.loc[order].reset_index(drop=True)


def assert_same(spark_df, expected: pd.DataFrame, rel: float = 1e-9) -> None:
    """Same columns, same rows (in any order), floats equal within ``rel``."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns)
    assert len(got) == len(expected)
    if not len(got):
        return
    got, expected = _sorted(got), _sorted(expected)
    for c in got.columns:
        a, b = got[c], expected[c]
        if a.dtype.kind in "fiu" and b.dtype.kind in "fiu":
            x, y = a.to_numpy(float), b.to_numpy(float)
            ok = np.isclose(x, y, rtol=rel, atol=1e-12, equal_nan=True)
            assert ok.all(), f"{c}: {x[~ok][:3]} vs {y[~ok][:3]}"
        else:
            xa, ya = a.map(_text), b.map(_text)
            bad = xa != ya
            assert not bad.any(), f"{c}: {list(xa[bad][:3])} vs {list(ya[bad][:3])}"
