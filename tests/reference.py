"""Run reference SQL in DuckDB over the landed tables and compare with a Spark result."""

import glob
import os

import duckdb
import numpy as np
import pandas as pd


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if isinstance(out[c].dtype, pd.DatetimeTZDtype):
            out[c] = out[c].dt.tz_convert("UTC").dt.tz_localize(None)
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = out[c].astype("datetime64[us]")
    return out


def _is_vector(s: pd.Series) -> bool:
    first = next((v for v in s if v is not None and not (isinstance(v, float) and np.isnan(v))), None)
    return isinstance(first, (list, tuple, np.ndarray))


def _same_vector(u, v, rel: float) -> bool:
    if u is None or v is None:
        return u is None and v is None
    u, v = np.asarray(u, dtype=float), np.asarray(v, dtype=float)
    return u.shape == v.shape and bool(np.all(np.abs(u - v) <= rel * np.maximum(1.0, np.abs(v))))


def assert_same(spark_df: pd.DataFrame, ref: pd.DataFrame, key: list[str], rel: float = 1e-9):
    a, b = _norm(spark_df), _norm(ref)
    assert sorted(a.columns) == sorted(b.columns), (list(a.columns), list(b.columns))
    assert len(a) == len(b), (len(a), len(b))
    a = a.sort_values(key, kind="stable").reset_index(drop=True)
    b = b.sort_values(key, kind="stable").reset_index(drop=True)[a.columns]
    for c in a.columns:
        x, y = a[c], b[c]
        if _is_vector(x) or _is_vector(y):
            bad = [i for i, (u, v) in enumerate(zip(x, y)) if not _same_vector(u, v, rel)]
            assert not bad, (c, a.iloc[bad[:5]], b.iloc[bad[:5]])
        elif pd.api.types.is_float_dtype(x) or pd.api.types.is_float_dtype(y):
            xv, yv = x.astype(float).to_numpy(), y.astype(float).to_numpy()
            both_nan = np.isnan(xv) & np.isnan(yv)
            ok = both_nan | (np.abs(xv - yv) <= rel * np.maximum(1.0, np.abs(yv)))
            assert ok.all(), (c, a[~ok].head(), b[~ok].head())
        else:
            xs = x.astype(object).where(x.notna(), None).tolist()
            ys = y.astype(object).where(y.notna(), None).tolist()
            if pd.api.types.is_bool_dtype(x) or pd.api.types.is_bool_dtype(y):
                xs = [None if v is None else bool(v) for v in xs]
                ys = [None if v is None else bool(v) for v in ys]
            elif pd.api.types.is_integer_dtype(x) or pd.api.types.is_integer_dtype(y):
                xs = [None if v is None else int(v) for v in xs]
                ys = [None if v is None else int(v) for v in ys]
            bad = [i for i, (u, v) in enumerate(zip(xs, ys)) if u != v]
            assert not bad, (c, a.iloc[bad[:5]], b.iloc[bad[:5]])
