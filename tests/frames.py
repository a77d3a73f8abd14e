"""Comparison of Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime
import math

import duckdb
import pandas as pd

from gridlens.sources.tables import TABLES, table_path


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(data_dir, name)}')")
    return con


def _normalise(frame: pd.DataFrame) -> pd.DataFrame:
    out = frame.copy()
    for col in out.columns:
        series = out[col]
        if isinstance(series.dtype, pd.DatetimeTZDtype):
            out[col] = series.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif pd.api.types.is_datetime64_any_dtype(series):
            out[col] = series.astype("datetime64[us]")
        elif series.dtype == object and len(series) and any(
            hasattr(v, "tzinfo") for v in series.dropna().head(1)
        ):
            out[col] = pd.to_datetime(series, utc=True).dt.tz_localize(None).astype("datetime64[us]")
    return out


def _is_null(v) -> bool:
    if v is None or v is pd.NaT:
        return True
    if isinstance(v, float):
        return math.isnan(v)
    if isinstance(v, (list, tuple, dict)) or hasattr(v, "tolist"):
        return False
    try:
        return bool(pd.isna(v))
    except (TypeError, ValueError):
        return False


def _cell_equal(a, b, rel: float) -> bool:
    """Nulls match nulls (pandas shows a null double as NaN); floats within ``rel``."""
    if _is_null(a) or _is_null(b):
        return _is_null(a) and _is_null(b)
    if hasattr(a, "tolist") and not isinstance(a, (str, bytes)):
        a = a.tolist()
    if hasattr(b, "tolist") and not isinstance(b, (str, bytes)):
        b = b.tolist()
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    if isinstance(a, (list, tuple)):
        return list(a) == list(b)
    if isinstance(a, datetime.date) and isinstance(b, datetime.date):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def _rows(frame: pd.DataFrame) -> list[tuple]:
    return list(frame.itertuples(index=False, name=None))


def _sorted(frame: pd.DataFrame) -> pd.DataFrame:
    """Rows in a canonical order: text and time columns first, then rounded numbers."""
    keys = {}
    for col in frame.columns:
        series = frame[col]
        if pd.api.types.is_float_dtype(series):
            keys[col] = series.round(6)
        elif series.map(lambda v: isinstance(v, (list, tuple)) or hasattr(v, "tolist")).any():
            keys[col] = series.map(lambda v: str(list(v)) if v is not None else "")
        else:
            keys[col] = series
    order = pd.DataFrame(keys)
    floats = [c for c in frame.columns if pd.api.types.is_float_dtype(frame[c])]
    by = [c for c in frame.columns if c not in floats] + floats
    index = order.sort_values(by, na_position="last", kind="mergesort").index
    return frame.loc[index].reset_index(drop=True)


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, ordered: bool = False, rel: float = 1e-9):
    """Same columns, same rows (as multisets unless ``ordered``), floats within ``rel``."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a, e = _normalise(actual), _normalise(expected)
    if not ordered:
        a, e = _sorted(a), _sorted(e)
    for i, (ra, re_) in enumerate(zip(_rows(a), _rows(e))):
        for col, x, y in zip(a.columns, ra, re_):
            assert _cell_equal(x, y, rel), f"row {i} column {col}: {x!r} != {y!r}\n{ra}\n{re_}"


def check_against_sql(df, sql: str, data_dir: str, ordered: bool = False, rel: float = 1e-9):
    expected = duck(data_dir).sql(sql).df()
    actual = df.toPandas()
    assert_frames_match(actual, expected, ordered=ordered, rel=rel)
    return actual
