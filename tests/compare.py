"""Order-insensitive comparison of a Spark result with an expected pandas frame."""

import datetime
import math

import pandas as pd


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if df[c].dtype == object and any(isinstance(v, datetime.date) for v in df[c].dropna().head(5)):
            df[c] = pd.to_datetime(df[c])
        if str(df[c].dtype).startswith("datetime64"):
            if getattr(df[c].dt, "tz", None) is not None:
                df[c] = df[c].dt.tz_localize(None)
            df[c] = df[c].astype("datetime64[us]")
    return df


def _missing(v) -> bool:
    return v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v))


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame, rel=1e-9, abs_tol=1e-9):
    assert list(got.columns) == list(expected.columns)
    assert len(got) == len(expected), (len(got), len(expected))
    if not len(got):
        return
    cols = list(got.columns)
    a = _norm(got).sort_values(cols, na_position="first").reset_index(drop=True)
    b = _norm(expected).sort_values(cols, na_position="first").reset_index(drop=True)
    for c in cols:
        for i, (x, y) in enumerate(zip(a[c], b[c])):
            if _missing(x) and _missing(y):
                continue
            assert not (_missing(x) or _missing(y)), (c, i, x, y)
            if isinstance(x, float) or isinstance(y, float):
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), (c, i, x, y)
            else:
                assert x == y, (c, i, x, y)
