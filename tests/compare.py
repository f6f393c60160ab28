"""Comparison of Spark results with independently computed results as sorted pandas frames."""

from __future__ import annotations

import numpy as np
import pandas as pd


def normalise(pdf: pd.DataFrame) -> pd.DataFrame:
    out = pdf.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None)
        elif s.dtype == object and len(s.dropna()) and hasattr(s.dropna().iloc[0], "isoformat"):
            out[c] = pd.to_datetime(s)
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = pd.to_datetime(s).astype("datetime64[us]")
    for c in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = out[c].astype("datetime64[us]")
        elif pd.api.types.is_bool_dtype(out[c]):
            out[c] = out[c].astype(object)
    return out


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rtol: float = 1e-6, atol: float = 1e-9) -> None:
    """Same columns and the same multiset of rows; floats within tolerance, nulls equal."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    a, e = normalise(actual), normalise(expected)
    floats = [c for c in a.columns if pd.api.types.is_float_dtype(a[c]) or pd.api.types.is_float_dtype(e[c])]
    keys = [c for c in a.columns if c not in floats]
    order = keys + floats
    a = a.sort_values(order, na_position="first", kind="mergesort").reset_index(drop=True)
    e = e.sort_values(order, na_position="first", kind="mergesort").reset_index(drop=True)
    for c in keys:
        av, ev = a[c].astype(object), e[c].astype(object)
        same = (av == ev) | (av.isna() & ev.isna())
        assert bool(same.all()), f"column {c}: first mismatch at {int((~same).idxmax())}: {av[~same].head(3).tolist()} vs {ev[~same].head(3).tolist()}"
    for c in floats:
        av, ev = a[c].astype(float).to_numpy(), e[c].astype(float).to_numpy()
        both_nan = np.isnan(av) & np.isnan(ev)
        close = np.isclose(av, ev, rtol=rtol, atol=atol) | both_nan
        assert bool(close.all()), f"column {c}: {int((~close).sum())} mismatches, e.g. {av[~close][:3]} vs {ev[~close][:3]}"
