"""Comparison helpers for DataFrames and pandas frames."""

from __future__ import annotations

import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "isoformat"):
        return pd.Timestamp(v).isoformat()
    return v


def rows_of(pdf: pd.DataFrame, cols) -> list[tuple]:
    pdf = pdf.astype(object).where(pd.notna(pdf), None)
    rows = [tuple(_norm(r[c]) for c in cols) for _, r in pdf.iterrows()]
    return sorted(rows, key=lambda t: tuple((x is None, str(x)) for x in t))


def assert_same_rows(spark_df, expected: pd.DataFrame, rel: float = 1e-9):
    cols = spark_df.columns
    got = rows_of(spark_df.toPandas(), cols)
    exp = rows_of(expected[cols], cols)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    for g, e in zip(got, exp):
        for a, b in zip(g, e):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=rel, abs_tol=1e-6), (g, e)
            else:
                assert a == b, (g, e)
