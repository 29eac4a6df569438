"""The histogram quantiles equal linear-interpolation quantiles computed directly."""

from __future__ import annotations

import numpy as np
import pytest

from cyclepulse.operators.stats import exact_quantiles, group_stats

PS = [0.0, 0.01, 0.25, 0.5, 0.75, 0.8, 0.99, 1.0]


def _frame(spark, groups):
    rows = [(k, float(v)) for k, vals in groups.items() for v in vals]
    return spark.createDataFrame(rows, "k string, x double")


def test_against_numpy(spark):
    rng = np.random.default_rng(7)
    groups = {
        # Made-up values: heavy tail, a hot repeated value, negatives and tiny groups.
        "tail": np.round(rng.lognormal(6, 2, 3000), 3),
        "hot": np.concatenate([np.full(2000, 600.0), rng.uniform(0, 1200, 500).round(1)]),
        "signed": rng.normal(0, 50, 801),
        "one": np.array([42.0]),
        "two": np.array([-1.0, 3.0]),
        "dense": 1000 + rng.uniform(0, 0.5, 1500),
    }
    got = {(r.k, r.p): r.quantile for r in exact_quantiles(_frame(spark, groups), ["k"], "x", PS).collect()}
    for k, vals in groups.items():
        for p in PS:
            assert got[(k, p)] == pytest.approx(float(np.quantile(vals, p)), rel=1e-12, abs=1e-9), (k, p)


def test_group_stats_against_numpy(spark):
    rng = np.random.default_rng(11)
    groups = {"a": rng.exponential(900, 1001).round(2), "b": np.array([5.0]), "c": np.array([0.0, 0.0, 7.5, 1e6])}
    got = {r.k: r for r in group_stats(_frame(spark, groups), ["k"], "x").collect()}
    for k, vals in groups.items():
        r = got[k]
        assert r.n == len(vals)
        assert r.mean == pytest.approx(vals.mean(), rel=1e-12)
        assert (r.min, r.max) == (vals.min(), vals.max())
        assert r.median == pytest.approx(float(np.median(vals)), rel=1e-12)
        if len(vals) == 1:
            assert r.sd is None
        else:
            assert r.sd == pytest.approx(float(np.std(vals, ddof=1)), rel=1e-9)


def test_null_keys_form_their_own_group(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 3.0), ("a", 10.0)], "k string, x double")
    got = {r.k: r.median for r in group_stats(df, ["k"], "x").collect()}
    assert got == {None: 2.0, "a": 10.0}


def test_column_summary_against_pandas(spark, data_root):
    import pandas as pd

    from cyclepulse.operators.stats import column_summary
    from cyclepulse.sources.tables import read_trips

    folder = str(data_root / "odd")
    got = {r.column_name: r for r in column_summary(read_trips(spark, folder)).collect()}
    pdf = pd.read_parquet(f"{folder}/trips.parquet")
    assert set(got) == set(pdf.columns)
    for c in pdf.columns:
        r = got[c]
        assert r.n_rows == len(pdf) and r.n_null == int(pdf[c].isna().sum()), c
        if pdf[c].dtype.kind == "f":
            v = pdf[c].dropna()
            assert r.min == v.min() and r.max == v.max()
            assert r.mean == pytest.approx(v.mean(), rel=1e-12)
            for p, got_q in [(0.25, r.q1), (0.5, r.median), (0.75, r.q3)]:
                assert got_q == pytest.approx(float(np.quantile(v, p)), rel=1e-12)
        else:
            assert r.min is None and r.median is None


def test_column_summary_of_empty_table(spark):
    from cyclepulse.operators.stats import column_summary

    df = spark.createDataFrame([], "a string, x double")
    rows = {r.column_name: r for r in column_summary(df).collect()}
    assert rows["a"].n_rows == 0 and rows["x"].n_null == 0 and rows["x"].median is None


def test_extreme_values(spark):
    vals = [float("-inf"), -1e308, -5.0, 0.0, -0.0, 2.5, 1e308, float("inf")]
    df = spark.createDataFrame([("g", v) for v in vals], "k string, x double")
    got = {r.p: r.quantile for r in exact_quantiles(df, ["k"], "x", [0.25, 0.5, 0.75]).collect()}
    assert got[0.5] == 0.0
    assert got[0.25] == pytest.approx(float(np.quantile(vals, 0.25)))
    assert got[0.75] == pytest.approx(float(np.quantile(vals, 0.75)))
