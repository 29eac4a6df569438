"""Queries without reference SQL, checked against direct computations in pandas."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cyclepulse import jobs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return str(data_root / request.param)


def _meets(values: np.ndarray, v: float, p: float) -> bool:
    """The tolerance rule of the approximate quantiles: rank within 1% of p."""
    m = len(values)
    below = int((values < v).sum())
    at_or_below = int((values <= v).sum())
    return below <= p * m + 0.01 * m and at_or_below >= p * m - 0.01 * m


def test_table_overview(spark, folder):
    pdf = pd.read_parquet(f"{folder}/trips.parquet")
    got = {r.column_name: r for r in jobs.table_overview(spark, folder).collect()}
    for c in pdf.columns:
        r = got[c]
        assert r.n_rows == len(pdf)
        v = pdf[c].dropna()
        if pdf[c].dtype.kind == "f":
            assert float(r.example) == v.min()
        elif pdf[c].dtype.kind == "M":
            assert pd.Timestamp(r.example) == v.min()
        else:
            assert r.example == min(v, key=lambda s: [ord(ch) for ch in s])


def test_approx_duration_quartiles_meet_tolerance(spark, folder):
    clean = jobs.clean_trips(spark, folder).select("member_casual", "duration_s").toPandas()
    for r in jobs.approx_duration_by_rider(spark, folder).collect():
        vals = clean.loc[clean.member_casual == r.member_casual, "duration_s"].to_numpy()
        assert r.n == len(vals) and r.mean_duration_s == pytest.approx(vals.mean())
        for p, v in [(0.25, r.approx_q1), (0.5, r.approx_median), (0.75, r.approx_q3)]:
            assert _meets(vals, v, p)


def test_approx_distance_median_meets_tolerance(spark, folder):
    clean = (
        jobs.clean_trips(spark, folder)
        .where(F.col("distance_km").isNotNull())
        .select("rideable_type", "member_casual", "distance_km")
        .toPandas()
    )
    for r in jobs.approx_distance_by_bike(spark, folder).collect():
        sel = (clean.rideable_type == r.rideable_type) & (clean.member_casual == r.member_casual)
        vals = clean.loc[sel, "distance_km"].to_numpy()
        assert r.n == len(vals)
        assert _meets(vals, r.approx_median, 0.5)


def test_approx_top_routes_within_quantile_band(spark, folder):
    scores = jobs.casual_route_scores(spark, folder).toPandas()
    lo, hi = np.quantile(scores.score, 0.79), np.quantile(scores.score, 0.81)
    got = jobs.approx_top_casual_routes(spark, folder).toPandas()
    assert (got.score >= lo).all()
    assert int((scores.score >= hi).sum()) <= len(got) <= len(scores)


def test_casual_one_way_report_is_top_one_ways_with_mix(spark, folder):
    top = jobs.top_casual_one_ways(spark, folder)
    report = jobs.one_way_report(spark, folder)
    expect = top.join(report, ["origin", "destination"], "left")
    got = jobs.casual_one_way_report(spark, folder)
    assert got.exceptAll(expect.select(got.columns)).count() == 0
    assert got.count() == top.count()


def test_member_one_way_report_is_top_one_ways_with_mix(spark, folder):
    top = jobs.top_member_one_ways(spark, folder)
    report = jobs.one_way_report(spark, folder)
    expect = top.join(report, ["origin", "destination"], "left")
    got = jobs.member_one_way_report(spark, folder)
    assert got.exceptAll(expect.select(got.columns)).count() == 0
    assert got.count() == top.count()
    rows = [(-r.score, r.origin, r.destination) for r in got.collect()]
    assert rows == sorted(rows)


def test_route_duration_stats_on_built_rows(spark):
    from datetime import datetime, timedelta

    from cyclepulse.plans.routes import route_duration_stats

    t0 = datetime(2024, 5, 1, 8, 0, 0)
    rows = []
    # A hot route holding most trips, with repeated durations.
    for i in range(40):
        rows.append(("A", "B", "member", float(60 * (i % 7) + 30)))
    # A route with few trips of casual riders.
    rows += [("A", "C", "casual", 100.0), ("A", "C", "casual", 300.0)]
    rows += [("A", "C", "member", float(d)) for d in (10, 20, 30, 40, 50, 60)]
    # A round trip and trips with a missing station, which have no route.
    rows += [("D", "D", "casual", float(d)) for d in (5, 5, 5, 5, 500)]
    rows += [(None, "B", "member", 1.0)] * 6 + [("A", None, "member", 1.0)] * 6
    df = spark.createDataFrame(
        [(s, e, r, t0, t0 + timedelta(seconds=d), d) for s, e, r, d in rows],
        "start_station_name string, end_station_name string, member_casual string, "
        "started_at timestamp, ended_at timestamp, duration_s double",
    )
    got = route_duration_stats(df).toPandas()
    pdf = pd.DataFrame(rows, columns=["origin", "destination", "member_casual", "d"]).dropna()
    g = pdf.groupby(["origin", "destination", "member_casual"]).d
    expect = pd.DataFrame(
        {"n": g.size(), "mean": g.mean(), "max": g.max(), "min": g.min(), "sd": g.std(), "median": g.median()}
    )
    expect = expect.reset_index()
    got = got.sort_values(["origin", "destination", "member_casual"]).reset_index(drop=True)
    expect = expect.sort_values(["origin", "destination", "member_casual"]).reset_index(drop=True)
    assert list(got.origin) == list(expect.origin) == ["A", "A", "A", "D"]
    for c in ("n", "mean", "max", "min", "sd", "median"):
        assert np.allclose(got[c].astype(float), expect[c].astype(float)), c


@pytest.mark.parametrize("report,summary", [("one_way_report", "one_way_summary"), ("round_trip_report", "round_trip_summary")])
def test_report_summaries(spark, folder, report, summary):
    pdf = getattr(jobs, report)(spark, folder).toPandas()
    got = {r.column_name: r for r in getattr(jobs, summary)(spark, folder).collect()}
    for c in pdf.columns:
        r = got[c]
        assert r.n_rows == len(pdf) and r.n_null == int(pdf[c].isna().sum())
        if c in ("origin", "destination"):
            assert r.data_type == "string" and r.median is None
            continue
        v = pdf[c].dropna().astype(float).to_numpy()
        if len(v) == 0:
            assert r.median is None
            continue
        assert r.min == v.min() and r.max == v.max() and r.mean == pytest.approx(v.mean())
        for p, q in [(0.25, r.q1), (0.5, r.median), (0.75, r.q3)]:
            assert q == pytest.approx(float(np.quantile(v, p)), rel=1e-12)
