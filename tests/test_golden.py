"""Hand-checked results over the golden trips."""

from __future__ import annotations

import pytest

from cyclepulse.operators import quality
from cyclepulse.operators.stats import column_summary
from cyclepulse.plans import routes, segments
from cyclepulse.plans.trips import clean_trips, invalid_trips
from tests.golden import golden_trips


@pytest.fixture(scope="module")
def trips(spark):
    return golden_trips(spark)


@pytest.fixture(scope="module")
def clean(trips):
    return clean_trips(trips)


@pytest.fixture(scope="module")
def measures(clean):
    return routes.route_measures(clean)


def test_split_into_clean_and_rejects(trips, clean):
    rejected = sorted(r.ride_id for r in invalid_trips(trips).collect())
    assert rejected == ["r12", "r13"]
    assert clean.count() == 12
    assert clean.where("ride_id = 'r09'").count() == 2


def test_weekdays_cross_midnight(clean):
    days = {r.ride_id: (r.start_weekday, r.end_weekday) for r in clean.collect()}
    assert days["r06"] == ("Sun", "Mon")
    assert days["r09"] == ("Sun", "Mon")


def test_duplicate_audit(trips):
    r = quality.duplicate_rows(trips).first()
    assert (r.n_rows, r.n_distinct, r.n_duplicate) == (14, 13, 1)


def test_null_counts(trips):
    got = {r.column_name: r.n_null for r in quality.null_counts(trips).collect()}
    assert got == {
        "ended_at": 1,
        "start_station_name": 1,
        "start_station_id": 1,
        "end_station_name": 1,
        "end_station_id": 1,
        "end_lat": 2,
        "end_lng": 2,
    }


def test_duration_by_rider(clean):
    got = {r.member_casual: r for r in segments.duration_by_rider(clean).collect()}
    c, m = got["casual"], got["member"]
    assert (c.n, c.mean, c.max, c.min, c.median) == (5, 1668.0, 3600.0, 240.0, 1500.0)
    assert c.sd == pytest.approx(1228.4625, abs=1e-4)
    assert (m.n, m.max, m.min, m.median) == (7, 900.0, 0.0, 420.0)
    assert m.mean == pytest.approx(385.7143, abs=1e-4)
    assert m.sd == pytest.approx(309.5619, abs=1e-4)


def test_months_pool_years(clean):
    got = {(r.start_month, r.member_casual): r for r in segments.duration_by_month(clean).collect()}
    assert got[("06", "member")].n == 4
    assert got[("07", "member")].n == 1
    assert got[("07", "member")].sd is None


def test_weekday_order(clean):
    days = [r.start_weekday for r in segments.duration_by_weekday(clean).collect()]
    order = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]
    assert days == sorted(days, key=order.index)


def test_route_measures(measures):
    got = {(r.origin, r.destination): r for r in measures.collect()}
    expect = {
        ("A", "A"): (2, 1, 5400.0, 0.0, 1, 1, 1),
        ("A", "B"): (1, 2, 1200.0, 1500.0, 1, 2, 0),
        ("B", "A"): (0, 1, 0.0, 300.0, 1, 0, 0),
        ("B", "C"): (1, 0, 1500.0, 0.0, 0, 1, 0),
        ("C", "A"): (0, 2, 0.0, 840.0, 2, 0, 0),
    }
    assert set(got) == set(expect)
    for k, v in expect.items():
        r = got[k]
        assert (
            r.casual_trips, r.member_trips, r.casual_duration_s, r.member_duration_s,
            r.electric_bike, r.classic_bike, r.docked_bike,
        ) == v


def test_route_distance(measures):
    got = {(r.origin, r.destination): r.mean_distance_km for r in routes.route_distance(measures).collect()}
    assert set(got) == {("A", "B"), ("B", "A"), ("C", "A")}
    assert got[("A", "B")] == pytest.approx(1.4843, abs=1e-4)
    assert got[("B", "A")] == pytest.approx(1.1132, abs=1e-4)
    assert got[("C", "A")] == pytest.approx(3.3396, abs=1e-4)


def test_scores(measures):
    cas = {(r.origin, r.destination): r.score for r in routes.route_scores(measures, "casual").collect()}
    mem = {(r.origin, r.destination): r.score for r in routes.route_scores(measures, "member").collect()}
    assert cas == {("A", "A"): 10800, ("A", "B"): 1200, ("B", "A"): 0, ("B", "C"): 1500, ("C", "A"): 0}
    assert mem == {("A", "A"): 0, ("A", "B"): 3000, ("B", "A"): 300, ("B", "C"): 0, ("C", "A"): 1680}


def test_top_routes(measures):
    top = [(r.origin, r.destination) for r in routes.top_routes(measures, "casual").collect()]
    assert top == [("A", "A")]
    half = [(r.origin, r.destination) for r in routes.top_routes(measures, "casual", 0.5).collect()]
    assert half == [("A", "A"), ("B", "C"), ("A", "B")]
    assert [(r.origin, r.destination) for r in routes.top_routes(measures, "member").collect()] == [("A", "B")]
    assert [(r.origin, r.destination) for r in routes.top_round_trips(measures).collect()] == [("A", "A")]
    assert routes.top_one_ways(measures).count() == 0


def test_reports(measures):
    rt = routes.round_trip_report(measures).collect()
    assert len(rt) == 1 and rt[0].casual_trips == 2
    assert rt[0].electric_bike + rt[0].classic_bike + rt[0].docked_bike == 3
    ow = {(r.origin, r.destination): r for r in routes.one_way_report(measures).collect()}
    assert len(ow) == 4 and ow[("B", "C")].mean_distance_km is None


def test_one_way_summary(measures):
    s = {r.column_name: r for r in routes.one_way_summary(measures).collect()}
    d = s["mean_distance_km"]
    assert d.n_rows == 4 and d.n_null == 1
    assert d.min == pytest.approx(1.1132, abs=1e-4)
    assert d.q1 == pytest.approx(1.2987, abs=1e-4)
    assert d.median == pytest.approx(1.4843, abs=1e-4)
    assert d.mean == pytest.approx(1.9790, abs=1e-4)
    assert d.q3 == pytest.approx(2.4119, abs=1e-4)
    assert d.max == pytest.approx(3.3396, abs=1e-4)
    assert s["origin"].min is None and s["origin"].data_type == "string"


def test_column_summary_quartiles(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    r = column_summary(df).first()
    assert (r.q1, r.median, r.q3) == (1.75, 2.5, 4.75)


def test_pivots_bind_columns_to_categories(clean, measures):
    from cyclepulse.operators.reshape import pivot_counts, pivot_sums
    from cyclepulse.plans.trips import with_route

    routed = with_route(clean)
    counts = pivot_counts(routed, ["origin", "destination"], "member_casual", ["member", "casual"], "_trips")
    sums = pivot_sums(
        routed, ["origin", "destination"], "member_casual", ["member", "casual"], "duration_s", "_duration_s"
    )
    expect = routes.route_usage(measures)
    got = counts.join(sums, ["origin", "destination"]).select(expect.columns)
    assert got.exceptAll(expect).count() == 0 and expect.exceptAll(got).count() == 0
