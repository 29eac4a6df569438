"""Gap factors and round tours against plain Python on the same rows."""

from __future__ import annotations

from collections import defaultdict

import pytest

from cyclepulse import jobs
from cyclepulse.plans.gap_factors import duration_gap_factors
from cyclepulse.plans.tours import casual_round_tours
from cyclepulse.plans.trips import clean_trips
from cyclepulse.schema import TRIP_SCHEMA
from cyclepulse.sources.tables import read_trips


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return str(data_root / request.param)


@pytest.fixture(scope="module")
def clean(spark, folder):
    return clean_trips(read_trips(spark, folder)).collect()


def _mean(values):
    return sum(values) / len(values)


def test_gap_factors(spark, folder, clean):
    keys = {
        "bike": lambda t: (t.rideable_type,),
        "weekday": lambda t: (t.start_weekday,),
        "month": lambda t: (t.start_month,),
        "hour": lambda t: (t.started_at.hour,),
        "route": lambda t: (t.start_station_name, t.end_station_name),
    }
    keys["all"] = lambda t: sum((keys[k](t) for k in ("bike", "weekday", "month", "hour", "route")), ())
    got = {r.factor: tuple(r)[1:] for r in jobs.duration_gap_factors(spark, folder).collect()}
    assert got.keys() == keys.keys()
    for factor, key in keys.items():
        groups = defaultdict(lambda: {"casual": [], "member": []})
        for t in clean:
            if factor not in ("route", "all") or (t.start_station_name and t.end_station_name):
                if t.member_casual in ("casual", "member"):
                    groups[key(t)][t.member_casual].append(t.duration_s)
        both = [g for g in groups.values() if g["casual"] and g["member"]]
        casual, member = ([s for g in both for s in g[rider]] for rider in ("casual", "member"))
        if not both:
            assert got[factor] == (0, 0, None, None, None, None)
            continue
        like = sum(len(g["casual"]) / len(casual) * (_mean(g["casual"]) - _mean(g["member"])) for g in both)
        gap = _mean(casual) - _mean(member)
        assert got[factor] == pytest.approx((len(casual), len(member), _mean(casual), _mean(member), like, gap - like), abs=1e-6)


def test_round_tours(spark, folder, clean):
    legs = defaultdict(list)
    for t in clean:
        a, b = t.start_station_name, t.end_station_name
        if t.member_casual == "casual" and a and b and a != b:
            legs[a, b].append(t)
    following = defaultdict(list)
    for a, b in legs:
        following[a].append(b)
    best = {}
    for a, b in legs:
        for c in following[b]:
            if (c, a) in legs:
                own = [legs[a, b], legs[b, c], legs[c, a]]
                sizes = [len(leg) for leg in own]
                best[a] = min(best.get(a, (1,)), (-min(sizes), -sum(sizes), b.encode(), c.encode()))
    got = {r.origin: r for r in jobs.casual_round_tours(spark, folder).collect()}
    assert got.keys() == best.keys()
    for a, r in got.items():
        assert (-r.weakest_leg_trips, -r.total_trips, r.stop_2.encode(), r.stop_3.encode()) == best[a]
        own = [legs[a, r.stop_2], legs[r.stop_2, r.stop_3], legs[r.stop_3, a]]
        assert r.docked_trips == sum(t.rideable_type == "docked_bike" for leg in own for t in leg)
        assert r.ride_s == pytest.approx(sum(_mean([t.duration_s for t in leg]) for leg in own))
        known = [[t.distance_km for t in leg if t.distance_km is not None] for leg in own]
        assert r.tour_km == (pytest.approx(sum(map(_mean, known))) if all(known) else None)


def test_empty_tables(spark):
    clean = clean_trips(spark.createDataFrame([], TRIP_SCHEMA))
    assert casual_round_tours(clean).count() == 0
    assert {tuple(r)[1:] for r in duration_gap_factors(clean).collect()} == {(0, 0, None, None, None, None)}
