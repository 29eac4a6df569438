"""Periods of casual demand, and ranges of rider differences, against plain versions."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import numpy as np
import pytest

from cyclepulse.plans.intervals import drawn_differences, rider_gap_intervals
from cyclepulse.plans.seasons import best_periods, casual_seasons
from cyclepulse.plans.trips import clean_trips
from cyclepulse.sources.tables import read_trips


def _all_periods(x, least):
    """The best cut among all there are."""
    size = len(x)
    change = 3 * np.log(size) * np.mean(np.diff(x) ** 2) / 2
    found = []
    for count in range(size // least if size >= 2 * least else 1):
        for cuts in combinations(range(least, size - least + 1), count):
            begins = [0, *cuts]
            if all(b - a >= least for a, b in zip(begins, [*begins[1:], size], strict=True)):
                parts = np.split(x, cuts)
                found.append((sum(((p - p.mean()) ** 2).sum() for p in parts) + count * change, count, begins))
    limit = min(f[0] for f in found) * (1 + 1e-9)
    return min(f[1:] for f in found if f[0] <= limit)[1]


def test_periods_equal_all_cuts():
    draw = random.Random(4)
    series = [[3] * 12, [0] * 8, [1, 5] * 8, [0] * 6 + [9] * 6, [5, 5, 5, 5, 9, 9, 9, 9, 5, 5, 5, 5], [1] * 7, [2]]
    for _ in range(150):
        steps = [draw.choice([0, 2, 10, 30]) for _ in range(4)]
        series.append([max(0, steps[k * 4 // 17] + draw.randint(0, 3)) for k in range(draw.randint(8, 17))])
    for x in series:
        expected = _all_periods(np.array(x, float), 4) if len(x) > 1 else [0]
        assert best_periods(np.array(x)) == expected, x
        assert best_periods(np.array(x) * 2) == expected


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_seasons_cover_all_whole_weeks(spark, data_root, name):
    clean = clean_trips(read_trips(spark, str(data_root / name)))
    rows = clean.select("start_station_name", "start_date", "member_casual").collect()
    low, high = min(r.start_date for r in rows), max(r.start_date for r in rows)
    first = low + timedelta(days=-low.weekday() % 7)
    weeks = ((high - first).days + 1) // 7
    trips = defaultdict(Counter)
    for r in rows:
        week = (r.start_date - first).days // 7
        if r.start_station_name and r.member_casual == "casual" and 0 <= week < weeks:
            trips[r.start_station_name][week] += 1
    got = defaultdict(list)
    for r in casual_seasons(clean).orderBy("origin", "first_week").collect():
        got[r.origin].append(r)
    assert got.keys() == trips.keys()
    for origin, periods in got.items():
        x = np.array([trips[origin][week] for week in range(weeks)])
        begins = best_periods(x)
        assert [r.first_week for r in periods] == [first + timedelta(weeks=k) for k in begins]
        assert [r.last_week + timedelta(weeks=1) for r in periods] == [first + timedelta(weeks=k) for k in [*begins[1:], weeks]]
        assert [r.trips for r in periods] == [int(part.sum()) for part in np.split(x, begins[1:])]
    assert casual_seasons(clean.limit(0)).count() == 0


def test_ranges_hold_the_stated_share_of_draws(spark, data_root):
    clean = clean_trips(read_trips(spark, str(data_root / "sf0.001")))
    rows = clean.toPandas()
    rows["all"] = "all"
    names = {"all": "all", "weekday": "start_weekday", "bike": "rideable_type", "month": "start_month"}
    got = {(r.kind, r.segment): r for r in rider_gap_intervals(clean).collect()}
    assert got == {(r.kind, r.segment): r for r in rider_gap_intervals(clean.repartition(7)).collect()}
    for kind, column in names.items():
        for segment, own in rows.groupby(column):
            both = own.groupby("member_casual").duration_s.mean()
            if len(both) < 2:
                assert (kind, segment) not in got
                continue
            r = got.pop((kind, segment))
            assert r.difference_s == pytest.approx(both["casual"] - both["member"])
            days = np.array([
                [v for rider in ("casual", "member") for v in (d.duration_s[d.member_casual == rider].sum(), (d.member_casual == rider).sum())]
                for _, d in own.groupby("start_date")
            ])
            drawn = drawn_differences(days, 20_000, 77)
            slack = 1e-6
            assert r.days == len(days)
            assert (drawn < r.low_s - slack).mean() <= 0.035 and (drawn <= r.low_s + slack).mean() >= 0.015
            assert (drawn > r.high_s + slack).mean() <= 0.035 and (drawn >= r.high_s - slack).mean() >= 0.015
    assert not got
