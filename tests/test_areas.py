"""Station areas against plain greedy merging."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
import pytest

from cyclepulse.plans.areas import station_areas
from cyclepulse.plans.trips import clean_trips, with_route
from cyclepulse.schema import TRIP_SCHEMA
from cyclepulse.sources.tables import read_trips


def _network(routes):
    """Station names and the symmetric table of trip ends between them."""
    names = sorted({s for a, b in routes for s in (a, b)})
    place = {s: k for k, s in enumerate(names)}
    table = np.zeros((len(names), len(names)))
    for a, b in routes:
        table[place[a], place[b]] += 1
        table[place[b], place[a]] += 1
    return names, table


def _quality(table, areas):
    areas = np.array(areas)
    return sum(
        table[np.ix_(areas == a, areas == a)].sum() / table.sum() - (table[areas == a].sum() / table.sum()) ** 2
        for a in set(areas.tolist())
    )


def _greedy(table):
    """Join the two areas whose union raises quality most, until none does."""
    table, total = table.copy(), table.sum()
    areas = np.arange(len(table))
    while True:
        sizes = table.sum(axis=1)
        gain = np.where(table > 0, table / total - np.outer(sizes, sizes) / total**2, -1)
        np.fill_diagonal(gain, -1)
        a, b = np.unravel_index(gain.argmax(), gain.shape)
        if gain[a, b] <= 1e-15:
            return areas
        table[a] += table[b]
        table[:, a] += table[:, b]
        table[b] = table[:, b] = 0
        areas[areas == b] = a


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_areas_are_as_good_as_greedy_merging(spark, data_root, name):
    clean = clean_trips(read_trips(spark, str(data_root / name)))
    routes = [(r.origin, r.destination) for r in with_route(clean).select("origin", "destination").collect()]
    names, table = _network(routes)
    got = {r.station: r for r in station_areas(clean).collect()}
    assert sorted(got) == names
    areas = [got[s].area for s in names]
    assert _quality(table, areas) >= 0.98 * _quality(table, _greedy(table))
    for station, row in list(got.items())[::7]:
        own = [(a, b) for a, b in routes if station in (a, b)]
        assert row.trips == len(own)
        assert row.inside_trips == sum(got[a].area == got[b].area for a, b in own)
        assert row.area == min(s for s in names if got[s].area == row.area)


def test_planted_groups_are_found_in_any_order(spark):
    # Made-up trips within three groups of stations, few between them.
    start, rows = datetime(2024, 5, 6, 9), []
    for group in "ABC":
        for k in range(6):
            for step in (1, 2, 3):
                rows += [(f"{group}{k}", f"{group}{(k + step) % 6}")] * 4
    rows += [("A0", "B0"), ("B1", "C1"), ("C2", "A2"), ("D", "D")]
    trips = [("r", "classic_bike", start, start + timedelta(minutes=5), a, None, b, None, 0.0, 0.0, 0.0, 0.0, "casual") for a, b in rows]
    results = [
        sorted(map(tuple, station_areas(clean_trips(spark.createDataFrame(own, TRIP_SCHEMA))).collect())) for own in (trips, trips[::-1])
    ]
    assert results[0] == results[1]
    assert {(station, area) for station, area, _, _ in results[0]} == {(f"{g}{k}", f"{g}0") for g in "ABC" for k in range(6)} | {("D", "D")}
    assert results[0][-1] == ("D", "D", 1, 1) and results[0][0] == ("A0", "A0", 25, 24)
    assert station_areas(clean_trips(spark.createDataFrame([], TRIP_SCHEMA))).count() == 0
