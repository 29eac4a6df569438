"""Overnight moves against plain Python: right totals, and no cheaper plan exists."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest

from cyclepulse import jobs
from cyclepulse.plans.rebalancing import cheapest_moves, rebalancing_plan
from cyclepulse.schema import TRIP_SCHEMA
from cyclepulse.sources.tables import read_trips
from tests.test_trip_insights import _km, _placed, _station


def can_improve(cost: np.ndarray, gives, takes, moves: np.ndarray) -> bool:
    """Whether rerouting bikes around some circle of stations would shorten the plan.

    A plan is the shortest exactly if no such circle exists. Two more nodes stand for bikes that
    stay where they are and for room that is left.
    """
    n, m = cost.shape
    givers, takers, stay, room = slice(n), slice(n, n + m), n + m, n + m + 1
    step = np.full((n + m + 2, n + m + 2), np.inf)
    step[givers, takers] = cost
    step[takers, givers] = np.where(moves > 0, -cost, np.inf).T
    sent, received = moves.sum(axis=1), moves.sum(axis=0)
    step[givers, stay] = np.where(sent > 0, 0, np.inf)
    step[stay, givers] = np.where(sent < gives, 0, np.inf)
    step[takers, room] = np.where(received < takes, 0, np.inf)
    step[room, takers] = np.where(received > 0, 0, np.inf)
    for k in range(len(step)):
        np.minimum(step, step[:, k, None] + step[k], out=step)
    return step.diagonal().min() < -1e-6


@pytest.mark.parametrize("seed", range(20))
def test_no_cheaper_moves(seed):
    rng = np.random.default_rng(seed)
    n, m = rng.integers(1, 12, 2)
    points = rng.normal(size=(n + m, 3)) * [1, 1, 0.1]
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    points[rng.integers(0, n + m, 2)] = points[0]  # stations at one place
    gives, takes = rng.integers(1, 9, n), rng.integers(1, 9, m)
    takes[0] += max(gives.sum() - takes.sum(), 0)
    moves = np.zeros((n, m), int)
    for giver, taker, bikes in cheapest_moves(points[:n], gives, points[n:], takes):
        assert bikes > 0 and moves[giver, taker] == 0
        moves[giver, taker] = bikes
    assert (moves.sum(axis=1) == gives).all() and (moves.sum(axis=0) <= takes).all()
    cost = np.arccos(np.clip(points[:n] @ points[n:].T, -1, 1))
    assert not can_improve(cost, gives, takes, moves)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_plan_of_trips(spark, data_root, name):
    folder = str(data_root / name)
    places = {r.station: (r.lat, r.lng) for r in jobs.station_directory(spark, folder).collect() if _placed(r.lat, r.lng)}
    surplus = defaultdict(Counter)
    for t in set(read_trips(spark, folder).collect()):
        if t.started_at and t.ended_at and t.ended_at >= t.started_at:
            surplus[t.started_at.date()][_station(t.start_station_name)] -= 1
            surplus[t.ended_at.date()][_station(t.end_station_name)] += 1
    plans = defaultdict(dict)
    for r in jobs.rebalancing_plan(spark, folder).collect():
        assert r.bikes >= 1 and (r.from_station, r.to_station) not in plans[r.date]
        assert r.distance_km == pytest.approx(_km(places[r.from_station], places[r.to_station]), abs=1e-6)
        plans[r.date][r.from_station, r.to_station] = r.bikes
    for date, stations in surplus.items():
        over = {s: n for s, n in stations.items() if n > 0 and s in places}
        under = {s: -n for s, n in stations.items() if n < 0 and s in places}
        moves = np.array([[plans[date].pop((a, b), 0) for b in under] for a in over]).reshape(len(over), len(under))
        gives, takes = np.array([*over.values()], int), np.array([*under.values()], int)
        assert (moves.sum(axis=1) <= gives).all() and (moves.sum(axis=0) <= takes).all()
        assert moves.sum() == min(gives.sum(), takes.sum())
        cost = np.array([[_km(places[a], places[b]) for b in under] for a in over]).reshape(moves.shape)
        assert not can_improve(cost, gives, takes, moves)
    assert not any(plans.values())


def test_no_trips(spark):
    stations = spark.createDataFrame([], "station string, lat double, lng double")
    assert rebalancing_plan(spark.createDataFrame([], TRIP_SCHEMA), stations).count() == 0
