"""Station, demand, revision and saved-route analyses against plain Python on the same rows."""

from __future__ import annotations

import math
import unicodedata
from collections import Counter, defaultdict
from datetime import date, datetime, time, timedelta
from statistics import median

import pytest

from cyclepulse import jobs
from cyclepulse.functions.columns import NAME_WHITESPACE
from cyclepulse.plans.demand import demand_forecast, distinct_outings, peak_bikes_in_use
from cyclepulse.plans.revisions import file_revision_changes
from cyclepulse.plans.route_table import RouteTable
from cyclepulse.plans.routes import route_measures, route_usage
from cyclepulse.plans.trips import clean_trips
from cyclepulse.schema import EARTH_RADIUS_KM, TRIP_SCHEMA
from cyclepulse.sources.export_folder import scan_lines
from cyclepulse.sources.tables import read_trips
from tests.folder_fixture import FILES, LINES, STANDARD


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return str(data_root / request.param)


@pytest.fixture(scope="module")
def trips(spark, folder):
    return read_trips(spark, folder).collect()


def _visits(trips):
    for t in trips:
        yield t.start_station_name, t.start_station_id, t.start_lat, t.start_lng, 0
        yield t.end_station_name, t.end_station_id, t.end_lat, t.end_lng, 1


def _station(name):
    return unicodedata.normalize("NFC", name or "").strip(NAME_WHITESPACE)


def _middle(values):
    known = [v for v in values if v is not None and not math.isnan(v)]
    return median(known) if known else None


def _km(a, b):
    (lat1, lng1), (lat2, lng2) = (tuple(map(math.radians, p)) for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lng2 - lng1) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(math.sqrt(min(h, 1)))


def _placed(lat, lng):
    return lat is not None and lng is not None and abs(lat) <= 90 and abs(lng) <= 360


def test_directory_and_nearest_stations(spark, folder, trips):
    groups = defaultdict(list)
    for visit in _visits(trips):
        groups[_station(visit[0])].append(visit)
    off = groups.pop("")
    expected = {}
    for station, own in groups.items():
        ids = Counter(v[1] for v in own if v[1] is not None)
        first = min(ids, key=lambda i: (-ids[i], i.encode()), default=None)
        expected[station] = (
            len({v[0] for v in own}), first, len(ids), _middle(v[2] for v in own), _middle(v[3] for v in own),
            sum(v[4] == 0 for v in own), sum(v[4] for v in own),
        )
    got = {r.station: tuple(r)[1:] for r in jobs.station_directory(spark, folder).collect()}
    assert got.keys() == expected.keys()
    for station, row in expected.items():
        assert got[station] == pytest.approx(row), station

    places = {s: (r[3], r[4]) for s, r in expected.items() if _placed(r[3], r[4])}
    counts = Counter((v[2], v[3], v[4]) for v in off if _placed(v[2], v[3]))
    nearest = jobs.nearest_station(spark, folder).collect()
    assert {(r.lat, r.lng) for r in nearest} == {k[:2] for k in counts} and len(nearest) == len({k[:2] for k in counts})
    for r in nearest:
        assert (r.starts, r.ends) == (counts[r.lat, r.lng, 0], counts[r.lat, r.lng, 1])
        best = min(_km((r.lat, r.lng), place) for place in places.values())
        assert r.distance_km == pytest.approx(best, abs=1e-6)
        assert _km((r.lat, r.lng), places[r.station]) == pytest.approx(best, abs=1e-6)


def test_peak_bikes(spark, folder, trips):
    out = [t for t in set(trips) if t.ended_at and t.ended_at > t.started_at]
    moments = defaultdict(Counter)
    for t in out:
        for moment, sign in ((t.started_at, 1), (t.ended_at, -1)):
            moments[moment][t.member_casual] += sign
    day = min(t.started_at for t in out).date()
    while day <= max(t.ended_at for t in out).date():
        moments[datetime.combine(day, time())] += Counter()
        day += timedelta(days=1)
    now, best = Counter(), {}
    for moment in sorted(moments):
        now.update(moments[moment])
        bikes = now["casual"] + now["member"]
        if bikes > best.get(moment.date(), (0,))[0]:
            best[moment.date()] = (bikes, moment, now["casual"], now["member"])
    assert {r.date: tuple(r)[1:] for r in jobs.peak_bikes_in_use(spark, folder).collect()} == best


def test_peak_bikes_tell_repeats_from_like_trips(spark):
    start, end = datetime(2024, 5, 1, 8), datetime(2024, 5, 1, 9)
    trip = ("r1", "classic_bike", start, end, "A", "1", "B", "2", 0.0, 10.0, 20.0, 30.0, "casual")
    like = [(*trip[:i], None, *trip[i + 1 :]) for i in range(13) if i not in (2, 3, 12)]
    like += [(*trip[:4], *names, *trip[6:]) for names in (("x", None), (None, "x"))]
    like += [(*trip[:12], "member"), (*trip[:12], None)]
    repeats = [trip, (*trip[:8], -0.0, *trip[9:]), like[0], like[-1]]
    never_out = [(*trip[:3], start, *trip[4:]), (*trip[:3], None, *trip[4:])]
    rows = spark.createDataFrame([trip, *like, *repeats, *never_out], TRIP_SCHEMA)
    bikes = 1 + len(like)
    assert [tuple(r) for r in peak_bikes_in_use(rows).collect()] == [(start.date(), bikes, start, bikes - 2, 1)]
    assert peak_bikes_in_use(rows.limit(0)).count() == 0


def test_peak_bikes_shuffle_no_names_or_positions(spark):
    plan = distinct_outings(spark.createDataFrame([], TRIP_SCHEMA).repartition(2))._jdf.queryExecution().executedPlan().toString()
    exchange = next(line for line in plan.splitlines() if "Exchange hashpartitioning" in line)
    assert "started_at" in exchange and "station" not in exchange and "_lat" not in exchange


def test_casual_longer_odds(spark, folder, trips):
    times = defaultdict(lambda: {"casual": Counter(), "member": Counter()})
    for t in trips:
        if t.ended_at and t.ended_at >= t.started_at:
            for bike in (t.rideable_type, "all_bikes"):
                times[bike][t.member_casual][t.ended_at - t.started_at] += 1
    got = {r.rideable_type: r for r in jobs.casual_longer_odds(spark, folder).collect()}
    assert got.keys() == times.keys()
    for bike, by in times.items():
        won = sum(n * m * (1 if c > d else 0.5 if c == d else 0) for c, n in by["casual"].items() for d, m in by["member"].items())
        casual, member = by["casual"].total(), by["member"].total()
        assert (got[bike].casual_trips, got[bike].member_trips) == (casual, member)
        assert got[bike].casual_longer == (pytest.approx(won / casual / member) if casual and member else None)


def test_campaign_calendar_and_saved_ranking(spark, folder):
    top = {(r.origin, r.destination): r for r in jobs.top_casual_routes(spark, folder).collect()}
    casual = defaultdict(list)
    for r in clean_trips(read_trips(spark, folder)).where("member_casual = 'casual'").collect():
        casual[r.start_station_name, r.end_station_name].append(r.started_at)
    got = {(r.origin, r.destination): r for r in jobs.campaign_calendar(spark, folder).collect()}
    assert got.keys() == top.keys()
    for route, r in got.items():
        months = Counter(t.month for t in casual[route])
        days = Counter(t.weekday() for t in casual[route])
        month, day = (min(c, key=lambda k: (-c[k], k)) for c in (months, days))
        assert (r.casual_trips, r.peak_month, r.peak_month_trips) == (len(casual[route]), f"{month:02}", months[month])
        assert (r.peak_weekday, r.peak_weekday_trips) == ("Mon Tue Wed Thu Fri Sat Sun".split()[day], days[day])
        assert r.weekend_share == pytest.approx((days[5] + days[6]) / len(casual[route]))
    ranking = jobs.saved_route_ranking(spark, folder)
    assert not any("trips.parquet" in f for f in ranking.inputFiles())
    keys = Counter((r.member_casual, r.origin, r.destination) for r in ranking.collect())
    members = {(r.origin, r.destination) for r in jobs.top_member_routes(spark, folder).collect()}
    assert keys == Counter([("casual", *k) for k in top] + [("member", *k) for k in members])


def test_forecast_is_no_worse_than_the_recent_mean(spark, folder, trips):
    rows = jobs.demand_forecast(spark, folder).collect()
    days = Counter((t.started_at.date(), t.member_casual) for t in trips if t.ended_at and t.ended_at >= t.started_at)
    last = max(day for day, _ in days)
    assert len(rows) == len({(r.start_date, r.member_casual) for r in rows}) == 112
    error = flat = 0
    for r in rows:
        assert 0 <= r.predicted_trips < math.inf and (r.period == "test") == (r.start_date <= last)
        if r.period == "test":
            assert r.actual_trips == days[r.start_date, r.member_casual]
            mean = sum(days[last - timedelta(days=k), r.member_casual] for k in range(28, 56)) / 28
            error, flat = error + abs(r.predicted_trips - r.actual_trips), flat + abs(mean - r.actual_trips)
        else:
            assert r.actual_trips is None
    assert error <= flat + 1e-9


def test_forecast_follows_a_clear_week_of_few_trips(spark):
    # Made-up days: two trips each Saturday, or one trip each day.
    days = [date(2023, 1, 7) + timedelta(days=k) for k in range(420)]
    rows = [(d, "casual") for d in days if d.weekday() == 5 for _ in range(2)] + [(d, "member") for d in days]
    got = demand_forecast(spark.createDataFrame(rows, "start_date date, member_casual string")).where("period = 'forecast'").collect()
    expected = {("casual", True): 2, ("casual", False): 0, ("member", True): 1, ("member", False): 1}
    assert all(r.predicted_trips == pytest.approx(expected[r.member_casual, r.start_date.weekday() == 5]) for r in got)


def test_revisions_and_route_table_of_a_republished_file(spark, scratch):
    # A made-up third version of a file: one ride gone, one altered, one new, one repeated.
    line = "{},classic_bike,2024-02-01 09:00:00,2024-02-01 09:{}:00,S,5,{},6,41.8,-87.7,41.8,-87.7,member"
    extra = [STANDARD, line.format("b2", 30, "T"), line.format("b3", 10, "S"), line.format("b3", 10, "S")]
    files = spark.createDataFrame([*FILES, (9, "202402-trips.csv", datetime(2024, 3, 9))], "file_id bigint, file_name string, published_at timestamp_ntz")
    lines = spark.createDataFrame([*LINES, *((9, i + 1, t) for i, t in enumerate(extra))], "file_id bigint, line_number bigint, line string")
    got = {(r.file_id, r.ride_id): (r.previous_file_id, r.change, r.changed_columns) for r in file_revision_changes(files, lines).collect()}
    changed = "started_at,ended_at,end_lat,end_lng"
    assert got == {
        (3, "b0"): (2, "removed", None), (3, "b1"): (2, "added", None), (3, "b2"): (2, "added", None),
        (9, "b1"): (3, "removed", None), (9, "b2"): (3, "changed", changed), (9, "b3"): (3, "added", None),
    }
    table = RouteTable(spark, scratch)
    for known in ("file_id < 3", "file_id < 5", "true"):
        available = files.where(known)
        table.refresh(available, lines)
        expected = route_usage(route_measures(clean_trips(scan_lines(available, lines))))
        assert sorted(map(tuple, table.read().collect())) == sorted(map(tuple, expected.collect()))
    # A run that stopped after loading the trips is completed by the next one.
    other = RouteTable(spark, f"{scratch}/other")
    other.loader.run(files, lines)
    other.refresh(files, lines)
    assert sorted(map(tuple, other.read().collect())) == sorted(map(tuple, table.read().collect()))


def test_route_table_after_refreshes_without_new_files_or_trips(spark, scratch):
    # The files hold made-up trips.
    columns = "rideable_type,started_at,ended_at,start_station_name,end_station_name,ride_id,member_casual"
    trip = "docked_bike,2024-0{0}-01 09:00:00,2024-0{0}-01 09:30:00,{1},{2},r{0},casual"
    published = [(k, name, datetime(2024, 1, k)) for k, name in ((1, "a.csv"), (2, "b.csv"), (3, "a.csv"), (4, "b.csv"))]
    files = spark.createDataFrame(published, "file_id bigint, file_name string, published_at timestamp_ntz")
    texts = {1: [trip.format(1, "A", "B")], 2: [trip.format(2, "B", "C")], 3: [], 4: []}
    lines = spark.createDataFrame(
        [(k, n, line) for k, own in texts.items() for n, line in enumerate([columns, *own], 1)],
        "file_id bigint, line_number bigint, line string",
    )
    table = RouteTable(spark, scratch)
    routes = []
    for known in (1, 1, 1, 2, 2, 3, 3, 4, 4):
        table.refresh(files.where(f"file_id <= {known}"), lines)
        routes.append({(r.origin, r.destination, r.casual_trips) for r in table.read().collect()})
    first, second = ("A", "B", 1), ("B", "C", 1)
    assert routes == [{first}] * 3 + [{first, second}] * 2 + [{second}] * 2 + [set()] * 2
