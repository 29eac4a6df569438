"""Streams over trip files that arrive in two sittings equal the batch results."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import Row

from cyclepulse.plans import routes, segments
from cyclepulse.plans.trips import clean_trips
from cyclepulse.streaming import trips as st
from tests.golden import golden_trips

ONCE = {"availableNow": True}


def _two_sittings(spark, scratch, start):
    rows = golden_trips(spark).collect()
    schema = golden_trips(spark).schema
    source, out, ckpt = f"{scratch}/source", f"{scratch}/out", f"{scratch}/ckpt"
    # The second sitting repeats a row of the first one, as a late exact repeat.
    for part in (rows[:8], rows[8:] + rows[:1]):
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(source)
        start(st.read_trip_stream(spark, source), out, ckpt, ONCE).awaitTermination()
    all_rows = spark.createDataFrame(rows + rows[:1], schema)
    return out, all_rows


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_clean_stream(spark, scratch):
    out, trips = _two_sittings(spark, scratch, st.start_clean_trips)
    _same(st.read_clean_trips(spark, out), clean_trips(trips))
    assert st.read_rejected_trips(spark, out).count() == 2


def test_distinct_stream(spark, scratch):
    out, trips = _two_sittings(spark, scratch, st.start_distinct_trips)
    _same(st.read_distinct_trips(spark, out), trips.distinct())


def _valid_row(versions):
    """The row that ended last; then the smaller value in the first column that differs, nulls last."""
    later = lambda r: (r.ended_at is None, -r.ended_at.timestamp() if r.ended_at else 0)
    return min(versions, key=lambda r: (later(r), [(v is None, v if v is not None else 0) for v in r]))


def test_corrections_replace_rows_in_any_order(spark, scratch):
    # Made-up corrections: later or unknown ends, other stations, and values that swap columns.
    draw, schema = random.Random(5), golden_trips(spark).schema
    rows = []
    for row in golden_trips(spark).collect():
        values = row.asDict()
        rows += [row, Row(**values | {"ended_at": None}), Row(**values | {"start_station_name": None, "end_station_name": "Z"})]
        rows += [Row(**values | {"start_station_name": "Z", "end_station_name": None}), Row(**values | {"start_lat": 1.5})]
        if row.ended_at:
            rows.append(Row(**values | {"ended_at": row.ended_at + timedelta(seconds=draw.randint(-9, 9))}))
    draw.shuffle(rows)
    source, out, ckpt = f"{scratch}/source", f"{scratch}/out", f"{scratch}/ckpt"
    for part in (rows[::2], rows[1::2] + rows[:5]):
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(source)
        st.start_corrected_trips(st.read_trip_stream(spark, source), out, ckpt, ONCE).awaitTermination()
    versions = defaultdict(set)
    for row in rows:
        versions[row.ride_id].add(tuple(row))
    expected = {(*_valid_row([Row(*schema.fieldNames())(*v) for v in own]), len(own)) for own in versions.values()}
    assert {tuple(r) for r in st.read_corrected_trips(spark, out).collect()} == expected


def test_route_usage_stream(spark, scratch):
    out, trips = _two_sittings(spark, scratch, st.start_route_usage)
    _same(st.read_route_usage(spark, out), routes.route_usage(routes.route_measures(clean_trips(trips))))


def test_rider_stats_stream(spark, scratch):
    out, trips = _two_sittings(spark, scratch, st.start_rider_stats)
    got = {r.member_casual: r for r in st.read_rider_stats(spark, out).collect()}
    exp = {r.member_casual: r for r in segments.duration_by_rider(clean_trips(trips)).collect()}
    assert set(got) == set(exp)
    for k in exp:
        for c in ["n", "mean", "max", "min", "sd", "median"]:
            assert got[k][c] == pytest.approx(exp[k][c]), (k, c)


def test_hourly_stream(spark, scratch):
    from pyspark.sql import functions as F

    out, trips = _two_sittings(spark, scratch, st.start_hourly_windows)
    got = st.read_hourly_windows(spark, out)
    # Brute force: truncate each start time to its hour in Python.
    rows = clean_trips(trips).select("started_at", "member_casual", "duration_s").collect()
    expect = {}
    for r in rows:
        k = (r.started_at.replace(minute=0, second=0, microsecond=0), r.member_casual)
        expect.setdefault(k, []).append(r.duration_s)
    got_rows = {(r.window_start, r.member_casual): (r.n, r.mean_duration_s) for r in got.collect()}
    assert set(got_rows) == set(expect)
    for k, v in expect.items():
        assert got_rows[k][0] == len(v) and got_rows[k][1] == pytest.approx(sum(v) / len(v))
    assert got.agg(F.sum("n")).first()[0] == len(rows)


def test_upsert_table_snapshots(spark, scratch):
    from pyspark.sql.types import LongType, StringType, StructField, StructType

    from cyclepulse.streaming.sinks import UpsertTable

    schema = StructType([StructField("k", StringType()), StructField("v", LongType())])
    table = UpsertTable(spark, f"{scratch}/t", schema, ["k"], snapshot_every=2)
    batches = [[("a", 1), ("b", 1)], [("a", 2)], [("c", 5)], [("b", 7)], [("a", 9)]]
    for i, rows in enumerate(batches):
        table.write(spark.createDataFrame(rows, schema), i)
        if i == 3:
            table.write(spark.createDataFrame(rows, schema), i)  # the same batch replayed
    assert sorted(tuple(r) for r in table.read().collect()) == [("a", 9), ("b", 7), ("c", 5)]
    assert sorted(tuple(r) for r in table.read(upto=2).collect()) == [("a", 2), ("b", 1), ("c", 5)]


def test_folder_ingest_stream(spark, scratch):
    from cyclepulse.sources.export_folder import line_rejects, scan_lines
    from cyclepulse.streaming import folder as fs
    from tests.folder_fixture import folder_tables

    files, lines = folder_tables(spark)
    source, out, ckpt = f"{scratch}/versions", f"{scratch}/out", f"{scratch}/ckpt"
    ordered = [r.file_id for r in files.orderBy("published_at", "file_id").collect()]
    for part in (ordered[:3], ordered[3:]):
        for fid in part:
            files.where(f"file_id = {fid}").coalesce(1).write.mode("append").parquet(source)
        fs.start_folder_ingest(fs.read_version_stream(spark, source), lines, out, ckpt, ONCE).awaitTermination()
    _same(fs.read_folder_ingest(spark, out), scan_lines(files, lines))
    got_q = fs.read_folder_quarantine(spark, out).select("file_id", "line_number")
    _same(got_q, line_rejects(files, lines).select("file_id", "line_number"))


@pytest.mark.parametrize("limit,loads", [(None, 1), (2, 2)])
def test_announced_versions_share_one_scan_of_the_lines(spark, scratch, limit, loads):
    from cyclepulse.sources.export_folder import scan_lines
    from cyclepulse.sources.incremental import FolderLoader
    from cyclepulse.streaming import folder as fs
    from tests.folder_fixture import folder_tables

    files, lines = folder_tables(spark)
    source, out = f"{scratch}/versions", f"{scratch}/out"
    for fid in (1, 2, 3, 4):
        files.where(f"file_id = {fid}").coalesce(1).write.mode("append").parquet(source)
    versions = fs.read_version_stream(spark, source, limit)
    fs.start_folder_ingest(versions, lines, out, f"{scratch}/ckpt", ONCE).awaitTermination()
    assert FolderLoader(spark, out).ledger().select("load_id").distinct().count() == loads
    _same(fs.read_folder_ingest(spark, out), scan_lines(files, lines))
