"""Laws that hold between queries over the given tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cyclepulse import jobs
from cyclepulse.operators import quality
from cyclepulse.sources.tables import read_trip_file_lines, read_trip_files, read_trips


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return str(data_root / request.param)


def _keys(df, cols=("origin", "destination")):
    return {tuple(r[c] for c in cols) for r in df.select(*cols).collect()}


def test_clean_and_rejects_split_trips(spark, folder):
    n = spark.read.parquet(f"{folder}/trips.parquet").count()
    assert jobs.clean_trips(spark, folder).count() + jobs.invalid_rows(spark, folder).count() == n


def test_segment_counts_add_up(spark, folder):
    n = jobs.clean_trips(spark, folder).count()
    for name in ["duration_by_rider", "duration_by_weekday", "duration_by_bike", "duration_by_month",
                 "duration_by_year_month", "weekend_duration_by_rider", "daily_trips_by_rider"]:
        assert getattr(jobs, name)(spark, folder).agg(F.sum("n")).first()[0] == n, name


def test_top_routes_split_into_round_and_one_way(spark, folder):
    top = _keys(jobs.top_casual_routes(spark, folder))
    rt = _keys(jobs.top_casual_round_trips(spark, folder))
    ow = _keys(jobs.top_casual_one_ways(spark, folder))
    assert rt | ow == top and not rt & ow


def test_bike_mix_adds_up_to_usage(spark, folder):
    usage = {(r.origin, r.destination): r.casual_trips + r.member_trips
             for r in jobs.route_usage(spark, folder).collect()}
    for name in ["round_trip_bike_mix", "one_way_bike_mix"]:
        for r in getattr(jobs, name)(spark, folder).collect():
            assert r.electric_bike + r.classic_bike + r.docked_bike == usage[(r.origin, r.destination)]


def test_usage_equals_counts_joined_to_durations(spark, folder):
    joined = jobs.route_trip_counts(spark, folder).join(
        jobs.route_durations(spark, folder), ["origin", "destination"]
    )
    usage = jobs.route_usage(spark, folder)
    assert joined.select(usage.columns).exceptAll(usage).count() == 0
    assert usage.count() == joined.count()


def test_long_usage_pivots_back(spark, folder):
    long = jobs.route_usage_long(spark, folder)
    back = long.groupBy("origin", "destination").agg(
        F.sum(F.when(F.col("member_casual") == "casual", F.col("trips"))).alias("casual_trips"),
        F.sum(F.when(F.col("member_casual") == "member", F.col("trips"))).alias("member_trips"),
    )
    counts = jobs.route_trip_counts(spark, folder)
    assert back.exceptAll(counts).count() == 0 and long.count() == 2 * counts.count()


def test_month_usage_sums_to_route_counts(spark, folder):
    by_month = jobs.route_usage_by_month(spark, folder).groupBy("origin", "destination").agg(
        F.sum("casual_trips").alias("casual_trips"), F.sum("member_trips").alias("member_trips")
    )
    assert by_month.exceptAll(jobs.route_trip_counts(spark, folder)).count() == 0


def test_scan_and_rejects_cover_every_data_line(spark, folder):
    audit = jobs.folder_file_audit(spark, folder)
    lines = audit.where("is_trip_file AND is_current").agg(F.sum("n_data_lines")).first()[0]
    scanned = jobs.csv_folder_scan(spark, folder).count()
    rejected = jobs.csv_line_rejects(spark, folder).count()
    assert scanned + rejected == lines


def _same_rows(one, two):
    two = two.select(one.columns)
    assert one.exceptAll(two).count() == 0 and two.exceptAll(one).count() == 0


def test_combined_trips_keeps_every_row(spark, folder):
    combined = jobs.combined_trips(spark, folder)
    typed = read_trips(spark, folder)
    _same_rows(combined.where("file_id is null").select(typed.columns), typed)
    assert combined.where("file_id is null and line_number is not null").isEmpty()
    _same_rows(combined.where("file_id is not null"), jobs.csv_folder_scan(spark, folder))


def test_checkpoint_round_trip(spark, folder):
    clean = jobs.clean_trips(spark, folder)
    back = jobs.trip_checkpoint(spark, folder)
    assert back.schema == clean.schema
    assert back.exceptAll(clean).count() == 0 and clean.exceptAll(back).count() == 0


def test_incremental_load_equals_scan(spark, folder):
    loaded = jobs.incremental_folder_load(spark, folder)
    scan = jobs.csv_folder_scan(spark, folder)
    assert loaded.exceptAll(scan).count() == 0 and scan.exceptAll(loaded).count() == 0


def test_route_reports_union(spark, folder):
    both = jobs.route_reports(spark, folder)
    for name, report in (("round_trip", jobs.round_trip_report), ("one_way", jobs.one_way_report)):
        expected = report(spark, folder)
        rounded = [F.round(c, 6).alias(c) if kind == "double" else F.col(c) for c, kind in expected.dtypes]
        _same_rows(both.where(F.col("report") == name).select(rounded), expected.select(rounded))


def test_approx_route_count_within_tolerance(spark, folder):
    est = jobs.approx_route_count(spark, folder).first()
    usage = jobs.route_usage(spark, folder)
    exact = usage.count()
    assert abs(est.n_routes - exact) <= 0.05 * exact + 1


def test_results_do_not_depend_on_partitioning_or_zone(spark, folder):
    base = jobs.duration_by_weekday(spark, folder).collect()
    old_p = spark.conf.get("spark.sql.shuffle.partitions")
    old_z = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
        again = jobs.duration_by_weekday(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old_p)
        spark.conf.set("spark.sql.session.timeZone", old_z)
    assert [(r.start_weekday, r.member_casual, r.n) for r in base] == [
        (r.start_weekday, r.member_casual, r.n) for r in again
    ]
    for a, b in zip(base, again):
        assert a.median == pytest.approx(b.median) and a.mean == pytest.approx(b.mean)


def test_folder_job_matches_clean_scan(spark, folder, scratch):
    from cyclepulse.plans.jobs_write import folder_to_clean_trips
    from cyclepulse.plans.trips import clean_trips, invalid_trips

    files, lines = read_trip_files(spark, folder), read_trip_file_lines(spark, folder)
    scan, keys = jobs.csv_folder_scan(spark, folder), ("file_id", "line_number")
    _same_rows(folder_to_clean_trips(spark, files, lines, scratch), clean_trips(scan, extra=keys))
    table = lambda name: spark.read.parquet(f"{scratch}/{name}")
    _same_rows(table("rejects"), invalid_trips(scan, extra=keys))
    _same_rows(table("quarantine"), jobs.csv_line_rejects(spark, folder))
    trips = scan.drop(*keys)
    _same_rows(table("audit/nulls"), quality.null_counts(trips))
    _same_rows(table("audit/duplicates"), quality.duplicate_rows(trips))
    assert {r.n_rows for r in table("audit/overview").collect()} == {scan.count()}


def test_left_join_equals_round_trip_report(spark, folder):
    joined = jobs.left_join(spark, folder)
    report = jobs.round_trip_report(spark, folder)
    assert joined.exceptAll(report).count() == 0 and report.exceptAll(joined).count() == 0


def test_segment_charts_agree_with_their_sources(spark, folder):
    charts = {(r.chart, r.category, r.series): r.value for r in jobs.segment_charts(spark, folder).collect()}
    for r in jobs.duration_by_weekday(spark, folder).collect():
        assert charts[("trips_by_weekday", r.start_weekday, r.member_casual)] == r.n
        assert charts[("mean_duration_by_weekday", r.start_weekday, r.member_casual)] == pytest.approx(r.mean)
    for r in jobs.distance_by_bike(spark, folder).collect():
        assert charts[("mean_distance_by_bike", r.rideable_type, r.member_casual)] == pytest.approx(r.mean)
    for r in jobs.duration_by_month(spark, folder).collect():
        assert charts[("trips_by_month", r.start_month, r.member_casual)] == r.n
