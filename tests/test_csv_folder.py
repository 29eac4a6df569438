"""Reading a real folder of CSV files with Spark's reader."""

from __future__ import annotations

import os

import pytest

from cyclepulse import jobs
from cyclepulse.plans.jobs_write import csv_folder_analysis
from cyclepulse.sources.csv_folder import csv_folder_rejects, read_csv_folder
from tests.folder_fixture import NO_IDS, REORDERED, STANDARD


# The files written below hold made-up trips.


def _write(folder, name, lines):
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")


def test_standard_files_and_dialect(spark, scratch):
    _write(scratch, "a.csv", [
        STANDARD,
        'a1,classic_bike,2024-01-02 10:00:00,2024-01-02 10:10:00,"p ""q"", r",11,  Main St  ,12,41.9,-87.6,41.91,-87.61,member',
        'a2,electric_bike,2024-01-03 10:00:00,2024-01-03 10:05:00,NA,,"",,41.9,-87.6,NA,,casual',
    ])
    _write(scratch, "b.csv", [STANDARD, "b1,classic_bike,2024-01-04 10:00:00,2024-01-04 10:05:00,X,1,Y,2,41.9,-87.6,41.9,-87.6,member"])
    _write(scratch, "notes.txt", ["not trips"])
    _write(scratch, "a.csv.bak", [STANDARD, "z,classic_bike,2024-01-04 10:00:00,2024-01-04 10:05:00,X,1,Y,2,41.9,-87.6,41.9,-87.6,member"])
    rows = {r.ride_id: r for r in read_csv_folder(spark, scratch).collect()}
    assert set(rows) == {"a1", "a2", "b1"}
    assert rows["a1"].start_station_name == 'p "q", r'
    assert rows["a1"].end_station_name == "Main St"
    assert rows["a2"].start_station_name is None and rows["a2"].end_station_name is None
    assert rows["a2"].end_lat is None


def test_header_drift(spark, scratch):
    _write(scratch, "a.csv", [STANDARD, "a1,classic_bike,2024-01-02 10:00:00,2024-01-02 10:10:00,A,1,B,2,41.9,-87.6,41.9,-87.6,member"])
    _write(scratch, "b.csv", [REORDERED, "casual,b1,2024-02-01 09:00:00,2024-02-01 09:30:00,docked_bike,41.8,-87.7,41.8,-87.7,S,5,S,5"])
    _write(scratch, "c.csv", [NO_IDS, "c1,electric_bike,2024-03-01 08:00:00,2024-03-01 08:07:00,U,V,41.7,-87.5,41.71,-87.51,casual"])
    with pytest.raises(Exception, match="differ in header layout"):
        read_csv_folder(spark, scratch, layout="strict").collect()
    rows = {r.ride_id: r for r in read_csv_folder(spark, scratch, layout="mixed").collect()}
    assert rows["b1"].member_casual == "casual" and rows["b1"].rideable_type == "docked_bike"
    assert rows["c1"].start_station_id is None and rows["c1"].start_station_name == "U"


def test_extra_column_and_truncated_line_reach_the_clean_table(spark, scratch):
    _write(scratch, "a.csv", [
        STANDARD.replace("ride_id,", "ride_id,note,"),
        "a1,hello,classic_bike,2024-01-02 10:00:00,2024-01-02 10:10:00,A,1,B,2,41.9,-87.6,41.9,-87.6,member",
        "a2,cut off,classic_bike,2024-01-02",
    ])
    rows = jobs.clean_csv_folder(spark, scratch).collect()
    assert [(r.ride_id, r.rideable_type, r.member_casual, r.duration_s) for r in rows] == [
        ("a1", "classic_bike", "member", 600.0)
    ]
    assert [(r.n_fields, r.n_expected) for r in csv_folder_rejects(spark, scratch).collect()] == [(4, 14)]


def test_hidden_names_and_repeated_header_lines_count(spark, scratch):
    trip = "{},classic_bike,2024-01-02 10:00:00,2024-01-02 10:10:00,A,1,B,2,41.9,-87.6,41.9,-87.6,member"
    _write(scratch, "_x.csv", [STANDARD, trip.format("a1"), STANDARD, trip.format("a2")])
    _write(scratch, ".y.csv", [STANDARD, trip.format("b1"), f"{trip.format('b2')},extra"])
    rows = read_csv_folder(spark, scratch).collect()
    assert sorted(r.ride_id for r in rows) == ["a1", "a2", "b1", "ride_id"]
    assert [(r.file_name, r.position) for r in csv_folder_rejects(spark, scratch).collect()] == [
        (".y.csv", len(STANDARD) + len(trip.format("b1")) + 2)
    ]


def test_whole_analysis_writes_every_table(spark, scratch):
    trip = "{},{},2024-01-0{} 10:00:00,2024-01-02 10:10:00,A,1,{},2,41.9,-87.6,41.9,-87.6,{}"
    source, out = f"{scratch}/in", f"{scratch}/out"
    os.mkdir(source)
    _write(source, "_x.csv", [STANDARD, trip.format("a1", "classic_bike", 2, "B", "member"), "cut off", STANDARD])
    _write(source, "b.csv", [
        f"{STANDARD},note", *[trip.format("b1", "docked_bike", 2, "A", "casual") + ",x"] * 2,
        trip.format("b2", "docked_bike", 3, "A", "casual") + ",x",
    ])
    _write(source, "b.csv.bak", ["not trips"])
    charts = {(r.chart, r.category, r.category_order, r.series): r.value for r in csv_folder_analysis(spark, source, out).collect()}
    assert charts == {
        ("mean_duration_by_weekday", "Tue", 2, "casual"): 600, ("mean_duration_by_weekday", "Tue", 2, "member"): 600,
        ("trips_by_weekday", "Tue", 2, "casual"): 2, ("trips_by_weekday", "Tue", 2, "member"): 1,
        ("trips_by_bike", "docked_bike", 2, "casual"): 2, ("trips_by_bike", "classic_bike", 1, "member"): 1,
        ("mean_distance_by_bike", "docked_bike", 2, "casual"): 0, ("mean_distance_by_bike", "classic_bike", 1, "member"): 0,
        ("trips_by_month", "01", 1, "casual"): 2, ("trips_by_month", "01", 1, "member"): 1,
        ("mean_duration_by_month", "01", 1, "casual"): 600, ("mean_duration_by_month", "01", 1, "member"): 600,
    }
    table = lambda name: spark.read.parquet(f"{out}/{name}").collect()
    assert [(r.file_name, r.line, r.n_fields, r.n_expected) for r in table("quarantine")] == [("_x.csv", "cut off", 1, 13)]
    assert {(r.file_name, r.ride_id, r.duration_s) for r in table("rejects")} == {("_x.csv", "ride_id", None), ("b.csv", "b2", -85800.0)}
    assert {(r.file_name, r.ride_id) for r in table("clean")} == {("_x.csv", "a1"), ("b.csv", "b1")}
    assert {r.column_name: r.n_null for r in table("audit/nulls")} == dict.fromkeys(
        ("started_at", "ended_at", "start_lat", "start_lng", "end_lat", "end_lng"), 1
    )
    assert [r.n_rows - r.n_distinct for r in table("audit/duplicates")] == [1] and len(table("audit/overview")) == 13
    assert [(r.origin, r.destination) for r in table("routes/round_trip_report")] == [("A", "A")]
    assert [(r.origin, r.destination) for r in table("routes/one_way_report")] == [("A", "B")]
