"""Parsing the export folder from its file listing and lines."""

from __future__ import annotations

from datetime import datetime

import pytest

from cyclepulse.sources.export_folder import field_count, folder_audit, line_rejects, scan_lines, split_fields
from cyclepulse.sources.incremental import FolderLoader
from tests.folder_fixture import folder_tables


@pytest.fixture(scope="module")
def folder(spark):
    return folder_tables(spark)


def test_scan_aligns_by_header_and_types_values(folder):
    rows = {r.ride_id: r for r in scan_lines(*folder).collect()}
    assert set(rows) == {"a1", "a2", "a3", "b1", "b2", "c1"}
    a1 = rows["a1"]
    assert a1.start_station_name == 'p "q", r'
    assert a1.end_station_name == "Main St"
    assert a1.started_at == datetime(2024, 1, 2, 10, 0)
    a2 = rows["a2"]
    assert a2.start_station_name is None and a2.end_station_name is None
    assert a2.end_lat is None and a2.end_lng is None
    assert a2.started_at == datetime(2024, 1, 3, 10, 0, 0, 250000)
    assert rows["a3"].started_at is None
    b1 = rows["b1"]
    assert (b1.member_casual, b1.rideable_type, b1.start_station_id) == ("casual", "docked_bike", "5")
    c1 = rows["c1"]
    assert c1.start_station_id is None and c1.start_station_name == "U"


def test_rejects_cover_the_rest(folder):
    rejects = {(r.file_id, r.line_number): (r.n_fields, r.n_expected) for r in line_rejects(*folder).collect()}
    assert rejects == {(1, 5): (14, 13), (4, 3): (3, 11)}


def test_strict_layout_fails_on_drift(folder):
    with pytest.raises(Exception, match="differ in header layout"):
        scan_lines(*folder, layout="strict").collect()


def test_audit(folder):
    got = {r.file_id: r for r in folder_audit(*folder).collect()}
    assert got[1].layout == "standard" and got[1].n_data_lines == 4
    assert got[2].is_current is False and got[3].is_current is True
    assert got[3].layout == "reordered"
    assert got[4].layout == "missing_ids"
    assert got[5].is_trip_file is False and got[5].layout is None and got[5].n_data_lines is None
    assert got[6].is_trip_file is False


def test_incremental_load_survives_a_stop(spark, folder, scratch):
    files, lines = folder
    loader = FolderLoader(spark, scratch)
    assert loader.rejects().count() == 0
    assert loader.run(files.where("file_id < 3"), lines) == 2
    before = sorted(tuple(r) for r in loader.table().collect())
    # A run that stops after writing rows but before recording its versions.
    loader.write_rows(loader.pending(files), lines)
    assert sorted(tuple(r) for r in loader.table().collect()) == before
    assert loader.run(files, lines) == 2
    rejected = {(r.file_id, r.line_number) for r in loader.rejects().collect()}
    assert rejected == {(1, 5), (4, 3)}
    expected = sorted(tuple(r) for r in scan_lines(files, lines).collect())
    assert sorted(tuple(r) for r in loader.table().collect()) == expected
    assert loader.run(files, lines) == 0


def test_one_run_loads_every_pending_version(spark, folder, scratch):
    files, lines = folder
    loader = FolderLoader(spark, scratch)
    assert loader.run(files, lines) == 4
    expected = sorted(tuple(r) for r in scan_lines(files, lines).collect())
    assert sorted(tuple(r) for r in loader.table().collect()) == expected


def test_quotes_inside_fields_and_long_fields(spark):
    long = "x" * 100_000
    rows = spark.createDataFrame([('a, "x, y",b',), (f'"{long}","p ""q""",',), ('a,"open, b',)], "line string")
    got = rows.select(field_count("line").alias("n"), split_fields("line").alias("f")).collect()
    assert [r.n for r in got] == [len(r.f) for r in got] == [3, 3, 2]
    assert got[0].f == ["a", ' "x, y"', "b"] and got[1].f[0] == f'"{long}"'


def test_lines_are_not_shuffled(spark, folder, scratch):
    files, lines = folder
    lines.write.parquet(f"{scratch}/lines")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "50k")
    try:
        scanned = scan_lines(files, spark.read.parquet(f"{scratch}/lines"))
        assert scanned.count() == 6
        assert "hashpartitioning" not in scanned._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
