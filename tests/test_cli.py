"""The command-line runner lists the jobs and writes a job's result."""

from __future__ import annotations

from cyclepulse.__main__ import job_names, main


def test_lists_jobs():
    names = job_names()
    assert "duration_by_weekday" in names and "csv_folder_scan" in names
    assert all(not n.startswith("_") for n in names)


def test_writes_result(spark, tiny, scratch):
    out = f"{scratch}/weekday"
    assert main(["duration_by_weekday", tiny, "--out", out], spark=spark) == 0
    assert spark.read.parquet(out).count() == 14
