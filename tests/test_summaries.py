"""Durations of long periods from saved summaries."""

from __future__ import annotations

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from cyclepulse.functions import duration_seconds
from cyclepulse.plans.summaries import DurationSummaries
from cyclepulse.sources.export_folder import scan_lines
from cyclepulse.sources.tables import read_trip_file_lines, read_trip_files


def _months(day: date) -> int:
    return day.year * 12 + day.month - 1


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_rolling_durations_lie_within_the_rank_error(spark, data_root, scratch, name):
    folder = str(data_root / name)
    files, lines = read_trip_files(spark, folder), read_trip_file_lines(spark, folder)
    summaries = DurationSummaries(spark, scratch)
    for known in (2, 1):
        summaries.refresh(files.where(F.col("file_id") % known == 0), lines)
    # From here on only the summaries are read.
    got = {(r.last_month, r.member_casual): r for r in summaries.rolling_durations().collect()}
    trips = scan_lines(files, lines).select("started_at", "member_casual", duration_seconds("started_at", "ended_at").alias("s"))
    rows = trips.where("s >= 0 and member_casual is not null").toPandas()
    month = rows.started_at.map(_months)
    expected = 0
    for last in range(month.min() + 11, month.max() + 1):
        for rider, own in rows[(month <= last) & (month > last - 12)].groupby("member_casual"):
            r, s = got[(date(last // 12, last % 12 + 1, 1), rider)], np.sort(own.s.to_numpy())
            assert r.n == len(s) and r.mean_duration_s == pytest.approx(s.mean())
            for p, v in ((0.25, r.approx_q1), (0.5, r.approx_median), (0.75, r.approx_q3)):
                assert (s < v).sum() <= (p + 0.01) * len(s) and (s <= v).sum() >= (p - 0.01) * len(s)
            expected += 1
    assert len(got) == expected > 0


def test_a_republished_file_counts_once(spark, scratch):
    # Made-up trips: the second version of a file holds one of the two trips of the first.
    header = "ride_id,started_at,ended_at,member_casual"
    trip = "r,2024-0{}-01 10:00:00,2024-0{}-01 10:0{}:00,casual"
    own = {1: [trip.format(1, 1, 5), trip.format(1, 1, 7)], 2: [trip.format(1, 1, 5)], 3: [], 4: ["r,2024-12-02 00:00:00,2024-12-02 00:03:00,casual"]}
    lines = spark.createDataFrame(
        [(k, n, line) for k, rest in own.items() for n, line in enumerate([header, *rest], 1)], "file_id bigint, line_number bigint, line string"
    )
    files = spark.sql(
        "select * from values (1L, 'a.csv', timestamp_ntz'2024-02-01'), (2L, 'a.csv', timestamp_ntz'2024-03-01'),"
        " (3L, 'b.csv', timestamp_ntz'2024-03-01'), (4L, 'c.csv', timestamp_ntz'2025-01-01') as t(file_id, file_name, published_at)"
    )
    summaries = DurationSummaries(spark, scratch)
    assert summaries.rolling_durations().count() == 0
    for known in (1, 1, 3, 4, 4):
        summaries.refresh(files.where(f"file_id <= {known}"), lines)
    assert [tuple(r) for r in summaries.rolling_durations().collect()] == [(date(2024, 12, 1), "casual", 2, 240.0, 180.0, 240.0, 300.0)]
    assert summaries.saved().count() == 4
