"""A hand-checkable set of fourteen trips (made up for the tests).

Stations lie on the equator, where 0.01 degree of longitude is 1.1132 km. r09 is an
exact repeat, r10 and r11 miss a station, r08 and r11 miss the end point, r12 ends
before it starts and r13 has no end time.
"""

from __future__ import annotations

from datetime import datetime

from cyclepulse.schema import TRIP_SCHEMA


def _t(s):
    return None if s is None else datetime.fromisoformat(s)


ROWS = [
    ("r01", "classic_bike", "2024-06-01 10:00:00", "2024-06-01 10:30:00", "A", "1", "A", "1", 0.0, 0.0, 0.0, 0.0, "casual"),
    ("r02", "docked_bike", "2024-06-02 10:00:00", "2024-06-02 11:00:00", "A", "1", "A", "1", 0.0, 0.0, 0.0, 0.0, "casual"),
    ("r03", "electric_bike", "2024-06-03 08:00:00", "2024-06-03 08:00:00", "A", "1", "A", "1", 0.0, 0.0, 0.0, 0.0, "member"),
    ("r04", "classic_bike", "2024-06-03 08:00:00", "2024-06-03 08:10:00", "A", "1", "B", "2", 0.0, 0.0, 0.0, 0.01, "member"),
    ("r05", "classic_bike", "2024-06-04 08:00:00", "2024-06-04 08:15:00", "A", "1", "B", "2", 0.0, 0.0, 0.0, 0.02, "member"),
    ("r06", "electric_bike", "2024-06-30 23:50:00", "2024-07-01 00:10:00", "A", "1", "B", "2", 0.0, 0.0, 0.0, 0.01, "casual"),
    ("r07", "electric_bike", "2023-06-07 17:00:00", "2023-06-07 17:05:00", "B", "2", "A", "1", 0.0, 0.01, 0.0, 0.0, "member"),
    ("r08", "classic_bike", "2024-07-04 12:00:00", "2024-07-04 12:25:00", "B", "2", "C", "3", 0.0, 0.01, None, None, "casual"),
    ("r09", "electric_bike", "2023-12-31 23:55:00", "2024-01-01 00:02:00", "C", "3", "A", "1", 0.0, 0.03, 0.0, 0.0, "member"),
    ("r09", "electric_bike", "2023-12-31 23:55:00", "2024-01-01 00:02:00", "C", "3", "A", "1", 0.0, 0.03, 0.0, 0.0, "member"),
    ("r10", "electric_bike", "2024-07-05 09:00:00", "2024-07-05 09:04:00", None, None, "B", "2", 0.0, 0.02, 0.0, 0.01, "casual"),
    ("r11", "classic_bike", "2024-07-06 09:00:00", "2024-07-06 09:01:00", "C", "3", None, None, 0.0, 0.03, None, None, "member"),
    ("r12", "classic_bike", "2024-07-07 09:00:00", "2024-07-07 08:59:30", "A", "1", "B", "2", 0.0, 0.0, 0.0, 0.01, "member"),
    ("r13", "classic_bike", "2024-07-08 09:00:00", None, "A", "1", "B", "2", 0.0, 0.0, 0.0, 0.01, "casual"),
]


def golden_trips(spark):
    rows = [r[:2] + (_t(r[2]), _t(r[3])) + r[4:] for r in ROWS]
    return spark.createDataFrame(rows, TRIP_SCHEMA)
