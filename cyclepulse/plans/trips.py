"""Cleaning and enrichment of trip records.

``clean_trips`` and ``invalid_trips`` split the input: a trip whose duration is unknown
or negative is rejected, every other trip is kept (zero durations, repeated rows and
reused ride ids included) and enriched. Both are narrow transformations of the scan,
so they add no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclepulse.operators.enrich import (
    trim_names,
    with_calendar_parts,
    with_date,
    with_distance,
    with_duration,
    with_weekdays,
)
from cyclepulse.operators.filters import invalid_rows, valid_rows
from cyclepulse.schema import CLEAN_COLUMNS, EARTH_RADIUS_KM, TRIP_COLUMNS


def enrich(trips: DataFrame, radius_km: float = EARTH_RADIUS_KM) -> DataFrame:
    """Add duration, weekdays, calendar parts, date and distance; trim station names."""
    return (
        trips.transform(trim_names, "start_station_name", "end_station_name")
        .transform(with_weekdays)
        .transform(with_calendar_parts)
        .transform(with_date)
        .transform(lambda d: with_distance(d, radius_km=radius_km))
    )


def clean_trips(
    trips: DataFrame, radius_km: float = EARTH_RADIUS_KM, extra: tuple[str, ...] = ()
) -> DataFrame:
    """Trips with known, non-negative duration, trimmed and enriched.

    ``extra`` names leading columns to carry along (e.g. file_id, line_number).
    """
    timed = trips.transform(with_duration)
    return (
        valid_rows(timed)
        .transform(lambda d: enrich(d, radius_km))
        .select(*extra, *CLEAN_COLUMNS)
    )


def invalid_trips(trips: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The rejects of ``clean_trips``: unknown or negative duration, columns unchanged."""
    timed = trips.transform(with_duration)
    return invalid_rows(timed).select(*extra, *TRIP_COLUMNS, "duration_s")


def with_route(clean: DataFrame) -> DataFrame:
    """Clean trips with both station names, as (origin, destination) plus the trip."""
    return clean.where(
        F.col("start_station_name").isNotNull() & F.col("end_station_name").isNotNull()
    ).withColumns(
        {"origin": F.col("start_station_name"), "destination": F.col("end_station_name")}
    )
