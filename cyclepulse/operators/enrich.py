"""Enrichment operators that add derived columns to trip rows (no shuffle)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclepulse.functions.columns import (
    clean_name,
    duration_seconds,
    haversine_km,
    two_digit,
    weekday_abbrev,
)
from cyclepulse.schema import EARTH_RADIUS_KM


def with_duration(
    df: DataFrame, start: str = "started_at", end: str = "ended_at", out: str = "duration_s"
) -> DataFrame:
    """Add signed seconds between two timestamps, fraction kept."""
    return df.withColumn(out, duration_seconds(start, end))


def with_weekdays(df: DataFrame, start: str = "started_at", end: str = "ended_at") -> DataFrame:
    """Add the English abbreviated weekday of the start and end times."""
    return df.withColumns(
        {"start_weekday": weekday_abbrev(start), "end_weekday": weekday_abbrev(end)}
    )


def with_calendar_parts(df: DataFrame, ts: str = "started_at") -> DataFrame:
    """Add two-digit day and month and four-digit year strings of a wall-clock time."""
    return df.withColumns(
        {
            "start_day": two_digit(F.dayofmonth(ts)),
            "start_month": two_digit(F.month(ts)),
            "start_year": F.lpad(F.year(ts).cast("string"), 4, "0"),
        }
    )


def with_date(df: DataFrame, ts: str = "started_at", out: str = "start_date") -> DataFrame:
    """Add the calendar date of a wall-clock time."""
    return df.withColumn(out, F.to_date(F.col(ts)))


def with_distance(
    df: DataFrame,
    start_lat: str = "start_lat",
    start_lng: str = "start_lng",
    end_lat: str = "end_lat",
    end_lng: str = "end_lng",
    out: str = "distance_km",
    radius_km: float = EARTH_RADIUS_KM,
) -> DataFrame:
    """Add the great-circle distance between start and end points, in km."""
    return df.withColumn(out, haversine_km(start_lat, start_lng, end_lat, end_lng, radius_km))


def trim_names(df: DataFrame, *cols: str) -> DataFrame:
    """Trim outer white space from name columns and turn empty names into nulls."""
    return df.withColumns({c: clean_name(c) for c in cols})
