"""Scalar column expressions for trip records.

All of them are built-in Spark expressions, so they run inside whole-stage codegen and
never ship a row to Python. None of them passes through the session time zone: trip
times are zone-less wall-clock values (``timestamp_ntz``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cyclepulse.schema import EARTH_RADIUS_KM


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def duration_seconds(start, end) -> Column:
    """Signed seconds from ``start`` to ``end``, fraction kept; null if either is null.

    The difference of two ``timestamp_ntz`` values is a day-time interval; casting it to
    a decimal gives exact seconds with microseconds, independent of daylight saving.
    """
    return (_col(end) - _col(start)).cast("decimal(24,6)").cast("double")


def weekday_abbrev(ts) -> Column:
    """English three-letter weekday (``Mon`` ... ``Sun``) of a wall-clock time."""
    return F.dayname(_col(ts))


def two_digit(value) -> Column:
    """An integer rendered as a zero-padded two-digit string, e.g. ``06``."""
    return F.lpad(_col(value).cast("string"), 2, "0")


# The white-space characters trimmed from names: space, tab, line feed, vertical tab,
# form feed and carriage return (the class \s of Java regular expressions).
NAME_WHITESPACE = " \t\n\x0b\f\r"


def clean_name(name) -> Column:
    """Station name trimmed of outer white space; empty names become null.

    ``btrim`` strips a character set from both ends without a regular expression,
    which keeps the trim a plain string scan inside whole-stage code generation.
    """
    trimmed = F.btrim(_col(name), F.lit(NAME_WHITESPACE))
    return F.nullif(trimmed, F.lit(""))


def _valid_coordinate(lat: Column, lng: Column) -> Column:
    return (
        lat.isNotNull()
        & lng.isNotNull()
        & ~F.isnan(lat)
        & ~F.isnan(lng)
        & (F.abs(lat) <= 90)
        & (F.abs(lng) <= 360)
    )


def haversine_km(lat1, lng1, lat2, lng2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km between two points given in degrees.

    ``h = sin²(Δlat/2) + cos(lat1)·cos(lat2)·sin²(Δlng/2)``, capped at 1 against rounding,
    and ``d = 2·R·asin(√h)``. Null when a coordinate is null or NaN, a latitude lies
    beyond ±90° or a longitude beyond ±360°.
    """
    la1, lo1, la2, lo2 = (_col(c) for c in (lat1, lng1, lat2, lng2))
    p1, p2 = F.radians(la1), F.radians(la2)
    dlat = F.radians(la2 - la1)
    dlng = F.radians(lo2 - lo1)
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlng / 2), 2)
    h = F.when(h > 1, F.lit(1.0)).otherwise(h)
    dist = F.lit(2.0 * radius_km) * F.asin(F.sqrt(h))
    return F.when(_valid_coordinate(la1, lo1) & _valid_coordinate(la2, lo2), dist)
