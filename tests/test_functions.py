"""Scalar cases of the column functions and small operators."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from cyclepulse.functions.columns import clean_name, duration_seconds, haversine_km, weekday_abbrev
from cyclepulse.operators.reshape import sort_by_levels
from cyclepulse.operators.stats import exact_quantiles, top_quantile


@pytest.mark.parametrize(
    "a,b,km",
    [
        ((0.0, 0.0), (0.0, 1.0), 111.3195),
        ((60.0, 0.0), (60.0, 1.0), 55.6592),
        ((0.0, 179.5), (0.0, -179.5), 111.3195),
        ((0.0, 0.0), (0.0, 180.0), 20037.5083),
    ],
)
def test_haversine(spark, a, b, km):
    df = spark.createDataFrame([(a[0], a[1], b[0], b[1])], "la1 double, lo1 double, la2 double, lo2 double")
    got = df.select(haversine_km("la1", "lo1", "la2", "lo2").alias("d")).first().d
    assert got == pytest.approx(km, abs=1e-4)


@pytest.mark.parametrize(
    "row",
    [(None, 0.0, 0.0, 1.0), (float("nan"), 0.0, 0.0, 1.0), (91.0, 0.0, 0.0, 1.0), (0.0, 361.0, 0.0, 1.0)],
)
def test_haversine_null_for_bad_coordinates(spark, row):
    df = spark.createDataFrame([row], "la1 double, lo1 double, la2 double, lo2 double")
    assert df.select(haversine_km("la1", "lo1", "la2", "lo2").alias("d")).first().d is None


@pytest.mark.parametrize("zone", ["UTC", "America/Chicago", "Pacific/Apia"])
def test_duration_and_weekday_ignore_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = [
            (datetime(2024, 3, 10, 1, 50), datetime(2024, 3, 10, 3, 10)),
            (datetime(2024, 3, 10, 2, 30), datetime(2024, 3, 10, 3, 30)),
            (datetime(2011, 12, 30, 12, 0), datetime(2011, 12, 30, 12, 0, 0, 0)),
            (datetime(2024, 1, 1, 0, 0, 1), datetime(2024, 1, 1, 0, 0, 0, 500000)),
        ]
        df = spark.createDataFrame(rows, "s timestamp_ntz, e timestamp_ntz")
        got = df.select(
            duration_seconds("s", "e").alias("d"), weekday_abbrev("s").alias("w"),
            F.dayofmonth("s").alias("day"),
        ).collect()
        assert [r.d for r in got] == [4800.0, 3600.0, 0.0, -0.5]
        assert (got[2].w, got[2].day) == ("Fri", 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_clean_name(spark):
    df = spark.createDataFrame([("  A b ",), ("",), ("   ",), (None,), ("x",)], "n string")
    assert [r.c for r in df.select(clean_name("n").alias("c")).collect()] == ["A b", None, None, None, "x"]


def test_clean_name_matches_regex_trim(spark):
    import re

    # Made-up names with every trimmed character, inner runs and a no-break space.
    names = ["\t\nA  b\r", "\x0b\fC\x0b", " \u00a0D\u00a0 ", "E\n\nF", "\r\n", "Ü ber "]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r.c for r in df.select(clean_name("n").alias("c")).collect()]
    expect = [re.sub(r"^[ \t\n\x0b\f\r]+|[ \t\n\x0b\f\r]+$", "", n) or None for n in names]
    assert got == expect


def test_quantile_interpolates(spark):
    df = spark.createDataFrame([("g", 1.0), ("g", 2.0), ("g", 3.0), ("g", 10.0)], "k string, x double")
    q = {r.p: r.quantile for r in exact_quantiles(df, ["k"], "x", [0.8, 0.5]).collect()}
    assert q[0.8] == pytest.approx(5.8) and q[0.5] == 2.5


def test_top_quantile_keeps_ties(spark):
    df = spark.createDataFrame([(0.0,)] * 9 + [(5.0,)], "x double")
    assert top_quantile(df, "x", 0.8).count() == 10


def test_sort_by_levels_puts_unknown_last(spark):
    df = spark.createDataFrame([("Sun",), ("Xyz",), ("Mon",)], "d string")
    got = [r.d for r in sort_by_levels(df, "d", ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]).collect()]
    assert got == ["Mon", "Sun", "Xyz"]
