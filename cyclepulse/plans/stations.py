"""Stations as the trips describe them: a directory, and the station nearest to a position.

Every trip has two visits, its start and its end, each with a station name, a station id
and a position.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cyclepulse.functions.columns import clean_name, haversine_km
from cyclepulse.operators.stats import exact_quantiles

# Cells of the search grid have sides of 2 to the power of minus 1 up to this, on a sphere of radius 1.
FINEST_CELL = 18


def visits(trips: DataFrame) -> DataFrame:
    """Both visits of every trip: name, station_id, lat, lng, and 1 in ``starts`` or ``ends``."""
    sides = [
        F.struct(
            F.col(f"{side}_station_name").alias("name"),
            F.col(f"{side}_station_id").alias("station_id"),
            F.col(f"{side}_lat").alias("lat"),
            F.col(f"{side}_lng").alias("lng"),
            F.lit(int(side == "start")).alias("starts"),
            F.lit(int(side == "end")).alias("ends"),
        )
        for side in ("start", "end")
    ]
    return trips.select(F.inline(F.array(*sides)))


@F.pandas_udf(StringType())
def composed(names: pd.Series) -> pd.Series:
    """Names in composed Unicode form (NFC), which Spark has no function for."""
    return names.map(lambda name: unicodedata.normalize("NFC", name), na_action="ignore")


def station_directory(trips: DataFrame) -> DataFrame:
    """One row per station: spellings, most frequent id, median position and traffic.

    Spellings of a name that differ in outer white space or Unicode form are one station.
    Python only sees each distinct pair of name and id once.
    """
    every = visits(trips).where(clean_name("name").isNotNull())
    traffic = (
        every.groupBy("name", "station_id")
        .agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends"))
        .withColumn("station", clean_name(composed("name")))
        .checkpoint()
    )
    totals = traffic.groupBy("station").agg(
        F.count_distinct("name").alias("n_spellings"), F.sum("starts").alias("starts"), F.sum("ends").alias("ends")
    )
    ids = (
        traffic.where("station_id is not null")
        .groupBy("station", "station_id")
        .agg(F.sum(-F.col("starts") - F.col("ends")).alias("rank"))
        .groupBy("station")
        .agg(F.min(F.struct("rank", "station_id")).alias("first"), F.count("*").alias("n_station_ids"))
    )
    axes = F.array(*[F.struct(F.lit(axis).alias("axis"), F.col(axis).alias("degrees")) for axis in ("lat", "lng")])
    places = every.join(traffic.select("name", "station").distinct(), "name").select("station", F.inline(axes))
    medians = (
        exact_quantiles(places, ["station", "axis"], "degrees", [0.5])
        .groupBy("station")
        .agg(*[F.max(F.when(F.col("axis") == axis, F.col("quantile"))).alias(axis) for axis in ("lat", "lng")])
    )
    return (
        totals.join(ids, "station", "left")
        .join(medians, "station", "left")
        .select(
            "station", "n_spellings", F.col("first.station_id").alias("station_id"),
            F.coalesce("n_station_ids", F.lit(0).cast("long")).alias("n_station_ids"), "lat", "lng", "starts", "ends",
        )
    )


def _on_earth(places: DataFrame) -> DataFrame:
    """Rows with a usable position, as a point (x, y, z) on a sphere of radius 1."""
    lat, lng = F.radians("lat"), F.radians("lng")
    return places.where("abs(lat) <= 90 and abs(lng) <= 360").withColumns(
        {"x": F.cos(lat) * F.cos(lng), "y": F.cos(lat) * F.sin(lng), "z": F.sin(lat)}
    )


def _cell(level: Column, axis: str) -> Column:
    return F.floor(F.col(axis) * F.pow(F.lit(2.0), level)).alias(f"c{axis}")


def nearest_station(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """The station nearest to every position where a trip starts or ends off a station.

    Straight distances through the sphere order points as distances along it do, so the
    search runs on a grid of cubes. If a position's own cube holds a station, the nearest
    one is less than two sides away: it lies in the 27 cubes of twice that side around the
    position. Positions are compared with the stations of those cubes only.
    """
    levels = F.explode(F.sequence(F.lit(-1), F.lit(FINEST_CELL))).alias("level")
    cells = ["level", "cx", "cy", "cz"]
    own = [_cell(F.col("level"), axis) for axis in "xyz"]
    off = (
        visits(trips)
        .where(clean_name("name").isNull())
        .groupBy("lat", "lng")
        .agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends"))
    )
    positions = _on_earth(off).checkpoint()
    gridded = _on_earth(stations.select("station", "lat", "lng")).select("*", levels).select(
        "station", F.col("lat").alias("station_lat"), F.col("lng").alias("station_lng"), "level", *own
    ).checkpoint()
    deepest = (
        positions.select("lat", "lng", "x", "y", "z", levels)
        .select("lat", "lng", "level", *own)
        .join(gridded.select(cells).distinct(), cells, "left_semi")
        .groupBy("lat", "lng")
        .agg(F.greatest(F.max("level") - 1, F.lit(-1)).alias("level"))
    )
    around = positions.join(deepest, ["lat", "lng"], "left").withColumn("level", F.coalesce("level", F.lit(-1)))
    for axis in "xyz":
        near = F.sequence(F.lit(-1).cast("long"), F.lit(1).cast("long"))
        around = around.withColumn("step", F.explode(near)).withColumn(
            f"c{axis}", F.floor(F.col(axis) * F.pow(F.lit(2.0), F.col("level"))) + F.col("step")
        )
    distance = haversine_km("lat", "lng", "station_lat", "station_lng")
    return (
        around.join(gridded, cells)
        .groupBy("lat", "lng")
        .agg(F.first("starts").alias("starts"), F.first("ends").alias("ends"), F.min(F.struct(distance.alias("km"), "station")).alias("best"))
        .select("lat", "lng", "starts", "ends", F.col("best.station").alias("station"), F.col("best.km").alias("distance_km"))
    )
