"""Areas of stations that trips rarely leave.

A division is good if more trips stay inside its areas than would by chance (modularity).
Everything works on the table of station pairs, which trips reach only through one aggregate.

Two kinds of turns improve the division. First single stations move to the neighbouring area
that gains most, half of them per turn, so that two neighbours seldom swap places for ever. Then
areas merge in pairs, wherever each is the other's best partner, until no union gains anything.
All ties are broken by name, so every run gives the same areas.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cyclepulse.plans.trips import with_route
from cyclepulse.sources.checkpoint import written

MOVES = 8
# Gains below this share of all trips are rounding.
LEAST_GAIN = 1e-12
_JOB = "station_areas"


def station_links(clean: DataFrame) -> DataFrame:
    """Both directions of every pair of different stations with the trips between them, and each
    station's round trips as a pair with itself, counted once."""
    routes = with_route(clean).groupBy("origin", "destination").agg(F.count("*").alias("n"))
    ends = F.array(
        F.struct(F.col("origin").alias("a"), F.col("destination").alias("b")),
        F.struct(F.col("destination").alias("a"), F.col("origin").alias("b")),
    )
    both = routes.select(F.inline(F.when(F.col("origin") == F.col("destination"), F.slice(ends, 1, 1)).otherwise(ends)), "n")
    return both.groupBy("a", "b").agg(F.sum("n").alias("n"))


def _gain(shared: Column, one: Column, other: Column, ends: int) -> Column:
    """What a union adds to the quality: trips shared beyond those expected from the trip ends on both sides."""
    return shared / F.lit(float(ends)) - one / F.lit(float(ends)) * (other / F.lit(float(ends)))


def _moved(areas: DataFrame, links: DataFrame, ends: int, turn: int) -> DataFrame:
    """Half of the stations moved to the area they gain most from."""
    sizes = areas.groupBy("area").agg(F.sum("ends").alias("size"))
    near = (
        links.where("a <> b")
        .join(areas.select(F.col("station").alias("b"), "area"), "b")
        .groupBy(F.col("a").alias("station"), "area")
        .agg(F.sum("n").alias("shared"))
    )
    home = areas.select("station", "area", F.lit(0).cast("long").alias("shared"))
    choices = (
        near.unionByName(home)
        .groupBy("station", "area")
        .agg(F.sum("shared").alias("shared"))
        .join(areas.select("station", F.col("area").alias("own"), "ends"), "station")
        .join(sizes, "area")
    )
    others = F.col("size") - F.when(F.col("area") == F.col("own"), F.col("ends")).otherwise(0)
    gain = _gain(F.col("shared"), F.col("ends"), others, ends)
    best = (
        choices.withColumn("gain", gain)
        .groupBy("station", "own", "ends")
        .agg(
            F.min(F.struct((-F.col("gain")).alias("loss"), "area")).alias("best"),
            F.max(F.when(F.col("area") == F.col("own"), F.col("gain"))).alias("stay"),
        )
    )
    moves = (-F.col("best.loss") > F.col("stay") + LEAST_GAIN) & (F.pmod(F.xxhash64("station", F.lit(turn)), F.lit(2)) == 0)
    return best.select("station", F.when(moves, F.col("best.area")).otherwise(F.col("own")).alias("area"), "ends")


def _unions(areas: DataFrame, links: DataFrame, ends: int) -> DataFrame:
    """Pairs of areas that are each other's best partner: ``area`` and the smaller ``into``."""
    sizes = areas.groupBy("area").agg(F.sum("ends").alias("size"))
    side = lambda name: areas.select(F.col("station").alias(name), F.col("area").alias(f"area_{name}"))
    between = (
        links.join(side("a"), "a").join(side("b"), "b").where("area_a <> area_b")
        .groupBy("area_a", "area_b").agg(F.sum("n").alias("shared"))
    )
    for name in ("a", "b"):
        between = between.join(sizes.select(F.col("area").alias(f"area_{name}"), F.col("size").alias(f"size_{name}")), f"area_{name}")
    # Twice a pair's gain, as both of its directions add to the quality; the order of sides must not matter.
    gain = _gain(F.col("shared"), F.least("size_a", "size_b"), F.greatest("size_a", "size_b"), ends)
    pair = F.struct(
        (-gain).alias("loss"), F.least("area_a", "area_b").alias("into"), F.greatest("area_a", "area_b").alias("area")
    )
    best = between.where(gain > LEAST_GAIN).groupBy("area_a").agg(F.min(pair).alias("pair"))
    return best.groupBy("pair").agg(F.count("*").alias("sides")).where("sides = 2").select("pair.area", "pair.into")


def station_areas(clean: DataFrame, moves: int = MOVES) -> DataFrame:
    """Every station with its area, its trips and those of them that stay in the area.

    An area is called after its smallest station name. A round trip counts once.
    """
    links = written(station_links(clean), _JOB)
    round_trip = F.col("a") == F.col("b")
    stations = links.groupBy(F.col("a").alias("station")).agg(
        F.sum(F.when(round_trip, 2 * F.col("n")).otherwise(F.col("n"))).alias("ends"), F.sum("n").alias("trips")
    )
    areas = written(stations.select("station", F.col("station").alias("area"), "ends"), _JOB)
    ends = areas.agg(F.sum("ends")).first()[0] or 1
    for turn in range(moves):
        areas = written(_moved(areas, links, ends, turn), _JOB)
    while True:
        unions = written(_unions(areas, links, ends), _JOB)
        if unions.isEmpty():
            break
        areas = written(areas.join(unions, "area", "left").select("station", F.coalesce("into", "area").alias("area"), "ends"), _JOB)
    names = areas.groupBy("area").agg(F.min("station").alias("name"))
    named = areas.join(names, "area").select("station", F.col("name").alias("area"))
    inside = (
        links.join(named.select(F.col("station").alias("a"), F.col("area").alias("one")), "a")
        .join(named.select(F.col("station").alias("b"), F.col("area").alias("two")), "b")
        .where("one = two")
        .groupBy(F.col("a").alias("station"))
        .agg(F.sum("n").alias("inside_trips"))
    )
    return (
        named.join(stations, "station")
        .join(inside, "station", "left")
        .select("station", "area", "trips", F.coalesce("inside_trips", F.lit(0)).alias("inside_trips"))
    )
