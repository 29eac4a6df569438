"""Round tours through three stations along routes that casual riders use.

A tour is as popular as its least used leg. The search starts with the busiest legs and admits
weaker ones step by step: an origin with a tour among the legs of a step has its best one there,
and takes no part in later steps. So busy stations are settled while few legs are in play, and
their many weak legs are never paired.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclepulse.plans.trips import with_route
from cyclepulse.sources.checkpoint import written

# Each step admits legs with a fourth of the trips that the step before asked for.
STEP = 4
_JOB = "casual_round_tours"


def casual_legs(clean: DataFrame) -> DataFrame:
    """Directed routes between different stations with the casual trips on them."""
    return (
        with_route(clean.where("member_casual = 'casual'"))
        .where("origin <> destination")
        .groupBy("origin", "destination")
        .agg(
            F.count("*").alias("trips"),
            F.count_if(F.col("rideable_type") == "docked_bike").alias("docked_trips"),
            F.avg("duration_s").alias("ride_s"),
            F.avg("distance_km").alias("km"),
        )
    )


def _best_tours(first_legs: DataFrame, legs: DataFrame) -> DataFrame:
    """The best tour of every origin of ``first_legs``, its other two legs taken from ``legs``."""

    def leg(rows: DataFrame, name: str, start: str, end: str) -> DataFrame:
        measures = F.struct("trips", "docked_trips", "ride_s", "km").alias(name)
        return rows.select(F.col("origin").alias(start), F.col("destination").alias(end), measures)

    def total(measure: str):
        return F.col(f"one.{measure}") + F.col(f"two.{measure}") + F.col(f"three.{measure}")

    tours = (
        leg(first_legs, "one", "origin", "stop_2")
        .join(leg(legs, "three", "stop_3", "origin"), "origin")
        .join(leg(legs, "two", "stop_2", "stop_3"), ["stop_2", "stop_3"])
    )
    rank = F.struct(
        (-F.least("one.trips", "two.trips", "three.trips")).alias("weakest"), (-total("trips")).alias("total"), "stop_2", "stop_3",
        total("docked_trips").alias("docked_trips"), total("ride_s").alias("ride_s"), total("km").alias("tour_km"),
    )
    return tours.groupBy("origin").agg(F.min(rank).alias("best")).select(
        "origin", "best.stop_2", "best.stop_3", (-F.col("best.weakest")).alias("weakest_leg_trips"),
        (-F.col("best.total")).alias("total_trips"), "best.docked_trips", "best.ride_s", "best.tour_km",
    )


def casual_round_tours(clean: DataFrame) -> DataFrame:
    """Every origin's best tour over two other stations and back; ties go to the smaller names."""
    legs = written(casual_legs(clean), _JOB)
    least = legs.agg(F.max("trips")).first()[0] or 1
    found = None
    while found is None or least > 1:
        least = max(least // STEP, 1)
        strong = legs.where(F.col("trips") >= least)
        unsettled = strong if found is None else strong.join(found.select("origin"), "origin", "left_anti")
        tours = written(_best_tours(unsettled, strong), _JOB)
        found = tours if found is None else found.unionByName(tours)
    return found
