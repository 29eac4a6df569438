"""Station-to-station route measures, scores, top-route cuts and reports.

A route is the ordered pair (origin, destination) of trimmed station names; equal ends
make a round trip. Every route measure comes from ONE grouped aggregate over the clean
trips (``route_measures``): trip counts and total seconds per rider type, bike mix of
all riders, and mean distance. Because the reports only project and filter that one
table, the whole route family costs a single shuffle on the route key, with map-side
partial aggregation absorbing hot routes (one partial row per route and map task).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclepulse.operators.filters import different_endpoint, same_endpoint
from cyclepulse.operators.reshape import sort_descending
from cyclepulse.operators.stats import (
    approx_top_quantile,
    column_summary,
    group_stats,
    top_quantile,
)
from cyclepulse.plans.trips import with_route
from cyclepulse.functions.columns import two_digit
from cyclepulse.schema import BIKE_TYPES, RIDER_TYPES, TOP_ROUTE_QUANTILE, WEEKDAYS

ROUTE = ["origin", "destination"]
MIX = list(BIKE_TYPES)
USAGE = ["casual_trips", "member_trips", "casual_duration_s", "member_duration_s"]


def route_measures(clean: DataFrame, *keys: str) -> DataFrame:
    """Every measure of every route in one aggregate, within ``keys`` if there are any.

    Columns: origin, destination, casual_trips, member_trips, casual_duration_s,
    member_duration_s, electric_bike, classic_bike, docked_bike, mean_distance_km
    (null when no trip of the route has a distance). Unused columns are pruned by
    the optimizer, so a query that needs only counts pays only for counts.
    """
    rider, bike, dur = F.col("member_casual"), F.col("rideable_type"), F.col("duration_s")
    aggs = []
    for r in RIDER_TYPES:
        aggs.append(F.count_if(rider == r).cast("long").alias(f"{r}_trips"))
    for r in RIDER_TYPES:
        aggs.append(F.sum(F.when(rider == r, dur).otherwise(F.lit(0.0))).alias(f"{r}_duration_s"))
    for b in BIKE_TYPES:
        aggs.append(F.count_if(bike == b).cast("long").alias(b))
    aggs.append(F.avg("distance_km").alias("mean_distance_km"))
    return with_route(clean).groupBy(*keys, *ROUTE).agg(*aggs)


def _round(df: DataFrame) -> DataFrame:
    return same_endpoint(df, *ROUTE)


def _one_way(df: DataFrame) -> DataFrame:
    return different_endpoint(df, *ROUTE)


def route_usage(measures: DataFrame) -> DataFrame:
    """Trips and total seconds per route, casual riders and members side by side."""
    return measures.select(*ROUTE, *USAGE)


def route_trip_counts(measures: DataFrame) -> DataFrame:
    """Trips per route by rider type."""
    return measures.select(*ROUTE, "casual_trips", "member_trips")


def route_durations(measures: DataFrame) -> DataFrame:
    """Total riding seconds per route by rider type."""
    return measures.select(*ROUTE, "casual_duration_s", "member_duration_s")


def route_usage_long(measures: DataFrame) -> DataFrame:
    """Route usage with one row per route and rider type (both types always present)."""
    per_rider = F.array(
        *[
            F.struct(
                F.lit(r).alias("member_casual"),
                F.col(f"{r}_trips").alias("trips"),
                F.col(f"{r}_duration_s").alias("duration_s"),
            )
            for r in RIDER_TYPES
        ]
    )
    return measures.select(*ROUTE, F.inline(per_rider))


def route_distance(measures: DataFrame) -> DataFrame:
    """Mean great-circle distance of each one-way route that has a known distance."""
    return _one_way(measures).where(F.col("mean_distance_km").isNotNull()).select(
        *ROUTE, "mean_distance_km"
    )


def round_trip_bike_mix(measures: DataFrame) -> DataFrame:
    """Trips by bike type on each round-trip route, all riders together."""
    return _round(measures).select(*ROUTE, *MIX)


def one_way_bike_mix(measures: DataFrame) -> DataFrame:
    """Trips by bike type on each one-way route, all riders together."""
    return _one_way(measures).select(*ROUTE, *MIX)


def route_usage_by_month(clean: DataFrame) -> DataFrame:
    """Trips per route, start month (years pooled) and rider type."""
    rider = F.col("member_casual")
    return (
        with_route(clean)
        .groupBy(*ROUTE, "start_month")
        .agg(
            F.count_if(rider == "casual").cast("long").alias("casual_trips"),
            F.count_if(rider == "member").cast("long").alias("member_trips"),
        )
    )


def route_scores(measures: DataFrame, rider: str = "casual") -> DataFrame:
    """Score every route for a rider type: its trips times its total seconds (double)."""
    trips, secs = f"{rider}_trips", f"{rider}_duration_s"
    return measures.select(
        *ROUTE,
        trips,
        secs,
        (F.col(trips).cast("double") * F.col(secs)).alias("score"),
    )


def _scored(measures: DataFrame, rider: str) -> DataFrame:
    trips, secs = f"{rider}_trips", f"{rider}_duration_s"
    return measures.withColumn("score", F.col(trips).cast("double") * F.col(secs))


def _order(df: DataFrame) -> DataFrame:
    return sort_descending(df, "score", *ROUTE)


def top_routes(
    measures: DataFrame, rider: str = "casual", p: float = TOP_ROUTE_QUANTILE
) -> DataFrame:
    """Routes whose score reaches the quantile ``p`` over all routes, best first.

    The threshold is interpolated over every route (zeros included) and ties stay, so
    more than 1-p of the routes can remain. It is a scalar subquery over the route
    table, evaluated once and shipped to every task; no join, no window.
    """
    return _order(top_quantile(route_scores(measures, rider), "score", p))


def top_round_trips(measures: DataFrame, rider: str = "casual", p: float = TOP_ROUTE_QUANTILE):
    """Round-trip routes among the top routes; the cut is made before the split."""
    return _order(_round(top_quantile(route_scores(measures, rider), "score", p)))


def top_one_ways(measures: DataFrame, rider: str = "casual", p: float = TOP_ROUTE_QUANTILE):
    """One-way routes among the top routes; the cut is made before the split."""
    return _order(_one_way(top_quantile(route_scores(measures, rider), "score", p)))


def route_ranking(usage: DataFrame, p: float = TOP_ROUTE_QUANTILE) -> DataFrame:
    """The top routes of both rider types in one table, from route usage alone.

    Columns: member_casual, origin, destination, route_kind, trips, duration_s, score.
    """
    kind = F.when(F.col("origin") == F.col("destination"), "round_trip").otherwise("one_way")
    casual, member = (
        top_quantile(route_scores(usage, r), "score", p).select(
            F.lit(r).alias("member_casual"), *ROUTE, kind.alias("route_kind"),
            F.col(f"{r}_trips").alias("trips"), F.col(f"{r}_duration_s").alias("duration_s"), "score",
        )
        for r in RIDER_TYPES
    )
    return casual.union(member)


def casual_calendar(clean: DataFrame) -> DataFrame:
    """Casual trips of every route in total, per month of the year and per weekday."""
    casual = F.col("member_casual") == "casual"
    months = [F.count_if(casual & (F.month("started_at") == m)) for m in range(1, 13)]
    weekdays = [F.count_if(casual & (F.col("start_weekday") == d)) for d in WEEKDAYS]
    return with_route(clean).groupBy(*ROUTE).agg(
        F.count_if(casual).alias("casual_trips"),
        F.sum(F.when(casual, F.col("duration_s")).otherwise(F.lit(0.0))).alias("casual_duration_s"),
        F.array(*months).alias("months"),
        F.array(*weekdays).alias("weekdays"),
    )


def campaign_calendar(calendar: DataFrame, p: float = TOP_ROUTE_QUANTILE) -> DataFrame:
    """The busiest month and weekday of casual riders on each top casual route.

    ``calendar`` comes from ``casual_calendar``. Of equally busy months or days the earlier
    one is named; both are null for a route without casual trips.
    """
    used = F.col("casual_trips") > 0
    month, day = (F.array_position(c, F.array_max(c)).cast("int") for c in ("months", "weekdays"))
    weekend = F.element_at("weekdays", 6) + F.element_at("weekdays", 7)
    return top_quantile(_scored(calendar, "casual"), "score", p).select(
        *ROUTE, "casual_trips", "score",
        F.when(used, two_digit(month)).alias("peak_month"),
        F.array_max("months").alias("peak_month_trips"),
        F.when(used, F.element_at(F.array(*map(F.lit, WEEKDAYS)), day)).alias("peak_weekday"),
        F.array_max("weekdays").alias("peak_weekday_trips"),
        F.when(used, weekend / F.col("casual_trips")).alias("weekend_share"),
    )


def approx_top_routes(
    measures: DataFrame, rider: str = "casual", p: float = TOP_ROUTE_QUANTILE, accuracy: int = 10000
) -> DataFrame:
    """As ``top_routes`` with an approximate threshold held in bounded memory."""
    return _order(approx_top_quantile(route_scores(measures, rider), "score", p, accuracy))


def round_trip_report(measures: DataFrame, p: float = TOP_ROUTE_QUANTILE) -> DataFrame:
    """Top casual round-trip routes with the bike mix of all riders on them, best first."""
    return _order(_top_round_trip_mix(measures, p))


def _top_round_trip_mix(measures: DataFrame, p: float) -> DataFrame:
    """The round-trip report in no order; mix and score come from the same route row."""
    top = _round(top_quantile(_scored(measures, "casual"), "score", p))
    return top.select(*ROUTE, "casual_trips", "casual_duration_s", "score", *MIX)


def one_way_report(measures: DataFrame) -> DataFrame:
    """Every one-way route with its bike mix and mean distance (null if unknown)."""
    return _one_way(measures).select(*ROUTE, *MIX, "mean_distance_km")


def one_way_target_report(
    measures: DataFrame, rider: str = "casual", p: float = TOP_ROUTE_QUANTILE
) -> DataFrame:
    """Top one-way routes of a rider type with bike mix and mean distance, best first.

    The cut is made over all routes before the split, as in ``top_one_ways``.
    """
    trips, secs = f"{rider}_trips", f"{rider}_duration_s"
    top = _one_way(top_quantile(_scored(measures, rider), "score", p))
    return _order(top.select(*ROUTE, trips, secs, "score", *MIX, "mean_distance_km"))


def casual_one_way_report(measures: DataFrame, p: float = TOP_ROUTE_QUANTILE) -> DataFrame:
    """Top casual one-way routes with bike mix and mean distance, for conversion targeting."""
    return one_way_target_report(measures, "casual", p)


def member_one_way_report(measures: DataFrame, p: float = TOP_ROUTE_QUANTILE) -> DataFrame:
    """Top member one-way routes with bike mix and mean distance: the commuter corridors."""
    return one_way_target_report(measures, "member", p)


def route_duration_stats(clean: DataFrame) -> DataFrame:
    """Duration statistics per directed route and rider type.

    Columns: origin, destination, member_casual, n, mean, max, min, sd, median (exact).
    Routes with few trips are included; ``n`` says how far to trust the spread and the
    median. The statistics come from the
    value histogram of ``group_stats``: one shuffle on (route, rider, duration) with
    map-side combining, so a hot route is never gathered in one task.
    """
    return group_stats(with_route(clean), [*ROUTE, "member_casual"], "duration_s")


def round_trip_summary(measures: DataFrame, p: float = TOP_ROUTE_QUANTILE) -> DataFrame:
    """Column summary of the round-trip report, each route counted once."""
    return column_summary(_top_round_trip_mix(measures, p))


def one_way_summary(measures: DataFrame) -> DataFrame:
    """Column summary of the one-way report, each route counted once."""
    return column_summary(one_way_report(measures))


def route_reports_union(round_trip: DataFrame, one_way: DataFrame) -> DataFrame:
    """Both reports in one table, tagged by ``report`` and matched by column name."""
    cols = [
        "report", *ROUTE, "casual_trips", "casual_duration_s", "score", *MIX, "mean_distance_km",
    ]
    return (
        round_trip.withColumn("report", F.lit("round_trip"))
        .unionByName(one_way.withColumn("report", F.lit("one_way")), allowMissingColumns=True)
        .select(*cols)
    )


def approx_route_count(clean: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct routes, round-trip routes and one-way routes (HyperLogLog++).

    One global aggregate of mergeable sketches: no shuffle of the route keys at all.
    The default relative standard deviation of 2% keeps an estimate within 5% of the
    exact count with about 99% probability (2.5 standard deviations); small counts
    are counted almost exactly by the sketch's linear-counting range.
    """
    routes = with_route(clean)
    key = F.struct("origin", "destination")
    same = F.col("origin") == F.col("destination")
    return routes.agg(
        F.approx_count_distinct(key, rsd).cast("long").alias("n_routes"),
        F.approx_count_distinct(F.when(same, key), rsd).cast("long").alias("n_round_trip_routes"),
        F.approx_count_distinct(F.when(~same, key), rsd).cast("long").alias("n_one_way_routes"),
    )
