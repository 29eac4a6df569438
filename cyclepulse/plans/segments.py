"""Rider-segment statistics over clean trips.

Each statistic is a single grouped aggregate with map-side partial aggregation, so the
shuffle carries one partial row per group and map task, whatever the skew of the
groups. Medians are exact (interpolated, as the mean of the two middle values for an
even count); the ``approx_*`` variants trade them for bounded memory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cyclepulse.operators.reshape import level_position, sort_by_levels
from cyclepulse.operators.stats import approx_quantile_columns, exact_quantiles, group_stats
from cyclepulse.schema import BIKE_CHART_ORDER, DEFAULT_QUANTILES, RIDER_TYPES, WEEKDAYS

STAT_COLUMNS = ["n", "mean", "max", "min", "sd", "median"]


def duration_by_rider(clean: DataFrame) -> DataFrame:
    """Duration statistics per rider type."""
    return group_stats(clean, ["member_casual"], "duration_s")


def duration_by_weekday(clean: DataFrame) -> DataFrame:
    """Duration statistics per start weekday and rider type, Monday first."""
    stats = group_stats(clean, ["start_weekday", "member_casual"], "duration_s")
    return sort_by_levels(stats, "start_weekday", WEEKDAYS, "member_casual")


def duration_by_bike(clean: DataFrame) -> DataFrame:
    """Duration statistics per bike type and rider type."""
    return group_stats(clean, ["rideable_type", "member_casual"], "duration_s")


def distance_by_bike(clean: DataFrame) -> DataFrame:
    """Distance statistics per bike and rider type over trips with a known distance."""
    return group_stats(clean, ["rideable_type", "member_casual"], "distance_km")


def duration_by_month(clean: DataFrame) -> DataFrame:
    """Duration statistics per start month (years pooled) and rider type."""
    return group_stats(clean, ["start_month", "member_casual"], "duration_s")


def duration_by_year_month(clean: DataFrame) -> DataFrame:
    """Duration statistics per calendar month, years kept apart, and rider type."""
    return group_stats(clean, ["start_year", "start_month", "member_casual"], "duration_s")


def weekend_duration_by_rider(clean: DataFrame) -> DataFrame:
    """Duration statistics per day kind (weekend or weekday) and rider type."""
    kind = F.when(F.dayofweek("started_at").isin(1, 7), "weekend").otherwise("weekday")
    return group_stats(clean.withColumn("day_kind", kind), ["day_kind", "member_casual"], "duration_s")


def daily_trips_by_rider(clean: DataFrame) -> DataFrame:
    """Trips and mean duration per start date and rider type."""
    return clean.groupBy("start_date", "member_casual").agg(
        F.count(F.lit(1)).alias("n"), F.avg("duration_s").alias("mean_duration_s")
    )


def duration_quantiles(
    clean: DataFrame, probabilities: Sequence[float] = tuple(DEFAULT_QUANTILES)
) -> DataFrame:
    """Exact interpolated duration quantiles per rider type, one row per (rider, p)."""
    return exact_quantiles(clean, ["member_casual"], "duration_s", probabilities)


def round_trip_share_by_rider(clean: DataFrame) -> DataFrame:
    """Share of named trips that end where they started, per rider type."""
    s, e = F.col("start_station_name"), F.col("end_station_name")
    named = s.isNotNull() & e.isNotNull()
    agg = clean.groupBy("member_casual").agg(
        F.count_if(named).cast("long").alias("n_named"),
        F.count_if(named & (s == e)).cast("long").alias("n_round"),
    )
    return agg.withColumn(
        "round_share",
        F.when(F.col("n_named") > 0, F.col("n_round") / F.col("n_named")),
    )


def station_departures(clean: DataFrame) -> DataFrame:
    """Trips starting at each named station, by rider type and in total."""
    rider = F.col("member_casual")
    return (
        clean.where(F.col("start_station_name").isNotNull())
        .groupBy(F.col("start_station_name").alias("origin"))
        .agg(
            F.count_if(rider == "casual").cast("long").alias("casual_trips"),
            F.count_if(rider == "member").cast("long").alias("member_trips"),
        )
        .withColumn("total_trips", F.col("casual_trips") + F.col("member_trips"))
    )


def station_arrivals(clean: DataFrame) -> DataFrame:
    """Trips ending at each named station, by rider type and in total."""
    rider = F.col("member_casual")
    return (
        clean.where(F.col("end_station_name").isNotNull())
        .groupBy(F.col("end_station_name").alias("destination"))
        .agg(
            F.count_if(rider == "casual").cast("long").alias("casual_trips"),
            F.count_if(rider == "member").cast("long").alias("member_trips"),
        )
        .withColumn("total_trips", F.col("casual_trips") + F.col("member_trips"))
    )


def station_daily_balance(clean: DataFrame) -> DataFrame:
    """Departures, arrivals and net flow (departures - arrivals) per station and day.

    Each trip contributes a departure on its start date at its start station and an
    arrival on its end date at its end station; one aggregate over both events. A
    station that loses bikes day after day needs trucks to refill it.
    """
    events = clean.select(
        F.inline(
            F.array(
                F.struct(
                    F.col("start_station_name").alias("station"),
                    F.col("start_date").alias("date"),
                    F.lit(1).alias("dep"),
                    F.lit(0).alias("arr"),
                ),
                F.struct(
                    F.col("end_station_name").alias("station"),
                    F.to_date("ended_at").alias("date"),
                    F.lit(0).alias("dep"),
                    F.lit(1).alias("arr"),
                ),
            )
        )
    ).where(F.col("station").isNotNull())
    return (
        events.groupBy("station", "date")
        .agg(F.sum("dep").cast("long").alias("departures"), F.sum("arr").cast("long").alias("arrivals"))
        .withColumn("net_departures", F.col("departures") - F.col("arrivals"))
    )


def hourly_profile_by_rider(clean: DataFrame) -> DataFrame:
    """Trips and mean duration per start hour of day (0-23), day kind and rider type:
    the commuter peaks of members against the midday weekend use of casual riders."""
    kind = F.when(F.dayofweek("started_at").isin(1, 7), "weekend").otherwise("weekday")
    return (
        clean.withColumns({"start_hour": F.hour("started_at"), "day_kind": kind})
        .groupBy("start_hour", "day_kind", "member_casual")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("duration_s").alias("mean_duration_s"))
    )


def approx_duration_by_rider(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact count and mean, approximate quartiles of duration per rider type."""
    return clean.where(F.col("duration_s").isNotNull()).groupBy("member_casual").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("duration_s").alias("mean_duration_s"),
        *approx_quantile_columns(
            "duration_s", [0.25, 0.5, 0.75], ["approx_q1", "approx_median", "approx_q3"], accuracy
        ),
    )


def approx_distance_by_bike(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact count and mean, approximate median of distance per bike and rider type."""
    return (
        clean.where(F.col("distance_km").isNotNull())
        .groupBy("rideable_type", "member_casual")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg("distance_km").alias("mean_distance_km"),
            *approx_quantile_columns("distance_km", [0.5], ["approx_median"], accuracy),
        )
    )


def casual_longer_odds(clean: DataFrame) -> DataFrame:
    """How often a casual trip outlasts a member trip, per bike type and over all bikes.

    Of all pairs of a casual and a member trip, the share in which the casual one is
    longer, equal durations counting one half; null without trips of both rider types.
    No pairs are formed: each duration needs only the number of shorter member trips,
    which comes from running counts per minute and then within the minute.
    """
    rider = F.col("member_casual")
    counts = [F.count_if(rider == r).alias(r) for r in RIDER_TYPES]
    durations = (
        clean.groupBy("rideable_type", "duration_s")
        .agg(*counts)
        .select(F.explode(F.array("rideable_type", F.lit("all_bikes"))).alias("rideable_type"), "duration_s", *RIDER_TYPES)
        .groupBy("rideable_type", "duration_s", F.floor(F.col("duration_s") / 60).alias("minute"))
        .agg(*[F.sum(r).alias(r) for r in RIDER_TYPES])
        .checkpoint()
    )
    up_to = (Window.unboundedPreceding, Window.currentRow)
    minutes = durations.groupBy("rideable_type", "minute").agg(F.sum("member").alias("in_minute"))
    by_minute = Window.partitionBy("rideable_type").orderBy("minute").rowsBetween(*up_to)
    before = minutes.select("rideable_type", "minute", (F.sum("in_minute").over(by_minute) - F.col("in_minute")).alias("before"))
    by_duration = Window.partitionBy("rideable_type", "minute").orderBy("duration_s").rowsBetween(*up_to)
    shorter = F.col("before") + F.sum("member").over(by_duration) - F.col("member") / 2
    casual, member = F.sum("casual"), F.sum("member")
    return (
        durations.join(before, ["rideable_type", "minute"])
        .withColumn("won", F.col("casual") * shorter)
        .groupBy("rideable_type")
        .agg(
            casual.alias("casual_trips"), member.alias("member_trips"),
            F.when((casual > 0) & (member > 0), F.sum("won") / casual / member).alias("casual_longer"),
        )
    )


def segment_charts(clean: DataFrame) -> DataFrame:
    """The tables behind the six rider-segment bar charts, as one long table.

    One aggregate over (weekday, bike, month, rider) has at most 7·3·12·2 groups. Each of
    them becomes one row per chart, and a second aggregate adds those up, so the trips
    are scanned and shuffled once.
    """
    has_d = F.col("distance_km").isNotNull()
    cube = clean.groupBy("start_weekday", "rideable_type", "start_month", "member_casual").agg(
        F.count(F.lit(1)).cast("double").alias("n"),
        F.sum("duration_s").alias("dur"),
        F.count_if(has_d).cast("double").alias("n_d"),
        F.sum(F.when(has_d, F.col("distance_km"))).alias("dist"),
    )
    weekday = ("start_weekday", level_position("start_weekday", WEEKDAYS))
    bike = ("rideable_type", level_position("rideable_type", BIKE_CHART_ORDER))
    month = ("start_month", F.col("start_month").cast("int"))
    charts = [
        ("mean_duration_by_weekday", weekday, F.col("dur"), F.col("n")),
        ("trips_by_weekday", weekday, F.col("n"), None),
        ("trips_by_bike", bike, F.col("n"), None),
        ("mean_distance_by_bike", bike, F.col("dist"), F.col("n_d")),
        ("trips_by_month", month, F.col("n"), None),
        ("mean_duration_by_month", month, F.col("dur"), F.col("n")),
    ]
    rows = [
        F.struct(
            F.lit(name).alias("chart"),
            F.col(category).alias("category"),
            order.cast("int").alias("category_order"),
            total.alias("total"),
            (F.lit(0.0) if weight is None else weight).alias("weight"),
            F.lit(weight is not None).alias("is_mean"),
        )
        for name, (category, order), total, weight in charts
    ]
    total, weight = F.sum("total"), F.sum("weight")
    return (
        cube.select(F.col("member_casual").alias("series"), F.inline(F.array(*rows)))
        .groupBy("chart", "category", "category_order", "series")
        .agg(F.when(F.first("is_mean"), F.when(weight > 0, total / weight)).otherwise(total).alias("value"))
        .where("chart <> 'mean_distance_by_bike' or value is not null")
    )
