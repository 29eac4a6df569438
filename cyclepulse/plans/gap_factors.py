"""Why casual trips last longer: the choice of trips, or the riders on like trips.

Casual riders take other bikes on other days and routes than members. Comparing both only within
groups of like trips, weighted as casual riders choose them, leaves the part of the gap in mean
duration that this choice does not explain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The columns that put trips into groups, by factor.
FACTORS = {
    "bike": ["rideable_type"],
    "weekday": ["start_weekday"],
    "month": ["start_month"],
    "hour": ["start_hour"],
    "route": ["start_station_name", "end_station_name"],
}
FACTORS["all"] = [column for columns in FACTORS.values() for column in columns]


def duration_gap_factors(clean: DataFrame) -> DataFrame:
    """One row per factor with the gap in mean duration, split into its two parts.

    All factors share one scan and one shuffle, to which each task sends a group at most once.
    Groups without trips of both rider types have nothing to compare and are left out.
    """
    columns = FACTORS["all"]
    casual, member = (F.col("member_casual") == rider for rider in ("casual", "member"))
    grouped = (
        clean.withColumn("start_hour", F.hour("started_at"))
        .groupingSets([[F.col(c) for c in own] for own in FACTORS.values()], *columns)
        .agg(
            F.grouping_id(*columns).alias("set"),
            F.count_if(casual).alias("casual_trips"),
            F.count_if(member).alias("member_trips"),
            F.sum(F.when(casual, F.col("duration_s"))).alias("casual_s"),
            F.sum(F.when(member, F.col("duration_s"))).alias("member_s"),
        )
    )
    # Spark numbers a set by the columns that it leaves out, the first column as the highest bit.
    sets = {name: int("".join(str(int(c not in own)) for c in columns), 2) for name, own in FACTORS.items()}
    named = F.col("start_station_name").isNotNull() & F.col("end_station_name").isNotNull()
    by_route = F.col("set").isin(sets["route"], sets["all"])
    like_gap = F.col("casual_s") - F.col("casual_trips") * (F.col("member_s") / F.col("member_trips"))
    compared = (
        grouped.where("casual_trips > 0 and member_trips > 0")
        .where(~by_route | named)
        .groupBy("set")
        .agg(
            *[F.sum(c).alias(c) for c in ("casual_trips", "member_trips", "casual_s", "member_s")],
            F.sum(like_gap).alias("like_s"),
        )
    )
    every = F.array(*[F.struct(F.lit(name).alias("factor"), F.lit(number).cast("long").alias("set")) for name, number in sets.items()])
    means = (
        clean.sparkSession.range(1).select(F.inline(every))
        .join(compared, "set", "left")
        .select(
            "factor",
            *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("casual_trips", "member_trips")],
            (F.col("casual_s") / F.col("casual_trips")).alias("casual_mean_s"),
            (F.col("member_s") / F.col("member_trips")).alias("member_mean_s"),
            (F.col("like_s") / F.col("casual_trips")).alias("like_gap_s"),
        )
    )
    return means.withColumn("choice_gap_s", F.col("casual_mean_s") - F.col("member_mean_s") - F.col("like_gap_s"))
