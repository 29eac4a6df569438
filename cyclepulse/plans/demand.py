"""Demand over time: bikes in use at once, and a forecast of daily trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cyclepulse.functions.columns import duration_seconds
from cyclepulse.schema import RIDER_TYPES, TRIP_COLUMNS

# Days of a forecast, of its test, and of the recent past that sets its level.
HORIZON_DAYS = 28
# Days of the past that set how the days of a week differ.
HISTORY_DAYS = 364


def distinct_outings(trips: DataFrame) -> DataFrame:
    """Start, end and rider type of every trip that takes time; exact repeats of a row are one trip.

    Trips with the same times and rider type are told apart by a 128-bit fingerprint of their
    other columns, so that only it is shuffled and not the station names, ids and positions.
    """
    kept = ["started_at", "ended_at", "member_casual"]
    others = [c for c in TRIP_COLUMNS if c not in kept]
    # A hash skips nulls; which columns are null tells ("a", null) from (null, "a").
    content = [*others, *[F.col(c).isNull() for c in others]]
    return (
        trips.where("ended_at > started_at")
        .select(*kept, F.xxhash64(*content).alias("key_a"), F.xxhash64(F.lit(1), *content).alias("key_b"))
        .distinct()
        .select(kept)
    )


def peak_bikes_in_use(trips: DataFrame) -> DataFrame:
    """The most bikes out at one moment of each date, and the first moment with that many.

    A trip adds a bike at its start and takes it away at its end; exact repeats of a row
    are one trip. Changes are summed per moment and per hour. Running sums over the hours
    (a table that grows with the calendar only) give the bikes out when an hour begins, so
    each hour is then followed on its own.
    """
    taken = trips.where("ended_at > started_at")
    changes = [
        F.struct(F.col(time).alias("moment"), *[(F.col("member_casual") == r).cast("int") * sign for r in RIDER_TYPES], F.lit(sign).alias("bikes"))
        for time, sign in (("started_at", 1), ("ended_at", -1))
    ]
    counted = ["bikes", *RIDER_TYPES]
    span = taken.agg(F.to_date(F.min("started_at")).alias("low"), F.to_date(F.max("ended_at")).alias("high"))
    midnights = span.where("low is not null").select(
        F.explode(F.expr("transform(sequence(low, high), day -> cast(day as timestamp_ntz))")).alias("moment"),
        *[F.lit(0).alias(c) for c in counted],
    )
    hour = F.floor(duration_seconds(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), "moment") / 3600)
    moments = (
        distinct_outings(trips)
        .select(F.inline(F.array(*changes)))
        .toDF("moment", *RIDER_TYPES, "bikes")
        .unionByName(midnights)
        .groupBy("moment")
        .agg(*[F.sum(c).alias(c) for c in counted])
        .withColumn("hour", hour)
        .checkpoint()
    )
    hours = moments.groupBy("hour").agg(*[F.sum(c).alias(c) for c in counted])
    so_far = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = hours.select("hour", *[(F.sum(c).over(so_far) - F.col(c)).alias(f"{c}_before") for c in counted])
    inside = Window.partitionBy("hour").orderBy("moment").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = moments.join(before, "hour").select(
        "moment", *[(F.col(f"{c}_before") + F.sum(c).over(inside)).alias(c) for c in counted]
    )
    return (
        out.where("bikes > 0")
        .groupBy(F.to_date("moment").alias("date"))
        .agg(F.min(F.struct((-F.col("bikes")).alias("rank"), "moment", *RIDER_TYPES)).alias("peak"))
        .select(
            "date", (-F.col("peak.rank")).alias("peak_bikes"), F.col("peak.moment").alias("peak_at"),
            *[F.col(f"peak.{r}").alias(f"{r}_bikes") for r in RIDER_TYPES],
        )
    )


def demand_forecast(clean: DataFrame) -> DataFrame:
    """Daily trips per rider type for the four weeks after the last date, tested on the last four.

    A date's prediction is the mean of the 28 days before its period, times how its day of
    the week compared with the mean day over the past year. That difference is shrunk by the
    part of it that chance explains: the variance within the days of the week over the one
    between them. The test uses only trips before it. All work after the count per day is on a table that grows with the calendar only.
    """
    counts = clean.groupBy("start_date", "member_casual").agg(F.count("*").alias("trips")).checkpoint()
    last = counts.agg(F.max("start_date").alias("last"))
    periods = last.where("last is not null").select(
        F.inline(
            F.array(
                F.struct(F.lit("test").alias("period"), F.date_sub("last", HORIZON_DAYS - 1).alias("begin")),
                F.struct(F.lit("forecast").alias("period"), F.date_add("last", 1).alias("begin")),
            )
        )
    )
    past = periods.join(counts, F.col("start_date").between(F.date_sub("begin", HISTORY_DAYS), F.date_sub("begin", 1)))
    recent = F.col("start_date") >= F.date_sub("begin", HORIZON_DAYS)
    weekday = F.weekday("start_date")
    learned = past.groupBy("period", "member_casual").agg(
        (F.sum(F.when(recent, F.col("trips")).otherwise(0)) / HORIZON_DAYS).alias("level"),
        F.sum("trips").alias("year"),
        F.sum(F.col("trips").cast("double") * F.col("trips")).alias("squares"),
        F.array(*[F.sum(F.when(weekday == day, F.col("trips")).otherwise(0)) for day in range(7)]).alias("weekdays"),
    )
    middle = F.col("year").cast("double") * F.col("year") / HISTORY_DAYS
    days = F.aggregate("weekdays", F.lit(0.0), lambda total, n: total + n.cast("double") * n) * 7 / HISTORY_DAYS
    between, within = (days - middle) / 6, (F.col("squares") - days) / (HISTORY_DAYS - 7)
    evidence = F.when(between > within, 1 - within / between).otherwise(0.0)
    share = 1 + evidence * (F.element_at("weekdays", weekday + 1) * 7 / F.col("year") - 1)
    return (
        periods.select("period", F.explode(F.sequence("begin", F.date_add("begin", HORIZON_DAYS - 1))).alias("start_date"))
        .join(counts.select("member_casual").distinct().select("member_casual", F.explode(F.array(F.lit("test"), F.lit("forecast"))).alias("period")), "period")
        .join(learned, ["period", "member_casual"], "left")
        .join(counts, ["start_date", "member_casual"], "left")
        .select(
            "period", "start_date", "member_casual",
            F.when(F.col("period") == "test", F.coalesce("trips", F.lit(0))).alias("actual_trips"),
            F.coalesce(F.col("level") * share, F.lit(0.0)).alias("predicted_trips"),
        )
    )
