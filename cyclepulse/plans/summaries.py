"""Trip durations of long periods from small summaries of every published file.

Each version of a trip file is read once and leaves one row per calendar month and rider type:
the number of trips, their total seconds, and ``POINTS`` durations that divide them into equal
parts. Such points stand for their share of the trips, so those of any files and months can be
put together, and quantiles of the whole lie within half a part of the true ranks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from cyclepulse.functions import duration_seconds
from cyclepulse.operators.stats import quantiles_from_histogram
from cyclepulse.sources.checkpoint import written
from cyclepulse.sources.export_folder import TRIP_FILE_SUFFIX, accepted_rows, current_trip_files, lines_of
from cyclepulse.streaming.sinks import next_batch, read_batches, write_batch

POINTS = 400
PERIOD_MONTHS = 12
QUARTILES = {"approx_q1": 0.25, "approx_median": 0.5, "approx_q3": 0.75}

_VERSION = ["file_id", "file_name", "published_at"]
SUMMARY_SCHEMA = StructType(
    [
        StructField("file_id", LongType()),
        StructField("file_name", StringType()),
        StructField("published_at", TimestampNTZType()),
        StructField("month", DateType()),
        StructField("member_casual", StringType()),
        StructField("n", LongType()),
        StructField("seconds", DecimalType(38, 6)),
        StructField("points", ArrayType(DoubleType())),
    ]
)


def summarised(trips: DataFrame, keys: list[str]) -> DataFrame:
    """Count, total seconds and dividing points of the durations per key, month and rider type."""
    timed = trips.select(
        *keys, F.trunc("started_at", "month").alias("month"), "member_casual", duration_seconds("started_at", "ended_at").alias("s")
    )
    parts = [(k + 0.5) / POINTS for k in range(POINTS)]
    return (
        timed.where("s >= 0 and member_casual is not null")
        .groupBy(*keys, "month", "member_casual")
        .agg(
            F.count("*").alias("n"),
            F.sum(F.col("s").cast("decimal(24,6)")).cast("decimal(38,6)").alias("seconds"),
            F.percentile_approx("s", parts, 10_000).alias("points"),
        )
    )


class DurationSummaries:
    """Summaries of an export folder's trip files, saved under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.path = f"{folder.rstrip('/')}/summaries"

    def saved(self) -> DataFrame:
        """All summaries; a version without trips has one row without a month."""
        return read_batches(self.spark, self.path, SUMMARY_SCHEMA)

    def refresh(self, files: DataFrame, lines: DataFrame) -> None:
        """Summarise the trip file versions that have no summary yet.

        A run that stopped before it was recorded left nothing that readers see; the next one
        reads its versions again.
        """
        known = self.saved().select("file_id").distinct()
        pending = files.where(F.col("file_name").endswith(TRIP_FILE_SUFFIX)).join(known, "file_id", "left_anti").select(*_VERSION)
        if pending.isEmpty():
            return
        # Saved first: parsing and summing up in one stage is more code than the JVM compiles.
        rows = accepted_rows(lines_of(pending, lines), ["file_id"]).select("file_id", "started_at", "ended_at", "member_casual")
        found = summarised(written(rows, "duration_summaries"), ["file_id"])
        write_batch(pending.join(found, "file_id", "left").select(SUMMARY_SCHEMA.fieldNames()), self.path, next_batch(self.spark, self.path))

    def current(self) -> DataFrame:
        """The summaries of the latest version of every file."""
        saved = self.saved()
        latest = current_trip_files(saved.select(*_VERSION).distinct()).select("file_id")
        return saved.where("month is not null").join(latest, "file_id")

    def rolling_durations(self, months: int = PERIOD_MONTHS) -> DataFrame:
        """Durations per rider type over every so many calendar months in a row, named by the last one."""
        current = self.current()
        first, last = current.agg(F.min("month"), F.max("month")).first()
        ends = F.sequence("month", F.add_months("month", months - 1), F.expr("interval 1 month"))
        complete = F.col("last_month").between(F.add_months(F.lit(first), months - 1), F.lit(last))
        periods = current.select(F.explode(ends).alias("last_month"), "member_casual", "n", "seconds", "points").where(complete)
        keys = ["last_month", "member_casual"]
        totals = periods.groupBy(keys).agg(
            F.sum("n").alias("n"), (F.sum("seconds").cast("double") / F.sum("n")).alias("mean_duration_s")
        )
        # Each point stands for as many parts of trips as its summary has trips.
        histogram = periods.select(*keys, "n", F.explode("points").alias("s")).groupBy(*keys, "s").agg(F.sum("n").alias("weight"))
        found = quantiles_from_histogram(histogram, keys, "s", "weight", list(QUARTILES.values()))
        quartiles = found.groupBy(keys).agg(*[F.max(F.when(F.col("p") == p, F.col("quantile"))).alias(c) for c, p in QUARTILES.items()])
        return totals.join(quartiles, keys).select(*keys, "n", "mean_duration_s", *QUARTILES)
