"""Streaming trip jobs: cleaning, de-duplication, route usage, rider statistics,
hourly windows and the top casual routes.

Each ``start_*`` function takes a streaming DataFrame of trip rows (13 columns),
an output folder and a checkpoint folder, and starts a query. ``trigger`` is passed
to ``DataStreamWriter.trigger`` (e.g. ``{"availableNow": True}`` for a catch-up run,
``{"processingTime": "1 minute"}`` for a continuous one). The matching ``read_*``
function gives the current result as a batch DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from cyclepulse.functions import duration_seconds
from cyclepulse.operators.reshape import sort_descending
from cyclepulse.operators.stats import histogram_stats
from cyclepulse.plans import routes
from cyclepulse.plans.trips import clean_trips, invalid_trips, with_route
from cyclepulse.schema import CLEAN_SCHEMA, TOP_ROUTE_QUANTILE, TRIP_COLUMNS, TRIP_SCHEMA
from cyclepulse.streaming.sinks import (
    UpsertTable,
    read_appended,
    read_last_batch,
    read_latest,
    write_batch,
)


def read_trip_stream(spark: SparkSession, source: str, files_per_trigger: int = 1) -> DataFrame:
    """Trip rows arriving as Parquet files in ``source``, oldest file first."""
    return (
        spark.readStream.schema(TRIP_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(source)
        .select(*TRIP_COLUMNS)
    )


def _start(df: DataFrame, each, checkpoint: str, trigger: dict | None, mode: str = "update"):
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(each)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


# Cleaning -------------------------------------------------------------------------

REJECT_SCHEMA = StructType(list(TRIP_SCHEMA.fields) + [StructField("duration_s", DoubleType())])


def start_clean_trips(
    trips: DataFrame, out: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append clean trips to ``out/clean`` and rejects to ``out/rejects`` as trips arrive."""
    out = out.rstrip("/")

    def each(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_batch(clean_trips(batch), f"{out}/clean", batch_id)
        write_batch(invalid_trips(batch), f"{out}/rejects", batch_id)
        batch.unpersist()

    return _start(trips, each, checkpoint, trigger, mode="append")


def read_clean_trips(spark: SparkSession, out: str) -> DataFrame:
    """The clean table kept by ``start_clean_trips``."""
    return read_appended(spark, f"{out.rstrip('/')}/clean", CLEAN_SCHEMA)


def read_rejected_trips(spark: SparkSession, out: str) -> DataFrame:
    """The reject table kept by ``start_clean_trips``."""
    return read_appended(spark, f"{out.rstrip('/')}/rejects", REJECT_SCHEMA)


# De-duplication -------------------------------------------------------------------

def start_distinct_trips(
    trips: DataFrame, out: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Drop exact repeated rows (all 13 columns, null equal to null), however late.

    The set of rows seen is kept in the state store with no watermark, so a repeat
    weeks later is still dropped; on a cluster the RocksDB state store provider keeps
    that state on local disk instead of the JVM heap. The Parquet file sink is
    append-only and exactly-once through its own commit log.
    """
    deduped = trips.dropDuplicates(TRIP_COLUMNS)
    writer = (
        deduped.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start(out)


def read_distinct_trips(spark: SparkSession, out: str) -> DataFrame:
    """The de-duplicated trips written by ``start_distinct_trips``."""
    return spark.read.schema(TRIP_SCHEMA).parquet(out).select(*TRIP_COLUMNS)


# Corrections ----------------------------------------------------------------------

CORRECTED_SCHEMA = StructType([*TRIP_SCHEMA.fields, StructField("n_versions", LongType())])


def corrected_trips(trips: DataFrame) -> DataFrame:
    """One row per ride_id, the one that ended last, and how many different rows the ride had.

    Of rows with the same end, the one with the smaller value in the first column that differs
    counts; nulls come last. Both figures follow from aggregates that rows may enter in any
    order and any number of times.
    """
    others = [c for c in TRIP_COLUMNS if c not in ("ride_id", "ended_at")]
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    rank = [F.col("ended_at").isNull().alias("open"), (-duration_seconds(epoch, "ended_at").cast("decimal(24,6)")).alias("end")]
    for c in others:
        rank += [F.col(c).isNull().alias(f"no_{c}"), F.col(c)]
    row = F.xxhash64(*TRIP_COLUMNS, *[F.col(c).isNull() for c in TRIP_COLUMNS])
    best = trips.groupBy("ride_id").agg(
        F.min(F.struct(*rank, "ended_at")).alias("best"), F.size(F.collect_set(row)).cast("long").alias("n_versions")
    )
    columns = [F.col("ride_id") if c == "ride_id" else F.col(f"best.{c}") for c in TRIP_COLUMNS]
    return best.select(*columns, "n_versions")


def start_corrected_trips(
    trips: DataFrame, out: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the valid row of every ride; a correction takes the place of the row before it.

    A correction can come at any time, so the state keeps one row and its versions' hashes for
    every ride there ever was; on a cluster, set the RocksDB state store provider.
    """
    table = UpsertTable(trips.sparkSession, out, CORRECTED_SCHEMA, ["ride_id"])
    return _start(corrected_trips(trips), table.write, checkpoint, trigger)


def read_corrected_trips(spark: SparkSession, out: str) -> DataFrame:
    """The table kept by ``start_corrected_trips``."""
    return read_latest(spark, out, CORRECTED_SCHEMA, ["ride_id"])


# Route usage and top routes -------------------------------------------------------

ROUTE_USAGE_SCHEMA = StructType(
    [
        StructField("origin", StringType()),
        StructField("destination", StringType()),
        StructField("casual_trips", LongType()),
        StructField("member_trips", LongType()),
        StructField("casual_duration_s", DoubleType()),
        StructField("member_duration_s", DoubleType()),
    ]
)
TOP_ROUTES_SCHEMA = StructType(
    [
        StructField("origin", StringType()),
        StructField("destination", StringType()),
        StructField("casual_trips", LongType()),
        StructField("casual_duration_s", DoubleType()),
        StructField("score", DoubleType()),
    ]
)


def _route_usage_stream(trips: DataFrame) -> DataFrame:
    return routes.route_usage(routes.route_measures(clean_trips(trips)))


def start_route_usage(
    trips: DataFrame,
    out: str,
    checkpoint: str,
    trigger: dict | None = None,
    top_quantile: float | None = None,
) -> StreamingQuery:
    """Keep per-route usage current; optionally also the top casual routes.

    The route aggregate is a stateful streaming aggregation (update mode): each batch
    writes the routes it changed. With ``top_quantile`` set, each batch also recuts
    the top casual routes over the current usage of every route and rewrites
    ``out/top_casual_routes``.
    """
    out = out.rstrip("/")
    spark = trips.sparkSession

    usage_table = UpsertTable(spark, f"{out}/route_usage", ROUTE_USAGE_SCHEMA, ["origin", "destination"])

    def each(batch: DataFrame, batch_id: int) -> None:
        usage_table.write(batch, batch_id)
        if top_quantile is not None:
            top = routes.top_routes(read_route_usage(spark, out), "casual", top_quantile)
            write_batch(top, f"{out}/top_casual_routes", batch_id)

    return _start(_route_usage_stream(trips), each, checkpoint, trigger)


def read_route_usage(spark: SparkSession, out: str) -> DataFrame:
    """Current route usage kept by ``start_route_usage``."""
    return read_latest(
        spark, f"{out.rstrip('/')}/route_usage", ROUTE_USAGE_SCHEMA, ["origin", "destination"]
    )


def read_top_casual_routes(spark: SparkSession, out: str) -> DataFrame:
    """Current top casual routes kept by ``start_route_usage(top_quantile=...)``."""
    top = read_last_batch(spark, f"{out.rstrip('/')}/top_casual_routes", TOP_ROUTES_SCHEMA)
    return sort_descending(top, "score", "origin", "destination")


# Rider statistics -----------------------------------------------------------------

HISTOGRAM_SCHEMA = StructType(
    [
        StructField("member_casual", StringType()),
        StructField("duration_s", DoubleType()),
        StructField("count", LongType()),
    ]
)


def start_rider_stats(
    trips: DataFrame, out: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep a duration histogram per rider type: the count of every distinct value.

    The histogram is exact and mergeable, so n, mean, extremes, sample deviation and
    the exact interpolated median all follow from it (``read_rider_stats``); the
    state grows with the number of distinct durations, not with the trips.
    """
    hist = clean_trips(trips).groupBy("member_casual", "duration_s").count()

    table = UpsertTable(
        trips.sparkSession, f"{out.rstrip('/')}/histogram", HISTOGRAM_SCHEMA,
        ["member_casual", "duration_s"],
    )

    def each(batch: DataFrame, batch_id: int) -> None:
        table.write(batch, batch_id)

    return _start(hist, each, checkpoint, trigger)


def read_rider_stats(spark: SparkSession, out: str) -> DataFrame:
    """Current duration statistics per rider type kept by ``start_rider_stats``."""
    hist = read_latest(
        spark, f"{out.rstrip('/')}/histogram", HISTOGRAM_SCHEMA, ["member_casual", "duration_s"]
    )
    return histogram_stats(hist, ["member_casual"], "duration_s", "count")


# Hourly windows -------------------------------------------------------------------

HOURLY_SCHEMA = StructType(
    [
        StructField("window_start", TimestampNTZType()),
        StructField("member_casual", StringType()),
        StructField("n", LongType()),
        StructField("mean_duration_s", DoubleType()),
    ]
)


def hour_start(ts: str = "started_at"):
    """The wall-clock hour a time falls in, built without any time-zone conversion."""
    t = F.col(ts)
    return F.make_timestamp_ntz(
        F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0)
    )


def start_hourly_windows(
    trips: DataFrame, out: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Trips and mean duration per start hour and rider type, late trips included.

    No watermark: a trip days late still updates its hour. The state holds one row
    per (hour, rider type), which grows with calendar time only.
    """
    hourly = (
        clean_trips(trips)
        .withColumn("window_start", hour_start())
        .groupBy("window_start", "member_casual")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("duration_s").alias("mean_duration_s"))
    )

    table = UpsertTable(
        trips.sparkSession, f"{out.rstrip('/')}/hourly", HOURLY_SCHEMA, ["window_start", "member_casual"]
    )

    def each(batch: DataFrame, batch_id: int) -> None:
        table.write(batch, batch_id)

    return _start(hourly, each, checkpoint, trigger)


def read_hourly_windows(spark: SparkSession, out: str) -> DataFrame:
    """Current hourly windows kept by ``start_hourly_windows``."""
    return read_latest(
        spark, f"{out.rstrip('/')}/hourly", HOURLY_SCHEMA, ["window_start", "member_casual"]
    )
