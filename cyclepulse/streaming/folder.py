"""Streaming ingest of an export folder: file versions arrive, their rows replace
the rows of earlier versions of the same file.

The stream carries file versions (file_id, file_name, published_at) in publication
order; each micro-batch hands its versions to the incremental loader, which filters the
lines table by their range of ids. That scan is paid per micro-batch, not per version, so
a micro-batch takes everything announced since the last one. A replayed batch writes a new
load beside the first one, and readers take one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from cyclepulse.sources.export_folder import TRIP_FILE_SUFFIX
from cyclepulse.sources.incremental import FolderLoader

FILE_VERSION_SCHEMA = StructType(
    [
        StructField("file_id", LongType()),
        StructField("file_name", StringType()),
        StructField("published_at", TimestampNTZType()),
    ]
)


def read_version_stream(spark: SparkSession, source: str, files_per_trigger: int | None = None) -> DataFrame:
    """File versions announced as Parquet files in ``source``, oldest first.

    ``files_per_trigger`` limits the announcements of one micro-batch; each further
    micro-batch scans the lines again.
    """
    reader = spark.readStream.schema(FILE_VERSION_SCHEMA)
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source)


def start_folder_ingest(
    versions: DataFrame, lines: DataFrame, out: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Load every arriving trip file version into ``out`` (see ``FolderLoader``)."""
    loader = FolderLoader(versions.sparkSession, out)

    def each(batch: DataFrame, batch_id: int) -> None:
        trip = batch.where(batch.file_name.endswith(TRIP_FILE_SUFFIX))
        trip.persist()
        loader.record(trip, batch_id, loader.write_rows(trip, lines))
        trip.unpersist()

    writer = versions.writeStream.option("checkpointLocation", checkpoint).foreachBatch(each)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def read_folder_ingest(spark: SparkSession, out: str) -> DataFrame:
    """Rows of the latest ingested version of every trip file."""
    return FolderLoader(spark, out).table()


def read_folder_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """Quarantined lines of the latest ingested version of every trip file."""
    return FolderLoader(spark, out).rejects()
