"""Typed Parquet tables of a data folder (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cyclepulse.schema import TRIP_COLUMNS


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_trips(spark: SparkSession, folder: str) -> DataFrame:
    """The typed trip table, projected to the 13 trip columns in export order."""
    return read_table(spark, folder, "trips").select(*TRIP_COLUMNS)


def read_trip_files(spark: SparkSession, folder: str) -> DataFrame:
    """The export folder's file listing: (file_id, file_name, published_at)."""
    return read_table(spark, folder, "trip_files").select("file_id", "file_name", "published_at")


def read_trip_file_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The text lines of every file version: (file_id, line_number, line)."""
    return read_table(spark, folder, "trip_file_lines").select("file_id", "line_number", "line")


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A Parquet table, or no rows if its folder does not exist yet; other errors are raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
