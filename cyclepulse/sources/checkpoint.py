"""Saved tables: write a clean-trip table partitioned by year and month, read it back.

Reading goes through the declared schema, so partition values such as ``start_month=06``
come back as the string ``06`` (partition discovery alone would read the integer 6),
and the columns are put back in their declared order (discovery moves partition
columns to the end). Filters on year and month prune partitions at read time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cyclepulse.schema import CLEAN_SCHEMA, PARTITION_COLUMNS
from cyclepulse.session import run_folder


def save_partitioned(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = tuple(PARTITION_COLUMNS),
    mode: str = "errorifexists",
) -> None:
    """Write ``df`` as Parquet partitioned by ``partition_by``.

    Rows are clustered by the partition columns first (the ``rebalance`` hint), so
    each task writes few partition folders and the table does not explode into tiny
    files; AQE splits a busy partition (a summer month) over several tasks and
    merges quiet ones, by measured size.
    """
    cols = list(partition_by)
    df.hint("rebalance", *cols).write.mode(mode).partitionBy(*cols).parquet(path)


def load_partitioned(
    spark: SparkSession, path: str, schema: StructType = CLEAN_SCHEMA
) -> DataFrame:
    """Read a saved table with its declared schema and column order."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def save_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write an unpartitioned Parquet table (small derived tables and reports)."""
    df.write.mode(mode).parquet(path)


def written(df: DataFrame, job: str) -> DataFrame:
    """Write an intermediate result of ``job`` to a new shared folder and read it back.

    That computes it once and cuts its lineage, and Spark knows its size in the joins to come.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
