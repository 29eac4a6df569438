"""Idempotent micro-batch sinks and their readers."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from cyclepulse.sources.tables import read_or_empty

BATCH_COLUMN = "batch_id"
ATTEMPT_COLUMN = "attempt"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows to a new folder under ``path/batch_id=N``, then record it.

    Nothing is ever overwritten. Readers see a batch once it is recorded in
    ``path_commits``; of a replayed batch they see one attempt.
    """
    path, attempt = path.rstrip("/"), uuid.uuid4().hex
    df.write.parquet(f"{path}/{BATCH_COLUMN}={int(batch_id)}/{ATTEMPT_COLUMN}={attempt}")
    commit = df.sparkSession.range(1).select(
        F.lit(int(batch_id)).cast("long").alias(BATCH_COLUMN), F.lit(attempt).alias(ATTEMPT_COLUMN)
    )
    commit.write.mode("append").parquet(f"{path}_commits")


_COMMITS = StructType([StructField(BATCH_COLUMN, LongType()), StructField(ATTEMPT_COLUMN, StringType())])


def _last_batch(spark: SparkSession, path: str) -> DataFrame:
    """The highest recorded batch number, in one row; null before the first batch."""
    commits = read_or_empty(spark, f"{path.rstrip('/')}_commits", _COMMITS)
    return commits.agg(F.max(BATCH_COLUMN).alias(BATCH_COLUMN))


def next_batch(spark: SparkSession, path: str) -> int:
    """The number after the last recorded batch, whether that batch had rows or not."""
    last = _last_batch(spark, path).first()[0]
    return 0 if last is None else last + 1


def _with_batch(schema: StructType) -> StructType:
    return StructType(list(schema.fields) + list(_COMMITS.fields))


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Every row written by ``write_batch``, with its ``batch_id``."""
    path = path.rstrip("/")
    commits = read_or_empty(spark, f"{path}_commits", _COMMITS).groupBy(BATCH_COLUMN).agg(
        F.max(ATTEMPT_COLUMN).alias(ATTEMPT_COLUMN)
    )
    rows = read_or_empty(spark, path, _with_batch(schema))
    return rows.join(commits, [BATCH_COLUMN, ATTEMPT_COLUMN], "left_semi").select(*schema.fieldNames(), BATCH_COLUMN)


def read_appended(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """An append-only table kept by ``write_batch``: all rows, batch column dropped."""
    return read_batches(spark, path, schema).select(*schema.fieldNames())


def read_latest(
    spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]
) -> DataFrame:
    """An upserted table kept by ``write_batch``: per key, the row of the latest batch."""
    return UpsertTable(spark, path, schema, keys).read()


def _latest_of(hist: DataFrame, schema: StructType, keys: Sequence[str]) -> DataFrame:
    values = [c for c in schema.fieldNames() if c not in set(keys)]
    latest = hist.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_v")
    )
    return latest.select(*keys, "_v.*").select(*schema.fieldNames())


class UpsertTable:
    """A keyed table kept current by micro-batches of changed rows.

    Every batch writes its changed rows to ``path/batch_id=N``; every
    ``snapshot_every`` batches the whole current table is also written to
    ``path_snapshot/batch_id=N``. Readers take the latest snapshot plus the batches
    after it (partition pruning skips the rest), so reading costs what the table
    holds, not how long the stream has run. A replayed batch is written beside its
    first attempt, and readers take one of the two.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, keys: Sequence[str],
                 snapshot_every: int = 20):
        self.spark = spark
        self.path = path.rstrip("/")
        self.snapshots = f"{self.path}_snapshot"
        self.schema = schema
        self.keys = list(keys)
        self.snapshot_every = snapshot_every

    def write(self, changes: DataFrame, batch_id: int) -> None:
        write_batch(changes, self.path, batch_id)
        if self.snapshot_every and (batch_id + 1) % self.snapshot_every == 0:
            # Built from older snapshots only, so a replay never reads what it replaces.
            write_batch(self.read(upto=batch_id), self.snapshots, batch_id)

    def read(self, upto: int | None = None) -> DataFrame:
        """The current table, or as of batch ``upto`` when given."""
        snaps = read_batches(self.spark, self.snapshots, self.schema)
        changes = read_batches(self.spark, self.path, self.schema)
        if upto is not None:
            snaps = snaps.where(F.col(BATCH_COLUMN) < upto)
            changes = changes.where(F.col(BATCH_COLUMN) <= upto)
        last = snaps.agg(F.max(BATCH_COLUMN)).first()[0]
        if last is None:
            return _latest_of(changes, self.schema, self.keys)
        base = snaps.where(F.col(BATCH_COLUMN) == last)
        recent = changes.where(F.col(BATCH_COLUMN) > last)
        return _latest_of(base.unionByName(recent), self.schema, self.keys)


def read_last_batch(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A table rewritten whole by every batch: the rows of the latest batch only.

    If the latest batch left the table empty, there are none.
    """
    hist = read_batches(spark, path, schema)
    last = _last_batch(spark, path).scalar()
    return hist.where(F.col(BATCH_COLUMN) == last).select(*schema.fieldNames())
