"""Incremental load of an export folder, run by run.

The loader keeps two tables under its folder:

* ``lines``: every data line, parsed once, partitioned by ``load_id``, ``is_rejected`` (lines
  with a wrong field count) and ``file_id``.
* ``ledger``: one row per file version handled and the load that holds its rows,
  appended after they are written.

A run loads every version not yet in the ledger. Readers see the rows of the latest
version of each file in the ledger, so the ledger entry switches them from the old
version to the new one at once. If a run stops before it, readers keep the old version,
and the next run writes a new load. Nothing is overwritten: replaced versions and
unfinished loads stay until the table's owner removes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType

from cyclepulse.schema import LINE_KEY_COLUMNS, SCANNED_SCHEMA, TRIP_COLUMNS
from cyclepulse.session import ensure_checkpoint_dir
from cyclepulse.sources.export_folder import (
    REJECT_FIELDS,
    TRIP_FILE_SUFFIX,
    current_trip_files,
    file_lines,
    parsed_lines,
)
from cyclepulse.sources.tables import read_or_empty

LEDGER_SCHEMA = StructType(
    [
        StructField("file_id", LongType()),
        StructField("file_name", StringType()),
        StructField("published_at", TimestampNTZType()),
        StructField("run_id", LongType()),
        StructField("load_id", StringType()),
    ]
)
PARSED_SCHEMA = StructType(
    [
        *SCANNED_SCHEMA.fields,
        StructField("file_name", StringType()),
        StructField("line", StringType()),
        StructField("n_fields", IntegerType()),
        StructField("n_expected", IntegerType()),
        StructField("load_id", StringType()),
        StructField("is_rejected", BooleanType()),
    ]
)


class FolderLoader:
    """Loads newly published file versions of an export folder into a target table."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.lines_path = f"{self.folder}/lines"
        self.ledger_path = f"{self.folder}/ledger"

    # Ledger ---------------------------------------------------------------------
    def ledger(self) -> DataFrame:
        """The file versions handled so far (empty before the first run)."""
        return read_or_empty(self.spark, self.ledger_path, LEDGER_SCHEMA)

    def pending(self, files: DataFrame) -> DataFrame:
        """Trip file versions not handled yet."""
        trip = files.where(F.col("file_name").endswith(TRIP_FILE_SUFFIX))
        return trip.join(self.ledger().select("file_id"), "file_id", "left_anti")

    # Runs -----------------------------------------------------------------------
    def write_rows(self, versions: DataFrame, lines: DataFrame) -> str:
        """Parse and write the lines of the latest version per file name in ``versions``.

        The range of their ids reaches the scan of the lines as a filter, so files and row
        groups of other versions are skipped. Returns the id of the load.
        """
        load_id = uuid.uuid4().hex
        latest = current_trip_files(versions)
        low, high = latest.agg(F.min("file_id"), F.max("file_id")).first()
        if low is None:
            return load_id
        data = file_lines(latest, lines.where(F.col("file_id").between(low, high)))
        parsed = parsed_lines(data, ["file_id", "file_name", "line_number"])
        parsed.hint("rebalance", "is_rejected", "file_id").write.partitionBy("is_rejected", "file_id").parquet(
            f"{self.lines_path}/load_id={load_id}"
        )
        return load_id

    def record(self, versions: DataFrame, run_id: int, load_id: str) -> None:
        """Append versions to the ledger."""
        versions.select(
            "file_id", "file_name", "published_at",
            F.lit(run_id).cast("long").alias("run_id"), F.lit(load_id).alias("load_id"),
        ).write.mode("append").parquet(self.ledger_path)

    def run(self, files: DataFrame, lines: DataFrame) -> int:
        """Load all pending versions and return how many there were."""
        ensure_checkpoint_dir(self.spark)
        versions = self.pending(files).checkpoint()
        count = versions.count()
        if count:
            self.record(versions, self._next_run_id(), self.write_rows(versions, lines))
        return count

    def _next_run_id(self) -> int:
        last = self.ledger().agg(F.max("run_id")).first()[0]
        return 0 if last is None else int(last) + 1

    # Readers --------------------------------------------------------------------
    def current_versions(self) -> DataFrame:
        """The latest loaded version of each file and one finished load that holds it."""
        loads = self.ledger().groupBy("file_id", "file_name", "published_at").agg(F.max("load_id").alias("load_id"))
        return loads.join(current_trip_files(loads).select("file_id"), "file_id").select("file_id", "load_id")

    def _current_lines(self) -> DataFrame:
        lines = read_or_empty(self.spark, self.lines_path, PARSED_SCHEMA)
        return lines.join(self.current_versions(), ["file_id", "load_id"], "left_semi")

    def table(self) -> DataFrame:
        """Rows of the latest loaded version of each file: file_id, line_number, 13 columns."""
        return self._current_lines().where("not is_rejected").select(*LINE_KEY_COLUMNS, *TRIP_COLUMNS)

    def rejects(self) -> DataFrame:
        """Quarantined lines of the latest loaded version of each file."""
        rejected = self._current_lines().where("is_rejected")
        return rejected.select("file_id", "file_name", "line_number", *[c for c, _ in REJECT_FIELDS])
