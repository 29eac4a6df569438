"""A saved table of route usage that follows an export folder as files are published.

Next to the loaded trips, the usage of every route is kept per file version. A run reads the
trips of new versions only; the route table is then the sum over the current version of
each file, so a replaced version's trips are gone without being subtracted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from cyclepulse.plans.routes import ROUTE, USAGE, route_measures
from cyclepulse.plans.trips import clean_trips
from cyclepulse.sources.incremental import FolderLoader
from cyclepulse.streaming.sinks import next_batch, read_batches, read_last_batch, write_batch

ROUTE_SCHEMA = StructType(
    [StructField(c, StringType()) for c in ROUTE]
    + [StructField(c, LongType() if c.endswith("trips") else DoubleType()) for c in USAGE]
)
PART_SCHEMA = StructType([StructField("file_id", LongType()), *ROUTE_SCHEMA.fields])


class RouteTable:
    """Route usage over all current trip files, saved after every run."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.loader = FolderLoader(spark, f"{folder}/trips")
        self.parts = f"{folder}/parts"
        self.tables = f"{folder}/routes"

    def refresh(self, files: DataFrame, lines: DataFrame) -> None:
        """Load new file versions and save the route table anew.

        Each step first looks at what is already recorded, so a run that stopped anywhere is
        completed by the next one.
        """
        self.loader.run(files, lines)
        current = self.loader.current_versions().select("file_id")
        parts = read_batches(self.spark, self.parts, PART_SCHEMA)
        trips = self.loader.table().join(parts.select("file_id").distinct(), "file_id", "left_anti")
        usage = route_measures(clean_trips(trips, extra=("file_id",)), "file_id").select(PART_SCHEMA.fieldNames())
        write_batch(usage, self.parts, next_batch(self.spark, self.parts))
        table = (
            read_batches(self.spark, self.parts, PART_SCHEMA)
            .join(current, "file_id", "left_semi")
            .groupBy(ROUTE)
            .agg(*[F.sum(c).alias(c) for c in USAGE])
        )
        write_batch(table, self.tables, next_batch(self.spark, self.tables))

    def read(self) -> DataFrame:
        """The route table as the last finished run saved it."""
        return read_last_batch(self.spark, self.tables, ROUTE_SCHEMA)
