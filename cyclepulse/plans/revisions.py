"""What republishing a trip file changed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cyclepulse.schema import TRIP_COLUMNS
from cyclepulse.sources.export_folder import TRIP_FILE_SUFFIX, accepted_rows, lines_of


def file_revision_changes(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Rides added, removed or changed by each version of a trip file against the one before.

    A ride stands for its set of distinct rows in a version, so repeats and the order of
    lines do not matter. ``changed_columns`` lists the columns whose set of values differs.
    Each version is parsed once and counts on both sides: as the later one, and as the
    earlier one of the next version. No set is ever gathered; rows and values that only one
    side has are found by grouping.
    """
    order = Window.partitionBy("file_name").orderBy("published_at", "file_id")
    versions = (
        files.where(F.col("file_name").endswith(TRIP_FILE_SUFFIX))
        .withColumns({"before": F.lag("file_id").over(order), "after": F.lead("file_id").over(order)})
        .where("before is not null or after is not null")
        .select("file_id", "file_name", "before", "after")
    )
    rows = accepted_rows(lines_of(versions, lines), versions.columns).where("ride_id is not null")
    sides = F.array(
        F.struct(F.col("before").alias("previous_file_id"), F.col("file_id").alias("later_id"), F.lit(True).alias("later")),
        F.struct(F.col("file_id").alias("previous_file_id"), F.col("after").alias("later_id"), F.lit(False).alias("later")),
    )
    ride = ["file_name", "previous_file_id", "later_id", "ride_id"]
    has = [F.max(~F.col("later")).alias("in_earlier"), F.max("later").alias("in_later")]
    distinct = (
        rows.select("file_name", F.inline(sides), *TRIP_COLUMNS)
        .where("previous_file_id is not null and later_id is not null")
        .groupBy("file_name", "previous_file_id", "later_id", *TRIP_COLUMNS)
        .agg(*has)
        .checkpoint()
    )
    differ = F.max(F.col("in_earlier") != F.col("in_later"))
    changes = (
        distinct.groupBy(ride)
        .agg(F.max("in_earlier").alias("earlier"), F.max("in_later").alias("later"), differ.alias("differ"))
        .where("differ")
        .withColumn("change", F.expr("case when not earlier then 'added' when not later then 'removed' else 'changed' end"))
        .select(*ride, "change")
    )
    values = F.array(
        *[F.struct(F.lit(i).alias("place"), F.col(c).cast("string").alias("value")) for i, c in enumerate(TRIP_COLUMNS)]
    )
    columns = (
        distinct.join(changes.where("change = 'changed'").select(ride), ride)
        .select(*ride, "in_earlier", "in_later", F.inline(values))
        .groupBy(*ride, "place", "value")
        .agg(F.max("in_earlier").alias("in_earlier"), F.max("in_later").alias("in_later"))
        .where("in_earlier <> in_later")
        .groupBy(ride)
        .agg(F.array_sort(F.collect_set("place")).alias("places"))
    )
    names = F.array(*[F.lit(c) for c in TRIP_COLUMNS])
    listed = F.array_join(F.transform("places", lambda i: F.element_at(names, i + 1)), ",")
    return changes.join(columns, ride, "left").select(
        "file_name", "previous_file_id", F.col("later_id").alias("file_id"), "ride_id", "change",
        F.when(F.col("change") == "changed", F.coalesce(listed, F.lit(""))).alias("changed_columns"),
    )
