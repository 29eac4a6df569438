"""Data-quality audits: overview, null counts, duplicates and conflicting ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, TimestampNTZType, TimestampType


def _example_text(field):
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (DoubleType, FloatType)):
        # Smallest value ignoring NaN, which sorts above every number in Spark.
        return F.min(F.when(~F.isnan(c), c)).cast("string")
    if isinstance(field.dataType, (TimestampNTZType, TimestampType)):
        return F.min(c).cast("string")
    return F.min(c).cast("string")


def table_overview(df: DataFrame) -> DataFrame:
    """One row per column: Spark type name, row count and a repeatable example value.

    The example is the smallest non-null value rendered as text (strings by code
    point), so it is the same on every run and every partitioning.
    """
    parts = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            _example_text(f).alias("example"),
        )
        for f in df.schema.fields
    ]
    agg = df.agg(F.count(F.lit(1)).alias("n_rows"), F.array(*parts).alias("_cols"))
    return agg.select("n_rows", F.inline("_cols")).select(
        "column_name", "data_type", "n_rows", "example"
    )


def null_counts(df: DataFrame) -> DataFrame:
    """(column_name, n_null) for the columns holding at least one null, in one pass."""
    counts = df.agg(
        *[F.count_if(F.col(f"`{c}`").isNull()).cast("long").alias(c) for c in df.columns]
    )
    return counts.unpivot([], df.columns, "column_name", "n_null").where("n_null > 0")


def duplicate_rows(df: DataFrame) -> DataFrame:
    """(n_rows, n_distinct, n_duplicate) over whole-row equality, null equal to null.

    Grouping on every column pre-aggregates map-side, so repeated rows collapse
    before the shuffle; nothing is removed from the input.
    """
    groups = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("c"))
    return groups.agg(
        F.sum("c").cast("long").alias("n_rows"), F.count(F.lit(1)).cast("long").alias("n_distinct")
    ).select(
        F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
        "n_distinct",
        (F.coalesce("n_rows", F.lit(0)) - F.col("n_distinct")).alias("n_duplicate"),
    )


def conflicting_ids(df: DataFrame, id_col: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Ids carried by rows that differ in some column: (id, n_rows, n_versions >= 2).

    Two aggregates, both pre-combined map-side: whole rows collapse into versions
    (shuffled on every column, so even an id carried by a third of the table spreads
    over many tasks), then versions collapse into one count per id.
    """
    cols = list(columns or df.columns)
    versions = df.groupBy(*[F.col(f"`{c}`") for c in cols]).agg(F.count(F.lit(1)).alias("c"))
    return (
        versions.groupBy(id_col)
        .agg(F.sum("c").cast("long").alias("n_rows"), F.count(F.lit(1)).cast("long").alias("n_versions"))
        .where(F.col("n_versions") >= 2)
    )
