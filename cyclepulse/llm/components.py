"""Connected components of a graph of links, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclepulse.session import ensure_checkpoint_dir, run_folder


def saved(table: DataFrame) -> DataFrame:
    """Write ``table`` to the shared checkpoint folder and go on from there."""
    ensure_checkpoint_dir(table.sparkSession)
    return table.checkpoint()


def written(table: DataFrame, name: str) -> DataFrame:
    """Write ``table`` as Parquet to a new folder for ``name`` in the shared checkpoint folder and read it back."""
    folder = run_folder(table.sparkSession, name)
    table.write.parquet(folder)
    return table.sparkSession.read.parquet(folder)


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Tie every node's larger (or its smaller) neighbours to its smallest neighbour."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    tied = both.join(least, "a")
    if large:
        moved = tied.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        own = least.select("a", F.col("low").alias("b"))
        moved = tied.where("b < a").select(F.col("b").alias("a"), F.col("low").alias("b")).union(own)
    return moved.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has two columns of node ids; direction, repeats and links of a node to
    itself do not matter. Returns ``node`` and ``component`` for every node that is not
    itself the smallest of its component. Each turn is two pre-combined aggregates, and
    the number of turns grows with the logarithm of the longest path.
    """
    a, b = links.columns
    ends = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b")
    now = saved(ends.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        after = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == state or not after[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = after
        now = saved(_star(_star(now, large=True), large=False))
