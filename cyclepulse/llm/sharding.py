"""Stable assignment of rows to shards by jump consistent hashing.

A row's shard follows from its key and the number of shards alone. When a shard is
appended, only the rows that move into it change places.

Defined results for odd rows: null text has no bytes; rows with equal keys, null keys
included, share a shard.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclepulse.llm.components import saved

SHARDS = 8


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each 64-bit key; a key visits only the shards it would have jumped to."""
    state = keys.astype(np.uint64)
    shard = np.zeros(len(keys), np.int64)
    moving = np.arange(len(keys))
    while len(moving):
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = (state[moving] >> np.uint64(33)).astype(np.float64) + 1
        after = ((shard[moving] + 1) * (2.0**31 / draw)).astype(np.int64)
        going = after < shards
        moving = moving[going]
        shard[moving] = after[going]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """Column of the shard, 0 to ``shards`` - 1, of each value of ``key``."""

    @F.pandas_udf("int")
    def jump(codes: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(codes.to_numpy().view(np.uint64), shards).astype(np.int32))

    return jump(F.xxhash64(key))


def sharded(documents: DataFrame, shards: int = SHARDS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Give every document its shard and a slot there, without gaps from 0.

    Returns the id, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``, ``law``
    (always ``key``), ``shard``, ``slot`` and ``grown_shard``, the shard with one more of
    them. Rows are numbered within each shard and input partition, and partitions are
    added up, so no task holds a whole shard.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    placed = saved(
        documents.select(
            F.col(id_column).alias("id"),
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            shard_of(F.col(id_column), shards).alias("shard"),
            shard_of(F.col(id_column), shards + 1).alias("grown_shard"),
        )
    ).withColumns({"part": F.spark_partition_id(), "line": F.monotonically_increasing_id()})
    counts = placed.groupBy("shard", "part").agg(F.count("*").alias("n"))
    before = counts.selectExpr(
        "shard", "part", "sum(n) over (partition by shard order by part rows unbounded preceding) - n as before"
    )
    numbered = placed.withColumn("own", F.expr("row_number() over (partition by shard, part order by line)"))
    return numbered.join(before, ["shard", "part"]).select(
        F.col("id").alias(id_column),
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        "shard",
        (F.col("before") + F.col("own") - 1).alias("slot"),
        "grown_shard",
    )


def write_shards(documents: DataFrame, path: str, shards: int = SHARDS, id_column: str = "doc_id") -> None:
    """Write whole rows in one folder per shard, each as as many files as its size asks for."""
    rows = documents.withColumn("shard", shard_of(F.col(id_column), shards))
    rows.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def document_sharding(spark: SparkSession, folder: str) -> DataFrame:
    """Shards of the ``documents`` table."""
    return sharded(spark.read.parquet(f"{folder}/documents.parquet"))
