"""Bounded samples of labelled documents, and the training split that labels come from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def part_of(key: Column, parts: int) -> Column:
    """The part, 0 to ``parts`` - 1, that a row's key puts it in: CRC-32 of the key as text."""
    return F.crc32(key.cast("string")) % parts


def labelled_sample(
    documents: DataFrame, labels: DataFrame, label: str, limit: int, parts: int, held_out: int, id_column: str, text_column: str
) -> DataFrame:
    """At most ``limit`` labelled texts outside the held-out part, as ``text`` and ``label``, in hashed order.

    Labels are chosen by a hash of their key, so every run takes the same ones. Only this
    bounded table of keys is broadcast; the documents are scanned where they lie.
    """
    key = F.col(id_column)
    chosen = (
        labels.where(key.isNotNull() & F.col(label).isin(0, 1) & (part_of(key, parts) != held_out))
        .select(key.alias("key"), F.col(label).cast("int").alias("label"), F.xxhash64(key).alias("turn"))
        .distinct()
        .orderBy("turn", "label")
        .limit(limit)
    )
    texts = documents.select(key.alias("key"), F.coalesce(text_column, F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "key").select("text", "label", "turn")
