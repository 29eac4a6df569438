"""Removal of long byte strings that occur more than once in a corpus.

A string is repeated if it starts at two places, in one text or in two. Texts that occur
as a whole more than once are recognised by their hashes and compared through one
representative. For the others, content-defined anchors show which strings can have a
partner: only the surroundings of anchors that occur again are looked at. Equal
surroundings are collapsed first. Different ones of an anchor go to the same shard, so
that a suffix array of each shard, with the common prefixes of neighbours, decides every
string and no two shards have to be merged. An anchor with more than about ``HOT``
different surroundings, such as that of a notice printed in a third of all texts, would
overfill its shard; its strings are grouped by 128-bit hashes instead, pre-combined on
every executor.

Defined results for odd rows: null text counts as empty and loses nothing; rows are
judged by their texts alone, so ids may be null or repeated.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclepulse.llm.anchors import anchored_runs, gram_hashes
from cyclepulse.llm.components import written
from cyclepulse.llm.suffixes import common_prefixes, packed_bytes, suffix_order
from cyclepulse.llm.words import pieces, text_bytes

LENGTH = 400
HOT = 4096
SHARD_BYTES = 2_000_000
_KEY = ["key_a", "key_b"]
_FORM = ["anchor", "form"]
_written = partial(written, name="repeats")


def _runs(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(batch, "text"):
            content, first = text_bytes(piece.column("text"))
            starts, stops, anchors = anchored_runs(content, first, length)
            text = np.searchsorted(first, starts, "right") - 1
            columns = {name: piece.column(name).take(pa.array(text)) for name in ("row", *_KEY)}
            columns["start"] = pa.array((starts - first[text]).astype(np.int32))
            columns["stop"] = pa.array((stops - first[text]).astype(np.int32))
            columns["anchor"] = pa.array(anchors.view(np.int64))
            yield pa.RecordBatch.from_pydict(columns)


def _segments(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The bytes of every run of a text that may be repeated."""
    for batch in batches:
        for piece in pieces(batch, "text"):
            content, first = text_bytes(piece.column("text"))
            runs = piece.column("runs")
            text = np.repeat(np.arange(piece.num_rows), runs.value_lengths().to_numpy(zero_copy_only=False))
            fields = runs.flatten()
            starts, stops = (fields.field(k).to_numpy(zero_copy_only=False) for k in ("start", "stop"))
            whole = content.tobytes()
            bodies = [
                whole[a : b + length - 1]
                for a, b in zip(first[text] + starts, first[text] + stops, strict=True)
            ]
            columns = {name: piece.column(name).take(pa.array(text)) for name in _KEY}
            columns |= {name: fields.field(name) for name in ("start", "anchor")}
            yield pa.RecordBatch.from_pydict(columns | {"body": pa.array(bodies, pa.binary())})


def repeated_starts(bodies: list[bytes], length: int) -> list[np.ndarray]:
    """For every distinct body, which of its strings of ``length`` bytes start anywhere else too.

    Each body is a run of neighbouring strings: all that fit into it count.
    """
    sizes = np.array([len(b) for b in bodies])
    content = np.frombuffer(b"".join(bodies), np.uint8)
    stops = np.cumsum(sizes)
    firsts = stops - sizes
    lasts = stops - length + 1
    ends = np.repeat(stops.astype(np.int32), sizes)
    packed = packed_bytes(content, ends)
    order = suffix_order(packed, ends)
    order = order[ends[order] - order >= length]
    shared = common_prefixes(packed, ends, order, firsts, lasts, length)
    twice = shared[order] >= length
    found = np.zeros(len(content), bool)
    found[order] = twice | np.append(twice[1:], False)
    return [found[a:b] for a, b in zip(firsts, lasts, strict=True)]


def _spans(starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Neighbouring repeated starts as covered byte spans."""
    edge = np.flatnonzero(np.diff(np.concatenate(([0], starts.astype(np.int8), [0]))))
    return edge[::2], edge[1::2] + length - 1


def _judge(rows: pa.Table, length: int) -> pa.RecordBatch:
    """Repeated spans of each body, which are all different; positions count from the body's start."""
    spans = [_spans(x, length) for x in repeated_starts(rows.column("body").to_pylist(), length)]
    which = pa.array(np.repeat(np.arange(len(spans)), [len(lows) for lows, _ in spans]))
    columns = {name: rows.column(name).combine_chunks().take(which) for name in _FORM}
    for side, name in enumerate(("low", "high")):
        columns[name] = pa.array(np.concatenate([np.zeros(0, np.int64), *(span[side] for span in spans)]))
    return pa.RecordBatch.from_pydict(columns)


def _shards(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Judge runs that arrive sorted by anchor, in shards that end between two anchors."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        for piece in pieces(batch, "body", SHARD_BYTES // 4):
            anchors = piece.column("anchor").to_numpy()
            if size >= SHARD_BYTES:
                last = held[-1].column("anchor")[-1].as_py()
                cut = int(np.argmax(anchors != last)) if (anchors != last).any() else len(anchors)
                if cut:
                    held.append(piece.slice(0, cut))
                if cut < len(anchors):
                    yield _judge(pa.Table.from_batches(held), length)
                    held, size = [], 0
                    piece = piece.slice(cut)
                else:
                    continue
            held.append(piece)
            size += piece.column("body").nbytes
    if held:
        yield _judge(pa.Table.from_batches(held), length)


def _digests(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(batch, "body", SHARD_BYTES // 4):
            content, first = text_bytes(piece.column("body"))
            text = np.repeat(np.arange(piece.num_rows), np.diff(first) - length + 1)
            at = np.arange(len(text)) - np.concatenate(([0], np.cumsum(np.diff(first) - length + 1)))[text]
            columns = {name: piece.column(name).take(pa.array(text)) for name in _FORM}
            columns["low"] = pa.array(at)
            for k, name in enumerate(("digest_a", "digest_b")):
                columns[name] = pa.array(gram_hashes(content, length, k)[first[text] + at].view(np.int64))
            yield pa.RecordBatch.from_pydict(columns)


def _cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(batch, "text"):
            content, first = text_bytes(piece.column("text"))
            whole = memoryview(content.tobytes())
            out = {"n_removed": [], "n_spans": [], "kept": []}
            for i, (spans, copied) in enumerate(
                zip(piece.column("spans").to_pylist(), piece.column("copied").to_pylist(), strict=True)
            ):
                at, end = int(first[i]), int(first[i + 1])
                spans = [{"low": 0, "high": end - at}] if copied else sorted(spans or [], key=lambda s: s["low"])
                kept, reached, runs, removed = [], 0, 0, 0
                for span in spans:
                    if runs == 0 or span["low"] > reached:
                        kept.append(whole[at + reached : at + span["low"]])
                        removed += span["high"] - span["low"]
                        runs, reached = runs + 1, span["high"]
                    elif span["high"] > reached:
                        removed += span["high"] - reached
                        reached = span["high"]
                kept.append(whole[at + reached : end])
                out["n_removed"].append(removed)
                out["n_spans"].append(runs)
                out["kept"].append(b"".join(kept))
            columns = {"id": piece.column("id"), "n_bytes": pa.array(np.diff(first))}
            columns |= {k: pa.array(out[k], pa.int64()) for k in ("n_removed", "n_spans")}
            columns["kept"] = pa.array(out["kept"], pa.binary())
            yield pa.RecordBatch.from_pydict(columns)


def without_repeats(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    length: int = LENGTH,
    hot: int = HOT,
) -> DataFrame:
    """Remove every byte that a repeated string of ``length`` bytes covers.

    Overlapping places count, and all strings are judged on the texts as given. Returns
    one row per document: its id, ``n_bytes`` of the text in UTF-8, ``n_removed``,
    ``n_spans`` (maximal removed runs) and ``kept``, the remaining bytes. A cut can fall
    inside a character, so these are bytes, not text.
    """
    texts = documents.select(
        F.col(id_column).alias("id"),
        F.coalesce(text_column, F.lit("")).alias("text"),
    ).select(
        "*",
        F.xxhash64("id").alias("row"),
        F.xxhash64("text").alias("key_a"),
        F.xxhash64(F.lit(1), "text").alias("key_b"),
    )
    long_texts = texts.where(F.octet_length("text") >= length)
    copies = _written(
        long_texts.groupBy(_KEY).agg(F.count("*").alias("n"), F.min("row").alias("chosen")).where("n > 1")
    )
    runs = _written(
        long_texts.select("row", *_KEY, "text").mapInArrow(
            partial(_runs, length=length),
            "row long, key_a long, key_b long, start int, stop int, anchor long",
        )
    )
    runs = runs.join(copies, _KEY, "left").where("chosen is null or row = chosen")
    again = runs.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    wanted = (
        runs.join(again, "anchor")
        .groupBy("row", *_KEY)
        .agg(F.collect_list(F.struct("start", "stop", "anchor")).alias("runs"))
    )
    segments = _written(
        long_texts.join(wanted, ["row", *_KEY])
        .select(*_KEY, "text", "runs")
        .mapInArrow(partial(_segments, length=length), "key_a long, key_b long, start int, anchor long, body binary")
        .withColumn("form", F.xxhash64("body"))
    )
    forms = segments.groupBy(_FORM).agg(F.count("*").alias("n"), F.any_value("body").alias("body"))
    # Saved on its own, so that Spark knows its size before it joins it to the anchors' surroundings.
    crowded = _written(
        segments.groupBy("anchor").agg(F.approx_count_distinct("form").alias("forms")).where(F.col("forms") > hot)
    )
    forms = _written(forms.join(crowded, "anchor", "left"))
    copied = forms.where("n > 1").select(*_FORM, F.lit(0).cast("long").alias("low"), F.octet_length("body").alias("high"))
    settled = (
        forms.where("forms is null")
        .select(*_FORM, "body")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(partial(_shards, length=length), "anchor long, form long, low long, high long")
    )
    digests = (
        forms.where("forms is not null")
        .select(*_FORM, "body")
        .mapInArrow(partial(_digests, length=length), "anchor long, form long, low long, digest_a long, digest_b long")
    )
    twice = digests.groupBy("digest_a", "digest_b").agg(F.count("*").alias("n")).where("n > 1")
    merged = digests.join(twice, ["digest_a", "digest_b"]).select(*_FORM, "low", F.col("low") + length)
    spans = (
        segments.select(*_KEY, "start", *_FORM)
        .join(settled.union(merged).union(copied), _FORM)
        .select(*_KEY, (F.col("start") + F.col("low")).alias("low"), (F.col("start") + F.col("high")).alias("high"))
        .groupBy(_KEY)
        .agg(F.collect_list(F.struct("low", "high")).alias("spans"))
    )
    marks = spans.join(copies.select(*_KEY, F.lit(True).alias("copied")), _KEY, "full")
    return (
        texts.join(marks, _KEY, "left")
        .select("id", "text", "spans", F.coalesce("copied", F.lit(False)).alias("copied"))
        .mapInArrow(
            _cleaned,
            f"id {documents.schema[id_column].dataType.simpleString()}, "
            "n_bytes long, n_removed long, n_spans long, kept binary",
        )
        .withColumnRenamed("id", id_column)
    )


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Each text of ``documents`` without its repeated 400-byte strings, and the digest of what remains.

    ``text`` has the replacement character where a cut fell inside a character; the digest is
    that of the remaining bytes as they are.
    """
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return without_repeats(documents).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"),
    )
