"""Near-duplicate embeddings by cross-polytope hashing.

A vector is rotated at random by signs and fast Hadamard transforms, and hashed to its
nearest axis, that is its largest coordinate with its sign. Several such hashes name a
bucket, and each vector also enters the buckets of its next nearest axes, so that few
tables find almost all similar pairs. Every pair of a bucket is measured in double
precision. A pair that meets in several buckets counts only in the one with the smallest
key, which is the same from both ends, so links are counted without being listed.
Buckets with more than ``BLOCK`` vectors are compared block by block in separate tasks,
and equal vectors are compared through one of them.

Defined results for odd rows: vectors that are null, empty or zero, or hold a null or
non-finite component, link with nothing; vectors of different lengths never link; rows
that share an id count as one node with the links of all their vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclepulse.llm.components import components, saved
from cyclepulse.llm.words import mix

COSINE = 0.9
TABLES = 8
HASHES = 2
PROBES = 4
BLOCK = 2048


def hadamard(rows: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of each row; the length is a power of two."""
    count, size = rows.shape
    step = 1
    while step < size:
        pairs = rows.reshape(count, size // (2 * step), 2, step)
        rows = np.concatenate((pairs[:, :, :1] + pairs[:, :, 1:], pairs[:, :, :1] - pairs[:, :, 1:]), axis=2)
        rows = rows.reshape(count, size)
        step *= 2
    return rows / np.sqrt(size)


def bucket_keys(vectors: np.ndarray, tables: int, hashes: int, probes: int) -> np.ndarray:
    """``tables * probes`` bucket keys of each vector, the nearest bucket of each table first."""
    count, length = vectors.shape
    size = 1 << max(1, (length - 1).bit_length())
    padded = np.zeros((count, size))
    padded[:, :length] = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    out = np.zeros((count, tables, probes), np.uint64)
    for table in range(tables):
        keys = np.full((count, 1), table * 1_000_003 + length, np.uint64)
        losses = np.zeros((count, 1))
        for turn in range(hashes):
            signs = np.random.default_rng([table, turn, size]).choice([-1.0, 1.0], (3, size))
            rotated = padded
            for row in signs:
                rotated = hadamard(rotated * row)
            both = np.concatenate((rotated, -rotated), axis=1)
            near = np.argsort(-both, axis=1)[:, :probes]
            height = np.take_along_axis(both, near, axis=1)
            keys = mix(keys[:, :, None] * np.uint64(31) + near[:, None, :].astype(np.uint64) + np.uint64(1))
            losses = losses[:, :, None] + (height[:, :1] - height)[:, None, :] ** 2
            keys, losses = keys.reshape(count, -1), losses.reshape(count, -1)
            best = np.argsort(losses, axis=1, kind="stable")[:, :probes]
            keys, losses = np.take_along_axis(keys, best, axis=1), np.take_along_axis(losses, best, axis=1)
        out[:, table] = keys
    return out.reshape(count, -1).view(np.int64)


def _hashed(batches: Iterator[pa.RecordBatch], tables: int, hashes: int, probes: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = batch.column("vector").value_lengths().to_numpy()
        for length in np.unique(lengths):
            part = batch.filter(pa.array(lengths == length))
            vectors = part.column("vector").flatten().to_numpy().reshape(-1, length)
            keys = bucket_keys(vectors, tables, hashes, probes)
            lists = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, keys.shape[1], np.int32), keys.ravel())
            yield part.append_column("keys", lists)


def _compare(
    ids: np.ndarray, vectors: np.ndarray, keys: np.ndarray, copies: np.ndarray, left: np.ndarray, right: np.ndarray,
    key: int, cosine: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Links of each vector inside one bucket, and a node of its own component there.

    ``left`` and ``right`` are the two blocks to compare, equal if there is one.
    """
    near = vectors[left] @ vectors[right].T >= cosine
    rows, columns = np.nonzero(near)
    a, b = left[rows], right[columns]
    fresh = a < b if left is right else np.ones(len(a), bool)
    a, b = a[fresh], b[fresh]
    links = np.zeros(len(ids), np.int64)
    low = np.arange(len(ids))
    for k in range(0, len(a), 65_536):
        x, y = a[k : k + 65_536], b[k : k + 65_536]
        first = np.ones(len(x), bool)
        for column in range(keys.shape[1]):
            own = keys[x, column]
            first &= (own >= key) | ~(own[:, None] == keys[y]).any(axis=1)
        np.add.at(links, x[first], copies[y[first]])
        np.add.at(links, y[first], copies[x[first]])
    while len(a):
        before = low.copy()
        np.minimum.at(low, a, low[b])
        np.minimum.at(low, b, low[a])
        if (low == before).all():
            break
    return links, ids[low]


def _linked(batches: Iterator[pa.RecordBatch], cosine: float) -> Iterator[pa.RecordBatch]:
    """Compare rows that arrive sorted by bucket and pair of blocks."""
    held: list[pa.RecordBatch] = []

    def judged(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.combine_chunks()
        names = ("key", "one", "two", "block", "id", "copies")
        key, one, two, block, ids, copies = (rows.column(n).to_numpy() for n in names)
        new = (key[1:] != key[:-1]) | (one[1:] != one[:-1]) | (two[1:] != two[:-1])
        edges = np.concatenate(([0], np.flatnonzero(new) + 1, [len(key)]))
        vectors, keys = rows.column("vector").combine_chunks(), rows.column("keys").combine_chunks()
        found = ([], [], [])
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            if b - a < 2:
                continue
            inside = vectors.slice(a, b - a).flatten().to_numpy().reshape(b - a, -1)
            every = np.arange(b - a)
            left, right = (every, every) if one[a] == two[a] else (every[block[a:b] == one[a]], every[block[a:b] == two[a]])
            links, low = _compare(
                ids[a:b], inside, keys.slice(a, b - a).flatten().to_numpy().reshape(b - a, -1), copies[a:b],
                left, right, key[a], cosine,
            )
            some = (links > 0) | (low != ids[a:b])
            for out, values in zip(found, (ids[a:b], links, low), strict=True):
                out.append(values[some])
        columns = [pa.array(np.concatenate([np.zeros(0, np.int64), *x])) for x in found]
        return pa.RecordBatch.from_arrays(columns, ["id", "links", "low"])

    def place(batch: pa.RecordBatch, row: int) -> tuple:
        return tuple(batch.column(n)[row].as_py() for n in ("key", "one", "two"))

    for batch in batches:
        if not batch.num_rows:
            continue
        last = place(batch, batch.num_rows - 1)
        cut = batch.num_rows - 1
        while cut and place(batch, cut - 1) == last:
            cut -= 1
        if cut or (held and place(held[-1], 0) != last):
            yield judged(pa.Table.from_batches([*held, batch.slice(0, cut)]))
            held = []
        held.append(batch.slice(cut))
    if held:
        yield judged(pa.Table.from_batches(held))


def similar_vectors(
    embeddings: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    cosine: float = COSINE,
    tables: int = TABLES,
    hashes: int = HASHES,
    probes: int = PROBES,
) -> DataFrame:
    """Link vectors with a cosine of at least ``cosine`` and group them by links.

    Returns one row per vector: its id, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id reachable) and ``kept`` (true for that id).
    """
    rows = embeddings.select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector")
    )
    good = F.expr(
        "size(vector) > 0 and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
        " and exists(vector, x -> x <> 0)"
    )
    same = [F.xxhash64("vector").alias("key_a"), F.xxhash64(F.lit(1), "vector").alias("key_b")]
    marked = rows.select("id", F.when(good, F.col("vector")).alias("vector")).select("*", *same)
    usable = marked.where("vector is not null and id is not null")
    groups = saved(
        usable.groupBy("key_a", "key_b").agg(
            F.min("id").alias("low"), F.count("*").alias("copies"), F.min_by("vector", "id").alias("vector")
        )
    )
    unit = F.expr("transform(vector, x -> x / aggregate(vector, 0d, (s, y) -> s + (y / top) * (y / top), s -> sqrt(s)) / top)")
    hashed = saved(
        groups.withColumn("top", F.expr("array_max(transform(vector, x -> abs(x)))"))
        .select(F.col("low").alias("id"), "copies", unit.alias("vector"))
        .mapInArrow(
            partial(_hashed, tables=tables, hashes=hashes, probes=probes),
            "id long, copies long, vector array<double>, keys array<long>",
        )
    )
    placed = hashed.select("id", F.explode("keys").alias("key"))
    sizes = placed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    spread = (
        placed.join(sizes, "key")
        .withColumn("blocks", F.floor((F.col("n") - 1) / BLOCK) + 1)
        .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
        .withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
        .select("id", "key", "block", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"))
    )
    found = saved(
        spread.join(hashed, "id")
        .select("key", "one", "two", "block", "id", "copies", "vector", "keys")
        .repartition("key", "one", "two")
        .sortWithinPartitions("key", "one", "two")
        .mapInArrow(partial(_linked, cosine=cosine), "id long, links long, low long")
    )
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    copied = usable.join(groups.select("key_a", "key_b", "low"), ["key_a", "key_b"]).where("id <> low")
    roots = components(found.where("id <> low").select("id", "low").union(copied.select("id", "low")))
    totals = groups.join(counts, groups.low == counts.id, "left").select(
        "key_a", "key_b", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")
    )
    usable_key = F.when(F.col("vector").isNotNull() & F.col("id").isNotNull(), F.col("key_a"))
    return (
        marked.select("id", usable_key.alias("key_a"), "key_b")
        .join(totals, ["key_a", "key_b"], "left")
        .join(roots, F.col("id") == F.col("node"), "left")
        .select(
            F.col("id").alias(id_column),
            F.coalesce("links", F.lit(0)).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
            F.col("component").isNull().alias("kept"),
        )
    )


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of the ``embeddings`` table."""
    return similar_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
