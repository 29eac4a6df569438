"""Near-duplicate documents by word shingles.

Sketches with banding propose pairs, and every link is confirmed on full shingle sets.
Documents with equal sets are collapsed first. In each bucket of a band all members are
compared with the bucket's smallest document only, which joins most copies of a text
without listing their pairs. Members that this leaves outside the component of that
document are then compared with all members, block by block, and only links to other
components are reported.

Defined results for odd rows: null or blank text has an empty set and links with nothing;
rows without an id are returned, kept and link with nothing; rows that share an id count
as one document with the links of all their texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclepulse.llm.components import components, saved, written
from cyclepulse.llm.sketch import band_keys, sketches
from cyclepulse.llm.words import distinct, mix, pieces, shingles, split_words, text_bytes

BANDS = 50
ROWS = 6
SIMILARITY = 0.75
BLOCK = 1024
_COLUMNS = 4096
_GROUP = ("low", "i", "j")


def _sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return distinct(*shingles(split_words(*text_bytes(texts))))


def _totals(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)))
    return (sums[first[1:]] - sums[first[:-1]]).view(np.int64)


def _lists(values: np.ndarray, first: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(values))


def _signatures(batches: Iterator[pa.RecordBatch], bands: int, rows: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(batch, "text"):
            codes, first = _sets(piece.column("text"))
            keys = band_keys(sketches(codes, first, bands * rows), bands)
            sizes = np.diff(first)
            ends = np.concatenate(([0], np.cumsum(np.where(sizes > 0, bands, 0))))
            columns = {
                "id": piece.column("id"),
                "size": pa.array(sizes.astype(np.int64)),
                "sum": pa.array(_totals(codes, first)),
                "mixed": pa.array(_totals(mix(codes ^ np.uint64(0x5851F42D4C957F2D)), first)),
                "keys": _lists(keys[sizes > 0].ravel(), ends),
            }
            yield pa.RecordBatch.from_pydict(columns)


def _confirmed(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for half in pieces(batch, "text_a"):
            for piece in pieces(half, "text_b"):
                one, first = _sets(piece.column("text_a"))
                two, start = _sets(piece.column("text_b"))
                linked = np.zeros(piece.num_rows, bool)
                for i in range(piece.num_rows):
                    x, y = one[first[i] : first[i + 1]], two[start[i] : start[i + 1]]
                    common = len(np.intersect1d(x, y, assume_unique=True))
                    linked[i] = common > 0 and 100 * common >= percent * (len(x) + len(y) - common)
                yield piece.select(["a", "b"]).filter(pa.array(linked))


def _links(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets reach the similarity."""
    with_texts = pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a").join(
        texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b"
    )
    return with_texts.mapInArrow(partial(_confirmed, percent=percent), "a long, b long")


def _common(one: np.ndarray, first: np.ndarray, two: np.ndarray, start: np.ndarray) -> np.ndarray:
    """How many shingles each set on one side shares with each set on the other."""
    codes, which = np.unique(np.concatenate((one, two)), return_inverse=True)
    sides = [(which[: len(one)], first), (which[len(one) :], start)]
    both = np.flatnonzero(np.isin(np.arange(len(codes)), sides[0][0]) & np.isin(np.arange(len(codes)), sides[1][0]))
    column = np.full(len(codes), -1)
    column[both] = np.arange(len(both))
    shared = np.zeros((len(first) - 1, len(start) - 1), np.float32)
    for low in range(0, len(both), _COLUMNS):
        tables = []
        for places, bounds in sides:
            owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
            inside = (column[places] >= low) & (column[places] < low + _COLUMNS)
            table = np.zeros((len(bounds) - 1, min(_COLUMNS, len(both) - low)), np.float32)
            table[owner[inside], column[places][inside] - low] = 1
            tables.append(table)
        shared += tables[0] @ tables[1].T
    return shared


def _bridges(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Compare loose documents with all others of their group; rows arrive sorted by group.

    A link is reported once for each component that the other document may belong to.
    """

    def judged(rows: pa.Table) -> pa.RecordBatch:
        loose = rows.column("loose").to_numpy()
        left, right = rows.filter(pa.array(loose)), rows.filter(pa.array(~loose))
        edges = np.zeros((0, 2), np.int64)
        if left.num_rows and right.num_rows:
            (one, first), (two, start) = (_sets(side.column("text").combine_chunks()) for side in (left, right))
            shared = _common(one, first, two, start)
            union = np.diff(first)[:, None] + np.diff(start)[None, :] - shared
            a, b = np.nonzero((100 * shared >= percent * union) & (shared > 0))
            edges = np.column_stack((left.column("id").to_numpy()[a], right.column("component").to_numpy()[b]))
            edges = np.unique(edges, axis=0)
        return pa.RecordBatch.from_arrays([pa.array(edges[:, 0].copy()), pa.array(edges[:, 1].copy())], ["a", "b"])

    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        places = np.column_stack([batch.column(name).to_numpy() for name in _GROUP])
        cuts = np.flatnonzero((places[1:] != places[:-1]).any(axis=1)) + 1
        for low, high in zip([0, *cuts], [*cuts, len(places)], strict=True):
            if high > low:
                if held and tuple(places[low]) != last:
                    yield judged(pa.Table.from_batches(held))
                    held = []
                last = tuple(places[low])
                held.append(batch.slice(low, high - low))
    if held:
        yield judged(pa.Table.from_batches(held))


def _missing_links(groups: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links between components inside a group.

    ``groups`` has ``low``, the document that a group was compared with, and its members
    with their components. Members outside that document's component are loose: only
    they are compared again, with every member, in blocks of at most about ``BLOCK``
    documents on either side.
    """
    first = groups.where("id = low").select("low", F.col("component").alias("main"))
    members = groups.join(first, "low").withColumn("loose", F.col("component") != F.col("main"))
    # Saved first, as a plain join lets Spark split a group that would fill one task.
    sizes = written(
        members.groupBy("low")
        .agg(F.count("*").alias("n"), F.count_if("loose").alias("n_loose"))
        .where("n_loose > 0")
        .selectExpr("low", "(n - 1) div {0} + 1 as blocks".format(BLOCK), "(n_loose - 1) div {0} + 1 as loose_blocks".format(BLOCK)),
        "near_duplicates",
    )
    sized = members.join(sizes, "low").withColumn("turn", F.xxhash64("id"))
    fields = ("low", "id", "component")
    left = sized.where("loose").selectExpr(
        *fields, "true as loose", "pmod(turn, loose_blocks) as i", "explode(sequence(0L, blocks - 1)) as j"
    )
    right = sized.selectExpr(
        *fields, "false as loose", "explode(sequence(0L, loose_blocks - 1)) as i", "pmod(turn, blocks) as j"
    )
    return (
        left.union(right)
        .join(texts, "id")
        .select(*_GROUP, "id", "component", "loose", "text")
        .repartition(*_GROUP)
        .sortWithinPartitions(*_GROUP)
        .mapInArrow(partial(_bridges, percent=percent), "a long, b long")
    )


def near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    similarity: float = SIMILARITY,
    bands: int = BANDS,
    rows: int = ROWS,
) -> DataFrame:
    """Group documents whose shingle sets reach a Jaccard similarity, directly or in steps.

    Returns one row per document: its id, ``n_shingles``, ``component_id`` (the smallest
    id of its group) and ``kept``, which holds for that smallest id. With the default 50
    bands of 6 coordinates, a pair at 0.75 is missed by all bands with a probability
    under 0.0001.
    """
    percent = round(100 * similarity)
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    signed = saved(
        texts.mapInArrow(
            partial(_signatures, bands=bands, rows=rows),
            "id long, size long, sum long, mixed long, keys array<long>",
        )
    )
    usable = signed.where("size > 0 and id is not null")
    same = ["size", "sum", "mixed"]
    lowest = usable.groupBy(same).agg(F.min("id").alias("low"), F.min_by("keys", "id").alias("keys"))
    copies = usable.join(lowest.select(*same, "low"), same).where("id <> low").select("id", "low")

    placed = lowest.select(F.col("low").alias("id"), F.explode("keys").alias("key"))
    buckets = placed.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    members = placed.join(buckets.select("key", "low"), "key")

    numbered = texts.where("id is not null")
    first_pairs = saved(members.where("id <> low").select(F.col("id").alias("a"), F.col("low").alias("b")).distinct())
    candidates = first_pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    near = numbered.join(candidates, "id", "left_semi")
    links = saved(_links(first_pairs, near, percent))

    roots = components(links)
    groups = saved(
        first_pairs.union(first_pairs.select("b", "b"))
        .distinct()
        .join(roots, F.col("a") == F.col("node"), "left")
        .select(F.col("b").alias("low"), F.col("a").alias("id"), F.coalesce("component", "a").alias("component"))
    )
    more = _missing_links(groups, near, percent)

    found = components(copies.union(links).union(more))
    return signed.join(found, signed.id == found.node, "left").select(
        signed.id.alias(id_column),
        F.col("size").alias("n_shingles"),
        F.coalesce("component", "id").alias("component_id"),
        F.col("component").isNull().alias("kept"),
    )


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
