"""Finding benchmark items inside documents, exact or changed.

A passage of a document is as long as the item, or shorter at either end of the document.
It matches if the word shingles of both, weighted by how often they occur, are similar
enough. Such a passage lacks at most a seventh of the item's shingles at the default
similarity, and as every change costs at least four, a long enough run of it is unchanged.

Candidates come from SimHash fingerprints of windows that fit into such a run: one for every
place of a document, and one for every window of an item. A fingerprint is cut into one block
more than the bits in which two may differ, so those that differ in no more bits agree in at
least one block, and looking up blocks misses none of them. Around every hit, the similarity
of every passage is then counted exactly.

Items are read in groups of bounded size, one scan of the documents per group, and only
one group at a time is held by the driver and the tasks.

Defined results for odd rows: texts without words match nothing; items of fewer than five
words match only exactly; rows of equal items are all reported; ids may be null or repeated.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclepulse.llm.components import written
from cyclepulse.llm.words import SHINGLE_WORDS, pieces, shingles, split_words, text_bytes

SIMILARITY = 0.75
ITEM_BYTES = 4_000_000
#: Bits in which the fingerprints of two windows may differ, and where their blocks begin and end.
RADIUS = 2
BLOCKS = ((0, 21), (21, 42), (42, 64))
#: Shingles in a window, by the fewest shingles of the items that it is for.
WIDTHS = ((30, 7), (3, 3), (1, 1))


class Index(NamedTuple):
    """Windows of items that have the same shingle size and window width.

    ``codes[first[i]:first[i + 1]]`` are all shingles of item ``i``, in order. Window ``k`` has
    the fingerprint ``marks[k]`` and belongs to ``items[k]``. For each block of the fingerprints,
    ``tables`` has its sorted values, the windows in that order, and which values occur at all.
    """

    size: int
    width: int
    keys: np.ndarray
    codes: np.ndarray
    first: np.ndarray
    marks: np.ndarray
    items: np.ndarray
    tables: list[tuple[np.ndarray, np.ndarray, np.ndarray]]


def fingerprints(codes: np.ndarray, width: int) -> np.ndarray:
    """SimHash of the ``width`` codes from every place on: each bit as most of them have it.

    The bits of seven codes are added up as binary numbers of three digits, for all 64
    places of a word at once; four or more of them set the highest digit.
    """
    count = max(0, len(codes) - width + 1)
    part = [codes[k : k + count] for k in range(width)]
    majority = lambda a, b, c: (a & b) | (c & (a | b))
    if width == 1:
        return part[0]
    if width == 3:
        return majority(*part)
    a, b, c, d, e, f, g = part
    one, two = a ^ b ^ c, d ^ e ^ f
    return majority(majority(a, b, c), majority(d, e, f), majority(one, two, g))


def _block(marks: np.ndarray, low: int, high: int) -> np.ndarray:
    return (marks >> np.uint64(low) & np.uint64((1 << high - low) - 1)).astype(np.int64)


def build_index(keys: np.ndarray, texts: pa.Array) -> list[Index]:
    """Index a group of item texts, by shingle size and window width."""
    words = split_words(*text_bytes(texts))
    all_codes, all_first = shingles(words)
    sizes = np.minimum(np.diff(words.first), SHINGLE_WORDS)
    lengths = np.diff(all_first)
    widths = np.select([lengths >= least for least, _ in WIDTHS], [width for _, width in WIDTHS], 0)
    out = []
    for size, width in np.unique(np.column_stack((sizes, widths))[sizes > 0], axis=0).tolist():
        own = np.flatnonzero((sizes == size) & (widths == width))
        first = np.concatenate(([0], np.cumsum(lengths[own])))
        item = np.repeat(np.arange(len(own)), lengths[own])
        place = np.arange(first[-1]) - first[item]
        codes = all_codes[place + all_first[own][item]]
        # Windows side by side, and one more that ends with the item.
        last = lengths[own][item] - width
        begins = np.flatnonzero((place <= last) & ((place % width == 0) | (place == last)))
        marks = fingerprints(codes, width)[begins]
        tables = []
        for low, high in BLOCKS:
            values = _block(marks, low, high)
            order = np.argsort(values, kind="stable")
            known = np.zeros(1 << high - low, bool)
            known[values] = True
            tables.append((values[order], order, known))
        out.append(Index(size, width, keys[own], codes, first, marks, item[begins], tables))
    return out


def candidates(codes: np.ndarray, first: np.ndarray, index: Index) -> np.ndarray:
    """Rows of text, item, and the first and last place in the text where a window of the item fits."""
    marks = fingerprints(codes, index.width)
    hits = [np.zeros((2, 0), np.int64)]
    for (low, high), (values, order, known) in zip(BLOCKS, index.tables, strict=True):
        blocks = _block(marks, low, high)
        place = np.flatnonzero(known[blocks])
        begin, end = (np.searchsorted(values, blocks[place], side) for side in ("left", "right"))
        counts = end - begin
        turn = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        window, place = order[np.repeat(begin, counts) + turn], np.repeat(place, counts)
        near = np.bitwise_count(marks[place] ^ index.marks[window]) <= RADIUS
        hits.append(np.stack((place[near], index.items[window[near]])))
    place, item = np.concatenate(hits, axis=1)
    text = np.searchsorted(first, place, "right") - 1
    inside = place + index.width <= first[text + 1]
    place, item, text = place[inside], item[inside], text[inside]
    if not len(place):
        return np.zeros((0, 4), np.int64)
    order = np.lexsort((place, item, text))
    place, item, text = place[order], item[order], text[order]
    new = np.flatnonzero(np.concatenate(([True], (item[1:] != item[:-1]) | (text[1:] != text[:-1]))))
    begin = first[text[new]]
    return np.column_stack((text[new], item[new], place[new] - begin, place[np.append(new[1:], len(place)) - 1] - begin))


def best_passage(text: np.ndarray, item: np.ndarray, low: int, high: int, similarity: float) -> tuple[float, int] | None:
    """The most similar passage that holds a place from ``low`` to ``high``, if it is similar enough.

    Both arrays are shingles in order. Returns the similarity and where the passage begins.
    Of equally similar passages, the one in line with most of the item's shingles is taken.
    """
    size = len(item)
    base, left = low - size + 1, max(0, low - size + 1)
    values, offsets, counts = np.unique(item, return_index=True, return_counts=True)
    part = text[left : high + size]
    which = np.minimum(np.searchsorted(values, part), len(values) - 1)
    place = np.flatnonzero(values[which] == part)
    if len(place) < similarity * size:
        return None
    which = which[place]
    order = np.argsort(which, kind="stable")
    place, which = place[order] + left, which[order]
    # A shingle adds to a passage unless the passage has as many of its kind before it as the item.
    begins = place - size + 1
    earlier = np.arange(len(place)) - counts[which]
    full = (earlier >= 0) & (which[earlier] == which)
    begins[full] = np.maximum(begins[full], place[earlier[full]] + 1)
    span = high - base + 1
    change = np.bincount(np.clip(begins - base, 0, span), minlength=span + 1)
    change -= np.bincount(np.minimum(place + 1 - base, span), minlength=span + 1)
    shared = np.cumsum(change)[:span]
    at = np.arange(base, high + 1)
    alike = shared / (size + np.minimum(at + size, len(text)) - np.maximum(at, 0) - shared)
    best = alike.max()
    if best < similarity:
        return None
    equal = np.flatnonzero(alike == best)
    line = place - offsets[which] - base
    votes = np.bincount(line[(line >= 0) & (line < span)], minlength=span)
    return float(best), max(0, int(at[equal[np.argmax(votes[equal])]]))


def _found(batches: Iterator[pa.RecordBatch], indexes: list[Index], similarity: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(batch, "text"):
            words = split_words(*text_bytes(piece.column("text")))
            rows = []
            runs = {size: shingles(words, size) for size in {index.size for index in indexes}}
            for index in indexes:
                codes, first = runs[index.size]
                for text, item, low, high in candidates(codes, first, index).tolist():
                    own = index.codes[index.first[item] : index.first[item + 1]]
                    best = best_passage(codes[first[text] : first[text + 1]], own, low, high, similarity)
                    if best:
                        rows.append((text, int(index.keys[item]), best[1], best[0]))
            texts, keys, begins, alike = zip(*rows, strict=True) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [
                    piece.column("id").take(pa.array(texts, pa.int64())),
                    pa.array(keys, pa.int64()),
                    pa.array(begins, pa.int64()),
                    pa.array(alike, pa.float64()),
                ],
                ["id", "key", "first_word", "similarity"],
            )


def contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    similarity: float = SIMILARITY,
) -> DataFrame:
    """Documents that hold a benchmark item, with one row per document and item.

    Returns the document's id, the item's id, ``first_word`` (words of the document
    before the passage) and ``similarity`` of the most similar passage. The windows are made
    for a similarity of 0.75 or more; a lower one is refused.
    """
    if similarity < SIMILARITY:
        raise ValueError(f"similarity must be at least {SIMILARITY}")
    items = benchmark.select(
        F.col(item_column).alias("item"),
        F.coalesce(item_text_column, F.lit("")).alias("item_text"),
        F.xxhash64(item_text_column).alias("key"),
    )
    texts = items.groupBy("key").agg(F.min("item_text").alias("item_text"))
    blocks = (texts.agg(F.sum(F.octet_length("item_text"))).first()[0] or 0) // ITEM_BYTES + 1
    kind = documents.schema[id_column].dataType.simpleString()
    read = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    parts = []
    for block in range(blocks):  # each is finished before the next one is read
        held = texts.where(F.pmod("key", F.lit(blocks)) == block).toArrow().combine_chunks()
        texts_held = pa.array(held.column("item_text").to_pylist(), pa.string())
        indexes = build_index(held.column("key").to_numpy(), texts_held)
        found = read.mapInArrow(
            partial(_found, indexes=indexes, similarity=similarity),
            f"id {kind}, key long, first_word long, similarity double",
        )
        parts.append(written(found, "contamination"))
    return (
        reduce(DataFrame.union, parts)
        .join(items.select("key", "item"), "key")
        .select(F.col("id").alias(id_column), F.col("item").alias(item_column), "first_word", "similarity")
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Items of ``benchmark`` found in ``documents``."""
    return contaminated(
        spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet")
    )
