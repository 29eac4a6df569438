"""Quality scores by gradient-boosted trees over statistics of each text.

Statistics are cut into histogram bins once, and each split is chosen from sums per bin.
Trees are complete binary trees held in flat arrays, so a batch of texts goes down all of
them with one array lookup per level.

Defined results for odd rows: null and empty texts are scored by their statistics, which
are all zero; labels other than 0 and 1 are not learned from.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclepulse.llm.samples import labelled_sample, part_of
from cyclepulse.llm.words import mix, pieces, split_words, text_bytes

SAMPLE = 20_000
THRESHOLD = 0.5
PARTS, HELD_OUT = 3, 1
BINS = 64
_KINDS = {
    "upper": range(65, 91),
    "lower": range(97, 123),
    "digit": range(48, 58),
    "space": (32, 9),
    "line": (10,),
    "stop": b".,",
    "exclaim": b"!?",
    "symbol": b"#$%&*+<=>@^_`{|}~/\\[]",
    "other": [b for b in b"\"'():;-"],
    "wide": range(128, 256),
}
_LINES = np.zeros(256, bool)
_LINES[10] = True


class Trees(NamedTuple):
    """Complete trees of equal depth: per tree a feature and limit for each inner node, and leaf values."""

    features: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray
    base: float


def _distinct_share(codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    both = np.sort((codes >> np.uint64(24)) | (text.astype(np.uint64) << np.uint64(40)))
    fresh = np.concatenate((both[:1] == both[:1], both[1:] != both[:-1]))
    found = np.bincount((both[fresh] >> np.uint64(40)).astype(np.int64), minlength=len(first) - 1)
    return found / np.maximum(np.diff(first), 1)


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of numbers per text: sizes, shares of kinds of characters, and repetition."""
    content, first = text_bytes(texts)
    size = np.diff(first)
    words, lines = split_words(content, first), split_words(content, first, _LINES)
    count, line_count = np.diff(words.first), np.diff(lines.first)
    shares = []
    for kind in _KINDS.values():
        mark = np.zeros(256, np.int64)
        mark[list(kind)] = 1
        sums = np.concatenate(([0], np.cumsum(mark[content])))
        shares.append((sums[first[1:]] - sums[first[:-1]]) / np.maximum(size, 1))
    lengths = np.concatenate(([0], np.cumsum(words.ends - words.starts)))
    squares = np.concatenate(([0], np.cumsum((words.ends - words.starts) ** 2)))
    mean = (lengths[words.first[1:]] - lengths[words.first[:-1]]) / np.maximum(count, 1)
    spread = (squares[words.first[1:]] - squares[words.first[:-1]]) / np.maximum(count, 1) - mean**2
    pairs = mix(words.codes[:-1] * np.uint64(3) ^ words.codes[1:]) if len(words.codes) else words.codes
    pairs = np.append(pairs, np.zeros(len(words.codes) - len(pairs), np.uint64))
    columns = [
        np.log1p(size), np.log1p(count), np.log1p(line_count), mean, np.sqrt(np.maximum(spread, 0)),
        _distinct_share(words.codes, words.first), _distinct_share(pairs, words.first),
        _distinct_share(lines.codes, lines.first), count / np.maximum(line_count, 1), *shares,
    ]
    return np.column_stack(columns)


def fit(rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15) -> Trees:
    """Boost trees on the logistic loss; a constant if there is nothing to tell apart."""
    share = np.clip(labels.mean() if len(labels) else 0.5, 0.001, 0.999)
    base = float(np.log(share / (1 - share)))
    inner = 2**depth - 1
    features, limits = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    leaves = np.zeros((trees, inner + 1))
    if len(labels) == 0:
        return Trees(features, limits, leaves, base)
    cuts = np.quantile(rows, np.arange(1, BINS) / BINS, axis=0)
    binned = np.column_stack([np.searchsorted(cuts[:, k], rows[:, k], "left") for k in range(rows.shape[1])])
    width = rows.shape[1]
    score = np.full(len(labels), base)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-score))
        slope, bend = labels - chance, chance * (1 - chance)
        node = np.zeros(len(labels), np.int64)
        for level in range(depth):
            nodes = 2**level
            place = ((node[:, None] * width + np.arange(width)) * BINS + binned).ravel()
            shape = (nodes, width, BINS)
            up = np.cumsum(np.bincount(place, np.repeat(slope, width), nodes * width * BINS).reshape(shape), axis=2)
            down = np.cumsum(np.bincount(place, np.repeat(bend, width), nodes * width * BINS).reshape(shape), axis=2)
            all_up, all_down = up[:, :, -1:], down[:, :, -1:]
            gain = up**2 / (down + 1) + (all_up - up) ** 2 / (all_down - down + 1) - all_up**2 / (all_down + 1)
            gain[(down < 1) | (all_down - down < 1)] = 0
            best = gain.reshape(nodes, -1).argmax(axis=1)
            feature, cut = best // BINS, np.minimum(best % BINS, BINS - 2)
            useful = gain.reshape(nodes, -1).max(axis=1) > 1e-9
            at = slice(nodes - 1, 2 * nodes - 1)
            features[tree, at] = feature
            limits[tree, at] = np.where(useful, cuts[cut, feature], np.inf)
            node = 2 * node + (rows[np.arange(len(rows)), feature[node]] > limits[tree, at][node])
        up, down = np.bincount(node, slope, inner + 1), np.bincount(node, bend, inner + 1)
        leaves[tree] = rate * up / (down + 1)
        score += leaves[tree][node]
    return Trees(features, limits, leaves, base)


def predict(model: Trees, rows: np.ndarray) -> np.ndarray:
    """The chance of label 1 for each row of statistics."""
    trees, inner = model.features.shape
    node = np.zeros((len(rows), trees), np.int64)
    own, tree = np.arange(len(rows))[:, None], np.arange(trees)[None, :]
    while inner:
        node = 2 * node + 1 + (rows[own, model.features[tree, node]] > model.limits[tree, node])
        inner //= 2
    total = model.base + model.leaves[tree, node - model.features.shape[1]].sum(axis=1)
    return 1 / (1 + np.exp(-total))


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(batch, "text"):
            rows = statistics(piece.column("text"))
            lists = pa.ListArray.from_arrays(np.arange(0, rows.size + 1, rows.shape[1], np.int32), rows.ravel())
            yield pa.RecordBatch.from_arrays([piece.column("turn"), piece.column("label"), lists], ["turn", "label", "row"])


def learned_trees(sample: DataFrame) -> Trees:
    """Fit on a bounded sample of ``text`` and ``label``; only its statistics reach the driver."""
    measured = sample.select("turn", "label", "text").mapInArrow(_measured, "turn long, label int, row array<double>")
    table = measured.toArrow().sort_by([("turn", "ascending"), ("label", "ascending")]).combine_chunks()
    if not table.num_rows:
        return fit(np.zeros((0, 1)), np.zeros(0))
    rows = table.column("row").combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)
    return fit(rows, table.column("label").to_numpy().astype(float))


def _scored(batches: Iterator[pa.RecordBatch], model: Trees) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(batch, "text"):
            scores = predict(model, statistics(piece.column("text")))
            yield pa.RecordBatch.from_arrays([piece.column("id"), pa.array(scores)], ["id", "score"])


def quality(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    sample: int = SAMPLE,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Score every text after learning from at most ``sample`` rows of ``labels``.

    ``labels`` has the id and ``quality`` (0 or 1). Rows whose id falls into the held-out
    third are never learned from. Returns the id, ``held_out``, ``score`` (0 to 1) and
    ``predicted`` (1 from ``threshold`` on).
    """
    model = learned_trees(
        labelled_sample(documents, labels, "quality", sample, PARTS, HELD_OUT, id_column, text_column)
    )
    kind = documents.schema[id_column].dataType.simpleString()
    scored = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(
        partial(_scored, model=model), f"id {kind}, score double"
    )
    return scored.select(
        F.col("id").alias(id_column),
        F.coalesce(part_of(F.col("id"), PARTS) == HELD_OUT, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of the ``documents`` table, learned from ``labels``."""
    return quality(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
