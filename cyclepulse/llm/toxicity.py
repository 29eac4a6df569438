"""Toxicity scores by sparse logistic regression over hashed words and word pairs.

The model learns online by FTRL-proximal: every weight has its own learning rate, and an
L1 penalty keeps it at zero until enough evidence has gathered. The few weights that
remain are sent to all tasks. Features are single words, pairs of neighbours and pairs
with one word between; white space and ASCII punctuation part words.

Defined results for odd rows: null and empty texts get the score of a text without
features; labels other than 0 and 1 are not learned from.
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

SLOTS = 1 << 20
SAMPLE = 16_000
PASSES = 3
THRESHOLD = 0.3
PARTS, HELD_OUT = 4, 2
_GAPS = np.array([b <= 32 or 33 <= b < 48 or 58 <= b < 65 or 91 <= b < 97 or 123 <= b < 128 for b in range(256)])


class Weights(NamedTuple):
    """The weights that are not zero, by slot in ascending order, and the intercept."""

    slots: np.ndarray
    values: np.ndarray
    intercept: float


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed slots of the words and word pairs of every text, and where each text's begin."""
    words = split_words(*text_bytes(texts), _GAPS)
    codes, first = words.codes, words.first
    reach = np.repeat(first[1:], np.diff(first)) - np.arange(len(codes))
    slots = np.full((len(codes), 3), -1, np.int64)
    slots[:, 0] = codes >> np.uint64(44)
    for gap in (1, 2):
        pairs = mix(codes[:-gap] * np.uint64(2 * gap + 1) ^ codes[gap:]) >> np.uint64(44)
        slots[:-gap, gap] = np.where(reach[:-gap] > gap, pairs.astype(np.int64), -1)
    flat = slots.ravel()
    used = flat >= 0
    return flat[used], np.concatenate(([0], np.cumsum(used)))[3 * first]


class Ftrl:
    """Online logistic regression over sets of slots, by follow-the-regularised-leader."""

    def __init__(self, slots: int = SLOTS, rate: float = 0.3, smooth: float = 1.0, l1: float = 2.0, l2: float = 1.0):
        self.sums, self.squares = np.zeros(slots + 1), np.zeros(slots + 1)
        self.rate, self.smooth, self.l1, self.l2 = rate, smooth, l1, l2

    def weights(self, slots: np.ndarray) -> np.ndarray:
        """Current weights of ``slots``; the last slot is the intercept and is never held at zero."""
        sums = self.sums[slots]
        penalty = np.where(slots == len(self.sums) - 1, 0.0, self.l1)
        pull = np.sign(sums) * np.maximum(np.abs(sums) - penalty, 0)
        return -pull / ((self.smooth + np.sqrt(self.squares[slots])) / self.rate + self.l2)

    def learn(self, slots: np.ndarray, label: int) -> None:
        """Take one text, given by its distinct slots, into account."""
        slots = np.append(slots, len(self.sums) - 1)
        weights = self.weights(slots)
        gradient = 1 / (1 + np.exp(-np.clip(weights.sum(), -30, 30))) - label
        squares = self.squares[slots]
        step = (np.sqrt(squares + gradient**2) - np.sqrt(squares)) / self.rate
        self.sums[slots] += gradient - step * weights
        self.squares[slots] = squares + gradient**2


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    model = Ftrl()
    texts: list[tuple[np.ndarray, int]] = []
    for batch in batches:
        for piece in pieces(batch, "text"):
            slots, first = features(piece.column("text"))
            for i, label in enumerate(piece.column("label").to_pylist()):
                texts.append((np.unique(slots[first[i] : first[i + 1]]).astype(np.int32), label))
    for _ in range(PASSES):
        for slots, label in texts:
            model.learn(slots, label)
    weights = model.weights(np.arange(SLOTS + 1))
    used = np.flatnonzero(weights)
    yield pa.RecordBatch.from_pydict({"slot": pa.array(used), "weight": pa.array(weights[used])})


def learned_weights(sample: DataFrame) -> Weights:
    """Fit on a bounded sample of ``text`` and ``label``, in the order of ``turn``."""
    rows = (
        sample.repartition(1)
        .sortWithinPartitions("turn", "label", "text")
        .select("text", "label")
        .mapInArrow(_train, "slot long, weight double")
        .toPandas()
        .sort_values("slot")
    )
    slots, values = rows.slot.to_numpy(np.int64), rows.weight.to_numpy(float)
    own = slots < SLOTS
    return Weights(slots[own], values[own], float(values[~own].sum()))


def _scored(batches: Iterator[pa.RecordBatch], weights: Weights) -> Iterator[pa.RecordBatch]:
    table = np.zeros(SLOTS, np.float32)
    table[weights.slots] = weights.values
    for batch in batches:
        for piece in pieces(batch, "text"):
            slots, first = features(piece.column("text"))
            telling = np.flatnonzero(table[slots])
            text = np.searchsorted(first, telling, "right") - 1
            once = np.unique(text * SLOTS + slots[telling])
            sums = np.bincount(once // SLOTS, table[once % SLOTS], piece.num_rows) + weights.intercept
            scores = 1 / (1 + np.exp(-np.clip(sums, -500, 500)))
            yield pa.RecordBatch.from_arrays([piece.column("id"), pa.array(scores)], ["id", "score"])


def toxicity(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    sample: int = SAMPLE,
    threshold: float = THRESHOLD,
    row_column: str | None = None,
) -> DataFrame:
    """Score every text after learning from at most ``sample`` rows of ``labels``.

    ``labels`` has the id and ``toxic`` (0 or 1). Rows whose id falls into the held-out
    quarter are never learned from. Returns the id, ``held_out``, ``score`` (0 to 1) and
    ``predicted`` (1 from ``threshold`` on). ``row_column``, if given, is returned instead of
    the id and ``held_out``, to tell rows apart whose ids are null or repeated.
    """
    weights = learned_weights(
        labelled_sample(documents, labels, "toxic", sample, PARTS, HELD_OUT, id_column, text_column)
    )
    name = row_column or id_column
    kind = documents.schema[name].dataType.simpleString()
    scored = documents.select(F.col(name).alias("id"), F.col(text_column).alias("text")).mapInArrow(
        partial(_scored, weights=weights), f"id {kind}, score double"
    )
    held_out = F.coalesce(part_of(F.col("id"), PARTS) == HELD_OUT, F.lit(False)).alias("held_out")
    return scored.select(
        F.col("id").alias(name),
        *([] if row_column else [held_out]),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of the ``documents`` table, learned from ``labels``."""
    return toxicity(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
