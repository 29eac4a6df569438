"""Packing tokenised documents into training sequences of fixed length.

Each partition is packed as its documents arrive, with a bounded number of open
sequences: a document goes to the open sequence that it fills best, and when it fits none
the fullest one is closed. Only documents longer than a sequence are cut. What is still
open when partitions end is merged in groups of bounded size.

Defined results for odd rows: null text counts as empty, and an empty document still has
its end token; ids may be null or repeated, each row is packed on its own.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclepulse.llm.components import saved
from cyclepulse.llm.words import pieces

LENGTH = 2048
OPEN_SEQUENCES = 64
MERGE_GROUP = 16_384
END_TOKEN = 1
ENCODED_BYTES = 4_000_000
TOKENIZER_FILE = "word_bpe_49k.json"
_MARK = "~"
_MARKED_WORDS = 256
_ENCODED_AT_ONCE = 32
_KNOWN_WORDS = 400_000


class WordEncoder:
    """Token ids of many texts, remembered for the words seen lately.

    Holds for tokenizers that never join text across a space. Where a letter or digit is
    followed by one full stop or comma and white space, the mark becomes a word of its
    own, which such tokenizers split off as well.
    """

    def __init__(self, tokenizer: str) -> None:
        # Spark runs a task on each core already; more threads would only take memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._forget()
        mark = self._ids([_MARK])[0]
        self.mark = int(mark[0]) if len(mark) == 1 else None

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids = np.zeros(0, np.uint32)
        self.begins, self.counts = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _learn(self, words: list[str]) -> np.ndarray:
        """Numbers of the words in ``begins`` and ``counts``, which point into ``ids``."""
        if len(self.known) + len(words) > _KNOWN_WORDS:
            self._forget()
        new = [w for w in words if w not in self.known]
        if new:
            ids, begins, counts = self._words(new)
            self.known.update(zip(new, range(len(self.begins), len(self.begins) + len(new)), strict=True))
            self.begins = np.concatenate((self.begins, begins + len(self.ids)))
            self.counts = np.concatenate((self.counts, counts))
            self.ids = np.concatenate((self.ids, ids))
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text; few at a time, as the tokenizer's own results take much memory."""
        out: list[np.ndarray] = []
        for k in range(0, len(texts), _ENCODED_AT_ONCE):
            encoded = self.tokenizer.encode_batch_fast(texts[k : k + _ENCODED_AT_ONCE], add_special_tokens=False)
            out.extend(np.array(e.ids, np.uint32) for e in encoded)
        return out

    def _words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids that hold those of every word, where each word begins there, and how many it has."""
        whole = [w for w in words if self.mark is None or _MARK in w]
        marked = np.array([self.mark is not None and _MARK not in w for w in words], bool)
        plain = [w for w, m in zip(words, marked, strict=True) if m]
        lines = [f" {_MARK} ".join([*plain[k : k + _MARKED_WORDS], ""]) for k in range(0, len(plain), _MARKED_WORDS)]
        found = self._ids(lines)
        ids = np.concatenate([np.zeros(0, np.uint32), *found])
        stops = np.flatnonzero(ids == self.mark) if plain else np.zeros(0, np.int64)
        begins, counts = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        begins[marked] = np.concatenate(([0], stops[:-1] + 1))[: len(stops)]
        counts[marked] = stops - begins[marked]
        rest = self._ids(whole)
        counts[~marked] = [len(x) for x in rest]
        begins[~marked] = len(ids) + np.cumsum(counts[~marked]) - counts[~marked]
        return np.concatenate([ids, *rest]), begins, counts

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after another, and where each text begins."""
        spaced = pc.replace_substring_regex(texts.fill_null(""), r"([\p{L}\p{N}])([.,])(\s)", r"\1 \2\3")
        split = pc.split_pattern(spaced, " ")
        words = split.flatten().dictionary_encode()
        which = self._learn(words.dictionary.to_pylist())[words.indices.to_numpy()]
        lengths = self.counts[which]
        ends = np.cumsum(lengths)
        flat = self.ids[np.repeat(self.begins[which] - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)]
        words_before = np.concatenate(([0], np.cumsum(split.value_lengths().to_numpy())))
        return flat, np.concatenate(([0], ends))[words_before]


class OpenSequences:
    """A bounded number of partly filled sequences, found by the room they have left."""

    def __init__(self, length: int, limit: int) -> None:
        self.length, self.limit = length, limit
        self.rooms: list[tuple[int, int]] = []
        self.count = 0

    def place(self, size: int) -> tuple[int, int, int | None]:
        """The sequence for ``size`` tokens, the offset there, and a sequence closed to make way."""
        closed = None
        at = bisect_left(self.rooms, (size, -1))
        if at < len(self.rooms):
            room, number = self.rooms.pop(at)
        else:
            if len(self.rooms) >= self.limit:
                closed = self.rooms.pop(0)[1]
            room, number = self.length, self.count
            self.count += 1
        insort(self.rooms, (room - size, number))
        return number, self.length - room, closed


_COLUMNS = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, filled long, open boolean"


def _pack(
    batches: Iterator[pa.RecordBatch], tokenizer: str, length: int, open_sequences: int, end_token: int
) -> Iterator[pa.RecordBatch]:
    encoder = WordEncoder(tokenizer)
    base = TaskContext.get().partitionId() << 32
    shelf = OpenSequences(length, open_sequences)
    held: dict[int, list[tuple]] = {}
    done: list[tuple] = []
    alone = 1 << 31

    def close(number: int, still_open: bool) -> None:
        filled = sum(piece[2] for piece in held[number])
        done.extend((*piece[:5], base + number, piece[5], filled, still_open) for piece in held.pop(number))

    def batch_of(kind: pa.DataType) -> pa.RecordBatch:
        columns = list(zip(*done, strict=True)) or [()] * 9
        names = ["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "filled", "open"]
        kinds = [kind, *[pa.int64()] * 7, pa.bool_()]
        done.clear()
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    kind = pa.int64()
    for batch in batches:
        kind = batch.column("id").type
        for piece in pieces(batch, "text", ENCODED_BYTES):
            ids, first = encoder.encode(piece.column("text"))
            for i, key in enumerate(piece.column("id").to_pylist()):
                own = np.append(ids[first[i] : first[i + 1]], end_token).astype("<u4")
                for start in range(0, len(own), length):
                    part = own[start : start + length]
                    entry = (key, start, len(part), zlib.crc32(part.tobytes()), len(own))
                    if len(part) == length:
                        done.append((*entry, base + alone, 0, length, False))
                        alone += 1
                        continue
                    number, offset, closed = shelf.place(len(part))
                    held.setdefault(number, []).append((*entry, offset))
                    if closed is not None:
                        close(closed, False)
            yield batch_of(kind)
    for number in list(held):
        close(number, True)
    yield batch_of(kind)


def _merge(group: pd.DataFrame, length: int) -> pd.DataFrame:
    """Put the open sequences of one group together, the fullest first."""
    group = group.sort_values(["filled", "sequence_id"], ascending=[False, True])
    shelf = OpenSequences(length, len(group))
    places = [shelf.place(int(size))[:2] for size in group.filled]
    heads: dict[int, int] = {}
    for (number, _), own in zip(places, group.sequence_id, strict=True):
        heads.setdefault(number, own)
    return pd.DataFrame(
        {
            "sequence_id": group.sequence_id.to_numpy(),
            "into": [heads[number] for number, _ in places],
            "shift": [offset for _, offset in places],
        }
    )


def packed(
    documents: DataFrame,
    tokenizer: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    length: int = LENGTH,
    open_sequences: int = OPEN_SEQUENCES,
    end_token: int = END_TOKEN,
) -> DataFrame:
    """Place every token of every document in exactly one sequence.

    ``tokenizer`` is the content of a tokenizer file. Returns one row per piece: the
    document's id, ``start`` (tokens of the document before it), ``length``,
    ``ids_crc32`` of its ids as little-endian 32-bit numbers, ``doc_tokens`` (with the end
    token), ``sequence_id`` and ``offset`` in that sequence.
    """
    kind = documents.schema[id_column].dataType.simpleString()
    placed = saved(
        documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(
            partial(_pack, tokenizer=tokenizer, length=length, open_sequences=open_sequences, end_token=end_token),
            f"id {kind}, {_COLUMNS}",
        )
    )
    left = placed.where("open and offset = 0").select("sequence_id", "filled")
    groups = left.count() // MERGE_GROUP + 1
    moves = (
        left.groupBy(F.pmod(F.xxhash64("sequence_id"), F.lit(groups)).alias("group"))
        .applyInPandas(
            lambda rows: _merge(rows[["sequence_id", "filled"]], length), "sequence_id long, into long, shift long"
        )
    )
    return placed.join(moves, "sequence_id", "left").select(
        F.col("id").alias(id_column),
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        F.coalesce("into", "sequence_id").alias("sequence_id"),
        (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"),
    )


def tokenizer_file(path: str | None = None) -> str:
    """The content of a tokenizer file; by default the word tokenizer in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Training sequences of the ``documents`` table."""
    return packed(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_file())
