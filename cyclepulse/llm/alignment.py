"""Which tokens of two tokenizers cover the same bytes, for whole documents and a whole corpus.

Both tokenizers read a text with one space in front. Wherever a token of each ends at the
same byte, a group closes: it holds the tokens of both since the place before. The two
tokens that end there are linked, and links are counted over the corpus.

Documents of more than ``CHUNK`` bytes are cut into byte ranges that separate tasks encode,
each with enough text around it for tokens to come out as in the whole text. A range gives a
``Fragment``: groups of which the first may have begun earlier (open prefix), closed groups,
and tokens whose group has not closed yet (open suffix). Joining fragments is associative, so
they are joined as a tree, a bounded number at a time.

Defined results for odd rows: a text that is null or empty, or that the tokens of either side
do not spell exactly, has no tokens; ids may be null or repeated, each row counts on its own.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache, partial, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cyclepulse.llm.components import written
from cyclepulse.llm.words import pieces, text_bytes

BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
#: How the byte tokenizer splits a text before it merges bytes.
BYTE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK = 1 << 16
MARGIN = 1 << 12
FAN_IN = 32
_SPACE = 32
_FIELDS = "row long, id {0}, part long, whole boolean, n_a long, n_b long, links array<long>, groups string, open_a string, open_b string"


class Vocabulary(NamedTuple):
    """The bytes of token ``i`` are ``content[first[i]:first[i + 1]]``."""

    content: np.ndarray
    first: np.ndarray


class Fragment(NamedTuple):
    """Groups of a byte range as ``a,a|b;a|b,b``, and the ids after the last place where both sides end."""

    groups: str
    open_a: str
    open_b: str


def _listed(one: str, two: str) -> str:
    return f"{one},{two}" if one and two else one or two


def joined(one: Fragment, two: Fragment) -> Fragment:
    """The fragment of two neighbouring ranges: the open end of ``one`` belongs to the first group of ``two``."""
    if not two.groups:
        return Fragment(one.groups, _listed(one.open_a, two.open_a), _listed(one.open_b, two.open_b))
    head, mark, rest = two.groups.partition(";")
    head_a, head_b = head.split("|")
    middle = f"{_listed(one.open_a, head_a)}|{_listed(one.open_b, head_b)}{mark}{rest}"
    return Fragment(f"{one.groups};{middle}" if one.groups else middle, two.open_a, two.open_b)


def _vocabulary(tokens: list[bytes]) -> Vocabulary:
    first = np.concatenate(([0], np.cumsum([len(t) for t in tokens])))
    return Vocabulary(np.frombuffer(b"".join(tokens), np.uint8), first)


@lru_cache(maxsize=1)
def tokenizers(byte_ranks: bytes, piece_model: bytes) -> tuple:
    """Both tokenizers with the bytes of their tokens; a worker keeps them for its next tasks."""
    import sentencepiece
    import tiktoken

    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, byte_ranks.splitlines())}
    encoding = tiktoken.Encoding("bytes", pat_str=BYTE_PATTERN, mergeable_ranks=ranks, special_tokens={})
    by_id = {rank: token for token, rank in ranks.items()}
    spelled = [by_id.get(i, b"") for i in range(max(by_id) + 1)]
    model = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
    names = [model.id_to_piece(i) for i in range(model.vocab_size())]
    plain = [
        bytes([int(name[1:-1], 16)]) if model.is_byte(i) else name.replace("▁", " ").encode()
        for i, name in enumerate(names)
    ]
    return encoding, _vocabulary(spelled), model, _vocabulary(plain)


def _places(ids: list[np.ndarray], vocabulary: Vocabulary, content: np.ndarray, first: np.ndarray):
    """All ids in one array, the text of each, the byte after its end, and which texts they spell exactly."""
    counts = np.array([len(x) for x in ids], np.int64)
    text = np.repeat(np.arange(len(ids)), counts)
    flat = np.concatenate([np.zeros(0, np.int64), *ids]).astype(np.int64)
    sizes = np.diff(vocabulary.first)[flat]
    sums = np.concatenate(([0], np.cumsum(sizes)))
    begins = sums[np.concatenate(([0], np.cumsum(counts)))]
    ends = sums[1:] - begins[text] + first[text]
    exact = np.diff(begins) == np.diff(first)
    own = exact[text]
    sizes, shift = sizes[own], vocabulary.first[flat[own]] - (ends[own] - sizes[own])
    at = np.flatnonzero(np.repeat(exact, np.diff(first)))
    wrong = at[vocabulary.content[np.repeat(shift, sizes) + at] != content[at]]
    exact[np.searchsorted(first, wrong, "right") - 1] = False
    return flat, text, ends, exact


def _digits(count: int) -> np.ndarray:
    """Every number below ``count`` in decimal digits, one row each, with zero bytes in front."""
    width = len(str(count))
    powers = 10 ** np.arange(width - 1, -1, -1)
    numbers = np.arange(count)[:, None]
    shown = (numbers >= powers) | (powers == 1)
    return np.where(shown, numbers // powers % 10 + 48, 0).astype(np.uint8)


@lru_cache(maxsize=4)
def _digit_table(count: int) -> np.ndarray:
    return _digits(count)


def aligned_ranges(slices: list[str], low: np.ndarray, high: np.ndarray, byte_ranks: bytes, piece_model: bytes) -> dict:
    """Align both tokenizers in each slice of text, for tokens that end after ``low`` and up to ``high``.

    Bytes count from the space put before the slice. Returns columns as in ``Fragment``, with
    ``whole``, the numbers of tokens and the links.
    """
    encoding, bytes_a, model, bytes_b = tokenizers(byte_ranks, piece_model)
    spaced = pa.array([f" {s}" if s else "" for s in slices], pa.large_string())
    content, first = text_bytes(spaced)
    ids_a = [encoding.encode_to_numpy(s, disallowed_special=()) for s in spaced.to_pylist()]
    ids_b = [np.array(x, np.int64) for x in model.encode(slices, out_type=int, num_threads=1)]
    sides = [_places(ids_a, bytes_a, content, first), _places(ids_b, bytes_b, content, first)]
    filled = np.diff(first) > 0
    whole = sides[0][3] & sides[1][3]
    kept = []
    for ids, text, ends, _ in sides:
        inside = (whole & filled)[text] & (ends - first[text] > low[text]) & (ends - first[text] <= high[text])
        kept.append((ids[inside], text[inside], ends[inside]))
    (a, text_a, end_a), (b, text_b, end_b) = kept
    common = np.intersect1d(end_a, end_b, assume_unique=True)
    last_a, last_b = np.searchsorted(end_a, common), np.searchsorted(end_b, common)
    owner = text_a[last_a]
    out = {"whole": whole & filled, "n_a": np.bincount(text_a, minlength=len(slices)), "n_b": np.bincount(text_b, minlength=len(slices))}
    bounds = np.searchsorted(owner, np.arange(len(slices) + 1))
    out["links"] = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(a[last_a] << 32 | b[last_b]))

    # Tokens in the order of their groups, those of the first tokenizer before those of the second.
    group_a, group_b = np.searchsorted(common, end_a), np.searchsorted(common, end_b)
    bound_to = np.append(owner, -1)
    closed_a, closed_b = bound_to[group_a] == text_a, bound_to[group_b] == text_b
    shut_a, shut_b = group_a[closed_a], group_b[closed_b]
    at_a = np.arange(len(shut_a)) + np.searchsorted(shut_b, shut_a)
    at_b = np.arange(len(shut_b)) + np.searchsorted(shut_a, shut_b, "right")
    tables = [_digit_table(len(v.first) - 1) for v in (bytes_a, bytes_b)]
    width = max(t.shape[1] for t in tables)
    rows = np.zeros((len(at_a) + len(at_b), width + 1), np.uint8)
    rows[:, -1] = ord(",")
    for at, ids, table in ((at_a, a[closed_a], tables[0]), (at_b, b[closed_b], tables[1])):
        rows[at, width - table.shape[1] : width] = table[ids]
    rows[at_a[np.searchsorted(shut_a, np.arange(len(common)), "right") - 1], -1] = ord("|")
    group_ends = at_b[np.searchsorted(shut_b, np.arange(len(common)), "right") - 1]
    rows[group_ends, -1] = ord(";")
    rows[group_ends[bounds[1:][np.diff(bounds) > 0] - 1], -1] = 0
    tokens_before = np.concatenate(([0], np.cumsum(np.count_nonzero(rows, axis=1))))
    per_text = np.bincount(text_a[closed_a], minlength=len(slices)) + np.bincount(text_b[closed_b], minlength=len(slices))
    offsets = tokens_before[np.concatenate(([0], np.cumsum(per_text)))]
    data = rows.ravel()[rows.ravel() > 0]
    out["groups"] = pa.Array.from_buffers(
        pa.large_string(), len(slices), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    ).cast(pa.string())
    for name, ids, text, closed in (("open_a", a, text_a, closed_a), ("open_b", b, text_b, closed_b)):
        texts = [""] * len(slices)
        for k in np.unique(text[~closed]):
            texts[k] = ",".join(map(str, ids[(text == k) & ~closed].tolist()))
        out[name] = pa.array(texts)
    return out


def _fragments(batches: Iterator[pa.RecordBatch], byte_ranks: bytes, piece_model: bytes) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(batch, "text"):
            low, high = (piece.column(name).to_numpy() for name in ("low", "high"))
            found = aligned_ranges(piece.column("text").to_pylist(), low, high, byte_ranks, piece_model)
            yield pa.RecordBatch.from_pydict({name: piece.column(name) for name in ("row", "id", "part")} | found)


def byte_ranges(content: np.ndarray, chunk: int, margin: int) -> Iterator[tuple[int, int, int, int]]:
    """Ranges of about ``chunk`` bytes, and the text to read for each: first byte, end, low, high.

    ``content`` begins with a space. No token of either tokenizer goes on over a space between
    two words, so a range is read from such a space to another one. A range may end anywhere in
    between, but where those spaces lie more than ``margin`` bytes apart it ends at one.
    """
    before, here, after = content[:-2], content[1:-1], content[2:]
    word = ((after > 32) & (after < 127)) | ((after > 0xC2) & ((after < 0xE1) | (after > 0xE3)))
    safe = np.concatenate(([0], np.flatnonzero((here == _SPACE) & (before != _SPACE) & word) + 1, [len(content)]))
    targets = np.arange(chunk, len(content), chunk)
    place = np.searchsorted(safe, targets)
    cuts = np.where(safe[place] - safe[place - 1] <= margin, targets, safe[place])
    cuts = np.unique(np.concatenate(([0], cuts, [len(content)])))
    begins = safe[np.searchsorted(safe, cuts[:-1], "right") - 1]
    ends = safe[np.searchsorted(safe, cuts[1:])]
    yield from zip(begins.tolist(), ends.tolist(), cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)


def _ranges(batches: Iterator[pa.RecordBatch], chunk: int, margin: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k, text in enumerate(batch.column("text")):
            whole = b" " + text.as_py().encode()
            for part, (begin, end, low, high) in enumerate(byte_ranges(np.frombuffer(whole, np.uint8), chunk, margin)):
                own = {name: batch.column(name).slice(k, 1) for name in ("row", "id")}
                own |= {"part": [part], "text": [whole[begin + 1 : end].decode()], "low": [low - begin], "high": [high - begin]}
                yield pa.RecordBatch.from_pydict(own)


def _joined_rows(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("part")
    out = rows.iloc[:1].copy()
    fragment = reduce(joined, map(Fragment, rows.groups, rows.open_a, rows.open_b))
    out["part"] //= FAN_IN
    out["whole"] = rows.whole.all()
    out["n_a"], out["n_b"] = rows.n_a.sum(), rows.n_b.sum()
    out["links"] = [np.concatenate(rows.links.tolist())]
    out["groups"], out["open_a"], out["open_b"] = fragment
    return out


def aligned(
    documents: DataFrame,
    byte_ranks: bytes,
    piece_model: bytes,
    id_column: str = "doc_id",
    text_column: str = "text",
    chunk: int = CHUNK,
    margin: int = MARGIN,
) -> DataFrame:
    """The tokens of two tokenizers in every document, in groups that cover the same bytes.

    ``byte_ranks`` and ``piece_model`` are the contents of the tokenizers' files. Returns the
    id, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``links`` (for every place where both end,
    the ids of the two tokens as ``a * 2**32 + b``) and ``groups``, as in ``a1,a2|b1;a3|b2``.
    """
    kind = documents.schema[id_column].dataType.simpleString()
    texts = documents.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text")
    )
    fragments = partial(_fragments, byte_ranks=byte_ranks, piece_model=piece_model)
    is_long = F.octet_length("text") > chunk
    short = texts.where(~is_long).select(
        "row", "id", F.lit(0).cast("long").alias("part"), "text",
        F.lit(0).cast("long").alias("low"), (F.octet_length("text") + 1).cast("long").alias("high"),
    )
    parts = (
        texts.where(is_long)
        .mapInArrow(partial(_ranges, chunk=chunk, margin=margin), f"row long, id {kind}, part long, text string, low long, high long")
        .repartition("row", "part")
        .mapInArrow(fragments, _FIELDS.format(kind))
    )
    reach = chunk
    while reach < 2**31:  # no text is longer
        parts = parts.groupBy("row", F.floor(F.col("part") / FAN_IN)).applyInPandas(_joined_rows, _FIELDS.format(kind))
        reach *= FAN_IN
    number = lambda column: F.when(F.col("whole"), column).otherwise(0).cast("long")
    return short.mapInArrow(fragments, _FIELDS.format(kind)).union(parts).select(
        F.col("id").alias(id_column),
        number(F.col("n_a")).alias("n_a"),
        number(F.col("n_b")).alias("n_b"),
        number(F.size("links")).alias("n_groups"),
        F.when(F.col("whole"), F.col("links")).otherwise(F.array().cast("array<long>")).alias("links"),
        F.when(F.col("whole"), F.col("groups")).otherwise("").alias("groups"),
    )


def link_counts(documents: DataFrame) -> DataFrame:
    """How often each pair of tokens is linked in all rows of ``aligned``: pair, count, and whether no pair of that b has more.

    The bytes of one token of a linked pair end with those of the other, so there are at most as
    many pairs as both vocabularies have bytes, however large the corpus.
    """
    counts = documents.select(F.explode("links").alias("pair")).groupBy("pair").agg(F.count("*").alias("count"))
    most = F.max("count").over(Window.partitionBy(F.col("pair").bitwiseAND(2**32 - 1)))
    return counts.withColumn("best", F.col("count") == most)


def with_link_strength(documents: DataFrame) -> DataFrame:
    """Rows of ``aligned``, saved before, with ``n_links``, ``n_best`` and ``count_sum`` for ``links``.

    ``n_best`` counts the links whose pair is the most frequent one of its b token, ties
    included; ``count_sum`` adds up the counts of all links.
    """
    numbered = written(documents.withColumn("row", F.monotonically_increasing_id()), "alignment")
    sums = (
        numbered.select("row", F.explode("links").alias("pair"))
        .join(F.broadcast(link_counts(numbered)), "pair")
        .groupBy("row")
        .agg(F.count("*").alias("n_links"), F.count_if("best").alias("n_best"), F.sum("count").alias("count_sum"))
    )
    return numbered.join(sums, "row", "left").na.fill(0, ["n_links", "n_best", "count_sum"]).drop("row")


def tokenizer_files(folder: str | None = None) -> tuple[bytes, bytes]:
    """The contents of both tokenizers' files in a folder, by default ``TOKENIZER_DIR``."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    out = []
    for name in (BYTE_RANKS_FILE, PIECE_MODEL_FILE):
        with open(os.path.join(folder, name), "rb") as file:
            out.append(file.read())
    return out[0], out[1]


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers match in each text of ``documents``."""
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    rows = aligned(spark.read.parquet(f"{folder}/documents.parquet"), *tokenizer_files())
    return with_link_strength(rows.withColumn("groups_sha256", digest).drop("groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
