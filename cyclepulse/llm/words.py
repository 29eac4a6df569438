"""Words and word shingles of many texts at once, as 64-bit codes in numpy arrays.

A word is a maximal run of bytes that are neither a space nor one of the control
characters 9 to 13, after lower-casing A to Z. Texts are read from Arrow string arrays
without building Python strings. Every function works on a batch of texts; ``pieces``
cuts a large Arrow batch so that memory stays bounded by the longest text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
PIECE_BYTES = 500_000

_RANDOM = np.random.default_rng(20240229)
EXACT_CODES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_CODES = EXACT_CODES.copy()
_BYTE_CODES[65:91] = _BYTE_CODES[97:123]
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[32, *range(9, 14)]] = True
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 2**64)


class Words(NamedTuple):
    """``codes[first[i]:first[i + 1]]`` are the words of text ``i``, in order."""

    codes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_PLACES = mix(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, one after another, and where each text begins; null is empty."""
    if pa.types.is_string(texts.type) or pa.types.is_binary(texts.type):
        texts = texts.cast(pa.large_binary())
    texts = texts.fill_null(b"" if pa.types.is_large_binary(texts.type) else "")
    _, offsets, data = texts.buffers()
    first = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(first):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    content = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return content[first[0] : first[-1]], first - first[0]


def powers(base: int, count: int) -> np.ndarray:
    """``base`` to the power of 0, 1, 2 and so on, modulo 2**64."""
    out = np.full(count, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def split_words(
    content: np.ndarray, first: np.ndarray, gaps: np.ndarray = _IS_SPACE, byte_codes: np.ndarray = _BYTE_CODES
) -> Words:
    """Find and encode the words of texts given as by ``text_bytes``.

    ``gaps`` marks the bytes between words. With ``EXACT_CODES``, words that differ in case differ.
    """
    filled = ~gaps[content]
    begins = filled.copy()
    begins[1:] &= ~filled[:-1]
    inner = first[:-1][first[:-1] < len(content)]
    begins[inner] = filled[inner]
    starts = np.flatnonzero(begins)
    if not len(starts):
        empty = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), np.zeros(len(first), np.int64), empty, empty)
    terms = byte_codes[content] * powers(BASE, len(content))
    terms *= filled
    sums = np.add.reduceat(terms, starts)
    lengths = np.add.reduceat(filled.astype(np.int64), starts)
    codes = mix(sums * powers(BASE_INVERSE, len(content))[starts])
    return Words(codes, np.searchsorted(starts, first), starts, starts + lengths)


def shingles(words: Words, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Codes of every run of ``size`` words, and where each text's runs begin.

    A text with fewer words, but at least one, has one shingle: its whole word sequence.
    """
    counts = np.diff(words.first)
    whole = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    first = np.concatenate(([0], np.cumsum(whole)))
    total = np.zeros(len(words.codes), np.uint64)
    reach = np.repeat(words.first[1:], counts) - np.arange(len(words.codes))
    for k in range(size):
        part = words.codes[k:] * _PLACES[k]
        total[: len(part)] += np.where(reach[: len(part)] > k, part, np.uint64(0))
    at = np.arange(first[-1]) - np.repeat(first[:-1], whole) + np.repeat(words.first[:-1], whole)
    return mix(total[at]), first


def distinct(codes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's codes sorted and without repeats."""
    codes = codes.copy()
    for a, b in zip(first[:-1], first[1:], strict=True):
        codes[a:b].sort()
    keep = np.ones(len(codes), bool)
    keep[1:] = codes[1:] != codes[:-1]
    keep[first[:-1][first[:-1] < len(codes)]] = True
    return codes[keep], np.concatenate(([0], np.cumsum(keep)))[first]


def pieces(batch: pa.RecordBatch, column: str, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose ``column`` holds about ``limit`` bytes at most."""
    if not batch.num_rows:
        return
    _, first = text_bytes(batch.column(column))
    begin = 0
    while begin < batch.num_rows:
        end = max(begin + 1, int(np.searchsorted(first, first[begin] + limit, "right")) - 1)
        yield batch.slice(begin, end - begin)
        begin = end
