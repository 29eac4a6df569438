"""Content-defined anchors: positions that equal strings choose alike, wherever they occur.

Of all grams of ``GRAM`` bytes inside a string of ``length`` bytes, the one with the
smallest hash, and the first such gram, is the string's anchor. Equal strings have the same anchor at the same
distance, so a string can only occur twice if its anchor's gram does. Neighbouring
strings mostly share an anchor: there are about two anchors for every ``length`` bytes.
"""

from __future__ import annotations

import numpy as np

from cyclepulse.llm.words import BASE, BASE_INVERSE, mix, powers

GRAM = 48
_CODES = np.random.default_rng(20240301).integers(1, 2**63, (2, 256), dtype=np.uint64)
_LAST = np.uint64(2**64 - 1)


def gram_hashes(content: np.ndarray, size: int = GRAM, family: int = 0) -> np.ndarray:
    """A 64-bit hash, of one of two families, of the ``size`` bytes from every position on that has so many."""
    if len(content) < size:
        return np.zeros(0, np.uint64)
    sums = np.empty(len(content) + 1, np.uint64)
    sums[0] = 0
    np.cumsum(_CODES[family][content] * powers(BASE, len(content)), out=sums[1:])
    return mix((sums[size:] - sums[:-size]) * powers(BASE_INVERSE, len(content) - size + 1))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of ``width`` neighbouring values, for every position that has so many."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, _LAST, np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])


def anchored_runs(content: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring strings of ``length`` bytes with the same anchor.

    Returns each run's first string start, one past its last start, and the anchor's
    hash. Strings never cross from one text (see ``first``) into the next.
    """
    hashes = gram_hashes(content)
    width = length - GRAM + 1
    if len(hashes) < width:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    least = sliding_minimum(hashes, width)
    room = np.maximum(first[1:] - first[:-1] - length + 1, 0)
    inside = np.zeros(len(least) + 1, np.int64)
    np.add.at(inside, first[:-1][room > 0], 1)
    np.add.at(inside, (first[:-1] + room)[room > 0], -1)
    inside = np.cumsum(inside[:-1]) > 0
    begins = inside.copy()
    anchor_left = hashes[: len(least) - 1] == least[:-1]
    begins[1:] &= (least[1:] != least[:-1]) | anchor_left | ~inside[:-1]
    begins[first[:-1][room > 0]] = True
    starts = np.flatnonzero(begins)
    text = np.searchsorted(first, starts, "right") - 1
    stops = np.minimum(np.append(starts[1:], len(least)), first[text] + room[text])
    return starts, stops, least[starts]
