"""Similarity sketches of many sets at once, by rounds of hashed bin placement.

Every set is summarised by ``size`` coordinates. In round ``i`` each element of a set
falls into one hashed bin with a hashed value, and a bin keeps the smallest value of the
earliest round that reaches it. A set leaves the process when all its bins are filled.
After ``size`` rounds, round ``size + j`` sends all elements to bin ``j``, so every
coordinate of a non-empty set is filled after ``2 * size`` rounds at the latest. Two sets
agree in a coordinate with a probability equal to their Jaccard similarity, and the share
of equal coordinates concentrates around it as for independent coordinates. A set of
``n`` elements needs about ``n + size * log(size)`` hash values instead of ``n * size``.
"""

from __future__ import annotations

import numpy as np

from cyclepulse.llm.words import mix

_ROUND_SHIFT = np.uint64(50)
_EMPTY = np.uint64(2**64 - 1)


def _seed(number: int) -> np.uint64:
    return mix(np.array([number * 2 + 1], np.uint64))[0]


def sketches(codes: np.ndarray, first: np.ndarray, size: int) -> np.ndarray:
    """One row of ``size`` coordinates per set; ``codes[first[i]:first[i + 1]]`` is set ``i``.

    The row of an empty set holds the largest 64-bit value everywhere.
    """
    count = len(first) - 1
    bins = np.full(count * size, _EMPTY, np.uint64)
    owner = np.repeat(np.arange(count), np.diff(first))
    for turn in range(size):
        if not len(codes):
            return bins.reshape(count, size)
        hashed = mix(codes ^ _seed(turn))
        place = owner * size + ((hashed >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).astype(np.int64)
        value = (hashed * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(14)) | (np.uint64(turn) << _ROUND_SHIFT)
        np.minimum.at(bins, place, value)
        if turn % 4 == 3 or turn < 4:
            open_sets = (bins.reshape(count, size) == _EMPTY).any(axis=1)
            keep = open_sets[owner]
            codes, owner = codes[keep], owner[keep]
    for place in np.flatnonzero((bins == _EMPTY) & np.repeat(np.diff(first) > 0, size)):
        own, turn = place // size, size + place % size
        hashed = mix(codes[np.searchsorted(owner, own) : np.searchsorted(owner, own, "right")] ^ _seed(turn))
        bins[place] = hashed.min() >> np.uint64(14) | np.uint64(turn) << _ROUND_SHIFT
    return bins.reshape(count, size)


def band_keys(rows: np.ndarray, bands: int) -> np.ndarray:
    """Hash each run of ``size / bands`` coordinates, with its position, into one 64-bit key."""
    count, size = rows.shape
    parts = rows.reshape(count, bands, size // bands)
    keys = np.arange(1, bands + 1, dtype=np.uint64)[None, :] * np.uint64(0x9E3779B97F4A7C15)
    for k in range(parts.shape[2]):
        keys = mix(keys ^ parts[:, :, k])
    return keys.view(np.int64)
