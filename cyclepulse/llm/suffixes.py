"""Suffix arrays and common prefixes of many short texts, in numpy.

``suffix_order`` sorts suffixes by their first eight bytes and then refines only groups
that are still tied, each time with the order of the suffixes that lie twice as far on
(Larsson and Sadakane). ``common_prefixes`` walks all texts in step: a suffix shares at
least one byte less with its neighbour than the suffix before it did (Kasai).

Positions take four bytes each, and ties are refined in blocks, so that all arrays together
take about 30 times the bytes of the texts.
"""

from __future__ import annotations

import numpy as np

BLOCK = 1 << 16


def packed_bytes(content: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on as one big-endian number, zero after the text's end."""
    count = len(content)
    padded = np.concatenate((content, np.zeros(8, np.uint8)))
    packed = np.ndarray(count, ">u8", padded, strides=(1,)).astype(np.uint64)
    short = np.flatnonzero(ends - np.arange(count, dtype=np.int32) < 8)
    left = (ends[short] - short).astype(np.uint64)
    packed[short] &= ~np.uint64(0) << (np.uint64(64) - np.uint64(8) * left)
    return packed


def suffix_order(packed: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Positions sorted by their suffixes, which reach to ``ends``; equal suffixes by position."""
    order = np.argsort(packed, kind="stable").astype(np.int32)
    places = np.arange(len(order), dtype=np.int32)
    fresh = np.ones(len(order), bool)
    keys = packed[order]
    fresh[1:] = keys[1:] != keys[:-1]
    del keys
    rank = np.empty(len(order), np.int32)
    rank[order] = np.maximum.accumulate(np.where(fresh, places, 0))
    known = 8
    longest = int((ends - places).max(initial=0))
    while known < longest:
        tied = ~fresh
        tied[:-1] |= ~fresh[1:]
        places, fresh = places[tied], fresh[tied]
        if not len(places):
            break
        # Blocks end between two groups of ties; a group larger than a block is one by itself.
        groups = np.append(np.flatnonzero(fresh), len(places))
        begin = 0
        while begin < len(places):
            last = np.searchsorted(groups, begin + BLOCK, "right") - 1
            end = int(groups[last] if groups[last] > begin else groups[last + 1])
            _refine(order, rank, ends, places[begin:end], fresh[begin:end], known)
            begin = end
        known *= 2
    return order


def _refine(
    order: np.ndarray, rank: np.ndarray, ends: np.ndarray, places: np.ndarray, fresh: np.ndarray, known: int
) -> None:
    """Sort whole groups of suffixes that share ``known`` bytes by what follows; ``fresh`` gets the new groups' starts."""
    held = order[places]
    ahead = held + known
    inside = ahead < ends[held]
    after = np.where(inside, rank[np.where(inside, ahead, 0)] + 1, 0)
    keys = rank[held].astype(np.int64) << 32 | after
    turn = np.argsort(keys, kind="stable")
    held, keys = held[turn], keys[turn]
    order[places] = held
    fresh[1:] = keys[1:] != keys[:-1]
    rank[held] = np.maximum.accumulate(np.where(fresh, places, 0))


def common_prefixes(
    packed: np.ndarray, ends: np.ndarray, order: np.ndarray, firsts: np.ndarray, lasts: np.ndarray, cap: int
) -> np.ndarray:
    """Bytes that each suffix in ``order`` shares with the one before it, up to about ``cap``.

    ``order`` holds exactly the suffixes from ``firsts[k]`` up to ``lasts[k]`` of every
    ``k``. The result lies at the suffixes' positions and is 0 for the first one.
    """
    shared = np.zeros(len(packed), np.int32)
    before = np.full(len(packed) + 1, -1, np.int32)
    before[order[1:]] = order[:-1]
    ranked = np.zeros(len(packed) + 1, bool)
    ranked[order] = True
    lanes = np.arange(len(firsts))
    for step in range(int((lasts - firsts).max(initial=0))):
        lanes = lanes[firsts[lanes] + step < lasts[lanes]]
        here = firsts[lanes] + step
        there = before[here]
        length = np.zeros(len(here), np.int64)
        if step:
            former = before[here - 1]
            follows = (former >= 0) & ranked[former + 1]
            length = np.where(follows, np.maximum(shared[here - 1] - 1, 0), 0)
        room = np.where(there >= 0, np.minimum(ends[here] - here, ends[there] - there), 0)
        going = np.flatnonzero(length < np.minimum(room, cap))
        while len(going):
            differs = packed[here[going] + length[going]] ^ packed[there[going] + length[going]]
            equal = sum((differs < np.uint64(1 << 8 * k)).astype(np.int64) for k in range(1, 8)) + (differs == 0)
            length[going] = np.minimum(length[going] + equal, room[going])
            going = going[(equal == 8) & (length[going] < np.minimum(room[going], cap))]
        shared[here] = length
    return shared
