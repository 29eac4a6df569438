"""Suffix arrays of made-up texts: their order, and the memory that judging them takes."""

from __future__ import annotations

import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from cyclepulse.llm import suffixes
from cyclepulse.llm.repeats import repeated_starts


@pytest.mark.parametrize("block", [1 << 16, 3])
def test_suffix_order_equals_sorting(monkeypatch, block):
    monkeypatch.setattr(suffixes, "BLOCK", block)
    draw = random.Random(5)
    texts = [b"", b"a" * 70, b"\0" * 20, b"ab" * 40, b"ab" * 40]
    texts += [bytes(draw.choices(b"ab", k=draw.randint(1, 90))) for _ in range(20)]
    whole, stops = b"".join(texts), np.cumsum([len(t) for t in texts])
    ends = np.repeat(stops, [len(t) for t in texts])
    packed = suffixes.packed_bytes(np.frombuffer(whole, np.uint8), ends)
    # Suffixes that differ only in zero bytes at their ends may come in either order.
    expected = sorted(range(len(whole)), key=lambda k: (whole[k : ends[k]], k))
    got = suffixes.suffix_order(packed, ends).tolist()
    assert [whole[k : ends[k]].rstrip(b"\0") for k in got] == [whole[k : ends[k]].rstrip(b"\0") for k in expected]
    assert sorted(got) == sorted(expected)


def test_judging_texts_takes_a_bounded_multiple_of_their_bytes():
    draw = random.Random(6)
    shared = draw.randbytes(450)
    bodies = [draw.randbytes(150) + shared + draw.randbytes(150) for _ in range(1500)]
    size = sum(map(len, bodies))
    tracemalloc.start()
    try:
        found = repeated_starts(bodies, 400)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    strings = [[hash(b[k : k + 400]) for k in range(len(b) - 399)] for b in bodies]
    places = Counter(s for row in strings for s in row)
    assert [x.tolist() for x in found] == [[places[s] > 1 for s in row] for row in strings]
    assert peak < 50 * size
