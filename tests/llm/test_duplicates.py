"""Near-duplicates, repeated strings and similar vectors against brute force, on made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from cyclepulse.llm import near_duplicates as near_module
from cyclepulse.llm import vectors as vectors_module
from cyclepulse.llm.near_duplicates import near_duplicates
from cyclepulse.llm.repeats import without_repeats
from cyclepulse.llm.vectors import similar_vectors

SCHEMA = "doc_id long, text string, component_id string, kept string"


def _texts() -> list[str | None]:
    """Texts with copies at every distance, and odd ones."""
    draw = random.Random(7)
    words = ["w%d" % k for k in range(400)]
    out: list[str | None] = [None, "", " \t\n", "one", "ONE", "one two three", "one two three"]
    for _ in range(6):
        base = draw.choices(words, k=60)
        for changes in (0, 0, 1, 1, 2, 2, 3, 5):
            copy = list(base)
            for _ in range(changes):
                copy[draw.randrange(60)] = draw.choice(words)
            out.append(" ".join(copy).upper() if changes == 1 else "  ".join(copy))
    return [*out, " ".join(draw.choices(words, k=20_000))]


def _components(nodes, linked) -> dict:
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


@pytest.mark.parametrize("block", [1024, 2])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near_module, "BLOCK", block)
    texts = _texts()
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    pairs = [
        (a, b)
        for a in range(len(sets))
        for b in range(a)
        if sets[a] & sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    ]
    root = _components(range(len(sets)), pairs)
    rows = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(rows).collect()}
    assert got == {i: (len(s), root[i], root[i] == i) for i, s in enumerate(sets)}


def test_near_duplicates_of_odd_tables(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = spark.createDataFrame([(None, "a b", "", ""), (None, "a b", "", ""), (1, "a b", "", ""), (1, "a b", "", "")], SCHEMA)
    assert sorted(map(str, near_duplicates(rows).collect())) == sorted(
        ["Row(doc_id=None, n_shingles=1, component_id=None, kept=True)"] * 2
        + ["Row(doc_id=1, n_shingles=1, component_id=1, kept=True)"] * 2
    )


@pytest.mark.parametrize("hot", [4096, 1])
def test_repeats_equal_brute_force(spark, hot):
    length, draw = 60, random.Random(11)
    parts = ["".join(draw.choices("abcdé \0", k=draw.randint(30, 200))) for _ in range(12)]
    texts = ["".join(draw.choices(parts, k=draw.randint(1, 5))) + str(k) for k in range(30)]
    texts += [None, "", "short", "ab" * 100, "ab" * 100, "x" * 500, texts[0]]
    bodies = [(t or "").encode() for t in texts]
    places = Counter(b[i : i + length] for b in bodies for i in range(len(b) - length + 1))
    expected = []
    for number, body in enumerate(bodies):
        covered = [False] * len(body)
        for i in range(len(body) - length + 1):
            if places[body[i : i + length]] > 1:
                covered[i : i + length] = [True] * length
        runs = sum(c and (i == 0 or not covered[i - 1]) for i, c in enumerate(covered))
        kept = bytes(x for x, c in zip(body, covered, strict=True) if not c)
        expected.append((number, len(body), sum(covered), runs, kept))
    rows = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA)
    got = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in without_repeats(rows, length=length, hot=hot).collect()]
    assert sorted(got) == expected


def test_similar_vectors_equal_brute_force(spark):
    draw = np.random.default_rng(3)
    base = draw.normal(size=(20, 16))
    vectors = [(b + draw.normal(size=16) * s).tolist() for b in base for s in (0, 0, 0.1, 0.3, 0.45)]
    vectors += [[0.0] * 16, None, [], [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0], [2.0, 4.0]]
    pairs = []
    for a in range(len(vectors)):
        for b in range(a):
            x, y = ([v for v in (vectors[k] or [0.0])] for k in (a, b))
            if len(x) == len(y) and None not in x + y and np.isfinite(x + y).all() and any(x) and any(y):
                if np.dot(x, y) / np.linalg.norm(x) / np.linalg.norm(y) >= 0.9:
                    pairs.append((a, b))
    root, links = _components(range(len(vectors)), pairs), Counter(k for pair in pairs for k in pair)
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in similar_vectors(rows).collect()}
    assert got == {k: (links[k], root[k], root[k] == k) for k in range(len(vectors))}
    assert similar_vectors(rows.limit(0)).count() == 0


@pytest.mark.parametrize("block", [2048, 3])
def test_each_link_counts_once_in_any_row_order(spark, monkeypatch, block):
    monkeypatch.setattr(vectors_module, "BLOCK", block)
    draw = np.random.default_rng(8)
    vectors = np.concatenate([b + draw.normal(size=(12, 64)) * 0.12 for b in draw.normal(size=(10, 64))])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    order = draw.permutation(len(vectors)).tolist()
    rows = spark.createDataFrame([(k, vectors[k].tolist()) for k in order], "vec_id long, embedding array<double>")
    got = {r.vec_id: r.n_links for r in similar_vectors(rows.repartition(7)).collect()}
    assert got == dict(enumerate(links.tolist()))
