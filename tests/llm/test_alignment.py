"""Aligning two tokenizers, against a plain version over whole texts."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest

from cyclepulse.llm.alignment import Fragment, aligned, joined, tokenizer_files, tokenizers, with_link_strength

SCHEMA = "doc_id long, text string, row long, part long, links string"

# Made-up texts with white space, marks and characters that tokenizers treat apart.
TEXTS = [
    None, "", " ", "  two  blanks ", "Hello world", "tab\there\r\nand\n\n there", "<|endoftext|> <s> </s> <0x0A>", "a ▁ b",
    "café naïve 　wide  x", "漢字" * 60, "x" * 300, " " * 90, "it's 12345 o'clock!!", "\x00 zero", "Hello world",
]


def _plain(text: str | None) -> tuple[int, int, list, str]:
    encoding, bytes_a, model, bytes_b = tokenizers(*tokenizer_files())
    sides = []
    for ids, words in ((encoding.encode_ordinary(f" {text}"), bytes_a), (model.encode(text or ""), bytes_b)):
        spelled = [words.content[words.first[i] : words.first[i + 1]].tobytes() for i in ids]
        if not text or b"".join(spelled) != f" {text}".encode():
            return 0, 0, [], ""
        sides.append(dict(zip(accumulate(map(len, spelled)), ids, strict=True)))
    a, b = sides
    common = sorted(a.keys() & b.keys())
    groups = [
        "|".join(",".join(str(i) for end, i in side.items() if low < end <= high) for side in sides)
        for low, high in zip([0, *common], common, strict=False)
    ]
    return len(a), len(b), [a[end] << 32 | b[end] for end in common], ";".join(groups)


def _texts() -> list[str | None]:
    draw = random.Random(4)
    words = ["the", "Tokens", "of", "über", "1999,", "\n", "", "naturalisation", "слово", "z" * 40, "漢字"]
    return [*TEXTS, *(" ".join(draw.choices(words, k=draw.randint(1, 400))) for _ in range(30))]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")
@pytest.mark.parametrize("chunk,margin", [(1 << 16, 1 << 12), (200, 50), (37, 12)])
def test_alignment_equals_whole_texts(spark, monkeypatch, chunk, margin):
    texts = _texts()
    documents = spark.createDataFrame([(k, t, 1, 2, "x") for k, t in enumerate(texts)], SCHEMA)
    rows = aligned(documents, *tokenizer_files(), chunk=chunk, margin=margin)
    assert rows.columns == ["doc_id", "n_a", "n_b", "n_groups", "links", "groups"]
    got = {r.doc_id: (r.n_a, r.n_b, r.links, r.groups) for r in rows.collect()}
    expected = {k: _plain(t) for k, t in enumerate(texts)}
    assert got == expected
    assert expected[7] == (0, 0, [], "") and expected[3][0] > 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")
def test_links_are_weighed_over_the_corpus(spark):
    texts = _texts()
    documents = spark.createDataFrame([(k % 40 or None, t, 1, 2, "x") for k, t in enumerate(texts)], SCHEMA)
    expected = [(k % 40 or None, *_plain(t)) for k, t in enumerate(texts)]
    counts = Counter(pair for row in expected for pair in row[3])
    best = defaultdict(int)
    for pair, n in counts.items():
        best[pair % 2**32] = max(best[pair % 2**32], n)
    rows = with_link_strength(aligned(documents, *tokenizer_files())).collect()
    got = Counter((r.doc_id, r.groups, r.n_links, r.n_best, r.count_sum) for r in rows)
    assert got == Counter(
        (key, groups, len(links), sum(counts[p] == best[p % 2**32] for p in links), sum(counts[p] for p in links))
        for key, _, _, links, groups in expected
    )
    assert with_link_strength(aligned(documents.limit(0), *tokenizer_files())).count() == 0


def test_joining_fragments_is_associative():
    parts = [Fragment("", "1", ""), Fragment("2|7;3|8,9", "4", ""), Fragment("", "", ""), Fragment("|5", "", "6"), Fragment("7|", "", "")]
    whole = parts[0]
    for part in parts[1:]:
        whole = joined(whole, part)
    assert whole == Fragment("1,2|7;3|8,9;4|5;7|6", "", "")
    for k in range(1, len(parts)):
        left, right = parts[0], parts[k]
        for part in parts[1:k]:
            left = joined(left, part)
        for part in parts[k + 1 :]:
            right = joined(right, part)
        assert joined(left, right) == whole
