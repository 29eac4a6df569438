"""Texts with their middle moved to the end, and line rules, against plain versions in Python."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from cyclepulse.llm.infilling import infilled, restored
from cyclepulse.llm.line_rules import cleaned_lines

SCHEMA = "doc_id long, text string, id string, n string, form string, kept string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def _documents(spark, texts):
    return spark.createDataFrame([(k, t, "x", "y", "z", "k") for k, t in enumerate(texts)], SCHEMA)


def _texts() -> list[str | None]:
    draw = random.Random(8)
    words = ["a", "$1", "\\", "é漢", "two\n", "\n\n", "x y", "<P", ">", "{3}", "end.", "\t"]
    made = [" ".join(draw.choices(words, k=draw.randint(1, 60))) for _ in range(150)]
    return [None, "", " \n ", "one", "has <S> inside", "tail  ", *made, "long words " * 30_000]


def _expected_form(key: int, text: str) -> tuple[int, str, str]:
    digest = hashlib.sha256(f"42:{key}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[8 * k : 8 * k + 8], 16) for k in range(4))
    units = UNIT.findall(text)
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 50:
        return len(units), "plain", text
    if h4 % 100 < 80:
        return len(units), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_infilled_texts_equal_a_plain_version_and_can_be_restored(spark):
    texts = _texts()
    rows = infilled(_documents(spark, texts)).withColumn("back", restored(F.col("output"), F.col("form"))).collect()
    assert {r.doc_id: (r.n, r.form, r.output) for r in rows} == {k: _expected_form(k, t or "") for k, t in enumerate(texts)}
    assert all(r.back == (texts[r.doc_id] or "") for r in rows)
    assert {r.form for r in rows} == {"plain", "psm", "spm"}
    unnamed = infilled(_documents(spark, ["a b", "a b"]).withColumn("doc_id", F.lit(None).cast("long"))).collect()
    assert len(unnamed) == 2 and unnamed[0] == unnamed[1]
    assert infilled(_documents(spark, ["a"]).limit(0)).count() == 0


def _counts(text: str) -> tuple[int, int, int, int, int]:
    words = WORD.findall(text)
    windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
    times = Counter(windows)
    covered = {k + j for k, w in enumerate(windows) if times[w] > 1 for j in range(5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_line_counts_equal_a_plain_version(spark):
    draw = random.Random(3)
    texts = [*_texts(), *("\n".join(draw.choices(["A b c d e f.", "a b c d e f.", "g h", " ", "#1 & %"], k=9)) for _ in range(40))]
    for r in cleaned_lines(_documents(spark, texts)).collect():
        counts = _counts(texts[r.doc_id] or "")
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts
        assert r.base_failed == (counts[0] < 10 or 100 * counts[4] > 20 * counts[0])
        assert not (r.base_failed and r.kept) and r.n_lost_words == counts[0] - len(WORD.findall(r.cleaned))


def test_failing_lines_go_and_documents_that_lose_most_of_their_text_are_rejected(spark):
    # Made-up page texts.
    prose = "The river was high that week, and nobody crossed it before noon on Friday."
    menu = "Home | News | Sport | Weather | Travel | Shop | Help | About us | Contact | Map | Jobs | Press"
    texts = [
        f"{menu}\n{prose}\n\nShort heading\n{prose[::-1]}.\n© 2024 All rights reserved.",
        f"{menu}\nThe river was high.",
        "buy*** now### cheap$$$ pills%%% here&&& today*** only### for$$$ you%%% all&&&",
        "a line that just stops in the middle of",
        f"{prose} Read more about how the river rose over the weeks before, and about the people who lived on either side of it then.",
    ]
    rows = {r.doc_id: r for r in cleaned_lines(_documents(spark, texts)).collect()}
    assert rows[0].kept and rows[0].cleaned == f"{prose}\n\nShort heading\n{prose[::-1]}."
    assert not rows[1].kept and not rows[1].base_failed and rows[1].cleaned == "The river was high."
    assert not rows[2].kept and rows[2].cleaned == "" and rows[3].base_failed and rows[3].n_lost_words == 9
    assert rows[4].kept and rows[4].cleaned == texts[4]
    assert cleaned_lines(_documents(spark, ["a"]).limit(0)).count() == 0
