"""Operators on single texts, on made-up rows with nulls, empty texts and clashing columns."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cyclepulse.llm.contamination import contaminated
from cyclepulse.llm.packing import packed, tokenizer_file
from cyclepulse.llm.pseudonyms import without_personal_data
from cyclepulse.llm.quality import quality
from cyclepulse.llm.quotes import quotations, reply_conversations
from cyclepulse.llm.sharding import jump_hash, sharded
from cyclepulse.llm.toxicity import toxicity

SCHEMA = "doc_id long, text string, id string, score string, shard string, key string"


def _documents(spark, texts):
    return spark.createDataFrame([(i, t, "x", "y", "z", "k") for i, t in enumerate(texts)], SCHEMA)


def _luhn(number: str) -> bool:
    digits = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(number))]
    return sum(d - 9 * (d > 9) for d in digits) % 10 == 0


def test_pseudonyms_keep_formats_and_links(spark):
    # All numbers and addresses are made up for the test.
    texts = [
        "card 4041894974608795, again 4041-8949-7460-8795; wrong 4041894974608796",
        "call +1 (988) 555-2485 or 988-555-2485", "from 42.144.35.254 not 999.1.1.1",
        "born 1987-03-12, 12/03/1987, 31.12.2024, never 2024-02-31", "number 123-45-6789 not 666-12-1234",
        "to bosbt.42@mail8.example.com", "token 0641917ea4e9feb9cda83477b57ac2654884f485 v3.0", None, "", "plain",
        "4041894974608795", "call +1 (017) 555-7713 or (017) 555-7713, not 017-555-7713",
    ]
    rows = without_personal_data(_documents(spark, texts), "key")
    assert rows.columns == SCHEMA.replace(" long", "").replace(" string", "").split(", ")
    got = [r.text for r in rows.orderBy("doc_id").collect()]
    assert got[6:10] == texts[6:10]
    card = got[0].split()[1].rstrip(",")
    assert card != "4041894974608795" and _luhn(card) and got[10] == card
    assert got[0].split()[3].replace("-", "").rstrip(";") == card and got[0].endswith("wrong 4041894974608796")
    assert got[1][8:].split(" or ")[0][1:4] == got[1][-12:-9] and "988" not in got[1]
    low = got[11].removeprefix("call +1 (").removesuffix(", not 017-555-7713").split(" or (")
    assert low[0] == low[1] != "017) 555-7713" and len(low[0]) == 13 and int(low[0][:3]) < 200
    assert got[2].endswith("not 999.1.1.1") and max(map(int, got[2].split()[1].split("."))) < 256
    first, second = got[3].split()[1].rstrip(","), got[3].split()[2].rstrip(",")
    assert first[:2] == "19" and first == "-".join(reversed(second.split("/"))) and got[3].endswith("never 2024-02-31")
    assert "42.144" not in got[2] and "123-45" not in got[4] and got[5].endswith("@mail8.example.com") and "bosbt" not in got[5]


def test_cards_beside_other_numbers_get_pseudonyms(spark):
    # All numbers are made up for the test or well-known test numbers.
    card, grouped = "4111111111111111", "4111 1111 1111 1111"
    texts = [
        card, f"{grouped} 12/27", f"{card} 123", f"7 {card}", f"{card} 97.51.17.173", f"1234 {grouped} 99", f"{card} {grouped}",
        "3782 822463 10005 1234", "12345 988-555-2485", "41111 11111 111111", "12 1987-03-12 12345", "1234 5678 1234 5678 12",
        f"{card} 988-555-2485",
    ]
    got = [r.text for r in without_personal_data(_documents(spark, texts), "key").orderBy("doc_id").collect()]
    new = got[0]
    spaced = " ".join(new[k : k + 4] for k in range(0, 16, 4))
    assert new != card and _luhn(new)
    assert got[1:4] == [f"{spaced} 12/27", f"{new} 123", f"7 {new}"] and got[5:7] == [f"1234 {spaced} 99", f"{new} {spaced}"]
    assert got[4].startswith(f"{new} ") and "97.51" not in got[4]
    assert got[7].endswith(" 1234") and "822463" not in got[7] and _luhn(got[7][:-5].replace(" ", ""))
    assert got[8].startswith("12345 ") and "988-555" not in got[8] and got[9].replace(" ", "") == new
    assert got[10].startswith("12 19") and got[10].endswith(" 12345") and "1987-03-12" not in got[10] and got[11] == texts[11]
    assert got[12] == f"{new} {got[8][6:]}"


def test_long_addresses_leave_no_part_in_clear(spark):
    # Made-up addresses.
    local = "abcdefghijk.lmnopqrstuvw_the-tail-of-a-long-name-0123456789"
    texts = [f"to {local}@mail8.example.com, or", "12 " * 3000, "7" * 5000]
    got = [r.text for r in without_personal_data(_documents(spark, texts), "key").orderBy("doc_id").collect()]
    new = got[0].removeprefix("to ").removesuffix("@mail8.example.com, or")
    assert len(new) == len(local) and "@" not in new and got[1:] == texts[1:]
    assert [c for c in new if not c.isalnum()] == [c for c in local if not c.isalnum()]
    assert sum(a == b for a, b in zip(new[24:], local[24:], strict=True) if a.isalnum()) < 8


def test_pseudonyms_of_all_days_of_a_century_differ(spark):
    days = spark.range(36524).select(F.date_add(F.lit("1900-01-01").cast("date"), F.col("id").cast("int")).cast("string").alias("text"))
    out = without_personal_data(days, "key")
    assert out.distinct().count() == 36524 and out.where("text between '1900-01-01' and '1999-12-31'").count() == 36524


def test_quotations_are_linked_and_removed(spark):
    # A made-up exchange of letters.
    rows = [
        (1, 0, "user", "Where is the key?\nI looked."), (1, 1, "user", "Another question"),
        (1, 2, "assistant", "> where is  the KEY?\nOn the shelf"), (1, 3, "user", "> > Where is the key?\n> On the shelf\n> never written\nThanks"),
        (1, 4, "user", None), (None, 0, "user", "> Where is the key?\nhm"), (2, 0, "user", "> On the shelf"),
    ]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = reply_conversations(messages).collect()
    assert [(r.conv_id, r.thread, r.turn, r.parent, r.text, r.quoted_lines) for r in got] == [
        (None, 0, 0, None, "hm", 0), (1, 0, 0, None, "Where is the key?\nI looked.", 0), (1, 0, 2, 0, "On the shelf", 1),
        (1, 0, 3, 2, "Thanks", 3), (1, 1, 1, None, "Another question", 0), (1, 4, 4, None, None, 0), (2, 0, 0, None, "", 1),
    ]
    levels = quotations(messages.withColumnRenamed("conv_id", "conversation")).where("conversation = 1 and turn = 3")
    assert {(r.level, r.source, r.lines) for r in levels.collect()} == {(2, 0, 1), (1, 2, 1), (1, None, 1)}
    assert reply_conversations(messages.limit(0)).count() == 0


def test_benchmark_items_are_found_exact_and_changed(spark):
    draw = random.Random(5)
    words = ["w%d" % k for k in range(3000)]
    items = [" ".join(draw.choices(words, k=k)) for k in (3, 14, 37, 60, 300)]
    filler = lambda k: " ".join(draw.choices(words, k=k))
    texts = [f"{filler(20 + k)} {item.upper()}  {filler(9)}" for k, item in enumerate(items)]
    changed = items[3].split()
    changed[1] = "other"
    texts += [filler(500), None, "", f"{filler(77)} {' '.join(changed)} {filler(50)}", items[2]]
    benchmark = spark.createDataFrame([*enumerate(items), (7, None), (8, ""), (9, items[2])], "item_id long, text string")
    got = {(r.doc_id, r.item_id): (r.first_word, round(r.similarity, 3)) for r in contaminated(_documents(spark, texts), benchmark).collect()}
    expected = {(k, k): (20 + k, 1.0) for k in range(5)} | {(2, 9): (22, 1.0), (9, 2): (0, 1.0), (9, 9): (0, 1.0)}
    assert got == expected | {(8, 3): (77, round(54 / 58, 3))}
    assert contaminated(_documents(spark, texts), benchmark.limit(0)).count() == 0


def test_repeated_lines_are_linked_to_the_latest_message_that_holds_the_passage(spark):
    # A made-up exchange of letters.
    texts = {
        0: "Thanks", 1: "Hello\nThanks\nBye", 5: "Thanks", 6: "> Thanks\nWelcome", 40: "Bye\nHello\nThanks", 41: "Thanks\nHello",
        1100: "> Hello\n> Thanks\nyes", 1101: "> Thanks\n> Bye\nno", 1102: "> Hello\n> unknown", 1103: "Hello",
    }
    rows = [(1, turn, "user", text) for turn, text in texts.items()]
    got = reply_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    assert {r.turn: r.parent for r in got if r.parent is not None} == {6: 5, 1100: 40, 1101: 1, 1102: 41}


def _passage_similarity(text: list[str], item: list[str]) -> float:
    """The highest similarity of the item and any passage of its length, or shorter at an end."""
    runs = lambda words: Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
    own = runs(item)
    passages = (runs(text[max(0, k) : k + len(item)]) for k in range(5 - len(item), len(text) - 4))
    return max((p & own).total() / (p | own).total() for p in passages)


def test_changed_benchmark_items_equal_brute_force(spark):
    # Made-up passages with words replaced in a run or apart, left out, put in, moved or cut off.
    draw = random.Random(6)
    words = ["w%d" % k for k in range(3000)]
    items = [draw.choices(words, k=k) for k in (40, 52, 59, 120, 200)] + [draw.choices(words[:3], k=60)]
    texts = []
    for item in items:
        for turn in range(36):
            copy, size = list(item), draw.randint(1, max(2, len(item) // 8))
            at = draw.randrange(len(item) - size)
            if turn % 6 == 0:
                copy[at : at + size] = draw.choices(words, k=size)
            elif turn % 6 == 1:
                for _ in range(draw.randint(1, 5)):
                    copy[draw.randrange(len(copy))] = "other"
            elif turn % 6 == 2:
                del copy[at : at + size]
            elif turn % 6 == 3:
                copy[at:at] = draw.choices(words, k=size)
            elif turn % 6 == 4:
                copy = copy[at:] + copy[:at]
            ends = [draw.choices(words, k=draw.randint(0, 70)) for _ in range(2)]
            texts.append(copy[2 * size :] + ends[1] if turn % 6 == 5 else ends[0] + copy + ends[1])
    alike = {(t, i): _passage_similarity(text, item) for t, text in enumerate(texts) for i, item in enumerate(items)}
    expected = {pair: value for pair, value in alike.items() if value >= 0.75}
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    found = contaminated(_documents(spark, [" ".join(text) for text in texts]), benchmark).collect()
    assert {(r.doc_id, r.item_id): r.similarity for r in found} == expected and 100 < len(expected) < len(texts)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")
def test_packing_places_every_token_once(spark):
    from tokenizers import Tokenizer

    draw = random.Random(2)
    texts = [" ".join(draw.choices(["The", "cat,", "sat.", "~", "it's", "x~y", "é", "12"], k=draw.randint(0, 900))) for _ in range(60)]
    texts += [None, "", " ", "long " * 5000, "<|endoftext|> here. "]
    plain = Tokenizer.from_str(tokenizer_file())
    ids = [[*plain.encode(t or "", add_special_tokens=False).ids, 1] for t in texts]
    got = packed(_documents(spark, texts), tokenizer_file(), length=256, open_sequences=4).toPandas()
    for number, own in enumerate(ids):
        mine = got[got.doc_id == number].sort_values("start")
        assert (mine.doc_tokens == len(own)).all() and mine.length.sum() == len(own)
        for piece in mine.itertuples():
            part = np.array(own[piece.start : piece.start + piece.length], "<u4")
            assert len(part) == piece.length and zlib.crc32(part.tobytes()) == piece.ids_crc32
    for _, group in got.sort_values("offset").groupby("sequence_id"):
        assert list(group.offset) == [0, *np.cumsum(group.length)[:-1]] and group.length.sum() <= 256
    assert got.sequence_id.nunique() * 256 < 1.1 * got.length.sum()
    assert packed(_documents(spark, texts).limit(0), tokenizer_file()).count() == 0


def test_shards_move_rows_only_into_a_new_one(spark):
    keys = np.random.default_rng(1).integers(0, 2**63, 20_000).astype(np.uint64)
    for shards in (1, 2, 8, 100):
        before, after = jump_hash(keys, shards), jump_hash(keys, shards + 1)
        assert (after[after != before] == shards).all() and before.max() == shards - 1
        assert np.bincount(before, minlength=shards).min() > 0.6 * len(keys) / shards
    rows = sharded(_documents(spark, [None, "", "é", *["x"] * 200])).toPandas()
    assert list(rows.sort_values("doc_id")["size"][:3]) == [1, 1, 3] and len(rows) == 203
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in rows.groupby("shard"))
    assert sharded(_documents(spark, ["x"]).limit(0)).count() == 0


@pytest.mark.parametrize("operator,label", [(toxicity, "toxic"), (quality, "quality")])
def test_classifiers_on_held_out_rows(spark, operator, label):
    # Made-up texts: label 1 marks an invented insult, or plain words instead of symbols.
    draw = random.Random(9)
    texts, labels = [], []
    for _ in range(600):
        one = draw.random() < 0.4
        own = draw.choices(["ha", "he", "the", "on", "ring", "wood"], k=80)
        if label == "toxic" and one:
            own[draw.randrange(80)] = "blockhead"
        if label == "quality" and not one:
            own = [f"{w}%%%" for w in own]
        texts.append(" ".join(own))
        labels.append(int(one))
    table = spark.createDataFrame(list(enumerate(labels)) + [(5, None), (None, 1)], f"doc_id long, {label} int")
    got = operator(_documents(spark, [*texts, None, ""]), table).toPandas().sort_values("doc_id")
    held = got[got.held_out & (got.doc_id < 600)]
    assert len(got) == 602 and (held.predicted == np.array(labels)[held.doc_id]).mean() > 0.97
    assert got.score.between(0, 1).all()
    assert len(operator(_documents(spark, ["a", None]), table.limit(0)).toPandas()) == 2
