"""The corpus pipeline as a whole, and its filtering stages on rows without ids or with repeated ones."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import drop_contaminated, drop_near_duplicates, drop_toxic, run


def test_filters_act_on_rows_with_null_and_repeated_ids(spark, scratch):
    # Made-up texts; an invented insult marks the toxic ones.
    draw = random.Random(4)
    text = lambda *more: " ".join([*draw.choices(["ha", "he", "the", "on", "ring", "wood", "tea", "sun"], k=60), *more])
    labelled = [(k, text("blockhead") if k % 2 else text()) for k in range(1, 401)]
    item, toxic, clean, copy = text(), text("blockhead"), text(), text()
    odd = [(None, toxic), (1000, toxic), (1000, clean), (None, item), (1001, item), (1001, text()), (None, copy), (1002, copy), (1002, copy)]
    spark.createDataFrame([*labelled, *odd], "doc_id long, text string").repartition(3).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(k, k % 2) for k in range(1, 401)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    rows = lambda stage: [(r.doc_id, r.text) for r in stage(spark, docs, scratch).collect() if (r.doc_id or 1000) >= 1000]
    by_row = lambda pair: (pair[0] or 0, pair[1])
    assert sorted(rows(drop_toxic), key=by_row) == sorted([p for p in odd if p[1] != toxic], key=by_row)
    assert sorted(rows(drop_contaminated), key=by_row) == sorted([p for p in odd if p[1] != item], key=by_row)
    kept = [(1000, toxic), (1000, clean), (1001, item), odd[5], (1002, copy)]
    assert sorted(rows(drop_near_duplicates)) == sorted(kept)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")
def test_whole_pipeline_packs_what_every_stage_kept(spark, scratch):
    # Made-up texts; an invented insult marks the toxic ones, and the card number is a well-known test number.
    from tokenizers import Tokenizer

    from cyclepulse.llm.packing import tokenizer_file
    from cyclepulse.llm.pseudonyms import without_personal_data

    draw = random.Random(6)
    text = lambda *more: " ".join([*draw.choices(["ha", "he", "the", "on", "ring", "wood", "tea", "sun"], k=60), *more])
    labelled = [(k, text("blockhead") if k % 2 else text()) for k in range(1, 401)]
    item, copy, card = text(), text(), text("4111111111111111")
    others = [(500, item), (501, copy), (502, copy), (503, card), (505, text("blockhead"))]
    documents = spark.createDataFrame([*labelled, *others], "doc_id long, text string")
    documents.select("*", F.lit("x").alias("_row"), F.lit("y").alias("path"), F.lit(1).alias("number")).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(k, k % 2) for k in range(1, 401)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    pieces = run(spark, scratch).toPandas()
    kept = {k: t for k, t in [*labelled, *others] if k % 2 == 0 and k <= 400 or k in (501, 503)}
    changed = without_personal_data(spark.createDataFrame(list(kept.items()), "doc_id long, text string"), "demonstration key")
    encode = Tokenizer.from_str(tokenizer_file()).encode
    sizes = {r.doc_id: len(encode(r.text or "", add_special_tokens=False).ids) + 1 for r in changed.collect()}
    assert pieces.groupby("doc_id").length.sum().to_dict() == sizes
    assert "4111111111111111" not in {r.text for r in changed.where("doc_id = 503").collect()}.pop()
    assert pieces.groupby("sequence_id").length.sum().max() <= 2048
