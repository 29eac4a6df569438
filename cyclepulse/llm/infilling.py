"""Texts rearranged so that a model learns to fill in a missing middle part.

A text is cut at two random places into prefix, middle and suffix, and the middle moves to
the end behind marks that tell the parts apart. Cuts fall between words only. One regular
expression per row, with counted possessive groups, captures all three parts in one match,
so texts of any length take one pass and no group ever backtracks.

Defined results for odd rows: null text counts as empty; empty texts, and texts that hold
a mark themselves, stay as they are; rows are cut by their id alone, so those with the same
id or none are cut by the same random numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SEED = 42
#: Percent of the texts that are rearranged, and of those the percent that begin with the suffix.
SHARE = 50
SUFFIX_FIRST_SHARE = 80
#: A word with the white space before it, or white space at the end of the text.
UNIT = r"[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++|[\x20\x09-\x0D]++"
MARKS = "<[PSM]>"
PREFIX_FIRST = "<P>$1<S>$3<M>$2"
SUFFIX_FIRST = "<S>$3<P>$1<M>$2"


def _random(key: Column, place: int) -> Column:
    """The ``place``-th random number, below 2**32, that belongs to a key."""
    return F.conv(F.substring(F.sha2(key, 256), 8 * place - 7, 8), 16, 10).cast("long")


def parts(output: Column, form: Column) -> tuple[Column, Column, Column]:
    """Prefix, middle and suffix of a rearranged text; null for a plain one."""
    pieces = F.split(output, MARKS, -1)
    early, late = (F.when(form != "plain", F.get(pieces, F.lit(k))) for k in (1, 2))
    prefix = F.when(form == "psm", early).otherwise(late)
    suffix = F.when(form == "psm", late).otherwise(early)
    return prefix, F.when(form != "plain", F.get(pieces, F.lit(3))), suffix


def restored(output: Column, form: Column) -> Column:
    """The text as it was before it was rearranged."""
    return F.when(form == "plain", output).otherwise(F.concat(*parts(output, form)))


def infilled(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    seed: int = SEED,
    share: int = SHARE,
    suffix_first_share: int = SUFFIX_FIRST_SHARE,
) -> DataFrame:
    """Every document as a training text with its middle part last, or as it is.

    Returns the id, ``n`` (units that the text was cut between), ``form`` (``plain``,
    ``psm`` or ``spm``, after the order of the parts) and ``output``.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit("")))
    counted = documents.select(
        F.col(id_column).alias("id"), text.alias("text"), key.alias("key"), F.regexp_count(text, F.lit(UNIT)).alias("n")
    )
    cuts = [F.pmod(_random(F.col("key"), place), F.col("n") + 1) for place in (1, 2)]
    plain = (F.col("text") == "") | F.col("text").rlike(MARKS) | (F.pmod(_random(F.col("key"), 3), F.lit(100)) >= share)
    suffix_first = F.pmod(_random(F.col("key"), 4), F.lit(100)) < suffix_first_share
    formed = counted.select(
        "id", "text", "n",
        F.least(*cuts).alias("begin"), F.greatest(*cuts).alias("end"),
        F.when(plain, "plain").when(suffix_first, "spm").otherwise("psm").alias("form"),
    )
    pattern = F.format_string(
        f"(?s)^((?:{UNIT}){{%d}}+)((?:{UNIT}){{%d}}+)(.*+)", F.col("begin"), F.col("end") - F.col("begin")
    )
    order = F.when(F.col("form") == "psm", PREFIX_FIRST).otherwise(SUFFIX_FIRST)
    moved = F.regexp_replace("text", pattern, order)
    return formed.select(
        F.col("id").alias(id_column),
        F.col("n").cast("long").alias("n"),
        "form",
        F.when(F.col("form") == "plain", F.col("text")).otherwise(moved).alias("output"),
    )


def document_infilling(spark: SparkSession, folder: str) -> DataFrame:
    """The rearranged texts of ``documents`` as digests, with the digests of the texts restored from them."""
    output, form = F.col("output"), F.col("form")
    prefix, middle, _ = parts(output, form)
    return infilled(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", "n", "form",
        F.char_length(prefix).cast("long").alias("prefix_chars"),
        F.char_length(middle).cast("long").alias("middle_chars"),
        F.sha2(output, 256).alias("output_sha256"),
        F.sha2(restored(output, form), 256).alias("restored_sha256"),
    )
