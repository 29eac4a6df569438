"""From raw documents to packed training sequences, stage by stage.

Each stage reads all that the stage before it kept, and its decisions take effect: rows
go, or texts change. Rows are told apart by their place in the files, so ids may be null or
repeated. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cyclepulse.llm.components import written
from cyclepulse.llm.contamination import contaminated
from cyclepulse.llm.near_duplicates import near_duplicates
from cyclepulse.llm.packing import packed, tokenizer_file
from cyclepulse.llm.pseudonyms import without_personal_data
from cyclepulse.llm.toxicity import toxicity
from cyclepulse.session import run_folder

PSEUDONYM_KEY = "spark.cyclepulse.pseudonym.key"


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs``, read from files, with a number of its own for every row, and that column's name.

    The number says which file a row stands in and where. The table of files is saved first, so
    that Spark knows its size and joins it without moving the documents.
    """
    row = "_row"
    while row in map(str.lower, docs.columns):
        row += "_"
    path = F.col("_metadata.file_path")
    names = docs.select(path.alias("path")).distinct()
    files = written(names.select("path", F.row_number().over(Window.orderBy("path")).alias("number")), "corpus_files")
    placed = docs.select(F.struct("*").alias("doc"), path.alias("path"), F.col("_metadata.row_index").alias("place"))
    number = F.shiftleft(F.col("number").cast("long"), 40) + F.col("place")
    return placed.join(files, "path").select("doc.*", number.alias(row)), row


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents not predicted to be toxic, by a model learned from ``labels``."""
    rows, row = _numbered(docs)
    scores = toxicity(rows, spark.read.parquet(f"{sf_dir}/labels.parquet"), row_column=row)
    return rows.join(scores.where("predicted = 1").select(row), row, "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id."""
    rows, row = _numbered(docs)
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", row)
    groups = near_duplicates(rows, row).join(rows.select("doc_id", row), row)
    kept = groups.groupBy("component_id").agg(F.min(order).alias("first")).select(f"first.{row}")
    # The rows to keep grow with the documents, so they are merged, never broadcast, at every size.
    return rows.join(kept.hint("merge"), row, "left_semi").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of ``benchmark``."""
    rows, row = _numbered(docs)
    found = contaminated(rows, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), row)
    return rows.join(found.select(row).distinct(), row, "left_anti").select(docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The same documents with pseudonyms for personal numbers, dates and addresses."""
    return without_personal_data(docs, spark.conf.get(PSEUDONYM_KEY, "demonstration key"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every token of every document in training sequences."""
    return packed(docs, tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
