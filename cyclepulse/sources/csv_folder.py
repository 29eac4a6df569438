"""Read a real folder of trip CSV files.

Every file whose name ends in ``.csv`` is read, also one that begins with ``_`` or ``.``, and
parsed with the rules of ``export_folder``: its first line is the header, fields are aligned by
header name, ``NA`` and empty fields are null, values that do not fit their type are null, and
lines whose field count differs from their header's are kept apart as rejects. Other files
(notes, ``.bak`` copies) are ignored. Columns outside the trip schema are skipped, missing
ones are null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclepulse.sources.export_folder import TRIP_FILE_SUFFIX, accepted_rows, clean_line, field_count, written_headers
from cyclepulse.sources.text_lines import read_text_lines

# Where a row comes from: its file, and the byte there that its line begins at.
PLACE_COLUMNS = ["file_name", "position"]


def folder_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Data lines of all files with their file's header, as ``export_folder.file_lines`` has them."""
    lines = read_text_lines(spark, folder, TRIP_FILE_SUFFIX).withColumn("text", clean_line("line"))
    headers = written_headers(lines.where("position = 0"), ["file_name"])
    data = lines.where("position > 0 and text <> ''").join(headers, "file_name")
    return data.withColumn("n_fields", field_count("text"))


def read_csv_folder(spark: SparkSession, folder: str, layout: str = "strict") -> DataFrame:
    """Typed trip rows of every CSV file in ``folder``.

    With ``layout="strict"`` the job fails if headers differ; ``"mixed"`` aligns them.
    """
    return accepted_rows(folder_lines(spark, folder), [], layout)


def csv_folder_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Lines with a wrong field count: file_name, position, line, n_fields, n_expected."""
    wrong = folder_lines(spark, folder).where("n_fields <> n_expected")
    return wrong.select(*PLACE_COLUMNS, "line", "n_fields", "n_expected")
