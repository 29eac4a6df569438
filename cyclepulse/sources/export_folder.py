"""The raw export folder, given as a file listing and the text lines of every file.

A folder holds monthly trip CSVs, republished versions of them and files that are not
trip data. This module finds the current version of each trip file, splits its lines
into fields with CSV quoting rules, aligns the fields to the trip columns by header
name and types them. Everything is built from Spark SQL string functions, so the
parsing runs inside whole-stage codegen on the executors, one line at a time, and the
work grows with the number of lines only.

Lines are joined to their file's header by ``file_id``. The header table has one row
per file and is written first, so Spark knows its size before it plans the join: it is
broadcast while it fits, and the lines are not shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cyclepulse.schema import LINE_KEY_COLUMNS, TRIP_COLUMNS, TRIP_FIELDS
from cyclepulse.session import run_folder
from pyspark.sql.types import DoubleType, TimestampNTZType

# Station id columns, absent from some export layouts.
ID_COLUMNS = ["start_station_id", "end_station_id"]
# Suffix that marks a file as trip data.
TRIP_FILE_SUFFIX = ".csv"
# What is kept of a line with a wrong field count, and the types.
REJECT_FIELDS = [("line", "string"), ("n_fields", "int"), ("n_expected", "int")]
# Missing-value tokens of the export (besides the empty field).
NULL_TOKENS = ["NA"]

_TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?$"
_DECIMAL_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
# One field after a leading comma: plain text and quoted runs, as ``_QUOTED_RUN`` has them.
# It never backtracks, so a field can be of any length.
_FIELD = r',((?:[^",]++|"[^"]*+(?:"|$))*+)'
# A quoted run, or an unterminated quote reaching the end of the line.
_QUOTED_RUN = r'"[^"]*("|$)'


def file_versions(files: DataFrame) -> DataFrame:
    """Every file version with ``is_trip_file`` and ``is_current``.

    A version is current when no other version of its name was published later
    (ties: the larger file_id wins). One small shuffle on file_name.
    """
    latest = F.max(F.struct("published_at", "file_id")).over(Window.partitionBy("file_name"))
    return files.withColumns(
        {
            "is_trip_file": F.col("file_name").endswith(TRIP_FILE_SUFFIX),
            "is_current": latest == F.struct("published_at", "file_id"),
        }
    )


def current_trip_files(files: DataFrame) -> DataFrame:
    """The latest version of each trip file: (file_id, file_name, published_at)."""
    return (
        file_versions(files)
        .where(F.col("is_trip_file") & F.col("is_current"))
        .select("file_id", "file_name", "published_at")
    )


def clean_line(line) -> Column:
    """A line without its leading byte-order mark and trailing carriage return."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(F.regexp_replace(c, "^﻿", ""), "\r$", "")


def field_count(text) -> Column:
    """Number of fields: commas outside double quotes, plus one."""
    c = F.col(text) if isinstance(text, str) else text
    return F.size(F.split(F.regexp_replace(c, _QUOTED_RUN, ""), ",", -1))


def split_fields(text) -> Column:
    """The raw fields of a CSV line, quotes still on."""
    c = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(F.concat(F.lit(","), c), F.lit(_FIELD), 1)


def field_value(raw: Column) -> Column:
    """A field's value: outer blanks trimmed, quotes removed (doubled quotes made
    single), and empty fields, ``""`` and missing-value tokens made null."""
    t = F.trim(raw)
    quoted = t.startswith('"') & t.endswith('"') & (F.length(t) >= 2)
    unquoted = F.regexp_replace(F.substring(t, 2, F.length(t) - 2), '""', '"')
    v = F.when(quoted, unquoted).otherwise(t)
    return F.when((v != "") & ~v.isin(*NULL_TOKENS), v)


def header_names(text) -> Column:
    """Column names of a header line, as an array."""
    return F.transform(split_fields(text), field_value)


def _typed(value: Column, dtype) -> Column:
    if isinstance(dtype, TimestampNTZType):
        return F.when(value.rlike(_TIMESTAMP_TEXT), value.try_cast("timestamp_ntz"))
    if isinstance(dtype, DoubleType):
        return F.when(value.rlike(_DECIMAL_TEXT), value.try_cast("double"))
    return value


def file_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Cleaned lines of the current trip files, each with its file's header.

    Columns: file_id, file_name, line_number, line (as stored), text (cleaned),
    n_fields, names (header names), n_expected (header field count).
    """
    return lines_of(current_trip_files(files).select("file_id", "file_name"), lines)


def lines_of(versions: DataFrame, lines: DataFrame) -> DataFrame:
    """As ``file_lines``, for the given file versions; all columns of ``versions`` are kept."""
    cleaned = lines.withColumn("text", clean_line("line"))
    headers = written_headers(cleaned.where(F.col("line_number") == 1).join(versions, "file_id"), versions.columns)
    data = cleaned.where((F.col("line_number") > 1) & (F.col("text") != ""))
    return data.join(headers, "file_id").withColumn("n_fields", field_count("text"))


def written_headers(first_lines: DataFrame, keys: list[str]) -> DataFrame:
    """``keys``, names and field count of each header in ``text``, written and read back."""
    path = run_folder(first_lines.sparkSession, "headers")
    first_lines.select(
        *keys, header_names("text").alias("names"), field_count("text").alias("n_expected")
    ).write.parquet(path)
    return first_lines.sparkSession.read.parquet(path)


def layout_check(headers: DataFrame) -> Column:
    """A predicate that is true, or fails the job when current headers differ in layout."""
    n_layouts = headers.agg(F.count_distinct(F.to_json("names"))).scalar()
    return F.coalesce(
        F.when(
            n_layouts > 1,
            F.raise_error(F.lit("current trip files differ in header layout; use mixed layout")),
        ).cast("boolean"),
        F.lit(True),
    )


def scan_lines(files: DataFrame, lines: DataFrame, layout: str = "mixed") -> DataFrame:
    """Typed trip rows of the current trip files: file_id, line_number and 13 columns.

    ``layout="mixed"`` aligns every file by its header names (a column missing from a
    header is null); ``layout="strict"`` fails when current files differ in layout.
    Lines whose field count differs from their header's give no row (see
    ``line_rejects``); empty lines give nothing.
    """
    return accepted_rows(file_lines(files, lines), LINE_KEY_COLUMNS, layout)


def parsed_lines(rows: DataFrame, keys: list[str], layout: str = "mixed") -> DataFrame:
    """Every line as typed trip columns, or as a reject, from one parse.

    ``rows`` has the lines as ``file_lines`` returns them. Next to ``keys`` and the trip
    columns, ``is_rejected`` marks lines with a wrong field count; they have no trip values
    but keep their ``line``, ``n_fields`` and ``n_expected``.
    """
    if layout not in ("mixed", "strict"):
        raise ValueError("layout must be 'mixed' or 'strict'")
    if layout == "strict":
        rows = rows.where(layout_check(rows.select("names").distinct()))
    fits = F.col("n_fields") == F.col("n_expected")
    rows = rows.withColumn("_fields", F.when(fits, split_fields("text")))
    cols = []
    for name, dtype in TRIP_FIELDS:
        pos = F.array_position(F.col("names"), F.lit(name)).cast("int")
        raw = F.when(pos > 0, F.try_element_at(F.col("_fields"), pos))
        cols.append(_typed(field_value(raw), dtype).cast(dtype).alias(name))
    return rows.select(
        *keys,
        *cols,
        *[F.when(~fits, F.col(c)).cast(kind).alias(c) for c, kind in REJECT_FIELDS],
        (~fits).alias("is_rejected"),
    )


def accepted_rows(rows: DataFrame, keys: list[str], layout: str = "mixed") -> DataFrame:
    """``keys`` and the typed trip columns of lines with the right field count."""
    return parsed_lines(rows, keys, layout).where("not is_rejected").select(*keys, *TRIP_COLUMNS)


def line_rejects(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Non-empty data lines of current trip files whose field count differs from the
    header's: file_id, file_name, line_number, line (as stored), n_fields, n_expected.

    These lines and the rows of ``scan_lines`` cover every non-empty data line once.
    """
    keys = ["file_id", "file_name", "line_number"]
    parsed = parsed_lines(file_lines(files, lines), keys)
    return parsed.where("is_rejected").select(*keys, *[c for c, _ in REJECT_FIELDS])


def _layout(names: Column) -> Column:
    standard = F.array(*[F.lit(c) for c in TRIP_COLUMNS])
    without_ids = F.array(*[F.lit(c) for c in TRIP_COLUMNS if c not in ID_COLUMNS])
    return (
        F.when(names == standard, "standard")
        .when(F.array_sort(names) == F.array_sort(standard), "reordered")
        .when(F.array_sort(names) == F.array_sort(without_ids), "missing_ids")
        .otherwise("other")
    )


def folder_audit(files: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per file version: whether it is trip data and current, its header
    layout and its non-empty data line count (layout and count only for trip files)."""
    per_file = (
        lines.withColumn("text", clean_line("line"))
        .groupBy("file_id")
        .agg(
            F.max(F.when(F.col("line_number") == 1, F.col("text"))).alias("_header"),
            F.count_if((F.col("line_number") > 1) & (F.col("text") != "")).alias("_n"),
        )
    )
    v = file_versions(files).join(per_file, "file_id", "left")
    trip = F.col("is_trip_file")
    return v.select(
        "file_id",
        "file_name",
        "published_at",
        "is_trip_file",
        "is_current",
        F.when(trip, F.coalesce(_layout(header_names("_header")), F.lit("other"))).alias("layout"),
        F.when(trip, F.coalesce(F.col("_n"), F.lit(0))).cast("long").alias("n_data_lines"),
    )
