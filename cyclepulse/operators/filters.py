"""Row filters and predicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def valid_rows(df: DataFrame, measure: str = "duration_s") -> DataFrame:
    """Rows whose measure is known and not negative (zero stays, no upper bound)."""
    return df.where(F.col(measure) >= 0)


def invalid_rows(df: DataFrame, measure: str = "duration_s") -> DataFrame:
    """Rows that ``valid_rows`` drops: the measure is unknown or negative.

    Together the two filters split their input: every row lands in exactly one.
    """
    m = F.col(measure)
    return df.where(m.isNull() | (m < 0))


def drop_missing(df: DataFrame, *cols: str) -> DataFrame:
    """Rows where every listed column is present."""
    return df.dropna(subset=list(cols))


def same_endpoint(df: DataFrame, a: str, b: str) -> DataFrame:
    """Rows whose two columns are equal; a null on either side drops the row."""
    return df.where(F.col(a) == F.col(b))


def different_endpoint(df: DataFrame, a: str, b: str) -> DataFrame:
    """Rows whose two columns differ; a null on either side drops the row."""
    return df.where(F.col(a) != F.col(b))
