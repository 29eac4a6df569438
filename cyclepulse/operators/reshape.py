"""Reshaping and ordering operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unpivot(
    df: DataFrame, ids: Sequence[str], name: str = "name", value: str = "value"
) -> DataFrame:
    """Melt every non-id column into (name, value) rows, keeping nulls."""
    values = [c for c in df.columns if c not in set(ids)]
    return df.unpivot(list(ids), values, name, value)


def pivot_counts(
    df: DataFrame, keys: Sequence[str], category: str, values: Sequence[str], suffix: str = ""
) -> DataFrame:
    """One count column per listed category value, 0 where a key has none.

    Written as a conditional aggregate so it takes a single shuffle (``pivot`` takes
    two) and every output column is bound to its category by name, not by position.
    """
    aggs = [F.count_if(F.col(category) == v).alias(f"{v}{suffix}") for v in values]
    return df.groupBy(*keys).agg(*aggs)


def pivot_sums(
    df: DataFrame,
    keys: Sequence[str],
    category: str,
    values: Sequence[str],
    measure: str,
    suffix: str = "",
) -> DataFrame:
    """One sum column per listed category value, 0 (not null) where a key has none."""
    aggs = [
        F.sum(F.when(F.col(category) == v, F.col(measure)).otherwise(F.lit(0.0))).alias(
            f"{v}{suffix}"
        )
        for v in values
    ]
    return df.groupBy(*keys).agg(*aggs)


def level_position(col: str, levels: Sequence[str]) -> Column:
    """1-based position of a value in ``levels``; null for values not listed."""
    return F.nullif(F.array_position(F.array(*[F.lit(v) for v in levels]), F.col(col)), F.lit(0))


def sort_by_levels(df: DataFrame, col: str, levels: Sequence[str], *then: str) -> DataFrame:
    """Sort by position of ``col`` in ``levels`` (unlisted values last), then by ``then``."""
    return df.orderBy(level_position(col, levels).asc_nulls_last(), *then)


def sort_descending(df: DataFrame, col: str, *then: str) -> DataFrame:
    """Highest value first, nulls last, ties broken by ``then`` ascending."""
    return df.orderBy(F.desc_nulls_last(col), *then)


def left_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left outer equi-join on key columns; AQE picks broadcast or sort-merge at run time."""
    return left.join(right, list(keys), "left")
