"""When casual demand at each station steps up or down.

Trips become one number per station and week. Each station's weeks, as many as the calendar
has, are then cut into the periods that describe them best: the spread within the periods plus
a price for every change, found exactly over all possible cuts.
"""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_WEEKS = 4
# Price of a change, in units of ln(weeks) times the variance from week to week.
CHANGE_PRICE = 3.0
# Totals that differ by a smaller share are equal.
TIE = 1e-9
SCHEMA = "origin string, first_week date, last_week date, trips long, weekly_trips double"


def best_periods(x: np.ndarray, least: int = LEAST_WEEKS, price: float = CHANGE_PRICE) -> list[int]:
    """Where the periods of a series begin: least total, then fewest periods, then earliest changes."""
    size = len(x)
    if size < 2 * least:
        return [0]
    change = price * np.log(size) * np.mean(np.diff(x.astype(float)) ** 2) / 2
    sums, squares = (np.concatenate(([0.0], np.cumsum(x.astype(float) ** k))) for k in (1, 2))
    length = np.arange(size + 1)[None, :] - np.arange(size)[:, None]
    spread = (squares[None, :] - squares[:-1, None]) - (sums[None, :] - sums[:-1, None]) ** 2 / np.maximum(length, 1)
    spread = np.where(length >= least, np.maximum(spread, 0), np.inf)

    # The least total of the weeks from each one on, with a change before every further period.
    total = np.append(np.full(size, np.inf), -change)
    for k in range(size - 1, -1, -1):
        total[k] = np.min(spread[k] + change + total)
    limit = total[0] * (1 + TIE)

    # The same for one period, two periods and so on, until the limit is met.
    rest = [np.append(spread[:, size], np.inf)]
    while rest[-1][0] > limit:
        rest.append(np.append(np.min(spread + change + rest[-1], axis=1), np.inf))
    begins, spent = [0], 0.0
    for later in reversed(rest[:-1]):
        whole = spent + spread[begins[-1]] + change + later
        begins.append(int(np.argmax(whole <= max(limit, whole.min()))))
        spent += spread[begins[-2], begins[-1]] + change
    return begins


def _periods(rows: pd.DataFrame, first: date, weeks: int) -> pd.DataFrame:
    x = np.zeros(weeks, np.int64)
    x[rows.week.to_numpy()] = rows.trips.to_numpy()
    begins = best_periods(x)
    out = []
    for begin, end in zip(begins, [*begins[1:], weeks], strict=True):
        trips = int(x[begin:end].sum())
        monday = lambda week: first + timedelta(weeks=week)
        out.append((rows.origin.iloc[0], monday(begin), monday(end - 1), trips, trips / (end - begin)))
    return pd.DataFrame(out, columns=["origin", "first_week", "last_week", "trips", "weekly_trips"])


def casual_seasons(clean: DataFrame) -> DataFrame:
    """Periods of steady casual demand for every start station, over the whole weeks of the data.

    ``first_week`` and ``last_week`` are the Mondays of a period's first and last week, and
    ``weekly_trips`` is its mean number of casual trips a week. Stations without casual trips in
    those weeks are left out.
    """
    low, high = clean.agg(F.min("start_date"), F.max("start_date")).first()
    first = low + timedelta(days=-low.weekday() % 7) if low else date(1970, 1, 5)
    weeks = max(0, ((high - first).days + 1) // 7) if low else 0
    week = F.floor(F.date_diff("start_date", F.lit(first)) / 7).cast("int")
    counts = (
        clean.where((F.col("member_casual") == "casual") & F.col("start_station_name").isNotNull())
        .groupBy(F.col("start_station_name").alias("origin"), week.alias("week"))
        .agg(F.count("*").alias("trips"))
        .where(F.col("week").between(0, weeks - 1))
    )
    return counts.groupBy("origin").applyInPandas(lambda rows: _periods(rows, first, weeks), SCHEMA)
