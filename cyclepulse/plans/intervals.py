"""How sure the difference in trip duration between casual riders and members is.

Trips of one day share their weather and events, so days, not trips, are drawn anew to see how
the difference varies. Trips are summed per segment and day first; each segment's days, as many
as the calendar has, are then drawn many times in one task.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DRAWS = 20_000
LEVEL = 0.95
_BLOCK = 500
SCHEMA = "kind string, segment string, days long, difference_s double, low_s double, high_s double"
_SUMS = ["casual_s", "casual_trips", "member_s", "member_trips"]


def drawn_differences(days: np.ndarray, draws: int, seed: int) -> np.ndarray:
    """Differences of means over so many draws of whole days; ``days`` has one row of sums per day.

    Draws without trips of both rider types are left out.
    """
    random = np.random.default_rng(seed)
    shares = np.full(len(days), 1 / len(days))
    parts = []
    for begin in range(0, draws, _BLOCK):
        times = random.multinomial(len(days), shares, min(_BLOCK, draws - begin))
        casual_s, casual, member_s, member = (times @ days).T
        both = (casual > 0) & (member > 0)
        parts.append(casual_s[both] / casual[both] - member_s[both] / member[both])
    return np.concatenate(parts)


def _interval(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("start_date")
    days = rows[_SUMS].to_numpy(float)
    casual_s, casual, member_s, member = days.sum(axis=0)
    if not casual or not member:
        return pd.DataFrame(columns=["kind", "segment", "days", "difference_s", "low_s", "high_s"])
    kind, segment = rows[["kind", "segment"]].iloc[0]
    drawn = drawn_differences(days, DRAWS, zlib.crc32(f"{kind}:{segment}".encode()))
    low, high = np.quantile(drawn, [(1 - LEVEL) / 2, (1 + LEVEL) / 2])
    return pd.DataFrame(
        {
            "kind": [kind], "segment": [segment], "days": [len(days)],
            "difference_s": [casual_s / casual - member_s / member], "low_s": [low], "high_s": [high],
        }
    )


def segment_days(clean: DataFrame) -> DataFrame:
    """Trips and total seconds of both rider types per segment and day, over all trips and by weekday, bike and month."""
    segments = {"all": F.lit("all"), "weekday": F.col("start_weekday"), "bike": F.col("rideable_type"), "month": F.col("start_month")}
    listed = F.array(*[F.struct(F.lit(kind).alias("kind"), value.alias("segment")) for kind, value in segments.items()])
    # Decimal sums are exact, so they do not depend on the order of rows.
    seconds = F.col("duration_s").cast("decimal(24,6)")
    sums = []
    for rider in ("casual", "member"):
        own = F.col("member_casual") == rider
        sums += [
            F.coalesce(F.sum(F.when(own, seconds)), F.lit(0)).cast("double").alias(f"{rider}_s"),
            F.count_if(own).alias(f"{rider}_trips"),
        ]
    rows = clean.select("start_date", "member_casual", "duration_s", F.inline(listed))
    return rows.where("segment is not null").groupBy("kind", "segment", "start_date").agg(*sums)


def rider_gap_intervals(clean: DataFrame) -> DataFrame:
    """Casual minus member mean duration per segment, with the range of 95% of its draws.

    A range that holds 0 means the difference may be chance. Segments need trips of both riders.
    """
    return segment_days(clean).groupBy("kind", "segment").applyInPandas(_interval, SCHEMA)
