"""Overnight bike moves that undo the imbalance a day's trips left between stations.

Stations that gained bikes give, those that lost some take. Which bike goes where is a
transport problem per day. Spark counts the bikes; a task then solves one day at a time from
one row per station out of balance, so its size follows the stations, never the trips.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclepulse.functions.columns import clean_name, haversine_km
from cyclepulse.operators.enrich import with_duration
from cyclepulse.operators.filters import valid_rows
from cyclepulse.plans.stations import composed

_MOVES = (
    "date date, from_station string, from_lat double, from_lng double, "
    "to_station string, to_lat double, to_lng double, bikes long"
)


def daily_surplus(trips: DataFrame) -> DataFrame:
    """Arrivals minus departures per date and station, where they differ; repeated rows are one trip."""
    ends = F.array(
        F.struct(F.to_date("started_at").alias("date"), F.col("start_station_name").alias("name"), F.lit(-1).alias("bikes")),
        F.struct(F.to_date("ended_at").alias("date"), F.col("end_station_name").alias("name"), F.lit(1).alias("bikes")),
    )
    return (
        valid_rows(with_duration(trips.distinct()))
        .select(F.inline(ends))
        .where(clean_name("name").isNotNull())
        .groupBy("date", "name")
        .agg(F.sum("bikes").alias("bikes"))
        .groupBy("date", clean_name(composed("name")).alias("station"))
        .agg(F.sum("bikes").alias("surplus"))
        .where("surplus <> 0")
    )


def cheapest_moves(givers: np.ndarray, gives: np.ndarray, takers: np.ndarray, takes: np.ndarray) -> list[tuple[int, int, int]]:
    """Moves (giver, taker, bikes) of the least total distance that empty every giver.

    ``givers`` and ``takers`` are points on a sphere of radius 1; together the takers have room for
    all bikes. Givers are served one after another. Each sends its bikes along the cheapest chain:
    to a taker with room, or to a full one, from which another giver's bikes move on. Prices
    per station, kept from chain to chain, make every step of the search cost at least 0, so
    the nearest open end is found first. Distances are computed when a giver is reached, so
    memory grows with the stations, not with their pairs.
    """
    room = takes.copy()
    sent: list[dict[int, int]] = [{} for _ in takers]
    giver_price, taker_price = np.zeros(len(givers)), np.zeros(len(takers))
    for first, bikes in enumerate(gives.tolist()):
        while bikes:
            cost, source = np.full(len(takers), np.inf), np.zeros(len(takers), int)
            closed, settled = np.zeros(len(takers)), {}
            reached, freed_at, fresh, so_far = {first: 0.0}, {}, [first], 0.0
            while True:
                for giver in fresh:
                    chord = np.sqrt(np.square(takers - givers[giver]).sum(axis=1))
                    distance = 2 * np.arcsin(np.minimum(chord / 2, 1))
                    through = distance - taker_price + (so_far - giver_price[giver]) + closed
                    nearer = through < cost
                    cost[nearer], source[nearer] = through[nearer], giver
                taker = int(cost.argmin())
                so_far = settled[taker] = float(cost[taker])
                if room[taker]:
                    break
                cost[taker] = closed[taker] = np.inf
                fresh = [giver for giver in sent[taker] if giver not in reached]
                for giver in fresh:
                    reached[giver], freed_at[giver] = so_far, taker
            for giver, at in reached.items():
                giver_price[giver] += so_far - at
            for full, at in settled.items():
                taker_price[full] -= so_far - at

            chain = [(int(source[taker]), taker)]
            while chain[-1][0] != first:
                full = freed_at[chain[-1][0]]
                chain.append((int(source[full]), full))
            moved = min(bikes, int(room[taker]), *(sent[freed_at[giver]][giver] for giver, _ in chain[:-1]))
            for giver, end in chain:
                sent[end][giver] = sent[end].get(giver, 0) + moved
                if giver != first:
                    left = sent[freed_at[giver]]
                    left[giver] -= moved
                    if not left[giver]:
                        del left[giver]
            room[taker] -= moved
            bikes -= moved
    return [(giver, taker, n) for taker, givers_here in enumerate(sent) for giver, n in givers_here.items()]


def _day_moves(day: pd.DataFrame) -> pd.DataFrame:
    """The moves of one date, from its stations out of balance."""
    day = day.sort_values("station", ignore_index=True)
    lat, lng = np.radians(day["lat"]), np.radians(day["lng"])
    points = np.stack([np.cos(lat) * np.cos(lng), np.cos(lat) * np.sin(lng), np.sin(lat)], axis=1)
    surplus = day["surplus"].to_numpy()
    over, under = np.flatnonzero(surplus > 0), np.flatnonzero(surplus < 0)
    sides = [(over, surplus[over]), (under, -surplus[under])]
    # The side with fewer bikes is served in full, the other one as far as that goes.
    swapped = sides[0][1].sum() > sides[1][1].sum()
    (one, n_one), (two, n_two) = reversed(sides) if swapped else sides
    moves = np.array(cheapest_moves(points[one], n_one, points[two], n_two), dtype=int).reshape(-1, 3)
    ends = one[moves[:, 0]], two[moves[:, 1]]
    start, end = reversed(ends) if swapped else ends
    out = {"date": day["date"].iloc[0]}
    for side, rows in (("from", start), ("to", end)):
        out |= {f"{side}_{c}": day[c].to_numpy()[rows] for c in ("station", "lat", "lng")}
    return pd.DataFrame(out | {"bikes": moves[:, 2]})


def rebalancing_plan(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """The shortest moves per date from stations with a surplus to those with a deficit.

    Each date moves the smaller of its total surplus and total deficit. ``stations`` has each
    station's position; stations without a valid one take no part.
    """
    placed = stations.where("abs(lat) <= 90 and abs(lng) <= 360").select("station", "lat", "lng")
    days = daily_surplus(trips).join(placed, "station").select("date", "station", "lat", "lng", "surplus")
    # The rows are few but each day takes work, so Spark must not merge partitions for their small size.
    tasks = int(trips.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        days.repartition(tasks, "date")
        .groupBy("date")
        .applyInPandas(_day_moves, _MOVES)
        .select("date", "from_station", "to_station", "bikes", haversine_km("from_lat", "from_lng", "to_lat", "to_lng").alias("distance_km"))
    )
