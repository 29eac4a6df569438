"""Stations where casual trips look like member trips."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from cyclepulse.plans.conversion import conversion_targets, member_probabilities, trip_categories
from cyclepulse.plans.trips import clean_trips
from cyclepulse.schema import TRIP_SCHEMA
from cyclepulse.sources.tables import read_trips


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "odd"])
def test_held_out_probabilities_separate_rider_types(spark, data_root, name):
    clean = clean_trips(read_trips(spark, str(data_root / name)))
    got = conversion_targets(clean).toPandas()
    counted = clean.where("start_station_name is not null").groupBy("start_station_name").agg(
        F.count_if(F.col("member_casual") == "casual").alias("casual"), F.count_if(F.col("member_casual") == "member").alias("member")
    )
    assert {(r.origin, r.casual_trips, r.member_trips) for r in got.itertuples()} == set(map(tuple, counted.collect()))
    casual = (got.casual_probability * got.casual_trips).sum() / got.casual_trips.sum()
    member = (got.member_probability * got.member_trips).sum() / got.member_trips.sum()
    total = got.casual_trips.sum() + got.member_trips.sum()
    share = got.member_trips.sum() / total
    assert member - casual >= 0.25
    assert abs((casual * got.casual_trips.sum() + member * got.member_trips.sum()) / total - share) <= 0.03
    assert (got.member_like_trips <= got.casual_trips).all() and got.member_like_trips.sum() > 0
    assert (got.casual_probability.isna() == (got.casual_trips == 0)).all()


def _trips(spark, rows):
    # Made-up trips: id, minutes, rider.
    start = datetime(2024, 5, 6, 9)
    return clean_trips(spark.createDataFrame(
        [(i, "classic_bike", start, start + timedelta(minutes=m), "A", None, "B", None, 0.0, 0.0, 0.0, 0.0, r) for i, m, r in rows],
        TRIP_SCHEMA,
    ))


def test_no_row_of_a_ride_takes_part_in_its_score(spark):
    # Rides of one fold swap their riders: their own probabilities stay as they were.
    rides = [(f"r{k}", 5 + 90 * (k % 2), "member" if k % 2 else "casual") for k in range(60)]
    counts = lambda trips: trip_categories(trips).groupBy("fold", "duration", "hour", "month", "bike", "route", "is_member").agg(
        F.count("*").alias("trips")
    )
    folds = {r.ride_id: r.fold for r in _trips(spark, rides).select("ride_id", F.expr("pmod(xxhash64(ride_id), 3)").alias("fold")).collect()}
    swapped = [(i, m, {"member": "casual", "casual": "member"}[r] if folds[i] == 0 else r) for i, m, r in rides]
    before, after = (
        {(r.fold, r.duration): r.probability for r in member_probabilities(counts(_trips(spark, own))).collect()} for own in (rides, swapped)
    )
    assert {k for k, p in before.items() if abs(p - after[k]) > 1e-9} == {k for k in before if k[0] != 0}


def test_few_trips_still_get_a_probability(spark):
    one = conversion_targets(_trips(spark, [("a", 5, "casual")])).collect()
    assert [tuple(r) for r in one] == [("A", 1, 0, 1, 0.5, None)]
    assert conversion_targets(_trips(spark, [("a", -5, "casual")])).count() == 0
