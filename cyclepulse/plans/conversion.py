"""Stations where casual riders ride like members, the best places to win them as members.

Every trip gets a probability of being a member's trip, from its duration, start hour,
weekday, month, bike type and kind of route. Rides are dealt into folds by their ride_id, and
each fold is scored by a model that learned from the other folds only, so no row of the same
ride ever takes part in its score.

All features are categories, so trips are first counted per station, fold and combination of
categories. That one scan is all that reads the trips: the models learn from the counts, which
grow with the number of combinations, not of trips, and weigh every trip there is.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import RFormula
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FOLDS = 3
# A trip counts as member-like from this probability on.
MEMBER_LIKE = 0.5
# Duration categories per unit of ln(1 + seconds), and the longest one that has its own (about a day).
DURATION_STEPS = 3.0
LONGEST = 11.4
REGULARISATION = 0.001

FEATURES = ["duration", "hour", "month", "bike", "route"]


def trip_categories(clean: DataFrame) -> DataFrame:
    """Clean trips with a start station as ``origin``, their fold, the features and ``is_member``."""
    start, end = F.col("start_station_name"), F.col("end_station_name")
    weekend = F.when(F.dayofweek("started_at").isin(1, 7), "weekend ").otherwise("weekday ")
    duration = F.floor(F.least(F.log1p("duration_s"), F.lit(LONGEST)) * DURATION_STEPS)
    return clean.where(start.isNotNull()).select(
        start.alias("origin"),
        F.pmod(F.xxhash64("ride_id"), F.lit(FOLDS)).alias("fold"),
        duration.cast("string").alias("duration"),
        F.concat(weekend, F.hour("started_at").cast("string")).alias("hour"),
        F.col("start_month").alias("month"),
        F.coalesce("rideable_type", F.lit("unknown")).alias("bike"),
        F.when(end.isNull(), "open").when(start == end, "round trip").otherwise("one way").alias("route"),
        (F.col("member_casual") == "member").alias("is_member"),
    )


def member_probabilities(counts: DataFrame) -> DataFrame:
    """The probability of a member's trip for every fold and combination of features.

    ``counts`` has one row per fold, combination and rider type, with its number of ``trips``.
    If the other folds lack a rider type there is nothing to tell apart, and the share of
    members among them is the answer, or a half if they are empty.
    """
    known = {(r.fold, r.is_member): r.trips for r in counts.groupBy("fold", "is_member").agg(F.sum("trips").alias("trips")).collect()}
    vectors = RFormula(formula=f"is_member ~ {' + '.join(FEATURES)}", handleInvalid="keep").fit(counts).transform(counts)
    rows = vectors.select("fold", *FEATURES, "features", F.col("is_member").cast("double").alias("label"), F.col("trips").cast("double").alias("trips"))
    learner = LogisticRegression(weightCol="trips", regParam=REGULARISATION, maxIter=50)
    parts = []
    for fold in sorted({fold for fold, _ in known}):
        casual, member = (sum(n for (f, kind), n in known.items() if f != fold and kind == own) for own in (False, True))
        own = rows.where(F.col("fold") == fold).dropDuplicates(["fold", *FEATURES])
        if casual and member:
            scored = learner.fit(rows.where(F.col("fold") != fold)).transform(own)
            probability = vector_to_array("probability")[1]
        else:
            scored = own
            probability = F.lit(member / (casual + member) if casual + member else 0.5)
        parts.append(scored.select("fold", *FEATURES, probability.alias("probability")))
    return reduce(DataFrame.union, parts)


def conversion_targets(clean: DataFrame) -> DataFrame:
    """Per start station: trips by rider type, member-like casual trips and mean probabilities.

    ``member_like_trips`` counts casual trips that are at least as likely a member's. The mean
    probabilities are null for a rider type without trips there.
    """
    usage = (
        trip_categories(clean)
        .groupBy("origin", "fold", *FEATURES, "is_member")
        .agg(F.count("*").alias("trips"))
        .checkpoint()
    )
    counts = usage.groupBy("fold", *FEATURES, "is_member").agg(F.sum("trips").alias("trips")).checkpoint()
    if counts.isEmpty():
        probabilities = counts.select("fold", *FEATURES, F.lit(0.5).alias("probability"))
    else:
        probabilities = member_probabilities(counts)
    scored = usage.join(probabilities, ["fold", *FEATURES])
    member = F.col("is_member")
    trips = {True: F.sum(F.when(member, F.col("trips"))), False: F.sum(F.when(~member, F.col("trips")))}
    weight = F.col("trips") * F.col("probability")
    like = F.sum(F.when(~member & (F.col("probability") >= MEMBER_LIKE), F.col("trips")))
    return scored.groupBy("origin").agg(
        F.coalesce(trips[False], F.lit(0)).alias("casual_trips"),
        F.coalesce(trips[True], F.lit(0)).alias("member_trips"),
        F.coalesce(like, F.lit(0)).alias("member_like_trips"),
        (F.sum(F.when(~member, weight)) / trips[False]).alias("casual_probability"),
        (F.sum(F.when(member, weight)) / trips[True]).alias("member_probability"),
    )
