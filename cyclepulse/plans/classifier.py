"""Tell casual riders from members from trip features, with Spark ML.

Features per clean trip: log duration, start hour, weekday, weekend flag, month, bike
type (one-hot), round-trip flag, whether both stations are named, and distance (0 with
an indicator when unknown). A deterministic 80% of the trips, chosen by a hash of the
trip's content, is there to learn from, so the split is the same on every run and
partitioning; the other 20% is held out to measure accuracy. A dozen weights need no
billions of trips: the logistic regression is fitted on a sample of the 80% with about
``FIT_TRIPS`` trips at most, so its many passes cost the same however long the history is.

Everything runs on the executors: the assembler and the model are JVM-side, and the
fit aggregates gradients across partitions (treeAggregate).
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclepulse.schema import TRIP_COLUMNS

HOLDOUT_BUCKETS = 5  # one bucket in five is held out for evaluation
FIT_TRIPS = 1_000_000  # trips that the model is fitted on, at most (on average over samples)

NUMERIC_FEATURES = [
    "log_duration",
    "start_hour",
    "weekday_num",
    "is_weekend",
    "month_num",
    "is_round_trip",
    "is_named",
    "distance_filled",
    "distance_known",
]


def trip_features(clean: DataFrame) -> DataFrame:
    """Clean trips with the model's feature columns, the label and the split."""
    s, e = F.col("start_station_name"), F.col("end_station_name")
    named = s.isNotNull() & e.isNotNull()
    bucket = F.pmod(F.xxhash64(*TRIP_COLUMNS), F.lit(HOLDOUT_BUCKETS))
    return clean.withColumns(
        {
            "log_duration": F.log1p(F.col("duration_s")),
            "start_hour": F.hour("started_at").cast("double"),
            "weekday_num": F.dayofweek("started_at").cast("double"),
            "is_weekend": F.dayofweek("started_at").isin(1, 7).cast("double"),
            "month_num": F.month("started_at").cast("double"),
            "is_round_trip": (named & (s == e)).cast("double"),
            "is_named": named.cast("double"),
            "distance_filled": F.coalesce(F.col("distance_km"), F.lit(0.0)),
            "distance_known": F.col("distance_km").isNotNull().cast("double"),
            "label": (F.col("member_casual") == "casual").cast("double"),
            "split": F.when(bucket == 0, "test").otherwise("train"),
        }
    )


def rider_pipeline(max_iter: int = 50, reg_param: float = 0.01) -> Pipeline:
    """Bike-type encoding, feature assembly and logistic regression."""
    bike_index = StringIndexer(
        inputCol="rideable_type", outputCol="bike_index", handleInvalid="keep",
        stringOrderType="alphabetAsc",
    )
    bike_vec = OneHotEncoder(inputCols=["bike_index"], outputCols=["bike_vec"], handleInvalid="keep")
    assemble = VectorAssembler(inputCols=NUMERIC_FEATURES + ["bike_vec"], outputCol="features")
    model = LogisticRegression(
        featuresCol="features", labelCol="label", maxIter=max_iter, regParam=reg_param
    )
    return Pipeline(stages=[bike_index, bike_vec, assemble, model])


def training_sample(clean: DataFrame, fit_trips: int = FIT_TRIPS) -> DataFrame:
    """About ``fit_trips`` trips of the training split with their features, or all if it has fewer.

    The sample follows from the trips' content, as the split does.
    """
    train = trip_features(clean).where(F.col("split") == "train")
    share = fit_trips / max(train.count(), 1)
    place = F.pmod(F.xxhash64(F.lit("fit"), *TRIP_COLUMNS), F.lit(1 << 30)) / F.lit(1 << 30)
    return train.where(place < share)


def fit_rider_model(clean: DataFrame, fit_trips: int = FIT_TRIPS, **params) -> PipelineModel:
    """Fit the pipeline on a sample of the training split of the clean trips."""
    return rider_pipeline(**params).fit(training_sample(clean, fit_trips))


def predict_rider_type(model: PipelineModel, clean: DataFrame) -> DataFrame:
    """Every clean trip with its split, true rider type, prediction and P(casual)."""
    scored = model.transform(trip_features(clean))
    return scored.select(
        *TRIP_COLUMNS[:1],
        "started_at",
        "rideable_type",
        "split",
        "member_casual",
        F.when(F.col("prediction") == 1.0, "casual").otherwise("member").alias("predicted"),
        vector_to_array("probability")[1].alias("p_casual"),
    )


def evaluate(predictions: DataFrame) -> DataFrame:
    """Accuracy and row count per split."""
    return predictions.groupBy("split").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("predicted") == F.col("member_casual")).cast("double")).alias("accuracy"),
    )


def area_under_roc(model: PipelineModel, clean: DataFrame, split: str = "test") -> float:
    """Area under the ROC curve of the model on one split."""
    scored = model.transform(trip_features(clean).where(F.col("split") == split))
    return BinaryClassificationEvaluator(labelCol="label").evaluate(scored)


__all__ = [
    "area_under_roc",
    "evaluate",
    "fit_rider_model",
    "predict_rider_type",
    "rider_pipeline",
    "training_sample",
    "trip_features",
]
