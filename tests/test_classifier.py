"""The rider-type model beats always answering the majority type on held-out trips."""

from __future__ import annotations

from pyspark.sql import functions as F

from cyclepulse import jobs
from cyclepulse.plans.classifier import evaluate, training_sample, trip_features


def test_held_out_accuracy_beats_majority(spark, data_root):
    folder = str(data_root / "sf0.01")
    preds = jobs.rider_type_classifier(spark, folder)
    test = preds.where(F.col("split") == "test")
    majority = test.groupBy("member_casual").count().agg(F.max("count")).first()[0] / test.count()
    acc = {r.split: r.accuracy for r in evaluate(preds).collect()}
    assert acc["test"] > majority + 0.05
    assert preds.count() == jobs.clean_trips(spark, folder).count()


def test_training_sample_is_bounded(spark, data_root):
    clean = jobs.clean_trips(spark, str(data_root / "sf0.01"))
    train = trip_features(clean).where("split = 'train'").count()
    assert training_sample(clean).count() == train
    sample = training_sample(clean, 2000)
    assert 1700 < sample.count() < 2300
    assert sample.where("split <> 'train'").count() == 0
