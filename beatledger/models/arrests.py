"""Predict the probability that an incident results in an arrest."""

from datetime import date

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatledger.functions.times import utc_date, utc_hour
from beatledger.models.classifier import fit_classifier
from beatledger.operators.records import fill_null_flags

_FEATURE_COLUMNS = [
    "iucr",
    "primary_description",
    "domestic",
    "district",
    "quarter_of_day",
]


def score_arrests(incidents: DataFrame, train_before: date) -> DataFrame:
    """Train on incidents before ``train_before`` and predict an arrest ``probability`` for those on or after it.

    Expects countable, enriched incidents. All features are categorical, so the training data is aggregated to one
    weighted row per feature and label combination, regardless of input size. Features are hashed, so null or unseen
    values have no effect.
    """
    features = fill_null_flags(incidents).withColumn(
        "quarter_of_day", F.floor(utc_hour("event_time") / 6)
    )
    is_training = utc_date("event_time") < train_before
    hasher = FeatureHasher(
        inputCols=_FEATURE_COLUMNS,
        categoricalCols=_FEATURE_COLUMNS,
        outputCol="features",
        numFeatures=2**15,
    )

    label = F.col("arrest").cast("double").alias("label")
    training_data = (
        features.filter(is_training)
        .groupBy(*_FEATURE_COLUMNS, label)
        .agg(F.count("*").alias("weight"))
    )
    predict = fit_classifier(hasher.transform(training_data), prior_variance=0.3)
    return predict(hasher.transform(features.filter(~is_training))).select(
        "seq", "arrest", "probability"
    )
