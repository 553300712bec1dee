"""Logistic regression that also handles empty and single-class training sets."""

from collections.abc import Callable

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatledger.operators.execution import materialize

Scorer = Callable[[DataFrame], DataFrame]

_MIN_PROBABILITY = 1e-6


def fit_classifier(training_df: DataFrame, prior_variance: float) -> Scorer:
    """Train on the ``features``, ``label`` and ``weight`` columns and return a scorer that adds ``probability``.

    Coefficients have a Gaussian prior with the given variance, so those of rare features shrink towards zero and the
    regularisation weakens as the training set grows. Probabilities lie strictly between 0 and 1.
    """
    training_df = materialize(training_df.select("features", "label", "weight"))
    total_weight, positive_weight = (
        training_df.agg(F.sum("weight"), F.sum(F.col("weight") * F.col("label")))
        .fillna(0)
        .first()
    )
    if positive_weight in (0, total_weight):
        return lambda df: df.withColumn(
            "probability", F.lit((positive_weight + 1) / (total_weight + 2))
        )
    model = LogisticRegression(
        weightCol="weight",
        regParam=1 / (prior_variance * total_weight),
        standardization=False,
        maxIter=30,
        tol=1e-4,
    ).fit(training_df)

    probability = vector_to_array(F.col("probability"))[1]
    clipped_probability = F.least(
        F.greatest(probability, F.lit(_MIN_PROBABILITY)), F.lit(1 - _MIN_PROBABILITY)
    )
    return lambda df: model.transform(df).withColumn("probability", clipped_probability)
