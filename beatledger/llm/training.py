"""Sampling of labelled documents for model training."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatledger.operators.execution import broadcast_if_small, materialize

NUM_FOLDS = 5
MAX_LABELS = 200_000

_ROWS_PER_TASK = 3_000


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, most_labels: int = MAX_LABELS
) -> DataFrame:
    """Sample up to ``most_labels`` document IDs by hash and return their full ``text``, ``label`` and ``fold``.

    ``labels`` must have ``doc_id`` and ``label`` columns. Rows with a null ID or a label other than 0 or 1 are ignored,
    and conflicting labels resolve to 1. Documents are deduplicated by ID, keeping the lexicographically smallest text.
    """
    valid_labels = materialize(
        labels.filter(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
    )
    num_labels = valid_labels.count()
    sample_key = F.xxhash64("doc_id") / 2.0**64 + 0.5
    # The filter is only an optimization: it avoids sending the sort task far more rows than the limit keeps.
    sampled_labels = (
        valid_labels.filter(sample_key * num_labels <= 2 * most_labels)
        .orderBy(sample_key)
        .limit(most_labels)
    )
    return (
        documents.select("doc_id", "text")
        .join(broadcast_if_small(materialize(sampled_labels)), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .select(
            "text", "label", F.pmod(F.hash("doc_id"), F.lit(NUM_FOLDS)).alias("fold")
        )
        .coalesce(math.ceil(min(num_labels, most_labels) / _ROWS_PER_TASK) or 1)
    )
