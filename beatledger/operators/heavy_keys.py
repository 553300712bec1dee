"""Data skew handling: detect hot keys without shuffling rows, and salt joins on them."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beatledger.operators.execution import limit_sketch_partitions
from beatledger.session import parallelism

# The sketch's error is at most 3.5 / counters of the row count, so this keeps it well below the frequency threshold.
_COUNTERS_PER_HEAVY_KEY = 10
_SLICES_PER_TASK = 8
_MAX_SLICES = 4_096


def key_hash(keys: Sequence[str]) -> Column:
    return F.xxhash64(*keys)


def heavy_keys(keys: Sequence[str], min_fraction: float) -> Column:
    """Apply ``approx_heavy_hitters`` to the ``key_hash`` of a composite key."""
    return approx_heavy_hitters(key_hash(keys), min_fraction)


def approx_heavy_hitters(value: Column, min_fraction: float) -> Column:
    """Aggregate to a map from value to estimated count for all values in at least ``min_fraction`` of the rows.

    Uses a frequent-items sketch, so memory use and result size are both ``O(1 / min_fraction)``. A few values just
    below the threshold may be included.
    """
    max_heavy_hitters = math.ceil(1 / min_fraction)
    top_k = F.call_function(
        "approx_top_k",
        value,
        F.lit(2 * max_heavy_hitters),
        F.lit(_COUNTERS_PER_HEAVY_KEY * max_heavy_hitters),
    )
    return F.map_from_entries(
        F.filter(
            top_k, lambda entry: entry["count"] >= F.floor(F.count("*") * min_fraction)
        )
    )


def get_slice_count(spark: SparkSession) -> int:
    """Return the number of equal logical slices used to detect skew. A key is hot if its rows exceed one slice."""
    return min(_SLICES_PER_TASK * parallelism(spark), _MAX_SLICES)


def is_hot_key(df: DataFrame, keys: Sequence[str]) -> Column:
    """Scan ``df`` once and return a predicate that matches its hot keys."""
    hot_key_counts = (
        limit_sketch_partitions(df)
        .agg(heavy_keys(keys, 1 / get_slice_count(df.sparkSession)))
        .first()[0]
    )
    return key_hash(keys).isin(list(hot_key_counts))


def salted_join(
    df: DataFrame, other: DataFrame, join_keys: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Inner-join, salting each hot key of ``df`` by a hash of ``spread_by``, with one salt per slice of its rows.

    Only rows of ``other`` with a hot key are replicated. Detecting hot keys takes an extra pass over ``df``. Adaptive
    query execution is not enough here: it skips skew handling when one side comes directly from an aggregation.
    """
    num_slices = get_slice_count(df.sparkSession)
    row_count, key_counts = (
        limit_sketch_partitions(df)
        .agg(F.count("*"), heavy_keys(join_keys, 1 / num_slices))
        .first()
    )
    rows_per_slice = math.ceil(row_count / num_slices)
    salt_counts = {
        hashed_key: math.ceil(count / rows_per_slice)
        for hashed_key, count in key_counts.items()
        if count > rows_per_slice
    }
    if not salt_counts:
        return df.join(other, list(join_keys))

    salt_count_map = F.map_from_arrays(
        F.lit(list(salt_counts)), F.lit(list(salt_counts.values()))
    )
    num_salts = F.when(
        key_hash(join_keys).isin(list(salt_counts)), salt_count_map[key_hash(join_keys)]
    ).otherwise(1)
    salted = df.withColumn("_salt", F.pmod(F.hash(*spread_by), num_salts))
    replicated = other.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated, [*join_keys, "_salt"]).drop("_salt")
