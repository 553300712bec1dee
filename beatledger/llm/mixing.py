"""Mix sources to target weights by sampling whole documents whose lengths sum to each source's token budget.

Each source is first repeated in full as many times as fits its target. The remainder is a subset-sum problem, solved
on the histogram of exact document lengths. Documents of each length are then sampled by a seeded hash. The text column
is never shuffled unless the length table is too large to broadcast.
"""

from collections.abc import Mapping
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatledger.llm.columns import count_words
from beatledger.operators.execution import (
    broadcast_if_small,
    create_literal_df,
    materialize,
)

# The final tokens of a budget are fitted by dynamic programming. The rest is allocated proportionally across lengths.
_FITTED_TOKENS = 2**14
_UNLISTED_SOURCE = -1
_ADDED_COLUMNS = ("size", "source_size", "target", "copies")
_STRATUM_KEY = ["source_no", "length"]


def mix_sources(
    documents: DataFrame,
    weights: Mapping[str | None, float],
    budget_share: float = 1.0,
    max_copies: int = 3,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add each row's number of ``copies`` in the mix, its ``size``, and its source's ``source_size`` and ``target``.

    ``size`` is a document's token count. It defaults to the word count of ``text``, and null counts as 0. The budget is
    ``budget_share`` of all tokens, allocated by ``compute_source_targets``. Each source contributes the token total
    closest to its target that the solver can reach, which is the rounded target unless it has few distinct lengths.

    Use the key ``None`` to weight a null source. Sources without a weight are grouped together and get zero copies.
    Documents with no tokens are included only in full repeats of their source. Rows with the same source, size,
    ``doc_id`` and ``text`` (nulls compare equal) are sampled as one item of their combined size. The result is
    deterministic for the same rows and seed. Existing columns with the output names are overwritten, and empty input
    returns no rows.
    """
    spark = documents.sparkSession
    token_count = (
        count_words("text") if size is None else F.zeroifnull(size).cast("long")
    )
    source_lookup = create_literal_df(
        spark, enumerate(weights), "source_no int, source string"
    )
    keyed_documents = (
        documents.select(
            F.struct("*").dropFields(*_ADDED_COLUMNS).alias("row"),
            token_count.alias("size"),
            F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"),
        )
        .join(
            broadcast_if_small(source_lookup),
            F.col("row.source").eqNullSafe(F.col("source")),
            "left",
        )
        .fillna(_UNLISTED_SOURCE, "source_no")
    )
    item_key = ["source_no", "size", "draw"]
    items = materialize(
        keyed_documents.groupBy(item_key).agg(F.sum("size").alias("length"))
    )
    length_counts = materialize(
        items.where(F.col("length") > 0).groupBy(_STRATUM_KEY).count()
    )

    tokens_by_source = dict(
        length_counts.groupBy("source_no")
        .agg(F.sum(F.col("length") * F.col("count")))
        .collect()
    )
    source_weights = {**dict(enumerate(weights.values())), _UNLISTED_SOURCE: 0}
    sizes = {
        source_no: tokens_by_source.get(source_no, 0) for source_no in source_weights
    }
    targets = compute_source_targets(
        sizes, source_weights, Fraction(budget_share) * sum(sizes.values()), max_copies
    )
    budgets = create_literal_df(
        spark,
        (
            (
                source_no,
                sizes[source_no],
                float(target),
                *divmod(round(target), sizes[source_no] or 1),
            )
            for source_no, target in targets.items()
        ),
        "source_no int, source_size long, target double, repeats int, remaining long",
    )
    budgets = broadcast_if_small(budgets)

    def fit_source_budget(pdf: pd.DataFrame) -> pd.DataFrame:
        sample_counts = fit_budget(
            pdf["length"].to_numpy(),
            pdf["count"].to_numpy(),
            pdf["remaining"].iloc[0],
            seed,
        )
        return pdf[[*_STRATUM_KEY, "count"]].assign(wanted=sample_counts)[
            sample_counts > 0
        ]

    # Each pandas group stays small: a source with n tokens has fewer than sqrt(2n) distinct lengths.
    quotas = (
        length_counts.join(budgets, "source_no")
        .groupBy("source_no")
        .applyInPandas(
            fit_source_budget, "source_no int, length long, count long, wanted long"
        )
    )
    cutoffs = materialize(_find_sampling_cutoffs(items, materialize(quotas)))
    extra_copy = F.zeroifnull((F.col("draw") <= F.col("last_draw")).cast("int"))
    return (
        keyed_documents.join(
            broadcast_if_small(items.where(F.col("length") != F.col("size"))),
            item_key,
            "left",
        )
        .withColumn("length", F.coalesce("length", "size"))
        .join(broadcast_if_small(cutoffs), _STRATUM_KEY, "left")
        .join(budgets, "source_no", "left")
        .withColumn("copies", F.col("repeats") + extra_copy)
        .select("row.*", *_ADDED_COLUMNS)
    )


def compute_source_targets[Key](
    sizes: Mapping[Key, int],
    weights: Mapping[Key, float],
    budget: Fraction,
    max_copies: int,
) -> dict[Key, Fraction]:
    """Allocate a budget by weight, capping each source at ``max_copies`` times its size and redistributing the excess."""
    if budget < 0 or any(weight < 0 for weight in weights.values()):
        raise ValueError("The budget and the weights must not be negative.")
    targets = dict.fromkeys(sizes, Fraction(0))
    positive_weights = {
        key: Fraction(weights[key]) for key in sizes if weights[key] > 0
    }
    remaining_weight = sum(positive_weights.values())
    for key in sorted(
        positive_weights, key=lambda key: sizes[key] / positive_weights[key]
    ):
        targets[key] = min(
            budget * positive_weights[key] / remaining_weight,
            Fraction(max_copies * sizes[key]),
        )
        budget -= targets[key]
        remaining_weight -= positive_weights[key]
    return targets


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int = 0
) -> np.ndarray:
    """Return how many of the ``counts`` documents of each distinct length to sample to get closest to the budget.

    Lengths are processed in descending order. Each contributes the same fraction of its tokens, with rounding error
    carried forward, to avoid length bias. A bounded knapsack over the rest then fits the last ``_FITTED_TOKENS``.
    """
    order = np.argsort(-lengths)
    total_tokens = int(lengths @ counts)
    bulk_budget = max(int(budget) - _FITTED_TOKENS, 0)
    sample_counts = np.zeros_like(counts)
    cumulative_tokens = 0
    allocated = 0
    for i, length, count in zip(order, lengths[order].tolist(), counts[order].tolist()):
        cumulative_tokens += length * count
        deficit = max(bulk_budget * cumulative_tokens // total_tokens - allocated, 0)
        sample_counts[i] = min(
            count,
            (deficit + length // 2) // length,
            (bulk_budget - allocated) // length,
        )
        allocated += length * int(sample_counts[i])
    for i in order:
        extra_count = int(
            min(counts[i] - sample_counts[i], (bulk_budget - allocated) // lengths[i])
        )
        sample_counts[i] += extra_count
        allocated += int(lengths[i]) * extra_count

    remaining = int(budget) - allocated
    knapsack_items = [
        (i, n_docs)
        for i in order
        for n_docs in _split_into_powers_of_two(
            min(counts[i] - sample_counts[i], remaining // lengths[i] + 1)
        )
    ]
    np.random.default_rng(seed).shuffle(knapsack_items)
    for item_index in _find_closest_subset_sum(
        [int(lengths[i]) * n_docs for i, n_docs in knapsack_items], remaining
    ):
        sample_counts[knapsack_items[item_index][0]] += knapsack_items[item_index][1]
    return sample_counts


def _split_into_powers_of_two(count: int) -> list[int]:
    """Split ``count`` into 1, 2, 4, ... and a remainder, whose subset sums cover every integer up to ``count``."""
    powers = [2**exponent for exponent in range(int(count + 1).bit_length() - 1)]
    return [*powers, int(count) - sum(powers)] if count > sum(powers) else powers


def _find_closest_subset_sum(values: list[int], target: int) -> list[int]:
    """Return the indices of the subset whose sum is closest to ``target``, preferring the lower sum on a tie.

    Only the smallest sum above the target is tracked.
    """
    sums = np.zeros(1, np.int64)
    backpointers = np.full(1, -1)
    for i, value in enumerate(values):
        if sums[-1] == target:
            break
        merged, first_indices = np.unique(
            np.concatenate([sums, sums + value]), return_index=True
        )
        cutoff = np.searchsorted(merged, target) + 1
        sums, backpointers = (
            merged[:cutoff],
            np.concatenate([backpointers, np.full(len(sums), i)])[
                first_indices[:cutoff]
            ],
        )

    selected = []
    remaining = sums[np.argmin(np.abs(sums - target))]
    while remaining:
        selected.append(backpointers[np.searchsorted(sums, remaining)])
        remaining -= values[selected[-1]]
    return selected


def _find_sampling_cutoffs(items: DataFrame, quotas: DataFrame) -> DataFrame:
    """Return the ``draw`` hash at rank ``wanted`` in each (source, length) stratum.

    A stratum of n items is counted in sqrt(n) hash-range buckets, and only the bucket containing that rank is sorted.
    """
    bucket_key = [*_STRATUM_KEY, "slice"]
    bucketed = items.join(broadcast_if_small(quotas), _STRATUM_KEY).withColumn(
        "slice", F.floor(F.col("draw") / 2.0**64 * F.sqrt("count"))
    )
    preceding_count = F.sum("held").over(
        Window.partitionBy(_STRATUM_KEY).orderBy("slice")
    ) - F.col("held")
    cutoff_buckets = (
        bucketed.groupBy(*bucket_key, "wanted")
        .agg(F.count("*").alias("held"))
        .withColumn("place", F.col("wanted") - preceding_count)
        .where(F.col("place").between(1, F.col("held")))
        .select(*bucket_key, "place")
    )
    return (
        bucketed.join(cutoff_buckets, bucket_key)
        .withColumn(
            "rank", F.row_number().over(Window.partitionBy(bucket_key).orderBy("draw"))
        )
        .where(F.col("rank") == F.col("place"))
        .select(*_STRATUM_KEY, F.col("draw").alias("last_draw"))
    )
