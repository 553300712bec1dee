from collections import Counter
from fractions import Fraction
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from beatledger.llm.mixing import fit_budget, mix_sources, compute_source_targets
from beatledger.llm.recipe import apply_standard_mix
from tests.llm.corpora import documents, generate_text, with_extra_columns
from tests.samples import collect_sorted_rows


def sampled_size_by_source(mixed):
    return collect_sorted_rows(
        mixed.groupBy("source", "source_size", "target").agg(
            F.sum(F.col("size") * F.col("copies"))
        )
    )


def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap():
    sizes = {"a": 1, "b": 12, "c": 87, "d": 5}
    weights = {"a": 3, "b": 2, "c": 1, "d": 0}
    assert compute_source_targets(sizes, weights, Fraction(100), 3) == {
        "a": 3,
        "b": 36,
        "c": 61,
        "d": 0,
    }
    with pytest.raises(ValueError):
        compute_source_targets(sizes, weights | {"d": -1}, Fraction(100), 3)


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 4), min_size=1, max_size=4),
    st.floats(0, 1),
)
def test_knapsack_finds_sum_closest_to_budget(counts_by_length, budget_share):
    lengths, counts = np.array(list(counts_by_length.items())).T
    budget = int(budget_share * (lengths @ counts))
    selected_counts = fit_budget(lengths, counts, budget)
    assert ((0 <= selected_counts) & (selected_counts <= counts)).all()
    min_error = min(
        abs(lengths @ candidate - budget)
        for candidate in product(*(range(count + 1) for count in counts))
    )
    assert abs(lengths @ selected_counts - budget) == min_error


def test_very_large_budget_is_met_exactly_without_length_bias():
    lengths = np.arange(1, 5_000)
    counts = 10**10 // lengths
    budget = int(lengths @ counts) // 3
    selected_counts = fit_budget(lengths, counts, budget)
    assert lengths @ selected_counts == budget
    assert np.allclose(selected_counts / counts, 1 / 3, atol=1e-3)
    assert fit_budget(np.array([10**12, 7]), np.array([1, 3]), 10**11).tolist() == [
        0,
        3,
    ]


def test_every_source_meets_its_target_regardless_of_partitioning(spark):
    rows = [
        (
            doc_id,
            generate_text(doc_id, doc_id % 53 + 1),
            ["b", "a", None, "b"][doc_id % 4],
        )
        for doc_id in range(400)
    ]
    rows += [(1_000 + index, "a hot length", "a") for index in range(500)]
    rows += [(5, "one repeated row", "a")] * 4 + [
        (None, None, None),
        (None, "", "Z"),
        (2_000, "w " * 9, "Z"),
    ]
    rows += [(2_001, "w " * 20, "é")]
    mixed = apply_standard_mix(documents(spark, rows))
    totals = sampled_size_by_source(mixed)

    budget = sum(size for _, size, _, _ in totals) - 27 - 60
    targets = {
        "Z": 27,
        "a": budget * 2 / 7,
        "b": budget * 3 / 7,
        "é": 60,
        None: budget * 2 / 7,
    }
    assert {source: target for source, _, target, _ in totals} == pytest.approx(targets)
    assert all(sampled_size == round(target) for _, _, target, sampled_size in totals)
    assert Counter(collect_sorted_rows(mixed, "doc_id", "text", "source")) == Counter(
        rows
    )
    assert max(collect_sorted_rows(mixed, "copies")) == (3,)
    assert collect_sorted_rows(
        apply_standard_mix(documents(spark, rows[::-1]).repartition(5))
    ) == collect_sorted_rows(mixed)


def test_handles_custom_sizes_unlisted_sources_and_column_name_collisions(spark):
    rows = [(doc_id, "x" * 100_000 * doc_id, "listed") for doc_id in (1, 2, 4)] + [
        (9, "x" * 300_000, "other")
    ]
    docs = with_extra_columns(
        documents(spark, rows), "size", "copies", "draw", "length", "row"
    )
    mixed = mix_sources(
        docs,
        {"listed": 1, "absent": 5},
        budget_share=0.5,
        size=F.length("text") / 1_000,
    )
    assert collect_sorted_rows(mixed, "doc_id", "copies", "draw") == [
        (1, 1, "draw"),
        (2, 0, "draw"),
        (4, 1, "draw"),
        (9, 0, "draw"),
    ]


def test_empty_table_returns_no_rows(spark):
    assert collect_sorted_rows(apply_standard_mix(documents(spark, []))) == []
