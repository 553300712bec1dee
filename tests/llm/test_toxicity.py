import random
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from beatledger.llm.toxicity import fit_toxicity, find_maximal_segments
from beatledger.llm.training import sample_labelled_documents
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    labels_frame,
    generate_text,
    with_extra_columns,
)
from tests.samples import collect_sorted_rows

# Synthetic insults for the tests.
INSULTS = ["zorgling", "quaxhead", "vumpface", "drozzle"]


def generate_toxic_text(seed, word_count):
    rng = random.Random(seed)
    return " ".join(
        f"{generate_text((seed, part), word_count // 3)} {rng.choice(INSULTS)}"
        for part in range(3)
    )


def reference_segments(scores, start, end):
    """Select the highest-scoring segment, preferring the shortest on ties, then recurse on both sides."""
    spans = [
        (sum(scores[a:b]), a - b, a, b)
        for a in range(start, end)
        for b in range(a + 1, end + 1)
    ]
    max_score, _, a, b = max(spans, default=(0, 0, 0, 0))
    return (
        [
            *reference_segments(scores, start, a),
            (a, b),
            *reference_segments(scores, b, end),
        ]
        if max_score > 0
        else []
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            doc_id,
            (
                generate_toxic_text(doc_id, 90)
                if doc_id % 8 == 0
                else generate_text(doc_id, 90)
            ),
        )
        for doc_id in range(480)
    ]
    labels = [(doc_id, int(doc_id % 8 == 0)) for doc_id in range(480)] + [
        (None, 1),
        (1, None),
        (2, 7),
        (8, 0),
        (999, 1),
    ]
    return fit_toxicity(
        with_extra_columns(documents(spark, [*rows, (3, None)]), "label", "fold"),
        labels_frame(spark, labels),
    )


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.integers(-6, 5), max_size=14))
def test_maximal_segments_match_reference_implementation(scores):
    prefix_sums = list(accumulate(scores, initial=0))
    segments = find_maximal_segments(
        (prefix_sums[i], prefix_sums[i + 1], i, i + 1)
        for i, score in enumerate(scores)
        if score > 0
    )
    assert [(segment.start, segment.end) for segment in segments] == reference_segments(
        scores, 0, len(scores)
    )


def test_classifies_held_out_texts(spark, model):
    rows = [
        (
            doc_id,
            (
                generate_toxic_text(doc_id, 120)
                if doc_id % 2
                else generate_text(doc_id, 120)
            ),
        )
        for doc_id in range(1_000, 1_060)
    ]
    scored = collect_sorted_rows(
        model.apply(documents(spark, rows)), "doc_id", "toxicity"
    )
    assert all(
        0 <= score <= 1 and (score >= 0.7) == doc_id % 2 for doc_id, score in scored
    )


def test_finds_toxic_passages_in_middle_and_at_end_of_long_text(spark, model):
    text = f"é {generate_text(1, 100_000)} Zorgling, you drozzles! {generate_text(2, 100_000)} vumpface quaxhead"
    single_partition_df = documents(spark, [(0, "a"), (1, text)]).coalesce(1)
    _, (score, passages) = collect_sorted_rows(
        model.apply(single_partition_df), "toxicity", "passages"
    )
    assert score > 0.7
    assert [
        text.encode()[passage["start"] : passage["end"]] for passage in passages
    ] == [
        b"Zorgling, you drozzles",
        b"vumpface quaxhead",
    ]


def test_edge_case_rows_get_lowest_score_and_conflicting_columns_are_overwritten(
    spark, model
):
    input_df = with_extra_columns(
        documents(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2]),
        "toxicity",
        "passages",
        "scan",
    )
    scored = collect_sorted_rows(model.apply(input_df), "toxicity", "passages", "scan")
    assert (
        scored == [(scored[0][0], [], "scan")] * 2 * len(EDGE_CASE_TEXTS)
        and scored[0][0] < 0.1
    )
    assert collect_sorted_rows(model.apply(documents(spark, []))) == []


def test_model_without_labels_returns_neutral_score(spark):
    untrained_model = fit_toxicity(documents(spark, []), labels_frame(spark, []))
    assert collect_sorted_rows(
        untrained_model.apply(documents(spark, [(1, generate_toxic_text(1, 30))])),
        "toxicity",
    ) == [(0.5,)]


def test_sample_size_is_capped_with_duplicate_rows(spark):
    docs_df = documents(spark, enumerate("a" * 300))
    labels_df = labels_frame(spark, [(doc_id, 1) for doc_id in range(300)])
    assert (
        sample_labelled_documents(
            docs_df.union(docs_df), labels_df, most_labels=40
        ).count()
        == 40
    )
