import numpy as np
import pyarrow as pa
import pytest

from beatledger.llm.quality_model import (
    RandomFourierFeatures,
    fit_quality,
    fit_isotonic_regression,
    compute_text_statistics,
)
from beatledger.llm.text_blocks import TextBlock
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    labels_frame,
    generate_text,
    with_extra_columns,
)
from tests.samples import collect_sorted_rows


def example(number):
    """Give a good text for an even number and otherwise junk, which is made up for the tests."""
    text = generate_text(number, 40 + number % 200)
    low_quality_texts = [
        text.upper().replace(" ", "!! "),
        text.replace(" ", " | "),
        " ".join(text.split()[:9] * 12),
    ]
    return number, low_quality_texts[number % 3] if number % 2 else text


@pytest.fixture(scope="module")
def model(spark):
    labels_df = labels_frame(
        spark,
        [(None, 0), (0, None), *((doc_id, 1 - doc_id % 2) for doc_id in range(300))],
    )
    return fit_quality(
        with_extra_columns(
            documents(spark, map(example, range(300))), "label", "statistics"
        ),
        labels_df,
    )


def test_fourier_features_approximate_gaussian_kernel():
    rng = np.random.default_rng(1)
    points = rng.normal(size=(20, 3))
    features = RandomFourierFeatures(
        np.zeros(3), np.ones(3), rng.normal(0, 1 / 2, (3, 20_000))
    )(points)[:, :-1]
    assert np.allclose(
        features @ features.T,
        np.exp(-np.square(points[:, None] - points).sum(axis=2) / 8),
        atol=0.03,
    )


def test_isotonic_regression_matches_max_min_formula():
    counts = np.random.default_rng(2).integers(1, 9, 30)
    sums = np.random.default_rng(3).binomial(counts, np.linspace(0.1, 0.9, 30))
    expected = [
        max(
            min(sums[a:b].sum() / counts[a:b].sum() for b in range(i + 1, 31))
            for a in range(i + 1)
        )
        for i in range(30)
    ]
    assert fit_isotonic_regression(sums, counts) == pytest.approx(expected)


def test_text_statistics_are_independent_of_other_texts_in_block():
    texts = [
        *EDGE_CASE_TEXTS,
        *(example(doc_id)[1] for doc_id in (0, 0, 1, 3, 5)),
        None,
    ]
    per_text_stats = [
        compute_text_statistics(TextBlock(pa.array([text], pa.string())))[0]
        for text in texts
    ]
    assert np.array_equal(
        compute_text_statistics(TextBlock(pa.array(texts))), per_text_stats
    )


def test_classifies_held_out_texts(spark, model):
    scored = collect_sorted_rows(
        model.apply(documents(spark, map(example, range(1_000, 1_100)))),
        "doc_id",
        "quality",
    )
    assert all(
        0 <= score <= 1 and (score < 0.3) == doc_id % 2 for doc_id, score in scored
    )


def test_long_text_is_scored_without_truncation(spark, model):
    text = generate_text(1, 1_000) + generate_text(2, 150_000).replace(" ", " | ")
    assert collect_sorted_rows(
        model.apply(documents(spark, [(1, text)])), "quality"
    ) < [(0.3,)]


def test_scores_edge_case_rows_and_overwrites_conflicting_column(spark, model):
    input_df = with_extra_columns(
        documents(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2]), "quality"
    )
    scored = collect_sorted_rows(model.apply(input_df), "text", "quality")
    assert scored[::2] == scored[1::2] and all(0 <= score <= 1 for _, score in scored)
    assert [dict(scored)[text] for text in EDGE_CASE_TEXTS[:3]] == [0, 0, 0]
    assert collect_sorted_rows(model.apply(documents(spark, []))) == []


@pytest.mark.parametrize(("known", "score"), [([], 0.5), ([(0, 1), (1, 1)], 1.0)])
def test_insufficient_labels_produce_constant_score(spark, known, score):
    docs_df = documents(spark, map(example, range(2)))
    assert (
        collect_sorted_rows(
            fit_quality(docs_df, labels_frame(spark, known)).apply(docs_df), "quality"
        )
        == [(score,)] * 2
    )
