import numpy as np
from pyspark.sql import functions as F

from beatledger.llm.search import (
    PivotTable,
    find_nearest_embeddings,
    quantize,
    find_top_inner_products,
)
from tests.llm.corpora import with_extra_columns
from tests.samples import make_frame, collect_sorted_rows


def embeddings_frame(spark, embeddings):
    rows = [{"vec_id": vec_id, "embedding": vector} for vec_id, vector in embeddings]
    return make_frame(spark, rows, "vec_id bigint, embedding array<float>")


def reference_top_k(vectors, query_id, k):
    scores = vectors @ vectors[query_id]
    return [
        (vec_id, scores[vec_id])
        for vec_id in np.argsort(-scores, kind="stable")
        if vec_id != query_id
    ][:k]


def test_blocked_search_matches_brute_force_with_ties_and_skew(spark):
    rng = np.random.default_rng(0)
    vectors = rng.integers(-3, 4, (400, 5)) * rng.integers(0, 30, (400, 1))
    vectors[::3] = vectors[1]
    quantized_df = quantize(
        embeddings_frame(spark, enumerate(vectors.tolist())), scale=1
    )
    result_df = find_top_inner_products(
        quantized_df.filter("vec_id % 4 = 0"),
        quantized_df,
        k=7,
        pivots=6,
        block_rows=60,
    )
    assert collect_sorted_rows(result_df) == [
        (query_id, rank, *hit)
        for query_id in range(0, 400, 4)
        for rank, hit in enumerate(reference_top_k(vectors, query_id, 7), 1)
    ]


def test_pivots_prune_most_candidates_in_clustered_block():
    rng = np.random.default_rng(1)
    vectors = (
        np.repeat(rng.normal(0, 128, (20, 64)), 200, axis=0)
        + rng.normal(0, 8, (4_000, 64))
    ).astype(np.int64)
    pivot_table = PivotTable(np.arange(4_000), vectors, pivots=32)
    for query_id in range(0, 4_000, 100):
        assert list(
            zip(*pivot_table.search(query_id, vectors[query_id], 10))
        ) == reference_top_k(vectors, query_id, 10)
    assert pivot_table.scored < 0.1 * 40 * 4_000


def test_excludes_invalid_vectors_and_pads_short_vectors(spark):
    invalid_vectors = [
        None,
        [1, None],
        [float("nan"), 1],
        [float("-inf"), 1],
        [3e38, 1],
    ]
    rows = [
        (0, [1, -0.0001]),
        (1, [1]),
        (1, [1]),
        (2, []),
        (3, [0, 1, 5]),
        (3, [-9]),
        (None, [1, 1]),
    ]
    input_df = with_extra_columns(
        embeddings_frame(spark, [*rows, *enumerate(invalid_vectors, 10)]),
        "vector",
        "scaled",
        "score",
        "block",
    )
    result_df = find_nearest_embeddings(input_df, F.col("vec_id") % 10 == 0)
    assert collect_sorted_rows(result_df) == [
        (0, 1, 1, 1_024**2),
        (0, 2, 2, 0),
        (0, 3, 3, -1_024),
    ]


def test_returns_no_rows_without_candidates(spark):
    for rows in ([], [(0, [1.0])]):
        assert (
            collect_sorted_rows(
                find_nearest_embeddings(embeddings_frame(spark, rows), F.lit(True))
            )
            == []
        )
