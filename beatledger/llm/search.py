"""Exact top-k inner product search, using a table of pivot distances to prune candidates.

For any pivot p, |d(q, p) - d(x, p)| is a lower bound on d(q, x). The tightest such bound gives an upper bound on
dot(q, x) = (|q|^2 + |x|^2 - d(q, x)^2) / 2. Candidates are scored in descending order of that bound until it falls
below the k-th best score. The search terminates early on clustered vectors, but scores nearly every candidate on
uniformly distributed, high-dimensional ones.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatledger.operators.execution import materialize, with_column_once
from beatledger.session import parallelism

# Relative to the squared norms, and well above any floating-point error in a bound.
_ROUNDING_TOLERANCE = 1e-9


def quantize(embeddings: DataFrame, scale: int = 1_024) -> DataFrame:
    """Return one ``vector`` per ``vec_id``, quantizing each component x of its ``embedding`` to floor(scale * x).

    A row is dropped if its ID or embedding is null, if a component is null or not finite, or if the scaled norm is
    2^31 or more, where an inner product could overflow 64 bits. For duplicate IDs, the lexicographically largest
    vector is kept. Other columns are ignored.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    scaled_df = with_column_once(
        embeddings.select(F.col("vec_id").cast("long"), "embedding"), "scaled", scaled
    )
    # NaN compares as greater than every number, and a null component makes the sum null.
    is_valid = F.aggregate("scaled", F.lit(0.0), lambda acc, x: acc + x * x) < 2.0**62
    return (
        scaled_df.filter(F.col("vec_id").isNotNull() & is_valid)
        .groupBy("vec_id")
        .agg(F.max(F.transform("scaled", lambda x: F.floor(x))).alias("vector"))
    )


def find_top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    pivots: int = 32,
    block_rows: int = 8_192,
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs must come from ``quantize`` and are scanned twice. Candidates with the same ID as the query are
    excluded, ties go to the smaller ID, and short or empty vectors are zero-padded. A query gets fewer than ``k`` rows
    if there are too few candidates, so empty input produces no rows.

    Both sides are hash-partitioned by ID into blocks of about ``block_rows`` rows. Each pair of query and candidate
    blocks is searched independently and emits at most ``k`` rows per query.
    """
    if min(k, pivots, block_rows) < 1:
        raise ValueError("k, pivots and block_rows must be at least 1.")
    num_query_blocks = max(math.ceil(queries.count() / block_rows), 1)
    num_candidate_blocks = math.ceil(
        max(
            candidates.count() / block_rows,
            parallelism(queries.sparkSession) / num_query_blocks,
        )
    )

    def hash_to_block(num_blocks: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)).cast("int")

    def explode_blocks(num_blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))

    def search_block(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        results = [np.empty((3, 0), np.int64)]
        if query_block.num_rows and candidate_block.num_rows:
            vectors = _to_dense_matrix(
                pa.concat_tables([query_block, candidate_block])[
                    "vector"
                ].combine_chunks()
            )
            pivot_table = PivotTable(
                candidate_block["vec_id"].to_numpy(),
                vectors[query_block.num_rows :],
                pivots,
            )
            for query_id, vector in zip(query_block["vec_id"].to_numpy(), vectors):
                ids, scores = pivot_table.search(query_id, vector, k)
                results.append(np.stack([np.full(len(ids), query_id), ids, scores]))
        return pa.table(
            list(np.concatenate(results, axis=1)), ["query_id", "vec_id", "score"]
        )

    block_keys = ["query_block", "block"]
    keyed_queries = queries.select(
        "vec_id",
        "vector",
        hash_to_block(num_query_blocks).alias(block_keys[0]),
        explode_blocks(num_candidate_blocks).alias(block_keys[1]),
    )
    keyed_candidates = candidates.select(
        "vec_id",
        "vector",
        explode_blocks(num_query_blocks).alias(block_keys[0]),
        hash_to_block(num_candidate_blocks).alias(block_keys[1]),
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        keyed_queries.groupBy(block_keys)
        .cogroup(keyed_candidates.groupBy(block_keys))
        .applyInArrow(search_block, "query_id long, vec_id long, score long")
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


def find_nearest_embeddings(
    embeddings: DataFrame, is_query: Column, k: int = 10
) -> DataFrame:
    """Find the top ``k`` neighbours within ``embeddings`` for each row whose ``vec_id`` satisfies ``is_query``."""
    vectors = materialize(quantize(embeddings))
    return find_top_inner_products(vectors.filter(is_query), vectors, k)


class PivotTable:
    """Index of the distances from one block of candidates to pivots chosen by farthest-first traversal."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, pivots: int):
        self._ids, self._vectors = ids, vectors
        points = vectors.astype(float)
        self._squares = np.square(points).sum(axis=1)
        pivot_points = []
        distances = []
        min_distances = np.full(len(ids), np.inf)
        for _ in range(min(pivots, len(ids))):
            pivot_points.append(points[np.argmax(min_distances)])
            distances.append(np.linalg.norm(points - pivot_points[-1], axis=1))
            min_distances = np.minimum(min_distances, distances[-1])
        self._pivots = np.array(pivot_points)
        self._distances = np.array(distances)
        self.scored = 0

    def search(
        self, query_id: int, vector: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` IDs and their scores. Scoring batches double in size to amortise NumPy overhead."""
        squared_norm = np.square(vector.astype(float)).sum()
        distance_diffs = (
            self._distances - np.linalg.norm(self._pivots - vector, axis=1)[:, None]
        )
        distance_lower_bounds = np.abs(distance_diffs, out=distance_diffs).max(axis=0)
        score_upper_bounds = (
            squared_norm + self._squares - distance_lower_bounds**2
        ) / 2 + _ROUNDING_TOLERANCE * (squared_norm + self._squares.max())
        pending = np.argsort(-score_upper_bounds)
        pending = pending[self._ids[pending] != query_id]

        ids = self._ids[:0]
        scores = self._ids[:0]
        batch_size = 4 * k
        kth_score = np.iinfo(np.int64).min
        while len(pending) and score_upper_bounds[pending[0]] >= kth_score:
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = 2 * batch_size
            products = self._vectors[batch] @ vector
            self.scored += len(batch)
            keep_mask = products >= kth_score
            ids = np.append(ids, self._ids[batch[keep_mask]])
            scores = np.append(scores, products[keep_mask])
            top_k = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[top_k], scores[top_k]
            if len(top_k) == k:
                kth_score = scores[-1]
        return ids, scores


def _to_dense_matrix(vectors: pa.ListArray) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix
