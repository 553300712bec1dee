"""A learned quality score: kernel ridge regression over text statistics, calibrated into a probability.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, so training reduces to a linear system
that can be accumulated per partition. Isotonic regression on out-of-fold scores then maps scores to probabilities.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatledger.llm.text_blocks import (
    TextBlock,
    is_any_of,
    between,
    counts_to_bounds,
    hash_bytes,
    hash_sequences,
    mark_duplicates,
    split_batches,
    iter_text_blocks,
)
from beatledger.llm.training import NUM_FOLDS, MAX_LABELS, sample_labelled_documents
from beatledger.operators.execution import materialize

_NUM_STATISTICS = 13
# Z-scores are clipped because the kernel decays with distance, so an extreme outlier would score like an average text.
_MAX_Z_SCORE = 5.0
_CALIBRATION_BINS = 500


@dataclass(frozen=True)
class RandomFourierFeatures:
    """Feature map that approximates a Gaussian kernel over standardised statistics, plus an intercept term."""

    centre: np.ndarray
    spread: np.ndarray
    frequencies: np.ndarray

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        angles = (
            np.clip(
                (statistics - self.centre) / self.spread, -_MAX_Z_SCORE, _MAX_Z_SCORE
            )
            @ self.frequencies
        )
        features = np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(
            angles.shape[1]
        )
        return np.column_stack([features, np.ones(len(features))])


@dataclass(frozen=True)
class QualityModel:
    features: RandomFourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    chances: np.ndarray

    def apply(self, documents: DataFrame) -> DataFrame:
        """Add or replace ``quality``, the probability that the full ``text`` is high quality.

        The score depends only on the text, so duplicate rows get the same score and other columns may be null. A text
        that is null or has no words scores 0.
        """

        @F.arrow_udf("double")
        def predict_quality(texts: pa.Array) -> pa.Array:
            return pa.array(
                np.concatenate(
                    [
                        self._chances(compute_text_statistics(block))
                        for block in iter_text_blocks(texts)
                    ]
                )
            )

        return documents.withColumn("quality", predict_quality("text"))

    def _chances(self, statistics: np.ndarray) -> np.ndarray:
        calibrated = np.interp(
            self.features(statistics) @ self.weights, self.knots, self.chances
        )
        return np.where(statistics[:, 0] > 0, calibrated.round(9), 0.0)


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    max_labels: int = MAX_LABELS,
    num_frequencies: int = 128,
    bandwidth: float = 3.0,
    l2_penalty: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit a quality model on the output of ``sample_labelled_documents``, where label 1 means high quality.

    The kernel ``bandwidth`` is in standard deviations. If the labels have a single class, every text with words gets
    that label as its score. With no labels or an empty table, it scores 0.5.
    """
    sample = sample_labelled_documents(documents, labels, max_labels)
    train_df = materialize(
        sample.mapInArrow(
            _with_statistics, "label int, fold int, statistics array<double>"
        )
    )
    stat_cols = [F.col("statistics")[i] for i in range(_NUM_STATISTICS)]
    moments = train_df.agg(
        *(
            F.array(*map(F.zeroifnull, map(agg_fn, stat_cols)))
            for agg_fn in (F.avg, F.stddev_pop)
        )
    ).first()
    features = RandomFourierFeatures(
        centre=np.array(moments[0]),
        spread=np.maximum(moments[1], 0.01),
        frequencies=np.random.default_rng(seed).normal(
            0, 1 / bandwidth, (_NUM_STATISTICS, num_frequencies)
        ),
    )

    def solve_ridge(system: np.ndarray) -> np.ndarray:
        return np.linalg.solve(
            system[:, :-1] + l2_penalty * np.eye(len(system)), system[:, -1]
        )

    fold_systems = _compute_normal_equations(train_df, features)
    full_system = fold_systems.sum(axis=0)
    out_of_fold_weights = np.array(
        [solve_ridge(full_system - fold_system) for fold_system in fold_systems]
    )

    @F.arrow_udf("double")
    def predict_out_of_fold(statistics: pa.Array, fold: pa.Array) -> pa.Array:
        return pa.array(
            (
                features(_list_array_to_matrix(statistics))
                * out_of_fold_weights[fold.to_numpy()]
            )
            .sum(axis=1)
            .clip(-1, 2)
        )

    score_bin = (
        F.round(predict_out_of_fold("statistics", "fold") * _CALIBRATION_BINS)
        / _CALIBRATION_BINS
    )
    bin_totals = train_df.groupBy(score_bin.alias("level")).agg(
        F.count("*"), F.sum("label")
    ).collect() or [(0, 2, 1)]
    knots, counts, positives = np.array(sorted(bin_totals), float).T
    return QualityModel(
        features,
        solve_ridge(full_system),
        knots,
        fit_isotonic_regression(positives, counts),
    )


def fit_isotonic_regression(sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the non-decreasing sequence closest to ``sums / counts``, using the pool adjacent violators algorithm."""
    pools: list[np.ndarray] = []
    for pool in np.column_stack([sums, counts, np.ones(len(sums))]):
        while pools and pools[-1][0] * pool[1] >= pool[0] * pools[-1][1]:
            pool = pool + pools.pop()
        pools.append(pool)
    totals, weights, pool_sizes = np.array(pools).T
    return np.repeat(totals / weights, pool_sizes.astype(int))


def compute_text_statistics(block: TextBlock) -> np.ndarray:
    """Compute language-agnostic length, character class, repetition and line statistics for each text."""
    data, words = block.data, block.words()
    text_indices = words.owners()
    lengths = words.ends - words.starts
    hashes = hash_bytes(data, words.starts, words.ends)
    trigram_starts = np.flatnonzero(text_indices[2:] == text_indices[:-2])
    line_bounds = np.unique(
        np.append(0, np.searchsorted(words.starts, np.flatnonzero(data == ord("\n"))))
    )
    line_starts = line_bounds[:-1]
    line_ends = line_bounds[1:]

    def mean_per_text(values: np.ndarray, value_text_indices: np.ndarray) -> np.ndarray:
        bounds = np.searchsorted(value_text_indices, np.arange(len(block) + 1))
        return np.diff(counts_to_bounds(values)[bounds]) / np.maximum(
            np.diff(bounds), 1
        )

    def duplicate_ratio(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mean_per_text(
            mark_duplicates(hash_sequences(hashes, starts, ends), text_indices[starts]),
            text_indices[starts],
        )

    def byte_ratio(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), block.offsets)) / np.diff(
            block.offsets
        )

    return np.column_stack(
        [
            np.log1p(np.diff(words.bounds)),
            np.log1p(mean_per_text(lengths, text_indices)),
            mean_per_text(lengths <= 3, text_indices),
            byte_ratio(between(data, "A", "Z")),
            byte_ratio(between(data, "0", "9")),
            byte_ratio(is_any_of(data, b".,;:")),
            byte_ratio(is_any_of(data, b"!?")),
            byte_ratio(is_any_of(data, b"#$%&*<=>@[]^_{|}~")),
            mean_per_text(mark_duplicates(hashes, text_indices), text_indices),
            duplicate_ratio(trigram_starts, trigram_starts + 3),
            duplicate_ratio(line_starts, line_ends),
            np.log1p(mean_per_text(line_ends - line_starts, text_indices[line_starts])),
            mean_per_text(
                is_any_of(data[words.ends[line_ends - 1] - 1], b'.!?"'),
                text_indices[line_starts],
            ),
        ]
    )


def _with_statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        statistics = pa.FixedSizeListArray.from_arrays(
            compute_text_statistics(TextBlock(batch["text"])).ravel(), _NUM_STATISTICS
        )
        yield batch.select(["label", "fold"]).append_column(
            "statistics", statistics.cast(pa.list_(pa.float64()))
        )


def _list_array_to_matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _compute_normal_equations(
    train_df: DataFrame, features: RandomFourierFeatures
) -> np.ndarray:
    """Sum ``[Z.T @ Z | Z.T @ y]`` for each fold, first within each of the sample's few partitions, then across them."""
    num_features = 2 * features.frequencies.shape[1] + 1
    shape = (NUM_FOLDS, num_features, num_features + 1)
    schema = "fold long, sums binary"

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            augmented = np.column_stack(
                [features(_list_array_to_matrix(batch["statistics"])), batch["label"]]
            )
            for fold in range(NUM_FOLDS):
                fold_rows = augmented[batch["fold"].to_numpy() == fold]
                sums[fold] += fold_rows[:, :-1].T @ fold_rows
        yield pa.record_batch(
            {
                "fold": np.arange(NUM_FOLDS),
                "sums": [system.tobytes() for system in sums],
            }
        )

    def sum_fold(partial_sums: pa.Table) -> pa.Table:
        total = sum(map(np.frombuffer, sorted(partial_sums["sums"].to_pylist())))
        return pa.table({"fold": partial_sums["fold"][:1], "sums": [total.tobytes()]})

    fold_systems = np.zeros(shape)
    for fold, sums in (
        train_df.mapInArrow(sum_partition, schema)
        .groupBy("fold")
        .applyInArrow(sum_fold, schema)
        .collect()
    ):
        fold_systems[fold] = np.frombuffer(sums).reshape(shape[1:])
    return fold_systems
