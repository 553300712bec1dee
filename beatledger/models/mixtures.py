"""Estimate maximum-likelihood mixture weights for known densities, with one fit per group regardless of group size.

Expectation-maximisation would need hundreds of passes over the data, whereas Newton's method with non-negativity
constraints needs about ten (Kim et al., 2020). Spark aggregates each group's log-likelihood and Hessian, leaving one
small quadratic subproblem per group and pass. Rows are packed into matrices once to avoid converting them on each pass.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import product
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatledger.operators.execution import materialize

MAX_ITERATIONS = 100

# A fit has converged when the log-likelihood per observation cannot improve by more than this.
_TOLERANCE = 1e-8
_NEGLIGIBLE_WEIGHT = 1e-6
# A step size just below 1 keeps every mixture density, and therefore the likelihood, positive.
_MAX_STEP_SIZE = 0.999


class MixtureFit(NamedTuple):
    weights: np.ndarray
    log_likelihood: float


def fit_mixtures(
    df: DataFrame,
    groups: Sequence[str],
    mixture_sizes: Sequence[int],
    most_passes: int = MAX_ITERATIONS,
) -> dict[tuple[str, int], MixtureFit]:
    """Fit a mixture of the first n densities for each group and each n in ``mixture_sizes``.

    ``df`` is read once. Its columns must be the group name, the observation count, and then one column per density.
    Raises ``ArithmeticError`` if any fit does not converge within ``most_passes`` iterations.
    """
    blocks = materialize(
        df.mapInPandas(_pack_batches, "group string, height int, matrix binary")
    )
    trial_weights = {
        (group, size): np.full(size, 1 / size)
        for group, size in product(groups, mixture_sizes)
    }
    fits: dict[tuple[str, int], MixtureFit] = {}
    for _ in range(most_passes):
        for key, (log_likelihood, neg_hessian) in _evaluate_log_likelihood(
            blocks, trial_weights
        ).items():
            weights = trial_weights.pop(key)
            gradient = neg_hessian @ weights
            num_observations = gradient @ weights
            if (
                key in fits
                and log_likelihood
                < fits[key].log_likelihood - _TOLERANCE * num_observations
            ):
                trial_weights[key] = (weights + fits[key].weights) / 2
            elif gradient.max() > num_observations * (1 + _TOLERANCE):
                fits[key] = MixtureFit(weights, log_likelihood)
                trial_weights[key] = weights + _MAX_STEP_SIZE * (
                    _solve_newton_subproblem(weights, neg_hessian / num_observations)
                    - weights
                )
            else:
                fits[key] = MixtureFit(
                    np.where(weights < _NEGLIGIBLE_WEIGHT, 0, weights), log_likelihood
                )
        if not trial_weights:
            return fits
    raise ArithmeticError(
        f"The mixture of {min(trial_weights)[0]!r} did not converge in {most_passes} passes."
    )


def _pack_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Serialise each batch into one column-major matrix per group."""
    for batch in batches:
        values, group_indices = (
            batch.iloc[:, 1:].to_numpy(float),
            batch.groupby(batch.columns[0]).indices,
        )
        blocks = (
            (group, len(indices), values[indices].T.tobytes())
            for group, indices in group_indices.items()
        )
        yield pd.DataFrame(blocks, columns=["group", "height", "matrix"])


def _evaluate_log_likelihood(
    blocks: DataFrame, trial_weights: dict[tuple[str, int], np.ndarray]
) -> dict[tuple[str, int], tuple[float, np.ndarray]]:
    """Compute the log-likelihood and its negative Hessian at each set of trial weights."""
    keys = list(trial_weights)
    trials_by_group = defaultdict(list)
    for trial_id, ((group, _), weights) in enumerate(trial_weights.items()):
        trials_by_group[group].append((trial_id, weights))

    def sum_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = {}
        for batch in batches:
            for group, num_rows, matrix in batch.itertuples(index=False):
                values = np.frombuffer(matrix).reshape(-1, num_rows)
                for trial_id, weights in trials_by_group[group]:
                    counts = values[0]
                    densities = values[1 : len(weights) + 1]
                    mixture_density = weights @ densities
                    ratios = densities / mixture_density
                    sums[trial_id] = sums.get(trial_id, 0) + np.append(
                        counts @ np.log(mixture_density), ratios * counts @ ratios.T
                    )
        if sums:
            cells = (
                (trial_id, *cell)
                for trial_id, totals in sums.items()
                for cell in enumerate(totals)
            )
            yield pd.DataFrame(cells, columns=["trial", "cell", "value"])

    unconverged_blocks = blocks.where(F.col("group").isin(list(trials_by_group)))
    partial_sums = unconverged_blocks.mapInPandas(
        sum_partition, "trial int, cell int, value double"
    )
    totals = (
        partial_sums.groupBy("trial", "cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("cell")
    )
    results = {}
    for trial_id, cells in totals.to_pandas().groupby("trial")["value"]:
        key, values = keys[trial_id], cells.to_numpy()
        results[key] = values[0], values[1:].reshape(key[1], key[1])
    return results


def _solve_newton_subproblem(
    weights: np.ndarray, neg_hessian: np.ndarray
) -> np.ndarray:
    """Find the optimal non-negative weights of the quadratic approximation by enumerating all active sets."""
    identity = np.eye(len(weights))
    # Damping keeps the weights of non-identifiable components at their current values.
    damping = 1e-10 * np.diag(1 + neg_hessian.diagonal())
    linear_term = 2 * neg_hessian @ weights - 1 + damping @ weights
    free_masks = np.array(list(product([False, True], repeat=len(weights))))[1:]
    systems = np.where(
        free_masks[:, :, None] & free_masks[:, None, :], neg_hessian + damping, identity
    )
    solutions = np.linalg.solve(systems, (free_masks * linear_term)[..., None])[..., 0]
    feasible = solutions[(solutions >= 0).all(axis=1)]
    best_weights = feasible[np.argmax(feasible @ linear_term)]
    return best_weights / best_weights.sum()
