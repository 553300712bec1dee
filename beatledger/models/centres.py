"""Compute each district's geometric median to a guaranteed tolerance in a few passes.

Weiszfeld's algorithm scans the incidents once per iteration and can need hundreds of iterations. Instead, one pass
aggregates a district into the cell centroids of a polar grid around the current centre. This summary is bounded in
size, so its median is computed in a single task. Distance is convex, so the summary's minimum mean distance is a lower
bound on the true minimum. A second pass computes the true mean distance, and only districts where the gap between the
two is still too large are refined again.
"""

import math
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatledger.operators.execution import broadcast_if_small, materialize

# Number of polar grid sectors per iteration. The last value is fine enough for points spread over the whole globe.
_SECTORS_PER_ITERATION = (256, 512, 1024, 2048, 4096, 8192, 16384, 16384, 16384, 16384)
_RING_GROWTH = 1.025
_MAX_ELLIPSOID_ITERATIONS = 1000
_CENTRE_COLUMNS = ("centre_latitude", "centre_longitude")
_UPDATED_CENTRE_SCHEMA = "district string, centre_latitude double, centre_longitude double, lower_bound double"


def find_median_centres(
    incidents: DataFrame, tolerance_degrees: float = 1e-5
) -> DataFrame:
    """Return the point in each district that minimises mean distance to its geolocated incidents, within tolerance."""
    points = incidents.where(F.col("district").isNotNull()).select(
        "district", "latitude", "longitude"
    )
    # Clamp to [min, max] so that the mean of identical values has no floating-point error.
    means = [
        F.least(F.greatest(F.avg(name), F.min(name)), F.max(name))
        for name in ("latitude", "longitude")
    ]
    unconverged = (
        points.groupBy("district").agg(*means).toDF("district", *_CENTRE_COLUMNS)
    )

    has_converged = (
        F.col("mean_distance") - F.col("lower_bound") <= 0.9 * tolerance_degrees
    )
    converged = []
    for num_sectors in _SECTORS_PER_ITERATION:
        evaluated = materialize(
            _evaluate_centres(
                points,
                _refine_centres(
                    points, unconverged, num_sectors, tolerance_degrees / 100
                ),
            )
        )
        converged.append(
            evaluated.where(has_converged).select(
                "district", "incident_count", *_CENTRE_COLUMNS, "mean_distance"
            )
        )
        unconverged = evaluated.where(~has_converged).select(
            "district", *_CENTRE_COLUMNS
        )
        if unconverged.isEmpty():
            return reduce(DataFrame.unionByName, converged)
    raise RuntimeError(
        f"Could not place every centre to within {tolerance_degrees} degrees"
    )


def _with_centre_offsets(points: DataFrame, centres: DataFrame) -> DataFrame:
    return (
        points.join(broadcast_if_small(materialize(centres)), "district")
        .withColumn("dy", F.col("latitude") - F.col("centre_latitude"))
        .withColumn("dx", F.col("longitude") - F.col("centre_longitude"))
        .withColumn(
            "distance", F.sqrt(F.col("dy") * F.col("dy") + F.col("dx") * F.col("dx"))
        )
    )


def _refine_centres(
    points: DataFrame, centres: DataFrame, num_sectors: int, tolerance: float
) -> DataFrame:
    def update_centre(summary: pd.DataFrame) -> pd.DataFrame:
        offset, lower_bound = compute_geometric_median(
            summary[["dy", "dx"]].to_numpy(), summary["weight"].to_numpy(), tolerance
        )
        centre = summary[list(_CENTRE_COLUMNS)].to_numpy()[0] + offset
        return pd.DataFrame([(summary["district"].iloc[0], *centre, lower_bound)])

    ring = F.floor(F.log(_RING_GROWTH, F.greatest("distance", F.lit(tolerance)))).alias(
        "ring"
    )
    sector = F.floor(F.atan2("dy", "dx") * (num_sectors / math.tau)).alias("sector")
    return (
        _with_centre_offsets(points, centres)
        .groupBy("district", *_CENTRE_COLUMNS, ring, sector)
        .agg(
            F.avg("dy").alias("dy"),
            F.avg("dx").alias("dx"),
            F.count("*").alias("weight"),
        )
        .groupBy("district")
        .applyInPandas(update_centre, _UPDATED_CENTRE_SCHEMA)
    )


def _evaluate_centres(points: DataFrame, centres: DataFrame) -> DataFrame:
    grouped = _with_centre_offsets(points, centres).groupBy(*centres.columns)
    return grouped.agg(
        F.count("*").alias("incident_count"), F.avg("distance").alias("mean_distance")
    )


def compute_geometric_median(
    points: np.ndarray, weights: np.ndarray, tolerance: float
) -> tuple[np.ndarray, float]:
    """Return the weighted geometric median of 2D points and a lower bound on the minimum mean distance.

    Uses the ellipsoid method, which converges at a fixed rate even when the median coincides with an input point.
    """
    normalised_weights = weights / weights.sum()
    best_position = position = np.zeros(2)
    upper_bound, lower_bound = math.inf, 0.0
    axes = np.eye(2) * 2 * (normalised_weights @ np.hypot(*points.T))
    for _ in range(_MAX_ELLIPSOID_ITERATIONS):
        offsets = position - points
        distances = np.hypot(*offsets.T)
        mean_distance = normalised_weights @ distances
        if mean_distance < upper_bound:
            best_position = position
            upper_bound = mean_distance
        gradient = (
            np.divide(
                normalised_weights,
                distances,
                out=np.zeros_like(normalised_weights),
                where=distances > 0,
            )
            @ offsets
            @ axes
        )
        gradient_norm = np.linalg.norm(gradient)
        lower_bound = max(lower_bound, min(upper_bound, mean_distance - gradient_norm))
        if upper_bound - lower_bound <= tolerance:
            break
        direction = gradient / gradient_norm
        position = position - axes @ direction / 3
        axes = (
            axes + (1 / math.sqrt(3) - 1) * np.outer(axes @ direction, direction)
        ) * (2 / math.sqrt(3))
    return best_position, lower_bound
