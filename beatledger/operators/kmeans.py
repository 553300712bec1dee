"""Weighted k-means with guarantees that MLlib lacks: no cluster is empty, and each centre is its cluster's mean.

Points have ``features``, an array of doubles, and a ``weight``.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_ITERATIONS = 300


@dataclass(frozen=True)
class Clusters:
    """Cluster centres in ascending order, and the total weight of the points assigned to each."""

    centres: list[list[float]]
    weights: list[int]


def init_centres_with_mllib(
    points: DataFrame, num_clusters: int, tolerance: float
) -> list[list[float]]:
    """Return initial centres from MLlib's k-means. Pre-aggregate large inputs first."""
    distinct_points = points.select("features").distinct().take(num_clusters + 1)
    if len(distinct_points) <= num_clusters:
        return [row.features for row in distinct_points]
    vectors = points.withColumn("features", array_to_vector(F.col("features")))
    model = KMeans(
        k=num_clusters, weightCol="weight", tol=tolerance, maxIter=40, seed=0
    ).fit(vectors)
    return [centre.tolist() for centre in model.clusterCenters()]


def init_centres_by_cost(points: DataFrame, num_clusters: int) -> list[list[float]]:
    """Pick initial centres greedily: first by weight, then by weighted squared distance to the nearest centre.

    Takes one pass per centre. MLlib's initialisation ignores weights, so it wastes centres on low-weight, noisy points.
    """
    centres: list[list[float]] = []
    cost = F.col("weight")
    while len(centres) < num_clusters:
        max_cost_point = (
            points.select(cost.alias("cost"), "features")
            .orderBy(F.desc("cost"), "features")
            .first()
        )
        if max_cost_point is None or max_cost_point.cost == 0:
            break
        centres.append(max_cost_point.features)
        cost = F.col("weight") * nearest_centre(centres)["distance"] ** 2
    return centres


def refine_centres(
    points: DataFrame, centres: list[list[float]], num_clusters: int, tolerance: float
) -> Clusters:
    """Run Lloyd's algorithm until each centre is within ``tolerance`` of its cluster's weighted mean.

    Returns ``num_clusters`` clusters, or one per distinct point if there are fewer. Empty clusters are dropped and
    reseeded from the points farthest from their centres in the remaining clusters.
    """
    if not centres:
        return Clusters([], [])
    features = F.col("features")
    weight = F.col("weight")
    weighted_mean = F.array(
        *(
            F.sum(features[axis] * weight) / F.sum(weight)
            for axis in range(len(centres[0]))
        )
    )
    for _ in range(MAX_ITERATIONS):
        centres = sorted(centres)
        cluster_stats = sorted(
            points.withColumn("nearest", nearest_centre(centres))
            .groupBy("nearest.cluster")
            .agg(
                F.sum(weight).alias("weight"),
                weighted_mean.alias("mean"),
                F.max("nearest.distance").alias("radius"),
                (F.min(F.xxhash64(features)) < F.max(F.xxhash64(features))).alias(
                    "can_split"
                ),
            )
            .collect()
        )
        split_candidates = sorted(
            (row for row in cluster_stats if row.can_split), key=lambda row: -row.radius
        )
        clusters_to_split = [
            row.cluster for row in split_candidates[: num_clusters - len(cluster_stats)]
        ]
        means = [row.mean for row in cluster_stats]
        if len(means) == len(centres) and not clusters_to_split:
            if np.linalg.norm(np.subtract(means, centres), axis=1).max() <= tolerance:
                return Clusters(centres, [row.weight for row in cluster_stats])
        centres = means + _find_farthest_points(points, centres, clusters_to_split)
    raise RuntimeError(f"k-means did not settle in {MAX_ITERATIONS} passes")


def nearest_centre(centres: list[list[float]]) -> Column:
    """Return the ``cluster`` index and ``distance`` of the centre nearest to ``features``. Ties use the lower index."""
    centre_matrix = np.array(centres)

    @F.arrow_udf("cluster int, distance double")
    def assign_clusters(features: pa.Array) -> pa.Array:
        coordinates = (
            features.flatten().to_numpy().reshape(-1, centre_matrix.shape[1]).T.copy()
        )
        squared_distances = np.stack(
            [
                np.square(coordinates - centre[:, None]).sum(axis=0)
                for centre in centre_matrix
            ]
        )
        columns = [
            squared_distances.argmin(axis=0).astype(np.int32),
            np.sqrt(squared_distances.min(axis=0)),
        ]
        return pa.StructArray.from_arrays(columns, names=["cluster", "distance"])

    return assign_clusters("features")


def _find_farthest_points(
    points: DataFrame, centres: list[list[float]], cluster_ids: list[int]
) -> list[list[float]]:
    if not cluster_ids:
        return []
    cluster_points = points.withColumn("nearest", nearest_centre(centres)).filter(
        F.col("nearest.cluster").isin(cluster_ids)
    )
    farthest_points = cluster_points.groupBy("nearest.cluster").agg(
        F.max_by("features", "nearest.distance").alias("features")
    )
    return [row.features for row in farthest_points.collect()]
