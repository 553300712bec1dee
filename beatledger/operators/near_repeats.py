"""Near-repeat incident detection using the spatial grid from ``proximity``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatledger.functions.geo import LOCATION_COLUMNS
from beatledger.functions.measures import sum_columns
from beatledger.operators.execution import limit_sketch_partitions, materialize
from beatledger.operators.heavy_keys import (
    approx_heavy_hitters,
    is_hot_key,
    salted_join,
    get_slice_count,
)
from beatledger.operators.proximity import ProximityThreshold


def aggregate_to_points(incidents: DataFrame, reach: ProximityThreshold) -> DataFrame:
    """Group geolocated incidents by kind, location and event time into points with an ``incident_count``."""
    points = incidents.groupBy(reach.kind, *LOCATION_COLUMNS, "event_time").agg(
        F.count("*").alias("incident_count")
    )
    return materialize(points)


def filter_without_predecessor(
    points: DataFrame,
    reach: ProximityThreshold,
    by: Sequence[Column | str] | None = None,
) -> DataFrame:
    """Keep the points from ``aggregate_to_points`` that have no strictly earlier point within ``reach``.

    With ``by``, return only the total ``incident_count`` per group, which avoids a shuffle of the points.

    Only candidates, the points with no predecessor in their own grid cell, are probed. Each point is therefore compared
    with the candidates in a bounded number of cells, and denser areas have fewer candidates.
    """
    point_key = [reach.kind, *LOCATION_COLUMNS, "event_time"]
    grid_points = reach.place(points)
    candidates = materialize(_find_candidate_points(points, reach))

    point_tier, probe_tiers = _tier_join_keys(grid_points, reach)
    neighbours = grid_points.select(
        reach.home_block(F.col),
        point_tier.alias("tier"),
        F.struct(*point_key).alias("other"),
    )
    probes = reach.probe(
        reach.place(candidates).withColumn("tier", F.explode(probe_tiers)),
        low=F.col,
        high=F.col,
    )
    near_repeats = (
        salted_join(neighbours, probes, ["block", "tier"], spread_by=["other"])
        .filter(reach.follows(F.col("other")))
        .select(*points.columns)
        .distinct()
    )
    return (
        candidates.unionByName(
            near_repeats.withColumn("incident_count", -F.col("incident_count"))
        )
        .groupBy(*(point_key if by is None else by))
        .agg(*sum_columns("incident_count"))
        .filter(F.col("incident_count") > 0)
    )


def _find_candidate_points(points: DataFrame, reach: ProximityThreshold) -> DataFrame:
    grid_points = reach.place(points)
    event_micros = F.unix_micros("event_time")
    # A null kind never matches downstream, so its result here must not depend on whether its grid cell is hot.
    should_prune = (
        is_hot_key(grid_points, reach.square_key) | F.col(reach.kind).isNull()
    )
    # Spark also applies the rank limit before the shuffle, so a hot cell shuffles only a few rows per time bucket.
    time_bucket = F.floor(event_micros / (reach.micros / 2))
    rank = F.rank().over(
        Window.partitionBy(*reach.square_key, time_bucket).orderBy("event_time")
    )
    earliest_points = (
        grid_points.filter(should_prune)
        .withColumn("rank", rank)
        .filter(F.col("rank") == 1)
        .drop("rank")
    )

    preceding_window = (
        Window.partitionBy(*reach.square())
        .orderBy(event_micros)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        grid_points.filter(~should_prune)
        .unionByName(earliest_points)
        .select(*points.columns)
        .repartition(*reach.square())
        .withColumn("gap", event_micros - F.max(event_micros).over(preceding_window))
        .filter(F.col("gap").isNull() | (F.col("gap") > reach.micros))
        .drop("gap")
    )


def _tier_join_keys(
    grid_points: DataFrame, reach: ProximityThreshold
) -> tuple[Column, Column]:
    """Build the join key component that prevents comparisons between points sharing a hot timestamp.

    Each hot timestamp, typically a placeholder date, gets its own tier, which only later points probe. All other
    timestamps share tier 0. Returns the point's own tier and the array of tiers it must probe.
    """
    event_micros = F.col("t")
    default_tier = F.lit(0).cast("bigint")
    hot_timestamps = list(
        limit_sketch_partitions(grid_points)
        .agg(
            approx_heavy_hitters(
                event_micros, 1 / get_slice_count(grid_points.sparkSession)
            )
        )
        .first()[0]
    )
    if not hot_timestamps:
        return default_tier, F.array(default_tier)
    hot_tiers = F.lit(hot_timestamps).cast("array<bigint>")
    preceding_tiers = F.filter(
        hot_tiers, lambda timestamp: (event_micros - timestamp).between(1, reach.micros)
    )
    return F.when(event_micros.isin(hot_timestamps), event_micros).otherwise(
        default_tier
    ), F.array_append(preceding_tiers, default_tier)
