"""Tests for the skew-handling operators, checked against plain Python reference implementations."""

import math
import random
from collections import defaultdict
from datetime import timedelta
from itertools import accumulate, combinations

import pytest
from pyspark.sql import functions as F

from beatledger.operators import series
from beatledger.operators.components import connected_components
from beatledger.operators.heavy_keys import salted_join
from beatledger.operators.near_repeats import (
    aggregate_to_points,
    filter_without_predecessor,
)
from beatledger.operators.ordering import (
    OrderedGroups,
    first_value,
    max_before,
    next_row,
    previous_row,
    running_sum,
    with_preceding_sum,
)
from beatledger.operators.proximity import ProximityThreshold
from beatledger.operators.series import link_series
from beatledger.session import session_settings
from tests.samples import make_frame, collect_sorted_rows, utc

REACH = ProximityThreshold("kind", metres=200, hours=24)


def reference_connected_components(edges):
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    labels = {}
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in labels:
                labels[node] = start
                stack += neighbours[node]
    return labels


def within_distance_and_time(a, b):
    lat_a, lon_a, lat_b, lon_b = (
        math.radians(point[name])
        for point in (a, b)
        for name in ("latitude", "longitude")
    )
    sin_half_dlat = math.sin((lat_a - lat_b) / 2)
    sin_half_dlon = math.sin((lon_a - lon_b) / 2)
    haversine = sin_half_dlat**2 + math.cos(lat_a) * math.cos(lat_b) * sin_half_dlon**2
    return (
        a["kind"] == b["kind"]
        and abs(a["event_time"] - b["event_time"]) <= timedelta(hours=REACH.hours)
        and 2 * 6_371_000 * math.asin(min(1, math.sqrt(haversine))) <= REACH.metres
    )


@pytest.mark.parametrize("hot_share", [0, 0.6])
def test_ordered_group_scans_match_reference(spark, hot_share):
    rng = random.Random(1)
    rows = [
        {
            "key": "hot" if rng.random() < hot_share else str(rng.randrange(300)),
            "seq": seq**5 - 10**9,
            "value": rng.randrange(-50, 50),
        }
        for seq in range(1_500)
    ]
    source_df = make_frame(
        spark, rng.sample(rows, len(rows)), "key string, seq bigint, value bigint"
    )
    scanned_df = OrderedGroups(source_df, ["key"], "seq").scan(
        source_df,
        total=running_sum(F.col("value")),
        peak=max_before("value"),
        first=first_value("value"),
        before=previous_row("value"),
        after=next_row("value"),
    )

    groups = defaultdict(list)
    for row in rows:
        groups[row["key"]].append(row)
    expected = []
    for group in groups.values():
        values = [row["value"] for row in group]
        preceding_maxima = [None, *accumulate(values, max)]
        first_values = [values[0]] * len(values)
        seqs = [row["seq"] for row in group]
        expected += zip(
            seqs,
            accumulate(values),
            preceding_maxima,
            first_values,
            [None, *values],
            [*values[1:], None],
        )
    assert collect_sorted_rows(
        scanned_df, "seq", "total", "peak", "first", "before.value", "after.value"
    ) == sorted(expected)


def test_scan_spreads_single_group_across_partitions(spark):
    source_df = spark.range(20_000).withColumn("key", F.lit("hot"))
    with session_settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"},
    ):
        scanned_df = OrderedGroups(source_df, ["key"], "id").scan(
            source_df, peak=max_before("id")
        )
        partition_sizes = collect_sorted_rows(
            scanned_df.groupBy(F.spark_partition_id()).agg(
                F.count("peak").alias("size")
            ),
            "size",
        )
    assert max(partition_sizes) < (20_000 / 4,)


def test_salted_join_matches_plain_join_and_spreads_hot_key(spark):
    source_df = spark.range(20_000).withColumn(
        "key", F.least(F.col("id"), F.lit(5_000))
    )
    lookup_df = spark.range(9_000, 11_000).select(
        F.floor(F.col("id") / 2).alias("key"), F.col("id").alias("match")
    )
    settings = {
        "adaptive.enabled": "false",
        "autoBroadcastJoinThreshold": "-1",
        "shuffle.partitions": "16",
    }
    with session_settings(
        spark, {f"spark.sql.{name}": value for name, value in settings.items()}
    ):
        joined_df = salted_join(source_df, lookup_df, ["key"], spread_by=["id"])
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            source_df.join(lookup_df, "key")
        )
        assert max(
            collect_sorted_rows(
                joined_df.groupBy(F.spark_partition_id()).count(), "count"
            )
        ) < (joined_df.count() / 4,)


def test_preceding_sum_accumulates_across_partitions(spark):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        totals_df = with_preceding_sum(
            spark.range(500).repartition(7), "before", F.col("id"), "id"
        )
        assert collect_sorted_rows(totals_df) == [
            (number, sum(range(number))) for number in range(500)
        ]


@pytest.mark.parametrize("edges_per_task", [150, 10_000])
def test_connected_components_handle_long_chains_hubs_and_self_loops(
    spark, edges_per_task
):
    rng = random.Random(2)
    permuted_nodes = rng.sample(range(-300, 0), 300)
    edges = [
        *((node, node + 1) for node in range(400)),
        *zip(permuted_nodes, permuted_nodes[1:]),
        *((5_000, spoke) for spoke in range(1_000, 1_300)),
        *(
            (rng.randrange(2_000, 2_200), rng.randrange(2_000, 2_200))
            for _ in range(100)
        ),
        (2**62, 2**62),
        (2**62 + 1, 2**62 + 2),
    ]
    edges_df = make_frame(
        spark, [{"a": a, "b": b} for a, b in edges], "a bigint, b bigint"
    )
    components_df = connected_components(edges_df, edges_per_task)
    assert collect_sorted_rows(components_df, "node", "component") == sorted(
        reference_connected_components(edges).items()
    )


@pytest.fixture(scope="module")
def scattered():
    """Return points in sparse and dense regions, including the date line and a pole, with address and time skew."""
    rng = random.Random(3)
    regions = [
        (41.88, -87.63, 0.006, 0.008),
        (0, 0, 0.002, 0.002),
        (-20, 180, 0.004, 0.004),
        (89.997, 0, 0.003, 180),
    ]
    points = []
    for seq in range(1_300):
        latitude, longitude, lat_spread, lon_spread = rng.choice(
            [*regions, (10, 10, 0, 0)]
        )
        points.append(
            {
                "seq": seq,
                "kind": rng.choice("aab"),
                "latitude": latitude + rng.uniform(-lat_spread, lat_spread),
                "longitude": (longitude + rng.uniform(-lon_spread, lon_spread) + 180)
                % 360
                - 180,
                "event_time": utc("2023-03-01")
                + timedelta(hours=6 * int(rng.expovariate(1 / 25))),
            }
        )
    return points


def points_frame(spark, points):
    return make_frame(
        spark,
        points,
        "seq bigint, kind string, latitude double, longitude double, event_time timestamp",
    )


def test_filter_without_predecessor_matches_brute_force(spark, scattered):
    columns = ("kind", "latitude", "longitude", "event_time")
    expected = [
        tuple(point[name] for name in columns)
        for point in scattered
        if not any(
            other["event_time"] < point["event_time"]
            and within_distance_and_time(point, other)
            for other in scattered
        )
    ]
    actual = collect_sorted_rows(
        filter_without_predecessor(
            aggregate_to_points(points_frame(spark, scattered), REACH), REACH
        ),
        *columns,
        "incident_count",
    )
    assert [row[:-1] for row in actual for _ in range(row[-1])] == sorted(expected)
    assert 0 < len(expected) < len(scattered)


def test_link_series_matches_brute_force(spark, scattered):
    labels = reference_connected_components(
        (a["seq"], b["seq"])
        for a, b in combinations(scattered, 2)
        if within_distance_and_time(a, b)
    )
    actual = collect_sorted_rows(
        link_series(points_frame(spark, scattered), REACH), "seq", "series_seq"
    )
    assert actual == sorted(labels.items())


def test_clusters_and_single_incidents_link_across_tiles(spark, monkeypatch):
    rng, points = random.Random(4), []
    for _ in range(300):
        kind = rng.choice(["a", "a\0b"])
        hours = rng.uniform(0, 200)
        base_lat = rng.uniform(-0.007, 0.007)
        base_lon = rng.uniform(-0.007, 0.007)
        for _ in range(rng.choice([1, 1, 1, 1, 2, 20])):
            location = {
                "latitude": base_lat + rng.uniform(0, 0.0004),
                "longitude": base_lon + rng.uniform(0, 0.0004),
            }
            time = utc("2023-03-01") + timedelta(hours=round(hours + rng.uniform(0, 6)))
            points.append(
                {
                    "seq": len(points) * 7_919 % 10_007,
                    "kind": kind,
                    **location,
                    "event_time": time,
                }
            )

    labels = reference_connected_components(
        (a["seq"], b["seq"])
        for a, b in combinations(points, 2)
        if within_distance_and_time(a, b)
    )
    times = defaultdict(list)
    for point in points:
        times[labels.get(point["seq"])].append(point["event_time"])
    expected = [
        (seq, label, len(times[label]), min(times[label]), max(times[label]))
        for seq, label in labels.items()
    ]
    monkeypatch.setattr(series, "_CELLS_PER_TILE", dict.fromkeys("xyzt", 5))
    series_df = link_series(points_frame(spark, points), REACH)
    assert collect_sorted_rows(
        series_df, "seq", "series_seq", "series_size", "series_start", "series_end"
    ) == sorted(expected)


def test_dense_area_edges_are_contracted_before_shuffle(spark, monkeypatch):
    def spy_components(edges_df):
        edge_counts.append(edges_df.count())
        return connected_components(edges_df)

    edge_counts = []
    monkeypatch.setattr(series, "connected_components", spy_components)
    grid = [
        {"seq": seq, "latitude": seq // 60 / 1_000, "longitude": seq % 60 / 1_000}
        for seq in range(3_600)
    ]
    points_df = points_frame(
        spark,
        [point | {"kind": "a", "event_time": utc("2023-03-10")} for point in grid],
    )
    assert (
        collect_sorted_rows(link_series(points_df, REACH), "series_seq", "series_size")
        == [(0, 3_600)] * 3_600
    )
    assert sum(edge_counts) < 3_600


@pytest.mark.parametrize(("gap_metres", "sizes"), [(199.9, [600]), (200.1, [300, 300])])
def test_clusters_merge_only_if_closest_pair_is_within_threshold(
    spark, gap_metres, sizes
):
    # In each cluster, the incident closest to the other cluster is neither the earliest nor the latest.
    degrees_per_metre = math.degrees(1 / 6_371_000)
    points = [
        {
            "seq": 1_000 * side + step,
            "kind": "a",
            "latitude": 41.88 + side * (gap_metres / 2 + step / 20) * degrees_per_metre,
            "longitude": -87.63,
            "event_time": utc("2023-03-01") + timedelta(seconds=(step + 150) % 300),
        }
        for side in (-1, 1)
        for step in range(300)
    ]
    series_df = (
        link_series(points_frame(spark, points), REACH)
        .select("series_seq", "series_size")
        .distinct()
    )
    assert [size for _, size in collect_sorted_rows(series_df)] == sizes


@pytest.mark.parametrize(
    ("nearest_metres", "sizes"), [(202, [20_000, 20_000]), (199.9, [40_000])]
)
def test_link_series_avoids_all_pairs_comparison_for_parallel_lines(
    spark, monkeypatch, nearest_metres, sizes
):
    def make_point(side, step):
        along = step / 200
        across = side * (nearest_metres if step == 7_777 else 202)
        latitude, longitude = (
            math.degrees((along + sign * across) / math.sqrt(2) / 6_371_000)
            for sign in (1, -1)
        )
        time = utc("2023-03-01") + timedelta(seconds=step)
        return {
            "seq": 2 * step + side,
            "kind": "a",
            "latitude": latitude,
            "longitude": longitude,
            "event_time": time,
        }

    def spy_join(*args, **kwargs):
        joined_df = salted_join(*args, **kwargs)
        join_row_counts.append(joined_df.count())
        return joined_df

    join_row_counts = []
    monkeypatch.setattr(series, "salted_join", spy_join)
    points_df = points_frame(
        spark, [make_point(side, step) for side in (0, 1) for step in range(20_000)]
    )
    series_df = (
        link_series(points_df, REACH).select("series_seq", "series_size").distinct()
    )
    assert [size for _, size in collect_sorted_rows(series_df)] == sizes
    assert sum(join_row_counts) < 10 * 40_000
