"""Incident series: the connected components of the graph that links nearby incidents.

All incidents in one cell of the ``proximity`` grid are linked, so a dense cell is collapsed into a single node, which
bounds the size of a tile of cells. Edges are found and contracted within each tile and never shuffled; nodes shared
between tiles connect the local components. A dense cell that might link to a node it is not otherwise connected to is
recursively split into bounding boxes, until their minimum and maximum distances confirm or rule out the link.
"""

from functools import partial, reduce
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatledger.operators.components import (
    find_local_components,
    connected_components,
    relabel,
)
from beatledger.operators.execution import broadcast_if_small, materialize
from beatledger.operators.heavy_keys import key_hash, salted_join
from beatledger.operators.proximity import AXES, SPATIAL_AXES, ProximityThreshold
from beatledger.operators.tiles import TileAxis, Tiling

_MIN_DENSE_CELL_SIZE = 9
_CELLS_PER_TILE = {"x": 48, "y": 48, "z": 48, "t": 24}
# Incidents within the proximity threshold are at most this many cells apart on each axis.
_CELL_SEARCH_RADIUS = 2
_NODES_PER_BATCH = 20_000
_MAX_LEAF_ADDRESSES = 32
_SPLITS_PER_AXIS = 4

# The corners of a node's bounding box, and its first and last incident. All axes of ``earliest`` and ``latest`` come
# from one incident even on a tie, because the aggregates process rows in the same order.
_BOUNDS_AGGREGATES = {
    "low": F.min,
    "high": F.max,
    "earliest": partial(F.min_by, ord="t"),
    "latest": partial(F.max_by, ord="t"),
}
_TILE_LINK_SCHEMA = "role string, node bigint, a bigint, other bigint, b bigint, size bigint, low_t bigint, high_t bigint"


def link_series(incidents: DataFrame, reach: ProximityThreshold) -> DataFrame:
    """Group geolocated, timestamped incidents into series, dropping those that are not linked to another incident.

    The added columns are ``series_seq`` (its lowest ``seq``), ``series_size``, ``series_start`` and ``series_end``.
    """
    indexed = reach.place(materialize(incidents.where(F.col(reach.kind).isNotNull())))
    nodes, members = _build_nodes(indexed, reach)
    tiling = Tiling(
        reach.kind,
        [
            TileAxis(f"cell_{axis}", _CELLS_PER_TILE[axis], 0, _CELL_SEARCH_RADIUS)
            for axis in AXES
        ],
    )
    link_fn = partial(_link_in_tiles, tiling=tiling, reach=reach)
    tile_links = materialize(
        tiling.apply(
            nodes,
            indexed.count(),
            nodes.drop(*reach.cell_key).columns,
            link_fn,
            _TILE_LINK_SCHEMA,
        )
    )

    local_components = tile_links.where("role = 'member'").select(
        "node", F.col("a").alias("series_seq"), "size", "low_t", "high_t"
    )
    linked = materialize(
        relabel(
            local_components,
            "series_seq",
            _merge_local_components(tile_links, members, reach),
        )
    )
    series_stats = linked.groupBy("series_seq").agg(
        F.sum("size").alias("series_size"),
        F.timestamp_micros(F.min("low_t")).alias("series_start"),
        F.timestamp_micros(F.max("high_t")).alias("series_end"),
    )
    enriched = salted_join(
        linked,
        series_stats.where(F.col("series_size") > 1),
        ["series_seq"],
        spread_by=["node"],
    )
    by_node = enriched.select("node", *series_stats.columns).dropDuplicates(["node"])
    return salted_join(members, by_node, ["node"], spread_by=["seq"]).select(
        *incidents.columns, *series_stats.columns
    )


def _build_nodes(
    indexed: DataFrame, reach: ProximityThreshold
) -> tuple[DataFrame, DataFrame]:
    """Return the nodes (cell, ``size`` and bounds) and the incidents labelled with ``node``, its lowest ``seq``."""
    hashed = indexed.withColumn("cell_hash", key_hash(reach.cell_key))
    # A hash collision may also collapse a sparse cell into one node, which does not affect the result.
    dense_cells = (
        hashed.groupBy("cell_hash")
        .count()
        .where(F.col("count") >= _MIN_DENSE_CELL_SIZE)
    )
    dense_cells = broadcast_if_small(materialize(dense_cells.select("cell_hash")))

    dense_rows = materialize(hashed.join(dense_cells, "cell_hash", "left_semi"))
    bounds = (
        aggregate(axis).alias(f"{name}_{axis}")
        for name, aggregate in _BOUNDS_AGGREGATES.items()
        for axis in AXES
    )
    dense_nodes = materialize(
        dense_rows.groupBy(*reach.cell_key).agg(
            F.min("seq").alias("node"), F.count("*").alias("size"), *bounds
        )
    )
    dense_members = salted_join(
        dense_rows,
        dense_nodes.select(*reach.cell_key, "node"),
        reach.cell_key,
        spread_by=["seq"],
    )

    sparse_members = hashed.join(dense_cells, "cell_hash", "left_anti").withColumn(
        "node", F.col("seq")
    )
    point_bounds = (
        F.col(axis).alias(f"{name}_{axis}")
        for name in _BOUNDS_AGGREGATES
        for axis in AXES
    )
    point_nodes = sparse_members.select(
        *reach.cell_key, "node", F.lit(1).alias("size"), *point_bounds
    )
    return point_nodes.unionByName(dense_nodes), sparse_members.unionByName(
        dense_members
    )


def _link_in_tiles(
    tiles: pd.DataFrame, tiling: Tiling, reach: ProximityThreshold
) -> pd.DataFrame:
    """Group nodes with confirmed links into local components, each labelled with its lowest node ID.

    ``a`` is the component of ``node`` and ``b`` is the component of ``other``. A row's ``role`` is ``member``, once for
    each node that may be in a series; ``bridge``, for a node shared with other tiles; or ``unsure``, for an unconfirmed
    link between nodes in different components.
    """
    values = {name: column.to_numpy() for name, column in tiles.items()}
    node, size = values["node"], values["size"]
    may_link = values["is_shared"] | (size > 1)
    star_edges = [np.column_stack([node, node])]
    unconfirmed = []
    for batch in np.array_split(
        np.arange(len(node)), len(node) // _NODES_PER_BATCH + 1
    ):
        pairs = _find_candidate_pairs(values, batch, tiling, reach)
        is_confirmed = _is_confirmed_link(values, pairs, reach)
        may_link[pairs] = True
        star_edges.append(find_local_components(node[pairs[is_confirmed]]))
        unconfirmed.append(pairs[~is_confirmed])
    node_ids, labels = find_local_components(np.concatenate(star_edges)).T
    component = labels[np.searchsorted(node_ids, node)]

    def build_rows(role: str, left: np.ndarray, right: np.ndarray) -> pd.DataFrame:
        node_stats = tiles.loc[left, ["node", "size", "low_t", "high_t"]]
        return node_stats.assign(
            role=role, a=component[left], other=node[right], b=component[right]
        )

    unresolved = np.concatenate(unconfirmed)
    unresolved = unresolved[component[unresolved[:, 0]] != component[unresolved[:, 1]]]
    smaller, larger = np.take_along_axis(
        unresolved, size[unresolved].argsort(axis=1, stable=True), axis=1
    ).T
    is_member = values["is_home"] & may_link
    is_bridge = values["is_shared"] & (component != node)
    return pd.concat(
        [
            build_rows("member", is_member, is_member),
            build_rows("bridge", is_bridge, is_bridge),
            build_rows("unsure", smaller, larger),
        ]
    )


def _find_candidate_pairs(
    values: dict[str, np.ndarray],
    batch: np.ndarray,
    tiling: Tiling,
    reach: ProximityThreshold,
) -> np.ndarray:
    """Pair each row in ``batch`` with the later rows of the sorted tiles whose bounding box is within the threshold."""

    def box_distance(left: np.ndarray, right: np.ndarray, axis: str) -> np.ndarray:
        low = values[f"low_{axis}"]
        high = values[f"high_{axis}"]
        return np.maximum(low[left] - high[right], low[right] - high[left]).clip(min=0)

    grid_indices, pairs = values["place"], []
    for offsets in product(
        range(-_CELL_SEARCH_RADIUS, _CELL_SEARCH_RADIUS + 1), repeat=len(SPATIAL_AXES)
    ):
        if (step := tiling.step(*offsets, 0)) >= 0:
            search_centres = grid_indices[batch] + step
            starts = np.maximum(
                np.searchsorted(grid_indices, search_centres - _CELL_SEARCH_RADIUS),
                batch + 1,
            )
            counts = (
                np.searchsorted(
                    grid_indices, search_centres + _CELL_SEARCH_RADIUS, "right"
                )
                - starts
            )
            left = np.repeat(batch, counts)
            right = np.repeat(starts + counts - counts.cumsum(), counts) + np.arange(
                len(left)
            )
            pairs.append(
                np.column_stack([left, right])[
                    reach.covers(partial(box_distance, left, right))
                ]
            )
    return np.concatenate(pairs)


def _is_confirmed_link(
    values: dict[str, np.ndarray], pairs: np.ndarray, reach: ProximityThreshold
) -> np.ndarray:
    """Flag candidate pairs that are two single incidents, or whose first or last incidents are within the threshold."""
    is_confirmed = (values["size"][pairs] == 1).all(axis=1)
    left, right = pairs[~is_confirmed].T

    def distance(left_end: str, right_end: str, axis: str) -> np.ndarray:
        return np.abs(
            values[f"{left_end}_{axis}"][left] - values[f"{right_end}_{axis}"][right]
        )

    endpoints = product(("earliest", "latest"), repeat=2)
    is_confirmed[~is_confirmed] = np.any(
        [
            reach.covers(partial(distance, left_end, right_end))
            for left_end, right_end in endpoints
        ],
        axis=0,
    )
    return is_confirmed


def _merge_local_components(
    tile_links: DataFrame, members: DataFrame, reach: ProximityThreshold
) -> DataFrame:
    """Map the label (``node``) of each local component that is linked to another to its global ``component``."""
    confirmed = connected_components(
        tile_links.where("role = 'bridge'").select("a", F.col("node").alias("b"))
    )

    unconfirmed = (
        tile_links.where("role = 'unsure'")
        .select("a", "b", "node", "other")
        .toDF("a", "b", "smaller", "larger")
    )
    unresolved = materialize(
        relabel(relabel(unconfirmed, "a", confirmed), "b", confirmed)
        .where(F.col("a") != F.col("b"))
        .distinct()
    )
    if unresolved.isEmpty():
        return confirmed

    unresolved_nodes = materialize(
        unresolved.select(
            F.explode(F.array("smaller", "larger")).alias("node")
        ).distinct()
    )
    members = salted_join(
        members, broadcast_if_small(unresolved_nodes), ["node"], spread_by=["seq"]
    )
    merged = connected_components(_filter_linked_pairs(unresolved, members, reach))
    return (
        relabel(confirmed, "component", broadcast_if_small(merged))
        .unionByName(merged)
        .distinct()
    )


def _filter_linked_pairs(
    pairs: DataFrame, members: DataFrame, reach: ProximityThreshold
) -> DataFrame:
    """Keep the pairs where an incident of the ``smaller`` node is within the threshold of one of the ``larger`` node.

    Only box pairs whose distance range straddles the threshold are split further. A cell spans less than the time
    threshold, so a box's first and last timestamps are sufficient and only the spatial axes are split.
    """
    left = F.col("here")
    right = F.col("there")
    box_cols = ["smaller", "larger"]

    def min_distance(axis: str) -> Column:
        return F.greatest(
            left.low[axis] - right.high[axis],
            right.low[axis] - left.high[axis],
            F.lit(0),
        )

    def confirmation_distance(axis: str) -> Column:
        max_distance = F.greatest(
            left.high[axis] - right.low[axis], right.high[axis] - left.low[axis]
        )
        return min_distance(axis) if axis == "t" else max_distance

    by_address = members.groupBy(_box_id(F.col("node")).alias("box"), *SPATIAL_AXES)
    addresses = materialize(
        by_address.agg(F.min("t").alias("first"), F.max("t").alias("last"))
    )
    pairs = pairs.select(
        "a", "b", *(_box_id(F.col(box_col)).alias(box_col) for box_col in box_cols)
    )
    links = []
    while True:
        addresses = materialize(_split_boxes(addresses))
        child_boxes = materialize(
            addresses.groupBy("parent", "box")
            .agg(*_bounding_box_corners())
            .select("parent", F.struct("box", "low", "high"))
        )
        for box_col, side in zip(box_cols, ("here", "there")):
            pairs = salted_join(
                child_boxes.toDF(box_col, side), pairs, [box_col], spread_by=[side]
            )
        pairs = materialize(
            pairs.where(reach.covers(min_distance))
            .select("a", "b", left.box, right.box, reach.covers(confirmation_distance))
            .toDF("a", "b", *box_cols, "is_sure")
        )
        links.append(pairs.where("is_sure").select("a", "b").distinct())
        pairs = materialize(
            pairs.where(~F.col("is_sure")).join(links[-1], ["a", "b"], "left_anti")
        )
        if pairs.isEmpty():
            return reduce(DataFrame.union, links)
        addresses = addresses.join(
            pairs.select(F.explode(F.array(*box_cols)).alias("box")), "box", "left_semi"
        )


def _box_id(node: Column, *place: Column) -> Column:
    """Build the ID of a box within a cell. A hash collision is harmless: it only merges boxes of the same cell."""
    return F.struct(node.alias("node"), F.xxhash64(node, *place).alias("path"))


def _bounding_box_corners() -> list[Column]:
    return [
        F.struct(
            *(aggregate(axis).alias(axis) for axis in SPATIAL_AXES),
            aggregate(time_col).alias("t"),
        ).alias(corner)
        for corner, aggregate, time_col in (
            ("low", F.min, "first"),
            ("high", F.max, "last"),
        )
    ]


def _split_boxes(addresses: DataFrame) -> DataFrame:
    """Assign each address a child ``box``, keeping the old one as ``parent``. Small boxes split into one per address."""
    boxes = materialize(
        addresses.groupBy("box").agg(
            F.count("*").alias("size"), *_bounding_box_corners()
        )
    )
    low = F.col("low")
    high = F.col("high")
    box = F.col("box")
    longest_side = F.greatest(*(high[axis] - low[axis] for axis in SPATIAL_AXES))
    child_position = (
        F.when(F.col("size") <= _MAX_LEAF_ADDRESSES, F.col(axis)).otherwise(
            F.floor((F.col(axis) - low[axis]) / longest_side * _SPLITS_PER_AXIS)
        )
        for axis in SPATIAL_AXES
    )
    child_box = _box_id(box.node, box.path, *child_position).alias("box")
    return addresses.join(boxes, "box").select(
        box.alias("parent"), child_box, *SPATIAL_AXES, "first", "last"
    )
