"""Estimate how strongly incidents trigger others nearby, using a self-exciting point process per category.

The model follows Mohler et al. (2011), discretised into hours and grid cells of about 200 metres. The incident rate is
a mixture of densities, each of which sums to approximately one over all cells and hours:

* two background densities, both scaled by citywide weekly volume: the neighbourhood risk around a cell, estimated from
  all categories, and the cell's long-term risk for this category, estimated from its incidents at other times;
* six triggering densities: a prior incident in the same or an adjacent cell, in one of three lag bins.

The triggering weights sum to the branching ratio, the mean number of incidents directly triggered by one incident.
Densities are computed from cumulative sums of hourly counts within space-time tiles, which avoids a self-join of the
incidents. Each category is fitted by maximum likelihood over all its incidents.
"""

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatledger.functions.geo import (
    CELL_COLUMNS,
    get_grid_cell,
    explode_neighbourhood,
    get_offset_cell,
)
from beatledger.functions.measures import sum_columns
from beatledger.functions.times import SECONDS_PER_HOUR, DAYS_PER_WEEK, period_index
from beatledger.models.mixtures import MixtureFit, fit_mixtures
from beatledger.operators.execution import (
    broadcast_if_small,
    create_literal_df,
    materialize,
    global_aggregate,
)
from beatledger.operators.tiles import TileAxis, Tiling

_CELLS_PER_DEGREE = 500
_HOURS_PER_WEEK = 24 * DAYS_PER_WEEK
# Lag bins are inclusive (first, last) hours. Rings map a count column prefix to the number of cells in the ring.
_LAG_BINS_HOURS = ((1, 24), (25, 72), (73, _HOURS_PER_WEEK))
_CELLS_PER_RING = {"here": 1, "adjacent": 8}
_TRIGGER_BINS = [
    (ring, first, last) for ring in _CELLS_PER_RING for first, last in _LAG_BINS_HOURS
]
_NUM_BACKGROUNDS = 2
_NUM_DENSITIES = _NUM_BACKGROUNDS + len(_TRIGGER_BINS)
_CELL_KEY = ["primary_description", *CELL_COLUMNS]
_TILING = Tiling(
    "primary_description",
    [
        *(TileAxis(column, size=16, before=1, after=1) for column in CELL_COLUMNS),
        TileAxis(
            "hour",
            size=26 * _HOURS_PER_WEEK,
            before=_HOURS_PER_WEEK,
            after=_HOURS_PER_WEEK,
        ),
    ],
)
_NEARBY_SCHEMA = (
    "primary_description string, cell_y int, cell_x int, hour bigint, here bigint, about_now bigint, "
    + (", ".join(f"{ring}_{last} bigint" for ring, _, last in _TRIGGER_BINS))
)
_REPORT_SCHEMA = (
    "primary_description string, incident_count bigint, background_incidents double, triggered_incidents double, "
    "branching_ratio double, same_cell_share double, mean_delay_hours double, log_likelihood_gain double"
)


def fit_contagion(incidents: DataFrame) -> DataFrame:
    """Fit the contagion model and return one row per category.

    Incidents must be enriched, deduplicated by ID, and have coordinates and an event time. ``log_likelihood_gain`` is
    the improvement over a background-only fit; a gain of a few units may be due to chance.
    """
    hour = period_index("event_time", SECONDS_PER_HOUR).alias("hour")
    counts = materialize(
        incidents.groupBy(
            "primary_description", *get_grid_cell(_CELLS_PER_DEGREE), hour
        ).agg(F.count("*").alias("crimes"))
    )
    category_counts = materialize(
        counts.groupBy("primary_description").agg(
            F.sum("crimes").alias("category_crimes")
        )
    )
    exposures = _compute_exposures(counts).join(
        broadcast_if_small(category_counts), "primary_description"
    )
    # Safe to collect: the number of categories is bounded by the code list.
    totals = dict(category_counts.collect())
    observations = exposures.select(
        "primary_description", "here", *_build_density_columns()
    )
    fits = fit_mixtures(observations, list(totals), [_NUM_DENSITIES, _NUM_BACKGROUNDS])
    rows = (
        (
            category,
            *_summarise_fit(
                totals[category],
                fits[category, _NUM_DENSITIES],
                fits[category, _NUM_BACKGROUNDS],
            ),
        )
        for category in totals
    )
    return create_literal_df(incidents.sparkSession, rows, _REPORT_SCHEMA)


def _summarise_fit(
    total: int, full_fit: MixtureFit, background_fit: MixtureFit
) -> tuple:
    trigger_weights = full_fit.weights[_NUM_BACKGROUNDS:]
    branching_ratio = trigger_weights.sum()
    bin_attributes = np.array(
        [(ring == "here", (first + last) / 2) for ring, first, last in _TRIGGER_BINS]
    )
    same_cell_share, mean_delay = (
        trigger_weights @ bin_attributes / branching_ratio
        if branching_ratio
        else (None, None)
    )
    gain = max(full_fit.log_likelihood - background_fit.log_likelihood, 0.0)
    return (
        total,
        total * (1 - branching_ratio),
        total * branching_ratio,
        branching_ratio,
        same_cell_share,
        mean_delay,
        gain,
    )


def _compute_exposures(counts: DataFrame) -> DataFrame:
    """Compute lagged counts and background rates for each category, cell and hour that has incidents."""
    week = F.floor(F.col("hour") / _HOURS_PER_WEEK).alias("week")
    weekly_counts = materialize(
        counts.groupBy(week).agg(F.sum("crimes").alias("week_crimes"))
    )
    total_crimes = global_aggregate(weekly_counts, F.sum("week_crimes"))
    cell_counts = materialize(
        counts.groupBy(*_CELL_KEY).agg(F.sum("crimes").alias("cell_crimes"))
    )
    neighbourhood_counts = (
        cell_counts.groupBy(*CELL_COLUMNS)
        .agg(*sum_columns("cell_crimes"))
        .select("*", explode_neighbourhood())
        .groupBy(*get_offset_cell())
        .agg(F.sum("cell_crimes").alias("area_crimes"))
    )
    background_counts = materialize(
        cell_counts.join(neighbourhood_counts, list(CELL_COLUMNS))
    )
    return (
        _TILING.apply(
            counts, counts.count(), counts.columns, _count_nearby, _NEARBY_SCHEMA
        )
        .select("*", week)
        .join(broadcast_if_small(background_counts), _CELL_KEY)
        .join(broadcast_if_small(weekly_counts), "week")
        .withColumns(
            {
                "at_other_times": F.col("cell_crimes") - F.col("about_now"),
                "area_share": F.col("area_crimes")
                / (sum(_CELLS_PER_RING.values()) * total_crimes),
                "hour_share": F.col("week_crimes") / (_HOURS_PER_WEEK * total_crimes),
            }
        )
    )


def _count_nearby(tiles: pd.DataFrame) -> pd.DataFrame:
    """For each cell and hour, count incidents per ring and lag bin, and in the same cell within a week either side."""
    positions = tiles["place"].to_numpy()
    cumulative_counts = np.append(0, tiles["crimes"].cumsum())
    home_rows = tiles[tiles["is_home"]]
    home_positions = home_rows["place"].to_numpy()

    def get_cumulative_count(dy: int, dx: int, hours: int) -> np.ndarray:
        return cumulative_counts[
            np.searchsorted(positions, home_positions + _TILING.step(dy, dx, hours))
        ]

    bin_edges = {edge for first, last in _LAG_BINS_HOURS for edge in (first - 1, last)}
    totals = dict.fromkeys(product(_CELLS_PER_RING, bin_edges), 0)
    for dy, dx, edge in product((-1, 0, 1), (-1, 0, 1), bin_edges):
        totals["adjacent" if dy or dx else "here", edge] += get_cumulative_count(
            dy, dx, -edge
        )
    return home_rows[[*_CELL_KEY, "hour"]].assign(
        here=home_rows["crimes"],
        about_now=get_cumulative_count(0, 0, _HOURS_PER_WEEK + 1)
        - get_cumulative_count(0, 0, -_HOURS_PER_WEEK),
        **{
            f"{ring}_{last}": totals[ring, first - 1] - totals[ring, last]
            for ring, first, last in _TRIGGER_BINS
        },
    )


def _build_density_columns() -> list[Column]:
    total = F.col("category_crimes")
    background_densities = [
        F.col("area_share") * F.col("hour_share"),
        F.col("at_other_times") / total * F.col("hour_share"),
    ]
    trigger_densities = [
        F.col(f"{ring}_{last}") / (total * _CELLS_PER_RING[ring] * (last - first + 1))
        for ring, first, last in _TRIGGER_BINS
    ]
    return [
        density.alias(f"density_{index}")
        for index, density in enumerate(background_densities + trigger_densities)
    ]
