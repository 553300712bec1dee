"""Detect space-time clusters with the space-time permutation scan statistic (Kulldorff et al., 2005).

A candidate cluster is a square of grid cells over a few consecutive weeks. If location and time are independent, its
expected count is the square's total times those weeks' share of the citywide total, which adjusts for both spatial and
seasonal variation. Its score is the Poisson log-likelihood ratio of the observed count.

Significance is tested by Monte Carlo simulation: each replicate randomly redistributes every cell's incidents across
weeks and rescans the grid. A cluster's p-value is the fraction of simulated weeks whose maximum score is at least as
high. This corrects for multiple testing over locations and sizes, so a threshold of 0.01 gives about one false positive
per hundred weeks.

Spark counts incidents per cell and week and partitions the grid into overlapping tiles, each scanned with NumPy. Tile
size depends on the grid and the number of weeks, not on the number of incidents.
"""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatledger.functions.geo import CELLS_PER_DEGREE, get_grid_cell
from beatledger.functions.times import (
    DAYS_PER_WEEK,
    window_start_from_index,
    window_index,
)
from beatledger.operators.execution import materialize, global_aggregate
from beatledger.session import parallelism

_TILE_CELLS = 24
_OBSERVED_REPLICATE = -1
_SCAN_SCHEMA = (
    "deal int, week bigint, score double, "
    "cell_y int, cell_x int, radius int, weeks int, observed bigint, expected double"
)


@dataclass(frozen=True)
class ScanSettings:
    """Scan parameters. ``radii`` are in cells from the centre cell and ``durations`` are in weeks."""

    radii: tuple[int, ...] = (0, 1, 2, 4)
    durations: tuple[int, ...] = (1, 2, 4)
    max_p_value: float = 0.01
    random_weeks: int = 999
    seed: int = 0


DEFAULT_SCAN_SETTINGS = ScanSettings()


def find_clusters(
    incidents: DataFrame, settings: ScanSettings = DEFAULT_SCAN_SETTINGS
) -> DataFrame:
    """Return significant clusters of geolocated, timestamped incidents, keeping the top scorer where they overlap."""
    week = window_index("event_time", DAYS_PER_WEEK).alias("week")
    counts = materialize(
        incidents.groupBy(*get_grid_cell(), week).agg(F.count("*").alias("crimes"))
    )
    weekly_totals = dict(counts.groupBy("week").agg(F.sum("crimes")).collect())
    scanner = _TileScanner(weekly_totals, settings)
    tiles = _replicate_to_tiles(counts, max(settings.radii)).groupBy("tile_y", "tile_x")
    scan_results = materialize(
        tiles.applyInPandas(lambda key, pdf: scanner.scan(key, pdf), _SCAN_SCHEMA)
    )

    simulated_maxima = (
        scan_results.where(F.col("deal") != _OBSERVED_REPLICATE)
        .groupBy("deal", "week")
        .agg(F.max("score").alias("score"))
    )
    exceedance_count = F.size(
        F.filter("chance_scores", lambda score: score >= F.col("score"))
    )
    significant_clusters = (
        materialize(
            _suppress_non_maxima(
                scan_results.where(F.col("deal") == _OBSERVED_REPLICATE)
            )
        )
        .withColumn(
            "chance_scores", global_aggregate(simulated_maxima, F.collect_list("score"))
        )
        .withColumn("p_value", (exceedance_count + 1) / (F.size("chance_scores") + 1))
        .where(F.col("p_value") <= settings.max_p_value)
    )
    return significant_clusters.select(
        window_start_from_index(
            F.col("week") + 1 - F.col("weeks"), DAYS_PER_WEEK
        ).alias("cluster_start"),
        window_start_from_index(F.col("week") + 1, DAYS_PER_WEEK).alias("cluster_end"),
        ((F.col("cell_y") + 0.5) / CELLS_PER_DEGREE).alias("centre_latitude"),
        ((F.col("cell_x") + 0.5) / CELLS_PER_DEGREE).alias("centre_longitude"),
        ((F.col("radius") + 0.5) / CELLS_PER_DEGREE).alias("half_width_degrees"),
        F.col("observed").alias("observed_crimes"),
        F.col("expected").alias("expected_crimes"),
        (F.col("observed") / F.col("expected")).alias("relative_risk"),
        F.col("score").alias("log_likelihood_ratio"),
        "p_value",
        (F.col("week") == global_aggregate(counts, F.max("week"))).alias("is_ongoing"),
    )


def _replicate_to_tiles(counts: DataFrame, margin: int) -> DataFrame:
    """Replicate each cell to every tile that contains it, including the tile's overlap margin."""
    for axis in ("y", "x"):
        first_tile, last_tile = (
            F.floor((F.col(f"cell_{axis}") + offset) / _TILE_CELLS)
            for offset in (-margin, margin)
        )
        counts = counts.withColumn(
            f"tile_{axis}", F.explode(F.sequence(first_tile, last_tile))
        )
    # Tiles are small but CPU-intensive, so their partitions must not be coalesced by size.
    return counts.repartition(parallelism(counts.sparkSession), "tile_y", "tile_x")


def _suppress_non_maxima(candidates: DataFrame) -> DataFrame:
    """Keep only the candidates that rank highest in every cell and week they cover."""
    candidate = F.struct(
        "score", "week", "cell_y", "cell_x", "radius", "weeks", "observed", "expected"
    )
    radius = F.col("radius")
    return (
        candidates.withColumn(
            "y",
            F.explode(F.sequence(F.col("cell_y") - radius, F.col("cell_y") + radius)),
        )
        .withColumn(
            "x",
            F.explode(F.sequence(F.col("cell_x") - radius, F.col("cell_x") + radius)),
        )
        .withColumn(
            "w",
            F.explode(F.sequence(F.col("week") + 1 - F.col("weeks"), F.col("week"))),
        )
        .groupBy("y", "x", "w")
        .agg(F.max(candidate).alias("winner"))
        .groupBy("winner")
        .agg(F.count("*").alias("won"))
        .select("winner.*", "won")
        .where(F.col("won") == (2 * radius + 1) * (2 * radius + 1) * F.col("weeks"))
    )


class _TileScanner:
    """Scans a tile of sparse (row, column, week, count) entries, covering only the weeks near its incidents."""

    def __init__(self, weekly_totals: dict[int, int], settings: ScanSettings):
        self._settings = settings
        self._margin = max(settings.radii)
        # Skip long runs of empty weeks so that a single outlier date does not inflate the arrays.
        self._weeks = np.unique(
            [
                week - lag
                for week in weekly_totals
                for lag in range(max(settings.durations))
            ]
        )
        totals = np.array([weekly_totals.get(week, 0) for week in self._weeks])
        self._shares = totals / max(totals.sum(), 1)
        self._deals = math.ceil(settings.random_weeks / max(len(weekly_totals), 1))

    def scan(self, tile_key: tuple[int, int], counts: pd.DataFrame) -> pd.DataFrame:
        """Return the tile's maximum score per simulated week and the observed local maxima that may be significant."""
        if counts["crimes"].sum() < 2:
            # Outlier coordinates produce many such tiles, and a single incident is never a cluster.
            return pd.DataFrame()
        origin_y, origin_x = (int(index) * _TILE_CELLS for index in tile_key)
        rows = counts["cell_y"] - origin_y + self._margin
        columns = counts["cell_x"] - origin_x + self._margin
        entries = np.array(
            [
                rows,
                columns,
                np.searchsorted(self._weeks, counts["week"]),
                counts["crimes"],
            ],
            np.int64,
        )

        is_active_week = self._shares > 0
        simulated_scores = np.zeros((self._deals, len(self._weeks)))
        for replicate, simulated_entries in enumerate(
            self._deal(entries, origin_y, origin_x)
        ):
            end_weeks, best = self._best(simulated_entries)
            simulated_scores[replicate, end_weeks] = best["score"].max(axis=(0, 1))
        simulated_scores = simulated_scores[:, is_active_week]
        replicates, weeks = np.indices(simulated_scores.shape)
        simulated_maxima = {
            "deal": replicates.ravel(),
            "week": self._weeks[is_active_week][weeks.ravel()],
            "score": simulated_scores.ravel(),
        }

        # A candidate that is not significant against this tile's simulated scores cannot be significant globally.
        threshold = np.quantile(
            simulated_scores, 1 - self._settings.max_p_value, method="lower"
        )
        end_weeks, best = self._best(entries)
        neighbourhoods = sliding_window_view(
            np.pad(best["score"], ((1, 1), (1, 1), (0, 0))), (3, 3), axis=(0, 1)
        )
        peak_idx = np.nonzero(
            (best["score"] >= neighbourhoods.max(axis=(3, 4)).clip(threshold))
            & (best["score"] > 0)
            & is_active_week[end_weeks]
        )
        peak_keys = {
            "deal": _OBSERVED_REPLICATE,
            "cell_y": origin_y + peak_idx[0],
            "cell_x": origin_x + peak_idx[1],
            "week": self._weeks[end_weeks[peak_idx[2]]],
        }
        observed_peaks = pd.DataFrame(
            peak_keys | {name: values[peak_idx] for name, values in best.items()}
        )
        return pd.concat(
            [
                observed_peaks,
                pd.DataFrame(simulated_maxima).reindex(
                    columns=observed_peaks.columns, fill_value=0
                ),
            ]
        )

    def _deal(
        self, entries: np.ndarray, origin_y: int, origin_x: int
    ) -> list[np.ndarray]:
        """Generate Monte Carlo replicates by randomly redistributing each cell's total across weeks.

        Each cell has its own seed, so results are deterministic across overlapping tiles and task retries.
        """
        parts = []
        for (row, column), total in (
            pd.Series(entries[3]).groupby([entries[0], entries[1]]).sum().items()
        ):
            rng = np.random.default_rng(
                [
                    self._settings.seed,
                    (origin_y + row) % 2**32,
                    (origin_x + column) % 2**32,
                ]
            )
            samples = rng.multinomial(total, self._shares, self._deals)
            replicates, weeks = np.nonzero(samples)
            parts.append(
                np.broadcast_arrays(
                    replicates, row, column, weeks, samples[replicates, weeks]
                )
            )
        simulated_entries = np.hstack(parts)
        return [
            simulated_entries[1:, simulated_entries[0] == replicate]
            for replicate in range(self._deals)
        ]

    def _best(self, entries: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Return the end-week indices of non-empty candidates and the top-scoring candidate per centre and end week."""
        rows, columns, incident_weeks, crimes = entries
        end_weeks = np.unique(
            np.unique(incident_weeks)[:, None]
            + np.arange(max(self._settings.durations))
        )
        end_weeks = end_weeks[end_weeks < len(self._weeks)]
        padded_size = _TILE_CELLS + 2 * self._margin
        dense_counts = np.zeros((padded_size, padded_size, len(end_weeks)), np.int64)
        dense_counts[rows, columns, np.searchsorted(end_weeks, incident_weeks)] = crimes
        shape = (_TILE_CELLS, _TILE_CELLS, len(end_weeks))
        best = {
            name: np.zeros(shape, np.int64) for name in ("radius", "weeks", "observed")
        }
        best |= {name: np.zeros(shape) for name in ("score", "expected")}
        for radius in self._settings.radii:
            interior = slice(self._margin + radius, self._margin + radius + _TILE_CELLS)
            square_counts = _rolling_sum(
                _rolling_sum(dense_counts, 2 * radius + 1, 0)[interior],
                2 * radius + 1,
                1,
            )[:, interior]
            for duration in self._settings.durations:
                observed = _rolling_sum(square_counts, duration, 2)
                expected = (
                    square_counts.sum(axis=2, keepdims=True)
                    * _rolling_sum(self._shares, duration, 0)[end_weeks]
                )
                ratio = np.divide(
                    observed,
                    expected,
                    out=np.ones(shape),
                    where=observed > np.maximum(expected, 1),
                )
                score = observed * (np.log(ratio) - 1 + 1 / ratio)
                is_better = score > best["score"]
                candidate = {
                    "score": score,
                    "radius": radius,
                    "weeks": duration,
                    "observed": observed,
                    "expected": expected,
                }
                for name, values in candidate.items():
                    np.copyto(best[name], values, where=is_better)
        return end_weeks, best


def _rolling_sum(values: np.ndarray, window_size: int, axis: int) -> np.ndarray:
    """Compute a trailing rolling sum over ``window_size`` elements along an axis."""
    sums = np.moveaxis(values.cumsum(axis), axis, 0)
    sums[window_size:] = sums[window_size:] - sums[:-window_size]
    return np.moveaxis(sums, 0, axis)
