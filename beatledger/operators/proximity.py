"""A grid index for exact spatiotemporal proximity searches that avoids all-pairs comparisons in dense areas.

Space and time are divided into *cells* small enough that any two incidents in a cell are within the threshold, so most
searches are resolved by a per-cell aggregate. Cells are grouped into larger *blocks*, which are the join keys for the
remaining comparisons. Only incidents of the same *kind*, such as a category, can match.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatledger.functions.geo import (
    EARTH_RADIUS_METRES,
    arc_to_chord_metres,
    to_cartesian,
)
from beatledger.functions.times import MICROS_PER_HOUR, micros_between

SPATIAL_AXES = ("x", "y", "z")
AXES = (*SPATIAL_AXES, "t")

# Maps an axis name to a value on that axis, such as a coordinate or a distance.
AxisColumnFn = Callable[[str], Column]

# Larger blocks mean fewer copies of each probe row but more candidates per block. Each copy is shuffled and sorted,
# while most candidates cost one comparison, so blocks are sized for a probe to overlap only about two.
_CELLS_PER_BLOCK = {"x": 16, "y": 16, "z": 16, "t": 6}


@dataclass(frozen=True)
class ProximityThreshold:
    """Match criteria: equal in the ``kind`` column, within ``metres`` (great-circle distance) and within ``hours``."""

    kind: str
    metres: float
    hours: int

    @property
    def micros(self) -> int:
        return self.hours * MICROS_PER_HOUR

    @property
    def square_key(self) -> list[str]:
        """The key columns of a spatial cell, excluding the time axis."""
        return [self.kind, *(f"cell_{axis}" for axis in SPATIAL_AXES)]

    @property
    def cell_key(self) -> list[str]:
        return [*self.square_key, "cell_t"]

    def square(self) -> list[Column]:
        """Return ``square_key`` as expressions over the coordinates, to partition by it without adding columns."""
        return [
            F.col(self.kind),
            *(self._cell(axis, value) for axis, value in to_cartesian().items()),
        ]

    def place(self, incidents: DataFrame) -> DataFrame:
        """Add the ``AXES`` and ``cell_key`` columns to incidents with valid coordinates and an event time."""
        positioned = incidents.withColumns(
            {**to_cartesian(), "t": F.unix_micros("event_time")}
        )
        return positioned.withColumns(
            {f"cell_{axis}": self._cell(axis, F.col(axis)) for axis in AXES}
        )

    def covers(self, delta: AxisColumnFn) -> Column:
        """Check whether the per-axis distances are within the threshold. Assumes that ``kind`` already matches."""
        within_radius = (
            sum(delta(axis) * delta(axis) for axis in SPATIAL_AXES)
            <= arc_to_chord_metres(self.metres) ** 2
        )
        return (delta("t") <= self.micros) & within_radius

    def follows(self, other: Column) -> Column:
        """Check whether ``other``, a struct of kind, location and time, is strictly earlier and within the threshold."""
        position = to_cartesian()
        other_position = to_cartesian(other["latitude"], other["longitude"])
        deltas = {axis: position[axis] - other_position[axis] for axis in SPATIAL_AXES}
        deltas["t"] = micros_between(other["event_time"], "event_time")
        # Time and latitude rule out most pairs without trigonometry; the extra metre allows for rounding error.
        in_lat_band = F.abs(F.col("latitude") - other["latitude"]) <= math.degrees(
            (self.metres + 1) / EARTH_RADIUS_METRES
        )
        is_candidate = (
            deltas["t"].between(1, self.micros)
            & in_lat_band
            & (other[self.kind] == F.col(self.kind))
        )
        return is_candidate & self.covers(deltas.get)

    def home_block(self, position: AxisColumnFn) -> Column:
        """Hash a position's ``block`` into one join key. Collisions only add candidates, which the join filters out."""
        return F.xxhash64(
            self.kind, *(self._block(axis, position(axis)) for axis in AXES)
        ).alias("block")

    def probe(self, df: DataFrame, low: AxisColumnFn, high: AxisColumnFn) -> DataFrame:
        """Replicate each row to every ``block`` that may hold a match for its bounding box, up to the box's end time."""
        block_cols = [f"block_{axis}" for axis in AXES]
        for block_col, axis in zip(block_cols, AXES):
            first = self._block(axis, low(axis) - self._extent(axis))
            last = self._block(
                axis, high(axis) + (0 if axis == "t" else self._extent(axis))
            )
            df = df.withColumn(block_col, F.explode(F.sequence(first, last)))
        return df.withColumn("block", F.xxhash64(self.kind, *block_cols)).drop(
            *block_cols
        )

    def _extent(self, axis: str) -> float:
        return self.micros if axis == "t" else arc_to_chord_metres(self.metres)

    def _cell(self, axis: str, value: Column) -> Column:
        # A cube's diagonal is sqrt(3) times its side; shrink the side slightly to allow for floating-point error.
        cell_size = self._extent(axis) * 0.999 / (1 if axis == "t" else math.sqrt(3))
        return F.floor(value / cell_size)

    def _block(self, axis: str, value: Column) -> Column:
        return F.floor(self._cell(axis, value) / _CELLS_PER_BLOCK[axis])
