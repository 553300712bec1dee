"""Neighbourhood operations on a grid, without shuffling a copy of each row to every neighbour.

The grid is partitioned into *tiles*, each of which also receives the rows in a narrow margin (halo) around it. Most
rows are therefore shuffled once, and a task finds neighbours by searching its sorted tiles. A tile has a fixed number
of grid points; with a bounded number of rows per point, its size is bounded regardless of the input size.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatledger.session import parallelism

# Tiles are sent to Python in bundles of about this many rows, to avoid one UDF call per small tile.
_ROWS_PER_BUNDLE = 100_000


@dataclass(frozen=True)
class TileAxis:
    """An integer column split into tiles of ``size``, with margins of ``before`` and ``after`` grid points."""

    column: str
    size: int
    before: int
    after: int

    @property
    def width(self) -> int:
        # The padding stops a lookup beyond the margin from wrapping into the next grid row or tile.
        return self.before + self.size + self.after + max(self.before, self.after)


@dataclass(frozen=True)
class Tiling:
    """A partitioning into tiles along ``axes``, applied separately to each value of the ``kind`` column."""

    kind: str
    axes: Sequence[TileAxis]

    def step[Number: (int, Column)](self, *offsets: Number) -> Number:
        """Convert per-axis offsets to a linear offset in ``place``. No offset may exceed its axis's wider margin."""
        linear_offset = 0
        for axis, offset in zip(self.axes, offsets, strict=True):
            linear_offset = linear_offset * axis.width + offset
        return linear_offset

    def apply(
        self,
        df: DataFrame,
        row_count: int,
        columns: Sequence[str],
        func: Callable[[pd.DataFrame], pd.DataFrame],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to bundles of whole tiles. ``row_count`` only determines the number of bundles.

        A bundle has the given columns and is sorted by ``place``, a linear index of the tile and the grid point in it.
        ``is_home`` is false for rows replicated into a margin, and ``is_shared`` flags rows that are in several tiles.
        """
        tile_key = ["tile_kind"]
        offsets = []
        is_home = F.lit(True)
        is_shared = F.lit(False)
        # Cast to binary, because pandas would compare strings only up to their first NUL.
        df = df.withColumn(tile_key[0], F.col(self.kind).cast("string").cast("binary"))
        for axis in self.axes:
            value = F.col(axis.column)
            tile_col = f"tile_{axis.column}"
            first = F.floor((value - axis.after) / axis.size)
            last = F.floor((value + axis.before) / axis.size)
            df = df.withColumn(tile_col, F.explode(F.sequence(first, last)))
            offset = value - F.col(tile_col) * axis.size
            tile_key.append(tile_col)
            offsets.append(offset + axis.before)
            is_home &= offset.between(0, axis.size - 1)
            is_shared |= first != last
        tile_stride = math.prod(axis.width for axis in self.axes)

        def process_bundle(bundle: pd.DataFrame) -> pd.DataFrame:
            grid_index = (
                bundle["place"]
                + bundle.groupby(tile_key, dropna=False).ngroup() * tile_stride
            )
            return func(
                bundle.drop(columns=tile_key)
                .assign(place=grid_index)
                .sort_values("place", ignore_index=True)
            )

        num_bundles = max(
            parallelism(df.sparkSession), math.ceil(row_count / _ROWS_PER_BUNDLE)
        )
        metadata_cols = {
            "place": self.step(*offsets),
            "is_home": is_home,
            "is_shared": is_shared,
        }
        return (
            df.withColumns(metadata_cols)
            .select(
                F.pmod(F.xxhash64(*tile_key), F.lit(num_bundles)).alias("bundle"),
                *tile_key,
                *metadata_cols,
                *columns,
            )
            .groupBy("bundle")
            .applyInPandas(process_bundle, schema)
        )
