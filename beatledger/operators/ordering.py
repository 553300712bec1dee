"""Skew-tolerant window functions: running totals, running maxima and lag/lead within ordered groups.

A plain window sends a whole group to one task. Here a hot group is split into slices by ranges of its order column.
Each slice is windowed independently, then combined with a carry-over value computed from one summary row per slice.
The results are exact.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from beatledger.operators.execution import limit_sketch_partitions, materialize
from beatledger.operators.heavy_keys import heavy_keys, key_hash, get_slice_count

_SLICE = "_slice"
_UNSLICED = -1


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function decomposed so that it can be computed per slice and then merged."""

    in_slice: Callable[[WindowSpec], Column]
    summary: Callable[[str], Column]
    carried: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> SlicedWindowFunction:
    """Sum a non-null value over the group's rows up to and including the current row."""
    return SlicedWindowFunction(
        in_slice=lambda window: F.sum(value).over(cumulative_frame(window)),
        summary=lambda order: F.sum(value),
        carried=lambda summary, window: F.sum(summary).over(preceding_frame(window)),
        combine=lambda local, carry: local + F.coalesce(carry, F.lit(0)),
    )


def running_count(flag_column: str | None = None) -> SlicedWindowFunction:
    """Count the group's rows up to and including the current row, optionally only where ``flag_column`` is true."""
    return running_sum(
        F.lit(1) if flag_column is None else F.when(F.col(flag_column), 1).otherwise(0)
    )


def max_before(value: Column | str) -> SlicedWindowFunction:
    """Return the maximum value over the group's preceding rows."""
    return SlicedWindowFunction(
        in_slice=lambda window: F.max(value).over(preceding_frame(window)),
        summary=lambda order: F.max(value),
        carried=lambda summary, window: F.max(summary).over(preceding_frame(window)),
        combine=F.greatest,
    )


def first_value(value: Column | str) -> SlicedWindowFunction:
    """Return the value from the group's first row. The value must be non-null."""
    return SlicedWindowFunction(
        in_slice=lambda window: F.first(value).over(cumulative_frame(window)),
        summary=lambda order: F.min_by(value, order),
        carried=lambda summary, window: F.first(summary).over(preceding_frame(window)),
        combine=lambda local, carry: F.coalesce(carry, local),
    )


def previous_row(*columns: str) -> SlicedWindowFunction:
    """Return the given columns of the previous row as a struct, or null for a group's first row."""
    return _adjacent_row(F.struct(*columns), F.lag, F.max_by)


def next_row(*columns: str) -> SlicedWindowFunction:
    """Return the given columns of the next row as a struct, or null for a group's last row."""
    return _adjacent_row(F.struct(*columns), F.lead, F.min_by)


def _adjacent_row(
    row: Column, shift: Callable[..., Column], boundary_agg: Callable[..., Column]
) -> SlicedWindowFunction:
    return SlicedWindowFunction(
        in_slice=lambda window: shift(row).over(window),
        summary=lambda order: boundary_agg(row, order),
        carried=lambda summary, window: shift(summary).over(window),
        combine=F.coalesce,
    )


class OrderedGroups:
    """Rows grouped by non-null keys and ordered by a numeric column that is unique within each group.

    The constructor makes a single pass over the data with two bounded sketches, to find the hot keys and the slice
    boundaries. The boundaries only affect task balance, never the results.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], order: str):
        num_slices = get_slice_count(df.sparkSession)
        quantiles = [i / num_slices for i in range(1, num_slices)]
        hot_keys, boundaries = (
            limit_sketch_partitions(df)
            .agg(
                heavy_keys(keys, 1 / num_slices),
                F.percentile_approx(
                    F.col(order).cast("double"), quantiles, 4 * num_slices
                ),
            )
            .first()
        )
        self._keys = list(keys)
        self._order = order
        self._hot_hashes = list(hot_keys)
        self._cuts = sorted(set(boundaries or []))

    def scan(
        self,
        df: DataFrame,
        within: Sequence[str] = (),
        **measures: SlicedWindowFunction,
    ) -> DataFrame:
        """Add one window column per measure. ``within`` lists additional partition columns.

        ``df`` may be the result of an earlier scan, filtered or with added columns; its partitioning is then reused.
        """
        group_keys = [*self._keys, *within]
        if not self._hot_hashes:
            return self._scan_each(df, group_keys, measures)

        sliced = df if _SLICE in df.columns else self._sliced(df)
        carry_cols = {name: f"_carried_{name}" for name in measures}
        window = Window.partitionBy(*group_keys).orderBy(_SLICE)
        carry_values = (
            sliced.filter(F.col(_SLICE) != _UNSLICED)
            .groupBy(*group_keys, _SLICE)
            .agg(
                *(
                    measure.summary(self._order).alias(name)
                    for name, measure in measures.items()
                )
            )
            .select(
                *group_keys,
                _SLICE,
                *(
                    measure.carried(F.col(name), window).alias(carry_cols[name])
                    for name, measure in measures.items()
                ),
            )
        )
        return (
            self._scan_each(sliced, [*group_keys, _SLICE], measures)
            .join(carry_values, [*group_keys, _SLICE], "left")
            .withColumns(
                {
                    name: measures[name].combine(F.col(name), F.col(carry))
                    for name, carry in carry_cols.items()
                }
            )
            .drop(*carry_cols.values())
        )

    def _scan_each(
        self,
        df: DataFrame,
        partition_cols: list[str],
        measures: dict[str, SlicedWindowFunction],
    ) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(self._order)
        return df.withColumns(
            {name: measure.in_slice(window) for name, measure in measures.items()}
        )

    def _sliced(self, df: DataFrame) -> DataFrame:
        bucketizer = Bucketizer(
            splits=[-math.inf, *self._cuts, math.inf],
            inputCol=self._order,
            outputCol=_SLICE,
        )
        is_hot = key_hash(self._keys).isin(self._hot_hashes)
        return bucketizer.transform(df).withColumn(
            _SLICE, F.when(is_hot, F.col(_SLICE).cast("int")).otherwise(_UNSLICED)
        )


def with_preceding_sum(
    df: DataFrame, output_col: str, value: Column, order: str
) -> DataFrame:
    """Add the sum of ``value`` over all preceding rows (an exclusive prefix sum), without a single-partition window."""
    partitioned = materialize(
        df.repartitionByRange(order).withColumn("_range", F.spark_partition_id())
    )
    # Collects only one row per partition.
    totals = dict(partitioned.groupBy("_range").agg(F.sum(value)).collect())
    offsets = accumulate(
        (totals.get(partition_id, 0) for partition_id in range(max(totals, default=0))),
        initial=0,
    )
    local_sum = F.sum(value).over(
        preceding_frame(Window.partitionBy("_range").orderBy(order))
    )
    return partitioned.withColumn(
        output_col, F.lit(list(offsets))[F.col("_range")] + F.zeroifnull(local_sum)
    ).drop("_range")
