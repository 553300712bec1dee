"""Count and percentage expressions shared by rollups, alerts and reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ROLLUP_COUNTS = ("total_crimes", "arrest_count", "domestic_count", "fbi_index_count")
ROLLUP_COUNTS_SCHEMA = ", ".join(f"{name} bigint" for name in ROLLUP_COUNTS)


def total_crimes() -> Column:
    return F.count("*").alias("total_crimes")


def build_rollup_aggregates() -> list[Column]:
    """Count all incidents, arrests, domestic incidents and index crimes. A null flag counts as false."""
    return [
        total_crimes(),
        F.count_if("arrest").alias("arrest_count"),
        F.count_if("domestic").alias("domestic_count"),
        F.count_if("is_index").alias("fbi_index_count"),
    ]


def build_share_aggregates() -> list[Column]:
    """Return the numerator and denominator of the index-crime share. The total includes unknown codes."""
    return [F.count_if("is_index").alias("fbi_index_crimes"), total_crimes()]


def sum_columns(*column_names: str) -> list[Column]:
    """Sum partial counts, preserving their column names."""
    return [F.sum(name).alias(name) for name in column_names]


def percentage(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``(numerator / denominator) * 100`` as a double, or null if the denominator is zero.

    The alert rule depends on this order of operations: 11 of 20 gives 55.00000000000001, exceeding a threshold of 55.
    """
    return F.try_divide(numerator, denominator) * 100
