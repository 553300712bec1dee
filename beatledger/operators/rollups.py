"""Counts per period, offence category and district.

The standard period is an epoch-aligned window of 30 days, labelled with the month of its first record to arrive. The
label is not unique: February records may be counted under January, and two windows may share a label. Calendar-month
rollups are also available. All functions take countable, enriched incidents.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatledger.functions.measures import ROLLUP_COUNTS, build_rollup_aggregates
from beatledger.functions.times import format_month, utc_month, window_start, year_month
from beatledger.operators.ordering import OrderedGroups, first_value, running_count

ROLLUP_DAYS = 30
GROUP_COLUMNS = ("primary_description", "district")
ROLLUP_KEY = ("window_start", *GROUP_COLUMNS)
MONTH_KEY = ("year_month", *GROUP_COLUMNS)


def rollup_id() -> Column:
    """Build the key used for a rollup's messages and its serving row."""
    return F.concat_ws("_", *MONTH_KEY)


def with_rollup_window(incidents: DataFrame) -> DataFrame:
    return incidents.withColumn("window_start", window_start("event_time", ROLLUP_DAYS))


def with_labels(groups: DataFrame) -> DataFrame:
    """Add ``year_month`` and ``id`` from ``first_time``, the event time of the group's first record to arrive."""
    return groups.withColumn("year_month", year_month("first_time")).withColumn(
        "id", rollup_id()
    )


def aggregate_by_window(
    incidents: DataFrame, arrival: Column | str = "seq"
) -> DataFrame:
    """Count incidents per 30-day window, category and district. The first record by ``arrival`` sets the label."""
    groups = with_rollup_window(incidents).groupBy(*ROLLUP_KEY)
    counts = groups.agg(
        F.min_by("event_time", arrival).alias("first_time"), *build_rollup_aggregates()
    )
    return with_labels(counts).select(*ROLLUP_KEY, "id", "year_month", *ROLLUP_COUNTS)


def aggregate_by_month(incidents: DataFrame) -> DataFrame:
    """Count incidents per UTC calendar month, category and district."""
    return (
        incidents.groupBy(utc_month("event_time").alias("month"), *GROUP_COLUMNS)
        .agg(*build_rollup_aggregates())
        .withColumn("year_month", format_month(F.col("month")))
        .select(*MONTH_KEY, rollup_id().alias("id"), *ROLLUP_COUNTS)
    )


def compute_running_rollup(incidents: DataFrame) -> DataFrame:
    """Compute each group's running counts in arrival order, with one row per incident."""
    windowed = with_rollup_window(incidents)
    updates = OrderedGroups(windowed, ROLLUP_KEY, "seq").scan(
        windowed,
        first_time=first_value("event_time"),
        total_crimes=running_count(),
        arrest_count=running_count("arrest"),
        domestic_count=running_count("domestic"),
        fbi_index_count=running_count("is_index"),
    )
    return with_labels(updates).select("seq", "window_start", "id", *ROLLUP_COUNTS)


def find_key_collisions(rollups: DataFrame) -> DataFrame:
    """Find serving keys shared by several ``aggregate_by_window`` windows, and the counts the latest one overwrites."""
    latest_total = F.max_by("total_crimes", "window_start")
    return (
        rollups.groupBy(*MONTH_KEY)
        .agg(
            F.count("*").alias("window_count"),
            F.max("window_start").alias("kept_window_start"),
            latest_total.alias("kept_crimes"),
            (F.sum("total_crimes") - latest_total).alias("hidden_crimes"),
        )
        .filter(F.col("window_count") > 1)
    )
