"""Aggregations of the archive by period, category, district and area."""

from pyspark.sql import DataFrame, SparkSession

from beatledger.jobs.distinct_counts import IncidentSketches
from beatledger.jobs.incremental_rollup import IncrementalRollup
from beatledger.operators.codes import enrich
from beatledger.operators.lateness import drop_late
from beatledger.operators.rollups import (
    ROLLUP_DAYS,
    find_key_collisions,
    aggregate_by_month,
    compute_running_rollup,
    aggregate_by_window,
)
from beatledger.plans import inputs
from beatledger.reports import breakdowns, trends
from beatledger.session import new_work_folder
from beatledger.sinks.append_table import Batch


def category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents, arrests, domestic and index crimes per 30-day window, category and district."""
    return aggregate_by_window(inputs.load_enriched_incidents(spark, data_dir)).drop(
        "id"
    )


def rollup_within_grace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 30-day counts as a streaming run would, dropping records that arrived after the grace period."""
    return aggregate_by_window(
        drop_late(inputs.load_enriched_incidents(spark, data_dir), ROLLUP_DAYS)
    )


def calendar_month_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents, arrests, domestic and index crimes per calendar month, category and district."""
    return aggregate_by_month(inputs.load_enriched_incidents(spark, data_dir))


def rollup_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running 30-day counts after each record, in arrival order."""
    return compute_running_rollup(inputs.load_enriched_incidents(spark, data_dir))


def rollup_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the serving keys that collide across 30-day windows, and the number of incidents lost to overwrites."""
    return find_key_collisions(
        aggregate_by_window(inputs.load_enriched_incidents(spark, data_dir))
    )


def rollup_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a rollup table incrementally, with one load per year of receipt, and return the table."""
    table = IncrementalRollup(spark, new_work_folder(spark, "incremental-rollup"))
    table.add_yearly_loads(inputs.load_enriched_incidents(spark, data_dir))
    return table.read()


def distinct_incidents_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store ID sketches per month and district, and use them to estimate distinct incidents at every rollup level."""
    sketches = IncidentSketches(spark, new_work_folder(spark, "incident-sketches"))
    sketches.add(inputs.incidents(spark, data_dir), Batch("archive"))
    return sketches.estimates()


def incident_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four rollup counts by year, category and district, with all subtotals and the grand total."""
    return breakdowns.compute_subtotals(inputs.load_enriched_incidents(spark, data_dir))


def top_offences_per_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the five most frequent offences per district and year, with their arrest rates."""
    return breakdowns.rank_top_offences(
        inputs.incidents(spark, data_dir), inputs.codes(spark, data_dir)
    )


def area_category_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute location quotients, which measure each category's over- or under-representation per community area."""
    return breakdowns.compute_location_quotients(
        enrich(inputs.records(spark, data_dir), inputs.codes(spark, data_dir))
    )


def adjusted_arrest_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each district's arrests per year with those expected for its mix of offences."""
    return breakdowns.compute_standardised_arrests(inputs.incidents(spark, data_dir))


def year_over_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly counts per category and district with the same month of the previous year."""
    return trends.compare_year_over_year(
        inputs.load_enriched_incidents(spark, data_dir)
    )


def daily_district_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily counts per district, with 7- and 28-day moving averages and year-to-date totals."""
    return trends.build_daily_series(inputs.incidents(spark, data_dir))


def hour_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's incident distribution by hour of the week, for shift planning."""
    return trends.compute_hour_of_week_profile(
        inputs.load_enriched_incidents(spark, data_dir)
    )
