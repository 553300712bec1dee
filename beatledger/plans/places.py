"""Spatial analyses: hotspots, repeat addresses and incident series."""

from pyspark.sql import DataFrame, SparkSession

from beatledger.operators.codes import enrich
from beatledger.operators.records import (
    get_latest_geolocated,
    filter_valid_dates,
    filter_valid_coordinates,
)
from beatledger.plans import inputs
from beatledger.reports import hotspots, repeats


def grid_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a hotspot score for each grid cell from the incident counts of the cell and its neighbours."""
    return hotspots.score_cells(
        enrich(
            filter_valid_coordinates(inputs.records(spark, data_dir)),
            inputs.codes(spark, data_dir),
        )
    )


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge adjacent high-density cells into connected regions of any shape."""
    return hotspots.find_hotspot_regions(
        filter_valid_coordinates(inputs.records(spark, data_dir))
    )


def hotspot_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each month's incidents that fell in the previous month's top 5% of cells by count."""
    return hotspots.compute_hit_rates(
        filter_valid_dates(filter_valid_coordinates(inputs.records(spark, data_dir)))
    )


def repeat_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List addresses with multiple incidents, and how often the next incident occurred within 30 days."""
    incidents = get_latest_geolocated(inputs.records(spark, data_dir), "domestic")
    return repeats.repeat_addresses(
        incidents, records=filter_valid_coordinates(inputs.records(spark, data_dir))
    )


def frequent_locations_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the addresses that each account for at least 0.1% of all incidents."""
    return repeats.find_frequent_addresses(
        filter_valid_coordinates(inputs.records(spark, data_dir))
    )


def category_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which categories co-occur at the same address in the same week more often than expected by chance."""
    return repeats.category_pairs(inputs.load_geolocated_incidents(spark, data_dir))


def near_repeat_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of incidents that follow another of the same category within 200 metres and seven days."""
    return repeats.near_repeat_rates(inputs.load_geolocated_incidents(spark, data_dir))


def incident_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link incidents into series when they share an offence code and occur within 200 metres and one day."""
    return repeats.find_incident_series(
        get_latest_geolocated(inputs.records(spark, data_dir), "seq", "iucr")
    )
