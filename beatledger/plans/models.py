"""Models fitted to the archive."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatledger.functions.times import utc_date
from beatledger.models.arrests import score_arrests
from beatledger.models.centres import find_median_centres
from beatledger.models.contagion import fit_contagion
from beatledger.models.districts import predict_districts
from beatledger.models.outbreaks import find_clusters
from beatledger.models.weekly import forecast_volumes, predict_alerts
from beatledger.models.zones import cluster_community_areas, cluster_service_zones
from beatledger.operators.codes import enrich
from beatledger.operators.records import filter_valid_dates, filter_valid_coordinates
from beatledger.plans import inputs

HOLDOUT_START = date(2024, 1, 1)
FIRST_HOLDOUT_WEEK = date(2024, 1, 4)


def arrest_model(
    spark: SparkSession, data_dir: str, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Train an arrest probability model on incidents before the holdout start, and score the holdout set."""
    return score_arrests(inputs.load_enriched_incidents(spark, data_dir), holdout_start)


def district_imputation(
    spark: SparkSession, data_dir: str, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Impute missing districts from coordinates, and predict on the holdout set for validation."""
    records = filter_valid_dates(
        filter_valid_coordinates(inputs.records(spark, data_dir))
    )
    is_training = F.col("district").isNotNull() & (
        utc_date("event_time") < holdout_start
    )
    predictions = predict_districts(
        records.filter(is_training), records.filter(~is_training)
    )
    return predictions.select("seq", "district", "predicted_district")


def weekly_volume_forecast(
    spark: SparkSession, data_dir: str, holdout_start: date = FIRST_HOLDOUT_WEEK
) -> DataFrame:
    """Forecast each district's incident count one week ahead, and return forecasts with actuals."""
    return forecast_volumes(inputs.incidents(spark, data_dir), holdout_start)


def alert_risk_model(
    spark: SparkSession, data_dir: str, holdout_start: date = FIRST_HOLDOUT_WEEK
) -> DataFrame:
    """Predict each district's alert probability for the next week, and return it with the actual outcome."""
    return predict_alerts(
        inputs.load_enriched_incidents(spark, data_dir), holdout_start
    )


def district_median_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each district's geometric median, the point that minimises the mean distance to its incidents."""
    return find_median_centres(
        filter_valid_coordinates(inputs.records(spark, data_dir))
    )


def service_zone_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster incident locations into twenty compact service zones."""
    return cluster_service_zones(
        filter_valid_coordinates(inputs.records(spark, data_dir))
    )


def area_mix_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the community areas into four groups by category distribution."""
    return cluster_community_areas(
        enrich(inputs.records(spark, data_dir), inputs.codes(spark, data_dir))
    )


def space_time_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect significant space-time clusters of index crimes, regardless of district boundaries."""
    return find_clusters(
        inputs.load_geolocated_incidents(spark, data_dir).filter("is_index")
    )


def contagion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each category's incidents into background events and those triggered by an earlier one nearby."""
    return fit_contagion(inputs.load_geolocated_incidents(spark, data_dir))
