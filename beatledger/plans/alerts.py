"""Alerts from the archive, and the reports that explain and tune them."""

from pyspark.sql import DataFrame, SparkSession

from beatledger.operators.alerts import (
    DEFAULT_ALERT_RULE,
    AlertRule,
    find_alerts,
    compute_index_shares,
    with_city_share,
)
from beatledger.operators.lateness import drop_late, find_late_records
from beatledger.plans import inputs
from beatledger.reports import alert_tuning, trends


def district_alerts(
    spark: SparkSession, data_dir: str, rule: AlertRule = DEFAULT_ALERT_RULE
) -> DataFrame:
    """Find the districts and windows whose index crime share exceeds the threshold (default: 60 percent in 7 days)."""
    return find_alerts(inputs.load_enriched_incidents(spark, data_dir), rule)


def alerts_within_grace(
    spark: SparkSession, data_dir: str, rule: AlertRule = DEFAULT_ALERT_RULE
) -> DataFrame:
    """Return the alerts a streaming run would have raised, excluding records that arrived after the grace period."""
    return find_alerts(
        drop_late(inputs.load_enriched_incidents(spark, data_dir), rule.days), rule
    )


def district_index_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each district's weekly share of index crimes alongside the citywide share."""
    return with_city_share(
        compute_index_shares(inputs.load_enriched_incidents(spark, data_dir))
    )


def late_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the late records that a one-day grace period would drop from their alert or rollup window."""
    return find_late_records(inputs.incidents(spark, data_dir))


def alert_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts that each of several window lengths and thresholds would have raised."""
    return alert_tuning.sweep_alert_parameters(
        inputs.load_enriched_incidents(spark, data_dir)
    )


def grace_period_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dropped records and incorrect alerts for each of several grace periods."""
    return alert_tuning.sweep_grace_periods(
        inputs.load_enriched_incidents(spark, data_dir)
    )


def early_alert_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when and how often each window would have alerted early, and whether its final share confirmed it."""
    return alert_tuning.compare_early_and_final_alerts(
        inputs.load_enriched_incidents(spark, data_dir)
    )


def alert_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each district's consecutive alerts into streaks, to distinguish sustained alerts from isolated ones."""
    return alert_tuning.find_alert_streaks(
        inputs.load_enriched_incidents(spark, data_dir)
    )


def alert_leading_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each alert's top three categories by index crime count, alongside their baseline share."""
    return alert_tuning.rank_alert_categories(
        inputs.load_enriched_incidents(spark, data_dir)
    )


def baseline_share_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the weeks in which a district's share of index crimes is far above its trailing twelve-week baseline."""
    return alert_tuning.detect_baseline_alerts(
        inputs.load_enriched_incidents(spark, data_dir)
    )


def weekly_volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the weeks in which a district's incident count is far above its trailing twelve-week baseline."""
    return trends.detect_volume_spikes(inputs.incidents(spark, data_dir))
