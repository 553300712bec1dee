"""Data quality checks for the feeds and the code lookup table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatledger.operators.alerts import SHARE_KEY
from beatledger.operators.history import count_resends_and_corrections
from beatledger.operators.messages import decode_well_formed_records
from beatledger.plans import inputs
from beatledger.reports import code_changes, quality
from beatledger.sources.tables import read_table


def field_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each field's null, blank and invalid values per month of receipt, to detect source data drift."""
    return quality.profile_fields(inputs.records(spark, data_dir))


def district_spelling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find districts with multiple spelling variants, each of which is counted and alerted on separately."""
    return quality.find_district_spelling_variants(inputs.records(spark, data_dir))


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the exports with the topic by ID to find missing, extra, duplicate and conflicting records."""
    received = decode_well_formed_records(
        read_table(spark, data_dir, "incident_messages")
    )
    return quality.reconcile_feeds(inputs.exports(spark, data_dir).accepted(), received)


def duplicate_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much resends and corrections inflate each district's monthly count."""
    return count_resends_and_corrections(inputs.records(spark, data_dir))


def reporting_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate reporting delay quantiles per district, to help tune the grace period."""
    return quality.estimate_delay_quantiles(inputs.incidents(spark, data_dir))


def reporting_lag_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nowcast the counts for the last two weeks, adjusting for records that have not yet arrived."""
    return quality.nowcast(inputs.incidents(spark, data_dir))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a stratified sample of twenty weighted records per district and category for a manual coding audit."""
    return quality.stratified_sample(inputs.load_enriched_incidents(spark, data_dir))


def unknown_code_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the codes that map to UNKNOWN, with the known code each would match after a simple repair."""
    return code_changes.find_unknown_codes(
        inputs.records(spark, data_dir), inputs.codes(spark, data_dir)
    )


def code_edition_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the changes in the revised code file and the number of archived records each one affects."""
    editions = inputs.codes(spark, data_dir), inputs.load_revised_codes(spark, data_dir)
    return code_changes.diff_code_editions(*editions, inputs.records(spark, data_dir))


def alert_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the historical alerts that are added or removed when recomputed with the revised code file."""
    editions = inputs.codes(spark, data_dir), inputs.load_revised_codes(spark, data_dir)
    return code_changes.find_restated_alerts(
        inputs.incidents(spark, data_dir), *editions
    )


def comma_split_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show where index counts and alerts differ if the code file is split on every comma, ignoring CSV quoting."""
    legacy_codes = inputs.load_revised_codes(spark, data_dir, honour_quotes=False)
    quote_aware_codes = inputs.load_revised_codes(spark, data_dir)
    comparison = code_changes.compare_alerts_by_edition(
        inputs.incidents(spark, data_dir), legacy_codes, quote_aware_codes
    )
    return comparison.filter(
        F.col("old_index_crimes") != F.col("new_index_crimes")
    ).select(
        *SHARE_KEY,
        "total_crimes",
        F.col("new_index_crimes").alias("index_crimes"),
        F.col("old_index_crimes").alias("legacy_index_crimes"),
        F.col("new_is_alert").alias("is_alert"),
        F.col("old_is_alert").alias("legacy_is_alert"),
    )
