"""What the offence-code list does to the figures: revisions of it, and codes that it lacks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatledger.functions.measures import total_crimes
from beatledger.functions.text import ascii_upper, trim, zero_pad
from beatledger.operators.alerts import (
    SHARE_KEY,
    DEFAULT_ALERT_RULE,
    AlertRule,
    with_alert_window,
)
from beatledger.operators.codes import CODE_WIDTH
from beatledger.operators.execution import broadcast_if_small


def diff_code_editions(
    old_codes: DataFrame, new_codes: DataFrame, records: DataFrame
) -> DataFrame:
    """List the codes added, dropped or changed (category or index flag) in a new edition, with their record counts."""
    old_category = F.col("old_category")
    new_category = F.col("new_category")
    change_kind = (
        F.when(old_category.isNull(), "added")
        .when(new_category.isNull(), "dropped")
        .when(
            (old_category != new_category)
            | (F.col("old_is_index") != F.col("new_is_index")),
            "changed",
        )
    )
    return (
        _join_code_editions(old_codes, new_codes)
        .filter(change_kind.isNotNull())
        .join(records.groupBy("iucr").count(), "iucr", "left")
        .select(
            "iucr",
            change_kind.alias("change_kind"),
            "old_category",
            "new_category",
            "old_is_index",
            "new_is_index",
            F.zeroifnull("count").alias("incident_count"),
        )
    )


def compare_alerts_by_edition(
    incidents: DataFrame,
    old_codes: DataFrame,
    new_codes: DataFrame,
    rule: AlertRule = DEFAULT_ALERT_RULE,
) -> DataFrame:
    """Compute index-crime counts and alerts per window under both code lists, in one pass over countable incidents."""
    index_flags = _join_code_editions(old_codes, new_codes).select(
        "iucr", "old_is_index", "new_is_index"
    )
    return (
        with_alert_window(incidents, rule.days)
        .join(broadcast_if_small(index_flags), "iucr", "left")
        .groupBy(*SHARE_KEY)
        .agg(
            total_crimes(),
            F.count_if("old_is_index").alias("old_index_crimes"),
            F.count_if("new_is_index").alias("new_index_crimes"),
        )
        .withColumns(
            {
                "old_is_alert": rule.fires("old_index_crimes"),
                "new_is_alert": rule.fires("new_index_crimes"),
            }
        )
    )


def find_restated_alerts(
    incidents: DataFrame,
    old_codes: DataFrame,
    new_codes: DataFrame,
    rule: AlertRule = DEFAULT_ALERT_RULE,
) -> DataFrame:
    """List the alerts that are added or removed when history is restated under a new code list."""
    return (
        compare_alerts_by_edition(incidents, old_codes, new_codes, rule)
        .filter(F.col("old_is_alert") != F.col("new_is_alert"))
        .withColumn(
            "change_kind",
            F.when(F.col("new_is_alert"), "appears").otherwise("vanishes"),
        )
        .drop("old_is_alert", "new_is_alert")
    )


def find_unknown_codes(records: DataFrame, codes: DataFrame) -> DataFrame:
    """List unmatched codes, with any known code they would match after trimming, upper-casing and zero-padding."""
    repair_candidates = codes.select(
        F.col("iucr").alias("repaired_iucr"), "primary_description", "is_index"
    )
    normalised_code = zero_pad(ascii_upper(trim(F.col("iucr"))), CODE_WIDTH)
    return (
        records.filter(F.col("iucr").isNotNull())
        .groupBy("iucr")
        .agg(
            F.count("*").alias("incident_count"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .join(codes, "iucr", "left_anti")
        .join(repair_candidates, normalised_code == F.col("repaired_iucr"), "left")
    )


def _join_code_editions(old_codes: DataFrame, new_codes: DataFrame) -> DataFrame:
    old, new = (
        codes.select("iucr", "primary_description", "is_index").toDF(
            "iucr", f"{prefix}_category", f"{prefix}_is_index"
        )
        for prefix, codes in (("old", old_codes), ("new", new_codes))
    )
    return old.join(new, "iucr", "full")
