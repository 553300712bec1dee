"""Version history, resends and corrections for records that share an incident ID."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatledger.functions.measures import percentage, sum_columns
from beatledger.functions.times import format_month, utc_month
from beatledger.operators.ordering import (
    OrderedGroups,
    next_row,
    previous_row,
    running_count,
)
from beatledger.operators.records import (
    filter_countable,
    filter_non_blank_ids,
    fill_null_flags,
)
from beatledger.schemas import CONTENT_COLUMNS, RECORD_COLUMNS


def build_version_history(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per incident version, with ``version_no`` and its validity period.

    A record starts a new version if it differs from the previous record with the same ID. Consecutive duplicates are
    dropped, but reverting to earlier values creates a version.
    """
    cleaned_records = fill_null_flags(filter_non_blank_ids(records))
    incident_groups = OrderedGroups(cleaned_records, ["incident_id"], "seq")
    with_previous = incident_groups.scan(
        cleaned_records, before=previous_row(*CONTENT_COLUMNS)
    )
    versions = with_previous.filter(
        ~F.struct(*CONTENT_COLUMNS).eqNullSafe(F.col("before"))
    )
    return incident_groups.scan(
        versions, version_no=running_count(), after=next_row("received_at")
    ).select(
        "incident_id",
        F.col("version_no").cast("int"),
        "seq",
        *CONTENT_COLUMNS,
        F.col("received_at").alias("valid_from"),
        F.col("after.received_at").alias("valid_to"),
    )


def count_resends_and_corrections(records: DataFrame) -> DataFrame:
    """Count originals, resends and corrections among the countable records, by month and district.

    Exact duplicates beyond the first are resends. Of an ID's distinct records, the earliest is the original and the
    rest are corrections. Both counts use aggregations, so hot IDs are partially aggregated before the shuffle.
    """
    dedup_columns = [
        "event_time" if name == "date_text" else name for name in RECORD_COLUMNS
    ]
    cleaned_records = fill_null_flags(
        filter_countable(filter_non_blank_ids(records))
    ).withColumn("month", utc_month("event_time"))
    record_counts = cleaned_records.groupBy("month", *dedup_columns).agg(
        F.count("*").alias("record_count"), (F.count("*") - 1).alias("resends")
    )
    originals = cleaned_records.groupBy("incident_id").agg(
        F.min_by(F.struct("month", "district"), "seq").alias("at")
    )
    surplus_count = F.col("record_count") - F.col("originals")
    return (
        record_counts.unionByName(
            originals.select("at.*", F.lit(1).alias("originals")),
            allowMissingColumns=True,
        )
        .groupBy("month", "district")
        .agg(
            *sum_columns("record_count", "resends"),
            F.count("originals").alias("originals"),
        )
        .select(
            format_month(F.col("month")).alias("year_month"),
            "district",
            "record_count",
            "originals",
            "resends",
            (surplus_count - F.col("resends")).alias("corrections"),
            percentage(surplus_count, "record_count").alias("surplus_percentage"),
        )
    )
