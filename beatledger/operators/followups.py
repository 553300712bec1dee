"""Match incidents to follow-up incidents at the same address."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatledger.functions.geo import LOCATION_COLUMNS
from beatledger.functions.times import SECONDS_PER_HOUR, period_index, add_hours
from beatledger.operators.heavy_keys import salted_join


def find_followup_pairs(records: DataFrame, within_hours: int) -> DataFrame:
    """Pair each record with strictly later ones within ``within_hours`` that have the same address and a different ID.

    Only pairs with at least one ``is_new`` record are returned. Non-address columns appear twice, as ``first_*`` and
    ``next_*``. The self-join runs on distinct (address, event time) keys in the same or adjacent time buckets, so
    duplicates and tied timestamps add no comparisons and the cost scales with the output size.
    """
    location_times = records.groupBy(*LOCATION_COLUMNS, "event_time").agg(
        F.max("is_new").alias("is_new"),
        F.when(
            F.min("incident_id") == F.max("incident_id"), F.min("incident_id")
        ).alias("only_id"),
    )
    time_bucket = period_index("event_time", within_hours * SECONDS_PER_HOUR)
    first_time = F.col("first_event_time")
    next_time = F.col("next_event_time")
    allowed_next_flags = F.when(F.col("first_is_new"), F.lit([True, False])).otherwise(
        F.lit([True])
    )
    pairs = (
        _prefix_columns(
            location_times.withColumn(
                "period", F.explode(F.array(time_bucket, time_bucket + 1))
            ),
            "first",
        )
        .withColumn("next_is_new", F.explode(allowed_next_flags))
        .join(
            _prefix_columns(location_times.withColumn("period", time_bucket), "next"),
            [*LOCATION_COLUMNS, "period", "next_is_new"],
        )
        .filter(
            (next_time > first_time)
            & (next_time <= add_hours(first_time, within_hours))
        )
        .filter(_is_new_followup_pair("only_id"))
        .select(*LOCATION_COLUMNS, first_time, next_time)
    )
    for prefix in ("first", "next"):
        pairs = salted_join(
            _prefix_columns(records, prefix),
            pairs,
            [*LOCATION_COLUMNS, f"{prefix}_event_time"],
            [f"{prefix}_seq"],
        )
    return pairs.filter(_is_new_followup_pair("incident_id"))


def _is_new_followup_pair(id_column: str) -> Column:
    is_same_incident = F.coalesce(
        F.col(f"first_{id_column}") == F.col(f"next_{id_column}"), F.lit(False)
    )
    return ~is_same_incident & (F.col("first_is_new") | F.col("next_is_new"))


def _prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
    return df.toDF(
        *(
            name if name in (*LOCATION_COLUMNS, "period") else f"{prefix}_{name}"
            for name in df.columns
        )
    )
