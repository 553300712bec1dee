"""Data quality reports for the feeds: missing values, inconsistent spellings, undelivered records and delays."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatledger.functions.geo import COORDINATE_LIMITS, is_valid_coordinate
from beatledger.functions.text import ascii_lower, is_blank, trim
from beatledger.functions.times import (
    MICROS_PER_SECOND,
    micros_between,
    format_month,
    utc_date,
    utc_month,
)
from beatledger.operators.execution import (
    limit_sketch_partitions,
    materialize,
    global_aggregate,
)
from beatledger.operators.exports import line_order
from beatledger.operators.records import filter_non_blank_ids, with_event_time
from beatledger.schemas import RECORD_FIELDS, RecordField

RECONCILED_COLUMNS = ("date_text", "iucr", "district", "arrest", "domestic")


def profile_fields(records: DataFrame) -> DataFrame:
    """Count each field's null, blank and invalid values per month of receipt, in one pass."""
    return (
        with_event_time(records)
        .groupBy(utc_month("received_at").alias("month"))
        .agg(F.array(*map(_field_metrics, RECORD_FIELDS)).alias("fields"))
        .select(
            format_month(F.col("month")).alias("received_month"), F.inline("fields")
        )
    )


def _field_metrics(field: RecordField) -> Column:
    value = F.col(field.column)
    zero = F.lit(0).cast("bigint")
    blank_count = zero
    invalid_count = zero
    max_length = F.lit(None).cast("int")
    if field.sql_type == "string":
        blank_count = F.count_if(value.isNotNull() & is_blank(value))
        max_length = F.max(F.length(value))
    if field.column == "date_text":
        invalid_count = F.count_if(F.col("event_time").isNull() & ~is_blank(value))
    if field.column in COORDINATE_LIMITS:
        invalid_count = F.count_if(~is_valid_coordinate(field.column))
    return F.struct(
        F.lit(field.column).alias("field_name"),
        F.count("*").alias("record_count"),
        F.count_if(value.isNull()).alias("null_count"),
        blank_count.alias("blank_count"),
        invalid_count.alias("invalid_count"),
        max_length.alias("max_length"),
    )


def find_district_spelling_variants(records: DataFrame) -> DataFrame:
    """List the districts whose counts are split across multiple spellings, such as ``7``, ``07`` and ``7.0``."""
    canonical = F.regexp_replace(
        ascii_lower(trim(F.col("district"))), r"\A(?:0(?=\d))*+(\d++)(?:\.0++)?\z", "$1"
    )
    by_canonical = Window.partitionBy("canonical")
    return (
        records.filter(F.col("district").isNotNull())
        .groupBy("district")
        .agg(F.count("*").alias("record_count"))
        .select("district", canonical.alias("canonical"), "record_count")
        .withColumns(
            {
                "share": F.col("record_count")
                / F.sum("record_count").over(by_canonical),
                "main_spelling": F.first("district").over(
                    by_canonical.orderBy(F.desc("record_count"), "district")
                ),
            }
        )
        .filter(F.col("share") < 1)
    )


def reconcile_feeds(csv_records: DataFrame, topic_records: DataFrame) -> DataFrame:
    """Compare accepted CSV records with well-formed topic records by ID, and list the mismatches."""

    def aggregate_by_incident(
        records: DataFrame, source: str, order_by: Column | str
    ) -> DataFrame:
        latest = F.max_by(F.struct(*RECONCILED_COLUMNS), order_by).alias(
            f"last_{source}"
        )
        return (
            filter_non_blank_ids(records)
            .groupBy("incident_id")
            .agg(F.count("*").alias(f"{source}_count"), latest)
        )

    line_count = F.zeroifnull("line_count")
    message_count = F.zeroifnull("message_count")
    finding = (
        F.when(message_count == 0, "not_in_topic")
        .when(line_count == 0, "not_in_files")
        .when(F.col("last_line") != F.col("last_message"), "content_differs")
        .when(line_count != message_count, "count_differs")
    )
    return (
        aggregate_by_incident(csv_records, "line", line_order())
        .join(
            aggregate_by_incident(topic_records, "message", "seq"),
            "incident_id",
            "full",
        )
        .select(
            "incident_id",
            line_count.alias("line_count"),
            message_count.alias("message_count"),
            finding.alias("finding"),
        )
        .filter(F.col("finding").isNotNull())
    )


def estimate_delay_quantiles(
    incidents: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate arrival delay quantiles in seconds with bounded sketches, per district and overall (null district)."""
    delay_seconds = micros_between("event_time", "received_at") / MICROS_PER_SECOND
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = F.percentile_approx(
        "delay", list(quantiles.values()), int(1 / rank_error)
    )
    return (
        limit_sketch_partitions(
            incidents.select("district", delay_seconds.alias("delay"))
        )
        .rollup("district")
        .agg(
            F.count("*").alias("record_count"),
            F.max("delay").alias("max_delay"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def nowcast(
    incidents: DataFrame, lookback_days: int = 14, maturity_days: int = 120
) -> DataFrame:
    """Estimate each district's final daily counts for the last ``lookback_days`` from historical completeness by lag.

    The latest receipt date is the as-of date, and its arrivals are excluded because it is a partial day. Completeness
    is estimated from event dates that are at least ``maturity_days`` old.
    """
    arrival_counts = materialize(
        incidents.groupBy(
            "district",
            utc_date("event_time").alias("event_day"),
            utc_date("received_at").alias("received_day"),
        ).agg(F.count("*").alias("records"))
    )
    as_of_date = global_aggregate(arrival_counts, F.max("received_day"))
    observed = arrival_counts.filter(F.col("received_day") < as_of_date).withColumn(
        "lag_days", F.datediff(as_of_date, "event_day")
    )

    delay_days = F.datediff("received_day", "event_day")
    cumulative_counts = [
        F.sum(F.when(delay_days < lag, F.col("records")).otherwise(0))
        for lag in range(1, lookback_days + 1)
    ]
    completeness = global_aggregate(
        observed.filter(F.col("lag_days") >= maturity_days),
        F.array(*(count / F.sum("records") for count in cumulative_counts)),
    )
    return (
        observed.filter(F.col("lag_days").between(1, lookback_days))
        .groupBy("district", "event_day", "lag_days")
        .agg(F.sum("records").alias("reported_crimes"))
        .withColumn("completeness", F.element_at(completeness, F.col("lag_days")))
        .withColumn("estimated_crimes", F.try_divide("reported_crimes", "completeness"))
    )


def stratified_sample(
    incidents: DataFrame, sample_size: int = 20, seed: int = 0
) -> DataFrame:
    """Sample up to ``sample_size`` enriched incidents per district and category. Weights sum to the population size.

    Rows are selected by a hash of ``seq``, so the sample is deterministic. Each task keeps only its top
    ``sample_size`` rows per stratum before the shuffle.
    """
    stratum_columns = ["district", "primary_description"]
    sample_rank = F.row_number().over(
        Window.partitionBy(*stratum_columns).orderBy(
            F.xxhash64(F.lit(seed), "seq"), "seq"
        )
    )
    sampled = incidents.select(
        "seq", *stratum_columns, sample_rank.alias("draw")
    ).filter(F.col("draw") <= sample_size)
    stratum_sizes = incidents.groupBy(*stratum_columns).agg(
        F.count("*").alias("stratum_size")
    )
    weight = F.col("stratum_size") / F.least("stratum_size", F.lit(sample_size))
    return sampled.join(stratum_sizes, stratum_columns).select(
        "seq", *stratum_columns, "stratum_size", weight.alias("weight")
    )
