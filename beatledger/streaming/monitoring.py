"""Monitor the incident topic for message volume, data quality and inactive districts.

Both jobs use receipt time and count every message regardless of lateness, so they store their state in tables and need
no watermark.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from beatledger.functions.measures import sum_columns
from beatledger.functions.times import (
    SECONDS_PER_HOUR,
    period_index,
    add_hours,
    utc_date,
)
from beatledger.operators.execution import cached, global_aggregate
from beatledger.operators.messages import decode_messages, decode_well_formed_records
from beatledger.operators.ordering import preceding_frame, cumulative_frame
from beatledger.operators.records import MALFORMED, OK
from beatledger.sinks.append_table import AppendTable, Batch
from beatledger.sinks.keyed_table import KeyedTable, reduce_by, replace_by
from beatledger.sources.topics import Topic
from beatledger.streaming.run import StreamRun

SLOW_HOURS = 24
SILENCE_HOURS = 72
SILENCE_SCHEMA = "district string, silent_from timestamp, silent_until timestamp"

_SPAN_SCHEMA = "district string, first_seen timestamp, last_seen timestamp"
_STATUSES = (MALFORMED, "no_district", "bad_date", OK)
_HEALTH_COUNTS = (
    "message_count",
    "value_bytes",
    *(f"{status}_count" for status in _STATUSES),
    "slow_count",
)


def topic_health_table(spark: SparkSession, path: str) -> KeyedTable:
    counts_schema = ", ".join(f"{name} bigint" for name in _HEALTH_COUNTS)
    return KeyedTable(
        spark,
        path,
        f"received_day date, msg_partition int, {counts_schema}",
        bucket_by="received_day",
    )


def start_topic_health(
    source: Topic, table: KeyedTable, run: StreamRun
) -> StreamingQuery:
    """Maintain a ``topic_health_table`` of message, byte, status and delayed-report counts per day and partition."""
    is_slow = (F.col("status") == OK) & (
        F.col("received_at") > add_hours("event_time", SLOW_HOURS)
    )

    def merge_batch(batch_df: DataFrame, batch: Batch) -> None:
        grouped = decode_messages(batch_df).groupBy(
            utc_date("received_at").alias("received_day"), "msg_partition"
        )
        counts = grouped.agg(
            F.count("*").alias("message_count"),
            F.zeroifnull(F.sum(F.octet_length("msg_value"))).alias("value_bytes"),
            *(
                F.count_if(F.col("status") == status).alias(f"{status}_count")
                for status in _STATUSES
            ),
            F.count_if(is_slow).alias("slow_count"),
        )
        table.merge(
            counts,
            reduce_by(["received_day", "msg_partition"], *sum_columns(*_HEALTH_COUNTS)),
            batch,
        )

    return run.start(source.read_stream(), merge_batch)


def start_silence_notices(
    source: Topic, target: AppendTable, run: StreamRun, hours: int = SILENCE_HOURS
) -> StreamingQuery:
    """Append a notice when a district has been inactive for more than ``hours`` hours, and another when it resumes.

    The first notice has a null ``silent_until``, and neither is ever retracted. Each district's activity spans are
    stored under the checkpoint path and also determine which notices have already been published.
    """
    records = decode_well_formed_records(source.read_stream()).filter(
        F.col("district").isNotNull()
    )
    spans_table = KeyedTable(
        records.sparkSession, f"{run.checkpoint}/spans", _SPAN_SCHEMA, "district"
    )

    def publish_batch(batch_df: DataFrame, batch: Batch) -> None:
        # Gaps within one period cannot exceed the threshold, so only its first and last timestamps are needed.
        grouped = batch_df.groupBy(
            "district",
            period_index("received_at", hours * SECONDS_PER_HOUR).alias("period"),
        )
        batch_spans = grouped.agg(
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
        stored_spans = spans_table.read()
        with cached(
            _merge_spans(stored_spans, batch_spans.drop("period"), hours)
        ) as merged_spans:
            # Publish before updating state, so a retry either sees the old spans or finds its notices already written.
            target.append(
                _find_silence_gaps(merged_spans, hours).subtract(
                    _find_silence_gaps(stored_spans, hours)
                ),
                batch,
            )
            spans_table.merge(merged_spans, replace_by("district"))

    return run.start(records.select("district", "received_at"), publish_batch)


def _find_silence_gaps(spans: DataFrame, hours: int) -> DataFrame:
    next_span_start = F.lead("first_seen").over(
        Window.partitionBy("district").orderBy("first_seen")
    )
    gaps = spans.select(
        "district",
        F.col("last_seen").alias("silent_from"),
        next_span_start.alias("silent_until"),
    )
    gap_end = F.coalesce("silent_until", global_aggregate(spans, F.max("last_seen")))
    return gaps.filter(gap_end > add_hours("silent_from", hours))


def _merge_spans(
    stored_spans: DataFrame, new_spans: DataFrame, hours: int
) -> DataFrame:
    district_window = Window.partitionBy("district").orderBy("first_seen", "last_seen")
    starts_new_span = F.col("first_seen") > add_hours(
        F.max("last_seen").over(preceding_frame(district_window)), hours
    )
    return (
        stored_spans.unionByName(new_spans)
        .withColumn("after_silence", starts_new_span)
        .withColumn(
            "span", F.count_if("after_silence").over(cumulative_frame(district_window))
        )
        .groupBy("district", "span")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .drop("span")
    )
