"""Fallback event times for streaming messages with an invalid or missing date."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from beatledger.operators.execution import broadcast_if_small, cached
from beatledger.operators.messages import decode_messages, payload_or_receipt_time
from beatledger.operators.ordering import OrderedGroups, max_before
from beatledger.sinks.append_table import AppendTable, Batch
from beatledger.sinks.keyed_table import KeyedTable, reduce_by
from beatledger.streaming.run import Service, StreamRun

_PASSTHROUGH_COLUMNS = (
    "seq",
    "iucr",
    "arrest",
    "domestic",
    "district",
    "label_time",
    "is_fallback",
)


def start_timestamped_stream(
    messages: DataFrame,
    run: StreamRun,
    start_reader: Callable[[DataFrame], StreamingQuery],
) -> StreamingQuery | Service:
    """Assign event times and start a downstream query on well-formed records that have a district and an event time.

    An invalid date falls back to the receipt time. A missing date falls back to the maximum event time seen so far in
    the message's partition. Both cases set ``is_fallback`` and use the receipt time as ``label_time``.

    A stateful function keyed by partition would process much of the topic in one task. Instead, a separate query
    computes the running maximum in slices and writes the records to an intermediate table under the checkpoint path.
    """
    spark = messages.sparkSession
    max_time_table = KeyedTable(
        spark,
        f"{run.checkpoint}/highest",
        "msg_partition int, time timestamp",
        "msg_partition",
        1,
    )
    timestamped_table = AppendTable(spark, f"{run.checkpoint}/timed")
    decoded = (
        decode_messages(messages)
        .withColumns(
            {
                "label_time": F.coalesce("event_time", "received_at"),
                "is_fallback": F.isnull("event_time"),
            }
        )
        .select(
            *_PASSTHROUGH_COLUMNS,
            "msg_partition",
            "well_formed",
            payload_or_receipt_time().alias("event_time"),
        )
    )

    def assign_event_times(batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df):
            records = (
                OrderedGroups(batch_df, ["msg_partition"], "seq")
                .scan(batch_df, batch_time=max_before("event_time"))
                .join(
                    broadcast_if_small(max_time_table.read()), "msg_partition", "left"
                )
                .withColumn(
                    "event_time",
                    F.coalesce("event_time", F.greatest("batch_time", "time")),
                )
                .filter("well_formed")
                .dropna(subset=["district", "event_time"])
            )
            # Append before updating state, so a retry either sees the previous state or finds its rows already written.
            timestamped_table.append(
                records.select(*_PASSTHROUGH_COLUMNS, "event_time"), batch
            )
            batch_max_times = batch_df.groupBy("msg_partition").agg(
                F.max("event_time").alias("time")
            )
            max_time_table.merge(
                batch_max_times,
                reduce_by(["msg_partition"], F.max("time").alias("time")),
            )

    schema = decoded.select(*_PASSTHROUGH_COLUMNS, "event_time").schema
    return run.chain(
        run.part("timing").start(decoded, assign_event_times),
        lambda: start_reader(timestamped_table.read_stream(schema)),
    )
