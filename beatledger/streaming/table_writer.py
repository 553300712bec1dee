"""Streaming writers that upsert messages from the result topics into their serving tables."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from beatledger.functions.measures import sum_columns
from beatledger.functions.times import utc_date
from beatledger.operators.envelopes import parse_envelopes
from beatledger.operators.execution import broadcast_if_small, cached
from beatledger.operators.serving import (
    WRITE_OUTCOMES,
    to_updates,
    parse_message_updates,
    classify_write_outcomes,
)
from beatledger.schemas import MESSAGE_COLUMNS, MESSAGE_SCHEMA, ResultFormat
from beatledger.sinks.append_table import AppendTable, Batch
from beatledger.sinks.destinations import open_serving_table
from beatledger.sinks.keyed_table import KeyedTable, reduce_by
from beatledger.sinks.serving_table import ServingTable
from beatledger.sources.topics import Topic
from beatledger.streaming.run import Service, StreamRun

_MESSAGE_ID = ["msg_partition", "seq"]
_LEDGER_KEY = ["received_day", "msg_partition"]
_COUNTS = [f"{outcome}_count" for outcome in WRITE_OUTCOMES]
_JOURNAL_SCHEMA = "msg_partition int, seq bigint, received_at timestamp, outcome string"
_LEDGER_SCHEMA = f"received_day date, msg_partition int, {' bigint, '.join(_COUNTS)} bigint, highest_seq bigint"


def start_table_writer(
    source: Topic, table: ServingTable, run: StreamRun
) -> StreamingQuery:
    """Parse the topic's envelopes and upsert them by message key. Invalid messages are skipped."""
    return run.start(
        parse_message_updates(source.read_stream(), table.result),
        lambda updates, _: table.upsert(updates),
    )


class TableWriterService:
    """Write multiple topics to their serving tables and audit the outcome of every message.

    ``routes`` maps each table name at ``destination`` to its topic and result format. For each table, ``audit_dir``
    stores a journal of write outcomes, a ledger of daily outcome counts, and a quarantine table of rejected messages.
    """

    def __init__(
        self,
        spark: SparkSession,
        destination: str,
        routes: Mapping[str, tuple[Topic, ResultFormat]],
        audit_dir: str,
    ):
        self._writers: dict[str, _AuditedWriter] = {}
        for name, (source, result_format) in routes.items():
            table = open_serving_table(spark, destination, result_format, name)
            self._writers[name] = _AuditedWriter(
                spark, source, table, f"{audit_dir}/{name}"
            )

    def start(self, run: StreamRun) -> Service:
        return Service(
            partial(writer.start, run.part(name))
            for name, writer in self._writers.items()
        )

    def quarantined(self, table_name: str) -> DataFrame:
        """Read a table's rejected messages, unchanged, with their rejection ``reason``."""
        return self._writers[table_name].quarantine.read(
            f"{MESSAGE_SCHEMA}, reason string"
        )

    def ledger(self) -> DataFrame:
        """Return outcome counts per table and received day, with the end-of-day row count as ``table_rows``."""
        ledgers = (
            writer.ledger.read().withColumn("table_name", F.lit(name))
            for name, writer in self._writers.items()
        )
        daily_counts = (
            reduce(DataFrame.union, ledgers)
            .groupBy("table_name", "received_day")
            .agg(*sum_columns(*_COUNTS))
        )
        cumulative_window = Window.partitionBy("table_name").orderBy("received_day")
        return daily_counts.withColumn(
            "table_rows", F.sum("inserted_count").over(cumulative_window)
        )


class _AuditedWriter:
    def __init__(
        self, spark: SparkSession, source: Topic, table: ServingTable, folder: str
    ):
        self._source, self._table = source, table
        self._journal = AppendTable(spark, f"{folder}/journal")
        self.quarantine = AppendTable(spark, f"{folder}/quarantine")
        self.ledger = KeyedTable(
            spark, f"{folder}/ledger", _LEDGER_SCHEMA, "received_day", buckets=1
        )

    def start(self, run: StreamRun) -> StreamingQuery:
        parsed = parse_envelopes(self._source.read_stream(), self._table.result)
        value_if_rejected = F.when(F.col("reason").isNotNull(), F.col("msg_value"))
        return run.start(parsed.withColumn("msg_value", value_if_rejected), self._write)

    def _write(self, parsed: DataFrame, batch: Batch) -> None:
        """Write a micro-batch, journaling outcomes before the upsert changes the table. Every step is idempotent."""
        with cached(parsed.dropDuplicates(_MESSAGE_ID)) as messages:
            if not self._journal.has(batch):
                new_messages = self._not_seen_before(messages)
                self.quarantine.append(
                    new_messages.dropna(subset="reason").select(
                        *MESSAGE_COLUMNS, "reason"
                    ),
                    batch,
                )
                outcomes = classify_write_outcomes(
                    new_messages, self._table.read(), self._table.result
                )
                self._journal.append(
                    outcomes.select(*_MESSAGE_ID, "received_at", "outcome"), batch
                )
            self._table.upsert(
                to_updates(
                    messages.filter(F.col("reason").isNull()), self._table.result
                )
            )

        counts = (
            self._journal.read_batch(batch, _JOURNAL_SCHEMA)
            .groupBy(utc_date("received_at").alias("received_day"), "msg_partition")
            .agg(
                *(
                    F.count_if(F.col("outcome") == outcome).alias(name)
                    for outcome, name in zip(WRITE_OUTCOMES, _COUNTS)
                ),
                F.max("seq").alias("highest_seq"),
            )
        )
        merge_counts = reduce_by(
            _LEDGER_KEY,
            *sum_columns(*_COUNTS),
            F.max("highest_seq").alias("highest_seq"),
        )
        self.ledger.merge(counts, merge_counts, batch)

    def _not_seen_before(self, messages: DataFrame) -> DataFrame:
        """Drop redelivered messages. Only those at or below their partition's high-water mark need a journal read."""
        high_water_marks = (
            self.ledger.read()
            .groupBy("msg_partition")
            .agg(F.max("highest_seq").alias("position"))
        )
        candidates = messages.join(
            broadcast_if_small(high_water_marks), "msg_partition"
        ).filter(F.col("seq") <= F.col("position"))
        min_seq, max_seq = candidates.agg(F.min("seq"), F.max("seq")).first()
        if min_seq is None:
            return messages
        processed = self._journal.read(_JOURNAL_SCHEMA).filter(
            F.col("seq").between(min_seq, max_seq)
        )
        return messages.join(processed, _MESSAGE_ID, "left_anti")
