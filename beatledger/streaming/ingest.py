"""Streaming ingestion into tables: export files, dead letters and deduplicated topic records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from beatledger.operators.messages import (
    DECODED_COLUMNS,
    decode_messages,
    decode_well_formed_records,
)
from beatledger.operators.records import (
    OK,
    filter_countable,
    filter_non_blank_ids,
    with_event_time,
)
from beatledger.schemas import MESSAGE_COLUMNS, RECORD_SCHEMA
from beatledger.sinks.append_table import AppendTable, Batch
from beatledger.sources.export_folder import ExportFolder
from beatledger.sources.topics import Topic
from beatledger.streaming.run import ROCKSDB_STATE_CONF, StreamRun

LOADED_SCHEMA = (
    f"file_name string, line_no bigint, {RECORD_SCHEMA}, event_time timestamp"
)
DISTINCT_SCHEMA = RECORD_SCHEMA.replace("date_text string", "event_time timestamp")


def start_folder_watch(
    spark: SparkSession, folder: ExportFolder, target: AppendTable, run: StreamRun
) -> StreamingQuery:
    """Append the accepted records from each new export file exactly once. Files must be added atomically."""

    def append_batch(batch_df: DataFrame, batch: Batch) -> None:
        target.append(with_event_time(folder.bind_headers(batch_df).accepted()), batch)

    return run.start(folder.watch(spark), append_batch)


def start_dead_letters(
    source: Topic, target: AppendTable, run: StreamRun
) -> StreamingQuery:
    """Append invalid messages to a dead-letter table, unchanged and with their ``status``."""
    dead_letters = decode_messages(source.read_stream()).filter(F.col("status") != OK)
    return run.start(dead_letters.select(*MESSAGE_COLUMNS, "status"), target.append)


def start_resend_filter(
    source: Topic, target: AppendTable, run: StreamRun
) -> StreamingQuery:
    """Append deduplicated records. Duplicates are dropped however late they arrive; corrections count as new records.

    There is no watermark, so state is retained for every distinct record. An aggregation is used because
    ``dropDuplicates`` does no map-side combine and would shuffle all copies of a heavily duplicated message to one task.
    """
    records = filter_non_blank_ids(
        filter_countable(decode_well_formed_records(source.read_stream()))
    )
    # In a streaming query, current_timestamp() is the micro-batch timestamp, which is stable across retries.
    timestamped_records = records.withColumn("batch_time", F.current_timestamp())
    distinct_records = timestamped_records.groupBy(*DECODED_COLUMNS).agg(
        (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    )
    return run.start(
        distinct_records.filter("is_new").drop("is_new"),
        target.append,
        "update",
        ROCKSDB_STATE_CONF,
    )
