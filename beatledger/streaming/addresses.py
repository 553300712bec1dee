"""Streaming pattern detection per address, where an address is an exact latitude and longitude pair."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from beatledger.functions.geo import LOCATION_COLUMNS
from beatledger.functions.times import SECONDS_PER_HOUR, period_index, add_days
from beatledger.operators.execution import (
    broadcast_if_small,
    cached,
    read_parquet_or_empty,
)
from beatledger.operators.followups import find_followup_pairs
from beatledger.operators.messages import decode_well_formed_records
from beatledger.operators.records import (
    filter_valid_dates,
    filter_non_blank_ids,
    filter_valid_coordinates,
)
from beatledger.sinks.append_table import AppendTable, Batch
from beatledger.sources.topics import Topic
from beatledger.storage import StoragePath
from beatledger.streaming.incidents import with_grace_watermark
from beatledger.streaming.run import ROCKSDB_STATE_CONF, StreamRun

BURST_SCHEMA = (
    "latitude double, longitude double, burst_start timestamp, burst_end timestamp, "
    "message_count bigint, arrest_count bigint"
)
FOLLOWUP_SCHEMA = (
    "first_seq bigint, next_seq bigint, latitude double, longitude double, "
    "first_time timestamp, next_time timestamp, first_arrest boolean"
)
_SEEN_SCHEMA = (
    "seq bigint, incident_id string, event_time timestamp, arrest boolean, latitude double, longitude double, "
    "batch bigint"
)
_PERIODS_PER_FOLDER = 10
# The watermark starts at the Unix epoch. Shift session event times forward so that even year 0 is not dropped as late.
_DAYS_AHEAD = 800_000


def start_bursts(
    source: Topic,
    target: AppendTable,
    run: StreamRun,
    quiet_hours: int = 24,
    min_messages: int = 3,
) -> StreamingQuery:
    """Append each burst once its session window closes. A gap of more than ``quiet_hours`` ends the session."""
    time_columns = {
        "real_time": F.col("event_time"),
        "event_time": add_days("event_time", _DAYS_AHEAD),
    }
    bursts = (
        with_grace_watermark(
            filter_valid_dates(
                filter_valid_coordinates(
                    decode_well_formed_records(source.read_stream())
                )
            ).withColumns(time_columns)
        )
        .groupBy(
            *LOCATION_COLUMNS, F.session_window("event_time", f"{quiet_hours} hours")
        )
        .agg(
            F.min("real_time").alias("burst_start"),
            F.max("real_time").alias("burst_end"),
            F.count("*").alias("message_count"),
            F.count_if("arrest").alias("arrest_count"),
        )
        .filter(F.col("message_count") >= min_messages)
        .drop("session_window")
    )
    # Merge sessions before the shuffle so that a hot address does not send all its messages to one task.
    settings = {
        **ROCKSDB_STATE_CONF,
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    }
    return run.start(bursts, target.append, settings=settings)


def start_domestic_followups(
    source: Topic, target: AppendTable, run: StreamRun, within_hours: int = 72
) -> StreamingQuery:
    """Pair each domestic incident with its follow-ups at the same address, appending each pair once both have arrived.

    Message history is stored in the checkpoint directory, partitioned by event time. Each micro-batch reads only the
    partitions around its own event times and filters them to its own addresses. A stream-stream join would have to
    drop very late reports, and would compare every duplicate of a message.
    """
    domestic = filter_non_blank_ids(
        filter_valid_dates(
            filter_valid_coordinates(decode_well_formed_records(source.read_stream()))
        )
    ).filter("domestic")
    spark = domestic.sparkSession
    period = period_index("event_time", within_hours * SECONDS_PER_HOUR)
    history_dir = StoragePath(spark, f"{run.checkpoint}/seen")

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        join_keys = batch_df.select(
            *LOCATION_COLUMNS,
            F.explode(F.sequence(period - 1, period + 1)).alias("period"),
        ).distinct()
        with cached(batch_df), cached(join_keys):
            metadata_columns = {
                "batch": F.lit(batch.number).cast("bigint"),
                "folder": F.floor(period / _PERIODS_PER_FOLDER),
            }
            batch_df.withColumns(metadata_columns).hint(
                "rebalance", "folder"
            ).write.parquet(str(history_dir), "append", "folder")
            partition_ids = join_keys.agg(
                F.collect_set(F.floor(F.col("period") / _PERIODS_PER_FOLDER))
            ).first()[0]
            partition_paths = [
                str(path)
                for partition_id in partition_ids
                if (path := history_dir / f"folder={partition_id}").exists()
            ]
            # Deduplicate, because a retried batch appends its rows again.
            candidates = (
                read_parquet_or_empty(spark, partition_paths, _SEEN_SCHEMA)
                .withColumn("period", period)
                .join(
                    broadcast_if_small(join_keys),
                    [*LOCATION_COLUMNS, "period"],
                    "left_semi",
                )
                .select(
                    *batch_df.columns, (F.col("batch") == batch.number).alias("is_new")
                )
                .distinct()
            )
            with cached(candidates):
                time_columns = (
                    F.col(f"{side}_event_time").alias(f"{side}_time")
                    for side in ("first", "next")
                )
                pairs = find_followup_pairs(candidates, within_hours)
                target.append(
                    pairs.select(
                        "first_seq",
                        "next_seq",
                        *LOCATION_COLUMNS,
                        *time_columns,
                        "first_arrest",
                    ),
                    batch,
                )

    return run.start(
        domestic.select(
            "seq", "incident_id", "event_time", "arrest", *LOCATION_COLUMNS
        ),
        process_batch,
    )
