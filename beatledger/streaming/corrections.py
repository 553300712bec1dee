"""Monthly counts based on the latest version of each incident.

A streaming aggregation stores each incident ID's versions, tagged with their micro-batch. A newer version emits +1 for
itself and a -1 retraction for the version it replaces. Each micro-batch applies these deltas to the stored counts
exactly once. It reads state only for the affected IDs and makes no per-ID Python calls.

The latest version is the one with the highest ``seq``. Kafka offsets are ordered only within a partition, so a Kafka
topic must be keyed by incident ID.
"""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from beatledger.functions.measures import (
    ROLLUP_COUNTS,
    ROLLUP_COUNTS_SCHEMA,
    build_rollup_aggregates,
    sum_columns,
)
from beatledger.functions.times import year_month
from beatledger.operators.execution import cached
from beatledger.operators.records import filter_non_blank_ids
from beatledger.operators.rollups import MONTH_KEY
from beatledger.sinks.append_table import Batch
from beatledger.sinks.keyed_table import KeyedTable
from beatledger.sources.code_file import CodeFile
from beatledger.sources.topics import Topic
from beatledger.streaming.incidents import read_incident_stream
from beatledger.streaming.run import ROCKSDB_STATE_CONF, StreamRun

_FLAGS = ("arrest", "domestic", "is_index")
_MONTH_KEY_SCHEMA = ", ".join(f"{name} string" for name in MONTH_KEY)


def corrected_counts_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(
        spark,
        path,
        f"{_MONTH_KEY_SCHEMA}, {ROLLUP_COUNTS_SCHEMA}",
        bucket_by="year_month",
    )


def start_corrected_rollups(
    source: Topic, code_file: CodeFile, counts: KeyedTable, run: StreamRun
) -> StreamingQuery:
    """Maintain a ``corrected_counts_table``. Corrections move incidents between groups; empty groups are deleted."""
    reports = (
        filter_non_blank_ids(read_incident_stream(source, code_file))
        .withColumn("year_month", year_month("event_time"))
        .select("incident_id", "seq", *MONTH_KEY, *_FLAGS)
    )
    changelog = _retract_and_replace(
        reports.mapInPandas(_deduplicate_batches, reports.schema)
    )

    def merge_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(_compute_count_deltas(batch_df)) as changes:
            # State is committed only when the batch is evaluated, so force evaluation even if it was already merged.
            changes.count()
            counts.merge(changes, _apply_count_deltas, batch)

    return run.start(changelog, merge_batch, "update", ROCKSDB_STATE_CONF)


def _deduplicate_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Keep the latest report per ID in each pandas batch to reduce shuffle skew from hot keys."""
    return (
        pdf.sort_values("seq").drop_duplicates("incident_id", keep="last")
        for pdf in batches
    )


def _retract_and_replace(reports: DataFrame) -> DataFrame:
    """Emit each changed ID's latest version with a ``sign`` of 1, and the version it replaces with -1."""
    # current_timestamp() is constant within a micro-batch. Negating it makes the earlier batch win ties on ``seq``.
    current_batch = -F.unix_millis(F.current_timestamp())
    previous_versions = F.filter(
        "versions", lambda version: version["batch"] != current_batch
    )
    return (
        reports.withColumn("batch", current_batch)
        .groupBy("incident_id")
        .agg(
            F.collect_list(F.struct("seq", "batch", *MONTH_KEY, *_FLAGS)).alias(
                "versions"
            )
        )
        .select(
            F.array_max("versions").alias("new"),
            F.array_max(previous_versions).alias("old"),
        )
        .where(F.col("new.batch") == current_batch)
        .select(
            F.stack(F.lit(2), F.lit(1), "new", F.lit(-1), "old").alias("sign", "report")
        )
        .where(F.col("report").isNotNull())
        .select("sign", "report.*")
    )


def _compute_count_deltas(changelog: DataFrame) -> DataFrame:
    counts_by_sign = changelog.groupBy(*MONTH_KEY, "sign").agg(
        *build_rollup_aggregates()
    )
    return counts_by_sign.select(
        *MONTH_KEY,
        *((F.col("sign") * F.col(name)).alias(name) for name in ROLLUP_COUNTS),
    )


def _apply_count_deltas(stored: DataFrame, changes: DataFrame) -> DataFrame:
    totals = (
        stored.unionByName(changes)
        .groupBy(*MONTH_KEY)
        .agg(*sum_columns(*ROLLUP_COUNTS))
    )
    return totals.where(F.col("total_crimes") > 0)
