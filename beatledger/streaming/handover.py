"""Cut over from an archive backfill to the live stream without double-counting incidents present in both."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from beatledger.functions.measures import (
    ROLLUP_COUNTS,
    ROLLUP_COUNTS_SCHEMA,
    build_rollup_aggregates,
    sum_columns,
)
from beatledger.operators.codes import enrich
from beatledger.operators.execution import broadcast_if_small, cached
from beatledger.operators.messages import decode_well_formed_records
from beatledger.operators.records import filter_countable, filter_non_blank_ids
from beatledger.operators.rollups import ROLLUP_KEY, with_rollup_window
from beatledger.sinks.append_table import AppendTable, Batch
from beatledger.sinks.keyed_table import KeyedTable, reduce_by
from beatledger.sources.code_file import CodeFile
from beatledger.sources.topics import Topic
from beatledger.streaming.run import StreamRun

_SCHEMA = f"window_start timestamp, primary_description string, district string, {ROLLUP_COUNTS_SCHEMA}, live_crimes bigint"
_ARCHIVE_BATCH = Batch("archive")


def handover_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, _SCHEMA, bucket_by="window_start")


def start_handover(
    archive: DataFrame, source: Topic, code_file: CodeFile, path: str, run: StreamRun
) -> StreamingQuery:
    """Backfill the ``handover_table`` at ``path`` from the archive once, then merge in new incidents from the topic.

    Messages whose ID matches a counted archive record are skipped. Late data is never dropped. The archived IDs are
    stored sorted under the table path, so each micro-batch reads only those within its own ID range.
    """
    spark = archive.sparkSession
    messages = source.read_stream()
    codes = code_file.load(spark)
    table = handover_table(spark, path)
    archived_ids_table = AppendTable(spark, f"{path}/_archived_ids")
    sum_counts = reduce_by(ROLLUP_KEY, *sum_columns(*ROLLUP_COUNTS, "live_crimes"))
    if not table.has(_ARCHIVE_BATCH):
        history = with_rollup_window(enrich(filter_countable(archive), codes))
        archived_ids_table.append(
            filter_non_blank_ids(history)
            .select("incident_id")
            .distinct()
            .orderBy("incident_id"),
            _ARCHIVE_BATCH,
        )
        table.merge(
            history.groupBy(*ROLLUP_KEY).agg(
                *build_rollup_aggregates(), F.lit(0).alias("live_crimes")
            ),
            sum_counts,
            _ARCHIVE_BATCH,
        )
    archived_ids = archived_ids_table.read_batch(_ARCHIVE_BATCH, "incident_id string")

    def merge_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(
            batch_df.groupBy("incident_id", *ROLLUP_KEY).agg(*build_rollup_aggregates())
        ) as incident_counts:
            batch_ids = filter_non_blank_ids(incident_counts).select("incident_id")
            candidate_ids = archived_ids.filter(
                F.col("incident_id").between(
                    *batch_ids.agg(F.min(batch_ids[0]), F.max(batch_ids[0])).first()
                )
            )
            duplicate_ids = candidate_ids.join(
                broadcast_if_small(batch_ids), "incident_id", "left_semi"
            )
            new_incidents = incident_counts.join(
                duplicate_ids, "incident_id", "left_anti"
            )
            counts = new_incidents.groupBy(*ROLLUP_KEY).agg(
                *sum_columns(*ROLLUP_COUNTS), F.sum("total_crimes").alias("live_crimes")
            )
            table.merge(counts, sum_counts, batch)

    incidents = with_rollup_window(
        enrich(filter_countable(decode_well_formed_records(messages)), codes)
    )
    return run.start(
        incidents.select("incident_id", *ROLLUP_KEY, "arrest", "domestic", "is_index"),
        merge_batch,
    )
