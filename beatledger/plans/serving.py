"""Serving layer: message envelopes, serving tables, and data quality checks for both."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatledger.jobs.backfill import backfill_serving_tables, read_backfilled
from beatledger.jobs.load import load_folder
from beatledger.jobs.quarantine import quarantine_envelopes
from beatledger.operators.alerts import find_alerts
from beatledger.operators.envelopes import alert_messages, rollup_messages, window_order
from beatledger.operators.rollups import ROLLUP_KEY, aggregate_by_window
from beatledger.operators.serving import (
    find_stale_updates,
    collapse_updates,
    parse_message_updates,
    build_monitor_report,
)
from beatledger.plans import inputs
from beatledger.schemas import ALERT_FORMAT, ROLLUP_FORMAT, ResultFormat
from beatledger.session import new_work_folder
from beatledger.sinks.append_table import Batch
from beatledger.sinks.destinations import open_serving_table
from beatledger.sinks.serving_table import ServingTable
from beatledger.sources.topics import FolderTopic
from beatledger.streaming.analytics import start_analytics
from beatledger.streaming.rollups import start_rollup_table
from beatledger.streaming.run import Emit, StreamRun
from beatledger.streaming.table_writer import TableWriterService, start_table_writer


def rollup_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the archive's rollups as self-describing messages, and return the published messages."""
    topic = FolderTopic(spark, new_work_folder(spark, "rollup-topic"))
    rollups = aggregate_by_window(inputs.load_enriched_incidents(spark, data_dir))
    topic.publish(rollup_messages(rollups, window_order()), Batch.one_off())
    published = topic.read(
        "window_start timestamp, primary_description string, district string"
    )
    return published.select(*ROLLUP_KEY, "msg_key", "msg_value")


def alert_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the archive's alerts as self-describing messages keyed by district, and return the published messages."""
    topic = FolderTopic(spark, new_work_folder(spark, "alert-topic"))
    alerts = find_alerts(inputs.load_enriched_incidents(spark, data_dir))
    topic.publish(alert_messages(alerts, window_order()), Batch.one_off())
    return topic.read("window_start timestamp").select(
        "window_start", "msg_key", "msg_value"
    )


def rollup_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream upserts from the rollup topic into its serving table, and return the table."""
    return _write_table(spark, data_dir, ROLLUP_FORMAT)


def alert_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream upserts from the alert topic into its serving table, and return the latest alert per district."""
    return _write_table(spark, data_dir, ALERT_FORMAT)


def table_writer_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both result topics to named tables in a single service, and return its daily ledger of outcomes."""
    folder = new_work_folder(spark, "writer")
    table_formats = {"crime_aggregates": ROLLUP_FORMAT, "crime_anomalies": ALERT_FORMAT}
    routes = {
        name: (inputs.topic(spark, data_dir, f"{result.name}_messages"), result)
        for name, result in table_formats.items()
    }
    service = TableWriterService(spark, f"{folder}/tables", routes, f"{folder}/books")
    service.start(StreamRun(f"{folder}/checkpoint")).awaitTermination()
    return service.ledger()


def topic_to_rollup_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the rollup serving table by streaming directly from the incident topic, and return the table."""
    folder = new_work_folder(spark, "live-rollup-table")
    table = open_serving_table(spark, folder, ROLLUP_FORMAT)
    run = StreamRun(f"{folder}/checkpoint")
    start_rollup_table(
        inputs.topic(spark, data_dir), inputs.code_file(spark, data_dir), table, run
    ).awaitTermination()
    return table.read()


def folder_to_serving_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill both serving tables from the export folder in one end-to-end batch job, and return their rows."""
    tables = _create_serving_tables(spark)
    backfill_serving_tables(
        spark,
        inputs.restore_export_folder(spark, data_dir),
        inputs.code_file(spark, data_dir),
        *tables,
    )
    return _union_serving_tables(
        {table.result: read_backfilled(table) for table in tables}, "window_start"
    )


def folder_to_tables_through_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the loader, early-emit analytics and table writers, connected by topics, and return both serving tables."""
    folder = new_work_folder(spark, "live-system")
    incident_topic, *result_topics = (
        FolderTopic(spark, f"{folder}/{name}")
        for name in ("incidents", "rollups", "alerts")
    )
    load_folder(spark, inputs.restore_export_folder(spark, data_dir), incident_topic)

    run = StreamRun(f"{folder}/checkpoints/analytics")
    start_analytics(
        incident_topic,
        inputs.code_file(spark, data_dir),
        *result_topics,
        Emit.EARLY,
        run,
    ).awaitTermination()

    tables = _create_serving_tables(spark)
    for topic, table in zip(result_topics, tables):
        start_table_writer(
            topic, table, StreamRun(f"{folder}/checkpoints/{table.result.name}")
        ).awaitTermination()
    return _union_serving_tables({table.result: table.read() for table in tables})


def serving_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and the five latest rows of the serving table derived from each result topic."""
    topics = inputs.load_result_messages(spark, data_dir)
    return build_monitor_report(
        {
            result: collapse_updates(
                parse_message_updates(topics[result], result), result
            )
            for result in topics
        }
    )


def envelope_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the result messages that cannot be written to a serving table, with the rejection reason."""
    quarantined = quarantine_envelopes(
        inputs.load_result_messages(spark, data_dir),
        new_work_folder(spark, "envelope-quarantine"),
    )
    return quarantined.select("topic", "seq", "msg_key", "reason")


def stale_result_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stale result messages that revert a serving row to a lower count or an older window."""
    topics = inputs.load_result_messages(spark, data_dir)
    return reduce(
        DataFrame.unionByName,
        (find_stale_updates(messages, result) for result, messages in topics.items()),
    )


def _write_table(spark: SparkSession, data_dir: str, result: ResultFormat) -> DataFrame:
    folder = new_work_folder(spark, f"{result.name}-table")
    table = open_serving_table(spark, folder, result)
    source = inputs.topic(spark, data_dir, f"{result.name}_messages")
    start_table_writer(
        source, table, StreamRun(f"{folder}/checkpoint")
    ).awaitTermination()
    return table.read()


def _create_serving_tables(spark: SparkSession) -> list[ServingTable]:
    folder = new_work_folder(spark, "serving-tables")
    return [
        open_serving_table(spark, folder, result)
        for result in (ROLLUP_FORMAT, ALERT_FORMAT)
    ]


def _union_serving_tables(
    tables: Mapping[ResultFormat, DataFrame], *columns: str
) -> DataFrame:
    """Union both serving tables, selecting the table name, ID, given columns and count columns."""
    column_renames = {
        "fbi_index_count": "index_crimes",
        "fbi_index_crimes": "index_crimes",
    }
    rollups, alerts = (
        df.withColumnsRenamed(column_renames).withColumn(
            "table_name", F.lit(result.title)
        )
        for result, df in tables.items()
    )
    count_columns = (
        F.col(name).cast("bigint")
        for name in ("total_crimes", "index_crimes", "arrest_count", "domestic_count")
    )
    return rollups.unionByName(alerts, allowMissingColumns=True).select(
        "table_name", "id", *columns, *count_columns
    )
