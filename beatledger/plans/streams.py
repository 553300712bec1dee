"""Streaming jobs that process the stored feed until caught up, then read the result back from their sinks."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatledger.functions.times import utc_date
from beatledger.operators.alerts import SHARE_KEY
from beatledger.operators.rollups import ROLLUP_KEY
from beatledger.plans import inputs
from beatledger.schemas import ALERT_FORMAT, ROLLUP_FORMAT
from beatledger.session import new_work_folder
from beatledger.sinks.append_table import AppendTable, Batch
from beatledger.sources.code_file import CodeFile
from beatledger.sources.results import read_published_alerts, read_published_rollups
from beatledger.sources.topics import FolderTopic
from beatledger.storage import StoragePath, for_each_concurrently
from beatledger.streaming.addresses import (
    BURST_SCHEMA,
    FOLLOWUP_SCHEMA,
    start_bursts,
    start_domestic_followups,
)
from beatledger.streaming.alerts import (
    TRANSITION_SCHEMA,
    start_alert_transitions,
    start_final_alerts,
)
from beatledger.streaming.analytics import start_analytics
from beatledger.streaming.corrections import (
    corrected_counts_table,
    start_corrected_rollups,
)
from beatledger.streaming.deliveries import Deliveries
from beatledger.streaming.early_alerts import start_early_alerts
from beatledger.streaming.handover import handover_table, start_handover
from beatledger.streaming.ingest import (
    DISTINCT_SCHEMA,
    LOADED_SCHEMA,
    start_folder_watch,
    start_resend_filter,
)
from beatledger.streaming.monitoring import (
    SILENCE_SCHEMA,
    start_silence_notices,
    start_topic_health,
    topic_health_table,
)
from beatledger.streaming.rollups import (
    MONTH_SCHEMA,
    start_month_rollups,
    start_rollups,
)
from beatledger.streaming.run import Emit, StreamRun

RESTART_DAY = date(2023, 6, 24)
DELIVERY_DAYS = 91


def rollup_stream_early(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish running 30-day counts as they change, and return the latest update per rollup key."""
    return _get_latest_updates(
        read_published_rollups(_stream_rollups(spark, data_dir, Emit.EARLY)), ROLLUP_KEY
    )


def rollup_stream_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each 30-day count once, a day after its window ends."""
    return read_published_rollups(_stream_rollups(spark, data_dir, Emit.FINAL)).drop(
        "seq"
    )


def rollup_stream_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed in 91-day batches, dropping late records, and return every early rollup update."""
    (feed, code_file), topic = _load_stream_inputs(spark, data_dir), _create_topic(
        spark, "rollups"
    )
    deliveries = Deliveries(
        feed.read(), DELIVERY_DAYS, new_work_folder(spark, "deliveries")
    )
    deliveries.feed(
        lambda source, run: start_rollups(source, code_file, topic, Emit.EARLY, run)
    )
    return (
        read_published_rollups(topic)
        .select(deliveries.start_of(F.col("seq")).alias("delivery_start"), "*")
        .drop("seq")
    )


def alert_stream_early(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when a district's running index-crime share breaches the threshold; return each window's latest alert."""
    topic = _create_topic(spark, "alerts")
    start_early_alerts(
        *_load_stream_inputs(spark, data_dir), topic, _create_run(spark)
    ).awaitTermination()
    return _get_latest_updates(read_published_alerts(topic), SHARE_KEY)


def alert_stream_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert once per closed 7-day window in which a district's final index-crime share breaches the threshold."""
    topic = _create_topic(spark, "alerts")
    start_final_alerts(
        *_load_stream_inputs(spark, data_dir), topic, _create_run(spark)
    ).awaitTermination()
    return read_published_alerts(topic).drop("seq")


def sliding_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each district daily over a 7-day sliding window, to detect spikes that span two tumbling windows."""
    topic = _create_topic(spark, "alerts")
    start_final_alerts(
        *_load_stream_inputs(spark, data_dir), topic, _create_run(spark), slide_days=1
    ).awaitTermination()
    return read_published_alerts(topic).drop("seq")


def alert_transition_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a row only when a district enters or leaves the alert state."""
    table = _new_table(spark, "transitions")
    start_alert_transitions(
        *_load_stream_inputs(spark, data_dir), table, _create_run(spark)
    ).awaitTermination()
    return table.read(TRANSITION_SCHEMA)


def analytics_app_early(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run early rollups and alerts together, and return the latest rollup update and alert for each window."""
    rollup_topic = _create_topic(spark, "rollups")
    alert_topic = _create_topic(spark, "alerts")
    start_analytics(
        *_load_stream_inputs(spark, data_dir),
        rollup_topic,
        alert_topic,
        Emit.EARLY,
        _create_run(spark)
    ).awaitTermination()
    rollups = read_published_rollups(rollup_topic)
    alerts = read_published_alerts(alert_topic)
    return _union_results(
        _get_latest_updates(rollups, ROLLUP_KEY), _get_latest_updates(alerts, SHARE_KEY)
    )


def analytics_app_restart(
    spark: SparkSession, data_dir: str, restart_day: date = RESTART_DAY
) -> DataFrame:
    """Run final rollups and alerts up to the restart day, stop, resume from the checkpoint, and return all results."""
    source, rollup_topic, alert_topic = (
        _create_topic(spark, name) for name in ("incidents", "rollups", "alerts")
    )
    feed, code_file = _load_stream_inputs(spark, data_dir)
    run = _create_run(spark)
    before_restart = utc_date("received_at") < restart_day
    for batch_id, batch_filter in enumerate([before_restart, ~before_restart]):
        source.publish(feed.read().filter(batch_filter), Batch("feed", batch_id))
        start_analytics(
            source, code_file, rollup_topic, alert_topic, Emit.FINAL, run
        ).awaitTermination()
    return _union_results(
        read_published_rollups(rollup_topic), read_published_alerts(alert_topic)
    )


def analytics_fallback_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run final rollups and alerts, using a fallback event time for messages with an invalid or missing date."""
    topics = (_create_topic(spark, "rollups"), _create_topic(spark, "alerts"))
    header = "fallback_count"
    analytics = start_analytics(
        *_load_stream_inputs(spark, data_dir),
        *topics,
        Emit.FINAL,
        _create_run(spark),
        fallback_times=True
    )
    analytics.awaitTermination()
    return _union_results(
        read_published_rollups(topics[0], header),
        read_published_alerts(topics[1], header),
        header,
    )


def archive_to_live_handover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap 30-day counts from the archive, then add topic messages for incidents that are not in the archive."""
    path = new_work_folder(spark, "handover")
    start_handover(
        inputs.records(spark, data_dir),
        *_load_stream_inputs(spark, data_dir),
        path,
        _create_run(spark)
    ).awaitTermination()
    return handover_table(spark, path).read()


def calendar_month_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each calendar month's counts once, a day after the month ends."""
    table = _new_table(spark, "months")
    start_month_rollups(
        *_load_stream_inputs(spark, data_dir), table, _create_run(spark)
    ).awaitTermination()
    return table.read(MONTH_SCHEMA)


def corrected_rollup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain monthly counts of distinct incidents, reassigning each corrected incident to its new group."""
    table = corrected_counts_table(spark, new_work_folder(spark, "corrected-counts"))
    start_corrected_rollups(
        *_load_stream_inputs(spark, data_dir), table, _create_run(spark)
    ).awaitTermination()
    return table.read()


def folder_watch_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest exports from a watched folder in two batches, restarting in between, and return the loaded records."""
    exports = inputs.restore_export_folder(spark, data_dir)
    staging_folder = StoragePath(spark, exports.path)
    watched_folder = StoragePath(spark, new_work_folder(spark, "watched"))
    watched_folder.make_folder()
    table = _new_table(spark, "loaded-records")
    run = _create_run(spark)
    file_names = staging_folder.names()
    for batch_files in (
        file_names[: len(file_names) // 2],
        file_names[len(file_names) // 2 :],
    ):
        for_each_concurrently(
            batch_files,
            lambda name: (staging_folder / name).rename(watched_folder / name),
        )
        start_folder_watch(
            spark, replace(exports, path=str(watched_folder)), table, run
        ).awaitTermination()
    loaded = table.read(LOADED_SCHEMA)
    return loaded.select(
        "file_name",
        "incident_id",
        "event_time",
        "iucr",
        "district",
        "arrest",
        "domestic",
    )


def resend_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the topic's records into a table, dropping resends and keeping corrections."""
    table = _new_table(spark, "distinct-records")
    start_resend_filter(
        inputs.topic(spark, data_dir), table, _create_run(spark)
    ).awaitTermination()
    return table.read(DISTINCT_SCHEMA)


def location_burst_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of three or more incidents at one address, sessionised with a one-day inactivity gap."""
    table = _new_table(spark, "bursts")
    start_bursts(
        inputs.topic(spark, data_dir), table, _create_run(spark)
    ).awaitTermination()
    return table.read(BURST_SCHEMA)


def domestic_followup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each domestic incident to subsequent ones at the same address within three days."""
    table = _new_table(spark, "followups")
    start_domestic_followups(
        inputs.topic(spark, data_dir), table, _create_run(spark)
    ).awaitTermination()
    return table.read(FOLLOWUP_SCHEMA)


def district_silence_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect districts with no messages for over three days, a gap that no rollup or alert would show."""
    table = _new_table(spark, "silences")
    start_silence_notices(
        inputs.topic(spark, data_dir), table, _create_run(spark)
    ).awaitTermination()
    notices = table.read(SILENCE_SCHEMA).groupBy("district", "silent_from")
    return notices.agg(F.min("silent_until").alias("silent_until"))


def topic_health_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the topic's messages, bytes, invalid messages and delayed reports per day and partition."""
    table = topic_health_table(spark, new_work_folder(spark, "topic-health"))
    start_topic_health(
        inputs.topic(spark, data_dir), table, _create_run(spark)
    ).awaitTermination()
    return table.read()


def _load_stream_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[FolderTopic, CodeFile]:
    return inputs.topic(spark, data_dir), inputs.code_file(spark, data_dir)


def _create_topic(spark: SparkSession, name: str) -> FolderTopic:
    return FolderTopic(spark, new_work_folder(spark, name))


def _new_table(spark: SparkSession, name: str) -> AppendTable:
    return AppendTable(spark, new_work_folder(spark, name))


def _create_run(spark: SparkSession) -> StreamRun:
    return StreamRun(new_work_folder(spark, "checkpoint"))


def _stream_rollups(spark: SparkSession, data_dir: str, emit: Emit) -> FolderTopic:
    topic = _create_topic(spark, "rollups")
    start_rollups(
        *_load_stream_inputs(spark, data_dir), topic, emit, _create_run(spark)
    ).awaitTermination()
    return topic


def _union_results(rollups: DataFrame, alerts: DataFrame, *further: str) -> DataFrame:
    columns = ["window_start", "district", "primary_description", "total_crimes"]
    district_alerts = alerts.withColumn("primary_description", F.lit("ALL"))
    results = rollups.select(
        F.lit(ROLLUP_FORMAT.name), *columns, "fbi_index_count", *further
    ).union(
        district_alerts.select(
            F.lit(ALERT_FORMAT.name), *columns, "fbi_index_crimes", *further
        )
    )
    return results.toDF("result", *columns, "index_crimes", *further)


def _get_latest_updates(updates: DataFrame, key: tuple[str, ...]) -> DataFrame:
    latest_update = F.max_by(F.struct(*updates.drop("seq").columns), "seq").alias(
        "last"
    )
    return updates.groupBy(*key).agg(latest_update).select("last.*")
