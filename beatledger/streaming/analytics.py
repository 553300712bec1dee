"""Streaming analytics application that computes rollups and alerts from a single incident topic."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from beatledger.functions.times import window_end, window_start
from beatledger.operators.alerts import DEFAULT_ALERT_RULE, AlertRule, with_share
from beatledger.operators.codes import enrich
from beatledger.operators.envelopes import alert_messages, rollup_messages
from beatledger.operators.execution import cached
from beatledger.operators.rollups import GROUP_COLUMNS, ROLLUP_DAYS, with_labels
from beatledger.sinks.append_table import Batch
from beatledger.sources.code_file import CodeFile
from beatledger.sources.topics import Topic
from beatledger.streaming.early_alerts import (
    ARRIVAL_COLUMNS,
    make_early_alert_publisher,
)
from beatledger.streaming.fallback_times import start_timestamped_stream
from beatledger.streaming.incidents import (
    WINDOW_BOUNDS,
    read_incident_stream,
    with_window_bounds,
    with_grace_watermark,
)
from beatledger.streaming.rollups import publish_order, running_aggregates
from beatledger.streaming.run import Emit, Service, StreamRun


def start_analytics(
    source: Topic,
    code_file: CodeFile,
    rollup_topic: Topic,
    alert_topic: Topic,
    emit: Emit | str,
    run: StreamRun,
    rule: AlertRule = DEFAULT_ALERT_RULE,
    fallback_times: bool = False,
) -> StreamingQuery | Service:
    """Publish rollups and alerts to their topics in ``early`` or ``final`` mode, using a shared checkpoint.

    As in ``start_early_alerts``, early mode emits an alert for every message that triggers the rule. With
    ``fallback_times``, messages without a valid date are also counted (see ``start_timestamped_stream``). Rollups and
    final alerts report the number of such messages in a ``fallback_count`` column alongside the envelope.
    """
    start_query = _start_early if Emit(emit) is Emit.EARLY else _start_final
    if not fallback_times:
        time_columns = {"label_time": F.col("event_time"), "is_fallback": F.lit(False)}
        return start_query(
            read_incident_stream(source, code_file).withColumns(time_columns),
            rollup_topic,
            alert_topic,
            run,
            rule,
        )

    messages = source.read_stream()
    codes = code_file.load(messages.sparkSession)
    return start_timestamped_stream(
        messages,
        run,
        lambda df: start_query(
            enrich(df, codes), rollup_topic, alert_topic, run.part("results"), rule
        ),
    )


def _start_final(
    incidents: DataFrame,
    rollup_topic: Topic,
    alert_topic: Topic,
    run: StreamRun,
    rule: AlertRule,
) -> StreamingQuery:
    """Compute rollup and alert windows in a single aggregation so that the same watermark finalizes both."""

    def publish_batch(closed_windows: DataFrame, batch: Batch) -> None:
        is_rollup = F.col("primary_description").isNotNull()
        order = publish_order(Emit.FINAL)
        with cached(closed_windows):
            rollup_topic.publish(
                rollup_messages(
                    with_labels(closed_windows.filter(is_rollup)),
                    order,
                    "fallback_count",
                ),
                batch,
            )
            district_counts = closed_windows.filter(~is_rollup).withColumnRenamed(
                "fbi_index_count", "fbi_index_crimes"
            )
            alerts = with_share(district_counts, rule.days).filter(rule.fires())
            alert_topic.publish(alert_messages(alerts, order, "fallback_count"), batch)

    return run.start(
        _counts(incidents, _rollup_window(), _window(rule.days, F.lit(None))),
        publish_batch,
    )


def _start_early(
    incidents: DataFrame,
    rollup_topic: Topic,
    alert_topic: Topic,
    run: StreamRun,
    rule: AlertRule,
) -> StreamingQuery:
    """Union rollup updates with individual incidents so that one query can publish both rollups and early alerts."""
    publish_alerts = make_early_alert_publisher(
        incidents.sparkSession, alert_topic, run, rule
    )
    rollups = with_labels(_counts(incidents, _rollup_window()))
    order = publish_order(Emit.EARLY)
    updates = rollup_messages(rollups, order, "fallback_count").select(
        F.struct("*").alias("update")
    )
    arrivals = incidents.select(F.struct(*ARRIVAL_COLUMNS).alias("arrival"))

    def publish_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df):
            rollup_topic.publish(
                batch_df.filter(F.col("update").isNotNull()).select("update.*"), batch
            )
            publish_alerts(
                batch_df.filter(F.col("arrival").isNotNull()).select("arrival.*"), batch
            )

    return run.start(
        updates.unionByName(arrivals, allowMissingColumns=True),
        publish_batch,
        Emit.EARLY.output_mode,
    )


def _counts(incidents: DataFrame, *windows: Column) -> DataFrame:
    return (
        with_window_bounds(
            with_grace_watermark(incidents).select("*", F.inline(F.array(*windows))),
            F.col("start"),
            F.col("end"),
        )
        .withColumn("primary_description", F.col("category"))
        .groupBy(*WINDOW_BOUNDS, *GROUP_COLUMNS)
        .agg(
            *running_aggregates("label_time"),
            F.count_if("is_fallback").alias("fallback_count")
        )
    )


def _rollup_window() -> Column:
    return _window(ROLLUP_DAYS, F.col("primary_description"))


def _window(days: int, category: Column) -> Column:
    """Build a struct of an incident's window bounds and category. Alert windows span all categories and use null."""
    return F.struct(
        window_start("event_time", days).alias("start"),
        window_end("event_time", days).alias("end"),
        category.cast("string").alias("category"),
    )
