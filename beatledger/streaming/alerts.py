"""Streaming alerts on closed tumbling or sliding windows, and per-district alert state transitions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from beatledger.functions.measures import build_share_aggregates
from beatledger.operators.alerts import (
    ALERT_COLUMNS,
    DEFAULT_ALERT_RULE,
    AlertRule,
    with_share,
)
from beatledger.operators.envelopes import alert_messages, window_order
from beatledger.operators.execution import cached
from beatledger.sinks.append_table import AppendTable, Batch
from beatledger.sinks.keyed_table import KeyedTable, replace_by
from beatledger.sources.code_file import CodeFile
from beatledger.sources.topics import Topic
from beatledger.streaming.incidents import (
    WINDOW_BOUNDS,
    assign_windows,
    read_incident_stream,
)
from beatledger.streaming.run import StreamRun

TRANSITION_SCHEMA = "district string, window_start timestamp, transition string, total_crimes bigint, fbi_percentage double"


def start_final_alerts(
    source: Topic,
    code_file: CodeFile,
    target: Topic,
    run: StreamRun,
    rule: AlertRule = DEFAULT_ALERT_RULE,
    slide_days: int | None = None,
) -> StreamingQuery:
    """Publish each alert once, when its window closes, as an envelope keyed by district.

    Set ``slide_days`` to use sliding windows, which catch surges that span two tumbling windows.
    """

    def process_batch(alerts: DataFrame, batch: Batch) -> None:
        target.publish(alert_messages(alerts, window_order()), batch)

    return run.start(
        _aggregate_closed_window_shares(
            source, code_file, rule.days, slide_days
        ).filter(rule.fires()),
        process_batch,
    )


def start_alert_transitions(
    source: Topic,
    code_file: CodeFile,
    target: AppendTable,
    run: StreamRun,
    rule: AlertRule = DEFAULT_ALERT_RULE,
) -> StreamingQuery:
    """Append a row whenever a closed window raises or clears a district's alert.

    Districts start with no active alert, and empty windows leave the state unchanged. State is stored in the
    checkpoint directory.
    """
    shares = _aggregate_closed_window_shares(source, code_file, rule.days).withColumn(
        "in_alert", rule.fires()
    )
    state_table = KeyedTable(
        shares.sparkSession,
        f"{run.checkpoint}/districts",
        "district string, was_in_alert boolean",
        "district",
    )

    def process_batch(closed_windows: DataFrame, batch: Batch) -> None:
        with cached(closed_windows):
            # Publish before updating state, so a retry either sees the previous state or finds the batch published.
            target.append(
                _detect_transitions(closed_windows, state_table.read()), batch
            )
            latest_states = closed_windows.groupBy("district").agg(
                F.max_by("in_alert", "window_start").alias("was_in_alert")
            )
            state_table.merge(latest_states, replace_by("district"))

    return run.start(shares, process_batch)


def _aggregate_closed_window_shares(
    source: Topic, code_file: CodeFile, window_days: int, slide_days: int | None = None
) -> DataFrame:
    grouped = assign_windows(
        read_incident_stream(source, code_file), window_days, slide_days
    ).groupBy(*WINDOW_BOUNDS, "district")
    return with_share(grouped.agg(*build_share_aggregates()), window_days).select(
        *ALERT_COLUMNS
    )


def _detect_transitions(closed_windows: DataFrame, states: DataFrame) -> DataFrame:
    previous_in_alert = F.lag("in_alert").over(
        Window.partitionBy("district").orderBy("window_start")
    )
    transition = (
        F.when(F.col("in_alert"), "raised").otherwise("cleared").alias("transition")
    )
    return (
        closed_windows.join(states, "district", "left")
        .withColumn(
            "was_in_alert", F.coalesce(previous_in_alert, "was_in_alert", F.lit(False))
        )
        .filter(F.col("in_alert") != F.col("was_in_alert"))
        .select(
            "district", "window_start", transition, "total_crimes", "fbi_percentage"
        )
    )
