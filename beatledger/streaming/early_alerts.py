"""Early alerts that evaluate the running share of index crimes after every message.

A windowed aggregation only emits results at the end of each micro-batch, so it would miss a share that exceeds the
threshold and drops back within one batch. A stateful function keyed by district would catch this, but would process a
hot district's entire backlog in one task. Instead, each batch is replayed using running sums computed in slices and
seeded from a small state table of open windows. This makes alerts independent of batch boundaries.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from beatledger.operators.alerts import (
    SHARE_COUNTS,
    SHARE_KEY,
    DEFAULT_ALERT_RULE,
    AlertRule,
    with_alert_window,
    with_share,
)
from beatledger.operators.envelopes import alert_messages
from beatledger.operators.execution import broadcast_if_small, cached
from beatledger.operators.lateness import is_late
from beatledger.operators.ordering import OrderedGroups, max_before, running_count
from beatledger.sinks.append_table import Batch
from beatledger.sinks.keyed_table import KeyedTable
from beatledger.sources.code_file import CodeFile
from beatledger.sources.topics import Topic
from beatledger.streaming.incidents import read_incident_stream
from beatledger.streaming.run import BatchHandler, StreamRun

ARRIVAL_COLUMNS = ("seq", "district", "event_time", "is_index")

_OPEN_WINDOW_SCHEMA = "window_start timestamp, district string, fbi_index_crimes bigint, total_crimes bigint, newest_time timestamp"


def start_early_alerts(
    source: Topic,
    code_file: CodeFile,
    target: Topic,
    run: StreamRun,
    rule: AlertRule = DEFAULT_ALERT_RULE,
) -> StreamingQuery:
    """Publish an alert envelope, keyed by district, for each message that triggers the rule. None are retracted."""
    arrivals = read_incident_stream(source, code_file).select(*ARRIVAL_COLUMNS)
    return run.start(
        arrivals, make_early_alert_publisher(arrivals.sparkSession, target, run, rule)
    )


def make_early_alert_publisher(
    spark: SparkSession, target: Topic, run: StreamRun, rule: AlertRule
) -> BatchHandler:
    """Create a handler for micro-batches with ``ARRIVAL_COLUMNS``. Window state is stored under the checkpoint path."""
    open_windows = KeyedTable(
        spark, f"{run.checkpoint}/windows", _OPEN_WINDOW_SCHEMA, "district"
    )

    def publish_batch(batch_df: DataFrame, batch: Batch) -> None:
        if open_windows.has(batch):
            return
        with cached(batch_df), cached(
            _replay_arrivals(batch_df, open_windows.read(), rule)
        ) as running_totals:
            target.publish(
                alert_messages(
                    with_share(running_totals.filter(rule.fires()), rule.days),
                    F.col("seq"),
                ),
                batch,
            )
            open_windows.merge(
                _get_latest_window_state(running_totals),
                lambda stored, updates: _filter_open_windows(
                    stored.unionByName(updates), rule
                ),
                batch,
            )

    return publish_batch


def _replay_arrivals(
    arrivals: DataFrame, open_windows: DataFrame, rule: AlertRule
) -> DataFrame:
    """Drop late records and return the rest with their window's inclusive running counts, computed in ``seq`` order."""
    district_groups = OrderedGroups(arrivals, ["district"], "seq")
    district_state = open_windows.groupBy("district").agg(
        F.max("newest_time").alias("stored_time"),
        F.map_from_entries(
            F.collect_list(F.struct("window_start", F.struct(*SHARE_COUNTS)))
        ).alias("stored_counts"),
    )
    on_time_arrivals = (
        district_groups.scan(
            with_alert_window(arrivals, rule.days), batch_time=max_before("event_time")
        )
        .join(broadcast_if_small(district_state), "district", "left")
        .withColumn("stream_time", F.greatest("batch_time", "stored_time"))
        .filter(~is_late(rule.days))
        .withColumn("before", F.col("stored_counts")[F.col("window_start")])
    )
    batch_aggregates = {
        "fbi_index_crimes": running_count("is_index"),
        "total_crimes": running_count(),
    }
    return district_groups.scan(
        on_time_arrivals, within=["window_start"], **batch_aggregates
    ).select(
        "seq",
        *SHARE_KEY,
        *(
            (F.zeroifnull(F.col("before")[name]) + F.col(name)).alias(name)
            for name in SHARE_COUNTS
        ),
        F.col("event_time").alias("newest_time"),
    )


def _get_latest_window_state(windows: DataFrame) -> DataFrame:
    return windows.groupBy(*SHARE_KEY).agg(
        *(F.max(name).alias(name) for name in (*SHARE_COUNTS, "newest_time"))
    )


def _filter_open_windows(windows: DataFrame, rule: AlertRule) -> DataFrame:
    return (
        _get_latest_window_state(windows)
        .withColumn(
            "stream_time", F.max("newest_time").over(Window.partitionBy("district"))
        )
        .filter(~is_late(rule.days, time="window_start"))
    )
