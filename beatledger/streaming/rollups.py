"""Streaming incident counts by time window, offence category and district."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from beatledger.functions.measures import (
    ROLLUP_COUNTS,
    ROLLUP_COUNTS_SCHEMA,
    build_rollup_aggregates,
)
from beatledger.functions.times import utc_midnight, utc_month, year_month
from beatledger.operators.envelopes import rollup_messages, window_order
from beatledger.operators.rollups import GROUP_COLUMNS, ROLLUP_DAYS, with_labels
from beatledger.schemas import ROLLUP_FORMAT
from beatledger.sinks.append_table import AppendTable, Batch
from beatledger.sinks.serving_table import ServingTable
from beatledger.sources.code_file import CodeFile
from beatledger.sources.topics import Topic
from beatledger.streaming.incidents import (
    WINDOW_BOUNDS,
    assign_windows,
    read_incident_stream,
    with_window_bounds,
    with_grace_watermark,
)
from beatledger.streaming.run import Emit, StreamRun

MONTH_SCHEMA = f"year_month string, primary_description string, district string, {ROLLUP_COUNTS_SCHEMA}"


def running_aggregates(label_time_column: str = "event_time") -> list[Column]:
    """Return aggregate expressions for a group's label timestamp, latest ``seq`` and rollup counts."""
    return [
        F.min_by(label_time_column, "seq").alias("first_time"),
        F.max("seq").alias("last_seq"),
        *build_rollup_aggregates(),
    ]


def publish_order(emit: Emit) -> Column:
    """Return the sort column for results that share a key: ``last_seq`` in early mode, window order in final mode."""
    return F.col("last_seq") if emit is Emit.EARLY else window_order()


def start_rollups(
    source: Topic, code_file: CodeFile, target: Topic, emit: Emit, run: StreamRun
) -> StreamingQuery:
    """Publish 30-day rollups as envelopes keyed by their ``id``."""

    def publish_batch(batch_df: DataFrame, batch: Batch) -> None:
        target.publish(rollup_messages(batch_df, publish_order(emit)), batch)

    return run.start(
        _build_streaming_rollups(source, code_file), publish_batch, emit.output_mode
    )


def start_rollup_table(
    source: Topic, code_file: CodeFile, table: ServingTable, run: StreamRun
) -> StreamingQuery:
    """Upsert running rollups directly into the serving table. If windows share a key, the latest update wins.

    Updates that are too large for the table are written to the ``quarantine`` directory under the checkpoint path.
    """
    rollups = _build_streaming_rollups(
        source,
        code_file,
        F.min_by("received_at", "seq").alias(ROLLUP_FORMAT.inserted_at),
        F.min("seq").alias("insert_order"),
    )
    quarantine = AppendTable(rollups.sparkSession, f"{run.checkpoint}/quarantine")

    def upsert_batch(batch_df: DataFrame, batch: Batch) -> None:
        table.upsert_or_set_aside(batch_df, quarantine, batch)

    return run.start(
        rollups.withColumn("write_order", publish_order(Emit.EARLY)),
        upsert_batch,
        Emit.EARLY.output_mode,
    )


def start_month_rollups(
    source: Topic, code_file: CodeFile, target: AppendTable, run: StreamRun
) -> StreamingQuery:
    """Append each calendar month's final counts once event time is one day past the end of the month."""
    month = utc_month("event_time")
    bounds = utc_midnight(month), utc_midnight(F.add_months(month, 1))
    monthly_counts = (
        with_window_bounds(
            with_grace_watermark(read_incident_stream(source, code_file)), *bounds
        )
        .groupBy(*WINDOW_BOUNDS, *GROUP_COLUMNS)
        .agg(*build_rollup_aggregates())
        .select(
            year_month("window_start").alias("year_month"),
            *GROUP_COLUMNS,
            *ROLLUP_COUNTS,
        )
    )
    return run.start(monthly_counts, target.append)


def _build_streaming_rollups(
    source: Topic, code_file: CodeFile, *extra_aggregates: Column
) -> DataFrame:
    grouped = assign_windows(
        read_incident_stream(source, code_file), ROLLUP_DAYS
    ).groupBy(*WINDOW_BOUNDS, *GROUP_COLUMNS)
    return with_labels(grouped.agg(*running_aggregates(), *extra_aggregates))
