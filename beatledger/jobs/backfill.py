"""Backfill both serving tables from a folder of exports by running the full pipeline as one batch job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatledger.functions.times import format_window_bound
from beatledger.jobs.load import report_audit
from beatledger.operators.alerts import DEFAULT_ALERT_RULE, AlertRule, find_alerts
from beatledger.operators.codes import enrich
from beatledger.operators.envelopes import window_order
from beatledger.operators.execution import cached
from beatledger.operators.exports import line_order
from beatledger.operators.records import filter_countable, with_event_time
from beatledger.operators.rollups import aggregate_by_window
from beatledger.session import new_work_folder
from beatledger.sinks.append_table import AppendTable, Batch
from beatledger.sinks.serving_table import ServingTable
from beatledger.sources.code_file import CodeFile
from beatledger.sources.export_folder import ExportFolder

# Backfill sequence numbers start far below zero so any message from a live topic takes precedence.
_BACKFILL_SEQ_BASE = -(2**62)
_INPUT_COLUMNS = (
    "file_name",
    "line_no",
    "event_time",
    "iucr",
    "district",
    "arrest",
    "domestic",
)


def backfill_serving_tables(
    spark: SparkSession,
    folder: ExportFolder,
    code_file: CodeFile,
    rollup_table: ServingTable,
    alert_table: ServingTable,
    rule: AlertRule = DEFAULT_ALERT_RULE,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Validate and enrich the exports, upsert their rollups and alerts, and return the load audit.

    Late records are never dropped. When windows share a key, the latest is kept, and rows written by a live job are
    never overwritten. Reruns are idempotent for both tables. Results too large for their table are written under
    ``quarantine_path``, which defaults to a location in the shared folder.
    """
    codes_df = code_file.load(spark)
    exports = folder.read(spark)
    write_order = _BACKFILL_SEQ_BASE + window_order()
    quarantine_path = quarantine_path or new_work_folder(spark, "oversized-results")
    with cached(
        with_event_time(exports.accepted()).select(*_INPUT_COLUMNS)
    ) as accepted_df:
        incidents_df = enrich(filter_countable(accepted_df), codes_df)
        rollups_df = aggregate_by_window(incidents_df, arrival=line_order()).withColumn(
            "write_order", write_order
        )
        _upsert(rollup_table, rollups_df, quarantine_path)

        alerts_df = find_alerts(incidents_df, rule).withColumns(
            {"id": F.col("district"), "write_order": write_order}
        )
        window_bounds = {
            name: format_window_bound(name) for name in ("window_start", "window_end")
        }
        _upsert(alert_table, alerts_df.withColumns(window_bounds), quarantine_path)
        return report_audit(exports, accepted_df)


def read_backfilled(table: ServingTable) -> DataFrame:
    """Read a table written only by backfills, deriving the ``window_start`` timestamp from ``write_order``."""
    window_start = F.timestamp_seconds(F.col("write_order") - _BACKFILL_SEQ_BASE)
    return (
        table.read_with_orders()
        .withColumn("window_start", window_start)
        .drop("insert_order", "write_order")
    )


def _upsert(table: ServingTable, results_df: DataFrame, quarantine_path: str) -> None:
    inserted_at_col = table.result.inserted_at
    updates_df = results_df.join(
        table.read().select("id", inserted_at_col), "id", "left"
    ).withColumns(
        {
            inserted_at_col: F.coalesce(inserted_at_col, F.current_timestamp()),
            "insert_order": F.lit(_BACKFILL_SEQ_BASE),
        }
    )
    quarantine_table = AppendTable(
        results_df.sparkSession, f"{quarantine_path}/{table.result.name}s"
    )
    table.upsert_or_set_aside(updates_df, quarantine_table, Batch.one_off())
