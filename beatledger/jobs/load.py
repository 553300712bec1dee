"""Load a folder of CSV exports into the incident topic."""

import logging
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatledger.jobs.quarantine import quarantine_lines
from beatledger.operators.execution import broadcast_if_small, cached, materialize
from beatledger.operators.exports import AUDIT_TOTAL, Exports
from beatledger.operators.messages import encode_records
from beatledger.operators.ordering import with_preceding_sum
from beatledger.sinks.append_table import Batch
from beatledger.sources.export_folder import ExportFolder
from beatledger.sources.topics import Topic

logger = logging.getLogger(__name__)


def load_folder(
    spark: SparkSession,
    folder: ExportFolder,
    topic: Topic,
    quarantine: str | None = None,
) -> DataFrame:
    """Publish each accepted record as a keyed JSON message, and return an audit with per-file and total counts.

    Invalid lines are counted, skipped and, if ``quarantine`` is set, written to that folder. Each line is parsed
    once, and the audit counts the records that were actually published.
    """
    exports = folder.read(spark)
    with cached(exports.judged) if quarantine else nullcontext():
        published_df = topic.publish(encode_export_messages(exports), Batch.one_off())
        if quarantine:
            quarantine_lines(exports, quarantine)
    return report_audit(exports, published_df)


def encode_export_messages(exports: Exports) -> DataFrame:
    """Encode the accepted records. ``seq`` is the line number across all files, preserving file and line order."""
    offsets_df = with_preceding_sum(
        exports.files, "lines_before", F.col("data_lines") + 1, "file_name"
    )
    records_df = exports.accepted().join(broadcast_if_small(offsets_df), "file_name")
    seq = (F.col("lines_before") + F.col("line_no")).alias("seq")
    return encode_records(records_df).select(seq, "file_name", "msg_key", "msg_value")


def report_audit(exports: Exports, accepted_df: DataFrame) -> DataFrame:
    """Compute the load audit and log its totals."""
    audit_df = materialize(exports.audit(accepted_df))
    totals = audit_df.filter(F.col("file_name") == AUDIT_TOTAL).first()
    logger.info(
        "Accepted %d records and skipped %d; success rate: %s",
        totals.sent,
        totals.skipped,
        totals.success_rate,
    )
    return audit_df
