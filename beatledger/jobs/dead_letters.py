"""Dead-letter replay: repair and republish messages rejected only for non-standard formatting."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatledger.operators.execution import cached
from beatledger.operators.messages import decode_leniently, encode_records
from beatledger.operators.records import OK
from beatledger.schemas import (
    MESSAGE_COLUMNS,
    MESSAGE_SCHEMA,
    RECORD_COLUMNS,
    RECORD_SCHEMA,
)
from beatledger.sinks.append_table import AppendTable, Batch
from beatledger.sources.topics import Topic
from beatledger.storage import StoragePath

RESENT = "resent"

_JOURNAL_SCHEMA = f"{MESSAGE_SCHEMA}, outcome string, mended struct<{RECORD_SCHEMA}, event_time timestamp>"


def replay_dead_letters(
    spark: SparkSession, dead_letter_path: str, journal_path: str, topic: Topic
) -> DataFrame:
    """Republish the dead letters that ``decode_leniently`` accepts, and return the outcomes of all runs so far.

    The journal stores each original message with its ``outcome`` and, if resent, the repaired record in ``mended``.
    Messages already in the journal are never reprocessed. Outcomes are written before publishing, so the next run can
    recover from a failure between the two steps.
    """
    marker_dir = StoragePath(spark, f"{journal_path}/sent")
    outcomes_table = AppendTable(spark, f"{journal_path}/outcomes")
    producer_id = uuid.uuid5(uuid.NAMESPACE_URL, marker_dir.full_name()).hex

    def get_next_batch() -> Batch:
        return Batch(f"{producer_id}-{len(marker_dir.names())}")

    def publish_batch(batch: Batch) -> None:
        replay_df = outcomes_table.read_batch(batch, _JOURNAL_SCHEMA).filter(
            F.col("outcome") == RESENT
        )
        topic.publish(
            encode_records(replay_df.select("seq", "mended.*")).select(
                "seq", "msg_key", "msg_value"
            ),
            batch,
        )
        (marker_dir / batch.writer).write_text("")

    if outcomes_table.has(get_next_batch()):
        publish_batch(get_next_batch())
    dead_letters_df = (
        AppendTable(spark, dead_letter_path).read(MESSAGE_SCHEMA).distinct()
    )
    with cached(
        dead_letters_df.join(
            outcomes_table.read(_JOURNAL_SCHEMA), ["msg_partition", "seq"], "left_anti"
        )
    ) as unprocessed_df:
        if not unprocessed_df.isEmpty():
            outcomes_table.append(
                _classify_dead_letters(unprocessed_df), get_next_batch()
            )
            publish_batch(get_next_batch())
    return outcomes_table.read(_JOURNAL_SCHEMA)


def _classify_dead_letters(dead_letters_df: DataFrame) -> DataFrame:
    is_recoverable = F.col("status") == OK
    return decode_leniently(dead_letters_df).select(
        *MESSAGE_COLUMNS,
        F.when(is_recoverable, RESENT).otherwise(F.col("status")).alias("outcome"),
        F.when(is_recoverable, F.struct(*RECORD_COLUMNS, "event_time")).alias("mended"),
    )
