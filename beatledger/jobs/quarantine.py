"""Quarantine invalid input records unchanged so that they can be fixed and replayed."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatledger.operators.envelopes import get_invalid_messages
from beatledger.operators.execution import materialize
from beatledger.operators.exports import Exports
from beatledger.operators.messages import decode_messages, decoded_fields
from beatledger.operators.records import OK
from beatledger.schemas import MESSAGE_COLUMNS, ResultFormat
from beatledger.sinks.append_table import AppendTable, Batch


def quarantine_lines(exports: Exports, quarantine_dir: str) -> DataFrame:
    """Quarantine the CSV lines rejected by the loader and return the written rows."""
    return _write_to_quarantine(exports.rejected(), quarantine_dir)


def quarantine_envelopes(
    topics: Mapping[ResultFormat, DataFrame], quarantine_dir: str
) -> DataFrame:
    """Quarantine the result messages that would make a table writer fail and return the written rows."""
    invalid_dfs = (
        get_invalid_messages(messages, result_format)
        for result_format, messages in topics.items()
    )
    return _write_to_quarantine(
        reduce(DataFrame.unionByName, invalid_dfs), quarantine_dir
    )


def decode_with_dead_letters(messages: DataFrame, quarantine_dir: str) -> DataFrame:
    """Decode incident messages once, quarantine those that are not ``ok``, and return all of them with their status."""
    dead_letter = F.when(F.col("status") != OK, F.struct(*MESSAGE_COLUMNS)).alias(
        "letter"
    )
    decoded = materialize(
        decode_messages(messages).select(
            "seq", "status", *decoded_fields(), dead_letter
        )
    )
    _write_to_quarantine(
        decoded.filter(F.col("letter").isNotNull()).select("letter.*", "status"),
        quarantine_dir,
    )
    return decoded.drop("letter")


def _write_to_quarantine(df: DataFrame, quarantine_dir: str) -> DataFrame:
    table = AppendTable(df.sparkSession, quarantine_dir)
    batch = Batch.one_off()
    table.append(df.hint("rebalance"), batch)
    return table.read_batch(batch, df.schema)
