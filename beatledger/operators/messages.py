"""Encode and decode incident records as keyed JSON messages."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatledger.functions.formats import (
    format_json_number,
    parse_json_object,
    quote_json_numbers,
)
from beatledger.functions.text import ascii_lower, trim
from beatledger.functions.times import parse_timestamp, normalise_timestamp
from beatledger.operators.execution import materialize, with_column_once
from beatledger.operators.ordering import OrderedGroups, max_before
from beatledger.operators.records import (
    analytics_status,
    routing_key,
    status_or_malformed,
    with_event_time,
    with_typed_fields,
)
from beatledger.schemas import RECORD_COLUMNS, RECORD_FIELDS, RecordField

DECODED_COLUMNS = tuple(
    "event_time" if column == "date_text" else column for column in RECORD_COLUMNS
)


def with_parsed_body(
    messages: DataFrame, fields: str | None, text: Column | None = None
) -> DataFrame:
    """Parse ``fields`` from ``text`` (default ``msg_value``) into ``body``; null unless it is a single JSON object."""
    return with_column_once(
        messages,
        "body",
        parse_json_object(F.col("msg_value") if text is None else text, fields),
    )


def encode_records(records: DataFrame) -> DataFrame:
    """Add ``msg_key`` (the routing key) and ``msg_value`` (all nine fields as JSON, with explicit nulls)."""
    coordinate_fields = [field for field in RECORD_FIELDS if field.sql_type == "double"]
    other_fields = F.struct(
        *(
            F.col(field.column).alias(field.wire_name)
            for field in RECORD_FIELDS[: -len(coordinate_fields)]
        )
    )
    # Append the coordinates separately, because ``to_json`` uses scientific notation for values near zero.
    json_parts = [
        F.btrim(F.to_json(other_fields, {"ignoreNullFields": "false"}), F.lit("}"))
    ]
    for field in coordinate_fields:
        json_parts += [
            F.lit(f',"{field.wire_name}":'),
            format_json_number(F.col(field.column)),
        ]
    return records.withColumns(
        {"msg_key": routing_key(), "msg_value": F.concat(*json_parts, F.lit("}"))}
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add the record columns, ``event_time``, ``well_formed`` and ``status`` to batch or streaming messages.

    All fields are parsed as strings first, because producers may send numbers for text fields and strings for booleans.
    """
    parsed = with_parsed_body(
        messages,
        ", ".join(f"{field.wire_name}: string" for field in RECORD_FIELDS),
        _preserve_numeric_text(),
    )
    return _with_status(parsed, lambda field: F.col("body")[field.wire_name])


def decode_leniently(messages: DataFrame) -> DataFrame:
    """Decode like ``decode_messages``, with two fallbacks.

    A missing field falls back to the last case-insensitive key match. A date in a common alternative format with a
    time zone is normalised to the standard format, preserving the instant.
    """

    def get_field_text(field: RecordField) -> Column:
        case_insensitive_matches = F.filter(
            F.map_entries("body"),
            lambda entry: ascii_lower(entry["key"]) == field.wire_name.lower(),
        )
        exact_matches = F.filter(
            F.map_entries("body"), lambda entry: entry["key"] == field.wire_name
        )
        text = F.try_element_at(
            F.concat(case_insensitive_matches, exact_matches), F.lit(-1)
        )["value"]
        return normalise_timestamp(trim(text)) if field.column == "date_text" else text

    return _with_status(
        with_parsed_body(messages, None, _preserve_numeric_text()), get_field_text
    )


def decode_well_formed_records(messages: DataFrame) -> DataFrame:
    """Decode messages and drop the malformed ones."""
    return decode_messages(messages).filter("well_formed")


def decoded_fields() -> list[Column]:
    """Return the decoded record columns, set to null for malformed messages."""
    return [
        F.when(F.col("well_formed"), F.col(column)).alias(column)
        for column in DECODED_COLUMNS
    ]


def payload_or_receipt_time() -> Column:
    """Return a decoded message's date if valid, ``received_at`` if it is invalid, or null if it is missing."""
    # Only messages with null date text are reparsed. The variant type distinguishes a JSON null from a missing field.
    is_json_null = parse_json_object(F.col("msg_value"), "Date: variant")[
        "Date"
    ].isNotNull()
    has_date = F.when(F.col("date_text").isNull(), is_json_null).otherwise(True)
    return F.when(has_date, F.coalesce("event_time", "received_at"))


def assign_event_times(messages: DataFrame) -> DataFrame:
    """Assign each message an ``event_time`` and record its ``time_source``.

    The source is ``payload`` for a valid date, ``clock`` (the receipt time) for a date that is present but invalid,
    and otherwise ``partition`` (the maximum time assigned so far in the message's partition).
    """
    # The variant type distinguishes a JSON null from a missing field.
    raw_date = F.col("body.Date")
    parsed = with_column_once(
        with_parsed_body(messages, "Date: variant"),
        "stated",
        parse_timestamp(raw_date.try_cast("string")),
    )
    time_source = (
        F.when(F.col("stated").isNotNull(), "payload")
        .when(raw_date.isNotNull(), "clock")
        .otherwise("partition")
    )
    message_time = F.when(raw_date.isNotNull(), F.coalesce("stated", "received_at"))
    timestamped = materialize(
        parsed.select(
            "seq",
            "msg_partition",
            time_source.alias("time_source"),
            message_time.alias("own_time"),
        )
    )
    return (
        OrderedGroups(timestamped, ["msg_partition"], "seq")
        .scan(timestamped, partition_time=max_before("own_time"))
        .select(
            "seq",
            "msg_partition",
            "time_source",
            F.coalesce("own_time", "partition_time").alias("event_time"),
        )
    )


def _preserve_numeric_text() -> Column:
    """Quote numbers in the string fields of ``msg_value`` so that parsing does not turn ``7.50`` into ``7.5``."""
    return quote_json_numbers(
        F.col("msg_value"),
        (field.wire_name for field in RECORD_FIELDS if field.sql_type == "string"),
    )


def _with_status(
    parsed: DataFrame, get_field_text: Callable[[RecordField], Column]
) -> DataFrame:
    typed_records = with_typed_fields(
        parsed, get_field_text, intact=F.col("body").isNotNull()
    )
    return with_event_time(typed_records.drop("body")).withColumn(
        "status", status_or_malformed(analytics_status())
    )
