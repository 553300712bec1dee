"""Results as self-describing ``{"schema": ..., "payload": ...}`` messages, and the checks that guard their tables."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatledger.functions.times import window_bound_text
from beatledger.operators.execution import with_column_once
from beatledger.operators.messages import with_body
from beatledger.schemas import ALERT_FORMAT, ROLLUP_FORMAT, PayloadField, ResultFormat

# The limits of a serving table's key and percentage columns.
MAX_KEY_LENGTH = 255
MAX_PERCENTAGE = 999.99

_READ_AS = {"string": "string", "int32": "bigint", "int64": "bigint", "float": "double"}


def envelope(result: ResultFormat, **overrides: Column) -> Column:
    """Wrap the result's columns, or the expressions given in their place, in an envelope."""
    described = [
        {"field": field.name, "type": field.wire_type, "optional": False}
        for field in result.fields
    ]
    schema = json.dumps(
        {"type": "struct", "optional": False, "version": 1, "fields": described},
        separators=(",", ":"),
    )
    payload = F.struct(
        *(overrides.get(name, F.col(name)).alias(name) for name in result.columns)
    )
    return F.concat(
        F.lit(f'{{"schema":{schema},"payload":'), F.to_json(payload), F.lit("}")
    )


def window_order() -> Column:
    """Order final results as their windows close, so that the latest window of a key is written last."""
    return F.unix_seconds("window_start")


def rollup_messages(rollups: DataFrame, order: Column, *headers: str) -> DataFrame:
    """Encode rollups as messages keyed by ``id``. The payload lacks the window, so the group's columns ride along."""
    return rollups.select(
        order.alias("seq"),
        "window_start",
        "primary_description",
        "district",
        *headers,
        F.col("id").alias("msg_key"),
        envelope(ROLLUP_FORMAT).alias("msg_value"),
    )


def alert_messages(alerts: DataFrame, order: Column, *headers: str) -> DataFrame:
    """Encode alerts as messages keyed by district."""
    bounds = {name: window_bound_text(name) for name in ("window_start", "window_end")}
    return alerts.select(
        order.alias("seq"),
        "window_start",
        *headers,
        F.col("district").alias("msg_key"),
        envelope(ALERT_FORMAT, **bounds).alias("msg_value"),
    )


def open_envelopes(messages: DataFrame, result: ResultFormat) -> DataFrame:
    """Add the payload's columns, and a ``reason`` for each message that its serving table could not take."""
    payload_fields = ", ".join(f"{name}: variant" for name in result.columns)
    parsed = with_body(
        messages, f"schema: struct<type: string>, payload: struct<{payload_fields}>"
    )
    opened = parsed.withColumns(
        {
            field.name: _raw(field).try_cast(_READ_AS[field.wire_type])
            for field in result.fields
        }
    )
    reason = (
        F.when(
            F.col("msg_key").isNull() | (F.length("msg_key") > MAX_KEY_LENGTH),
            "bad_key",
        )
        .when(F.col("msg_value").isNull(), "null_value")
        .when(
            F.col("body.schema").isNull() | F.col("body.payload").isNull(),
            "no_envelope",
        )
    )
    for field in result.fields:
        reason = reason.when(~_is_of_kind(field), "bad_field")
    for field in result.fields:
        reason = reason.when(~fits_table(field), "too_large")
    return with_column_once(opened, "reason", reason).drop("body")


def sound_messages(messages: DataFrame, result: ResultFormat) -> DataFrame:
    """Open the envelopes and keep those that the serving table can take."""
    return (
        open_envelopes(messages, result).filter(F.col("reason").isNull()).drop("reason")
    )


def unsound_messages(messages: DataFrame, result: ResultFormat) -> DataFrame:
    """Give each message that would stop a table writer once, unchanged, with its topic and the reason."""
    unsound = open_envelopes(messages, result).filter(F.col("reason").isNotNull())
    return unsound.select(
        F.lit(result.name).alias("topic"), *messages.columns, "reason"
    ).distinct()


def fits_table(field: PayloadField) -> Column:
    """Tell whether the column of this name is within the limit of its serving column."""
    value = F.col(field.name)
    if field.wire_type == "string":
        return F.length(value) <= field.max_length
    if field.wire_type == "float":
        return F.abs(value) <= MAX_PERCENTAGE
    return value.try_cast(field.serving_type).isNotNull()


def _raw(field: PayloadField) -> Column:
    return F.col("body.payload")[field.name]


def _is_of_kind(field: PayloadField) -> Column:
    kind = F.coalesce(F.schema_of_variant(_raw(field)), F.lit("VOID"))
    if field.wire_type == "string":
        return kind == "STRING"
    # A JSON integer beyond 64 bits is read as a decimal of 19 to 38 digits.
    other_kinds = (
        r"\A(?:DECIMAL|DOUBLE)"
        if field.wire_type == "float"
        else r"\ADECIMAL\((?:19|[23]\d),0\)"
    )
    return (kind == "BIGINT") | kind.rlike(other_kinds)
