"""Schemas for incident records, result messages and stored tables."""

from dataclasses import dataclass
from typing import NamedTuple


class RecordField(NamedTuple):
    """An incident record field: its name in CSV headers and JSON, its column name and its SQL type."""

    wire_name: str
    column: str
    sql_type: str


# Incident record fields, in standard CSV header order.
RECORD_FIELDS = (
    RecordField("ID", "incident_id", "string"),
    RecordField("Date", "date_text", "string"),
    RecordField("IUCR", "iucr", "string"),
    RecordField("Arrest", "arrest", "boolean"),
    RecordField("Domestic", "domestic", "boolean"),
    RecordField("District", "district", "string"),
    RecordField("ComArea", "com_area", "string"),
    RecordField("Latitude", "latitude", "double"),
    RecordField("Longitude", "longitude", "double"),
)
RECORD_COLUMNS = tuple(field.column for field in RECORD_FIELDS)
CONTENT_COLUMNS = tuple(column for column in RECORD_COLUMNS if column != "incident_id")
RECORD_SCHEMA = ", ".join(f"{field.column} {field.sql_type}" for field in RECORD_FIELDS)

MESSAGE_SCHEMA = "seq bigint, received_at timestamp, msg_partition int, msg_key string, msg_value string"
MESSAGE_COLUMNS = ("seq", "received_at", "msg_partition", "msg_key", "msg_value")

TABLE_SCHEMAS = {
    "incidents": f"seq bigint, received_at timestamp, {RECORD_SCHEMA}",
    "incident_lines": "file_name string, line_no bigint, line_text string",
    "incident_messages": MESSAGE_SCHEMA,
    "offence_codes": (
        "line_no bigint, iucr string, primary_description string, secondary_description string, index_code string"
    ),
    "code_lines": "line_no bigint, line_text string",
    "rollup_messages": MESSAGE_SCHEMA,
    "alert_messages": MESSAGE_SCHEMA,
}

# Maps envelope wire types to serving table column types.
SERVING_TYPES = {
    "string": "string",
    "int32": "int",
    "int64": "bigint",
    "float": "decimal(5,2)",
}


class PayloadField(NamedTuple):
    """A result message field, with the maximum character length of its serving column."""

    name: str
    wire_type: str
    max_length: int | None = None

    @property
    def serving_type(self) -> str:
        return SERVING_TYPES[self.wire_type]


@dataclass(frozen=True)
class ResultFormat:
    """A result type's message payload schema and the serving column that stores each row's first-insert time."""

    name: str
    title: str
    inserted_at: str
    fields: tuple[PayloadField, ...]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]


# Consumer contracts for the two result types: payload field order and serving column length limits.
ROLLUP_FORMAT = ResultFormat(
    name="rollup",
    title="Aggregates",
    inserted_at="created_at",
    fields=(
        PayloadField("year_month", "string", 7),
        PayloadField("primary_description", "string", 100),
        PayloadField("district", "string", 10),
        PayloadField("total_crimes", "int32"),
        PayloadField("arrest_count", "int32"),
        PayloadField("domestic_count", "int32"),
        PayloadField("fbi_index_count", "int32"),
    ),
)

ALERT_FORMAT = ResultFormat(
    name="alert",
    title="Anomalies",
    inserted_at="detected_at",
    fields=(
        PayloadField("window_start", "string", 30),
        PayloadField("window_end", "string", 30),
        PayloadField("district", "string", 10),
        PayloadField("fbi_index_crimes", "int64"),
        PayloadField("total_crimes", "int64"),
        PayloadField("fbi_percentage", "float"),
    ),
)
