"""Small inputs with results worked out by hand, and helpers to build more. All of it is made up for the tests."""

import csv
import json
from collections.abc import Iterable
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from beatledger.schemas import MESSAGE_SCHEMA, RECORD_FIELDS, TABLE_SCHEMAS

INDEX_CODE = "0110"
NON_INDEX_CODE = "0486"

CODE_FILE_TEXT = """\
IUCR,PRIMARY DESCRIPTION,SECONDARY DESCRIPTION,INDEX CODE
110,HOMICIDE,padded code,I
041A,BATTERY,lettered code,I
486,BATTERY ,trailing spaces ,N
0820,OLD NAME,replaced by the next line,N
820,THEFT,last line wins,I
915,MOTOR VEHICLE THEFT,"quoted, with a comma",I
777,SHORT ROW
"""

HEADER = "ID,Date,IUCR,Arrest,Domestic,District,ComArea,Latitude,Longitude"

# Records 1, 5 and 6 are on the boundaries of a 7-day window. Record 5 has an unpadded code with no lookup match.
EXPORT_TEXT = f"""\
{HEADER}
1,2023-01-12T00:00:00.000Z,0110,True,False,1,32,41.88,-87.63
2,2023-01-13T10:00:00.000Z,0486,False,True,1,32,41.88,-87.63
3,2023-01-14T10:00:00.000Z,041A,True,True,1,32,,
4,2023-01-15T10:00:00.000Z,0820,False,False,12,28,41.87,-87.66
5,2023-01-18T23:59:59.999Z,110,False,False,12,28,90,-180
6,2023-01-19T00:00:00.000Z,0915,False,False,12,28,41.87,-87.66
7,2023-01-24T10:00:00.000Z,0110,False,False,1,32,41.88,-87.63
8,2023-02-05T10:00:00.000Z,0110,True,False,1,32,41.88,-87.63
"""


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def date_text(time: str | datetime) -> str:
    timestamp = utc(time) if isinstance(time, str) else time
    return timestamp.isoformat(timespec="milliseconds").replace("+00:00", "Z")


def record(time: str | datetime = "2023-01-15 10:00", **changes) -> dict:
    """Build a valid index crime record in district 1, overriding its fields with ``changes``."""
    defaults = {
        "incident_id": "1",
        "date_text": date_text(time),
        "iucr": INDEX_CODE,
        "arrest": False,
        "domestic": False,
        "district": "1",
        "com_area": "32",
        "latitude": 41.88,
        "longitude": -87.63,
    }
    return defaults | changes


def sample_records() -> list[dict]:
    """Parse ``EXPORT_TEXT`` into records."""
    parsers = {
        "string": str,
        "boolean": lambda text: text == "True",
        "double": lambda text: float(text) if text else None,
    }
    return [
        {
            field.column: parsers[field.sql_type](row[field.wire_name])
            for field in RECORD_FIELDS
        }
        for row in csv.DictReader(EXPORT_TEXT.splitlines())
    ]


def as_json(fields: dict) -> str:
    return json.dumps(
        {field.wire_name: fields[field.column] for field in RECORD_FIELDS}
    )


def envelope_text(**payload) -> str:
    return json.dumps({"schema": {}, "payload": payload})


def rollup_text(**changes) -> str:
    counts = {
        "total_crimes": 3,
        "arrest_count": 1,
        "domestic_count": 0,
        "fbi_index_count": 2,
    }
    return envelope_text(
        **{
            "year_month": "2023-01",
            "primary_description": "THEFT",
            "district": "1",
            **counts,
            **changes,
        }
    )


def alert_text(**changes) -> str:
    window = {
        "window_start": "2023-01-12T00:00:00Z",
        "window_end": "2023-01-19T00:00:00Z",
        "district": "1",
    }
    return envelope_text(
        **{
            **window,
            "fbi_index_crimes": 2,
            "total_crimes": 3,
            "fbi_percentage": 2 / 3 * 100,
            **changes,
        }
    )


def with_arrival_metadata(rows: Iterable[dict], first_seq: int = 1) -> list[dict]:
    """Add default ``seq``, ``received_at`` and ``msg_partition`` values to rows that omit them."""
    defaults = {"received_at": utc("2023-03-01"), "msg_partition": 0}
    return [{"seq": seq, **defaults, **row} for seq, row in enumerate(rows, first_seq)]


def arrow_table(rows: list[dict], schema: str) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema)))


def make_frame(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, schema))


def records_frame(
    spark: SparkSession, records: Iterable[dict], first_seq: int = 1
) -> DataFrame:
    return make_frame(
        spark, with_arrival_metadata(records, first_seq), TABLE_SCHEMAS["incidents"]
    )


def messages_frame(
    spark: SparkSession, messages: Iterable[dict], first_seq: int = 1
) -> DataFrame:
    return make_frame(spark, with_arrival_metadata(messages, first_seq), MESSAGE_SCHEMA)


def collect_sorted_rows(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in ascending order, nulls first. Timestamps are in UTC."""
    table = (result.select(*columns) if columns else result).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
