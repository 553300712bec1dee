"""Edge-case test tables: skewed keys, ties, boundary timestamps, special characters and malformed input.

All data here, including the corrupted lines and messages, is synthetic.
"""

import json
import math
import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from beatledger.schemas import RECORD_FIELDS, TABLE_SCHEMAS
from beatledger.sources.tables import table_path
from tests.samples import (
    CODE_FILE_TEXT,
    HEADER,
    alert_text,
    arrow_table,
    as_json,
    date_text,
    rollup_text,
    utc,
)

DISTRICTS = ["7"] * 10 + [
    "1",
    "1",
    "2",
    "2",
    "07",
    "7.0",
    " 7",
    "000",
    "0.0",
    "",
    None,
    "süd",
    "Süd",
    "A_1",
    "😀",
    "￮",
]
CODES = ["0110", "0110", "0486"] * 3 + [
    "0820",
    "0915",
    "041A",
    "041a",
    "110",
    " 0110",
    "",
    None,
    "70215",
    "0300",
    "0301",
]
PLACES = [(41.88, -87.63)] * 8 + [
    *[(41.88 + step / 700, -87.63) for step in range(1, 9)],
    (0.0, 0.0),
    (-0.001, -0.001),
    (90.0, -180.0),
    (90.0, 20.0),
    (10.0, 179.9995),
    (10.0, -179.9995),
    (None, 3.0),
    (None, None),
    (90.01, 0.0),
    (0.0, -180.01),
    (math.nan, 1.0),
]
BAD_DATES = [
    None,
    "",
    " \t",
    "2023-02-30T00:00:00.000Z",
    "2023-01-15T24:00:00.000Z",
    "2023-01-15T10:00:00.5Z",
]
BAD_LINES = [
    "",
    ",",
    HEADER,
    "9,2023-01-15T10:00:00.000Z",
    "\ufeff9,2023-01-15T10:00:00.000Z",
    "\\\ufeff9,2023-01-15T10:00:00.000Z",
    '"9,2023-01-15T10:00:00.000Z,0110',
    '"9"x,2023-01-15T10:00:00.000Z,0110',
    '9"x,2023-01-15T10:00:00.000Z,"",TRUE,,"a,""b""",,+1e1,.5',
    "9,2023-01-15T10:00:00.000Z,0110,yes",
    "9,2023-01-15T10:00:00.000Z,0110,true,false,1,32,1.5d,0",
    "9,2023-01-15T10:00:00.000Z,0110,true,false,1,32,1,0,",
]
BAD_MESSAGES = [
    *(
        None,
        "",
        "null",
        "[]",
        "{bad",
        "{}",
        '{"ID":"9"} x',
        '{"Date":null}',
        '{"date":"2023-01-15T10:00:00.000Z"}',
    ),
    '{"ID":9,"Date":"2023-01-15T10:00:00.000Z","District":7,"Arrest":"True","Latitude":"","Sender":{"District":"0"}}',
    '{"ID":"9","Date":"2023-01-15T10:00:00.000Z","District":"1","District":"2"}',
    '{"ID":"9","Date":"2023-01-15T10:00:00.000Z","District":"1","Arrest":1}',
    '{"ID":"9","Date":"2023-01-15T10:00:00.000Z","District":"1"}]} junk',
    '{"ID":"9","IUCR":"0110","District":"1"}',
]
REVISED_LINES = [
    "",
    '301,"UNCLOSED,x,I',
    "00300,\tARSON,x,i",
    '70215,"FIRE, WATER",x,I,further',
    "0486,BATTERY,x,",
]
ARCHIVE_CODES = [
    ("110", "HOMICIDE", "x", "I"),
    ("0486", "BATTERY", "x", "I"),
    ("00486 ", " BATTERY", "y", "N\t"),
    ("041A", "BATTERY", "", "I"),
    ("820", "LARCENY", "x", "I"),
    ("915", "MOTOR VEHICLE THEFT", "x", "N"),
    ("301", "ARSON", "x", "I"),
    ("300", "ARSON", None, None),
]


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), table_path(str(data_dir), name)
        )
    return str(data_dir)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    code_columns = (
        "iucr",
        "primary_description",
        "secondary_description",
        "index_code",
    )
    tables = {
        "incidents": _generate_records(rng, 2500),
        "incident_lines": _generate_lines(rng),
        "incident_messages": _generate_messages(rng),
        "offence_codes": [
            {"line_no": index, **dict(zip(code_columns, values))}
            for index, values in enumerate(ARCHIVE_CODES)
        ],
        "code_lines": [
            {"line_no": 5 + 2 * index, "line_text": text}
            for index, text in enumerate(CODE_FILE_TEXT.splitlines() + REVISED_LINES)
        ],
        "rollup_messages": _generate_result_messages(
            rng, rollup_text, {"year_month": "2023-001", "total_crimes": 2**31}
        ),
        "alert_messages": _generate_result_messages(
            rng, alert_text, {"fbi_percentage": 1000, "total_crimes": 2**63}
        ),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _generate_records(rng: random.Random, count: int) -> list[dict]:
    """Generate records with duplicates and corrections, on a 12-hour grid to hit gap and window boundaries exactly."""
    records = []
    for index in range(count):
        event_time = utc(
            rng.choice(["2022-12-20", "2023-03-01", "2023-06-01", "2023-12-10"])
        )
        event_time += timedelta(hours=12 * rng.randrange(110))
        delay = timedelta(hours=rng.choice([0] * 8 + [-12, 24, 36, 240, 1200]))
        latitude, longitude = rng.choice(PLACES)
        record = {
            "incident_id": rng.choice([str(index)] * 12 + ["hot"] * 7 + [None, " "]),
            "date_text": (
                date_text(event_time) if rng.random() < 0.95 else rng.choice(BAD_DATES)
            ),
            "iucr": rng.choice(CODES),
            "arrest": rng.choice([True, False, None]),
            "domestic": rng.choice([True, False, None]),
            "district": rng.choice(DISTRICTS),
            "com_area": rng.choice(
                ["1", "1", "2", "3", "4", 'by "the" dock, north', "\t", None]
            ),
            "latitude": latitude,
            "longitude": longitude,
            "received_at": min(event_time + delay, utc("2024-02-04")),
        }
        records += [record] * rng.choice([1] * 9 + [3])
    sorted_records = sorted(records, key=lambda record: record["received_at"])
    return [
        record | {"seq": index**3 - 1000} for index, record in enumerate(sorted_records)
    ]


def _generate_lines(rng: random.Random) -> list[dict]:
    column_by_wire_name = {field.wire_name: field.column for field in RECORD_FIELDS}
    headers = {
        "part-0.csv": HEADER,
        "part-1 b+é%20.csv": ",".join(reversed(column_by_wire_name)),
        "part-10.csv": "District,Date,Note,ID,IUCR,District",
        "part-2.csv": "ID,Date",
        "part-3-IuCr.csv": HEADER,
        "Part-4.csv": HEADER,
        "part-6.csv._COPYING_": HEADER,
        "part-7 10:00.csv.gz": HEADER,
        "part-8.csv": f"\ufeff{HEADER}",
    }

    def format_csv_field(value: object) -> str:
        text = "" if value is None else "NaN" if value != value else str(value)
        return (
            '"' + text.replace('"', '""') + '"'
            if "," in text or rng.random() < 0.1
            else text
        )

    files = {"part-5.csv": [HEADER], "_DONE": ["{}"]}
    for name, header in headers.items():
        records = _generate_records(rng, 600 if name == "part-0.csv" else 80)
        data_lines = [
            ",".join(
                format_csv_field(record.get(column_by_wire_name.get(key)))
                for key in header.split(",")
            )
            for record in records
        ]
        files[name] = [header, *data_lines, *BAD_LINES]
    return [
        {"file_name": name, "line_no": 3 * index, "line_text": text}
        for name, lines in files.items()
        for index, text in enumerate(lines)
    ]


def _generate_messages(rng: random.Random) -> list[dict]:
    def generate_payload(record: dict) -> str | None:
        return (
            as_json(record).replace("NaN", '"NaN"')
            if rng.random() < 0.9
            else rng.choice(BAD_MESSAGES)
        )

    return [
        {
            "seq": record["seq"],
            "received_at": record["received_at"],
            "msg_partition": rng.choice([0, 0, 1, 2]),
            "msg_key": record["district"],
            "msg_value": generate_payload(record),
        }
        for record in _generate_records(rng, 1500)
    ]


def _generate_result_messages(
    rng: random.Random, value_factory, oversized_fields: dict
) -> list[dict]:
    invalid_values = [
        *(
            None,
            "",
            value_factory()[:-9],
            value_factory(district=None),
            value_factory(district=7),
            value_factory(total_crimes="3"),
        ),
        value_factory(total_crimes=3.0),
        json.dumps(json.loads(value_factory()) | {"schema": "none"}),
        *(value_factory(**{name: value}) for name, value in oversized_fields.items()),
    ]
    messages = []
    for seq in range(400):
        valid_value = value_factory(
            total_crimes=rng.randrange(5),
            district="é" * rng.randrange(11),
            window_start=f"2023-01-0{rng.randrange(1, 4)}",
            fbi_percentage=rng.choice(
                [100, 60.625, 70.005, -999.99, rng.random() * 100]
            ),
        )
        message = {
            "seq": 7 * seq,
            "received_at": utc("2023-01-01") + timedelta(days=rng.randrange(4)),
            "msg_partition": 0,
            "msg_key": rng.choice(
                ["hot"] * 6 + list("abcdef") + ["", None, "k" * 255, "k" * 256]
            ),
            "msg_value": (
                valid_value if rng.random() < 0.8 else rng.choice(invalid_values)
            ),
        }
        messages += [message] * rng.choice([1, 1, 1, 2])
    return messages
