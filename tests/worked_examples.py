"""A tiny input for each report, made up for the tests, with the whole result worked out by hand.

Each example is named after its query and returns the tables and the expected rows.
"""

import json
import math
from collections.abc import Callable
from datetime import date, datetime, timedelta

from tests.samples import (
    HEADER,
    NON_INDEX_CODE,
    alert_text,
    with_arrival_metadata,
    record,
    rollup_text,
    utc,
)

Example = tuple[dict[str, list[dict]], list[tuple]]
EXAMPLES: dict[str, Callable[[], Example]] = {}

_ARCHIVE_CODES = {
    "0110": ("HOMICIDE", "I"),
    "0300": ("ARSON", "I"),
    "041A": ("BATTERY", "I"),
    "0486": ("BATTERY", "N"),
    "0820": ("THEFT", "I"),
    "0915": ("FRAUD", "N"),
}
_REVISED_CODES = [
    "IUCR,PRIMARY,SECONDARY,INDEX",
    "110,HOMICIDE,reworded,I",
    "041A,Battery,x,I",
    "486,BATTERY,x,I",
    '820,THEFT,"a, b",I',
    "915,FRAUD,x,i",
    "999,NEW,x,N",
]


def example(build: Callable[[], Example]) -> Callable[[], Example]:
    EXAMPLES[build.__name__] = build
    return build


def make_archive_tables(*records: dict) -> dict[str, list[dict]]:
    return {
        "incidents": with_arrival_metadata(records),
        "offence_codes": [
            {
                "line_no": i,
                "iucr": code,
                "primary_description": category,
                "secondary_description": "x",
                "index_code": flag,
            }
            for i, (code, (category, flag)) in enumerate(_ARCHIVE_CODES.items())
        ],
        "code_lines": [
            {"line_no": i, "line_text": text} for i, text in enumerate(_REVISED_CODES)
        ],
    }


def lines(files: dict[str, list[str]]) -> list[dict]:
    return [
        {"file_name": name, "line_no": i, "line_text": text}
        for name in files
        for i, text in enumerate(files[name])
    ]


def week_timestamp(week: int, days: float = 0) -> datetime:
    return utc("2023-01-12") + timedelta(weeks=week, days=days)


def index_and_non_index_records(
    time: str | datetime, index_count: int, non_index_count: int, district: str = "1"
) -> list[dict]:
    return [record(time, district=district)] * index_count + [
        record(time, district=district, iucr=NON_INDEX_CODE)
    ] * non_index_count


def records_with_codes(
    district: str, *codes: str, time: datetime = week_timestamp(0)
) -> list[dict]:
    return [record(time, district=district, iucr=code) for code in codes]


def records_in_cell(y: int, x: int, count: int = 1, **fields) -> list[dict]:
    return [
        record(latitude=(y + 0.5) / 200, longitude=(x + 0.5) / 200, **fields)
    ] * count


@example
def alert_parameter_sweep():
    """In double precision, 11/20 is slightly above 55 percent, while 3/5 does not exceed 60 percent."""
    daily_counts = {
        50: (3, 2, 26),
        55: (3, 2, 26),
        60: (1, 1, 1),
        70: (1, 1, 1),
        80: (1, 1, 1),
    }
    multi_day_counts = {
        50: (2, 2, 26),
        55: (2, 2, 26),
        60: (1, 1, 6),
        70: (0, 0, 0),
        80: (0, 0, 0),
    }
    return make_archive_tables(
        *index_and_non_index_records(week_timestamp(0), 11, 9),
        *index_and_non_index_records(week_timestamp(0), 3, 2, "2"),
        *index_and_non_index_records(week_timestamp(0, 1), 1, 0, "2"),
    ), [
        *((1, threshold, 3, *counts) for threshold, counts in daily_counts.items()),
        *(
            (days, threshold, 2, *counts)
            for days in (7, 14, 30)
            for threshold, counts in multi_day_counts.items()
        ),
    ]


@example
def grace_period_sweep():
    """Late records arrive exactly 1, 3 and 0 days after their window ends. Dropping the last empties its window."""
    return make_archive_tables(
        *(
            *index_and_non_index_records(week_timestamp(0), 0, 1),
            *index_and_non_index_records(week_timestamp(1, 1), 0, 1),
            *index_and_non_index_records(week_timestamp(0), 2, 0),
        ),
        *(
            *index_and_non_index_records(week_timestamp(0), 1, 0, "2"),
            *index_and_non_index_records(week_timestamp(1, 3), 0, 1, "2"),
            *index_and_non_index_records(week_timestamp(0), 0, 1, "2"),
        ),
        *(
            *index_and_non_index_records(week_timestamp(1), 0, 1, "3"),
            *index_and_non_index_records(week_timestamp(0), 1, 0, "3"),
        ),
    ), [
        (0, 4, 3, 2, 1),
        (1, 3, 2, 1, 1),
        (3, 1, 1, 0, 1),
        (7, 0, 0, 0, 0),
        (30, 0, 0, 0, 0),
    ]


@example
def early_alert_backtest():
    """The first and last alerts are determined by arrival order, not by timestamp."""
    first_received_at = utc("2023-01-17")
    last_received_at = utc("2023-01-16")
    default_received_at = utc("2023-03-01")
    flapping_records = [
        record(received_at=first_received_at),
        *index_and_non_index_records(week_timestamp(0), 0, 1),
        record(received_at=last_received_at),
        *index_and_non_index_records(week_timestamp(0), 0, 1),
    ]
    return make_archive_tables(
        *flapping_records,
        *index_and_non_index_records(week_timestamp(0), 3, 2, "2")[::-1],
        *index_and_non_index_records(week_timestamp(0), 2, 1, "3")[::-1],
    ), [
        (
            week_timestamp(0),
            "1",
            2,
            first_received_at,
            last_received_at,
            4,
            50.0,
            False,
        ),
        (
            week_timestamp(0),
            "3",
            1,
            default_received_at,
            default_received_at,
            3,
            200 / 3,
            True,
        ),
    ]


@example
def alert_streaks():
    """A streak ends at a week with no records or with an index crime share of exactly 60 percent."""
    weekly_counts = {0: (2, 1), 1: (1, 0), 3: (3, 1), 4: (3, 2), 5: (1, 0)}
    return make_archive_tables(
        *(
            row
            for week, counts in weekly_counts.items()
            for row in index_and_non_index_records(week_timestamp(week), *counts)
        )
    ), [
        ("1", week_timestamp(0), week_timestamp(2), 2, 4, 3, 100.0),
        ("1", week_timestamp(3), week_timestamp(4), 1, 4, 3, 75.0),
        ("1", week_timestamp(5), week_timestamp(6), 1, 1, 1, 100.0),
    ]


@example
def alert_leading_categories():
    """Three categories tie for second place, and non-index BATTERY crimes do not count towards its rank."""
    alerting_records = records_with_codes(
        "1", "0820", "0820", "0110", "041A", "0300", *["0486"] * 3
    )
    return make_archive_tables(
        *alerting_records,
        *records_with_codes("1", "0820", "none", time=week_timestamp(1)),
    ), [
        (week_timestamp(0), "1", 1, "THEFT", 2, 25.0, 30.0),
        (week_timestamp(0), "1", 2, "ARSON", 1, 12.5, 10.0),
        (week_timestamp(0), "1", 3, "BATTERY", 1, 12.5, 10.0),
    ]


@example
def baseline_share_alerts():
    """Districts 2-4 do not alert: a z-score of exactly 3, history one week too old, and a zero baseline."""
    return make_archive_tables(
        *(
            *index_and_non_index_records(week_timestamp(0), 1, 1),
            *index_and_non_index_records(week_timestamp(12), 16, 0),
        ),
        *(
            *index_and_non_index_records(week_timestamp(0), 1, 1, "2"),
            *index_and_non_index_records(week_timestamp(12), 9, 0, "2"),
        ),
        *(
            *index_and_non_index_records(week_timestamp(-1), 1, 1, "3"),
            *index_and_non_index_records(week_timestamp(12), 16, 0, "3"),
        ),
        *(
            *index_and_non_index_records(week_timestamp(0), 0, 2, "4"),
            *index_and_non_index_records(week_timestamp(12), 16, 0, "4"),
        ),
    ), [(week_timestamp(12), "1", 16, 16, 0.5, 4.0)]


@example
def weekly_volume_spikes():
    """Districts 2-4 are not flagged: a z-score of exactly 3, no baseline, and a spike in the first twelve weeks."""
    return make_archive_tables(
        *(
            *index_and_non_index_records(week_timestamp(0), 12, 0),
            *index_and_non_index_records(week_timestamp(12), 5, 0),
        ),
        *(
            *index_and_non_index_records(week_timestamp(0), 12, 0, "2"),
            *index_and_non_index_records(week_timestamp(12), 4, 0, "2"),
        ),
        *index_and_non_index_records(week_timestamp(12), 9, 0, "3"),
        *(
            *index_and_non_index_records(week_timestamp(0), 1, 0, "4"),
            *index_and_non_index_records(week_timestamp(11), 9, 0, "4"),
        ),
    ), [(week_timestamp(12), "1", 5, 1.0, 4.0)]


@example
def incident_subtotals():
    """An empty-string district is grouped separately from the subtotal rows."""
    metrics_by_year = {
        2022: (1, 1, 0, 1, 1.0),
        2023: (1, 0, 1, 1, 0.0),
        None: (2, 1, 1, 2, 0.5),
    }
    return make_archive_tables(
        record("2022-12-31 23:59", district="", arrest=True),
        record("2023-01-01", district="", arrest=None, domestic=True),
    ), [
        (year, category, district, *metrics_by_year[year])
        for year in metrics_by_year
        for category in ("HOMICIDE", None)
        for district in ("", None)
    ]


@example
def top_offences_per_district():
    """Unknown codes count in the share's denominator but are not ranked. Ties are broken by code."""
    other_records = records_with_codes("1", *reversed(_ARCHIVE_CODES), *["none"] * 3)
    tied_offences = [
        (2, "0110", "HOMICIDE"),
        (3, "0300", "ARSON"),
        (4, "041A", "BATTERY"),
        (5, "0486", "BATTERY"),
    ]
    return make_archive_tables(record(iucr="0915", arrest=True), *other_records), [
        ("1", 2023, 1, "0915", "FRAUD", "x", 2, 0.2, 0.5),
        *(("1", 2023, *offence, "x", 1, 0.1, 0.0) for offence in tied_offences),
    ]


@example
def area_category_concentration():
    """Non-blank areas are grouped without trimming, even when the district or date is invalid."""
    return make_archive_tables(
        *(record(com_area=area, district=None) for area in ("a", "a ", " ", None)),
        *[record(com_area="a ", iucr=None, date_text="soon")] * 2,
    ), [
        ("a", "HOMICIDE", 1, 1.0, 0.5, 2.0),
        ("a ", "HOMICIDE", 1, 1 / 3, 0.5, 2 / 3),
        ("a ", "UNKNOWN", 2, 2 / 3, 0.5, 4 / 3),
    ]


@example
def adjusted_arrest_rates():
    """Null and empty-string codes form separate strata."""
    return make_archive_tables(
        record(iucr=None, arrest=True),
        record(district="2", iucr=None, arrest=None, domestic=None),
        record(district="2", iucr=None, arrest=True, domestic=True),
        record(district="3", iucr=""),
    ), [
        ("1", 2023, 1, 1, 0.5, 2.0),
        ("2", 2023, 2, 1, 1.5, 2 / 3),
        ("3", 2023, 1, 0, 0.0, None),
    ]


@example
def year_over_year_change():
    """April 2023 is outside the input date range, so it is not reported as a drop to zero."""
    months = ["2022-01"] * 2 + ["2022-02", "2022-04"] + ["2023-01"] * 3 + ["2023-03"]
    changes = {
        "2023-01": (3, 2, 50.0),
        "2023-02": (0, 1, -100.0),
        "2023-03": (1, 0, None),
    }
    return make_archive_tables(*(record(f"{month}-01") for month in months)), [
        (m, "HOMICIDE", "1", *changes[m]) for m in changes
    ]


@example
def daily_district_trend():
    """Both series span the full input date range, and the year-to-date total resets on January 1."""
    days = [date(2022, 12, 26) + timedelta(offset) for offset in range(8)]
    series = {
        "1": (
            [7, 0, 0, 0, 0, 0, 0, 14],
            [None] * 6 + [1.0, 2.0],
            [None] * 8,
            [7, 7, 7, 7, 7, 7, 0, 14],
        ),
        "2": (
            [0, 0, 0, 0, 0, 7, 0, 0],
            [None] * 6 + [1.0, 1.0],
            [None] * 8,
            [0, 0, 0, 0, 0, 7, 0, 0],
        ),
    }
    return make_archive_tables(
        *index_and_non_index_records("2022-12-26", 7, 0),
        *index_and_non_index_records("2023-01-02", 14, 0),
        *index_and_non_index_records("2022-12-31 23:59", 7, 0, "2"),
    ), [
        (district, *values)
        for district in series
        for values in zip(days, *series[district])
    ]


@example
def hour_weekday_profile():
    """The week boundary falls at midnight between Sunday and Monday."""
    sunday_records = (
        record("2023-01-15 23:59", arrest=arrest) for arrest in (True, False, None)
    )
    return make_archive_tables(*sunday_records, record("2023-01-16", domestic=True)), [
        ("HOMICIDE", 7, 23, 3, 0.75, 1 / 3, 0.0),
        ("HOMICIDE", 1, 0, 1, 0.25, 0.0, 1.0),
    ]


@example
def unknown_code_report():
    """Suggested corrections zero-pad short codes but never truncate long ones."""
    early_received_at = utc("2023-02-01")
    default_received_at = utc("2023-03-01")
    return make_archive_tables(
        *records_with_codes("1", " 41a", "486", "", "00110", None, "0110"),
        record(iucr=" 41a", received_at=early_received_at),
    ), [
        (" 41a", 2, early_received_at, default_received_at, "041A", "BATTERY", True),
        ("486", 1, default_received_at, default_received_at, "0486", "BATTERY", False),
        ("", 1, default_received_at, default_received_at, None, None, None),
        ("00110", 1, default_received_at, default_received_at, None, None, None),
    ]


@example
def code_edition_diff():
    """The diff ignores a new secondary description and an index flag that changes from N to lowercase i."""
    return make_archive_tables(
        *records_with_codes(None, "0300", "0300", "300", "0999")
    ), [
        ("0300", "dropped", "ARSON", None, True, None, 2),
        ("041A", "changed", "BATTERY", "Battery", True, True, 0),
        ("0486", "changed", "BATTERY", "BATTERY", False, True, 0),
        ("0999", "added", None, "NEW", None, False, 1),
    ]


@example
def alert_restatement():
    """Districts 3 and 4 are not restated: 3 rises to exactly 60 percent, and 4 alerts under both editions."""
    unaffected_records = [
        *records_with_codes("3", *["0486"] * 3, "a", "b"),
        *records_with_codes("4", "0110"),
    ]
    return make_archive_tables(
        *records_with_codes("1", "0486"),
        *records_with_codes("2", "0300"),
        *unaffected_records,
    ), [
        (week_timestamp(0), "1", 1, 0, 1, "appears"),
        (week_timestamp(0), "2", 1, 1, 0, "vanishes"),
    ]


@example
def comma_split_impact():
    """Only the THEFT line has a comma inside a quoted field."""
    return make_archive_tables(
        *records_with_codes("1", "0820"),
        *records_with_codes("2", "0820", "0110", "0110"),
        *records_with_codes("3", "0110"),
    ), [
        (week_timestamp(0), "1", 1, 1, 0, True, False),
        (week_timestamp(0), "2", 3, 3, 2, True, True),
    ]


@example
def grid_hotspots():
    """Four cells have mean 2 and standard deviation 1. Two are diagonally adjacent across the equator."""
    adjacent_records = [
        *records_in_cell(-1, -1, 3),
        *records_in_cell(0, 0),
        *records_in_cell(0, 0, 2, iucr=NON_INDEX_CODE),
    ]
    return make_archive_tables(
        *adjacent_records,
        *records_in_cell(5, 5),
        *records_in_cell(9, 9),
        record(latitude=math.nan),
    ), [
        (-1, -1, 3, 3, 6, math.sqrt(3)),
        (0, 0, 3, 1, 6, math.sqrt(3)),
        (5, 5, 1, 1, 1, -1.0),
        (9, 9, 1, 1, 1, -1.0),
    ]


@example
def hotspot_regions():
    """The mean count per cell is 2, so four incidents just meet the hotspot threshold and three do not."""
    counts = {
        (0, 1): 4,
        (1, 0): 4,
        (2, 1): 4,
        (3, 1): 3,
        (4, 1): 4,
        **{(20, x): 1 for x in range(9)},
    }
    return make_archive_tables(
        *(
            row
            for cell, count in counts.items()
            for row in records_in_cell(*cell, count)
        )
    ), [
        *((*cell, 4, 0, 1, 3, 12) for cell in [(0, 1), (1, 0), (2, 1)]),
        (4, 1, 4, 4, 1, 1, 4),
    ]


@example
def hotspot_hit_rate():
    """Two of January's 21 cells are hotspots, the second by tie-break. April is omitted because March has no data."""
    cells_by_date = {
        "2023-01-31": [(5, 5), (5, 5), (1, 0), *((0, x) for x in range(1, 20))],
        "2023-02-01": [(5, 5), (0, 1), (0, 1), (1, 0), (0, 2)],
        "2023-04-01": [(0, 1)],
    }
    records = (
        row
        for day, cells in cells_by_date.items()
        for cell in cells
        for row in records_in_cell(*cell, time=day)
    )
    return make_archive_tables(*records), [("2023-02", 2, 5, 3, 0.6)]


@example
def field_quality_profile():
    """NaN counts as invalid, while a blank date counts only as blank. Lengths are measured in characters."""
    metrics_by_field = {
        "incident_id": (0, 1, 0, 2),
        "date_text": (0, 1, 1, 24),
        "iucr": (1, 0, 0, 4),
        "arrest": (1, 0, 0, None),
        "domestic": (0, 0, 0, None),
        "district": (0, 0, 0, 2),
        "com_area": (2, 0, 0, None),
        "latitude": (1, 0, 1, None),
        "longitude": (0, 0, 1, None),
    }
    return make_archive_tables(
        record(
            incident_id=" \t",
            date_text="",
            latitude=math.nan,
            longitude=180.0,
            com_area=None,
            district="😀😀",
        ),
        record(date_text="2023-02-30T10:00:00.000Z", longitude=-180.01)
        | dict.fromkeys(["latitude", "com_area", "iucr", "arrest"]),
    ), [("2023-03", field, 2, *metrics) for field, metrics in metrics_by_field.items()]


@example
def district_spelling_report():
    """A value with a trailing dot is not treated as a decimal, and only ASCII letters are lowercased."""
    spellings = [
        "7.00",
        "7.00",
        "07",
        "07",
        " 7",
        "7.",
        "süd",
        "Süd",
        "SÜD",
        " ",
        "",
        None,
    ]
    return make_archive_tables(
        *(record(district=spelling) for spelling in spellings)
    ), [
        *(
            ("07", "7", 2, 0.4, "07"),
            ("7.00", "7", 2, 0.4, "07"),
            (" 7", "7", 1, 0.2, "07"),
        ),
        *(("Süd", "süd", 1, 0.5, "Süd"), ("süd", "süd", 1, 0.5, "Süd")),
        *(("", "", 1, 0.5, ""), (" ", "", 1, 0.5, "")),
    ]


@example
def feed_reconciliation():
    """Line b is rejected, c compares an empty string with null, and e differs only before its latest record."""
    csv_lines = [
        "ID,Date,District",
        "a,day,1",
        "b,,1",
        "c,day,",
        "d,day,1",
        "d,day,1",
        "e,day,x",
        "e,day,y",
    ]
    topic_records = [
        ("b", "1"),
        ("c", None),
        ("d", "1"),
        ("e", "z"),
        ("e", "y"),
        (" ", "1"),
    ]
    messages = (
        {"msg_value": json.dumps({"ID": key, "Date": "day", "District": district})}
        for key, district in topic_records
    )
    return {
        "incident_lines": lines({"part-0": csv_lines}),
        "incident_messages": with_arrival_metadata(messages),
    }, [
        ("a", 1, 0, "not_in_topic"),
        ("b", 0, 1, "not_in_files"),
        ("c", 1, 1, "content_differs"),
        ("d", 2, 1, "count_differs"),
    ]


@example
def reporting_lag_nowcast():
    """The as-of date is June 1, exactly 120 days after February 1. Midnight arrival cutoffs are exclusive."""
    report_times = [("02-01 10:00", "02-02"), ("02-01", "03-01"), ("02-02", "02-02")]
    report_times += [
        ("05-17", "05-17"),
        ("05-18", "05-18"),
        ("05-31", "05-31 23:59"),
        ("05-31", "06-01"),
    ]
    return make_archive_tables(
        *(
            record(f"2023-{event_time}", received_at=utc(f"2023-{received_at}"))
            for event_time, received_at in report_times
        )
    ), [
        ("1", date(2023, 5, 18), 14, 1, 0.5, 2.0),
        ("1", date(2023, 5, 31), 1, 1, 0.0, None),
    ]


@example
def repeat_locations():
    """The gaps are zero, exactly 30 days, and 30 days plus 1 ms. A correction removes incident 4's location."""
    times = [
        "2023-01-01",
        "2023-01-01",
        "2023-01-31",
        "2023-03-02 00:00:00.001",
        "2023-03-03",
    ]
    records_at_origin = (
        record(time, incident_id=str(i), latitude=0.0, longitude=0.0, domestic=i == 1)
        for i, time in enumerate(times)
    )
    return make_archive_tables(
        *records_at_origin,
        record(incident_id="4", latitude=None),
        *[record(incident_id="resent")] * 2,
    ), [(0.0, 0.0, 4, 1, utc(times[0]), utc(times[3]), 2)]


@example
def category_cooccurrence():
    """There are four baskets, and categories are deduplicated within each."""
    records = [
        *records_with_codes("1", "0110", "0110", "0486"),
        record(week_timestamp(1)),
        record(week_timestamp(2), iucr="0820"),
    ]
    records.append(record(week_timestamp(0), iucr="0820", latitude=41.880001))
    return make_archive_tables(
        *(row | {"incident_id": str(i)} for i, row in enumerate(records))
    ), [("BATTERY", "HOMICIDE", 1, 1, 2, 2.0)]


@example
def incident_version_history():
    """NaN equals NaN and a null flag equals false, but an empty string is not null. A revert creates a new version."""
    days = [utc(f"2023-02-0{day}") for day in (1, 2, 3, 4)]
    changes = [{"arrest": None}, {}, {"com_area": ""}, {}]
    records = (
        record(latitude=math.nan, com_area=None, received_at=day) | change
        for day, change in zip(days, changes)
    )
    return make_archive_tables(*records, record(incident_id=" ")), [
        ("1", 1, 1, "0110", False, "1", days[0], days[2]),
        ("1", 2, 3, "0110", False, "1", days[2], days[3]),
        ("1", 3, 4, "0110", False, "1", days[3], None),
    ]


@example
def duplicate_inflation():
    """An excluded record is not treated as the first occurrence, and a revert to earlier values counts as a resend."""
    changes = [
        {"district": None},
        {"arrest": None},
        {},
        {"district": "2"},
        {},
        {"incident_id": ""},
    ]
    return make_archive_tables(
        *(record(latitude=math.nan) | change for change in changes)
    ), [
        ("2023-01", "1", 3, 1, 2, 0, 200 / 3),
        ("2023-01", "2", 1, 0, 0, 1, 100.0),
    ]


@example
def stale_result_updates():
    """Comparisons skip invalid messages. Neither an equal count nor a lower count in a later window is stale."""
    totals = [("a", 5), ("a", "1"), ("a", 4), ("a", 4), ("A", 1)]
    rollups = with_arrival_metadata(
        {"msg_key": key, "msg_value": rollup_text(total_crimes=total)}
        for key, total in totals
    )
    alerts = with_arrival_metadata(
        {
            "msg_key": "a",
            "msg_value": alert_text(window_start=f"2023-01-{day}", total_crimes=total),
        }
        for day, total in [(12, 3), (19, 1), (12, 9), (12, 8)]
    )
    return {"rollup_messages": [*rollups, rollups[2]], "alert_messages": alerts}, [
        ("rollup", 3, "a", 4, 1, 5),
        ("alert", 3, "a", 9, 2, 1),
        ("alert", 4, "a", 8, 3, 9),
    ]


@example
def input_file_manifest():
    """File names sort lexicographically, and header fields are unquoted but not trimmed."""
    files = {
        "part-10": [HEADER.replace("ID", '"ID"'), "", ""],
        "part-2": [",".join(reversed(HEADER.split(",")))],
        "part-IuCr": [f"{HEADER} "],
        "Part-1": [f"{HEADER},ID", "1"],
    }
    return {"incident_lines": lines(files)}, [
        ("part-10", True, 1, 2, "standard"),
        ("part-2", True, 2, 0, "reordered"),
        ("part-IuCr", False, None, 0, "other"),
        ("Part-1", False, None, 1, "other"),
    ]


@example
def rollup_changelog():
    """The window starting on January 23 takes its month label, February, from the first record to arrive."""
    records = (
        record("2023-02-01", arrest=True),
        record("2023-01-23", domestic=True),
        record("2023-01-22 23:59"),
    )
    return make_archive_tables(*records), [
        (1, utc("2023-01-23"), "2023-02_HOMICIDE_1", 1, 1, 0, 1),
        (2, utc("2023-01-23"), "2023-02_HOMICIDE_1", 2, 1, 1, 2),
        (3, utc("2022-12-24"), "2023-01_HOMICIDE_1", 1, 0, 0, 1),
    ]


@example
def rollup_within_grace():
    """The window ending on January 23 closes only for the district whose event time reaches January 24 00:00."""
    times = ["2023-01-23 23:59:59.999", "2023-01-10", "2023-01-24", "2023-01-11"]
    counts = [("2022-12-24", "1", 1), ("2022-12-24", "2", 1), ("2023-01-23", "1", 2)]
    return make_archive_tables(
        *map(record, times), record("2023-01-11", district="2")
    ), [
        (
            utc(start),
            "HOMICIDE",
            district,
            f"2023-01_HOMICIDE_{district}",
            "2023-01",
            count,
            0,
            0,
            count,
        )
        for start, district, count in counts
    ]


@example
def alerts_within_grace():
    """Records arriving after the grace period neither clear district 1's alert nor trigger one for district 2."""
    return make_archive_tables(
        *(
            *index_and_non_index_records(week_timestamp(0), 1, 0),
            *index_and_non_index_records(week_timestamp(1, 0.999), 0, 1),
            *index_and_non_index_records(week_timestamp(0), 1, 0),
            *index_and_non_index_records(week_timestamp(1, 1), 0, 1),
        ),
        *(
            *index_and_non_index_records(week_timestamp(0), 0, 2),
            *index_and_non_index_records(week_timestamp(1, 1), 0, 1, "2"),
            *index_and_non_index_records(week_timestamp(0), 1, 0, "2"),
        ),
    ), [(week_timestamp(0), week_timestamp(1), "1", 2, 2, 100.0)]
