import json

import pytest

from beatledger.operators.alerts import AlertRule, find_alerts
from beatledger.operators.codes import enrich
from beatledger.operators.envelopes import alert_messages, window_order
from beatledger.operators.lateness import find_late_records
from beatledger.operators.records import filter_countable
from beatledger.operators.rollups import (
    find_key_collisions,
    aggregate_by_month,
    aggregate_by_window,
)
from beatledger.sources.code_file import CodeFile
from tests.samples import (
    CODE_FILE_TEXT,
    NON_INDEX_CODE,
    record,
    records_frame,
    collect_sorted_rows,
    sample_records,
    utc,
)


@pytest.fixture(scope="module")
def incidents(spark, codes):
    return enrich(filter_countable(records_frame(spark, sample_records())), codes)


def test_code_file_is_normalized_and_deduplicated(codes):
    assert collect_sorted_rows(
        codes, "iucr", "primary_description", "secondary_description", "is_index"
    ) == [
        ("0110", "HOMICIDE", "padded code", True),
        ("041A", "BATTERY", "lettered code", True),
        ("0486", "BATTERY", "trailing spaces", False),
        ("0820", "THEFT", "last line wins", True),
        ("0915", "MOTOR VEHICLE THEFT", "quoted, with a comma", True),
    ]


def test_ignoring_quotes_loses_index_flag_after_quoted_comma(spark, code_file):
    codes = CodeFile(code_file.path, honour_quotes=False).load(spark)
    assert collect_sorted_rows(codes.filter("is_index"), "iucr") == [
        ("0110",),
        ("041A",),
        ("0820",),
    ]


def test_code_file_is_read_once_and_raises_if_missing_or_empty(spark, tmp_path, caplog):
    path = tmp_path / "codes.csv"
    with pytest.raises(FileNotFoundError):
        CodeFile(str(path)).load(spark)
    path.write_text(CODE_FILE_TEXT)
    with caplog.at_level("INFO", "beatledger"):
        codes = CodeFile(str(path)).load(spark)
    path.write_text("")
    assert codes.count() == 5
    assert "Loaded 5 offence codes" in caplog.text
    with pytest.raises(ValueError, match="No offence codes"):
        CodeFile(str(path)).load(spark)


def test_30_day_window_takes_month_label_from_first_record(incidents):
    first_window = utc("2022-12-24")
    second_window = utc("2023-01-23")
    assert collect_sorted_rows(aggregate_by_window(incidents).drop("id")) == [
        (first_window, "BATTERY", "1", "2023-01", 2, 1, 2, 1),
        (first_window, "HOMICIDE", "1", "2023-01", 1, 1, 0, 1),
        (first_window, "MOTOR VEHICLE THEFT", "12", "2023-01", 1, 0, 0, 1),
        (first_window, "THEFT", "12", "2023-01", 1, 0, 0, 1),
        (first_window, "UNKNOWN", "12", "2023-01", 1, 0, 0, 0),
        (second_window, "HOMICIDE", "1", "2023-01", 2, 1, 0, 2),
    ]
    assert collect_sorted_rows(find_key_collisions(aggregate_by_window(incidents))) == [
        ("2023-01", "HOMICIDE", "1", 2, second_window, 2, 1)
    ]


def test_monthly_rollup_groups_by_calendar_month(incidents):
    homicides_df = aggregate_by_month(incidents).filter(
        "primary_description = 'HOMICIDE'"
    )
    assert collect_sorted_rows(homicides_df, "id", "total_crimes") == [
        ("2023-01_HOMICIDE_1", 2),
        ("2023-02_HOMICIDE_1", 1),
    ]


def test_alert_windows_start_on_thursdays_and_need_no_minimum_count(incidents):
    assert collect_sorted_rows(find_alerts(incidents)) == [
        (utc("2023-01-12"), utc("2023-01-19"), "1", 2, 3, 2 / 3 * 100),
        (utc("2023-01-19"), utc("2023-01-26"), "1", 1, 1, 100.0),
        (utc("2023-01-19"), utc("2023-01-26"), "12", 1, 1, 100.0),
        (utc("2023-02-02"), utc("2023-02-09"), "1", 1, 1, 100.0),
    ]


def test_alert_window_length_is_configurable(incidents):
    alerts_df = find_alerts(incidents, AlertRule(days=30, threshold=70))
    assert collect_sorted_rows(alerts_df) == [
        (utc("2023-01-23"), utc("2023-02-22"), "1", 2, 2, 100.0)
    ]


@pytest.mark.parametrize(
    ("index_crimes", "total", "threshold", "alerts"), [(3, 5, 60, 0), (11, 20, 55, 1)]
)
def test_percentage_divides_before_scaling_and_must_exceed_threshold(
    spark, codes, index_crimes, total, threshold, alerts
):
    records = [record()] * index_crimes + [record(iucr=NON_INDEX_CODE)] * (
        total - index_crimes
    )
    incidents_df = enrich(filter_countable(records_frame(spark, records)), codes)
    assert find_alerts(incidents_df, AlertRule(threshold=threshold)).count() == alerts


@pytest.mark.parametrize(
    "settings",
    [{"days": 0}, {"days": 1.5}, {"threshold": 101}, {"threshold": float("nan")}],
)
def test_alert_rule_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        AlertRule(**settings)


def test_alert_envelope_schema_matches_payload(incidents):
    _, key, value = collect_sorted_rows(
        alert_messages(find_alerts(incidents), window_order()),
        "seq",
        "msg_key",
        "msg_value",
    )[0]
    envelope = json.loads(value)
    assert key == "1"
    assert value.endswith(
        '"payload":{"window_start":"2023-01-12T00:00:00Z","window_end":"2023-01-19T00:00:00Z","district":"1",'
        '"fbi_index_crimes":2,"total_crimes":3,"fbi_percentage":66.66666666666666}}'
    )
    assert [field["field"] for field in envelope["schema"]["fields"]] == list(
        envelope["payload"]
    )


def test_record_is_late_once_district_stream_time_is_one_day_past_window_end(spark):
    times = [
        "01-12 10:00",
        "01-19 23:59",
        "01-14 10:00",
        "01-20 00:00",
        "01-15 10:00",
        "01-24 00:00",
        "01-22 00:00",
    ]
    records = [record(f"2023-{time}") for time in times] + [
        record("2023-01-01", district="2")
    ]
    assert collect_sorted_rows(
        find_late_records(filter_countable(records_frame(spark, records))).drop(
            "district", "event_time"
        )
    ) == [
        (5, utc("2023-01-20"), True, False),
        (7, utc("2023-01-24"), False, True),
    ]
