import json

import pytest
from pyspark.sql import functions as F

from beatledger.jobs.dead_letters import replay_dead_letters
from beatledger.jobs.quarantine import decode_with_dead_letters, quarantine_envelopes
from beatledger.operators.envelopes import parse_envelopes
from beatledger.operators.messages import (
    assign_event_times,
    decode_leniently,
    decode_messages,
    encode_records,
)
from beatledger.schemas import (
    ALERT_FORMAT,
    MESSAGE_COLUMNS,
    RECORD_COLUMNS,
    ROLLUP_FORMAT,
)
from beatledger.sources.topics import (
    FolderTopic,
    from_kafka_rows,
    split_by_seq_range,
    open_topic,
    to_kafka_rows,
)
from tests.samples import (
    alert_text,
    as_json,
    messages_frame,
    record,
    records_frame,
    rollup_text,
    collect_sorted_rows,
    sample_records,
    utc,
)


def messages_from_values(spark, values):
    return messages_frame(
        spark, [{"msg_key": "k", "msg_value": value} for value in values]
    )


def test_encode_decode_round_trip_preserves_records(spark):
    edge_case = record(
        incident_id=' "\\\t😀',
        iucr="",
        district=None,
        com_area=None,
        latitude=1e-7,
        longitude=None,
    )
    records = records_frame(spark, [*sample_records(), edge_case])
    messages = encode_records(records).select("seq", "msg_key", "msg_value")
    assert collect_sorted_rows(
        decode_messages(messages), *RECORD_COLUMNS
    ) == collect_sorted_rows(records, *RECORD_COLUMNS)
    assert {key for (key,) in collect_sorted_rows(messages, "msg_key")} == {
        "1",
        "12",
        edge_case["incident_id"],
    }


def test_encodes_coordinates_without_scientific_notation(spark):
    longitudes = ["90.0", "-0.0", "0.001", "0.0005", "-0.000102", "0.00000010000001"]
    encoded = encode_records(
        records_frame(
            spark, [record(com_area="}", longitude=float(text)) for text in longitudes]
        )
    )
    suffixes = [
        value.partition('"ComArea":')[2]
        for _, value in collect_sorted_rows(encoded, "seq", "msg_value")
    ]
    assert suffixes == [
        f'"}}","Latitude":41.88,"Longitude":{text}}}' for text in longitudes
    ]


def test_assigns_first_matching_status_to_each_message(spark):
    # The invalid messages are synthetic test data.
    valid = as_json(record())
    malformed = [
        None,
        "",
        "null",
        "[]",
        f"[{valid}]",
        valid[:-5],
        f"{valid} x",
        f"{valid},{valid}",
    ]
    malformed += [
        valid + "]} junk",
        valid + '],"x":[1',
        valid + ",{}]} junk",
        '1],"values":[' + valid,
        valid + ",",
    ]
    malformed += [
        valid.replace('"1"', number) for number in ("07.50", "7.", "1e", "7.5.0", "-")
    ]
    expected = {
        **dict.fromkeys(malformed, "malformed"),
        valid.replace('"', "'"): "malformed",
        as_json(record(arrest="yes")): "malformed",
        as_json(record(domestic=1)): "malformed",
        as_json(record(latitude=True)): "malformed",
        as_json(record(latitude="north", district=None)): "malformed",
        "{}": "no_district",
        valid.replace("District", "district"): "no_district",
        valid[:-1] + ', "District": null}': "no_district",
        as_json(record(date_text="2023-02-30T10:00:00.000Z")): "bad_date",
        as_json(record(date_text="2023-01-15T10:00:00Z")): "bad_date",
        as_json(record(date_text="2023-01-15T10:00:00.000Z\n")): "bad_date",
        as_json(
            record(
                district="", arrest="TRUE", domestic=None, latitude="NaN", longitude=500
            )
        ): "ok",
        as_json(record(district=9)): "ok",
        f' {valid[:-1]}, "Sender": {{"District": null}}, "broken": 1}}\n': "ok",
    }
    assert (
        dict(
            collect_sorted_rows(
                decode_messages(messages_from_values(spark, expected)),
                "msg_value",
                "status",
            )
        )
        == expected
    )


def test_preserves_number_formatting_in_string_fields(spark):
    numbers = [
        "7.50",
        "7.00",
        "1e2",
        "12345678.5",
        "-0",
        "-0.0",
        "1E+400",
        "9",
        "123456789012345678901234567890",
    ]
    values = [
        f'{{"ID" : {n}, "District":{n},"ComArea":"\\"ID\\":1.50", "Latitude":1.50}}'
        for n in numbers
    ]
    decoded = collect_sorted_rows(
        decode_messages(messages_from_values(spark, values)),
        "incident_id",
        "district",
        "com_area",
        "latitude",
    )
    assert decoded == [(number, number, '"ID":1.50', 1.5) for number in sorted(numbers)]


def test_lenient_decoding_normalizes_only_field_names_and_dates(spark):
    def make_payload(date_text):
        return as_json(record(date_text=date_text))

    event_time = utc("2023-01-15 10:00")
    date_field = '"Date":"2023-01-15T10:00:00.000Z"'
    invalid_dates = [
        "2023-01-15T10:00:00",
        "2023-01-15T10:00:00+18:01",
        "2023-02-30 10:00:00Z",
        "2023-01-15T10:00Z",
    ]
    invalid_dates += [
        "2023-01-15T10:00:00.0000Z",
        "2023-01-15  10:00:00Z",
        "9999-12-31T23:00:00-02:00",
    ]
    expected = {
        make_payload("\t2023-01-15 10:00:00Z "): ("ok", "1", event_time),
        make_payload("2023-01-14T16:00:00.5-18:00"): (
            "ok",
            "1",
            event_time.replace(microsecond=500_000),
        ),
        make_payload("1970-01-01T05:29:59.99+05:30"): (
            "ok",
            "1",
            utc("1969-12-31 23:59:59.990"),
        ),
        f'{{{date_field.replace("Date", "dATE")},"district":"a","DISTRICT":7.50}}': (
            "ok",
            "7.50",
            event_time,
        ),
        f'{{{date_field},"District":"a","District":"b","district":"c"}}': (
            "ok",
            "b",
            event_time,
        ),
        f'{{{date_field},"District":null,"district":"a"}}': (
            "no_district",
            None,
            event_time,
        ),
        f'{{{date_field},"Dİstrict":"a","x":{{"District":"b"}}}}': (
            "no_district",
            None,
            event_time,
        ),
        f'{{{date_field},"district":"a","arrest":"yes"}}': (
            "malformed",
            "a",
            event_time,
        ),
        f'{{{date_field},"district":"a"}} x': ("malformed", None, None),
        **dict.fromkeys(map(make_payload, invalid_dates), ("bad_date", "1", None)),
    }
    decoded = collect_sorted_rows(
        decode_leniently(messages_from_values(spark, expected)),
        "msg_value",
        "status",
        "district",
        "event_time",
    )
    assert {value: tuple(fields) for value, *fields in decoded} == expected


def test_dead_letter_replay_publishes_exactly_once_despite_failure(spark, tmp_path):
    class FailingTopic(FolderTopic):
        def publish(self, messages, batch):
            super().publish(messages, batch)
            raise RuntimeError("stopped on purpose")

    def replay(topic_cls=FolderTopic):
        return replay_dead_letters(
            spark,
            dead_letter_path,
            str(tmp_path / "journal"),
            topic_cls(spark, str(tmp_path / "topic")),
        )

    dead_letter_path = str(tmp_path / "store")
    repairable = record(date_text="2023-01-15 11:00:00+01:00", latitude="NaN")
    first_batch = [as_json(record()), as_json(repairable), "{made up"]
    decode_with_dead_letters(messages_from_values(spark, first_batch), dead_letter_path)
    with pytest.raises(RuntimeError, match="stopped on purpose"):
        replay(FailingTopic)
    decode_with_dead_letters(
        messages_from_values(
            spark, [*first_batch, as_json(repairable | {"district": "2"})]
        ),
        dead_letter_path,
    )
    replay()
    assert collect_sorted_rows(replay(), "seq", "outcome") == [
        (2, "resent"),
        (3, "malformed"),
        (4, "resent"),
    ]
    resent = decode_messages(FolderTopic(spark, str(tmp_path / "topic")).read()).filter(
        F.isnan("latitude")
    )
    assert collect_sorted_rows(resent, "msg_key", "status", "event_time") == [
        (key, "ok", utc("2023-01-15 10:00")) for key in "12"
    ]


def test_dead_letters_are_stored_unchanged(spark, tmp_path):
    messages = messages_from_values(spark, [as_json(record()), "{made up", "{}"])
    decoded = decode_with_dead_letters(messages, str(tmp_path))
    assert collect_sorted_rows(decoded, "seq", "status", "arrest") == [
        (1, "ok", False),
        (2, "malformed", None),
        (3, "no_district", False),
    ]
    dead_letters = spark.read.parquet(str(tmp_path / "*"))
    assert (
        collect_sorted_rows(dead_letters, *MESSAGE_COLUMNS)
        == collect_sorted_rows(messages)[1:]
    )
    assert collect_sorted_rows(dead_letters, "status") == [
        ("malformed",),
        ("no_district",),
    ]


def test_event_time_falls_back_to_clock_then_partition_time(spark):
    values = [
        "{}",
        as_json(record("2023-01-20")),
        as_json(record("2023-01-10")),
        None,
        '{"Date": null}',
        "[]",
    ]
    assert collect_sorted_rows(
        assign_event_times(messages_from_values(spark, values)),
        "seq",
        "time_source",
        "event_time",
    ) == [
        (1, "partition", None),
        (2, "payload", utc("2023-01-20")),
        (3, "payload", utc("2023-01-10")),
        (4, "partition", utc("2023-01-20")),
        (5, "clock", utc("2023-03-01")),
        (6, "partition", utc("2023-03-01")),
    ]


def test_assigns_first_matching_reason_to_each_invalid_envelope(spark):
    # The invalid envelopes are synthetic test data.
    payload = json.loads(alert_text())["payload"]
    expected = {
        alert_text(
            district="😀" * 10,
            total_crimes=2**63 - 1,
            fbi_percentage=-999.99,
            further=1,
        ): None,
        alert_text(fbi_percentage=100): None,
        None: "null_value",
        alert_text()[:-1]: "no_envelope",
        alert_text() + "]} junk": "no_envelope",
        alert_text() + '],"x":[1': "no_envelope",
        json.dumps({"payload": payload}): "no_envelope",
        json.dumps({"schema": "", "payload": payload}): "no_envelope",
        json.dumps({"schema": {}, "payload": [payload]}): "no_envelope",
        alert_text(district=None): "bad_field",
        alert_text(district=7): "bad_field",
        alert_text(total_crimes="3", district="x" * 11): "bad_field",
        alert_text(total_crimes=3.0): "bad_field",
        alert_text(fbi_percentage="NaN"): "bad_field",
        alert_text(district="x" * 11): "too_large",
        alert_text(total_crimes=2**63): "too_large",
        alert_text(fbi_percentage=999.991): "too_large",
    }
    assert (
        dict(
            collect_sorted_rows(
                parse_envelopes(messages_from_values(spark, expected), ALERT_FORMAT),
                "msg_value",
                "reason",
            )
        )
        == expected
    )


def test_quarantine_deduplicates_invalid_messages_and_stores_them_unchanged(
    spark, tmp_path
):
    messages = messages_from_values(
        spark, [rollup_text(), rollup_text(total_crimes=2**31)]
    )
    quarantined = quarantine_envelopes(
        {ROLLUP_FORMAT: messages.union(messages)}, str(tmp_path)
    )
    assert collect_sorted_rows(quarantined) == [
        ("rollup", *collect_sorted_rows(messages)[1], "too_large")
    ]


def test_kafka_rows_preserve_per_key_order(spark):
    messages = messages_frame(
        spark,
        [
            {"seq": -seq, "msg_key": str(seq % 3), "msg_value": str(-seq)}
            for seq in range(30)
        ],
    )
    kafka_rows = to_kafka_rows(messages).select(
        F.col("key").cast("binary"),
        F.col("value").cast("binary"),
        F.monotonically_increasing_id().alias("offset"),
        F.spark_partition_id().alias("partition"),
        F.current_timestamp().alias("timestamp"),
    )
    round_tripped = from_kafka_rows(kafka_rows)
    assert round_tripped.dtypes == messages.dtypes
    sort_columns = ("msg_key", "seq", "msg_value")
    assert [row[2] for row in collect_sorted_rows(round_tripped, *sort_columns)] == [
        row[2] for row in collect_sorted_rows(messages, *sort_columns)
    ]


def test_splits_large_batch_into_consecutive_seq_ranges(spark):
    messages = messages_from_values(spark, map(str, range(90))).repartition(4)
    chunks = [
        collect_sorted_rows(chunk, "seq")
        for chunk in split_by_seq_range(messages, messages_each=8)
    ]
    assert max(map(len, chunks)) <= 8
    assert [seq for chunk in chunks for (seq,) in chunk] == list(range(1, 91))


def test_open_topic_resolves_kafka_url_or_folder_path(spark, tmp_path):
    kafka_topic = open_topic(
        spark, "kafka://one:9092,two:9092/incidents?maxOffsetsPerTrigger=500"
    )
    assert kafka_topic.name == "incidents"
    assert kafka_topic.options == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "maxOffsetsPerTrigger": "500",
    }
    assert isinstance(open_topic(spark, str(tmp_path)), FolderTopic)
    with pytest.raises(ValueError):
        open_topic(spark, "kafka://one:9092")
