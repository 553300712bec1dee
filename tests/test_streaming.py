"""Tests for the streaming jobs across multiple deliveries. Each delivery restarts the job from the same checkpoint."""

import json
import random
from collections import Counter
from functools import partial
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from beatledger.operators.alerts import AlertRule
from beatledger.schemas import ALERT_FORMAT, ROLLUP_FORMAT
from beatledger.session import session_settings
from beatledger.sinks.append_table import AppendTable, Batch
from beatledger.sinks.serving_table import ParquetServingTable
from beatledger.sources.code_file import CodeFile
from beatledger.sources.export_folder import ExportFolder
from beatledger.sources.results import read_published_alerts, read_published_rollups
from beatledger.sources.topics import FolderTopic
from beatledger.streaming.addresses import (
    BURST_SCHEMA,
    FOLLOWUP_SCHEMA,
    start_bursts,
    start_domestic_followups,
)
from beatledger.streaming.alerts import (
    TRANSITION_SCHEMA,
    start_alert_transitions,
    start_final_alerts,
)
from beatledger.streaming.analytics import start_analytics
from beatledger.streaming.corrections import (
    corrected_counts_table,
    start_corrected_rollups,
)
from beatledger.streaming.deliveries import Deliveries
from beatledger.streaming.early_alerts import start_early_alerts
from beatledger.streaming.handover import handover_table, start_handover
from beatledger.streaming.ingest import (
    DISTINCT_SCHEMA,
    LOADED_SCHEMA,
    start_folder_watch,
    start_resend_filter,
)
from beatledger.streaming.monitoring import (
    SILENCE_SCHEMA,
    start_silence_notices,
    start_topic_health,
    topic_health_table,
)
from beatledger.streaming.rollups import (
    MONTH_SCHEMA,
    start_month_rollups,
    start_rollup_table,
    start_rollups,
)
from beatledger.streaming.run import Emit, StreamRun
from beatledger.streaming.table_writer import TableWriterService
from tests.samples import (
    EXPORT_TEXT,
    NON_INDEX_CODE,
    alert_text,
    as_json,
    messages_frame,
    record,
    records_frame,
    collect_sorted_rows,
    utc,
)

ALERT_COUNTS = ("window_start", "fbi_index_crimes", "total_crimes")


class CrashingRun(StreamRun):
    """A run that fails after writing a micro-batch but before Spark commits it, so the next run replays the batch."""

    def start(self, stream_df, batch_handler, *args, **kwargs):
        def handle_then_crash(batch_df, batch):
            batch_handler(batch_df, batch)
            raise RuntimeError("stopped on purpose")

        return super().start(stream_df, handle_then_crash, *args, **kwargs)


class IncidentStream:
    """Test harness holding an incident topic and the checkpoint of the single job that consumes it."""

    def __init__(self, spark, folder):
        self.topic = FolderTopic(spark, str(folder / "incidents"))
        self._spark = spark
        self._checkpoint = str(folder / "checkpoint")
        self._deliveries = count()

    def deliver(self, start_job, records, crash_first=False):
        messages = [{"msg_value": as_json(fields)} | fields for fields in records]
        batch_id = next(self._deliveries)
        self.topic.publish(
            messages_frame(self._spark, messages, 100 * batch_id + 1).coalesce(1),
            Batch("feed", batch_id),
        )
        return self.run(start_job, crash_first)

    def run(self, start_job, crash_first=False):
        if crash_first:
            with pytest.raises(StreamingQueryException, match="stopped on purpose"):
                start_job(run=CrashingRun(self._checkpoint)).awaitTermination()
        query = start_job(run=StreamRun(self._checkpoint))
        query.awaitTermination()
        return query


@pytest.fixture
def feed(spark, tmp_path):
    return IncidentStream(spark, tmp_path)


@pytest.fixture
def topic(spark, tmp_path):
    return FolderTopic(spark, str(tmp_path / "results"))


@pytest.fixture
def table(spark, tmp_path):
    return AppendTable(spark, str(tmp_path / "table"))


def non_index_record(time):
    return record(time, iucr=NON_INDEX_CODE)


def corrupt_files(files):
    """Overwrite files with invalid content so that any attempt to read them fails the test."""
    chars_written = [file.write_text("made up for the test") for file in files]
    assert chars_written


def test_early_rollups_publish_updates_and_drop_late_records(feed, code_file, topic):
    start_job = partial(start_rollups, feed.topic, code_file, topic, Emit.EARLY)
    feed.deliver(start_job, [record("2023-01-23 23:59"), record("2022-12-30")])
    feed.deliver(
        start_job, [record("2023-01-10"), record("2023-01-24")], crash_first=True
    )
    feed.deliver(start_job, [record("2023-01-11")])
    assert collect_sorted_rows(
        read_published_rollups(topic), "seq", "id", "total_crimes"
    ) == [
        (1, "2023-01_HOMICIDE_1", 1),
        (2, "2022-12_HOMICIDE_1", 1),
        (101, "2022-12_HOMICIDE_1", 2),
        (102, "2023-01_HOMICIDE_1", 2),
    ]


def test_backlog_records_are_never_dropped_as_late(feed, code_file, topic):
    feed.deliver(
        partial(start_rollups, feed.topic, code_file, topic, Emit.FINAL),
        [record(), record("1900-01-01")],
    )
    assert collect_sorted_rows(read_published_rollups(topic), "window_start", "id") == [
        (utc("1899-12-09"), "1900-01_HOMICIDE_1")
    ]


def test_final_alert_is_emitted_once_after_grace_period(feed, code_file, topic):
    start_job = partial(
        start_final_alerts,
        feed.topic,
        code_file,
        topic,
        rule=AlertRule(days=1, threshold=40),
    )
    feed.deliver(
        start_job, [record("2023-01-12 10:00"), non_index_record("2023-01-13 23:59")]
    )
    assert collect_sorted_rows(read_published_alerts(topic)) == []
    feed.deliver(
        start_job,
        [non_index_record("2023-01-12 11:00"), non_index_record("2023-01-14")],
    )
    feed.deliver(
        start_job, [record("2023-01-12 12:00"), non_index_record("2023-02-01")]
    )
    assert collect_sorted_rows(read_published_alerts(topic), *ALERT_COUNTS) == [
        (utc("2023-01-12"), 1, 2)
    ]


def test_late_message_counts_in_open_sliding_windows(feed, code_file, topic):
    start_job = partial(
        start_final_alerts,
        feed.topic,
        code_file,
        topic,
        rule=AlertRule(days=3),
        slide_days=1,
    )
    feed.deliver(start_job, [non_index_record("2023-01-13")])
    feed.deliver(start_job, [record("2023-01-10"), non_index_record("2023-02-01")])
    assert collect_sorted_rows(read_published_alerts(topic), *ALERT_COUNTS) == [
        (utc("2023-01-10"), 1, 1)
    ]


@pytest.mark.parametrize("sizes", [(7,), (2, 3, 2)])
@pytest.mark.parametrize("job", ["alerts alone", "application"])
def test_early_alerts_do_not_depend_on_batch_boundaries(
    spark, tmp_path, feed, code_file, topic, job, sizes
):
    start_job = partial(start_early_alerts, feed.topic, code_file, topic)
    if job == "application":
        start_job = partial(
            start_analytics,
            feed.topic,
            code_file,
            FolderTopic(spark, str(tmp_path / "r")),
            topic,
            "early",
        )
    # The index-crime ratio is 1/1, 1/2, 2/3, 2/4. The window then closes, and one more index crime is dropped as late.
    pending_records = [
        *(
            record("2023-01-12"),
            non_index_record("2023-01-13"),
            record("2023-01-14"),
            non_index_record("2023-01-15"),
        ),
        *(record("2023-01-20"), record("2023-01-16"), record("2023-01-21")),
    ]
    for size in sizes:
        feed.deliver(start_job, pending_records[:size], crash_first=size == 3)
        pending_records = pending_records[size:]
    first_window = utc("2023-01-12")
    second_window = utc("2023-01-19")
    published = [
        alert[1:]
        for alert in collect_sorted_rows(
            read_published_alerts(topic), "seq", *ALERT_COUNTS
        )
    ]
    assert published == [
        (first_window, 1, 1),
        (first_window, 2, 3),
        (second_window, 1, 1),
        (second_window, 2, 2),
    ]


def test_fallback_times_handle_invalid_and_missing_dates_across_restarts(
    spark, tmp_path, feed, code_file, topic
):
    def make_undated_record(partition):
        payload = json.dumps({"IUCR": NON_INDEX_CODE, "District": "1"})
        return record(
            msg_value=payload, msg_partition=partition, received_at=utc("2023-05-05")
        )

    alerts_topic = FolderTopic(spark, str(tmp_path / "alerts"))
    start_job = partial(
        start_analytics,
        feed.topic,
        code_file,
        topic,
        alerts_topic,
        "final",
        fallback_times=True,
    )
    # The first record has no fallback timestamp. The last is not counted, but sets the fallback for its partition.
    null_date = record(date_text=None, received_at=utc("2023-01-12"))
    null_district = record("2023-01-20", district=None)
    feed.deliver(
        start_job,
        [make_undated_record(0), null_date, null_district | {"msg_partition": 1}],
    )
    feed.deliver(
        start_job,
        [make_undated_record(1), make_undated_record(2), record("2023-01-24")],
        crash_first=True,
    )
    feed.deliver(start_job, [make_undated_record(1), record("2023-02-01")])
    rollups = collect_sorted_rows(
        read_published_rollups(topic, "fallback_count"),
        "window_start",
        "id",
        "total_crimes",
        "fallback_count",
    )
    assert rollups == [
        (utc("2022-12-24"), "2023-01_HOMICIDE_1", 1, 1),
        (utc("2022-12-24"), "2023-05_BATTERY_1", 1, 1),
    ]
    assert collect_sorted_rows(read_published_alerts(alerts_topic), *ALERT_COUNTS) == [
        (utc("2023-01-12"), 1, 1)
    ]


def test_fallback_times_apply_to_early_results_in_long_running_job(
    spark, tmp_path, feed, code_file, topic
):
    feed.topic.publish(
        messages_frame(spark, [{"msg_value": as_json(record(date_text="soon"))}]),
        Batch.one_off(),
    )
    alerts_topic = FolderTopic(spark, str(tmp_path / "alerts"))
    run = StreamRun(str(tmp_path / "live"), "1 second")
    service = start_analytics(
        feed.topic, code_file, topic, alerts_topic, "early", run, fallback_times=True
    )
    try:
        for query in service.queries * 2:
            query.processAllAvailable()
    finally:
        service.stop()
    assert collect_sorted_rows(read_published_rollups(topic), "id") == [
        ("2023-03_HOMICIDE_1",)
    ]
    assert collect_sorted_rows(read_published_alerts(alerts_topic), *ALERT_COUNTS) == [
        (utc("2023-02-23"), 1, 1)
    ]


def test_later_delivery_drops_late_messages_after_crash_recovery(
    spark, tmp_path, code_file, topic
):
    def make_message(seq, event_time, received_at):
        return {
            "seq": seq,
            "received_at": utc(received_at),
            "msg_value": as_json(record(event_time)),
        }

    def run_deliveries(run_cls):
        deliveries.feed(
            lambda source, run: start_rollups(
                source, code_file, topic, Emit.EARLY, run_cls(**vars(run))
            )
        )

    # The second delivery has lower sequence numbers, which must not override the window's month label.
    first = [
        make_message(8, "2023-02-01", "2023-02-01"),
        make_message(9, "2023-01-10", "2023-02-01"),
    ]
    second = [
        make_message(1, "2023-01-23", "2023-02-03"),
        make_message(2, "2023-01-22", "2023-02-03"),
    ]
    deliveries = Deliveries(
        messages_frame(spark, first + second), 1, str(tmp_path / "deliveries")
    )
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        run_deliveries(CrashingRun)
    run_deliveries(StreamRun)
    assert collect_sorted_rows(
        read_published_rollups(topic).select(
            deliveries.start_of(F.col("seq")), "id", "total_crimes"
        )
    ) == [
        (utc("2023-02-01"), "2023-01_HOMICIDE_1", 1),
        (utc("2023-02-01"), "2023-02_HOMICIDE_1", 1),
        (utc("2023-02-03"), "2023-02_HOMICIDE_1", 2),
    ]


def test_handover_backfills_once_and_skips_archived_incidents_in_stream(
    spark, tmp_path, feed, code_file
):
    archived = [
        record(),
        record(),
        record(incident_id=" "),
        record(incident_id="2", district=None),
    ]
    path = str(tmp_path / "counts")
    start_job = partial(
        start_handover, records_frame(spark, archived), feed.topic, code_file, path
    )
    feed.deliver(
        start_job, [record("2023-06-01"), record(incident_id=" ")], crash_first=True
    )
    feed.deliver(
        start_job, [record(incident_id="2"), record(incident_id=None), record()]
    )
    assert collect_sorted_rows(
        handover_table(spark, path).read(), "total_crimes", "live_crimes"
    ) == [(6, 3)]


def test_writer_service_counts_each_message_exactly_once(spark, tmp_path, feed):
    def make_alert_message(seq, **overrides):
        return record(
            seq=seq,
            msg_key="a",
            msg_value=alert_text(**overrides),
            received_at=utc(f"2023-01-0{seq}"),
        )

    routes = {"warnings": (feed.topic, ALERT_FORMAT)}
    service = TableWriterService(
        spark, str(tmp_path / "tables"), routes, str(tmp_path / "books")
    )
    valid = make_alert_message(1, fbi_percentage=66.671)
    too_long = make_alert_message(2, district="x" * 11)
    feed.deliver(service.start, [valid, valid, too_long], crash_first=True)
    feed.deliver(
        service.start,
        [valid, too_long, make_alert_message(3), make_alert_message(4, total_crimes=2)],
        crash_first=True,
    )
    assert [row[2:] for row in collect_sorted_rows(service.ledger())] == [
        (0, 1, 0, 0, 1),
        (1, 0, 0, 0, 1),
        (0, 0, 1, 0, 1),
        (0, 0, 0, 1, 1),
    ]
    assert collect_sorted_rows(
        service.quarantined("warnings"), "msg_value", "reason"
    ) == [(too_long["msg_value"], "too_large")]
    stored_df = ParquetServingTable(
        spark, str(tmp_path / "tables" / "warnings"), ALERT_FORMAT
    ).read()
    assert collect_sorted_rows(stored_df, "total_crimes", "detected_at") == [
        (2, utc("2023-01-01"))
    ]


def test_analytics_preserves_open_windows_across_restart(
    spark, tmp_path, feed, code_file, topic
):
    alerts_topic = FolderTopic(spark, str(tmp_path / "alerts"))
    start_job = partial(
        start_analytics, feed.topic, code_file, topic, alerts_topic, "final"
    )
    feed.deliver(start_job, [record("2023-01-12"), non_index_record("2023-01-20")])
    feed.deliver(
        start_job,
        [record("2023-01-13"), non_index_record("2023-01-24")],
        crash_first=True,
    )
    assert collect_sorted_rows(read_published_alerts(alerts_topic), *ALERT_COUNTS) == [
        (utc("2023-01-12"), 1, 1)
    ]
    assert collect_sorted_rows(read_published_rollups(topic), "id", "total_crimes") == [
        ("2023-01_BATTERY_1", 1),
        ("2023-01_HOMICIDE_1", 2),
    ]


def test_analytics_validates_arguments(tmp_path, feed, code_file, topic):
    feed.topic.publish(feed.topic.read(), Batch.one_off())
    with pytest.raises(ValueError):
        feed.run(partial(start_analytics, feed.topic, code_file, topic, topic, "soon"))
    with pytest.raises(FileNotFoundError, match="offence-code"):
        feed.run(
            partial(
                start_analytics,
                feed.topic,
                CodeFile(str(tmp_path / "absent.csv")),
                topic,
                topic,
                "early",
            )
        )


def test_serving_table_upserts_most_recently_updated_window(
    spark, tmp_path, feed, code_file
):
    table = ParquetServingTable(spark, str(tmp_path / "table"), ROLLUP_FORMAT)
    start_job = partial(start_rollup_table, feed.topic, code_file, table)
    feed.deliver(
        start_job,
        [
            record("2023-01-22", received_at=utc("2023-01-22")),
            *[record("2023-01-23")] * 3,
        ],
    )
    assert collect_sorted_rows(table.read(), "total_crimes") == [(3,)]
    feed.deliver(start_job, [record("2023-01-21")], crash_first=True)
    assert collect_sorted_rows(table.read(), "id", "total_crimes", "created_at") == [
        ("2023-01_HOMICIDE_1", 2, utc("2023-01-22"))
    ]


def test_monthly_window_closes_on_second_day_of_next_month(feed, code_file, table):
    start_job = partial(start_month_rollups, feed.topic, code_file, table)
    feed.deliver(start_job, [record("2023-02-01"), record("2023-03-01 23:59")])
    feed.deliver(start_job, [record("2023-02-28 23:59"), record("2023-03-02")])
    assert collect_sorted_rows(
        table.read(MONTH_SCHEMA), "year_month", "total_crimes"
    ) == [("2023-02", 2)]
    feed.deliver(start_job, [record("2023-02-15"), record("2023-04-02")])
    assert collect_sorted_rows(
        table.read(MONTH_SCHEMA), "year_month", "total_crimes"
    ) == [("2023-02", 2), ("2023-03", 2)]


def test_district_alert_state_persists_across_restarts_and_empty_weeks(
    feed, code_file, table
):
    start_job = partial(start_alert_transitions, feed.topic, code_file, table)
    feed.deliver(
        start_job,
        [non_index_record("2023-01-05"), record("2023-01-12"), record("2023-02-02")],
    )
    feed.deliver(
        start_job,
        [non_index_record("2023-02-09"), non_index_record("2023-03-01")],
        crash_first=True,
    )
    assert collect_sorted_rows(
        table.read(TRANSITION_SCHEMA), "window_start", "transition"
    ) == [
        (utc("2023-01-12"), "raised"),
        (utc("2023-02-09"), "cleared"),
    ]


def test_corrected_rollups_apply_updates_and_ignore_stale_records(
    spark, tmp_path, feed, code_file
):
    counts_table = corrected_counts_table(spark, str(tmp_path / "counts"))
    start_job = partial(start_corrected_rollups, feed.topic, code_file, counts_table)
    feed.deliver(
        start_job, [record("2023-01-15"), record("2023-02-15", incident_id="2", seq=50)]
    )
    feed.deliver(
        start_job,
        [record("2023-03-01"), record("2023-05-15", incident_id="2", seq=40)],
        crash_first=True,
    )
    feed.deliver(start_job, [record("2023-02-01", arrest=True)])
    assert collect_sorted_rows(
        counts_table.read(), "year_month", "total_crimes", "arrest_count"
    ) == [("2023-02", 2, 1)]


def test_correction_updates_only_one_state_row(spark, tmp_path, feed, code_file):
    start_job = partial(
        start_corrected_rollups,
        feed.topic,
        code_file,
        corrected_counts_table(spark, str(tmp_path / "n")),
    )
    feed.deliver(start_job, [record(incident_id=str(number)) for number in range(90)])
    [state_metrics] = feed.deliver(
        start_job, [record("2023-03-01")]
    ).lastProgress.stateOperators
    assert (state_metrics.numRowsTotal, state_metrics.numRowsUpdated) == (90, 1)


def test_out_of_order_corrections_are_resolved_without_python_state_operator(
    spark, tmp_path, feed, code_file
):
    counts_table = corrected_counts_table(spark, str(tmp_path / "counts"))
    start_job = partial(start_corrected_rollups, feed.topic, code_file, counts_table)
    rng = random.Random(1)
    updates = [
        (seq, str(rng.randrange(40)), f"2023-0{rng.randint(1, 9)}")
        for seq in range(1, 181)
    ]
    rng.shuffle(updates)
    # Small Arrow batches let multiple updates for one incident ID reach the state store in the same micro-batch.
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        for end in (60, 120, 180):
            records = [
                record(f"{month}-15", incident_id=key, seq=seq)
                for seq, key, month in updates[end - 60 : end]
            ]
            query = feed.deliver(start_job, records, crash_first=end == 120)
            latest_month_by_id = {key: month for _, key, month in sorted(updates[:end])}
            assert collect_sorted_rows(
                counts_table.read(), "year_month", "total_crimes"
            ) == sorted(Counter(latest_month_by_id.values()).items())
    assert [
        state_metrics.operatorName
        for state_metrics in query.lastProgress.stateOperators
    ] == ["stateStoreSave"]


def test_resent_messages_are_deduplicated_regardless_of_lateness(feed, table):
    start_job = partial(start_resend_filter, feed.topic, table)
    original = record(com_area=None, latitude="NaN")
    feed.deliver(start_job, [original, original, record("2030-01-01")])
    feed.deliver(
        start_job,
        [original | {"arrest": None}, original | {"arrest": True}],
        crash_first=True,
    )
    assert collect_sorted_rows(table.read(DISTINCT_SCHEMA), "event_time", "arrest") == [
        (utc("2023-01-15 10:00"), False),
        (utc("2023-01-15 10:00"), True),
        (utc("2030-01-01"), False),
    ]


def test_burst_session_spans_gaps_of_exactly_one_day_and_closes_after_two_days(
    feed, table
):
    start_job = partial(start_bursts, feed.topic, table)
    feed.deliver(
        start_job,
        [record("2023-03-11", latitude=0.0), record("2023-03-12", latitude=-0.0)],
    )
    feed.deliver(
        start_job,
        [record("2023-03-13", latitude=0.0, arrest=True), record("2023-03-14 23:59")],
    )
    assert collect_sorted_rows(table.read(BURST_SCHEMA)) == []
    feed.deliver(start_job, [record("2023-03-15")])
    assert collect_sorted_rows(table.read(BURST_SCHEMA)) == [
        (0.0, -87.63, utc("2023-03-11"), utc("2023-03-13"), 3, 1)
    ]


def test_burst_before_unix_epoch_is_emitted(feed, table):
    dates = ("1969-06-01", "1971-06-01")
    feed.deliver(
        partial(start_bursts, feed.topic, table), [*map(record, dates * 3), record()]
    )
    assert collect_sorted_rows(
        table.read(BURST_SCHEMA), "burst_start", "message_count"
    ) == [(utc(day), 3) for day in dates]


def test_very_late_record_does_not_rescan_intervening_months(tmp_path, feed, table):
    def make_domestic_records(*times):
        return [record(time, incident_id=time, domestic=True) for time in times]

    start_job = partial(start_domestic_followups, feed.topic, table)
    feed.deliver(start_job, make_domestic_records("2023-06-15"))
    corrupt_files((tmp_path / "checkpoint" / "seen").rglob("*.parquet"))
    feed.deliver(
        start_job, make_domestic_records("2023-01-15", "2023-12-15", "2023-12-18")
    )
    assert collect_sorted_rows(
        table.read(FOLLOWUP_SCHEMA), "first_seq", "next_seq"
    ) == [(102, 103)]


def test_followup_is_paired_once_regardless_of_arrival_order(feed, table):
    def make_domestic_record(time):
        return record(time, incident_id=time, domestic=True)

    start_job = partial(start_domestic_followups, feed.topic, table)
    feed.deliver(
        start_job,
        [make_domestic_record("2023-03-13"), make_domestic_record("2023-06-01")],
    )
    feed.deliver(
        start_job,
        [make_domestic_record("2023-03-10"), make_domestic_record("2023-03-16 00:01")],
        crash_first=True,
    )
    assert collect_sorted_rows(
        table.read(FOLLOWUP_SCHEMA), "first_seq", "next_seq"
    ) == [(101, 1)]


def test_inactivity_notice_is_emitted_before_district_resumes(feed, table):
    def make_record(district, day):
        return record(district=district, received_at=utc(f"2023-01-{day}"))

    start_job = partial(start_silence_notices, feed.topic, table)
    open_notice = ("1", utc("2023-01-01"), None)
    feed.deliver(
        start_job,
        [make_record("1", "01"), make_record("2", "02"), make_record("2", "05")],
    )
    assert collect_sorted_rows(table.read(SILENCE_SCHEMA)) == [open_notice]
    feed.deliver(start_job, [make_record("1", "08")], crash_first=True)
    assert collect_sorted_rows(table.read(SILENCE_SCHEMA)) == [
        open_notice,
        ("1", utc("2023-01-01"), utc("2023-01-08")),
    ]


def test_inactivity_notices_are_deduplicated_without_reading_previous_output(
    tmp_path, feed, table
):
    start_job = partial(start_silence_notices, feed.topic, table)
    feed.deliver(
        start_job, [record(received_at=utc("2023-01-01")), record(district="2")]
    )
    corrupt_files((tmp_path / "table").rglob("*.parquet"))
    query = feed.deliver(start_job, [record(district="2")])
    assert (
        collect_sorted_rows(table.read_batch(Batch(query.id, 1), SILENCE_SCHEMA)) == []
    )


def test_topic_health_counts_replayed_batch_once(spark, tmp_path, feed):
    health_table = topic_health_table(spark, str(tmp_path / "health"))
    start_job = partial(start_topic_health, feed.topic, health_table)
    feed.deliver(start_job, [record("2023-02-28"), record(district=None)])
    feed.deliver(start_job, [record("2023-02-27")], crash_first=True)
    assert collect_sorted_rows(
        health_table.read(),
        "message_count",
        "no_district_count",
        "ok_count",
        "slow_count",
    ) == [(3, 1, 2, 1)]


def test_folder_watch_loads_each_file_once(spark, tmp_path, feed, table):
    folder = tmp_path / "watched"
    folder.mkdir()
    start_job = partial(start_folder_watch, spark, ExportFolder(str(folder)), table)
    (folder / "part-0.csv").write_text(EXPORT_TEXT)
    feed.run(start_job)
    (folder / "part-1.csv").write_text("Date,ID\nsome day,9\n")
    (folder / "part-iucr.csv").write_text(EXPORT_TEXT)
    feed.run(start_job, crash_first=True)
    assert collect_sorted_rows(table.read(LOADED_SCHEMA), "incident_id") == [
        (str(number),) for number in range(1, 10)
    ]


def test_job_with_trigger_interval_keeps_running(
    spark, tmp_path, feed, code_file, topic
):
    feed.topic.publish(feed.topic.read(), Batch.one_off())
    query = start_rollups(
        feed.topic,
        code_file,
        topic,
        Emit.EARLY,
        StreamRun(str(tmp_path / "live"), "1 second"),
    )
    try:
        feed.topic.publish(
            messages_frame(spark, [{"msg_value": as_json(record())}]), Batch.one_off()
        )
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert collect_sorted_rows(read_published_rollups(topic), "total_crimes") == [(1,)]
