from decimal import Decimal

from pyspark.sql import functions as F

from beatledger.jobs.archive import IncidentArchive
from beatledger.jobs.backfill import backfill_serving_tables
from beatledger.jobs.current_incidents import CurrentIncidents
from beatledger.jobs.incremental_rollup import IncrementalRollup
from beatledger.operators.codes import enrich
from beatledger.operators.records import filter_countable
from beatledger.operators.serving import parse_message_updates
from beatledger.schemas import ALERT_FORMAT, RECORD_COLUMNS, ROLLUP_FORMAT
from beatledger.sinks.serving_table import ParquetServingTable
from beatledger.sources.export_folder import ExportFolder
from tests.samples import (
    EXPORT_TEXT,
    HEADER,
    alert_text,
    messages_frame,
    record,
    records_frame,
    collect_sorted_rows,
    sample_records,
    utc,
)


def test_backfill_is_idempotent_and_picks_up_new_exports(spark, tmp_path, code_file):
    (tmp_path / "part-0.csv").write_text(EXPORT_TEXT)
    rollups = ParquetServingTable(spark, str(tmp_path / "rollups"), ROLLUP_FORMAT)
    alerts = ParquetServingTable(spark, str(tmp_path / "alerts"), ALERT_FORMAT)

    def run_backfill():
        backfill_serving_tables(
            spark, ExportFolder(str(tmp_path)), code_file, rollups, alerts
        )
        return collect_sorted_rows(rollups.read()), collect_sorted_rows(alerts.read())

    first_run = run_backfill()
    assert collect_sorted_rows(rollups.read(), "id", "total_crimes") == [
        ("2023-01_BATTERY_1", 2),
        ("2023-01_HOMICIDE_1", 2),
        ("2023-01_MOTOR VEHICLE THEFT_12", 1),
        ("2023-01_THEFT_12", 1),
        ("2023-01_UNKNOWN_12", 1),
    ]
    assert collect_sorted_rows(
        alerts.read(), "id", "window_start", "fbi_percentage"
    ) == [
        ("1", "2023-02-02T00:00:00Z", Decimal(100)),
        ("12", "2023-01-19T00:00:00Z", Decimal(100)),
    ]
    assert run_backfill() == first_run

    insert_times = collect_sorted_rows(rollups.read(), "id", "created_at")
    (tmp_path / "part-1.csv").write_text(
        f"{HEADER}\n9,2023-01-16T10:00:00.000Z,0820,,,12\n"
    )
    run_backfill()
    assert ("2023-01_THEFT_12", 2) in collect_sorted_rows(
        rollups.read(), "id", "total_crimes"
    )
    assert collect_sorted_rows(rollups.read(), "id", "created_at") == insert_times


def test_live_messages_take_precedence_over_backfill_in_either_order(
    spark, tmp_path, code_file
):
    def upsert_live_alert(district):
        message = {"msg_key": district, "msg_value": alert_text(total_crimes=99)}
        alerts.upsert(
            parse_message_updates(messages_frame(spark, [message]), ALERT_FORMAT)
        )

    (tmp_path / "part-0.csv").write_text(EXPORT_TEXT)
    rollups = ParquetServingTable(spark, str(tmp_path / "rollups"), ROLLUP_FORMAT)
    alerts = ParquetServingTable(spark, str(tmp_path / "alerts"), ALERT_FORMAT)
    upsert_live_alert("1")
    backfill_serving_tables(
        spark, ExportFolder(str(tmp_path)), code_file, rollups, alerts
    )
    backfilled_at = dict(collect_sorted_rows(alerts.read(), "id", "detected_at"))["12"]
    upsert_live_alert("12")
    stored_rows = collect_sorted_rows(
        alerts.read(), "id", "total_crimes", "detected_at"
    )
    assert stored_rows == [("1", 99, utc("2023-03-01")), ("12", 99, backfilled_at)]


def test_archive_overwrites_only_affected_month_partitions(spark, tmp_path, codes):
    archive = IncidentArchive(spark, str(tmp_path))
    records = records_frame(
        spark, [*sample_records(), record(district=None), record(latitude=float("nan"))]
    )
    archive.write(records, codes)
    stored_rows = collect_sorted_rows(archive.read())
    archive.write(records, codes)
    assert collect_sorted_rows(archive.read()) == stored_rows

    archive.write(
        records_frame(
            spark,
            [record("2023-02-01"), record("2023-02-28"), record(incident_id="")],
            20,
        ),
        codes,
    )
    assert collect_sorted_rows(archive.summary(), "year_month", "record_count") == [
        ("2023-01", 7),
        ("2023-02", 2),
        ("quarantine", 3),
    ]
    assert collect_sorted_rows(archive.quarantined(), "seq", "reason") == [
        (9, "no_district"),
        (10, "bad_latitude"),
        (22, "blank_id"),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(str(max((tmp_path / "replaced").iterdir()))), "seq"
    ) == [(8,)]
    february_files = (
        archive.read().filter("year_month = '2023-02'").select(F.input_file_name())
    )
    assert all(
        "year_month=2023-02" in path for (path,) in collect_sorted_rows(february_files)
    )


def test_repeated_merge_leaves_record_fields_unchanged(spark, tmp_path):
    (tmp_path / "part-0.csv").write_text(EXPORT_TEXT)
    unchanged, corrected, *_ = sample_records()
    table = CurrentIncidents(spark, str(tmp_path / "table"))
    table.seed(
        records_frame(
            spark,
            [
                unchanged | {"domestic": None},
                corrected | {"com_area": None},
                record(incident_id="0"),
            ],
        )
    )

    exports = ExportFolder(str(tmp_path)).read(spark)
    table.merge_exports(exports)
    outcomes = collect_sorted_rows(table.read(), "incident_id", "outcome")
    assert outcomes[:4] == [
        ("0", "untouched"),
        ("1", "same"),
        ("2", "updated"),
        ("3", "inserted"),
    ]
    merged_rows = collect_sorted_rows(table.read(), *RECORD_COLUMNS)
    table.merge_exports(exports)
    assert collect_sorted_rows(table.read(), *RECORD_COLUMNS) == merged_rows


def test_small_merge_does_not_rewrite_base_files_until_compaction(spark, tmp_path):
    def merge_incident(incident_id, district):
        (tmp_path / "part-0.csv").write_text(
            f"ID,Date,District\n{incident_id},some day,{district}\n"
        )
        table.merge_exports(ExportFolder(str(tmp_path)).read(spark))
        return collect_sorted_rows(
            table.read().filter("outcome <> 'untouched'"),
            "incident_id",
            "district",
            "outcome",
        )

    table = CurrentIncidents(spark, str(tmp_path / "table"), buckets=5, compact_after=3)
    table.seed(records_frame(spark, [record(incident_id=str(i)) for i in range(500)]))
    base_files = set(table.read().inputFiles())
    merge_incident("7", "a")
    assert merge_incident("7", "b") == [("7", "b", "updated")]
    assert len(base_files) == 5 and base_files < set(table.read().inputFiles())
    assert spark.read.parquet(*set(table.read().inputFiles()) - base_files).count() == 2

    assert merge_incident("new", "c") == [
        ("7", "b", "updated"),
        ("new", "c", "inserted"),
    ]
    assert len(table.read().inputFiles()) == 5
    assert merge_incident("new", "c") == [("7", "b", "updated"), ("new", "c", "same")]
    assert table.read().count() == 501


def test_incremental_load_updates_existing_windows_idempotently(spark, tmp_path, codes):
    def make_load(*event_times):
        return enrich(
            filter_countable(records_frame(spark, map(record, event_times))), codes
        )

    IncrementalRollup(spark, str(tmp_path)).add_load(make_load("2023-01-15"), 1)
    table = IncrementalRollup(spark, str(tmp_path))
    second_load = make_load("2023-01-16", "2023-02-01")
    for load_number in (2, 2, 1):
        table.add_load(second_load, load_number)
    assert collect_sorted_rows(
        table.read(), "window_start", "total_crimes", "first_load", "last_load"
    ) == [
        (utc("2022-12-24"), 2, 1, 2),
        (utc("2023-01-23"), 1, 2, 2),
    ]
