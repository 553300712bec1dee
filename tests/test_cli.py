import re
from pathlib import Path

import pytest

from beatledger import cli
from beatledger.plans.catalog import get_all_queries
from beatledger.streaming.launch import JOBS
from tests.samples import (
    EXPORT_TEXT,
    alert_text,
    as_json,
    messages_frame,
    record,
    records_frame,
    rollup_text,
)


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(*args):
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out.replace(" ", "")

    return run_command


@pytest.fixture
def exports(tmp_path):
    (tmp_path / "exports").mkdir()
    (tmp_path / "exports" / "part-0.csv").write_text(EXPORT_TEXT)
    return tmp_path / "exports"


def test_load_analyse_serve_and_monitor(run, tmp_path, exports, code_file):
    incidents_dir = tmp_path / "incidents"
    tables_dir = tmp_path / "tables"
    topic_dirs = {name: tmp_path / name for name in ("rollup", "alert")}
    assert "|TOTAL|8|0|100.00|" in run("load", exports, incidents_dir)
    run(
        "analyse",
        incidents_dir,
        *topic_dirs.values(),
        "--codes",
        code_file.path,
        "--emit=early",
        f"--checkpoint={tmp_path}/a",
    )
    for name, topic_dir in topic_dirs.items():
        run(
            "serve", name, topic_dir, tables_dir, f"--checkpoint={topic_dir}-checkpoint"
        )
    report = run("monitor", tables_dir)
    assert "|Aggregates|0|5|" in report and "|Anomalies|0|2|" in report
    assert "|2023-01_HOMICIDE_1|1|2|" in report
    assert "|12|2023-01-19T00:00:00Z|2023-01-26T00:00:00Z|12|1|1|100.00|" in run(
        "monitor", tables_dir, "--in-full=alert"
    )


def test_write_command_writes_both_topics_to_named_tables(spark, run, tmp_path):
    topic_dirs = (tmp_path / "rollups", tmp_path / "alerts")
    table_args = ("--rollup-table=counts", "--alert-table=warnings")
    for topic_dir, text in zip(topic_dirs, (rollup_text(), alert_text())):
        messages_frame(spark, [{"msg_key": "k", "msg_value": text}]).write.parquet(
            str(topic_dir)
        )
    run(
        "write",
        *topic_dirs,
        tmp_path / "tables",
        tmp_path / "books",
        *table_args,
        f"--checkpoint={tmp_path}/state",
    )
    assert sorted(path.name for path in (tmp_path / "tables").iterdir()) == [
        "counts",
        "warnings",
    ]
    assert "|Anomalies|0|1|" in run("monitor", tmp_path / "tables", *table_args)
    assert "|2023-03-01|0|0|1|0|0|1|" in run(
        "show", tmp_path / "books" / "counts" / "ledger"
    )


def test_repaired_dead_letter_is_included_in_handover(spark, run, tmp_path, code_file):
    topic_dir, dead_letter_dir, records_dir, counts_dir = (
        tmp_path / name for name in ("topic", "letters", "records", "counts")
    )
    malformed_date_json = as_json(
        record(incident_id="2", date_text="2023-01-15 10:00:00Z")
    )
    messages_frame(spark, [{"msg_value": malformed_date_json}]).write.parquet(
        str(topic_dir)
    )
    records_frame(spark, [record()]).write.parquet(str(records_dir))
    run(
        "stream",
        "dead_letters",
        topic_dir,
        dead_letter_dir,
        f"--checkpoint={tmp_path}/a",
    )
    assert "|resent|1|" in run(
        "resend", dead_letter_dir, tmp_path / "journal", topic_dir
    )
    run(
        "handover",
        records_dir,
        topic_dir,
        counts_dir,
        "--codes",
        code_file.path,
        f"--checkpoint={tmp_path}/b",
    )
    assert "|HOMICIDE|1|2|0|0|2|1|" in run("show", counts_dir)


def test_backfill_with_ignore_quotes_misses_an_alert(run, tmp_path, exports, code_file):
    run(
        "backfill",
        exports,
        tmp_path / "tables",
        "--codes",
        code_file.path,
        "--ignore-quotes",
    )
    assert "|Anomalies|0|1|" in run("monitor", tmp_path / "tables")


def test_watch_ingests_files_from_landing_directory(spark, run, tmp_path, exports):
    run("watch", exports, tmp_path / "table", "--checkpoint", tmp_path / "checkpoint")
    assert spark.read.parquet(str(tmp_path / "table" / "*")).count() == 8


def test_archive_merge_and_refresh_process_stored_records(
    spark, run, tmp_path, exports, code_file
):
    records_dir = tmp_path / "records"
    records_frame(
        spark, [record(incident_id="0"), record(district=None)]
    ).write.parquet(str(records_dir))
    assert "|quarantine|1|" in run(
        "archive", records_dir, tmp_path / "archive", "--codes", code_file.path
    )
    assert "|inserted|7|" in run(
        "merge", exports, tmp_path / "current", "--seed", records_dir
    )
    assert run("show", tmp_path / "current").count("|inserted|") == 7
    run(
        "refresh",
        records_dir,
        tmp_path / "rollup",
        "--load=20230301",
        "--codes",
        code_file.path,
    )
    assert "|HOMICIDE|1|1|0|0|1|20230301|20230301|" in run("show", tmp_path / "rollup")


@pytest.mark.parametrize("job", JOBS)
def test_each_streaming_job_starts(run, tmp_path, code_file, job):
    topic_dir = tmp_path / "incidents"
    checkpoint_dir = tmp_path / "checkpoint"
    topic_dir.mkdir()
    run(
        "stream",
        job,
        topic_dir,
        tmp_path / "output",
        "--codes",
        code_file.path,
        "--checkpoint",
        checkpoint_dir,
    )
    assert checkpoint_dir.is_dir()


def test_queries_are_listed_and_run_by_name(spark, run, tmp_path, data_dirs):
    assert "district_alerts:Find" in run("queries")
    run(
        "query",
        "alert_parameter_sweep",
        data_dirs["realistic"],
        "--output",
        tmp_path / "result",
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 20


def test_documentation_lists_every_query():
    documented_queries = re.findall(
        r"^\| `(\w+)`",
        (Path(__file__).parents[1] / "docs" / "queries.md").read_text(),
        re.MULTILINE,
    )
    assert documented_queries == list(get_all_queries())


@pytest.mark.parametrize("mistake", ["--days=0", "--threshold=120", "--emit=soon"])
def test_invalid_arguments_exit_with_usage_error(run, mistake):
    with pytest.raises(SystemExit) as exc_info:
        run(
            "analyse",
            "in",
            "rollups",
            "alerts",
            "--codes=codes.csv",
            "--checkpoint=state",
            "--emit=final",
            mistake,
        )
    assert exc_info.value.code == 2
