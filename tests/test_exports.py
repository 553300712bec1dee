import gzip
import json

import pytest
from py4j.protocol import Py4JJavaError

from beatledger.jobs.load import load_folder
from beatledger.schemas import TABLE_SCHEMAS
from beatledger.session import session_settings
from beatledger.sinks.text_files import write_text_files
from beatledger.sources.export_folder import ExportFolder
from beatledger.sources.topics import FolderTopic
from tests.samples import EXPORT_TEXT, HEADER, make_frame, collect_sorted_rows

DATE = "2023-01-15T10:00:00.000Z"


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "exports").mkdir()
    return tmp_path / "exports"


@pytest.fixture
def topic(spark, tmp_path):
    return FolderTopic(spark, str(tmp_path / "topic"))


def test_assigns_first_matching_verdict_to_each_line(spark, folder):
    # The invalid lines are synthetic test data.
    expected = {
        f"1,{DATE},0110,True,FALSE,1,32,90,-180": "ok",
        "1,some day": "ok",
        f'1,{DATE},,,,"a,""b""",x"y,1e1,.5': "ok",
        f'1,{DATE},,,,1,"{'long ""text"", ' * 20_000}"': "ok",
        "": "blank_id",
        f" \t,{DATE}": "blank_id",
        "1, ": "blank_date",
        f"1,{DATE},0110,,,1,32,NaN,500": "bad_latitude",
        f"1,{DATE},0110,,,1,32,,-180.01": "bad_longitude",
        f",{DATE},0110,yes": "malformed",
        f"1,{DATE},0110,,,1,32,1.5d": "malformed",
        f"1,{DATE},0110,,,1,32,1,1,": "malformed",
        f'"1,{DATE}': "malformed",
        f'"1"x,{DATE}': "malformed",
        HEADER: "malformed",
    }
    (folder / "part-0.csv").write_text("\n".join([HEADER, *expected]))
    assert (
        dict(
            collect_sorted_rows(
                ExportFolder(str(folder)).read(spark).judged, "line_text", "verdict"
            )
        )
        == expected
    )


def test_parses_each_file_with_its_own_header(spark, folder):
    (folder / "part-a.csv").write_bytes(
        f'"District",Note,Date,ID\r\n7,x,{DATE},1\r\n'.encode()
    )
    (folder / "part-b +é.csv").write_text(
        f"ID,District,Date,District\n2,first,{DATE},\n3,first,{DATE}\n"
    )
    (folder / "part-c.csv.gz").write_bytes(
        gzip.compress(f'ID,Date,District\n4,{DATE},"a,""b"""\n'.encode())
    )
    assert collect_sorted_rows(
        ExportFolder(str(folder)).read(spark).accepted(),
        "file_name",
        "incident_id",
        "district",
        "arrest",
    ) == [
        ("part-a.csv", "1", "7", False),
        ("part-b +é.csv", "2", "", False),
        ("part-b +é.csv", "3", None, False),
        ("part-c.csv.gz", "4", 'a,"b"', False),
    ]


def test_preserves_line_numbers_across_file_splits(spark, folder):
    (folder / "part-0.csv").write_text(
        "Date,ID\n" + "".join(f"{DATE},{line_no}\n" for line_no in range(2, 500))
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        rows = collect_sorted_rows(
            ExportFolder(str(folder)).read(spark).accepted(), "line_no", "incident_id"
        )
    assert rows == [(line_no, str(line_no)) for line_no in range(2, 500)]


def test_preserves_all_lines_when_split_size_changes_after_read(spark, folder):
    (folder / "part-0.csv").write_text(
        "Date,ID\n" + "".join(f"{DATE},{line_no}\n" for line_no in range(2, 500))
    )
    original_conf = spark.conf.getAll
    exports = ExportFolder(str(folder)).read(spark)
    assert spark.conf.getAll == original_conf
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        assert collect_sorted_rows(exports.accepted(), "line_no", "incident_id") == [
            (line_no, str(line_no)) for line_no in range(2, 500)
        ]


def test_audits_empty_export_and_logs_incomplete_export(spark, folder, topic, caplog):
    for name, text in {
        "part-0.csv": "",
        "_SUCCESS": "",
        "part-1.csv._COPYING_": EXPORT_TEXT,
    }.items():
        (folder / name).write_text(text)
    (folder / "part-2.csv").write_text(EXPORT_TEXT, encoding="utf-8-sig")
    audit = load_folder(spark, ExportFolder(str(folder)), topic)
    assert collect_sorted_rows(audit, "file_name", "sent", "skipped") == [
        ("TOTAL", 8, 0),
        ("part-0.csv", 0, 0),
        ("part-2.csv", 8, 0),
    ]
    assert "part-1.csv._COPYING_" in caplog.text


def test_folder_without_exports_publishes_no_messages(spark, folder, topic):
    (folder / "older").mkdir()
    (folder / "part-old").mkdir()
    (folder / "part-old" / "part-0.csv").write_text(EXPORT_TEXT)
    for name in (
        "_SUCCESS",
        ".part-0.crc",
        "part-IUCR.csv",
        "Part-1.csv",
        "other.csv",
        "older/part-0.csv",
    ):
        (folder / name).write_text(EXPORT_TEXT)
    assert collect_sorted_rows(
        load_folder(spark, ExportFolder(str(folder)), topic)
    ) == [("TOTAL", 0, 0, None)]
    assert topic.read().isEmpty()


def test_missing_folder_raises(spark, tmp_path, topic):
    with pytest.raises(FileNotFoundError):
        load_folder(spark, ExportFolder(str(tmp_path / "absent")), topic)


def test_unreadable_file_raises_unless_skip_unreadable_is_set(spark, folder):
    (folder / "part-0.csv").write_text(EXPORT_TEXT)
    (folder / "part-1.csv.gz").write_text(
        "made up for the test: this is not compressed"
    )
    with pytest.raises(Py4JJavaError, match="FAILED_READ_FILE"):
        ExportFolder(str(folder)).read(spark)
    assert (
        ExportFolder(str(folder), skip_unreadable=True).read(spark).accepted().count()
        == 8
    )


def test_load_preserves_file_and_line_order_and_reports_skipped_lines(
    spark, tmp_path, folder, topic
):
    (folder / "part-2.csv").write_text(f"ID,Date,District\nd,{DATE},7\n")
    (folder / "part-10.csv").write_text(f"ID,Date,District\nb,{DATE},7\n\nc,{DATE},7\n")
    (folder / "part-1.csv").write_text(f"{HEADER}\na,{DATE},0110,True,,7,é,38.250,\n")
    (folder / "part-3.csv").write_text(HEADER)

    audit = load_folder(
        spark, ExportFolder(str(folder)), topic, quarantine=str(tmp_path / "quarantine")
    )
    load_folder(spark, ExportFolder(str(folder)), topic)

    values = [
        value for _, value in collect_sorted_rows(topic.read(), "seq", "msg_value")
    ]
    assert [json.loads(value)["ID"] for value in values] == list("abcdabcd")
    assert values[0] == (
        f'{{"ID":"a","Date":"{DATE}","IUCR":"0110","Arrest":true,"Domestic":false,'
        '"District":"7","ComArea":"é","Latitude":38.25,"Longitude":null}'
    )
    assert [
        (*counts, rate and float(rate)) for *counts, rate in collect_sorted_rows(audit)
    ] == [
        ("TOTAL", 4, 1, 80.0),
        ("part-1.csv", 1, 0, 100.0),
        ("part-10.csv", 2, 1, 66.67),
        ("part-2.csv", 1, 0, 100.0),
        ("part-3.csv", 0, 0, None),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "quarantine" / "*"))
    ) == [("part-10.csv", 3, "blank_id", "")]


def test_large_export_round_trips_through_multiple_part_files(spark, folder):
    lines = [
        {"file_name": "part-0 a=b.csv", "line_no": line_no, "line_text": text}
        for line_no, text in enumerate([HEADER, *map(str, range(300))], 1)
    ]
    lines_df = make_frame(spark, lines[::-1], TABLE_SCHEMAS["incident_lines"])
    write_text_files(lines_df, str(folder), tasks=3)
    assert len(list((folder / "part-0 a=b.csv").glob("part-*"))) == 3
    assert (
        collect_sorted_rows(
            ExportFolder(str(folder), restored=True).read(spark).lines,
            *lines_df.columns,
        )
        == collect_sorted_rows(lines_df)[1:]
    )


def test_rejects_path_traversal_in_stored_file_name(spark, folder):
    row = {"file_name": "../part-0.csv", "line_no": 1, "line_text": HEADER}
    with pytest.raises(ValueError, match="slash"):
        write_text_files(
            make_frame(spark, [row], TABLE_SCHEMAS["incident_lines"]),
            str(folder),
            tasks=1,
        )
