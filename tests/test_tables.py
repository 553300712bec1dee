from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from beatledger.operators.serving import parse_message_updates, build_monitor_report
from beatledger.schemas import ALERT_FORMAT, ROLLUP_FORMAT
from beatledger.sinks import keyed_table
from beatledger.sinks.append_table import AppendTable, Batch
from beatledger.sinks.destinations import open_serving_table
from beatledger.sinks.jdbc import JdbcServingTable, UpsertStatements
from beatledger.sinks.keyed_table import KeyedTable, read_keyed_table, reduce_by
from beatledger.sinks.serving_table import ParquetServingTable
from tests.samples import (
    alert_text,
    make_frame,
    messages_frame,
    collect_sorted_rows,
    utc,
)

SCHEMA = "key string, amount bigint"


def amounts_frame(spark, **values):
    return make_frame(
        spark,
        [{"key": key, "amount": amount} for key, amount in values.items()],
        SCHEMA,
    )


def add_up(stored, changes):
    return reduce_by(["key"], F.sum("amount").alias("amount"))(stored, changes)


def with_failing_column(df):
    return df.withColumn(
        "amount", F.raise_error(F.lit("stopped on purpose")).cast("bigint")
    )


def test_append_is_idempotent_and_atomic(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "table"))
    assert collect_sorted_rows(table.read(SCHEMA)) == []
    with pytest.raises(Exception, match="stopped on purpose"):
        table.append(
            amounts_frame(spark, a=9).union(
                with_failing_column(amounts_frame(spark, b=9).repartition(1))
            ),
            Batch("writer"),
        )
    table.append(amounts_frame(spark, a=1), Batch("writer"))
    table.append(amounts_frame(spark, a=1), Batch("writer"))
    table.append(amounts_frame(spark, a=2), Batch("other"))
    assert collect_sorted_rows(table.read(SCHEMA)) == [("a", 1), ("a", 2)]


def test_merge_is_idempotent_and_atomic(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, "key")
    table.merge(amounts_frame(spark, a=1, b=2), add_up, Batch("writer", 0))
    with pytest.raises(Exception, match="stopped on purpose"):
        table.merge(
            amounts_frame(spark, a=10),
            lambda stored, changes: with_failing_column(stored),
            Batch("writer", 1),
        )
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 2)]

    reopened = KeyedTable(spark, str(tmp_path), SCHEMA, "key")
    for batch_id in (0, 1, 1):
        reopened.merge(
            amounts_frame(spark, a=10, c=3), add_up, Batch("writer", batch_id)
        )
    assert collect_sorted_rows(reopened.read()) == [("a", 11), ("b", 2), ("c", 3)]


def test_merge_rejects_schema_change(spark, tmp_path):
    KeyedTable(spark, str(tmp_path), SCHEMA, "key").merge(
        amounts_frame(spark, a=1), add_up
    )
    with pytest.raises(ValueError, match="other columns"):
        KeyedTable(spark, str(tmp_path), "key string, amount double", "key").merge(
            amounts_frame(spark, a=1), add_up
        )
    assert collect_sorted_rows(read_keyed_table(spark, str(tmp_path))) == [("a", 1)]


def test_merge_rewrites_only_affected_buckets(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, "key")
    table.merge(amounts_frame(spark, **{f"key{i}": 1 for i in range(40)}), add_up)
    files_before = set(table.read().inputFiles())
    table.merge(amounts_frame(spark, key0=1), add_up)
    assert len(files_before) > 1
    assert len(files_before - set(table.read().inputFiles())) == 1


def test_writer_deletes_only_its_own_old_versions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "VERSIONS_KEPT", 1)
    KeyedTable(spark, str(tmp_path), SCHEMA, "key").merge(
        amounts_frame(spark, a=1), add_up
    )
    previous_run_paths = set(tmp_path.rglob("*"))
    table = KeyedTable(spark, str(tmp_path), SCHEMA, "key")
    for _ in range(3):
        table.merge(amounts_frame(spark, a=1), add_up)
    assert collect_sorted_rows(table.read()) == [("a", 4)]
    assert previous_run_paths < set(tmp_path.rglob("*"))
    assert len(list((tmp_path / "data").iterdir())) == 2


@pytest.fixture(params=["parquet", "jdbc"])
def open_alert_table(request, spark, tmp_path):
    if request.param == "parquet":
        return lambda: ParquetServingTable(spark, str(tmp_path), ALERT_FORMAT)
    # Derby is bundled with Spark and runs in embedded mode, so no server is started.
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return lambda: JdbcServingTable(
        spark, f"jdbc:derby:memory:{tmp_path.name};create=true", "alerts", ALERT_FORMAT
    )


def test_upsert_keeps_latest_values_and_first_timestamp_regardless_of_batch_order(
    spark, open_alert_table
):
    def make_message(seq, key, value):
        return {
            "seq": seq,
            "received_at": utc(f"2023-01-0{seq}"),
            "msg_key": key,
            "msg_value": value,
        }

    first_batch = [
        make_message(1, "a", alert_text(total_crimes=9)),
        make_message(2, "b", alert_text(fbi_percentage=60.625)),
    ]
    second_batch = [
        make_message(3, "a", alert_text(total_crimes=8)),
        make_message(4, "a", alert_text()),
        make_message(5, "b", None),
    ]
    for batch in (second_batch, first_batch, first_batch, [], second_batch):
        open_alert_table().upsert(
            parse_message_updates(messages_frame(spark, batch), ALERT_FORMAT)
        )

    stored_df = open_alert_table().read()
    assert collect_sorted_rows(
        stored_df, "id", "total_crimes", "fbi_percentage", "detected_at"
    ) == [
        ("a", 3, Decimal("66.67"), utc("2023-01-01")),
        ("b", 3, Decimal("60.63"), utc("2023-01-02")),
    ]
    report_df = build_monitor_report({ALERT_FORMAT: stored_df}, newest=1)
    assert collect_sorted_rows(
        report_df, "table_name", "place", "record_count", "id"
    ) == [("Anomalies", 0, 2, None), ("Anomalies", 1, None, "b")]


@pytest.fixture(params=["parquet", "jdbc"])
def destination(request, spark, tmp_path):
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return (
        str(tmp_path / "tables")
        if request.param == "parquet"
        else f"jdbc:derby:memory:{tmp_path.name};create=true"
    )


def test_rows_exceeding_column_limits_are_quarantined(spark, tmp_path, destination):
    def make_rollup_df(district, total):
        labels = {
            "id": district,
            "year_month": "2023-01",
            "primary_description": "THEFT",
            "district": district,
        }
        values = labels | dict.fromkeys(
            [*ROLLUP_FORMAT.columns[3:], "insert_order", "write_order"], total
        )
        return spark.range(1).select(
            F.now().alias("created_at"), *(F.lit(v).alias(k) for k, v in values.items())
        )

    table = open_serving_table(spark, destination, ROLLUP_FORMAT, "crime_counts")
    quarantine = AppendTable(spark, str(tmp_path / "quarantine"))
    long_name = "x" * 11
    rollups_df = (
        make_rollup_df("1", 2**31 - 1)
        .union(make_rollup_df("2", 2**31))
        .union(make_rollup_df(long_name, 1))
    )
    table.upsert_or_set_aside(rollups_df, quarantine, Batch("writer"))
    stored_ids, quarantined_ids = (
        {key for (key,) in collect_sorted_rows(df, "id")}
        for df in (table.read(), quarantine.read("id string"))
    )
    assert stored_ids == ({"1"} if destination.startswith("jdbc") else {"1", long_name})
    assert quarantined_ids == {"1", "2", long_name} - stored_ids


def test_open_serving_table_rejects_wrong_schema_or_invalid_name_and_preserves_data(
    spark, destination
):
    alert_table = open_serving_table(spark, destination, ALERT_FORMAT, "results")
    alert_table.upsert(
        parse_message_updates(
            messages_frame(spark, [{"msg_key": "a", "msg_value": alert_text()}]),
            ALERT_FORMAT,
        )
    )
    with pytest.raises(ValueError, match="other columns"):
        open_serving_table(spark, destination, ROLLUP_FORMAT, "results")
    with pytest.raises(ValueError, match="name"):
        open_serving_table(spark, destination, ALERT_FORMAT, "../results")
    assert collect_sorted_rows(
        open_serving_table(spark, destination, ALERT_FORMAT, "results").read(), "id"
    ) == [("a",)]


def test_open_serving_table_rejects_directory_with_unrelated_data(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "rollups"))
    with pytest.raises(ValueError, match="other than a keyed table"):
        open_serving_table(spark, str(tmp_path), ROLLUP_FORMAT)


def test_mysql_upsert_updates_ordering_columns_last():
    statement = UpsertStatements("jdbc:mysql://host/reports", ROLLUP_FORMAT).merge(
        "rollups", "staging"
    )
    insert_clause, _, update_clause = statement.partition(" ON DUPLICATE KEY UPDATE ")
    assert insert_clause.startswith("INSERT INTO `rollups` (`id`, `year_month`, ")
    assert [assignment.split(" = ")[0] for assignment in update_clause.split(", ")][
        -2:
    ] == [
        "`rollups`.`insert_order`",
        "`rollups`.`write_order`",
    ]
