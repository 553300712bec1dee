"""Test streams that must be independent of micro-batch boundaries by splitting the edge-case tables into batches."""

import os

import pyarrow.parquet as pq
import pytest

from beatledger.plans import catalog, inputs, serving, streams
from beatledger.sources.tables import table_path
from beatledger.sources.topics import FolderTopic
from tests.comparing import assert_same_table, connect_duckdb


@pytest.mark.parametrize(
    ("query", "arrival_order"),
    [
        (streams.alert_stream_early, (0, 1, 2)),
        (streams.district_silence_stream, (0, 1, 2)),
        (streams.corrected_rollup_stream, (1, 2, 0)),
        (streams.archive_to_live_handover, (1, 2, 0)),
        (streams.analytics_fallback_stream, (0, 1, 2)),
        (streams.resend_dedup_stream, (1, 2, 0)),
        (streams.domestic_followup_stream, (1, 2, 0)),
        (streams.topic_health_stream, (1, 2, 0)),
        (serving.rollup_table_upsert, (1, 2, 0)),
        (serving.table_writer_app, (0, 1, 2)),
    ],
)
def test_three_micro_batches_match_single_batch_result(
    spark, data_dirs, tmp_path, monkeypatch, query, arrival_order
):
    def make_three_batch_topic(session, data_dir, name="incident_messages"):
        messages = pq.read_table(table_path(data_dir, name)).sort_by("seq")
        batch_size = messages.num_rows // 3 + 1
        topic_dir = tmp_path / name
        topic_dir.mkdir()
        for mtime, batch_index in enumerate(arrival_order, 1):
            pq.write_table(
                messages.slice(batch_index * batch_size, batch_size),
                topic_dir / f"{batch_index}.parquet",
            )
            os.utime(topic_dir / f"{batch_index}.parquet", (mtime, mtime))
        return FolderTopic(session, str(topic_dir), maxFilesPerTrigger="1")

    monkeypatch.setattr(inputs, "topic", make_three_batch_topic)
    expected = (
        connect_duckdb(data_dirs["awkward"])
        .sql(catalog.build_duckdb_sql(query))
        .to_arrow_table()
    )
    assert_same_table(query(spark, data_dirs["awkward"]).toArrow(), expected)
