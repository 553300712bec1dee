from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from beatledger.llm.sharding import assign_shards, write_shards
from beatledger.session import session_settings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    NO_COALESCE_CONF,
    documents,
    generate_text,
    with_extra_columns,
)
from tests.samples import collect_sorted_rows


def test_shards_are_contiguous_balanced_and_gapless(spark):
    rows = [(i**5 - 99, generate_text(i, i % 40 + 1)) for i in range(600)]
    rows += (
        [(None, text) for text in EDGE_CASE_TEXTS]
        + [(7, "same row")] * 200
        + [(7, "same ID")]
    )
    sharded_df = assign_shards(documents(spark, rows).repartition(7), 24)
    sorted_rows = collect_sorted_rows(
        sharded_df, "byte_offset", "size", "shard", "slot", "doc_id", "text"
    )
    offsets, sizes, shards, slots, ids, texts = zip(*sorted_rows)

    assert Counter(zip(ids, texts)) == Counter(rows)
    assert list(ids) == sorted(ids, key=lambda doc_id: (doc_id is not None, doc_id))
    assert list(sizes) == [len((text or "").encode()) + 8 for text in texts]
    assert list(offsets) == list(accumulate(sizes, initial=0))[:-1]
    assert list(shards) == [
        (2 * offset + size) * 24 // (2 * sum(sizes))
        for offset, size in zip(offsets, sizes)
    ]
    assert list(slots) == [i - shards.index(shard) for i, shard in enumerate(shards)]


@pytest.mark.parametrize("doc_id", [None, -1])
def test_skewed_duplicates_are_spread_across_partitions_and_numbered_without_gaps(
    spark, doc_id
):
    with session_settings(spark, NO_COALESCE_CONF):
        sharded_df = assign_shards(
            documents(spark, [(doc_id, "ab")] * 3_998 + [(1, "cd"), (2, "ef")]), 8
        )
        actual = collect_sorted_rows(
            sharded_df.select(
                "byte_offset", "shard", "slot", "doc_id", F.spark_partition_id()
            )
        )
    assert [row[:3] for row in actual] == [
        (10 * i, *divmod(i, 500)) for i in range(4_000)
    ]
    assert [row[3] for row in actual[-3:]] == [doc_id, 1, 2]
    assert max(Counter(row[4] for row in actual).values()) < 2_000


def test_plan_size_does_not_grow_with_partition_count(spark, capsys):
    input_df = spark.range(30_000).select(
        F.col("id").alias("doc_id"), F.lit("text").alias("text")
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "200"}):
        assign_shards(input_df, 5_000).explain()
    plan = capsys.readouterr().out
    assert len(plan) < 30_000 and " AS keys" not in plan and "Python" not in plan


def test_oversized_document_is_assigned_to_shard_by_midpoint(spark):
    sharded_df = assign_shards(
        documents(spark, [(1, "a"), (2, "b" * 1_000_000), (3, None)]), 5
    )
    assert collect_sorted_rows(sharded_df, "doc_id", "shard", "slot") == [
        (1, 0, 0),
        (2, 2, 0),
        (3, 4, 0),
    ]


def test_write_shards_preserves_extra_columns(spark, tmp_path):
    input_df = with_extra_columns(
        documents(spark, enumerate(["ab"] * 4)), "shard", "row", "key", "part", "rank"
    )
    write_shards(assign_shards(input_df, 2), str(tmp_path / "shards"))
    second_shard_df = spark.read.parquet(str(tmp_path / "shards" / "shard=1"))
    assert collect_sorted_rows(second_shard_df, "doc_id", "slot", "row", "rank") == [
        (2, 0, "row", "rank"),
        (3, 1, "row", "rank"),
    ]


def test_empty_input_returns_no_rows_and_zero_shard_count_raises(spark):
    assert collect_sorted_rows(assign_shards(documents(spark, []), 3)) == []
    with pytest.raises(ValueError):
        assign_shards(documents(spark, []), 0)
