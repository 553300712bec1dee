"""Tests for the built-in corpus queries and the corpus pipeline against stored tables."""

import zlib
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from beatledger.llm import __main__ as command_line
from beatledger.llm import queries
from beatledger.llm.duckdb_sql import SQL_BY_QUERY
from tests.comparing import assert_same_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    generate_text,
    unpack_token_ids,
    with_extra_columns,
    split_words,
)
from tests.samples import collect_sorted_rows


@pytest.fixture(scope="module")
def folder(data_root):
    return data_root / "sf0.01"


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_duckdb(spark, folder, query):
    connection = duckdb.connect()
    for name in ("documents", "embeddings"):
        connection.read_parquet(str(folder / f"{name}.parquet")).create_view(name)
    assert_same_table(
        query(spark, str(folder)).toArrow(),
        connection.sql(SQL_BY_QUERY[query]).to_arrow_table(),
    )


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_held_out_recall_is_high_for_both_classes(spark, data_root, query, label):
    labels = spark.read.parquet(str(data_root / "sf0.1" / "labels.parquet"))
    held_out = (
        query(spark, str(data_root / "sf0.1")).filter("held_out").join(labels, "doc_id")
    )
    recall_by_class = held_out.groupBy(label).agg(
        F.avg((F.col("predicted") == F.col(label)).cast("int"))
    )
    assert [recall > 0.9 for _, recall in collect_sorted_rows(recall_by_class)] == [
        True,
        True,
    ]


@pytest.mark.parametrize(
    ("query", "fold", "folds"),
    [(queries.toxicity_scores, 1, 3), (queries.quality_scores, 0, 5)],
)
def test_scores_ignore_held_out_labels_and_extra_columns(
    spark, data_root, tmp_path, query, fold, folds
):
    docs, labels = (
        pq.read_table(data_root / "sf0.001" / f"{name}.parquet")
        for name in ("documents", "labels")
    )
    flipped_labels = [
        (
            row | {"toxic": 1 - row["toxic"], "quality": 1 - row["quality"]}
            if zlib.crc32(str(row["doc_id"]).encode()) % folds == fold
            else row
        )
        for row in labels.to_pylist()
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    pq.write_table(docs.select(["doc_id", "text"]), tmp_path / "documents.parquet")
    assert collect_sorted_rows(query(spark, str(tmp_path))) == collect_sorted_rows(
        query(spark, str(data_root / "sf0.001"))
    )


def test_checksums_match_texts_and_token_ids(spark, data_root):
    sf_dir = str(data_root / "sf0.001")
    texts = collect_sorted_rows(
        spark.read.parquet(f"{sf_dir}/documents.parquet"), "doc_id", "text"
    )
    text_checksums = [(doc_id, zlib.crc32(text.encode())) for doc_id, text in texts]
    assert (
        collect_sorted_rows(queries.byte_shards(spark, sf_dir), "doc_id", "text_crc32")
        == text_checksums
    )

    token_bytes = {
        doc_id: b"".join(
            token.to_bytes(4, "little") for token in [*reference_token_ids(text), 0]
        )
        for doc_id, text in texts
    }
    assert collect_sorted_rows(
        queries.token_files(spark, sf_dir), "doc_id", "ids_crc32"
    ) == [(doc_id, zlib.crc32(token_bytes[doc_id])) for doc_id in token_bytes]
    for doc_id, start, length, checksum, *_ in collect_sorted_rows(
        queries.packed_pieces(spark, sf_dir)
    ):
        assert (
            zlib.crc32(token_bytes[doc_id][4 * start : 4 * (start + length)])
            == checksum
        )


def test_each_stage_transforms_rows_and_preserves_schema(spark, tmp_path):
    # The toxic words are synthetic.
    clean = [
        (doc_id, generate_text(doc_id, 80 + doc_id), "ab"[doc_id % 2])
        for doc_id in range(160)
    ]
    toxic = [
        (doc_id, f"zorgling {generate_text(doc_id, 30)} vumpface", "a")
        for doc_id in range(200, 240)
    ]
    duplicates = [(300, clean[9][1] + " More.", "b"), clean[5]]
    partial_overlap = (301, f"{generate_text('own', 200)}\n{clean[0][1]}", "b")
    full_overlap = (302, f"{clean[1][1]}\n{clean[2][1]}", "b")
    edge_cases = [
        (None, "no ID", None),
        *((400 + index, text, None) for index, text in enumerate(EDGE_CASE_TEXTS)),
    ]
    labels = [
        {"doc_id": doc_id, "toxic": int(doc_id >= 200)}
        for doc_id, _, _ in clean + toxic
    ]
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    docs = documents(
        spark, [*clean, *toxic, *duplicates, partial_overlap, full_overlap, *edge_cases]
    ).withColumn("n_chars", F.length("text"))
    docs = with_extra_columns(
        docs, "doc", "toxicity", "removed", "size", "copies", "key"
    )

    input_dtypes, rows_by_stage = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert (
            docs.dtypes == input_dtypes
            and docs.filter("n_chars <> length(text)").isEmpty()
        )
        rows_by_stage[name] = Counter(
            collect_sorted_rows(docs, "doc_id", "text", "source")
        )

    assert rows_by_stage["toxicity"] == Counter(
        [*clean, *duplicates, partial_overlap, full_overlap, *edge_cases]
    )
    assert rows_by_stage["near_dedup"] == Counter(
        [*clean, partial_overlap, full_overlap, *edge_cases]
    )
    assert rows_by_stage["substring_dedup"] == Counter(
        [*clean, (301, f"{generate_text('own', 200)}\n", "b"), *edge_cases]
    )
    assert set(rows_by_stage["mixing"]) < set(rows_by_stage["substring_dedup"]) and set(
        rows_by_stage["mixing"].values()
    ) == {1, 2, 3}
    total_tokens = sum(
        len(reference_token_ids(text)) + 1
        for _, text, _ in rows_by_stage["mixing"].elements()
    )
    assert collect_sorted_rows(
        corpus_pipeline.pack(spark, docs, str(tmp_path)).agg(F.sum("length"))
    ) == [(total_tokens,)]


def test_substring_dedup_leaves_no_shared_51_word_ngrams(spark, folder, tmp_path):
    def find_overlapping_doc_ids(docs):
        first_doc_by_ngram, overlapping_ids = {}, set()
        for doc_id, text in collect_sorted_rows(docs, "doc_id", "text"):
            words = split_words(text)
            ngrams = (
                " ".join(words[start : start + 51]) for start in range(len(words) - 50)
            )
            overlapping_ids.update(
                doc_id
                for ngram in ngrams
                if first_doc_by_ngram.setdefault(ngram, doc_id) != doc_id
            )
        return overlapping_ids

    stages, docs = dict(corpus_pipeline.STAGES), spark.read.parquet(
        str(folder / "documents.parquet")
    )
    stages["near_dedup"](spark, docs, str(folder)).write.parquet(
        str(tmp_path / "distinct")
    )
    docs = spark.read.parquet(str(tmp_path / "distinct"))
    assert find_overlapping_doc_ids(docs)
    assert (
        find_overlapping_doc_ids(stages["substring_dedup"](spark, docs, str(folder)))
        == set()
    )


def test_pipeline_preserves_very_long_text(spark, folder, tmp_path):
    text = generate_text("long", 200_000)
    documents(spark, [(1, text), (2, f"{text} A near copy.")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    pq.write_table(
        pq.read_table(folder / "labels.parquet")[:0], tmp_path / "labels.parquet"
    )
    pieces = collect_sorted_rows(
        corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "start", "ids"
    )
    assert unpack_token_ids(b"".join(ids for _, _, ids in pieces)) == [
        *reference_token_ids(text),
        0,
    ]


def test_pipeline_handles_empty_tables_and_skips_completed_stages(
    spark, folder, tmp_path, monkeypatch
):
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(pq.read_table(folder / name)[:0], tmp_path / name)
    assert corpus_pipeline.run(
        spark, str(tmp_path), str(tmp_path / "results")
    ).isEmpty()
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    assert (
        "sequence_id"
        in corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "results")).columns
    )


def test_cli_writes_query_result(spark, folder, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    command_line.main(["passage_dedup", str(folder), str(tmp_path / "result")])
    original_sizes = spark.read.parquet(str(folder / "documents.parquet")).select(
        "doc_id", F.octet_length("text")
    )
    result = spark.read.parquet(str(tmp_path / "result"))
    assert collect_sorted_rows(
        result.select("doc_id", F.octet_length("text") + F.col("removed_bytes"))
    ) == collect_sorted_rows(original_sizes)
