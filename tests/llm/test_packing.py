import random
from collections import Counter
from itertools import accumulate, groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from beatledger.llm.packing import (
    SequenceLimits,
    Piece,
    assemble_sequences,
    build_chat_examples,
    fill_sequences,
    pack_examples,
)
from beatledger.llm.recipe import apply_standard_packing
from beatledger.session import session_settings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    NO_COALESCE_CONF,
    documents,
    reference_token_ids,
    generate_text,
    unpack_token_ids,
    with_extra_columns,
)
from tests.samples import make_frame, collect_sorted_rows


def make_piece(example_id, prompt_len, answer_len):
    return Piece(
        example_id,
        prompt_len + answer_len,
        0,
        np.arange(prompt_len + answer_len),
        np.arange(prompt_len + answer_len) >= prompt_len,
    )


def test_every_token_is_packed_once_with_little_padding(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS, -9),
        (None, "no ID"),
        (0, generate_text("long", 30_000)),
        *[(1, generate_text("twice", 400))] * 2,
    ]
    rows += [(doc_id, generate_text(doc_id, 180)) for doc_id in range(2, 300)]
    packed = apply_standard_packing(
        with_extra_columns(documents(spark, rows), "parts", "draw", "size", "length")
    )
    pieces = collect_sorted_rows(
        packed,
        "sequence_id",
        "offset",
        "length",
        "doc_id",
        "doc_tokens",
        "start",
        "ids",
    )

    actual = Counter(
        (*piece[3:5], *token)
        for piece in pieces
        for token in enumerate(unpack_token_ids(piece[6]), piece[5])
    )
    expected = [(doc_id, [*reference_token_ids(text), 0]) for doc_id, text in rows]
    assert actual == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in expected
        for token in enumerate(ids)
    )
    sequences = [list(group) for _, group in groupby(pieces, lambda piece: piece[0])]
    for sequence in sequences:
        *offsets, total_tokens = accumulate((piece[2] for piece in sequence), initial=0)
        assert [piece[1] for piece in sequence] == offsets and total_tokens <= 1_024
    assert actual.total() > 0.98 * 1_024 * len(sequences)
    assert collect_sorted_rows(
        apply_standard_packing(documents(spark, rows[::-1]).repartition(3))
    ) == collect_sorted_rows(packed)


def test_identical_rows_are_packed_across_multiple_partitions(spark):
    with session_settings(spark, NO_COALESCE_CONF):
        packed = apply_standard_packing(documents(spark, [(7, "same row")] * 4_000))
        lengths, partition_ids = zip(
            *collect_sorted_rows(packed.select("length", F.spark_partition_id()))
        )
    assert sum(lengths) == 4_000 * (len(reference_token_ids("same row")) + 1)
    assert max(Counter(partition_ids).values()) < 2_000


def test_prompt_heavy_and_answer_heavy_examples_are_paired_without_splitting():
    examples = [
        make_piece(example_id, *((45, 5) if example_id < 100 else (5, 45)))
        for example_id in range(200)
    ]
    sequences = list(
        fill_sequences(
            iter(examples), SequenceLimits(tokens=100, segments=4, loss_tokens=50), None
        )
    )
    assert len(sequences) == 100 and all(
        len(piece.ids) == 50 for sequence in sequences for piece in sequence
    )


@pytest.mark.parametrize("fill_gaps_from", [None, 1])
def test_sequences_respect_token_segment_and_loss_token_limits(fill_gaps_from):
    rng = random.Random(0)
    examples = [
        make_piece(example_id, rng.choice([0, 2, 90]), rng.choice([1, 5, 40]))
        for example_id in range(3_000)
    ]
    sequences = list(
        fill_sequences(iter(examples), SequenceLimits(64, 3, 24), fill_gaps_from)
    )
    for sequence in sequences:
        assert len(sequence) <= 3 and all(len(piece.ids) for piece in sequence)
        assert sum(len(piece.ids) for piece in sequence) <= 64
        assert sum(piece.loss_mask.sum() for piece in sequence) <= 24
    packed = sorted(
        (piece.example_id, token)
        for sequence in sequences
        for piece in sequence
        for token in piece.ids
    )
    assert packed == [
        (piece.example_id, token) for piece in examples for token in piece.ids
    ]


def test_loss_applies_only_to_assistant_turns(spark):
    # The conversation is synthetic.
    messages = [
        (2, "assistant", "Paris."),
        (2, "assistant", "Paris."),
        (1, "user", "Capital?"),
        (0, None, None),
    ]
    turns = [
        {"conv_id": 7, "turn": turn, "role": role, "text": text}
        for turn, role, text in messages
    ]
    examples = build_chat_examples(
        make_frame(spark, turns, "conv_id bigint, turn int, role string, text string")
    )
    limits = SequenceLimits(tokens=20, segments=2, loss_tokens=10)
    [(_, ids, mask, lengths)] = collect_sorted_rows(
        assemble_sequences(pack_examples(examples, limits), limits, pad_id=9)
    )

    prompt = reference_token_ids("\n") + reference_token_ids("user: Capital?\n")
    answer = [*reference_token_ids("assistant: Paris.\n"), 0]
    padding = 20 - lengths[0]
    assert unpack_token_ids(ids) == prompt + answer + [9] * padding
    assert list(mask) == [0] * len(prompt) + [1] * len(answer) + [0] * padding


def test_handles_examples_without_parts_and_empty_tables(spark):
    rows = [
        {"example_id": example_id, "parts": parts}
        for example_id, parts in enumerate([None, [], [None]])
    ]
    examples = make_frame(
        spark,
        rows,
        "example_id bigint, parts array<struct<text: string, learn: boolean>>",
    )
    assert collect_sorted_rows(
        pack_examples(examples), "example_id", "length", "loss_tokens"
    ) == [(0, 1, 0), (1, 1, 0), (2, 1, 0)]
    assert collect_sorted_rows(apply_standard_packing(documents(spark, []))) == []
    with pytest.raises(ValueError):
        SequenceLimits(segments=0)
