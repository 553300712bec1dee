"""Pack examples into training sequences using vector bin packing.

Each example is a vector of token, segment and loss-token counts. A sequence is filled greedily with the example that
fits and has the largest dot product with the remaining capacity (Panigrahy et al., 2011), which balances prompt-heavy
and answer-heavy examples. Texts are hash-partitioned, and each task tokenizes and packs its partition through a pool
of bounded size, so token IDs are never shuffled.
"""

from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from itertools import batched
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from beatledger.llm.hot_ids import salt_hot_ids
from beatledger.llm.text_blocks import BLOCK_BYTES, counts_to_bounds, slice_by_size
from beatledger.llm.tokens import Encoder, broadcast_encoder

_POOL_CAPACITY = 1_024
_PIECES_PER_BATCH = 2_048
_PLACEMENT_COLUMNS = (
    "example_id",
    "start",
    "length",
    "loss_tokens",
    "example_tokens",
    "sequence_id",
    "offset",
)
_PIECE_SCHEMA = pa.schema(
    {
        **dict.fromkeys(_PLACEMENT_COLUMNS, pa.int64()),
        "ids": pa.binary(),
        "loss_mask": pa.binary(),
    }
)


@dataclass(frozen=True)
class SequenceLimits:
    """Maximum numbers of tokens, segments and loss tokens per sequence."""

    tokens: int = 1_024
    segments: int = 64
    loss_tokens: int = 1_024

    def __post_init__(self):
        if min(astuple(self)) < 1:
            raise ValueError("Every limit must be at least 1.")


class Piece(NamedTuple):
    example_id: int | None
    example_tokens: int
    start: int
    ids: np.ndarray
    loss_mask: np.ndarray

    def cut(self, max_tokens: int, max_loss_tokens: int) -> tuple[Self, Self]:
        """Split the piece into the longest prefix within the given limits and the remainder."""
        loss_positions = np.flatnonzero(self.loss_mask[:max_tokens])
        split_at = (
            int(loss_positions[max_loss_tokens])
            if len(loss_positions) > max_loss_tokens
            else min(max_tokens, len(self.ids))
        )
        return (
            Piece(
                *self[:2], self.start, self.ids[:split_at], self.loss_mask[:split_at]
            ),
            Piece(
                *self[:2],
                self.start + split_at,
                self.ids[split_at:],
                self.loss_mask[split_at:],
            ),
        )


def build_document_examples(documents: DataFrame) -> DataFrame:
    """Convert each document to a training example with loss on every token."""
    part = F.struct("text", F.lit(True).alias("learn"))
    return documents.select(
        F.col("doc_id").alias("example_id"), F.array(part).alias("parts")
    )


def build_chat_examples(
    turns: DataFrame, loss_roles: Sequence[str] = ("assistant",), max_turns: int = 256
) -> DataFrame:
    """Build examples from chat turns (``conv_id``, ``turn``, ``role``, ``text``), with loss only on ``loss_roles``.

    Each turn is formatted as a ``role: text`` line, omitting nulls. A new example starts every ``max_turns`` turn
    numbers to limit its number of parts. Rows with the same ID and turn number (nulls compare equal) are deduplicated
    by keeping the line that sorts last.
    """
    line = F.concat(F.concat_ws(": ", "role", "text"), F.lit("\n"))
    part = F.struct(
        line.alias("text"), F.col("role").isin(list(loss_roles)).alias("learn")
    )
    return (
        turns.groupBy(F.col("conv_id").alias("example_id"), "turn")
        .agg(F.max(part).alias("part"))
        .groupBy("example_id", F.floor(F.col("turn") / max_turns))
        .agg(
            F.sort_array(F.collect_list(F.struct("turn", "part")))["part"].alias(
                "parts"
            )
        )
        .select("example_id", "parts")
    )


def pack_examples(
    examples: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    fill_gaps_from: int | None = None,
    tokenizer_file: str | None = None,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize examples, pack them into sequences, and return one row per piece.

    Input rows have an ``example_id`` and ``parts``, an array of structs with ``text`` and a ``learn`` flag. An example
    is its parts' token IDs followed by ``eos_id``, which counts toward the loss if the last part does. It is split only
    if it exceeds a limit on its own or, when ``fill_gaps_from`` is set, to fill a gap of at least that many tokens in
    which no whole piece fits. Every token belongs to exactly one piece.

    Each piece has its ``start`` within an example of ``example_tokens`` tokens, its ``length`` and ``loss_tokens``, its
    ``offset`` within sequence ``sequence_id``, its ``ids`` as little-endian uint32 values, and a ``loss_mask`` of one
    byte per token. Sequence IDs are unique but not consecutive, and are stable across task retries.

    Null parts and texts are treated as empty, and a null ``learn`` as false. Rows with null or duplicate IDs, including
    exact duplicate rows, are packed as separate examples. Rows of a hot ID are salted by input position to spread them
    across partitions. Other columns are ignored, and empty input returns no rows.
    """
    get_encoder = broadcast_encoder(examples.sparkSession, tokenizer_file)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = fill_sequences(
            _encode_examples(batches, get_encoder(), eos_id), limits, fill_gaps_from
        )
        for rows in batched(
            _iter_piece_rows(sequences, TaskContext.get().partitionId() << 32),
            _PIECES_PER_BATCH,
        ):
            yield pa.record_batch(list(map(list, zip(*rows))), schema=_PIECE_SCHEMA)

    parts = F.coalesce("parts", F.array())
    texts = F.transform(parts, lambda part: F.make_valid_utf8(part["text"]))
    normalized = examples.select(
        F.col("example_id").cast("long"),
        texts.alias("texts"),
        parts["learn"].alias("learn"),
    )
    return (
        salt_hot_ids(normalized, "example_id")
        .select(*normalized.columns, F.xxhash64("*").alias("draw"))
        # Each partition ends with a partially filled sequence, so let adaptive query execution coalesce small ones.
        .repartition("draw")
        .sortWithinPartitions("draw")
        .withColumn("size", F.octet_length(F.concat_ws("", "texts")))
        .mapInArrow(pack_partition, from_arrow_schema(_PIECE_SCHEMA))
    )


def assemble_sequences(
    pieces: DataFrame, limits: SequenceLimits = SequenceLimits(), pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one row per ``sequence_id``: padded ``ids`` and ``loss_mask``, plus ``segment_lengths``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "ids", "loss_mask"))
    )

    def concat_and_pad(column: str, pad_bytes: bytes) -> Column:
        concatenated = F.aggregate(
            sorted_pieces[column], F.lit(b""), lambda acc, x: F.concat(acc, x)
        )
        return F.rpad(
            concatenated, limits.tokens * len(pad_bytes), F.lit(pad_bytes)
        ).alias(column)

    return pieces.groupBy("sequence_id").agg(
        concat_and_pad("ids", pad_id.to_bytes(4, "little")),
        concat_and_pad("loss_mask", b"\0"),
        sorted_pieces["length"].alias("segment_lengths"),
    )


def fill_sequences(
    examples: Iterator[Piece], limits: SequenceLimits, fill_gaps_from: int | None
) -> Iterator[list[Piece]]:
    """Buffer examples in a pool, yielding a packed sequence whenever the pool is full and draining it at the end."""
    pool = _PiecePool(limits, fill_gaps_from)
    for remainder in examples:
        while len(remainder.ids):
            piece, remainder = remainder.cut(limits.tokens, limits.loss_tokens)
            if len(piece.ids) == limits.tokens:
                yield [piece]
                continue
            while len(pool) == _POOL_CAPACITY:
                yield pool.take_sequence()
            # Copy the arrays, since a view would keep its whole block in memory while the piece is in the pool.
            pool.add(
                piece._replace(ids=piece.ids.copy(), loss_mask=piece.loss_mask.copy())
            )
    while len(pool):
        yield pool.take_sequence()


class _PiecePool:
    def __init__(self, limits: SequenceLimits, fill_gaps_from: int | None):
        self._capacity = np.array(astuple(limits), float)
        self._least_gap = np.inf if fill_gaps_from is None else fill_gaps_from
        self._pieces: list[Piece] = []
        self._needs = np.zeros((3, _POOL_CAPACITY))

    def __len__(self) -> int:
        return len(self._pieces)

    def add(self, piece: Piece) -> None:
        self._needs[:, len(self)] = _needs(piece)
        self._pieces.append(piece)

    def take_sequence(self) -> list[Piece]:
        free_capacity = self._capacity.copy()
        sequence = []
        while self._pieces and free_capacity[0] and free_capacity[1]:
            demands = self._needs[:, : len(self)]
            scores = (free_capacity / self._capacity**2) @ demands
            fits = (demands[0] <= free_capacity[0]) & (demands[2] <= free_capacity[2])
            if fits.any():
                piece = self._pop(np.argmax(scores * fits))
            elif free_capacity[0] >= self._least_gap and free_capacity[2]:
                piece, remainder = self._pop(np.argmax(scores)).cut(
                    int(free_capacity[0]), int(free_capacity[2])
                )
                self.add(remainder)
            else:
                break
            sequence.append(piece)
            free_capacity -= _needs(piece)
        return sequence

    def _pop(self, index: int) -> Piece:
        self._needs[:, index] = self._needs[:, len(self) - 1]
        self._pieces[index], self._pieces[-1] = self._pieces[-1], self._pieces[index]
        return self._pieces.pop()


def _needs(piece: Piece) -> tuple[int, int, int]:
    return len(piece.ids), 1, np.count_nonzero(piece.loss_mask)


def _encode_examples(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, eos_id: int
) -> Iterator[Piece]:
    for batch in batches:
        for row_slice in slice_by_size(batch["size"].to_numpy() + 64, BLOCK_BYTES):
            block = batch[row_slice]
            ids, part_bounds = encoder.encode(block["texts"].flatten())
            part_has_loss = (
                block["learn"].flatten().fill_null(False).to_numpy(zero_copy_only=False)
            )
            first_part_indices = counts_to_bounds(
                block["texts"].value_lengths().to_numpy()
            )
            eos_positions = part_bounds[first_part_indices[1:]]
            eos_has_loss = np.append(False, part_has_loss)[first_part_indices[1:]] & (
                np.diff(first_part_indices) > 0
            )
            ids = np.insert(ids, eos_positions, eos_id).astype("<u4", copy=False)
            loss_mask = np.insert(
                np.repeat(part_has_loss, np.diff(part_bounds)),
                eos_positions,
                eos_has_loss,
            )
            bounds = (
                part_bounds[first_part_indices] + np.arange(len(first_part_indices))
            ).tolist()
            for example_id, start, end in zip(
                block["example_id"].to_pylist(), bounds, bounds[1:]
            ):
                yield Piece(
                    example_id, end - start, 0, ids[start:end], loss_mask[start:end]
                )


def _iter_piece_rows(
    sequences: Iterator[list[Piece]], first_sequence_id: int
) -> Iterator[tuple]:
    for sequence_id, sequence in enumerate(sequences, first_sequence_id):
        offset = 0
        for piece in sequence:
            length, _, loss_tokens = _needs(piece)
            placement = (
                piece.example_id,
                piece.start,
                length,
                loss_tokens,
                piece.example_tokens,
                sequence_id,
                offset,
            )
            yield *placement, piece.ids.tobytes(), piece.loss_mask.tobytes()
            offset += length
