"""Tokenization in Spark tasks using a ``tokenizers`` file that only needs to be readable on the driver."""

import json
import os
from collections.abc import Callable
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from beatledger.llm.text_blocks import (
    TextBlock,
    is_any_of,
    counts_to_bounds,
    hash_bytes,
    is_alphanumeric,
    is_space,
    read_leading_bytes,
    concat_ranges,
)

_SLOT_BITS = 21
_KEPT_IDS = 2**23
_PIECES_PER_CALL = 128


def get_default_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str | None
) -> Callable[[], "Encoder"]:
    """Broadcast the tokenizer definition and return a getter for the worker's encoder, which is cached across tasks."""
    tokenizer_broadcast = spark.sparkContext.broadcast(
        {
            "text": Path(tokenizer_file or get_default_tokenizer_path()).read_text(
                "utf-8"
            )
        }
    )

    def get_encoder() -> Encoder:
        if "encoder" not in tokenizer_broadcast.value:
            tokenizer_broadcast.value["encoder"] = Encoder(
                tokenizer_broadcast.value["text"]
            )
        return tokenizer_broadcast.value["encoder"]

    return get_encoder


def serialize_token_ids(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack token IDs as little-endian uint32 into a binary column, with one row per group in ``bounds``."""
    buffers = [
        None,
        pa.py_buffer((4 * bounds).astype(np.int32)),
        pa.py_buffer(ids.astype("<u4", copy=False)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


class Encoder:
    """Produces the same IDs as ``tokenizers``, adding no special tokens and encoding any in the input as plain text.

    Byte-level BPE never merges across word boundaries. For such tokenizers, texts are split into pieces at those
    boundaries and only pieces missing from a fixed-size cache are sent to the library, which is several times faster.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_pieces = _splits_at_words(json.loads(tokenizer_json))
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        # Each cache slot holds a piece's hash, its first eight bytes, and its span in _ids (start << 32 | count).
        self._table = np.zeros((2**_SLOT_BITS, 3), np.uint64)
        self._ids = np.empty(_KEPT_IDS, np.uint32)
        self._used = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode valid UTF-8 texts into concatenated token IDs and per-text bounds. Null texts produce no tokens."""
        if not self._by_pieces:
            id_lists = self._encode_whole(texts.fill_null("").to_pylist())
            return np.fromiter(
                chain.from_iterable(id_lists), np.uint32
            ), counts_to_bounds(np.array(list(map(len, id_lists))))

        block = TextBlock(texts)
        offsets = block.offsets - np.arange(len(block) + 1)
        data = np.delete(block.data, block.offsets[1:] - 1)
        is_boundary = _mark_word_boundaries(data)
        is_boundary[offsets] = True
        piece_bounds = np.flatnonzero(is_boundary)
        packed_spans = self._places(data, piece_bounds[:-1], piece_bounds[1:]).view(
            np.int64
        )
        counts = packed_spans & 0xFFFFFFFF
        return (
            self._ids.take(concat_ranges(packed_spans >> 32, counts)),
            counts_to_bounds(counts)[np.searchsorted(piece_bounds, offsets)],
        )

    def _places(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return each piece's packed span in the token ID buffer, encoding any cache misses first."""
        if self._used + len(data) > len(self._ids):
            self._table[:], self._used = 0, 0
            self._ids = np.empty(max(_KEPT_IDS, len(data)), np.uint32)
        hashes = hash_bytes(data, starts, ends)
        prefixes = read_leading_bytes(data, starts, ends - starts)
        slots = (hashes >> np.uint64(64 - _SLOT_BITS)).view(np.int64)
        cache_entries = self._table.take(slots, axis=0)
        misses = np.flatnonzero(
            (cache_entries[:, 0] != hashes) | (cache_entries[:, 1] != prefixes)
        )
        _, first_indices, inverse_indices = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        unique_misses = misses[first_indices]

        lengths = ends[unique_misses] - starts[unique_misses]
        ids, bounds = self._encode_pieces(
            data.take(concat_ranges(starts[unique_misses], lengths)),
            counts_to_bounds(lengths),
        )
        self._ids[self._used : self._used + len(ids)] = ids
        new_spans = ((self._used + bounds[:-1]) << 32 | np.diff(bounds)).view(np.uint64)
        self._used += len(ids)
        insert_indices = np.flatnonzero(np.diff(slots[unique_misses], prepend=-1))
        self._table[slots[unique_misses[insert_indices]]] = np.column_stack(
            [hashes[unique_misses], prefixes[unique_misses], new_spans]
        )[insert_indices]
        packed_spans = cache_entries[:, 2].copy()
        packed_spans[misses] = new_spans[inverse_indices]
        return packed_spans

    def _encode_pieces(
        self, data: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode concatenated pieces, batching adjacent ones into a single call when they meet at a word boundary."""
        is_batch_boundary = ~_mark_word_boundaries(data)[bounds]
        is_batch_boundary[::_PIECES_PER_CALL] = is_batch_boundary[-1] = True
        raw_bytes = data.tobytes()
        id_lists = self._encode_whole(
            [
                raw_bytes[start:end].decode()
                for start, end in pairwise(bounds[is_batch_boundary].tolist())
            ]
        )
        ids = np.fromiter(chain.from_iterable(id_lists), np.uint32)
        return ids, np.searchsorted(counts_to_bounds(self._token_bytes[ids]), bounds)

    def _encode_whole(self, texts: list[str]) -> list[list[int]]:
        return [
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        ]


def _splits_at_words(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and all(token["special"] for token in config["added_tokens"])
        and not any(
            map(
                config["model"].get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
    )


def _mark_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the offsets in ``[0, len(data)]`` where byte-level BPE splits regardless of wider context.

    A boundary falls between an ASCII alphanumeric and a following non-alphanumeric ASCII character, or before
    whitespace that follows a character known not to be whitespace.
    """
    is_alnum = is_alphanumeric(data)
    is_ascii = data < 0x80
    is_non_space = data > 0x20
    # Every non-ASCII whitespace character has one of these as its second-to-last byte.
    is_non_space[1:] &= is_ascii[1:] | ~is_any_of(data[:-1], b"\x80\x81\x9a\xa0\xc2")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (is_alnum[:-1] & is_ascii[1:] & ~is_alnum[1:]) | (
        is_non_space[:-1] & is_space(data[1:])
    )
    return is_boundary
