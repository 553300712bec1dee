"""Texts inside a task: their bytes, words and hashes as flat NumPy arrays, a small block at a time."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2**20

# What a row costs besides its text, such as its signature.
_ROW_OVERHEAD_BYTES = 256
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class Spans(NamedTuple):
    """Byte ranges of a block. Those of text ``i`` are the numbers ``bounds[i]`` to ``bounds[i + 1]``, exclusive."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        return owners(np.diff(self.bounds))


class TextBlock:
    """The UTF-8 bytes of consecutive texts, each followed by a line feed. A null text is empty."""

    def __init__(self, texts: pa.Array):
        ended = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b"\n"
        )
        self.offsets = np.frombuffer(
            ended.buffers()[1], np.int32, len(ended) + 1
        ).astype(np.int64)
        self.data = np.frombuffer(ended.buffers()[2], np.uint8, self.offsets[-1])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lowered(self) -> np.ndarray:
        """Give the bytes with A to Z in lower case."""
        return self.data | (between(self.data, "A", "Z").view(np.uint8) * np.uint8(32))

    def runs(self, inside: np.ndarray) -> Spans:
        """Find the longest stretches of marked bytes. Line feeds must not be marked."""
        edges = np.flatnonzero(np.diff(inside, prepend=False))
        starts = edges[::2].copy()
        return Spans(starts, edges[1::2].copy(), np.searchsorted(starts, self.offsets))

    def words(self) -> Spans:
        return self.runs(~is_space(self.data))


def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches by the size of their ``text``, so that the arrays made from one stay small. No text is cut."""
    for batch in batches:
        for rows in slice_by_size(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
            + _ROW_OVERHEAD_BYTES,
            BLOCK_BYTES,
        ):
            yield batch[rows]


def iter_text_blocks(texts: pa.Array) -> Iterator[TextBlock]:
    return (
        TextBlock(batch["text"])
        for batch in split_batches([pa.record_batch({"text": texts})])
    )


def slice_by_size(sizes: np.ndarray, most: int) -> Iterator[slice]:
    """Cut items into consecutive slices whose sizes pass ``most`` by less than one item."""
    firsts = np.flatnonzero(
        np.diff(counts_to_bounds(sizes)[:-1] // most, prepend=-1)
    ).tolist()
    return map(slice, firsts, [*firsts[1:], len(sizes)])


def between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def is_any_of(data: np.ndarray, characters: bytes) -> np.ndarray:
    return np.logical_or.reduce([data == character for character in characters])


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) | between(data, "\t", "\r")


def is_alphanumeric(data: np.ndarray) -> np.ndarray:
    return between(data | np.uint8(32), "a", "z") | between(data, "0", "9")


def counts_to_bounds(counts: np.ndarray) -> np.ndarray:
    """Give where each of consecutive groups starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def owners(counts: np.ndarray) -> np.ndarray:
    """Give each item of consecutive groups the number of its group."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Chain the ranges of ``counts[i]`` numbers from ``starts[i]``."""
    bounds = counts_to_bounds(counts)
    return np.repeat(starts - bounds[:-1], counts) + np.arange(bounds[-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """Map 64-bit numbers one to one onto numbers that look random, by the finaliser of SplitMix64."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def read_leading_bytes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Read up to eight bytes of each range as one number."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    at_every_byte = np.ndarray(len(data), "<u8", padded, strides=(1,))
    return at_every_byte[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")


def hash_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash all bytes of each non-empty range to 64 bits."""
    lengths = ends - starts
    hashes = (
        read_leading_bytes(data, starts, lengths)
        + lengths.view(np.uint64) * _HASH_MULTIPLIER
    )
    if len(longer := np.flatnonzero(lengths > 8)):
        counts = (lengths[longer] - 1) >> 3
        places = concat_ranges(np.ones_like(counts), counts)
        of = np.repeat(longer, counts)
        chunks = read_leading_bytes(
            data, starts[of] + 8 * places, lengths[of] - 8 * places
        )
        hashes[longer] += np.add.reduceat(
            mix64(chunks + places.view(np.uint64) * _HASH_MULTIPLIER),
            counts_to_bounds(counts)[:-1],
        )
    return mix64(hashes)


def hash_sequences(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Hash each non-empty range of hashes, in order, from prefix sums of one polynomial."""
    falling_powers = np.cumprod(np.full(len(hashes), _HASH_MULTIPLIER))[::-1]
    inverses = np.cumprod(
        np.full(len(hashes), pow(int(_HASH_MULTIPLIER), -1, 2**64), np.uint64)
    )[::-1]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * falling_powers)])
    return mix64((sums[ends] - sums[starts]) * inverses[starts])


def mark_duplicates(hashes: np.ndarray, owned_by: np.ndarray) -> np.ndarray:
    """Mark each hash that has come before with the same owner."""
    repeated = np.ones(len(hashes), bool)
    repeated[np.unique(hashes + owned_by.view(np.uint64), return_index=True)[1]] = False
    return repeated
