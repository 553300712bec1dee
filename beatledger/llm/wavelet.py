"""A Huffman-shaped wavelet matrix (Claude et al., 2015) that compresses a shard's tokens to roughly their entropy.

Plane ``k`` stores bit ``k`` of every code long enough to have one. Between planes, tokens are stably sorted by that
bit. Codes are assigned so that completed ones sort last and are dropped, so frequent tokens occupy fewer planes.
"""

import heapq
from collections.abc import Mapping
from functools import cached_property
from typing import Self

import numpy as np

from beatledger.llm.text_blocks import counts_to_bounds


class BitPlane:
    """A packed bit vector supporting rank and select. The rank index is built lazily and is not persisted."""

    def __init__(self, words: np.ndarray, size: int):
        self.words, self.size = words, size

    @cached_property
    def _ones_before(self) -> np.ndarray:
        return counts_to_bounds(np.bitwise_count(self.words))

    @property
    def zeros(self) -> int:
        return self.size - self._ones_before[-1]

    def unpack(self) -> np.ndarray:
        return np.unpackbits(
            self.words.view(np.uint8), count=self.size, bitorder="little"
        ).view(bool)

    def get(self, positions: np.ndarray) -> np.ndarray:
        return (self.words[positions >> 6].view(np.int64) >> (positions & 63)) & 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        low_bit_masks = (
            np.uint64(1) << (positions & 63).astype(np.uint64)
        ) - np.uint64(1)
        return self._ones_before[positions >> 6] + np.bitwise_count(
            self.words[positions >> 6] & low_bit_masks
        )

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of ``bit`` for each zero-based k in ``ranks``."""
        word_ranks = (
            self._ones_before
            if bit
            else 64 * np.arange(len(self.words) + 1) - self._ones_before
        )
        word_indices = np.searchsorted(word_ranks, ranks, "right") - 1
        bits = np.unpackbits(
            self.words[word_indices].view(np.uint8), bitorder="little"
        ).reshape(-1, 64)
        cumulative_counts = np.cumsum(bits == bit, axis=1, dtype=np.uint8)
        return 64 * word_indices + np.argmax(
            cumulative_counts > (ranks - word_ranks[word_indices])[:, None], axis=1
        )

    def follow(self, bits: np.ndarray | int, positions: np.ndarray) -> np.ndarray:
        """Map positions on this plane to positions on the next, given their bit values."""
        ranks = self.rank(positions)
        return np.where(bits, self.zeros + ranks, positions - ranks)


class WaveletMatrix:
    """A compressed token sequence supporting access, count and locate queries.

    Stored as four arrays: the distinct ``tokens`` in ascending code length order, their code ``lengths``, their
    ``counts``, and the concatenated 64-bit ``words`` of all planes.
    """

    def __init__(self, arrays: Mapping[str, np.ndarray]):
        self.arrays = {
            name: arrays[name] for name in ("tokens", "lengths", "counts", "words")
        }
        self._tokens, self._lengths, self._counts, words = self.arrays.values()
        self._codes = _assign_codes(self._lengths)
        sizes = _compute_plane_sizes(self._lengths, self._counts)
        self._planes = list(
            map(BitPlane, np.split(words, np.cumsum(sizes // 64 + 1)[:-1]), sizes)
        )

    @classmethod
    def build(cls, token_ids: np.ndarray) -> Self:
        """Build a wavelet matrix from a non-empty sequence of token IDs."""
        frequencies = np.bincount(token_ids)
        tokens = np.flatnonzero(frequencies)
        lengths = _compute_huffman_lengths(frequencies[tokens])
        order = np.argsort(lengths, kind="stable")
        tokens, lengths, counts = (
            tokens[order],
            lengths[order],
            frequencies[tokens[order]],
        )

        codebook = np.zeros(
            len(frequencies), np.min_scalar_type(2 ** int(lengths[-1]) - 1)
        )
        codebook[tokens] = _assign_codes(lengths)
        codes, planes = codebook[token_ids], []
        for level, size in enumerate(_compute_plane_sizes(lengths, counts)):
            codes = codes[:size]
            bits = codes & codes.dtype.type(1 << level) != 0
            packed = np.packbits(bits, bitorder="little")
            planes.append(np.pad(packed, (0, 8 * (size // 64 + 1) - len(packed))))
            codes = np.concatenate([codes.compress(~bits), codes.compress(bits)])
        words = np.concatenate(planes).view("<u8")
        return cls(
            {
                "tokens": tokens.astype("<u4"),
                "lengths": lengths,
                "counts": counts,
                "words": words,
            }
        )

    def decode(self) -> np.ndarray:
        """Decode the full sequence by inverting each plane's sort, from the last plane to the first."""
        token_ids = self._tokens[:0]
        for level, plane in reversed(list(enumerate(self._planes))):
            is_leaf = self._lengths == level + 1
            partitioned_ids = np.concatenate(
                [token_ids, np.repeat(self._tokens[is_leaf], self._counts[is_leaf])]
            )
            bits = plane.unpack()
            token_ids = np.empty_like(partitioned_ids)
            zero_positions = np.flatnonzero(~bits)
            token_ids[zero_positions], token_ids[np.flatnonzero(bits)] = (
                partitioned_ids[: len(zero_positions)],
                partitioned_ids[len(zero_positions) :],
            )
        return token_ids

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token IDs at the given positions."""
        # Tag each code with a leading sentinel bit to distinguish codes of different lengths.
        tagged_codes = np.ones(len(positions), np.int64)
        active_indices = np.arange(len(positions))
        for level, plane in enumerate(self._planes):
            active_indices = active_indices[positions < plane.size]
            positions = positions[positions < plane.size]
            bits = plane.get(positions)
            tagged_codes[active_indices] += (1 + bits) << level
            positions = plane.follow(bits, positions)
        tagged_codebook = self._codes + (1 << self._lengths.astype(np.int64))
        order = np.argsort(tagged_codebook)
        return self._tokens[
            order[np.searchsorted(tagged_codebook, tagged_codes, sorter=order)]
        ]

    def count(self, token: int, start: int, stop: int) -> int:
        """Count the occurrences of a token in positions ``[start, stop)``."""
        leaf_start, leaf_end = self._descend(token, start, stop)
        return int(leaf_end - leaf_start)

    def locate(self, token: int) -> np.ndarray:
        """Return all positions of a token in ascending order."""
        positions = np.arange(*self._descend(token, 0, self._planes[0].size))
        for plane, bit in reversed(self._path(token)):
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions

    def _descend(self, token: int, start: int, stop: int) -> np.ndarray:
        path = self._path(token)
        bounds = np.clip(
            [start, max(start, stop) if path else start], 0, self._planes[0].size
        )
        for plane, bit in path:
            bounds = plane.follow(bit, bounds)
        return bounds

    def _path(self, token: int) -> list[tuple[BitPlane, int]]:
        return [
            (self._planes[level], int(self._codes[index]) >> level & 1)
            for index in np.flatnonzero(self._tokens == token)
            for level in range(self._lengths[index])
        ]


def _compute_huffman_lengths(counts: np.ndarray) -> np.ndarray:
    heap = sorted(zip(counts.tolist(), range(len(counts))))
    parents = [0] * (2 * len(counts) - 1)
    for node in range(len(counts), len(parents)):
        (left_count, left), (right_count, right) = heapq.heappop(heap), heapq.heappop(
            heap
        )
        parents[left] = parents[right] = node
        heapq.heappush(heap, (left_count + right_count, node))
    depths = [0] * len(parents)
    for node in reversed(range(len(parents) - 1)):
        depths[node] = depths[parents[node]] + 1
    return np.maximum(depths[: len(counts)], 1).astype(np.uint8)


def _assign_codes(lengths: np.ndarray) -> np.ndarray:
    """Assign LSB-first prefix codes for ascending ``lengths``, taking the last available prefixes at each level."""
    prefixes, codes = np.zeros(1, np.int64), []
    for level, num_leaves in enumerate(np.bincount(lengths)[1:]):
        prefixes, leaf_codes = np.split(
            np.concatenate([prefixes, prefixes | 1 << level]),
            [2 * len(prefixes) - num_leaves],
        )
        codes.append(leaf_codes)
    return np.concatenate(codes)


def _compute_plane_sizes(lengths: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.array([counts[lengths > level].sum() for level in range(lengths[-1])])
