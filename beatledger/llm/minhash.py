"""Task-local routines for near-duplicate detection: shingling, SuperMinHash LSH bands and exact Jaccard checks."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from beatledger.llm.text_blocks import (
    TextBlock,
    counts_to_bounds,
    hash_bytes,
    hash_sequences,
    owners,
    concat_ranges,
    mix64,
)

# Must be prime so that any stride visits every slot.
SIGNATURE_LENGTH = 257

_EMPTY_SLOT = np.iinfo(np.uint64).max
_INITIAL_ROUNDS = 4
# SIGNATURE_LENGTH fixed permutations of the slots, flattened into one array.
_PERMUTATIONS = (
    mix64(np.arange(SIGNATURE_LENGTH**2, dtype=np.uint64))
    .reshape(SIGNATURE_LENGTH, SIGNATURE_LENGTH)
    .argsort()
    .astype(np.int16)
    .ravel()
)


class HashSets(NamedTuple):
    """Sets of 64-bit hashes stored in one flat array. Set ``i`` is ``hashes[bounds[i] : bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    def fingerprints(self) -> np.ndarray:
        """Return two 64-bit checksums per set, which together identify identical sets."""
        prefix_sums = np.zeros((2, len(self.hashes) + 1), np.uint64)
        np.cumsum([self.hashes, mix64(self.hashes)], axis=1, out=prefix_sums[:, 1:])
        return np.diff(prefix_sums[:, self.bounds]).view(np.int64)


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate matching.

    Two texts match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least ``percent``.
    LSH uses the longest bands for which a pair exactly at that threshold is missed with probability at most
    ``miss_rate``.
    """

    shingle_words: int = 5
    percent: int = 75
    miss_rate: float = 1e-5

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the percentage must be from 1 to 100."
            )

    @property
    def band_rows(self) -> int:
        miss_rates = {
            rows: (1 - (self.percent / 100) ** rows) ** (SIGNATURE_LENGTH // rows)
            for rows in range(1, SIGNATURE_LENGTH)
        }
        return max(
            (rows for rows, rate in miss_rates.items() if rate <= self.miss_rate),
            default=1,
        )

    def shingle_sets(self, block: TextBlock) -> HashSets:
        """Return the distinct shingle hashes of each text after ASCII lowercasing.

        A text shorter than ``shingle_words`` has a single shingle, or none if it has no words.
        """
        words = block.words()
        word_counts = np.diff(words.bounds)
        shingle_counts = np.maximum(
            word_counts - self.shingle_words + 1, word_counts > 0
        )
        starts = concat_ranges(words.bounds[:-1], shingle_counts)
        bounds = counts_to_bounds(shingle_counts)
        ends = starts + np.repeat(
            np.minimum(word_counts, self.shingle_words), shingle_counts
        )
        hashes = hash_sequences(
            hash_bytes(block.lowered(), words.starts, words.ends), starts, ends
        )
        for text_hashes in np.split(hashes, bounds[1:-1]):
            text_hashes.sort()
        is_first = np.ones(len(hashes) + 1, bool)
        is_first[1:-1] = hashes[1:] != hashes[:-1]
        is_first[bounds] = True
        return HashSets(hashes[is_first[:-1]], counts_to_bounds(is_first)[bounds])

    def bands(self, sets: HashSets) -> np.ndarray:
        """Return a matrix of LSH bucket IDs with one row per set and one column per band."""
        rows = self.band_rows
        salted = mix64(
            compute_superminhash(sets) + np.arange(SIGNATURE_LENGTH, dtype=np.uint64)
        )
        return (
            salted[:, : SIGNATURE_LENGTH // rows * rows]
            .reshape(-1, SIGNATURE_LENGTH // rows, rows)
            .sum(axis=2)
            .view(np.int64)
        )

    def spanning_links(
        self, sets: HashSets, bands: np.ndarray, components: np.ndarray
    ) -> list[tuple[int, int]]:
        """Return edges that merge the components of all pairs that share a bucket and meet the Jaccard threshold.

        Pairs already in the same component are skipped. A first pass compares each set with only the few that share the
        most buckets with it, which merges a near-duplicate cluster in roughly linear time. A second checks the rest.
        """
        sizes = np.diff(sets.bounds)
        labels = components.copy()
        edges = []
        _, shingle_ids, doc_freqs = np.unique(
            sets.hashes, return_inverse=True, return_counts=True
        )
        is_shared = doc_freqs[shingle_ids] > 1
        shared_ids = shingle_ids[is_shared]
        offsets = counts_to_bounds(is_shared)[sets.bounds]
        shared_counts = np.diff(offsets)
        in_current = np.zeros(len(doc_freqs), bool)
        eligible = np.flatnonzero(100 * shared_counts >= self.percent * sizes)

        for max_comparisons in (_INITIAL_ROUNDS, None):
            for position, current in enumerate(eligible):
                others = eligible if max_comparisons else eligible[position:]
                can_match = self._alike(
                    np.minimum(shared_counts[others], shared_counts[current]),
                    sizes[others] + sizes[current],
                )
                if not len(
                    others := others[can_match & (labels[others] != labels[current])]
                ):
                    continue
                band_matches = (bands[others] == bands[current]).sum(axis=1)
                others = others[
                    np.argsort(-band_matches)[: np.count_nonzero(band_matches)][
                        :max_comparisons
                    ]
                ]
                in_current[shared_ids[offsets[current] : offsets[current + 1]]] = True
                cumulative_matches = counts_to_bounds(
                    in_current[
                        shared_ids[
                            concat_ranges(offsets[others], shared_counts[others])
                        ]
                    ]
                )
                in_current[shared_ids[offsets[current] : offsets[current + 1]]] = False
                overlaps = np.diff(
                    cumulative_matches[counts_to_bounds(shared_counts[others])]
                )
                for label in np.unique(
                    labels[
                        others[self._alike(overlaps, sizes[others] + sizes[current])]
                    ]
                ):
                    edges.append((labels[current], label))
                    labels[labels == label] = labels[current]
        return edges

    def _alike(self, overlaps: np.ndarray, summed_sizes: np.ndarray) -> np.ndarray:
        return 100 * overlaps >= self.percent * (summed_sizes - overlaps)


def compute_superminhash(sets: HashSets) -> np.ndarray:
    """Compute a SuperMinHash signature (Ertl, 2017) of ``SIGNATURE_LENGTH`` values for each set.

    Each element visits the slots in its own pseudorandom order. Its value for a slot is the slot's rank in that order
    plus a random fraction, and each slot keeps the minimum. A single element therefore rarely supplies many minima,
    which lowers the variance. Once all slots of a set are filled, no later rank can lower them, so a large set
    finishes after one iteration.

    The order is defined by a start and a stride through one of many fixed permutations. Striding over the slots
    directly would let one element of a very small set fill evenly spaced slots and so affect every band at once.
    """
    signatures = np.full((len(sets.bounds) - 1, SIGNATURE_LENGTH), _EMPTY_SLOT)
    flat_signatures = signatures.ravel()
    hashes = sets.hashes
    set_ids = owners(np.diff(sets.bounds))
    slots = (hashes >> np.uint64(32)).view(np.int64) * SIGNATURE_LENGTH >> 32
    strides = 1 + ((hashes.view(np.int64) & 0xFFFFFFFF) * (SIGNATURE_LENGTH - 1) >> 32)
    permutation_offsets = (hashes % np.uint64(SIGNATURE_LENGTH)).view(
        np.int64
    ) * SIGNATURE_LENGTH
    is_incomplete = np.diff(sets.bounds) > 0
    for rank in map(np.uint64, range(SIGNATURE_LENGTH)):
        flat_indices = (
            set_ids * SIGNATURE_LENGTH + _PERMUTATIONS[permutation_offsets + slots]
        )
        empty = np.flatnonzero(flat_signatures[flat_indices] == _EMPTY_SLOT)
        np.minimum.at(
            flat_signatures,
            flat_indices[empty],
            rank << np.uint64(55) | mix64(hashes[empty] + rank) >> np.uint64(9),
        )
        is_incomplete[is_incomplete] = has_empty_slots = (
            signatures[is_incomplete].max(axis=1) == _EMPTY_SLOT
        )
        if not has_empty_slots.any():
            break
        if not has_empty_slots.all():
            active = is_incomplete[set_ids]
            hashes = hashes[active]
            set_ids = set_ids[active]
            slots = slots[active]
            strides = strides[active]
            permutation_offsets = permutation_offsets[active]
        slots += strides
        slots -= SIGNATURE_LENGTH * (slots >= SIGNATURE_LENGTH)
    return signatures
