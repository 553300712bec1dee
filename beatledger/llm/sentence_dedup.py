"""Deduplicate passages across the corpus by hashing sliding runs of sentences and sliding windows of words.

A sentence ends at a line break or with a word that ends in ``.``, ``!`` or ``?``. A run is the shortest span of
consecutive sentences, extending forwards or backwards from any sentence, that meets the minimum sentence and word
counts. Any longer span is covered by the runs inside it, so its duplicates are detected regardless of whitespace.

A passage that starts or ends inside a long sentence may contain no run, so a word window also starts at every word.
Its anchor is the minimum hash of its n-grams. Adjacent windows usually share an anchor and identical ones always do,
so comparing only windows with a duplicate anchor skips most of the work without false negatives.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatledger.llm.text_blocks import (
    TextBlock,
    is_any_of,
    counts_to_bounds,
    hash_bytes,
    hash_sequences,
    owners,
    concat_ranges,
    split_batches,
)
from beatledger.operators.execution import broadcast_if_small, materialize

_RANGES_TYPE = "array<struct<start: long, end: long>>"
_DOCUMENT_KEY = ["order", "text_hash"]
_MATCH_COLUMNS = ["repeated", "shared", "original_firsts", "original_ends"]
# Unrelated sentences often share this many leading or trailing words by chance.
_CHANCE_WORDS = 2


def remove_repeated_passages(
    documents: DataFrame,
    least_sentences: int = 1,
    least_words: int = 30,
    window_words: int = 51,
) -> DataFrame:
    """Remove words covered by a duplicate run or window from each full ``text``, keeping the first occurrence.

    Thirty words is usually three or four sentences, so short notices are preserved. A duplicate passage of at least
    ``window_words`` words is removed regardless of sentence boundaries. The exception is when it extends only one or
    two words past a duplicate run: those words stay with their own sentence. Deduplication is single-pass, so new
    duplicates created by a removal are not detected.

    The first occurrence is the earliest one in the document with the smallest ``doc_id``. Every row is preserved, and
    ``removed`` lists the UTF-8 byte ranges deleted from its original text, including each word's trailing whitespace.
    Null and empty texts are unchanged. Null IDs sort last, ties on ID are broken by text hash, and duplicate rows get
    identical output. Other columns pass through, but an existing ``removed`` is replaced. Empty input produces no rows.

    Only 64-bit hashes are compared, so among n runs or windows each has a collision probability of n / 2^64.
    """
    if min(least_sentences, least_words, window_words) < 1:
        raise ValueError(
            "A run needs at least one sentence and one word, and a window at least one word."
        )

    def hash_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = _Words(batch["text"])
            runs = _Runs(words, least_sentences, least_words)
            windows = _Windows(words, window_words)
            yield (
                batch.select(_DOCUMENT_KEY)
                .append_column("runs", _to_list_array(runs.bounds, runs.hashes))
                .append_column(
                    "anchors", _to_list_array(windows.bounds, windows.anchors)
                )
            )

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = _Words(batch["text"])
            starts = _Windows(words, window_words).anchored_at(batch["shared"])
            text_indices = words.owners[starts]
            yield (
                batch.select(_DOCUMENT_KEY)
                .take(text_indices)
                .append_column(
                    "place", pa.array(starts - words.bounds[text_indices], pa.int32())
                )
                .append_column(
                    "hash", pa.array(words.hash(starts, starts + window_words))
                )
            )

    def deduplicate_batch(batch: pa.RecordBatch) -> pa.StructArray:
        words = _Words(batch["text"])
        runs = _Runs(words, least_sentences, least_words)
        original_bounds = (
            _to_block_positions(batch[name], words.bounds)
            for name in ("original_firsts", "original_ends")
        )
        starts = _Windows(words, window_words).anchored_at(batch["shared"])
        starts = starts[~_build_coverage_mask(*original_bounds, len(words))[starts]]
        return words.cut(
            runs.doomed_words(batch["repeated"], starts, starts + window_words)
        )

    @F.arrow_udf(f"struct<text: binary, removed: {_RANGES_TYPE}>")
    def deduplicate_texts(*columns: pa.Array) -> pa.Array:
        batches = split_batches(
            [pa.record_batch(list(columns), ["text", *_MATCH_COLUMNS])]
        )
        return pa.concat_arrays([deduplicate_batch(batch) for batch in batches])

    keyed_df = documents.drop("removed").select(
        F.struct("*").alias("row"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("order"),
        F.xxhash64("text").alias("text_hash"),
    )
    texts = keyed_df.select(*_DOCUMENT_KEY, "row.text")
    key_schema = "order long, text_hash long"
    hashed_df = materialize(
        texts.mapInArrow(
            hash_runs, f"{key_schema}, runs array<long>, anchors array<long>"
        )
    )
    shared_anchors = materialize(
        _find_duplicate_positions(hashed_df, "anchors", "shared", with_first=True)
    )
    candidates = texts.join(broadcast_if_small(shared_anchors), _DOCUMENT_KEY)
    original_windows = _find_original_windows(
        candidates.mapInArrow(hash_windows, f"{key_schema}, place int, hash long")
    )
    duplicate_runs = _find_duplicate_positions(
        hashed_df, "runs", "repeated", with_first=False
    )
    matches = materialize(
        shared_anchors.join(original_windows, _DOCUMENT_KEY, "left").join(
            duplicate_runs, _DOCUMENT_KEY, "full"
        )
    )
    has_match = F.col("repeated").isNotNull() | F.col("shared").isNotNull()
    new_text = F.when(has_match, F.col("cut.text").cast("string")).otherwise(
        F.col("row.text")
    )
    return (
        keyed_df.join(broadcast_if_small(matches), _DOCUMENT_KEY, "left")
        .withColumn(
            "cut",
            deduplicate_texts(F.when(has_match, F.col("row.text")), *_MATCH_COLUMNS),
        )
        .withColumn("row", F.col("row").withField("text", new_text))
        .select("row.*", "cut.removed")
    )


def _find_first_occurrences(
    occurrences: DataFrame, unique_only: bool = False
) -> DataFrame:
    """Collect each document's positions where a hash first occurs in the corpus into ``original``.

    With ``unique_only``, include only hashes that occur exactly once.

    Hashes are grouped in one global aggregation, and only the first occurrence is mapped back to its document. Partial
    aggregation thus reduces even a passage shared by a third of the corpus to one row per hash and task before any
    shuffle.
    """
    first_occurrence = F.min(F.struct(*_DOCUMENT_KEY, "place"))
    hash_stats = occurrences.groupBy("hash").agg(
        first_occurrence.alias("first"), F.count("*").alias("times")
    )
    return (
        (hash_stats.filter(F.col("times") == 1) if unique_only else hash_stats)
        .select("first.*")
        .groupBy(_DOCUMENT_KEY)
        .agg(F.collect_list("place").alias("original"))
    )


def _find_duplicate_positions(
    hashed_df: DataFrame, hashes_col: str, output_col: str, with_first: bool
) -> DataFrame:
    """Collect each document's positions of duplicate hashes in ``hashes_col`` into ``output_col``.

    The first occurrence of a duplicated hash is included only if ``with_first`` is set.
    """
    originals = _find_first_occurrences(
        hashed_df.select(
            *_DOCUMENT_KEY, F.posexplode(hashes_col).alias("place", "hash")
        ),
        with_first,
    )
    counts = (
        hashed_df.select(*_DOCUMENT_KEY, F.size(hashes_col).alias("places"))
        .filter(F.col("places") > 0)
        .distinct()
    )
    original_positions = F.coalesce("original", F.array())
    return (
        counts.join(originals, _DOCUMENT_KEY, "left")
        .filter(F.size(original_positions) < F.col("places"))
        .select(
            *_DOCUMENT_KEY,
            F.array_except(
                F.sequence(F.lit(0), F.col("places") - 1), original_positions
            ).alias(output_col),
        )
    )


def _find_original_windows(windows: DataFrame) -> DataFrame:
    """Return the unordered starts and ends of each document's contiguous ranges of first-occurrence windows."""
    next_positions = F.transform("original", lambda position: position + 1)
    return _find_first_occurrences(windows).select(
        *_DOCUMENT_KEY,
        F.array_except("original", next_positions).alias("original_firsts"),
        F.array_except(next_positions, "original").alias("original_ends"),
    )


class _Words:
    """The words of a block of texts, in order. Text ``i`` has the words ``bounds[i]`` to ``bounds[i + 1]``."""

    def __init__(self, texts: pa.Array):
        self.block = TextBlock(texts)
        self.starts, self.ends, self.bounds = self.block.words()
        self.owners = owners(np.diff(self.bounds))
        self._hashes = hash_bytes(self.block.data, self.starts, self.ends)

    def __len__(self) -> int:
        return len(self.starts)

    def hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return hash_sequences(self._hashes, starts, ends).view(np.int64)

    def cut(self, remove_mask: np.ndarray) -> pa.StructArray:
        """Remove the words selected by ``remove_mask`` from each text."""
        block = self.block
        word_indices = np.flatnonzero(remove_mask)
        starts = self.starts[word_indices]
        text_ends = block.offsets[1:] - 1
        ends = np.minimum(
            np.append(self.starts, len(block.data))[word_indices + 1],
            text_ends[self.owners[word_indices]],
        )
        starts, ends = (
            starts[starts != np.roll(ends, 1)],
            ends[ends != np.roll(starts, -1)],
        )

        keep_mask = ~_build_coverage_mask(starts, ends, len(block.data))
        keep_mask[text_ends] = False
        range_bounds = np.searchsorted(starts, block.offsets)
        offsets = (
            block.offsets
            - np.arange(len(block) + 1)
            - counts_to_bounds(ends - starts)[range_bounds]
        )
        buffers = [
            None,
            pa.py_buffer(offsets.astype(np.int32)),
            pa.py_buffer(block.data[keep_mask]),
        ]
        text_starts = np.repeat(block.offsets[:-1], np.diff(range_bounds))
        removed = pa.StructArray.from_arrays(
            [starts - text_starts, ends - text_starts], ["start", "end"]
        )
        return pa.StructArray.from_arrays(
            [
                pa.Array.from_buffers(pa.binary(), len(block), buffers),
                _to_list_array(range_bounds, removed),
            ],
            ["text", "removed"],
        )


class _Runs:
    """The sentences and runs of a block, in order. Text ``i`` has the runs ``bounds[i]`` to ``bounds[i + 1]``."""

    def __init__(self, words: _Words, least_sentences: int, least_words: int):
        data = words.block.data
        is_sentence_start = np.append(True, is_any_of(data[words.ends - 1], b".!?"))
        is_sentence_start[
            np.searchsorted(words.starts, np.flatnonzero(data == ord("\n")))
        ] = True
        self._first_words = sentence_bounds = np.flatnonzero(is_sentence_start)
        num_sentences = len(sentence_bounds) - 1
        indices = np.arange(len(sentence_bounds))

        forward_ends = np.maximum(
            sentence_bounds.searchsorted(sentence_bounds + least_words),
            indices + least_sentences,
        )
        backward_starts = np.minimum(
            sentence_bounds.searchsorted(sentence_bounds - least_words, "right") - 1,
            indices - least_sentences,
        )
        starts = np.concatenate([indices, backward_starts])
        ends = np.concatenate([forward_ends, indices])
        in_bounds = (starts >= 0) & (ends <= num_sentences)
        starts, ends = np.divmod(
            np.unique(starts[in_bounds] * (num_sentences + 1) + ends[in_bounds]),
            num_sentences + 1,
        )
        starts = sentence_bounds[starts]
        ends = sentence_bounds[ends]
        in_same_text = words.owners[starts] == words.owners[ends - 1]
        self._firsts = starts[in_same_text]
        self._ends = ends[in_same_text]

        self.hashes = words.hash(self._firsts, self._ends)
        self.bounds = np.searchsorted(self._firsts, words.bounds)

    def doomed_words(
        self, duplicate_runs: pa.ListArray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the words in each text's ``duplicate_runs`` and in the windows ``starts`` to ``ends``."""
        run_indices = _to_block_positions(duplicate_runs, self.bounds)
        sentence_bounds = self._first_words
        in_runs = _build_coverage_mask(
            self._firsts[run_indices], self._ends[run_indices], sentence_bounds[-1] + 1
        )
        aligned_starts = sentence_bounds[sentence_bounds.searchsorted(starts)]
        aligned_ends = sentence_bounds[sentence_bounds.searchsorted(ends, "right") - 1]
        trim_start = (
            (aligned_starts < ends)
            & in_runs[aligned_starts]
            & (aligned_starts - starts <= _CHANCE_WORDS)
        )
        trim_end = (
            (aligned_ends > starts)
            & in_runs[aligned_ends - 1]
            & (ends - aligned_ends <= _CHANCE_WORDS)
        )
        starts = np.where(trim_start, aligned_starts, starts)
        ends = np.where(trim_end, aligned_ends, ends)
        return in_runs[:-1] | _build_coverage_mask(starts, ends, sentence_bounds[-1])


class _Windows:
    """The windows of a block, grouped by anchor. Text ``i`` has the ``anchors`` ``bounds[i]`` to ``bounds[i + 1]``."""

    def __init__(self, words: _Words, window_words: int):
        ngram_size = -(-window_words // 3)
        ngram_starts = np.arange(len(words) - ngram_size + 1)
        min_hashes = ngram_hashes = words.hash(ngram_starts, ngram_starts + ngram_size)
        width = 1
        ngrams_per_window = window_words - ngram_size + 1
        while step := min(width, ngrams_per_window - width):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            width = width + step

        counts = np.maximum(np.diff(words.bounds) - window_words + 1, 0)
        self._firsts = concat_ranges(words.bounds[:-1], counts)
        anchors = min_hashes[self._firsts]
        # Each recurrence of the n-gram is a new anchor. Otherwise a text that repeats itself at short intervals would
        # have no duplicate anchors.
        is_new_anchor = np.append(
            anchors == ngram_hashes[self._firsts + ngrams_per_window - 1], True
        )
        is_new_anchor[1:-1] |= anchors[1:] != anchors[:-1]
        is_new_anchor[counts_to_bounds(counts)] = True
        self._groups = np.flatnonzero(is_new_anchor)
        self.anchors = anchors[self._groups[:-1]]
        self.bounds = np.searchsorted(self._groups, counts_to_bounds(counts))

    def anchored_at(self, positions: pa.ListArray) -> np.ndarray:
        """Return the starting word index of every window whose anchor is at one of its text's ``positions``."""
        anchor_indices = _to_block_positions(positions, self.bounds)
        return self._firsts[
            concat_ranges(
                self._groups[anchor_indices], np.diff(self._groups)[anchor_indices]
            )
        ]


def _to_list_array(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def _to_block_positions(positions: pa.ListArray, bounds: np.ndarray) -> np.ndarray:
    """Convert text-relative positions to block-relative positions."""
    return (
        bounds[positions.value_parent_indices().to_numpy()]
        + positions.flatten().to_numpy()
    )


def _build_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, 1)
    np.subtract.at(deltas, ends, 1)
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0
