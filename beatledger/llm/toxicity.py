"""Detect toxic passages as maximal scoring segments and estimate toxicity from their statistical significance.

1. Score each word by its log-odds of appearing in toxic text, under a Dirichlet prior (Monroe et al., 2008). Neutral
   words get a small penalty, so a passage ends where toxic words become sparse.
2. Find all maximal scoring segments of each text in one linear scan (Ruzzo and Tompa, 1999).
3. A clean text of n words has about K * n * exp(-lambda * s) segments scoring at least s (Karlin and Altschul, 1990).
   Segments that are unlikely under this null distribution are the significant passages. Logistic regression on their
   surprise scores gives the toxicity probability.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatledger.llm.text_blocks import (
    Spans,
    TextBlock,
    counts_to_bounds,
    hash_bytes,
    is_alphanumeric,
    mark_duplicates,
    split_batches,
    iter_text_blocks,
)
from beatledger.llm.training import NUM_FOLDS, MAX_LABELS, sample_labelled_documents
from beatledger.operators.execution import materialize, with_column_once

_STEM_BYTES = 5
_PRIOR_PSEUDOCOUNT = 2.0
_MIN_LOG_ODDS = 2.0
_MIN_Z_SCORE = 2.5
_NEUTRAL_WORD_SCORE = -0.05
_SIGNIFICANCE_THRESHOLD = 0.1
# Fixed-point scores keep prefix sums exact, so a text's score does not depend on the other texts in its block.
_SCORE_SCALE = 1_000
# Censor clean-text scores at this excess over the minimum, so a few mislabelled texts do not flatten the tail.
_CENSORED_EXCESS = 10.0
_TOTALS_TOKEN = 0

_SCAN_RESULT_TYPE = "struct<n_words: long, segments: array<struct<start: long, end: long, score: double>>>"
_SEGMENTS_ARROW_TYPE = pa.list_(
    pa.struct({"start": pa.int64(), "end": pa.int64(), "score": pa.float64()})
)


@dataclass(frozen=True)
class Lexicon:
    """Sorted hashes of the words and stems that indicate toxicity, with their log-odds."""

    tokens: np.ndarray
    log_odds: np.ndarray

    @cached_property
    def _may_hold(self) -> np.ndarray:
        return np.bincount(self.tokens & 0xFFFFF, minlength=2**20) > 0

    def scan(self, block: TextBlock) -> pa.StructArray:
        """Return each text's word count and the byte range and score of each maximal segment."""
        words, hashes_by_form = _tokens(block)
        scores = np.full(len(words.starts), round(_NEUTRAL_WORD_SCORE * _SCORE_SCALE))
        for hashes in hashes_by_form:
            candidates = np.flatnonzero(self._may_hold[hashes & 0xFFFFF])
            lexicon_indices = (
                np.searchsorted(self.tokens, hashes[candidates], "right") - 1
            )
            is_match = self.tokens[lexicon_indices] == hashes[candidates]
            scores[candidates[is_match]] = np.maximum(
                scores[candidates[is_match]],
                np.rint(self.log_odds[lexicon_indices[is_match]] * _SCORE_SCALE),
            )

        prefix_sums = counts_to_bounds(scores)
        hits = np.flatnonzero(scores > 0)
        bounds = np.searchsorted(hits, words.bounds).tolist()
        byte_ranges = np.stack([words.starts[hits], words.ends[hits]]) - np.repeat(
            block.offsets[:-1], np.diff(bounds)
        )
        positive_spans = np.column_stack(
            [prefix_sums[hits], prefix_sums[hits + 1], *byte_ranges]
        ).tolist()
        segments = [
            [
                (
                    segment.start,
                    segment.end,
                    (segment.high - segment.low) / _SCORE_SCALE,
                )
                for segment in find_maximal_segments(positive_spans[start:end])
            ]
            for start, end in zip(bounds, bounds[1:])
        ]
        fields = [np.diff(words.bounds), pa.array(segments, _SEGMENTS_ARROW_TYPE)]
        return pa.StructArray.from_arrays(fields, ["n_words", "segments"])


@dataclass(frozen=True)
class NullDistribution:
    """Null model for clean text: the segment rate per word and the exponential decay rate of segment scores."""

    per_word: float
    decay: float

    def significant(self, scan_result: Column) -> Column:
        """Return the significant segments, each with its ``surprise``: the negative log of its E-value."""
        log_expected = F.log(self.per_word * scan_result["n_words"])
        scored_segments = F.transform(
            scan_result["segments"],
            lambda segment: segment.withField(
                "surprise",
                self.decay * (segment["score"] - _MIN_LOG_ODDS) - log_expected,
            ),
        )
        return F.filter(
            scored_segments,
            lambda segment: segment["surprise"] > -math.log(_SIGNIFICANCE_THRESHOLD),
        )


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    chance: NullDistribution
    intercept: float
    slope: float

    def apply(self, documents: DataFrame) -> DataFrame:
        """Score each ``text`` in full, adding its significant ``passages`` (UTF-8 byte ranges) and its ``toxicity``.

        The probability depends only on the text, so duplicate rows score the same and other columns may be null. A null
        or empty text gets no passages and the minimum probability. Existing columns with these names are overwritten.
        """
        lexicon = self.lexicon

        @F.arrow_udf(_SCAN_RESULT_TYPE)
        def scan(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [lexicon.scan(block) for block in iter_text_blocks(texts)]
            )

        logit = self.intercept + self.slope * _compute_evidence(F.col("passages"))
        return (
            with_column_once(documents, "passages", scan("text"))
            .withColumn("passages", self.chance.significant(F.col("passages")))
            .withColumn("toxicity", 1 / (1 + F.exp(-logit)))
        )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_labels: int = MAX_LABELS,
    max_tokens: int = 2**18,
) -> ToxicityModel:
    """Fit a toxicity model on the output of ``sample_labelled_documents``, where label 1 means toxic.

    The lexicon keeps the ``max_tokens`` informative tokens that are most frequent in toxic texts. Calibration uses
    out-of-fold scores. If either class is missing, the lexicon is empty and every text gets the smoothed fraction of
    toxic labels, which is 0.5 for an empty input.
    """
    sample = materialize(sample_labelled_documents(documents, labels, max_labels))
    *out_of_fold_lexicons, lexicon = _build_lexicons(sample, max_tokens)

    def scan_out_of_fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            for fold in np.unique(batch["fold"]):
                fold_rows = batch.filter(batch["fold"].to_numpy() == fold)
                scan_result = out_of_fold_lexicons[fold].scan(
                    TextBlock(fold_rows["text"])
                )
                yield pa.record_batch(
                    {"label": fold_rows["label"], "scan": scan_result}
                )

    scan_results = materialize(
        sample.mapInArrow(scan_out_of_fold, f"label int, scan {_SCAN_RESULT_TYPE}")
    )
    null_distribution = _fit_null_distribution(scan_results.filter(F.col("label") == 0))
    evidence_bins = scan_results.groupBy(
        F.round(_compute_evidence(null_distribution.significant(F.col("scan"))), 2)
    ).agg(F.count("*"), F.sum("label"))
    return ToxicityModel(
        lexicon,
        null_distribution,
        *_fit_logistic(
            *np.array(sorted(evidence_bins.collect()), float).reshape(-1, 3).T
        ),
    )


class Segment(NamedTuple):
    low: int
    high: int
    start: int
    end: int
    last_lower: int


def find_maximal_segments(
    positive_spans: Iterable[tuple[int, int, int, int]],
) -> list[Segment]:
    """Find all maximal scoring segments using the Ruzzo-Tompa algorithm.

    Each input tuple describes a positive-scoring item as (prefix sum before, prefix sum after, start, end). Each
    segment points back to the last one with a lower starting sum, so the backward searches take linear time overall.
    """
    segments: list[Segment] = []
    for low, high, start, end in positive_spans:
        index = len(segments) - 1
        while index >= 0 and (
            segments[index].low >= low or segments[index].high < high
        ):
            previous = segments[index]
            if previous.low < low:
                low, start = previous.low, previous.start
                del segments[index:]
            index = previous.last_lower
        segments.append(Segment(low, high, start, end, index))
    return segments


def _tokens(block: TextBlock) -> tuple[Spans, list[np.ndarray]]:
    """Return word spans plus word and stem hashes, ignoring ASCII case and punctuation. Stems match inflected forms."""
    data = block.lowered()
    words = block.runs(is_alphanumeric(data) | (data >= 0x80))
    ends_by_form = (words.ends, np.minimum(words.ends, words.starts + _STEM_BYTES))
    return words, [
        hash_bytes(data, words.starts, ends).view(np.int64) for ends in ends_by_form
    ]


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute per-batch token document frequencies, with one column per label and fold, and append a totals row."""
    for batch in split_batches(batches):
        words, hashes_by_form = _tokens(TextBlock(batch["text"]))
        hashes = np.concatenate(hashes_by_form)
        doc_indices = np.tile(words.owners(), len(hashes_by_form))
        is_first = ~mark_duplicates(hashes.view(np.uint64), doc_indices)
        tokens, row_indices = np.unique(hashes[is_first], return_inverse=True)
        column_indices = (
            NUM_FOLDS * batch["label"].to_numpy() + batch["fold"].to_numpy()
        )[doc_indices[is_first]]
        counts = np.bincount(
            column_indices * len(tokens) + row_indices,
            minlength=2 * NUM_FOLDS * len(tokens),
        )
        counts_with_totals = (
            np.append(column, column.sum())
            for column in np.split(counts, 2 * NUM_FOLDS)
        )
        yield pa.record_batch(
            [np.append(tokens, _TOTALS_TOKEN), *counts_with_totals],
            ["token", *_counts("clean", "toxic")],
        )


def _counts(*class_names: str, without: int | None = None) -> list[str]:
    return [
        f"{class_name}_{fold}"
        for class_name in class_names
        for fold in range(NUM_FOLDS)
        if fold != without
    ]


def _build_lexicons(sample: DataFrame, max_tokens: int) -> list[Lexicon]:
    """Build one lexicon per held-out fold, followed by one trained on all folds."""
    count_columns = _counts("clean", "toxic")
    toxic_doc_frequency = sum(map(F.col, _counts("toxic")))
    counts = materialize(
        sample.mapInArrow(
            _count_tokens,
            ", ".join(f"{name} long" for name in ["token", *count_columns]),
        )
        .groupBy("token")
        .agg(*(F.sum(name).alias(name) for name in count_columns))
        .filter(toxic_doc_frequency > 1)
    )
    totals = (
        counts.filter(F.col("token") == _TOTALS_TOKEN)
        .agg(*(F.sum(name).alias(name) for name in count_columns))
        .first()
    )

    def compute_log_odds(without: int) -> Column:
        columns_by_class = [
            _counts(class_name, without=without) for class_name in ("toxic", "clean")
        ]
        class_totals = [
            sum(totals[name] or 0 for name in columns) for columns in columns_by_class
        ]
        if not all(class_totals):
            return F.lit(None).cast("double")
        toxic_count, clean_count = (
            sum(map(F.col, columns)) + _PRIOR_PSEUDOCOUNT * total / sum(class_totals)
            for columns, total in zip(columns_by_class, class_totals)
        )
        log_odds = F.log(toxic_count / clean_count * class_totals[1] / class_totals[0])
        return F.when(
            log_odds
            >= F.greatest(
                F.lit(_MIN_LOG_ODDS),
                _MIN_Z_SCORE * F.sqrt(1 / toxic_count + 1 / clean_count),
            ),
            log_odds,
        )

    log_odds_exprs = [compute_log_odds(fold) for fold in range(NUM_FOLDS + 1)]
    informative_tokens = (
        counts.filter(F.coalesce(*log_odds_exprs).isNotNull())
        .orderBy(toxic_doc_frequency.desc(), "token")
        .limit(max_tokens)
        .select(
            "token",
            *(
                expr.alias(f"without_{fold}")
                for fold, expr in enumerate(log_odds_exprs)
            ),
        )
    )
    tokens, *log_odds_arrays = (
        column.to_numpy()
        for column in informative_tokens.toArrow().sort_by("token").columns
    )
    return [
        Lexicon(tokens[~np.isnan(column)], column[~np.isnan(column)])
        for column in log_odds_arrays
    ]


def _fit_null_distribution(clean_scans: DataFrame) -> NullDistribution:
    """Fit a Poisson rate and a censored exponential tail by maximum likelihood, smoothed with a pseudocount of one."""
    excess = F.transform(
        "scan.segments.score",
        lambda score: F.least(score - _MIN_LOG_ODDS, F.lit(_CENSORED_EXCESS)),
    )
    num_words, num_segments, num_uncensored, total_excess = (
        clean_scans.agg(
            F.sum("scan.n_words"),
            F.sum(F.size(excess)),
            F.sum(F.size(F.array_remove(excess, _CENSORED_EXCESS))),
            F.round(F.sum(F.aggregate(excess, F.lit(0.0), lambda acc, x: acc + x)), 3),
        )
        .fillna(0)
        .first()
    )
    return NullDistribution(
        (num_segments + 1) / (num_words + 1), (num_uncensored + 1) / (total_excess + 1)
    )


def _compute_evidence(passages: Column) -> Column:
    total_surprise = F.aggregate(
        passages, F.lit(0.0), lambda acc, passage: acc + passage["surprise"]
    )
    return F.log1p(
        total_surprise + F.size(passages) * math.log(_SIGNIFICANCE_THRESHOLD)
    )


def _fit_logistic(
    evidence: np.ndarray, doc_counts: np.ndarray, toxic_counts: np.ndarray
) -> tuple[float, float]:
    """Fit a logistic regression by Newton's method, clamping the slope to be non-negative.

    A weak L2 penalty keeps the coefficients finite when the classes are perfectly separable.
    """
    design_matrix = np.column_stack([np.ones_like(evidence), evidence])
    weights = np.zeros(2)
    l2_penalty = 0.05
    for _ in range(100):
        probabilities = (1 + np.tanh(design_matrix @ weights / 2)) / 2
        hessian = design_matrix.T * (
            doc_counts * probabilities * (1 - probabilities)
        ) @ design_matrix + l2_penalty * np.eye(2)
        step = np.linalg.solve(
            hessian,
            design_matrix.T @ (toxic_counts - doc_counts * probabilities)
            - l2_penalty * weights,
        )
        weights += step / max(np.abs(step).max(), 1)
    return float(weights[0]), max(float(weights[1]), 0.0)
