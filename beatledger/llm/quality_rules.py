"""Rule-based text quality checks: a table of thresholds, compiled into one projection of built-in expressions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatledger.llm.columns import WORD_PATTERN, let

# The most common function words in English, German, French and Spanish.
STOP_WORDS = (
    "the of and to a in is that it for was on with as be by are this at from have "
    "der die und den von zu das mit sich des auf für ist im dem nicht ein eine als "
    "de la le et les en un du que une pour est qui dans par au sur pas avec "
    "el y los se del las por una con no para su es al lo"
).split()


@dataclass(frozen=True)
class QualityRule:
    """Requires the ``count`` metric, divided by ``per`` if set, to be between ``least`` and ``most``, inclusive."""

    name: str
    count: str
    per: str | None = None
    least: float | None = None
    most: float | None = None

    def broken(self, counts: Column) -> Column:
        value = (
            counts[self.count]
            if self.per is None
            else F.try_divide(counts[self.count], counts[self.per])
        )
        return F.coalesce(
            (value < F.lit(self.least)) | (value > F.lit(self.most)), F.lit(False)
        )


BASE_RULES = (
    QualityRule("too_short", "n_words", least=50),
    QualityRule("repeated_phrases", "n_repeat_words", per="n_words", most=0.5),
)
RULES = (
    *BASE_RULES,
    QualityRule("word_length", "word_chars", per="n_words", least=3, most=10),
    QualityRule("symbols", "n_symbols", per="n_words", most=0.1),
    QualityRule("stop_words", "n_stop_words", per="n_words", least=0.04),
    QualityRule("repeated_lines", "n_dup_lines", per="n_lines", most=0.5),
    QualityRule("unfinished_lines", "n_finished_lines", per="n_lines", least=0.12),
)


def apply_rules(
    documents: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Add counts over the full ``text``, the failed rule names as ``broken_rules``, and ``kept`` (no rule failed).

    Words are split on ASCII whitespace, and lines without words are ignored. The counts are ``n_words``, ``word_chars``
    (code points in words), ``n_symbols``, ``n_stop_words``, ``n_lines``, ``n_dup_lines`` (duplicates of an earlier
    line), ``n_finished_lines`` (ending in terminal punctuation) and ``n_repeat_words`` (part of a repeated trigram).

    Each row is evaluated independently on its text alone, so duplicate rows are preserved and other columns may be
    null. A null text is treated as empty: every count is 0, which passes all ratio rules. Input columns with the same
    names as the added ones are replaced. Takes O(n log n) time for a text of n words and requires no shuffle.
    """

    def evaluate_rules(counts: Column) -> Column:
        violations = F.array_compact(
            F.array(*(F.when(rule.broken(counts), rule.name) for rule in rules))
        )
        return counts.withField(
            "broken_rules", violations.cast("array<string>")
        ).withField("kept", F.size(violations) == 0)

    result_cols = F.inline(
        F.transform(
            F.array(_counts(F.coalesce("text", F.lit("")), stop_words)), evaluate_rules
        )
    )
    return documents.drop(*documents.select(result_cols).columns).select(
        "*", result_cols
    )


def _counts(text: Column, stop_words: Sequence[str]) -> Column:
    stop_word_variants = sorted({*stop_words, *map(str.capitalize, stop_words)})

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_stop_words": F.size(
                F.filter(words, lambda word: word.isin(stop_word_variants))
            ),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_finished_lines": F.regexp_count(
                text, F.lit(r"""[.!?"'”»][\x20\x09\x0B-\x0D]*+(?:\n|\z)""")
            ),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    all_words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    all_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        all_words,
        lambda words: let(all_lines, lambda lines: build_counts(words, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated trigrams. Candidates are tagged by position and sorted so duplicates are adjacent."""
    tagged_trigrams = F.transform(
        _find_repeat_candidates(words),
        lambda i: F.concat_ws(" ", words[i], words[i + 1], words[i + 2], i),
    )

    def count_covered_words(sorted_trigrams: Column) -> Column:
        def has_duplicate(entry: Column, i: Column) -> Column:
            prefix = F.concat(F.substring_index(entry, " ", 3), F.lit(" "))
            return F.get(sorted_trigrams, i - 1).startswith(prefix) | F.get(
                sorted_trigrams, i + 1
            ).startswith(prefix)

        positions = F.transform(
            F.filter(sorted_trigrams, has_duplicate),
            lambda entry: F.substring_index(entry, " ", -1).cast("int"),
        )
        return F.size(
            F.array_distinct(
                F.flatten(F.transform(positions, lambda i: F.array(i, i + 1, i + 2)))
            )
        )

    return let(F.sort_array(tagged_trigrams), count_covered_words)


def _find_repeat_candidates(words: Column) -> Column:
    """Return the positions of trigrams whose hash is not unique. Only these can be duplicates.

    Integers sort much faster than strings, so each trigram is packed into a long, with its hash in the high 32 bits
    and its position in the low 32 bits.
    """

    def encode_trigram(word: Column, i: Column) -> Column:
        return F.shiftleft(F.xxhash64(word, words[i + 1], words[i + 2]), 32) + i

    def find_candidate_positions(sorted_keys: Column) -> Column:
        def matches_next_hash(i: Column) -> Column:
            return (
                F.shiftright(
                    F.get(sorted_keys, i).bitwiseXOR(F.get(sorted_keys, i + 1)), 32
                )
                == 0
            )

        pair_starts = F.filter(
            F.sequence(F.lit(0), F.size(sorted_keys)), matches_next_hash
        )
        matched_indices = F.array_distinct(
            F.flatten(F.transform(pair_starts, lambda i: F.array(i, i + 1)))
        )
        return F.transform(
            matched_indices, lambda i: sorted_keys[i].bitwiseAND(2**32 - 1).cast("int")
        )

    first_words = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    return let(
        F.sort_array(F.transform(first_words, encode_trigram)), find_candidate_positions
    )
