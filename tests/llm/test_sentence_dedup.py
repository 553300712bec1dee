import random
import re

import pytest

from beatledger.llm.sentence_dedup import remove_repeated_passages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_extra_columns,
    split_words,
)
from tests.samples import collect_sorted_rows


def reference_sentence_dedup(texts, min_sentences, min_words):
    """Remove every sentence span that meets both length thresholds and duplicates a span that starts earlier."""
    seen, results = set(), []
    for text in texts:
        sentences = re.findall(r"\S.*?(?:[.!?]\s+|\n\s*|\Z)", text)
        duplicate_indices = set()
        for start in range(len(sentences)):
            for end in range(start + min_sentences, len(sentences) + 1):
                span = tuple(split_words("".join(sentences[start:end])))
                if len(span) >= min_words and span in seen:
                    duplicate_indices.update(range(start, end))
                seen.add(span)
        results.append(
            "".join(
                sentence
                for i, sentence in enumerate(sentences)
                if i not in duplicate_indices
            )
        )
    return results


def test_dedup_matches_brute_force_span_search(spark):
    rng = random.Random(0)
    sentences = ["A.", "B é!", "C c c?", "D d d d d d d.", "E e."]
    sentence_pool = [
        sentence + separator
        for sentence in sentences
        for separator in (" ", "\n", "  ")
    ]
    texts = ["".join(rng.choices(sentence_pool, k=size % 13)) for size in range(90)]
    deduped_df = remove_repeated_passages(
        documents(spark, enumerate(texts)).repartition(3), 3, 8
    )
    actual = collect_sorted_rows(deduped_df, "doc_id", "text", "removed")
    assert [text for _, text, _ in actual] == reference_sentence_dedup(texts, 3, 8)
    for doc_id, text, removed_spans in actual:
        remaining = texts[doc_id].encode()
        for span in reversed(removed_spans):
            remaining = remaining[: span["start"]] + remaining[span["end"] :]
        assert remaining.decode() == text


def test_keeps_only_first_occurrence_regardless_of_document_count_and_length(spark):
    passage = generate_text("passage", 60)
    notice = "All rights reserved. Do not copy."
    contexts = {
        n: (
            f"{generate_text(n, 150_000 if n == 9 else 40)} Part {n}.",
            f"Page {n}. {notice}",
        )
        for n in range(1, 400)
    }
    rows = [
        (doc_id, f"{prefix}\n{passage}\n{suffix}")
        for doc_id, (prefix, suffix) in contexts.items()
    ]
    actual = dict(
        collect_sorted_rows(
            remove_repeated_passages(documents(spark, rows[::-1])), "doc_id", "text"
        )
    )
    assert actual == {
        doc_id: "\n".join(parts) for doc_id, parts in contexts.items()
    } | dict(rows[:1])


def test_long_unpunctuated_line_is_deduplicated_as_a_passage(spark):
    line = " ".join(split_words(generate_text("line", 55).replace(".", "")))
    deduped_df = remove_repeated_passages(
        documents(spark, [(1, f"One.\n{line}\nEnd"), (2, f"Two.\n{line}\nStop")])
    )
    assert collect_sorted_rows(deduped_df, "text") == [
        (f"One.\n{line}\nEnd",),
        ("Two.\nStop",),
    ]


def test_mid_sentence_duplicate_is_removed_at_51_words_but_kept_at_50(spark):
    def make_clause(seed, word_count):
        return " ".join(f"{seed}w{i}" for i in range(word_count))

    texts, expected = [], []
    for i in range(80):
        size = 50 + i % 2
        passage = f"{make_clause(f'a{i}', 20)}{'.' * (i % 3 == 0)} {make_clause(f'b{i}', size - 20)}"
        for copy_index in range(3):
            prefix = make_clause(f"c{i}x{copy_index}", 1 + i)
            suffix = make_clause(f"d{i}x{copy_index}", 40)
            texts.append(f"{prefix} {passage} {suffix}.")
            expected.append(
                f"{prefix} {suffix}." if copy_index and size == 51 else texts[-1]
            )
    deduped_df = remove_repeated_passages(
        documents(spark, enumerate(texts)).repartition(3)
    )
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == list(
        enumerate(expected)
    )


def test_removal_extends_past_sentence_boundaries_only_for_more_than_two_words(spark):
    passage = generate_text("passage", 60)
    contexts = [
        ("A b c d.", "E f g h."),
        ("X c d.", "E f x."),
        ("Y b c d.", "E f g y."),
    ]
    input_df = documents(
        spark, enumerate(f"{prefix} {passage} {suffix}" for prefix, suffix in contexts)
    )
    assert collect_sorted_rows(remove_repeated_passages(input_df), "doc_id", "text")[
        1:
    ] == [(1, "X c d. E f x."), (2, "Y y.")]


@pytest.mark.parametrize("window_words", [1, 12, 51])
def test_dedup_matches_brute_force_window_search(spark, window_words):
    rng = random.Random(0)
    repeats_by_period = {300: 1, 1: 99, 7: 20, 40: 3}
    sources = [
        rng.choices(["a ", "é  ", "c\t"], k=period) * repeats
        for period, repeats in repeats_by_period.items()
    ]
    word_lists = [
        [
            word
            for source in rng.choices(sources, k=doc_id % 4)
            for word in source[rng.randrange(99) :][:80]
        ]
        for doc_id in range(120)
    ]
    seen, expected = set(), []
    for words in word_lists:
        duplicate_indices = set()
        for start in range(len(words) - window_words + 1):
            if (window := tuple(words[start : start + window_words])) in seen:
                duplicate_indices.update(range(start, start + window_words))
            seen.add(window)
        expected.append(
            "".join(word for i, word in enumerate(words) if i not in duplicate_indices)
        )
    input_df = documents(spark, enumerate(map("".join, word_lists))).repartition(3)
    deduped_df = remove_repeated_passages(
        input_df, least_sentences=2, window_words=window_words
    )
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == list(
        enumerate(expected)
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    text = generate_text("copy", 45)
    rows = [
        (5, text),
        (5, text),
        (None, text),
        (6, text),
        (6, "another text"),
        *enumerate(EDGE_CASE_TEXTS * 2, 10),
    ]
    deduped_df = remove_repeated_passages(
        with_extra_columns(documents(spark, rows), "removed", "row", "order", "cut")
    )
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == [
        (None, ""),
        *rows[:2],
        (6, ""),
        *rows[4:],
    ]
    assert set(collect_sorted_rows(deduped_df, "row", "order", "cut")) == {
        ("row", "order", "cut")
    }
    assert collect_sorted_rows(remove_repeated_passages(documents(spark, []))) == []
