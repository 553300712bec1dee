from collections import Counter

from beatledger.llm.quality_rules import QualityRule, apply_rules
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_extra_columns,
    split_words,
)
from tests.samples import collect_sorted_rows


def reference_quality_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference_implementation(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "a b c a b cd a b c",
        "a b 1 a b 10 #|",
    ]
    texts.append(generate_text(1, 60_000) + generate_text(1, 9_000))
    result_df = apply_rules(documents(spark, enumerate(texts)))
    actual = collect_sorted_rows(
        result_df,
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert actual == [
        (doc_id, *reference_quality_counts(text)) for doc_id, text in enumerate(texts)
    ]


def test_trigram_hash_collisions_are_not_counted_as_repeats(spark):
    # This many distinct trigrams produce about ten 32-bit hash collisions.
    text = " ".join(map(str, range(300_000)))
    assert collect_sorted_rows(
        apply_rules(documents(spark, [(1, f"{text} 7 8 9")])), "n_repeat_words"
    ) == [(6,)]


def test_each_low_quality_text_violates_expected_rule(spark):
    # The low-quality texts are synthetic.
    clean_text = generate_text("clean", 200)
    expected_violations = {
        clean_text: [],
        generate_text("enough", 50): [],
        generate_text("short", 49): ["too_short"],
        None: ["too_short"],
        f"{clean_text} {clean_text}".replace("\n", " "): ["repeated_phrases"],
        clean_text.replace("ba", "b" * 40): ["word_length"],
        clean_text.replace("ne", "#"): ["symbols"],
        " ".join(word for word in split_words(clean_text) if len(word) > 4)
        + ".": ["stop_words"],
        clean_text.replace(".", ""): ["unfinished_lines"],
        clean_text + "\nHome." * 20: ["repeated_lines"],
    }
    result_df = apply_rules(documents(spark, enumerate(expected_violations)))
    assert (
        dict(collect_sorted_rows(result_df, "text", "broken_rules"))
        == expected_violations
    )
    assert dict(collect_sorted_rows(result_df, "text", "kept")) == {
        text: not rules for text, rules in expected_violations.items()
    }


def test_custom_rule_bounds_are_inclusive(spark):
    rules = [QualityRule("symbols", "n_symbols", per="n_words", least=0.07, most=0.29)]
    rows = [(count, "# " * count + "a " * (100 - count)) for count in (6, 7, 29, 30)]
    assert collect_sorted_rows(
        apply_rules(documents(spark, rows), rules).filter("kept"), "doc_id"
    ) == [(7,), (29,)]
    assert apply_rules(documents(spark, rows), []).filter("kept").count() == 4


def test_handles_edge_case_rows_and_columns_without_shuffle_or_python_udf(spark):
    input_df = with_extra_columns(
        documents(spark, [(None, "a"), (1, "a b"), (1, "a b")]),
        "kept",
        "N_WORDS",
        "col",
    )
    result_df = apply_rules(input_df)
    assert collect_sorted_rows(result_df, "doc_id", "n_words", "kept", "col") == [
        (None, 1, False, "col"),
        *[(1, 2, False, "col")] * 2,
    ]
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan
    assert collect_sorted_rows(apply_rules(documents(spark, []))) == []
