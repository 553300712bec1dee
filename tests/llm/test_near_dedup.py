import random
from itertools import combinations
from unittest.mock import Mock

import pyarrow as pa
import pytest

from beatledger.llm import near_dedup
from beatledger.llm.minhash import (
    SIGNATURE_LENGTH,
    SimilarityConfig,
    compute_superminhash,
)
from beatledger.llm.near_dedup import (
    BLOCK_SHINGLES,
    drop_near_duplicates,
    group_near_duplicates,
)
from beatledger.llm.text_blocks import TextBlock
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_extra_columns,
    split_words,
)
from tests.samples import collect_sorted_rows


def numbered_words(prefix, start, end):
    return " ".join(f"{prefix}w{index}" for index in range(start, end))


def reference_duplicate_groups(texts):
    shingle_sets = []
    for text in texts:
        words = [word.encode().lower() for word in split_words(text)]
        shingle_sets.append(
            {
                tuple(words[start : start + 5])
                for start in range(max(len(words) - 4, bool(words)))
            }
        )
    group_ids = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (
            shingle_sets[a]
            and group_ids[a] != group_ids[b]
            and 100 * len(shingle_sets[a] & shingle_sets[b])
            >= 75 * len(shingle_sets[a] | shingle_sets[b])
        ):
            min_id, max_id = sorted((group_ids[a], group_ids[b]))
            group_ids = [
                min_id if group_id == max_id else group_id for group_id in group_ids
            ]
    return [
        (doc_id, len(shingle_sets[doc_id]), group_id, group_id == doc_id)
        for doc_id, group_id in enumerate(group_ids)
    ]


@pytest.fixture(scope="module")
def tangled_texts():
    rng = random.Random(0)
    variants = [split_words(generate_text("family", 90))]
    for index in range(120):
        variant = list(rng.choice(variants))
        for _ in range(rng.choice([1, 2, 3, 4])):
            variant[rng.randrange(90)] = f"edit{index}"
        variants.append(variant)
    texts = [" ".join(words) for words in variants]
    texts += [numbered_words("chain", 8 * step, 8 * step + 64) for step in range(40)]
    texts += [
        f"{generate_text('boilerplate', 60)} {generate_text(index, 4 + index % 30)}"
        for index in range(80)
    ]
    texts += [
        numbered_words("on", 0, 79),
        numbered_words("on", 0, 104),
        numbered_words("below", 0, 78),
        numbered_words("below", 0, 104),
    ]
    texts += [
        *EDGE_CASE_TEXTS * 2,
        "Two  Words",
        "two\twords",
        "É",
        "é",
        *["the same text over and over"] * 150,
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("block_shingles", "looks"), [(BLOCK_SHINGLES, 1), (1_500, 2)])
def test_groups_match_brute_force_at_any_block_size(
    spark, monkeypatch, tangled_texts, block_shingles, looks
):
    open_buckets_spy = Mock(wraps=near_dedup._in_open_buckets)
    monkeypatch.setattr(near_dedup, "_in_open_buckets", open_buckets_spy)
    groups = group_near_duplicates(
        documents(spark, enumerate(tangled_texts)), block_shingles=block_shingles
    )
    assert collect_sorted_rows(groups) == reference_duplicate_groups(tangled_texts)
    assert open_buckets_spy.call_count >= looks


@pytest.mark.parametrize("union", [4, 40, 4_000])
def test_signatures_estimate_jaccard_and_lsh_bands_match_pairs_at_threshold(union):
    texts = [
        numbered_words(pair_id, 0, num_shingles + 4)
        for pair_id in range(200)
        for num_shingles in (union, union * 3 // 4)
    ]
    shingle_sets = SimilarityConfig().shingle_sets(TextBlock(pa.array(texts)))
    signatures = compute_superminhash(shingle_sets)
    bands = SimilarityConfig().bands(shingle_sets)
    estimates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.75, abs=0.01)
    assert (
        estimates.var() < (0.8 if union == 40 else 1.3) * 0.75 * 0.25 / SIGNATURE_LENGTH
    )
    assert (bands[::2] == bands[1::2]).any(axis=1).all()


def test_lsh_bands_match_very_short_pairs_at_threshold():
    for start in range(0, 20_000, 250):
        texts = [
            numbered_words(pair_id, 0, num_words)
            for pair_id in range(start, start + 250)
            for num_words in (8, 7)
        ]
        bands = SimilarityConfig().bands(
            SimilarityConfig().shingle_sets(TextBlock(pa.array(texts)))
        )
        assert (bands[::2] == bands[1::2]).any(axis=1).all()


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    long_text = generate_text("long", 150_000)
    other_text = generate_text("other", 50)
    expected = [
        (None, "no ID"),
        (1, long_text),
        (2, generate_text("long", 75_000)),
        (3, other_text),
        (4, "own text"),
        (8, None),
        (8, None),
    ]
    duplicates = [
        (None, "no ID"),
        (None, other_text),
        (3, other_text),
        (4, other_text.upper()),
        (5, f"{long_text} and a little more"),
    ]
    docs = with_extra_columns(
        documents(spark, expected + duplicates), "key", "row", "kept", "count"
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert collect_sorted_rows(deduplicated, "doc_id", "text") == expected


def test_duplicate_rows_get_identical_results_and_null_ids_rank_last(spark):
    groups = group_near_duplicates(
        documents(
            spark, [(None, "a"), (2, "a"), (2, "a"), (2, "b"), (1, "b"), (None, None)]
        )
    )
    assert collect_sorted_rows(groups) == [
        (None, 0, None, True),
        (None, 1, 2, False),
        (1, 1, 1, True),
        (2, 1, 1, False),
        (2, 1, 2, True),
        (2, 1, 2, True),
    ]


def test_empty_table_returns_no_rows(spark):
    assert collect_sorted_rows(drop_near_duplicates(documents(spark, []))) == []
