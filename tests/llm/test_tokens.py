import os
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from beatledger.llm import tokens
from beatledger.llm.token_store import TokenStore
from beatledger.llm.tokens import Encoder
from beatledger.llm.wavelet import WaveletMatrix
from beatledger.session import session_settings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    NO_COALESCE_CONF,
    documents,
    reference_token_ids,
    generate_text,
    unpack_token_ids,
    with_extra_columns,
)
from tests.samples import collect_sorted_rows

FRAGMENTS = [
    *"  \n\t\r\x00\x1c\x7f\x85\xa0\u1680\u2003\u205f\u3000as1.'éà漢😀",
    "'re",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def vocabulary(request):
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    # Shrink the encoder cache to force frequent overflows and hash collisions.
    with open(
        tokenizer_path, encoding="utf-8"
    ) as tokenizer_file, pytest.MonkeyPatch.context() as patch:
        patch.setattr(tokens, "_SLOT_BITS", 5)
        patch.setattr(tokens, "_KEPT_IDS", 500)
        yield tokenizer_path, Encoder(tokenizer_file.read())


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join)
        | st.text(),
        max_size=6,
    )
)
def test_encoder_matches_reference_tokenizer(vocabulary, texts):
    tokenizer_path, encoder = vocabulary
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == [
        reference_token_ids(text, tokenizer_path) for text in texts
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 6) | st.integers(0, 70_000), min_size=1, max_size=300),
    st.integers(-5, 300),
)
def test_wavelet_matrix_queries_match_uncompressed_sequence(ids, start):
    matrix = WaveletMatrix(WaveletMatrix.build(np.array(ids, np.uint32)).arrays)
    assert (
        matrix.decode().tolist() == matrix.access(np.arange(len(ids))).tolist() == ids
    )
    for token in (ids[0], ids[-1], 3, 99_999):
        positions = [i for i, token_id in enumerate(ids) if token_id == token]
        assert matrix.locate(token).tolist() == positions
        assert matrix.count(token, start, start + 70) == sum(
            start <= i < start + 70 for i in positions
        )


def test_bit_plane_size_is_close_to_entropy():
    ids = np.random.default_rng(0).zipf(1.3, 2**17) % 50_000
    probabilities = np.unique(ids, return_counts=True)[1] / len(ids)
    matrix = WaveletMatrix.build(ids)
    assert 8 * matrix.arrays["words"].nbytes / len(ids) < 0.2 - probabilities @ np.log2(
        probabilities
    )
    assert np.array_equal(matrix.locate(1), np.flatnonzero(ids == 1))


def test_store_round_trips_counts_and_locates_tokens_across_shards(spark, tmp_path):
    rows = [
        (None, "no ID"),
        *enumerate(EDGE_CASE_TEXTS, -9),
        (3, "twice"),
        (3, "twice"),
        (4, generate_text("long", 160_000)),
    ]
    rows += [(i**3, generate_text(i, 30)) for i in range(2, 80)]
    store = TokenStore(spark, str(tmp_path / "a store é%20"))
    store.write(
        with_extra_columns(documents(spark, rows[::-1]), "tie", "start", "ids"),
        shard_tokens=1_000,
    )
    (tmp_path / "a store é%20" / "shard-left-by-a-lost-task.npz").write_text(
        "made up for the test"
    )

    expected = [[*reference_token_ids(text), 0] for _, text in rows]
    starts = list(accumulate(map(len, expected), initial=0))
    corpus = list(chain(*expected))
    actual = [
        (*metadata, unpack_token_ids(ids))
        for *metadata, ids in collect_sorted_rows(
            store.documents(), "start", "doc_id", "n_tokens", "ids"
        )
    ]
    assert actual == [
        (start, doc_id, len(ids), ids)
        for start, (doc_id, _), ids in zip(starts, rows, expected)
    ]

    offset, [period_id] = len(corpus) - 6_000, reference_token_ids(".")
    assert (
        collect_sorted_rows(store.tokens(offset, 10**12))
        == list(enumerate(corpus))[offset:]
    )
    assert collect_sorted_rows(store.counts([0, period_id, 50_000], 5, offset)) == [
        (t, corpus[5:offset].count(t)) for t in (0, period_id, 50_000)
    ]
    assert collect_sorted_rows(store.occurrences(0)) == [
        (start + size - 1, doc_id, size - 1) for start, doc_id, size, _ in actual
    ]


def test_skewed_duplicates_are_written_by_multiple_tasks(spark, tmp_path):
    store = TokenStore(spark, str(tmp_path / "store"))
    with session_settings(spark, NO_COALESCE_CONF):
        store.write(documents(spark, [(1, None), *[(None, None)] * 4_000]))
    assert collect_sorted_rows(store.documents(), "start", "doc_id") == [
        *enumerate([None] * 4_000),
        (4_000, 1),
    ]
    assert len(list((tmp_path / "store").glob("*.npz"))) > 2


def test_empty_input_creates_empty_store_and_overwrite_raises(spark, tmp_path):
    store = TokenStore(spark, str(tmp_path / "store"))
    store.write(documents(spark, []))
    assert (
        collect_sorted_rows(store.documents())
        == collect_sorted_rows(store.counts([0]))
        == []
    )
    with pytest.raises(FileExistsError):
        store.write(documents(spark, []))
