"""Tests that tree-reduced BPE produces the same token IDs as tiktoken and that decoding restores the input."""

import itertools
import random

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from lakemart.llm.bpe import (
    SPLIT_PATTERN,
    BpeTokenizer,
    decode_tokens,
    encode_texts,
    read_ranks,
)
from lakemart.llm.queries import bpe_round_trip
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    read_sample_rows,
    sha256,
    with_extra_columns,
    make_documents_df_with_ids,
)
from tests.support import create_dataframe, collect_sorted_rows


def make_tiktoken_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def ranks():
    return read_ranks()


@pytest.fixture(scope="module")
def codec(ranks):
    return BpeTokenizer(ranks)


@pytest.fixture(scope="module")
def expected_ids(ranks):
    return make_tiktoken_encoder(ranks)


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(
    st.text(
        st.characters(max_codepoint=0x7FF) | st.sampled_from(" \n\t's=-ab0漢😀 　"),
        max_size=200,
    )
)
def test_encoding_matches_tiktoken_for_arbitrary_text(codec, expected_ids, text):
    ids = codec.encode(text).tolist()
    assert ids == expected_ids(text) and codec.decode(ids) == text.encode()


@pytest.mark.parametrize("unit", ["a", "ab", "=", " ", "\n", "0", "漢", "the"])
def test_cascading_boundary_merges_match_tiktoken(codec, expected_ids, unit):
    for count in (*range(1, 70), 4097, 10_001):
        assert codec.encode(unit * count).tolist() == expected_ids(unit * count)


@pytest.mark.parametrize("seed", range(20))
def test_encoding_matches_tiktoken_for_random_merge_ranks(seed):
    rng = random.Random(seed)
    multibyte_tokens = [
        bytes(token)
        for size in range(2, 6)
        for token in itertools.product(b"ab", repeat=size)
    ]
    tokens = [bytes([value]) for value in range(256)] + rng.sample(multibyte_tokens, 30)
    ranks = {token: rank for rank, token in enumerate(tokens)}
    codec = BpeTokenizer(ranks)
    expected_ids = make_tiktoken_encoder(ranks)
    for size in range(1, 120):
        text = "".join(rng.choices("ab", k=size))
        assert codec.encode(text).tolist() == expected_ids(text)


def test_edge_case_rows_round_trip(spark, ranks, expected_ids):
    rows = [
        (doc_id, text)
        for text in [*EDGE_CASE_TEXTS, "<|endoftext|>", "long text " * 300_000]
        for doc_id in (None, 1, 1)
    ]
    docs = with_extra_columns(
        make_documents_df_with_ids(spark, rows), "token_ids", "decoded"
    )
    result = decode_tokens(encode_texts(docs, ranks), ranks).toArrow().to_pylist()
    assert len(result) == len(rows)
    for row in result:
        text = row["text"] or ""
        assert (row["token_ids"], row["decoded"]) == (expected_ids(text), text.encode())
    assert (
        decode_tokens(
            encode_texts(make_documents_df(spark, []), ranks), ranks
        ).collect()
        == []
    )


def test_unknown_ids_decode_to_null(spark, ranks):
    tokens_df = create_dataframe(
        spark,
        "doc_id int, token_ids array<int>",
        [(0, None), (1, [99_999]), (2, [None]), (3, [64])],
    )
    assert collect_sorted_rows(
        decode_tokens(tokens_df, ranks), "doc_id", "decoded"
    ) == [(0, b""), (1, None), (2, None), (3, b"a")]


def test_rejects_vocabulary_missing_single_byte_tokens():
    with pytest.raises(ValueError, match="every single byte"):
        BpeTokenizer({b"a": 0})


def test_query_digests_match_tiktoken_ids(spark, data_dir, expected_ids):
    source_dir, expected = data_dir / "sf0.01", []
    for row in read_sample_rows(source_dir, "documents"):
        ids = expected_ids(row["text"])
        expected.append(
            (
                row["doc_id"],
                len(ids),
                sha256(" ".join(map(str, ids))),
                sha256(row["text"]),
            )
        )
    assert collect_sorted_rows(bpe_round_trip(spark, str(source_dir))) == sorted(
        expected
    )
