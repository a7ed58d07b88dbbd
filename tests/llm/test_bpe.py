"""Tests that BPE encoding matches tiktoken and that decoding restores the original text."""

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    extra_columns_preserved,
    create_docs_df,
    collect_sorted_dicts,
    with_extra_columns,
)
from tests.support import get_physical_plan, table
from tillroll.llm import bpe
from tillroll.llm.bpe import Vocabulary, decode, encode
from tillroll.llm.corpus import get_tokenizer_path

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(
    scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def vocabulary(request) -> Vocabulary:
    return Vocabulary.from_file(get_tokenizer_path(request.param))


@pytest.fixture(scope="module")
def merges(vocabulary):
    return bpe._MergeTable(vocabulary.ranks)


@pytest.fixture(scope="module")
def library(vocabulary) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


def test_merges_apply_by_rank_then_left_to_right(spark):
    tiny_vocabulary = Vocabulary(
        BYTE_RANKS | {b"bc": 256, b"ab": 257, b"aa": 258, b"aaaa": 259}
    )
    rows = collect_sorted_dicts(
        encode(create_docs_df(spark, ["abc", "aaa", "aaaaaaa", "aab"]), tiny_vocabulary)
    )
    assert [row["token_ids"] for row in rows] == [
        [97, 256],
        [258, 97],
        [259, 258, 97],
        [97, 257],
    ]


@settings(max_examples=150, deadline=None, database=None)
@given(st.lists(st.text() | st.text("ab =-\n\t\x1c\x85's0é日"), min_size=1, max_size=6))
def test_token_ids_match_tiktoken_for_arbitrary_text(
    vocabulary, merges, library, texts
):
    actual = bpe._encode_texts(pa.array(texts, pa.string()), vocabulary.pattern, merges)
    assert actual.to_pylist() == [library.encode_ordinary(text) for text in texts]


def test_edge_case_and_long_texts_round_trip(spark, vocabulary, library):
    texts = [*EDGE_CASE_TEXTS, "Ein längerer Satz, 2024.\n" * 20_000, "ab" * 5000]
    rows = [*enumerate(texts), (3, "one"), (None, "no id")]
    docs = with_extra_columns(documents(spark, rows), "token_ids")
    actual = collect_sorted_dicts(decode(encode(docs, vocabulary), vocabulary))
    assert len(actual) == len(rows)
    for row in actual:
        assert row["token_ids"] == library.encode_ordinary(row["text"] or "")
        assert row["decoded"] == (
            row["text"] or ""
        ).encode() and extra_columns_preserved(row)


def test_decode_returns_null_for_unknown_ids_and_handles_empty_input(spark):
    id_arrays = [[104, 105], [104, 999], [-1], [None], [], None, [195]]
    ids_df = table(spark, "doc_id long, token_ids array<int>", enumerate(id_arrays))
    actual = [
        row["decoded"]
        for row in collect_sorted_dicts(decode(ids_df, Vocabulary(BYTE_RANKS)))
    ]
    assert actual == [b"hi", None, None, None, b"", b"", b"\xc3"]
    assert (
        collect_sorted_dicts(
            decode(
                encode(create_docs_df(spark, []), Vocabulary(BYTE_RANKS)),
                Vocabulary(BYTE_RANKS),
            )
        )
        == []
    )


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary({b"a": 0})


def test_round_trip_query_encodes_once_without_shuffle(spark, sample_shop):
    plan = get_physical_plan(bpe.bpe_round_trip_query(spark, sample_shop))
    assert (
        plan.count("make_valid_utf8") + plan.count("makeValid") == 1
        and "Exchange" not in plan
    )
