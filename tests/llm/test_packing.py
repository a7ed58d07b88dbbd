"""Tests that chunks match the tokenizer's IDs and are all packed into sequences without gaps."""

import random
from bisect import bisect_left, insort
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    extra_columns_preserved,
    create_docs_df,
    collect_sorted_dicts,
    with_extra_columns,
)
from tests.support import table
from tillroll.llm.corpus import get_tokenizer_path
from tillroll.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    pack_chunks,
    build_packing_plan,
    place_by_sum_of_squares,
    sequence_packing_query,
)


def assert_gapless(chunks: list[dict], capacity: int) -> None:
    sequence_lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
        assert chunk["offset"] == sequence_lengths[chunk["sequence_id"]]
        sequence_lengths[chunk["sequence_id"]] += chunk["length"]
    assert max(sequence_lengths.values()) <= capacity


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_chunks_match_tokenizer_ids_split_at_max_length(spark, name):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        "a" + " a" * 62,
        "It's 4.5%, no?\n" * 3000,
    ]
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    expected = []
    for doc_id, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected += [
            (doc_id, start // 64, start, ids[start : start + 64])
            for start in range(0, len(ids), 64)
        ]
    docs = with_extra_columns(create_docs_df(spark, texts), "piece", "length")
    chunks = collect_sorted_dicts(
        tokenize_and_chunk(docs.coalesce(1), get_tokenizer_path(name), 64)
    )
    ids = [np.frombuffer(chunk["token_bytes"], "<u4").tolist() for chunk in chunks]
    assert [
        (c["doc_id"], c["piece"], c["start"], token_ids)
        for c, token_ids in zip(chunks, ids)
    ] == expected
    assert [chunk["length"] for chunk in chunks] == list(map(len, ids))


def test_word_variants_sharing_a_stem_match_tokenizer_ids(spark):
    rng = random.Random(1)
    path = get_tokenizer_path("word_bpe_49k.json")
    alphabet = "aaJsSéÉİΣ日1'.,!  \u030c\u0958\u00a0\x1c"
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(30))) for _ in range(5000)]
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    chunks = collect_sorted_dicts(
        tokenize_and_chunk(create_docs_df(spark, texts).coalesce(1), path)
    )
    actual = [np.frombuffer(chunk["token_bytes"], "<u4").tolist() for chunk in chunks]
    assert actual == [[*encoding.ids, 0] for encoding in expected]


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.integers(1, 12), max_size=60))
def test_each_placement_minimizes_sum_of_squares(lengths):
    def compute_placement_cost(gaps: dict, bin_id: int, length: int) -> int:
        updated_gaps = {**gaps, bin_id: gaps.get(bin_id, 12) - length}
        return sum(
            count**2 for gap, count in Counter(updated_gaps.values()).items() if gap
        )

    gaps = {}
    for index, (chosen_bin, offset) in enumerate(
        zip(*place_by_sum_of_squares(lengths, 12))
    ):
        length = lengths[index]
        candidate_bins = [
            index,
            *(bin_id for bin_id, gap in gaps.items() if gap >= length),
        ]
        min_cost = min(
            compute_placement_cost(gaps, bin_id, length) for bin_id in candidate_bins
        )
        assert (
            chosen_bin in candidate_bins
            and compute_placement_cost(gaps, chosen_bin, length) == min_cost
        )
        assert offset == 12 - gaps.get(chosen_bin, 12)
        gaps[chosen_bin] = 12 - offset - length


def test_prefers_common_gap_size_over_best_fit():
    bins, _ = place_by_sum_of_squares([14, 12, 12, 12, 5], 20)
    assert bins[-1] in (1, 2, 3)


def test_batched_packing_keeps_all_rows_and_is_close_to_global_best_fit(spark):
    rng = random.Random(1)
    rows = [(rng.choice([None, 7, n]), rng.randint(1, 70)) for n in range(3000)]
    rows += [(7, 30)] * 1500 + [(-1, None), (-1, 0), (-1, 101)]
    chunks = with_extra_columns(
        table(spark, "doc_id long, length long", rows), "offset", "lot", "number"
    )
    actual = collect_sorted_dicts(pack_chunks(chunks, 100, lot_size=1000))
    assert [(row["sequence_id"], row["offset"]) for row in actual[:3]] == [
        (None, None)
    ] * 3
    assert len(actual) == len(rows) and extra_columns_preserved(
        actual[5], "lot", "number"
    )
    assert_gapless(actual[3:], 100)
    gaps = []
    for length in sorted((row["length"] for row in actual[3:]), reverse=True):
        index = bisect_left(gaps, length)
        insort(gaps, (gaps.pop(index) if index < len(gaps) else 100) - length)
    assert len({row["sequence_id"] for row in actual[3:]}) <= 1.005 * len(gaps)


def test_sequences_concatenate_documents_in_offset_order(spark):
    docs = documents(spark, [(1, "a b c"), (2, "d"), (None, None), (3, "e f g h i j")])
    chunks = tokenize_and_chunk(docs, get_tokenizer_path("word_bpe_49k.json"), 7)
    tokens_by_doc = {
        chunk["doc_id"]: chunk["token_bytes"] for chunk in collect_sorted_dicts(chunks)
    }
    actual = collect_sorted_dicts(
        assemble_sequences(pack_chunks(chunks, 7)), "sequence_id"
    )
    assert sorted(
        (row["doc_ids"], row["offsets"], row["token_bytes"]) for row in actual
    ) == [
        (
            [1, 2, None],
            [0, 4, 6],
            tokens_by_doc[1] + tokens_by_doc[2] + tokens_by_doc[None],
        ),
        ([3], [0], tokens_by_doc[3]),
    ]


def test_sample_corpus_packs_within_one_sequence_of_lower_bound(spark, sample_shop):
    chunks = collect_sorted_dicts(sequence_packing_query(spark, sample_shop))
    assert_gapless(chunks, 2048)
    lower_bound = -(-sum(chunk["length"] for chunk in chunks) // 2048)
    assert len({chunk["sequence_id"] for chunk in chunks}) <= lower_bound + 1


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_dicts(build_packing_plan(create_docs_df(spark, []))) == []
