"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    extra_columns_preserved,
    create_docs_df,
    generate_random_words,
    collect_sorted_dicts,
    shingles,
    with_extra_columns,
)
from tests.support import LARGE_DATA_SETTINGS, assert_matches_sql, collect_sorted_rows
from tillroll.crosscheck import load_crosscheck_sql
from tillroll.llm import jaccard
from tillroll.llm.jaccard import drop_near_duplicates, jaccard_join
from tillroll.llm.signatures import prefix_signatures
from tillroll.session import session_settings

COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")


def brute_force_jaccard_join(texts: list[str | None], percent: int) -> list[tuple]:
    shingle_sets = [shingles(text) for text in texts]
    neighbors = [
        [
            j
            for j, b in enumerate(shingle_sets)
            if j != i and a and 100 * len(a & b) >= percent * len(a | b)
        ]
        for i, a in enumerate(shingle_sets)
    ]
    component_ids = {}
    for root in range(len(shingle_sets)):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbors[node]
    return [
        (i, len(shingle_sets[i]), component_ids[i], len(neighbors[i]))
        for i in range(len(shingle_sets))
    ]


def apply_random_edits(words: list[str], n_edits: int, rng: random.Random) -> list[str]:
    words = list(words)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"e{rng.randrange(3)}"
    return words


def generate_near_duplicate_corpus() -> list[str | None]:
    """Generate near-duplicate groups of varying similarity, a long chain, short texts and edge cases."""
    rng = random.Random(3)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE", "a b c", "A  B\nc", "a b"]
    for seed, length in enumerate([6, 9, 14, 40, 130, 130, 600, 5000]):
        base = generate_random_words(seed, length)
        for _ in range(40 if length < 500 else 4):
            words = apply_random_edits(base, rng.randrange(1 + length // 30), rng)
            texts.append(" ".join(words[rng.choice([0, 0, 1, length // 5]) :]))
    chain = generate_random_words(50, 500)
    texts += [" ".join(chain[start : start + 104]) for start in range(0, 390, 13)]
    texts += [
        " ".join(generate_random_words(seed, 60, vocabulary=2)) for seed in range(40)
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "percent, options, spark_settings",
    [
        (75, {}, {}),
        (60, {"class_limits": (2, 9), "block_shingles": 900}, LARGE_DATA_SETTINGS),
    ],
    ids=["as_small", "as_large"],
)
def test_components_and_link_counts_match_brute_force(
    spark, percent, options, spark_settings
):
    texts = generate_near_duplicate_corpus()
    with session_settings(spark, spark_settings):
        joined = jaccard_join(
            create_docs_df(spark, texts).repartition(3), percent, **options
        )
        assert collect_sorted_rows(joined.select(*COLUMNS)) == brute_force_jaccard_join(
            texts, percent
        )


def test_sample_corpus_matches_reference_sql(spark, sample_shop):
    actual = jaccard.jaccard_join_query(spark, sample_shop)
    assert_matches_sql(
        actual, load_crosscheck_sql("near_duplicate_groups"), sample_shop
    )


@settings(max_examples=1500, deadline=None, database=None)
@given(st.integers(1, 300), st.integers(30, 100), st.integers(0, 2**32))
def test_similar_sets_always_share_a_signature(n_common, percent, seed):
    rng = random.Random(seed)
    n_different = n_common * 100 // percent - n_common
    frequencies = rng.sample([2, 5, 30], rng.randint(1, 3))
    tokens = [
        (rng.choice(frequencies), rng.getrandbits(63))
        for _ in range(n_common + n_different)
    ]
    split = rng.randint(0, n_different)
    signatures = []
    for doc_tokens in (
        tokens[: n_common + split],
        tokens[:n_common] + tokens[n_common + split :],
    ):
        n_unshared = rng.randint(0, len(doc_tokens) - n_common)
        counts, values = map(
            np.array, zip(*sorted(doc_tokens[: len(doc_tokens) - n_unshared]))
        )
        signatures.append(
            set(prefix_signatures(values, counts, len(doc_tokens), percent, (2, 9)))
        )
    assert signatures[0] & signatures[1]


def test_frequent_tokens_are_indexed_only_in_a_linear_number_of_combinations():
    tokens = np.sort(np.random.default_rng(0).integers(0, 2**62, 20_000))
    assert (
        prefix_signatures(tokens, np.full(20_000, 2), 20_000, 75)
        == tokens[:5001].tolist()
    )
    frequent_signatures = prefix_signatures(tokens, np.full(20_000, 10**6), 20_000, 75)
    assert (
        not set(frequent_signatures) & set(tokens.tolist())
        and len(frequent_signatures) < 5 * 20_000
    )


def test_highly_similar_group_skips_pairwise_verification(spark, monkeypatch):
    def fail_if_called(*_):
        raise AssertionError("a block pair was verified")

    monkeypatch.setattr(jaccard, "_verify", fail_if_called)
    base = generate_random_words(1, 200)
    texts = [
        " ".join([*base[: n % 200], f"own{n}", *base[n % 200 + 1 :]])
        for n in range(1500)
    ]
    joined = jaccard_join(create_docs_df(spark, texts))
    assert collect_sorted_rows(joined.select("component_id", "n_links").distinct()) == [
        (0, 1499)
    ]


def test_threshold_is_inclusive_and_null_and_duplicate_ids_are_joined(spark):
    rows = [
        (7, "a b c d e f g h"),
        (5, "a b c d e f g"),
        (5, "a b c d e f g"),
        (5, "a b c d e"),
        (None, "a b c d e f g h"),
        (None, "alone"),
        (9, None),
        (8, ""),
    ]
    joined = jaccard_join(with_extra_columns(documents(spark, rows), "digest", "size"))
    assert collect_sorted_rows(joined.select(*COLUMNS)) == collect_sorted_rows(
        [(7, 4, 5, 3), (5, 3, 5, 3), (5, 3, 5, 3), (5, 1, 5, 0)]
        + [(None, 4, 5, 3), (None, 1, None, 0), (9, 0, 9, 0), (8, 0, 8, 0)]
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = " ".join(generate_random_words(1, 80))
    rows = [
        (4, text),
        (2, text + " more"),
        (2, text + " more"),
        (None, text),
        (None, "alone"),
    ]
    docs = with_extra_columns(
        documents(spark, [*rows, (5, None), (6, "")]), "digest", "repeated"
    )
    deduped = drop_near_duplicates(docs)
    actual = collect_sorted_dicts(deduped)
    assert [row["doc_id"] for row in actual] == [2, 5, 6, None] and actual[3][
        "text"
    ] == "alone"
    assert deduped.columns == docs.columns and extra_columns_preserved(
        actual[0], "digest", "repeated"
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_dicts(drop_near_duplicates(create_docs_df(spark, []))) == []
