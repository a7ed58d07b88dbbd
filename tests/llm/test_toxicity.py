"""Tests for toxicity classification on synthetic insults and held-out sample documents."""

import random
from collections import Counter

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    extra_columns_preserved,
    create_docs_df,
    collect_sorted_dicts,
    with_extra_columns,
)
from tests.support import table
from tillroll.llm.corpus import Corpus
from tillroll.llm.toxicity import (
    drop_toxic,
    score_toxicity,
    toxicity_query,
    train_toxicity_model,
)

# Nonsense words used as placeholders for real insults.
INSULTS = ["grobblewick", "snarfhead", "plonkwurzel"]


def generate_chat_text(seed: int, count: int, insults: int = 0) -> str:
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(["ta", "mi", "ko", "ru", "ne"], k=3)) for _ in range(count)
    ]
    for _ in range(insults):
        words.insert(rng.randrange(count), rng.choice(INSULTS))
    return " ".join(words)


def labels(spark, rows):
    return table(spark, "doc_id long, toxic int", rows)


@pytest.fixture(scope="module")
def model(spark):
    doc_rows = [
        (n, generate_chat_text(n, 100, insults=(2 + n % 3) * (n % 5 == 0)))
        for n in range(400)
    ]
    label_rows = [(n, int(n % 5 == 0)) for n in range(400)]
    docs = documents(
        spark,
        [*doc_rows, doc_rows[0], (400, None), (None, generate_chat_text(1, 9, 5))],
    )
    edge_case_labels = [(0, 0), (1, None), (None, 1), (400, 0), (999, 1)]
    return train_toxicity_model(
        with_extra_columns(docs, "toxic", "id"),
        labels(spark, label_rows + edge_case_labels),
    )


def test_each_dictionary_contains_words_from_its_class(model):
    assert set(model.toxic.decode().split()) == {*INSULTS, "|"}
    assert b" tamiko " in model.ordinary and b"snarf" not in model.ordinary


def test_detects_insults_when_inflected_or_at_end_of_long_text(spark, model):
    expected_by_text = {
        generate_chat_text(900, 100): 0,
        generate_chat_text(901, 100, insults=3): 1,
        generate_chat_text(902, 200_000): 0,
        f"{generate_chat_text(902, 200_000)} {generate_chat_text(903, 100, insults=3)}": 1,
        f"{generate_chat_text(904, 50)} SNARFHEADS! Grobblewicked, superplonkwurzel.": 1,
    }
    rows = collect_sorted_dicts(
        score_toxicity(create_docs_df(spark, expected_by_text), model)
    )
    assert [row["predicted"] for row in rows] == list(expected_by_text.values())


def test_edge_case_scores_are_valid_and_independent_of_partitioning(spark, model):
    toxic_text = " ".join(INSULTS)
    docs = with_extra_columns(
        documents(spark, [*enumerate(EDGE_CASE_TEXTS), *[(None, toxic_text)] * 2]),
        "score",
    )
    actual = collect_sorted_dicts(score_toxicity(docs.coalesce(1), model))
    assert [row["predicted"] for row in actual] == [0] * len(EDGE_CASE_TEXTS) + [1, 1]
    assert all(0 < row["score"] <= 1 and extra_columns_preserved(row) for row in actual)
    assert actual == collect_sorted_dicts(score_toxicity(docs.repartition(5), model))
    non_toxic_rows = collect_sorted_dicts(drop_toxic(docs, model))
    assert [
        row["text"] for row in non_toxic_rows
    ] == EDGE_CASE_TEXTS and extra_columns_preserved(non_toxic_rows[0], "score")
    assert collect_sorted_dicts(score_toxicity(create_docs_df(spark, []), model)) == []


@pytest.mark.parametrize(
    "marks", [[], [(0, 0), (1, 0)]], ids=["no_labels", "no_toxic_labels"]
)
def test_keeps_all_rows_without_toxic_training_examples(spark, marks):
    docs = create_docs_df(
        spark,
        [
            generate_chat_text(1, 50),
            generate_chat_text(2, 50),
            generate_chat_text(3, 50, insults=5),
            None,
        ],
    )
    assert (
        drop_toxic(docs, train_toxicity_model(docs, labels(spark, marks))).count() == 4
    )


def test_held_out_f1_score_meets_threshold(spark, large_shop):
    scored = toxicity_query(spark, large_shop).filter("held_out")
    rows = collect_sorted_dicts(scored.join(Corpus(spark, large_shop).labels, "doc_id"))
    confusion = Counter((row["toxic"], row["predicted"]) for row in rows)
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        >= 0.9
    )
