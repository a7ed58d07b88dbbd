"""Tests for the pipeline stages on injected test documents, edge cases and empty input."""

import pytest
from pyspark.sql.functions import col

import corpus_pipeline
from tests.llm.support import (
    extra_columns_preserved,
    collect_sorted_dicts,
    with_extra_columns,
)
from tests.support import table
from tillroll.llm.corpus import Corpus
from tillroll.llm.groups import materialize_and_clean_shuffle

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def clean_words(spark, sample_shop) -> list[list[str]]:
    """Return the words of non-toxic documents, reversed to avoid duplicating corpus text."""
    corpus = Corpus(spark, sample_shop)
    clean_docs = corpus.documents.join(
        corpus.labels.filter("quality = 1 AND toxic = 0"), "doc_id"
    )
    rows = collect_sorted_dicts(
        clean_docs.filter("lang = 'en' AND n_chars > 2000").dropDuplicates(["text"])
    )
    return [row["text"].split()[::-1] for row in rows[:5]]


def test_each_stage_handles_its_injected_cases(spark, sample_shop, clean_words):
    toxic_base, original, first, second, shared = (
        " ".join(words) for words in clean_words
    )
    passage = " ".join(clean_words[4][:60])
    # The insults are synthetic test data.
    injected_rows = [
        (-1, f"{toxic_base} worthless pathetic idiot, disgusting stupid loser"),
        (-2, "12345 !!!"),
        (-3, None),
        (-4, ""),
        (-5, f"{original} the"),
        (-6, original),
        (-7, original),
        (-7, original),
        (-8, f"{second} {passage} the end."),
        (-9, f"{passage} {first}"),
        (None, shared[-600:]),
    ]
    injected_docs = table(
        spark, SCHEMA, [(*row, None, "planted", None) for row in injected_rows]
    )
    docs = with_extra_columns(
        Corpus(spark, sample_shop).documents.union(injected_docs), "score", "removed"
    )
    columns, rows_by_stage = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize_and_clean_shuffle(stage(spark, docs, sample_shop))
        assert docs.columns == columns
        rows_by_stage.append(collect_sorted_dicts(docs.filter("source = 'planted'")))
    assert [[row["doc_id"] for row in rows] for rows in rows_by_stage] == [
        [-9, -8, -7, -7, -6, -5, -4, -3, -2, None],
        [-9, -8, -7, -7, -6, -5, None],
        [-9, -8, -7, None],
        [-9, -8, -7, None],
    ]
    assert [row["text"] for row in rows_by_stage[-1][:2]] == [
        f"{passage} {first}",
        f"{second} the end.",
    ]
    assert all(row["n_chars"] == len(row["text"]) for row in rows_by_stage[-1])
    assert extra_columns_preserved(rows_by_stage[-1][0], "score", "removed")
    chunks = corpus_pipeline.STAGES[-1][1](spark, docs, sample_shop)
    assert chunks.filter(col("piece") == 0).count() == docs.count() > 700


def test_empty_corpus_produces_no_chunks(spark, tmp_path):
    table(spark, SCHEMA, []).write.parquet(str(tmp_path / "documents.parquet"))
    table(spark, "doc_id long, toxic int", []).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    chunks = corpus_pipeline.run(spark, str(tmp_path))
    assert chunks.isEmpty() and {"doc_id", "sequence_id", "offset"} < set(
        chunks.columns
    )
