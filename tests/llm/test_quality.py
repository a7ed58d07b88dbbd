"""Tests for quality metrics against a Python reference, and line rules on handcrafted documents."""

import random
from collections import Counter

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    WORD,
    documents,
    extra_columns_preserved,
    create_docs_df,
    generate_random_words,
    collect_sorted_dicts,
    with_extra_columns,
)
from tests.support import get_physical_plan
from tillroll.llm.corpus import Corpus
from tillroll.llm.quality import QualityRules, apply_quality_rules, quality_rules_query

GOOD_TEXT = " ".join(generate_random_words(1, 80)) + "."


def compute_expected_counts(text: str) -> dict:
    words = WORD.findall(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50 or 2 * len(repeated_positions) > len(words),
    }


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(2)
    fragments = ["a", "a\x01", "1", "😀", "#<", " ", " ", "\n", "\r\n", "\t"]
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(generate_random_words(1, 100_000, 60)),
        "a b c " * 2 + GOOD_TEXT,
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(500))) for _ in range(150)]
    for row in collect_sorted_dicts(apply_quality_rules(create_docs_df(spark, texts))):
        expected = compute_expected_counts(row["text"] or "")
        assert {name: row[name] for name in expected} == expected
        assert not (row["base_failed"] and row["kept"])


def test_each_rule_removes_matching_lines(spark):
    rule_by_line = {
        "Home | News | Contact us": "navigation",
        GOOD_TEXT: None,
        "« Read more »": "navigation",
        "": None,
        "This site uses Cookies.": "boilerplate",
        "cheap shoes best price": "punctuation",
        "WIN!! big$$$ now.": "punctuation",
        "Read more of it, if a > b.": None,
        f"The privacy policy is {GOOD_TEXT.upper()}": None,
        "これは文です。": None,
    }
    (row,) = collect_sorted_dicts(
        apply_quality_rules(create_docs_df(spark, ["\n".join(rule_by_line)]))
    )
    violations = [
        {"line": index, "rule": rule}
        for index, rule in enumerate(rule_by_line.values())
        if rule
    ]
    assert row["removed_lines"] == violations and row["kept"]
    assert row["clean_text"] == "\n".join(
        line for line, rule in rule_by_line.items() if not rule
    )


def test_lost_share_threshold_is_inclusive(spark):
    texts = ["1234 6.\nabc", "1234 6.\nabcd"]
    rows = collect_sorted_dicts(
        apply_quality_rules(create_docs_df(spark, texts), QualityRules(min_words=1))
    )
    assert [(row["lost_share"], row["kept"]) for row in rows] == [
        (0.3, True),
        (4 / 11, False),
    ]


def test_handles_null_ids_duplicate_rows_column_collisions_and_empty_input(spark):
    docs = with_extra_columns(
        documents(spark, [(1, GOOD_TEXT), (1, GOOD_TEXT), (None, None)]),
        "KEPT",
        "words",
    )
    rows = collect_sorted_dicts(apply_quality_rules(docs))
    assert [(row["kept"], row["clean_text"]) for row in rows] == [
        (True, GOOD_TEXT)
    ] * 2 + [(False, "")]
    assert "KEPT" not in rows[0] and extra_columns_preserved(rows[0], "words")
    assert collect_sorted_dicts(apply_quality_rules(create_docs_df(spark, []))) == []


def test_results_match_labels_without_python_udfs_or_shuffle(spark, sample_shop):
    result = quality_rules_query(spark, sample_shop)
    assert "Python" not in get_physical_plan(
        result
    ) and "Exchange" not in get_physical_plan(result)
    rows = collect_sorted_dicts(
        result.filter("n_words >= 50").join(Corpus(spark, sample_shop).labels, "doc_id")
    )
    assert sum(row["kept"] == row["quality"] for row in rows) >= 0.98 * len(rows)
