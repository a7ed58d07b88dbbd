"""Quality filtering: clean each document line by line, and reject it if too little remains.

All rules are row-level column expressions, so they need no shuffle or Python UDF.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    coalesce,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    try_divide,
    when,
)

from tillroll.functions.evaluation import evaluate_once
from tillroll.llm.columns import bind, sanitize_text, with_struct_fields
from tillroll.llm.corpus import Corpus

# Phrases found in legal notices, consent banners and placeholder text.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "spdx-license-identifier",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)

# Link and button labels that appear as standalone lines in crawled text.
NAVIGATION_LABELS = (
    "back to top",
    "home",
    "log in",
    "menu",
    "next",
    "previous",
    "read more",
    "search",
    "share",
    "sign in",
    "sign up",
    "skip to content",
)

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = r"[#*$%&|<>]"
_SENTENCE_MARK = r"[.!?:;…。！？؟।]"
_MARK_RUN = r"[#*$%&<>=_~^!?]{2,}"
_MENU_SEPARATOR = r" [|>›•·] "
_WORDS_PER_MENU_ITEM = 4
_REPEAT_WINDOW = 3


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level and document-level quality rules.

    A line violates the *navigation* rule if it is a standalone label or a delimited list of short
    items; the *boilerplate* rule if it contains a boilerplate phrase and has at most
    ``max_notice_words`` words; and the *punctuation* rule if it has no sentence punctuation, or
    more than ``max_mark_runs`` symbol runs such as ``###`` or ``!!`` per word.
    """

    navigation_labels: tuple[str, ...] = NAVIGATION_LABELS
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    max_notice_words: int = 30
    max_mark_runs: float = 0.3
    max_lost_share: float = 0.3
    min_words: int = 50
    max_repeat_percent: int = 50


def _count_matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern))


def _phrases_to_regex(phrases: tuple[str, ...]) -> str:
    return f"(?iu:{'|'.join(map(re.escape, phrases)) or '(?!)'})"


def _first_violated_rule(line: Column, rules: QualityRules) -> Column:
    """Return the name of the first rule the line violates, or null. Blank lines always pass."""

    def classify_line(counts: Column) -> Column:
        n_words = counts["words"]
        n_separators = counts["separators"]
        is_menu = (n_separators > 1) & (
            n_words - n_separators <= _WORDS_PER_MENU_ITEM * (n_separators + 1)
        )
        is_label = line.rlike(
            rf"(?U)\A\W*+{_phrases_to_regex(rules.navigation_labels)}\W*+\z"
        )
        is_boilerplate = (n_words <= rules.max_notice_words) & line.rlike(
            _phrases_to_regex(rules.boilerplate_phrases)
        )
        is_noisy = _count_matches(line, _MARK_RUN) > rules.max_mark_runs * n_words
        return (
            when(n_words == 0, lit(None))
            .when(is_menu | is_label, "navigation")
            .when(is_boilerplate, "boilerplate")
            .when(~line.rlike(_SENTENCE_MARK) | is_noisy, "punctuation")
        )

    n_words = _count_matches(line, _WORD)
    n_separators = _count_matches(line, _MENU_SEPARATOR)
    return bind(
        struct(n_words.alias("words"), n_separators.alias("separators")), classify_line
    )


def _clean_lines(text: Column, rules: QualityRules) -> Column:
    def annotate_line(line: Column, line_number: Column) -> Column:
        rule = _first_violated_rule(line, rules)
        return struct(line_number.alias("line"), rule.alias("rule"), line.alias("text"))

    def remove_failed_lines(lines: Column) -> Column:
        passed = F.filter(lines, lambda line: line["rule"].isNull())
        failed = F.filter(lines, lambda line: line["rule"].isNotNull())
        removed_ratio = try_divide(
            *(length(array_join(subset["text"], "")) for subset in (failed, lines))
        )
        return struct(
            array_join(passed["text"], "\n").alias("clean_text"),
            transform(failed, lambda line: line.dropFields("text")).alias(
                "removed_lines"
            ),
            coalesce(removed_ratio, lit(0.0)).alias("lost_share"),
        )

    return bind(transform(split(text, "\n"), annotate_line), remove_failed_lines)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams, sorting to make duplicates adjacent."""

    def build_indexed_ngram(_: Column, start: Column) -> Column:
        ngram_words = (words[start + offset] for offset in range(_REPEAT_WINDOW))
        return concat_ws(" ", *ngram_words, start.cast("string"))

    def find_duplicates(indexed_ngrams: Column) -> Column:
        def filter_adjacent_matches(ngrams: Column) -> Column:
            return F.filter(
                indexed_ngrams,
                lambda _, i: (ngrams[i] == get(ngrams, i - 1))
                | (ngrams[i] == get(ngrams, i + 1)),
            )

        ngrams = transform(
            indexed_ngrams, lambda ngram: substring_index(ngram, " ", _REPEAT_WINDOW)
        )
        return bind(ngrams, filter_adjacent_matches)

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(_REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    start_words = F.slice(words, 1, greatest(size(words) - _REPEAT_WINDOW + 1, lit(0)))
    duplicates = bind(
        sort_array(transform(start_words, build_indexed_ngram)), find_duplicates
    )
    starts = transform(
        duplicates, lambda ngram: substring_index(ngram, " ", -1).cast("int")
    )
    return bind(sort_array(starts), count_covered_words)


def _quality_metrics(text: Column) -> Column:
    def compute_metrics(words: Column) -> Column:
        lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD))
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": _count_matches(text, _SYMBOL),
            "n_dup_lines": bind(
                lines, lambda arr: size(arr) - size(array_distinct(arr))
            ),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return bind(regexp_extract_all(text, lit(_WORD), 0), compute_metrics)


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules(), text_col: str = "text"
) -> DataFrame:
    """Remove lines that violate a rule, and flag whether each document passes the quality filter.

    Adds ``clean_text``, ``removed_lines`` (zero-based line number and violated rule) and
    ``lost_share`` (fraction of characters removed, excluding newlines). Metrics computed on the
    original text are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines
    that duplicate an earlier line) and ``n_repeat_words`` (words covered by duplicate trigrams).
    ``base_failed`` flags texts that are too short or too repetitive; the others are ``kept`` unless
    ``lost_share`` exceeds ``max_lost_share``.

    A null text is treated as empty, so all its metrics are zero and it fails. Each row, including
    duplicates, is evaluated independently and without truncation.
    """
    text = sanitize_text(text_col)

    def evaluate_document(analysis: Column) -> Column:
        counts = analysis["counts"]
        cleaned = analysis["cleaned"]
        is_repetitive = (
            100 * counts["n_repeat_words"]
            > rules.max_repeat_percent * counts["n_words"]
        )
        failed = (counts["n_words"] < rules.min_words) | is_repetitive
        metric_names = (
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        )
        return struct(
            *(counts[name].alias(name) for name in metric_names),
            failed.alias("base_failed"),
            (~failed & (cleaned["lost_share"] <= rules.max_lost_share)).alias("kept"),
            *(
                cleaned[name].alias(name)
                for name in ("lost_share", "removed_lines", "clean_text")
            ),
        )

    analysis = struct(
        _quality_metrics(text).alias("counts"),
        _clean_lines(text, rules).alias("cleaned"),
    )
    return with_struct_fields(docs, evaluate_once(bind(analysis, evaluate_document)))


def quality_rules_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality metrics, filter result and cleaned text for each document."""
    docs = Corpus(spark, data_dir).documents.select("doc_id", "text")
    return apply_quality_rules(docs).drop("text")
