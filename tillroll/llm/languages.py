"""Language identification for documents that may mix several languages.

Each word's likelihood in every language is computed from its byte n-grams. A document is modelled
as a mixture in which each word comes from one language. Expectation-maximisation (EM) estimates the
mixture weights, and an additional language is accepted only if its likelihood gain exceeds a
penalty. An extra ``und`` component, uniform over n-grams, absorbs words from unknown languages.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tillroll.llm.batches import (
    batch_udf,
    to_list_array,
    sizes_to_offsets,
    concat_ranges,
    iter_slices,
    to_struct_array,
)
from tillroll.llm.columns import sanitize_text, with_struct_fields
from tillroll.llm.corpus import Corpus, in_fold
from tillroll.llm.words import TokenizedTexts, overlapping_view, split_letters

UNDETERMINED = "und"

_NGRAM_ORDERS = (2, 3, 4)
_BUCKET_BITS = 17
_BUCKETS = 1 << _BUCKET_BITS
_UNSEEN_SHARE = 0.01
_MIN_WORD_ODDS = 1e-4
_PRIOR_WORDS = 0.1
_EM_STEPS = 10
_RESULT_SCHEMA = (
    "struct<lang_pred: string, score: double,"
    " languages: array<struct<lang: string, share: double>>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """The log probability of each n-gram bucket in each language: half a megabyte per language."""

    languages: list[str]
    log_probabilities: np.ndarray


def _hash_ngrams(words: TokenizedTexts) -> list[np.ndarray]:
    """For each n-gram order, hash the n-gram starting one byte before each byte of a word."""
    windows = overlapping_view(words.data, "<u4")[words.in_word[1:-2]]
    ngrams = (windows & np.uint32((1 << 8 * order) - 1) for order in _NGRAM_ORDERS)
    return [ngram * np.uint32(0x9E3779B1) >> 32 - _BUCKET_BITS for ngram in ngrams]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(_BUCKETS, np.int64))
    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for row_slice in iter_slices(texts):
                for buckets in _hash_ngrams(split_letters(texts[row_slice])):
                    counts[language] += np.bincount(buckets, minlength=_BUCKETS)
    for language, bucket_counts in counts.items():
        bucket_ids = np.flatnonzero(bucket_counts)
        labels = pa.repeat(language, len(bucket_ids))
        yield pa.record_batch(
            {"lang": labels, "bucket": bucket_ids, "n": bucket_counts[bucket_ids]}
        )


def train_language_model(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    max_languages: int = 500,
) -> LanguageModel:
    """Train an n-gram model on the full text of every labelled row, including duplicates.

    Counts are pre-aggregated within each task. The model is broadcast, so a ``ValueError`` is
    raised if ``lang_col`` has more than ``max_languages`` distinct values.
    """
    language = col(lang_col).cast("string")
    labelled_docs = docs.filter(language != UNDETERMINED).select(
        language.alias("lang"), sanitize_text(text_col).alias("text")
    )
    if labelled_docs.select("lang").distinct().count() > max_languages:
        raise ValueError(f"{lang_col} has more than {max_languages} languages")
    partial_counts = labelled_docs.mapInArrow(
        _count_ngrams, "lang string, bucket long, n long"
    )
    totals = (
        partial_counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    )
    languages = totals["lang"].unique().sort()
    counts = np.zeros((len(languages), _BUCKETS))
    lang_idx = pc.index_in(totals["lang"], languages).to_numpy()
    counts[lang_idx, totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    probabilities = counts / counts.sum(axis=1, keepdims=True)
    smoothed = (1 - _UNSEEN_SHARE) * probabilities + _UNSEEN_SHARE / _BUCKETS
    return LanguageModel(languages.to_pylist(), np.log(smoothed).astype(np.float32))


def _compute_word_likelihoods(
    words: TokenizedTexts, log_probabilities: np.ndarray
) -> np.ndarray:
    """Return (languages, words) likelihoods relative to each word's maximum; row 0 is ``und``."""
    buckets = [hashes.astype(np.intp) for hashes in _hash_ngrams(words)]
    lengths = words.ends - words.starts
    offsets = sizes_to_offsets(lengths)[:-1]
    byte_log_probs = (sum(map(table.take, buckets)) for table in log_probabilities)
    word_log_probs = (
        np.add.reduceat(x, offsets) / len(_NGRAM_ORDERS) for x in byte_log_probs
    )
    log_likelihoods = np.stack(
        [-np.log(_BUCKETS) * lengths, *word_log_probs], dtype=np.float32
    )
    return np.exp(log_likelihoods - log_likelihoods.max(axis=0)) + _MIN_WORD_ODDS


def fit_mixtures(
    likelihoods: np.ndarray, word_counts: np.ndarray, allowed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM on a batch of documents and return their mixture weights and log likelihoods.

    ``likelihoods`` has shape (languages, words), ``word_counts`` holds each document's length, and
    ``allowed`` masks the languages each may use. A small prior limits overconfidence on short texts.
    """
    offsets = sizes_to_offsets(word_counts)[:-1]
    expected_counts = allowed.astype(np.float32)
    for _ in range(_EM_STEPS + 1):
        weights = expected_counts / expected_counts.sum(axis=0)
        joint = np.repeat(weights, word_counts, axis=1) * likelihoods
        marginal = joint.sum(axis=0)
        expected_counts = (
            np.add.reduceat(joint / marginal, offsets, axis=1) + _PRIOR_WORDS
        ) * allowed
    return weights, np.add.reduceat(np.log(marginal), offsets, dtype=np.float64)


def select_languages(
    likelihoods: np.ndarray, word_counts: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's mixture weights over all languages and over its selected languages.

    Languages are added in descending order of weight. The full mixture's likelihood is an upper
    bound for any subset, so the search stops after one language for most documents.
    """
    all_allowed = np.ones((len(likelihoods), len(word_counts)), bool)
    full_weights, upper_bound = fit_mixtures(likelihoods, word_counts, all_allowed)
    ranks = np.argsort(np.argsort(-full_weights, axis=0, kind="stable"), axis=0)
    selected_weights = (ranks == 0).astype(np.float32)
    top_likelihoods = (
        np.repeat(selected_weights, word_counts, axis=1) * likelihoods
    ).sum(axis=0)
    offsets = sizes_to_offsets(word_counts)[:-1]
    best_scores = np.add.reduceat(np.log(top_likelihoods), offsets, dtype=np.float64)
    for num_extra in range(1, len(likelihoods)):
        cost = num_extra * (penalty + np.log(word_counts) / 2)
        active = np.flatnonzero(upper_bound - cost > best_scores)
        if not len(active):
            break
        active_likelihoods = likelihoods.take(
            concat_ranges(offsets[active], word_counts[active]), axis=1
        )
        weights, log_likelihoods = fit_mixtures(
            active_likelihoods, word_counts[active], ranks[:, active] <= num_extra
        )
        scores = log_likelihoods - cost[active]
        improved = scores > best_scores[active]
        selected_weights[:, active[improved]], best_scores[active[improved]] = (
            weights[:, improved],
            scores[improved],
        )
    return full_weights, selected_weights


def _identify_batch(
    texts: pa.Array, languages: list[str], log_probs: np.ndarray, penalty: float
) -> pa.Array:
    can_score = pc.match_substring_regex(texts, r"\pL").to_numpy(False) & bool(
        languages
    )
    full_weights, selected_weights = np.zeros((2, len(texts), len(languages) + 1))
    predictions = np.zeros(len(texts), np.int64)
    if can_score.any():
        words = split_letters(texts.filter(can_score))
        weights = select_languages(
            _compute_word_likelihoods(words, log_probs), np.diff(words.bounds), penalty
        )
        full_weights[can_score], selected_weights[can_score] = (
            weights[0].T,
            weights[1].T,
        )
        predictions[can_score] = 1 + weights[0][1:].argmax(axis=0)
    labels = pa.array([UNDETERMINED, *languages])
    doc_idx, lang_idx = np.nonzero(selected_weights)
    order = np.lexsort((-selected_weights[doc_idx, lang_idx], doc_idx))
    mixture = to_struct_array(
        lang=labels.take(lang_idx[order]),
        share=selected_weights[doc_idx, lang_idx][order],
    )
    return to_struct_array(
        lang_pred=labels.take(predictions),
        score=full_weights[np.arange(len(texts)), predictions],
        languages=to_list_array(
            sizes_to_offsets(np.count_nonzero(selected_weights, axis=1)), mixture
        ),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 20.0, text_col: str = "text"
) -> DataFrame:
    """Add the ``languages`` detected in each full text, sorted by descending share of its words.

    Each additional language must improve the log likelihood by ``penalty`` plus half the log of the
    word count. ``lang_pred`` is the trained language with the largest share in the mixture over all
    languages, with ties broken alphabetically. ``score`` is that share, which is low for
    mixed-language text and near 0 for an unknown script.

    The result is ``und`` with score 0 if the text is null or has no letters, or if the model has no
    languages. Rows are scored independently, without a shuffle.
    """
    languages = model.languages
    broadcast_log_probs = docs.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )

    def identify(texts: pa.Array) -> pa.Array:
        return _identify_batch(texts, languages, broadcast_log_probs.value, penalty)

    slice_bytes = (2 << 20) // max(len(languages), 8)
    return with_struct_fields(
        docs, batch_udf(identify, _RESULT_SCHEMA, slice_bytes)(sanitize_text(text_col))
    )


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.4,
    text_col: str = "text",
) -> DataFrame:
    """Keep rows in which a known language scores at least ``min_score``, with columns unchanged.

    Null texts and texts without letters are always dropped. If the model has no languages, all
    other rows are kept.
    """
    if not model.languages:
        return docs.filter(sanitize_text(text_col).rlike(r"\p{L}"))
    wrapped = docs.select(
        struct("*").alias("row"), sanitize_text(text_col).alias("text")
    )
    scored = identify_languages(wrapped, model)
    is_confident = (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    return scored.filter(is_confident).select("row.*")


def language_id_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify every document's languages using a model trained without the ``held_out`` quarter."""
    docs = Corpus(spark, data_dir).documents.withColumn("held_out", in_fold(2, 4))
    model = train_language_model(docs.filter(~col("held_out")))
    return identify_languages(docs.select("doc_id", "held_out", "text"), model).drop(
        "text"
    )
