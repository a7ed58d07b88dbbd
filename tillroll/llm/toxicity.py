"""Toxicity classification based on compression distance.

One Zstandard dictionary is trained on toxic text and one on ordinary text. A window's *margin* is
the number of bytes saved by compressing it with the toxic dictionary instead of the ordinary one.
A document's features count the windows that reach each margin threshold in its worst span. These
counts are calibrated on labelled documents held out from dictionary training.

Each window is a single word. Insults make up only a few percent of words, so in a longer window
compression noise from the other words would mask them. Compression also matches substrings, so
unseen inflections and compounds of an insult get a margin too.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    broadcast,
    col,
    concat,
    count_if,
    desc,
    explode,
    explode_outer,
    length,
    lit,
    log,
    pmod,
    struct,
    substring,
    when,
    xxhash64,
)

from tillroll.llm.batches import (
    WordCache,
    batch_udf,
    to_list_array,
    sizes_to_offsets,
    broadcast_with_worker_cache,
)
from tillroll.llm.columns import sanitize_text, with_struct_fields
from tillroll.llm.corpus import Corpus, in_fold
from tillroll.llm.groups import materialize_and_clean_shuffle
from tillroll.llm.words import split_letters
from tillroll.storage.scratch import release

_MARGINS = (2, 3, 4, 5, 6)
_WINDOWS_PER_SPAN = 256
_COMPRESSION_LEVEL = 9
# A multi-byte separator makes a whole-word match much cheaper to encode than a substring match.
_SEPARATOR = b" | "
# Zstandard stores incompressible blocks raw, which would hide a short window's margin.
_PADDING = bytes(32)

_NUM_FOLDS = 3
_STEM_BYTES = (3, 4, 5, 6, 7, 8)
_MAX_ENTRY_LENGTH = 64
_MIN_ODDS_RATIO = 20
_MIN_G_STATISTIC = 10.0
_RIDGE_PENALTY = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """The content of both dictionaries, and a logistic weight per margin followed by the bias."""

    toxic: bytes
    ordinary: bytes
    weights: np.ndarray


def _build_margin_cache(toxic: bytes, ordinary: bytes) -> WordCache:
    def make_compressor(content: bytes) -> Callable[[bytes], bytes]:
        dictionary = zstandard.ZstdCompressionDict(
            content, zstandard.DICT_TYPE_RAWCONTENT
        )
        return zstandard.ZstdCompressor(_COMPRESSION_LEVEL, dictionary).compress

    compress_toxic = make_compressor(toxic)
    compress_ordinary = make_compressor(ordinary)

    def compute_margins(words: pa.Array) -> pa.Array:
        windows = (
            _SEPARATOR + word + _SEPARATOR + _PADDING for word in words.to_numpy(False)
        )
        bytes_saved = [
            len(compress_ordinary(window)) - len(compress_toxic(window))
            for window in windows
        ]
        return pa.array(bytes_saved, pa.int32())

    return WordCache(compute_margins)


def _extract_features(texts: pa.Array, margin_cache: WordCache) -> np.ndarray:
    """Return a feature matrix with one row per text and one column per margin threshold.

    Each value is ``log1p`` of the maximum number of windows in any span that reach the threshold.
    """
    words = split_letters(texts)
    vocabulary, word_indices = words.distinct()
    window_margins = margin_cache.look_up(vocabulary).to_numpy()[word_indices]
    max_counts = np.zeros((len(_MARGINS), len(texts)), np.int64)
    for row, margin in zip(max_counts, _MARGINS):
        hits = np.flatnonzero(window_margins >= margin)
        text_indices = np.searchsorted(words.bounds, hits, "right") - 1
        span_ends = np.minimum(hits + _WINDOWS_PER_SPAN, words.bounds[text_indices + 1])
        np.maximum.at(
            row, text_indices, np.searchsorted(hits, span_ends) - np.arange(len(hits))
        )
    return np.log1p(max_counts.T)


def _predict_probability(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(((features * weights[:-1]).sum(axis=1) + weights[-1]) / 2)) / 2


def _fit_logistic_regression(features: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Fit a ridge logistic regression by Newton's method, adding an empty text as non-toxic."""
    features = np.vstack([features, np.zeros(len(_MARGINS))])
    toxic = np.append(toxic, 0)
    design = np.column_stack([features, np.ones(len(features))])
    ridge = np.diag([_RIDGE_PENALTY] * len(_MARGINS) + [_RIDGE_PENALTY / 30])
    weights = np.zeros(design.shape[1])
    for _ in range(30):
        probability = _predict_probability(features, weights)
        hessian = design.T * (probability * (1 - probability)) @ design + ridge
        weights += np.linalg.solve(
            hessian, design.T @ (toxic - probability) - ridge @ weights
        )
    return weights


def _distinct_words(texts: pa.Array) -> pa.Array:
    words = split_letters(texts)
    vocabulary, word_indices = words.distinct()
    indices_by_text = [
        np.unique(indices) for indices in np.split(word_indices, words.bounds[1:-1])
    ]
    flat_words = vocabulary.take(np.concatenate(indices_by_text))
    return to_list_array(
        sizes_to_offsets([len(indices) for indices in indices_by_text]), flat_words
    )


def _is_toxic_indicator(toxic: Column, ordinary: Column, base_rate: float) -> Column:
    """Check that counts favour toxic text both strongly (odds ratio) and significantly (G-test)."""
    total = toxic + ordinary
    terms = (
        when(count > 0, count * log(count / (total * share))).otherwise(0)
        for count, share in ((toxic, base_rate), (ordinary, 1 - base_rate))
    )
    meets_odds_ratio = toxic * (1 - base_rate) >= _MIN_ODDS_RATIO * base_rate * ordinary
    return meets_odds_ratio & (sum(terms) >= _MIN_G_STATISTIC)


def _build_dictionary_content(words: list[bytes], dictionary_bytes: int) -> bytes:
    """Build raw dictionary content with the first words at the end, where matches cost least."""
    return (
        _SEPARATOR * 8
        + _SEPARATOR.join(reversed(words))[-dictionary_bytes:]
        + _SEPARATOR * 8
    )


def _train_dictionaries(
    examples: DataFrame, dictionary_bytes: int
) -> tuple[list[bytes], bytes]:
    """Train the toxic dictionaries (one per held-out fold, then one on all) and the ordinary one.

    Toxic documents consist mostly of ordinary words, so the toxic dictionaries only include words
    that indicate toxicity, either as a whole word or by a prefix.
    """
    model_ids = range(_NUM_FOLDS + 1)
    count_exprs = {
        f"{name}{held_out}": count_if(
            (col("toxic") == label) & (col("fold") != held_out)
        )
        for name, label in (("toxic", 1), ("ordinary", 0))
        for held_out in model_ids
    }
    words = explode_outer(batch_udf(_distinct_words, "array<binary>")("text"))
    word_counts = materialize_and_clean_shuffle(
        examples.select("toxic", "fold", words.alias("word"))
        .filter(length("word") <= _MAX_ENTRY_LENGTH)
        .groupBy("word")
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    )
    toxic_col = f"toxic{_NUM_FOLDS}"
    ordinary_col = f"ordinary{_NUM_FOLDS}"
    totals = word_counts.agg(F.sum(toxic_col), F.sum(ordinary_col)).first()
    n_toxic, n_ordinary = (1 + (total or 0) for total in totals)
    base_rate = n_toxic / (n_toxic + n_ordinary)

    padded_word = concat("word", lit(b" "))
    stems = array_distinct(
        array(padded_word, *(substring(padded_word, 1, n) for n in _STEM_BYTES))
    )
    word_stems = word_counts.withColumn("stem", explode(stems))
    flags = (
        _is_toxic_indicator(F.sum(f"toxic{n}"), F.sum(f"ordinary{n}"), base_rate)
        for n in model_ids
    )
    stem_masks = word_stems.groupBy("stem").agg(
        sum(
            flag.cast("int") * (1 << model_id) for model_id, flag in enumerate(flags)
        ).alias("models")
    )
    toxic_words = (
        word_stems.filter(col(toxic_col) > 0)
        .join(stem_masks.filter(col("models") > 0), "stem")
        .groupBy("word", toxic_col)
        .agg(bit_or("models").alias("models"))
    )

    def collect_top_words(df: DataFrame, count_col: str, *columns: str) -> list[dict]:
        ranked = df.filter(col(count_col) > 0).orderBy(desc(count_col), "word")
        return (
            ranked.limit(dictionary_bytes // 8)
            .select("word", *columns)
            .toArrow()
            .to_pylist()
        )

    toxic = collect_top_words(toxic_words, toxic_col, "models")
    ordinary = collect_top_words(word_counts, ordinary_col)
    release(word_counts)
    vocabs = (
        [row["word"] for row in toxic if row["models"] >> model_id & 1]
        for model_id in model_ids
    )
    ordinary_words = [row["word"] for row in ordinary]
    return [
        _build_dictionary_content(vocab, dictionary_bytes) for vocab in vocabs
    ], _build_dictionary_content(ordinary_words, dictionary_bytes)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    dictionary_bytes: int = 320_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Train on the full texts of at most ``max_examples`` labelled ids, sampled by hash.

    Null ids and null labels are ignored. Texts are deduplicated, and a text or id with conflicting
    labels is treated as toxic. Without toxic examples, the model classifies nothing as toxic.
    """
    label = (col(label_col).cast("int") != 0).cast("int")
    texts = docs.select(col(id_col).alias("id"), sanitize_text(text_col).alias("text"))
    sampled_labels = (
        labels.select(col(id_col).alias("id"), label.alias("toxic"))
        .dropna()
        .groupBy("id")
        .agg(F.max("toxic").alias("toxic"))
        .join(texts.select("id").distinct(), "id", "left_semi")
        .orderBy(xxhash64("id"), "id")
        .limit(max_examples)
    )
    examples = materialize_and_clean_shuffle(
        texts.join(broadcast(sampled_labels), "id")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
        .withColumn("fold", pmod(xxhash64("text"), lit(_NUM_FOLDS)))
    )
    (*fold_dictionaries, toxic), ordinary = _train_dictionaries(
        examples, dictionary_bytes
    )

    cache_getters = [
        broadcast_with_worker_cache(
            docs.sparkSession, _build_margin_cache, content, ordinary
        )
        for content in fold_dictionaries
    ]

    def extract_out_of_fold_features(texts: pa.Array, folds: pa.Array) -> pa.Array:
        batch_features = np.zeros((len(texts), len(_MARGINS)))
        for fold, get_cache in enumerate(cache_getters):
            fold_mask = folds.to_numpy() == fold
            batch_features[fold_mask] = _extract_features(
                texts.filter(fold_mask), get_cache()
            )
        return to_list_array(
            np.arange(len(texts) + 1) * len(_MARGINS), batch_features.ravel()
        )

    features = batch_udf(extract_out_of_fold_features, "array<double>")(
        "text", "fold"
    ).alias("evidence")
    featurized = examples.select(features, "toxic", xxhash64("text").alias("order"))
    calibration_data = featurized.orderBy("order").limit(max_examples).toArrow()
    release(examples)
    feature_matrix = np.array(calibration_data["evidence"].to_pylist()).reshape(
        -1, len(_MARGINS)
    )
    return ToxicityModel(
        toxic,
        ordinary,
        _fit_logistic_regression(feature_matrix, calibration_data["toxic"].to_numpy()),
    )


def _toxicity_score(spark: SparkSession, model: ToxicityModel, text: Column) -> Column:
    get_cache = broadcast_with_worker_cache(
        spark, _build_margin_cache, model.toxic, model.ordinary
    )
    weights = model.weights

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            _predict_probability(_extract_features(texts, get_cache()), weights)
        )

    return batch_udf(score_batch, "double", 4 << 20)(text)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add ``score`` (toxicity probability) and ``predicted`` (1 if ``score >= 0.5``, else 0).

    Every window is evaluated, so a toxic passage is detected regardless of document length. A null
    or empty text scores the same as one with no flagged windows. Rows are scored independently,
    without a shuffle.
    """
    score = _toxicity_score(docs.sparkSession, model, sanitize_text(text_col))
    predicted = (score >= 0.5).cast("int")
    return with_struct_fields(
        docs, struct(score.alias("score"), predicted.alias("predicted"))
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that `score_toxicity` scores below ``threshold``, unchanged."""
    return docs.filter(
        _toxicity_score(docs.sparkSession, model, sanitize_text(text_col)) < threshold
    )


def toxicity_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity with a model trained without the 20% ``held_out`` fold."""
    corpus = Corpus(spark, data_dir)
    held_out = in_fold(0, 5)
    docs = corpus.documents.select("doc_id", held_out.alias("held_out"), "text")
    model = train_toxicity_model(docs, corpus.labels.filter(~held_out))
    return score_toxicity(docs, model).drop("text")
