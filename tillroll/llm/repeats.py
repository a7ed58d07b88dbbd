"""Substring deduplication: hash units of text and keep only the first occurrence of each.

Units are lines or paragraphs. To catch passages pasted into the middle of a line, every n-gram of
``passage_words`` words is also a unit. Shuffling all those n-grams would move many times the corpus
size. However, duplicate passages share an *anchor*: the shorter n-gram within them that has the
minimum hash (Schleimer et al., "Winnowing", 2003). Anchors are therefore compared first, and only
the passages around shared anchors become units, with no false negatives.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_set,
    count,
    inline_outer,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from tillroll.llm.batches import (
    batch_udf,
    to_list_array,
    sizes_to_offsets,
    concat_ranges,
    to_struct_array,
)
from tillroll.llm.columns import get_temp_column_name, sanitize_text
from tillroll.llm.corpus import Corpus
from tillroll.llm.groups import materialize_and_clean_shuffle, with_group_totals
from tillroll.llm.words import TokenizedTexts, ngram_hashes, split_words
from tillroll.storage.scratch import release

_MIN_LINE_BREAKS = {"line": 1, "paragraph": 2}
_ANCHORS_SCHEMA = "array<struct<hash: long, word: int>>"
_UNITS_SCHEMA = (
    "array<struct<high: long, low: int, first: int, size: int, brief: boolean>>"
)
_REMOVAL_SCHEMA = "struct<text: string, removed: array<struct<start: int, end: int>>>"


@dataclass(frozen=True)
class DedupConfig:
    """Settings for deduplicating non-blank lines or paragraphs, and passages at any position.

    Short, infrequent lines such as "Yes." repeat by chance, so a line's duplicates are kept if it
    is below all of ``min_words``, ``min_chars`` and ``min_occurrences`` (counted across the
    corpus). ``min_words=1`` disables this exemption. ``passage_words=None`` disables passage
    matching.
    """

    kind: str = "line"
    min_words: int = 5
    passage_words: int | None = 50
    min_chars: int = 20
    min_occurrences: int = 10

    def __post_init__(self):
        if self.kind not in _MIN_LINE_BREAKS:
            raise ValueError(f"a unit is a line or a paragraph, not a {self.kind}")

    @property
    def anchor_words(self) -> int:
        """Anchor length in words: long enough to be rare, short enough to keep anchors sparse."""
        return (self.passage_words + 2) // 3


def _normalise_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercased, NFD-normalised words."""
    return split_words(pc.utf8_lower(pc.utf8_normalize(texts, "NFD")))


def _ngram_fits_in_text(words: TokenizedTexts, ngram_size: int) -> np.ndarray:
    """Return whether the n-gram starting at each word ends within the same text."""
    text_ends = np.repeat(words.bounds[1:], np.diff(words.bounds))
    return np.arange(len(text_ends)) + ngram_size <= text_ends


def _rolling_reduce(
    values: np.ndarray, window_size: int, combine: np.ufunc
) -> np.ndarray:
    """Return the rolling minimum or maximum over each value and the next ``window_size - 1``."""
    values, covered = values.copy(), 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        values[:-step] = combine(values[:-step], values[step:])
        covered += step
    return values


def _find_anchors(texts: pa.Array, config: DedupConfig) -> pa.Array:
    words = _normalise_words(texts)
    hashes = ngram_hashes(words.hashes(), config.anchor_words) | np.uint64(1)
    window_size = config.passage_words - config.anchor_words + 1
    passage_fits = _ngram_fits_in_text(words, config.passage_words)[: len(hashes)]
    min_hashes = _rolling_reduce(hashes, window_size, np.minimum) * passage_fits
    anchor_indices = np.flatnonzero(
        hashes == _rolling_reduce(min_hashes[::-1], window_size, np.maximum)[::-1]
    )
    offsets = np.searchsorted(anchor_indices, words.bounds)
    local_indices = anchor_indices - np.repeat(words.bounds[:-1], np.diff(offsets))
    return to_list_array(
        offsets,
        to_struct_array(
            hash=hashes[anchor_indices].view(np.int64),
            word=local_indices.astype(np.int32),
        ),
    )


def _line_spans(words: TokenizedTexts, config: DedupConfig) -> np.ndarray:
    """Return the start and exclusive end word index of each non-blank line or paragraph."""
    after_breaks = np.searchsorted(
        words.starts, np.flatnonzero(words.data == ord("\n"))
    )
    starts, break_counts = np.unique(after_breaks, return_counts=True)
    boundaries = np.union1d(
        starts[break_counts >= _MIN_LINE_BREAKS[config.kind]], words.bounds
    )
    return np.stack([boundaries[:-1], boundaries[1:]])


def _is_short_span(
    words: TokenizedTexts, spans: np.ndarray, config: DedupConfig
) -> np.ndarray:
    """Return whether each span is below both ``min_words`` and ``min_chars``.

    Characters are counted as code points, with a single space between words.
    """
    is_short = spans[1] - spans[0] < config.min_words
    starts, ends = spans[:, is_short]
    lengths = words.ends[ends - 1] - words.starts[starts]
    byte_indices = concat_ranges(words.starts[starts], lengths)
    is_char_start = words.in_word[byte_indices] & (
        words.data[byte_indices] & 0xC0 != 0x80
    )
    char_counts = np.add.reduceat(is_char_start, sizes_to_offsets(lengths)[:-1]) + (
        ends - starts - 1
    )
    is_short[is_short] = char_counts < config.min_chars
    return is_short


def _to_batch_indices(words: TokenizedTexts, local_indices: pa.Array) -> np.ndarray:
    """Convert lists of per-text word indices to flat indices into the batch's words."""
    text_starts = np.repeat(
        words.bounds[:-1], local_indices.value_lengths().fill_null(0).to_numpy()
    )
    return text_starts + local_indices.flatten().to_numpy()


def _passage_spans(
    words: TokenizedTexts, shared_anchors: pa.Array, config: DedupConfig
) -> np.ndarray:
    """Return the passage spans around shared anchors, plus whole-text spans for exact copies."""
    is_anchor = np.zeros(len(words.starts), bool)
    is_anchor[_to_batch_indices(words, shared_anchors)] = True
    has_anchor = _rolling_reduce(
        is_anchor, config.passage_words - config.anchor_words + 1, np.maximum
    )
    starts = np.flatnonzero(
        has_anchor & _ngram_fits_in_text(words, config.passage_words)
    )
    text_spans = np.stack([words.bounds[:-1], words.bounds[1:]])
    long_text_spans = text_spans[:, np.diff(words.bounds) >= config.passage_words]
    return np.hstack(
        [np.stack([starts, starts + config.passage_words]), long_text_spans]
    )


def _extract_units(
    texts: pa.Array, shared_anchors: pa.Array, config: DedupConfig
) -> pa.Array:
    """Return each text's units as word spans with a 96-bit digest of their normalised words."""
    words = _normalise_words(texts)
    spans = _line_spans(words, config)
    is_short = _is_short_span(words, spans, config)
    if config.passage_words:
        spans = np.hstack([spans, _passage_spans(words, shared_anchors, config)])
    order = np.argsort(spans[0])
    starts, ends = spans[:, order]
    is_short = np.pad(is_short, (0, len(order) - len(is_short)))[order]
    hashes = words.hashes().data
    digests = (
        xxhash.xxh3_128_digest(hashes[a:b])
        for a, b in zip(starts.tolist(), ends.tolist())
    )
    high, low = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
    offsets = np.searchsorted(starts, words.bounds)
    local_indices = starts - np.repeat(words.bounds[:-1], np.diff(offsets))
    low, first, size = np.stack([low, local_indices, ends - starts]).astype(np.int32)
    return to_list_array(
        offsets,
        to_struct_array(high=high, low=low, first=first, size=size, brief=is_short),
    )


def _remove_byte_spans(text: bytes, starts: list[int], ends: list[int]) -> dict:
    """Remove byte spans, keeping the whitespace on whichever side has more line breaks."""
    segments = [list(segment) for segment in zip([0, *ends], [*starts, len(text)])]
    for left, right in zip(segments, segments[1:]):
        before = text[slice(*left)]
        after = text[slice(*right)]
        gap_start = left[0] + len(before.rstrip())
        gap_end = right[1] - len(after.lstrip())
        break_counts = text.count(b"\n", gap_start, left[1]), text.count(
            b"\n", right[0], gap_end
        )
        if before.strip() and (break_counts[0] < break_counts[1] or not after.strip()):
            left[1] = gap_start
        else:
            right[0] = gap_end
    boundaries = [boundary for segment in segments for boundary in segment]
    parts = [text[start:end].decode() for start, end in zip(boundaries, boundaries[1:])]
    offsets = np.cumsum([len(part) for part in parts]).tolist()
    return {
        "text": "".join(parts[::2]),
        "removed": list(zip(offsets[::2], offsets[1::2])),
    }


def _remove_word_spans(texts: pa.Array, firsts: pa.Array, sizes: pa.Array) -> pa.Array:
    """Remove the given word spans from each text, returning null for texts that have none."""
    words, results = split_words(texts), []
    span_starts = _to_batch_indices(words, firsts)
    num_positions = len(words.starts) + 1
    span_ends = span_starts + sizes.flatten().to_numpy()
    is_removed = (
        np.cumsum(
            np.bincount(span_starts, None, num_positions)
            - np.bincount(span_ends, None, num_positions)
        )
        > 0
    )
    text_bytes = texts.cast(pa.binary()).to_pylist()
    for text, text_offset, first, end in zip(
        text_bytes, words.origins, words.bounds, words.bounds[1:]
    ):
        boundaries = first + np.flatnonzero(
            np.diff(is_removed[first:end], prepend=False, append=False)
        )
        starts = words.starts[boundaries[::2]] - text_offset
        ends = words.ends[boundaries[1::2] - 1] - text_offset
        results.append(
            _remove_byte_spans(text, starts.tolist(), ends.tolist())
            if len(boundaries)
            else None
        )
    span_type = pa.struct({"start": pa.int32(), "end": pa.int32()})
    return pa.array(
        results, pa.struct({"text": pa.string(), "removed": pa.list_(span_type)})
    )


def _find_shared_anchors(texts: DataFrame, config: DedupConfig) -> DataFrame:
    """Return, per ``owner``, the start word indices of anchors that also occur elsewhere.

    An occurrence at the same position in an exact copy of the text does not count.
    """
    anchor_array = batch_udf(
        lambda column: _find_anchors(column, config), _ANCHORS_SCHEMA
    )("text")
    anchors = materialize_and_clean_shuffle(
        texts.select("owner", inline_outer(anchor_array)).dropna(subset="hash")
    )
    position_hash = xxhash64("owner.content", "word")
    anchor_stats = with_group_totals(
        anchors, ["hash"], one=F.min(position_hash), other=F.max(position_hash)
    )
    duplicates = anchor_stats.filter(col("one") != col("other"))
    shared_anchors = materialize_and_clean_shuffle(
        duplicates.groupBy("owner").agg(collect_set("word").alias("shared"))
    )
    release(anchors)
    return shared_anchors


def _materialize_units(texts: DataFrame, config: DedupConfig) -> DataFrame:
    def extract_and_materialize(df: DataFrame) -> DataFrame:
        unit_array = batch_udf(
            lambda *columns: _extract_units(*columns, config), _UNITS_SCHEMA
        )("text", "shared")
        exploded = df.select("owner", inline_outer(unit_array)).dropna(subset="high")
        position = struct("owner", "first").alias("place")
        return materialize_and_clean_shuffle(
            exploded.select("high", "low", "size", "brief", position)
        )

    if not config.passage_words:
        return extract_and_materialize(
            texts.withColumn("shared", lit(None).cast("array<int>"))
        )
    shared_anchors = _find_shared_anchors(texts, config)
    units = extract_and_materialize(texts.join(shared_anchors, "owner", "left"))
    release(shared_anchors)
    return units


def deduplicate_substrings(
    docs: DataFrame,
    config: DedupConfig = DedupConfig(),
    rank_by: Sequence[Column | str] = ("doc_id",),
    text_col: str = "text",
) -> DataFrame:
    """Remove units that already occur earlier in the same text or in an earlier-ranked text.

    Units are compared by their words, ignoring case, Unicode form and whitespace. Rows are ordered
    by ``rank_by``, ascending with nulls last, and then by a hash of their text. Rows that tie on
    both are treated as one document and get the same result. See `DedupConfig` for which short
    duplicates are kept.

    All rows are returned: ``text_col`` holds the remaining text, ``removed`` lists the removed
    spans as ``start`` and ``end`` code point offsets in the original text, and ``removed_chars`` is
    their total length. Null and empty texts are unchanged, and texts are compared untruncated.
    """
    text = sanitize_text(text_col)
    sort_keys = (part for rank in rank_by for part in (isnull(rank), coalesce(rank)))
    doc_key = struct(
        *(rank.alias(f"rank{i}") for i, rank in enumerate(sort_keys)),
        xxhash64(text).alias("content"),
    )
    units = _materialize_units(
        docs.select(doc_key.alias("owner"), text.alias("text")), config
    )
    key_col = get_temp_column_name(docs)
    keyed_docs = docs.withColumn(key_col, doc_key)
    temp_col = get_temp_column_name(keyed_docs)

    # Duplicate rows are one document, so they must not inflate the counts of its short lines.
    short_units = materialize_and_clean_shuffle(units.filter("brief").distinct())
    candidates = units.filter(~col("brief")).union(short_units)
    is_exempt = col("brief") & (col("occurrences") < config.min_occurrences)
    aggregations = {"earliest": F.min("place"), "occurrences": count("*")}

    # Within one text, a unit is a duplicate only if it does not overlap its first occurrence.
    shifted_position = col("place").withField("first", col("place.first") - col("size"))
    duplicates = materialize_and_clean_shuffle(
        with_group_totals(candidates, ["high", "low"], **aggregations)
        .filter((shifted_position >= col("earliest")) & ~is_exempt)
        .groupBy(col("place.owner").alias(key_col))
        .agg(collect_set(struct("place.first", "size")).alias(temp_col))
    )
    release(units, short_units)

    spans = col(temp_col)
    affected_text = when(spans.isNotNull(), text).otherwise("")
    removal = batch_udf(_remove_word_spans, _REMOVAL_SCHEMA)(
        affected_text, spans["first"], spans["size"]
    )
    result = col(temp_col)
    removed = coalesce(result["removed"], array())
    removed_chars = aggregate(
        removed, lit(0), lambda acc, span: acc + span.end - span.start
    )
    new_columns = {"removed": removed, "removed_chars": removed_chars.cast("long")}
    return (
        keyed_docs.join(duplicates, key_col, "left")
        .withColumn(temp_col, removal)
        .withColumns({text_col: coalesce(result["text"], text_col), **new_columns})
        .drop(key_col, temp_col)
    )


def substring_dedup_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document without its duplicate lines and passages, plus the removed spans."""
    return deduplicate_substrings(
        Corpus(spark, data_dir).documents.select("doc_id", "text")
    )
