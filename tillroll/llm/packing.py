"""Pack documents into fixed-length training sequences, splitting only those that are too long.

Chunks are bin-packed with the sum-of-squares algorithm (Csirik et al., "On the Sum-of-Squares
Algorithm for Bin Packing", 2006). Token ids are stored as ``token_bytes``: little-endian unsigned
32-bit integers, which a data loader can map directly into an array.
"""

import os
from collections import defaultdict
from pathlib import Path
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode_outer,
    sort_array,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, CharDelimiterSplit, Sequence

from tillroll.llm.batches import (
    WordCache,
    batch_udf,
    to_list_array,
    sizes_to_offsets,
    pack_binary_array,
    broadcast_with_worker_cache,
)
from tillroll.llm.columns import get_temp_column_name, sanitize_text, with_struct_fields
from tillroll.llm.corpus import Corpus, get_tokenizer_path
from tillroll.llm.groups import materialize_and_clean_shuffle
from tillroll.llm.words import split_words
from tillroll.operators.skew import repartition_for_compute

SEQUENCE_LENGTH = 2048

_ID_BYTES = 4
_WORDS_PER_CALL = 2000
# Letters followed by ASCII punctuation. The last letter must not decompose under normalisation,
# since the resulting combining mark would be grouped with the punctuation.
_PLAIN_WORD = r"^\pL*[A-Za-zÀ-ÖØ-öø-ÿα-ωа-я][[:punct:]]*$"
# Letters that can skip normalisation and splitting, which take a third of tokenization time.
_NORMALIZED_STEM = "^[a-zß-öø-ÿα-ωа-я]+$"
_NO_FIT = np.iinfo(np.int64).max


def _split_stems_and_suffixes(words: pa.Array) -> pa.Array:
    """Split each word into a stem and a suffix, interleaved in one array.

    A plain word yields its ASCII-lowercased letters and its trailing punctuation. Any other word
    yields an empty stem and the unchanged word.
    """
    words = words.view(pa.string())
    is_plain = pc.match_substring_regex(words, _PLAIN_WORD)
    stem_bytes = pc.if_else(
        is_plain, pc.binary_length(pc.ascii_rtrim(words, punctuation)), 0
    )
    offsets = np.repeat(sizes_to_offsets(pc.binary_length(words).to_numpy()), 2)[:-1]
    offsets[1::2] += stem_bytes.to_numpy()
    normalised = pc.if_else(is_plain, pc.ascii_lower(words), words)
    return pack_binary_array(offsets, np.frombuffer(normalised.buffers()[2], np.uint8))


class _CachingTokenizer:
    """A tokenizer that encodes each distinct word once, regardless of case or trailing punctuation.

    Caching requires a tokenizer that ignores case and whitespace between words. Other tokenizers
    fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        # Each Spark task has only one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._bare = Tokenizer(self._tokenizer.model)
        byte_level = ByteLevel(add_prefix_space=False, use_regex=False)
        self._bare.pre_tokenizer = Sequence([CharDelimiterSplit(" "), byte_level])
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None) or ()
        vocab = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocab.values()) + 1, bool)
        self._ends_word[list(vocab.values())] = [
            token.endswith(suffix) for token in vocab
        ]
        self._cache = WordCache(self._encode_parts)
        probe = pa.array([f" One of THE\twords,\n\nand  2 cafés{punctuation} "])
        self._by_word = self._encode_by_word(probe).equals(self._encode_each(probe))

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        encoded = (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts.to_pylist()
        )
        return pa.array(
            [np.array(ids, "<u4").tobytes() for ids in encoded], pa.binary()
        )

    def _encode_stems(self, stems: pa.Array) -> pa.Array:
        """Encode all stems in one call and split the result on end-of-word tokens.

        Falls back to one call per stem if the number of those tokens differs from the stem count.
        """
        joined = pc.binary_join(
            to_list_array(np.array([0, len(stems)]), stems), " "
        ).to_pylist()
        ids = np.array(self._bare.encode_batch_fast(joined)[0].ids, "<u4")
        ends = np.flatnonzero(self._ends_word[ids]) + 1
        if len(ends) != len(stems):
            return self._encode_each(stems)
        return pack_binary_array(np.append(0, ends), ids)

    def _encode_parts(self, parts: pa.Array) -> pa.Array:
        parts = parts.view(pa.string())
        is_stem = pc.match_substring_regex(parts, _NORMALIZED_STEM).to_numpy(False)
        is_stem = is_stem & self._ends_word.any()
        stems = parts.filter(is_stem)
        batches = (
            stems[i : i + _WORDS_PER_CALL]
            for i in range(0, len(stems), _WORDS_PER_CALL)
        )
        encoded = [
            self._encode_each(parts.filter(~is_stem)),
            *map(self._encode_stems, batches),
        ]
        return pa.concat_arrays(encoded).take(
            np.argsort(np.argsort(is_stem, kind="stable"))
        )

    def _encode_by_word(self, texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        distinct_words, word_indices = words.distinct()
        parts = _split_stems_and_suffixes(distinct_words).dictionary_encode()
        part_tokens = self._cache.look_up(parts.dictionary).take(parts.indices)
        word_tokens = pc.binary_join(
            to_list_array(np.arange(0, len(parts) + 1, 2), part_tokens), b""
        )
        return pc.binary_join(
            to_list_array(words.bounds, word_tokens.take(word_indices)), b""
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids as bytes."""
        return (
            self._encode_by_word(texts) if self._by_word else self._encode_each(texts)
        )


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    max_length: int = SEQUENCE_LENGTH,
    eos_token_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``eos_token_id``, and split it every ``max_length`` tokens.

    Returns one row per chunk: ``doc_id, piece, start, length, token_bytes``, where ``piece`` is the
    chunk index and ``start`` its token offset in the document. A null or empty text yields one
    chunk holding only the EOS token. Every row is treated as a document, even if its id is null or
    duplicated. The tokenizer file only needs to be readable on the driver.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    get_tokenizer = broadcast_with_worker_cache(
        docs.sparkSession, _CachingTokenizer, tokenizer_json
    )
    eos_bytes = eos_token_id.to_bytes(_ID_BYTES, "little")
    step = max_length * _ID_BYTES

    def encode_chunks(texts: pa.Array) -> pa.Array:
        encoded = (ids + eos_bytes for ids in get_tokenizer().encode(texts).to_pylist())
        chunks = [
            [ids[i : i + step] for i in range(0, len(ids), step)] for ids in encoded
        ]
        return pa.array(chunks, pa.list_(pa.binary()))

    chunks = posexplode_outer(
        batch_udf(encode_chunks, "array<binary>", 4 << 20)(sanitize_text(text_col))
    )
    return docs.select(
        col(id_col).alias("doc_id"), chunks.alias("piece", "token_bytes")
    ).select(
        "doc_id",
        "piece",
        (col("piece").cast("long") * max_length).alias("start"),
        (F.length("token_bytes") / _ID_BYTES).cast("long").alias("length"),
        "token_bytes",
    )


def place_by_sum_of_squares(
    lengths: list[int], capacity: int, prefer_open_bins: bool = False
) -> tuple[list[int], list[int]]:
    """Return each chunk's bin and offset in it. A bin's id is the index of its first chunk.

    With ``n[g]`` open bins that have a gap of ``g``, each chunk is placed to minimise the sum of
    all ``n[g]²``; ties go to the tightest fit. This can open a new bin that later chunks never
    fill. With ``prefer_open_bins``, a new bin is opened only when the chunk fits in no other.
    """
    gap_counts = np.zeros(capacity + 1, np.int64)
    bins_by_gap = defaultdict(list)
    bins = []
    offsets = []
    for index, length in enumerate(lengths):
        gap = capacity
        if length < capacity:
            old_gap_counts = gap_counts[length:capacity]
            new_gap_counts = gap_counts[: capacity - length]
            cost_delta = np.where(
                old_gap_counts > 0, 2 * (new_gap_counts - old_gap_counts) + 2, _NO_FIT
            )
            cost_delta[0] -= 1
            best = int(cost_delta.argmin())
            if old_gap_counts[best] and (
                prefer_open_bins or cost_delta[best] <= 2 * gap_counts[gap - length] + 1
            ):
                gap = length + best
        if gap == capacity:
            bin_id = index
        else:
            bin_id = bins_by_gap[gap].pop()
            gap_counts[gap] -= 1
        if gap > length:
            bins_by_gap[gap - length].append(bin_id)
            gap_counts[gap - length] += 1
        bins.append(bin_id)
        offsets.append(capacity - gap)
    return bins, offsets


def pack_chunks(
    chunks: DataFrame, capacity: int = SEQUENCE_LENGTH, lot_size: int = 25_000
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and ``offset``, filling sequences contiguously from 0.

    Chunks are hash-partitioned into groups of about ``lot_size``. Each group is packed
    independently, longest chunk first, with and without ``prefer_open_bins``, and the result with
    fewer sequences is used.

    Duplicate rows are packed too. Ties between chunks of equal length are broken arbitrarily, but
    are fixed once the chunks are materialized, so task retries are deterministic. A ``length`` that
    is null, below 1 or above ``capacity`` gets a null ``sequence_id`` and ``offset``.
    """
    row_id_col = get_temp_column_name(chunks)
    materialized = materialize_and_clean_shuffle(
        chunks.withColumn(row_id_col, monotonically_increasing_id())
    )
    num_groups = -(-materialized.count() // lot_size) or 1

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("number", "ascending")])
        row_ids = group["number"]
        lengths = group["length"].to_pylist()
        packings = (
            place_by_sum_of_squares(lengths, capacity, prefer_open)
            for prefer_open in (False, True)
        )
        bins, offsets = min(packings, key=lambda packing: len(set(packing[0])))
        return pa.table(
            {"number": row_ids, "sequence_id": row_ids.take(bins), "offset": offsets}
        )

    valid_chunks = materialized.filter(col("length").between(1, capacity)).select(
        pmod(xxhash64(row_id_col), lit(num_groups)).alias("lot"),
        col(row_id_col).alias("number"),
        "length",
    )
    packed = (
        repartition_for_compute(valid_chunks, "lot")
        .groupBy("lot")
        .applyInArrow(pack_group, "number long, sequence_id long, offset long")
    )
    assignment_col = get_temp_column_name(materialized)
    assignments = packed.select(
        col("number").alias(row_id_col),
        struct("sequence_id", "offset").alias(assignment_col),
    )
    return with_struct_fields(
        materialized.join(assignments, row_id_col, "left"), col(assignment_col)
    ).drop(row_id_col, assignment_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate each sequence's ``token_bytes``, listing its ``doc_ids`` and ``offsets``."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "token_bytes")))
    sequences = (
        packed.dropna(subset="sequence_id")
        .groupBy("sequence_id")
        .agg(sorted_chunks.alias("all"))
    )
    token_bytes = aggregate(
        "all.token_bytes", lit(b""), lambda acc, chunk: concat(acc, chunk)
    )
    return sequences.select(
        "sequence_id",
        token_bytes.alias("token_bytes"),
        col("all.doc_id").alias("doc_ids"),
        col("all.offset").alias("offsets"),
    )


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each chunk's sequence assignment, with its token ids replaced by their CRC-32."""
    chunks = tokenize_and_chunk(
        docs, get_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    )
    return pack_chunks(
        chunks.withColumn("ids_crc32", crc32("token_bytes")).drop("token_bytes")
    )


def sequence_packing_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plan for packing all documents into sequences of 2,048 tokens."""
    return build_packing_plan(Corpus(spark, data_dir).documents)
