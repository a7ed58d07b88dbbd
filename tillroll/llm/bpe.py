"""Vectorized byte-level BPE that applies merges to many documents at once instead of word by word.

Each task collects the distinct words in several megabytes of text, concatenates their bytes, and
indexes every adjacent pair by the token it would merge into. Merges are then applied in rank
order. Each merge visits only the positions in its index entry, and indexes only the new pairs it
forms with neighbouring tokens.
"""

import base64
import hashlib
import heapq
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline

from tillroll.functions.evaluation import evaluate_once
from tillroll.llm.batches import (
    batch_udf,
    to_list_array,
    sizes_to_offsets,
    pack_binary_array,
    broadcast_with_worker_cache,
    concat_ranges,
    to_struct_array,
)
from tillroll.llm.columns import sanitize_text
from tillroll.llm.corpus import Corpus, get_tokenizer_path

# The published pre-tokenization pattern for 50,000-token byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_ENCODE_BATCH_BYTES = 12 << 20
_DECODE_BATCH_IDS = 1 << 18
_NONE = -1


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from token bytes to ranks (also the token ids), with a pre-tokenization pattern."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self):
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a file with one base64 token and rank per line. Only the driver needs access."""
        entries = (
            line.split() for line in Path(path).read_bytes().splitlines() if line
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )


class _MergeTable:
    """Lookup table from token pairs to their merged token."""

    def __init__(self, ranks: dict[bytes, int]):
        self.of_byte = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
        merges = sorted(
            (ranks[token[:split_at]] << 32 | ranks[token[split_at:]], rank)
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        )
        pairs, merged = zip(*merges, (np.iinfo(np.int64).max, _NONE))
        self._pairs = np.array(pairs, np.int64)
        self._merged = np.array(merged, np.int32)

    def of_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token for each pair, or ``_NONE`` if it has no merge."""
        pairs = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(self._pairs[indices] == pairs, self._merged[indices], _NONE)


class _TokenMerger:
    """Merges words stored as token linked lists, using an inverted index from rank to positions."""

    def __init__(self, words: list[bytes], merges: _MergeTable):
        self._merges = merges
        self._offsets = sizes_to_offsets([len(word) for word in words])
        self._token = merges.of_byte[np.frombuffer(b"".join(words), np.uint8)]
        positions = np.arange(len(self._token), dtype=np.int32)
        self._before = positions - 1
        self._after = positions + 1
        self._before[self._offsets[:-1]] = self._after[self._offsets[1:] - 1] = _NONE
        self._next_merge = np.full(len(positions), _NONE, np.int32)
        self._index: dict[int, list[np.ndarray]] = {}
        self._due: list[int] = []
        for chunk in np.array_split(positions, 8):
            self._index_pairs(chunk)

    def _index_pairs(self, positions: np.ndarray) -> None:
        """Index the pairs starting at ``positions``. Stale entries remain but are ignored."""
        self._next_merge[positions] = _NONE
        positions = positions[self._after[positions] != _NONE]
        ranks = self._merges.of_pairs(
            self._token[positions], self._token[self._after[positions]]
        )
        self._next_merge[positions] = ranks
        order = np.argsort(ranks)
        ranks, positions = ranks[order], positions[order]
        starts = np.flatnonzero(ranks != np.concatenate([[_NONE], ranks[:-1]])).tolist()
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], None]
        ):
            if rank not in self._index:
                heapq.heappush(self._due, rank)
            self._index.setdefault(rank, []).append(positions[start:end])

    def _apply(self, rank: int) -> None:
        candidates = np.concatenate(self._index.pop(rank))
        left = np.sort(candidates[self._next_merge[candidates] == rank])
        if not len(left):
            return
        overlaps = self._after[left[:-1]] == left[1:]
        if overlaps.any():
            # In a run of identical tokens, merge every other pair, starting with the first.
            indices = np.arange(len(left))
            run_start = np.maximum.accumulate(
                np.where(np.append(False, overlaps), 0, indices)
            )
            left = left[(indices - run_start) % 2 == 0]
        right = self._after[left]
        successors = self._after[right]
        self._token[left], self._after[left] = rank, successors
        self._token[right] = self._next_merge[right] = _NONE
        self._before[successors[successors != _NONE]] = left[successors != _NONE]
        predecessors = self._before[left]
        is_unmerged = (predecessors != _NONE) & (
            predecessors != np.concatenate([[_NONE], left[:-1]])
        )
        self._index_pairs(np.concatenate([predecessors[is_unmerged], left]))

    def run(self) -> pa.ListArray:
        """Apply all merges, lowest rank first, and return each word's tokens."""
        while self._due:
            self._apply(heapq.heappop(self._due))
        token_positions = np.flatnonzero(self._token != _NONE)
        return to_list_array(
            np.searchsorted(token_positions, self._offsets),
            self._token[token_positions],
        )


def _encode_texts(texts: pa.Array, pattern: str, merges: _MergeTable) -> pa.ListArray:
    split = regex.compile(pattern).findall
    word_to_id = defaultdict(count().__next__)
    word_ids = [
        np.fromiter(
            map(word_to_id.__getitem__, split(text.as_py(), concurrent=False)), np.int32
        )
        for text in texts
    ]
    tokens_by_word = _TokenMerger([word.encode() for word in word_to_id], merges).run()
    ordered_tokens = tokens_by_word.take(np.concatenate(word_ids))
    text_offsets = sizes_to_offsets([len(ids) for ids in word_ids])
    return to_list_array(
        ordered_tokens.offsets.to_numpy()[text_offsets], ordered_tokens.values
    )


def _encode_column(
    spark: SparkSession, vocabulary: Vocabulary, text_col: str
) -> Column:
    get_merge_table = broadcast_with_worker_cache(spark, _MergeTable, vocabulary.ranks)
    pattern = vocabulary.pattern

    def encode_texts(texts: pa.Array) -> pa.Array:
        return _encode_texts(texts, pattern, get_merge_table())

    return batch_udf(encode_texts, "array<int>", _ENCODE_BATCH_BYTES)(
        sanitize_text(text_col)
    )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    ids_col: str = "token_ids",
) -> DataFrame:
    """Add a column with the token ids of each full text, without a shuffle.

    Each match of the split pattern is encoded separately, and identical pairs merge left to right.
    There are no special tokens. Null or empty text produces an empty array, and a row's ids do not
    depend on any other row.
    """
    ids = _encode_column(docs.sparkSession, vocabulary, text_col)
    return docs.withColumn(ids_col, evaluate_once(ids))


def _build_decode_table(ranks: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """Return token bytes and offsets in id order. Unused ids and a trailing sentinel are empty."""
    id_to_token = {rank: token for token, rank in ranks.items()}
    tokens = [id_to_token.get(rank, b"") for rank in range(max(id_to_token) + 2)]
    return np.frombuffer(b"".join(tokens), np.uint8), sizes_to_offsets(
        [len(token) for token in tokens]
    )


def _decode_ids(
    id_arrays: pa.Array, token_bytes: np.ndarray, token_offsets: np.ndarray
) -> pa.Array:
    sentinel_id = len(token_offsets) - 2
    ids = id_arrays.flatten().fill_null(sentinel_id).to_numpy()
    ids = np.where((ids < 0) | (ids > sentinel_id), sentinel_id, ids)
    sizes = np.diff(token_offsets)[ids]
    row_offsets = sizes_to_offsets(id_arrays.value_lengths().fill_null(0).to_numpy())
    decoded = pack_binary_array(
        sizes_to_offsets(sizes)[row_offsets],
        token_bytes[concat_ranges(token_offsets[ids], sizes)],
    )
    has_invalid_id = (
        np.diff(np.searchsorted(np.flatnonzero(sizes == 0), row_offsets)) > 0
    )
    return decoded.take(pa.array(np.arange(len(id_arrays)), mask=has_invalid_id))


def decode(
    df: DataFrame,
    vocabulary: Vocabulary,
    ids_col: str = "token_ids",
    bytes_col: str = "decoded",
) -> DataFrame:
    """Add a column with each id array decoded to bytes. A full text decodes to its UTF-8 encoding.

    A null or empty array decodes to empty bytes. An array with a null or unknown id yields null.
    """
    get_decode_table = broadcast_with_worker_cache(
        df.sparkSession, _build_decode_table, vocabulary.ranks
    )
    decode_udf = batch_udf(
        lambda id_arrays: _decode_ids(id_arrays, *get_decode_table()),
        "binary",
        _DECODE_BATCH_IDS,
    )
    return df.withColumn(bytes_col, decode_udf(ids_col))


def _sha256(values: Iterable) -> pa.Array:
    return pa.array(
        [hashlib.sha256(value).hexdigest() for value in values], pa.string()
    )


def bpe_round_trip_query(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Token count per document, with SHA-256 digests of its token ids and decoded bytes.

    Encoding and decoding share one Python worker, so the ids avoid a round trip through the JVM.
    """
    vocabulary = Vocabulary.from_file(
        get_tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir)
    )
    get_decode_table = broadcast_with_worker_cache(
        spark, _build_decode_table, vocabulary.ranks
    )

    def compute_digests(id_arrays: pa.Array) -> pa.Array:
        return to_struct_array(
            n_tokens=id_arrays.value_lengths().cast(pa.int64()),
            ids_sha256=_sha256(
                ids.values.to_numpy().astype("<u4") for ids in id_arrays
            ),
            decoded_sha256=_sha256(
                _decode_ids(id_arrays, *get_decode_table()).to_pylist()
            ),
        )

    return_type = "struct<n_tokens: long, ids_sha256: string, decoded_sha256: string>"
    digests = batch_udf(compute_digests, return_type, _DECODE_BATCH_IDS)(
        _encode_column(spark, vocabulary, "text")
    )
    return Corpus(spark, data_dir).documents.select("doc_id", inline(array(digests)))
