"""Vectorized tokenization and shingling of text batches. Words are split on ASCII whitespace."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillroll.llm.batches import sizes_to_offsets, pack_binary_array, concat_ranges

_PADDING = b" " * 8
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class TokenizedTexts(NamedTuple):
    """A batch of texts as space-padded UTF-8 bytes, with the offsets of their words.

    Text ``i`` starts at byte ``origins[i]`` and spans words ``bounds[i]`` to ``bounds[i + 1]``.
    """

    data: np.ndarray
    in_word: np.ndarray
    origins: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, reading eight bytes at a time."""
        chunk_counts = (self.ends - self.starts + 7) >> 3
        chunk_starts = concat_ranges(self.starts, chunk_counts, step=8)
        bytes_left = np.repeat(self.ends, chunk_counts) - chunk_starts
        values = (
            overlapping_view(self.data, "<u8")[chunk_starts]
            & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
        )
        chunk_hashes = mix64(values + bytes_left.view(np.uint64) * _HASH_MULTIPLIER)
        return mix64(np.add.reduceat(chunk_hashes, sizes_to_offsets(chunk_counts)[:-1]))

    def distinct(self) -> tuple[pa.BinaryArray, np.ndarray]:
        """Dictionary-encode the words, returning the distinct values and each word's index."""
        words = pack_binary_array(
            sizes_to_offsets(self.ends - self.starts), self.data[self.in_word]
        )
        encoded = words.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()


def split_words(texts: pa.Array, byte_map: bytes | None = None) -> TokenizedTexts:
    """Tokenize non-null texts into words, after translating their bytes with ``byte_map``."""
    raw = texts.cast(pa.binary()).to_pylist()
    data = np.frombuffer(_PADDING.join([b"", *raw, b""]).translate(byte_map), np.uint8)
    in_word = (data != 0x20) & (data - np.uint8(0x09) > 4)
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2].copy()
    ends = boundaries[1::2].copy()
    text_offsets = sizes_to_offsets([len(text) + len(_PADDING) for text in raw]) + len(
        _PADDING
    )
    return TokenizedTexts(
        data, in_word, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
    )


def split_letters(texts: pa.Array) -> TokenizedTexts:
    """Like `split_words`, but lowercase and treat ASCII digits and punctuation as whitespace."""
    byte_map = bytes(
        byte if byte > 0x7F or chr(byte).isalpha() else 0x20 for byte in range(256)
    )
    return split_words(pc.utf8_lower(texts), byte_map)


def overlapping_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return a view whose element ``i`` is the ``dtype`` value starting at byte ``i``."""
    return np.ndarray(
        len(data) - np.dtype(dtype).itemsize + 1, dtype, data, strides=(1,)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each input bit affects all output bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def ngram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every n-gram of ``ngram_size`` consecutive hashes, indexed by start position."""
    ngrams = hashes[: max(len(hashes) - ngram_size + 1, 0)].copy()
    for offset in range(1, ngram_size):
        ngrams *= _HASH_MULTIPLIER
        ngrams += hashes[offset : offset + len(ngrams)]
    return mix64(ngrams)


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of ``shingle_size`` words, as sorted 63-bit hashes.

    ASCII letters are lowercased. A text with fewer than ``shingle_size`` words yields a single
    shingle, and a text with no words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    hashes = words.hashes()
    ngrams = ngram_hashes(hashes, shingle_size)
    shingles_by_text = []
    for start, end in zip(words.bounds.tolist(), words.bounds[1:].tolist()):
        if end - start >= shingle_size:
            shingles = ngrams[start : end - shingle_size + 1]
        else:
            shingles = ngram_hashes(hashes[start:end], end - start)
        shingles = np.sort((shingles >> 1).view(np.int64))
        shingles_by_text.append(
            np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])
        )
    return shingles_by_text
