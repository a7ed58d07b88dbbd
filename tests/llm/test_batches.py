"""Tests for the helpers that limit per-task memory usage."""

import pyarrow as pa
import pyarrow.compute as pc

from tillroll.llm.batches import (
    SMALL_BATCH_CONFIG,
    WordCache,
    iter_slices,
    use_small_batches,
)


def test_slices_cover_all_rows_without_splitting_values():
    texts = pa.array(["abc", None, "de", "x" * 50, "", "f"])
    assert [texts[row_slice].to_pylist() for row_slice in iter_slices(texts, 4)] == [
        ["abc", None, "de"],
        ["x" * 50],
        ["", "f"],
    ]


def test_word_cache_recomputes_only_after_eviction():
    computed = []

    def reverse(words: pa.Array) -> pa.Array:
        computed.extend(words.to_pylist())
        return pc.binary_reverse(words)

    cache = WordCache(reverse, max_bytes=1000)
    long_word = b"z" * 1000
    for words in ([b"ab", b"cd"], [b"ef", b"ab"], [], [long_word, b"cd"], [b"ab"]):
        actual = cache.look_up(pa.array(words, pa.binary()))
        assert actual.to_pylist() == [word[::-1] for word in words]
    assert computed == [b"ab", b"cd", b"ef", long_word, b"ab"]


def test_use_small_batches_preserves_custom_batch_limit(spark):
    ((key, small_limit),) = SMALL_BATCH_CONFIG.items()
    default_session = spark.newSession()
    tuned_session = spark.newSession()
    tuned_session.conf.set(key, "32m")
    for session in (default_session, tuned_session):
        use_small_batches(session)
    assert (default_session.conf.get(key), tuned_session.conf.get(key)) == (
        small_limit,
        "32m",
    )
