"""Bloom filtering to find the stored rows that may match a batch, before any shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

_BITS_SET_PER_KEY = 5
_KEYS_PER_WORD = 2
# The filter is broadcast, so cap it at 8 million words. More keys only add false positives.
_MAX_WORDS = 1 << 23


def possible_matches(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    lookup_count: int | None = None,
) -> DataFrame:
    """Return all rows of ``df`` whose keys occur in ``lookup_df``, plus a few false positives.

    Uses a blocked Bloom filter that keeps each key's bits in one word, so it needs only a small
    table and a broadcast join. The false positive rate is about 0.1% for up to 16 million keys.
    Matching is null-safe, and key types must be the same on both sides. ``lookup_df`` is read
    twice, or once if ``lookup_count`` is given.
    """
    if lookup_count is None:
        lookup_count = lookup_df.count()
    num_words = min(lookup_count // _KEYS_PER_WORD + 1, _MAX_WORDS)
    word_index = pmod(xxhash64(*keys), lit(num_words))
    mask, one = lit(0), lit(1).cast("long")
    for i in range(_BITS_SET_PER_KEY):
        bit_position = shiftright(F.hash(*keys), 6 * i).bitwiseAND(63)
        mask = mask.bitwiseOR(call_function("shiftleft", one, bit_position))
    bloom = lookup_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        mask.bitwiseAND(col("_bits")) == mask
    )
    return df.join(broadcast(bloom), might_contain, "left_semi")
