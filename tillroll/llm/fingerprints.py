"""Document fingerprints: the ``k`` least shingle hashes, known as a bottom-k sketch.

A sketch is a sorted array of distinct 63-bit numbers. One with fewer than ``k`` holds all of its
text's shingles. Only making a sketch needs Python; all that follows is a column expression.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_remove,
    array_union,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    conv,
    explode_outer,
    get,
    lit,
    lower,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from tillroll.llm.batches import batch_udf, to_list_array, sizes_to_offsets
from tillroll.llm.columns import bind, sanitize_text
from tillroll.llm.words import shingle_sets
from tillroll.operators.ranking import top_k_per_group

SKETCH_SIZE = 128

_HASH_RANGE = 2.0**63


def with_sketch(
    docs: DataFrame,
    k: int = SKETCH_SIZE,
    shingle_words: int = 5,
    text_col: str = "text",
    sketch_col: str = "sketch",
) -> DataFrame:
    """Add the sketch of each whole text. Nothing is shuffled.

    Texts that differ only in white space or the case of A to Z get equal sketches, as do repeated
    rows. A text with fewer words than a shingle is one shingle; a null or blank one has none.
    """

    def sketch(texts: pa.Array) -> pa.Array:
        least = [shingles[:k] for shingles in shingle_sets(texts, shingle_words)]
        return to_list_array(
            sizes_to_offsets([len(each) for each in least]), np.concatenate(least)
        )

    return docs.withColumn(
        sketch_col, batch_udf(sketch, "array<long>")(sanitize_text(text_col))
    )


def merge(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """The sketch of the shingles of two texts together."""
    return F.slice(sort_array(array_union(left, right)), 1, k)


def merge_sketches(
    parts: DataFrame,
    keys: Sequence[str],
    k: int = SKETCH_SIZE,
    sketch_col: str = "sketch",
) -> DataFrame:
    """One sketch per key, null included, such as a book's from those of its chapters.

    Each task passes on only its ``k`` least hashes of a key, so a key may have any number of parts.
    """
    hashes = parts.select(
        struct(*keys).alias("key"), explode_outer(sketch_col).alias("hash")
    )
    least = top_k_per_group(hashes.distinct(), ["key"], [asc_nulls_last("hash")], k)
    merged = least.groupBy("key").agg(sort_array(collect_list("hash")).alias("hashes"))
    return merged.select("key.*", col("hashes").alias(sketch_col))


def _count_comparable_hashes(sketch: Column, other: Column, k: int) -> Column:
    """How many hashes of a sketch lie in the range in which the other sketch is complete."""
    return bind(
        get(other, k - 1),
        lambda limit: size(
            F.filter(sketch, lambda value: limit.isNull() | (value <= limit))
        ),
    )


def estimate_jaccard_similarity(
    left: Column, right: Column, k: int = SKETCH_SIZE
) -> Column:
    """The estimated Jaccard similarity of two texts; 1 if neither has words.

    It is exact if both have under ``k`` shingles, and else has a standard error up to 0.5 / √k.
    """
    sizes = _count_comparable_hashes(left, right, k) + _count_comparable_hashes(
        right, left, k
    )
    common = size(array_intersect(left, right))
    return coalesce(bind(common, lambda both: try_divide(both, sizes - both)), lit(1.0))


def estimate_containment(part: Column, whole: Column, k: int = SKETCH_SIZE) -> Column:
    """The estimated share of one text's shingles that another has too; 1 if it has none.

    It is null where the part is so much smaller that the sketches hold no evidence.
    """
    share = try_divide(
        size(array_intersect(part, whole)), _count_comparable_hashes(part, whole, k)
    )
    return when(size(part) == 0, 1.0).otherwise(share)


def estimate_distinct_shingles(sketch: Column, k: int = SKETCH_SIZE) -> Column:
    """The number of distinct shingles: exact under ``k``, else with a relative error of 1 / √k."""
    estimate = (k - 1) * _HASH_RANGE / (get(sketch, k - 1) + 1.0)
    return coalesce(estimate, size(sketch).cast("double"))


def serialize_sketch(sketch: Column) -> Column:
    """A sketch as hexadecimal numbers between dots, for stores that hold no arrays."""
    return lower(array_join(transform(sketch, lambda value: F.hex(value)), "."))


def deserialize_sketch(fingerprint: Column) -> Column:
    """The sketch that `as_text` wrote."""
    digits = array_remove(split(fingerprint, r"\."), "")
    return transform(digits, lambda value: conv(value, 16, 10).cast("long"))
