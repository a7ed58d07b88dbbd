"""Find the shingles each text shares with other texts, and their approximate document frequency.

One row per shingle would shuffle many times the corpus size. Instead, distinct texts are
hash-partitioned into *shards*. Each shard pre-aggregates its shingle counts and sends them as
packed arrays to hash *buckets*. Each bucket sums the partial counts and returns totals only for
shingles found in multiple texts. A shingle present in every text thus adds one entry per shard to
its bucket.

Counts are keyed by bucket and 32 further bits of the hash. Collisions can only overestimate a
shingle's frequency; the shingles themselves keep their full hashes.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, count, lit, pmod, xxhash64

from tillroll.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    pack_binary_array,
    iter_slices,
    unpack_binary_array,
)
from tillroll.llm.words import shingle_sets
from tillroll.operators.skew import HotKeys, repartition_for_compute

_SHARD_BYTES = 6 << 20


def _shard_shingles(
    shard: pa.Table, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated shingle sets of a shard's texts, and the size of each set."""
    texts = shard["text"].combine_chunks()
    sets = [
        shingles
        for rows in iter_slices(texts)
        for shingles in shingle_sets(texts[rows], shingle_size)
    ]
    return np.concatenate(sets), np.array([len(shingles) for shingles in sets])


def _counter_keys(shingles: np.ndarray, num_buckets: int) -> np.ndarray:
    """Return each shingle's counter key: its bucket in the high 32 bits, then its low hash bits."""
    return (shingles >> 32) % num_buckets << 32 | shingles & 0xFFFFFFFF


def _count_shingles_by_bucket(
    shard: pa.Table, shingle_size: int, num_buckets: int
) -> pa.Table:
    keys = _counter_keys(_shard_shingles(shard, shingle_size)[0], num_buckets)
    unique_keys, counts = np.unique(keys, return_counts=True)
    bucket_ids, sizes = np.unique(unique_keys >> 32, return_counts=True)
    return pa.table(
        {
            "bucket": bucket_ids,
            "shard": pa.repeat(shard["shard"][0], len(bucket_ids)),
            "tags": pack_binary_array(
                sizes_to_offsets(sizes), unique_keys.astype(np.uint32)
            ),
            "counts": pack_binary_array(
                sizes_to_offsets(sizes), counts.astype(np.uint32)
            ),
        }
    )


def _merge_bucket_counts(packs: pa.Table) -> pa.Table:
    tags = unpack_binary_array(packs["tags"], np.uint32)
    sizes = [
        len(packed_tags.as_buffer()) // tags.itemsize for packed_tags in packs["tags"]
    ]
    tag_indices = np.unique(tags, return_inverse=True)[1]
    totals = np.bincount(tag_indices, unpack_binary_array(packs["counts"], np.uint32))[
        tag_indices
    ]
    shared_indices = np.flatnonzero(totals > 1)
    offsets = np.searchsorted(shared_indices, sizes_to_offsets(sizes))
    shared_keys = packs["bucket"][0].as_py() << 32 | tags[shared_indices].astype(
        np.int64
    )
    shared_counts = {
        "shard": packs["shard"],
        "counters": pack_binary_array(offsets, shared_keys),
        "totals": pack_binary_array(offsets, totals[shared_indices].astype(np.int64)),
    }
    return pa.table(shared_counts).filter(np.diff(offsets) > 0)


def _filter_shared_shingles(
    shard: pa.Table,
    shared_counts: pa.Table,
    shingle_size: int,
    num_buckets: int,
    min_shared_percent: int,
) -> pa.Table:
    shingles, sizes = _shard_shingles(shard, shingle_size)
    shared_keys = np.append(
        unpack_binary_array(shared_counts["counters"], np.int64), np.iinfo(np.int64).max
    )
    order = np.argsort(shared_keys)
    shared_keys = shared_keys[order]
    totals = np.append(unpack_binary_array(shared_counts["totals"], np.int64), 0)[order]
    keys = _counter_keys(shingles, num_buckets)
    key_indices = np.searchsorted(shared_keys, keys)
    shared_indices = np.flatnonzero(shared_keys[key_indices] == keys)
    text_indices = np.searchsorted(sizes_to_offsets(sizes), shared_indices, "right") - 1
    meets_threshold = (
        100 * np.bincount(text_indices, minlength=len(sizes))
        >= min_shared_percent * sizes
    )[text_indices]
    text_indices = text_indices[meets_threshold]
    shingles = shingles[shared_indices[meets_threshold]]
    counts = totals[key_indices[shared_indices[meets_threshold]]]
    order = np.lexsort((counts, text_indices))
    offsets = np.searchsorted(text_indices, np.arange(len(sizes) + 1))
    return pa.table(
        {
            "digest": shard["digest"],
            "copies": shard["copies"],
            "size": sizes,
            "shingles": to_list_array(offsets, shingles[order]),
            "counts": to_list_array(offsets, counts[order]),
        }
    )


def find_shared_shingles(
    docs: DataFrame,
    hot_keys: HotKeys,
    total_bytes: int,
    shingle_size: int,
    min_shared_percent: int,
) -> DataFrame:
    """Return each distinct text's ``copies``, shingle set ``size`` and shared ``shingles``.

    ``docs`` has the columns ``digest, text``. Shingles follow one global order: by document
    frequency (``counts``), then by hash. A text that shares less than ``min_shared_percent`` of its
    set gets an empty list. ``hot_keys`` are the digests with so many duplicates that they must be
    pre-aggregated before the shuffle.
    """
    num_shards = max(
        -(-total_bytes // _SHARD_BYTES),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    counted_docs = docs.filter(~hot_keys.match).withColumn("copies", lit(1))
    if hot_keys:
        hot_docs = (
            docs.filter(hot_keys.match)
            .groupBy("digest", "text")
            .agg(count("*").alias("copies"))
        )
        counted_docs = counted_docs.unionByName(hot_docs)
    by_shard = (
        repartition_for_compute(
            counted_docs.withColumn("shard", pmod(xxhash64("digest"), lit(num_shards))),
            "shard",
        )
        .groupBy("shard", "digest")
        .agg(any_value("text").alias("text"), F.sum("copies").alias("copies"))
        .groupBy("shard")
    )
    partial_counts = by_shard.applyInArrow(
        lambda shard: _count_shingles_by_bucket(shard, shingle_size, num_shards),
        "bucket long, shard long, tags binary, counts binary",
    )
    shared_counts = partial_counts.groupBy("bucket").applyInArrow(
        _merge_bucket_counts, "shard long, counters binary, totals binary"
    )
    return by_shard.cogroup(shared_counts.groupBy("shard")).applyInArrow(
        lambda shard, counts: _filter_shared_shingles(
            shard, counts, shingle_size, num_shards, min_shared_percent
        ),
        "digest binary, copies long, size long, shingles array<long>, counts array<long>",
    )
