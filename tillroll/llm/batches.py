"""Helpers for running NumPy and Arrow code in Spark tasks with bounded memory."""

from collections.abc import Callable, Iterator, Sequence
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

Made = TypeVar("Made")

# The JVM and Python hold several copies of each text batch and its results.
SMALL_BATCH_CONFIG = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

_SLICE_SIZE = 1 << 20


def use_small_batches(spark: SparkSession) -> None:
    """Lower the session's Arrow batch limit from 64 MB to 4 MB, unless it is already configured."""
    for key, value in SMALL_BATCH_CONFIG.items():
        spark.conf.set(key, spark.conf.get(key, value))


def iter_slices(column: pa.Array, slice_size: int = _SLICE_SIZE) -> Iterator[slice]:
    """Yield row slices of about ``slice_size`` bytes or list items, never splitting a value."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    starts = sizes_to_offsets(length_fn(column).fill_null(0).to_numpy())[:-1]
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(starts // slice_size)) + 1).tolist(),
        len(column),
    ]
    return map(slice, boundaries, boundaries[1:])


def batch_udf(
    function: Callable[..., pa.Array], return_type: str, slice_size: int = _SLICE_SIZE
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``function`` in slices sized by the first input column."""

    def apply(*columns: pa.Array) -> pa.Array:
        # Workers are reused and would otherwise retain the peak memory of earlier jobs.
        pa.default_memory_pool().release_unused()
        results = [
            function(*(column[rows] for column in columns))
            for rows in iter_slices(columns[0], slice_size)
        ]
        return pa.concat_arrays(results)

    return arrow_udf(apply, return_type)


def broadcast_with_worker_cache(
    spark: SparkSession, factory: Callable[..., Made], *args: Any
) -> Callable[[], Made]:
    """Broadcast ``args`` and return a getter that computes ``factory(*args)`` once per worker."""
    broadcast = spark.sparkContext.broadcast({"data": args})

    def get_or_create() -> Made:
        cache = broadcast.value
        if "made" not in cache:
            cache["made"] = factory(*cache["data"])
        return cache["made"]

    return get_or_create


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate ranges of ``sizes[i]`` values starting at ``starts[i]``, spaced by ``step``."""
    offsets = sizes_to_offsets(sizes) * step
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(0, offsets[-1], step)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def pack_binary_array(offsets: np.ndarray, values: np.ndarray) -> pa.BinaryArray:
    """Pack the raw bytes of each segment of ``values`` into an Arrow binary array."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(values)]
    )


def unpack_binary_array(column: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Unpack a column built by `pack_binary_array` into a flat NumPy array."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from columns of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


class WordCache:
    """Memoizes an expensive per-word function across batches. The cache is cleared when full.

    Words and values are stored in Arrow arrays, which use a quarter of the memory of a dictionary.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = 1 << 26
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._known = self._computed(pa.array([], pa.binary()))

    def _computed(self, words: pa.Array) -> pa.Table:
        return pa.table({"word": words, "value": self._compute(words)})

    def look_up(self, words: pa.Array) -> pa.Array:
        """Return the value for each word, computing cache misses. ``words`` must be distinct."""
        if self._known.get_total_buffer_size() > self._max_bytes:
            self._known = self._known.schema.empty_table()
        input_indices = pc.index_in(self._known["word"], words)
        hit_indices = input_indices.drop_null().to_numpy()
        is_miss = np.ones(len(words), bool)
        is_miss[hit_indices] = False
        new_entries = self._computed(words.filter(is_miss))
        values = pa.concat_tables(
            [self._known.filter(input_indices.is_valid()), new_entries]
        )["value"]
        self._known = pa.concat_tables([self._known, new_entries])
        return values.combine_chunks().take(
            np.argsort(np.append(hit_indices, np.flatnonzero(is_miss)))
        )
