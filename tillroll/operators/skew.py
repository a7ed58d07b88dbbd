"""Hot key detection, and skew-aware joins and grouping.

A best seller, a crawler account or the null id can each account for a third of a table. Plain
aggregates tolerate this skew, since Spark pre-aggregates in every map task. Joins and windows do
not.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    sqrt,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, DecimalType, StringType, StructType

from tillroll.session import shuffle_partitions
from tillroll.storage.scratch import materialize_with_metrics

# Session config key for the minimum row count at which a key is worth splitting.
HOT_KEY_ROWS = "spark.tillroll.hotKeyRows"

_DEFAULT_HOT_KEY_ROWS = 20_000
_MIN_SAMPLED_ROWS = 100
_MIN_CHUNK_SIZE = 1000
_ROWS_PER_TASK = 250_000


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the skewed values of a set of key columns. Falsy if there are none.

    ``table_rows`` is the estimated row count of the source table, or 0 if unknown.
    """

    keys: Sequence[str]
    hashes: Sequence[int]
    table_rows: int = 0

    def __bool__(self) -> bool:
        return bool(self.hashes)

    @property
    def match(self) -> Column:
        """Predicate that is true for rows with a hot key; never null."""
        return xxhash64(*self.keys).isin(*self.hashes) if self else lit(False)

    def occurring_in(self, df: DataFrame) -> "HotKeys":
        """Return the exact subset of hot keys that occur in ``df``."""
        if not self:
            return self
        matched_hashes = (
            df.filter(self.match).select(xxhash64(*self.keys)).distinct().collect()
        )
        return HotKeys(
            self.keys,
            sorted(key_hash for (key_hash,) in matched_hashes),
            self.table_rows,
        )


def repartition_for_compute(
    df: DataFrame, *keys: str | Column, work: int = 0
) -> DataFrame:
    """Repartition across all shuffle partitions, for stages whose cost far exceeds their input size.

    By default, Spark would size the tasks by input bytes. ``work`` is the total number of rows the
    tasks will hold, if known; partitions are added so that each has about 250,000.
    """
    num_partitions = max(
        shuffle_partitions(df.sparkSession), ceil(work / _ROWS_PER_TASK)
    )
    return df.repartition(num_partitions, *keys)


def explode_range(df: DataFrame, end: Column, output_col: str) -> DataFrame:
    """Repeat each row for the numbers 1 through ``end``, splitting long ranges across tasks."""
    chunk_size = greatest(F.ceil(sqrt(end)), lit(_MIN_CHUNK_SIZE))
    chunks = df.withColumn(output_col, explode(sequence(lit(1), end, chunk_size)))
    numbers = sequence(output_col, least(col(output_col) + chunk_size - 1, end))
    return repartition_for_compute(chunks, *chunks.columns).withColumn(
        output_col, explode(numbers)
    )


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], min_rows: int | None = None
) -> HotKeys:
    """Find the keys that would each fill over half of an average shuffle partition.

    There are at most twice as many hot keys as partitions. They are detected from a sample, which
    affects only partitioning and never results. ``min_rows`` overrides the default row count below
    which a key is not split.
    """
    max_hot_keys = 2 * shuffle_partitions(df.sparkSession)
    default = str(min_rows or _DEFAULT_HOT_KEY_ROWS)
    min_rows = int(df.sparkSession.conf.get(HOT_KEY_ROWS, default))
    fraction = min(1.0, _MIN_SAMPLED_ROWS / min_rows)
    sample = df.sample(fraction, seed=0).select(xxhash64(*keys).alias("hash"))
    top_counts = (
        sample.rollup("hash").count().orderBy(desc("count")).limit(max_hot_keys + 1)
    )
    counts = dict(top_counts.collect())
    sample_count = counts.pop(None, 0)
    threshold = max(fraction * min_rows, sample_count / max_hot_keys)
    hashes = sorted(
        key_hash for key_hash, count in counts.items() if count >= threshold
    )
    return HotKeys(keys, hashes, ceil(sample_count / fraction))


def apply_per_key(
    df: DataFrame, keys: Sequence[str], transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform``, a chain of aggregates and windows that all group by at least ``keys``.

    Regular keys are shuffled once, and no step needs a further shuffle. Hot keys are transformed
    separately, pre-aggregated and shuffled by each step's finer-grained key.

    Every step holds its partition in memory, so the partition count scales with the row count.
    """
    hot_keys = find_hot_keys(df, keys)
    regular_df = df.filter(~hot_keys.match)
    num_rows = hot_keys.table_rows
    partitioned = (
        repartition_for_compute(regular_df, *keys, work=num_rows)
        if num_rows > _ROWS_PER_TASK
        else regular_df.repartition(*keys)
    )
    regular_result = transform(partitioned)
    return (
        regular_result.unionByName(transform(df.filter(hot_keys.match)))
        if hot_keys
        else regular_result
    )


def salted_join(
    facts: DataFrame, dimension: DataFrame, hot_keys: HotKeys, how: str = "inner"
) -> DataFrame:
    """Join on ``hot_keys.keys``, salting hot keys to spread their fact rows across all partitions.

    Only the dimension rows of hot keys are replicated. The salt comes from the input partition ID,
    which spreads even identical rows and is stable across task retries.
    """
    if not hot_keys:
        return facts.join(dimension, list(hot_keys.keys), how)
    num_salts = shuffle_partitions(facts.sparkSession)
    fact_salt = when(hot_keys.match, spark_partition_id() % num_salts).otherwise(0)
    dimension_salt = explode(
        sequence(lit(0), when(hot_keys.match, num_salts - 1).otherwise(0))
    )
    replicated = dimension.withColumn("salt", dimension_salt)
    return (
        facts.withColumn("salt", fact_salt)
        .join(replicated, [*hot_keys.keys, "salt"], how)
        .drop("salt")
    )


def can_broadcast(spark: SparkSession, size: int) -> bool:
    """Return whether ``size`` bytes fit within the session's broadcast threshold."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return size <= int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def make_lookup_joiner(
    facts: DataFrame,
    join_keys: Sequence[str],
    size: int,
    how: str = "inner",
    keyed_like: DataFrame | None = None,
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that joins ``facts`` to any dimension of at most ``size`` bytes.

    Uses a broadcast join up to the session's broadcast threshold and a salted join above it. If the
    facts are expensive to compute twice, pass a cheaper ``keyed_like`` table for hot key detection.
    """
    if can_broadcast(facts.sparkSession, size):
        return lambda dimension: facts.join(broadcast(dimension), list(join_keys), how)
    hot_keys = find_hot_keys(facts if keyed_like is None else keyed_like, join_keys)
    # Without the hint, Spark still broadcasts either side if its compressed files are small.
    return lambda dimension: salted_join(facts, dimension.hint("merge"), hot_keys, how)


def join_lookup(
    facts: DataFrame,
    dimension: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    size: int | None = None,
    keyed_like: DataFrame | None = None,
) -> DataFrame:
    """Join possibly skewed facts to a dimension with the strategy chosen by `make_lookup_joiner`.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Unless an upper bound on its
    ``size`` in bytes is given, the dimension is materialized and measured first.
    """
    if size is None:
        dimension, size = materialize_sized(dimension)
    return make_lookup_joiner(facts, join_keys, size, how, keyed_like)(dimension)


def materialize_sized(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` in scratch space and return it with its in-memory size (0 if empty)."""
    materialized, metrics = materialize_with_metrics(
        df, size=F.sum(_estimate_value_bytes(struct("*"), df.schema))
    )
    return materialized, metrics["size"] or 0


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            lit(8),
        )
    if isinstance(data_type, StringType):
        return 16 + coalesce(octet_length(value), lit(0))
    if isinstance(data_type, ArrayType):
        element_bytes = aggregate(
            value,
            lit(0),
            lambda acc, x: acc + _estimate_value_bytes(x, data_type.elementType),
        )
        return 24 + coalesce(element_bytes, lit(0))
    return lit(24 if isinstance(data_type, DecimalType) else 8)
