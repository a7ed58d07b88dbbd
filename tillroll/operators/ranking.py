"""Exact rankings, running totals and medians without sorting a large table or group in one task."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    lit,
    row_number,
    shiftright,
    spark_partition_id,
)

from tillroll.storage.scratch import materialize

Order = Sequence[Column | str]

_BAND_BITS = 12
_SINGLE_TASK_MAX_ROWS = 200_000


def sort_rows(df: DataFrame, order_by: Order, count: int | None = None) -> DataFrame:
    """Sort rows, skipping the sampling and shuffle if their ``count`` is known to be small."""
    if count is not None and count <= _SINGLE_TASK_MAX_ROWS:
        return df.coalesce(1).sortWithinPartitions(*order_by)
    return df.orderBy(*order_by)


def top_k(df: DataFrame, order_by: Order, k: int) -> DataFrame:
    """Return the top ``k`` rows with their ``rank``. Each task emits only its local top ``k``."""
    top_rows = df.orderBy(*order_by).limit(k)
    return top_rows.withColumn("rank", row_number().over(Window.orderBy(*order_by)))


def top_k_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Order, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with their ``rank``.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, 1,000 by default, Spark also
    applies the limit before the shuffle, so group size does not matter.
    """
    rank = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= k)


def running_totals(
    df: DataFrame, order_by: Order, amounts: Mapping[str, Column]
) -> tuple[DataFrame, dict]:
    """Add running totals of non-null amounts over a whole table; also return the grand totals.

    Rows are range-partitioned by ``order_by``, which must have no ties. Each partition is summed
    independently and offset by the totals of the preceding partitions, so only one row per
    partition is collected to the driver.
    """
    partitioned = materialize(
        df.withColumns(dict(amounts))
        .repartitionByRange(*order_by)
        .withColumn("range_no", spark_partition_id())
    )
    subtotals = partitioned.groupBy("range_no").agg(
        *(F.sum(name).alias(name) for name in amounts)
    )
    partition_totals = {row.range_no: row for row in subtotals.collect()}
    partition_ids = range(max(partition_totals, default=0) + 1)
    running_window = (
        Window.partitionBy("range_no")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_cols, grand_totals = {}, {}
    for name in amounts:
        sums = (
            partition_totals[i][name] if i in partition_totals else 0
            for i in partition_ids
        )
        *offsets, grand_totals[name] = accumulate(sums, initial=0)
        offset = get(lit(offsets), "range_no").cast(subtotals.schema[name].dataType)
        running_cols[name] = offset + F.sum(name).over(running_window)
    return partitioned.withColumns(running_cols).drop("range_no"), grand_totals


def lower_median(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Return each non-null group's exact lower ``median`` of an integer column, and its ``size``.

    A histogram identifies the bucket that contains the median, so only that bucket's distinct
    values are sorted.
    """
    counts = df.groupBy(group_col, value_col).agg(F.count("*").alias("n"))
    counts = counts.withColumn("band", shiftright(value_col, _BAND_BITS))
    group_window = Window.partitionBy(group_col)
    contains_median = (2 * col("below") < col("size")) & (
        2 * (col("below") + col("n")) >= col("size")
    )
    median_buckets = (
        counts.groupBy(group_col, "band")
        .agg(F.sum("n").alias("n"))
        .withColumn("below", F.sum("n").over(group_window.orderBy("band")) - col("n"))
        .withColumn("size", F.sum("n").over(group_window))
        .filter(contains_median)
        .drop("n")
    )
    bucket_window = Window.partitionBy(group_col, "band").orderBy(value_col)
    return (
        counts.join(median_buckets, [group_col, "band"])
        .withColumn("below", col("below") + F.sum("n").over(bucket_window) - col("n"))
        .filter(contains_median)
        .select(group_col, col(value_col).alias("median"), "size")
    )
