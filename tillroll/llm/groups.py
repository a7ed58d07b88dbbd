"""Materialization of intermediate results in long jobs, and skew-aware group aggregates.

The aggregates are designed for data in which a single key may account for a third of all rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast

from tillroll.llm.batches import SMALL_BATCH_CONFIG
from tillroll.operators.skew import HotKeys, find_hot_keys
from tillroll.session import session_settings, shuffle_partitions
from tillroll.storage.scratch import materialize

_SHUFFLE_CLEANUP_CONFIG = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_MIN_HOT_KEY_ROWS = 200


def materialize_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared scratch directory and delete its upstream shuffle files."""
    with session_settings(
        df.sparkSession, _SHUFFLE_CLEANUP_CONFIG | SMALL_BATCH_CONFIG
    ):
        return materialize(df)


def detect_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Find keys that would fill over half a shuffle partition. ``df`` should be cheap to scan."""
    half_partition_rows = df.count() // (2 * shuffle_partitions(df.sparkSession))
    return find_hot_keys(df, keys, max(half_partition_rows, _MIN_HOT_KEY_ROWS))


def with_group_totals(
    df: DataFrame, keys: Sequence[str], **totals: Column
) -> DataFrame:
    """Add per-key aggregates to each row of a materialized DataFrame with non-null keys.

    Regular keys are shuffled once for a window. Rows with hot keys are not shuffled and get their
    aggregates from a broadcast table, which has at most two rows per shuffle partition.
    """
    hot_keys = detect_hot_keys(df, keys)
    window = Window.partitionBy(*keys)
    window_exprs = {name: expr.over(window) for name, expr in totals.items()}
    regular_df = df.filter(~hot_keys.match).withColumns(window_exprs)
    if not hot_keys:
        return regular_df
    hot_df = df.filter(hot_keys.match)
    hot_totals = hot_df.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in totals.items())
    )
    return regular_df.unionByName(hot_df.join(broadcast(hot_totals), list(keys)))
