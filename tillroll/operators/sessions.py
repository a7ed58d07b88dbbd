"""Sessionization of events by inactivity gap.

Events in the same gap-sized time bucket always belong to the same session. A key with any number of
events therefore reduces to one span per bucket, so the time range bounds the rows a task must sort.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tillroll.functions.clock import time_bucket
from tillroll.operators.skew import find_hot_keys, join_lookup


def sessionize(
    events: DataFrame, key: str, time_col: str, gap: timedelta, *agg_exprs: Column
) -> DataFrame:
    """Return ``started_at``, ``ended_at`` and any aggregates per key and ``session_no``."""
    time_bounds = [
        F.min(time_col).alias("started_at"),
        F.max(time_col).alias("ended_at"),
    ]

    def aggregate_sessions(df: DataFrame) -> DataFrame:
        return df.groupBy(key, "session_no").agg(*time_bounds, *agg_exprs)

    hot_keys = find_hot_keys(events, [key])
    sessions = aggregate_sessions(
        _assign_session_numbers(
            events.filter(~hot_keys.match), key, time_col, time_col, gap
        )
    )
    if not hot_keys:
        return sessions
    bucketed = events.filter(hot_keys.match).withColumn(
        "slot", time_bucket(col(time_col), gap)
    )
    spans = _assign_session_numbers(
        bucketed.groupBy(key, "slot").agg(*time_bounds),
        key,
        "started_at",
        "ended_at",
        gap,
    )
    sessionized = join_lookup(
        bucketed, spans.select(key, "slot", "session_no"), [key, "slot"]
    )
    return sessions.unionByName(aggregate_sessions(sessionized))


def merge_spans(
    spans: DataFrame, key: str, gap: timedelta, *agg_exprs: Column
) -> DataFrame:
    """Merge a key's ``started_at``-``ended_at`` spans that overlap or are at most ``gap`` apart.

    ``agg_exprs`` are applied in two stages, so each must keep its input column's name and support
    re-aggregating its own output, as sum and max do.
    """
    time_bounds = F.min("started_at").alias("started_at"), F.max("ended_at").alias(
        "ended_at"
    )
    all_aggs = [*time_bounds, *agg_exprs]
    bucketed = spans.groupBy(
        key, time_bucket(col("started_at"), gap).alias("slot")
    ).agg(*all_aggs)
    sessionized = _assign_session_numbers(bucketed, key, "started_at", "ended_at", gap)
    return sessionized.groupBy(key, "session_no").agg(*all_aggs).drop("session_no")


def _assign_session_numbers(
    spans: DataFrame, key: str, start_col: str, end_col: str, gap: timedelta
) -> DataFrame:
    key_window = Window.partitionBy(key).orderBy(start_col)
    max_previous_end = F.max(end_col).over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = coalesce(col(start_col) > max_previous_end + gap, lit(True))
    return (
        spans.withColumn("opens", is_new_session.cast("int"))
        .withColumn("session_no", F.sum("opens").over(key_window).cast("int"))
        .drop("opens")
    )
