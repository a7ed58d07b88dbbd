"""Tests for sessionization and session merging against a pure Python reference implementation."""

from datetime import datetime, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, table
from tillroll.operators.sessions import merge_spans, sessionize

SCHEMA = "key int, time timestamp_ntz, value int"
LIMIT = timedelta(minutes=10)


def generate_random_events(seed: int) -> list[tuple]:
    """Generate events skewed to one key, with frequent ties and gaps exactly at the limit."""
    rng = Random(seed)

    def random_timestamp() -> datetime:
        offset = timedelta(
            minutes=5 * rng.randrange(300), microseconds=rng.choice([0, 0, 1])
        )
        return datetime(2024, 3, 9, 20) + offset

    events = [
        (rng.choice([0, 0, 0, *range(4)]), random_timestamp(), n % 3)
        for n in range(300)
    ]
    return [*events, *events[:40], (9, random_timestamp(), 1)]


EVENTS = generate_random_events(1)
PROBES = generate_random_events(2)


def expected_sessions() -> list[tuple]:
    sessions = []
    for key, time, value in sorted(EVENTS):
        previous = sessions[-1] if sessions and sessions[-1][0] == key else None
        if previous and time - previous[3] <= LIMIT:
            sessions[-1] = (*previous[:3], time, previous[4] + value)
        else:
            sessions.append(
                (key, previous[1] + 1 if previous else 1, time, time, value)
            )
    return sessions


def test_sessions_split_only_when_gap_exceeds_limit(spark, either_size):
    actual = sessionize(
        table(spark, SCHEMA, EVENTS), "key", "time", LIMIT, F.sum("value")
    )
    assert_same_rows(actual, expected_sessions())


def test_merging_partial_sessions_matches_full_sessionization(spark):
    value_sum = F.sum("value").alias("value")
    first, second = (
        sessionize(table(spark, SCHEMA, subset), "key", "time", LIMIT, value_sum)
        for subset in (EVENTS[::2], EVENTS[1::2])
    )
    merged = merge_spans(first.union(second), "key", LIMIT, value_sum)
    assert_same_rows(merged, [(key, *rest) for key, _, *rest in expected_sessions()])
