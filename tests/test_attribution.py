"""Tests for attribution, which detects hot users once and is independent of partitioning."""

from datetime import datetime
from unittest.mock import Mock

import pytest

from tests.support import activity, collect_sorted_rows, transactions
from tillroll.analytics.attribution import attribute_revenue

MORNING = datetime(2024, 1, 1, 9)
NOON = datetime(2024, 1, 1, 12)


@pytest.fixture
def calls_of(monkeypatch):
    def spy_on(module, name: str) -> list:
        monkeypatch.setattr(module, name, spy := Mock(wraps=getattr(module, name)))
        return spy.call_args_list

    return spy_on


def run_attribution(spark, views: list[tuple], orders: list[tuple]) -> list[tuple]:
    """Attribute ``user, product, revenue, time`` orders to ``user, product, time`` views."""
    activity_df = activity(spark, [(user, "Browse", *rest) for user, *rest in views])
    sales_df = transactions(
        spark, [(user, "A", product, 1, *rest) for user, product, *rest in orders]
    )
    return collect_sorted_rows(attribute_revenue(activity_df, sales_df))


def test_nulls_never_match_and_only_views_are_deduplicated(spark, either_size):
    views = [
        (1, 5, MORNING),
        (1, 6, NOON),
        (1, None, MORNING),
        (None, 7, MORNING),
        (1, 8, None),
    ]
    orders = [
        (1, 5, "8", NOON),
        (1, None, "2", NOON),
        (None, 7, "3", NOON),
        (1, 8, "4", None),
    ]
    orders += [(1, 5, None, NOON), (1, 5, "-8", NOON)]
    actual = run_attribution(spark, views * 2, orders * 2)
    assert actual == [(None, 4, 14, 0), (5, 4, 10, 0), (6, 4, 10, 8)]


def test_handles_empty_views_or_orders(spark):
    assert run_attribution(spark, [], [(1, 5, "9", NOON)]) == [(None, 1, 9, 0)]
    assert run_attribution(spark, [(1, 5, MORNING)], []) == []
