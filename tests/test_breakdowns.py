"""Tests for metric breakdowns, using a small dataset with hand-computed expected results."""

from datetime import date, datetime

import pytest

from tests.support import activity, catalog, collect_sorted_rows, transactions
from tillroll.analytics import conversion, engagement, pricing, revenue, timing
from tillroll.analytics.attribution import attribute_revenue
from tillroll.analytics.catalog import (
    find_catalog_coverage_gaps,
    find_category_conflicts,
)
from tillroll.analytics.facts import union_product_events

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)


def at(time_of_day: str, day: int = 1) -> datetime:
    """Return a timestamp in January 2024, where day 1 is a Monday."""
    return datetime.fromisoformat(f"2024-01-{day:02} {time_of_day}")


@pytest.fixture
def log(spark):
    return activity(
        spark,
        [
            (1, "Browse", 10, at("09:00")),
            (1, "Browse", 11, at("09:59")),
            (2, "odd", 10, at("09:30")),
            (None, "Browse", 10, at("23:00", day=7)),
            (2, "Browse", 12, None),
            (3, "Browse", 99, None),
        ],
    )


@pytest.fixture
def sold(spark):
    return transactions(
        spark,
        [
            (1, "Audio", 10, 2, "8.00", at("09:10")),
            (1, "audio", 11, 1, "9.00", at("14:00")),
            (4, "audio", 11, -1, "-1.00", datetime(2024, 2, 5, 14)),
            (None, None, 13, None, None, None),
        ],
    )


@pytest.fixture
def entries(spark):
    rows = [(10, "Old"), (10, "Audio"), (11, "Audio"), (12, None), (13, "")]
    return catalog(
        spark, [(product, "", category, None, JANUARY) for product, category in rows]
    )


def test_scorecard_groups_unknown_categories_under_empty_string(log, sold, entries):
    assert collect_sorted_rows(
        conversion.build_category_scorecard(log, sold, entries)
    ) == [
        ("", 2, 2, 1, 0, 0.5, 0, None, None),
        ("Audio", 4, 2, 3, 2, 0.75, 16, 14, 10),
    ]


def test_top_users_per_category_require_activity_on_catalog_product(log, sold, entries):
    assert collect_sorted_rows(
        engagement.get_top_users_per_category(log, sold, entries)
    ) == [
        (None, 1, 2, 1, 0, 0),
        ("Audio", 1, 1, 2, 2, 17),
        ("Audio", 2, 2, 1, 0, 0),
    ]


def test_three_users_map_to_first_fourth_and_seventh_deciles(log, sold):
    assert collect_sorted_rows(
        engagement.compute_spend_by_engagement_decile(log, sold)
    ) == [
        (1, 1, 2, 1, 2, 17, 1.0),
        (4, 1, 2, 0, 0, 0, 0.0),
        (7, 1, 1, 0, 0, 0, 0.0),
    ]


def test_conversion_includes_every_weekday_and_hour(log, sold):
    rows = collect_sorted_rows(timing.compute_conversion_by_weekday_hour(log, sold))
    assert len(rows) == 168
    assert [row for row in rows if row[2:] != (0, 0, 0, 0)] == [
        (1, 9, 3, 1, 1 / 3, 8),
        (1, 14, 0, 2, 0, 8),
        (7, 23, 1, 0, 0, 0),
    ]


def test_cube_distinguishes_null_groups_from_subtotals(sold):
    assert collect_sorted_rows(revenue.build_revenue_cube(sold)) == [
        ("all", None, None, 4, 2, 2, 16),
        ("category", None, None, 1, 0, 0, 0),
        ("category", "Audio", None, 1, 1, 2, 8),
        ("category", "audio", None, 2, 2, 0, 8),
        ("category_month", None, None, 1, 0, 0, 0),
        ("category_month", "Audio", JANUARY, 1, 1, 2, 8),
        ("category_month", "audio", JANUARY, 1, 1, 1, 9),
        ("category_month", "audio", FEBRUARY, 1, 1, -1, -1),
        ("month", None, None, 1, 0, 0, 0),
        ("month", None, JANUARY, 2, 1, 3, 17),
        ("month", None, FEBRUARY, 1, 1, -1, -1),
    ]


def test_event_union_fills_missing_columns_with_null(log, sold):
    assert collect_sorted_rows(
        union_product_events(log, sold).filter("product_id = 10")
    ) == [
        ("action", 10, "Browse", None, None, None),
        ("action", 10, "Browse", None, None, None),
        ("action", 10, "odd", None, None, None),
        ("sale", 10, None, "Audio", 2, 8),
    ]


def test_coverage_lists_products_missing_from_any_table(log, sold, entries):
    assert collect_sorted_rows(find_catalog_coverage_gaps(log, sold, entries)) == [
        (12, True, 1, 0, 0, "unsold"),
        (13, True, 0, 1, 0, "no_activity"),
        (99, False, 1, 0, 0, "unlisted"),
    ]


def test_category_conflicts_include_case_mismatch_and_null_vs_empty(sold, entries):
    result_df = find_category_conflicts(sold, entries)
    assert collect_sorted_rows(result_df) == [
        (None, "", 1, 1, 0),
        ("audio", "Audio", 1, 2, 8),
    ]


def test_revenue_trend_includes_days_without_sales(spark):
    amounts = {1: "14", 3: "7", 8: "-7", 9: None}
    rows = [
        (1, None, 1, 1, amount, at("12:00", day)) for day, amount in amounts.items()
    ]
    actual = collect_sorted_rows(
        revenue.compute_daily_revenue_trend(transactions(spark, rows))
    )
    assert [row[2] for row in actual] == [14, 0, 7, 0, 0, 0, 0, -7]
    assert [row[3] for row in actual] == pytest.approx([14, 7, 7, 5.25, 4.2, 3.5, 3, 0])
    assert [row[4:] for row in actual[-2:]] == [(None, 21), (-21, 14)]


def test_revenue_is_split_across_products_viewed_in_seven_day_lookback(spark):
    views = [
        (5, at("09:00")),
        (5, at("08:00")),
        (6, at("09:00", day=8)),
        (7, at("08:59")),
    ]
    activity_df = activity(spark, [(1, "Browse", *view) for view in views])
    orders = [(1, 5, "9", "09:00"), (1, None, "4", "09:01")]
    orders += [(2, 5, "3", "09:00"), (1, 5, "0", "09:00")]
    rows = [
        (user, "A", product, 1, amount, at(time, 8))
        for user, product, amount, time in orders
    ]
    result_df = attribute_revenue(activity_df, transactions(spark, rows))
    assert collect_sorted_rows(result_df) == [
        (None, 1, 3, 0),
        (5, 1, 4.5, 0),
        (6, 2, 8.5, 4.5),
    ]


def test_price_outliers_differ_from_lower_median_by_more_than_5x(spark):
    sales = [
        (1, "0.19"),
        (1, "0.20"),
        (3, "3.02"),
        (1, "2.00"),
        (1, "5.00"),
        (2, "10.02"),
    ]
    rows = [(1, *sale) for sale in [*sales, (0, "9"), (1, "-9")]] + [
        (2, *s) for s in sales[:4]
    ]
    result_df = pricing.detect_unit_price_outliers(
        transactions(spark, [(1, "A", *r, None) for r in rows])
    )
    assert collect_sorted_rows(result_df) == [(0, 1, 19, 100), (5, 1, 501, 100)]
