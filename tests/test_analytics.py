"""Tests for analytics business rules, using small inputs with hand-computed expected results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, to_date

from tests.support import (
    activity,
    assert_same_rows,
    catalog,
    collect_sorted_rows,
    transactions,
)
from tillroll.analytics import (
    conversion,
    customers,
    engagement,
    pricing,
    revenue,
    timing,
)
from tillroll.analytics.catalog import catalog_history

MONDAY = datetime(2024, 1, 1)


def after(**offset: float) -> datetime:
    return MONDAY + timedelta(**offset)


def sales(spark, rows):
    """Build single-unit sales for one user and category from ``product, revenue, time`` rows."""
    return transactions(
        spark, [(1, "A", product, 1, amount, ts) for product, amount, ts in rows]
    )


def test_user_ranking_tie_handling(spark):
    activity_df = activity(
        spark, [(user, "Browse", 1, None) for user in (3, 3, 3, 2, 2, None, None, 1)]
    )
    assert collect_sorted_rows(
        engagement.top_users_distinct_counts(activity_df, k=2)
    ) == [(None, 2), (3, 3)]
    assert collect_sorted_rows(engagement.top_engaged_users(activity_df, k=3)) == [
        (1, 3, 3),
        (2, None, 2),
        (3, 2, 2),
    ]
    ranks_df = engagement.user_interactions(activity_df).select(
        "user_id", "engagement_rank"
    )
    assert dict(collect_sorted_rows(ranks_df)) == {3: 1, 2: 2, None: 2, 1: 4}


def test_burst_window_includes_start_and_excludes_end(spark, either_size):
    offsets_by_user = {1: [-30, -30, 29.999999], 2: [-30, -30, 30]}
    rows = [
        (user, "", 1, after(seconds=s))
        for user, offsets in offsets_by_user.items()
        for s in offsets
    ]
    result_df = engagement.detect_burst_users(activity(spark, rows), threshold=3)
    assert collect_sorted_rows(result_df) == [(1, 3, after(seconds=-30), 3)]


def test_rolling_windows_count_distinct_users_over_calendar_days(spark):
    visits = [(1, 0), (1, 1), (2, 7), (2, 8), (3, 29)]
    activity_df = activity(
        spark, [(user, "", 1, after(days=day)) for user, day in visits]
    )
    actual = [
        row[1:]
        for row in collect_sorted_rows(
            engagement.count_rolling_active_users(activity_df)
        )
    ]
    assert actual == [
        (1, 1, 1, 1),
        (1, 1, 1, 0),
        (1, 2, 2, 1),
        (1, 1, 2, 0),
        (1, 1, 2, 1),
    ]


def test_category_conversion_is_ratio_of_sums(spark):
    activity_df = activity(
        spark, [(1, "", product, None) for product in (1, 2, 2, 2, 2, 3)]
    )
    rows = [
        (1, category, product, 1, None, None)
        for category, product in zip("ABB", (1, 1, 2))
    ]
    result_df = conversion.category_conversion(activity_df, transactions(spark, rows))
    assert collect_sorted_rows(result_df) == [("", 1, 0, 0.0), ("B", 5, 3, 0.6)]


def test_peak_hour_breaks_ties_by_earliest_hour(spark):
    sales_df = sales(
        spark, [(1, None, after(hours=hours)) for hours in (20, 20, 9, 33, 5)]
    )
    assert collect_sorted_rows(timing.peak_purchase_hour(sales_df)) == [("A", 9, 2)]


def test_anomalies_flag_spikes_and_outages_but_not_seasonality_or_future_dates(spark):
    counts = {day: 30 if day % 7 == 5 else 3 for day in range(40)} | {
        3: 50,
        29: 11,
        30: 10,
        33: 0,
    }
    rows = [
        (1, None, after(days=day))
        for day, count in counts.items()
        for _ in range(count)
    ]
    future_row = (1, None, after(days=90))
    sales_df = sales(spark, [*rows, future_row]).withColumn(
        "file_date", lit(date(2024, 2, 9))
    )
    result_df = timing.detect_daily_sales_anomalies(sales_df).drop(
        "category", "deviation"
    )
    assert collect_sorted_rows(result_df) == [
        (date(2024, 1, 30), 11, 3.0),
        (date(2024, 2, 3), 0, 30.0),
    ]


def test_revenue_preserves_decimal_precision(spark):
    amounts = ["9000000000000000.00", "0.01", "-9000000000000000.00", None]
    result_df = revenue.product_revenue(
        sales(spark, [(1, amount, None) for amount in amounts])
    )
    assert_same_rows(result_df, [(1, 3, Decimal("0.01"), 0.01 / 3)])


def test_top_products_use_latest_catalog_entry(spark):
    entries = [(1, "Old"), (1, None), (2, None), (3, None), (4, "Unsold")]
    catalog_df = catalog(
        spark,
        [(product, "", category, None, "2024-01-01") for product, category in entries],
    )
    sales_df = sales(
        spark, [(1, "5", None), (2, "5", None), (3, "10", None), (9, "99", None)]
    )
    top_products_df = revenue.get_top_products_by_category(sales_df, catalog_df, k=2)
    result_df = top_products_df.select(
        "category", "rank", "product_id", "revenue_share"
    )
    assert collect_sorted_rows(result_df) == [(None, 1, 3, 0.5), (None, 2, 1, 0.25)]


def test_abc_class_ends_at_cumulative_share_threshold(spark):
    sales_df = sales(
        spark,
        [(n, amount, None) for n, amount in enumerate(["80", "15", "5", "0", "-7"])],
    )
    result_df = revenue.classify_products_abc(sales_df).select("rank", "abc_class")
    assert collect_sorted_rows(result_df) == [(1, "A"), (2, "B"), (3, "C")]


def test_previous_rank_can_be_outside_top_k_or_null(spark):
    catalog_df = catalog(
        spark, [(product, "", "A", None, "2024-01-01") for product in range(6)]
    )
    first_week = [(product, "5", MONDAY) for product in range(6)]
    sales_df = sales(
        spark, [*first_week, (5, "1", after(weeks=1)), (5, "1", after(weeks=3))]
    )
    rank_changes = collect_sorted_rows(
        revenue.compute_weekly_rank_changes(sales_df, catalog_df, k=1)
    )
    assert [(row[3], row[5]) for row in rank_changes] == [(0, None), (5, 6), (5, None)]


def test_catalog_history_versions_only_end_of_day_changes(spark):
    prices = [("5", 1), ("9", 2), ("5", 2), (None, 3), (None, 4), ("5", 5)]
    catalog_df = catalog(
        spark, [(1, "Lamp", "A", price, date(2024, 1, day)) for price, day in prices]
    )
    versions_df = catalog_history(catalog_df).select(
        "version_no", "price", F.day("valid_from"), F.day("valid_to")
    )
    assert collect_sorted_rows(versions_df) == [
        (1, 5, 1, 3),
        (2, None, 3, 5),
        (3, 5, 5, None),
    ]


def test_uses_list_price_as_of_sale_date_even_if_null(spark):
    catalog_df = catalog(
        spark, [(1, "", "A", "10", "2024-01-02"), (1, "", "A", None, "2024-01-04")]
    )
    sales_df = sales(spark, [(1, "8", after(days=day)) for day in range(4)])
    assert collect_sorted_rows(
        pricing.compute_list_price_variance(sales_df, catalog_df)
    ) == [(1, 2, 2, 20, 16, 4)]


def test_price_change_date_belongs_to_after_period(spark):
    prices = [("10", 1), ("8", 3), (None, 8), ("9", 9)]
    catalog_df = catalog(
        spark, [(1, "", "A", price, date(2024, 1, day)) for price, day in prices]
    )
    sales_df = sales(spark, [(1, "8", after(days=day)) for day in (-0.5, 0, 2, 3.5, 4)])
    sales_df = sales_df.withColumn("file_date", to_date("transaction_ts"))
    result_df = pricing.compute_price_change_impact(
        activity(spark, []), sales_df, catalog_df, days=2
    )
    assert collect_sorted_rows(result_df) == [
        (1, date(2024, 1, 3), 10, 8, 0, 1, 8, 0, 2, 16, 2, 2)
    ]


def test_price_periods_are_clipped_to_file_date_range(spark):
    catalog_df = catalog(
        spark, [(1, "", "A", "10", "2024-01-01"), (1, "", "A", "8", "2024-01-02")]
    )
    sales_df = sales(spark, [(1, "8", after(days=day)) for day in (-3, 0, 4, 9)])
    activity_df = activity(spark, [(1, "Browse", 1, None)]).withColumn(
        "file_date", lit(date(2024, 1, 6))
    )
    result_df = pricing.compute_price_change_impact(activity_df, sales_df, catalog_df)
    periods_df = result_df.select(
        "days_before", "sales_before", "days_after", "sales_after"
    )
    assert collect_sorted_rows(periods_df) == [(1, 1, 5, 1)]


def test_elasticity_uses_only_within_product_variation(spark):
    rows = [(1, 1, "8"), (1, 4, "16"), (2, 1, "800"), (2, 4, "1600"), (3, 50, "99999")]
    result_df = pricing.compute_price_elasticity(
        transactions(spark, [(1, "A", *sale, None) for sale in rows])
    )
    assert_same_rows(result_df, [("A", 5, 3, -2.0)])


def test_tied_users_get_equal_rfm_scores(spark):
    amounts = ["1", "1", "1", "2", "3"]
    sales_df = transactions(
        spark,
        [(user, "A", 1, 1, amount, MONDAY) for user, amount in enumerate(amounts)],
    )
    scores = collect_sorted_rows(customers.compute_user_rfm_scores(sales_df))
    assert [row[-3:] for row in scores] == [(1, 1, score) for score in (1, 1, 1, 4, 5)]


def test_median_purchase_gap_interpolates_middle_values(spark):
    sales_df = sales(
        spark, [(1, None, after(days=day)) for day in (0, 0.5, 1, 3, 6, 16)]
    )
    assert collect_sorted_rows(customers.compute_repeat_purchase_gaps(sales_df)) == [
        ("A", 1, 1, 4, 4.0, 2.5)
    ]
