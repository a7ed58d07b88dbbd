"""Tests that the bulk basket optimizations give the same results as enumerating all pairs."""

from datetime import datetime, timedelta
from random import Random

import pytest

from tests.shops import write_shop_tables
from tests.support import FIRST_DAY, collect_sorted_rows, transactions
from tillroll.analytics import baskets


def make_basket_transactions(basket_items: list[list[int]]) -> list[tuple]:
    """Build transaction rows for a single user, with one basket of products per day."""
    return [
        (1, "Audio", product, 1, "1.00", datetime(2024, 1, 1) + timedelta(day))
        for day, products in enumerate(basket_items)
        for product in products
    ]


@pytest.fixture(scope="module")
def reseller_shop(tmp_path_factory) -> str:
    """Write small baskets plus bulk ones that overlap slightly, heavily or only in trailing IDs."""
    rng = Random(4)
    basket_items = [
        rng.sample(range(0, 400, 13), rng.randint(1, 5)) for _ in range(150)
    ]
    basket_items += [rng.sample(range(400), 70) for _ in range(9)]
    basket_items += [
        [*range(1000 + 50 * n, 1100 + 50 * n), 2001, 2002, 2003, 2004] for n in range(5)
    ]
    basket_items += [
        [*range(3000, 3050), *range(3100, 3110)],
        range(3000, 3050),
        range(3100, 3110),
    ]
    basket_items += [[5, 6] * 40]
    rows = [
        (sale_id, *sale, FIRST_DAY)
        for sale_id, sale in enumerate(make_basket_transactions(basket_items))
    ]
    return write_shop_tables(
        tmp_path_factory.mktemp("reseller"), {"shop_transactions": rows}
    )


def test_duplicate_rows_do_not_count_toward_bulk_threshold(spark):
    daily_baskets = baskets.build_daily_baskets(
        transactions(spark, make_basket_transactions([[5, 6] * 500]))
    )
    assert (daily_baskets.bulk, daily_baskets.count) == (None, 1)


def test_bulk_baskets_avoid_pair_explosion(spark):
    size = 40_000
    daily_baskets = baskets.build_daily_baskets(
        transactions(spark, make_basket_transactions([range(size)] * 2))
    )
    co_purchases_df = (
        baskets.find_bought_together(daily_baskets)
        .groupBy("other_product_id", "baskets")
        .count()
    )
    assert collect_sorted_rows(co_purchases_df) == [
        (0, 2, size - 1),
        (1, 2, size - 1),
        (2, 2, size - 1),
        (3, 2, 3),
    ]
    families_df = (
        baskets.find_product_families(daily_baskets)
        .groupBy("family_id", "family_size")
        .count()
    )
    assert collect_sorted_rows(families_df) == [(0, size, size)]


def test_frequent_itemsets_require_min_support_of_five_baskets(spark):
    basket_items = [[2, 9, 10]] * 5 + [[2, 9, 9]] + [[2, 4]] * 4
    result_df = baskets.find_frequent_itemsets(
        baskets.build_daily_baskets(
            transactions(spark, make_basket_transactions(basket_items))
        )
    )
    assert collect_sorted_rows(result_df) == [
        ("2,10", 2, 5, 0.5),
        ("2,9", 2, 6, 0.6),
        ("2,9,10", 3, 5, 0.5),
        ("9,10", 2, 5, 0.5),
    ]
