"""Tests that closed months are immutable and late-arriving data is posted as adjustments."""

from datetime import date

from tests.support import (
    assert_matches_sql,
    collect_sorted_rows,
    stopped_before_commit,
    table,
)
from tillroll.crosscheck import load_crosscheck_sql
from tillroll.functions.measures import cast_money_to_double
from tillroll.plans.closing import close_months
from tillroll.schemas import TRANSACTIONS
from tillroll.sources.tables import Shop

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)


def test_correction_reclassifies_sale_and_duplicate_posts_no_adjustment(
    spark, tmp_path
):
    deliveries = [
        (1, "A", "5", 1),
        (2, "B", "3", 1),
        (1, "B", "4", 2),
        (2, "B", "3", 3),
    ]
    rows = [
        (
            sale_id,
            1,
            category,
            1,
            1,
            amount,
            "2024-01-09 10:00:00",
            date(2024, month, 20),
        )
        for sale_id, category, amount, month in deliveries
    ]
    assert collect_sorted_rows(
        close_months(table(spark, TRANSACTIONS, rows), str(tmp_path))
    ) == [
        (JANUARY, JANUARY, "A", 1, 5, 1, 5),
        (JANUARY, JANUARY, "B", 1, 3, 1, 3),
        (FEBRUARY, JANUARY, "A", 0, 0, -1, -5),
        (FEBRUARY, JANUARY, "B", 2, 7, 1, 4),
    ]


def test_monthly_close_is_incremental_restartable_and_idempotent(
    spark, sample_shop, tmp_path
):
    sales_df = Shop(spark, sample_shop).transactions
    ledger_path = str(tmp_path)
    initial_df = close_months(sales_df, ledger_path, through=date(2024, 3, 30))
    assert collect_sorted_rows(initial_df.select("close_month").distinct()) == [
        (JANUARY,),
        (FEBRUARY,),
    ]
    with stopped_before_commit(tmp_path):
        close_months(sales_df, ledger_path)
    close_months(sales_df, ledger_path)
    final_df = close_months(sales_df, ledger_path)
    assert set(initial_df.inputFiles()) < set(final_df.inputFiles())
    assert_matches_sql(
        cast_money_to_double(final_df),
        load_crosscheck_sql("monthly_sales_close"),
        sample_shop,
    )
