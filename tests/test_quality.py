"""Test data quality reports against hand-computed results. The malformed lines are synthetic."""

from datetime import date

import pytest

from tests.support import collect_sorted_rows, table
from tillroll.analytics import quality
from tillroll.schemas import ACTIVITY, TRANSACTIONS

TIME = "2024-01-01 09:00:00"
LINES = [
    "TransactionID,UserID,Category,ProductID,Quantity,Revenue,Timestamp",
    f"1,u,Audio,p,1,5.00,{TIME}",
    f"2,u,Audio,p,1,n/a,{TIME}",
    f'3,u,"Home, Garden",p,two,5.00,{TIME}',
    "4,u,Audio,p,1,5.00,yesterday",
    "",
    f"5,u,Audio,p,1,5.00,{TIME},extra",
    f"6,u,Audio,p,1,5.00,{TIME},,",
    "7,u,Audio,p,1,",
]


@pytest.fixture
def lines(spark):
    rows = [
        (line_id, "a" if line_id < 5 else "b", line)
        for line_id, line in enumerate(LINES)
    ]
    return table(spark, "line_id long, file_name string, line string", rows)


def test_parse_errors_include_short_lines_and_invalid_revenue_but_not_headers(lines):
    result_df = quality.count_transaction_parse_errors(lines)
    assert collect_sorted_rows(result_df) == [
        ("a", 1, 0, 1, 3, 1),
        ("b", 0, 1, 1, 2, 2),
    ]


def test_line_acceptance_audit_applies_per_report_rules(lines):
    assert collect_sorted_rows(quality.audit_line_acceptance(lines)) == [
        ("fatal", "skipped", "used", 1, 3),
        ("fatal", "used", "error", 1, 2),
        ("skipped", "skipped", "error", 2, 5),
        ("skipped", "skipped", "skipped", 1, 0),
        ("used", "skipped", "used", 2, 4),
        ("used", "used", "used", 2, 1),
    ]


def test_delivery_profile_reports_duplicates_conflicts_resends_and_delays(spark):
    first_date = date(2024, 1, 1)
    second_date = date(2024, 1, 4)
    activity_rows = [
        (1, 7, "", 5, TIME, first_date),
        (1, 7, "", 5, TIME, second_date),
        (1, 7, "", 5, TIME, second_date),
        (2, None, "Browse", 5, None, second_date),
        (2, None, "Browse", 6, "2024-01-09 00:00:00", second_date),
    ]
    sales_rows = [(1, 7, "A", 5, 1, "1", None, second_date)]
    result_df = quality.profile_delivery_quality(
        table(spark, ACTIVITY, activity_rows), table(spark, TRANSACTIONS, sales_rows)
    )
    assert collect_sorted_rows(result_df) == [
        ("activity", first_date, 1, 0, 0, 0, 0, 0, 0),
        ("activity", second_date, 4, 1, 1, 1, 2, 2, 3),
        ("transactions", second_date, 1, 0, 0, 0, 1, 0, None),
    ]
