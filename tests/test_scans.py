"""Test that the core reports prune columns and partially aggregate before shuffling."""

import re

import pytest

from tests.support import get_physical_plan
from tillroll.queries import all_queries

COLUMNS_READ = {
    "top_users_distinct_counts": [{"user_id"}],
    "top_engaged_users": [{"user_id"}],
    "peak_purchase_hour": [{"category", "transaction_ts"}],
    "product_revenue": [{"product_id", "revenue"}],
    "product_conversion": [{"product_id"}, {"product_id", "category", "revenue"}],
    "category_conversion": [{"product_id"}, {"product_id", "category"}],
}


@pytest.mark.parametrize("name", COLUMNS_READ)
def test_each_table_is_scanned_once_with_column_pruning(spark, sample_shop, name):
    plan = get_physical_plan(all_queries()[name](spark, sample_shop))
    read_schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert [
        set(re.findall(r"(\w+):", schema)) for schema in read_schemas
    ] == COLUMNS_READ[name]


@pytest.mark.parametrize("name", COLUMNS_READ)
def test_fact_tables_are_hash_aggregated_before_first_shuffle(spark, sample_shop, name):
    first_stage = get_physical_plan(all_queries()[name](spark, sample_shop)).rpartition(
        "Exchange"
    )[2]
    assert (
        re.search(r"HashAggregate.*partial_", first_stage) and "Sort" not in first_stage
    )
