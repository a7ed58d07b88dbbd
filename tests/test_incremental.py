"""Test that incremental loads are idempotent and independent of delivery batching and order."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    stopped_before_commit,
)
from tillroll.crosscheck import load_crosscheck_sql
from tillroll.functions.measures import cast_money_to_double
from tillroll.plans import incremental
from tillroll.sources.deliveries import delivery_dates, split_into_loads
from tillroll.sources.tables import Shop
from tillroll.storage.versioned import VersionedTable

JOBS = {
    "catalog_upsert": (incremental.upsert_catalog, ["catalog"]),
    "transactions_upsert": (incremental.upsert_transactions, ["transactions"]),
    "daily_sales_backfill": (incremental.backfill_daily_sales, ["transactions"]),
    "incremental_product_conversion": (
        incremental.add_to_conversion_totals,
        ["activity", "transactions"],
    ),
}


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_out_of_order_interrupted_and_replayed_loads(
    spark, awkward_shop, tmp_path, name
):
    job, table_names = JOBS[name]
    input_dfs = [
        getattr(Shop(spark, awkward_shop), table_name) for table_name in table_names
    ]
    earliest_load, _, latest_load = split_into_loads(*input_dfs, loads=3)
    path = str(tmp_path)

    job(*latest_load, path)
    committed_rows = collect_sorted_rows(VersionedTable(spark, path).read())
    with stopped_before_commit(tmp_path):
        job(*earliest_load, path)
    assert collect_sorted_rows(VersionedTable(spark, path).read()) == committed_rows

    job(*earliest_load, path)
    result_df = job(*input_dfs, path)
    assert_matches_sql(
        cast_money_to_double(result_df), load_crosscheck_sql(name), awkward_shop
    )


def test_late_delivery_rewrites_only_affected_partitions(spark, awkward_shop, tmp_path):
    sales_df = Shop(spark, awkward_shop).transactions
    is_late = col("file_date") == date(2024, 4, 4)
    files_before = incremental.backfill_daily_sales(
        sales_df.filter(~is_late), str(tmp_path)
    ).inputFiles()
    files_after = incremental.backfill_daily_sales(
        sales_df.filter(is_late), str(tmp_path)
    ).inputFiles()
    rewritten_partitions = {
        path.split("/")[-2] for path in set(files_before) ^ set(files_after)
    }
    assert rewritten_partitions == {"sale_date=2024-03-10"}


def test_sales_with_null_timestamp_are_quarantined_exactly_once(
    spark, awkward_shop, tmp_path
):
    sales_df = Shop(spark, awkward_shop).transactions
    with stopped_before_commit(tmp_path):
        incremental.backfill_daily_sales(sales_df, str(tmp_path))
    incremental.backfill_daily_sales(sales_df, str(tmp_path))
    undated_df = incremental.open_undated_sales(spark, str(tmp_path)).read()
    assert_same_rows(undated_df, sales_df.filter("transaction_ts IS NULL"))


def test_split_into_loads_includes_each_delivery_once_in_order(spark, awkward_shop):
    catalog_df = Shop(spark, awkward_shop).catalog
    dates_per_load = [
        delivery_dates(*load) for load in split_into_loads(catalog_df, loads=3)
    ]
    assert len(dates_per_load) == 3 and sum(dates_per_load, []) == delivery_dates(
        catalog_df
    )


@pytest.mark.parametrize("name", sorted(JOBS.keys() - {"daily_sales_backfill"}))
def test_daily_load_writes_one_row_per_incoming_key(spark, sample_shop, tmp_path, name):
    job, table_names = JOBS[name]
    input_dfs = [
        getattr(Shop(spark, sample_shop), table_name) for table_name in table_names
    ]
    is_latest = col("file_date") == delivery_dates(*input_dfs)[-1]
    files_before = set(
        job(*(df.filter(~is_latest) for df in input_dfs), str(tmp_path)).inputFiles()
    )
    result_df = job(*(df.filter(is_latest) for df in input_dfs), str(tmp_path))
    written_count = spark.read.parquet(
        *set(result_df.inputFiles()) - files_before
    ).count()
    key_col = result_df.columns[0]
    incoming_keys = {
        row
        for df in input_dfs
        for row in collect_sorted_rows(df.filter(is_latest).select(key_col))
    }
    assert (
        files_before < set(result_df.inputFiles())
        and written_count == len(incoming_keys) < result_df.count() / 3
    )
