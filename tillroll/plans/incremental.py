"""Incremental table updates that apply new deliveries without rescanning history.

A delivery is all rows with the same ``file_date``, and a load is a batch of complete deliveries.
Loads are atomic and idempotent, and may arrive out of order. Tables keyed by product or transaction
are merge-on-read: each load appends only its own changes. Daily totals are small, so the days
affected by a load are rewritten.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_date

from tillroll.analytics.catalog import DETAIL_COLUMNS, catalog_history
from tillroll.analytics.conversion import (
    compute_conversion_from_totals,
    compute_partial_product_totals,
)
from tillroll.analytics.estimates import (
    estimate_active_users,
    build_daily_user_summaries,
    merge_user_summaries,
)
from tillroll.functions.keys import all_not_null
from tillroll.functions.measures import cast_money_to_double, total
from tillroll.schemas import MONEY_TOTAL, TRANSACTIONS
from tillroll.session import session_settings, run_concurrently
from tillroll.sources.deliveries import delivery_dates, split_into_loads
from tillroll.sources.tables import Shop
from tillroll.storage.files import new_output
from tillroll.storage.scratch import scratch_output
from tillroll.storage.versioned import MergeSpec, VersionedTable

# Deduplication order per transaction id: the greatest row by these columns is kept; nulls sort lowest.
PRECEDENCE = (
    "file_date",
    "revenue",
    "transaction_ts",
    "quantity",
    "product_id",
    "user_id",
    "category",
)
_LATEST_ENTRY_MERGE = MergeSpec(
    ["product_id"],
    {
        **{name: f"max_by({name}, entry_id)" for name in ("entry_id", *DETAIL_COLUMNS)},
        "first_file_date": "min(first_file_date)",
    },
)
_LATEST_TRANSACTION_MERGE = MergeSpec(
    ["transaction_id"],
    {name: f"max(struct({', '.join(PRECEDENCE)})).{name}" for name in PRECEDENCE},
)
_PRODUCT_TOTALS_MERGE = MergeSpec(
    ["product_id"],
    {
        "category": "coalesce(max(category), '')",
        "interactions": "sum(interactions)",
        "sales": "sum(sales)",
        "total_revenue": f"sum(total_revenue)::{MONEY_TOTAL.simpleString()}",
    },
)
# By default a task falls back to sort-based aggregation at 128 (day, category) groups.
# Holding 4096 groups takes 32 MB.
_SKETCH_AGGREGATION_CONF = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096"
}


def upsert_catalog(entries: DataFrame, table: str) -> DataFrame:
    """Upsert catalog entries, keeping each product's highest ``entry_id``, and return the table."""
    products_table = VersionedTable(
        entries.sparkSession, table, fold=_LATEST_ENTRY_MERGE
    )
    first_file_date = col("file_date").alias("first_file_date")
    products_table.append(
        entries.select("product_id", "entry_id", *DETAIL_COLUMNS, first_file_date)
    )
    return products_table.read()


def upsert_transactions(transactions: DataFrame, table: str) -> DataFrame:
    """Upsert transactions by id and return the table.

    Resent rows are deduplicated, and a correction in a later delivery replaces the entire row.
    """
    transactions_table = VersionedTable(
        transactions.sparkSession, table, fold=_LATEST_TRANSACTION_MERGE
    )
    transactions_table.append(transactions.select(*TRANSACTIONS.names))
    return transactions_table.read().select(*TRANSACTIONS.names)


def add_to_conversion_totals(
    activity: DataFrame, transactions: DataFrame, table: str
) -> DataFrame:
    """Add new deliveries to the stored per-product totals and return the conversion report."""
    totals_table = VersionedTable(
        activity.sparkSession, table, fold=_PRODUCT_TOTALS_MERGE
    )

    def append_batch(progress: dict, *batch_dfs: DataFrame) -> None:
        totals_table.append(compute_partial_product_totals(*batch_dfs), progress)

    apply_new_deliveries(totals_table, append_batch, activity, transactions)
    return compute_conversion_from_totals(totals_table.read())


def add_to_user_summaries(
    activity: DataFrame, catalog: DataFrame, table: str
) -> DataFrame:
    """Merge new deliveries into the stored daily user sketches and return active user estimates."""
    summaries_table = VersionedTable(activity.sparkSession, table)

    def merge_batch(progress: dict, batch_df: DataFrame) -> None:
        updates_df = build_daily_user_summaries(batch_df, catalog)
        summaries_table.merge(
            updates_df, lambda df: merge_user_summaries(df, "day"), progress
        )

    with session_settings(activity.sparkSession, _SKETCH_AGGREGATION_CONF):
        apply_new_deliveries(summaries_table, merge_batch, activity)
    return estimate_active_users(summaries_table.read())


def backfill_daily_sales(transactions: DataFrame, table: str) -> DataFrame:
    """Merge new deliveries into a table of sales by day and category, and return it.

    Late-arriving rows are always attributed to their sale date. Rows with a null timestamp are
    quarantined; see `open_undated_sales`.
    """
    spark = transactions.sparkSession
    daily_table = VersionedTable(spark, table, "sale_date", small_partitions=True)
    quarantine_table = open_undated_sales(spark, table)

    def aggregate_daily_sales(df: DataFrame) -> DataFrame:
        return df.groupBy("sale_date", "category").agg(
            F.sum("sales").alias("sales"),
            total("total_revenue").cast(MONEY_TOTAL).alias("total_revenue"),
            F.sum("late_sales").alias("late_sales"),
            F.max("last_file_date").alias("last_file_date"),
        )

    def merge_batch(progress: dict, batch_df: DataFrame) -> None:
        sale_date = to_date("transaction_ts")
        updates_df = batch_df.filter(all_not_null("transaction_ts")).select(
            sale_date.alias("sale_date"),
            "category",
            lit(1).alias("sales"),
            col("revenue").alias("total_revenue"),
            (col("file_date") > sale_date).cast("int").alias("late_sales"),
            col("file_date").alias("last_file_date"),
        )
        daily_table.merge(updates_df, aggregate_daily_sales, progress)

    def quarantine_batch(progress: dict, batch_df: DataFrame) -> None:
        quarantine_table.append(batch_df, progress)

    undated_df = transactions.filter(~all_not_null("transaction_ts"))
    run_concurrently(
        spark,
        lambda: apply_new_deliveries(quarantine_table, quarantine_batch, undated_df),
        lambda: apply_new_deliveries(daily_table, merge_batch, transactions),
    )
    return daily_table.read()


def open_undated_sales(spark: SparkSession, table: str) -> VersionedTable:
    """Open the table of null-timestamp transactions quarantined by `backfill_daily_sales`."""
    return VersionedTable(spark, f"{table}/quarantine")


def apply_new_deliveries(
    table: VersionedTable, apply_fn: Callable[..., None], *source_dfs: DataFrame
) -> None:
    """Call ``apply_fn`` with the progress to commit and the deliveries not yet in ``table``."""
    applied_dates = set(table.progress().get("deliveries", []))
    new_dates = [day for day in delivery_dates(*source_dfs) if day not in applied_dates]
    if new_dates or not table.exists():
        progress = {"deliveries": sorted(applied_dates.union(new_dates))}
        apply_fn(
            progress,
            *(df.filter(col("file_date").isin(new_dates)) for df in source_dfs),
        )


def write_catalog_history(catalog: DataFrame, output: str) -> DataFrame:
    """Write product versions with their validity dates (SCD Type 2) to a new table and return it."""
    spark = catalog.sparkSession
    history_df = catalog_history(catalog)
    with new_output(spark, output) as staging_dir:
        history_df.write.parquet(staging_dir)
    return spark.read.schema(history_df.schema).parquet(output)


def replay_incremental_job(
    job: Callable[..., DataFrame], *source_dfs: DataFrame
) -> DataFrame:
    """Run a job on each load in turn, starting from an empty table, and return the final result."""
    table_path = scratch_output(source_dfs[0].sparkSession)
    results = [
        job(*batch_dfs, table_path) for batch_dfs in split_into_loads(*source_dfs)
    ]
    return cast_money_to_double(results[-1])


def catalog_upsert_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product table after upserting all catalog deliveries."""
    return replay_incremental_job(upsert_catalog, Shop(spark, data_dir).catalog)


def catalog_history_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored history of each product's name, category and price."""
    catalog = Shop(spark, data_dir).catalog
    return cast_money_to_double(write_catalog_history(catalog, scratch_output(spark)))


def transactions_upsert_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions table after upserting all deliveries, resends and corrections."""
    return replay_incremental_job(
        upsert_transactions, Shop(spark, data_dir).transactions
    )


def incremental_product_conversion_query(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return the conversion totals after incrementally loading all deliveries."""
    shop = Shop(spark, data_dir)
    return replay_incremental_job(
        add_to_conversion_totals, shop.activity, shop.transactions
    )


def approx_active_users_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active users per category and period from stored daily summaries."""
    shop = Shop(spark, data_dir)
    return add_to_user_summaries(shop.activity, shop.catalog, scratch_output(spark))


def daily_sales_backfill_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales by category after loading all deliveries, including late-arriving rows."""
    return replay_incremental_job(
        backfill_daily_sales, Shop(spark, data_dir).transactions
    )
