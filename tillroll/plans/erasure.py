"""Erasure of dormant users from the stored fact tables.

Both tables are partitioned by delivery week, and only partitions containing a dormant user are
rewritten. A partially erased user stays dormant and other users are unaffected, so an interrupted
erasure can be completed by rerunning it.
"""

from collections.abc import Callable
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, isnull, lit, when

from tillroll.analytics.facts import SOURCE_ACTION, SOURCE_SALE, union_tagged_facts
from tillroll.errors import BadInputError, UnfinishedErasureError
from tillroll.functions.clock import week_start
from tillroll.functions.keys import all_not_null
from tillroll.functions.measures import cast_money_to_double
from tillroll.operators.skew import join_lookup, materialize_sized
from tillroll.plans.incremental import apply_new_deliveries
from tillroll.session import run_concurrently
from tillroll.sources.tables import Shop
from tillroll.storage.scratch import materialize_with_metrics, release, scratch_output
from tillroll.storage.versioned import VersionedTable

_TABLE_NAME_BY_KIND = {SOURCE_ACTION: "activity", SOURCE_SALE: "transactions"}


def _open_fact_tables(spark: SparkSession, store: str) -> list[VersionedTable]:
    return [
        VersionedTable(spark, f"{store}/{name}", "file_week")
        for name in _TABLE_NAME_BY_KIND.values()
    ]


def store_facts(activity: DataFrame, transactions: DataFrame, store: str) -> None:
    """Append new deliveries, unchanged, to the stored ``activity`` and ``transactions`` tables."""

    def load_table(table: VersionedTable, source_df: DataFrame) -> None:
        def append_batch(progress: dict, batch_df: DataFrame) -> None:
            table.append(
                batch_df.withColumn("file_week", week_start("file_date")), progress
            )

        apply_new_deliveries(table, append_batch, source_df)

    spark = activity.sparkSession
    activity_table, transactions_table = _open_fact_tables(spark, store)
    run_concurrently(
        spark,
        partial(load_table, activity_table, activity),
        partial(load_table, transactions_table, transactions),
    )


def erase_dormant_users(spark: SparkSession, store: str, days: int = 120) -> None:
    """Delete dormant users' stored activity and set ``user_id`` to null on their transactions.

    A user is dormant if their latest delivery across both tables is more than ``days`` days before
    the latest delivery overall. Rows with a null user id are retained, as are all transactions and
    their revenue.

    On success, no file in either table contains an erased id, so older versions cannot be read. The
    job only deletes files written by the current run. Superseded directories from earlier runs are
    listed in an `UnfinishedErasureError`, raised on every run until they are removed.
    """
    if days < 0:
        raise BadInputError("the days of dormancy cannot be negative")
    activity_table, transactions_table = _open_fact_tables(spark, store)
    with ExitStack() as cleanup_stack:
        user_weeks_df, metrics = materialize_with_metrics(
            union_tagged_facts(activity_table.read(), transactions_table.read())
            .groupBy("user_id", "source", "file_week")
            .agg(F.max("file_date").alias("file_date")),
            latest=F.max("file_date"),
        )
        cleanup_stack.callback(release, user_weeks_df)
        days_inactive = datediff(lit(metrics["latest"]), F.max("file_date")).alias(
            "away"
        )
        users_df = (
            user_weeks_df.filter(all_not_null("user_id"))
            .groupBy("user_id")
            .agg(days_inactive)
        )
        dormant_df, dormant_size = materialize_sized(
            users_df.filter(col("away") > days)
        )
        cleanup_stack.callback(release, dormant_df)

        def rewrite_partitions(
            table: VersionedTable, source: str, erase_fn: Callable[..., DataFrame]
        ) -> None:
            dormant_weeks_df = user_weeks_df.filter(col("source") == source).join(
                dormant_df, "user_id", "left_semi"
            )
            if affected_partitions := table.partitions_of(dormant_weeks_df):
                affected_df = table.read(affected_partitions)
                marked = join_lookup(
                    affected_df, dormant_df, ["user_id"], "left", dormant_size
                )
                table.replace(
                    erase_fn(marked).select(*affected_df.columns),
                    affected_partitions,
                    table.progress(),
                )
            table.free_own_loads()

        run_concurrently(
            spark,
            partial(
                rewrite_partitions,
                activity_table,
                SOURCE_ACTION,
                _drop_dormant_user_rows,
            ),
            partial(
                rewrite_partitions,
                transactions_table,
                SOURCE_SALE,
                _nullify_dormant_user_ids,
            ),
        )
    if stale_paths := activity_table.unused_loads() + transactions_table.unused_loads():
        raise UnfinishedErasureError(stale_paths)


def _drop_dormant_user_rows(marked: DataFrame) -> DataFrame:
    return marked.filter(isnull("away"))


def _nullify_dormant_user_ids(marked: DataFrame) -> DataFrame:
    return marked.withColumn("user_id", when(isnull("away"), col("user_id")))


def read_stored_facts(spark: SparkSession, store: str) -> DataFrame:
    """Union both fact tables, with the table name as ``source`` and the row id as ``record_id``."""
    source = when(
        col("source") == SOURCE_ACTION, _TABLE_NAME_BY_KIND[SOURCE_ACTION]
    ).otherwise(_TABLE_NAME_BY_KIND[SOURCE_SALE])
    return union_tagged_facts(
        *(table.read() for table in _open_fact_tables(spark, store))
    ).select(
        source.alias("source"),
        coalesce("log_id", "transaction_id").alias("record_id"),
        "user_id",
        "product_id",
        "activity_type",
        "category",
        "quantity",
        "revenue",
        "event_ts",
        "file_date",
    )


def erase_dormant_users_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored copies of both fact tables after erasing users inactive for over 120 days."""
    shop = Shop(spark, data_dir)
    store = scratch_output(spark)
    store_facts(shop.activity, shop.transactions, store)
    erase_dormant_users(spark, store)
    return cast_money_to_double(read_stored_facts(spark, store))
