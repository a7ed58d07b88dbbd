"""Streaming sales metrics per category."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import to_date

from tillroll.analytics.catalog import get_current_categories
from tillroll.analytics.facts import (
    fact_aggregates,
    rollup_aggregates,
    union_tagged_facts,
)
from tillroll.analytics.timing import hourly_purchases, mark_peak_hours
from tillroll.functions.keys import all_not_null
from tillroll.functions.measures import conversion_rate, cast_money_to_double
from tillroll.operators.skew import join_lookup, materialize_sized
from tillroll.sources.lines import stream_lines
from tillroll.sources.records import is_timed_purchase, parse_transactions
from tillroll.sources.tables import Shop
from tillroll.storage.scratch import scratch_folder, scratch_output
from tillroll.storage.versioned import VersionedTable
from tillroll.streaming.runner import StreamJob, replay, build_update_job


def peak_hours(transaction_lines: DataFrame, output: str) -> StreamJob:
    """Build a job that maintains hourly purchase counts and each category's peak hour.

    Malformed lines are skipped. The result has only 24 counts per category, so each batch adds its
    counts and rewrites the table.
    """
    table = VersionedTable(transaction_lines.sparkSession, output)

    def merge_counts(counts_df: DataFrame) -> DataFrame:
        hourly_df = counts_df.groupBy("category", "hour").agg(
            F.sum("purchases").alias("purchases")
        )
        return mark_peak_hours(hourly_df)

    def process_batch(purchases_df: DataFrame, progress: dict) -> None:
        table.merge(hourly_purchases(purchases_df), merge_counts, progress)

    return build_update_job(
        parse_transactions(transaction_lines).filter(is_timed_purchase()),
        table,
        process_batch,
    )


def category_conversion(
    activity: DataFrame, transactions: DataFrame, output: str, catalog: DataFrame
) -> StreamJob:
    """Build a job that maintains daily conversion rates per category.

    Each batch is joined to the static ``catalog`` with `join_lookup`. A stream-static join would
    send all rows for a best seller to one task once the catalog is too large to broadcast.
    """
    table = VersionedTable(activity.sparkSession, output)
    categories_df, lookup_size = materialize_sized(get_current_categories(catalog))
    group_keys = "event_date", "category"
    facts_df = (
        union_tagged_facts(activity, transactions)
        .filter(all_not_null("event_ts"))
        .select(
            to_date("event_ts").alias("event_date"), "product_id", "source", "revenue"
        )
    )

    def merge_totals(totals_df: DataFrame) -> DataFrame:
        summed_df = totals_df.groupBy(*group_keys).agg(*rollup_aggregates())
        return summed_df.select(
            *group_keys, "interactions", "sales", conversion_rate(), "total_revenue"
        )

    def process_batch(batch_df: DataFrame, progress: dict) -> None:
        enriched_df = join_lookup(
            batch_df, categories_df, ["product_id"], "left", lookup_size
        )
        totals_df = (
            enriched_df.fillna({"category": ""})
            .groupBy(*group_keys)
            .agg(*fact_aggregates())
        )
        table.merge(totals_df, merge_totals, progress)

    return build_update_job(facts_df, table, process_batch)


def stream_peak_hour_files_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived files in two loads and return hourly purchase counts and peak hours."""
    archive_df = Shop(spark, data_dir).transaction_lines
    landing_dir = scratch_folder(spark, "landing")
    job = peak_hours(stream_lines(spark, landing_dir), scratch_output(spark))
    in_first_load = F.hash("file_name") < 0
    for load_filter in (in_first_load, ~in_first_load):
        archive_df.filter(load_filter).select("line").write.mode("append").text(
            landing_dir
        )
        job.start().awaitTermination()
    return job.result()


def stream_category_conversion_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all activity and sales, and return daily conversion rates per category."""
    shop = Shop(spark, data_dir)
    build_job = partial(category_conversion, catalog=shop.catalog)
    return cast_money_to_double(replay(build_job, shop.activity, shop.transactions))
