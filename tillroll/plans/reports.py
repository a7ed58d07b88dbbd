"""Batch jobs that build the four standard text reports from raw CSV files.

Each job scans its fact files once. It fails if the output directory already exists, and publishes
its output only when complete. Every input path may be a file, a directory or a glob.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, lit, when

from tillroll.analytics.conversion import (
    combine_product_totals,
    compute_conversion_from_totals,
)
from tillroll.analytics.engagement import top_engaged_users, top_users_distinct_counts
from tillroll.analytics.quality import find_fatal_lines
from tillroll.analytics.revenue import get_best_sellers
from tillroll.analytics.timing import peak_purchase_hour
from tillroll.functions.measures import cast_money_to_double, total
from tillroll.operators.ranking import sort_rows, top_k
from tillroll.session import run_concurrently
from tillroll.sinks import reports
from tillroll.sinks.export import export_csv
from tillroll.sinks.quarantine import fail_on_rejects, write_quarantine
from tillroll.sources import records
from tillroll.sources.archive import restore_files, restore_lines, restore_ordered_files
from tillroll.sources.lines import read_lines, read_ordered_lines
from tillroll.sources.records import ACCEPTED, BAD_PRICE, BAD_REVENUE, SHORT_LINE
from tillroll.sources.results import read_report, read_results
from tillroll.sources.tables import Shop
from tillroll.storage.files import new_output
from tillroll.storage.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_output,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Report:
    """A job's output rows and its counts of rejected input lines."""

    rows: DataFrame
    counters: dict[str, int] = field(default_factory=dict)


def run_engaged_users(
    spark: SparkSession,
    activity: str,
    output: str,
    k: int = 10,
    keep_ties: bool = False,
) -> Report:
    """Report one user for each of the top ``k`` distinct interaction counts, in descending order.

    With ``keep_ties``, report the top ``k`` users instead, even if several share a count.
    """
    get_top_users = top_engaged_users if keep_ties else top_users_distinct_counts
    with new_output(spark, output) as staging_dir:
        users_df = get_top_users(records.read_activity(spark, activity), k)
        sort_keys = [desc("interactions"), "user_id"]
        reports.write_report(
            users_df, staging_dir, reports.engagement_line(), sort_keys
        )
    column_types = {"user_id": "string", "interactions": "long"}
    return Report(read_report(spark, output, reports.ENGAGEMENT_FORMAT, column_types))


def run_product_conversion(
    spark: SparkSession,
    activity: str,
    transactions: str,
    output: str,
    strict: bool = True,
    revenue_label: str = reports.REVENUE_LABEL,
) -> Report:
    """Report each product's conversion rate and revenue, sorted by product id.

    A sale with an invalid revenue raises in strict mode and is quarantined otherwise.
    """
    line_expr = reports.conversion_line(revenue_label)

    def write_conversion_report(
        products_df: DataFrame, max_rows: int, output_dir: str
    ) -> DataFrame:
        reports.write_report(
            products_df, output_dir, line_expr, ["product_id"], max_rows
        )
        return products_df

    return report_conversion(
        spark, activity, transactions, output, strict, write_conversion_report
    )


def report_conversion(
    spark: SparkSession,
    activity: str,
    transactions: str,
    output: str,
    strict: bool,
    write_fn: Callable[[DataFrame, int, str], DataFrame],
) -> Report:
    """Aggregate raw activity and transactions by product in one pass and write a report.

    ``write_fn`` receives the conversion metrics, an upper bound on their row count and an output
    directory, and returns the report rows.
    """
    with new_output(spark, output) as staging_dir:
        transactions_df = records.read_transactions(spark, transactions)
        interactions_df = (
            records.read_activity(spark, activity, min_fields=4)
            .groupBy("product_id", lit(ACCEPTED).alias("verdict"))
            .agg(count("*").alias("interactions"))
        )
        sales_df = records.aggregate_sales(transactions_df, "product_id", "category")
        partial_totals_df = sales_df.unionByName(
            interactions_df, allowMissingColumns=True
        )
        totals_df, metrics = materialize_with_metrics(
            combine_product_totals(partial_totals_df, "verdict", "file_name", "line"),
            count=count("*"),
        )
        rejected_df = records.filter_rejected(totals_df, BAD_REVENUE)
        if strict:
            fail_on_rejects(rejected_df)
        report_df, quarantined_count = run_concurrently(
            spark,
            lambda: write_fn(
                compute_conversion_from_totals(records.accepted(totals_df)),
                metrics["count"],
                staging_dir,
            ),
            lambda: (
                0
                if strict
                else write_quarantine(rejected_df, staging_dir, copies="sales")
            ),
        )
    return Report(report_df, {"quarantined_sales": quarantined_count})


def run_peak_hours(spark: SparkSession, transactions: str, output: str) -> Report:
    """Report each category's peak purchase hour, sorted by category. Invalid lines are skipped."""
    with new_output(spark, output) as staging_dir:
        peak_hours_df = peak_purchase_hour(
            records.read_timed_purchases(spark, transactions)
        )
        reports.write_report(
            peak_hours_df, staging_dir, reports.peak_hour_line(), ["category"]
        )
    column_types = {"category": "string", "peak_hour": "int", "purchases": "long"}
    return Report(read_report(spark, output, reports.PEAK_HOUR_FORMAT, column_types))


def run_top_products(
    spark: SparkSession,
    transactions: str,
    catalog: str,
    output: str,
    k: int = 3,
    strict: bool = True,
) -> Report:
    """Report each category's top ``k`` products by revenue, as JSON part files and a single CSV.

    These are written to ``parts`` and ``export`` under ``output``. Unparsable transaction lines are
    counted. An invalid catalog line raises in strict mode and is quarantined otherwise.
    """
    sort_keys = ["category", "rank"]

    def write_outputs(ranked_df: DataFrame, output_dir: str) -> DataFrame:
        detail_columns = "product_id", "product_name", "total_revenue", "price"
        top_products_df, metrics = materialize_with_metrics(
            ranked_df.select(*sort_keys, *detail_columns), count=count("*")
        )
        reports.write_report(
            top_products_df,
            f"{output_dir}/parts",
            reports.result_line(),
            sort_keys,
            **metrics,
        )
        sorted_df = sort_rows(
            read_results(spark, f"{output_dir}/parts"), ["line_id"], **metrics
        )
        export_csv(sorted_df, f"{output_dir}/export", single_file=True, few_rows=True)
        return top_products_df

    with new_output(spark, output) as staging_dir:
        (sales_df, parse_error_count), entries_df = run_concurrently(
            spark,
            lambda: sum_revenue(spark, transactions),
            lambda: materialize(
                records.parse_products(read_ordered_lines(spark, catalog))
            ),
        )
        rejected_df = records.filter_rejected(entries_df, SHORT_LINE, BAD_PRICE)
        if strict:
            fail_on_rejects(rejected_df)
        ranked_df = get_best_sellers(
            sales_df.join(records.latest_products(entries_df), "product_id"), k
        )
        top_products_df, quarantined_count = run_concurrently(
            spark,
            lambda: write_outputs(ranked_df, staging_dir),
            lambda: 0 if strict else write_quarantine(rejected_df, staging_dir),
        )
    return Report(
        top_products_df,
        {"parse_errors": parse_error_count, "quarantined_entries": quarantined_count},
    )


def sum_revenue(spark: SparkSession, transactions: str) -> tuple[DataFrame, int]:
    """Return per-product sales and revenue from quoted CSV files, and the parse error count."""
    transactions_df = records.read_transactions(spark, transactions, quoted=True)
    is_parse_error = col("verdict").isin(SHORT_LINE, BAD_REVENUE)
    sales_df, metrics = materialize_with_metrics(
        records.aggregate_sales(transactions_df, "product_id"),
        errors=total(when(is_parse_error, col("sales"))),
    )
    if metrics["errors"]:
        log.warning("%d transaction lines failed to parse", metrics["errors"])
    return (
        records.accepted(sales_df).select("product_id", "sales", "total_revenue"),
        metrics["errors"],
    )


def check_input(
    spark: SparkSession, transactions: str, catalog: str, gate: bool = False
) -> DataFrame:
    """Return the lines that would fail a strict report. With ``gate``, raise if there are any."""
    fatal_lines_df = find_fatal_lines(
        read_lines(spark, transactions), read_ordered_lines(spark, catalog)
    )
    if gate:
        fail_on_rejects(fatal_lines_df)
    return fatal_lines_df.drop("line_id")


def restore_fact_files(shop: Shop) -> list[str]:
    """Restore the archived activity and transaction files as text and return their directories."""
    return run_concurrently(
        shop.spark,
        lambda: restore_lines(shop.activity_lines),
        lambda: restore_files(shop.transaction_lines),
    )


def engaged_users_job_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the engagement report on the archived activity files."""
    activity_dir = restore_lines(Shop(spark, data_dir).activity_lines)
    return run_engaged_users(spark, activity_dir, scratch_output(spark)).rows


def top_engaged_users_job_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten most engaged users in the archived activity files, allowing tied counts."""
    activity_dir = restore_lines(Shop(spark, data_dir).activity_lines)
    report = run_engaged_users(
        spark, activity_dir, scratch_output(spark), k=10, keep_ties=True
    )
    ranked_df = top_k(report.rows, [desc("interactions"), "user_id"], k=10)
    return ranked_df.select("rank", "user_id", "interactions")


def product_conversion_job_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the conversion report in lenient mode on the archived activity and transaction files."""
    input_dirs = restore_fact_files(Shop(spark, data_dir))
    report = run_product_conversion(
        spark, *input_dirs, scratch_output(spark), strict=False
    )
    return cast_money_to_double(report.rows)


def peak_hour_job_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the peak-hour report on the archived transaction files."""
    transactions_dir = restore_lines(Shop(spark, data_dir).transaction_lines)
    return run_peak_hours(spark, transactions_dir, scratch_output(spark)).rows


def top_products_job_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the top-products report in lenient mode on the archived transaction and catalog files."""
    shop = Shop(spark, data_dir)
    input_dirs = run_concurrently(
        spark,
        lambda: restore_lines(shop.transaction_lines),
        lambda: restore_ordered_files(shop.product_lines),
    )
    report = run_top_products(spark, *input_dirs, scratch_output(spark), strict=False)
    return cast_money_to_double(report.rows)
