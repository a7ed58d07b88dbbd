"""Breakdowns that supplement the standard reports, using the same raw files and rules.

The standard reports cover only product-level conversion, the peak hour and the top three products.
These jobs add category-level conversion, every hour and every product, each written as TSV.
"""

from pyspark.sql import DataFrame, SparkSession

from tillroll.analytics.conversion import compute_category_conversion
from tillroll.analytics.revenue import with_average_revenue
from tillroll.analytics.timing import hourly_purchases
from tillroll.functions.measures import cast_money_to_double
from tillroll.plans.reports import (
    Report,
    report_conversion,
    restore_fact_files,
    sum_revenue,
)
from tillroll.sinks.reports import write_columns
from tillroll.sources.archive import restore_lines
from tillroll.sources.records import read_timed_purchases
from tillroll.sources.tables import Shop
from tillroll.storage.files import new_output
from tillroll.storage.scratch import materialize, scratch_output


def run_category_conversion(
    spark: SparkSession,
    activity: str,
    transactions: str,
    output: str,
    strict: bool = True,
) -> Report:
    """Report each category's interactions, sales and conversion rate.

    A sale with an invalid revenue amount fails the run in strict mode and is quarantined otherwise.
    """

    def write_report(products: DataFrame, _: int, output_dir: str) -> DataFrame:
        categories = compute_category_conversion(products)
        write_columns(categories, output_dir, ["category"])
        return categories

    return report_conversion(
        spark, activity, transactions, output, strict, write_report
    )


def run_hourly_purchases(spark: SparkSession, transactions: str, output: str) -> Report:
    """Report purchases per category and hour, omitting empty hours. Malformed lines are skipped."""
    with new_output(spark, output) as staging_dir:
        hourly_counts = materialize(
            hourly_purchases(read_timed_purchases(spark, transactions))
        )
        write_columns(hourly_counts, staging_dir, ["category", "hour"])
    return Report(hourly_counts)


def run_product_revenue(spark: SparkSession, transactions: str, output: str) -> Report:
    """Report every product's sales, total revenue and average revenue per sale.

    Quoted fields are supported, and malformed lines are counted as parse errors.
    """
    with new_output(spark, output) as staging_dir:
        revenue_totals, parse_errors = sum_revenue(spark, transactions)
        products = with_average_revenue(revenue_totals)
        write_columns(products, staging_dir, ["product_id"])
    return Report(products, {"parse_errors": parse_errors})


def category_conversion_job_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the category conversion report on the archived files in lenient mode."""
    input_paths = restore_fact_files(Shop(spark, data_dir))
    return run_category_conversion(
        spark, *input_paths, scratch_output(spark), strict=False
    ).rows


def hourly_purchases_job_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases per category and hour from the archived transaction files."""
    transactions_path = restore_lines(Shop(spark, data_dir).transaction_lines)
    return run_hourly_purchases(spark, transactions_path, scratch_output(spark)).rows


def product_revenue_job_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total and average revenue per product from the archived transaction files."""
    transactions_path = restore_lines(Shop(spark, data_dir).transaction_lines)
    return cast_money_to_double(
        run_product_revenue(spark, transactions_path, scratch_output(spark)).rows
    )
