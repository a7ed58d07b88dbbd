"""Restartable job that builds all four standard reports from the loaded tables."""

import uuid
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillroll import schemas
from tillroll.analytics.conversion import product_conversion
from tillroll.analytics.engagement import top_users_distinct_counts
from tillroll.analytics.revenue import get_top_products_by_category
from tillroll.analytics.timing import peak_purchase_hour
from tillroll.session import run_concurrently
from tillroll.sources.tables import Shop, read_validated_table
from tillroll.storage import files
from tillroll.storage.scratch import scratch_output

# Maps each report to its (subject column, score column).
_SUMMARY_COLUMNS = {
    "users": ("user_id", "interactions"),
    "conversion": ("product_id", "conversion_rate"),
    "peak_hour": ("peak_hour", "purchases"),
    "top_products": ("product_id", "total_revenue"),
}
_FINISHED = "_FINISHED"


def run_all_reports(
    spark: SparkSession, activity: str, transactions: str, catalog: str, output: str
) -> dict[str, DataFrame]:
    """Write each report as Parquet to its own directory under ``output``, and return them by name.

    All three input schemas are validated before anything is written. A report is complete only once
    its directory has a ``_FINISHED`` marker, since renames are not atomic on object stores. A
    restart skips completed reports and builds the rest concurrently. Partial output is renamed with
    an ``_unfinished`` prefix and kept for inspection.
    """
    activity_df = read_validated_table(spark, activity, schemas.ACTIVITY)
    transactions_df = read_validated_table(spark, transactions, schemas.TRANSACTIONS)
    catalog_df = read_validated_table(spark, catalog, schemas.CATALOG)
    reports = {
        "users": top_users_distinct_counts(activity_df),
        "conversion": product_conversion(activity_df, transactions_df),
        "peak_hour": peak_purchase_hour(transactions_df),
        "top_products": get_top_products_by_category(transactions_df, catalog_df),
    }

    def ensure_report(name: str) -> DataFrame:
        report_dir = f"{output}/{name}"
        if not files.exists(spark, f"{report_dir}/{_FINISHED}"):
            if files.exists(spark, report_dir):
                files.rename(
                    spark, report_dir, f"{output}/_unfinished-{name}-{uuid.uuid4()}"
                )
            with files.new_output(spark, report_dir) as staging_dir:
                reports[name].write.parquet(staging_dir)
            files.create_text(spark, f"{report_dir}/{_FINISHED}", "")
        return spark.read.schema(reports[name].schema).parquet(report_dir)

    return dict(
        zip(
            reports,
            run_concurrently(
                spark, *(partial(ensure_report, name) for name in reports)
            ),
        )
    )


def summarize_reports(reports: dict[str, DataFrame]) -> DataFrame:
    """Union all reports into one DataFrame of ``report, category, subject_id, score``."""

    def normalize_report(name: str, df: DataFrame) -> DataFrame:
        subject_col, score_col = _SUMMARY_COLUMNS[name]
        category = (
            col("category") if "category" in df.columns else lit(None).cast("string")
        )
        return df.select(
            lit(name).alias("report"),
            category.alias("category"),
            col(subject_col).cast("long").alias("subject_id"),
            col(score_col).cast("double").alias("score"),
        )

    return reduce(
        DataFrame.union, (normalize_report(name, df) for name, df in reports.items())
    )


def all_reports_run_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all four reports and return a combined summary of the written output."""
    table_names = "user_activity", "shop_transactions", "product_catalog"
    table_paths = map(Shop(spark, data_dir).path, table_names)
    return summarize_reports(
        run_all_reports(spark, *table_paths, scratch_output(spark))
    )
