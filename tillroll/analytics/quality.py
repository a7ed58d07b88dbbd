"""Data quality checks for malformed input lines and duplicate, incomplete or late records."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    create_map,
    datediff,
    lit,
    to_date,
    when,
)

from tillroll.functions.keys import all_not_null
from tillroll.functions.measures import total
from tillroll.operators.skew import apply_per_key
from tillroll.sources import records
from tillroll.sources.records import (
    ACCEPTED,
    BAD_PRICE,
    BAD_REVENUE,
    HEADER,
    SHORT_LINE,
)
from tillroll.sources.tables import Shop


def count_transaction_parse_errors(transaction_lines: DataFrame) -> DataFrame:
    """Count lines by parse status and total errors per file, using top-products report rules."""

    def count_lines(*statuses: str) -> Column:
        return total(when(col("verdict").isin(*statuses), col("count")))

    return (
        records.parse_transactions(transaction_lines, quoted=True)
        .groupBy("file_name", records.revenue_verdict().alias("verdict"))
        .count()
        .groupBy("file_name")
        .agg(
            count_lines(HEADER).alias("headers"),
            count_lines(SHORT_LINE).alias("short_lines"),
            count_lines(BAD_REVENUE).alias("bad_revenue"),
            count_lines(ACCEPTED).alias("accepted"),
            count_lines(SHORT_LINE, BAD_REVENUE).alias("parse_errors"),
        )
    )


def find_fatal_lines(
    transaction_lines: DataFrame, product_lines: DataFrame
) -> DataFrame:
    """Return lines that would fail a strict conversion or top-products report, with the reason."""
    sales = records.parse_transactions(transaction_lines)
    classified_sales = sales.withColumn("verdict", records.revenue_verdict())
    invalid_sales = records.filter_rejected(classified_sales, BAD_REVENUE)
    invalid_entries = records.filter_rejected(
        records.parse_products(product_lines), SHORT_LINE, BAD_PRICE
    )
    return invalid_sales.select(
        lit("transactions").alias("source"), "reason", *transaction_lines.columns
    ).unionByName(
        invalid_entries.select(
            lit("products").alias("source"), "reason", *product_lines.columns
        ),
        allowMissingColumns=True,
    )


def audit_line_acceptance(transaction_lines: DataFrame) -> DataFrame:
    """Count transaction lines by outcome in each of the three reports, to explain discrepancies."""

    def map_outcome(outcomes: dict[str, str], default: str) -> Column:
        outcome_map = create_map(
            *(lit(item) for pair in outcomes.items() for item in pair)
        )
        return coalesce(outcome_map[records.revenue_verdict()], lit(default))

    parsed_unquoted = records.parse_transactions(transaction_lines).select(
        "line_id",
        "line",
        map_outcome({ACCEPTED: "used", BAD_REVENUE: "fatal"}, "skipped").alias(
            "conversion"
        ),
        when(records.is_timed_purchase(), "used")
        .otherwise("skipped")
        .alias("peak_hour"),
    )
    return (
        records.parse_transactions(parsed_unquoted, quoted=True)
        .withColumn(
            "top_products", map_outcome({ACCEPTED: "used", HEADER: "skipped"}, "error")
        )
        .groupBy("conversion", "peak_hour", "top_products")
        .agg(count("*").alias("line_count"), F.min("line_id").alias("first_line_id"))
    )


def profile_delivery_quality(activity: DataFrame, transactions: DataFrame) -> DataFrame:
    """Count exact duplicates, conflicting and resent IDs, incomplete and late rows per delivery."""
    return _profile_deliveries(
        activity, "activity", "log_id", "activity_ts"
    ).unionByName(
        _profile_deliveries(
            transactions, "transactions", "transaction_id", "transaction_ts"
        )
    )


def _profile_deliveries(
    df: DataFrame, source: str, id_col: str, timestamp_col: str
) -> DataFrame:
    delay_days = datediff("file_date", to_date(timestamp_col))
    row_count = col("count")
    first_delivery_date = F.min("file_date").over(Window.partitionBy(id_col))

    def aggregate_by_id_and_delivery(input_df: DataFrame) -> DataFrame:
        return (
            input_df.groupBy(*df.columns)
            .count()
            .groupBy(id_col, "file_date")
            .agg(
                F.sum(row_count).alias("row_count"),
                count("*").alias("variants"),
                total(when(~all_not_null(*df.columns), row_count)).alias(
                    "incomplete_rows"
                ),
                total(when(delay_days > 0, row_count)).alias("late_rows"),
                F.max(delay_days).alias("delay"),
            )
            .withColumn("is_resent", col("file_date") > first_delivery_date)
        )

    return (
        apply_per_key(df, [id_col], aggregate_by_id_and_delivery)
        .groupBy(lit(source).alias("source"), "file_date")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum(col("row_count") - col("variants")).alias("copies"),
            count_if(col("variants") > 1).alias("conflicting_ids"),
            count_if("is_resent").alias("resent_ids"),
            F.sum("incomplete_rows").alias("incomplete_rows"),
            F.sum("late_rows").alias("late_rows"),
            F.max("delay").alias("max_delay_days"),
        )
    )


def transaction_parse_errors_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-file counts of transaction lines that the top-products report cannot parse."""
    return count_transaction_parse_errors(Shop(spark, data_dir).transaction_lines)


def strict_input_check_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every archived line that would make a strict report fail."""
    shop = Shop(spark, data_dir)
    fatal_lines = find_fatal_lines(shop.transaction_lines, shop.product_lines)
    return fatal_lines.select("source", "line_id", "file_name", "reason", "line")


def line_acceptance_audit_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction line counts by outcome in each report."""
    return audit_line_acceptance(Shop(spark, data_dir).transaction_lines)


def delivery_quality_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts of duplicate, conflicting, incomplete and late records per daily delivery."""
    shop = Shop(spark, data_dir)
    return profile_delivery_quality(shop.activity, shop.transactions)
