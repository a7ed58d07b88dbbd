"""Parse raw CSV lines into typed records and apply per-report validation rules.

The parsers keep malformed lines because validation intentionally differs by report: a sale with an
invalid timestamp still counts toward revenue, and one with an invalid amount still counts toward
hourly purchases. A shared cleaning step would change the results. IDs remain strings, so ``01``
and ``1`` are distinct.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, size, struct, when

from tillroll.functions.evaluation import evaluate_once
from tillroll.functions.fields import field, plain_fields, quoted_fields, unquote
from tillroll.functions.parsing import parse_money, parse_quantity, parse_timestamp
from tillroll.schemas import ACTIVITY_HEADER, TRANSACTION_HEADER
from tillroll.sources.lines import read_lines

# Validation statuses used in the ``verdict`` column.
ACCEPTED = "accepted"
HEADER = "header"
SHORT_LINE = "short_line"
BAD_REVENUE = "bad_revenue"
BAD_PRICE = "bad_price"

ACTIVITY_FIELDS = ("log_id", "user_id", "activity_type", "product_id", "activity_ts")
TRANSACTION_FIELDS = (
    "transaction_id",
    "user_id",
    "category",
    "product_id",
    "quantity",
    "revenue",
    "transaction_ts",
)
PRODUCT_FIELDS = ("product_id", "product_name", "category", "price")

_PARSERS = {
    "activity_ts": parse_timestamp,
    "transaction_ts": parse_timestamp,
    "quantity": parse_quantity,
    "revenue": parse_money,
    "price": parse_money,
}


def _parse(lines: DataFrame, field_names: tuple[str, ...], quoted: bool) -> DataFrame:
    split_fields = quoted_fields if quoted else plain_fields
    split_df = lines.withColumn("fields", evaluate_once(split_fields(col("line"))))
    columns = {}
    for position, name in enumerate(field_names, start=1):
        value = field(col("fields"), position)
        value = unquote(value) if quoted else value
        columns[name] = _PARSERS[name](value) if name in _PARSERS else value
    return split_df.withColumns({**columns, "n_fields": size("fields")}).drop("fields")


def parse_activity(lines: DataFrame) -> DataFrame:
    """Add the activity fields and ``n_fields`` to each line. Missing or invalid values are null."""
    return _parse(lines, ACTIVITY_FIELDS, quoted=False)


def parse_transactions(lines: DataFrame, quoted: bool = False) -> DataFrame:
    """Add the transaction fields and ``n_fields`` to each line, optionally handling CSV quoting."""
    return _parse(lines, TRANSACTION_FIELDS, quoted)


def parse_products(lines: DataFrame) -> DataFrame:
    """Parse ordered catalog lines and add a ``verdict``, skipping the first line of each file."""
    first_lines = lines.groupBy("file_name").agg(F.min("line_id").alias("line_id"))
    entries = _parse(
        lines.join(first_lines, "line_id", "left_anti"), PRODUCT_FIELDS, quoted=True
    )
    return entries.withColumn(
        "verdict",
        when(col("n_fields") < 4, SHORT_LINE)
        .when(col("price").isNull(), BAD_PRICE)
        .otherwise(ACCEPTED),
    )


def activity_verdict(min_fields: int) -> Column:
    """Return the activity validation status. The user ID needs 2 fields, the product ID needs 4."""
    return (
        when(col("log_id") == ACTIVITY_HEADER, HEADER)
        .when(col("n_fields") < min_fields, SHORT_LINE)
        .otherwise(ACCEPTED)
    )


def revenue_verdict() -> Column:
    """Return the validation status for revenue reports. The sixth field must be a valid amount."""
    return (
        when(col("transaction_id") == TRANSACTION_HEADER, HEADER)
        .when(col("n_fields") < 6, SHORT_LINE)
        .when(col("revenue").isNull(), BAD_REVENUE)
        .otherwise(ACCEPTED)
    )


def is_timed_purchase() -> Column:
    """Return the filter for hourly reports: exactly seven fields, ending in a valid timestamp."""
    return (col("n_fields") == 7) & col("transaction_ts").isNotNull()


def accepted(records: DataFrame) -> DataFrame:
    """Return the records that passed validation."""
    return records.filter(col("verdict") == ACCEPTED)


def filter_rejected(records: DataFrame, *reasons: str) -> DataFrame:
    """Return records rejected for one of ``reasons``, renaming ``verdict`` to ``reason``."""
    return records.filter(col("verdict").isin(*reasons)).withColumnRenamed(
        "verdict", "reason"
    )


def aggregate_sales(records: DataFrame, *keys: str) -> DataFrame:
    """Aggregate transactions into a ``sales`` count and ``total_revenue`` by key and verdict.

    Rejected records are also grouped by file and line, so one scan yields both totals and rejects.
    """
    is_rejected = col("verdict") != ACCEPTED
    source_cols = (
        when(is_rejected, col(name)).alias(name) for name in ("file_name", "line")
    )
    return records.groupBy(*keys, "verdict", *source_cols).agg(
        count("*").alias("sales"), F.sum("revenue").alias("total_revenue")
    )


def latest_products(entries: DataFrame) -> DataFrame:
    """Deduplicate `parse_products` output, keeping the last accepted record for each product."""
    details = max_by(struct("product_name", "category", "price"), "line_id")
    latest_df = accepted(entries).groupBy("product_id").agg(details.alias("details"))
    return latest_df.select("product_id", "details.*")


def read_activity(spark: SparkSession, path: str, min_fields: int = 2) -> DataFrame:
    """Read raw activity files, dropping headers and lines with fewer than ``min_fields`` fields."""
    return parse_activity(read_lines(spark, path)).filter(
        activity_verdict(min_fields) == ACCEPTED
    )


def read_transactions(
    spark: SparkSession, path: str, quoted: bool = False
) -> DataFrame:
    """Read raw transaction files, keeping every line and adding its `revenue_verdict`."""
    records = parse_transactions(read_lines(spark, path), quoted)
    return records.withColumn("verdict", revenue_verdict())


def read_timed_purchases(spark: SparkSession, path: str) -> DataFrame:
    """Read raw transaction files, keeping the records that satisfy `is_timed_purchase`."""
    return parse_transactions(read_lines(spark, path)).filter(is_timed_purchase())
