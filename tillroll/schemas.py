"""Schemas and constants for the shop's tables."""

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

# Activity types, in funnel order.
BROWSE = "Browse"
ADD_TO_CART = "AddToCart"
PURCHASE = "Purchase"

# First field of the header line in each type of fact file.
ACTIVITY_HEADER = "LogID"
TRANSACTION_HEADER = "TransactionID"

# Columns of a saved product result, shared by the part files and the CSV export.
RESULT_COLUMNS = ("category", "product_name", "total_revenue", "price")

# Header and line terminator expected by consumers of the CSV export.
EXPORT_HEADER = "Category,ProductName,TotalRevenue,Price"
EXPORT_LINE_END = "\r\n"

MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(38, 2)

ACTIVITY = (
    StructType()
    .add("log_id", LongType())
    .add("user_id", LongType())
    .add("activity_type", StringType())
    .add("product_id", LongType())
    .add("activity_ts", TimestampNTZType())
    .add("file_date", DateType())
)

TRANSACTIONS = (
    StructType()
    .add("transaction_id", LongType())
    .add("user_id", LongType())
    .add("category", StringType())
    .add("product_id", LongType())
    .add("quantity", IntegerType())
    .add("revenue", MONEY)
    .add("transaction_ts", TimestampNTZType())
    .add("file_date", DateType())
)

CATALOG = (
    StructType()
    .add("entry_id", LongType())
    .add("product_id", LongType())
    .add("product_name", StringType())
    .add("category", StringType())
    .add("price", MONEY)
    .add("file_date", DateType())
)

LINES = (
    StructType()
    .add("line_id", LongType())
    .add("file_name", StringType())
    .add("line", StringType())
)

TABLES = {
    "user_activity": ACTIVITY,
    "shop_transactions": TRANSACTIONS,
    "product_catalog": CATALOG,
    "activity_lines": LINES,
    "transaction_lines": LINES,
    "product_lines": LINES,
}
