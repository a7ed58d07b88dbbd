"""Line formats and writers for the text reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, format_string, lit

from tillroll.functions.formatting import json_array, json_value
from tillroll.operators.ranking import Order, sort_rows

# Downstream consumers expect these tab-separated key/value formats.
ENGAGEMENT_FORMAT = "%s\t%s"
CONVERSION_FORMAT = "%s\t%s, ConversionRate: %s, %s: %s"
PEAK_HOUR_FORMAT = "%s\tMost Popular Hour: %s with %s purchases"
REVENUE_LABEL = "CumulativeRevenue"


def engagement_line() -> Column:
    """Format a user ID and interaction count as a report line."""
    return format_string(ENGAGEMENT_FORMAT, "user_id", "interactions")


def conversion_line(revenue_label: str = REVENUE_LABEL) -> Column:
    """Format a product's ID, category, conversion rate and exact revenue as a report line."""
    rate, revenue = (
        col(name).cast("string") for name in ("conversion_rate", "total_revenue")
    )
    return format_string(
        CONVERSION_FORMAT, "product_id", "category", rate, lit(revenue_label), revenue
    )


def peak_hour_line() -> Column:
    """Format a category, its peak hour and that hour's purchase count as a report line."""
    return format_string(PEAK_HOUR_FORMAT, "category", "peak_hour", "purchases")


def result_line() -> Column:
    """Format a line as a JSON category, a tab and a JSON array of name, revenue and price."""
    details = json_array("product_name", "total_revenue", "price")
    return concat_ws("\t", json_value("category"), details)


def write_report(
    df: DataFrame, folder: str, line: Column, order_by: Order, count: int | None = None
) -> None:
    """Write one line per row to a staging folder, sorted across part files in name order."""
    sort_rows(df, order_by, count).select(line).write.mode("append").text(folder)


def write_columns(df: DataFrame, folder: str, order_by: Order) -> None:
    """Write all columns as tab-separated lines using `write_report`."""
    write_report(df, folder, concat_ws("\t", *df.columns), order_by)
