"""Aggregates and ratios shared across reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, try_divide, when
from pyspark.sql.types import DecimalType


def total(amount: Column | str) -> Column:
    """Return the sum of the non-null values, or 0 if there are none."""
    return coalesce(F.sum(amount), lit(0))


def safe_divide(numerator: str, denominator: str) -> Column:
    """Divide two columns as doubles, returning 0 if the denominator is 0 or either is null."""
    quotient = try_divide(
        col(numerator).cast("double"), col(denominator).cast("double")
    )
    return coalesce(quotient, lit(0.0))


def conversion_rate() -> Column:
    """Compute sales per interaction. The rate can exceed 1 when sales have no logged activity."""
    return safe_divide("sales", "interactions").alias("conversion_rate")


def count_actions(activity_type: str) -> Column:
    """Count the activity rows that exactly match ``activity_type``."""
    return count_if(col("activity_type") == activity_type)


def min_nulls_first(col_name: str) -> Column:
    """Return the group's minimum, or null if any value is null."""
    return when(count(col_name) == count("*"), F.min(col_name))


def cast_money_to_double(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double. Use only as the final step before presentation."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_cols})
