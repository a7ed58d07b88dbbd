"""Union activity and transactions into a single fact table.

Aggregating the union compares both sources in a single shuffle of partial aggregates. It preserves
keys present in only one source and avoids the fan-out caused by joining the raw rows.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from tillroll.functions.measures import cast_money_to_double, total
from tillroll.schemas import MONEY_TOTAL
from tillroll.sources.tables import Shop

SOURCE_ACTION = "action"
SOURCE_SALE = "sale"


def union_tagged_facts(activity: DataFrame, transactions: DataFrame) -> DataFrame:
    """Union both tables, tagging rows with ``source`` and renaming timestamps to ``event_ts``."""
    actions = activity.withColumnRenamed("activity_ts", "event_ts")
    sales = transactions.withColumnRenamed("transaction_ts", "event_ts")
    return actions.withColumn("source", lit(SOURCE_ACTION)).unionByName(
        sales.withColumn("source", lit(SOURCE_SALE)), allowMissingColumns=True
    )


def fact_aggregates() -> list[Column]:
    """Return the interaction, sales and revenue aggregates for `union_tagged_facts`."""
    return [
        count_if(col("source") == SOURCE_ACTION).alias("interactions"),
        count_if(col("source") == SOURCE_SALE).alias("sales"),
        total("revenue").cast(MONEY_TOTAL).alias("total_revenue"),
    ]


def rollup_aggregates() -> list[Column]:
    """Return expressions that roll up `fact_aggregates` to a coarser grain."""
    return [
        total(name).alias(name) for name in ("interactions", "sales", "total_revenue")
    ]


def union_product_events(activity: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return one product event per input row, with nulls for columns missing from its source."""
    return union_tagged_facts(activity, transactions).select(
        "source", "product_id", "activity_type", "category", "quantity", "revenue"
    )


def tagged_product_events_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return activity and transactions as a single product event table."""
    shop = Shop(spark, data_dir)
    return cast_money_to_double(union_product_events(shop.activity, shop.transactions))
