"""Purchase timing analytics. Uses recorded wall-clock times; hourly metrics span all dates."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_from_unix_date,
    desc,
    explode,
    hour,
    lit,
    row_number,
    sequence,
    sqrt,
    to_date,
    unix_date,
    when,
)

from tillroll.analytics.facts import fact_aggregates, union_tagged_facts
from tillroll.functions.clock import iso_weekday
from tillroll.functions.keys import all_not_null
from tillroll.functions.measures import conversion_rate, cast_money_to_double, total
from tillroll.sources.tables import Shop
from tillroll.storage.scratch import materialize_with_metrics


def hourly_purchases(transactions: DataFrame) -> DataFrame:
    """Count ``purchases`` per category and ``hour`` of day, omitting hours without any."""
    return (
        transactions.filter(all_not_null("transaction_ts"))
        .groupBy("category", hour("transaction_ts").alias("hour"))
        .agg(count("*").alias("purchases"))
    )


def mark_peak_hours(hourly_counts: DataFrame) -> DataFrame:
    """Flag each category's busiest hour in `hourly_purchases` as ``is_peak`` (earliest on ties)."""
    rank_window = Window.partitionBy("category").orderBy(desc("purchases"), "hour")
    return hourly_counts.withColumn("is_peak", row_number().over(rank_window) == 1)


def peak_purchase_hour(transactions: DataFrame) -> DataFrame:
    """Return each category's ``peak_hour`` and that hour's ``purchases``."""
    peaks = mark_peak_hours(hourly_purchases(transactions)).filter("is_peak")
    return peaks.select("category", col("hour").alias("peak_hour"), "purchases")


def compute_conversion_by_weekday_hour(
    activity: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Compute traffic, sales and conversion for all 168 hours of the week, including empty ones."""
    weekday_hour_grid = (
        activity.sparkSession.range(1, 8, numPartitions=1)
        .select(col("id").cast("int").alias("weekday"))
        .withColumn("hour", explode(sequence(lit(0), lit(23))))
    )
    return (
        union_tagged_facts(activity, transactions)
        .filter(all_not_null("event_ts"))
        .withColumns({"weekday": iso_weekday("event_ts"), "hour": hour("event_ts")})
        .unionByName(weekday_hour_grid, allowMissingColumns=True)
        .groupBy("weekday", "hour")
        .agg(*fact_aggregates())
        .select(
            "weekday",
            "hour",
            "interactions",
            "sales",
            conversion_rate(),
            "total_revenue",
        )
    )


def detect_daily_sales_anomalies(
    transactions: DataFrame, lookback_weeks: int = 4, threshold: float = 4.0
) -> DataFrame:
    """Find days with abnormally high or low sales in a category, such as promotions or outages.

    The baseline, ``usual_sales``, is the mean for that weekday over the previous
    ``lookback_weeks``. A category is evaluated once it has that much history, including on days
    without sales. ``deviation`` is the difference from the baseline in approximate Poisson standard
    deviations, and its absolute value must reach ``threshold``. Evaluation ends at the latest
    ``file_date``, even if some rows have later timestamps.
    """
    daily_counts, metrics = materialize_with_metrics(
        transactions.groupBy(
            "category", unix_date(to_date("transaction_ts")).alias("day")
        ).agg(
            count("*").alias("count"), F.max(unix_date("file_date")).alias("delivered")
        ),
        last_day=F.max("delivered"),
    )
    lag_days = col("delay")
    baseline = col("usual_sales")
    return (
        daily_counts.withColumn(
            "first_day", F.min("day").over(Window.partitionBy("category"))
        )
        .withColumn(
            "delay", explode(lit([7 * week for week in range(lookback_weeks + 1)]))
        )
        .withColumn("day", col("day") + lag_days)
        .filter(
            col("day").between(
                col("first_day") + 7 * lookback_weeks, lit(metrics["last_day"])
            )
        )
        .groupBy("category", date_from_unix_date("day").alias("sale_date"))
        .agg(
            total(when(lag_days == 0, col("count"))).alias("sales"),
            (total(when(lag_days > 0, col("count"))) / lookback_weeks).alias(
                "usual_sales"
            ),
        )
        .withColumn("deviation", (col("sales") - baseline) / sqrt(baseline + 1))
        .filter(F.abs("deviation") >= threshold)
    )


def hourly_purchases_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's purchases in every hour of the day."""
    return hourly_purchases(Shop(spark, data_dir).transactions)


def peak_purchase_hour_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's busiest hour of the day."""
    return peak_purchase_hour(Shop(spark, data_dir).transactions)


def conversion_by_weekday_hour_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic, sales and conversion for every hour of the week."""
    shop = Shop(spark, data_dir)
    return cast_money_to_double(
        compute_conversion_by_weekday_hour(shop.activity, shop.transactions)
    )


def unusual_sales_days_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a category's sales spiked or dropped relative to its weekday baseline."""
    return detect_daily_sales_anomalies(Shop(spark, data_dir).transactions)
