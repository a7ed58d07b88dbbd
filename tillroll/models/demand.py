"""Forecast hourly purchase counts per category."""

from collections import Counter
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    datediff,
    explode,
    get,
    lit,
    make_dt_interval,
    pmod,
    sequence,
    to_date,
    when,
    zeroifnull,
)

from tillroll.functions.clock import timestamp_ntz_literal
from tillroll.functions.keys import all_not_null
from tillroll.sources.tables import Shop
from tillroll.storage.scratch import materialize

_HOURS_PER_DAY = 24
_HALF_LIFE_DAYS = 21
# Purchase count above which a category's own hourly profile outweighs the shop-wide profile.
_PROFILE_PURCHASES = 100


def hourly_demand_forecast(
    transactions: DataFrame, cutoff: date, horizon_days: int = 14
) -> DataFrame:
    """Return hourly ``forecast`` and ``actual`` purchases per category from ``cutoff`` onward.

    The forecast is the product of three components estimated from data before the cutoff: the
    category's recent daily level, the shop-wide weekday seasonality, and the category's hourly
    profile, which is smoothed towards the shop-wide profile for low-volume categories.
    """
    end_ts = timestamp_ntz_literal(cutoff + timedelta(horizon_days))
    hourly_counts = materialize(
        transactions.filter(all_not_null("category") & (col("transaction_ts") < end_ts))
        .groupBy(
            "category",
            datediff(to_date("transaction_ts"), lit(cutoff)).alias("day"),
            F.hour("transaction_ts").alias("hour"),
        )
        .agg(count("*").alias("actual"))
    )
    history = hourly_counts.filter(col("day") < 0)
    weekday_factors, hour_shares, first_day = _estimate_seasonality(history)
    exposure = sum(
        _recency_weight(day) * weekday_factors[day % 7] for day in range(first_day, 0)
    )

    hourly_sums = [
        F.sum(when(col("hour") == hour, col("actual")))
        for hour in range(_HOURS_PER_DAY)
    ]
    category_stats = history.groupBy("category").agg(
        (F.sum(_recency_weight(col("day")) * col("actual")) / exposure).alias("level"),
        F.sum("actual").alias("purchases"),
        array(*hourly_sums).alias("by_hour"),
    )
    prior_count = _PROFILE_PURCHASES * get(lit(hour_shares), "hour")
    smoothed_count = zeroifnull(get("by_hour", "hour")) + prior_count
    hour_share = smoothed_count / (col("purchases") + _PROFILE_PURCHASES)
    weekday_factor = get(lit(weekday_factors), col("day") % 7)
    return (
        category_stats.withColumn(
            "day", explode(sequence(lit(0), lit(horizon_days - 1)))
        )
        .withColumn("hour", explode(sequence(lit(0), lit(_HOURS_PER_DAY - 1))))
        .join(
            hourly_counts.filter(col("day") >= 0), ["category", "day", "hour"], "left"
        )
        .select(
            "category",
            (timestamp_ntz_literal(cutoff) + make_dt_interval("day", "hour")).alias(
                "hour_start"
            ),
            zeroifnull("actual").alias("actual"),
            (col("level") * weekday_factor * hour_share).alias("forecast"),
        )
    )


def _recency_weight(day_offset: int | Column) -> float | Column:
    return 2 ** (day_offset / _HALF_LIFE_DAYS)


def _estimate_seasonality(history: DataFrame) -> tuple[list[float], list[float], int]:
    """Return weekday factors, hourly shares and the first day, from 168 hour-of-week buckets."""
    buckets = (
        history.groupBy(pmod("day", lit(7)).alias("weekday"), "hour")
        .agg(F.sum("actual").alias("purchases"), F.min("day").alias("first_day"))
        .collect()
    )
    first_day = min((bucket.first_day for bucket in buckets), default=-1)
    # Add-one smoothing ensures that no hour has a zero share.
    by_weekday = Counter()
    by_hour = Counter(range(_HOURS_PER_DAY))
    for bucket in buckets:
        by_weekday[bucket.weekday] += bucket.purchases
        by_hour[bucket.hour] += bucket.purchases
    # Smooth each weekday with one average day to avoid extreme factors for short histories.
    daily_average = max(by_weekday.total(), 1) / -first_day
    days_observed = Counter(day % 7 for day in range(first_day, 0))
    factors = [
        (by_weekday[day] / daily_average + 1) / (days_observed[day] + 1)
        for day in range(7)
    ]
    return (
        factors,
        [by_hour[hour] / by_hour.total() for hour in range(_HOURS_PER_DAY)],
        first_day,
    )


def hourly_demand_forecast_query(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 6, 17)
) -> DataFrame:
    """Return hourly forecast and actual purchases per category for two weeks from the cutoff."""
    return hourly_demand_forecast(Shop(spark, data_dir).transactions, cutoff)
