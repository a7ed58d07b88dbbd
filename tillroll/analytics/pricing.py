"""Pricing metrics: list price variance, unit price outliers, elasticity and price change impact."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    covar_pop,
    date_add,
    explode,
    lag,
    lit,
    log,
    sequence,
    struct,
    to_date,
    var_pop,
    when,
)

from tillroll.analytics.catalog import catalog_history, get_latest_entries
from tillroll.analytics.facts import fact_aggregates, union_tagged_facts
from tillroll.functions.keys import all_not_null
from tillroll.functions.measures import cast_money_to_double, total
from tillroll.operators.ranking import lower_median
from tillroll.operators.skew import join_lookup
from tillroll.sources.tables import Shop

_EPSILON = 1e-9


def _filter_paid_sales(transactions: DataFrame) -> DataFrame:
    is_paid = (col("quantity") > 0) & (col("revenue") > 0)
    return transactions.filter(all_not_null("product_id") & is_paid)


def with_list_price(product_days: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add each product's ``price`` as of ``day``, from the highest ``entry_id`` delivered by then.

    Both sides have at most one row per product and day, so the date range bounds each window.
    """
    entries = get_latest_entries(catalog, "product_id", "file_date").select(
        "product_id",
        col("file_date").alias("day"),
        struct("entry_id", "price").alias("entry"),
    )
    return (
        product_days.unionByName(entries, allowMissingColumns=True)
        .withColumn(
            "listed",
            F.max("entry").over(Window.partitionBy("product_id").orderBy("day")),
        )
        .filter(col("entry").isNull())
        .select(*product_days.columns, "listed.price")
    )


def compute_list_price_variance(
    transactions: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Compare each product's revenue with the list value of its units as of the sale date.

    Sales with no catalog entry yet or a null price are unpriced and excluded from the amounts.
    """
    daily_sales = (
        transactions.filter(
            all_not_null("product_id", "quantity", "revenue", "transaction_ts")
        )
        .groupBy("product_id", to_date("transaction_ts").alias("day"))
        .agg(
            count("*").alias("sales"),
            F.sum("quantity").alias("units"),
            F.sum("revenue").alias("revenue"),
        )
    )
    has_price = all_not_null("price")
    return (
        with_list_price(daily_sales, catalog)
        .groupBy("product_id")
        .agg(
            total(when(has_price, col("sales"))).alias("priced_sales"),
            total(when(~has_price, col("sales"))).alias("unpriced_sales"),
            total(col("units") * col("price")).alias("list_value"),
            total(when(has_price, col("revenue"))).alias("paid"),
        )
        .withColumn("discount", col("list_value") - col("paid"))
    )


def detect_unit_price_outliers(
    transactions: DataFrame, factor: int = 5, min_sales: int = 5
) -> DataFrame:
    """Find sales whose unit price is more than ``factor`` times above or below the product median.

    Unit prices are truncated to whole cents.
    """
    unit_cents = call_function(
        "div", (col("revenue") * 100).cast("long"), col("quantity")
    )
    sales = _filter_paid_sales(transactions).select(
        "transaction_id", "product_id", unit_cents.alias("unit_cents")
    )
    medians = (
        lower_median(sales, "product_id", "unit_cents")
        .filter(col("size") >= min_sales)
        .select("product_id", col("median").alias("median_cents"))
    )
    unit_price = col("unit_cents")
    median_price = col("median_cents")
    return (
        join_lookup(sales, medians, ["product_id"])
        .filter(
            (unit_price > factor * median_price) | (factor * unit_price < median_price)
        )
        .select("transaction_id", "product_id", unit_price, median_price)
    )


def compute_price_elasticity(transactions: DataFrame) -> DataFrame:
    """Compute the least-squares slope of log quantity on log unit price per category.

    Only within-product variation is used, so price differences between products have no effect. The
    slope is null where prices never varied.
    """
    log_price = log(col("revenue").cast("double") / col("quantity"))

    def pooled(moment: str) -> Column:
        return F.sum(col(moment) * col("sales"))

    slope = when(
        pooled("variance") >= _EPSILON, pooled("covariance") / pooled("variance")
    )
    return (
        _filter_paid_sales(transactions)
        .groupBy("category", "product_id")
        .agg(
            count("*").alias("sales"),
            var_pop(log_price).alias("variance"),
            covar_pop(log_price, log("quantity")).alias("covariance"),
        )
        .groupBy("category")
        .agg(
            F.sum("sales").alias("sales"),
            count("*").alias("products"),
            when(F.abs(slope) < _EPSILON, 0.0).otherwise(slope).alias("elasticity"),
        )
    )


def compute_price_change_impact(
    activity: DataFrame, transactions: DataFrame, catalog: DataFrame, days: int = 14
) -> DataFrame:
    """Compute product metrics for the ``days`` before and after each list price change.

    The change date falls in the after period. Changes to or from a null price are ignored, and the
    periods of nearby changes may overlap. Periods are clipped to the facts' ``file_date`` range, so
    normalize metrics by ``days_before`` and ``days_after`` when comparing them.
    """
    file_dates = activity.select("file_date").union(transactions.select("file_date"))
    min_date, max_date = file_dates.agg(F.min("file_date"), F.max("file_date")).first()
    is_in_range = col("day").between(
        lit(min_date).cast("date"), lit(max_date).cast("date")
    )
    version_window = Window.partitionBy("product_id").orderBy("valid_from")
    changes = catalog_history(catalog).select(
        "product_id",
        col("valid_from").alias("day"),
        lag("price").over(version_window).alias("old_price"),
        col("price").alias("new_price"),
    )
    daily_totals = (
        union_tagged_facts(activity, transactions)
        .filter(all_not_null("product_id", "event_ts"))
        .groupBy("product_id", to_date("event_ts").alias("day"))
        .agg(*fact_aggregates())
    )
    is_after = col("offset") >= 0
    periods = {"before": is_in_range & ~is_after, "after": is_in_range & is_after}
    day_counts = (
        count_if(cond).alias(f"days_{period}") for period, cond in periods.items()
    )
    metrics = (
        total(when(cond, col(name))).alias(f"{name}_{period}")
        for period, cond in periods.items()
        for name in ("interactions", "sales", "total_revenue")
    )
    return (
        changes.filter(col("old_price") != col("new_price"))
        .withColumn("offset", explode(sequence(lit(-days), lit(days - 1))))
        .withColumns({"change_date": col("day"), "day": date_add("day", "offset")})
        .join(daily_totals, ["product_id", "day"], "left")
        .groupBy("product_id", "change_date", "old_price", "new_price")
        .agg(*metrics, *day_counts)
    )


def list_price_variance_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's revenue compared with its list value as of the sale date."""
    shop = Shop(spark, data_dir)
    return cast_money_to_double(
        compute_list_price_variance(shop.transactions, shop.catalog)
    )


def unit_price_outliers_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions whose unit price is far from the product median."""
    return detect_unit_price_outliers(Shop(spark, data_dir).transactions)


def price_elasticity_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price elasticity of quantity per sale for each category."""
    return compute_price_elasticity(Shop(spark, data_dir).transactions)


def price_change_impact_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traffic, sales and revenue for two weeks before and after each list price change."""
    shop = Shop(spark, data_dir)
    return cast_money_to_double(
        compute_price_change_impact(shop.activity, shop.transactions, shop.catalog)
    )
