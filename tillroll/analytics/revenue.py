"""Revenue analytics. Revenue is the amount paid, including refunds, not price times quantity."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    get,
    grouping_id,
    lag,
    lead,
    lit,
    nullifzero,
    sequence,
    struct,
    to_date,
    when,
)

from tillroll.analytics.catalog import get_current_categories, current_products
from tillroll.functions.clock import month_start, week_start
from tillroll.functions.keys import all_not_null
from tillroll.functions.measures import cast_money_to_double, safe_divide, total
from tillroll.operators.ranking import running_totals, top_k_per_group
from tillroll.operators.skew import join_lookup
from tillroll.sources.tables import Shop
from tillroll.storage.scratch import materialize


def product_revenue(transactions: DataFrame, *extra_group_cols: str) -> DataFrame:
    """Compute sales count, total revenue and average revenue per product, ignoring null revenue."""
    totals = transactions.groupBy("product_id", *extra_group_cols).agg(
        count("revenue").alias("sales"), F.sum("revenue").alias("total_revenue")
    )
    return with_average_revenue(totals.filter(col("sales") > 0))


def with_average_revenue(product_totals: DataFrame) -> DataFrame:
    """Add ``avg_revenue``, which is per sale and not per unit."""
    return product_totals.withColumn(
        "avg_revenue", safe_divide("total_revenue", "sales")
    )


def get_best_sellers(
    product_totals: DataFrame, k: int, *extra_group_cols: str
) -> DataFrame:
    """Return the top ``k`` rows per category by ``total_revenue``, with their ``rank``."""
    order_by = [desc("total_revenue"), "product_id"]
    return top_k_per_group(product_totals, ["category", *extra_group_cols], order_by, k)


def compute_listed_product_revenue(
    transactions: DataFrame, products: DataFrame
) -> DataFrame:
    """Inner join `product_revenue` to ``products``, dropping unlisted and unsold products.

    Sales are aggregated first, so each side of the join has one row per product.
    """
    return product_revenue(transactions).join(products, "product_id")


def get_top_products_by_category(
    transactions: DataFrame, catalog: DataFrame, k: int = 3
) -> DataFrame:
    """Return each catalog category's top ``k`` products by revenue, with their revenue share."""
    product_totals = compute_listed_product_revenue(
        transactions, current_products(catalog)
    )
    category_totals = product_totals.groupBy(
        col("category").alias("whole_category")
    ).agg(F.sum("total_revenue").alias("category_revenue"))
    return (
        get_best_sellers(product_totals, k)
        .join(category_totals, col("category").eqNullSafe(col("whole_category")))
        .select(
            "category",
            "rank",
            "product_id",
            "product_name",
            "price",
            "total_revenue",
            "avg_revenue",
            safe_divide("total_revenue", "category_revenue").alias("revenue_share"),
        )
    )


def build_revenue_cube(transactions: DataFrame) -> DataFrame:
    """Build a cube of sales, exact distinct buyers, units and revenue by category and month.

    ``grain`` distinguishes subtotal nulls from a missing category or month. Transactions are
    pre-aggregated by buyer, category and month before the cube expands them into four grains.
    """
    grains = lit(["category_month", "category", "month", "all"])
    return (
        transactions.withColumn("month_start", month_start("transaction_ts"))
        .groupBy("category", "month_start", "user_id")
        .agg(
            count("*").alias("sales"),
            F.sum("quantity").alias("units"),
            F.sum("revenue").alias("revenue"),
        )
        .cube("category", "month_start")
        .agg(
            get(grains, grouping_id().cast("int")).alias("grain"),
            F.sum("sales").alias("sales"),
            count_distinct("user_id").alias("buyers"),
            total("units").alias("units"),
            total("revenue").alias("total_revenue"),
        )
        .select(
            "grain",
            "category",
            "month_start",
            "sales",
            "buyers",
            "units",
            "total_revenue",
        )
    )


def compute_daily_revenue_trend(transactions: DataFrame) -> DataFrame:
    """Compute daily revenue and trend metrics per category, zero-filling days between sales."""
    category_window = Window.partitionBy("category").orderBy("sale_date")
    gap_end_date = coalesce(
        date_sub(lead("sale_date").over(category_window), 1), "sale_date"
    )
    rolling_7d_window = category_window.rowsBetween(-6, 0)
    return (
        transactions.filter(all_not_null("transaction_ts", "revenue"))
        .groupBy("category", to_date("transaction_ts").alias("sale_date"))
        .agg(F.sum("revenue").alias("revenue"))
        .withColumn("quiet_days", datediff(gap_end_date, "sale_date"))
        .withColumn("offset", explode(sequence(lit(0), "quiet_days")))
        .select(
            "category",
            date_add("sale_date", "offset").alias("sale_date"),
            when(col("offset") == 0, col("revenue")).otherwise(0).alias("revenue"),
        )
        .withColumns(
            {
                "avg_7d": F.sum("revenue").over(rolling_7d_window).cast("double")
                / count("*").over(rolling_7d_window),
                "change_7d": col("revenue") - lag("revenue", 7).over(category_window),
                "running_revenue": F.sum("revenue").over(category_window),
            }
        )
    )


def compute_weekly_rank_changes(
    transactions: DataFrame, catalog: DataFrame, k: int = 3
) -> DataFrame:
    """Return the top ``k`` products per category and week, with their previous week's rank.

    The previous rank may be outside the top ``k``. It is computed by counting the products ranked
    at or above the product, which avoids ranking entire categories.
    """
    dated_transactions = transactions.filter(all_not_null("transaction_ts")).withColumn(
        "week_start", week_start("transaction_ts")
    )
    product_window = Window.partitionBy("product_id").orderBy("week_start")
    sold_previous_week = lag("week_start").over(product_window) == date_sub(
        "week_start", 7
    )
    weekly_revenue = materialize(
        product_revenue(dated_transactions, "week_start")
        .join(get_current_categories(catalog), "product_id")
        .select(
            "week_start",
            "category",
            "product_id",
            "total_revenue",
            when(sold_previous_week, lag("total_revenue").over(product_window)).alias(
                "revenue_before"
            ),
        )
    )
    # A struct join key makes the join null-safe on category.
    join_key = struct("week_start", "category").alias("chart")
    top_products = get_best_sellers(weekly_revenue, k, "week_start").select(
        "*", join_key
    )
    previous_week_revenue = weekly_revenue.withColumn(
        "week_start", date_add("week_start", 7)
    ).select(
        join_key,
        col("product_id").alias("rival_id"),
        col("total_revenue").alias("rival_revenue"),
    )
    ranked_at_or_above = (col("rival_revenue") > col("revenue_before")) | (
        (col("rival_revenue") == col("revenue_before"))
        & (col("rival_id") <= col("product_id"))
    )
    return (
        join_lookup(previous_week_revenue, top_products, ["chart"])
        .filter(ranked_at_or_above)
        .unionByName(top_products, allowMissingColumns=True)
        .groupBy("week_start", "category", "rank", "product_id", "total_revenue")
        .agg(nullifzero(count("rival_id")).cast("int").alias("previous_rank"))
    )


def classify_products_abc(
    transactions: DataFrame,
    a_share: Decimal = Decimal("0.80"),
    b_share: Decimal = Decimal("0.95"),
) -> DataFrame:
    """Rank products with positive revenue and assign ABC classes by preceding cumulative share."""
    products = (
        product_revenue(transactions.filter(all_not_null("product_id")))
        .filter(col("total_revenue") > 0)
        .select("product_id", "total_revenue")
    )
    ranked, grand_totals = running_totals(
        products,
        [desc("total_revenue"), "product_id"],
        {"rank": lit(1), "cumulative": col("total_revenue")},
    )
    preceding_revenue = col("cumulative") - col("total_revenue")
    abc_class = (
        when(preceding_revenue < a_share * grand_totals["cumulative"], "A")
        .when(preceding_revenue < b_share * grand_totals["cumulative"], "B")
        .otherwise("C")
    )
    return ranked.select(
        "product_id",
        "total_revenue",
        "rank",
        (col("cumulative").cast("double") / float(grand_totals["cumulative"])).alias(
            "cumulative_share"
        ),
        abc_class.alias("abc_class"),
    )


def product_revenue_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total and average revenue of every product."""
    return cast_money_to_double(product_revenue(Shop(spark, data_dir).transactions))


def top_products_by_category_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top three products per category, with their average revenue and revenue share."""
    shop = Shop(spark, data_dir)
    return cast_money_to_double(
        get_top_products_by_category(shop.transactions, shop.catalog)
    )


def revenue_cube_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, buyers, units and revenue by category and month, with subtotals."""
    return cast_money_to_double(build_revenue_cube(Shop(spark, data_dir).transactions))


def daily_revenue_trend_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue per category with its 7-day average, weekly change and running total."""
    return cast_money_to_double(
        compute_daily_revenue_trend(Shop(spark, data_dir).transactions)
    )


def weekly_top_product_moves_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top three products per category and week, with their previous week's rank."""
    shop = Shop(spark, data_dir)
    return cast_money_to_double(
        compute_weekly_rank_changes(shop.transactions, shop.catalog)
    )


def product_abc_classes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """All products ranked by revenue, in classes A, B and C."""
    return cast_money_to_double(
        classify_products_abc(Shop(spark, data_dir).transactions)
    )
