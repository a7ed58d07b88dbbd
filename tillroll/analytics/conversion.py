"""Conversion metrics, defined as transaction rows per activity row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    hour,
    lit,
    struct,
    when,
)

from tillroll.analytics.catalog import with_catalog_category
from tillroll.analytics.facts import (
    SOURCE_SALE,
    fact_aggregates,
    rollup_aggregates,
    union_tagged_facts,
)
from tillroll.functions.keys import all_not_null
from tillroll.functions.measures import conversion_rate, cast_money_to_double
from tillroll.sources.tables import Shop

# Facet IDs: the dimensions the scorecard aggregates by within each category.
_USER, _HOUR, _PRODUCT = range(3)


def compute_partial_product_totals(
    activity: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Aggregate facts by product and transaction category.

    Including category in the grouping key lets Spark use a hash aggregate. Taking the max of a
    string column at this stage would force a sort aggregate over the facts.
    """
    facts = union_tagged_facts(activity, transactions)
    return facts.groupBy("product_id", "category").agg(*fact_aggregates())


def combine_product_totals(partial_totals: DataFrame, *extra_keys: str) -> DataFrame:
    """Roll up partial totals per product, using its max transaction category, or ``''`` if none."""
    category = coalesce(F.max("category"), lit("")).alias("category")
    return partial_totals.groupBy("product_id", *extra_keys).agg(
        category, *rollup_aggregates()
    )


def compute_conversion_from_totals(product_totals: DataFrame) -> DataFrame:
    """Build the conversion report from combined product totals."""
    return product_totals.select(
        "product_id",
        "category",
        "interactions",
        "sales",
        conversion_rate(),
        "total_revenue",
    )


def product_conversion(activity: DataFrame, transactions: DataFrame) -> DataFrame:
    """Compute the conversion rate and revenue of every product in either table."""
    return compute_conversion_from_totals(
        combine_product_totals(compute_partial_product_totals(activity, transactions))
    )


def compute_category_conversion(products: DataFrame) -> DataFrame:
    """Roll up `product_conversion` by category, computing the rate as a ratio of sums."""
    return (
        products.groupBy("category")
        .agg(*rollup_aggregates())
        .select("category", "interactions", "sales", conversion_rate())
    )


def category_conversion(activity: DataFrame, transactions: DataFrame) -> DataFrame:
    """Compute the conversion rate per category.

    Activity has no category, so all of a product's rows use the one `product_conversion` assigns.
    """
    return compute_category_conversion(product_conversion(activity, transactions))


def build_category_scorecard(
    activity: DataFrame, transactions: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Compute engagement, conversion, revenue, peak hour and top product per catalog category.

    Each fact table is scanned once. Every row is aggregated by user, and sales also by hour and by
    product. Ties are broken by earliest hour and lowest product ID.
    """
    facet, key = col("facet"), col("key")
    facets = when(col("source") == SOURCE_SALE, lit([_USER, _HOUR, _PRODUCT]))
    facet_key = (
        when(facet == _USER, col("user_id"))
        .when(facet == _HOUR, hour("event_ts"))
        .when(all_not_null("revenue"), col("product_id"))
    )

    def count_users_with(measure: str) -> Column:
        return count_if((facet == _USER) & all_not_null("key") & (col(measure) > 0))

    def sum_measure(measure: str) -> Column:
        return F.sum(when(facet == _USER, col(measure))).alias(measure)

    def get_top_key(facet_id: int, measure: str) -> Column:
        sort_key = struct(-col(measure), key)
        return F.min(when((facet == facet_id) & all_not_null("key"), sort_key))["key"]

    return (
        with_catalog_category(union_tagged_facts(activity, transactions), catalog)
        .withColumn("facet", explode(facets.otherwise(lit([_USER]))))
        .groupBy("category", "facet", facet_key.alias("key"))
        .agg(*fact_aggregates())
        .groupBy("category")
        .agg(
            *map(sum_measure, ("interactions", "sales", "total_revenue")),
            count_users_with("interactions").alias("active_users"),
            count_users_with("sales").alias("buyers"),
            get_top_key(_HOUR, "sales").cast("int").alias("peak_hour"),
            get_top_key(_PRODUCT, "total_revenue").alias("top_product_id"),
        )
        .select(
            "category",
            "interactions",
            "active_users",
            "sales",
            "buyers",
            conversion_rate(),
            "total_revenue",
            "peak_hour",
            "top_product_id",
        )
    )


def product_conversion_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's conversion rate and revenue."""
    shop = Shop(spark, data_dir)
    return cast_money_to_double(product_conversion(shop.activity, shop.transactions))


def category_conversion_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's ratio of sales to interactions."""
    shop = Shop(spark, data_dir)
    return category_conversion(shop.activity, shop.transactions)


def category_scorecard_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key metrics for each catalog category."""
    shop = Shop(spark, data_dir)
    return cast_money_to_double(
        build_category_scorecard(shop.activity, shop.transactions, shop.catalog)
    )
