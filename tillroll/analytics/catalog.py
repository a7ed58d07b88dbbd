"""Product catalog analytics: current snapshot, version history and coverage of the fact tables."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lag,
    lead,
    max_by,
    row_number,
    struct,
    when,
)

from tillroll.analytics.facts import fact_aggregates, union_tagged_facts
from tillroll.functions.keys import all_not_null
from tillroll.functions.measures import cast_money_to_double, total
from tillroll.operators.skew import join_lookup
from tillroll.sources.tables import Shop

DETAIL_COLUMNS = ("product_name", "category", "price")


def get_latest_entries(catalog: DataFrame, *keys: str) -> DataFrame:
    """Return the entry with the highest ``entry_id`` per ``keys`` group, preserving its nulls."""
    latest_details = [max_by(name, "entry_id").alias(name) for name in DETAIL_COLUMNS]
    return catalog.groupBy(*keys).agg(
        F.max("entry_id").alias("entry_id"), *latest_details
    )


def current_products(catalog: DataFrame) -> DataFrame:
    """Return one row per product with its current name, category and price."""
    return get_latest_entries(catalog, "product_id").drop("entry_id")


def get_current_categories(catalog: DataFrame) -> DataFrame:
    """Return one row per product with its current category."""
    return current_products(catalog).select("product_id", "category")


def with_catalog_category(facts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Set ``category`` to the product's current catalog category, or ``''`` if it is unknown."""
    enriched = join_lookup(
        facts.drop("category"), get_current_categories(catalog), ["product_id"], "left"
    )
    return enriched.fillna({"category": ""})


def catalog_history(catalog: DataFrame) -> DataFrame:
    """Build the SCD Type 2 product history, with ``valid_from`` and an exclusive ``valid_to``.

    Only a product's latest entry per day is used, and it starts a new version only if an attribute
    changed.
    """
    product_window = Window.partitionBy("product_id").orderBy("file_date")
    details = struct(*DETAIL_COLUMNS)
    return (
        get_latest_entries(catalog, "product_id", "file_date")
        .withColumn("unchanged", details.eqNullSafe(lag(details).over(product_window)))
        .filter(~col("unchanged"))
        .select(
            "product_id",
            row_number().over(product_window).alias("version_no"),
            *DETAIL_COLUMNS,
            col("file_date").alias("valid_from"),
            lead("file_date").over(product_window).alias("valid_to"),
        )
    )


def find_catalog_coverage_gaps(
    activity: DataFrame, transactions: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return products missing from a report, flagged ``unlisted``, ``unsold`` or ``no_activity``."""
    product_records = union_tagged_facts(activity, transactions).unionByName(
        catalog.select("product_id", "entry_id"), allowMissingColumns=True
    )
    issue = (
        when(~col("listed"), "unlisted")
        .when(col("sales") == 0, "unsold")
        .when(col("interactions") == 0, "no_activity")
    )
    return (
        product_records.filter(all_not_null("product_id"))
        .groupBy("product_id")
        .agg((count("entry_id") > 0).alias("listed"), *fact_aggregates())
        .withColumn("issue", issue)
        .filter(all_not_null("issue"))
    )


def find_category_conflicts(transactions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Aggregate sales whose transaction category differs from the current catalog category.

    The conversion and hourly reports use the transaction category, while the revenue ranking uses
    the catalog category, so this is the revenue that they categorize differently.
    """
    product_sales = transactions.groupBy(
        "product_id", col("category").alias("sold_category")
    ).agg(count("*").alias("sales"), F.sum("revenue").alias("revenue"))
    return (
        product_sales.join(get_current_categories(catalog), "product_id")
        .filter(~col("sold_category").eqNullSafe(col("category")))
        .groupBy("sold_category", col("category").alias("catalog_category"))
        .agg(
            count("*").alias("products"),
            F.sum("sales").alias("sales"),
            total("revenue").alias("total_revenue"),
        )
    )


def catalog_coverage_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with no catalog entry, no sales or no activity."""
    shop = Shop(spark, data_dir)
    return cast_money_to_double(
        find_catalog_coverage_gaps(shop.activity, shop.transactions, shop.catalog)
    )


def category_conflicts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue from sales whose transaction category differs from the catalog category."""
    shop = Shop(spark, data_dir)
    return cast_money_to_double(
        find_category_conflicts(shop.transactions, shop.catalog)
    )
