"""Approximate metrics from mergeable sketches, whose size is bounded regardless of row count."""

import math

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    to_date,
    when,
    xxhash64,
    zeroifnull,
)

from tillroll.analytics.catalog import with_catalog_category
from tillroll.analytics.facts import SOURCE_ACTION, SOURCE_SALE, union_tagged_facts
from tillroll.functions.clock import month_start, week_start
from tillroll.functions.keys import all_not_null
from tillroll.functions.measures import safe_divide
from tillroll.operators.ranking import running_totals
from tillroll.sources.tables import Shop
from tillroll.storage.scratch import materialize

# Log2 of the sketch sizes. Each gives a standard error of about 1%.
_HLL_BITS = 13
_THETA_BITS = 13
# A KLL sketch of this size has a rank error below 0.04% with 99% confidence.
_KLL_SIZE = 8192
_MERGE_GROUPS = 256


def _group_for_partial_merge(df: DataFrame, key: str) -> GroupedData:
    """Group by salted key for a two-stage merge, so no task merges every partition's sketch."""
    return df.withColumn("group", spark_partition_id() % _MERGE_GROUPS).groupBy(
        key, "group"
    )


def _estimate_hll_cardinality(rank_col: str) -> Column:
    """Aggregate non-empty HyperLogLog registers into an estimate unbiased at any cardinality.

    Based on Ertl, "New cardinality estimation algorithms for HyperLogLog sketches", 2017.
    """
    num_registers = 1 << _HLL_BITS
    empty_ratio = 1 - count(rank_col) / num_registers
    sigma = sum(
        (F.pow(empty_ratio, 2**k) * 2 ** (k - 1) for k in range(1, _HLL_BITS + 6)),
        empty_ratio,
    )
    denominator = num_registers * sigma + F.sum(F.pow(0.5, rank_col))
    return zeroifnull(
        F.round(num_registers**2 / math.log(4) / denominator).cast("long")
    )


def estimate_product_reach(activity: DataFrame, transactions: DataFrame) -> DataFrame:
    """Estimate distinct ``visitors`` and ``buyers`` per product, and the buyer-to-visitor ratio.

    Each HyperLogLog sketch is stored as one row per non-empty register, so both stages are hash
    aggregates. With sketch objects, a task would fall back to sorting its rows after 128 products.
    """
    user_hash = xxhash64("user_id")
    register = (
        shiftrightunsigned(user_hash, 64 - _HLL_BITS).cast("short").alias("register")
    )
    rank_bits = user_hash.bitwiseOR(1 << 64 - _HLL_BITS)
    lowest_set_bit = bit_count(rank_bits.bitwiseXOR(rank_bits - 1)).cast("byte")
    filters = {
        "visitors": col("source") == SOURCE_ACTION,
        "buyers": col("source") == SOURCE_SALE,
    }
    return (
        union_tagged_facts(activity, transactions)
        .filter(all_not_null("user_id", "product_id"))
        .groupBy("product_id", register)
        .agg(
            *(
                F.max(when(cond, lowest_set_bit)).alias(name)
                for name, cond in filters.items()
            )
        )
        .groupBy("product_id")
        .agg(*(_estimate_hll_cardinality(name).alias(name) for name in filters))
        .withColumn("buyer_rate", safe_divide("buyers", "visitors"))
    )


def build_daily_user_summaries(activity: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build an exact interaction count and an 8 KB HLL user sketch per day and catalog category."""
    valid_activity = activity.filter(all_not_null("user_id", "activity_ts"))
    return (
        with_catalog_category(valid_activity, catalog)
        .groupBy(to_date("activity_ts").alias("day"), "category")
        .agg(
            count("*").alias("interactions"),
            hll_sketch_agg("user_id", _HLL_BITS).alias("users"),
        )
    )


def merge_user_summaries(summaries: DataFrame, *period_cols: str) -> DataFrame:
    """Merge summaries by period and category without double-counting users."""
    return summaries.groupBy(*period_cols, "category").agg(
        F.sum("interactions").alias("interactions"),
        hll_union_agg("users").alias("users"),
    )


def estimate_active_users(summaries: DataFrame) -> DataFrame:
    """Estimate daily, weekly and monthly active users per category from the summaries alone."""
    period_starts = {
        "day": col("day"),
        "week": week_start("day"),
        "month": month_start("day"),
    }
    periods = [
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    exploded = summaries.select("*", inline(array(*periods)))
    merged = merge_user_summaries(exploded, "grain", "period_start")
    return merged.withColumn("active_users", hll_sketch_estimate("users")).drop("users")


def estimate_revenue_quantiles(transactions: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 transaction revenue per category, within 0.1% rank error."""
    merged = kll_merge_agg_double("sketch", _KLL_SIZE)
    quantiles = (
        kll_sketch_get_quantile_double(merged, lit(percentile / 100)).alias(
            f"p{percentile}"
        )
        for percentile in (50, 90, 99)
    )
    return (
        _group_for_partial_merge(
            transactions.filter(all_not_null("revenue")), "category"
        )
        .agg(
            count("*").alias("sales"),
            kll_sketch_agg_double(col("revenue").cast("double"), _KLL_SIZE).alias(
                "sketch"
            ),
        )
        .groupBy("category")
        .agg(F.sum("sales").alias("sales"), *quantiles)
    )


def estimate_heavy_hitters(activity: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find users and products with at least ``min_share`` of the rows, and estimate their counts.

    Items below half of ``min_share`` are never returned: the frequent-items sketch error is at most
    1/16 of that share, and the filter threshold is 3/4 of it.
    """
    max_results = math.ceil(2 / min_share)
    max_tracked = math.ceil(32 / min_share)
    ids = (
        activity.select(
            col("user_id").alias("user"), col("product_id").alias("product")
        )
        .unpivot([], ["user", "product"], "kind", "id")
        .filter(all_not_null("id"))
    )
    sketch = call_function("approx_top_k_accumulate", col("id"), lit(max_tracked))
    merged = call_function("approx_top_k_combine", col("sketch"), lit(max_tracked))
    top_items = call_function("approx_top_k_estimate", col("sketch"), lit(max_results))
    return (
        _group_for_partial_merge(ids, "kind")
        .agg(sketch.alias("sketch"), count("*").alias("rows"))
        .groupBy("kind")
        .agg(merged.alias("sketch"), F.sum("rows").alias("rows"))
        .select("kind", "rows", inline(top_items))
        .filter(col("count") >= 0.75 * min_share * col("rows"))
        .select(
            "kind", col("item").alias("subject_id"), col("count").alias("interactions")
        )
    )


def estimate_audience_overlap(transactions: DataFrame) -> DataFrame:
    """Estimate the size of the buyer intersection and union for each pair of categories.

    Each category is reduced to one theta sketch, which avoids a buyer-level self-join. The only
    pairs generated are the output rows.
    """
    sketches = materialize(
        _group_for_partial_merge(
            transactions.filter(all_not_null("user_id", "category")), "category"
        )
        .agg(theta_sketch_agg("user_id", _THETA_BITS).alias("buyers"))
        .groupBy("category")
        .agg(theta_union_agg("buyers", _THETA_BITS).alias("buyers"))
    )
    audiences, totals = running_totals(sketches, ["category"], {"place": lit(1)})
    right_indices = sequence(col("place") + 1, lit(totals["place"]))
    left = audiences.filter(col("place") < totals["place"]).withColumn(
        "place", explode(right_indices)
    )
    union_size = theta_sketch_estimate(theta_union("a.buyers", "b.buyers", _THETA_BITS))
    intersection_size = theta_sketch_estimate(
        theta_intersection("a.buyers", "b.buyers")
    )
    return (
        left.alias("a")
        .join(audiences.alias("b"), "place")
        .select(
            col("a.category").alias("category_a"),
            col("b.category").alias("category_b"),
            least(intersection_size, union_size).alias("shared_buyers"),
            union_size.alias("either_buyers"),
        )
    )


def approx_product_reach_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return estimated distinct visitors and buyers per product."""
    shop = Shop(spark, data_dir)
    return estimate_product_reach(shop.activity, shop.transactions)


def approx_revenue_quantiles_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the estimated median and upper quantiles of transaction revenue per category."""
    return estimate_revenue_quantiles(Shop(spark, data_dir).transactions)


def approx_heavy_hitters_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent users and products in the activity log."""
    return estimate_heavy_hitters(Shop(spark, data_dir).activity)


def approx_audience_overlap_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the estimated buyer overlap for each pair of categories."""
    return estimate_audience_overlap(Shop(spark, data_dir).transactions)
