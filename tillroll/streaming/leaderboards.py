"""Streaming leaderboards of users and products."""

from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    inline,
    struct,
    to_date,
    window,
)

from tillroll.analytics.catalog import DETAIL_COLUMNS
from tillroll.analytics.revenue import get_best_sellers
from tillroll.functions.keys import all_not_null
from tillroll.functions.measures import cast_money_to_double
from tillroll.operators.bloom import possible_matches
from tillroll.operators.ranking import top_k_per_group
from tillroll.schemas import MONEY_TOTAL
from tillroll.sources.tables import Shop
from tillroll.storage.scratch import materialize, release
from tillroll.storage.versioned import MergeSpec, VersionedTable
from tillroll.streaming.runner import StreamJob, apply_once, replay, build_update_job

_PRODUCT_STATE_MERGE = MergeSpec(
    ["product_id"],
    {
        "total_revenue": f"sum(total_revenue)::{MONEY_TOTAL.simpleString()}",
        **{name: f"max_by({name}, entry_id)" for name in ("entry_id", *DETAIL_COLUMNS)},
    },
)
_LEADER_COLUMNS = ("product_id", "product_name", "total_revenue", "price")


def top_users(activity: DataFrame, output: str, k: int = 10) -> StreamJob:
    """Build a job that maintains each day's top ``k`` users by interaction count."""
    counts = (
        activity.filter(all_not_null("activity_ts"))
        .groupBy(to_date("activity_ts").alias("activity_date"), "user_id")
        .agg(count("*").alias("interactions"))
    )
    return _build_leaderboard_job(counts, "activity_date", "user_id", k, output)


def trending_products(
    activity: DataFrame, output: str, k: int = 5, hours: int = 24, slides: int = 4
) -> StreamJob:
    """Build a job that maintains the top ``k`` products by interaction count per sliding window.

    Windows last ``hours`` and start every ``hours / slides``. Each group of ``slides`` windows shares
    one state row per product, so shuffle and state row counts do not grow with ``slides``.
    """
    duration = timedelta(hours=hours)
    first_start = col("first_start")
    elapsed = col("activity_ts") - first_start

    def count_in_window(offset: timedelta) -> Column:
        interactions = count_if((elapsed >= offset) & (elapsed < offset + duration))
        return struct(
            (first_start + offset).alias("window_start"),
            interactions.alias("interactions"),
        )

    enclosing_window = window("activity_ts", f"{2 * hours} hours", f"{hours} hours")
    counts = (
        activity.filter(all_not_null("product_id", "activity_ts"))
        .withColumn("first_start", enclosing_window["start"])
        .groupBy("first_start", "product_id")
        .agg(
            array(
                *(count_in_window(duration * n / slides) for n in range(slides))
            ).alias("windows")
        )
        .select("product_id", inline("windows"))
        .filter(col("interactions") > 0)
    )
    return _build_leaderboard_job(counts, "window_start", "product_id", k, output)


def _build_leaderboard_job(
    counts: DataFrame, period_col: str, entity_col: str, k: int, output: str
) -> StreamJob:
    """Build a job that maintains the top ``k`` entities per period.

    Counts only increase, so it is enough to rank the previous leaders and the batch's changed rows.
    """
    leaderboard = VersionedTable(counts.sparkSession, output)

    def select_top_k(df: DataFrame) -> DataFrame:
        ranked_df = top_k_per_group(
            df, [period_col], [desc("interactions"), entity_col], k
        )
        return ranked_df.select(period_col, "rank", entity_col, "interactions")

    def rerank(df: DataFrame) -> DataFrame:
        latest_df = df.groupBy(period_col, entity_col).agg(
            F.max("interactions").alias("interactions")
        )
        return select_top_k(latest_df)

    def process_batch(changed_df: DataFrame, progress: dict) -> None:
        leaderboard.merge(select_top_k(changed_df), rerank, progress)

    return build_update_job(counts, leaderboard, process_batch, is_aggregate=True)


def top_products(
    transactions: DataFrame, entries: DataFrame, output: str, k: int = 3
) -> StreamJob:
    """Build a job that maintains each category's top ``k`` products by revenue.

    Each batch appends its revenue totals and catalog entries, then ranks the changed products
    against the previous leaders. Other products can enter the top ``k`` only when a refund or a
    category change demotes a leader, so only then is the whole category reranked.
    """
    spark = transactions.sparkSession
    leaderboard = VersionedTable(spark, output)
    products_table = VersionedTable(
        spark, f"{output}/products", fold=_PRODUCT_STATE_MERGE
    )
    updates_df = (
        transactions.filter(all_not_null("product_id", "revenue"))
        .select("product_id", col("revenue").alias("total_revenue"))
        .unionByName(
            entries.select("product_id", "entry_id", *DETAIL_COLUMNS),
            allowMissingColumns=True,
        )
    )

    def read_products(prefilter: Callable[[DataFrame], DataFrame]) -> DataFrame:
        eligible_df = products_table.read(narrow=prefilter).filter(
            all_not_null("entry_id", "total_revenue")
        )
        return eligible_df.select("category", *_LEADER_COLUMNS)

    def filter_by_category_history(
        categories_df: DataFrame, df: DataFrame
    ) -> DataFrame:
        listings_df = possible_matches(
            df.filter(all_not_null("entry_id")), categories_df, ["category"]
        )
        return possible_matches(df, listings_df, ["product_id"])

    def process_batch(batch_df: DataFrame, progress: dict) -> None:
        apply_once(
            products_table, progress, lambda: products_table.append(batch_df, progress)
        )
        candidates_df = changed_df = materialize(
            read_products(lambda df: possible_matches(df, batch_df, ["product_id"]))
        )
        if leaderboard.exists():
            leaders_df = leaderboard.read().drop("rank")
            candidates_df = changed_df.unionByName(
                leaders_df.join(changed_df, "product_id", "left_anti")
            )
            stale_categories_df = _categories_with_demoted_leader(
                leaders_df, changed_df
            )
            if not stale_categories_df.isEmpty():
                candidates_df = candidates_df.union(
                    read_products(
                        partial(filter_by_category_history, stale_categories_df)
                    )
                ).distinct()
        top_k_df = get_best_sellers(candidates_df, k).select(
            "category", "rank", *_LEADER_COLUMNS
        )
        leaderboard.replace(top_k_df, progress=progress)
        release(changed_df)

    return build_update_job(updates_df, leaderboard, process_batch)


def _categories_with_demoted_leader(
    leaders_df: DataFrame, changed_df: DataFrame
) -> DataFrame:
    """Return the categories in which a leader lost revenue or moved to another category."""
    category_changed = ~col("before.category").eqNullSafe(col("now.category"))
    revenue_decreased = col("now.total_revenue") < col("before.total_revenue")
    joined_df = leaders_df.alias("before").join(changed_df.alias("now"), "product_id")
    return joined_df.filter(category_changed | revenue_decreased).select(
        "before.category"
    )


def stream_top_users_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all activity and return each day's top ten users by interaction count."""
    return replay(top_users, Shop(spark, data_dir).activity)


def stream_trending_products_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all activity and return the top five trending products per 24-hour sliding window."""
    return replay(trending_products, Shop(spark, data_dir).activity)


def stream_top_products_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay sales and catalog entries, and return each category's top three products by revenue."""
    shop = Shop(spark, data_dir)
    return cast_money_to_double(replay(top_products, shop.transactions, shop.catalog))
