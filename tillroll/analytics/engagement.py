"""User engagement metrics. Each activity row counts as one interaction, regardless of type."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    lag,
    lead,
    least,
    lit,
    max_by,
    sequence,
    to_date,
    when,
)

from tillroll.analytics.catalog import get_current_categories
from tillroll.analytics.facts import (
    fact_aggregates,
    rollup_aggregates,
    union_tagged_facts,
)
from tillroll.functions.clock import time_bucket
from tillroll.functions.keys import all_not_null
from tillroll.functions.measures import (
    conversion_rate,
    count_actions,
    min_nulls_first,
    cast_money_to_double,
    total,
)
from tillroll.operators.ranking import running_totals, top_k, top_k_per_group
from tillroll.operators.skew import join_lookup
from tillroll.operators.timeline import in_slices
from tillroll.schemas import ADD_TO_CART, BROWSE, PURCHASE
from tillroll.sources.tables import Shop


def count_interactions_per_user(activity: DataFrame) -> DataFrame:
    """Count ``interactions`` per user. Guests are grouped under a single null user ID."""
    return activity.groupBy("user_id").agg(count("*").alias("interactions"))


def count_actions_per_user(activity: DataFrame) -> DataFrame:
    """Count ``browses``, ``carts``, ``purchases`` and remaining actions (``others``) per user."""
    browses, carts, purchases = map(count_actions, (BROWSE, ADD_TO_CART, PURCHASE))
    return activity.groupBy("user_id").agg(
        browses.alias("browses"),
        carts.alias("carts"),
        purchases.alias("purchases"),
        (count("*") - browses - carts - purchases).alias("others"),
    )


def top_users_distinct_counts(activity: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` highest distinct interaction counts, with the lowest user ID for each."""
    return (
        count_interactions_per_user(activity)
        .groupBy("interactions")
        .agg(min_nulls_first("user_id").alias("user_id"))
        .orderBy(desc("interactions"))
        .limit(k)
        .select("user_id", "interactions")
    )


def top_engaged_users(activity: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` users by interaction count. Tied users get separate rows."""
    ranked = top_k(
        count_interactions_per_user(activity), [desc("interactions"), "user_id"], k
    )
    return ranked.select("rank", "user_id", "interactions")


def user_interactions(activity: DataFrame) -> DataFrame:
    """Count each user's interactions by type and add an ``engagement_rank``. Ties share a rank.

    Only the distinct counts are ranked and broadcast. With n rows there are fewer than sqrt(2n)
    distinct counts: under 1.5 million for a trillion rows.
    """
    users = count_actions_per_user(activity).withColumn(
        "interactions", col("browses") + col("carts") + col("purchases") + col("others")
    )
    cumulative_users = F.sum("count").over(Window.orderBy(desc("interactions")))
    ranks = (
        users.groupBy("interactions")
        .count()
        .select(
            "interactions",
            (cumulative_users - col("count") + 1).alias("engagement_rank"),
        )
    )
    return users.join(broadcast(ranks), "interactions").select(
        "user_id",
        "interactions",
        "browses",
        "carts",
        "purchases",
        "others",
        "engagement_rank",
    )


def get_top_users_per_category(
    activity: DataFrame, transactions: DataFrame, catalog: DataFrame, k: int = 10
) -> DataFrame:
    """Return each catalog category's ``k`` most engaged non-guest users and their spend in it."""
    facts = union_tagged_facts(activity, transactions).filter(
        all_not_null("user_id", "product_id")
    )
    users = (
        join_lookup(
            facts.drop("category"), get_current_categories(catalog), ["product_id"]
        )
        .groupBy("category", "user_id")
        .agg(*fact_aggregates())
        .filter(col("interactions") > 0)
    )
    ranked = top_k_per_group(users, ["category"], [desc("interactions"), "user_id"], k)
    return ranked.select(
        "category", "rank", "user_id", "interactions", "sales", "total_revenue"
    )


def count_rolling_active_users(activity: DataFrame) -> DataFrame:
    """Count new users and exact 1-, 7- and 28-day rolling distinct users per day with activity.

    Each active day is forward-filled until the user's next one, so no user is counted twice in a
    window. Rolling totals then come from counts per day and gap length instead of user-level rows.
    """
    short_window_days, long_window_days = 7, 28
    window = Window.partitionBy("user_id").orderBy("day")
    gap = least(datediff(lead("day").over(window), "day"), lit(long_window_days))
    gap_counts = (
        activity.filter(all_not_null("user_id", "activity_ts"))
        .select("user_id", to_date("activity_ts").alias("day"))
        .distinct()
        .select(
            "day",
            gap.alias("absence"),
            lag("day").over(window).isNull().alias("is_new"),
        )
        .groupBy("day", "absence")
        .agg(count("*").alias("users"), count_if("is_new").alias("new_users"))
    )
    age, users = col("age"), col("users")
    return (
        gap_counts.withColumn("age", explode(sequence(lit(0), col("absence") - 1)))
        .groupBy(date_add("day", age).alias("activity_date"))
        .agg(
            total(when(age == 0, users)).alias("users_1d"),
            total(when(age < short_window_days, users)).alias("users_7d"),
            total(users).alias("users_28d"),
            total(when(age == 0, col("new_users"))).alias("new_users"),
        )
        .filter(col("users_1d") > 0)
    )


def compute_spend_by_engagement_decile(
    activity: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Aggregate spend of active non-guest users by engagement decile; 1 is the most engaged."""
    users = (
        union_tagged_facts(activity, transactions)
        .filter(all_not_null("user_id"))
        .groupBy("user_id")
        .agg(*fact_aggregates())
        .filter(col("interactions") > 0)
    )
    ranked, totals = running_totals(
        users, [desc("interactions"), "user_id"], {"place": lit(1)}
    )
    decile = call_function("div", 10 * (col("place") - 1), lit(totals["place"])) + 1
    return (
        ranked.groupBy(decile.cast("int").alias("decile"))
        .agg(
            count("*").alias("users"),
            count_if(col("sales") > 0).alias("buyers"),
            *rollup_aggregates(),
        )
        .select(
            "decile",
            "users",
            "interactions",
            "buyers",
            "sales",
            "total_revenue",
            conversion_rate(),
        )
    )


def detect_burst_users(
    activity: DataFrame,
    duration: timedelta = timedelta(seconds=60),
    threshold: int = 20,
) -> DataFrame:
    """Detect likely bots: users with at least ``threshold`` events in a window of ``duration``.

    Each window starts at one of the user's events and is half-open: [start, end). ``peak_start`` is
    the start of the earliest window with the highest count.
    """
    resolution = timedelta.resolution
    slice_window = Window.partitionBy("user_id", "slice").orderBy("instant")

    def count_events_before(offset: timedelta) -> Column:
        frame = slice_window.rangeBetween(
            Window.unboundedPreceding, offset // resolution - 1
        )
        return coalesce(F.sum("repeats").over(frame), lit(0))

    events = activity.filter(all_not_null("user_id", "activity_ts")).select(
        "user_id", "activity_ts"
    )
    return (
        in_slices(events, "user_id", "activity_ts", duration)
        .withColumn("instant", time_bucket(col("activity_ts"), resolution))
        # Two cumulative sums take one pass each; a sliding frame would be recomputed for every row.
        .withColumn(
            "in_span", count_events_before(duration) - count_events_before(timedelta(0))
        )
        .filter(~col("is_borrowed"))
        .groupBy("user_id", "in_span")
        .agg(
            F.min("activity_ts").alias("start"), F.sum("repeats").alias("interactions")
        )
        .groupBy("user_id")
        .agg(
            F.max("in_span").alias("peak_interactions"),
            max_by("start", "in_span").alias("peak_start"),
            F.sum("interactions").alias("interactions"),
        )
        .filter(col("peak_interactions") >= threshold)
    )


def top_users_distinct_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one user for each of the ten highest distinct interaction counts."""
    return top_users_distinct_counts(Shop(spark, data_dir).activity)


def top_engaged_users_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most engaged users, with tied users on separate rows."""
    return top_engaged_users(Shop(spark, data_dir).activity)


def user_interactions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's interaction counts by type and overall engagement rank."""
    return user_interactions(Shop(spark, data_dir).activity)


def top_users_per_category_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most engaged users per category and their spend in that category."""
    shop = Shop(spark, data_dir)
    return cast_money_to_double(
        get_top_users_per_category(shop.activity, shop.transactions, shop.catalog)
    )


def rolling_active_users_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily, 7-day and 28-day active user counts, plus daily new users."""
    return count_rolling_active_users(Shop(spark, data_dir).activity)


def spend_by_engagement_decile_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales and revenue per user decile, numbered from most to least engaged."""
    shop = Shop(spark, data_dir)
    return cast_money_to_double(
        compute_spend_by_engagement_decile(shop.activity, shop.transactions)
    )


def burst_users_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users with twenty or more interactions within a minute."""
    return detect_burst_users(Shop(spark, data_dir).activity)
