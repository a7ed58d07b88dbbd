"""Linear multi-touch attribution of each sale's revenue to the buyer's recently browsed products.

Joining sales to browse events would cause a row explosion for highly active users. Instead, the
lookback windows of each user and product are merged into intervals. A running count of open
intervals gives a sale's number of touchpoints. The difference in cumulative revenue share between
an interval's start and end gives the revenue attributed to that interval.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct, when

from tillroll.analytics.journeys import USER_AND_PRODUCT, actions
from tillroll.functions.keys import all_not_null
from tillroll.functions.measures import cast_money_to_double, total
from tillroll.operators.sessions import merge_spans
from tillroll.operators.skew import HotKeys, find_hot_keys
from tillroll.operators.timeline import with_history
from tillroll.schemas import BROWSE
from tillroll.sources.tables import Shop
from tillroll.storage.scratch import materialize

# Use decimals: subtracting running totals as doubles would lose small shares to rounding.
_SHARE_TYPE = "decimal(38, 14)"
_METRIC_COLUMNS = ("sales", "attributed_revenue", "assisted_revenue")
_USER_KEYS = ("user_id",)


def attribute_revenue(
    activity: DataFrame,
    transactions: DataFrame,
    lookback: timedelta = timedelta(hours=168),
) -> DataFrame:
    """Split each sale's revenue equally among the products browsed in the preceding ``lookback``.

    Only positive revenue is attributed, and both window bounds are inclusive. For each product,
    return the number of ``sales`` it is credited for, its ``attributed_revenue``, and
    ``assisted_revenue``, the portion from sales of other non-null products. Sales with no
    qualifying browse event are attributed to a null ``product_id``.
    """
    boundaries = _build_lookback_boundaries(activity, lookback)
    sales = transactions.filter(col("revenue") > 0).select(
        *USER_AND_PRODUCT, col("transaction_ts").alias("event_ts"), "revenue"
    )
    has_user_and_ts = all_not_null("user_id", "event_ts")
    eligible_sales = sales.filter(has_user_and_ts)
    hot_users = find_hot_keys(
        boundaries.select(*_USER_KEYS).union(eligible_sales.select(*_USER_KEYS)),
        _USER_KEYS,
    )
    hot_buyers = hot_users.occurring_in(eligible_sales)
    # Hot users with no sales contribute no revenue, so drop them to avoid needless skew handling.
    boundaries = boundaries.filter(~hot_users.match | hot_buyers.match)

    def with_open_interval_count(
        df: DataFrame, keys: tuple[str, ...], output_col: str, hot_keys: HotKeys | None
    ) -> DataFrame:
        deltas = {output_col: col("turn")}
        return with_history(
            df, boundaries, keys, "event_ts", deltas, "last", hot=hot_keys
        ).drop("last")

    sales_with_touch_counts = materialize(
        with_open_interval_count(eligible_sales, _USER_KEYS, "touches", hot_buyers)
    )
    attributed_sales = sales_with_touch_counts.filter(col("touches") > 0)
    share = (col("revenue") / col("touches")).cast(_SHARE_TYPE)
    metrics = dict(
        zip(_METRIC_COLUMNS, (lit(1), share, when(all_not_null("product_id"), share)))
    )
    running_totals = with_history(
        boundaries,
        attributed_sales,
        _USER_KEYS,
        "event_ts",
        metrics,
        "last",
        inclusive=False,
        hot=hot_buyers,
    )

    def negate_at_interval_start(name: str) -> Column:
        return when(col("turn") < 0, col(name)).otherwise(-col(name)).alias(name)

    # A (user, product) key can be hot only if the user is, so skip detection if no buyer is hot.
    hot_pairs = None if hot_buyers else HotKeys(USER_AND_PRODUCT, [])
    sales_with_product = attributed_sales.filter(all_not_null("product_id"))
    sales_with_direct_touch_counts = with_open_interval_count(
        sales_with_product, USER_AND_PRODUCT, "own", hot_pairs
    )
    unattributed_sales = sales.filter(~has_user_and_ts).union(
        sales_with_touch_counts.filter("touches = 0").select(sales.columns)
    )
    null_col = lit(None)
    return (
        running_totals.select(
            "product_id", *map(negate_at_interval_start, _METRIC_COLUMNS)
        )
        .union(
            sales_with_direct_touch_counts.filter("own > 0").select(
                "product_id", null_col, null_col, -share
            )
        )
        .union(unattributed_sales.select(null_col, lit(1), "revenue", null_col))
        .groupBy("product_id")
        .agg(*(total(name).alias(name) for name in _METRIC_COLUMNS))
        .filter(col("sales") > 0)
    )


def _build_lookback_boundaries(activity: DataFrame, lookback: timedelta) -> DataFrame:
    """Return boundary events: ``turn`` is 1 at an interval's start and -1 at its exclusive end.

    Each interval is materialized as one row and exploded into its two boundaries on read.
    """
    browse_events = actions(activity, BROWSE).select(
        struct(*USER_AND_PRODUCT).alias("interest"),
        col("event_ts").alias("started_at"),
        col("event_ts").alias("ended_at"),
    )
    intervals = merge_spans(browse_events, "interest", lookback)
    lapsed_at = col("ended_at") + (lookback + timedelta.resolution)
    materialized = materialize(
        intervals.select("interest.*", "started_at", lapsed_at.alias("lapsed_at"))
    )
    ts_by_delta = {1: col("started_at"), -1: col("lapsed_at")}
    boundaries = (
        struct(lit(delta).alias("turn"), ts.alias("event_ts"))
        for delta, ts in ts_by_delta.items()
    )
    return materialized.select(*USER_AND_PRODUCT, inline(array(*boundaries)))


def revenue_attribution_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue attributed to each browsed product, using a one-week lookback window."""
    shop = Shop(spark, data_dir)
    return cast_money_to_double(attribute_revenue(shop.activity, shop.transactions))
