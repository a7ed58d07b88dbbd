"""Predict which add-to-cart events will convert to a purchase."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    least,
    lit,
    log,
    to_date,
    when,
)

from tillroll.analytics.facts import SOURCE_SALE, union_tagged_facts
from tillroll.analytics.journeys import (
    CART_LIFETIME,
    USER_AND_PRODUCT,
    actions,
    cart_outcomes,
    payments,
)
from tillroll.analytics.pricing import with_list_price
from tillroll.functions.clock import timestamp_ntz_literal
from tillroll.models.logistic import fit_logistic_regression
from tillroll.operators.skew import find_hot_keys, salted_join
from tillroll.operators.timeline import with_history
from tillroll.schemas import ADD_TO_CART
from tillroll.sources.tables import Shop
from tillroll.storage.scratch import materialize

# Pseudo-counts with a 50% prior conversion rate, to avoid extreme rates for short histories.
_USER_PRIOR_CARTS = 4
_PRODUCT_PRIOR_CARTS = 20


def predict_cart_conversion(
    activity: DataFrame, transactions: DataFrame, catalog: DataFrame, cutoff: date
) -> DataFrame:
    """Predict the ``probability`` that each cart from ``cutoff`` onward converts within a day.

    Features are point-in-time: the user's and the product's historical conversion rates, and the
    list price. Training uses only carts whose one-day conversion window closed before the cutoff.
    ``converted`` is the observed outcome, included for evaluation.
    """
    examples = materialize(_build_examples(activity, transactions, catalog))
    user_rate = _smoothed_conversion_rate("user", _USER_PRIOR_CARTS)
    has_price = coalesce(col("price") > 0, lit(False))
    features = [
        log(user_rate),
        least(user_rate, lit(1.0)),
        log(_smoothed_conversion_rate("product", _PRODUCT_PRIOR_CARTS)),
        1 / (1 + col("user_carts")),
        when(has_price, log("price")).otherwise(0.0),
        has_price.cast("double"),
    ]
    train_df = examples.filter(
        col("event_ts") + CART_LIFETIME < timestamp_ntz_literal(cutoff)
    )
    return examples.filter(col("event_ts") >= timestamp_ntz_literal(cutoff)).select(
        *USER_AND_PRODUCT,
        col("event_ts").alias("cart_ts"),
        "converted",
        fit_logistic_regression(train_df, features, "converted").alias("probability"),
    )


def _smoothed_conversion_rate(entity: str, prior_carts: int) -> Column:
    return (col(f"{entity}_sales") + prior_carts / 2) / (
        col(f"{entity}_carts") + prior_carts
    )


def _cart_and_sale_indicators(entity: str) -> dict[str, Column]:
    is_sale = col("is_sale").cast("int")
    return {f"{entity}_carts": 1 - is_sale, f"{entity}_sales": is_sale}


def _build_examples(
    activity: DataFrame, transactions: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return each cart with its outcome, user history and start-of-day product features."""
    facts = union_tagged_facts(actions(activity, ADD_TO_CART), payments(transactions))
    is_sale = (col("source") == SOURCE_SALE).alias("is_sale")
    events = materialize(facts.select(*USER_AND_PRODUCT, "event_ts", is_sale))
    carts = materialize(
        cart_outcomes(events.filter(~col("is_sale")), events.filter("is_sale"))
    )
    with_user_history = with_history(
        carts,
        events,
        ["user_id"],
        "event_ts",
        _cart_and_sale_indicators("user"),
        "last_step",
        inclusive=False,
    )
    # The materialized carts have the same join keys as with_user_history and are cheaper to sample.
    hot_keys = find_hot_keys(
        carts.withColumn("day", _previous_day()), ["product_id", "day"]
    )
    return salted_join(
        with_user_history.withColumn("day", _previous_day()),
        _daily_product_features(events, catalog),
        hot_keys,
    )


def _previous_day() -> Column:
    return date_sub(to_date("event_ts"), 1)


def _daily_product_features(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each product's cumulative carts and sales, and its price, as of the end of ``day``.

    There is one row for each day that immediately precedes a day with events for the product.
    """
    cumulative_window = Window.partitionBy("product_id").orderBy("day")
    indicators = _cart_and_sale_indicators("product")
    previous_day_totals = (
        events.groupBy("product_id", _previous_day().alias("day"))
        .agg(*(F.sum(indicator).alias(name) for name, indicator in indicators.items()))
        .withColumns(
            {
                name: F.sum(name).over(cumulative_window) - col(name)
                for name in indicators
            }
        )
    )
    return with_list_price(previous_day_totals, catalog)


def cart_conversion_model_query(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 6, 3)
) -> DataFrame:
    """Return the one-day conversion probability and outcome of each cart from the cutoff onward."""
    shop = Shop(spark, data_dir)
    return predict_cart_conversion(
        shop.activity, shop.transactions, shop.catalog, cutoff
    )
