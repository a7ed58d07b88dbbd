"""Predict which users will churn."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    datediff,
    exp,
    explode,
    lit,
    log1p,
    to_date,
    when,
)

from tillroll.analytics.facts import fact_aggregates, union_tagged_facts
from tillroll.functions.keys import all_not_null
from tillroll.functions.measures import total
from tillroll.models.logistic import fit_logistic_regression
from tillroll.sources.tables import Shop
from tillroll.storage.scratch import materialize


def predict_user_churn(
    activity: DataFrame,
    transactions: DataFrame,
    cutoff: date,
    horizon_days: int = 28,
    training_periods: int | None = None,
) -> DataFrame:
    """Predict the churn ``probability`` of each user who was active before ``cutoff``.

    Churn means no activity within the horizon. The model is trained on snapshots at earlier
    cutoffs, one horizon apart, whose labels were all known by ``cutoff``. Snapshots go back to the
    earliest ``file_date``, unless ``training_periods`` sets their number. ``churned`` is the
    observed outcome, included for evaluation.
    """
    if training_periods is None:
        first_file_date = activity.agg(F.min("file_date")).first()[0] or cutoff
        training_periods = max((cutoff - first_file_date).days // horizon_days, 1)
    cutoffs = [
        cutoff - timedelta(horizon_days * period)
        for period in range(training_periods + 1)
    ]
    snapshots = materialize(
        _build_user_snapshots(activity, transactions, cutoffs, horizon_days)
    )
    visit_rate = col("active_days") / (col("tenure") + 7)
    features = [
        *map(
            log1p,
            (
                "absence",
                "tenure",
                "active_days",
                "recent_days",
                "interactions",
                "sales",
            ),
        ),
        log1p(col("absence") * visit_rate),
        exp(-horizon_days * visit_rate),
    ]
    probability = fit_logistic_regression(
        snapshots.filter(col("cutoff") < cutoff), features, "churned"
    )
    current_snapshot = snapshots.filter(col("cutoff") == cutoff)
    return current_snapshot.select(
        "user_id", "churned", probability.alias("probability")
    )


def _build_user_snapshots(
    activity: DataFrame, transactions: DataFrame, cutoffs: list[date], horizon_days: int
) -> DataFrame:
    """Build point-in-time features and the churn label for each user at each cutoff."""
    days_ago = datediff("cutoff", "day")
    is_active = col("interactions") > 0
    active_before_cutoff = is_active & (days_ago > 0)

    def sum_before_cutoff(name: str) -> Column:
        return total(when(days_ago > 0, col(name))).alias(name)

    return (
        union_tagged_facts(activity, transactions)
        .filter(all_not_null("user_id", "event_ts"))
        .groupBy("user_id", to_date("event_ts").alias("day"))
        .agg(*fact_aggregates())
        .withColumn("cutoff", explode(lit(cutoffs)))
        .groupBy("user_id", "cutoff")
        .agg(
            F.min(when(active_before_cutoff, days_ago)).alias("absence"),
            F.max(when(active_before_cutoff, days_ago)).alias("tenure"),
            count_if(active_before_cutoff).alias("active_days"),
            count_if(active_before_cutoff & (days_ago <= horizon_days)).alias(
                "recent_days"
            ),
            sum_before_cutoff("interactions"),
            sum_before_cutoff("sales"),
            (count_if(is_active & days_ago.between(1 - horizon_days, 0)) == 0).alias(
                "churned"
            ),
        )
        .filter(col("active_days") > 0)
    )


def user_churn_model_query(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 6, 3)
) -> DataFrame:
    """Return each user's churn probability and outcome for the four weeks from the cutoff."""
    shop = Shop(spark, data_dir)
    return predict_user_churn(shop.activity, shop.transactions, cutoff)
