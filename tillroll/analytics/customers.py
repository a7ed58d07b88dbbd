"""Customer retention metrics over transactions with a user and timestamp, including refunds."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    lag,
    lit,
    posexplode,
    row_number,
    to_date,
    try_divide,
    unix_date,
    when,
)

from tillroll.functions.clock import week_start
from tillroll.functions.keys import all_not_null
from tillroll.functions.measures import cast_money_to_double, safe_divide, total
from tillroll.operators.ranking import running_totals
from tillroll.schemas import MONEY_TOTAL
from tillroll.sources.tables import Shop
from tillroll.storage.scratch import materialize_with_metrics

_TOP_SCORE = 5


def _filter_attributable(transactions: DataFrame) -> DataFrame:
    return transactions.filter(all_not_null("user_id", "transaction_ts"))


def compute_weekly_cohort_retention(transactions: DataFrame) -> DataFrame:
    """Compute weekly retention and revenue for cohorts defined by week of first purchase."""
    week_no = (datediff("week", "cohort_week") / 7).cast("int").alias("week_no")
    return (
        _filter_attributable(transactions)
        .groupBy("user_id", week_start("transaction_ts").alias("week"))
        .agg(F.sum("revenue").alias("revenue"))
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
        .groupBy("cohort_week", week_no)
        .agg(count("*").alias("buyers"), total("revenue").alias("total_revenue"))
        .withColumn(
            "cohort_size", F.max("buyers").over(Window.partitionBy("cohort_week"))
        )
        .withColumn("retention", safe_divide("buyers", "cohort_size"))
        .select(
            "cohort_week",
            "week_no",
            "cohort_size",
            "buyers",
            "retention",
            "total_revenue",
        )
    )


def compute_user_rfm_scores(transactions: DataFrame) -> DataFrame:
    """Score every buyer from 1 to 5 on recency, frequency and monetary value (RFM).

    A score increases by one for each full 20% of buyers who rank strictly lower, so ties get the
    same score. This is equivalent to counting the quintile cutoffs a value exceeds, so twelve exact
    cutoffs replace three global rankings of users.
    """
    users, metrics = materialize_with_metrics(
        _filter_attributable(transactions)
        .groupBy("user_id")
        .agg(
            unix_date(to_date(F.max("transaction_ts"))).alias("last_day"),
            count("*").alias("frequency"),
            total("revenue").alias("monetary"),
        ),
        users=count("*"),
        last_day=F.max("last_day"),
    )
    score_measures = {
        "r_score": "last_day",
        "f_score": "frequency",
        "m_score": "monetary",
    }
    cutoffs = _compute_quintile_cutoffs(
        users, list(score_measures.values()), metrics["users"]
    )

    def score(measure: str) -> Column:
        return sum(
            ((col(measure) > cutoff).cast("int") for cutoff in cutoffs[measure]), lit(1)
        )

    return users.select(
        "user_id",
        (lit(metrics["last_day"]) - col("last_day")).alias("recency_days"),
        "frequency",
        "monetary",
        *(score(measure).alias(name) for name, measure in score_measures.items()),
    )


def _compute_quintile_cutoffs(
    users: DataFrame, measures: list[str], user_count: int
) -> dict[str, list]:
    """Compute the four quintile cutoffs of each measure, in a single pass over all measures."""
    values = array(*(col(measure).cast(MONEY_TOTAL) for measure in measures))
    histogram = (
        users.select(posexplode(values).alias("measure", "value"))
        .groupBy("measure", "value")
        .count()
    )
    cumulative, _ = running_totals(
        histogram, ["measure", "value"], {"reached": col("count")}
    )

    def get_cutoff(index: int, quintile: int) -> Column:
        meets_cutoff = (
            _TOP_SCORE * (col("reached") - index * user_count) >= quintile * user_count
        )
        return F.min(when((col("measure") == index) & meets_cutoff, col("value")))

    cutoffs = [
        array(
            *(get_cutoff(index, quintile) for quintile in range(1, _TOP_SCORE))
        ).alias(measure)
        for index, measure in enumerate(measures)
    ]
    return cumulative.agg(*cutoffs).first().asDict()


def compute_repeat_purchase_gaps(transactions: DataFrame) -> DataFrame:
    """Compute repeat buyers and the mean and median gap between purchase dates, per category.

    The exact median comes from a histogram of gap lengths, whose size is bounded by the date range.
    """
    buyer_window = Window.partitionBy("category", "user_id").orderBy("day")
    histogram = (
        _filter_attributable(transactions)
        .select("category", "user_id", to_date("transaction_ts").alias("day"))
        .distinct()
        .select(
            "category",
            datediff("day", lag("day").over(buyer_window)).alias("days"),
            row_number().over(buyer_window).alias("visit"),
        )
        .groupBy("category", "days")
        .agg(
            count("days").alias("gaps"),
            count_if(col("visit") == 1).alias("buyers"),
            count_if(col("visit") == 2).alias("repeat_buyers"),
        )
    )
    category_window = Window.partitionBy("category")
    cumulative_gaps = F.sum("gaps").over(category_window.orderBy("days"))
    midpoint_offset = 2 * cumulative_gaps - F.sum("gaps").over(category_window)
    median_low = F.min(when(col("past_half") >= 0, col("days")))
    median_high = F.min(when(col("past_half") > 0, col("days")))
    return (
        histogram.withColumn("past_half", midpoint_offset)
        .groupBy("category")
        .agg(
            *(F.sum(name).alias(name) for name in ("buyers", "repeat_buyers", "gaps")),
            try_divide(F.sum(col("days") * col("gaps")), F.sum("gaps")).alias(
                "avg_gap_days"
            ),
            ((median_low + median_high) / 2).alias("median_gap_days"),
        )
    )


def weekly_cohort_retention_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention and revenue for each weekly cohort of first-time buyers."""
    return cast_money_to_double(
        compute_weekly_cohort_retention(Shop(spark, data_dir).transactions)
    )


def user_rfm_scores_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's recency, frequency and monetary (RFM) scores."""
    return cast_money_to_double(
        compute_user_rfm_scores(Shop(spark, data_dir).transactions)
    )


def repeat_purchase_gaps_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return repeat buyer counts and days between purchases for each category."""
    return compute_repeat_purchase_gaps(Shop(spark, data_dir).transactions)
