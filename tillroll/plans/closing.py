"""Monthly sales ledger: closed months are immutable and late data is posted as adjustments."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    isnotnull,
    lag,
    last_day,
    lit,
    struct,
)

from tillroll.functions.clock import month_start
from tillroll.functions.measures import cast_money_to_double, total
from tillroll.operators.bloom import possible_matches
from tillroll.plans.incremental import PRECEDENCE
from tillroll.schemas import MONEY_TOTAL
from tillroll.sources.tables import Shop
from tillroll.storage.scratch import scratch_output
from tillroll.storage.versioned import VersionedTable

_LEDGER_KEYS = ("sale_month", "category")
_CHANGE_COLUMNS = ("sales_change", "revenue_change")


def close_months(
    transactions: DataFrame, ledger: str, through: date = date.max
) -> DataFrame:
    """Append a month-end close for each open delivery month and return the ledger.

    Only months that have ended by ``through`` are closed. Each close uses the latest version of
    every transaction delivered so far. A row holds the sales and revenue for one sale month and
    category, plus the deltas since the previous close. No row is written if both deltas are zero.

    ``transactions`` must include earlier deliveries, of which only redelivered ids are shuffled.
    Existing closes are never modified, and new ones are committed atomically.
    """
    ledger_table = VersionedTable(transactions.sparkSession, ledger)
    closed_through = date.fromisoformat(
        ledger_table.progress().get("closed", date.min.isoformat())
    )
    is_open = col("file_date") > lit(str(closed_through))
    pending_df = transactions.filter(
        is_open & (last_day("file_date") <= lit(str(through)))
    )
    (latest_month_end,) = pending_df.agg(last_day(F.max("file_date"))).first()
    if ledger_table.exists() and latest_month_end is None:
        return ledger_table.read()

    if ledger_table.exists():
        history_df = possible_matches(
            transactions.filter(~is_open), pending_df, ["transaction_id"]
        )
        entries_df = _build_ledger_entries(pending_df.union(history_df), closed_through)
        entries_df = entries_df.union(ledger_table.read().select(*entries_df.columns))
    else:
        entries_df = _build_ledger_entries(pending_df, closed_through)
    cumulative_window = Window.partitionBy(*_LEDGER_KEYS).orderBy("close_month")
    balances_df = entries_df.select(
        "close_month",
        *_LEDGER_KEYS,
        F.sum("sales_change").over(cumulative_window).alias("sales"),
        F.sum("revenue_change").over(cumulative_window).alias("total_revenue"),
        *_CHANGE_COLUMNS,
    )
    ledger_table.append(
        balances_df.filter(_closes_after(closed_through)),
        {"closed": str(latest_month_end or closed_through)},
    )
    return ledger_table.read()


def _closes_after(cutoff_date: date) -> Column:
    return col("close_month") > lit(str(cutoff_date))


def _build_ledger_entries(transactions: DataFrame, closed_through: date) -> DataFrame:
    """Compute monthly deltas by posting each new transaction version and reversing the prior one."""

    def build_entry(version_col: str, sign: int) -> Column:
        return struct(col(version_col).alias("form"), lit(sign).alias("sign"))

    version_window = Window.partitionBy("transaction_id").orderBy("close_month")
    sale_month = month_start("form.transaction_ts").alias("sale_month")
    return (
        transactions.groupBy(
            "transaction_id", month_start("file_date").alias("close_month")
        )
        .agg(F.max(struct(*PRECEDENCE)).alias("new"))
        .withColumn("old", lag("new").over(version_window))
        .select(
            "close_month", inline(array(build_entry("new", 1), build_entry("old", -1)))
        )
        .filter(isnotnull("form") & _closes_after(closed_through))
        .groupBy("close_month", sale_month, col("form.category").alias("category"))
        .agg(
            F.sum("sign").alias("sales_change"),
            total(col("sign") * col("form.revenue"))
            .cast(MONEY_TOTAL)
            .alias("revenue_change"),
        )
        .filter((col("sales_change") != 0) | (col("revenue_change") != 0))
    )


def monthly_sales_close_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales ledger after closing every delivery month."""
    return cast_money_to_double(
        close_months(Shop(spark, data_dir).transactions, scratch_output(spark))
    )
