"""Streaming jobs for activity deduplication, sessionization and cart-to-purchase matching."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    collect_set,
    count,
    datediff,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    to_date,
    when,
)

from tillroll.analytics.facts import SOURCE_ACTION, SOURCE_SALE, union_tagged_facts
from tillroll.analytics.journeys import SESSION_GAP, USER_AND_PRODUCT, actions, payments
from tillroll.functions.clock import month_start, time_bucket, week_start
from tillroll.functions.keys import id_bucket, all_not_null
from tillroll.functions.measures import cast_money_to_double
from tillroll.operators.bloom import possible_matches
from tillroll.operators.sessions import merge_spans
from tillroll.operators.skew import (
    HotKeys,
    explode_range,
    find_hot_keys,
    repartition_for_compute,
)
from tillroll.schemas import ADD_TO_CART, PURCHASE
from tillroll.session import shuffle_partitions
from tillroll.sources.records import ACTIVITY_FIELDS
from tillroll.sources.tables import Shop
from tillroll.storage.scratch import materialize, materialize_with_metrics, release
from tillroll.storage.versioned import MergeSpec, VersionedTable
from tillroll.streaming.runner import StreamJob, apply_once, replay, build_update_job

CHECKOUT_TIME = timedelta(hours=1)

# Join output is quadratic in the rows per user and product: 2,000 rows can yield a million pairs.
_HOT_KEY_MIN_ROWS = 2000

# A session is inserted with sign 1 and retracted with sign -1 when it is superseded.
_CURRENT_SESSIONS_MERGE = MergeSpec(
    ["user_id", "started_at", "ended_at", "interactions", "converted", "end_week"],
    {"sign": "sum(sign)"},
    keep="sign != 0",
)


def distinct_activity(activity: DataFrame, output: str) -> StreamJob:
    """Build a job that appends deduplicated activity, no matter how late duplicates arrive.

    Each batch is checked against the output table's rows with matching IDs; IDs above the stored
    maximum skip the lookup. ``dropDuplicates`` would keep a second copy of the whole log in the
    state store and shuffle every duplicate of a row to one task.
    """
    table = VersionedTable(activity.sparkSession, output, "bucket")

    def process_batch(batch_df: DataFrame, progress: dict) -> None:
        flagged_df = batch_df.withColumn("is_new", lit(True))
        materialized_dfs = []
        max_stored_id = lit(_get_max_id(table))
        if table.exists():
            ids, id_stats = materialize_with_metrics(
                batch_df.filter(col("log_id") <= max_stored_id).select(
                    "log_id", "bucket"
                ),
                count=count("*"),
                least=F.min("log_id"),
                greatest=F.max("log_id"),
                buckets=collect_set("bucket"),
            )
            materialized_dfs.append(ids)
            candidates_df = _find_duplicate_candidates(table, ids, id_stats)
            flagged_df = flagged_df.unionByName(
                candidates_df.withColumn("is_new", lit(False))
            )
        deduped_df = flagged_df.groupBy(*batch_df.columns).agg(
            bool_and("is_new").alias("is_new")
        )
        max_id = greatest(F.max("log_id"), max_stored_id)
        table.append(
            deduped_df.filter("is_new").drop("is_new"), progress, greatest_id=max_id
        )
        release(*materialized_dfs)

    bucketed_df = activity.select(*ACTIVITY_FIELDS, id_bucket("log_id").alias("bucket"))
    return build_update_job(bucketed_df, table, process_batch)


def _get_max_id(table: VersionedTable) -> int | None:
    """Return the maximum stored ID, if any, scanning only if the last commit did not record it."""
    if table.exists() and "greatest_id" not in table.progress():
        return table.read().agg(F.max("log_id")).first()[0]
    return table.progress().get("greatest_id")


def _find_duplicate_candidates(
    table: VersionedTable, ids: DataFrame, id_stats: dict
) -> DataFrame:
    """Return stored rows that may match ``ids``, without shuffling the table."""
    in_range = col("log_id").between(id_stats["least"], id_stats["greatest"])
    stored_df = table.read(map(str, id_stats["buckets"])).filter(in_range)
    return possible_matches(stored_df, ids, ["log_id"], id_stats["count"])


def _weeks_between(first: Column, last: Column) -> Column:
    return explode(
        sequence(week_start(first), week_start(last), lit(timedelta(weeks=1)))
    )


def user_sessions(
    activity: DataFrame, output: str, gap: timedelta = SESSION_GAP
) -> StreamJob:
    """Build a job that maintains user sessions. A late event may extend a session or merge two.

    Sessions are partitioned by end week. Each batch looks up its users' sessions in the partitions
    its events can affect, and writes only new sessions and retractions of superseded ones.
    """
    table = VersionedTable(
        activity.sparkSession, output, "end_week", fold=_CURRENT_SESSIONS_MERGE
    )
    event_spans_df = activity.filter(all_not_null("user_id", "activity_ts")).select(
        "user_id",
        col("activity_ts").alias("started_at"),
        col("activity_ts").alias("ended_at"),
        lit(1).alias("interactions"),
        col("activity_type").eqNullSafe(PURCHASE).alias("converted"),
    )
    measures = F.sum("interactions").alias("interactions"), F.max("converted").alias(
        "converted"
    )

    def read_sessions(spans_df: DataFrame, max_duration: timedelta) -> DataFrame:
        end_weeks = _weeks_between(
            col("started_at") - gap, col("started_at") + gap + max_duration
        )
        partitions = table.partitions_of(spans_df.select(end_weeks.alias("end_week")))
        return table.read(
            partitions, lambda df: possible_matches(df, spans_df, ["user_id"])
        )

    def process_batch(spans_df: DataFrame, progress: dict) -> None:
        max_days = table.progress().get("longest_days", 0)
        stored_df = (
            read_sessions(spans_df, timedelta(max_days))
            if table.exists()
            else spans_df.limit(0)
        )
        stored_df = stored_df.select(*spans_df.columns)
        merged_df = merge_spans(spans_df.union(stored_df), "user_id", gap, *measures)
        signed_df = merged_df.withColumn("sign", lit(1)).union(
            stored_df.withColumn("sign", lit(-1))
        )
        changes_df, metrics = materialize_with_metrics(
            _CURRENT_SESSIONS_MERGE(
                signed_df.withColumn("end_week", week_start("ended_at"))
            ),
            days=F.max(datediff(to_date("ended_at"), to_date("started_at")) + 1),
        )
        table.append(
            changes_df,
            {**progress, "longest_days": max(max_days, metrics["days"] or 0)},
        )
        release(changes_df)

    return build_update_job(event_spans_df, table, process_batch, hidden=["sign"])


def cart_purchases(
    activity: DataFrame,
    transactions: DataFrame,
    output: str,
    within: timedelta = CHECKOUT_TIME,
) -> StreamJob:
    """Build a job that appends matched cart additions and transactions, in either arrival order.

    Events are buffered in a table partitioned by week, with duplicates collapsed into one row and
    a count. Each batch joins only to buffered events for its users and products. A stream-stream
    join would send every duplicate of a row through one task and its state store.
    """
    spark = activity.sparkSession
    event_ts = col("event_ts")
    pairs_table = VersionedTable(spark, output, "month")
    buffer = VersionedTable(spark, f"{output}/arrived", "week")
    events_df = union_tagged_facts(
        actions(activity, ADD_TO_CART), payments(transactions)
    ).select(
        "source", "log_id", "transaction_id", *USER_AND_PRODUCT, event_ts, "revenue"
    )
    candidate_weeks = _weeks_between(event_ts - within, event_ts + within).alias("week")

    def read_buffered_events(
        new_df: DataFrame, row_count: int, batch_id: int
    ) -> DataFrame:
        buffered_df = buffer.read(buffer.partitions_of(new_df.select(candidate_weeks)))
        # After a restart, the buffer may already contain the current batch.
        earlier_df = buffered_df.filter(col("batch") < batch_id).select(*new_df.columns)
        return possible_matches(earlier_df, new_df, USER_AND_PRODUCT, row_count)

    def process_batch(batch_df: DataFrame, progress: dict) -> None:
        counted_df = batch_df.groupBy(*batch_df.columns).agg(count("*").alias("copies"))
        # Materialize so that each use does not reread all the batch's files, browse events included.
        new_df, metrics = materialize_with_metrics(counted_df, count=count("*"))
        old_df = new_df.limit(0)
        materialized_dfs = [new_df]
        if buffer.exists():
            old_df = materialize(
                read_buffered_events(new_df, metrics["count"], progress["batch"])
            )
            materialized_dfs.append(old_df)
        metadata_cols = {"batch": lit(progress["batch"]), "week": week_start(event_ts)}
        apply_once(
            buffer,
            progress,
            lambda: buffer.append(new_df.withColumns(metadata_cols), progress),
        )
        all_df = new_df.union(old_df)
        hot_keys = find_hot_keys(all_df, USER_AND_PRODUCT, _HOT_KEY_MIN_ROWS)
        matched_df = join_carts_to_sales(new_df, all_df, within, hot_keys).union(
            join_carts_to_sales(old_df, new_df, within, hot_keys)
        )
        pairs_df = explode_range(matched_df, col("copies"), "copy").drop(
            "copies", "copy"
        )
        pairs_table.append(
            pairs_df.withColumn("month", month_start("cart_ts")), progress
        )
        release(*materialized_dfs)

    return build_update_job(events_df, pairs_table, process_batch)


def join_carts_to_sales(
    cart_events_df: DataFrame,
    sale_events_df: DataFrame,
    within: timedelta,
    hot_keys: HotKeys,
) -> DataFrame:
    """Join cart additions in the first input to sales in the second up to ``within`` later.

    The join key is user, product and time bucket. For ``hot_keys``, carts are salted and sales are
    replicated for each salt value, so that even a single bucket is spread across all tasks.
    """
    bucket = time_bucket(col("event_ts"), within)
    join_keys = [*USER_AND_PRODUCT, "slot", "lane"]
    num_salts = when(
        hot_keys.match, shuffle_partitions(cart_events_df.sparkSession)
    ).otherwise(1)
    carts_df = cart_events_df.filter(col("source") == SOURCE_ACTION).withColumns(
        {"slot": bucket, "lane": pmod(F.hash("log_id", "event_ts"), num_salts)}
    )
    sales_df = (
        sale_events_df.filter(col("source") == SOURCE_SALE)
        .withColumn("slot", explode(array(bucket, bucket - 1)))
        .withColumn("lane", explode(sequence(lit(0), num_salts - 1)))
    )
    if hot_keys:
        carts_df, sales_df = (
            repartition_for_compute(df, *join_keys).hint("merge")
            for df in (carts_df, sales_df)
        )
    cart_ts = col("cart.event_ts")
    sale_ts = col("sale.event_ts")
    return (
        carts_df.alias("cart")
        .join(sales_df.alias("sale"), join_keys)
        .filter(sale_ts.between(cart_ts, cart_ts + within))
        .select(
            "cart.log_id",
            "sale.transaction_id",
            *USER_AND_PRODUCT,
            cart_ts.alias("cart_ts"),
            sale_ts.alias("transaction_ts"),
            "sale.revenue",
            (col("cart.copies") * col("sale.copies")).alias("copies"),
        )
    )


def stream_dedup_activity_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all activity as a stream and return the deduplicated rows."""
    return replay(distinct_activity, Shop(spark, data_dir).activity)


def stream_user_sessions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all activity as a stream and return the user sessions."""
    return replay(user_sessions, Shop(spark, data_dir).activity)


def stream_cart_purchases_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay activity and transactions, and match cart additions to sales in the following hour."""
    shop = Shop(spark, data_dir)
    return cast_money_to_double(
        replay(cart_purchases, shop.activity, shop.transactions)
    )
