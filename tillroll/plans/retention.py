"""Activity log retention: keep recent rows in detail and roll older rows up into daily counts.

The detail table is partitioned by day, so expiring a day rewrites no rows. A load makes three
commits: append the new rows, aggregate expired partitions into the archive, and drop those
partitions. The archive tracks the deliveries it has processed, so a restart resumes at the right step.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, to_date

from tillroll.errors import BadInputError
from tillroll.plans.incremental import apply_new_deliveries, replay_incremental_job
from tillroll.sources.tables import Shop
from tillroll.storage.versioned import MergeSpec, VersionedTable

_ARCHIVE_KEYS = ["activity_date", "product_id", "activity_type"]
_DETAIL_COLUMNS = ["log_id", "user_id", "activity_ts"]
_DAILY_COUNTS_MERGE = MergeSpec(_ARCHIVE_KEYS, {"interactions": "sum(interactions)"})


def retain_activity(activity: DataFrame, store: str, days: int = 90) -> DataFrame:
    """Append new deliveries to the stored activity log and roll expired rows up into daily counts.

    A row is dated by its timestamp, falling back to its delivery date. It expires once that date is
    more than ``days`` days before the latest delivery, even if it arrived late. Loads may be batched
    in any way, replayed or interrupted. Returns the result of `read_retained_activity`.

    Expired partitions and superseded files are deleted if this run wrote them. Those from earlier
    runs are never read again; ``unused-loads`` lists them for the ``detail`` and ``archive`` tables.
    """
    if days < 0:
        raise BadInputError("the days to keep cannot be negative")
    detail_table, archive_table = _open_tables(activity.sparkSession, store)

    def append_batch(progress: dict, batch_df: DataFrame) -> None:
        dated_df = batch_df.withColumn(
            "activity_date", coalesce(to_date("activity_ts"), "file_date")
        )
        cutoff_dates = (
            date.fromisoformat(day) - timedelta(days) for day in progress["deliveries"]
        )
        retention_cutoff = max(cutoff_dates, default=date.min).isoformat()
        detail_table.append(
            dated_df.select(*_ARCHIVE_KEYS, *_DETAIL_COLUMNS),
            {**progress, "first_kept": retention_cutoff},
        )

    if detail_table.exists():
        _expire_partitions(detail_table, archive_table)
    apply_new_deliveries(detail_table, append_batch, activity)
    _expire_partitions(detail_table, archive_table)
    for table in (detail_table, archive_table):
        table.free_own_loads()
    return read_retained_activity(activity.sparkSession, store)


def read_retained_activity(spark: SparkSession, store: str) -> DataFrame:
    """Union the detail and archive tables, tagged by ``tier``.

    Every loaded row is counted exactly once, even while a load is in progress.
    """
    detail_table, archive_table = _open_tables(spark, store)
    archived_days = (
        _expired_days(detail_table)
        if _is_archive_current(detail_table, archive_table)
        else []
    )
    activity_df = detail_table.read(
        day for day in detail_table.partitions() if day not in archived_days
    )
    activity_df = activity_df.withColumns(
        {"tier": lit("detail"), "interactions": lit(1).cast("long")}
    )
    if archive_table.exists():
        daily_counts_df = archive_table.read().withColumn("tier", lit("archive"))
        activity_df = activity_df.unionByName(daily_counts_df, allowMissingColumns=True)
    return activity_df.select("tier", *_ARCHIVE_KEYS, *_DETAIL_COLUMNS, "interactions")


def _open_tables(
    spark: SparkSession, store: str
) -> tuple[VersionedTable, VersionedTable]:
    return (
        VersionedTable(spark, f"{store}/detail", "activity_date"),
        VersionedTable(spark, f"{store}/archive", fold=_DAILY_COUNTS_MERGE),
    )


def _expired_days(detail_table: VersionedTable) -> list[str]:
    return [
        day
        for day in detail_table.partitions()
        if day < detail_table.progress()["first_kept"]
    ]


def _is_archive_current(
    detail_table: VersionedTable, archive_table: VersionedTable
) -> bool:
    return archive_table.progress() == detail_table.progress()


def _expire_partitions(
    detail_table: VersionedTable, archive_table: VersionedTable
) -> None:
    expired_partitions = _expired_days(detail_table)
    if not _is_archive_current(detail_table, archive_table):
        expired_df = detail_table.read(expired_partitions).select(
            *_ARCHIVE_KEYS, lit(1).cast("long").alias("interactions")
        )
        archive_table.append(expired_df, detail_table.progress())
    if expired_partitions:
        detail_table.drop(expired_partitions)


def activity_retention_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all deliveries and return the last 90 days of activity plus daily counts of older rows."""
    return replay_incremental_job(retain_activity, Shop(spark, data_dir).activity)
