"""Tests that streaming matches batch results regardless of arrival order, batching and restarts."""

import shutil
from datetime import datetime, timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from tests import support
from tests.support import assert_matches_sql, collect_sorted_rows, stopped_before_commit
from tillroll.crosscheck import load_crosscheck_sql
from tillroll.errors import BadInputError
from tillroll.functions.measures import cast_money_to_double
from tillroll.operators.bloom import possible_matches
from tillroll.plans.ingest import ingest_activity
from tillroll.schemas import ACTIVITY, CATALOG, TRANSACTIONS
from tillroll.session import session_settings
from tillroll.sources.arrivals import stream_table
from tillroll.sources.lines import stream_lines
from tillroll.sources.tables import Shop
from tillroll.storage.versioned import VersionedTable
from tillroll.streaming import journeys, leaderboards, sales

JOBS = {
    "stream_dedup_activity": (journeys.distinct_activity, ["activity"]),
    "stream_user_sessions": (journeys.user_sessions, ["activity"]),
    "stream_cart_purchases": (journeys.cart_purchases, ["activity", "transactions"]),
    "stream_top_users": (leaderboards.top_users, ["activity"]),
    "stream_trending_products": (leaderboards.trending_products, ["activity"]),
    "stream_top_products": (leaderboards.top_products, ["transactions", "catalog"]),
    "stream_category_conversion": (
        sales.category_conversion,
        ["activity", "transactions"],
    ),
    "stream_peak_hour_files": (sales.peak_hours, ["transaction_lines"]),
}
STATEFUL_JOBS = [*list(JOBS)[:3], "stream_top_products"]


class LandingDirectory:
    """An input directory monitored by a streaming file source."""

    def __init__(self, spark, directory, schema):
        directory.mkdir()
        self.folder = str(directory)
        self.stream = stream_table(spark, self.folder, schema)

    def deliver(self, df) -> None:
        df.write.mode("append").parquet(self.folder)


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.mark.parametrize("name", JOBS)
def test_stream_matches_batch_despite_out_of_order_rows_and_crashes(
    spark, awkward_shop, tmp_path, name
):
    shop = Shop(spark, awkward_shop)
    output = tmp_path / "output"
    build_job, table_names = JOBS[name]
    if build_job is sales.category_conversion:
        build_job = partial(build_job, catalog=shop.catalog)
    tables = [getattr(shop, table_name) for table_name in table_names]
    sources = [
        LandingDirectory(spark, tmp_path / table_name, df.schema)
        for table_name, df in zip(table_names, tables)
    ]

    def restart_job():
        return build_job(*(source.stream for source in sources), str(output)).catch_up()

    def deliver_batch(batch_index: int) -> None:
        for source, df in zip(sources, tables):
            source.deliver(df.filter(pmod(F.hash(*df.columns), lit(3)) == batch_index))

    deliver_batch(0)
    restart_job()
    deliver_batch(1)
    with stopped_before_commit(output, StreamingQueryException):
        restart_job()
    restart_job()
    # Delete the commit log entry so Spark treats the already written batch as interrupted.
    for file_name in ("1", ".1.crc"):
        (output / "_checkpoint/commits" / file_name).unlink()
    deliver_batch(2)
    assert_matches_sql(
        cast_money_to_double(restart_job()), load_crosscheck_sql(name), awkward_shop
    )


def test_late_event_merges_sessions_across_week_boundary(spark, tmp_path):
    source = LandingDirectory(spark, tmp_path / "in", ACTIVITY)
    job = journeys.user_sessions(source.stream, str(tmp_path / "out"))
    sunday = datetime(2024, 1, 7, 23, 40)
    monday = datetime(2024, 1, 8, 0, 40)
    source.deliver(
        support.activity(spark, [(1, "Browse", 5, sunday), (1, "Purchase", 5, monday)])
    )
    assert job.catch_up().count() == 2
    source.deliver(support.activity(spark, [(1, None, None, "2024-01-08 00:10:00")]))
    assert collect_sorted_rows(job.catch_up()) == [(1, sunday, monday, 3, True)]


def test_late_cart_event_matches_sale_across_week_boundary(spark, tmp_path):
    cart_source = LandingDirectory(spark, tmp_path / "a", ACTIVITY)
    sales_source = LandingDirectory(spark, tmp_path / "b", TRANSACTIONS)
    job = journeys.cart_purchases(
        cart_source.stream, sales_source.stream, str(tmp_path / "out")
    )
    times = "2024-01-08 00:30:00", "2024-01-08 00:30:01"
    sales_source.deliver(
        support.transactions(spark, [(1, "A", 5, 1, None, time) for time in times])
    )
    assert job.catch_up().isEmpty()
    cart_df = support.activity(spark, [(1, "AddToCart", 5, "2024-01-07 23:30:00")])
    cart_source.deliver(cart_df.union(cart_df))
    assert collect_sorted_rows(job.catch_up().select("log_id", "transaction_id")) == [
        (0, 0),
        (0, 0),
    ]


def run_and_count_input_rows(job) -> int:
    """Process all available input and return the number of rows read, including repeated reads."""
    query = job.start()
    query.awaitTermination()
    return sum(progress.numInputRows for progress in query.recentProgress)


def test_cart_purchases_reads_input_once_and_never_matches_nulls(spark, tmp_path):
    cart_source = LandingDirectory(spark, tmp_path / "a", ACTIVITY)
    sales_source = LandingDirectory(spark, tmp_path / "b", TRANSACTIONS)
    job = journeys.cart_purchases(
        cart_source.stream, sales_source.stream, str(tmp_path / "out")
    )
    noon = datetime(2024, 1, 1, 12)
    events = [(1, 5, noon), (None, 5, noon), (1, None, noon), (1, 5, None)]
    cart_df = support.activity(
        spark, [(user, "AddToCart", p, time) for user, p, time in events]
    )
    sales_df = support.transactions(
        spark, [(user, "A", p, 1, None, time) for user, p, time in events]
    )
    for batch_size, expected_pairs in [(0, 0), (8, 4), (0, 4), (8, 16)]:
        for source, df in ((cart_source, cart_df), (sales_source, sales_df)):
            source.deliver(df.union(df).limit(batch_size).coalesce(1))
        rows_read = run_and_count_input_rows(job)
        assert (
            collect_sorted_rows(job.result())
            == [(0, 0, 1, 5, noon, noon, None)] * expected_pairs
        )
        assert rows_read == 2 * batch_size


def test_failure_before_first_commit_does_not_duplicate_cart_purchases(spark, tmp_path):
    cart_source = LandingDirectory(spark, tmp_path / "a", ACTIVITY)
    sales_source = LandingDirectory(spark, tmp_path / "b", TRANSACTIONS)
    build_job = partial(
        journeys.cart_purchases,
        cart_source.stream,
        sales_source.stream,
        str(tmp_path / "out"),
    )
    cart_source.deliver(
        support.activity(spark, [(1, "AddToCart", 5, "2024-01-01 09:00:00")])
    )
    sales_source.deliver(
        support.transactions(spark, [(1, "A", 5, 1, "2", "2024-01-01 09:30:00")])
    )
    with stopped_before_commit(tmp_path / "out", StreamingQueryException):
        build_job().catch_up()
    assert build_job().catch_up().count() == 1


def create_activity_df(spark, *events: tuple):
    """Build activity from ``(log_id, activity_type)`` tuples, with null user, product and time."""
    rows = [
        (log_id, None, activity_type, None, None, support.FIRST_DAY)
        for log_id, activity_type in events
    ]
    return support.table(spark, ACTIVITY, rows)


def test_dedup_reads_input_at_most_twice_and_skips_lookup_above_max_id(
    spark, tmp_path, monkeypatch
):
    def spy_possible_matches(stored_df, lookup_df, *args):
        looked_up_ids.extend(collect_sorted_rows(lookup_df.select("log_id")))
        return possible_matches(stored_df, lookup_df, *args)

    source = LandingDirectory(spark, tmp_path / "in", ACTIVITY)
    looked_up_ids = []
    monkeypatch.setattr(journeys, "possible_matches", spy_possible_matches)
    job = journeys.distinct_activity(source.stream, str(tmp_path / "out"))
    for ids, expected_scans in [(range(10), 1), (range(9, 30), 2)]:
        source.deliver(
            create_activity_df(spark, *((log_id, "Browse") for log_id in ids))
        )
        assert run_and_count_input_rows(job) == expected_scans * len(ids)
    assert looked_up_ids == [(9,)] and job.result().count() == 30


def test_removes_duplicates_after_batches_with_no_new_rows_or_only_lower_ids(
    spark, tmp_path
):
    source = LandingDirectory(spark, tmp_path / "in", ACTIVITY)
    expected = set()
    job = journeys.distinct_activity(source.stream, str(tmp_path / "out"))
    low = (-(2**63), None)
    zero = (0, "Browse")
    high = (2**63 - 1, None)
    batches = (
        [],
        [zero, zero],
        [zero, high],
        [zero],
        [],
        [low],
        [low, high, zero, (0, "browse")],
    )
    for batch in batches:
        source.deliver(create_activity_df(spark, *batch))
        expected.update(batch)
        assert collect_sorted_rows(
            job.catch_up().select("log_id", "activity_type")
        ) == collect_sorted_rows(expected)


def test_removes_duplicates_without_recorded_max_id(spark, tmp_path):
    source = LandingDirectory(spark, tmp_path / "in", ACTIVITY)
    output = str(tmp_path / "out")
    source.deliver(create_activity_df(spark, (9, "Browse")))
    journeys.distinct_activity(source.stream, output).catch_up()
    versioned_table = VersionedTable(spark, output, "bucket")
    versioned_table.replace(
        versioned_table.read(),
        progress={"stream": versioned_table.progress()["stream"], "batch": 0},
    )
    job = journeys.distinct_activity(source.stream, output)
    for log_id in (1, 9):
        source.deliver(create_activity_df(spark, (log_id, "Browse")))
        assert collect_sorted_rows(job.catch_up().select("log_id")) == [(1,), (9,)]


def test_refund_or_category_change_updates_top_product(spark, tmp_path):
    sales_source = LandingDirectory(spark, tmp_path / "a", TRANSACTIONS)
    catalog_source = LandingDirectory(spark, tmp_path / "b", CATALOG)
    job = leaderboards.top_products(
        sales_source.stream, catalog_source.stream, str(tmp_path / "out"), k=1
    )
    product_categories = [(1, "Audio"), (2, "Audio"), (2, "Garden")]
    catalog_df = support.catalog(
        spark, [(p, "", c, None, "2024-01-01") for p, c in product_categories]
    )

    def deliver_sales(*amounts: tuple) -> None:
        sales_source.deliver(
            support.transactions(spark, [(9, "", p, 1, a, None) for p, a in amounts])
        )

    def get_top_products() -> dict:
        return dict(
            collect_sorted_rows(job.catch_up().select("category", "product_id"))
        )

    deliver_sales((1, "30.00"), (2, "20.00"))
    catalog_source.deliver(catalog_df.filter("entry_id < 2"))
    assert get_top_products() == {"Audio": 1}
    deliver_sales((1, "-15.00"))
    assert get_top_products() == {"Audio": 2}
    catalog_source.deliver(catalog_df.filter("entry_id = 2"))
    assert get_top_products() == {"Audio": 1, "Garden": 2}


def test_running_stream_processes_new_raw_files(spark, tmp_path):
    (tmp_path / "in").mkdir()
    job = sales.peak_hours(
        stream_lines(spark, str(tmp_path / "in")), str(tmp_path / "out")
    )
    query = job.start(every="100 milliseconds")

    def ingest_and_get_peak_hours(file_name: str, hours: list[int]) -> list[tuple]:
        lines = [f"1,u,Audio,p,1,5,2024-01-01 {hour:02}:00:00\n" for hour in hours]
        (tmp_path / file_name).write_text("".join(lines))
        (tmp_path / file_name).rename(tmp_path / "in" / file_name)
        query.processAllAvailable()
        return collect_sorted_rows(
            job.result().filter("is_peak").select("hour", "purchases")
        )

    try:
        assert ingest_and_get_peak_hours("a.csv", [9, 14, 24, 24]) == [(9, 1)]
        assert ingest_and_get_peak_hours("b.csv", [14]) == [(14, 2)]
    finally:
        query.stop()


@pytest.mark.parametrize("name", STATEFUL_JOBS)
def test_late_batch_shuffles_and_writes_only_affected_keys(
    spark, tmp_path, monkeypatch, name
):
    def create_input_tables(ids) -> dict:
        times = {n: datetime(2024, 1, 1) + timedelta(hours=n) for n in ids}
        day = support.FIRST_DAY
        table_specs = {
            "activity": (
                ACTIVITY,
                [(n, n, "AddToCart", n, times[n], day) for n in ids],
            ),
            "transactions": (
                TRANSACTIONS,
                [(n, n, "A", n, 1, "1", times[n], day) for n in ids],
            ),
            "catalog": (CATALOG, [(n, n, "", "A", None, day) for n in ids]),
        }
        return {
            table_name: support.table(spark, *table_specs[table_name])
            for table_name in JOBS[name][1]
        }

    def run_and_list_output_files(tables: dict) -> set:
        for table_name, df in tables.items():
            sources[table_name].deliver(df)
        with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            JOBS[name][0](
                *(source.stream for source in sources.values()), str(output)
            ).catch_up()
        return set(output.rglob("*.parquet"))

    def spy_possible_matches(*args):
        match_counts.append((matches := possible_matches(*args)).count())
        return matches

    history = create_input_tables(range(2000))
    output = tmp_path / "output"
    match_counts = []
    sources = {
        table_name: LandingDirectory(
            spark, tmp_path / table_name, history[table_name].schema
        )
        for table_name in history
    }
    existing_files = run_and_list_output_files(history)
    for module in (journeys, leaderboards):
        monkeypatch.setattr(module, "possible_matches", spy_possible_matches)
    new_files = (
        run_and_list_output_files(create_input_tables([0, 1999])) - existing_files
    )
    assert 0 < sum(match_counts) < 40
    assert sum(spark.read.parquet(str(path)).count() for path in new_files) < 12


def test_late_event_merges_into_session_ending_weeks_later(spark, tmp_path):
    source = LandingDirectory(spark, tmp_path / "in", ACTIVITY)
    start = datetime(2024, 1, 1)
    job = journeys.user_sessions(source.stream, str(tmp_path / "out"))
    times = [start + timedelta(minutes=30 * n) for n in range(1000)]
    for batch_times in (times, times[:1]):
        source.deliver(
            support.activity(spark, [(1, "Browse", 5, time) for time in batch_times])
        )
        sessions = job.catch_up()
    assert collect_sorted_rows(sessions) == [(1, start, times[-1], 1001, False)]


def test_table_without_its_checkpoint_is_rejected(spark, tmp_path):
    source = LandingDirectory(spark, tmp_path / "in", ACTIVITY)
    ignore_checkpoint = shutil.ignore_patterns("_checkpoint")
    source.deliver(support.activity(spark, [(1, "Browse", 5, None)]))
    journeys.distinct_activity(source.stream, str(tmp_path / "out")).catch_up()
    shutil.copytree(tmp_path / "out", tmp_path / "copy", ignore=ignore_checkpoint)
    with pytest.raises(
        StreamingQueryException, match="not written with this checkpoint"
    ):
        journeys.distinct_activity(source.stream, str(tmp_path / "copy")).catch_up()

    (tmp_path / "raw").mkdir()
    (tmp_path / "raw/a.csv").write_text("1,u\n")
    ingest_activity(spark, str(tmp_path / "raw"), str(tmp_path / "loaded"))
    shutil.copytree(tmp_path / "loaded", tmp_path / "moved", ignore=ignore_checkpoint)
    with pytest.raises(BadInputError, match="not the checkpoint"):
        ingest_activity(spark, str(tmp_path / "raw"), str(tmp_path / "moved"))


def test_state_store_uses_configured_partitions_above_core_count(spark, tmp_path):
    source = LandingDirectory(spark, tmp_path / "in", ACTIVITY)
    num_partitions = spark.sparkContext.defaultParallelism + 1
    source.deliver(support.activity(spark, [(1, "Browse", 5, "2024-01-01 09:00:00")]))
    with session_settings(spark, {"spark.sql.shuffle.partitions": str(num_partitions)}):
        leaderboards.top_users(source.stream, str(tmp_path / "out")).catch_up()
    assert len(list(tmp_path.glob("out/_checkpoint/state/0/[0-9]*"))) == num_partitions


def test_trending_counts_event_in_four_end_exclusive_sliding_windows(spark, tmp_path):
    source = LandingDirectory(spark, tmp_path / "in", ACTIVITY)
    day = datetime(2024, 1, 2)
    views = [(8, day), (8, day + timedelta(hours=5)), (7, day + timedelta(hours=6))]
    source.deliver(support.activity(spark, [(1, "Browse", *view) for view in views]))
    leaderboard = leaderboards.trending_products(
        source.stream, str(tmp_path / "out"), k=1
    ).catch_up()
    expected_by_offset = {-18: (8, 2), -12: (8, 2), -6: (8, 2), 0: (8, 2), 6: (7, 1)}
    assert collect_sorted_rows(leaderboard) == [
        (day + timedelta(hours=h), 1, *top) for h, top in expected_by_offset.items()
    ]
