"""Command-line interface. Each job is a subcommand with arguments derived from its signature."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillroll import schemas
from tillroll.errors import BadInputError, UnfinishedErasureError
from tillroll.plans import (
    all_reports,
    breakdowns,
    closing,
    erasure,
    export,
    incremental,
    ingest,
    reports,
    retention,
)
from tillroll.queries import all_queries
from tillroll.session import build_session
from tillroll.sources.arrivals import stream_table
from tillroll.sources.lines import stream_lines
from tillroll.sources.tables import read_validated_table
from tillroll.storage.files import new_output
from tillroll.storage.versioned import VersionedTable
from tillroll.streaming import journeys, leaderboards, sales
from tillroll.streaming.runner import StreamJob

_JOBS = {
    "engaged-users": reports.run_engaged_users,
    "product-conversion": reports.run_product_conversion,
    "peak-hours": reports.run_peak_hours,
    "top-products": reports.run_top_products,
    "category-conversion": breakdowns.run_category_conversion,
    "hourly-purchases": breakdowns.run_hourly_purchases,
    "product-revenue": breakdowns.run_product_revenue,
    "all-reports": all_reports.run_all_reports,
    "check-input": reports.check_input,
    "merge-results": export.merge_result_files,
    "ingest-activity": ingest.ingest_activity,
    "ingest-transactions": ingest.ingest_transactions,
    "ingest-catalog": ingest.ingest_catalog,
    "upsert-catalog": incremental.upsert_catalog,
    "upsert-transactions": incremental.upsert_transactions,
    "add-conversion-totals": incremental.add_to_conversion_totals,
    "add-user-summaries": incremental.add_to_user_summaries,
    "backfill-daily-sales": incremental.backfill_daily_sales,
    "catalog-history": incremental.write_catalog_history,
    "close-months": closing.close_months,
    "retain-activity": retention.retain_activity,
    "store-facts": erasure.store_facts,
    "erase-dormant-users": erasure.erase_dormant_users,
    "stream-peak-hours": sales.peak_hours,
    "stream-category-conversion": sales.category_conversion,
    "stream-top-users": leaderboards.top_users,
    "stream-top-products": leaderboards.top_products,
    "stream-trending-products": leaderboards.trending_products,
    "stream-distinct-activity": journeys.distinct_activity,
    "stream-user-sessions": journeys.user_sessions,
    "stream-cart-purchases": journeys.cart_purchases,
}

# DataFrame arguments are passed as paths. The parameter name determines the expected schema.
_TABLE_SCHEMAS = {
    "activity": schemas.ACTIVITY,
    "transactions": schemas.TRANSACTIONS,
    "entries": schemas.CATALOG,
    "catalog": schemas.CATALOG,
}

# Errors the user can fix, reported as a message instead of a traceback.
_USER_ERRORS = (
    AnalysisException,
    BadInputError,
    FileExistsError,
    FileNotFoundError,
    UnfinishedErasureError,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command. Return exit code 1 on bad input, existing output or an unfinished erasure."""
    options = _build_parser().parse_args(argv)
    if options.command == "queries":
        for name, query in sorted(all_queries().items()):
            print(f"{name:32}{_get_summary(query)}")
        return 0
    try:
        options.run(spark or build_session(options.master), options)
    except _USER_ERRORS as error:
        print(f"tillroll: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillroll", description="Shop analytics on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    for name, job in _JOBS.items():
        subparser = subparsers.add_parser(
            name, help=_get_summary(job), description=_get_description(job)
        )
        subparser.set_defaults(run=_run_job)
        for parameter in inspect.signature(job).parameters.values():
            if parameter.annotation is not SparkSession:
                _add_argument(subparser, parameter)
        if _is_stream(job):
            subparser.add_argument(
                "--every", help="keep running, with a batch every e.g. '1 minute'"
            )
            subparser.add_argument(
                "--files-per-batch", type=int, help="default: all new files"
            )

    subparsers.add_parser("queries", help="List the named queries.")
    query_parser = subparsers.add_parser(
        "query", help="Run a named query on a folder of Parquet tables."
    )
    query_parser.set_defaults(run=_run_query)
    query_parser.add_argument("name", choices=sorted(all_queries()), metavar="name")
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "--cutoff", type=date.fromisoformat, help="a model's first day to predict"
    )
    table_parser = subparsers.add_parser(
        "table", help="Read a table that an upsert or a stream keeps."
    )
    table_parser.set_defaults(run=_read_table)
    table_parser.add_argument("path")
    unused_loads_parser = subparsers.add_parser(
        "unused-loads", help="List a table's folders that may be removed."
    )
    unused_loads_parser.set_defaults(run=_list_unused_loads)
    unused_loads_parser.add_argument("path")
    unused_loads_parser.add_argument(
        "--versions", type=int, default=1, help="latest versions to keep readable"
    )
    for subparser in (query_parser, table_parser):
        subparser.add_argument(
            "--output", help="a new Parquet folder; default: show the first rows"
        )
    return parser


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    option_kwargs = {"default": parameter.default, "help": "default: %(default)s"}
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name)
    elif parameter.annotation is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, **option_kwargs
        )
    elif parameter.annotation is timedelta:
        parser.add_argument(
            flag, type=_parse_minutes, metavar="MINUTES", **option_kwargs
        )
    elif parameter.annotation is date:
        parser.add_argument(flag, type=date.fromisoformat, **option_kwargs)
    else:
        parser.add_argument(flag, type=parameter.annotation, **option_kwargs)


def _parse_minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    query = partial(all_queries()[options.name], spark, options.data_dir)
    if options.cutoff:
        if "cutoff" not in inspect.signature(query).parameters:
            raise BadInputError(f"{options.name} takes no cutoff")
        query = partial(query, cutoff=options.cutoff)
    _save_or_show(spark, query, options)


def _read_table(spark: SparkSession, options: argparse.Namespace) -> None:
    _save_or_show(spark, VersionedTable(spark, options.path).read, options)


def _list_unused_loads(spark: SparkSession, options: argparse.Namespace) -> None:
    for folder in VersionedTable(spark, options.path).unused_loads(options.versions):
        print(folder)


def _save_or_show(
    spark: SparkSession, build_df: Callable[[], DataFrame], options: argparse.Namespace
) -> None:
    if options.output is None:
        build_df().show(truncate=60)
        return
    with new_output(spark, options.output) as staging_path:
        build_df().write.parquet(staging_path)


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    job = _JOBS[options.command]

    def resolve_argument(parameter: inspect.Parameter):
        if parameter.annotation is SparkSession:
            return spark
        value = getattr(options, parameter.name)
        if parameter.annotation is not DataFrame:
            return value
        if parameter.name == "transaction_lines":
            return stream_lines(spark, value, options.files_per_batch)
        if _is_stream(job) and parameter.name != "catalog":
            return stream_table(
                spark, value, _TABLE_SCHEMAS[parameter.name], options.files_per_batch
            )
        return read_validated_table(spark, value, _TABLE_SCHEMAS[parameter.name])

    result = job(*map(resolve_argument, inspect.signature(job).parameters.values()))
    if isinstance(result, StreamJob):
        result.start(options.every).awaitTermination()
    elif isinstance(result, reports.Report):
        for counter, value in result.counters.items():
            print(f"{counter}: {value}")
    elif job is reports.check_input:
        result.show(truncate=100)


def _is_stream(job: Callable) -> bool:
    return inspect.signature(job).return_annotation is StreamJob


def _get_description(function: Callable) -> str:
    return inspect.getdoc(function).replace("`", "")


def _get_summary(function: Callable) -> str:
    return _get_description(function).splitlines()[0]
