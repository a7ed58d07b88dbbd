"""Ingest raw CSV files into Parquet tables and quarantine invalid lines.

Fact files are loaded by a streaming query that stops once all available files are processed. Its
checkpoint tracks those files, so a rerun loads only new ones. Valid records and quarantined lines
are two partitions of one table, so they need a single scan and are committed together.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tillroll.functions.measures import cast_money_to_double
from tillroll.sinks.quarantine import (
    QUARANTINE_COLUMNS,
    fail_on_rejects,
    read_quarantine,
    write_quarantine,
)
from tillroll.sources import records
from tillroll.sources.archive import restore_files, restore_ordered_files
from tillroll.sources.lines import read_ordered_lines, stream_lines
from tillroll.sources.records import ACCEPTED, BAD_PRICE, HEADER, SHORT_LINE
from tillroll.sources.tables import Shop
from tillroll.storage.files import new_output
from tillroll.storage.scratch import scratch_output
from tillroll.streaming.runner import build_append_job


class IngestResult(NamedTuple):
    """The full contents of a table after ingestion: its records and its quarantined lines."""

    rows: DataFrame
    quarantine: DataFrame


def ingest_activity(spark: SparkSession, folder: str, table: str) -> IngestResult:
    """Ingest new activity files, quarantining only lines with fewer than two fields.

    Other malformed rows are loaded with ``n_fields`` so each analysis can apply its own validation.
    """
    parsed_df = records.parse_activity(stream_lines(spark, folder))
    validated_df = parsed_df.withColumn(
        "verdict", records.activity_verdict(min_fields=2)
    )
    return _load_records(validated_df, [*records.ACTIVITY_FIELDS, "n_fields"], table)


def ingest_transactions(spark: SparkSession, folder: str, table: str) -> IngestResult:
    """Ingest new transaction files as quoted CSV, quarantining lines without a valid revenue."""
    parsed_df = records.parse_transactions(stream_lines(spark, folder), quoted=True)
    validated_df = parsed_df.withColumn("verdict", records.revenue_verdict())
    return _load_records(validated_df, records.TRANSACTION_FIELDS, table)


def _load_records(
    validated_df: DataFrame, columns: Sequence[str], table: str
) -> IngestResult:
    is_rejected = col("verdict") != ACCEPTED
    output_df = validated_df.filter(col("verdict") != HEADER).select(
        *columns,
        "file_name",
        when(is_rejected, col("verdict")).alias("reason"),
        when(is_rejected, col("line")).alias("line"),
        when(is_rejected, "quarantined").otherwise("loaded").alias("status"),
    )
    stored_df = build_append_job(output_df, table, "status").catch_up()
    return IngestResult(
        stored_df.filter(col("status") == "loaded").select(*columns),
        stored_df.filter(col("status") == "quarantined").select(*QUARANTINE_COLUMNS),
    )


def ingest_catalog(
    spark: SparkSession, catalog: str, table: str, strict: bool = True
) -> IngestResult:
    """Ingest catalog files into a new product table, keeping the last valid line per product id.

    A line with missing fields or an invalid price raises in strict mode and is quarantined otherwise.
    """
    with new_output(spark, table) as staging_dir:
        entries_df = records.parse_products(read_ordered_lines(spark, catalog))
        rejected_df = records.filter_rejected(entries_df, SHORT_LINE, BAD_PRICE)
        if strict:
            fail_on_rejects(rejected_df)
        products_df = records.latest_products(entries_df)
        products_df.write.parquet(staging_dir)
        write_quarantine(rejected_df, staging_dir)
    stored_df = spark.read.schema(products_df.schema).parquet(table)
    return IngestResult(stored_df, read_quarantine(spark, table))


def ingest_activity_csv_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the archived activity files and return the activity table."""
    input_dir = restore_files(Shop(spark, data_dir).activity_lines)
    return ingest_activity(spark, input_dir, scratch_output(spark)).rows


def ingest_transactions_csv_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the archived transaction files and return the transactions table."""
    input_dir = restore_files(Shop(spark, data_dir).transaction_lines)
    return cast_money_to_double(
        ingest_transactions(spark, input_dir, scratch_output(spark)).rows
    )


def ingest_product_catalog_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the archived catalog files in lenient mode and return the product table."""
    input_dir = restore_ordered_files(Shop(spark, data_dir).product_lines)
    return cast_money_to_double(
        ingest_catalog(spark, input_dir, scratch_output(spark), strict=False).rows
    )
