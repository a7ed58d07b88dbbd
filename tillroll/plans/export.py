"""Save product results as part files and merge saved part files into one CSV."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from tillroll.plans.reports import Report
from tillroll.schemas import RESULT_COLUMNS
from tillroll.session import run_concurrently
from tillroll.sinks.export import export_csv
from tillroll.sinks.quarantine import write_quarantine
from tillroll.sinks.reports import result_line, write_report
from tillroll.sources.results import read_results
from tillroll.storage.files import new_output
from tillroll.storage.scratch import materialize

log = logging.getLogger(__name__)

DAMAGED_LINE = "damaged_line"


def save_results(results: DataFrame, output: str) -> None:
    """Write rows of category, name, revenue and price as JSON part files in a new directory."""
    sort_keys = ["category", desc("total_revenue"), "product_name", "price"]
    with new_output(results.sparkSession, output) as staging_dir:
        filled_df = results.fillna("", ["category", "product_name"])
        write_report(filled_df, staging_dir, result_line(), sort_keys)


def merge_result_files(
    spark: SparkSession, results: str, output: str, single_file: bool = False
) -> Report:
    """Merge a directory's ``part-*`` files into a CSV sorted by category, then descending revenue.

    Revenue ties keep their saved order. Lines are only ever parsed as JSON, and malformed lines are
    counted and quarantined. The CSV is a directory of part files to be read in filename order.
    ``single_file`` concatenates them, in a single task unless the file system can link files.
    """
    with new_output(spark, output) as staging_dir:
        parsed_df = materialize(read_results(spark, results))
        valid_df = parsed_df.filter(~col("damaged"))
        sorted_df = valid_df.orderBy("category", desc("total_revenue"), "line_id")
        rejected_df = parsed_df.filter("damaged").withColumn(
            "reason", lit(DAMAGED_LINE)
        )
        _, malformed_count = run_concurrently(
            spark,
            lambda: export_csv(sorted_df, staging_dir, single_file),
            lambda: write_quarantine(rejected_df, staging_dir),
        )
    if malformed_count:
        log.warning("skipped %d damaged lines in %s", malformed_count, results)
    return Report(valid_df.select(*RESULT_COLUMNS), {"damaged_lines": malformed_count})
