"""Read raw text files into DataFrames with one row per line.

Each DataFrame has ``file_name`` and ``line``, plus a sortable ``line_id`` where order matters.
A logical file is either a regular file, identified by its path, or a large file split into part
files under ``file_name=<name>`` partitions.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, struct

from tillroll.sources.arrivals import file_stream_reader
from tillroll.storage.scratch import materialize


def _file_name_and_line(text_df: DataFrame) -> list[Column]:
    source_col = (
        "file_name" if "file_name" in text_df.columns else "_metadata.file_path"
    )
    return [
        col(source_col).cast("string").alias("file_name"),
        col("value").alias("line"),
    ]


def ordered_line_id() -> Column:
    """Build a ``line_id`` for a text scan that sorts by path, then by position in the file."""
    position = monotonically_increasing_id().alias("position")
    return struct("_metadata.file_path", "_metadata.file_block_start", position).alias(
        "line_id"
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all lines from a file, folder or glob, including blank lines."""
    text_df = spark.read.text(path)
    return text_df.select(*_file_name_and_line(text_df))


def stream_lines(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from a landing folder, processing each file once."""
    text_df = file_stream_reader(spark, files_per_batch).text(folder)
    return text_df.select(*_file_name_and_line(text_df))


def read_ordered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Like `read_lines`, but add an `ordered_line_id` to each line.

    The result is materialized because a second scan may split the files differently and assign
    different IDs.
    """
    text_df = spark.read.text(path)
    return materialize(text_df.select(ordered_line_id(), *_file_name_and_line(text_df)))
