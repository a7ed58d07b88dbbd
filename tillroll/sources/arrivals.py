"""Streaming file sources that process each file in a landing folder once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

# By default, Spark silently skips files over a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a stream reader for new files of any age, with no batch size limit by default."""
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def stream_table(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files in a landing folder as a stream."""
    return file_stream_reader(spark, files_per_batch).schema(schema).parquet(folder)
