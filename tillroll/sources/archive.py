"""Restore raw text files from an archive table of lines, for use as job input.

Each file is restored as part files under a ``file_name=<name>`` partition, so that no task has to
write a whole file. The readers in `tillroll.sources.lines` treat these parts as one logical file.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lag, lit, lpad, shiftright, when

from tillroll.storage.scratch import scratch_folder

_CHUNK_BITS = 16


def restore_lines(archive: DataFrame) -> str:
    """Write archived lines to a new scratch folder, for jobs that ignore order and file names."""
    folder = scratch_folder(archive.sparkSession, "files")
    archive.select("line").write.mode("append").text(folder)
    return folder


def restore_files(archive: DataFrame) -> str:
    """Write archived lines to a new scratch folder, partitioned by file name without a shuffle."""
    folder = scratch_folder(archive.sparkSession, "files")
    archive.select("file_name", "line").write.mode("append").partitionBy(
        "file_name"
    ).text(folder)
    return folder


def restore_ordered_files(archive: DataFrame) -> str:
    """Like `restore_files`, but preserve ``line_id`` order for `read_ordered_lines`.

    Each chunk holds up to 65,536 consecutive lines of one file. Its partition value is its first
    ``line_id``, encoded to sort lexicographically.
    """
    window = Window.partitionBy(shiftright("line_id", _CHUNK_BITS)).orderBy("line_id")
    is_chunk_start = ~col("file_name").eqNullSafe(lag("file_name").over(window))
    first_line_id = F.max(when(col("starts_piece"), col("line_id"))).over(window)
    unsigned_id = first_line_id.bitwiseXOR(lit(-(2**63)))
    chunked_df = (
        archive.withColumn("starts_piece", is_chunk_start)
        .withColumn("piece", concat(lit("x"), lpad(F.hex(unsigned_id), 16, "0")))
        .sortWithinPartitions("piece", "file_name", "line_id")
        .select("piece", "file_name", "line")
    )
    folder = scratch_folder(archive.sparkSession, "files")
    chunked_df.write.mode("append").partitionBy("piece", "file_name").text(folder)
    return folder
