"""Export product results as CSV for spreadsheets: a header, CRLF endings and standard quoting."""

from functools import partial

from pyspark.sql import DataFrame

from tillroll.functions.formatting import csv_record
from tillroll.schemas import EXPORT_HEADER, EXPORT_LINE_END, RESULT_COLUMNS
from tillroll.storage import files

EXPORT_FILE = "results.csv"


def export_csv(
    sorted_df: DataFrame,
    output_dir: str,
    single_file: bool = False,
    few_rows: bool = False,
) -> None:
    """Write sorted results to `EXPORT_FILE` under ``output_dir``.

    Tasks encode and write in parallel, producing a directory of part files to be read in filename
    order. ``single_file`` concatenates them, in a single task unless the file system can link files.
    Set ``few_rows`` only for bounded results, to concatenate on the driver without another Spark job.
    """
    spark = sorted_df.sparkSession
    single_file_output = partial(
        files.joined_output, line_end=None if few_rows else EXPORT_LINE_END
    )
    open_output = single_file_output if single_file else files.new_output
    with open_output(spark, f"{output_dir}/{EXPORT_FILE}") as parts_dir:
        sorted_df.select(csv_record(*RESULT_COLUMNS)).write.text(
            parts_dir, lineSep=EXPORT_LINE_END
        )
        files.create_text(
            spark, f"{parts_dir}/header.txt", EXPORT_HEADER + EXPORT_LINE_END
        )
