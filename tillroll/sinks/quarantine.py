"""Handle rejected input lines by failing the job or quarantining them for inspection."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, lit

from tillroll.errors import BadInputError
from tillroll.functions.measures import total

QUARANTINE_COLUMNS = ("file_name", "reason", "line")

# The leading underscore makes Spark skip this directory when reading the parent output.
_QUARANTINE_FOLDER = "_quarantine/lines"


def fail_on_rejects(rejected_df: DataFrame) -> None:
    """Raise `BadInputError` with a sample line if any lines were rejected."""
    sample_row = rejected_df.select(*QUARANTINE_COLUMNS).first()
    if sample_row is not None:
        raise BadInputError(
            f"{sample_row.reason} in {sample_row.file_name}: {sample_row.line!r}"
        )


def write_quarantine(
    rejected_df: DataFrame, output_dir: str, copies: str | None = None
) -> int:
    """Write rejected lines to the quarantine under ``output_dir`` and return the line count.

    If a row represents several duplicate lines, ``copies`` names the column holding their count.
    """
    observation = Observation()
    line_count = col(copies) if copies else lit(1)
    quarantine_df = rejected_df.select(
        *QUARANTINE_COLUMNS, line_count.cast("long").alias("copies")
    )
    quarantine_df.observe(observation, total("copies").alias("lines")).write.parquet(
        f"{output_dir}/{_QUARANTINE_FOLDER}"
    )
    return observation.get["lines"]


def read_quarantine(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the lines a lenient run quarantined under ``output_dir``, with their ``copies`` counts."""
    ddl_fields = [*(f"{name} string" for name in QUARANTINE_COLUMNS), "copies long"]
    return spark.read.schema(", ".join(ddl_fields)).parquet(
        f"{output_dir}/{_QUARANTINE_FOLDER}"
    )
