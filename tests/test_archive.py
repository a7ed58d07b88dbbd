"""Round-trip tests for restoring archived lines to files and reading them back."""

from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.support import assert_same_rows
from tillroll.sources import archive
from tillroll.sources.lines import read_lines, read_ordered_lines
from tillroll.sources.tables import Shop


def collect_ordered_lines(lines_df) -> list[dict]:
    return lines_df.orderBy("line_id").select("file_name", "line").toArrow().to_pylist()


def test_restore_preserves_lines_and_file_names(spark, awkward_shop):
    lines_df = Shop(spark, awkward_shop).transaction_lines
    restored_df = read_lines(spark, archive.restore_lines(lines_df))
    assert_same_rows(restored_df.select("line"), lines_df.select("line"))
    assert_same_rows(
        read_lines(spark, archive.restore_files(lines_df)), lines_df.drop("line_id")
    )


def test_restore_preserves_order_of_interleaved_and_multipart_files(
    spark, awkward_shop
):
    large_df = spark.range(10**9, 10**9 + 200_000).select(
        "id", lit("large.csv"), F.hex("id")
    )
    lines_df = Shop(spark, awkward_shop).product_lines.union(large_df)
    restored_dir = archive.restore_ordered_files(lines_df)
    assert collect_ordered_lines(
        read_ordered_lines(spark, restored_dir)
    ) == collect_ordered_lines(lines_df)
    assert (
        sum("large.csv" in path for path in spark.read.text(restored_dir).inputFiles())
        > 3
    )
