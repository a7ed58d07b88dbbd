"""Readers for job output: text reports, result part files and their CSV export."""

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    get,
    inline,
    lit,
    regexp_count,
    regexp_extract,
    schema_of_variant,
    size,
    sort_array,
    split,
    struct,
    trim,
    try_parse_json,
)

from tillroll.functions.evaluation import evaluate_once
from tillroll.functions.fields import field, quoted_fields, unquote
from tillroll.operators.ranking import running_totals
from tillroll.schemas import EXPORT_HEADER, EXPORT_LINE_END, MONEY_TOTAL, RESULT_COLUMNS
from tillroll.sources.lines import ordered_line_id


def read_report(
    spark: SparkSession, folder: str, line_format: str, column_types: Mapping[str, str]
) -> DataFrame:
    """Read a text report into one column per ``%s`` placeholder, plus the raw ``report_line``.

    ``column_types`` maps column names to data types, in placeholder order.
    """
    pattern = "(?s)^" + "(.*)".join(map(re.escape, line_format.split("%s"))) + r"\z"
    columns = (
        regexp_extract("value", pattern, group).cast(dtype).alias(name)
        for group, (name, dtype) in enumerate(column_types.items(), start=1)
    )
    return spark.read.text(folder).select(*columns, col("value").alias("report_line"))


def _has_type(value: Column, type_pattern: str) -> Column:
    return schema_of_variant(value).rlike(f"^(?:{type_pattern})")


def _is_amount(value: Column) -> Column:
    return (
        _has_type(value, "BIGINT|DECIMAL|DOUBLE")
        & value.try_cast(MONEY_TOTAL).isNotNull()
    )


def read_results(spark: SparkSession, folder: str) -> DataFrame:
    """Parse every line of a folder's ``part-*`` files into `RESULT_COLUMNS`.

    A valid line is a JSON category, a tab and a JSON array of name, revenue and price. Only the
    price is nullable. Malformed lines are flagged in the ``damaged`` column.
    """
    key_value = split(trim("value"), "\t")
    parsed = struct(
        size(key_value).alias("halves"),
        try_parse_json(get(key_value, 0)).alias("key"),
        try_parse_json(get(key_value, 1)).try_cast("array<variant>").alias("items"),
    )
    lines = spark.read.text(folder, pathGlobFilter="part-*").select(
        ordered_line_id(),
        col("_metadata.file_name").alias("file_name"),
        col("value").alias("line"),
        inline(array(parsed)),
    )
    name, revenue, price = (get("items", index) for index in range(3))
    is_valid = (
        (col("halves") == 2)
        & (size("items") == 3)
        & _has_type(col("key"), "STRING")
        & _has_type(name, "STRING")
        & _is_amount(revenue)
        & (price.isNull() | _has_type(price, "VOID") | _is_amount(price))
    )
    return lines.select(
        col("key").try_cast("string").alias("category"),
        name.try_cast("string").alias("product_name"),
        revenue.try_cast(MONEY_TOTAL).alias("total_revenue"),
        price.try_cast(MONEY_TOTAL).alias("price"),
        (~coalesce(is_valid, lit(False))).alias("damaged"),
        "line_id",
        "file_name",
        "line",
    )


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV export of product results, preserving string values exactly.

    Avoids Spark's CSV reader, which would read a file with multiline fields in a single task.
    """
    lines = spark.read.text(path, lineSep=EXPORT_LINE_END).select(
        ordered_line_id(), "value"
    )
    records = _merge_multiline_records(lines).filter(col("value") != EXPORT_HEADER)
    dtypes = "string", "string", MONEY_TOTAL, MONEY_TOTAL
    return records.select(
        evaluate_once(quoted_fields(col("value"))).alias("fields")
    ).select(
        *(
            unquote(field(col("fields"), position)).try_cast(dtype).alias(name)
            for position, (name, dtype) in enumerate(
                zip(RESULT_COLUMNS, dtypes), start=1
            )
        )
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Reassemble multiline records, which start and end on lines with an odd number of quotes."""
    quote_parity = regexp_count("value", lit('"')) % 2
    counted_df, _ = running_totals(lines, ["line_id"], {"turns": quote_parity})
    is_fragment = (quote_parity == 1) | (col("turns") % 2 == 1)
    sorted_fragments = sort_array(collect_list(struct("line_id", "value")))["value"]
    merged_df = (
        counted_df.filter(is_fragment)
        .groupBy(ceil(col("turns") / 2))
        .agg(array_join(sorted_fragments, EXPORT_LINE_END).alias("value"))
    )
    return (
        counted_df.filter(~is_fragment).select("value").union(merged_df.select("value"))
    )
