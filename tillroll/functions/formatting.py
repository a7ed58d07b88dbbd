"""Column expressions that serialize values to JSON and CSV."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    replace,
    substring,
    to_json,
    when,
)


def json_value(value: Column | str) -> Column:
    """Serialize a string, number or null to JSON. Decimals keep their full precision."""
    array_json = to_json(array(value))
    return substring(array_json, 2, length(array_json) - 2)


def json_array(*values: Column | str) -> Column:
    """Serialize values, which may have different types, to a JSON array."""
    return concat(lit("["), concat_ws(", ", *map(json_value, values)), lit("]"))


def csv_record(*col_names: str) -> Column:
    """Serialize columns to a CSV record, with null as an empty field and an empty string as ``""``.

    Spark's CSV writer is not used because it rewrites line breaks inside quoted text to match the
    record separator. A leading U+FEFF is quoted, since readers drop it from the start of a file.
    """

    def encode_field(col_name: str) -> Column:
        text = col(col_name).cast("string")
        quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
        needs_quotes = text.rlike(r'[",\r\n]|^[\s\uFEFF]|\s\z|^\z')
        return coalesce(when(needs_quotes, quoted), text, lit(""))

    return concat_ws(",", *map(encode_field, col_names))
