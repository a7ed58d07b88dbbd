"""Plain and quote-aware splitting of CSV lines into fields. Field positions are 1-based.

Spark's CSV parser cannot replace either: it does not report a line's field count, converts empty
strings to null and handles text after a closing quote differently.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    rtrim,
    split,
    when,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_INSIDE_QUOTES = r'[^"]*+(?:""[^"]*+)*+'
_COMMA_AND_FIELD = rf',((?:"{_INSIDE_QUOTES}"?)?+[^,]*+)'
_QUOTED_PART_AND_REST = rf'(?s)^"({_INSIDE_QUOTES})"?(.*)'


def plain_fields(line: Column) -> Column:
    """Split at every comma and drop trailing empty fields. Quotes are ordinary characters."""
    # Trimming is as expensive as splitting, so only trim the few lines that end in a comma.
    return split(when(line.endswith(","), rtrim(line, lit(","))).otherwise(line), ",")


def quoted_fields(line: Column) -> Column:
    """Split at the commas outside quotes, leaving each field's quotes for `unquote`.

    Quoting can only begin at the start of a field. An unclosed quote runs to the end of the line.
    """
    matches = regexp_extract_all(concat(lit(","), line), lit(_COMMA_AND_FIELD))
    return when(line.contains('"'), matches).otherwise(split(line, ","))


def unquote(text: Column) -> Column:
    """Strip the outer quotes and unescape doubled quotes in a field from `quoted_fields`."""
    quoted_part, suffix = (
        regexp_extract(text, _QUOTED_PART_AND_REST, group) for group in (1, 2)
    )
    value = concat(replace(quoted_part, lit('""'), lit('"')), suffix)
    return when(text.startswith('"'), value).otherwise(text)


def field(fields: Column, position: int) -> Column:
    """Return the field at the 1-based ``position``, or null if the line has too few fields."""
    return get(fields, position - 1)
