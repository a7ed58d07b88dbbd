"""Strict parsing of strings into typed values. Malformed input becomes null.

Every cast is guarded by a regex, because Spark's casts also accept padding, non-ASCII digits,
time zones and partial timestamps.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, when

from tillroll.schemas import MONEY

_DECIMAL = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)"
_PLAIN_NUMBER = rf"^ *+{_DECIMAL} *+\z"
_EXPONENT_NUMBER = rf"^ *+{_DECIMAL}[eE][+-]?\d++ *+\z"
_INTEGER = r"^[+-]?\d++\z"
_TIMESTAMP = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def parse_money(text: Column) -> Column:
    """Parse a decimal number that fits `MONEY`, rounding half away from zero to cents.

    A sign, an exponent and surrounding spaces are allowed.
    """
    # Check the magnitude as a double first, so extreme exponents are never expanded digit by digit.
    magnitude = F.abs(text.try_cast("double"))
    scientific_value = when(magnitude < 1e-3, lit(0).cast(MONEY)).when(
        magnitude < 1e17, text.try_cast(MONEY)
    )
    return when(text.rlike(_PLAIN_NUMBER), text.try_cast(MONEY)).when(
        text.rlike(_EXPONENT_NUMBER), scientific_value
    )


def parse_quantity(text: Column) -> Column:
    """Parse digits with an optional sign as a 32-bit integer, returning null on overflow."""
    return when(text.rlike(_INTEGER), text.try_cast("int"))


def parse_timestamp(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss`` as ``timestamp_ntz``, so DST cannot shift it."""
    return when(text.rlike(_TIMESTAMP), text.try_cast("timestamp_ntz"))
