"""Test column expressions against Python's csv, json, decimal and datetime modules.

All malformed input in this module is synthetic.
"""

import csv
import io
import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import product

from pyspark.sql.functions import col, lit, struct, transform

from tests.support import collect_sorted_rows, table
from tillroll.functions import clock
from tillroll.functions.fields import field, plain_fields, quoted_fields, unquote
from tillroll.functions.formatting import csv_record, json_array
from tillroll.functions.keys import id_bucket
from tillroll.functions.measures import min_nulls_first, safe_divide, total
from tillroll.functions.parsing import parse_money, parse_quantity, parse_timestamp


def evaluate_expression(spark, expression, values, data_type="string") -> dict:
    """Apply a column expression to each value and return an input-to-result mapping."""
    input_df = table(spark, f"value {data_type}", [(value,) for value in values])
    results = input_df.select(
        "value", expression(col("value")).alias("result")
    ).toArrow()
    return dict(zip(results["value"].to_pylist(), results["result"].to_pylist()))


def generate_all_strings(alphabet: str, max_length: int) -> list[str]:
    lengths = range(max_length + 1)
    return [
        "".join(chars)
        for length in lengths
        for chars in product(alphabet, repeat=length)
    ]


def test_plain_fields_ignores_quotes_and_drops_only_trailing_empty_fields(spark):
    expected = {
        "a,b": ["a", "b"],
        ",a,,b,,": ["", "a", "", "b"],
        '"a,b", c , ': ['"a', 'b"', " c ", " "],
        ",,,": [""],
        "": [""],
    }
    assert evaluate_expression(spark, plain_fields, expected) == expected


def test_quoted_fields_matches_python_csv_reader(spark):
    lines = [*generate_all_strings('a", ', 6), 'back\\,"slash\\"', '"é 😀",\x00']
    actual = evaluate_expression(
        spark, lambda line: transform(quoted_fields(line), unquote), lines
    )
    assert actual == {line: next(csv.reader([line])) or [""] for line in lines}


def test_large_quoted_field_is_not_truncated(spark):
    line = '1,"' + 'a"",' * 200_000
    actual = evaluate_expression(
        spark, lambda text: unquote(field(quoted_fields(text), 2)), [line]
    )
    assert actual[line] == 'a",' * 200_000


def test_missing_field_is_null(spark):
    actual = evaluate_expression(
        spark, lambda line: field(plain_fields(line), 2), ["a", "a,", "a,,c"]
    )
    assert actual == {"a": None, "a,": None, "a,,c": ""}


def test_parse_money_rounds_half_away_from_zero_and_rejects_invalid_input(spark):
    valid_amounts = {
        "4.995": "5.00",
        "-4.995": "-5.00",
        "4.99499999999999999999999999999999999999999999": "4.99",
        " +1.25E2 ": "125.00",
        ".5": "0.50",
        "7.": "7.00",
        "5e-3": "0.01",
        "1e-999999999": "0.00",
        "0e999999999": "0.00",
        "0" * 50 + "1": "1.00",
        "9999999999999999.994": "9999999999999999.99",
    }
    invalid_amounts = [
        *(
            "",
            " ",
            ".",
            "-",
            "NaN",
            "Infinity",
            "$4.99",
            "4,99",
            "1_0",
            "1.5d",
            "0x10",
            "١٢",
        ),
        *(
            "\t1",
            "1\n",
            "1 2",
            "1e",
            "1e16",
            "1e999999999",
            "9999999999999999.995",
            "1" * 22,
        ),
    ]
    expected = {
        text: Decimal(amount) for text, amount in valid_amounts.items()
    } | dict.fromkeys(invalid_amounts)
    assert evaluate_expression(spark, parse_money, expected) == expected


def test_parse_quantity_accepts_only_signed_32_bit_integers(spark):
    expected = {
        "3": 3,
        "+3": 3,
        "-007": -7,
        "2147483647": 2**31 - 1,
        "-2147483648": -(2**31),
    }
    expected |= dict.fromkeys(
        ["2147483648", "1.5", "1.", "two", " 1", "1\n", "", "+", "٣"]
    )
    assert evaluate_expression(spark, parse_quantity, expected) == expected


def test_parse_timestamp_requires_exact_format_and_valid_datetime(spark):
    valid = ["2024-02-29 23:59:59", "2024-03-10 02:30:00", "0001-01-01 00:00:00"]
    invalid = [
        *(
            "2023-02-29 10:00:00",
            "2024-01-01 24:00:00",
            "2024-01-01 10:00:60",
            "2024-01-01 10:00",
        ),
        *(
            "2024-1-01 10:00:00",
            "2024-01-01T10:00:00",
            " 2024-01-01 10:00:00",
            "2024-01-01",
            "",
        ),
        *("2024-01-01 10:00:00Z", "2024-01-01 10:00:00.5", "0000-01-01 00:00:00"),
    ]
    expected = {text: datetime.fromisoformat(text) for text in valid} | dict.fromkeys(
        invalid
    )
    assert evaluate_expression(spark, parse_timestamp, expected) == expected


def test_timestamp_arithmetic_ignores_daylight_saving(spark):
    start = datetime(2024, 3, 10, 1)
    bucket_width = timedelta(minutes=7)
    timestamps = [
        start + timedelta(minutes=25 * n, microseconds=999_999) for n in range(70)
    ]

    def build_time_fields(ts):
        return struct(
            clock.seconds_between(clock.timestamp_ntz_literal(start), ts),
            clock.time_bucket(ts, bucket_width),
            clock.week_start(ts),
            clock.month_start(ts),
            clock.iso_weekday(ts),
        )

    for ts, actual in evaluate_expression(
        spark, build_time_fields, timestamps, "timestamp_ntz"
    ).items():
        assert list(actual.values()) == [
            (ts - start) // timedelta(seconds=1),
            (ts - datetime.min) // bucket_width,
            ts.date() - timedelta(ts.weekday()),
            date(2024, 3, 1),
            ts.isoweekday(),
        ]


def test_csv_and_json_encoding_round_trips(spark):
    texts = generate_all_strings('é", \r\n\t\\', 3)
    records = evaluate_expression(
        spark, lambda _: csv_record("value", "value"), [*texts, None]
    )
    arrays = evaluate_expression(
        spark, lambda value: json_array(value, lit(Decimal("0.10"))), texts
    )
    for text in texts:
        assert list(csv.reader(io.StringIO(records[text], newline=""))) == [
            [text, text]
        ]
        assert json.loads(arrays[text]) == [text, 0.1]
    assert (records[None], records[""]) == (",", '"",""')


def test_measures_handle_nulls_and_division_by_zero(spark):
    df = table(spark, "id int, amount int, zero int", [(2, None, 0), (None, None, 0)])
    assert collect_sorted_rows(df.agg(total("amount"), min_nulls_first("id"))) == [
        (0, None)
    ]
    assert collect_sorted_rows(df.select(safe_divide("id", "zero"))) == [(0.0,), (0.0,)]


def test_id_bucket_groups_nearby_ids_and_stays_in_range(spark):
    ids = [5, 1_000_000, -1, -(2**63), 2**63 - 1]
    buckets = evaluate_expression(spark, lambda _: id_bucket("value"), ids, "long")
    assert buckets[5] == buckets[1_000_000]
    assert all(0 <= bucket < 1024 for bucket in buckets.values())
