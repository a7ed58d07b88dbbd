"""A small shop dataset with ties, nulls, duplicates, boundary values and malformed lines.

All IDs, names and malformed lines are synthetic test data.
"""

from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from tests.support import to_arrow_table
from tillroll.schemas import TABLES

HOT_USER = 7
HOT_PRODUCT = 3

_USERS = [None, -5, 0, 2**62, *range(1, 14), *[HOT_USER] * 8]
_PRODUCTS = [None, -2, 0, 2**40, -(2**63), *range(1, 12), *[HOT_PRODUCT] * 7]
_TYPES = [
    *["Browse"] * 5,
    *["AddToCart"] * 3,
    *["Purchase"] * 2,
    "browse",
    " Purchase",
    "",
    None,
]
_CATEGORIES = [
    "Audio",
    "Audio",
    "audio",
    "Garden ",
    "Café",
    "Cafe\u0301",
    "Ａ",
    "😀",
    "",
    None,
]
_NAMES = [
    "Oak desk",
    "oak DESK",
    'Cable, 3" long',
    " tab\there ",
    "a\r\nb\nc\rd",
    "台灯\\",
    "",
    None,
]
_QUANTITIES = [1, 1, 1, 2, 3, 0, -1, 2**31 - 1, None]
_AMOUNTS = [
    "10.00",
    "10.00",
    "20.00",
    "9.99",
    "0.01",
    "0.00",
    "-10.00",
    "1000.00",
    None,
]
_LARGEST_AMOUNT = "9999999999999999.99"

# Timestamps near a leap day, a daylight-saving gap, a week boundary and the model cutoffs.
_START_TIMES = [
    "2023-12-31 23:30:00",
    "2024-02-28 23:00:00",
    "2024-03-10 01:30:00",
    "2024-03-17 23:55:00",
    "2024-04-15 12:00:00",
    "2024-05-06 00:00:00",
    "2024-06-02 23:00:00",
    "2024-06-16 23:30:00",
]
# Seconds between a user's events: boundary values at and next to each time threshold.
_EVENT_GAPS_SECONDS = [
    0,
    0,
    1,
    2,
    59.999999,
    60,
    300,
    300.000001,
    1800,
    1800.000001,
    3600,
    3601,
    86400,
    86401,
]

_HEADERS = {
    "activity_lines": "LogID,UserID,ActivityType,ProductID,ActivityTimestamp",
    "transaction_lines": (
        "TransactionID,UserID,ProductCategory,ProductID,QuantitySold,RevenueGenerated,"
        "TransactionTimestamp"
    ),
    "product_lines": "ProductID,ProductName,ProductCategory,Price",
}
_ID_TEXTS = ["1", "1", "1", "2", "3", "4", "9", "10", "01", " 1", "", "pé", '"2"']
_CATEGORY_TEXTS = [
    "Audio",
    "Audio",
    "Toys:Outdoor",
    '"Home, office"',
    " Audio",
    "",
    "😀",
    "Ａ",
]
_NAME_TEXTS = [
    "Lamp",
    '"Cable, long"',
    '"3"" nail"',
    '3" nail',
    "back\\slash",
    " padded ",
    "",
]
_AMOUNT_TEXTS = [
    *["10.00", "20", "5.5"] * 5,
    *["4.995", "-4.995", "1.25E2", " 7.10 ", "+.5", "3."],
    *["n/a", "NaN", "$4.99", "4,99", '"1,249.00"', "1" * 22, "1e16", "1.5d", ""],
]
_TIME_TEXTS = [
    *["2024-01-01 09:10:00", "2024-01-02 14:59:59", "2024-03-10 02:30:00"] * 5,
    *[
        "2024-02-30 09:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01T09:00:00",
        "2024-1-01 09:00:00",
    ],
    *[" 2024-01-01 09:00:00", "2024-01-01 09:00:00Z", "2024-01-01 09:00", ""],
]


def write_shop_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all six tables to a directory as Parquet. Tables with no rows given are left empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in TABLES.items():
        pq.write_table(
            to_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for all six tables. A hot user and product each have a third of the facts."""
    rng = Random(seed)
    activity, transactions = _generate_facts(rng)
    quantities = ["1", "2", "-1", "+3", "two", "1.5", " 1", "2147483648", ""]
    activity_types = ["Browse", "Purchase", ""]
    field_choices = {
        "activity_lines": [
            _ID_TEXTS,
            _ID_TEXTS,
            activity_types,
            _ID_TEXTS,
            _TIME_TEXTS,
        ],
        "transaction_lines": [
            *(_ID_TEXTS, _ID_TEXTS, _CATEGORY_TEXTS, _ID_TEXTS),
            *(quantities, _AMOUNT_TEXTS, _TIME_TEXTS),
        ],
        "product_lines": [_ID_TEXTS, _NAME_TEXTS, _CATEGORY_TEXTS, _AMOUNT_TEXTS],
    }
    return {
        "user_activity": activity,
        "shop_transactions": transactions,
        "product_catalog": _generate_catalog(rng),
        **{
            name: _generate_csv_lines(rng, _HEADERS[name], choices)
            for name, choices in field_choices.items()
        },
    }


def _generate_facts(rng: Random) -> tuple[list[tuple], list[tuple]]:
    choice = rng.choice
    activity = []
    transactions = []
    for _ in range(260):
        user, product = choice(_USERS), choice(_PRODUCTS)
        current_ts = datetime.fromisoformat(choice(_START_TIMES))
        for _ in range(rng.randint(1, 8)):
            event_ts = current_ts if rng.random() < 0.95 else None
            if rng.random() < 0.7:
                activity.append((user, choice(_TYPES), product, event_ts))
            else:
                sale = (
                    choice(_CATEGORIES),
                    product,
                    choice(_QUANTITIES),
                    choice(_AMOUNTS),
                )
                transactions.append((user, *sale, event_ts))
            current_ts += timedelta(seconds=choice(_EVENT_GAPS_SECONDS))
            product = product if rng.random() < 0.6 else choice(_PRODUCTS)
    midnight = datetime(2024, 3, 11)
    activity += [
        (1, "Browse", n % 5, midnight + timedelta(seconds=3 * n))
        for n in range(-12, 13)
    ]
    transactions += [(2, "Audio", 11, 1, _LARGEST_AMOUNT, midnight)] * 2
    return _simulate_deliveries(rng, activity), _simulate_deliveries(rng, transactions)


def _simulate_deliveries(rng: Random, records: list[tuple]) -> list[tuple]:
    """Assign IDs and file dates, introducing ID collisions, late arrivals and duplicates."""
    rows = []
    for index, record in enumerate(records):
        record_id = rng.choice([index, index, index << 30, 0])
        event_date = (record[-1] or datetime(2024, 1, 1)).date()
        for _ in range(rng.choice([1, 1, 1, 1, 2, 3])):
            delay = timedelta(rng.choice([0, 0, 0, 1, 25, 90, -1]))
            rows.append((record_id, *record, event_date + delay))
    rng.shuffle(rows)
    return rows


def _generate_catalog(rng: Random) -> list[tuple]:
    choice = rng.choice
    product_ids = [product for product in _PRODUCTS if product not in (None, 4, 5)] + [
        50,
        55,
    ]
    file_dates = [date.fromisoformat(start[:10]) for start in _START_TIMES]
    entries = [
        (choice(product_ids), choice(_NAMES), choice(_CATEGORIES), choice(_AMOUNTS))
        for _ in range(70)
    ]
    entries += rng.sample(entries, 25)
    return [
        (entry_id, *entry, choice(file_dates))
        for entry_id, entry in zip(count(-9, 3), entries)
    ]


def _generate_csv_lines(
    rng: Random, header: str, field_choices: list[list[str]]
) -> list[tuple]:
    """Generate CSV lines, some malformed or misplaced headers; the last two files interleave."""

    def generate_line() -> str:
        fields = [rng.choice(choices) for choices in field_choices]
        line = ",".join(fields)
        malformed_lines = [
            *("", ",,,,,,", header, header.lower(), line + ",,", line + ",extra"),
            line[: rng.randrange(len(line))],
            ",".join(f'"{field}"' for field in fields),
            line + "," + '"long' * 2000,
        ]
        return line if rng.random() < 0.75 else rng.choice(malformed_lines)

    lines = [
        ("week 2.csv", header),
        *(("week 2.csv", generate_line()) for _ in range(150)),
    ]
    lines += [("in/10%=é.csv", generate_line()) for _ in range(150)]
    lines += [(rng.choice(["01", "1"]), generate_line()) for _ in range(100)]
    rows = [(line_id, *entry) for line_id, entry in zip(count(-100_000, 9001), lines)]
    rng.shuffle(rows)
    return rows
