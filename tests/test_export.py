"""Round-trip tests for saving results as JSON part files and merging them into one CSV.

The edge-case names and malformed lines are synthetic test data.
"""

import csv
from decimal import Decimal
from itertools import product

import pytest

from tests.support import LARGE_DATA_SETTINGS, collect_sorted_rows, table
from tillroll.plans.export import merge_result_files, save_results
from tillroll.session import session_settings
from tillroll.sinks.export import EXPORT_FILE, export_csv
from tillroll.sinks.quarantine import read_quarantine
from tillroll.sources.results import read_export

TEXT_FRAGMENTS = [
    "",
    "a",
    " ",
    ",",
    '"',
    "\\",
    "\t",
    "\n",
    "\r",
    "#",
    "😀",
    "\u2028",
    "\x00",
    "null",
]
TEXTS = sorted(
    {first + second for first, second in product([*TEXT_FRAGMENTS, "\r\n"], repeat=2)}
)
TEXTS.append('many "lines",\r\n' * 1000)
RESULTS = [
    (category, name, Decimal(revenue), price and Decimal(price))
    for text in TEXTS
    for category, name, revenue, price in [
        (text, "first", "99999999999999999999.99", None),
        (text, text, "0.00", "5.50"),
        (text, text, "0.00", "5.50"),
        (text, "last", "-10.00", "0.00"),
    ]
]


@pytest.fixture(scope="module")
def saved(spark, tmp_path_factory) -> str:
    parts_dir = str(tmp_path_factory.mktemp("saved") / "parts")
    schema = "category string, product_name string, total_revenue decimal(38,2), price decimal(9,2)"
    with session_settings(spark, LARGE_DATA_SETTINGS):
        save_results(table(spark, schema, RESULTS), parts_dir)
    return parts_dir


def test_csv_export_preserves_values_and_order(spark, saved, tmp_path, either_size):
    report = merge_result_files(spark, saved, str(tmp_path / "out"), single_file=True)
    with open(tmp_path / "out" / EXPORT_FILE, newline="", encoding="utf-8") as file:
        header, *records = csv.reader(file)
    expected = sorted(RESULTS, key=lambda row: row[0])
    assert header == ["Category", "ProductName", "TotalRevenue", "Price"]
    assert records == [
        ["" if value is None else str(value) for value in row] for row in expected
    ]
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
        assert collect_sorted_rows(
            read_export(spark, str(tmp_path / "out" / EXPORT_FILE))
        ) == collect_sorted_rows(RESULTS)
    assert report.counters == {"damaged_lines": 0}


def test_default_export_writes_same_bytes_across_part_files(
    spark, saved, tmp_path, monkeypatch
):
    merge_result_files(spark, saved, str(tmp_path / "whole"), single_file=True)
    monkeypatch.delattr("tillroll.storage.files._copy")
    with session_settings(spark, LARGE_DATA_SETTINGS):
        merge_result_files(spark, saved, str(tmp_path / "pieces"))
    parts = [
        path.read_bytes()
        for path in sorted(tmp_path.glob(f"pieces/{EXPORT_FILE}/[!._]*"))
    ]
    assert (
        len(parts) > 2
        and b"".join(parts) == (tmp_path / "whole" / EXPORT_FILE).read_bytes()
    )


def test_executors_write_single_file_identical_to_concatenated_parts(
    spark, tmp_path, monkeypatch
):
    monkeypatch.delattr("tillroll.storage.files._copy")
    schema = "category string, product_name string, total_revenue decimal(38,2), price decimal(9,2)"
    df = spark.createDataFrame(
        [("\ufeffmarked", "", Decimal(1), None), *RESULTS], schema
    )
    small_file_settings = {
        "spark.sql.files.maxPartitionBytes": "1k",
        "spark.sql.files.maxRecordsPerFile": "70",
    }
    with session_settings(spark, small_file_settings):
        export_csv(df, str(tmp_path / "whole [1]"), single_file=True)
        export_csv(df, str(tmp_path / "pieces"))
    parts = [
        path.read_bytes()
        for path in sorted(tmp_path.glob(f"pieces/{EXPORT_FILE}/[!._]*"))
    ]
    single_file_bytes = (tmp_path / "whole [1]" / EXPORT_FILE).read_bytes()
    assert (
        len(parts) > 2
        and single_file_bytes == b"".join(parts)
        and "\ufeffmarked" in single_file_bytes.decode()
    )


def test_quarantines_malformed_lines_and_ignores_non_part_files(spark, tmp_path):
    valid_line = '"Caf\\u00e9"\t["Mug", 1.25e2, 3]'
    malformed_lines = [
        "",
        '"Books" ["no tab", 1.0, 1.0]',
        '"Books"\t["two elements", 1.0]',
        '"Books"\t["four elements", 1.0, 1.0, 1.0]',
        '"Books"\t["text for money", "1.0", 1.0]',
        '"Books"\t["no revenue", null, 1.0]',
        '"Books"\t["too much money", 1e300, 1.0]',
        '"Books"\t["cut short", 1.0, 1.',
        '"Books"\t["code", 1 + 1, len("x")]',
        'Books\t["bare category", 1.0, 1.0]',
        '7\t["number for a category", 1.0, 1.0]',
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/part-00000").write_text("\n".join([*malformed_lines, valid_line]))
    (tmp_path / "in/backup").write_text(valid_line)
    report = merge_result_files(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert collect_sorted_rows(report.rows) == [("Café", "Mug", 125, 3)]
    assert report.counters == {"damaged_lines": len(malformed_lines)}
    quarantined_df = read_quarantine(spark, str(tmp_path / "out"))
    assert collect_sorted_rows(quarantined_df.select("line")) == sorted(
        zip(malformed_lines)
    )
