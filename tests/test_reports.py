"""End-to-end tests for the report jobs, from raw input files to the exact output bytes.

The input files are synthetic. They include ties between two users, two hours and two products,
several deliberately malformed lines, and Garden sales that fall in a daylight-saving gap.
"""

from pathlib import Path
from typing import NamedTuple

import pytest

from tests.support import read_report_lines, collect_sorted_rows
from tillroll.errors import BadInputError
from tillroll.plans import breakdowns, reports
from tillroll.sinks.quarantine import read_quarantine

ACTIVITY = """\
LogID,UserID,ActivityType,ProductID,ActivityTimestamp
1,u1,Browse,p1,2024-01-01 09:00:00
2,u1,AddToCart,p1,2024-01-01 09:05:00
3,u1,Purchase,p1,2024-01-01 09:10:00
4,u2,Browse,p1,2024-01-01 10:00:00
5,u2,Browse,p2,2024-01-01 10:01:00
6,u3,Browse,p6,2024-01-01 11:00:00
7,u3,Browse,p5,2024-01-01 11:01:00
8,u4
9,,,,
"""
TRANSACTIONS = """\
TransactionID,UserID,ProductCategory,ProductID,QuantitySold,RevenueGenerated,TransactionTimestamp
1,u1,Audio,p1,1,100.00,2024-01-01 09:10:00
2,u2,Audio,p1,2,200.00,2024-01-02 09:30:00
3,u2,Audio,p2,1,150.00,2024-01-02 14:00:00
4,u3,Audio,p2,1,50.00,2024-01-03 14:59:59
5,u3,Audio,p3,1,75.00,not-a-time
6,u3,Audio,p4,1,75.00
7,u1,Garden,p5,1,10.00,2024-03-10 02:00:00,extra
8,u1,Garden,p5,3,30.00,2024-03-10 02:15:00
9,u1,Garden,p10,1,10.00,2024-03-10 02:30:00
10,u1,Garden
"""
CATALOG = """\
ProductID,ProductName,ProductCategory,Price
p1,Old speaker,Audio,90.00
p2,"Cable, long",Audio,50.00
p3,Stand,Audio,75.00
p4,Case,Audio,75.00
p5,Trowel,Garden,10.00
p6,Kite,Toys,20.00
p1,Speaker,Audio,100.00
"""
BAD_SALE = "11,u1,Audio,p1,1,abc,2024-01-05 09:00:00"
BAD_ENTRY = "p1,Newest speaker,Audio,free"


class ReportInputs(NamedTuple):
    activity: str
    transactions: str
    catalog: str


@pytest.fixture
def files(tmp_path) -> ReportInputs:
    """Write the three input files and return their paths. The transactions use CRLF line endings."""
    inputs = ReportInputs(
        *(str(tmp_path / f"{name}.csv") for name in ReportInputs._fields)
    )
    for path, text in zip(
        inputs, (ACTIVITY, TRANSACTIONS.replace("\n", "\r\n"), CATALOG)
    ):
        Path(path).write_bytes(text.encode())
    return inputs


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "report")


def append_lines(path: str, *lines: str) -> None:
    with open(path, "a", encoding="utf-8") as file:
        file.writelines(f"{line}\n" for line in lines)


@pytest.mark.parametrize(
    "options, expected",
    [
        ({}, ["u1\t3", "u2\t2", "u4\t1"]),
        ({"k": 2}, ["u1\t3", "u2\t2"]),
        ({"k": 3, "keep_ties": True}, ["u1\t3", "u2\t2", "u3\t2"]),
    ],
)
def test_engaged_users(spark, files, output, options, expected):
    reports.run_engaged_users(spark, files.activity, output, **options)
    assert read_report_lines(output) == expected


def test_user_id_containing_tab_round_trips_through_report(spark, files, output):
    append_lines(files.activity, *["0,a\t7"] * 4)
    report = reports.run_engaged_users(spark, files.activity, output, k=1)
    assert collect_sorted_rows(report.rows) == [("a\t7", 4, "a\t7\t4")]


def test_product_conversion_lists_products_from_either_input_in_lexicographic_order(
    spark, files, output
):
    reports.run_product_conversion(spark, files.activity, files.transactions, output)
    assert read_report_lines(output) == [
        "p1\tAudio, ConversionRate: 0.5, CumulativeRevenue: 300.00",
        "p10\tGarden, ConversionRate: 0.0, CumulativeRevenue: 10.00",
        "p2\tAudio, ConversionRate: 2.0, CumulativeRevenue: 200.00",
        "p3\tAudio, ConversionRate: 0.0, CumulativeRevenue: 75.00",
        "p4\tAudio, ConversionRate: 0.0, CumulativeRevenue: 75.00",
        "p5\tGarden, ConversionRate: 2.0, CumulativeRevenue: 40.00",
        "p6\t, ConversionRate: 0.0, CumulativeRevenue: 0.00",
    ]


def test_product_conversion_supports_colon_in_category_and_custom_revenue_label(
    spark, files, output
):
    append_lines(
        files.transactions, "13,u1,Toys:Outdoor,p6,2,40.00,2024-01-05 09:00:00"
    )
    reports.run_product_conversion(
        spark, files.activity, files.transactions, output, revenue_label="TotalRevenue"
    )
    assert (
        read_report_lines(output)[-1]
        == "p6\tToys:Outdoor, ConversionRate: 1.0, TotalRevenue: 40.00"
    )


@pytest.mark.parametrize(
    "job", [reports.run_product_conversion, breakdowns.run_category_conversion]
)
def test_invalid_revenue_fails_in_strict_mode_and_is_quarantined_otherwise(
    spark, files, output, job
):
    append_lines(files.transactions, BAD_SALE, BAD_SALE)
    with pytest.raises(BadInputError, match=f"transactions.csv.*{BAD_SALE}"):
        job(spark, files.activity, files.transactions, output)
    assert not Path(output).exists()

    report = job(spark, files.activity, files.transactions, output, strict=False)
    assert report.counters == {"quarantined_sales": 2}
    assert (
        sum(sales for (sales,) in collect_sorted_rows(report.rows.select("sales"))) == 9
    )
    quarantined_df = read_quarantine(spark, output).select("reason", "line", "copies")
    assert collect_sorted_rows(quarantined_df) == [("bad_revenue", BAD_SALE, 2)]


def test_peak_hours_requires_valid_timestamp_but_not_revenue(spark, files, output):
    quoted_comma_line = '12,u1,"Home, office",p1,1,5.00,2024-01-05 09:00:00'
    append_lines(
        files.transactions,
        BAD_SALE,
        quoted_comma_line,
        "14,u1,Audio,p1,1,5,2024-02-30 09:00:00",
    )
    reports.run_peak_hours(spark, files.transactions, output)
    assert read_report_lines(output) == [
        "Audio\tMost Popular Hour: 9 with 3 purchases",
        "Garden\tMost Popular Hour: 2 with 2 purchases",
    ]


def test_top_products_writes_json_part_files_and_single_csv(spark, files, output):
    append_lines(
        files.transactions,
        BAD_SALE,
        '12,u1,"Home, office",p1,1,5.00,2024-01-05 09:00:00',
    )
    report = reports.run_top_products(spark, files.transactions, files.catalog, output)
    assert report.counters == {"parse_errors": 2, "quarantined_entries": 0}
    assert read_report_lines(f"{output}/parts") == [
        '"Audio"\t["Speaker", 305.00, 100.00]',
        '"Audio"\t["Cable, long", 200.00, 50.00]',
        '"Audio"\t["Stand", 75.00, 75.00]',
        '"Garden"\t["Trowel", 40.00, 10.00]',
    ]
    assert Path(output, "export/results.csv").read_bytes() == (
        b"Category,ProductName,TotalRevenue,Price\r\n"
        b"Audio,Speaker,305.00,100.00\r\n"
        b'Audio,"Cable, long",200.00,50.00\r\n'
        b"Audio,Stand,75.00,75.00\r\n"
        b"Garden,Trowel,40.00,10.00\r\n"
    )


def test_invalid_catalog_line_fails_in_strict_mode_and_never_overwrites_valid_entry(
    spark, files, output
):
    append_lines(files.catalog, BAD_ENTRY)
    with pytest.raises(BadInputError, match=BAD_ENTRY):
        reports.run_top_products(spark, files.transactions, files.catalog, output)
    assert not Path(output).exists()

    report = reports.run_top_products(
        spark, files.transactions, files.catalog, output, k=1, strict=False
    )
    assert collect_sorted_rows(report.rows.select("product_name")) == [
        ("Speaker",),
        ("Trowel",),
    ]
    quarantined_df = read_quarantine(spark, output).select("reason", "line")
    assert collect_sorted_rows(quarantined_df) == [("bad_price", BAD_ENTRY)]


def test_breakdowns(spark, files, output):
    breakdowns.run_category_conversion(
        spark, files.activity, files.transactions, f"{output}/a"
    )
    assert read_report_lines(f"{output}/a") == [
        "\t1\t0\t0.0",
        "Audio\t5\t6\t1.2",
        "Garden\t1\t3\t3.0",
    ]
    breakdowns.run_hourly_purchases(spark, files.transactions, f"{output}/b")
    assert read_report_lines(f"{output}/b") == [
        "Audio\t9\t2",
        "Audio\t14\t2",
        "Garden\t2\t2",
    ]
    report = breakdowns.run_product_revenue(spark, files.transactions, f"{output}/c")
    assert read_report_lines(f"{output}/c")[:2] == [
        "p1\t2\t300.00\t150.0",
        "p10\t1\t10.00\t10.0",
    ]
    assert report.counters == {"parse_errors": 1}


def test_all_jobs_fail_if_output_path_exists(spark, files, tmp_path):
    inputs_by_job = {
        reports.run_engaged_users: [files.activity],
        reports.run_product_conversion: [files.activity, files.transactions],
        reports.run_peak_hours: [files.transactions],
        reports.run_top_products: [files.transactions, files.catalog],
        breakdowns.run_category_conversion: [files.activity, files.transactions],
        breakdowns.run_hourly_purchases: [files.transactions],
        breakdowns.run_product_revenue: [files.transactions],
    }
    for job, inputs in inputs_by_job.items():
        with pytest.raises(FileExistsError):
            job(spark, *inputs, str(tmp_path))


def test_check_input_returns_fatal_lines_or_raises_when_gate_is_enabled(spark, files):
    assert reports.check_input(
        spark, files.transactions, files.catalog, gate=True
    ).isEmpty()
    append_lines(files.transactions, BAD_SALE)
    with pytest.raises(BadInputError, match=BAD_SALE):
        reports.check_input(spark, files.transactions, files.catalog, gate=True)
    append_lines(files.catalog, BAD_ENTRY, "")
    fatal_df = reports.check_input(spark, files.transactions, files.catalog).select(
        "reason", "line"
    )
    assert dict(collect_sorted_rows(fatal_df)) == {
        "bad_price": BAD_ENTRY,
        "bad_revenue": BAD_SALE,
        "short_line": "",
    }
