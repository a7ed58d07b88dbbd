"""Tests for running each job type through the CLI. Input lines are synthetic test data."""

import pytest

from tests.support import assert_matches_sql, read_report_lines
from tillroll.cli import main
from tillroll.crosscheck import load_crosscheck_sql
from tillroll.functions.measures import cast_money_to_double
from tillroll.queries import all_queries
from tillroll.sources.tables import Shop
from tillroll.storage.versioned import VersionedTable


@pytest.fixture
def run(spark):
    return lambda *args: main([str(arg) for arg in args], spark)


def test_lists_all_queries_with_descriptions(run, capsys):
    assert run("queries") == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == all_queries().keys()


def test_query_prints_or_writes_result(run, spark, awkward_shop, tmp_path, capsys):
    assert run("query", "top_engaged_users", awkward_shop) == 0
    assert "interactions" in capsys.readouterr().out
    assert (
        run("query", "top_engaged_users", awkward_shop, "--output", tmp_path / "out")
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 10


def test_only_model_queries_accept_cutoff(run, awkward_shop, capsys):
    assert (
        run("query", "hourly_demand_forecast", awkward_shop, "--cutoff", "2024-03-01")
        == 0
    )
    assert "2024-03-01 00:00:00" in capsys.readouterr().out
    assert run("query", "product_revenue", awkward_shop, "--cutoff", "2024-03-01") == 1


def test_report_applies_options_and_fails_if_output_exists(run, tmp_path, capsys):
    (tmp_path / "log.csv").write_text("1,ann\n2,bo\n3,cy\n")
    command = (
        "engaged-users",
        tmp_path / "log.csv",
        tmp_path / "out",
        "--k",
        2,
        "--keep-ties",
    )
    assert run(*command) == 0
    assert read_report_lines(tmp_path / "out") == ["ann\t1", "bo\t1"]
    assert run(*command) == 1
    assert "already exists" in capsys.readouterr().err


def test_missing_input_error_includes_file_name(run, tmp_path, capsys):
    assert run("peak-hours", tmp_path / "absent.csv", tmp_path / "out") == 1
    assert "absent.csv" in capsys.readouterr().err and not (tmp_path / "out").exists()


def test_invalid_input_fails_only_in_strict_mode(run, tmp_path, capsys):
    (tmp_path / "in.csv").write_text("1,u,Audio,p,1,abc\n")
    command = (
        "product-conversion",
        tmp_path / "in.csv",
        tmp_path / "in.csv",
        tmp_path / "out",
    )
    assert run(*command) == 1
    assert "bad_revenue" in capsys.readouterr().err
    assert run(*command, "--no-strict") == 0
    assert "quarantined_sales: 1" in capsys.readouterr().out


@pytest.mark.parametrize(
    "command, table, statement",
    [
        ("upsert-catalog", "catalog", "catalog_upsert"),
        ("close-months", "transactions", "monthly_sales_close"),
        ("stream-top-users", "activity", "stream_top_users"),
    ],
)
def test_writes_and_exports_versioned_table(
    run, spark, awkward_shop, tmp_path, command, table, statement
):
    getattr(Shop(spark, awkward_shop), table).write.parquet(str(tmp_path / "in"))
    assert run("table", tmp_path / "stored") == 1
    assert run(command, tmp_path / "in", tmp_path / "stored") == 0
    assert run("table", tmp_path / "stored", "--output", tmp_path / "copy") == 0
    exported_df = spark.read.parquet(str(tmp_path / "copy"))
    assert_matches_sql(
        cast_money_to_double(exported_df), load_crosscheck_sql(statement), awkward_shop
    )


def test_lists_unused_load_directories(run, spark, tmp_path, capsys):
    versioned_table = VersionedTable(spark, str(tmp_path))
    for row_count in (1, 2, 3):
        versioned_table.replace(spark.range(row_count))
    assert run("unused-loads", tmp_path, "--versions", 2) == 0
    (unused_dir,) = capsys.readouterr().out.split()
    assert spark.read.parquet(unused_dir).count() == 1
