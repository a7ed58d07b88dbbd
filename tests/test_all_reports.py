"""Tests for input validation and restart behavior of the job that runs all four reports."""

import pytest
from pyspark.sql.functions import lit

from tests.support import SimulatedJobFailure, assert_matches_sql
from tillroll.crosscheck import load_crosscheck_sql
from tillroll.errors import BadInputError
from tillroll.plans.all_reports import summarize_reports, run_all_reports
from tillroll.sources.tables import Shop
from tillroll.storage import files


@pytest.fixture
def tables(spark, awkward_shop) -> list[str]:
    names = "user_activity", "shop_transactions", "product_catalog"
    return [Shop(spark, awkward_shop).path(name) for name in names]


def test_invalid_schema_fails_before_any_write(spark, tables, tmp_path):
    catalog_df = (
        spark.read.parquet(tables[2]).withColumn("price", lit("cheap")).drop("category")
    )
    catalog_df.write.parquet(str(tmp_path / "catalog"))
    with pytest.raises(BadInputError, match="category .* missing; price .* is string"):
        run_all_reports(
            spark, *tables[:2], str(tmp_path / "catalog"), str(tmp_path / "out")
        )
    assert not (tmp_path / "out").exists()


def test_restart_runs_only_incomplete_reports(spark, tables, awkward_shop, tmp_path):
    original_rename = files.rename

    def fail_on_conversion(session, staging_path: str, target_path: str) -> None:
        if target_path.endswith("conversion"):
            raise SimulatedJobFailure
        original_rename(session, staging_path, target_path)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(files, "rename", fail_on_conversion)
        run_all_reports(spark, *tables, str(tmp_path))
    assert {path.name for path in tmp_path.iterdir()} == {
        "users",
        "peak_hour",
        "top_products",
    }
    committed_files = set(tmp_path.rglob("*.parquet"))

    reports = run_all_reports(spark, *tables, str(tmp_path))
    assert_matches_sql(
        summarize_reports(reports), load_crosscheck_sql("all_reports_run"), awkward_shop
    )
    changed_files = committed_files ^ set(tmp_path.rglob("*.parquet"))
    assert {path.parent.name for path in changed_files} == {"conversion"}


def test_rebuilds_report_without_completion_marker(
    spark, tables, awkward_shop, tmp_path
):
    (tmp_path / "conversion").mkdir()
    (tmp_path / "conversion/_SUCCESS").touch()
    reports = run_all_reports(spark, *tables, str(tmp_path))
    assert_matches_sql(
        summarize_reports(reports), load_crosscheck_sql("all_reports_run"), awkward_shop
    )
    assert len(list(tmp_path.glob("_unfinished-conversion-*/_SUCCESS"))) == 1
