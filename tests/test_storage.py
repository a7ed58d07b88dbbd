"""Tests for atomic writes to outputs and versioned tables, and for shared scratch storage."""

import json
from pathlib import Path

import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F
from pyspark.sql.functions import col, input_file_name

from tests.support import (
    SimulatedJobFailure,
    collect_sorted_rows,
    stopped_before_commit,
    table,
)
from tillroll.operators.graph import connected_components
from tillroll.storage import files, scratch
from tillroll.storage.versioned import MergeSpec, VersionedTable


def days(spark, *rows):
    return table(spark, "day date, amount long", rows)


def test_existing_output_is_rejected_and_unchanged(spark, tmp_path):
    (tmp_path / "kept").write_text("mine")
    with pytest.raises(FileExistsError), files.new_output(spark, str(tmp_path)):
        pytest.fail("no work may start")
    assert (tmp_path / "kept").read_text() == "mine"


def test_failed_write_leaves_no_partial_output(spark, tmp_path):
    with pytest.raises(SimulatedJobFailure), files.new_output(
        spark, str(tmp_path / "out")
    ) as staging_path:
        spark.range(3).write.parquet(staging_path)
        raise SimulatedJobFailure
    assert list(tmp_path.iterdir()) == []


@pytest.mark.parametrize("can_link", [False, True])
def test_part_files_are_concatenated_in_name_order(
    spark, tmp_path, monkeypatch, can_link
):
    original_locate = files._locate

    def locate_without_checksums(*args):
        """Use the raw local file system, since the checksummed one does not support concat."""
        file_system, location = original_locate(*args)
        return file_system.getRawFileSystem(), location

    if can_link:
        monkeypatch.setattr(files, "_locate", locate_without_checksums)
        monkeypatch.delattr(files, "_copy")
    with files.joined_output(spark, str(tmp_path / "whole")) as parts_dir:
        Path(parts_dir).mkdir()
        for name, text in {
            "c": "3",
            "a": "1",
            "d": "",
            "b": "2",
            "_SUCCESS": "x",
        }.items():
            Path(parts_dir, name).write_text(text)
    assert [(path.name, path.read_text()) for path in tmp_path.glob("[!.]*")] == [
        ("whole", "123")
    ]


def test_intermediate_tables_are_written_to_shared_checkpoint_dir(spark):
    materialized, metrics = scratch.materialize_with_metrics(
        spark.range(5), top=F.max("id")
    )
    assert metrics == {"top": 4} and materialized.count() == 5
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized.inputFiles()
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(SparkContext, "getCheckpointDir", lambda _: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_folder(spark, "table")


def test_read_fails_without_committed_load(spark, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path))
    assert not versioned_table.exists() and versioned_table.progress() == {}
    with pytest.raises(FileNotFoundError):
        versioned_table.read()


def test_small_loads_are_compacted_without_losing_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tillroll.storage.versioned._LOADS_BEFORE_COMPACTION", 3)
    for load in range(9):
        versioned_table = VersionedTable(spark, str(tmp_path), "day")
        versioned_table.append(days(spark, ("2024-01-01", load)))
    assert collect_sorted_rows(versioned_table.read().select("amount")) == list(
        zip(range(9))
    )
    rows_per_file = (
        versioned_table.read().groupBy(input_file_name()).count().select("count")
    )
    assert collect_sorted_rows(rows_per_file) == [(1,), (1,), (7,)]
    manifest = json.loads(max(tmp_path.glob("_versions/[0-9]*.json")).read_text())
    assert manifest.keys() == {"number", "folders", "progress", "schema", "fold"}


def test_merge_spec_applies_to_new_readers_after_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tillroll.storage.versioned._LOADS_BEFORE_COMPACTION", 2)
    merge_spec = MergeSpec(["day"], {"amount": "sum(amount)"}, keep="amount != 0")
    versioned_table = VersionedTable(spark, str(tmp_path), fold=merge_spec)
    for amount in (5, 1, -2, -4):
        versioned_table.append(days(spark, ("2024-01-01", amount), ("2024-01-02", 1)))
    assert collect_sorted_rows(
        VersionedTable(spark, str(tmp_path)).read().select("amount")
    ) == [(4,)]


def test_cleanup_deletes_only_superseded_loads_from_current_run(spark, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path))
    (tmp_path / "load=of-another-run").mkdir()
    for row_count in range(4):
        versioned_table.replace(spark.range(row_count))
    versioned_table.free_own_loads(versions=2)
    assert (
        len(list(tmp_path.glob("load=*"))) == 3 and versioned_table.read().count() == 3
    )
    assert versioned_table.unused_loads(versions=2) == [
        f"{tmp_path}/load=of-another-run"
    ]
    with pytest.raises(ValueError, match="not made by this run"):
        files.remove_owned_folder(spark, str(tmp_path))


def test_connected_components_retains_only_final_scratch_table(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())
    edges = spark.range(40).select(
        col("id").alias("source"), (col("id") + 1).alias("target")
    )
    assert (
        connected_components(edges).count() == 40
        and len(set(checkpoint_dir.iterdir()) - existing_paths) == 1
    )


def test_concurrent_write_fails_and_preserves_first_commit(spark, tmp_path):
    first_writer = VersionedTable(spark, str(tmp_path))
    second_writer = VersionedTable(spark, str(tmp_path))
    first_writer.append(spark.range(1))
    with pytest.raises(FileExistsError):
        second_writer.append(spark.range(5))
    assert collect_sorted_rows(VersionedTable(spark, str(tmp_path)).read()) == [(0,)]


def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    def sum_by_day(df):
        return df.groupBy("day").agg(F.sum("amount").alias("amount"))

    versioned_table = VersionedTable(spark, str(tmp_path), "day")
    versioned_table.merge(days(spark, ("0987-01-01", 1), ("2024-01-02", 2)), sum_by_day)
    unaffected_files = versioned_table.read(["2024-01-02"]).inputFiles()
    versioned_table.merge(
        days(spark, ("0987-01-01", 10), ("2024-01-03", 3)), sum_by_day
    )
    assert versioned_table.partitions() == ["0987-01-01", "2024-01-02", "2024-01-03"]
    assert [amount for _, amount in collect_sorted_rows(versioned_table.read())] == [
        11,
        2,
        3,
    ]
    assert versioned_table.read(["2024-01-02"]).inputFiles() == unaffected_files


def test_uncommitted_load_is_invisible_and_listed_as_unused(spark, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path), "day")
    versioned_table.replace(days(spark, ("2024-01-01", 1)), progress={"load": 1})
    with stopped_before_commit(tmp_path):
        versioned_table.replace(days(spark, ("2024-01-01", 2)), progress={"load": 2})
    for reader in (versioned_table, VersionedTable(spark, str(tmp_path))):
        assert (
            collect_sorted_rows(reader.read().select("amount")),
            reader.progress(),
        ) == ([(1,)], {"load": 1})
    (unused_path,) = versioned_table.unused_loads()
    assert collect_sorted_rows(spark.read.parquet(unused_path).select("amount")) == [
        (2,)
    ]
