"""Test that expired activity is rolled up into daily counts without data loss or double counting."""

from datetime import date, datetime
from pathlib import Path

import pytest

from tests.support import (
    SimulatedJobFailure,
    collect_sorted_rows,
    stopped_before_commit,
    table,
)
from tillroll.plans.retention import retain_activity, read_retained_activity
from tillroll.schemas import ACTIVITY
from tillroll.storage import files
from tillroll.storage.versioned import VersionedTable

FIRST_BATCH = [
    (1, 7, "Browse", 5, "2024-01-01 23:59:59", "2024-01-02"),
    (1, 7, "Browse", 5, "2024-01-01 23:59:59", "2024-01-02"),
    (2, None, None, None, None, "2024-01-02"),
]
SECOND_BATCH = [
    (3, 8, "Browse", 5, "2024-01-01 08:00:00", "2024-01-12"),
    (4, 8, "browse", None, "2024-01-01 09:00:00", "2024-01-12"),
]
INTERMEDIATE_BATCH = [
    (5, 9, "Browse", 5, "2024-01-01 10:00:00", "2024-01-11"),
    (6, 9, "Purchase", 5, "2024-01-11 10:00:00", "2024-01-11"),
]
EXPECTED_FINAL_ROWS = [
    ("archive", date(2024, 1, 1), None, "browse", None, None, None, 1),
    ("archive", date(2024, 1, 1), 5, "Browse", None, None, None, 4),
    ("detail", date(2024, 1, 2), None, None, 2, None, None, 1),
    ("detail", date(2024, 1, 11), 5, "Purchase", 6, 9, datetime(2024, 1, 11, 10), 1),
]


@pytest.fixture
def load(spark, tmp_path):
    return lambda rows: retain_activity(
        table(spark, ACTIVITY, rows), str(tmp_path), days=10
    )


def test_expired_and_late_rows_are_archived_and_their_files_deleted(load, tmp_path):
    for batch in (
        FIRST_BATCH,
        SECOND_BATCH,
        SECOND_BATCH + INTERMEDIATE_BATCH,
        FIRST_BATCH,
    ):
        result_df = load(batch)
    assert collect_sorted_rows(result_df) == EXPECTED_FINAL_ROWS
    files_on_disk = sorted(path.name for path in tmp_path.rglob("*.parquet"))
    assert files_on_disk == sorted(Path(path).name for path in result_df.inputFiles())


@pytest.mark.parametrize("stopped_in", ["detail", "archive"])
def test_interrupted_load_can_be_retried_with_larger_batch(load, tmp_path, stopped_in):
    load(FIRST_BATCH)
    with stopped_before_commit(tmp_path / stopped_in):
        load(SECOND_BATCH)
    assert (
        collect_sorted_rows(load(SECOND_BATCH + INTERMEDIATE_BATCH))
        == EXPECTED_FINAL_ROWS
    )


def test_archived_partitions_pending_drop_are_not_double_counted(spark, load, tmp_path):
    def simulate_failure(*_):
        raise SimulatedJobFailure

    load(FIRST_BATCH)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(VersionedTable, "drop", simulate_failure)
        load(SECOND_BATCH)
    after_failure_df = read_retained_activity(spark, str(tmp_path))
    assert collect_sorted_rows(after_failure_df.groupBy().sum("interactions")) == [
        (len(FIRST_BATCH + SECOND_BATCH),)
    ]
    assert collect_sorted_rows(load(INTERMEDIATE_BATCH)) == EXPECTED_FINAL_ROWS


def test_expired_partitions_from_previous_run_are_listed_but_not_deleted(
    spark, load, tmp_path, monkeypatch
):
    load(FIRST_BATCH)
    monkeypatch.setattr(files, "_OWN_FOLDERS", set())
    assert (
        collect_sorted_rows(load(SECOND_BATCH + INTERMEDIATE_BATCH))
        == EXPECTED_FINAL_ROWS
    )
    (orphaned_path,) = VersionedTable(spark, str(tmp_path / "detail")).unused_loads()
    assert (
        orphaned_path.endswith("/activity_date=2024-01-01")
        and Path(orphaned_path).is_dir()
    )
