"""Test that the session helpers preserve the state of a shared SparkSession."""

from threading import Barrier

import pytest

from tests.support import SimulatedJobFailure
from tillroll.session import session_settings, shuffle_partitions, run_concurrently


def test_session_settings_are_restored_after_failure(spark):
    original_partitions = shuffle_partitions(spark)
    overrides = {"spark.sql.shuffle.partitions": "3", "spark.tillroll.unset": "now"}
    with pytest.raises(SimulatedJobFailure), session_settings(spark, overrides):
        assert shuffle_partitions(spark) == 3
        raise SimulatedJobFailure
    assert shuffle_partitions(spark) == original_partitions
    assert spark.conf.get("spark.tillroll.unset", None) is None


def test_steps_run_concurrently_and_inherit_job_tags(spark):
    sc = spark.sparkContext
    barrier = Barrier(2, timeout=60)

    def wait_and_get_job_tags() -> set[str]:
        barrier.wait()
        return set(sc.getJobTags())

    sc.addJobTag("nightly")
    try:
        assert run_concurrently(
            spark, wait_and_get_job_tags, wait_and_get_job_tags
        ) == [{"nightly"}, {"nightly"}]
    finally:
        sc.clearJobTags()


def test_run_concurrently_waits_for_remaining_steps_before_raising(spark):
    def simulate_failure() -> None:
        raise SimulatedJobFailure

    counts = []
    with pytest.raises(SimulatedJobFailure):
        run_concurrently(
            spark, simulate_failure, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]
