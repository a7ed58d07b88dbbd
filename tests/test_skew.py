"""Tests for hot key detection, salting and broadcasting based on measured size."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    lit,
    repeat,
    spark_partition_id,
    struct,
    when,
)

from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    table,
)
from tillroll.operators import skew
from tillroll.session import session_settings
from tillroll.storage.scratch import materialize

NUM_ROWS = 300_000


@pytest.fixture
def facts(spark):
    """Skewed fact table: a third of the rows have key 0, a third null, and the rest 10,000 keys."""
    bucket = col("id") % 3
    key = when(bucket == 0, 0).when(bucket == 1, col("id") % 10_000 + 1)
    return spark.range(NUM_ROWS, numPartitions=12).withColumn("key", key)


@pytest.fixture
def dimension(spark):
    return spark.range(0, 12_000, 2).select(
        col("id").alias("key"), F.hex("id").alias("label")
    )


def get_max_partition_rows(df) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_find_hot_keys_detects_only_skewed_keys(facts):
    hot_keys = skew.find_hot_keys(facts, ["key"])
    assert collect_sorted_rows(
        facts.filter(hot_keys.match).select("key").distinct()
    ) == [(None,), (0,)]
    assert not skew.find_hot_keys(facts, ["id"])
    assert not skew.find_hot_keys(facts.limit(0), ["key"])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_lookup_matches_plain_join(facts, dimension, how, either_size):
    def summarize(joined):
        return joined.groupBy(*joined.drop("id").columns).agg(count("*"), F.sum("id"))

    actual = skew.join_lookup(facts, dimension, ["key"], how)
    assert_same_rows(summarize(actual), summarize(facts.join(dimension, "key", how)))


def test_salted_join_distributes_hot_key_across_partitions(spark, facts, dimension):
    with session_settings(
        spark, {**LARGE_DATA_SETTINGS, "spark.sql.shuffle.partitions": "24"}
    ):
        assert (
            get_max_partition_rows(facts.join(dimension, "key", "left")) > NUM_ROWS / 3
        )
        assert (
            get_max_partition_rows(skew.join_lookup(facts, dimension, ["key"], "left"))
            < NUM_ROWS / 6
        )


def test_join_lookup_respects_broadcast_threshold(spark, facts, dimension):
    def is_broadcast(threshold: str) -> bool:
        with session_settings(
            spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}
        ):
            return "BroadcastHashJoin" in get_physical_plan(
                skew.join_lookup(facts, dimension, ["key"])
            )

    assert [is_broadcast(threshold) for threshold in ("1MB", "10k", "-1")] == [
        True,
        False,
        False,
    ]


def test_tables_small_only_on_disk_are_not_broadcast(spark):
    compressible = spark.range(500, numPartitions=1).withColumn(
        "text", repeat(lit("a"), 5_000)
    )
    facts = materialize(compressible.toDF("id", "note"))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1MB"}):
        assert "Broadcast" not in get_physical_plan(
            skew.join_lookup(facts, compressible, ["id"])
        )


def test_materialize_sized_reports_in_memory_size(spark):
    compressible = spark.range(100).select(array(struct(repeat(lit("é"), 5_000))))
    assert skew.materialize_sized(compressible.toDF("nested"))[1] >= 100 * 10_000
    assert skew.materialize_sized(spark.range(0))[1] == 0


def test_apply_per_key_processes_each_row_once(facts):
    def transform(df):
        return (
            df.groupBy("key", col("id") % 7).count().groupBy("key").agg(F.max("count"))
        )

    assert_same_rows(skew.apply_per_key(facts, ["key"], transform), transform(facts))


def test_apply_per_key_bounds_partition_size_as_input_grows(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        for row_count in (1_000_000, 4_000_000):
            assert (
                get_max_partition_rows(
                    skew.apply_per_key(spark.range(row_count), ["id"], lambda df: df)
                )
                < NUM_ROWS
            )


def test_explode_range_is_complete_and_distributed_across_partitions(spark):
    lengths = [1, 1000, 1001, 2_000_003]
    exploded = skew.explode_range(
        table(spark, "n long", zip(lengths)), col("n"), "number"
    )
    sums = exploded.groupBy("n").agg(count("*"), F.sum("number"))
    assert collect_sorted_rows(sums) == [(n, n, n * (n + 1) // 2) for n in lengths]
    assert get_max_partition_rows(exploded) < sum(lengths) / 4
