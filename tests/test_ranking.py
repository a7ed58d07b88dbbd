"""Test rankings, running totals and medians against results computed in plain Python."""

from itertools import accumulate
from random import Random
from statistics import median_low

from pyspark.sql.functions import col, desc, lit

from tests.support import get_physical_plan, collect_sorted_rows, table
from tillroll.operators.ranking import (
    lower_median,
    running_totals,
    top_k,
    top_k_per_group,
)

SCORES = [
    ("a", 1, 5),
    ("a", 2, 5),
    ("a", None, 5),
    ("a", 3, 9),
    (None, 4, 1),
    ("", 5, None),
]


def test_top_k_breaks_ties_by_lowest_id_and_keeps_null_groups(spark):
    df = table(spark, "team string, id int, score int", SCORES)
    order_by = [desc("score"), "id"]
    assert collect_sorted_rows(top_k(df, order_by, 3).select("rank", "id")) == [
        (1, 3),
        (2, None),
        (3, 1),
    ]
    ranked_df = top_k_per_group(df, ["team"], order_by, 2).select("team", "rank", "id")
    assert collect_sorted_rows(ranked_df) == [
        (None, 1, 4),
        ("", 1, 5),
        ("a", 1, 3),
        ("a", 2, None),
    ]


def test_top_k_applies_limit_before_shuffle(spark):
    df = spark.range(10_000).withColumn("team", col("id") % 2)
    assert "TakeOrderedAndProject" in get_physical_plan(top_k(df, [desc("id")], 3))
    assert "row_number(), 3, Partial" in get_physical_plan(
        top_k_per_group(df, ["team"], ["id"], 3)
    )


def test_running_totals_accumulate_across_range_partitions(spark, either_size):
    rng = Random(1)
    rows = [(row_id, rng.choice([-3, 0, 7, 7, 7, 10**12])) for row_id in range(500)]
    running_df, grand_totals = running_totals(
        table(spark, "id int, amount long", rows),
        [desc("amount"), "id"],
        {"place": lit(1), "so_far": col("amount")},
    )
    ids, amounts = zip(*sorted(rows, key=lambda row: (-row[1], row[0])))
    expected = list(zip(range(1, 501), ids, accumulate(amounts)))
    assert collect_sorted_rows(running_df.select("place", "id", "so_far")) == expected
    assert grand_totals == {"place": 500, "so_far": sum(amounts)}


def test_lower_median_is_exact(spark, either_size):
    rng = Random(2)
    groups = {
        "single": [4],
        "even": [1, 2, 3, 4],
        "same": [9] * 50,
        "at a band's edge": [4095, 4096],
        "extreme": [-(2**62), -1, 0, 2**62],
        "wide": [rng.randrange(-50_000, 50_000) for _ in range(999)],
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    medians_df = lower_median(
        table(spark, "name string, value long", rows), "name", "value"
    )
    expected = [
        (name, median_low(values), len(values)) for name, values in groups.items()
    ]
    assert collect_sorted_rows(medians_df) == sorted(expected)
