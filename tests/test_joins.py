"""Tests that broadcast, shuffle and salted joins return the same rows."""

import pytest
from pyspark.sql import functions as F

from fitloom.operators import joins
from tests.support import assert_rows_equal, physical_plan, table

pytestmark = pytest.mark.usefixtures("many_partitions")


def test_natural_join_is_null_safe_and_many_to_many(spark):
    left = spark.createDataFrame(
        [("a", None, 1), ("a", None, 2), ("a", "", 3)], "k string, j string, x int"
    )
    right = spark.createDataFrame(
        [(None, "a", 7), (None, "a", 8), (None, "A", 9)], "j string, k string, y int"
    )
    assert_rows_equal(
        joins.natural_join(left, right).select("x", "y"),
        [(1, 7), (1, 8), (2, 7), (2, 8)],
    )
    with pytest.raises(ValueError, match="shared column"):
        joins.natural_join(left.select("x"), right.select("y"))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, how):
    left_keys = [None] * 90 + ["both"] * 60 + ["right", "cold", "alone"]
    right_keys = ["both"] * 50 + ["right"] * 70 + [None, "cold", "unused"]
    left = table(spark, left_keys, "string")
    right = table(spark, right_keys, "string").withColumnRenamed("id", "partner")
    expected = [
        (i, a, j)
        for i, a in enumerate(left_keys)
        for j, b in enumerate(right_keys)
        if a == b
    ]
    if how == "left":
        expected.append((len(left_keys) - 1, "alone", None))
    assert_rows_equal(
        joins.salted_join(left, right, ["x"], how, rows_per_task=20), expected
    )


def test_salted_join_handles_mixed_int_and_long_keys(spark):
    joined = joins.salted_join(
        table(spark, [7] * 50, "int"), spark.range(9).toDF("x"), ["x"], rows_per_task=5
    )
    assert joined.count() == 50


def test_salted_join_distributes_identical_hot_key_rows_across_partitions(spark):
    left = spark.range(6000).select(
        F.when(F.col("id") < 4000, 0).otherwise(F.col("id")).alias("k")
    )
    joined = joins.salted_join(
        left, spark.range(6000).toDF("k"), ["k"], rows_per_task=100
    )
    partition_sizes = [
        row["count"] for row in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 6000 and max(partition_sizes) < 2000


@pytest.mark.parametrize(("limit", "broadcast"), [(10_000, True), (1000, False)])
def test_lookup_join_broadcasts_only_within_size_limit(spark, limit, broadcast):
    lookup = spark.createDataFrame([(1, "long " * 300)], "x int, text string")
    joined = joins.lookup_join(
        table(spark, [1, 2], "int"), lookup, ["x"], broadcast_bytes=limit
    )
    assert ("BroadcastHashJoin" in physical_plan(joined)) == broadcast
    assert_rows_equal(joined, [(0, 1, "long " * 300), (1, 2, None)])


def test_estimate_size_bytes_includes_nested_values(spark):
    df = spark.range(10).select(
        F.struct(F.array_repeat(F.lit(1.0), 100).alias("numbers")).alias("nested"),
        F.array_repeat(F.lit("ten chars."), 100).alias("texts"),
    )
    assert 18_000 <= joins.estimate_size_bytes(df) <= 30_000
    assert joins.estimate_size_bytes(df.limit(0)) == 0


def test_anti_join_excludes_matching_rows(spark):
    assert_rows_equal(
        joins.anti_join(spark.range(4), spark.range(1, 9, 2), "id"), [(0,), (2,)]
    )
