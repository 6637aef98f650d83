"""Test row numbers, running totals, splits and folds across many partitions."""

import math
import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from fitloom.functions.columns import seeded_hash
from fitloom.operators import ordering, splits
from tests.support import assert_rows_equal, physical_plan, table, values

pytestmark = pytest.mark.usefixtures("many_partitions")


def make_ids_with_gaps(spark, n):
    """Return a DataFrame of non-consecutive IDs shuffled across partitions."""
    return (
        spark.range(n)
        .select((F.col("id") * F.col("id") - 5).alias("id"))
        .repartition(5)
    )


def test_row_numbers_have_no_gaps(spark):
    numbered_df = ordering.with_row_number(
        make_ids_with_gaps(spark, 500), F.desc("id"), start=1
    )
    assert values(numbered_df, "row_no") == list(range(500, 0, -1))
    assert "Window" not in physical_plan(numbered_df)


def test_row_numbers_on_empty_input(spark):
    assert ordering.with_row_number(make_ids_with_gaps(spark, 0), "id").collect() == []


def test_skewed_group_is_numbered_across_range_partitions(spark):
    groups = random.Random(1).choices(["hot", "a", "b", None], [6, 1, 1, 1], k=900)
    df = table(spark, groups, "string")
    numbered_df = ordering.with_row_number(df, "id", by=["x"])
    assert values(numbered_df, "row_no") == [
        groups[:i].count(g) for i, g in enumerate(groups)
    ]
    partition_sizes = (
        ordering.range_partition_and_sort(df, ["x", "id"])
        .groupBy(ordering.RANGE_ID_COLUMN)
        .count()
    )
    assert max(row["count"] for row in partition_sizes.collect()) < len(groups) / 4


def test_running_totals_and_lead_values_cross_partition_boundaries(spark):
    counts = random.Random(2).choices(range(10), k=200)
    partitioned_df = ordering.range_partition_and_sort(
        table(spark, counts, "long"), "id"
    )
    result = ordering.with_lead_values(
        ordering.with_running_totals(partitioned_df, {"total": "x"}), {"next": "x"}
    )
    assert values(result, "total") == list(accumulate(counts))
    assert values(result, "next") == [*counts[1:], None]


@pytest.mark.parametrize("n", [2, 1500])
def test_top_n_rows_per_group(spark, n):
    df = spark.range(4000).withColumn("x", (F.col("id") == 7).cast("int"))
    top_n_df = ordering.top_n_rows(df, n, "id", by=["x"])
    group_stats = top_n_df.groupBy("x").agg(F.count("*"), F.max("row_no"))
    assert_rows_equal(group_stats, [(0, n, n), (1, 1, 1)])


def test_positional_join_matches_on_row_number(spark):
    left = table(spark, "abc", "string")
    right = spark.createDataFrame([(90, 2), (40, 1)], "id long, y int")
    joined_df = ordering.positional_join(left, right, "id", ["y"])
    assert_rows_equal(
        joined_df.select("row_no", "x", "y"), [(1, "a", 1), (2, "b", 2), (3, "c", None)]
    )


@pytest.mark.parametrize(
    ("n", "share", "train"),
    [(7, 0.8, 5), (1, 0.8, 0), (0, 0.8, 0), (100, 0.29, 29), (4, 1, 4)],
)
def test_ordered_split(spark, n, share, train):
    split_df = splits.ordered_split(make_ids_with_gaps(spark, n), "id", share)
    assert values(split_df, "split") == ["train"] * train + ["test"] * (n - train)


def test_ordered_split_by_timestamp_ntz_and_id(spark):
    timestamps = [f"2021-03-14 0{hour}:30:00" for hour in (4, 2, 2, 1)]
    df = table(spark, timestamps, "string").withColumn(
        "x", F.col("x").cast("timestamp_ntz")
    )
    split_df = splits.ordered_split(df, ["x", "id"], 0.5)
    assert values(split_df, "split") == ["test", "train", "test", "train"]


def test_ordered_split_uses_predicate_pushdown(spark, tmp_path):
    make_ids_with_gaps(spark, 10).write.parquet(str(tmp_path / "ids"))
    split_dfs = splits.ordered_train_test_split(
        spark.read.parquet(str(tmp_path / "ids")), "id"
    )
    train_plan, test_plan = map(physical_plan, split_dfs)
    assert "LessThan(id,59)" in train_plan and "GreaterThanOrEqual(id,59)" in test_plan
    assert "Exchange" not in train_plan + test_plan


@pytest.mark.parametrize(("rounding", "held_out"), [(math.ceil, 3), (math.floor, 2)])
def test_random_split_has_exact_sizes(spark, rounding, held_out):
    split_df = splits.random_split(
        make_ids_with_gaps(spark, 7), "id", 0.4, rounding=rounding
    )
    assert sorted(values(split_df, "split")) == ["test"] * held_out + ["train"] * (
        7 - held_out
    )


def test_random_split_depends_on_seed_but_not_partitioning(spark):
    df = make_ids_with_gaps(spark, 2000)
    baseline = values(splits.random_split(df, "id"), "split")
    assert (
        values(splits.random_split(df.repartition(3, "id"), "id"), "split") == baseline
    )
    assert values(splits.random_split(df, "id", seed=1), "split") != baseline
    assert 200 < baseline[:1000].count("test") < 300


def test_ordered_split_rejects_fraction_above_one(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        splits.ordered_split(make_ids_with_gaps(spark, 3), "id", 80)


@pytest.mark.parametrize(
    ("n", "k", "folds"), [(7, 3, [0, 0, 0, 1, 1, 2, 2]), (2, 4, [0, 1]), (2, 1, [0, 0])]
)
def test_contiguous_folds_put_larger_folds_first(spark, n, k, folds):
    assert (
        values(splits.contiguous_folds(make_ids_with_gaps(spark, n), "id", k), "fold")
        == folds
    )


def test_stratified_folds_with_rare_and_null_classes(spark):
    labels = [1, 0, 1, None, 1, 1, 2, 1, 0, 2, 2]
    folds_df = splits.stratified_folds(table(spark, labels, "int"), "x", "id", folds=3)
    assert values(folds_df, "fold") == [0, 0, 0, 0, 1, 1, 0, 2, 1, 1, 2]


def test_random_folds_are_balanced_and_independent(spark):
    n = 10_000
    folds = values(splits.random_folds(spark.range(n), "id"), "fold")
    same_as_previous = sum(a == b for a, b in zip(folds, folds[1:]))
    for count in [*map(folds.count, range(10)), same_as_previous]:
        assert abs(count - n / 10) <= 1.5 * math.sqrt(n)


@pytest.mark.parametrize("n", [3, 50_000])
def test_random_sample_selects_rows_with_lowest_hashes(spark, n):
    expected = spark.range(n).orderBy(seeded_hash("id", 7)).limit(40).collect()
    assert splits.random_sample(spark.range(n), "id", 40, seed=7).collect() == expected


def test_preprocessing_is_fitted_on_train_split_only(spark):
    def fit(train_df):
        max_id = train_df.agg(F.max("id")).first()[0]
        return lambda df: df.withColumn("x", F.lit(max_id))

    transformed_df = splits.fit_transform_splits(
        splits.ordered_split(spark.range(5), "id"), fit
    )
    assert values(transformed_df, "x") == [3] * 5
