"""Tests for checkpointing, scan repartitioning, query plan checks and concurrent jobs."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest

from fitloom import execution
from fitloom.operators.joins import salted_join
from fitloom.operators.metrics import classification_metrics
from fitloom.operators.ordering import with_row_number


def test_intermediates_use_configured_checkpoint_dir(spark):
    configured_dir = spark.conf.get("spark.checkpoint.dir")
    assert execution.materialize(spark.range(3)).count() == 3
    checkpoint_dir = Path(urlsplit(spark.sparkContext.getCheckpointDir()).path)
    assert checkpoint_dir.is_relative_to(configured_dir) and any(
        checkpoint_dir.iterdir()
    )
    first, second = (execution.make_scratch_path(spark, "trial") for _ in range(2))
    assert first != second and first.startswith(configured_dir)


def test_results_are_unchanged_after_all_shuffle_output_is_lost(spark, many_partitions):
    df = (
        spark.range(3000)
        .selectExpr("id", "id % 2 AS label", "id % 7 AS tied")
        .repartition(5)
    )
    results = [
        with_row_number(df, "tied", by=["label"]),
        classification_metrics(df, "label", "id", by=["tied"]),
        salted_join(df, spark.range(7).toDF("tied"), ["tied"], rows_per_task=100),
    ]
    before = [sorted(result.collect()) for result in results]
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert [sorted(result.collect()) for result in results] == before


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        execution.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_only_scans_with_few_partitions_are_repartitioned(spark):
    cores = spark.sparkContext.defaultParallelism
    assert (
        execution.repartition_small_scan(
            spark.range(99, numPartitions=1)
        ).rdd.getNumPartitions()
        == cores
    )
    below_threshold_df = spark.range(99, numPartitions=2 * cores - 1)
    assert (
        execution.repartition_small_scan(below_threshold_df).rdd.getNumPartitions()
        == cores
    )
    at_threshold_df = spark.range(99, numPartitions=2 * cores)
    assert execution.repartition_small_scan(at_threshold_df) is at_threshold_df


def test_plan_check_rejects_cross_joins_and_global_windows(spark, scalable_plans):
    df = spark.range(9, numPartitions=3)
    for unscalable_df in (
        df.crossJoin(df),
        df.selectExpr("row_number() OVER (ORDER BY -id)"),
    ):
        with pytest.raises(AssertionError):
            unscalable_df.collect()


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    counts = execution.run_concurrently(
        spark, lambda n: spark.range(n).count(), [5, 0, 2]
    )
    assert counts == [5, 0, 2]
    with pytest.raises(ZeroDivisionError):
        execution.run_concurrently(spark, lambda n: 1 / n, [1, 0])
