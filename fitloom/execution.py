"""Shared execution utilities: checkpointing, bounded collects and concurrent model fitting."""

import atexit
import math
import pickle
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Input = TypeVar("Input")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

_folder_lock = threading.Lock()


def _get_local_temp_dir() -> str:
    temp_dir = tempfile.TemporaryDirectory(
        prefix="fitloom-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return temp_dir.name


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by `spark.checkpoint.dir`.

    Only a session on a single machine may leave it unset. It then gets a temporary folder that
    lasts as long as the process.
    """
    sc = spark.sparkContext
    with _folder_lock:
        shared_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if not shared_dir:
            if not sc.master.startswith("local"):
                raise ValueError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            shared_dir = _get_local_temp_dir()
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory.

    Downstream steps read the same rows in the same order, even after executor loss.
    """
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small table scan across all cores before expensive per-row work.

    Spark creates one split per core for a small file, but each row group is still read by a
    single task. Large inputs already have several splits per core and are returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.rdd.getNumPartitions() < 2 * parallelism
        else df
    )


def get_partition_count(df: DataFrame, total_work: int, work_per_task: int) -> int:
    """Return the partition count for an iterative fit on the materialized `df`.

    Small inputs use few partitions, since scheduling overhead would dominate each iteration.
    Large inputs use one per core or their current partition count, whichever is greater.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return min(
        max(parallelism, df.rdd.getNumPartitions()), max(2, total_work // work_per_task)
    )


def get_deterministic_partition_count(total_work: int, work_per_task: int) -> int:
    """Return the partition count for a fit whose result depends on partitioning.

    The count depends only on the workload. Task count and size both scale with its square root.
    """
    return max(2, math.isqrt(total_work // work_per_task))


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame, raising instead of truncating if it exceeds `limit` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"Expected at most {limit:,} {description}, but found more.")
    return rows


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via Arrow, avoiding the Python worker a list-backed one needs."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


class _SelfContainedPickle:
    """Wrapper that unpickles to the wrapped value, even where this package is not installed."""

    def __init__(self, value: object) -> None:
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size. Each Python worker loads it once for all its tasks."""
    return spark.sparkContext.broadcast(_SelfContainedPickle(model))


def run_concurrently(
    spark: SparkSession, job: Callable[[Input], Result], inputs: Iterable[Input]
) -> list[Result]:
    """Run independent chains of Spark jobs in a thread pool to reduce executor idle time."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in inputs
        ]
        return [future.result() for future in futures]
