"""Sum model-sized arrays, such as gradients or moment matrices, over a DataFrame."""

import math
from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.execution import broadcast_model

Model = TypeVar("Model")

FAN_IN = 16
PARTIAL_SUMS_SCHEMA = "source long, total binary"


def _to_partial_sum_batch(source_id: int, total: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"source": [source_id], "total": [total.tobytes()]})


def _merge_partial_sums(partial_sums: pa.Table, size: int) -> np.ndarray:
    return sum(
        (np.frombuffer(part.as_buffer()) for part in partial_sums["total"]),
        np.zeros(size),
    )


def add_partial_sums(
    sums_df: DataFrame, num_sources: int, size: int, fan_in: int = FAN_IN
) -> np.ndarray:
    """Combine partial sums using tree aggregation.

    Each row has a zero-based `source` id and a `total` of `size` doubles serialized as bytes.
    Neither a task nor the driver receives more than `fan_in` arrays.
    """

    def merge_group(key: tuple, partial_sums: pa.Table) -> pa.Table:
        merged = _merge_partial_sums(partial_sums.sort_by("source"), size)
        return pa.Table.from_batches([_to_partial_sum_batch(key[0].as_py(), merged)])

    while num_sources > fan_in:
        sums_df = sums_df.groupBy(F.floor(F.col("source") / fan_in)).applyInArrow(
            merge_group, PARTIAL_SUMS_SCHEMA
        )
        num_sources = math.ceil(num_sources / fan_in)
    return _merge_partial_sums(sums_df.toArrow().sort_by("source"), size)


def sum_over_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch, Model], np.ndarray],
    shape: tuple[int, ...],
    model: Model = None,
    fan_in: int = FAN_IN,
) -> np.ndarray:
    """Sum `batch_fn(batch, model)` over all Arrow batches of the materialized `df`.

    The model is broadcast, so its size must not grow with the row count. Each task sums its own
    batches, then `add_partial_sums` combines the per-partition results.
    """
    model_broadcast = broadcast_model(df.sparkSession, model)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = (
            batch_fn(batch, model_broadcast.value)
            for batch in batches
            if batch.num_rows
        )
        yield _to_partial_sum_batch(
            TaskContext.get().partitionId(), sum(results, np.zeros(shape))
        )

    sums_df = df.mapInArrow(sum_partition, PARTIAL_SUMS_SCHEMA)
    num_partitions = df.rdd.getNumPartitions()
    try:
        return add_partial_sums(
            sums_df, num_partitions, math.prod(shape), fan_in
        ).reshape(shape)
    finally:
        model_broadcast.destroy()
