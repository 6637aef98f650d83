"""Utilities for applying a model to a text column in size-bounded Arrow batches."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from fitloom.execution import broadcast_model
from fitloom.functions.columns import ColumnOrName, column

SLICE_BYTES = 4 << 20


def whole_text(text: ColumnOrName) -> Column:
    """Sanitize text for Python, replacing null with an empty string and bad UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column(text).cast("string")), F.lit(""))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as columns, replacing existing columns with the same names.

    Unpacking with a generator prevents a downstream filter on a field from recomputing the struct.
    """
    fields = F.inline(F.array(struct_col))
    field_names = {name.lower() for name in df.select(fields).columns}
    return df.select(
        *(column(name) for name in df.columns if name.lower() not in field_names),
        fields
    )


def slice_by_size(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield contiguous slices of total size up to `budget`. Oversized items get their own slice."""
    end_offsets = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(end_offsets):
        cutoff = np.searchsorted(
            end_offsets, end_offsets[start] - sizes[start] + budget, side="right"
        )
        stop = max(start + 1, int(cutoff))
        yield slice(start, stop)
        start = stop


def iter_text_slices(texts: pa.Array, budget: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of up to `budget` bytes to bound memory use, without splitting any text."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), budget)


def as_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of non-null texts and their boundary offsets."""
    binary_array = texts.cast(pa.large_binary())
    _, offsets_buffer, content = binary_array.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary_array.offset : binary_array.offset + len(binary_array) + 1
    ]
    return (
        np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def as_texts(content: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from bytes and offsets (the inverse of `as_bytes`)."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(content)
    )


def release_memory() -> None:
    """Release unused Arrow memory, since Python workers outlive their tasks and may sit idle."""
    pa.default_memory_pool().release_unused()


def make_batch_udf(
    spark: SparkSession, func: Callable[..., pa.Array | Sequence], return_type: str
) -> Callable[..., Column]:
    """Create a UDF from a function that maps an Arrow array of texts to one value per text.

    Additional columns are passed as extra arguments. `func` is broadcast with all objects it
    references.
    """
    broadcast_func = broadcast_model(spark, func)
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    @F.arrow_udf(return_type)
    def process_batch(*columns: pa.Array) -> pa.Array:
        chunks = [
            pa.array(
                broadcast_func.value(*(values[row_slice] for values in columns)),
                arrow_type,
            )
            for row_slice in iter_text_slices(columns[0])
        ]
        release_memory()
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return lambda text, *extra_cols: process_batch(whole_text(text), *extra_cols)


def make_text_udf(
    spark: SparkSession, func: Callable, return_type: str
) -> Callable[..., Column]:
    """Create a UDF from a function that processes one text at a time. See `make_batch_udf`."""

    def apply_per_row(*columns: pa.Array) -> list:
        return list(map(func, *(values.to_pylist() for values in columns)))

    return make_batch_udf(spark, apply_per_row, return_type)
