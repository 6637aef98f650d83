"""Helpers for file stream sources and idempotent micro-batch processing."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from fitloom.execution import create_small_dataframe
from fitloom.sources.files import exists
from fitloom.sources.sinks import write_table


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Read the Parquet files that land in a folder as a stream with the given schema."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(folder)


def start_batches(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    folder: str,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that runs `process_batch` on each micro-batch.

    The query triggers every `interval` if given; otherwise it processes all available data and
    stops. Spark replays a failed batch with the same ID, so `process_batch` must be idempotent.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{folder}/progress")
        .trigger(**trigger)
        .start()
    )


def append_batch(batch_df: DataFrame, table_dir: str, batch_id: int) -> None:
    """Append a micro-batch to a table. A replayed batch overwrites its own partition."""
    write_table(batch_df, f"{table_dir}/batch_no={batch_id}")


def read_batches(
    spark: SparkSession, table_dir: str, schema: StructType | str
) -> DataFrame:
    """Read all rows written by `append_batch`; the result is empty before the first batch."""
    if not exists(spark, table_dir):
        return create_small_dataframe(spark, [], schema)
    return spark.read.schema(schema).parquet(table_dir).drop("batch_no")
