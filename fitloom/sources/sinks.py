"""Idempotent writers: a rerun overwrites previous results instead of appending to them."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fitloom.execution import (
    collect_at_most,
    materialize,
    make_scratch_path,
    create_small_dataframe,
)
from fitloom.functions.columns import column
from fitloom.sources.files import (
    create_marker,
    exists,
    list_entries,
    create_session_folder,
)

MAX_TOUCHED_PARTITIONS = 100_000


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if given, otherwise a new path in the shared scratch folder."""
    return output_dir.rstrip("/") if output_dir else make_scratch_path(spark, "output")


def _safe_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer, raising if `path` contains anything but Spark output."""
    for entry in list_entries(df.sparkSession, path):
        allowed_prefixes = (
            ("part-", ".part-", "_", "._") if entry.is_file else ("_temporary",)
        )
        if not entry.name.startswith(allowed_prefixes):
            raise FileExistsError(
                f"Will not replace {path}: {entry.name} is not a job's output."
            )
    return df.write.mode("overwrite")


def is_written(spark: SparkSession, path: str) -> bool:
    """Return whether `path` has the `_SUCCESS` marker of a completed write."""
    return exists(spark, f"{path}/_SUCCESS")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as Parquet and return a DataFrame that reads it back."""
    _safe_overwrite_writer(df, path).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage_table(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize `df` as a Parquet table in the shared scratch folder, deleted on process exit.

    Unlike a checkpoint, the table is compressed and columnar, which suits text-heavy data.
    """
    path = create_session_folder(df.sparkSession, purpose)
    df.write.parquet(path, mode="append", compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_predictions(
    df: DataFrame, path: str, header: Mapping[str, str], order_by: str | None = None
) -> None:
    """Write predictions as CSV, with `header` mapping output column names to source columns.

    With `order_by`, rows are globally sorted when the part files are read in name order.
    """
    ordered_df = df.orderBy(order_by) if order_by else df
    output_df = ordered_df.select(
        [column(name).alias(alias) for alias, name in header.items()]
    )
    _safe_overwrite_writer(output_df, path).csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_upserted(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a table maintained by `upsert`, or return an empty DataFrame before the first write."""
    if not exists(spark, f"{path}/rows"):
        return create_small_dataframe(spark, [], schema)
    declared_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.read.schema(declared_schema)
        .parquet(f"{path}/rows")
        .select(declared_schema.names)
    )


def upsert(changes: DataFrame, path: str, keys: Sequence[str], partition: str) -> None:
    """Upsert rows into a Parquet table, replacing existing rows with matching keys.

    Only partitions present in `changes` are read and rewritten, so a key must always map to the
    same non-null `partition` value. The new data is fully staged before those partitions are
    overwritten. If the overwrite is interrupted, the next call completes it, so retrying after
    any failure is safe. Concurrent writers are not supported.
    """
    spark = changes.sparkSession
    schema = changes.schema
    staging_dir = f"{path}/staging"

    def publish() -> None:
        staged_df = spark.read.schema(schema).parquet(staging_dir)
        writer = staged_df.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(f"{path}/rows", mode="overwrite", partitionBy=partition)
        create_marker(spark, f"{staging_dir}/_PUBLISHED")

    if is_written(spark, staging_dir) and not exists(
        spark, f"{staging_dir}/_PUBLISHED"
    ):
        publish()
    changes = materialize(changes)
    affected_partitions = collect_at_most(
        changes.select(partition).distinct(),
        MAX_TOUCHED_PARTITIONS,
        "partitions in one upsert",
    )
    if not affected_partitions:
        return
    existing_df = read_upserted(spark, path, schema)
    unchanged_df = existing_df.filter(
        F.col(partition).isin([row[0] for row in affected_partitions])
    ).join(changes.select(*keys), list(keys), "left_anti")
    write_table(
        changes.unionByName(unchanged_df).hint("rebalance", partition), staging_dir
    )
    publish()
