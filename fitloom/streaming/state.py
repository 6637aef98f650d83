"""State tables persisted across micro-batches, with update costs that scale with batch size.

After a failure, Spark retries a batch with the same batch number. Both tables are idempotent:
the retry reads the same input state and overwrites the output of the failed attempt.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from fitloom.execution import create_small_dataframe
from fitloom.functions.columns import long_array
from fitloom.sources.files import exists, list_entries, get_size_bytes
from fitloom.sources.sinks import is_written
from fitloom.streaming.batches import append_batch

IDS_PER_BUCKET = 1 << 16
BUCKETS = 1024
NO_SLOT = -1
MIN_BATCHES_PER_SNAPSHOT = 16


def _read_partitions(
    spark: SparkSession, schema: StructType, base: str, paths: Sequence[str]
) -> DataFrame:
    if not paths:
        return create_small_dataframe(spark, [], schema)
    return (
        spark.read.schema(schema)
        .option("basePath", base)
        .parquet(*paths)
        .select(schema.names)
    )


class JoinBuffer:
    """Buffer of unmatched join rows, limited to the buckets affected by `batch_df`.

    Rows are bucketed by ranges of their integer join key, and a batch reads and rewrites only
    the buckets containing its keys. Each bucket alternates between two slots (double buffering),
    so its previous state is still available if a batch is retried. Each batch writes a manifest
    of the active slots, so the next batch never reads a stale one.
    """

    def __init__(
        self, folder: str, batch_df: DataFrame, key: str, batch_no: int
    ) -> None:
        self._spark = batch_df.sparkSession
        self._folder = folder
        self._key, self._batch_no = key, batch_no
        self._bucket = F.pmod(
            F.floor(F.col(key) / IDS_PER_BUCKET), F.lit(BUCKETS)
        ).cast("int")
        affected_buckets = batch_df.agg(F.collect_set(self._bucket)).collect()[0][0]
        current_slots = self._current_slots(batch_df.schema[key])
        paths = [
            f"{folder}/bucket={b}/slot={current_slots[b]}"
            for b in affected_buckets
            if b in current_slots
        ]
        self.rows = _read_partitions(
            self._spark, batch_df.schema, folder, paths
        ).filter(F.col(key).isNotNull())
        self._rewritten = {
            bucket: 1 - current_slots.get(bucket, 1) for bucket in affected_buckets
        }
        self._slots = current_slots | self._rewritten

    def _current_slots(self, key: StructField) -> dict[int, int]:
        """Return the active slot of each bucket as of the previous batch."""
        manifest_path = f"{self._folder}/_slots/batch_no={self._batch_no - 1}"
        if is_written(self._spark, manifest_path):
            [row] = (
                self._spark.read.schema("slots array<long>")
                .parquet(manifest_path)
                .collect()
            )
            return {
                bucket: slot for bucket, slot in enumerate(row.slots) if slot != NO_SLOT
            }
        if not exists(self._spark, self._folder):
            return {}
        # Every slot has a null-key marker row that records its batch number, even if it has no data.
        marker_schema = StructType(
            [key, *StructType.fromDDL("batch_no long, bucket int, slot int")]
        )
        state_df = _read_partitions(
            self._spark, marker_schema, self._folder, [self._folder]
        )
        markers = state_df.filter(
            F.col(key.name).isNull() & (F.col("batch_no") < self._batch_no)
        )
        return dict(
            markers.groupBy("bucket")
            .agg(F.max_by("slot", "batch_no"))
            .dropna()
            .collect()
        )

    def replace(self, unmatched_df: DataFrame) -> None:
        """Write the records from `rows` and the batch that remain unmatched, dropping null keys."""
        slot_by_bucket = long_array(
            [self._slots.get(bucket, NO_SLOT) for bucket in range(BUCKETS)]
        )
        bucketed_df = unmatched_df.filter(F.col(self._key).isNotNull()).withColumns(
            {"bucket": self._bucket, "slot": slot_by_bucket[self._bucket].cast("int")}
        )
        markers = create_small_dataframe(
            self._spark, self._rewritten.items(), "bucket int, slot int"
        )
        state_df = bucketed_df.unionByName(
            markers.coalesce(1), allowMissingColumns=True
        )
        state_df = state_df.withColumn("batch_no", F.lit(self._batch_no).cast("long"))
        writer = state_df.hint("rebalance", "bucket").write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self._folder, mode="overwrite", partitionBy=["bucket", "slot"])
        manifest_df = self._spark.range(1, numPartitions=1).select(
            slot_by_bucket.alias("slots")
        )
        append_batch(manifest_df, f"{self._folder}/_slots", self._batch_no)


@dataclass(frozen=True)
class RunningSums:
    """Running sums grouped by `keys`, stored as a snapshot plus later per-batch increments.

    Increments are compacted into a new snapshot only once they are as large as the current one,
    which keeps the compaction cost proportional to the input volume. Data older than the latest
    snapshot is never read again and can be deleted.
    """

    spark: SparkSession
    folder: str
    schema: str
    keys: Sequence[str]

    def _batches(self, kind: str) -> dict[int, str]:
        names = [
            entry.name for entry in list_entries(self.spark, f"{self.folder}/{kind}")
        ]
        return {
            int(name.partition("=")[2]): f"{self.folder}/{kind}/{name}"
            for name in names
        }

    def _bytes(self, paths: Sequence[str]) -> int:
        return sum(get_size_bytes(self.spark, path) for path in paths)

    def _parts(self) -> tuple[list[str], list[str]]:
        """Return the paths of the latest committed snapshot, if any, and of later increments."""
        newest_first = sorted(self._batches("snapshots").items(), reverse=True)
        committed = (
            (batch_no, [path])
            for batch_no, path in newest_first
            if is_written(self.spark, path)
        )
        snapshot_batch_no, snapshot_paths = next(committed, (-1, []))
        increment_paths = [
            path
            for batch_no, path in self._batches("increments").items()
            if batch_no > snapshot_batch_no
        ]
        return snapshot_paths, [
            path for path in increment_paths if is_written(self.spark, path)
        ]

    def read(self) -> DataFrame:
        """Return the current sums."""
        snapshot_paths, increment_paths = self._parts()
        if not snapshot_paths + increment_paths:
            return create_small_dataframe(self.spark, [], self.schema)
        df = self.spark.read.schema(self.schema).parquet(
            *snapshot_paths, *increment_paths
        )
        sums = [F.sum(name).alias(name) for name in df.columns if name not in self.keys]
        return df.groupBy(*self.keys).agg(*sums)

    def add(self, increments: DataFrame, batch_no: int) -> None:
        """Append the increments of one batch and compact them into a snapshot if needed."""
        append_batch(increments, f"{self.folder}/increments", batch_no)
        snapshot_paths, increment_paths = self._parts()
        has_enough_batches = len(increment_paths) >= MIN_BATCHES_PER_SNAPSHOT
        if has_enough_batches and self._bytes(increment_paths) >= self._bytes(
            snapshot_paths
        ):
            append_batch(self.read(), f"{self.folder}/snapshots", batch_no)
