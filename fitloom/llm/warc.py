"""Write pages to byte-for-byte reproducible WARC archives and read them back.

Pages are range-partitioned into shards and sorted by id. One task writes each shard, rolling over
to a new file at a compressed size limit. Files are renamed into place only when complete, and the
archive is committed by writing a manifest of all files. Task retries are idempotent: they write
the same bytes under the same names.

Tasks access the directory through Arrow file systems: a shared mount, HDFS or an object store.
"""

import gzip
import hashlib
import json
import uuid
from collections.abc import Iterable, Iterator
from itertools import count, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fitloom.execution import (
    collect_at_most,
    materialize,
    broadcast_model,
    create_small_dataframe,
)
from fitloom.functions.columns import column, seeded_hash
from fitloom.llm.texts import SLICE_BYTES, iter_text_slices, whole_text
from fitloom.llm.warc_records import (
    TERMINATOR,
    PAGE_ID,
    digest,
    build_warcinfo_record,
    build_page_record,
    parse_records,
)
from fitloom.operators.joins import salted_join
from fitloom.sources.files import qualify_path

MANIFEST = "manifest.jsonl"
EPOCH = "1970-01-01T00:00:00Z"
MAX_FILE_BYTES = 1_000_000_000
COMPRESSION_LEVEL = 6
# Default target shard count, subject to these limits on uncompressed shard size.
SHARDS, MIN_SHARD_BYTES, MAX_SHARD_BYTES = 64, 1 << 20, 8 << 30
HEADER_BYTES = 500
SAMPLES_PER_SHARD = 32
MAX_FILES = 200_000

MANIFEST_SCHEMA = "name string, records long, bytes long, sha256 string, first_page_id long, last_page_id long"
RECORDS_SCHEMA = (
    "file string, record_type string, record_id string, refers_to string, page_id long, "
    "url string, date string, payload_digest string, payload binary"
)


def _write_atomically(
    directory: str, stem: str, suffix: str, chunks: Iterable[bytes], stamp: bool
) -> dict:
    """Write a temporary file and rename it, adding its checksum to the name if `stamp` is set.

    The checksum ensures that a file of the same name from another task attempt is identical.
    """
    file_system, root = FileSystem.from_uri(directory)
    temp_path = f"{root}/.{stem}.{uuid.uuid4().hex}.tmp"
    checksum = hashlib.sha256()
    stream = file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    )
    try:
        with stream:
            for chunk in chunks:
                stream.write(chunk)
                checksum.update(chunk)
            size = stream.tell()
    except BaseException:
        file_system.delete_file(temp_path)
        raise
    name = f"{stem}-{checksum.hexdigest()[:16]}{suffix}" if stamp else f"{stem}{suffix}"
    file_system.move(temp_path, f"{root}/{name}")
    return {"name": name, "bytes": size, "sha256": checksum.hexdigest()}


def _compress_record(record: bytes) -> bytes:
    """Compress a record as a separate gzip member, so that readers can seek to it."""
    return gzip.compress(record, COMPRESSION_LEVEL, mtime=0)


def write_shard(
    directory: str, shard: int, pages: Iterator[dict], max_file_bytes: int, date: str
) -> Iterator[dict]:
    """Write the files of one shard and yield a manifest entry for each."""
    members = (
        (page["page_id"], _compress_record(build_page_record(page, date)))
        for page in pages
    )
    pending = next(members, None)

    def iter_file_chunks(stem: str, entry: dict) -> Iterator[bytes]:
        nonlocal pending
        yield (warcinfo := _compress_record(build_warcinfo_record(stem, date)))
        size = len(warcinfo)
        while pending and (
            not entry["records"] or size + len(pending[1]) <= max_file_bytes
        ):
            entry["last_page_id"], member = pending
            entry["records"] += 1
            size += len(member)
            yield member
            pending = next(members, None)

    for file_index in count():
        if not pending:
            return
        stem, entry = f"part-{shard:05}-{file_index:05}", {
            "records": 0,
            "first_page_id": pending[0],
        }
        yield _write_atomically(
            directory, stem, ".warc.gz", iter_file_chunks(stem, entry), stamp=True
        ) | entry


def _compute_shard_bounds(sizes_df: DataFrame, shard_bytes: int | None) -> np.ndarray:
    """Compute deterministic page id boundaries for shards of roughly equal size.

    Pages are sampled by a hash of their id, weighted by size, so bounds depend only on the rows.
    """
    size = F.col("bytes") + HEADER_BYTES
    if shard_bytes is None:
        total_bytes = sizes_df.agg(F.sum(size)).first()[0] or 0
        shard_bytes = min(max(total_bytes // SHARDS, MIN_SHARD_BYTES), MAX_SHARD_BYTES)
    stride = max(1, shard_bytes // SAMPLES_PER_SHARD)
    sample_count = F.floor(
        (size + F.pmod(seeded_hash("page_id", 0), F.lit(stride))) / stride
    )
    sampled_df = (
        sizes_df.select("page_id", sample_count.alias("draws"))
        .where(F.col("draws") > 0)
        .dropna()
    )
    rows = sorted(
        collect_at_most(
            sampled_df, MAX_FILES * SAMPLES_PER_SHARD, "draws for shard bounds"
        )
    )
    ids = (
        np.repeat([row.page_id for row in rows], [row.draws for row in rows])
        if rows
        else []
    )
    return np.unique(ids[SAMPLES_PER_SHARD::SAMPLES_PER_SHARD]).astype(np.int64)


def _find_duplicate_payloads(sizes_df: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return the `page_id`, `digest` and `original` page for pages that share a payload."""
    eligible_df = sizes_df.where(F.col("bytes") >= min_revisit_bytes)
    originals_df = materialize(
        eligible_df.groupBy("digest")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
        .where(F.col("copies") > 1)
        .drop("copies")
    )
    joined_df = salted_join(
        eligible_df.select("page_id", "digest"), originals_df, ["digest"], "left"
    )
    return joined_df.where(F.col("original").isNotNull())


def _partition_and_sort_records(
    pages: DataFrame, duplicates_df: DataFrame, shard: Column, num_shards: int
) -> DataFrame:
    """Partition pages by shard, sort them by id, and set `original` on revisit records.

    Duplicate metadata is unioned and sorted with the pages to avoid shuffling payloads twice.
    """
    page_window = Window.partitionBy("shard", "page_id", "digest")
    metadata_first_window = page_window.orderBy("is_page", F.desc("url"))
    running_window = metadata_first_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_original = F.col("page_id").eqNullSafe(F.col("original.page_id")) & (
        F.col("repeat") == 1
    )
    return (
        pages.unionByName(duplicates_df, allowMissingColumns=True)
        .withColumns({"shard": shard, "is_page": F.col("payload").isNotNull()})
        .repartitionById(num_shards, "shard")
        .withColumns(
            {
                "original": F.first("original").over(running_window),
                "repeat": F.count_if("is_page").over(running_window),
            }
        )
        .where("is_page")
        .withColumn("original", F.when(~is_original, F.col("original")))
        .sortWithinPartitions("shard", "page_id", "digest", "is_page", F.desc("url"))
        .drop("digest", "is_page")
    )


def write_warc(
    pages: DataFrame,
    path: str,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
    date: str = EPOCH,
    max_file_bytes: int = MAX_FILE_BYTES,
    shard_bytes: int | None = None,
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Write one WARC record per page, ordered by the integer `key`, and return the manifest.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest key is
    written as a response and the rest as revisits. Headers, record ids and digests depend only on
    the rows and `date`. No file exceeds `max_file_bytes` unless a single record does.

    Null HTML becomes an empty payload, a missing URL becomes `about:blank`, and null keys sort
    first. Duplicate rows each get a record, and all but the first are revisits. No other columns
    are read. Empty input produces an empty manifest. Raises `FileExistsError` if `path` already
    contains a manifest.
    """
    spark = pages.sparkSession
    directory = qualify_path(spark, path)
    file_system, root = FileSystem.from_uri(directory)
    if file_system.get_file_info(f"{root}/{MANIFEST}").type != FileType.NotFound:
        raise FileExistsError(f"{path} holds an archive already.")
    file_system.create_dir(root)

    payloads_df = pages.select(
        column(key).cast("long").alias("page_id"),
        whole_text(url).alias("url"),
        F.coalesce(column(html).cast("binary"), F.lit(b"")).alias("payload"),
    ).withColumn("digest", F.unhex(F.sha2("payload", 256)))
    sizes_df = materialize(
        payloads_df.withColumn("bytes", F.length("payload").cast("long")).drop(
            "payload"
        )
    )
    bounds = _compute_shard_bounds(sizes_df, shard_bytes)
    bounds_broadcast = broadcast_model(spark, bounds)
    schema = to_arrow_schema(StructType.fromDDL(MANIFEST_SCHEMA))

    @F.arrow_udf("int")
    def assign_shard(ids: pa.Array) -> pa.Array:
        filled_ids = ids.fill_null(np.iinfo(np.int64).min).to_numpy()
        return pa.array(
            np.searchsorted(bounds_broadcast.value, filled_ids, side="right"),
            pa.int32(),
        )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_text_slices(batch["payload"])
        )
        sorted_pages = (page for chunk in chunks for page in chunk.to_pylist())
        for shard, shard_pages in groupby(sorted_pages, itemgetter("shard")):
            entries = list(
                write_shard(directory, shard, shard_pages, max_file_bytes, date)
            )
            yield pa.RecordBatch.from_pylist(entries, schema)

    duplicates_df = _find_duplicate_payloads(sizes_df, min_revisit_bytes)
    records_df = _partition_and_sort_records(
        payloads_df, duplicates_df, assign_shard("page_id"), len(bounds) + 1
    )
    manifest_df = materialize(records_df.mapInArrow(write_partition, MANIFEST_SCHEMA))
    entries = sorted(collect_at_most(manifest_df, MAX_FILES, "files in an archive"))
    lines = (f"{json.dumps(entry.asDict())}\n".encode() for entry in entries)
    _write_atomically(directory, MANIFEST, "", lines, stamp=False)
    return create_small_dataframe(spark, entries, MANIFEST_SCHEMA)


def _read_file(directory: str, name: str, expected_records: int) -> Iterator[dict]:
    file_system, root = FileSystem.from_uri(directory)
    stream = file_system.open_input_stream(
        f"{root}/{name}", compression=None, buffer_size=1 << 20
    )
    with stream, gzip.open(stream) as decompressed:
        for fields, block in parse_records(decompressed):
            record_type, expected_digest = fields["warc-type"], fields.get(
                "warc-payload-digest"
            )
            if record_type == "warcinfo":
                continue
            payload = (
                block.partition(TERMINATOR)[2] if record_type == "response" else None
            )
            if payload is not None and digest(payload) != expected_digest:
                raise ValueError(
                    f"The payload of {fields['warc-record-id']} is damaged."
                )
            expected_records -= 1
            page_id = fields.get(PAGE_ID.lower())
            yield {
                "file": name,
                "record_type": record_type,
                "record_id": fields["warc-record-id"],
                "refers_to": fields.get("warc-refers-to"),
                "page_id": None if page_id is None else int(page_id),
                "url": fields["warc-target-uri"],
                "date": fields["warc-date"],
                "payload_digest": expected_digest,
                "payload": payload,
            }
    if expected_records:
        raise ValueError(
            f"{name} does not hold the number of records that the manifest states."
        )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read response and revisit records from only the files listed in an archive's manifest.

    Files are streamed, and their digests and record counts are verified. A revisit has a null
    `payload`; its `refers_to` is the `record_id` of the response that stores the payload.
    """
    directory = qualify_path(spark, path)
    schema = to_arrow_schema(StructType.fromDDL(RECORDS_SCHEMA))
    manifest_df = (
        spark.read.schema(MANIFEST_SCHEMA)
        .json(f"{path}/{MANIFEST}")
        .select("name", "records")
    )
    record_counts = dict(collect_at_most(manifest_df, MAX_FILES, "files in an archive"))
    counts_broadcast = broadcast_model(spark, record_counts)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, size = [], 0
        for name in (name for batch in batches for name in batch["name"].to_pylist()):
            for record in _read_file(directory, name, counts_broadcast.value[name]):
                records.append(record)
                size += HEADER_BYTES + len(record["payload"] or b"")
                if size >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(records, schema)
                    records, size = [], 0
        yield pa.RecordBatch.from_pylist(records, schema)

    # Only the names are needed, but a file scan gives the planner a size estimate for the records.
    files_df = spark.read.format("binaryFile").load(
        [f"{path}/{name}" for name in record_counts]
    )
    return files_df.select(F.substring_index("path", "/", -1).alias("name")).mapInArrow(
        read_partition, RECORDS_SCHEMA
    )
