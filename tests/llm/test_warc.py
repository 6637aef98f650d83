"""Tests for WARC round trips, deterministic output and commit safety, using synthetic pages."""

import gzip
import hashlib
import json
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from fitloom.execution import create_small_dataframe
from fitloom.llm import warc, warc_records
from tests.llm.support import prose

PAGE_SCHEMA = "page_id long, url string, html string"


def read_folder_contents(folder: Path) -> dict[str, bytes]:
    return {path.name: path.read_bytes() for path in sorted(folder.iterdir())}


def test_edge_case_pages_round_trip_and_duplicates_refer_to_max_id(spark, tmp_path):
    duplicate_html = "<p>é🎬</p>"
    warc_like_html = "a\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    rows = [
        (1, "u1", duplicate_html),
        (9, "u9", duplicate_html),
        (9, "u9", duplicate_html),
        (None, "u0", duplicate_html),
    ]
    rows += [
        (2, None, warc_like_html),
        (3, "a b\r\nc", None),
        (4, "u4", ""),
        (-5, "u5", prose(0, 300_000)),
    ]
    pages = create_small_dataframe(spark, rows, PAGE_SCHEMA).selectExpr(
        "*", "1 AS payload", "2 AS shard"
    )
    output_dir = str(tmp_path / "with space")
    warc.write_warc(pages, output_dir, min_revisit_bytes=1)

    records = warc.read_warc(spark, output_dir).collect()
    records_by_id = {record.record_id: record for record in records}
    assert len(records_by_id) == len(rows)
    sources = [
        records_by_id[record.refers_to or record.record_id] for record in records
    ]
    restored = [
        (record.page_id, source.payload.decode())
        for record, source in zip(records, sources)
    ]
    assert Counter(restored) == Counter(
        (page_id, html or "") for page_id, _, html in rows
    )
    revisits = {
        record.page_id: records_by_id[record.refers_to].page_id
        for record in records
        if record.refers_to
    }
    assert revisits == {None: 9, 1: 9, 9: 9}
    assert {"about:blank", "a%20b%0D%0Ac"} <= {record.url for record in records}
    assert "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ" in {
        record.payload_digest for record in records
    }


def test_files_roll_over_in_order_regardless_of_input_order_and_partitioning(
    spark, tmp_path
):
    rows = [
        (page_id, f"http://a.example/{page_id}", prose(page_id * (page_id % 3), 300))
        for page_id in range(300)
    ]
    for name, input_rows in (("first", rows), ("second", rows[::-1])):
        pages = create_small_dataframe(spark, input_rows, PAGE_SCHEMA).repartition(
            len(name)
        )
        warc.write_warc(
            pages, str(tmp_path / name), max_file_bytes=20_000, shard_bytes=200_000
        )
    files = read_folder_contents(tmp_path / "first")
    assert files == read_folder_contents(tmp_path / "second")

    manifest = list(map(json.loads, files.pop(warc.MANIFEST).splitlines()))
    page_ids = []
    assert [entry["name"] for entry in manifest] == list(files)
    assert 1 < len({name.split("-")[1] for name in files}) < len(files) / 2
    for entry, content in zip(manifest, files.values()):
        assert entry["bytes"] == len(content) <= 20_000
        assert entry["sha256"] == hashlib.sha256(content).hexdigest()
        with gzip.open(tmp_path / "first" / entry["name"]) as stream:
            warcinfo, *page_headers = (
                fields for fields, _ in warc_records.parse_records(stream)
            )
        assert (
            warcinfo["warc-type"] == "warcinfo"
            and len(page_headers) == entry["records"]
        )
        page_ids += [int(fields["warc-page-id"]) for fields in page_headers]
    assert page_ids == list(range(300))


def test_reads_only_committed_files_and_detects_corruption(spark, tmp_path):
    pages = create_small_dataframe(spark, [(1, "u", "original")], PAGE_SCHEMA)
    path = tmp_path / warc.write_warc(pages, str(tmp_path)).first().name
    (tmp_path / "part-00009-00000-stray.warc.gz").write_bytes(path.read_bytes())
    assert warc.read_warc(spark, str(tmp_path)).count() == 1
    with pytest.raises(FileExistsError):
        warc.write_warc(pages, str(tmp_path))
    # The payload is corrupted on purpose.
    corrupted = gzip.decompress(path.read_bytes()).replace(b"original", b"tampered")
    path.write_bytes(gzip.compress(corrupted))
    with pytest.raises(PythonException, match="damaged"):
        warc.read_warc(spark, str(tmp_path)).collect()


def test_write_shard_retry_is_idempotent(tmp_path):
    def attempt_write(output_dir: Path, fail_at: int | None) -> None:
        def generate_pages():
            for page_id in range(20):
                if page_id == fail_at:
                    raise OSError("made-up failure")
                yield {
                    "page_id": page_id,
                    "url": "u",
                    "payload": b"x",
                    "original": None,
                    "repeat": 1,
                }

        output_dir.mkdir(exist_ok=True)
        list(
            warc.write_shard(output_dir.as_uri(), 0, generate_pages(), 2000, warc.EPOCH)
        )

    with pytest.raises(OSError, match="made-up"):
        attempt_write(tmp_path / "retried", fail_at=11)
    partial_output = read_folder_contents(tmp_path / "retried")
    attempt_write(tmp_path / "retried", None)
    attempt_write(tmp_path / "clean", None)
    assert partial_output and read_folder_contents(
        tmp_path / "retried"
    ) == read_folder_contents(tmp_path / "clean")


def test_empty_input_writes_empty_archive(spark, tmp_path):
    assert (
        warc.write_warc(
            create_small_dataframe(spark, [], PAGE_SCHEMA), str(tmp_path)
        ).collect()
        == []
    )
    assert warc.read_warc(spark, str(tmp_path)).collect() == []
