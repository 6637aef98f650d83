"""Serialize and parse WARC 1.1 (ISO 28500) records: responses and identical-payload revisits."""

import base64
import hashlib
import string
import uuid
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

VERSION = b"WARC/1.1\r\n"
TERMINATOR = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html;charset=utf-8\r\nContent-Length: {}\r\n\r\n"
# Extension header field that stores the key of the record's source row.
PAGE_ID = "WARC-Page-ID"
NO_URL = "about:blank"


def digest(content: bytes) -> str:
    """Return the SHA-1 digest in the `sha1:<base32>` format used by WARC headers."""
    sha1 = hashlib.sha1(content, usedforsecurity=False)
    return f"sha1:{base64.b32encode(sha1.digest()).decode()}"


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _sanitize_uri(url: str | None) -> str:
    """Percent-encode URL characters that could terminate or corrupt a header line."""
    return quote(url, safe=string.punctuation) if url else NO_URL


def _serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    fields = {
        **fields,
        "WARC-Block-Digest": digest(block),
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        f"{name}: {value}" for name, value in fields.items() if value is not None
    )
    return b"".join([VERSION, header.encode(), TERMINATOR, block, TERMINATOR])


def build_warcinfo_record(name: str, date: str) -> bytes:
    """Build the warcinfo record written at the start of the file `name`."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(name, date),
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        fields, b"software: fitloom\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(page: Mapping, date: str) -> bytes:
    """Build a response from `page_id`, `url` and `payload`, or a revisit if `original` is set.

    `repeat` is a 1-based index over pages with the same id and payload that keeps record ids unique.
    """
    payload = page["payload"]
    original = page["original"]
    payload_digest = digest(payload)
    http_header = HTTP_HEAD.format(len(payload)).encode()
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(
            page["page_id"], payload_digest, page["repeat"], date
        ),
        "WARC-Date": date,
        "WARC-Target-URI": _sanitize_uri(page["url"]),
        PAGE_ID: page["page_id"],
        "WARC-Payload-Digest": payload_digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if not original:
        return _serialize_record(fields, http_header + payload)
    fields |= {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original["page_id"], payload_digest, 1, date),
        "WARC-Refers-To-Target-URI": _sanitize_uri(original["url"]),
        "WARC-Refers-To-Date": date,
    }
    return _serialize_record(fields, http_header)


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield `(fields, block)` for each record in a decompressed stream, lowercasing field names."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"Expected a WARC record, but found {version[:40]!r}.")
        fields = {}
        while line := stream.readline().strip():
            name, _, value = line.decode().partition(":")
            fields[name.lower()] = value.strip()
        block = stream.read(int(fields["content-length"]))
        expected_digest = fields.get("warc-block-digest", "")
        if stream.read(len(TERMINATOR)) != TERMINATOR or (
            expected_digest.startswith("sha1:") and expected_digest != digest(block)
        ):
            raise ValueError(f"The record {fields.get('warc-record-id')} is damaged.")
        yield fields, block
