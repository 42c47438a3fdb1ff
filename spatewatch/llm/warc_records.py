"""Serialize and parse WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO
from urllib.parse import quote

RESPONSE = "response"
REVISIT = "revisit"
INFO = "warcinfo"

# Placeholder for pages without a URL, since WARC-Target-URI is mandatory.
NO_URL = "about:invalid"

_VERSION_LINE = b"WARC/1.1\r\n"
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_WINDOW_BITS = 31


@dataclass(frozen=True)
class CaptureKey:
    """Unique key of a record. ``repeat`` counts earlier records with the same page ID, URL and digest."""

    page_id: int | None
    url: str | None
    payload_digest: str
    repeat: int = 0

    @property
    def record_id(self) -> str:
        return _record_id(
            ascii((self.page_id, self.url, self.payload_digest, self.repeat))
        )

    @property
    def target(self) -> str:
        """The URL with spaces, control characters and non-ASCII characters percent-encoded."""
        return NO_URL if self.url is None else quote(self.url, safe=string.punctuation)


def build_info_record(file_name: str, date: str) -> bytes:
    fields = {
        "WARC-Type": INFO,
        "WARC-Record-ID": _record_id(f"{date} {file_name}"),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        fields, b"software: spatewatch\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(
    capture: CaptureKey,
    date: str,
    payload_bytes: int,
    payload: bytes,
    original: CaptureKey | None,
) -> bytes:
    """Build a response record with its payload, or a revisit with only HTTP headers if ``original`` is given."""
    fields = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": capture.record_id,
        "WARC-Date": date,
        "WARC-Target-URI": capture.target,
        "WARC-Page-ID": capture.page_id,
        "WARC-Payload-Digest": f"sha256:{capture.payload_digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": original.record_id,
            "WARC-Refers-To-Target-URI": original.target,
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": original.page_id,
            "WARC-Truncated": "length",
        }
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {payload_bytes}\r\n\r\n"
    return _serialize_record(fields, http_headers.encode() + payload)


def compress_record(record: bytes, level: int) -> bytes:
    """Compress a record as a gzip member, omitting the timestamp so the output is deterministic."""
    return zlib.compress(record, level, _GZIP_WINDOW_BITS)


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's fields (lowercase names) and block. Raise ``ValueError`` if it is truncated or corrupt."""
    while version := stream.readline():
        if version != _VERSION_LINE:
            raise ValueError("A record does not begin with WARC/1.1")
        fields = _parse_header_fields(
            iter(lambda: stream.readline().rstrip(b"\r\n"), b"")
        )
        block = stream.read(int(fields.get("content-length", 0)))
        if stream.read(len(_BLANK_LINE)) != _BLANK_LINE or fields.get(
            "warc-block-digest"
        ) != _digest(block):
            raise ValueError(f"The record {fields.get('warc-record-id')} is damaged")
        yield fields, block


def record_to_row(fields: Mapping[str, str], block: bytes) -> dict:
    """Convert a response or revisit to a row. For a response, measure the payload and verify its digest."""
    http_headers, _, payload = block.partition(_BLANK_LINE)
    is_response = fields["warc-type"] == RESPONSE
    if is_response and _digest(payload) != fields["warc-payload-digest"]:
        raise ValueError(
            f"The payload of {fields['warc-record-id']} does not match its digest"
        )

    def get_int_field(name: str) -> int | None:
        return int(fields[name]) if name in fields else None

    return {
        "page_id": get_int_field("warc-page-id"),
        "url": (
            None if fields["warc-target-uri"] == NO_URL else fields["warc-target-uri"]
        ),
        "record_id": fields["warc-record-id"],
        "record_type": fields["warc-type"],
        "payload_bytes": (
            len(payload)
            if is_response
            else int(
                _parse_header_fields(http_headers.splitlines()[1:])["content-length"]
            )
        ),
        "payload_digest": fields["warc-payload-digest"].removeprefix("sha256:"),
        "payload": payload if is_response else None,
        "refers_to": get_int_field("warc-refers-to-page-id"),
        "refers_to_record": fields.get("warc-refers-to"),
    }


def _serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    all_fields = {
        **fields,
        "WARC-Block-Digest": _digest(block),
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        f"{name}: {value}" for name, value in all_fields.items() if value is not None
    )
    return b"".join([_VERSION_LINE, header.encode(), _BLANK_LINE, block, _BLANK_LINE])


def _parse_header_fields(lines: Iterator[bytes] | list[bytes]) -> dict[str, str]:
    split_lines = (line.decode().partition(":") for line in lines)
    return {name.lower(): value.strip() for name, _, value in split_lines}


def _digest(data: bytes) -> str:
    return f"sha256:{hashlib.sha256(data).hexdigest()}"


def _record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"
