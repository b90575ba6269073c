"""Serialize and parse pages as WARC 1.1 response and revisit records."""

import base64
import string
import uuid
from urllib.parse import quote

# Schema of the records returned by `parse`.
RECORD_SCHEMA = (
    "record_id string, page_id long, url string, record_type string, refers_to long, "
    "payload_digest string, payload binary"
)
PLACEHOLDER_URL = "about:blank"

# Standard WARC profile for a revisit whose payload is identical to the referenced record's.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}"
)
_WARC_VERSION = "WARC/1.1"
_DOUBLE_CRLF = b"\r\n\r\n"


def record_id(page_id: int) -> str:
    """Return a deterministic record id for a page, so any task can write or reference it."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}').urn}>"


def serialize_record(
    page_id: int,
    url: str | None,
    payload: bytes,
    sha1: bytes,
    refers_to: int | None,
    date: str,
) -> bytes:
    """Serialize a response record, or a revisit record with no payload if `refers_to` is set."""
    is_revisit = refers_to is not None
    block = (
        _HTTP_HEADER_TEMPLATE.format(len(payload)).encode()
        + _DOUBLE_CRLF
        + (b"" if is_revisit else payload)
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or PLACEHOLDER_URL, safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(sha1).decode()}",
        "Page-ID": page_id,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = record_id(refers_to)
        fields["Refers-To-Page-ID"] = refers_to
    header = "\r\n".join(
        [_WARC_VERSION, *(f"{name}: {value}" for name, value in fields.items())]
    )
    return header.encode() + _DOUBLE_CRLF + block + _DOUBLE_CRLF


def parse(content: bytes, offset: int) -> tuple[tuple, int]:
    """Parse the record at `offset` and return it with the offset of the next record."""
    block_start = content.index(_DOUBLE_CRLF, offset) + len(_DOUBLE_CRLF)
    version, *lines = (
        content[offset : block_start - len(_DOUBLE_CRLF)].decode().split("\r\n")
    )
    if version != _WARC_VERSION:
        raise ValueError(f"no WARC record starts at offset {offset}")
    fields = dict(line.split(": ", 1) for line in lines)
    block_end = block_start + int(fields["Content-Length"])
    is_revisit = fields["WARC-Type"] == "revisit"
    record = (
        fields["WARC-Record-ID"],
        int(fields["Page-ID"]),
        fields["WARC-Target-URI"],
        fields["WARC-Type"],
        int(fields["Refers-To-Page-ID"]) if is_revisit else None,
        base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex(),
        (
            None
            if is_revisit
            else content[
                content.index(_DOUBLE_CRLF, block_start) + len(_DOUBLE_CRLF) : block_end
            ]
        ),
    )
    return record, block_end + len(_DOUBLE_CRLF)
