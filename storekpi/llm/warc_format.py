"""Serialize and parse WARC 1.1 (ISO 28500) records, each written as a separate gzip member."""

import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

# Characters allowed in a URI besides letters, digits and "-._~".
_URI_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"

_GZIP_WBITS = 16 + zlib.MAX_WBITS

# Some servers end their header lines with a bare line feed.
_BLANK_LINE = re.compile(rb"\n\r?\n")


class Record(NamedTuple):
    """A WARC record: header fields keyed by lowercase name, and the content block."""

    fields: dict[str, str]
    block: bytes

    @property
    def http_header(self) -> bytes:
        """The block's HTTP header including the terminating blank line, or empty if absent."""
        if not self.fields.get("content-type", "").startswith("application/http"):
            return b""
        if separator := _BLANK_LINE.search(self.block):
            return self.block[: separator.end()]
        return self.block and self.block.rstrip(b"\r\n") + b"\r\n\r\n"

    @property
    def payload(self) -> bytes:
        """The content block with any HTTP header removed."""
        return self.block[len(self.http_header) :]


def escape_uri(uri: str) -> str:
    """Percent-encode invalid URI characters so that a URL cannot corrupt a header."""
    return quote(uri, safe=_URI_SAFE_CHARS)


def http_header(payload_bytes: int) -> bytes:
    """Build an HTTP 200 response header for a UTF-8 HTML payload of the given size."""
    lines = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    return f"{lines}Content-Length: {payload_bytes}\r\n\r\n".encode()


def format_record(fields: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialize and gzip a record with the non-null `fields` plus the block's digest and length."""
    header = "".join(
        [f"{name}: {value}\r\n" for name, value in fields.items() if value is not None]
    )
    digest = hashlib.sha256(block).hexdigest()
    header += f"WARC-Block-Digest: sha256:{digest}\r\nContent-Length: {len(block)}\r\n"
    record = b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block)
    return zlib.compress(record, level, _GZIP_WBITS)


def parse_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records from an uncompressed stream, raising on a malformed or truncated record."""
    for line in stream:
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(
                f"Expected the start of a WARC record, found {line[:40]!r}"
            )
        fields, name = {}, ""
        while line := stream.readline().decode(errors="replace").rstrip():
            if line[0] in " \t":
                fields[name] += " " + line.lstrip()
            else:
                name, _, value = line.partition(":")
                fields[name := name.lower()] = value.lstrip()
        length = int(fields.get("content-length", -1))
        if length < 0 or len(block := stream.read(length)) < length:
            raise ValueError(f"WARC record {fields.get('warc-record-id')} is cut short")
        yield Record(fields, block)
