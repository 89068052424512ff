"""Serialise and parse WARC 1.1 records (ISO 28500), each stored as one gzip member."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

MAX_RECORD_BYTES = 1 << 30

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_BYTES = 1 << 14
_HEADER_TERMINATOR = b"\r\n\r\n"


class WarcError(ValueError):
    """Raised when an archive is corrupt or is not a WARC file."""


class WarcRecord(NamedTuple):
    """A record's WARC and HTTP header fields, keyed by lowercase name, and its payload."""

    fields: dict[str, str]
    http_fields: dict[str, str]
    payload: bytes


def format_sha1_digest(digest: bytes) -> str:
    """Format a SHA-1 digest as a WARC header value."""
    return "sha1:" + base64.b32encode(digest).decode()


def parse_digest(labelled_digest: str) -> bytes:
    """Decode an `algorithm:value` digest whose value is Base32 or hexadecimal."""
    algorithm, _, value = labelled_digest.partition(":")
    try:
        if len(value.rstrip("=")) == 2 * hashlib.new(algorithm).digest_size:
            return bytes.fromhex(value)
        return base64.b32decode(value + "=" * (-len(value) % 8), casefold=True)
    except ValueError as error:
        raise WarcError(f"unreadable digest {labelled_digest!r}") from error


def header(start_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialise a header: the start line, all non-None fields and a terminating blank line."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + _HEADER_TERMINATOR


def compress(content: bytes) -> bytes:
    """Compress `content` into a single gzip member."""
    return zlib.compress(content, wbits=_GZIP_WBITS)


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a record, adding the length and digest of `block` to its header fields."""
    digest = format_sha1_digest(hashlib.sha1(block).digest())
    block_fields = {"WARC-Block-Digest": digest, "Content-Length": len(block)}
    return header("WARC/1.1", {**fields, **block_fields}) + block + _HEADER_TERMINATOR


def iter_gzip_members(stream: BinaryIO) -> Iterator[tuple[int, bytes]]:
    """Yield (offset, content) for each non-empty gzip member, holding one in memory at a time."""
    offset, pending = 0, b""
    while pending or (pending := stream.read(_READ_BYTES)):
        start = offset
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        content = bytearray()
        while not decompressor.eof:
            if not (pending := pending or stream.read(_READ_BYTES)):
                raise WarcError(f"the gzip member at offset {start} is cut off")
            try:
                content += decompressor.decompress(pending)
            except zlib.error as error:
                raise WarcError(
                    f"the gzip member at offset {start} is damaged: {error}"
                ) from error
            if len(content) > MAX_RECORD_BYTES:
                raise WarcError(
                    f"the record at offset {start} exceeds {MAX_RECORD_BYTES} bytes"
                )
            offset += len(pending) - len(decompressor.unused_data)
            pending = decompressor.unused_data
        if content:
            yield start, bytes(content)


def _split_header(content: bytes) -> tuple[dict[str, str], bytes]:
    raw_header, _, body = content.partition(_HEADER_TERMINATOR)
    unfolded = (
        raw_header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    pairs = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.lower(): value.strip(" \t") for name, _, value in pairs}, body


def _verify_digest(fields: Mapping[str, str], name: str, content: bytes) -> None:
    if expected := fields.get(name):
        if (
            parse_digest(expected)
            != hashlib.new(expected.partition(":")[0], content).digest()
        ):
            raise WarcError(f"the {name} does not match")


def parse_record(content: bytes) -> WarcRecord:
    """Parse a decompressed gzip member as a record, validating its Content-Length and digests.

    A revisit record's payload is stored in another record, so only its block digest is verified.
    """
    fields, body = _split_header(content)
    if (
        not content.startswith(b"WARC/1.")
        or not fields.get("content-length", "").isdecimal()
    ):
        raise WarcError("there is no WARC header with a Content-Length")
    length = int(fields["content-length"])
    if body[length:] != _HEADER_TERMINATOR:
        raise WarcError("the Content-Length does not reach the end of the record")
    block = body[:length]
    _verify_digest(fields, "warc-block-digest", block)
    is_http = fields.get("content-type", "").startswith("application/http")
    http_fields, payload = _split_header(block) if is_http else ({}, block)
    if fields.get("warc-type") != "revisit":
        _verify_digest(fields, "warc-payload-digest", payload)
    return WarcRecord(fields, http_fields, payload)
