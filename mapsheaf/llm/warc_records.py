"""Serialize and parse WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

READ_BYTES = 1 << 14
MAX_HEADER_BYTES = 1 << 24

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_HEADER_TERMINATOR = b"\r\n\r\n"


class CorruptArchiveError(ValueError):
    """Raised when a record is truncated, is malformed or fails digest verification."""


class Record(NamedTuple):
    """A record with its byte ``offset`` in the file, its header ``fields`` keyed by lowercase name, and its payload."""

    offset: int
    fields: dict[str, str]
    payload: bytes


def format_digest(digest: bytes) -> str:
    """Format a SHA-1 digest as a WARC header value."""
    return "sha1:" + base64.b32encode(digest).decode()


def serialize_record(
    fields: Mapping[str, object], block: bytes, level: int = 4
) -> bytes:
    """Serialize and gzip a record, omitting ``fields`` that are None and adding the block's length and digest."""
    fields = {
        **fields,
        "WARC-Block-Digest": format_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return zlib.compress(
        b"".join((header.encode(), _HEADER_TERMINATOR, block, _HEADER_TERMINATOR)),
        level,
        _GZIP_WBITS,
    )


def read(file: BinaryIO, name: str) -> Iterator[Record]:
    """Read and verify the records of a file in order, keeping only one in memory at a time."""
    reader = _GzipMemberReader(file)
    while reader.advance():
        try:
            fields = _fields(reader.through(_HEADER_TERMINATOR))
            block = reader.exactly(int(fields.get("content-length", "")))
            if (
                reader.exactly(len(_HEADER_TERMINATOR)) != _HEADER_TERMINATOR
                or not reader.is_spent()
            ):
                raise ValueError("it doesn't end where Content-Length says")
            payload = _extract_verified_payload(fields, block)
        except (ValueError, zlib.error) as error:
            raise CorruptArchiveError(
                f"{name}, record at byte {reader.start}: {error}"
            ) from error
        yield Record(reader.start, fields, payload)


class _GzipMemberReader:
    """Sequential reader that lazily decompresses the gzip members of a file."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._compressed = b""
        self._n_read = 0

    def advance(self) -> bool:
        """Advance to the next member; return False at the end of the file."""
        self.start = self._n_read - len(self._compressed)
        self._inflater, self._inflated = zlib.decompressobj(_GZIP_WBITS), bytearray()
        return self._has_input()

    def through(self, separator: bytes) -> bytes:
        while (end := self._inflated.find(separator)) < 0:
            if len(self._inflated) > MAX_HEADER_BYTES or not self._inflate():
                raise ValueError("its header has no end")
        return self.exactly(end + len(separator))

    def exactly(self, size: int) -> bytes:
        while not 0 <= size <= len(self._inflated):
            if not self._inflate():
                raise ValueError("it is shorter than Content-Length says")
        data = bytes(self._inflated[:size])
        del self._inflated[:size]
        return data

    def is_spent(self) -> bool:
        while not self._inflated and self._inflate():
            pass
        return not self._inflated

    def _has_input(self) -> bool:
        if not self._compressed:
            self._compressed = self._file.read(READ_BYTES)
            self._n_read += len(self._compressed)
        return bool(self._compressed)

    def _inflate(self) -> bool:
        """Decompress the next chunk; return False at the end of the member."""
        if self._inflater.eof:
            return False
        if not self._has_input():
            raise ValueError("the file ends within it")
        self._inflated += self._inflater.decompress(self._compressed, 16 * READ_BYTES)
        self._compressed = (
            self._inflater.unused_data
            if self._inflater.eof
            else self._inflater.unconsumed_tail
        )
        return True


def _fields(header: bytes) -> dict[str, str]:
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    version, *lines = unfolded.rstrip("\r\n").split("\r\n")
    if not version.startswith("WARC/"):
        raise ValueError("it isn't a WARC record")
    return {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }


def _extract_verified_payload(fields: dict[str, str], block: bytes) -> bytes:
    is_http = fields.get("content-type", "").startswith("application/http")
    payload = block.partition(_HEADER_TERMINATOR)[2] if is_http else block
    _verify_digest(fields, "warc-block-digest", block)
    # A revisit's payload digest refers to a payload stored in another record, so it can't be verified here.
    if fields.get("warc-type") != "revisit":
        _verify_digest(fields, "warc-payload-digest", payload)
    return payload


def _verify_digest(fields: dict[str, str], name: str, content: bytes) -> None:
    if name in fields:
        algorithm, _, expected = fields[name].partition(":")
        digest = hashlib.new(algorithm.lower().replace("-", ""), content).digest()
        if expected.upper().rstrip("=") not in (
            base64.b32encode(digest).decode().rstrip("="),
            digest.hex().upper(),
        ):
            raise ValueError(f"it doesn't match its {name}")
