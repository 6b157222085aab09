"""Read a .dbf and its .shp in lockstep, in size-limited chunks of records."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any, NamedTuple

import pyarrow as pa

from mapsheaf.model import CorruptFileError
from mapsheaf.sources import dbf, shp

# Decoding a chunk takes about 20 times its size in memory.
CHUNK_BYTES = 1 << 20


class Chunk(NamedTuple):
    """Consecutive raw records of one set; ``first`` is the zero-based index of the first record."""

    source: ShapeSetReader
    header: dbf.Header
    first: int
    n_records: int
    attributes: bytes
    shape_code: int
    shapes: bytes
    shape_sizes: list[int]


@dataclass
class ShapeSetReader:
    """Reader over the open files of a set. ``constants`` holds column values shared by all its features."""

    name: str
    dbf_file: pa.NativeFile
    shp_file: pa.NativeFile | None = None
    shx_file: pa.NativeFile | None = None
    charset: str = dbf.LATIN_1
    constants: Mapping[str, Any] = field(default_factory=dict)

    def chunks(
        self, split_index: int = 0, n_splits: int = 1, limit: int | None = None
    ) -> Iterator[Chunk]:
        """Read one of ``n_splits`` equal record ranges, stopping after ``limit`` features if given."""
        try:
            with naming(self.name):
                yield from self._chunks(split_index, n_splits, limit)
        finally:
            for file in (self.dbf_file, self.shp_file, self.shx_file):
                if file is not None:
                    file.close()

    def _chunks(
        self, split_index: int, n_splits: int, limit: int | None
    ) -> Iterator[Chunk]:
        header = dbf.read_header(self.dbf_file, self.dbf_file.size())
        record_length = header.record_length
        start = header.n_records * split_index // n_splits
        stop = header.n_records * (split_index + 1) // n_splits
        cursor = (
            _NullShapeCursor() if self.shp_file is None else _ShapeCursor(self.shp_file)
        )
        cursor.skip(start, self.shx_file)
        remaining = stop - start if limit is None else limit
        while start < stop and remaining > 0:
            data, sizes = cursor.take(
                min(stop - start, remaining, max(CHUNK_BYTES // record_length, 1))
            )
            attributes = self.dbf_file.read_at(
                len(sizes) * record_length, header.length + start * record_length
            )
            yield Chunk(
                self, header, start, len(sizes), attributes, cursor.code, data, sizes
            )
            start += len(sizes)
            remaining -= len(sizes) - attributes[::record_length].count(
                dbf.DELETED_FLAG
            )
        if start == header.n_records and not cursor.at_end():
            raise CorruptFileError(
                f"the .shp goes on after the {start} records of the .dbf"
            )


@contextmanager
def naming(file_name: str) -> Iterator[None]:
    """Re-raise any ``CorruptFileError`` with the set's name added to the message."""
    try:
        yield
    except CorruptFileError as error:
        raise CorruptFileError(f"Damaged set {file_name}: {error}") from error


def coalesce_chunks(chunks: Iterable[Chunk]) -> Iterator[list[Chunk]]:
    """Group the chunks of small sets so that they are decoded together."""
    chunk_group, size = [], 0
    for chunk in chunks:
        chunk_group.append(chunk)
        size += len(chunk.attributes) + len(chunk.shapes)
        if size >= CHUNK_BYTES:
            yield chunk_group
            chunk_group, size = [], 0
    if chunk_group:
        yield chunk_group


class _ShapeCursor:
    """A cursor over the records of a .shp, with a read-ahead buffer."""

    def __init__(self, file: pa.NativeFile):
        self._file, self._size = file, file.size()
        self._position = shp.HEADER_BYTES
        self._ahead = memoryview(b"")
        self.code = shp.read_header(file, self._size).code

    def take(self, count: int) -> tuple[bytes, list[int]]:
        """Return the bytes and sizes of the next records: at least one and at most ``count``."""
        sizes = shp.complete_record_sizes(self._ahead, count)
        if not sizes:
            self._fetch(shp.RECORD_HEADER_BYTES)
            if not self._ahead:
                raise CorruptFileError("the .shp has fewer records than the .dbf")
            if (
                len(self._ahead) < shp.RECORD_HEADER_BYTES
                or self._position + shp.record_size(self._ahead) > self._size
            ):
                raise CorruptFileError("the .shp ends within a record")
            self._fetch(shp.record_size(self._ahead))
            sizes = shp.complete_record_sizes(self._ahead, count)
        length = sum(sizes)
        data, self._ahead = self._ahead[:length], self._ahead[length:]
        self._position += length
        return data, sizes

    def skip(self, count: int, index: pa.NativeFile | None) -> None:
        """Skip the first ``count`` records: seek via the .shx index if its entry matches the .shp, else scan."""
        if count and index is not None and self._jump(count, index):
            return
        while count:
            count -= len(self.take(count)[1])

    def at_end(self) -> bool:
        return self._position == self._size

    def _fetch(self, min_bytes: int) -> None:
        """If fewer than ``min_bytes`` are buffered, read ahead by at least one chunk, up to the end of the file."""
        if len(self._ahead) < min_bytes:
            start = self._position + len(self._ahead)
            data = self._file.read_at(
                min(max(min_bytes - len(self._ahead), CHUNK_BYTES), self._size - start),
                start,
            )
            self._ahead = memoryview(bytes(self._ahead) + data)

    def _jump(self, count: int, index: pa.NativeFile) -> bool:
        entry = shp.INDEX_ENTRY
        entry_offset = shp.HEADER_BYTES + count * entry.size
        if entry_offset + entry.size > index.size():
            return False
        offset_words, length_words = entry.unpack(
            index.read_at(entry.size, entry_offset)
        )
        if not shp.HEADER_BYTES <= 2 * offset_words <= self._size - entry.size:
            return False
        if self._file.read_at(entry.size, 2 * offset_words) != entry.pack(
            count + 1, length_words
        ):
            return False
        self._position = 2 * offset_words
        return True


class _NullShapeCursor:
    """A cursor that returns a null shape for every record, used when the .shp is missing or not needed."""

    code = 0

    def take(self, count: int) -> tuple[bytes, list[int]]:
        return bytes(count * shp.NULL_RECORD_BYTES), [shp.NULL_RECORD_BYTES] * count

    def skip(self, count: int, index: pa.NativeFile | None) -> None:
        """Do nothing, as this cursor has no position to track."""

    def at_end(self) -> bool:
        return True
