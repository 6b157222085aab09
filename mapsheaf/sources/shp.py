"""Headers and vectorized record encoding and decoding for the .shp geometry file and its .shx index."""

from __future__ import annotations

import struct
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from mapsheaf.kernels import ragged
from mapsheaf.kernels.shapes import Shapes
from mapsheaf.model import (
    MULTIPOINT,
    POINT,
    POLYGON,
    POLYLINE,
    Z_CODES,
    CorruptFileError,
    family_to_shape_codes,
)

HEADER_BYTES = 100
RECORD_HEADER_BYTES = 8
NULL_RECORD_BYTES = 12
INDEX_ENTRY = struct.Struct(">ii")

_FILE_CODE = 9994
_VERSION = 1000
_HEADER_BIG_ENDIAN = struct.Struct(">i20xI")
_HEADER_LITTLE_ENDIAN = struct.Struct("<ii6d16x")
_CONTENT_WORDS = struct.Struct(">4xI")

# Byte offsets within a record, relative to the start of its header.
_LENGTH_AT = 4
_CODE_AT = 8
_BOX_AT = 12
_COUNTS_AT = 44
_PARTS_AT = 52


class Header(NamedTuple):
    code: int
    box: tuple[float, ...]


def read_header(file: pa.NativeFile, file_size: int) -> Header:
    """Read the header and validate it against the actual file size."""
    if file_size < HEADER_BYTES:
        raise CorruptFileError("the .shp header is incomplete")
    data = file.read_at(HEADER_BYTES, 0)
    file_code, n_words = _HEADER_BIG_ENDIAN.unpack_from(data)
    if file_code != _FILE_CODE:
        raise CorruptFileError("the .shp is not a shapefile")
    if 2 * n_words != file_size:
        raise CorruptFileError(
            f"the .shp has {file_size} bytes but states {2 * n_words}"
        )
    _, shape_code, *extent = _HEADER_LITTLE_ENDIAN.unpack_from(
        data, _HEADER_BIG_ENDIAN.size
    )
    return Header(shape_code, tuple(extent[:4]))


def encode_header(shape_code: int, file_size: int, extent: np.ndarray) -> bytes:
    """Encode a .shp or .shx header. ``extent`` is x_min, y_min, x_max, y_max, z_min, z_max."""
    prefix = _HEADER_BIG_ENDIAN.pack(_FILE_CODE, file_size // 2)
    return prefix + _HEADER_LITTLE_ENDIAN.pack(_VERSION, shape_code, *extent)


def boxes_outside_window(boxes: np.ndarray, window: tuple[float, ...]) -> np.ndarray:
    """Return a mask of bounding boxes disjoint from ``window``. All-zero or NaN boxes are unset and yield False."""
    disjoint = (boxes[..., :2] > window[2:]) | (boxes[..., 2:] < window[:2])
    return disjoint.any(axis=-1) & boxes.any(axis=-1)


def record_size(data: bytes) -> int:
    """Return the size in bytes of the record whose header is at the start of ``data``."""
    return RECORD_HEADER_BYTES + 2 * _CONTENT_WORDS.unpack_from(data)[0]


def line_record_size(n_parts: Column, n_points: Column) -> Column:
    """Return the encoded size in bytes of a 2D polyline or polygon record."""
    return _PARTS_AT + 4 * n_parts + 16 * n_points


def complete_record_sizes(data: bytes, limit: int) -> list[int]:
    """Return the sizes of up to ``limit`` complete records in ``data``."""
    sizes, offset, end = [], 0, len(data)
    unpack_content_words = _CONTENT_WORDS.unpack_from
    for _ in range(limit):
        if offset + RECORD_HEADER_BYTES > end:
            break
        size = RECORD_HEADER_BYTES + 2 * unpack_content_words(data, offset)[0]
        offset += size
        if offset > end:
            break
        sizes.append(size)
    return sizes


class Records:
    """A buffer of contiguous .shp records, possibly from several files.

    ``file_codes`` holds, for each record, the shape code from its file's header. ``faulty`` flags non-null
    records with a different shape code, and records whose part or point counts are negative or don't fit.
    """

    def __init__(self, data: bytes, sizes: np.ndarray, file_codes: np.ndarray):
        self._data = data + bytes(_PARTS_AT)
        self._starts = ragged.offsets(sizes)[:-1]
        integers = _unaligned_view(self._data, "<i4")
        self.sizes = sizes
        self.codes = integers[self._starts + _CODE_AT]
        first_count, second_count = (
            integers[self._starts + _COUNTS_AT + offset].astype(np.int64)
            for offset in (0, 4)
        )
        layout_masks = _layout_masks(self.codes)
        self._n_parts = np.select(layout_masks, [1, 1, first_count])
        self._n_points = np.select(layout_masks, [1, first_count, second_count])
        self._layout = _RecordLayout.of(self.codes, self._n_parts, self._n_points)
        code_mismatch = (self.codes != 0) & (self.codes != file_codes)
        self.faulty = (
            code_mismatch
            | (self._n_parts < 0)
            | (self._n_points < 0)
            | (self._layout.size > sizes)
        )

    def stated_boxes(self, indices: np.ndarray) -> np.ndarray:
        """Return each selected record's stored bounding box, or NaN for points and null shapes, which have none."""
        _, is_multipoint, has_parts = _layout_masks(self.codes[indices])
        boxes = _unaligned_view(self._data, "<f8")[
            self._starts[indices, None] + _BOX_AT + 8 * np.arange(4)
        ]
        return np.where((is_multipoint | has_parts)[:, None], boxes, np.nan)

    def vertices(
        self, indices: np.ndarray, present: np.ndarray, with_z: bool = False
    ) -> Shapes:
        """Decode each selected record's vertices as a single path. Rows where ``present`` is false are null."""
        rows = np.flatnonzero(present)
        indices = indices[rows]
        starts = self._starts[indices]
        counts = self._n_points[indices]
        points = _unaligned_view(self._data, "<c16")[
            ragged.concat_ranges(starts + self._layout.points_at[indices], counts, 16)
        ]
        z = None
        if with_z:
            has_z = np.isin(self.codes[indices], Z_CODES)
            z_offsets = ragged.concat_ranges(
                (starts + self._layout.z_at[indices])[has_z], counts[has_z], 8
            )
            z = np.ma.masked_array(np.zeros(len(points)), True)
            z[np.repeat(has_z, counts)] = _unaligned_view(self._data, "<f8")[z_offsets]
        return Shapes(points, counts, rows, np.zeros(len(rows), bool), present, z)

    def shapes(self, indices: np.ndarray, family: str, with_z: bool) -> Shapes:
        """Decode each selected record into a row with its lines or rings. Records not of ``family`` are null."""
        unsplit = self.vertices(
            indices, np.isin(self.codes[indices], family_to_shape_codes(family)), with_z
        )
        if family in (POINT, MULTIPOINT):
            return unsplit
        indices = indices[unsplit.rows]
        parents = ragged.owners(self._n_parts[indices])
        n_points = unsplit.sizes[parents]
        byte_offsets = ragged.concat_ranges(
            self._starts[indices] + _PARTS_AT, self._n_parts[indices], 4
        )
        part_starts = np.clip(
            _unaligned_view(self._data, "<i4")[byte_offsets], 0, n_points
        )
        is_last = np.roll(ragged.run_start_mask(parents), -1)
        sizes = np.maximum(
            np.where(is_last, n_points, np.roll(part_starts, -1)) - part_starts, 0
        )
        parts = unsplit.with_vertices(
            ragged.concat_ranges(unsplit.starts[parents] + part_starts, sizes), sizes
        )
        return Shapes(
            parts.points,
            sizes,
            unsplit.rows[parents],
            np.zeros(len(sizes), bool),
            unsplit.present,
            parts.z,
        )


def encode(
    shapes: Shapes, shape_code: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Encode each row as an unnumbered record. Return the byte buffer, record sizes and record extents."""
    codes = np.where(shapes.present, shape_code, 0)
    n_parts = shapes.per_row()
    n_points = shapes.per_row(shapes.sizes)
    layout = _RecordLayout.of(codes, n_parts, n_points)
    offsets = ragged.offsets(layout.size)
    starts = offsets[:-1]
    data = np.zeros(offsets[-1] + _PARTS_AT, np.uint8)
    integers = _unaligned_view(data, "<i4")
    doubles = _unaligned_view(data, "<f8")
    extents = np.column_stack((shapes.boxes(), np.zeros((len(codes), 2))))
    _, is_multipoint, has_parts = _layout_masks(codes)
    has_box = is_multipoint | has_parts

    _unaligned_view(data, ">i4")[starts + _LENGTH_AT] = (
        layout.size - RECORD_HEADER_BYTES
    ) // 2
    integers[starts + _CODE_AT] = codes
    doubles[starts[has_box, None] + _BOX_AT + 8 * np.arange(4)] = extents[has_box, :4]
    integers[starts[is_multipoint] + _COUNTS_AT] = n_points[is_multipoint]
    if has_parts.any():
        integers[starts[has_parts] + _COUNTS_AT] = n_parts[has_parts]
        integers[starts[has_parts] + _COUNTS_AT + 4] = n_points[has_parts]
        part_starts = shapes.starts - ragged.offsets(n_points)[shapes.rows]
        integers[ragged.concat_ranges(starts + _PARTS_AT, n_parts, 4)] = part_starts
    _unaligned_view(data, "<c16")[
        ragged.concat_ranges(starts + layout.points_at, n_points, 16)
    ] = shapes.points
    if shape_code in Z_CODES:
        if np.ma.is_masked(shapes.z):
            raise ValueError(
                "Cannot write a vertex without a height in three dimensions"
            )
        extents[:, 4], extents[:, 5] = ragged.min_max_per_list(shapes.z.data, n_points)
        doubles[(starts + layout.z_at)[has_box, None] + [-16, -8]] = extents[
            has_box, 4:
        ]
        doubles[ragged.concat_ranges(starts + layout.z_at, n_points, 8)] = shapes.z.data
    return data[: offsets[-1]], layout.size, extents


def build_file_contents(
    shape_code: int, data: np.ndarray, sizes: np.ndarray, extents: np.ndarray
) -> dict[str, tuple]:
    """Number encoded records in place and return the .shp and .shx (header, body) pairs, keyed by extension."""
    headers = build_file_headers(shape_code, len(sizes), data.nbytes, extents)
    return {
        ".shp": (headers[".shp"], data),
        ".shx": (headers[".shx"], number_records(data, sizes)),
    }


def build_file_headers(
    shape_code: int, n_records: int, n_bytes: int, extents: np.ndarray
) -> dict[str, bytes]:
    """Build the .shp and .shx headers for ``n_bytes`` of record data, keyed by extension."""
    extent = np.nan_to_num(merge_extents(extents))
    return {
        ".shp": encode_header(shape_code, HEADER_BYTES + n_bytes, extent),
        ".shx": encode_header(
            shape_code, HEADER_BYTES + n_records * INDEX_ENTRY.size, extent
        ),
    }


def number_records(
    data: np.ndarray, sizes: np.ndarray, record_offset: int = 0, byte_offset: int = 0
) -> bytes:
    """Number encoded records in place, starting at ``record_offset + 1``, and return their .shx entries."""
    starts = ragged.offsets(sizes)[:-1]
    _unaligned_view(data, ">i4")[starts] = record_offset + np.arange(1, len(sizes) + 1)
    index = np.column_stack(
        (HEADER_BYTES + byte_offset + starts, sizes - RECORD_HEADER_BYTES)
    )
    return (index // 2).astype(">i4").tobytes()


def merge_extents(extents: np.ndarray) -> np.ndarray:
    """Return the extent that covers all ``extents``, with NaN for any bound that none of them defines."""
    mins = np.fmin.reduce(extents, initial=np.nan)
    maxs = np.fmax.reduce(extents, initial=np.nan)
    return np.array([*mins[:2], *maxs[2:4], mins[4], maxs[5]])


class _RecordLayout(NamedTuple):
    """Byte offsets of each record's points and Z values, and its size excluding measures (M values)."""

    points_at: np.ndarray
    z_at: np.ndarray
    size: np.ndarray

    @classmethod
    def of(
        cls, codes: np.ndarray, n_parts: np.ndarray, n_points: np.ndarray
    ) -> _RecordLayout:
        layout_masks = _layout_masks(codes)
        points_offset = np.select(
            layout_masks, [_BOX_AT, _COUNTS_AT + 4, _PARTS_AT + 4 * n_parts], _BOX_AT
        )
        points_end = points_offset + 16 * n_points
        z_offset = np.where(layout_masks[0], points_end, points_end + 16)
        return cls(
            points_offset,
            z_offset,
            np.where(np.isin(codes, Z_CODES), z_offset + 8 * n_points, points_end),
        )


def _layout_masks(codes: np.ndarray) -> list[np.ndarray]:
    """Return a mask for each of the three record layouts: point, multipoint, and polyline or polygon."""
    point_code_groups = family_to_shape_codes(POINT), family_to_shape_codes(MULTIPOINT)
    multipart_codes = family_to_shape_codes(POLYLINE) + family_to_shape_codes(POLYGON)
    return [
        np.isin(codes, code_group)
        for code_group in (*point_code_groups, multipart_codes)
    ]


def _unaligned_view(data: bytes | np.ndarray, dtype: str) -> np.ndarray:
    """Return a view with a one-byte stride, so that ``view[p]`` is the value starting at byte offset ``p``."""
    count = max(len(data) - np.dtype(dtype).itemsize + 1, 0)
    return np.ndarray((count,), dtype, data, strides=(1,))
