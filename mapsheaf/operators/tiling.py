"""Build a vector tile pyramid (Vector Tile Specification 2.1) in the standard Web Mercator z/x/y scheme.

Features are clipped and their geometry is encoded map-side, so the shuffle by tile carries little more than their
attributes. A tile covers a bounded area and is always complete: dense tiles are neither thinned nor split.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import replace
from functools import lru_cache
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import length
from pyspark.sql.pandas.types import from_arrow_schema

from mapsheaf import runtime
from mapsheaf.kernels import projections, ragged, rings, shapes, tiles
from mapsheaf.model import MULTIPOINT, POINT, POLYGON, POLYLINE, geometry_columns

EXTENT, BUFFER = 4096, 64
TILE_KEY = ["zoom", "tile_x", "tile_y"]
ATTRIBUTES_TYPE = (
    "array<struct<name: string, whole: bigint, real: double, text: string>>"
)

_GEOMETRY_TYPES = {POINT: 1, MULTIPOINT: 1, POLYLINE: 2, POLYGON: 3}
_FEATURE_COLUMNS = ["layer", "id", "attributes"]
_TILE_GEOMETRY_SCHEMA = (
    "zoom int, tile_x bigint, tile_y bigint, kind int, commands binary"
)
_TILE_SCHEMA = pa.schema(
    {
        "zoom": pa.int32(),
        "tile_x": pa.int64(),
        "tile_y": pa.int64(),
        "layers": pa.list_(pa.string()),
        "n_features": pa.int64(),
        "tile": pa.binary(),
    }
)


def clip_to_tiles(features: DataFrame, zooms: Sequence[int]) -> DataFrame:
    """Clip and encode each feature (layer, id, ``ATTRIBUTES_TYPE`` attributes, geometry in degrees) per tile at ``zooms``.

    Each zoom level is clipped from the previous one, so a large feature is never copied in full to every
    tile it covers. A feature smaller than one tile unit is dropped, except at the maximum zoom, where
    it becomes a point so that every feature appears in at least one tile.
    """
    families = geometry_columns(features.schema)

    def clip_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(map(runtime.small_slices, batches)):
            for column, family in families.items():
                yield from _build_tile_pyramid(
                    batch.select(_FEATURE_COLUMNS),
                    shapes.from_arrow(batch[column], family),
                    family,
                    zooms,
                )

    runtime.ship_package(features.sparkSession)
    schema = f"layer string, id bigint, attributes {ATTRIBUTES_TYPE}, {_TILE_GEOMETRY_SCHEMA}"
    return (
        features.select(*_FEATURE_COLUMNS, *families)
        .mapInArrow(clip_batches, schema)
        .where(length("commands") > 0)
    )


def assemble_tiles(clipped_features: DataFrame) -> DataFrame:
    """Return one row per tile, with its layers, n_features and encoded ``tile``.

    Spark sorts the features, spilling if needed, so a task holds only the encoded bytes of one tile at a time.
    """

    def encode_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for batch_slice in runtime.small_slices(batch)
            for row in batch_slice.to_pylist()
        )
        for tile_key, tile_features in groupby(rows, itemgetter(*TILE_KEY)):
            yield _encode_tile(tile_key, tile_features)

    sorted_features = clipped_features.repartition(*TILE_KEY).sortWithinPartitions(
        *TILE_KEY, "layer", "id"
    )
    return sorted_features.mapInArrow(encode_tiles, from_arrow_schema(_TILE_SCHEMA))


def _build_tile_pyramid(
    features: pa.RecordBatch,
    geometries: shapes.Shapes,
    family: str,
    zooms: Sequence[int],
) -> Iterator[pa.RecordBatch]:
    fragments = rings.orient_rings(geometries) if family == POLYGON else geometries
    fragments = replace(
        fragments, points=projections.to_unit_square(fragments.points) * EXTENT
    )
    feature_rows = np.arange(features.num_rows)
    tile_xy = np.zeros(features.num_rows, complex)
    last_zoom = 0
    for zoom in sorted(zooms):
        scale = 2 ** (zoom - last_zoom)
        fragments, parent_rows, subtile_xy = _split_into_subtiles(
            fragments, family, scale
        )
        feature_rows = feature_rows[parent_rows]
        tile_xy = tile_xy[parent_rows] * scale + subtile_xy
        last_zoom = zoom
        key_columns = [
            np.full(len(tile_xy), zoom, np.int32),
            tile_xy.real.astype(np.int64),
            tile_xy.imag.astype(np.int64),
        ]
        geometry_types = np.full(len(tile_xy), _GEOMETRY_TYPES[family], np.int32)
        commands = tiles.commands(tiles.snap_to_integer_grid(fragments, family), family)
        columns = [
            *features.take(feature_rows).columns,
            *key_columns,
            geometry_types,
            commands,
        ]
        yield pa.record_batch(
            columns, [*_FEATURE_COLUMNS, *TILE_KEY, "kind", "commands"]
        )

    dropped_rows = np.setdiff1d(
        geometries.rows, feature_rows[pc.binary_length(commands).to_numpy() > 0]
    )
    if family != POINT and (n := len(dropped_rows)):
        first_vertices = geometries.points[
            geometries.starts[np.searchsorted(geometries.rows, dropped_rows)]
        ]
        fallback_points = shapes.Shapes(
            first_vertices,
            np.ones(n, np.int64),
            np.arange(n),
            np.zeros(n, bool),
            np.ones(n, bool),
        )
        yield from _build_tile_pyramid(
            features.take(dropped_rows), fallback_points, POINT, [last_zoom]
        )


def _split_into_subtiles(
    geometries: shapes.Shapes, family: str, scale: int
) -> tuple[shapes.Shapes, np.ndarray, np.ndarray]:
    """Split each row's tile ``scale`` ways per axis; return each covered subtile's geometry, parent row and x + iy."""
    nonempty_rows = np.flatnonzero(geometries.per_row(geometries.sizes))
    subtile_bounds = (
        geometries.boxes()[nonempty_rows] * scale + [-BUFFER, -BUFFER, BUFFER, BUFFER]
    ) // EXTENT
    left, top, right, bottom = np.clip(subtile_bounds, 0, scale - 1).astype(np.int64).T
    widths = right - left + 1
    counts = widths * (bottom - top + 1)
    box_index = ragged.owners(counts)
    position = ragged.concat_ranges(np.zeros_like(counts), counts)
    subtile_xy = ragged.to_complex(
        left[box_index] + position % widths[box_index],
        top[box_index] + position // widths[box_index],
    )

    parent_rows = nonempty_rows[box_index]
    n_paths = geometries.per_row()
    copies = geometries.with_paths(
        ragged.concat_ranges(ragged.offsets(n_paths)[parent_rows], n_paths[parent_rows])
    )
    rows = ragged.owners(n_paths[parent_rows])
    points = copies.points * scale - np.repeat(subtile_xy[rows], copies.sizes) * EXTENT
    translated = shapes.Shapes(
        points, copies.sizes, rows, copies.holes, np.ones(len(parent_rows), bool)
    )
    return (
        tiles.clip_to_square(translated, family, -BUFFER, EXTENT + BUFFER),
        parent_rows,
        subtile_xy,
    )


def _encode_tile(
    tile_key: tuple[int, int, int], tile_features: Iterable[dict]
) -> pa.RecordBatch:
    """Encode a tile as a one-row batch. Tiles can be large, so it is built in one buffer that Arrow wraps zero-copy."""
    tile = bytearray()
    counts = {
        name: _append_layer(tile, name, features)
        for name, features in groupby(tile_features, itemgetter("layer"))
    }
    offsets = np.array([0, len(tile)], np.int32)
    content = pa.Array.from_buffers(
        pa.binary(), 1, [None, pa.py_buffer(offsets), pa.py_buffer(tile)]
    )
    return pa.record_batch(
        [
            *([value] for value in (*tile_key, list(counts), sum(counts.values()))),
            content,
        ],
        _TILE_SCHEMA,
    )


def _append_layer(tile: bytearray, name: str, features: Iterable[dict]) -> int:
    """Append a layer to a tile and return its feature count. Null and empty attributes are omitted."""
    keys: dict[str, int] = {}
    values: dict[bytes, int] = {}
    start, n_features = len(tile), 0
    tile += _encode_varint_field(15, 2) + _encode_bytes_field(1, name.encode())
    for feature in features:
        tags = bytearray()
        for attribute in feature["attributes"]:
            if value := _encode_value(
                attribute["whole"], attribute["real"], attribute["text"]
            ):
                tags += _encode_varint(keys.setdefault(attribute["name"], len(keys)))
                tags += _encode_varint(values.setdefault(value, len(values)))
        fields = (
            _encode_varint_field(1, feature["id"]),
            _encode_bytes_field(2, tags),
            _encode_varint_field(3, feature["kind"]),
            _encode_bytes_field(4, feature["commands"]),
        )
        tile += _encode_bytes_field(2, b"".join(fields))
        n_features += 1
    for key in keys:
        tile += _encode_bytes_field(3, key.encode())
    for value in values:
        tile += _encode_bytes_field(4, value)
    tile += _encode_varint_field(5, EXTENT)
    tile[start:start] = _encode_varint(3 << 3 | 2) + _encode_varint(len(tile) - start)
    return n_features


def _encode_value(
    int_value: int | None, double_value: float | None, string_value: str | None
) -> bytes | None:
    if int_value is not None:
        return _encode_varint_field(6, int_value << 1 ^ int_value >> 63)
    if double_value is not None:
        return struct.pack("<Bd", 3 << 3 | 1, double_value)
    return _encode_bytes_field(1, string_value.encode()) if string_value else None


def _encode_bytes_field(field_number: int, payload: bytes) -> bytes:
    return (
        _encode_varint(field_number << 3 | 2) + _encode_varint(len(payload)) + payload
    )


def _encode_varint_field(field_number: int, value: int) -> bytes:
    return _encode_varint(field_number << 3) + _encode_varint(value)


@lru_cache(maxsize=1 << 14)
def _encode_varint(value: int) -> bytes:
    """Encode a protobuf varint: 7 bits per byte, least significant first, continuation bit on all but the last."""
    *leading, last = (
        value >> shift & 0x7F for shift in range(0, value.bit_length() or 1, 7)
    )
    return bytes([*(group | 0x80 for group in leading), last])
