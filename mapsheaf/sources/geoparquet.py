"""Write features as GeoParquet 1.1, with WKB geometry and a bounding box column."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import parquet
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, isnotnull, struct, when
from pyspark.sql.pandas.types import to_arrow_schema

from mapsheaf.functions.geometry import envelope
from mapsheaf.functions.names import quoted
from mapsheaf.kernels import ragged
from mapsheaf.kernels.shapes import nest, unnest
from mapsheaf.model import MULTIPOINT, POINT, POLYGON, POLYLINE, geometry_columns
from mapsheaf.sources import storage
from mapsheaf.sources.publication import MOVES_SCHEMA, StagedCommit
from mapsheaf.sources.schema import rename_conflicting_columns

WKB, BBOX = "geometry", "bbox"
BBOX_FIELDS = ("xmin", "ymin", "xmax", "ymax")
BBOX_TYPE = f"struct<{', '.join(f'{side}: double' for side in BBOX_FIELDS)}>"

# WKB type name and code per geometry family. Subtract 3 for a multi-geometry's member type; add 1000 for Z.
_WKB_TYPES = {
    POINT: ("Point", 1),
    MULTIPOINT: ("MultiPoint", 4),
    POLYLINE: ("MultiLineString", 5),
    POLYGON: ("MultiPolygon", 6),
}
_LITTLE_ENDIAN = b"\x01"


def add_dataset(publication: StagedCommit, name: str, features: DataFrame) -> None:
    """Stage a GeoParquet dataset in the folder ``name``, with one file per task. The CRS is declared as unknown.

    The geometry columns, of which at most one is non-null per feature, are coalesced into ``geometry`` and ``bbox``.
    """
    families = geometry_columns(features.schema)
    bbox = coalesce(
        *(
            when(isnotnull(column), envelope(column, family))
            for column, family in families.items()
        )
    )
    bbox_df = rename_conflicting_columns(features, [WKB, BBOX]).withColumn(
        BBOX, bbox.cast(BBOX_TYPE)
    )
    schema = to_arrow_schema(bbox_df.drop(*families).schema).append(
        pa.field(WKB, pa.binary())
    )
    folder = storage.safe_join(publication.folder, name)
    staging = publication.staging

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        file_name = f"part-{uuid.uuid4().hex}.parquet"
        geometry_types = set()
        # Partition 0 always writes a file, so that an empty layer still has a schema.
        if first_batch is None and TaskContext.get().partitionId():
            return
        with storage.create_file(f"{staging}/{file_name}") as file:
            with parquet.ParquetWriter(
                file, schema, compression="zstd", store_schema=False
            ) as writer:
                for batch in (
                    () if first_batch is None else chain([first_batch], batches)
                ):
                    encoded = [
                        to_wkb(batch[column], family, geometry_types)
                        for column, family in families.items()
                    ]
                    columns = [*batch["row"].flatten(), pc.coalesce(*encoded)]
                    writer.write_batch(pa.record_batch(columns, schema=schema))
                writer.add_key_value_metadata({"geo": _metadata(geometry_types)})
        yield pa.record_batch(
            {"source": [f"{staging}/{file_name}"], "target": [f"{folder}/{file_name}"]}
        )

    # Spark can only pass a column with a dot in its name to Python if it is nested in a struct.
    row = struct(*map(quoted, schema.names[:-1])).alias("row")
    publication.add(
        bbox_df.select(row, *families).mapInArrow(write_partition, MOVES_SCHEMA)
    )


def to_wkb(column: pa.Array, family: str, geometry_types: set[str]) -> pa.BinaryArray:
    """Encode geometries as little-endian ISO WKB, without normalizing, and add their types to ``geometry_types``."""
    name, code = _WKB_TYPES[family]
    if family == POINT:
        body, has_z = _encode_vertices(column.flatten()[0])
    else:
        members, counts = unnest(column if family == POLYGON else column.flatten()[0])
        member_bodies, member_has_z = {
            MULTIPOINT: _encode_vertices,
            POLYLINE: _paths,
            POLYGON: _encode_polygons,
        }[family](members)
        body, has_z = _encode_with_counts(
            _add_wkb_header(code - 3, member_bodies, member_has_z), member_has_z, counts
        )
    geometry_types.update(
        name + " Z" * bool(z)
        for z in np.unique(has_z[column.is_valid().to_numpy(zero_copy_only=False)])
    )
    return pc.if_else(column.is_valid(), _add_wkb_header(code, body, has_z), None)


def _encode_vertices(vertices: pa.ListArray) -> tuple[pa.BinaryArray, np.ndarray]:
    ordinates, dimensions = unnest(vertices)
    return pc.binary_join(nest(_to_binary(ordinates), dimensions), b""), dimensions == 3


def _paths(paths: pa.ListArray) -> tuple[pa.BinaryArray, np.ndarray]:
    vertices, counts = unnest(paths)
    return _encode_with_counts(*_encode_vertices(vertices), counts)


def _encode_polygons(polygons: pa.StructArray) -> tuple[pa.BinaryArray, np.ndarray]:
    shells, hole_lists = polygons.flatten()
    (shell_bytes, has_z), (holes, counts) = _paths(shells), unnest(hole_lists)
    hole_bytes = pc.binary_join(nest(_paths(holes)[0], counts), b"")
    return (
        pc.binary_join_element_wise(
            _encode_uint32(counts + 1), shell_bytes, hole_bytes, b""
        ),
        has_z,
    )


def _encode_with_counts(
    items: pa.BinaryArray, has_z: np.ndarray, counts: np.ndarray
) -> tuple[pa.BinaryArray, np.ndarray]:
    """Concatenate items into count-prefixed groups, and flag the groups that have Z coordinates."""
    joined = pc.binary_join_element_wise(
        _encode_uint32(counts), pc.binary_join(nest(items, counts), b""), b""
    )
    return joined, np.bincount(ragged.owners(counts), has_z, len(counts)) > 0


def _add_wkb_header(
    code: int, bodies: pa.BinaryArray, has_z: np.ndarray
) -> pa.BinaryArray:
    return pc.binary_join_element_wise(
        _LITTLE_ENDIAN, _encode_uint32(code + 1000 * has_z), bodies, b""
    )


def _encode_uint32(values: np.ndarray) -> pa.BinaryArray:
    return _to_binary(pa.array(values, pa.uint32()))


def _to_binary(numbers: pa.Array) -> pa.BinaryArray:
    return numbers.view(pa.binary(numbers.type.byte_width)).cast(pa.binary())


def _metadata(geometry_types: set[str]) -> str:
    covering = {"bbox": {field: [BBOX, field] for field in BBOX_FIELDS}}
    column = {
        "encoding": "WKB",
        "geometry_types": sorted(geometry_types),
        "crs": None,
        "covering": covering,
    }
    return json.dumps(
        {"version": "1.1.0", "primary_column": WKB, "columns": {WKB: column}}
    )
