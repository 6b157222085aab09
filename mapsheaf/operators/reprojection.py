"""Reproject geometry from its source coordinate reference system (CRS) to WGS 84 longitude and latitude.

Supports geographic systems, datum shifts, and the transverse Mercator, Mercator, conformal conic and equal-area conic
projections. A local CRS requires ``local_grid``: the well-known text (WKT) of the projected CRS that it represents.
No default is assumed for a shapefile set with an unknown CRS, unless ``fallback`` provides the WKT to use instead.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, inline
from pyspark.sql.pandas.types import from_arrow_schema

from mapsheaf import model, runtime
from mapsheaf.kernels import rings, shapes
from mapsheaf.kernels.projections import CoordinateSystem, to_wgs84
from mapsheaf.sources import catalog, shp, storage
from mapsheaf.sources.block import FeatureBlock
from mapsheaf.sources.chunks import ShapeSetReader
from mapsheaf.sources.listing import ShapeSet
from mapsheaf.sources.options import ReadOptions
from mapsheaf.sources.prj import WGS_84, UnknownCRSError, coordinate_system
from mapsheaf.sources.publication import publishing
from mapsheaf.sources.scan import read_headers

_MOVE_TYPE = pa.struct({"source": pa.string(), "target": pa.string()})
_RESULT_SCHEMA = pa.schema(
    {"file_path": pa.string(), "reason": pa.string(), "moves": pa.list_(_MOVE_TYPE)}
)


def reproject_sets(
    sets: DataFrame,
    folder: str,
    local_grid: str | None = None,
    fallback: str | None = None,
) -> DataFrame:
    """Overwrite the sets in ``folder`` with reprojected copies of ``sets`` (from ``find_sets``), keeping each file_path.

    The .dbf is copied unchanged, so fields and record numbers are preserved, and no feature is shuffled. Z values are
    kept, M values are dropped, and shells are oriented clockwise. Returns file_path and ``reason`` for skipped sets.
    """
    with publishing(sets.sparkSession, folder) as publication:
        target_dir = publication.folder
        staging_dir = publication.staging

        def reproject_set(shape_set: ShapeSet) -> dict:
            wkt = (
                storage.read(f"{shape_set.location}.prj").decode(errors="replace")
                if shape_set.has_prj
                else None
            )
            try:
                crs = _resolve_crs(wkt, local_grid, fallback)
            except UnknownCRSError as error:
                return {"file_path": shape_set.file_path, "reason": str(error)}
            staging_stem = f"{staging_dir}/{uuid.uuid4().hex}"
            target_stem = storage.safe_join(
                target_dir, shape_set.file_path
            ).removesuffix(".dbf")
            moves = [
                (staging_stem + ext, target_stem + ext)
                for ext in _write_reprojected_set(shape_set, crs, staging_stem)
            ]
            return {"file_path": shape_set.file_path, "moves": moves}

        def reproject_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.RecordBatch.from_pylist(
                    list(map(reproject_set, catalog.to_shape_sets(batch))),
                    _RESULT_SCHEMA,
                )

        repartitioned = catalog.repartition_by_size(sets)
        results = runtime.checkpoint(
            repartitioned.mapInArrow(
                reproject_batches, from_arrow_schema(_RESULT_SCHEMA)
            )
        )
        publication.displace_sets()
        publication.add(results.select(inline("moves")))
    return results.where("reason IS NOT NULL").drop("moves")


def to_longitude_latitude(
    features: DataFrame,
    prj: Column,
    local_grid: str | None = None,
    fallback: str | None = None,
) -> DataFrame:
    """Reproject each geometry to WGS 84 from the CRS given as WKT in ``prj``, which may differ by row.

    A geometry with an unknown CRS raises an error. Unusable geometry becomes null.
    """

    def reproject_column(name: str, family: str) -> Column:
        def reproject_array(column: pa.Array, wkts: pa.Array) -> pa.Array:
            geometries = shapes.from_arrow(column, family)
            wkts = wkts.dictionary_encode(null_encoding="encode")
            vertex_wkt_indices = wkts.indices.to_numpy()[
                np.repeat(geometries.rows, geometries.sizes)
            ]
            lon_lat = np.empty_like(geometries.points)
            for wkt_index in np.unique(vertex_wkt_indices):
                mask = vertex_wkt_indices == wkt_index
                crs = _resolve_crs(
                    wkts.dictionary[wkt_index].as_py(), local_grid, fallback
                )
                lon_lat[mask] = to_wgs84(geometries.points[mask], crs)
            return shapes.to_arrow(replace(geometries, points=lon_lat), family)

        return arrow_udf(reproject_array, model.GEOMETRY_TYPES[family])(name, prj)

    runtime.ship_package(features.sparkSession)
    families = model.geometry_columns(features.schema)
    return features.withColumns(
        {name: reproject_column(name, family) for name, family in families.items()}
    )


def _resolve_crs(
    wkt: str | None, local_grid: str | None, fallback: str | None
) -> CoordinateSystem:
    try:
        return coordinate_system(wkt, local_grid)
    except UnknownCRSError:
        if fallback is None:
            raise
        return coordinate_system(fallback, local_grid)


def _write_reprojected_set(
    shape_set: ShapeSet, crs: CoordinateSystem, location: str
) -> list[str]:
    """Write a reprojected copy of the set to ``location`` and return the extensions of the files written."""
    _, header = read_headers(shape_set)
    contents = {".prj": (WGS_84.encode(),)} | (
        {} if header is None else _reproject_shapes(shape_set, header.code, crs)
    )
    for ext, parts in contents.items():
        storage.write(location + ext, *parts)
    copied_extensions = [".dbf", ".cpg"] if shape_set.has_cpg else [".dbf"]
    for ext in copied_extensions:
        storage.copy(shape_set.location + ext, location + ext)
    return [*contents, *copied_extensions]


def _reproject_shapes(
    shape_set: ShapeSet, source_code: int, crs: CoordinateSystem
) -> dict[str, tuple]:
    """Return the contents of the reprojected .shp and .shx. Shapes of an unknown family become null shapes."""
    family = model.shape_code_to_family(source_code)
    with_z = source_code in model.Z_CODES
    target_code = model.SHAPE_CODES.get(family, 0) + model.Z_CODE_OFFSET * with_z
    files = (storage.open_file(shape_set.location + ext) for ext in (".dbf", ".shp"))
    encoded_chunks = [(np.empty(0, np.uint8), np.empty(0, np.int64), np.empty((0, 6)))]
    for chunk in ShapeSetReader(f"{shape_set.location}.dbf", *files).chunks():
        block = FeatureBlock([chunk], ReadOptions(with_z=with_z), keep_deleted=True)
        geometries = block.flat_shapes(family if target_code else model.POINT)
        oriented = (
            rings.orient_rings(geometries) if family == model.POLYGON else geometries
        )
        encoded_chunks.append(
            shp.encode(
                replace(oriented, points=to_wgs84(oriented.points, crs)), target_code
            )
        )
    return shp.build_file_contents(
        target_code, *map(np.concatenate, zip(*encoded_chunks))
    )
