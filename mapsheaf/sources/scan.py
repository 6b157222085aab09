"""Plan the input splits of a read and scan each task's shapefile sets into Arrow batches."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql.types import StructType

from mapsheaf import model
from mapsheaf.sources import dbf, shp, storage
from mapsheaf.sources.block import FeatureBlock
from mapsheaf.sources.chunks import ShapeSetReader, coalesce_chunks, naming
from mapsheaf.sources.listing import ShapeSet, parse_partition_values
from mapsheaf.sources.options import DECLARED_ENCODING, ReadOptions

# Opening a set costs about as much as reading this many bytes.
OPEN_COST_BYTES = 16 << 10
# Below this size, the overhead of launching another task outweighs the read time it saves.
MIN_TASK_BYTES = 2 << 20

# Encodings that a .cpg can declare; any other value falls back to the default.
_DECLARABLE_ENCODINGS = {name.lower(): name for name in ("UTF-8", "Shift_JIS")}


class Split(NamedTuple):
    """An input split covering one of ``parts`` equal ranges of a set's records."""

    shape_set: ShapeSet
    part: int = 0
    parts: int = 1


def read_headers(
    shape_set: ShapeSet, with_shapes: bool = True
) -> tuple[dbf.Header, shp.Header | None]:
    """Read and validate a set's .dbf header and, if present and requested, its .shp header."""
    with naming(f"{shape_set.location}.dbf"):
        with storage.open_file(f"{shape_set.location}.dbf") as file:
            dbf_header = dbf.read_header(file, shape_set.dbf_size)
        if shape_set.shp_size is None or not with_shapes:
            return dbf_header, None
        with storage.open_file(f"{shape_set.location}.shp") as file:
            return dbf_header, shp.read_header(file, shape_set.shp_size)


def compute_set_totals(shape_sets: Sequence[ShapeSet]) -> tuple[int, int, int]:
    """Return the set count, total .dbf bytes and total .shp bytes."""
    return (
        len(shape_sets),
        sum(s.dbf_size for s in shape_sets),
        sum(s.shp_size or 0 for s in shape_sets),
    )


def splits_from_json(payload: str | bytes) -> list[Split]:
    """Deserialize a list of splits that was serialized with ``json.dumps``."""
    return [
        Split(ShapeSet(*shape_set), part, parts)
        for shape_set, part, parts in json.loads(payload)
    ]


class Scan:
    """Plans and executes a read for a schema and options. The .shp files are only opened when needed."""

    def __init__(self, schema: StructType, options: ReadOptions):
        self.schema, self.options = schema, options
        shape_columns = {*model.GEOMETRY_COLUMNS, model.SHAPE_CODE}
        self.needs_shapes = options.window is not None or not shape_columns.isdisjoint(
            schema.names
        )

    def cost(self, n_sets: int, dbf_bytes: int, shp_bytes: int) -> int:
        """Estimate the cost of a read in bytes, including the overhead of opening each set."""
        return n_sets * OPEN_COST_BYTES + dbf_bytes + shp_bytes * self.needs_shapes

    def task_bytes(self, n_sets: int, dbf_bytes: int, shp_bytes: int) -> float:
        """Return the target number of bytes per task."""
        bytes_per_partition = (
            self.cost(n_sets, dbf_bytes, shp_bytes) / self.options.min_partitions
        )
        return min(
            max(bytes_per_partition, MIN_TASK_BYTES), self.options.max_partition_bytes
        )

    def pack(
        self, shape_sets: Iterable[ShapeSet], task_bytes: float
    ) -> Iterator[list[Split]]:
        """Yield the splits for each task, coalescing adjacent small sets and splitting large ones."""
        task_splits, current_bytes = [], 0.0
        for shape_set in shape_sets:
            size = shape_set.dbf_size + (shape_set.shp_size or 0) * self.needs_shapes
            n_splits = (
                1
                if self.options.limit_per_set
                else max(math.ceil(size / task_bytes), 1)
            )
            for split_index in range(n_splits):
                task_splits.append(Split(shape_set, split_index, n_splits))
                current_bytes += OPEN_COST_BYTES + size / n_splits
                if current_bytes >= task_bytes:
                    yield task_splits
                    task_splits = []
                    current_bytes = current_bytes % task_bytes
        if task_splits:
            yield task_splits

    def batches(self, splits: Sequence[Split]) -> Iterator[pa.RecordBatch]:
        """Yield the features of the splits in order, as Arrow batches of a few megabytes each."""
        if not splits:
            return
        readers = storage.map_concurrently(
            self._open, splits, splits[0].shape_set.location
        )
        chunks = (
            chunk
            for split, reader in zip(splits, readers)
            if reader is not None
            for chunk in reader.chunks(
                split.part, split.parts, self.options.limit_per_set
            )
        )
        for chunk_group in coalesce_chunks(chunks):
            block = FeatureBlock(
                chunk_group,
                self.options,
                keep_deleted=model.DELETED in self.schema.names,
            )
            columns = [block.column(column) for column in self.schema]
            # The placeholder column preserves the row count when the schema is empty.
            batch = pa.RecordBatch.from_arrays(
                [*columns, pa.nulls(len(block))], [*self.schema.names, ""]
            )
            yield batch.remove_column(len(columns))

    def _misses_window(self, shape_set: ShapeSet) -> bool:
        if self.options.window is None:
            return False
        if shape_set.shp_size is None:
            return True
        if not self.options.trust_boxes:
            return False
        with naming(f"{shape_set.location}.dbf"), storage.open_file(
            f"{shape_set.location}.shp"
        ) as file:
            return shp.boxes_outside_window(
                np.array(shp.read_header(file, shape_set.shp_size).box),
                self.options.window,
            )

    def _open(self, split: Split) -> ShapeSetReader | None:
        """Open a reader for a split, or return None if the spatial filter prunes the whole set."""
        shape_set = split.shape_set
        if self._misses_window(shape_set):
            return None
        location = shape_set.location
        charset = self._charset(shape_set)
        constants = {
            **parse_partition_values(shape_set.file_path),
            model.FILE: shape_set.file_path,
            model.FEATURE_ID: location.rpartition("/")[2],
            model.CHARSET: charset,
        }
        if shape_set.has_prj and model.PROJECTION in self.schema.names:
            constants[model.PROJECTION] = (
                storage.read(f"{location}.prj").decode(errors="replace").strip()
            )
        dbf_file = storage.open_file(f"{location}.dbf", shape_set.dbf_size)
        reader = ShapeSetReader(
            f"{location}.dbf", dbf_file, charset=charset, constants=constants
        )
        if self.needs_shapes and shape_set.shp_size is not None:
            reader.shp_file = storage.open_file(f"{location}.shp", shape_set.shp_size)
            if split.part and shape_set.has_shx:
                reader.shx_file = storage.open_file(f"{location}.shx")
        return reader

    def _charset(self, shape_set: ShapeSet) -> str:
        if self.options.encoding != DECLARED_ENCODING:
            return self.options.encoding
        declared = (
            storage.read(f"{shape_set.location}.cpg") if shape_set.has_cpg else b""
        )
        return _DECLARABLE_ENCODINGS.get(
            declared.strip().lower().decode(dbf.LATIN_1), dbf.LATIN_1
        )
