"""Decoding of raw shapefile records into Arrow columns.

Archives contain many small sets, so a block decodes the records of many sets in one batch: a column takes
one pass per distinct field definition rather than one per file.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import accumulate, chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField

from mapsheaf import model
from mapsheaf.kernels import ragged, rings, shapes
from mapsheaf.sources import dbf, shp
from mapsheaf.sources.chunks import Chunk, naming
from mapsheaf.sources.conditions import Condition
from mapsheaf.sources.options import ReadOptions
from mapsheaf.sources.schema import get_dbf_field_name

_CELL_MEMBERS = {dbf.WHOLE: "whole", dbf.REAL: "real", dbf.TEXT: "text"}


class _FieldValues(NamedTuple):
    """The rows that share a field definition, with the field's ordinal and raw text in each row."""

    field: dbf.Field
    rows: np.ndarray
    ordinals: np.ndarray
    text: pa.StringArray


class FeatureBlock:
    """The features in a batch of chunks: non-deleted records that match the read's filter and spatial window."""

    def __init__(
        self, chunks: Sequence[Chunk], options: ReadOptions, keep_deleted: bool = False
    ):
        self._chunks, self._options = chunks, options
        self._attributes = np.frombuffer(
            b"".join(chunk.attributes for chunk in chunks), np.uint8
        )
        record_counts = np.array([chunk.n_records for chunk in chunks])
        self._chunk_of_record = ragged.owners(record_counts)
        self._numbers = ragged.concat_ranges(
            np.array([chunk.first + 1 for chunk in chunks]), record_counts
        )
        self._starts = ragged.offsets(
            np.repeat([chunk.header.record_length for chunk in chunks], record_counts)
        )[:-1]
        self._kept, self._chunk_of_row = (
            np.arange(len(self._starts)),
            self._chunk_of_record,
        )

        self._deleted = self._attributes[self._starts] == dbf.DELETED_FLAG
        self._keep(~self._deleted | keep_deleted)
        for or_conditions in options.feature_filter:
            self._keep(self._meeting_any(or_conditions))
        if options.window and options.trust_boxes:
            self._keep(
                ~shp.boxes_outside_window(
                    self._records.stated_boxes(self._kept), options.window
                )
            )
        if options.window:
            self._keep(self._overlaps(options.window))

    def __len__(self) -> int:
        return len(self._kept)

    def column(self, column: StructField) -> pa.Array:
        """Return the values of one column of the read schema."""
        name = get_dbf_field_name(column)
        target_type = to_arrow_type(column.dataType)
        if name in model.GEOMETRY_COLUMNS:
            return self._geometry(
                model.data_type_to_family(column.dataType), name == model.GEOMETRY
            ).cast(target_type)
        if name == model.RECORD:
            return pa.array(self._numbers[self._kept])
        if name == model.FEATURE_ID:
            record_numbers = pa.array(self._numbers[self._kept]).cast(target_type)
            return pc.binary_join_element_wise(
                self.constant(name).cast(target_type), record_numbers, "."
            )
        if name == model.SHAPE_CODE:
            has_no_geometry = self._families == model.NO_FAMILY
            return pa.array(
                self._records.codes[self._kept],
                target_type,
                mask=has_no_geometry[self._chunk_of_row],
            )
        if name == model.DELETED:
            return pa.array(self._deleted[self._kept])
        if name == model.CELLS:
            return self._cells(target_type.value_type).cast(target_type)
        if any(name in chunk.source.constants for chunk in self._chunks):
            return self.constant(name).cast(target_type)
        return self._attribute(name, target_type)

    def constant(self, name: str) -> pa.Array:
        """Return a set-level constant, repeated for each feature of its set."""
        return pa.array(
            [chunk.source.constants.get(name) for chunk in self._chunks]
        ).take(self._chunk_of_row)

    def flat_shapes(self, family: str) -> shapes.Shapes:
        """Return the shapes of one geometry family as flat arrays, with each hole after its shell."""
        family_shapes = self._records.shapes(self._kept, family, self._options.with_z)
        return (
            rings.rings_to_polygons(family_shapes)
            if family == model.POLYGON
            else family_shapes
        )

    @cached_property
    def _families(self) -> np.ndarray:
        return np.array(
            [model.shape_code_to_family(chunk.shape_code) for chunk in self._chunks]
        )

    @cached_property
    def _records(self) -> shp.Records:
        sizes = np.fromiter(
            chain.from_iterable(chunk.shape_sizes for chunk in self._chunks), np.int64
        )
        file_codes = np.array([chunk.shape_code for chunk in self._chunks])[
            self._chunk_of_record
        ]
        records = shp.Records(
            b"".join(chunk.shapes for chunk in self._chunks), sizes, file_codes
        )
        if records.faulty.any():
            first_corrupt = records.faulty.argmax()
            with naming(self._chunks[self._chunk_of_record[first_corrupt]].source.name):
                raise model.CorruptFileError(
                    f"record {self._numbers[first_corrupt]} of the .shp is cut or of another type"
                )
        return records

    def _keep(self, mask: np.ndarray) -> None:
        self._kept, self._starts, self._chunk_of_row = (
            self._kept[mask],
            self._starts[mask],
            self._chunk_of_row[mask],
        )

    def _meeting_any(self, conditions: Sequence[Condition]) -> np.ndarray:
        matches = np.zeros(len(self), bool)
        for condition in conditions:
            for values in self._values(condition.name):
                is_integer = (
                    isinstance(condition.value, int) and values.field.kind == dbf.WHOLE
                )
                target_type = (
                    pa.string()
                    if isinstance(condition.value, str)
                    else pa.int64() if is_integer else pa.float64()
                )
                matches[values.rows] |= condition.mask(
                    self._converted(values, target_type)
                ).to_numpy(zero_copy_only=False)
        return matches

    def _overlaps(self, window: Sequence[float]) -> np.ndarray:
        boxes = self._records.vertices(self._kept, np.ones(len(self), bool)).boxes()
        return np.all(
            (boxes[:, :2] <= window[2:]) & (boxes[:, 2:] >= window[:2]), axis=1
        )

    def _geometry(self, family: str, require_family: bool) -> pa.Array:
        is_other_family = ~np.isin(self._families, (family, model.NO_FAMILY))
        if require_family and is_other_family.any():
            raise ValueError(
                f"Cannot read {self._chunks[is_other_family.argmax()].source.name} as {family} geometry"
            )
        return shapes.to_arrow(self.flat_shapes(family), family)

    @cached_property
    def _layouts(self) -> tuple[np.ndarray, dict[tuple[dbf.Field, str], np.ndarray]]:
        """Each chunk's layout ID, and each field definition's (offset, ordinal) per layout, or zeros if absent."""
        layout_ids: dict[tuple, int] = {}
        layout_keys = (
            (chunk.header.fields, chunk.source.charset) for chunk in self._chunks
        )
        layout_of_chunk = np.array(
            [layout_ids.setdefault(key, len(layout_ids)) for key in layout_keys]
        )
        field_positions: dict[tuple[dbf.Field, str], np.ndarray] = {}
        for (fields, charset), layout_id in layout_ids.items():
            offsets = accumulate((field.width for field in fields), initial=1)
            for ordinal, (field, offset) in enumerate(zip(fields, offsets)):
                if (field, charset) not in field_positions:
                    field_positions[field, charset] = np.zeros(
                        (2, len(layout_ids)), np.int64
                    )
                field_positions[field, charset][:, layout_id] = offset, ordinal
        return layout_of_chunk, field_positions

    def _values(self, name: str | None = None) -> Iterator[_FieldValues]:
        """Yield the raw text of the named field, or of all fields, grouped by field definition."""
        layout_of_chunk, field_positions = self._layouts
        layout_of_row = layout_of_chunk[self._chunk_of_row]
        for (field, charset), (offsets, ordinals) in field_positions.items():
            if name is None or field.name == name:
                rows = np.flatnonzero(offsets[layout_of_row])
                layouts = layout_of_row[rows]
                cells = sliding_window_view(self._attributes, field.width)[
                    self._starts[rows] + offsets[layouts]
                ]
                yield _FieldValues(
                    field, rows, ordinals[layouts], dbf.decode_text(cells, charset)
                )

    def _attribute(self, name: str, target_type: pa.DataType) -> pa.Array:
        value_groups = list(self._values(name))
        converted = [self._converted(values, target_type) for values in value_groups]
        return _scatter(
            converted, [values.rows for values in value_groups], len(self), target_type
        )

    def _converted(self, values: _FieldValues, target_type: pa.DataType) -> pa.Array:
        decoded = dbf.decode(values.text, values.field)
        if decoded.type == target_type:
            return decoded
        if target_type == pa.string():
            return (
                dbf.format_plain_decimals(decoded)
                if values.field.kind == dbf.REAL
                else decoded.cast(target_type)
            )
        if values.field.kind == dbf.TEXT:
            decoded = (
                dbf.parse_reals(decoded)
                if pa.types.is_floating(target_type)
                else dbf.parse_integers(decoded)
            )
        converted = decoded.cast(target_type, safe=False)
        if pa.types.is_floating(target_type):
            return converted
        is_lossy = pc.not_equal(converted.cast(decoded.type, safe=False), decoded)
        if self._options.strict_casts and is_lossy.true_count:
            first_lossy = pc.index(is_lossy, True).as_py()
            source = self._chunks[self._chunk_of_row[values.rows[first_lossy]]].source
            raise ValueError(
                f"{values.field.name} = {decoded[first_lossy]} in {source.name} doesn't fit {target_type}"
            )
        return pc.if_else(is_lossy, None, converted)

    def _cells(self, cell_type: pa.StructType) -> pa.Array:
        field_counts = np.array([len(chunk.header.fields) for chunk in self._chunks])[
            self._chunk_of_row
        ]
        row_offsets = ragged.offsets(field_counts)
        arrays, positions = [], []
        for values in self._values():
            members = [_build_cell_member(member, values) for member in cell_type]
            arrays.append(pa.StructArray.from_arrays(members, fields=list(cell_type)))
            positions.append(row_offsets[values.rows] + values.ordinals)
        return shapes.nest(
            _scatter(arrays, positions, row_offsets[-1], cell_type), field_counts
        )


def _build_cell_member(member: pa.Field, values: _FieldValues) -> pa.Array:
    if member.name in ("name", "kind"):
        return pa.repeat(getattr(values.field, member.name), len(values.rows))
    if member.name == "stored":
        return values.text
    if member.name == _CELL_MEMBERS[values.field.kind]:
        return dbf.decode(values.text, values.field)
    return pa.nulls(len(values.rows), member.type)


def _scatter(
    arrays: list[pa.Array],
    positions: list[np.ndarray],
    length: int,
    target_type: pa.DataType,
) -> pa.Array:
    """Scatter each array to its positions in a single array, with nulls elsewhere. Positions must be ascending."""
    if not arrays:
        return pa.nulls(length, target_type)
    if len(arrays[0]) == length:
        return arrays[0]
    all_positions = np.concatenate(positions)
    take_indices = np.full(length, -1)
    take_indices[all_positions] = np.arange(len(all_positions))
    return pa.concat_arrays(arrays).take(pa.array(take_indices, mask=take_indices < 0))
