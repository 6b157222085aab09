"""Serialization of attribute columns to DBF field definitions and fixed-width text."""

from __future__ import annotations

import datetime
from collections.abc import Sequence
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.types import DecimalType, StructField

from mapsheaf.sources import dbf
from mapsheaf.sources.options import WriteOptions
from mapsheaf.sources.schema import get_dbf_field, get_dbf_field_name

MAX_FIELD_NAME_LENGTH = 10
MAX_FIELD_WIDTH = 255
MAX_RECORD_LENGTH = 65535

# DBF type code, width and decimals for columns without field metadata, sized to fit any value of the type.
_DEFAULT_FIELDS = {
    "string": ("C", 254, 0),
    "tinyint": ("N", 4, 0),
    "smallint": ("N", 6, 0),
    "int": ("N", 11, 0),
    "bigint": ("N", 20, 0),
    "float": ("F", 24, 15),
    "double": ("F", 24, 15),
    "boolean": ("L", 1, 0),
    "date": ("D", 8, 0),
}


def to_dbf_fields(columns: Sequence[StructField]) -> list[dbf.Field]:
    """Map each column to a DBF field. Raise an error if the format can't store the schema."""
    fields = [_to_dbf_field(column) for column in columns]
    if len({field.name for field in fields}) < len(fields):
        raise ValueError("Field names must be distinct")
    if dbf.record_length(fields) > MAX_RECORD_LENGTH:
        raise ValueError(f"A record can't be longer than {MAX_RECORD_LENGTH} bytes")
    return fields


def encode(values: pa.Array, field: dbf.Field, options: WriteOptions) -> np.ndarray:
    """Encode values as a byte matrix with one fixed-width row each. Nulls are blank, or '?' in logical fields."""
    if field.letter in "NF":
        text = (
            _format_reals(values, field)
            if pa.types.is_floating(values.type)
            else values.cast(pa.string())
        )
    elif field.letter == "L":
        text = pc.if_else(values.cast(pa.bool_()), "T", "F").fill_null("?")
    elif field.letter == "D":
        text = _format_dates(values.cast(pa.date32()))
    else:
        text = _encode_text(values.cast(pa.string()), field, options)
    text = text.fill_null("")
    overflow_index = pc.index(
        pc.greater(pc.binary_length(text), field.width), True
    ).as_py()
    if overflow_index >= 0:
        raise ValueError(
            f"{values[overflow_index].as_py()!r} doesn't fit the {field.width} bytes of {field.name}"
        )
    padded = (pc.ascii_lpad if field.letter in "NF" else pc.ascii_rpad)(
        text, field.width
    )
    return np.frombuffer(
        padded.buffers()[2], np.uint8, len(text) * field.width
    ).reshape(len(text), field.width)


def _to_dbf_field(column: StructField) -> dbf.Field:
    name = get_dbf_field_name(column)
    data_type = column.dataType
    if not 0 < len(name) <= MAX_FIELD_NAME_LENGTH or max(map(ord, name)) > 0xFF:
        raise ValueError(
            f"Field name {name!r} must be 1 to {MAX_FIELD_NAME_LENGTH} bytes of {dbf.LATIN_1}"
        )
    if isinstance(data_type, DecimalType):
        default = dbf.Field(
            name, "N", data_type.precision + len("-0."), data_type.scale
        )
    elif data_type.simpleString() in _DEFAULT_FIELDS:
        default = dbf.Field(name, *_DEFAULT_FIELDS[data_type.simpleString()])
    else:
        raise TypeError(
            f"Cannot write column {column.name} of type {data_type.simpleString()} to a .dbf"
        )
    declared = get_dbf_field(column)
    if declared is None or declared.kind != default.kind or default.letter in "DL":
        return default
    if declared.width > MAX_FIELD_WIDTH:
        raise ValueError(f"Field {name} can't be wider than {MAX_FIELD_WIDTH} bytes")
    return declared


def _encode_text(
    values: pa.StringArray, field: dbf.Field, options: WriteOptions
) -> pa.StringArray:
    """Encode text in the target encoding, with '?' for unsupported characters. Truncation never splits a character."""

    def transcode(utf8: bytes) -> bytes:
        encoded = utf8.decode().encode(options.encoding, "replace")
        if options.truncate_text and len(encoded) > field.width:
            return (
                encoded[: field.width]
                .decode(options.encoding, "ignore")
                .encode(options.encoding)
            )
        return encoded

    encoded = dbf.apply_where(
        values.view(pa.binary()), pc.invert(pc.string_is_ascii(values)), transcode
    )
    if options.truncate_text:
        encoded = pc.binary_slice(encoded, 0, field.width)
    return encoded.view(pa.string())


def _format_dates(dates: pa.Date32Array) -> pa.StringArray:
    in_range = pc.and_(
        pc.greater_equal(dates, datetime.date.min),
        pc.less_equal(dates, datetime.date.max),
    )
    return pc.replace_substring(
        pc.if_else(in_range, dates, None).cast(pa.string()), "-", ""
    )


def _format_reals(values: pa.Array, field: dbf.Field) -> pa.StringArray:
    """Format floats as their shortest round-trip text, zero-padded to the field's decimals if the width allows."""
    text = pc.if_else(pc.is_finite(values), values, None).cast(pa.string())
    if field.decimals:
        with_point = pc.if_else(
            pc.match_substring(text, "."),
            text,
            pc.binary_join_element_wise(text, ".", ""),
        )
        padded_length = pc.add(pc.find_substring(with_point, "."), 1 + field.decimals)
        zeros = pc.binary_repeat(
            "0",
            pc.max_element_wise(
                pc.subtract(padded_length, pc.binary_length(with_point)), 0
            ),
        )
        can_pad = pc.and_not(
            pc.less_equal(padded_length, field.width), pc.match_substring(text, "e")
        )
        text = pc.if_else(
            can_pad, pc.binary_join_element_wise(with_point, zeros, ""), text
        )
    return dbf.apply_where(
        text,
        pc.greater(pc.binary_length(text), field.width),
        lambda value: _format_real_to_fit(value, field),
    )


def _format_real_to_fit(text: str, field: dbf.Field) -> str:
    """Return an exact representation if one fits the field, otherwise the value rounded to the field's decimals."""
    number = Decimal(text).normalize()
    sign, digits, exponent = number.as_tuple()
    candidates = (
        f"{abs(number):f}".lstrip("0") or "0",
        f"{''.join(map(str, digits))}e{exponent}",
    )
    exact = "-" * sign + min(candidates, key=len)
    return exact if len(exact) <= field.width else f"{number:.{field.decimals}f}"
