"""The dBASE attribute table: header parsing and encoding, and vectorized decoding of fixed-width columns."""

from __future__ import annotations

import datetime
import struct
from collections.abc import Callable, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from mapsheaf.model import CorruptFileError

LATIN_1 = "ISO-8859-1"
WHOLE, REAL, TEXT = "bigint", "double", "string"
DELETED_FLAG = ord("*")
END_OF_FILE = b"\x1a"

_PREAMBLE = struct.Struct("<B3BIHH20x")
_DESCRIPTOR = struct.Struct("<11sc4xBB14x")
_HEADER_TERMINATOR = b"\r"
_VERSION = 3
_PADDING = " \0"
_REAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_MAX_SAFE_DIGITS = 18

# Maps the valid characters of a logical field to their decoded values.
_LOGICAL_VALUES = {**dict.fromkeys("TtYy", "true"), **dict.fromkeys("FfNn", "false")}


class Field(NamedTuple):
    name: str
    letter: str
    width: int
    decimals: int

    @property
    def kind(self) -> str:
        """The Spark type name of the field's values."""
        if self.letter == "N" and self.decimals == 0:
            return WHOLE
        return REAL if self.letter in "NF" else TEXT


class Header(NamedTuple):
    n_records: int
    length: int
    record_length: int
    fields: tuple[Field, ...]


def read_header(file: pa.NativeFile, file_size: int) -> Header:
    """Read the header and validate it against the total file size."""
    if file_size < _PREAMBLE.size:
        raise CorruptFileError("the .dbf header is incomplete")
    *_, n_records, header_length, record_length = _PREAMBLE.unpack(
        file.read_at(_PREAMBLE.size, 0)
    )
    fields = _parse_fields(
        file.read_at(header_length, 0)[_PREAMBLE.size :], record_length
    )
    if file_size < header_length + n_records * record_length:
        raise CorruptFileError(f"the .dbf is too short for its {n_records} records")
    return Header(n_records, header_length, record_length, fields)


def encode_header(fields: Sequence[Field], n_records: int) -> bytes:
    """Encode the header of a table with the given fields, using today as the last-update date."""
    descriptors = b"".join(
        _DESCRIPTOR.pack(
            name.encode(LATIN_1), type_code.encode(LATIN_1), width, decimals
        )
        for name, type_code, width, decimals in fields
    )
    today = datetime.date.today()
    sizes = (n_records, _PREAMBLE.size + len(descriptors) + 1, record_length(fields))
    preamble = _PREAMBLE.pack(
        _VERSION, today.year - 1900, today.month, today.day, *sizes
    )
    return preamble + descriptors + _HEADER_TERMINATOR


def record_length(fields: Sequence[Field]) -> int:
    """Return the size of one record in bytes, including its deletion flag."""
    return 1 + sum(field.width for field in fields)


def decode_text(cells: np.ndarray, charset: str) -> pa.StringArray:
    """Trim and decode a matrix of bytes that has one row per value."""
    count, width = cells.shape
    offsets = np.arange(count + 1, dtype=np.int32) * width
    padded = pa.StringArray.from_buffers(
        count, pa.py_buffer(offsets), pa.py_buffer(cells.ravel())
    )
    trimmed = pc.ascii_trim(padded, _PADDING)
    if cells.max(initial=0) < 0x80:
        return trimmed
    if charset != LATIN_1:
        return pa.array(
            [
                value.decode(charset, "replace")
                for value in trimmed.view(pa.binary()).to_pylist()
            ]
        )
    # Each non-ASCII Latin-1 byte takes two bytes in UTF-8, so the whole column can be transcoded at once.
    offsets = np.frombuffer(trimmed.buffers()[1], np.int32, count + 1)
    data = np.frombuffer(trimmed.buffers()[2], np.uint8, offsets[-1])
    offsets = (offsets + np.searchsorted(np.flatnonzero(data >= 0x80), offsets)).astype(
        np.int32
    )
    utf8_data = data.tobytes().decode(LATIN_1).encode()
    return pa.StringArray.from_buffers(
        count, pa.py_buffer(offsets), pa.py_buffer(utf8_data)
    )


def decode(text: pa.StringArray, field: Field) -> pa.Array:
    """Parse stored text according to the field type. Blank or unparsable values become null, except in text fields."""
    if field.kind == WHOLE:
        return parse_integers(text)
    if field.kind == REAL:
        return parse_reals(text)
    if field.letter == "D":
        return _parse_dates(text)
    if field.letter == "L":
        return pa.array(_LOGICAL_VALUES.values()).take(
            pc.index_in(text, pa.array(_LOGICAL_VALUES.keys()))
        )
    return text


def parse_integers(text: pa.StringArray) -> pa.Int64Array:
    def null_on_overflow(digits: str) -> str | None:
        return str(int(digits)) if -(2**63) <= int(digits) < 2**63 else None

    numbers = _null_invalid_numbers(text, r"^[+-]?[0-9]+$")
    return apply_where(
        numbers,
        pc.greater(pc.binary_length(numbers), _MAX_SAFE_DIGITS),
        null_on_overflow,
    ).cast(pa.int64())


def parse_reals(text: pa.StringArray) -> pa.DoubleArray:
    return _null_invalid_numbers(text, _REAL_PATTERN).cast(pa.float64())


def format_plain_decimals(values: pa.Array) -> pa.StringArray:
    """Format floats as the shortest strings that round-trip, with no exponent and at least one decimal place."""
    text = values.cast(pa.string())
    text = apply_where(
        text,
        pc.match_substring(text, "e"),
        lambda value: np.format_float_positional(float(value)),
    )
    return pc.replace_substring_regex(text, r"^(-?[0-9]+)\.?$", r"\1.0")


def apply_where(values: pa.Array, mask: pa.BooleanArray, func: Callable) -> pa.Array:
    """Apply a Python function to the values selected by ``mask``, which are expected to be few."""
    mask = mask.fill_null(False)
    if not mask.true_count:
        return values
    replacements = pa.array(
        [func(value) for value in values.filter(mask).to_pylist()], values.type
    )
    return pc.replace_with_mask(values, mask, replacements)


@lru_cache(maxsize=4096)
def _parse_fields(descriptors: bytes, stated_record_length: int) -> tuple[Field, ...]:
    n_fields = descriptors[:: _DESCRIPTOR.size].find(_HEADER_TERMINATOR)
    if n_fields < 0:
        raise CorruptFileError("the .dbf header is incomplete")
    fields = tuple(
        Field(
            name.partition(b"\0")[0].decode(LATIN_1),
            type_code.decode(LATIN_1),
            width,
            decimals,
        )
        for name, type_code, width, decimals in _DESCRIPTOR.iter_unpack(
            descriptors[: n_fields * _DESCRIPTOR.size]
        )
    )
    if len({field.name for field in fields}) < n_fields:
        raise CorruptFileError("the .dbf repeats a field name")
    if record_length(fields) != stated_record_length:
        raise CorruptFileError(
            "the field widths of the .dbf don't add up to its record length"
        )
    return fields


def _null_invalid_numbers(text: pa.StringArray, pattern: str) -> pa.StringArray:
    """Replace non-matching values with null and strip the leading plus sign, which Arrow's casts reject."""
    return pc.ascii_ltrim(
        pc.if_else(pc.match_substring_regex(text, pattern), text, None), "+"
    )


def _parse_dates(text: pa.StringArray) -> pa.StringArray:
    digits = (
        _null_invalid_numbers(text, r"^[0-9]{8}$")
        .cast(pa.int64())
        .fill_null(0)
        .to_numpy()
    )
    year = digits // 10000
    month = digits // 100 % 100
    day = digits % 100
    months = ((year - 1970) * 12 + month - 1).astype("datetime64[M]")
    days = months.astype("datetime64[D]") + (day - 1)
    is_valid = (
        (year >= 1)
        & (month >= 1)
        & (month <= 12)
        & (days.astype("datetime64[M]") == months)
    )
    return pa.array(days, mask=~is_valid).cast(pa.string())
