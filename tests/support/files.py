"""Reference shapefile encoder and parser that follow the published specification one value at a time."""

import datetime
import re
import struct
from typing import NamedTuple

from tests.support import plane

SHAPE_FAMILIES = {1: "point", 3: "polyline", 5: "polygon", 8: "multipoint"}


class Damaged(Exception):
    pass


class Field(NamedTuple):
    name: str
    letter: str
    width: int
    decimals: int = 0

    @property
    def kind(self):
        return (
            "bigint"
            if self.letter == "N" and not self.decimals
            else "double" if self.letter in "NF" else "string"
        )


def get_shape_family(code):
    return (
        SHAPE_FAMILIES.get(code % 10, "none")
        if code is not None and 0 < code < 30
        else "none"
    )


def make_dbf(fields, records, deleted=(), closed=True):
    """Build a .dbf file. ``records`` hold raw field text; ``deleted`` lists 1-based record numbers."""
    fields = [Field(*field) for field in fields]
    sizes = (
        len(records),
        33 + 32 * len(fields),
        1 + sum(field.width for field in fields),
    )
    header = struct.pack("<BBBBIHH20x", 3, 124, 1, 1, *sizes)
    for name, field_type, width, decimals in fields:
        header += (
            name.encode("latin-1").ljust(11, b"\0")
            + field_type.encode()
            + bytes([0, 0, 0, 0, width, decimals])
            + bytes(14)
        )
    chunks = [header, b"\r"]
    for record_number, record in enumerate(records, start=1):
        chunks.append(b"*" if record_number in deleted else b" ")
        for field, value in zip(fields, record, strict=True):
            raw_value = (
                value if isinstance(value, bytes) else str(value).encode("latin-1")
            )[: field.width]
            chunks.append(
                raw_value.rjust(field.width)
                if field.letter in "NF"
                else raw_value.ljust(field.width)
            )
    return b"".join(chunks) + b"\x1a" * closed


def make_shp(code, shapes, measures=False, box=None):
    """Build the .shp and .shx files for ``shapes``, each of which is None or a list of paths."""
    contents = [_encode_shape_record(code, paths, measures) for paths in shapes]
    box = (
        box
        or plane.box(
            [vertex for paths in shapes for path in paths or [] for vertex in path]
        )
        or (0, 0, 0, 0)
    )
    records, index_entries, offset_words = [], [], 50
    for record_number, content in enumerate(contents, start=1):
        records.append(struct.pack(">ii", record_number, len(content) // 2) + content)
        index_entries.append(struct.pack(">ii", offset_words, len(content) // 2))
        offset_words += 4 + len(content) // 2
    bodies = b"".join(records), b"".join(index_entries)
    return [
        struct.pack(">i20xi", 9994, 50 + len(body) // 2)
        + struct.pack("<ii4d32x", 1000, code, *box)
        + body
        for body in bodies
    ]


def make_set(stem, fields, records, code=None, shapes=(), deleted=(), **shp_options):
    """Build the files of one shapefile set, keyed by file name."""
    files = {f"{stem}.dbf": make_dbf(fields, records, deleted)}
    if code is not None:
        files[f"{stem}.shp"], files[f"{stem}.shx"] = make_shp(
            code, shapes, **shp_options
        )
    return files


def save(output_dir, *file_sets):
    for files in file_sets:
        for name, content in files.items():
            (output_dir / name).parent.mkdir(parents=True, exist_ok=True)
            (output_dir / name).write_bytes(content)
    return str(output_dir)


def parse_dbf(data):
    """Parse a .dbf file into its fields and, per record, a deletion flag and trimmed bytes keyed by field name."""
    if data is None or len(data) < 32:
        raise Damaged
    n_records, header_size, record_size = struct.unpack_from("<IHH", data, 4)
    fields, offset = [], 32
    while data[offset : offset + 1] != b"\r":
        if offset + 32 >= min(header_size, len(data)):
            raise Damaged
        fields.append(
            Field(
                data[offset : offset + 11].split(b"\0")[0].decode("latin-1"),
                chr(data[offset + 11]),
                *data[offset + 16 : offset + 18],
            )
        )
        offset += 32
    has_unique_names = len({field.name for field in fields}) == len(fields)
    if (
        not has_unique_names
        or sum(field.width for field in fields) != record_size - 1
        or len(data) < header_size + n_records * record_size
    ):
        raise Damaged
    records = []
    for record_start in range(
        header_size, header_size + n_records * record_size, record_size
    ):
        offset, raw_values = record_start + 1, {}
        for field in fields:
            raw_values[field.name] = data[offset : offset + field.width].strip(b" \0")
            offset += field.width
        records.append((data[record_start] == ord("*"), raw_values))
    return fields, records


def decode(raw_value, field):
    text = raw_value.decode("latin-1")
    if field.kind == "bigint":
        return (
            int(text)
            if re.fullmatch(r"[+-]?[0-9]+", text) and -(2**63) <= int(text) < 2**63
            else None
        )
    if field.kind == "double":
        return (
            float(text)
            if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text)
            else None
        )
    if field.letter == "L":
        return (
            "true"
            if text in list("TtYy")
            else "false" if text in list("FfNn") else None
        )
    if field.letter == "D":
        try:
            return (
                datetime.date.fromisoformat(text).isoformat()
                if re.fullmatch("[0-9]{8}", text)
                else None
            )
        except ValueError:
            return None
    return text


def parse_shp(data):
    """Parse a .shp file into its shape type code, header bounding box and records.

    Each record is ``(offset, length, paths)``, with the offset and length in 16-bit words.
    """
    if (
        data is None
        or len(data) < 100
        or struct.unpack_from(">i20xi", data) != (9994, len(data) / 2)
    ):
        raise Damaged
    code, *box = struct.unpack_from("<i4d", data, 32)
    records, offset = [], 100
    try:
        while offset < len(data):
            (length_words,) = struct.unpack_from(">4xI", data, offset)
            (content,) = struct.unpack_from(f"{2 * length_words}s", data, offset + 8)
            records.append((offset // 2, length_words, _paths(code, content)))
            offset += 8 + 2 * length_words
    except struct.error:
        raise Damaged from None
    return code, tuple(box), records


def geometry(family, paths, dimensions=2):
    """Convert a record's paths to the corresponding geometry column value."""
    if paths is None:
        return None
    paths = [[list(vertex[:dimensions]) for vertex in path] for path in paths]
    if family == "polygon":
        return plane.nested(paths)
    return (
        {"lines": paths}
        if family == "polyline"
        else {"points": paths[0]} if family == "multipoint" else {"point": paths[0][0]}
    )


def _encode_shape_record(code, paths, measures):
    if paths is None:
        return bytes(4)
    family = get_shape_family(code)
    vertices = [vertex for path in paths for vertex in path]
    data = struct.pack("<i", code)
    if family != "point":
        data += struct.pack("<4d", *(plane.box(vertices) or (0, 0, 0, 0)))
        part_starts = [
            sum(map(len, paths[:part_index])) for part_index in range(len(paths))
        ]
        header_values = (
            [len(vertices)]
            if family == "multipoint"
            else [len(paths), len(vertices), *part_starts]
        )
        data += struct.pack(f"<{len(header_values)}i", *header_values)
    data += b"".join(struct.pack("<2d", *vertex[:2]) for vertex in vertices)
    z_arrays = [[vertex[2] for vertex in vertices]] if 10 < code < 20 else []
    for values in z_arrays + [[77.0] * len(vertices)] * measures:
        values = values if family == "point" else [min(values), max(values), *values]
        data += struct.pack(f"<{len(values)}d", *values)
    return data


def _paths(header_shape_code, content):
    (code,) = struct.unpack_from("<i", content)
    if code not in (0, header_shape_code):
        raise Damaged
    family = get_shape_family(code)
    if family == "none":
        return None
    part_starts, n_points, offset = [0], 1, 4
    if family == "multipoint":
        (n_points,), offset = struct.unpack_from("<i", content, 36), 40
    elif family != "point":
        n_parts, n_points = struct.unpack_from("<ii", content, 36)
        part_starts, offset = (
            struct.unpack_from(f"<{n_parts}i", content, 44),
            44 + 4 * n_parts,
        )
    xy_values = struct.unpack_from(f"<{2 * n_points}d", content, offset)
    axes = [xy_values[::2], xy_values[1::2]]
    if 10 < code < 20:
        axes.append(
            struct.unpack_from(
                f"<{n_points}d",
                content,
                offset + 16 * n_points + 16 * (family != "point"),
            )
        )
    vertices = list(zip(*axes))
    return [
        vertices[start:stop]
        for start, stop in zip(part_starts, [*part_starts[1:], n_points])
    ]
