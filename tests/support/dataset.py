"""Load a directory of Parquet tables and decode them into plain Python objects."""

import re
from dataclasses import dataclass, field
from functools import cache, cached_property
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import files, plane

GEOMETRY_COLUMN = "__geometry__"


@dataclass(eq=False)
class Set:
    """A parsed shapefile set. ``row`` is the table row of the .dbf; ``parts`` maps each extension to its file bytes."""

    path: str
    row: dict
    parts: dict
    status: str = "sound"
    fields: list = field(default_factory=list)
    records: list = field(default_factory=list)
    code: int | None = None
    box: tuple = (None,) * 4
    shapes: list = field(default_factory=list)

    def __post_init__(self):
        self.stem = self.path.rpartition("/")[2][:-4]
        self.own_layer = self.stem.split("_", 1)[-1]
        region_match = re.search(r"region=(\d+)/", self.path)
        self.region = region_match and int(region_match[1])
        declared_charset = (self.parts.get("cpg") or b"").strip().lower()
        self.charset = {b"utf-8": "UTF-8", b"shift_jis": "Shift_JIS"}.get(
            declared_charset, "ISO-8859-1"
        )
        errors = [
            f"no_{extension}"
            for extension in ("dbf", "shp")
            if extension not in self.parts
        ]
        try:
            self.fields, self.records = files.parse_dbf(self.parts.get("dbf"))
        except files.Damaged:
            errors.append("bad_dbf")
        try:
            self.code, self.box, self.shapes = files.parse_shp(self.parts.get("shp"))
        except files.Damaged:
            errors.append("bad_shp")
        self.family = files.get_shape_family(self.code)
        self.status = [
            *errors,
            "sound" if len(self.records) == len(self.shapes) else "count_mismatch",
        ][0]

    @cached_property
    def features(self):
        features = []
        for record_number, (is_deleted, raw_values) in enumerate(self.records, start=1):
            if not is_deleted:
                values = {
                    dbf_field.name: files.decode(raw_values[dbf_field.name], dbf_field)
                    for dbf_field in self.fields
                }
                features.append(
                    Feature(
                        self,
                        record_number,
                        raw_values,
                        values,
                        self.shapes[record_number - 1][2] if self.shapes else None,
                    )
                )
        return features


@dataclass(eq=False)
class Feature:
    set: Set
    rec: int
    stored: dict
    values: dict
    paths: list | None

    @cached_property
    def geometry(self):
        return files.geometry(self.set.family, self.paths)

    @property
    def origin(self):
        return self.set.path, self.rec

    def __getitem__(self, name):
        return self.geometry if name == GEOMETRY_COLUMN else self.values.get(name)

    def pick(self, column_names):
        return tuple(self[name] for name in column_names.split())


class Dataset:
    def __init__(self, data_dir: Path):
        self.folder = str(data_dir)
        self.table = cache(
            lambda name: pq.read_table(data_dir / f"{name}.parquet").to_pylist()
        )

    @cached_property
    def sets(self):
        return self.sets_in("archive_files")

    def sets_in(self, table_name):
        rows_by_path = {row["file_path"]: row for row in self.table(table_name)}

        def get_component_files(path):
            extensions = (
                ext
                for ext in ("dbf", "shp", "cpg", "prj")
                if path[:-3] + ext in rows_by_path
            )
            return {
                ext: rows_by_path[path[:-3] + ext]["file_bytes"] for ext in extensions
            }

        return [
            Set(path, rows_by_path[path], get_component_files(path))
            for path in sorted(rows_by_path)
            if path.endswith(".dbf")
        ]

    @cached_property
    def deliveries(self):
        groups = {}
        for row in self.table("delivery_files"):
            stem, _, extension = row["file_name"].rpartition(".")
            groups.setdefault((row["delivery_id"], stem), {})[extension] = row
        return [
            Set(
                f"{stem}.dbf",
                {**(rows_by_ext.get("dbf") or rows_by_ext["shp"]), "rows": rows_by_ext},
                {ext: row["file_bytes"] for ext, row in rows_by_ext.items()},
            )
            for (_, stem), rows_by_ext in groups.items()
            if "dbf" in rows_by_ext or "shp" in rows_by_ext
        ]

    def layer_sets(self, layer):
        return [
            shape_set
            for shape_set in self.sets
            if shape_set.path.endswith(f"_{layer}.dbf")
        ]

    def features(self, layer=None):
        return [
            feature
            for shape_set in (self.layer_sets(layer) if layer else self.sets)
            for feature in shape_set.features
        ]

    def sound(self, layer=None):
        return [
            shape_set
            for shape_set in self.deliveries
            if shape_set.status == "sound"
            and shape_set.stem.endswith(f"_{layer}" if layer else "")
        ]

    def once(self, name):
        """Return the rows of a feature table, deduplicated and keyed by ID (the first column)."""
        return {next(iter(row.values())): row for row in self.table(name)}

    def usable(self, name):
        return {
            feature_id: row
            for feature_id, row in self.once(name).items()
            if plane.usable(row[GEOMETRY_COLUMN])
        }

    @cached_property
    def positions(self):
        return {
            place_id: tuple(row[GEOMETRY_COLUMN]["point"][:2])
            for place_id, row in self.usable("places").items()
        }
