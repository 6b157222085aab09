"""Parse and validate the options of the ``shape`` format. Option names are case-insensitive."""

from __future__ import annotations

import codecs
import json
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from mapsheaf.model import GEOMETRY
from mapsheaf.sources import storage
from mapsheaf.sources.conditions import Condition
from mapsheaf.sources.dbf import LATIN_1
from mapsheaf.sources.listing import Paths, ShapeSetSearch

FORMAT_NAME = "shape"
DECLARED_ENCODING = "cpg"
FORMAT_LIMIT_BYTES = 2_000_000_000


@dataclass(frozen=True)
class ReadOptions:
    """Parsed read options. See the README for what each option does."""

    layer: str | None = None
    base_path: str | None = None
    ignore_missing_paths: bool = False
    packages: bool = False
    folder_filter: tuple[Condition, ...] = ()
    columns: tuple[str, ...] | None = None
    geometry: bool = True
    mixed_geometry: bool = False
    provenance: bool = False
    feature_id: bool = False
    projection: bool = False
    include_deleted: bool = False
    encoding: str = LATIN_1
    with_z: bool = False
    window: tuple[float, ...] | None = None
    trust_boxes: bool = True
    feature_filter: tuple[tuple[Condition, ...], ...] = ()
    limit_per_set: int | None = None
    strict_casts: bool = True
    max_partition_bytes: int = 128 << 20
    min_partitions: int = 8
    index: str | None = None
    ledger: str | None = None
    discover: bool = True
    max_batch_bytes: int = 64 << 30

    @property
    def wants_geometry(self) -> bool:
        """Whether an inferred schema should include the geometry column."""
        return self.geometry and (self.columns is None or GEOMETRY in self.columns)

    def search(self, paths: Paths) -> ShapeSetSearch:
        """Create a search for the sets under ``paths`` that match these options."""
        return ShapeSetSearch(
            paths,
            self.layer,
            self.base_path,
            self.ignore_missing_paths,
            self.folder_filter,
            self.packages,
        )

    @classmethod
    def parse(cls, options: Mapping[str, Any]) -> ReadOptions:
        parser = _OptionParser(options)
        encoding = parser.get("encoding", cls.encoding)
        bbox = parser.sequence("bbox")
        if bbox is not None and len(bbox) != 4:
            raise ValueError("Option bbox must be x_min, y_min, x_max, y_max")
        return cls(
            layer=parser.get("shapeType"),
            base_path=parser.get("basePath"),
            ignore_missing_paths=parser.flag(
                "ignoreMissingPaths", cls.ignore_missing_paths
            ),
            packages=parser.flag("packages", cls.packages),
            folder_filter=tuple(
                map(Condition.of, parser.sequence("folderFilter") or ())
            ),
            columns=parser.sequence("columns"),
            geometry=parser.flag("geometry", cls.geometry),
            mixed_geometry=parser.flag("mixedGeometry", cls.mixed_geometry),
            provenance=parser.flag("provenance", cls.provenance),
            feature_id=parser.flag("featureId", cls.feature_id),
            projection=parser.flag("projection", cls.projection),
            include_deleted=parser.flag("includeDeleted", cls.include_deleted),
            encoding=(
                DECLARED_ENCODING
                if encoding.lower() == DECLARED_ENCODING
                else _charset(encoding)
            ),
            with_z=parser.three_dimensional(),
            window=bbox and tuple(map(float, bbox)),
            trust_boxes=parser.flag("trustBoxes", cls.trust_boxes),
            feature_filter=tuple(
                map(_parse_or_conditions, parser.sequence("featureFilter") or ())
            ),
            limit_per_set=parser.positive("limitPerSet", cls.limit_per_set),
            strict_casts=parser.flag("strictCasts", cls.strict_casts),
            max_partition_bytes=parser.positive(
                "maxPartitionBytes", cls.max_partition_bytes
            ),
            min_partitions=parser.positive("minPartitions", cls.min_partitions),
            index=parser.get("index"),
            ledger=parser.get("ledger"),
            discover=parser.flag("discover", cls.discover),
            max_batch_bytes=parser.positive("maxBytesPerTrigger", cls.max_batch_bytes),
        )


@dataclass(frozen=True)
class WriteOptions:
    """Parsed write options. See the README for what each option does."""

    path: str
    layer: str | None = None
    encoding: str = LATIN_1
    with_z: bool = False
    truncate_text: bool = False
    projection: str | None = None
    max_file_bytes: int = 256_000_000
    staging: str | None = None

    @classmethod
    def parse(cls, options: Mapping[str, Any]) -> WriteOptions:
        parser = _OptionParser(options)
        if not parser.get("path"):
            raise ValueError("A folder to write to is required")
        max_file_bytes = parser.positive("maxFileBytes", cls.max_file_bytes)
        if max_file_bytes > FORMAT_LIMIT_BYTES:
            raise ValueError(
                f"Option maxFileBytes can't pass the format's limit of {FORMAT_LIMIT_BYTES}"
            )
        return cls(
            path=storage.normalize(parser.get("path")),
            layer=parser.get("shapeType"),
            encoding=_charset(parser.get("encoding", cls.encoding)),
            with_z=parser.three_dimensional(),
            truncate_text=parser.flag("truncateText", cls.truncate_text),
            projection=parser.get("prj"),
            max_file_bytes=max_file_bytes,
            staging=parser.get("staging"),
        )


def format_option_value(value: Any) -> str:
    """Serialize a Python value as a Spark option string. Lists and tuples are encoded as JSON."""
    return json.dumps(list(value)) if isinstance(value, (list, tuple)) else str(value)


class _OptionParser:
    def __init__(self, options: Mapping[str, Any]):
        self._text = {
            name.lower(): format_option_value(value)
            for name, value in options.items()
            if value is not None
        }

    def get(self, name: str, default: str | None = None) -> str | None:
        return self._text.get(name.lower(), default)

    def flag(self, name: str, default: bool) -> bool:
        return self._one_of(name, ("true", "false"), str(default)) == "true"

    def three_dimensional(self) -> bool:
        return self._one_of("dimensions", ("2", "3"), "2") == "3"

    def positive(self, name: str, default: int | None) -> int | None:
        text = self.get(name)
        if text is None:
            return default
        if not text.isdecimal() or int(text) < 1:
            raise ValueError(
                f"Option {name} must be a positive whole number, not {text!r}"
            )
        return int(text)

    def sequence(self, name: str) -> tuple | None:
        """Parse an option given as a JSON array or as comma-separated values."""
        text = self.get(name)
        if text is None:
            return None
        return tuple(
            json.loads(text)
            if text.startswith("[")
            else map(str.strip, text.split(","))
        )

    def _one_of(self, name: str, allowed: tuple[str, ...], default: str) -> str:
        text = self.get(name, default).lower()
        if text not in allowed:
            raise ValueError(
                f"Option {name} must be {' or '.join(allowed)}, not {text!r}"
            )
        return text


def _parse_or_conditions(given: list) -> tuple[Condition, ...]:
    """Parse a single condition or a list of conditions combined with OR."""
    return (
        (Condition.of(given),)
        if given and isinstance(given[0], str)
        else tuple(map(Condition.of, given))
    )


def _charset(name: str) -> str:
    return LATIN_1 if codecs.lookup(name).name == codecs.lookup(LATIN_1).name else name
