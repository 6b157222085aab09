"""Resolve folders, glob patterns and file names to shapefile sets.

A set is a ``.dbf`` plus the files with the same stem in the same folder. Folders are listed one at
a time, so the traversal can run in one process for a small archive or in Spark tasks for a large one.
"""

from __future__ import annotations

import fnmatch
import math
import os
import re
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice
from typing import NamedTuple
from urllib.parse import unquote

from mapsheaf.sources import storage
from mapsheaf.sources.conditions import Condition

Paths = str | os.PathLike | Sequence[str | os.PathLike]

EXTENSIONS = (".dbf", ".shp", ".shx", ".prj", ".cpg")

# Limits for single-process listing. Above these, listing is distributed across Spark tasks.
LOCAL_ENTRY_LIMIT = 200_000
LOCAL_FOLDER_LIMIT = 4_000

_WILDCARD_PATTERN = re.compile(r"[*?\[]")
_BRACE_PATTERN = re.compile(r"\{([^{}]*)\}")
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


class ShapeSet(NamedTuple):
    """A shapefile set. ``location`` is its full path without extension; ``file_path`` is its base-relative .dbf path."""

    location: str
    file_path: str
    dbf_size: int
    shp_size: int | None
    has_shx: bool
    has_prj: bool
    has_cpg: bool


class ListingTarget(NamedTuple):
    """A folder to list, with an optional glob pattern that paths under it must match.

    If ``pattern`` is None, ``path`` is a single file instead. A ``crowded`` folder is too large to list
    in memory, so its entries are streamed and each matching file becomes a separate target.
    """

    path: str
    pattern: str | None
    crowded: bool = False


class ListingResult(NamedTuple):
    sets: list[ShapeSet]
    further: Iterable[ListingTarget]
    n_entries: int


class ShapeSetSearch:
    """Finds the sets of one layer, or of all layers, under the given paths.

    ``key=value`` partition folders that fail ``folder_filter`` are pruned. ZIP packages are searched only if a path
    or pattern names them, unless ``packages`` is set, in which case all of them are searched.
    """

    def __init__(
        self,
        paths: Paths,
        layer: str | None = None,
        base_path: str | None = None,
        missing_ok: bool = False,
        folder_filter: Sequence[Condition] = (),
        packages: bool = False,
    ):
        self._folder_filter = folder_filter
        self._packages = packages
        self.suffix = ".dbf" if layer is None else f"_{layer}.dbf"
        self.starts = [
            target
            for path in to_path_list(paths)
            for target in _resolve_initial_targets(storage.normalize(path), missing_ok)
        ]
        self.base = (
            storage.normalize(base_path)
            if base_path
            else _find_common_folder(self.starts)
        )
        for start in self.starts:
            if not f"{start.path}/".startswith(f"{self.base.rstrip('/')}/"):
                raise ValueError(f"{start.path} is not below the base path {self.base}")

    def look(self, target: ListingTarget) -> ListingResult:
        """List one target and return the sets found and the targets to list next."""
        if target.pattern is None:
            return ListingResult(self._named_set(target.path), [], 1)
        entry_iter = storage.iter_entries(target.path)
        if target.crowded:
            return ListingResult([], self._visits_below(target, entry_iter), 0)
        is_eager_listing = storage.is_remote(target.path) or storage.is_zip_path(
            target.path
        )
        entries = list(
            entry_iter
            if is_eager_listing
            else islice(entry_iter, LOCAL_ENTRY_LIMIT + 1)
        )
        if len(entries) > LOCAL_ENTRY_LIMIT and not is_eager_listing:
            return ListingResult([], [target._replace(crowded=True)], len(entries))

        sizes = {name: size for name, is_folder, size in entries if not is_folder}
        children = list(self._visits_below(target, entries))
        sets = [
            self._set(target.path, child.path.rpartition("/")[2], sizes)
            for child in children
            if child.pattern is None
        ]
        return ListingResult(
            sets,
            [child for child in children if child.pattern is not None],
            len(entries),
        )

    def sets(self) -> list[ShapeSet]:
        """List all sets in the current process, sorted by path."""
        return self._walk(math.inf, math.inf).sets

    def first_steps(self) -> ListingResult:
        """List up to the single-process limits. ``further`` is empty if the listing is complete."""
        return self._walk(LOCAL_ENTRY_LIMIT, LOCAL_FOLDER_LIMIT)

    def _walk(self, entry_limit: float, folder_limit: float) -> ListingResult:
        sets, pending, n_entries, n_visited = [], deque(self.starts), 0, 0
        while (
            pending
            and n_entries <= entry_limit
            and n_visited + len(pending) <= folder_limit
        ):
            targets = [
                pending.popleft()
                for _ in range(min(len(pending), storage.MAX_CONCURRENT_REQUESTS))
            ]
            for result in storage.map_concurrently(self.look, targets, self.base):
                sets += result.sets
                pending += result.further
                n_entries += result.n_entries
            n_visited += len(targets)
        return ListingResult(
            sorted(sets, key=lambda shape_set: shape_set.file_path),
            list(pending),
            n_entries,
        )

    def _visits_below(
        self, target: ListingTarget, entries: Iterable[tuple[str, bool, int | None]]
    ) -> Iterator[ListingTarget]:
        """Yield a target for each matching subfolder, ZIP package and file in a folder's entries."""
        segment, _, rest = target.pattern.partition("/")
        matches = re.compile(fnmatch.translate(segment or "*")).match
        include_files = not rest and self._passes(target.path)
        include_packages = (
            self._packages or segment.endswith(storage.ZIP_EXTENSION)
        ) and not storage.is_zip_path(target.path)
        for name, is_folder, _ in (entry for entry in entries if matches(entry[0])):
            if is_folder:
                if not _is_hidden(name) and self._passes(
                    path := storage.safe_join(target.path, name), so_far=True
                ):
                    yield ListingTarget(path, rest)
            elif include_packages and name.endswith(storage.ZIP_EXTENSION):
                yield ListingTarget(storage.safe_join(target.path, f"{name}!"), rest)
            elif include_files and name.endswith(self.suffix):
                yield ListingTarget(storage.safe_join(target.path, name), None)

    def _passes(self, folder: str, so_far: bool = False) -> bool:
        """Return whether a folder matches the filter or, with ``so_far``, whether a subfolder still could."""
        values = (
            parse_partition_values(f"{folder[len(self.base) :]}/")
            if self._folder_filter
            else {}
        )
        return all(
            cond.holds_for(values[cond.name]) if cond.name in values else so_far
            for cond in self._folder_filter
        )

    def _named_set(self, path: str) -> list[ShapeSet]:
        folder, _, name = path.rpartition("/")
        if not name.endswith(self.suffix) or not self._passes(folder):
            return []
        siblings = map(
            storage.info,
            {
                path,
                *(path.removesuffix(".dbf") + extension for extension in EXTENSIONS),
            },
        )
        return [
            self._set(
                folder,
                name,
                {file.base_name: file.size for file in siblings if file.is_file},
            )
        ]

    def _set(self, folder: str, name: str, sizes: dict[str, int | None]) -> ShapeSet:
        def get_size(file_name: str) -> int | None:
            if file_name in sizes and sizes[file_name] is None:
                return storage.info(f"{folder}/{file_name}").size
            return sizes.get(file_name)

        stem = name.removesuffix(".dbf")
        relative_path = f"{folder}/{name}"[len(self.base) :].lstrip("/")
        sidecar_flags = (stem + extension in sizes for extension in EXTENSIONS[2:])
        return ShapeSet(
            f"{folder}/{stem}",
            relative_path,
            get_size(name),
            get_size(f"{stem}.shp"),
            *sidecar_flags,
        )


class FileSearch(ShapeSetSearch):
    """Finds all files with a given suffix. Each is returned as its own set, with the file size in ``dbf_size``."""

    def __init__(self, folder: str, ending: str = "", packages: bool = False):
        super().__init__(folder, packages=packages)
        self.suffix = ending


def to_path_list(paths: Paths) -> list[str]:
    """Convert one or more paths to a list of strings."""
    return [
        os.fspath(path)
        for path in ([paths] if isinstance(paths, str | os.PathLike) else paths)
    ]


def parse_partition_values(file_path: str) -> dict[str, str | None]:
    """Parse the ``key=value`` partition folders in a file path, outermost first."""
    pairs = (folder.partition("=") for folder in file_path.split("/")[:-1])
    return {
        unquote(key): None if value in ("", _NULL_PARTITION_VALUE) else unquote(value)
        for key, separator, value in pairs
        if key and separator
    }


def _is_hidden(folder_name: str) -> bool:
    return folder_name.startswith(".") or (
        folder_name.startswith("_") and "=" not in folder_name
    )


def _resolve_initial_targets(path: str, missing_ok: bool) -> list[ListingTarget]:
    if storage.exists(path):
        if not storage.info(path).is_file:
            return [ListingTarget(path, "")]
        return [
            (
                ListingTarget(f"{path}!", "")
                if path.endswith(storage.ZIP_EXTENSION)
                else ListingTarget(path, None)
            )
        ]
    if braces := _BRACE_PATTERN.search(path):
        variants = [
            path[: braces.start()] + alternative + path[braces.end() :]
            for alternative in braces[1].split(",")
        ]
        return [
            target
            for variant in variants
            for target in _resolve_initial_targets(variant, missing_ok=True)
        ]
    if wildcard := _WILDCARD_PATTERN.search(path):
        slash_index = path.rindex("/", 0, wildcard.start())
        return [
            ListingTarget(
                path[:slash_index] or "/", path[slash_index + 1 :].replace("[^", "[!")
            )
        ]
    if missing_ok:
        return []
    raise FileNotFoundError(f"Path does not exist: {path}")


def _find_common_folder(visits: Sequence[ListingTarget]) -> str:
    folders = [
        storage.parent(target.path) if target.pattern is None else target.path
        for target in visits
    ]
    return "/".join(os.path.commonprefix([folder.split("/") for folder in folders]))
