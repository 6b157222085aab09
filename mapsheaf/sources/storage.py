"""File access by path or URI, for code that runs in Python workers and so can't use Hadoop's FileSystem API.

A ZIP archive can be read like a folder by appending ``!`` to its name: ``/maps/Z1.zip!/Z1_POI.dbf``.
"""

from __future__ import annotations

import os
import re
import shutil
import tempfile
import uuid
import zipfile
import zlib
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from functools import lru_cache
from typing import IO, TypeVar

import pyarrow as pa
from pyarrow import fs

from mapsheaf.model import CorruptFileError

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_REQUESTS = 16
SMALL_FILE_BYTES = 1 << 20
ZIP_EXTENSION = ".zip"
ZIP_PATH_MARKER = f"{ZIP_EXTENSION}!"

_LOCAL_FILESYSTEM = fs.LocalFileSystem()
_LOCAL_URI = re.compile(r"^file:(//)?")
_REMOTE_URI = re.compile(r"(?!file:)([a-z][a-z0-9+.-]*)://([^/]*)(.*)", re.DOTALL)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def normalize(path: str | os.PathLike) -> str:
    """Return a remote URI without its trailing slash, or an absolute local path."""
    path = os.fspath(path)
    return (
        path.rstrip("/")
        if is_remote(path)
        else os.path.abspath(_LOCAL_URI.sub("", path))
    )


def is_remote(path: str) -> bool:
    return _REMOTE_URI.match(path) is not None


def is_zip_path(path: str) -> bool:
    return f"{ZIP_PATH_MARKER}/" in f"{path}/"


def parent(path: str) -> str:
    return path.rpartition("/")[0] or "/"


def safe_join(folder: str, relative_path: str) -> str:
    """Join an untrusted relative path to a folder, rejecting path traversal."""
    if any(part in ("", ".", "..") for part in relative_path.split("/")):
        raise ValueError(f"{relative_path!r} is not a path inside the folder")
    return f"{folder.rstrip('/')}/{relative_path}"


def info(path: str) -> fs.FileInfo:
    filesystem, fs_path = _resolve_filesystem(path)
    return filesystem.get_file_info(fs_path)


def exists(path: str) -> bool:
    return info(path).type != fs.FileType.NotFound


def entries(folder: str) -> list[fs.FileInfo]:
    """List a folder non-recursively. Return an empty list if it doesn't exist."""
    filesystem, fs_path = _resolve_filesystem(folder)
    return filesystem.get_file_info(fs.FileSelector(fs_path, allow_not_found=True))


def iter_entries(folder: str) -> Iterator[tuple[str, bool, int | None]]:
    """Yield ``(name, is_dir, size)`` for each entry of a folder. The size is None if it would need an extra call.

    Local and mounted folders are listed lazily, whereas Arrow can only list a remote folder all at once.
    """
    if is_zip_path(folder):
        with _open_zip(f"{folder}/") as (archive, prefix):
            members = [
                entry
                for entry in archive.infolist()
                if entry.filename.startswith(prefix)
            ]
        children = (
            (*entry.filename.removeprefix(prefix).partition("/")[:2], entry.file_size)
            for entry in members
        )
        yield from {
            name: (name, bool(slash), size) for name, slash, size in children if name
        }.values()
    elif is_remote(folder):
        yield from (
            (entry.base_name, not entry.is_file, entry.size)
            for entry in entries(folder)
        )
    elif os.path.isdir(folder):
        with os.scandir(folder) as dir_entries:
            yield from ((entry.name, entry.is_dir(), None) for entry in dir_entries)


def open_file(path: str, size: int | None = None) -> pa.NativeFile:
    """Open a file for random access. A file known to be small is fetched in a single request.

    Compressed data isn't seekable, so a ZIP entry is extracted in full: into memory if it is
    small, otherwise into a temporary file that is deleted on close.
    """
    if is_zip_path(path):
        with _open_zip(path) as (archive, name):
            return _open_zip_entry(archive, name)
    filesystem, fs_path = _resolve_filesystem(path)
    file = filesystem.open_input_file(fs_path)
    if size is None or size > SMALL_FILE_BYTES:
        return file
    with file:
        return pa.BufferReader(file.read_buffer())


@contextmanager
def open_stream(path: str) -> Iterator[IO[bytes]]:
    """Open a file for sequential reading. A ZIP entry is decompressed on the fly."""
    if is_zip_path(path):
        with _open_zip(path) as (archive, name), archive.open(name) as entry:
            yield entry
    else:
        with open_file(path) as file:
            yield file


def read(path: str) -> bytes:
    with open_file(path) as file:
        return file.read()


def create_file(path: str) -> pa.NativeFile:
    filesystem, fs_path = _resolve_filesystem(path)
    return filesystem.open_output_stream(fs_path, compression=None)


def write(path: str, *chunks: bytes) -> None:
    with create_file(path) as file:
        for chunk in chunks:
            file.write(chunk)


def copy(source: str, target: str) -> None:
    with open_file(source) as source_file, create_file(target) as target_file:
        while chunk := source_file.read(8 * SMALL_FILE_BYTES):
            target_file.write(chunk)


def write_atomically(path: str, content: bytes) -> None:
    """Write to a hidden temporary file and rename it, so that readers never see a partial file."""
    temp_path = f"{parent(path)}/.draft-{uuid.uuid4().hex}"
    write(temp_path, content)
    move(temp_path, path)


def move(source: str, target: str) -> None:
    filesystem, fs_path = _resolve_filesystem(source)
    filesystem.move(fs_path, _resolve_filesystem(target)[1])


def make_folder(folder: str) -> None:
    filesystem, fs_path = _resolve_filesystem(folder)
    filesystem.create_dir(fs_path)


def map_concurrently(
    func: Callable[[Item], Result], items: Iterable[Item], path_hint: str
) -> Iterator[Result]:
    """Map ``func`` over ``items``, preserving order. Calls run concurrently if ``path_hint`` is on a remote store."""
    if not is_remote(path_hint):
        yield from map(func, items)
        return
    with ThreadPoolExecutor(MAX_CONCURRENT_REQUESTS) as pool:
        pending: deque = deque()
        for item in items:
            pending.append(pool.submit(func, item))
            if len(pending) > MAX_CONCURRENT_REQUESTS:
                yield pending.popleft().result()
        while pending:
            yield pending.popleft().result()


class StagingFolder:
    """A hidden, uniquely named staging folder. This is the only thing the library ever deletes."""

    def __init__(self, parent_folder: str):
        self.path = f"{parent_folder}/_staging-{uuid.uuid4().hex}"
        make_folder(self.path)

    def discard(self) -> None:
        if exists(self.path):
            filesystem, fs_path = _resolve_filesystem(self.path)
            filesystem.delete_dir(fs_path)


@contextmanager
def _open_zip(path: str) -> Iterator[tuple[zipfile.ZipFile, str]]:
    """Open the ZIP archive that ``path`` points into, and yield it with the path inside the archive."""
    archive_stem, _, entry_path = path.partition(f"{ZIP_PATH_MARKER}/")
    try:
        with open_file(archive_stem + ZIP_EXTENSION) as file, zipfile.ZipFile(
            file
        ) as archive:
            yield archive, entry_path
    except (zipfile.BadZipFile, zlib.error, EOFError) as error:
        raise CorruptFileError(
            f"Damaged package {archive_stem}{ZIP_EXTENSION}: {error}"
        ) from error


def _open_zip_entry(archive: zipfile.ZipFile, name: str) -> pa.NativeFile:
    if archive.getinfo(name).file_size <= SMALL_FILE_BYTES:
        return pa.BufferReader(archive.read(name))
    with archive.open(name) as entry, ExitStack() as on_failure:
        file = on_failure.enter_context(tempfile.TemporaryFile())
        shutil.copyfileobj(entry, file, SMALL_FILE_BYTES)
        file.seek(0)
        on_failure.pop_all()
    return pa.PythonFile(file, "r")


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    uri_match = _REMOTE_URI.match(path)
    if uri_match is None:
        return _LOCAL_FILESYSTEM, _LOCAL_URI.sub("", path)
    scheme, authority, uri_path = uri_match.groups()
    filesystem, root = _get_remote_filesystem(scheme, authority)
    return filesystem, root.rstrip("/") + uri_path


@lru_cache(maxsize=16)
def _get_remote_filesystem(scheme: str, authority: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    )
