"""File operations on shared storage that work on both the driver and the executors.

Paths use Spark's format (`file:/a b`, `hdfs://host/a`, `s3a://bucket/a`) and are never
URL-decoded. Only an `OwnedFolder` can be deleted.
"""

import os
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

_URI_PATTERN = re.compile(r"([A-Za-z][\w+.-]*):(?://([^/]*))?(/.*)?", re.DOTALL)
_ARROW_SCHEMES = {"s3a": "s3"}
_LISTING_BATCH_SIZE = 1_000
_filesystems: dict[str, tuple[fs.FileSystem, str]] = {}


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem for a qualified path, and the path within that filesystem."""
    uri_match = _URI_PATTERN.fullmatch(path)
    if not uri_match:
        raise ValueError(
            f"{path!r} names no file system; pass it through qualify() first"
        )
    scheme, authority, uri_path = uri_match.groups("")
    root_uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    if root_uri not in _filesystems:
        _filesystems[root_uri] = fs.FileSystem.from_uri(root_uri)
    filesystem, prefix = _filesystems[root_uri]
    return filesystem, prefix.rstrip("/") + uri_path


def qualify_path(spark: SparkSession, path: str | os.PathLike) -> str:
    """Resolve `path` as Spark would and return it as a normalized, fully qualified path."""
    path = os.fspath(path)
    if not _URI_PATTERN.fullmatch(path):
        default_fs = spark.sql("SET fs.defaultFS").first()["value"]
        if default_fs.startswith("file:"):
            path = os.path.abspath(path)
        elif not path.startswith("/"):
            raise ValueError(f"{path!r} must be an absolute path on {default_fs}")
        path = f"{default_fs.rstrip('/')}/{path.lstrip('/')}"
    scheme, authority, uri_path = _URI_PATTERN.fullmatch(path).groups("")
    host = f"//{authority}" if authority else ""
    return f"{scheme}:{host}{posixpath.normpath('/' + uri_path.lstrip('/'))}"


def get_file_info(path: str) -> fs.FileInfo:
    filesystem, fs_path = resolve_filesystem(path)
    return filesystem.get_file_info(fs_path)


def exists(path: str) -> bool:
    return get_file_info(path).type != fs.FileType.NotFound


def list_folder(folder: str) -> list[fs.FileInfo]:
    """List the folder's entries non-recursively, or return an empty list if it does not exist."""
    filesystem, fs_path = resolve_filesystem(folder)
    return filesystem.get_file_info(fs.FileSelector(fs_path, allow_not_found=True))


def iter_folder(folder: str) -> Iterator[fs.FileInfo]:
    """Yield the same entries as `list_folder`, in batches on a local filesystem to limit memory.

    On other filesystems, Arrow can only fetch the entire listing at once.
    """
    filesystem, fs_path = resolve_filesystem(folder)
    if not isinstance(filesystem, fs.LocalFileSystem):
        yield from list_folder(folder)
        return
    with suppress(FileNotFoundError), os.scandir(fs_path) as entries:
        while paths := [entry.path for entry in islice(entries, _LISTING_BATCH_SIZE)]:
            yield from filesystem.get_file_info(paths)


def make_folder(folder: str) -> None:
    filesystem, fs_path = resolve_filesystem(folder)
    filesystem.create_dir(fs_path)


def open_input(path: str) -> pa.NativeFile:
    filesystem, fs_path = resolve_filesystem(path)
    return filesystem.open_input_file(fs_path)


def open_output(path: str) -> pa.NativeFile:
    filesystem, fs_path = resolve_filesystem(path)
    return filesystem.open_output_stream(fs_path, compression=None)


def publish(staged_path: str, target: str) -> None:
    """Rename a fully written file to `target`, so that readers never see a partial file."""
    if get_file_info(target).type == fs.FileType.Directory:
        raise IsADirectoryError(
            f"{target} is a folder and cannot be replaced by a file"
        )
    filesystem, fs_path = resolve_filesystem(staged_path)
    filesystem.move(fs_path, resolve_filesystem(target)[1])


class OwnedFolder:
    """A uniquely named folder that contains only files written by this run."""

    def __init__(self, parent: str, prefix: str) -> None:
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = posixpath.join(parent, self.name)

    def remove(self) -> None:
        if exists(self.path):
            filesystem, fs_path = resolve_filesystem(self.path)
            filesystem.delete_dir(fs_path)


@contextmanager
def staging_beside(target: str) -> Iterator[str]:
    """Yield a temporary hidden folder next to `target`, for staging files to publish by rename."""
    folder = OwnedFolder(posixpath.dirname(target), "_staging")
    make_folder(folder.path)
    try:
        yield folder.path
    finally:
        folder.remove()
