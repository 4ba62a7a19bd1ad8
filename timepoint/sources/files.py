"""File utilities for local paths and object stores. Also usable in tasks when Arrow can access the file system."""

import os
import posixpath
import re
from typing import BinaryIO
from urllib.error import HTTPError
from urllib.request import urlopen

from pyarrow import ArrowException, fs

from timepoint.sources.hadoop import HadoopStore

WEB_TIMEOUT_S = 60

_URI = re.compile(
    r"(?P<scheme>[A-Za-z][A-Za-z0-9+.-]+):(//(?P<host>[^/]*))?(?P<path>/.*|)", re.DOTALL
)

# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

_connections: dict[str, tuple[fs.FileSystem, str]] = {}


def is_http_url(location: str) -> bool:
    return location.startswith(("http://", "https://"))


def has_scheme(location: str) -> bool:
    return _URI.fullmatch(location) is not None


def glob_escaped(location: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", location)


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path or URI to a file system and a path within it."""
    uri = _URI.fullmatch(location)
    if uri is None or uri["scheme"] == "file":
        return fs.LocalFileSystem(), os.path.abspath(uri["path"] if uri else location)
    scheme, host = uri["scheme"], uri["host"] or ""
    base_uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{host}/"
    if base_uri not in _connections:
        try:
            _connections[base_uri] = fs.FileSystem.from_uri(base_uri)
        except (OSError, ArrowException) as error:
            return (
                fs.PyFileSystem(HadoopStore(f"{scheme}://{host}", str(error))),
                uri["path"] or "/",
            )
    filesystem, root = _connections[base_uri]
    return filesystem, root.rstrip("/") + uri["path"]


def is_arrow_accessible(location: str) -> bool:
    """Check whether Arrow can access a location without the Hadoop fallback, which is unavailable in tasks."""
    return not isinstance(resolve_filesystem(location)[0], fs.PyFileSystem)


def entries(filesystem: fs.FileSystem, folder: str) -> list[fs.FileInfo]:
    """List a directory's direct children, sorted by name. Return an empty list if it doesn't exist."""
    return sorted(
        filesystem.get_file_info(fs.FileSelector(folder, allow_not_found=True)),
        key=lambda e: e.path,
    )


def names_in(folder: str) -> list[str]:
    return [entry.base_name for entry in entries(*resolve_filesystem(folder))]


def exists(location: str) -> bool:
    filesystem, path = resolve_filesystem(location)
    return filesystem.get_file_info(path).type != fs.FileType.NotFound


def make_folder(location: str) -> None:
    filesystem, path = resolve_filesystem(location)
    filesystem.create_dir(path)


def move(origin: str, target: str) -> None:
    """Move a file within one file system."""
    filesystem, path = resolve_filesystem(origin)
    filesystem.move(path, resolve_filesystem(target)[1])


def open_file(location: str) -> BinaryIO:
    """Open a file path or HTTP URL for reading."""
    if is_http_url(location):
        return urlopen(location, timeout=WEB_TIMEOUT_S)
    filesystem, path = resolve_filesystem(location)
    return filesystem.open_input_stream(path)


def read_text(location: str) -> str:
    with open_file(location) as stream:
        return stream.read().decode()


def read_text_if_present(location: str) -> str | None:
    """Read a text file, or return None if it is missing. Buckets that deny listing return 403 for missing files."""
    try:
        return read_text(location)
    except FileNotFoundError:
        return None
    except HTTPError as error:
        if error.code in (403, 404):
            return None
        raise


def write_text(location: str, text: str = "") -> None:
    """Write a small text file atomically."""
    filesystem, path = resolve_filesystem(location)
    parent_dir, name = posixpath.split(path)
    temp_path = f"{parent_dir}/.{name}.draft"
    filesystem.create_dir(parent_dir)
    with filesystem.open_output_stream(temp_path) as stream:
        stream.write(text.encode())
    filesystem.move(temp_path, path)
