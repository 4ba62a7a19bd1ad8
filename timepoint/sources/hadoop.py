"""Fallback for file systems that Spark can access but Arrow can't, such as a mount table or HDFS without libhdfs."""

import io
import posixpath
from dataclasses import dataclass
from typing import NoReturn

from py4j.java_gateway import JavaObject
from pyarrow import PythonFile, fs
from pyspark import SparkContext

# The base64-encoded response must fit the JVM's 8 KiB buffer; larger ones stall on the socket for about 40 ms.
_CHUNK_BYTES = 6000


def hadoop_path(sc: SparkContext, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and Path that Spark uses for a location."""
    path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(sc._jsc.hadoopConfiguration()), path


@dataclass(frozen=True)
class HadoopStore(fs.FileSystemHandler):
    """Arrow file system handler that delegates to Spark's Hadoop FileSystem. Only works on the driver.

    Moving files, deleting them and opening them inside tasks are unsupported and fail with `arrow_error`.
    """

    address: str
    arrow_error: str

    def get_type_name(self) -> str:
        return "hadoop"

    def normalize_path(self, path: str) -> str:
        return path

    def get_file_info(self, paths: list[str]) -> list[fs.FileInfo]:
        return [
            (
                _to_file_info(path, filesystem.getFileStatus(jpath))
                if filesystem.exists(jpath)
                else fs.FileInfo(path, fs.FileType.NotFound)
            )
            for path, (filesystem, jpath) in zip(paths, map(self._locate, paths))
        ]

    def get_file_info_selector(self, selector: fs.FileSelector) -> list[fs.FileInfo]:
        filesystem, base_jpath = self._locate(selector.base_dir)
        if not filesystem.exists(base_jpath):
            if selector.allow_not_found:
                return []
            raise FileNotFoundError(self.address + selector.base_dir)
        if not filesystem.getFileStatus(base_jpath).isDirectory():
            raise NotADirectoryError(self.address + selector.base_dir)
        entries = []
        pending_dirs = [(selector.base_dir, base_jpath)]
        while pending_dirs:
            directory, jpath = pending_dirs.pop()
            for status in filesystem.listStatus(jpath):
                child_jpath = status.getPath()
                entries.append(
                    entry := _to_file_info(
                        posixpath.join(directory, child_jpath.getName()), status
                    )
                )
                if selector.recursive and not entry.is_file:
                    pending_dirs.append((entry.path, child_jpath))
        return entries

    def create_dir(self, path: str, recursive: bool) -> None:
        filesystem, jpath = self._locate(path)
        if not filesystem.mkdirs(jpath):
            raise OSError(f"Could not make the folder {self.address}{path}")

    def open_input_file(self, path: str) -> PythonFile:
        filesystem, jpath = self._locate(path)
        if not filesystem.exists(jpath):
            raise FileNotFoundError(self.address + path)
        return PythonFile(
            _Reader(filesystem.open(jpath), filesystem.getFileStatus(jpath).getLen()),
            "r",
        )

    open_input_stream = open_input_file

    def open_output_stream(self, path: str, metadata: object) -> PythonFile:
        filesystem, jpath = self._locate(path)
        return PythonFile(_Writer(filesystem.create(jpath)), "w")

    def _locate(self, path: str) -> tuple[JavaObject, JavaObject]:
        if SparkContext._active_spark_context is None:
            self._refuse()
        return hadoop_path(SparkContext._active_spark_context, self.address + path)

    def _refuse(self, *_: object) -> NoReturn:
        raise RuntimeError(
            f"This job needs Arrow to reach {self.address}: {self.arrow_error}"
        )

    copy_file = move = open_append_stream = _refuse
    delete_dir = delete_dir_contents = delete_file = delete_root_dir_contents = _refuse


class _Reader(io.RawIOBase):
    def __init__(self, stream: JavaObject, size: int):
        self._stream = stream
        self._size = size
        self._place = 0

    def readable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        self._place = offset + (0, self._place, self._size)[whence]
        return self._place

    def readinto(self, buffer: bytearray) -> int:
        if (bytes_to_read := min(len(buffer), self._size - self._place)) <= 0:
            return 0
        self._stream.seek(self._place)
        chunk_sizes = (
            min(_CHUNK_BYTES, remaining)
            for remaining in range(bytes_to_read, 0, -_CHUNK_BYTES)
        )
        content = b"".join(map(self._stream.readNBytes, chunk_sizes))
        buffer[: len(content)] = content
        self._place += len(content)
        return len(content)

    def close(self) -> None:
        if not self.closed:
            super().close()
            self._stream.close()


class _Writer(io.RawIOBase):
    def __init__(self, stream: JavaObject):
        self._stream = stream

    def writable(self) -> bool:
        return True

    def write(self, content: bytes) -> int:
        self._stream.write(bytearray(content))
        return len(content)

    def close(self) -> None:
        if not self.closed:
            super().close()
            self._stream.close()


def _to_file_info(path: str, status: JavaObject) -> fs.FileInfo:
    if status.isDirectory():
        return fs.FileInfo(path, fs.FileType.Directory)
    return fs.FileInfo(path, fs.FileType.File, size=status.getLen())
