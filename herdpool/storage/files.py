"""Filesystem helpers for the storage that Spark reads and writes."""

import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote

from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession
from pyspark.sql.functions import bit_xor, xxhash64


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path``, so all of the cluster's URI schemes and credentials work."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _list_statuses(spark: SparkSession, folder: str):
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its URI scheme, so it resolves identically on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted entry names, excluding checksum files, or an empty list if it does not exist."""
    return sorted(entry.getPath().getName() for entry in _list_statuses(spark, folder))


def list_folders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the subdirectories in ``folder``."""
    return sorted(
        entry.getPath().getName()
        for entry in _list_statuses(spark, folder)
        if entry.isDirectory()
    )


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a metadata hash that changes whenever a file at or under the path is added, removed or rewritten."""
    listing = spark.read.format("binaryFile").load(
        literal_path(path), recursiveFileLookup=True
    )
    return str(
        listing.agg(bit_xor(xxhash64("path", "length", "modificationTime"))).first()[0]
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file, stripping any byte order mark."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8-sig")
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a UTF-8 text file using :func:`create_file`."""
    create_file(spark, path, text.encode())


def create_file(
    spark: SparkSession, path: str, content: bytes | Iterable[bytes]
) -> None:
    """Atomically create a file from bytes or byte chunks. Raise ``FileExistsError`` if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    _, temp_path = _resolve_hadoop_path(
        spark, f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        for chunk in [content] if isinstance(content, bytes) else content:
            stream.write(chunk)
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"Could not create {path}")


class TemporaryFolder:
    """A uniquely named temporary directory in ``parent``, deleted when its ``with`` block or the application exits.

    The package never deletes anything outside these directories.
    """

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/herdpool-scratch-{uuid.uuid4().hex}"
        self._system, self._location = _resolve_hadoop_path(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *exc_info) -> None:
        self.remove()

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._system.cancelDeleteOnExit(self._location)
        self._system.delete(self._location, True)


def literal_path(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def task_filesystem(folder: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a :func:`qualify_path` URI with PyArrow, for Python tasks that cannot access the Hadoop API."""
    scheme, _, rest = folder.partition(":")
    scheme = "s3" if scheme == "s3a" else scheme
    return arrow_fs.FileSystem.from_uri(f"{scheme}:{quote(rest, safe='/:@')}")


@contextmanager
def whole_file(system: arrow_fs.FileSystem, path: str) -> Iterator[BinaryIO]:
    """Write a file atomically on a :func:`task_filesystem`. Readers see any previous content until the write ends."""
    temp_path = f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    with system.open_output_stream(temp_path, buffer_size=2**20) as stream:
        yield stream
    system.move(temp_path, path)
