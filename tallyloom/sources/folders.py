"""Folder operations on any file system that Spark is configured for."""

from __future__ import annotations

import re
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrameWriter, SparkSession

VALID_NAME = re.compile(r"[A-Za-z0-9][A-Za-z0-9_.+-]*")

# Parquet pages have their own checksums, so Hadoop's .crc sidecar files are unnecessary for local writes.
_WITHOUT_CRC_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def validate_name(name: str) -> str:
    """Return a table, model or batch name unchanged, or raise ``ValueError`` if it is unsafe to use in a path."""
    if not VALID_NAME.fullmatch(name):
        raise ValueError(
            f"{name!r} is not a valid name: use letters, digits and _ . + -"
        )
    return name


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A path in shared storage, wrapping the Hadoop FileSystem operations that the warehouse needs."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.name = self.path.rpartition("/")[2]
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._hadoop_path(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def full_path(self) -> str:
        """Return the fully qualified path, including its scheme, which resolves identically in every process."""
        return self._files.makeQualified(self._location).toString()

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._files.getContentSummary(self._location).getLength()

    def paths(self, pattern: str) -> list[str]:
        """Return the paths matching a glob pattern, escaped so that Spark's readers treat them literally."""
        entries = self._matches(pattern)
        return [
            escape_glob(entries[index].getPath().toString())
            for index in range(len(entries))
        ]

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted entry names matching a glob pattern, or an empty list if the folder does not exist."""
        entries = self._matches(pattern)
        return [entries[index].getPath().getName() for index in range(len(entries))]

    def last_name(self, pattern: str) -> str | None:
        """Return the last matching name in sort order, if any, without fetching the others from the JVM."""
        entries = self._matches(pattern)
        return entries[-1].getPath().getName() if entries else None

    def hidden_paths(self) -> list[str]:
        """Recursively list the hidden paths that Spark's readers skip when given this path or glob pattern."""
        hidden, level_glob = [], self.path
        while self._files.globStatus(self._hadoop_path(level_glob)):
            entries = (
                self._files.globStatus(self._hadoop_path(f"{level_glob}/[_.]*")) or ()
            )
            hidden += (
                entries[index].getPath().toString() for index in range(len(entries))
            )
            level_glob += "/[^_.]*"
        root_entries = self._files.globStatus(self._location) or ()
        files = (
            root_entries[index].getPath()
            for index in range(len(root_entries))
            if root_entries[index].isFile()
        )
        return [
            *hidden,
            *(file.toString() for file in files if file.getName()[0] in "_."),
        ]

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small file, failing if it exists. A renamed file appears in full even on object stores."""
        with TemporaryFolder(self, "_draft-") as staging_dir:
            staging_dir.write_text(name, text)
            target = self._hadoop_path(self._location, name)
            if self._files.exists(target) or not self._files.rename(
                self._hadoop_path(staging_dir._location, name), target
            ):
                raise OSError(f"could not publish {self.path}/{name}")

    def write_parquet(self, writer: DataFrameWriter) -> None:
        """Write Parquet files to this folder, which must not already exist."""
        is_local = self._files.getUri().getScheme() == "file"
        writer.options(**_WITHOUT_CRC_FILES if is_local else {}).parquet(self.path)

    def write_text(self, name: str, text: str) -> None:
        stream = self._files.create(self._hadoop_path(self._location, name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._hadoop_path(self._location, name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def _matches(self, pattern: str):
        return (
            self._files.globStatus(
                self._hadoop_path(f"{escape_glob(self.path)}/{pattern}")
            )
            or ()
        )


class TemporaryFolder(Folder):
    """A uniquely named folder that is deleted when its ``with`` block exits.

    The library never deletes anything other than these folders, which it creates itself.
    """

    def __init__(self, parent: Folder, prefix: str):
        super().__init__(parent.spark, f"{parent.path}/{prefix}{uuid4().hex}")
        self._is_kept = False

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        if not self._is_kept:
            self._files.delete(self._location, True)

    def keep(self) -> None:
        """Prevent the folder from being deleted when its ``with`` block exits."""
        self._is_kept = True

    def until_exit(self) -> Self:
        """Create the folder and register it for deletion on application exit. Use instead of a ``with`` block."""
        self._files.mkdirs(self._location)
        self._files.deleteOnExit(self._location)
        return self
