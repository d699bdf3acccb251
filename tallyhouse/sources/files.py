"""File listing and small metadata file utilities for any file system supported by Spark."""

import json
import re
from uuid import uuid4

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A folder on HDFS, an object store or the local disk. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _matches(self, pattern: str):
        return (
            self._fs.globStatus(
                self._hadoop_path(f"{escape_glob(self.path)}/{pattern}")
            )
            or []
        )

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme, as required by the catalog."""
        return self._fs.makeQualified(self._hadoop_path(self.path)).toString()

    def create(self) -> None:
        self._fs.mkdirs(self._hadoop_path(self.path))

    def count(self, pattern: str) -> int:
        """Count the entries that match the glob ``pattern``."""
        return len(self._matches(pattern))

    def names(self, pattern: str) -> list[str]:
        """List the paths that match the glob ``pattern``, relative to this folder."""
        depth = pattern.count("/") + 1
        return [
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in self._matches(pattern)
        ]

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        self.create_file(name, text.encode())

    def create_file(self, name: str, content: bytes) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        temp_path = self._child(f".{uuid4().hex}.draft")
        target_path = self._child(name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self.path}/{name} was written by another job")


class Journal:
    """An append-only log of JSON records, versioned from 1. The latest record is the current state."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    @staticmethod
    def file_name(version: int) -> str:
        return f"{version:010d}.json"

    def last_number(self) -> int:
        """Return the latest version, or 0 if empty. Exponential search avoids listing a long journal."""
        low, high = 0, 1
        while self._folder.has(self.file_name(high)):
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (
                (mid, high) if self._folder.has(self.file_name(mid)) else (low, mid)
            )
        return low

    def read(self, version: int) -> dict:
        return json.loads(self._folder.read_text(self.file_name(version)))

    def latest(self) -> dict | None:
        version = self.last_number()
        return self.read(version) if version else None

    def append(self, record: dict) -> int:
        version = self.last_number() + 1
        self._folder.create_text(
            self.file_name(version), json.dumps(record, indent=1, default=str)
        )
        return version
