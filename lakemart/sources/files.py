"""Directory listing and I/O for small files, such as success markers, on any file system that Spark can access."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

# Each file creation is a round trip to storage, so requests run concurrently.
_PARALLEL_REQUESTS = 16


class Folder:
    """A directory accessed through the Hadoop FileSystem API. All file names are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def _matches(self, pattern: str):
        """Return the ``FileStatus`` of each path matching a glob pattern. Hadoop sorts the results."""
        escaped_root = re.sub(r"([\\*?\[\]{}])", r"\\\1", self.path)
        return self._fs.globStatus(self._hadoop_path(f"{escaped_root}/{pattern}")) or []

    def _write(self, path, text: str) -> None:
        stream = self._fs.create(path, True)
        try:
            if text:
                stream.write(text.encode())
        finally:
            stream.close()

    def has_file(self, name: str) -> bool:
        return self._fs.isFile(self._child(name))

    def full_path(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._fs.makeQualified(self._hadoop_path(self.path)).toString()

    def create(self) -> None:
        self._fs.mkdirs(self._hadoop_path(self.path))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths matching a glob pattern such as ``dt=*/_SUCCESS``."""
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in self._matches(pattern)
        )

    def last(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching a glob pattern, or None if nothing matches."""
        matches = self._matches(pattern)
        return matches[-1].getPath().getName() if matches else None

    def touch(self, names: Iterable[str]) -> None:
        """Create empty files."""
        self.write_texts(dict.fromkeys(names, ""))

    def write_texts(self, contents: Mapping[str, str]) -> None:
        """Create or overwrite files. Writes are not atomic, so an interruption may leave a truncated file."""
        with ThreadPoolExecutor(_PARALLEL_REQUESTS) as pool:
            list(
                pool.map(
                    lambda name: self._write(self._child(name), contents[name]),
                    contents,
                )
            )

    def create_text(self, name: str, text: str) -> None:
        """Create a file atomically. An existing file is never overwritten."""
        temp_path = self._child(f".{uuid.uuid4().hex}.draft")
        self._write(temp_path, text)
        if self._fs.exists(self._child(name)) or not self._fs.rename(
            temp_path, self._child(name)
        ):
            raise FileExistsError(f"{self.path}/{name} was created by another writer")

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
