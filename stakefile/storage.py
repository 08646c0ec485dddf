"""Hadoop FileSystem wrapper for the few renames and listings needed to coordinate a job."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class SharedPath:
    """A path on any file system accessible through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)
        self.uri: str = self._path.toString()

    def __truediv__(self, child: str) -> SharedPath:
        return SharedPath(self._spark, f"{self.uri}/{child}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def size(self) -> int:
        return self._fs.getFileStatus(self._path).getLen()

    def glob(self, pattern: str) -> list[str]:
        """Return the paths matching a glob pattern, relative to this directory."""
        matches = self._fs.globStatus((self / pattern)._path) or []
        return [match.getPath().toString()[len(self.uri) + 1 :] for match in matches]

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def draft(self) -> SharedPath:
        """Return a unique sibling path for staging output before renaming it to this path."""
        return SharedPath(self._spark, f"{self.uri}.{uuid.uuid4().hex}.draft")

    def write_text(self, text: str) -> None:
        """Atomically create a new small text file."""
        staging_path = self.draft()
        stream = self._fs.create(staging_path._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        staging_path.move_to(self)

    def move_to(self, target: SharedPath) -> None:
        """Rename this file or directory to `target`, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.uri)
        self._fs.mkdirs(target._path.getParent())
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self.uri} to {target.uri}")
