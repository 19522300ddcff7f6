"""Helpers for small metadata files on any file system that Spark can read."""

from __future__ import annotations

import re
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(path))


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``, using the session's Hadoop configuration."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


class Folder:
    """A directory of small, immutable text files."""

    def __init__(self, spark: SparkSession, path: str):
        self._files, self._path = resolve_hadoop_path(spark, path)

    def exists(self, name: str) -> bool:
        """Return whether the named file exists in the directory."""
        return self._files.exists(self._child(name))

    def names(self) -> list[str]:
        """List the names of all entries in the directory."""
        return [
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        ]

    def read(self, name: str) -> str:
        """Return the contents of a text file."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, text: str) -> None:
        """Create a file atomically; raise `FileExistsError` if it already exists."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or subdirectory; raise `FileExistsError` if the target already exists."""
        target = self._child(new_name)
        self._files.mkdirs(target.getParent())
        if self.exists(new_name) or not self._files.rename(self._child(name), target):
            raise FileExistsError(target.toString())

    def _child(self, name: str) -> JavaObject:
        return self._path.suffix(f"/{name}")
