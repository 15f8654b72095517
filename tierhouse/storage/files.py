"""File system operations that DataFrame readers and writers do not provide."""

from __future__ import annotations

from collections import deque
from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system. File names are resolved relative to its path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._jvm, self._temporary = spark._jvm, deque()
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._system.makeQualified(self._hadoop_path(self.path)).toString()

    def exists(self, name: str) -> bool:
        """Return whether the named file or subfolder exists."""
        return self._system.exists(self._hadoop_path(self / name))

    def children(self, name: str) -> list[str]:
        """Return the sorted entry names in a subfolder, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._system.listStatus(self._hadoop_path(self / name))
        )

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._system.open(self._hadoop_path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._hadoop_path(self / f"{name}.{uuid4().hex}.unfinished")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._system.rename(
            temp_path, self._hadoop_path(self / name)
        ):
            raise FileExistsError(self / name)

    def first_line(self) -> str:
        """Read the first line of the file at this path, decompressing if needed. Return ``""`` for an empty file."""
        path = self._hadoop_path(self.path)
        java_io = self._jvm.java.io
        codec = self._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
            self._system.getConf()
        ).getCodec(path)
        with closing(self._system.open(path)) as stream:
            reader = java_io.InputStreamReader(
                codec.createInputStream(stream) if codec else stream, "UTF-8"
            )
            return java_io.BufferedReader(reader).readLine() or ""

    def splittable_bytes(self) -> int:
        """Return the size in bytes of the file at this path, or 0 if it is compressed."""
        path = self._hadoop_path(self.path)
        codec = self._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
            self._system.getConf()
        ).getCodec(path)
        return 0 if codec else self._system.getFileStatus(path).getLen()

    def create_temporary(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted on application exit, and return its path."""
        path = self / f"{prefix}-{uuid4().hex}"
        self._system.mkdirs(self._hadoop_path(path))
        self._system.deleteOnExit(self._hadoop_path(path))
        self._temporary.append(path)
        return path

    def free_temporary(self, keep: int) -> None:
        """Immediately delete the temporary subfolders created by this instance, except the ``keep`` most recent."""
        while len(self._temporary) > keep:
            path = self._hadoop_path(self._temporary.popleft())
            self._system.delete(path, True)
            self._system.cancelDeleteOnExit(path)
