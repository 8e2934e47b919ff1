"""Lightweight file operations on any file system Spark is configured for."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


class HadoopPath:
    """A path on a Hadoop-compatible file system, for marker files and metadata, not bulk data."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def names(self, pattern: str = "*") -> list[str]:
        """Return sorted entry names matching a glob, or an empty list for a missing directory."""
        matches = self._system.globStatus((self / pattern)._path) or []
        return sorted(match.getPath().getName() for match in matches)

    def new_scratch_folder(self, prefix: str) -> HadoopPath:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        scratch_dir = self / f"{prefix}-{uuid.uuid4().hex}"
        self._system.mkdirs(scratch_dir._path)
        self._system.deleteOnExit(scratch_dir._path)
        return scratch_dir

    def touch(self) -> None:
        """Create a marker file. It is empty, so it cannot be partially written."""
        self.write_text("")

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode("utf-8"))

    def write_bytes(self, content: bytes) -> None:
        stream = self._system.create(self._path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def lines(self) -> Iterator[str]:
        """Lazily yield the lines of a text file, decompressing it if needed."""
        jvm = self.spark._jvm
        codec_factory = getattr(
            jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )
        codec = codec_factory(self._system.getConf()).getCodec(self._path)
        stream = self._system.open(self._path)
        try:
            stream = codec.createInputStream(stream) if codec else stream
            reader = jvm.java.io.BufferedReader(
                jvm.java.io.InputStreamReader(stream, "UTF-8")
            )
            while (line := reader.readLine()) is not None:
                yield f"{line}\n"
        finally:
            stream.close()
