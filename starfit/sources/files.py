"""File utilities for any Hadoop-compatible file system. None of these operations delete files."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from starfit.errors import MissingInputError


class Files:
    """Wrapper around the Hadoop file system that contains ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(path).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted paths matching a glob pattern."""
        return sorted(status.getPath().toString() for status in self._statuses(pattern))

    def exists(self, pattern: str) -> bool:
        """Return whether any path matches a glob pattern."""
        return len(self._statuses(pattern)) > 0

    def is_file(self, path: str) -> bool:
        """Return whether ``path`` is a regular file."""
        return self._system.isFile(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def read_json(self, path: str) -> dict:
        """Read and parse a small JSON file."""
        stream = self._system.open(self._path(path))
        try:
            io_utils = getattr(self._jvm, "org.apache.commons.io.IOUtils")
            return json.loads(io_utils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def write_json(self, path: str, content: dict) -> None:
        """Write a small JSON file atomically by renaming a temporary file."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(json.dumps(content, indent=1).encode())
        finally:
            stream.close()
        if not self._system.rename(temp_path, self._path(path)):
            raise OSError(
                f"Could not finish {path}; is another job writing to the same table?"
            )

    def _statuses(self, pattern: str):
        return self._system.globStatus(self._path(pattern)) or []


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """Hash the names, sizes and modification times of the files under the required input paths."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files_df = reader.load([require_input(spark, path) for path in paths])
    digest_df = files_df.agg(
        F.hex(
            F.bit_xor(
                F.xxhash64(F.lit(list(paths)), "path", "length", "modificationTime")
            )
        )
    )
    return digest_df.first()[0] or "empty"


def require_input(spark: SparkSession, path: str) -> str:
    """Return ``path`` if it exists, otherwise raise :class:`MissingInputError`."""
    if not Files(spark, path).exists(path):
        raise MissingInputError(f"Required input is missing: {path}")
    return path
