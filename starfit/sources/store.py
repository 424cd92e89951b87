"""Versioned Parquet storage for job outputs.

A table is a directory of plain Parquet versions: ``v000001``, ``v000002`` and so on. A version is
committed once its manifest, ``v000001.json``, is written next to it, and readers use the latest
committed version. A rerun therefore replaces the previous output atomically, a failed run leaves it
readable, and no job ever deletes or overwrites a file. Each table supports one writer at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starfit.errors import IncompleteOutputError, MissingInputError
from starfit.runtime import run_concurrently, new_scratch_path
from starfit.sources.files import Files

MANIFEST_SUFFIX = ".json"


@dataclass(frozen=True)
class TableVersion:
    """A committed table version: its path, schema, size and writer-supplied metadata."""

    path: str
    schema: StructType
    n_bytes: int
    notes: Mapping


class Store:
    """An output directory of named tables. Defaults to a new scratch directory on shared storage.

    ``resume_key`` identifies a run's inputs. Stages already committed under the same key are read
    back instead of recomputed; without a key, every stage runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        resume_key: str | None = None,
    ):
        self.spark = spark
        self.folder = str(folder).rstrip("/") if folder else new_scratch_path(spark)
        self.resume_key = resume_key
        self._files = Files(spark, self.folder)

    def path(self, name: str) -> str:
        """Return the directory of a table."""
        return f"{self.folder}/{name}"

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        notes: Mapping | None = None,
    ) -> DataFrame:
        """Commit ``df`` as the latest version of a table and return a DataFrame over the written files."""
        version_dirs = self._files.matching(f"{self.path(name)}/v[0-9]*[0-9]")
        path = f"{self.path(name)}/v{max(map(_parse_version_number, version_dirs), default=0) + 1:06d}"
        df.write.partitionBy(*partition_by).parquet(path)
        manifest = {
            "schema": df.schema.jsonValue(),
            "bytes": self._files.size(path),
            "notes": {"resume_key": self.resume_key, **(notes or {})},
        }
        self._files.write_json(path + MANIFEST_SUFFIX, manifest)
        return self._scan(path, df.schema)

    def is_done(self, *names: str) -> bool:
        """Return whether all the named tables were committed under this store's resume key."""
        return self.resume_key is not None and all(
            self.has(name, {"resume_key": self.resume_key}) for name in names
        )

    def stage(
        self,
        name: str,
        build_fn: Callable[[], DataFrame],
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Read a table if it was committed under this resume key; otherwise build it with ``build_fn`` and write it."""
        return (
            self.read(name)
            if self.is_done(name)
            else self.write(name, build_fn(), partition_by)
        )

    def stages(
        self, builders: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Run independent stages concurrently."""
        tasks = [
            partial(self.stage, name, build_fn) for name, build_fn in builders.items()
        ]
        return dict(zip(builders, run_concurrently(self.spark, tasks)))

    def versions(self, name: str) -> Iterator[TableVersion]:
        """Yield the committed versions of a table, newest first."""
        manifest_paths = self._files.matching(
            f"{self.path(name)}/v[0-9]*{MANIFEST_SUFFIX}"
        )
        version_dirs = [
            manifest_path.removesuffix(MANIFEST_SUFFIX)
            for manifest_path in manifest_paths
        ]
        for path in sorted(version_dirs, key=_parse_version_number, reverse=True):
            manifest = self._files.read_json(path + MANIFEST_SUFFIX)
            yield TableVersion(
                path,
                StructType.fromJson(manifest["schema"]),
                manifest["bytes"],
                manifest["notes"],
            )

    def has(self, name: str, notes: Mapping | None = None) -> bool:
        """Return whether a table has a committed version and the latest one's metadata includes ``notes``."""
        latest = next(self.versions(name), None)
        return latest is not None and all(
            latest.notes.get(key) == value for key, value in (notes or {}).items()
        )

    def newest(self, name: str) -> TableVersion:
        """Return the latest committed version of a table."""
        version = next(self.versions(name), None)
        if version is not None:
            return version
        if self._files.exists(self.path(name)):
            raise IncompleteOutputError(
                f"No write to {self.path(name)} was ever finished."
            )
        raise MissingInputError(f"Nothing is stored at {self.path(name)}.")

    def read(self, name: str) -> DataFrame:
        """Read the latest committed version of a table."""
        return self.read_version(self.newest(name))

    def read_version(self, version: TableVersion) -> DataFrame:
        """Read a version, first checking its size against the manifest to detect missing files."""
        if (
            not self._files.exists(version.path)
            or self._files.size(version.path) != version.n_bytes
        ):
            raise IncompleteOutputError(
                f"Files of {version.path} were lost or changed after it was written."
            )
        return self._scan(version.path, version.schema)

    def _scan(self, path: str, schema: StructType) -> DataFrame:
        df = self.spark.read.schema(schema).parquet(path)
        return df if df.columns == schema.names else df.select(*schema.names)


def _parse_version_number(path: str) -> int:
    return int(path.rsplit("/v", 1)[1])
