"""Versioned Parquet tables with atomic commits."""

import json
import time
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from playmart.sources.filesystem import FileSystem

_PARTITION_COLUMN = "table_part"
_DEFAULT_PARTITION = "all"


@dataclass
class _VersionManifest:
    """Metadata for one table version. ``folders`` maps each partition to its data directories."""

    number: int = 0
    part_by: str | None = None
    schema: dict[str, Any] = field(default_factory=dict)
    folders: dict[str, list[str]] = field(default_factory=dict)
    properties: dict[str, Any] = field(default_factory=dict)
    published_at: float = 0.0


class VersionedTable:
    """A single-writer table with snapshot isolation for readers.

    Each commit writes a new directory under ``data``, then a manifest under ``versions`` listing
    the active directories. A job that fails in between leaves the previous version current, and
    a write can safely read from the table it overwrites. Files are never deleted.

    ``part_by`` is a SQL partition expression that must return a non-null date or small integer. It
    is fixed at table creation. Partitions can be read and replaced individually, and their files
    are sorted by ``sort_by``. If no Parquet ``options`` are given, files are compressed with zstd.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        part_by: str | None = None,
        *,
        sort_by: Sequence[str] = (),
        options: Mapping[str, object] | None = None,
    ):
        self.spark = spark
        self.path = path
        self._sort_by = sort_by
        self._options = options or {"compression": "zstd"}
        self._files = FileSystem(spark, path)
        manifests = [
            name for name in self._files.names(f"{path}/versions") if name[0].isdigit()
        ]
        self._known = _VersionManifest(part_by=part_by)
        if manifests:
            self._known = self._load(f"{path}/versions/{manifests[-1]}")

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._current().number > 0

    def properties(self) -> dict[str, Any]:
        """Return the table properties of the current version."""
        return self._current().properties

    def published_at(self) -> float:
        """Return the commit time of the current version, in Unix seconds."""
        return self._current().published_at

    def read(self, parts: Collection[str] | None = None) -> DataFrame:
        """Read the current version, or selected partitions of it, isolated from later commits."""
        return self._read(self._current(), parts)

    def version(self) -> int:
        """Return the current version number, starting at 1, or 0 before the first commit."""
        return self._current().number

    def at(self, version: int) -> tuple[DataFrame, dict[str, Any]]:
        """Return the rows and table properties as of ``version``."""
        manifest = (
            self._load(self._version_path(version)) if version else _VersionManifest()
        )
        return self._read(manifest, None), manifest.properties

    def parts(self) -> list[str]:
        """List the partitions that contain data."""
        return list(self._current().folders)

    def parts_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values of the rows in ``df``."""
        return {str(row[0]) for row in df.select(self._part()).distinct().collect()}

    def within(self, df: DataFrame, parts: Collection[str]) -> DataFrame:
        """Filter ``df`` to the rows in the given partitions."""
        return df.filter(self._part().cast("string").isin(list(parts)))

    def append(self, df: DataFrame, **properties: Any) -> None:
        """Append ``df`` without rewriting existing data."""
        self.replace(df, parts=(), **properties)

    def replace(
        self,
        df: DataFrame,
        parts: Collection[str] | None = None,
        *,
        in_order: bool = False,
        **properties: Any,
    ) -> None:
        """Overwrite the given partitions, or the whole table, and update ``properties``.

        Set ``in_order`` to skip the shuffle when ``df`` is already ordered by partition.
        """
        old_manifest = self._current()
        partition_dirs = {
            part: list(data_dirs)
            for part, data_dirs in old_manifest.folders.items()
            if parts is not None and part not in parts
        }
        if (
            partition_dirs
            and StructType.fromJson(old_manifest.schema).simpleString()
            != df.schema.simpleString()
        ):
            raise ValueError(
                f"the rows do not have the columns of the table at {self.path}"
            )
        for part, data_dir in self._write(df, old_manifest.part_by, in_order).items():
            partition_dirs.setdefault(part, []).append(data_dir)
        new_manifest = _VersionManifest(
            old_manifest.number + 1,
            old_manifest.part_by,
            df.schema.jsonValue(),
            partition_dirs,
            {**old_manifest.properties, **properties},
            time.time(),
        )
        self._files.create_text(
            self._version_path(new_manifest.number), json.dumps(asdict(new_manifest))
        )

    def unused_folders(self) -> list[str]:
        """List the data directories not referenced by the current version.

        They are safe to delete once no job is writing to the table or reading an old version.
        """
        partition_dirs = self._current().folders.values()
        referenced = {
            data_dir.split("/")[1] for dirs in partition_dirs for data_dir in dirs
        }
        dir_names = self._files.names(f"{self.path}/data")
        return [
            f"{self.path}/data/{name}" for name in dir_names if name not in referenced
        ]

    def _read(
        self, manifest: _VersionManifest, parts: Collection[str] | None
    ) -> DataFrame:
        if not manifest.number:
            raise FileNotFoundError(f"no table has been published at {self.path}")
        paths = [
            f"{self.path}/{data_dir}"
            for part, data_dirs in manifest.folders.items()
            if parts is None or part in parts
            for data_dir in data_dirs
        ]
        return self.spark.read.schema(StructType.fromJson(manifest.schema)).parquet(
            *paths
        )

    def _part(self) -> Column:
        return expr(self._current().part_by or f"'{_DEFAULT_PARTITION}'")

    def _write(
        self, df: DataFrame, part_by: str | None, in_order: bool
    ) -> dict[str, str]:
        data_dir = f"data/{uuid.uuid4().hex}"
        path = f"{self.path}/{data_dir}"
        if part_by is None:
            df.write.options(**self._options).parquet(path)
            return {_DEFAULT_PARTITION: data_dir}
        partitioned_df = df.withColumn(_PARTITION_COLUMN, expr(part_by))
        if not in_order:
            # Rebalance to write one file per small partition and split large ones across tasks.
            partitioned_df = partitioned_df.hint("rebalance", _PARTITION_COLUMN)
        sorted_df = partitioned_df.sortWithinPartitions(
            _PARTITION_COLUMN, *self._sort_by
        )
        sorted_df.write.options(**self._options).partitionBy(_PARTITION_COLUMN).parquet(
            path
        )
        return {
            name.removeprefix(f"{_PARTITION_COLUMN}="): f"{data_dir}/{name}"
            for name in self._files.names(path)
            if name.startswith(_PARTITION_COLUMN)
        }

    def _current(self) -> _VersionManifest:
        while self._files.exists(
            next_path := self._version_path(self._known.number + 1)
        ):
            self._known = self._load(next_path)
        return self._known

    def _version_path(self, version: int) -> str:
        return f"{self.path}/versions/{version:010d}.json"

    def _load(self, path: str) -> _VersionManifest:
        return _VersionManifest(**json.loads(self._files.read_text(path)))


def publish(
    df: DataFrame, path: str, part_by: str | None = None, *, in_order: bool = False
) -> DataFrame:
    """Commit ``df`` as the current version of the table at ``path`` and read it back."""
    table = VersionedTable(df.sparkSession, path, part_by)
    table.replace(df, in_order=in_order)
    return table.read()
