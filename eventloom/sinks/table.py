"""Parquet tables with atomic commits.

Plain Parquet directories cannot be updated safely: an overwrite deletes before it writes. Here
Spark writes each commit to a new directory, and a small manifest then lists the active ones::

    <path>/data/commit=0000000002-1f3a9c07/index_name=.../part-....parquet
    <path>/manifests/0000000002.json

A write that fails midway never reaches a manifest, so readers keep seeing the last committed
snapshot and the write can be retried. A table supports only one writer at a time.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple, Self
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from eventloom.filesystem import SharedPath

# The partition directory value that Spark writes for an empty string.
_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# A directory's tier counts how often its rows were compacted. A full partition gets the top tier.
_TOP_TIER = 64


class BatchId(NamedTuple):
    """Identifies a micro-batch of a streaming query."""

    query: str
    number: int


@dataclass(frozen=True)
class _Manifest:
    number: int = 0
    columns: list[dict] = field(default_factory=list)
    folder_tiers: dict[str, int] = field(default_factory=dict)
    last_batches: dict[str, int] = field(default_factory=dict)


class Table:
    """A Parquet table whose writes are atomic and safe to retry.

    Args:
        spark: The session used to read the table.
        path: The table's root directory.
        partition_by: Partition columns, which must not be null. A method's ``partitions`` argument
            refers to values of the first partition column, as strings.
        merge: For a keyed table, merges rows with the same key into one. Its input includes a
            ``commit`` column that increases with every write. Appending to such a table is an
            upsert that writes only the new rows, which are merged on read until compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        merge: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self._spark = spark
        self._root = SharedPath(spark, path)
        self._partition_by = list(partition_by)
        self._merge = merge
        self._manifest = _Manifest()
        self._own_changes: list[tuple[int, str]] = []

    def version(self) -> int:
        """Return the table version, which is the number of published commits."""
        return self._current().number

    def exists(self) -> bool:
        return self.version() > 0

    def partitions(self) -> set[str]:
        return set(map(_parse_first_partition_value, self._folders()))

    def has_applied(self, batch: BatchId | None) -> bool:
        """Return whether the micro-batch has already been committed."""
        return (
            bool(batch)
            and self._current().last_batches.get(batch.query, -1) >= batch.number
        )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot. Later commits do not affect the returned DataFrame."""
        folders = self._folders(partitions)
        if not self._manifest.number:
            raise FileNotFoundError(f"there is no table at {self._root.location}")
        return self._read(folders)

    def declare(self, schema: StructType | str) -> Self:
        """Create the table or merge ``schema`` into it. New columns are null in existing rows."""
        manifest = self._current()
        columns = _merge_schema(manifest.columns, schema)
        if columns != manifest.columns:
            self._publish(
                replace(manifest, number=manifest.number + 1, columns=columns)
            )
        return self

    def create_if_missing(self, df: DataFrame) -> Self:
        """Create the table from ``df`` unless it already exists."""
        return self if self.exists() else self.overwrite(df)

    def append(self, df: DataFrame, batch: BatchId | None = None) -> Self:
        """Append rows, which must be unique per key. An already committed ``batch`` is skipped."""
        return self._change(df, [], 0, batch)

    def overwrite(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        batch: BatchId | None = None,
    ) -> Self:
        """Overwrite the whole table, or only the given partitions, with ``df``."""
        return self._change(df, self._folders(partitions), _TOP_TIER, batch)

    def compact(self) -> Self:
        """Compact each partition that spans multiple directories into a single directory."""
        candidates = _find_compaction_candidates(self._folders(), 2)
        return (
            self._change(self._read(candidates), candidates, _TOP_TIER)
            if candidates
            else self
        )

    def compact_recent(self, fan_in: int) -> Self:
        """Compact a partition's latest directories whenever ``fan_in`` of them share a tier.

        When called after every append, this keeps both the directory count and the write
        amplification logarithmic in the number of appends.
        """
        for tier in range(_TOP_TIER):
            recent = {
                f: level
                for f, level in self._current().folder_tiers.items()
                if level <= tier
            }
            candidates = _find_compaction_candidates(
                (f for f in recent if recent[f] == tier), fan_in
            )
            if not candidates:
                break
            target_partitions = set(map(_partition, candidates))
            to_compact = [
                folder for folder in recent if _partition(folder) in target_partitions
            ]
            self._change(self._read(to_compact), to_compact, tier + 1)
        return self

    def prune(self, keep: int) -> None:
        """Delete this instance's commits that none of the last ``keep`` versions references.

        Streaming jobs call this to bound storage use. Files from earlier runs are not deleted.
        """
        min_version = self.version() - keep + 1
        expired = [change for change in self._own_changes if change[0] < min_version]
        if not expired:
            return
        referenced = {
            folder.split("/")[0] for folder in self._load(min_version).folder_tiers
        }
        for version, commit in expired:
            if commit not in referenced:
                self._manifest_file(version).remove()
                (self._root / f"data/{commit}").remove()
                self._own_changes.remove((version, commit))

    def _arrange(self, df: DataFrame) -> DataFrame:
        """Hook for controlling how rows are distributed across tasks and output files."""
        return df

    def _change(
        self,
        df: DataFrame,
        replaced_folders: Iterable[str],
        tier: int,
        batch: BatchId | None = None,
    ) -> Self:
        if self.has_applied(batch):
            return self
        manifest = self._current()
        version = manifest.number + 1
        data_dir = self._root / "data"
        commit = f"commit={version:010d}-{uuid4().hex[:8]}"
        writer = self._arrange(df).write.partitionBy(*self._partition_by)
        writer.parquet(f"{data_dir.location}/{commit}")

        removed = set(replaced_folders)
        retained = {
            f: level for f, level in manifest.folder_tiers.items() if f not in removed
        }
        added = data_dir.glob(
            "/".join([commit, *(f"{name}=*" for name in self._partition_by)])
        )
        columns = _merge_schema(
            manifest.columns if retained or not removed else [], df.schema
        )
        batches = manifest.last_batches | ({batch.query: batch.number} if batch else {})
        self._publish(
            _Manifest(version, columns, retained | dict.fromkeys(added, tier), batches)
        )
        self._own_changes.append((version, commit))
        return self

    def _folders(self, partitions: Collection[str] | None = None) -> list[str]:
        active = self._current().folder_tiers
        return [
            f
            for f in active
            if partitions is None or _parse_first_partition_value(f) in partitions
        ]

    def _read(self, folders: Sequence[str]) -> DataFrame:
        to_merge = _find_compaction_candidates(folders, 2) if self._merge else []
        base_df = self._scan(sorted(set(folders) - set(to_merge))).drop("commit")
        if not to_merge:
            return base_df
        return base_df.unionByName(self._merge(self._scan(to_merge)).drop("commit"))

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson({"fields": self._manifest.columns}).add(
            "commit", "string"
        )
        if not folders:
            return create_empty_df(self._spark, schema)
        data_dir = f"{self._root.location}/data"
        reader = self._spark.read.schema(schema).option("basePath", data_dir)
        df = reader.parquet(*(f"{data_dir}/{folder}" for folder in folders)).select(
            *schema.names
        )
        has_default_partition = any(_DEFAULT_PARTITION in folder for folder in folders)
        return df.fillna("", self._partition_by) if has_default_partition else df

    def _current(self) -> _Manifest:
        latest_file = (self._root / "manifests").last("*.json")
        version = int(latest_file.removesuffix(".json")) if latest_file else 0
        if version > self._manifest.number:
            self._manifest = self._load(version)
        return self._manifest

    def _load(self, version: int) -> _Manifest:
        return _Manifest(**json.loads(self._manifest_file(version).read_text()))

    def _publish(self, manifest: _Manifest) -> None:
        self._manifest_file(manifest.number).publish_text(json.dumps(asdict(manifest)))
        self._manifest = manifest

    def _manifest_file(self, version: int) -> SharedPath:
        return self._root / f"manifests/{version:010d}.json"


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    return (
        spark.range(0)
        .select(lit(None).cast(_to_nullable_schema(schema)).alias("row"))
        .select("row.*")
    )


def _to_nullable_schema(schema: StructType | str) -> StructType:
    """Make every field nullable, matching how Spark reads Parquet."""
    return (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()


def _merge_schema(columns: list[dict], schema: StructType | str) -> list[dict]:
    added = [
        {**column.jsonValue(), "metadata": {}} for column in _to_nullable_schema(schema)
    ]
    return list({column["name"]: column for column in columns + added}.values())


def _partition(folder: str) -> str:
    return folder.partition("/")[2]


def _parse_first_partition_value(folder: str) -> str:
    value = _partition(folder).split("/")[0].partition("=")[2]
    return "" if value == _DEFAULT_PARTITION else unquote(value)


def _find_compaction_candidates(folders: Iterable[str], min_folders: int) -> list[str]:
    all_folders = list(folders)
    folder_counts = Counter(map(_partition, all_folders))
    return [
        folder
        for folder in all_folders
        if folder_counts[_partition(folder)] >= min_folders
    ]
