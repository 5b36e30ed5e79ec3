"""A crash-safe Parquet table that supports upserts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from procurelens.operators.joins import bloom_filter_lookup, union_all
from procurelens.sources import files
from procurelens.sources.literals import literal_table

_SNAPSHOT, _CHANGES = "snapshot", "changes"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table stored in one folder as versioned snapshots and change sets.

    An upsert writes only its own rows, so its cost scales with the batch rather than the table. It becomes visible
    when Spark commits its dataset; an uncommitted write is ignored and overwritten on retry. Every `compact_every`
    upserts, the table is compacted into a new snapshot to keep reads fast. Concurrent writers are not supported.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    keys: Sequence[str]
    compact_every: int = 20
    _written: set[str] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    @property
    def version(self) -> int:
        """The latest committed version, or -1 if nothing has been committed."""
        return max((version for _, version in self._committed()), default=-1)

    def read(self) -> DataFrame:
        """Return the latest rows for each key by merging the last snapshot with subsequent changes."""
        snapshot_version, change_versions = self._current()
        snapshot_df = (
            literal_table(self.spark, [], self.schema)
            if snapshot_version < 0
            else self._open(_SNAPSHOT, snapshot_version)
        )
        if not change_versions:
            return snapshot_df
        changes_df = self._open(_CHANGES, change_versions[0])
        if len(change_versions) > 1:
            changes_df = (
                union_all(
                    self._open(_CHANGES, version).withColumn("_version", F.lit(version))
                    for version in change_versions
                )
                .groupBy(*self.keys)
                .agg(F.max_by(F.struct(*self.schema.names), "_version").alias("row"))
                .select("row.*")
            )
        join_key = F.struct(*self.keys).alias("_key")
        unchanged_df = bloom_filter_lookup(
            snapshot_df.select("*", join_key),
            changes_df.select(join_key),
            "_key",
            "left_anti",
        )
        return unchanged_df.drop("_key").unionByName(changes_df)

    def replace(self, df: DataFrame) -> None:
        """Replace the table contents with a new snapshot of `df`. Duplicate keys are allowed."""
        self._write(df, _SNAPSHOT, self.version + 1)

    def upsert(self, updates_df: DataFrame, version: int | None = None) -> None:
        """Upsert `updates_df`, which must have one row per key, replacing all existing rows for those keys.

        Streams pass their batch ID as `version`, so replayed batches that are already committed are skipped.
        """
        version = self.version + 1 if version is None else version
        if version <= self.version:
            return
        self._write(updates_df, _CHANGES, version)
        if len(self._current()[1]) >= self.compact_every:
            self._write(self.read(), _SNAPSHOT, version)

    def superseded(self, retained_snapshots: int = 0) -> list[str]:
        """Return dataset paths not needed by readers of the latest snapshot or the `retained_snapshots` before it."""
        committed = self._committed()
        snapshot_versions = sorted(
            (version for kind, version in committed if kind == _SNAPSHOT), reverse=True
        )
        if len(snapshot_versions) <= retained_snapshots:
            return []
        min_retained_version = snapshot_versions[retained_snapshots]
        return [
            files.join_path(self.folder, _name(kind, version))
            for kind, version in committed
            if version <= min_retained_version
            and (kind, version) != (_SNAPSHOT, min_retained_version)
        ]

    def drop_superseded(self, retained_snapshots: int = 1) -> None:
        """Delete superseded datasets written by this instance. Datasets from earlier runs are not deleted."""
        for path in self._written.intersection(self.superseded(retained_snapshots)):
            file_system, hadoop_path = files.resolve_hadoop_path(self.spark, path)
            file_system.delete(hadoop_path, True)
            self._written.remove(path)

    def _committed(self) -> list[tuple[str, int]]:
        name_parts = (
            name.partition("-")
            for name in files.list_committed_datasets(self.spark, self.folder)
        )
        return [
            (kind, int(version))
            for kind, _, version in name_parts
            if kind in (_SNAPSHOT, _CHANGES)
        ]

    def _current(self) -> tuple[int, list[int]]:
        """Return the latest snapshot version (-1 if none) and the versions of subsequent change sets."""
        committed = self._committed()
        snapshot_version = max(
            (version for kind, version in committed if kind == _SNAPSHOT), default=-1
        )
        return snapshot_version, [
            version for _, version in committed if version > snapshot_version
        ]

    def _open(self, kind: str, version: int) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            files.join_path(self.folder, _name(kind, version))
        )

    def _write(self, df: DataFrame, kind: str, version: int) -> None:
        files.publish_parquet(
            df.select(*self.schema.names), self.folder, _name(kind, version)
        )
        self._written.add(files.join_path(self.folder, _name(kind, version)))


def _name(kind: str, version: int) -> str:
    return f"{kind}-{version:010d}"
