"""Parquet tables with one row per key and atomic upserts."""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit, row_number
from pyspark.sql.types import StructType

from storekpi.sources.folders import find, touch
from storekpi.sources.literals import create_literal_table

_COMMIT_MARKER = "_COMMITTED"
_SNAPSHOT = "snapshot"
_CHANGES = "changes"

# Tombstone flag: upserting a row with this column set to true deletes its key.
DELETED_COLUMN = "_deleted"


class _Commit(NamedTuple):
    version: int
    kind: str
    folder: str


class KeyedTable:
    """A merge-on-read table: the latest snapshot plus later deltas, each in its own folder.

    An upsert writes only the changed rows to a new folder, then adds a commit marker. Readers
    ignore uncommitted folders, so an interrupted write leaves the table unchanged. After
    `max_changes` deltas, the next upsert compacts the table into a full snapshot to keep reads
    cheap. Keys must not be null, and concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str | StructType,
        keys: Sequence[str],
        max_changes: int = 24,
    ):
        self._spark = spark
        self._folder = folder
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._stored_schema = StructType([*self._schema]).add(DELETED_COLUMN, "boolean")
        self._keys = list(keys)
        self._max_changes = max_changes

    def version(self) -> int:
        """Return the latest committed version, or -1 if there are no commits."""
        return max((commit.version for commit in self._commits()), default=-1)

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to the keys in `only`.

        Later upserts do not affect the returned DataFrame.
        """
        commit_dfs = [self._scan(commit) for commit in self._live_commits()]
        if not commit_dfs:
            return create_literal_table(self._spark, [], self._schema)
        if only is not None:
            commit_dfs = [df.join(only, self._keys, "left_semi") for df in commit_dfs]
        return self._merge(commit_dfs).drop(DELETED_COLUMN)

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Insert or replace rows, deleting those flagged by `DELETED_COLUMN`.

        Keys must be unique in `df`. `version` defaults to the next version number. Versions at or
        below the latest are skipped, so retries are idempotent if the caller numbers its batches.
        """
        live_commits = self._live_commits()
        latest_version = live_commits[-1].version if live_commits else -1
        version = latest_version + 1 if version is None else version
        if version <= latest_version:
            return
        df = df.to(self._stored_schema)
        kind = _CHANGES if 0 < len(live_commits) <= self._max_changes else _SNAPSHOT
        if not live_commits:
            df = _exclude_deleted(df)
        elif kind == _SNAPSHOT:
            df = self._merge([*map(self._scan, live_commits), df]).hint("rebalance")
        folder = f"{self._folder}/{version:010d}-{kind}-{uuid.uuid4().hex}"
        df.write.parquet(folder)
        touch(self._spark, f"{folder}/{_COMMIT_MARKER}")

    def superseded_folders(self) -> list[str]:
        """List folders that new readers no longer need. Cleanup is left to a retention policy."""
        live_commits = self._live_commits()
        return [
            commit.folder
            for commit in self._commits()
            if live_commits and commit < live_commits[0]
        ]

    def _commits(self) -> list[_Commit]:
        commits = []
        for marker in find(self._spark, self._folder, f"*/{_COMMIT_MARKER}"):
            folder_name = marker.removesuffix(f"/{_COMMIT_MARKER}")
            version, kind, _ = folder_name.split("-")
            commits.append(_Commit(int(version), kind, f"{self._folder}/{folder_name}"))
        return commits

    def _live_commits(self) -> list[_Commit]:
        commits = self._commits()
        snapshot_indices = [
            i for i, commit in enumerate(commits) if commit.kind == _SNAPSHOT
        ]
        return commits[snapshot_indices[-1] :] if snapshot_indices else []

    def _scan(self, commit: _Commit) -> DataFrame:
        return self._spark.read.schema(self._stored_schema).parquet(commit.folder)

    def _merge(self, commit_dfs: list[DataFrame]) -> DataFrame:
        """Apply deltas to the snapshot, keeping the latest row per key. Only deltas are sorted."""
        snapshot_df, *delta_dfs = commit_dfs
        if not delta_dfs:
            return snapshot_df
        changes_df = self._newest(delta_dfs)
        return _exclude_deleted(changes_df).unionByName(
            snapshot_df.join(changes_df, self._keys, "left_anti")
        )

    def _newest(self, commit_dfs: list[DataFrame]) -> DataFrame:
        if len(commit_dfs) == 1:
            return commit_dfs[0]
        latest_first_window = Window.partitionBy(*self._keys).orderBy(desc("_layer"))
        indexed_dfs = [
            df.withColumn("_layer", lit(i)) for i, df in enumerate(commit_dfs)
        ]
        return (
            reduce(DataFrame.union, indexed_dfs)
            .withColumn("_age", row_number().over(latest_first_window))
            .where("_age = 1")
            .drop("_layer", "_age")
        )


class AggregatingTable(KeyedTable, ABC):
    """A keyed table that merges upserted and stored rows with an order-independent aggregation.

    Aggregation is deferred until a read or compaction, so the cost of an upsert depends on the
    batch size rather than the table size. Deletes are not supported.
    """

    @abstractmethod
    def combine(self, df: DataFrame) -> DataFrame:
        """Aggregate `df` to one row per key."""

    def _merge(self, commit_dfs: list[DataFrame]) -> DataFrame:
        if len(commit_dfs) == 1:
            return commit_dfs[0]
        return self.combine(
            reduce(DataFrame.union, commit_dfs).drop(DELETED_COLUMN)
        ).to(self._schema)


class CounterTable(AggregatingTable):
    """A keyed table whose upserts increment the stored counts."""

    def combine(self, df: DataFrame) -> DataFrame:
        sum_exprs = [
            F.sum(name).alias(name) for name in df.columns if name not in self._keys
        ]
        return df.groupBy(*self._keys).agg(*sum_exprs)


def _exclude_deleted(df: DataFrame) -> DataFrame:
    return df.where(f"{DELETED_COLUMN} IS NOT TRUE")
