"""Parquet tables that support appends and upserts through numbered, atomic, idempotent commits."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, max_by, struct, substring_index
from pyspark.sql.types import StructType

from shiftguard.runtime import create_local_df
from shiftguard.sources.location import COMMIT, Location


@dataclass(frozen=True)
class CommitLog:
    """An append-only table. Concurrent writers are not supported."""

    location: Location
    schema: str

    @cached_property
    def _struct(self) -> StructType:
        return StructType.fromDDL(self.schema)

    def commits(self) -> list[int]:
        """Return the IDs of completed commits in ascending order."""
        return list(self.location.commits())

    def append(self, df: DataFrame, commit: int | None = None) -> DataFrame:
        """Append ``df`` under the given commit ID (the next by default) and return the committed rows.

        The write is skipped if that commit is already complete, so replaying a micro-batch is idempotent.
        """
        commit_dir = self.location.commits().get(commit)
        if commit_dir is None:
            with self.location.commit(commit) as commit_dir:
                df.select(*self._struct.names).to(self._struct).write.parquet(
                    commit_dir.path
                )
        return commit_dir.read_table(self._struct)

    def history(self, since: int = 0) -> DataFrame:
        """Read all commits from ``since`` (inclusive), with the commit ID in the ``commit`` column."""
        commit_dirs = [
            commit_dir
            for commit_id, commit_dir in self.location.commits().items()
            if commit_id >= since
        ]
        return read_commits(self.location, commit_dirs, self.schema)

    def read(self) -> DataFrame:
        """Read all committed rows."""
        return self.history().drop(COMMIT)


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per ``key``, where an update writes only the changed rows.

    Every ``snapshot_interval``-th commit is a full snapshot, so a reader merges at most that many
    commits, however long a job has been running.
    """

    location: Location
    schema: str
    key: Sequence[str]
    snapshot_interval: int = 20

    @cached_property
    def _log(self) -> CommitLog:
        return CommitLog(self.location, self.schema)

    @cached_property
    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def exists(self) -> bool:
        """Return whether the table has any completed commits."""
        return bool(self._log.commits())

    def _is_snapshot(self, commit: int) -> bool:
        return commit % self.snapshot_interval == 0

    def _newest(self, history_df: DataFrame) -> DataFrame:
        value_struct = struct(*(name for name in self._columns if name not in self.key))
        latest_df = history_df.groupBy(*self.key).agg(
            max_by(value_struct, COMMIT).alias("newest")
        )
        return latest_df.select(*self.key, "newest.*").select(*self._columns)

    def read(self) -> DataFrame:
        """Read the latest row for each key."""
        commits = self._log.commits()
        last_snapshot = max(filter(self._is_snapshot, commits), default=0)
        history_df = self._log.history(since=last_snapshot)
        return (
            self._newest(history_df)
            if commits and commits[-1] > last_snapshot
            else history_df.drop(COMMIT)
        )

    def upsert(self, df: DataFrame, commit: int | None = None) -> None:
        """Upsert ``df``, which must have unique keys. See :meth:`CommitLog.append` for ``commit``."""
        commit = self.location.next_commit() if commit is None else commit
        if self._is_snapshot(commit) and self.exists():
            existing_df, updates_df = (
                source_df.select(*self._columns) for source_df in (self.read(), df)
            )
            df = self._newest(
                existing_df.withColumn(COMMIT, lit(0)).union(
                    updates_df.withColumn(COMMIT, lit(1))
                )
            )
        self._log.append(df, commit)

    def upsert_changed(self, df: DataFrame, commit: int | None = None) -> None:
        """:meth:`upsert` only the new or changed rows in ``df``."""
        df = df.select(*self._columns)
        self.upsert(df.subtract(self.read()) if self.exists() else df, commit)


def read_commits(
    table: Location, commit_dirs: Iterable[Location], schema: str
) -> DataFrame:
    """Read the given commit directories of a table, with the commit ID in the ``commit`` column."""
    paths = [commit_dir.path for commit_dir in commit_dirs]
    if not paths:
        return create_local_df(table.spark, [], f"{schema}, {COMMIT} bigint")
    df = (
        table.spark.read.schema(f"{schema}, {COMMIT} string")
        .option("basePath", table.path)
        .parquet(*paths)
    )
    return df.withColumn(COMMIT, substring_index(COMMIT, "_", 1).cast("bigint"))
