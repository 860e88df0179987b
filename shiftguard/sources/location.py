"""A file or directory on any file system that Spark can access.

Nothing is ever deleted, so a mistyped output path causes no data loss. Tables and exports are stored directly in
their directory, where any tool can read them. A new version is staged first, and once it is complete the previous
files are archived under ``_superseded``, which readers skip. Data that is appended to or must be updated atomically
uses *commits* instead: directories that become visible once a marker file with the matching name exists.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from shiftguard.errors import FrozenOutputError, MissingInputError
from shiftguard.runtime import map_concurrently, get_shared_dir

COMMIT = "commit"

_COMMIT_MARKERS_DIR = "_commits"
_FROZEN_MARKER_FILE = "_frozen.json"
_STAGED = "_staged"
_SUPERSEDED = "_superseded"
_COMPLETE = "_SUCCESS"
_DATA_FILE_PREFIX = "part-"


@dataclass(frozen=True)
class Location:
    """Path to a Parquet table, a small JSON document or a directory of child locations (``parent / "name"``)."""

    spark: SparkSession
    path: str

    @classmethod
    def scratch(cls, spark: SparkSession, prefix: str) -> Location:
        """Return a unique location in the cluster's shared storage, for runs without an output directory."""
        return cls(spark, get_shared_dir(spark)) / f"{prefix}-{uuid.uuid4().hex}"

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def _hadoop(self) -> tuple[JavaObject, JavaObject]:
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        """Return whether this path exists."""
        fs, path = self._hadoop()
        return fs.exists(path)

    def require(self, description: str) -> Location:
        """Return this location, or raise ``MissingInputError`` describing the expected input if it doesn't exist."""
        if not self.exists():
            raise MissingInputError(f"No {description} at {self.path}")
        return self

    def children(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it doesn't exist."""
        fs, path = self._hadoop()
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def commits(self) -> dict[int, Location]:
        """Return the directories of completed commits, keyed and ordered by commit ID."""
        markers = sorted(
            (int(marker.split("_")[0]), marker)
            for marker in (self / _COMMIT_MARKERS_DIR).children()
        )
        return {commit_id: self / f"{COMMIT}={marker}" for commit_id, marker in markers}

    def next_commit(self) -> int:
        """Return the ID following the last completed commit, or 0 if there is none."""
        return max(self.commits(), default=-1) + 1

    @contextmanager
    def commit(self, commit_id: int | None = None) -> Iterator[Location]:
        """Yield a new directory to write to, and commit it if the block exits without an error."""
        marker = f"{self.next_commit() if commit_id is None else commit_id}_{uuid.uuid4().hex[:8]}"
        yield self / f"{COMMIT}={marker}"
        (self / _COMMIT_MARKERS_DIR / marker).write_json({})

    def current(self) -> Location:
        """Return the latest commit directory, or this location if it has no commits."""
        return next(reversed(self.commits().values()), self)

    def published(self, description: str) -> Location:
        """Return the directory with this table's current files. Raise if it is missing or partially written."""
        if (self / _STAGED).exists() and not (self / _COMPLETE).exists():
            raise MissingInputError(
                f"The {description} at {self.path} is incomplete; run the job that writes it again"
            )
        return self.current().require(description)

    def read_table(self, schema: str | StructType | None = None) -> DataFrame:
        """Read the Parquet table at this location."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.published("table").path)

    def write_table(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Replace this table's contents with ``df`` and return it read back from storage to avoid recomputation."""
        self.export(df.write.format("parquet"), partition_by)
        written_df = self.spark.read.schema(df.schema).parquet(self.path)
        return written_df.select(*df.columns) if partition_by else written_df

    def export(self, writer: DataFrameWriter, partition_by: Sequence[str] = ()) -> None:
        """Replace this directory's data with the output of a configured writer, in any format.

        If it contains data files not written by this method, leave them untouched and raise ``FrozenOutputError``.
        """
        prefixes = (
            _DATA_FILE_PREFIX,
            f"{COMMIT}=",
            *(f"{name}=" for name in partition_by),
        )
        entries = self.children()
        previous_files = [
            name for name in entries if name == _COMPLETE or name.startswith(prefixes)
        ]
        if previous_files and _STAGED not in entries:
            raise FrozenOutputError(
                f"{self.path} holds other data; choose another output folder"
            )
        (self / _STAGED)._make_folder()
        version = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        target = self / _STAGED / version if entries else self
        writer.save(target.path, mode="append", partitionBy=list(partition_by) or None)
        if target != self:
            self._hand_over(
                sorted(previous_files, key=_COMPLETE.__ne__),
                self / _SUPERSEDED / version,
            )
            target._hand_over(
                [name for name in target.children() if name.startswith(prefixes)], self
            )
        fs, success_marker = (self / _COMPLETE)._hadoop()
        fs.createNewFile(success_marker)

    def _make_folder(self) -> None:
        fs, path = self._hadoop()
        fs.mkdirs(path)

    def _hand_over(self, names: Sequence[str], target_dir: Location) -> None:
        """Move the first file, then the rest concurrently, since object stores implement a rename as a copy."""

        def move(name: str) -> None:
            fs, path = (self / name)._hadoop()
            if not fs.rename(path, (target_dir / name)._hadoop()[1]):
                raise OSError(
                    f"Couldn't move {name} from {self.path} to {target_dir.path}"
                )

        target_dir._make_folder()
        for file_group in (names[:1], names[1:]):
            map_concurrently(self.spark, move, file_group)

    def write_tables(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write several tables concurrently under this directory and return them keyed by name."""
        written_dfs = map_concurrently(
            self.spark, lambda name: (self / name).write_table(tables[name]), tables
        )
        return dict(zip(tables, written_dfs))

    def read_json(self) -> dict[str, Any]:
        """Read the JSON document at this location."""
        fs, path = self.require("document")._hadoop()
        stream = fs.open(path)
        try:
            return json.loads(stream.readAllBytes())
        except ValueError as error:
            raise MissingInputError(
                f"The document at {self.path} is incomplete"
            ) from error
        finally:
            stream.close()

    def write_json(self, document: Mapping[str, Any]) -> None:
        """Write a small JSON document to this location."""
        content = json.dumps(document, indent=2).encode()
        fs, path = self._hadoop()
        stream = fs.create(path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def freeze(self, reason: str) -> None:
        """Mark the results in this directory as final."""
        (self / _FROZEN_MARKER_FILE).write_json({"reason": reason})

    def is_frozen(self) -> bool:
        """Return whether the results in this directory are marked as final."""
        return (self / _FROZEN_MARKER_FILE).exists()

    def require_unfrozen(self) -> None:
        """Raise ``FrozenOutputError`` if this directory is frozen, so a job doesn't overwrite final results."""
        if self.is_frozen():
            raise FrozenOutputError(
                f"The results in {self.path} are frozen; choose another output folder"
            )
