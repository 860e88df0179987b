"""A Parquet table whose batches can be loaded or replaced independently.

Data is partitioned by batch number and feed hash bucket. The bucket count is fixed, so the partition count doesn't
grow with the number of feeds. Files are sorted by feed to enable data skipping when filtering on it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, lit, pmod, xxhash64

from shiftguard.errors import MissingInputError
from shiftguard.operators.joins import lookup_join
from shiftguard.runtime import materialize
from shiftguard.schema import BATCH_KEY
from shiftguard.sources.commit_log import read_commits
from shiftguard.sources.location import COMMIT, Location

NUM_FEED_BUCKETS = 8

_PARTITION_COLUMN = "batches"


def _build_partition_value(feed: Column, batch_no: Column) -> Column:
    return format_string(
        "no%s-group%s", batch_no, pmod(xxhash64(feed), lit(NUM_FEED_BUCKETS))
    )


@dataclass(frozen=True)
class BatchTable:
    """A table of batches keyed by ``feed`` and ``batch_no``. Each batch is read from its latest commit."""

    location: Location
    schema: str

    def replace_batches(self, df: DataFrame) -> DataFrame:
        """Write the batches in ``df``, superseding their previous versions, and return the written rows."""
        keyed_df = df.withColumn(
            _PARTITION_COLUMN, _build_partition_value(col("feed"), col("batch_no"))
        )
        # Rebalance so that a small partition is written as one file and a large one is split across tasks.
        sorted_df = keyed_df.hint("rebalance", _PARTITION_COLUMN).sortWithinPartitions(
            _PARTITION_COLUMN, "feed"
        )
        with self.location.commit() as commit_dir:
            sorted_df.write.parquet(commit_dir.path, partitionBy=_PARTITION_COLUMN)
        return commit_dir.read_table(self.schema).drop(_PARTITION_COLUMN)

    def read(self) -> DataFrame:
        """Read the latest version of every batch."""
        df = read_commits(
            self.location, self.location.commits().values(), self.schema
        ).drop(_PARTITION_COLUMN)
        latest_commits = materialize(
            df.groupBy(*BATCH_KEY).agg(F.max(COMMIT).alias(COMMIT))
        )
        return (
            lookup_join(df, latest_commits, latest_commits.columns, "left_semi")
            .select(*df.columns)
            .drop(COMMIT)
        )

    def read_versions(self, versions: DataFrame) -> DataFrame:
        """Read the rows for materialized (feed, batch_no, commit) ``versions``, scanning only their partitions."""
        commits = self.location.commits()
        partition_expr = _build_partition_value(col("feed"), col("batch_no"))
        partitions = versions.select(COMMIT, partition_expr).distinct().collect()
        partition_dirs = (
            commits[commit_id] / f"{_PARTITION_COLUMN}={value}"
            for commit_id, value in partitions
        )
        df = read_commits(self.location, partition_dirs, self.schema).drop(
            _PARTITION_COLUMN
        )
        return (
            lookup_join(df, versions, versions.columns, "left_semi")
            .select(*df.columns)
            .drop(COMMIT)
        )

    def read_batch(self, feed: str, batch_no: int) -> DataFrame:
        """Read the latest version of one batch without listing other partitions."""
        partition = (
            self.location.spark.range(1)
            .select(_build_partition_value(lit(feed), lit(batch_no)))
            .first()[0]
        )
        for commit_dir in reversed(self.location.commits().values()):
            if (
                partition_dir := commit_dir / f"{_PARTITION_COLUMN}={partition}"
            ).exists():
                batch_df = partition_dir.read_table(self.schema).filter(
                    col("feed") == feed
                )
                if not batch_df.isEmpty():
                    return batch_df
        raise MissingInputError(
            f"No batch {batch_no} of feed {feed!r} at {self.location.path}"
        )
