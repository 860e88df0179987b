"""Base class for streaming jobs, with checkpointing and exactly-once micro-batch writes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shiftguard.errors import InvalidDataError
from shiftguard.sources.commit_log import CommitLog
from shiftguard.sources.location import Location


def has_started(output: Location) -> bool:
    """Return whether the output directory contains a streaming checkpoint."""
    return (output / "checkpoint").exists()


class StreamJob(ABC):
    """Writes each micro-batch's changes to the ``changes`` log, then applies them to the job's output tables.

    Everything a job needs from past input is in the state store, so earlier micro-batches are never reread. Every
    table uses the micro-batch ID as its commit ID. On restart, Spark replays the unfinished micro-batch with the same
    ID, so writes are idempotent: each table commits it only if it hasn't already.
    """

    def __init__(self, output: Location) -> None:
        self.output = output

    def premises(self) -> dict[str, Any]:
        """Return the configuration that the state depends on. Resuming fails if any of it has changed."""
        return {}

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame that emits new and updated rows."""

    def condense(self, batch_df: DataFrame) -> DataFrame:
        """Transform a micro-batch into the rows written to the change log."""
        return batch_df

    @abstractmethod
    def update(self, changes_df: DataFrame, epoch: int) -> None:
        """Apply the logged changes of micro-batch ``epoch`` to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main table."""

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query. Trigger every ``interval`` (e.g. "1 minute"), or use availableNow if unset."""
        self._require_same_premises()
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(*streams)
            .writeStream.outputMode("update")
            .option("checkpointLocation", (self.output / "checkpoint").path)
            .foreachBatch(self._absorb)
            .trigger(**trigger)
            .start()
        )

    def run(self, *streams: DataFrame, interval: str | None = None) -> DataFrame:
        """Call :meth:`start`, await termination and return :meth:`result`."""
        self.start(*streams, interval=interval).awaitTermination()
        return self.result()

    def _require_same_premises(self) -> None:
        config_dir = self.output / "premises"
        config = self.premises()
        if not config_dir.commits():
            with config_dir.commit() as commit_dir:
                (commit_dir / "premises.json").write_json(config)
        if (
            saved_config := (config_dir.current() / "premises.json").read_json()
        ) != config:
            raise InvalidDataError(
                f"The stream in {self.output.path} was started with {saved_config}, not {config}"
            )

    def _absorb(self, batch_df: DataFrame, epoch: int) -> None:
        changes_df = self.condense(batch_df)
        change_log = CommitLog(
            self.output / "changes", changes_df.schema.simpleString()
        )
        if epoch in change_log.commits():
            # A replayed micro-batch must still be evaluated, or the state store wouldn't advance.
            batch_df.write.format("noop").mode("append").save()
        self.update(change_log.append(changes_df, epoch), epoch)
