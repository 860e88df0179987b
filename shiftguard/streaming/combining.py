"""Map-side pre-aggregation of micro-batches before the shuffle to a stateful operator.

Stateful operators send all rows for a key to one task. Combining them first mitigates skew: even a hot key with a
third of the rows is reduced to one row per few dozen megabytes of input.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType

_MAX_CHUNK_BYTES = 32 << 20


def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield a task's record batches as Arrow tables of bounded size."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _MAX_CHUNK_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def aggregate_row_numbers(
    chunk: pa.Table, key_cols: Sequence[str], *aggregates: str
) -> pa.Table:
    """Aggregate row numbers by ``key_cols`` into ``row_<aggregate>`` columns. Null keys are grouped together."""
    numbered = chunk.select(key_cols).append_column(
        "row", pa.array(np.arange(len(chunk)))
    )
    return numbered.group_by(key_cols, use_threads=False).aggregate(
        [("row", name) for name in aggregates]
    )


def deduplicate_within_chunks(
    stream: DataFrame, key_cols: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Keep the last row per key in each chunk of a task, sorted by ``order_by`` ascending with nulls first.

    Adds ``copies``, the key's row count in the chunk before deduplication, and ``epoch``, the micro-batch ID.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        epoch_id = int(TaskContext.get().getLocalProperty("streaming.sql.batchId") or 0)
        for chunk in iter_chunks(batches):
            if order_by:
                chunk = chunk.sort_by(
                    [(name, "ascending") for name in order_by],
                    null_placement="at_start",
                )
            groups = aggregate_row_numbers(chunk, key_cols, "max", "count")
            deduplicated = chunk.take(groups["row_max"]).append_column(
                "copies", groups["row_count"]
            )
            yield from deduplicated.append_column(
                "epoch", pa.repeat(epoch_id, len(deduplicated))
            ).to_batches()

    return stream.mapInArrow(
        deduplicate,
        stream.schema.toNullable().add("copies", LongType()).add("epoch", LongType()),
    )
