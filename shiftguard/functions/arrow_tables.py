"""Helpers for chunking and grouping Arrow record batches within a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa


def iter_table_chunks(
    batches: Iterable[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.Table]:
    """Combine consecutive batches into non-empty tables of roughly ``chunk_size`` rows."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        if (buffered_rows := buffered_rows + len(batch)) >= chunk_size:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield pa.Table.from_batches(buffer)


def group_row_indices(
    table: pa.Table, group_cols: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices arranged by group, ascending within each group, and each group's start offset."""
    if not group_cols:
        return np.arange(len(table)), np.zeros(min(len(table), 1), np.intp)
    # Arrow can't group by structs or lists.
    keys = {
        name: (
            pa.array(map(repr, column.to_pylist()), pa.string())
            if pa.types.is_nested(column.type)
            else column
        )
        for name, column in zip(group_cols, table.select(group_cols).columns)
    }
    indexed = pa.table({**keys, "_row": np.arange(len(table))})
    groups = (
        indexed.group_by(list(group_cols), use_threads=False)
        .aggregate([("_row", "list")])["_row_list"]
        .combine_chunks()
    )
    return groups.flatten().to_numpy(), groups.offsets.to_numpy()[:-1]
