"""Remove substrings that also occur in an earlier document, using suffix arrays.

Candidate fragments (:mod:`shiftguard.llm.anchors`) are sharded on the ``home`` key, which co-locates all occurrences
of a window. Each shard's suffix array is built by external induced sorting, which makes equal windows adjacent;
occurrences outside the document with the smallest id are duplicates. Windows are compared by bytes, never by hash.

A hot key that is too large for one shard is salted, and each salted partition is deduplicated locally. The remaining
windows, which occur in only one document per partition, are resharded by their full content and sorted again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    length,
    lit,
    pmod,
    sequence,
    substring,
    xxhash64,
)

from shiftguard.llm.anchors import FRAGMENT_WINDOWS, pack_chunks, find_shared_fragments
from shiftguard.llm.arrays import (
    find_equal_runs,
    from_binary_array,
    lengths_to_offsets,
    to_binary_array,
    to_list_array,
    to_struct_array,
    deserialize_arrays,
)
from shiftguard.llm.induced_sort import MAX_LCP, iter_suffix_array, store_text
from shiftguard.llm.spill import Workspace
from shiftguard.llm.texts import BLOCK_BYTES, TextBlock, select_id_and_bytes
from shiftguard.operators.joins import lookup_join
from shiftguard.runtime import materialize

_HEADER_DTYPE = np.dtype(
    [("chunk", "i8"), ("start", "i8"), ("doc_id", "i8"), ("split", "?"), ("size", "i8")]
)
_SEPARATOR_DTYPE = np.dtype("<u4")
_NO_WINDOW = np.iinfo(np.int32).max
_SPANS_SCHEMA = "chunk long, start long, end long, doc_id long, text binary"


def _store_fragments(
    batches: Iterator[pa.RecordBatch], workspace: Workspace
) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's text and fragment headers. Each fragment ends with its index to keep common prefixes short."""
    headers = []

    def iter_batch_bytes() -> Iterator[np.ndarray]:
        for batch in batches:
            fragment_ids = np.arange(len(batch), dtype=_SEPARATOR_DTYPE) + sum(
                map(len, headers)
            )
            delimited = pc.binary_join_element_wise(
                batch["text"].cast(pa.binary()),
                to_binary_array(fragment_ids, np.ones(len(batch), np.int64)),
                b"",
            )
            data, sizes = from_binary_array(delimited, np.uint8)
            fields = [
                batch[name].to_numpy(zero_copy_only=False)
                for name in _HEADER_DTYPE.names[:-1]
            ]
            headers.append(np.rec.fromarrays([*fields, sizes], _HEADER_DTYPE))
            yield data

    return store_text(iter_batch_bytes(), workspace), np.concatenate(headers)


def _window_doc_ranks(
    headers: np.ndarray, window_bytes: int, workspace: Workspace
) -> np.ndarray:
    """Map each position in a shard's text to the rank of its document id, or ``_NO_WINDOW`` if no window starts there."""
    ranks = np.unique(headers["doc_id"], return_inverse=True)[1]
    tail_sizes = np.full(len(ranks), window_bytes - 1 + _SEPARATOR_DTYPE.itemsize)
    values = (
        np.stack((ranks, np.full(len(ranks), _NO_WINDOW)), 1).astype(np.int32).ravel()
    )
    counts = np.stack((headers["size"] - tail_sizes, tail_sizes), 1).ravel()
    step = max(1, workspace.memory_bytes // (4 * FRAGMENT_WINDOWS))
    parts = (slice(start, start + step) for start in range(0, len(values), step))
    return workspace.collect(
        (np.repeat(values[part], counts[part]) for part in parts), np.int32
    )


def _search_shard(
    batches: Iterator[pa.RecordBatch], window_bytes: int, memory_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield spans of duplicate windows (with null text) and of the remaining windows of salted fragments (with text)."""
    workspace = Workspace(memory_bytes)
    text, headers = _store_fragments(batches, workspace)
    doc_ranks = _window_doc_ranks(headers, window_bytes, workspace)
    offsets = lengths_to_offsets(headers["size"])
    group_ids = workspace.zeros(len(doc_ranks), np.min_scalar_type(-len(doc_ranks)))
    min_doc_ranks = workspace.zeros(len(doc_ranks), np.int32)
    n_groups = 0
    min_doc_ranks.fill(_NO_WINDOW)
    for positions, lcp in iter_suffix_array(text, window_bytes, workspace):
        group_ids[positions] = groups = np.cumsum(lcp < window_bytes) + (n_groups - 1)
        np.minimum.at(min_doc_ranks, groups, doc_ranks[positions])
        n_groups = groups[-1] + 1

    for part in workspace.slices(len(doc_ranks)):
        is_window, is_duplicate = doc_ranks[part] != _NO_WINDOW, doc_ranks[
            part
        ] > min_doc_ranks.take(group_ids[part])
        run_starts, run_lengths = find_equal_runs(is_window, is_duplicate)
        fragment_ids = np.searchsorted(offsets, part.start + run_starts, "right") - 1
        emit_mask = is_window[run_starts] & (
            is_duplicate[run_starts] | headers["split"][fragment_ids]
        )
        run_starts, sizes, fragment_ids = (
            run_starts[emit_mask],
            run_lengths[emit_mask] + window_bytes - 1,
            fragment_ids[emit_mask],
        )
        starts = (
            headers["start"][fragment_ids]
            + part.start
            + run_starts
            - offsets[fragment_ids]
        )
        remaining_texts = [
            None if is_removed else text[offset : offset + size].tobytes()
            for is_removed, offset, size in zip(
                is_duplicate[run_starts].tolist(),
                (part.start + run_starts).tolist(),
                sizes.tolist(),
            )
        ]
        yield pa.record_batch(
            {
                "chunk": headers["chunk"][fragment_ids],
                "start": starts,
                "end": starts + sizes,
                "doc_id": headers["doc_id"][fragment_ids],
                "text": pa.array(remaining_texts, pa.binary()),
            }
        )


def _search_fragments(
    fragments: DataFrame, n_shards: int, window_bytes: int, memory_bytes: int
) -> DataFrame:
    """Hash-partition ``fragments`` into shards by ``home``, and search each shard for duplicate windows."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _search_shard(batches, window_bytes, memory_bytes)

    shard = pmod(
        xxhash64("home"),
        lit(max(n_shards, fragments.sparkSession.sparkContext.defaultParallelism)),
    )
    sharded = fragments.select(
        "chunk", "start", "doc_id", "split", "text", shard.alias("shard")
    )
    return sharded.groupBy("shard").applyInArrow(search, _SPANS_SCHEMA)


def _find_repeated_spans(
    fragments: DataFrame, window_bytes: int, shard_bytes: int, memory_bytes: int
) -> DataFrame:
    """Return (chunk, start, end) spans that cover exactly the duplicate windows in ``fragments``."""
    key_sizes = materialize(
        fragments.groupBy("home").agg(F.sum(length("text")).alias("load"))
    )
    hot_keys = key_sizes.select(
        "home", ceil(col("load") / shard_bytes).alias("n")
    ).filter(col("n") > 2)
    salted = lookup_join(fragments, hot_keys, ["home"], "left").withColumns(
        {
            "split": col("n").isNotNull(),
            "home": xxhash64("home", pmod(xxhash64("chunk", "start"), "n")),
        }
    )
    total_bytes = key_sizes.agg(F.sum("load")).first()[0] or 0
    first_pass = materialize(
        _search_fragments(
            salted, total_bytes // shard_bytes, window_bytes, memory_bytes
        )
    )

    remaining = first_pass.filter(col("text").isNotNull())
    n_windows = length("text") - window_bytes + 1
    total_bytes = window_bytes * (remaining.agg(F.sum(n_windows)).first()[0] or 0)
    window = substring("text", col("step") + 1, window_bytes)
    windows = remaining.withColumn(
        "step", explode(sequence(lit(0), n_windows - 1))
    ).withColumns(
        {
            "start": col("start") + col("step"),
            "text": window,
            "home": xxhash64(window),
            "split": lit(False),
        }
    )
    spans = first_pass.filter(col("text").isNull())
    if total_bytes:
        spans = spans.unionByName(
            _search_fragments(
                windows, total_bytes // shard_bytes, window_bytes, memory_bytes
            )
        )
    return spans.select("chunk", "start", "end")


def _remove_spans(chunks: pa.Table, spans: pa.Table) -> pa.Table:
    chunk = deserialize_arrays(chunks["content"][0].as_py())
    block = TextBlock(chunk["data"], chunk["offsets"])
    coverage_deltas = np.zeros(len(chunk["data"]) + 1, np.int32)
    np.add.at(coverage_deltas, spans["start"].to_numpy(), np.int32(1))
    np.add.at(coverage_deltas, spans["end"].to_numpy(), np.int32(-1))
    is_removed = np.cumsum(coverage_deltas[:-1], dtype=np.int32) > 0
    starts, ends, counts = block.runs(is_removed)
    sizes = np.diff(block.offsets)
    n_removed = np.diff(lengths_to_offsets(ends - starts)[lengths_to_offsets(counts)])
    doc_offsets = np.repeat(block.offsets[:-1], counts)
    return pa.table(
        {
            "doc_id": pa.array(chunk["ids"], mask=chunk["unnamed"]),
            "n_bytes": sizes,
            "removed": to_list_array(
                to_struct_array(start=starts - doc_offsets, end=ends - doc_offsets),
                counts,
            ),
            "kept": to_binary_array(block.data[~is_removed], sizes - n_removed),
        }
    )


def remove_repeated_substrings(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_bytes: int = 50,
    chunk_bytes: int = BLOCK_BYTES,
    shard_bytes: int = 2 << 20,
    memory_bytes: int = 16 << 20,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the maximal ``removed`` byte spans and the ``kept`` bytes for every row.

    A byte is removed if it lies in a substring of ``min_bytes`` UTF-8 bytes that also occurs in a document with a
    smaller id. Substrings are matched against the original input, may overlap, and never cross document boundaries.
    A span may split a multibyte character, so ``kept`` is binary. A null text is treated as empty. Rows with the
    same id don't affect each other, and a row with a null id is left intact and affects no other row. Texts are
    never truncated, other columns are ignored, and empty input gives an empty result.

    The tuning parameters don't affect the result: ``chunk_bytes`` is the amount of text a task processes at once,
    ``shard_bytes`` is the target shard size, and ``memory_bytes`` is the size at which one of the sorter's queues
    or arrays spills to disk.
    """
    if not 8 <= min_bytes <= MAX_LCP:
        raise ValueError(f"min_bytes must be between 8 and {MAX_LCP}")
    chunks = materialize(
        pack_chunks(select_id_and_bytes(docs, id_col, text_col), chunk_bytes)
    )
    total_bytes = chunks.agg(F.sum("n_bytes")).first()[0] or 0
    n_blocks = max(
        total_bytes // (2 * chunk_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    fragments = materialize(find_shared_fragments(chunks, min_bytes, n_blocks))
    spans = _find_repeated_spans(fragments, min_bytes, shard_bytes, memory_bytes)
    return (
        chunks.groupBy("chunk")
        .cogroup(spans.groupBy("chunk"))
        .applyInArrow(
            _remove_spans,
            "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary",
        )
    )
