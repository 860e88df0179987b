"""Extract candidate duplicate substrings from a corpus and give equal substrings the same grouping key.

A *window* is a byte range of the minimum duplicate length. Its *anchor* is its minimizer, the smallest hash among
its shorter substrings, so equal windows have equal anchors and adjacent windows usually share one. Each chunk emits
one posting per distinct anchor. An anchor that occurs in several documents gets a grouping key, ``home``, derived
from one of those documents, and consecutive windows with the same key are emitted as one *fragment*. There are no
false negatives: a hash collision only adds an extra fragment.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shiftguard.llm.arrays import (
    ODD_MULTIPLIER,
    sliding_uint64_view,
    find_equal_runs,
    from_binary_array,
    splitmix64,
    lengths_to_segment_ids,
    serialize_arrays,
    concat_ranges,
    to_binary_array,
    deserialize_arrays,
)
from shiftguard.llm.texts import TextBlock, map_chunks

FRAGMENT_WINDOWS = 2048

_STRIP_SIZE = 1 << 15
_MULTI_DOC_FLAG = 128
_TAG_BITS = np.uint64(32)


def pack_chunks(texts: DataFrame, chunk_bytes: int) -> DataFrame:
    """Pack ``texts`` (doc_id, text) into one row per ``chunk`` id, with its ``n_bytes`` and compressed ``content``."""

    def pack_chunk(
        chunk_id: int, doc_ids: pa.Array, block: TextBlock
    ) -> Iterator[pa.RecordBatch]:
        is_null_id = doc_ids.is_null().to_numpy(zero_copy_only=False)
        content = serialize_arrays(
            ids=doc_ids.fill_null(0).to_numpy(),
            unnamed=is_null_id,
            data=block.data,
            offsets=block.offsets,
        )
        yield pa.record_batch(
            {"chunk": [chunk_id], "n_bytes": [len(block.data)], "content": [content]}
        )

    return map_chunks(
        texts, pack_chunk, "chunk long, n_bytes long, content binary", chunk_bytes
    )


def _window_min_hashes(words: np.ndarray, window_size: int) -> np.ndarray:
    """Return each window's minimum hash, forced odd, over substrings of about two thirds of the window size."""
    n_words = max(1, window_size // 12)
    mixed = words * ODD_MULTIPLIER
    mixed ^= mixed >> _TAG_BITS
    hashes = np.zeros(len(words) - 8 * (n_words - 1), np.uint64)
    for word_idx in range(n_words):
        hashes += mixed[8 * word_idx : 8 * word_idx + len(hashes)]
        hashes *= ODD_MULTIPLIER
    n_covered = 1
    n_substrings = window_size - 8 * n_words + 1
    while n_covered < n_substrings:
        step = min(n_covered, n_substrings - n_covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        n_covered = n_covered + step
    return hashes | np.uint64(1)


def _anchor_runs(
    chunk: dict[str, np.ndarray], window_size: int, n_blocks: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, window count and key (block id and 32-bit tag) of each run of windows sharing an anchor."""
    words = sliding_uint64_view(chunk["data"])
    min_hashes = np.zeros(len(chunk["data"]), np.uint64)
    n_windows = len(min_hashes) - window_size + 1
    for start in range(0, n_windows, _STRIP_SIZE):
        end = min(start + _STRIP_SIZE, n_windows)
        min_hashes[start:end] = _window_min_hashes(
            words[start : end + window_size - 8], window_size
        )
    doc_sizes = np.diff(chunk["offsets"])
    n_excluded = np.where(
        chunk["unnamed"], doc_sizes, np.minimum(doc_sizes, window_size - 1)
    )
    min_hashes[concat_ranges(chunk["offsets"][1:] - n_excluded, n_excluded)] = 0
    starts, counts = find_equal_runs(min_hashes)
    is_valid = min_hashes[starts] != 0
    hashes = splitmix64(min_hashes[starts[is_valid]])
    keys = (hashes >> _TAG_BITS) % np.uint64(n_blocks) << _TAG_BITS | hashes.astype(
        np.uint32
    )
    return starts[is_valid], counts[is_valid], keys


def _partition_anchors(
    chunk_id: int, chunk: dict[str, np.ndarray], window_size: int, n_blocks: int
) -> pa.RecordBatch:
    """Partition a chunk's anchors by block. ``marks`` encodes each one's first local document and a multi-doc flag."""
    starts, _, keys = _anchor_runs(chunk, window_size, n_blocks)
    order = np.argsort(keys)
    doc_idx = lengths_to_segment_ids(
        np.diff(np.searchsorted(starts, chunk["offsets"]))
    )[order]
    key_starts, _ = find_equal_runs(keys[order])
    keys = keys[order[key_starts]]
    first_doc = np.minimum.reduceat(doc_idx, key_starts)
    last_doc = np.maximum.reduceat(doc_idx, key_starts)
    block_starts, lengths = find_equal_runs(keys >> _TAG_BITS)
    return pa.record_batch(
        {
            "chunk": np.full(len(lengths), chunk_id),
            "block": (keys[block_starts] >> _TAG_BITS).astype(np.int64),
            "tags": to_binary_array(keys.astype(np.uint32), lengths),
            "marks": to_binary_array(
                (
                    first_doc % _MULTI_DOC_FLAG
                    + _MULTI_DOC_FLAG * (last_doc > first_doc)
                ).astype(np.uint8),
                lengths,
            ),
        }
    )


def _resolve_shared_anchors(posts: pa.Table) -> pa.Table:
    """Given one block's postings, return each chunk's shared anchors and their grouping keys (``homes``)."""
    (tags, lengths), (marks, _) = from_binary_array(
        posts["tags"], np.uint32
    ), from_binary_array(posts["marks"], np.uint8)
    order = np.sort(
        tags.astype(np.uint64) << _TAG_BITS | np.arange(len(tags), dtype=np.uint64)
    ).astype(np.uint32)
    starts, chunk_counts = find_equal_runs(tags[order])
    is_shared = (chunk_counts > 1) | (marks[order[starts]] >= _MULTI_DOC_FLAG)
    order = order[np.repeat(is_shared, chunk_counts)]
    source_rows = lengths_to_segment_ids(lengths)[order]
    doc_hashes = splitmix64(
        splitmix64(posts["chunk"].to_numpy())[source_rows]
        + marks[order] % _MULTI_DOC_FLAG
    ).astype(np.uint32)
    group_keys = np.repeat(
        np.minimum.reduceat(doc_hashes, find_equal_runs(tags[order])[0]),
        chunk_counts[is_shared],
    )
    original_order = np.argsort(order)
    counts = np.bincount(source_rows, minlength=len(posts))
    columns = {
        "tags": to_binary_array(tags[order[original_order]], counts),
        "homes": to_binary_array(group_keys[original_order], counts),
    }
    return pa.table(
        {"chunk": posts["chunk"], "block": posts["block"], **columns}
    ).filter(counts > 0)


def _extract_fragments(
    chunks: pa.Table, anchors: pa.Table, window_size: int, n_blocks: int
) -> pa.Table:
    chunk = deserialize_arrays(chunks["content"][0].as_py())
    anchors = anchors.sort_by("block")
    (tags, lengths), (group_keys, _) = from_binary_array(
        anchors["tags"], np.uint32
    ), from_binary_array(anchors["homes"], np.uint32)
    shared_keys = (
        np.repeat(anchors["block"].to_numpy().astype(np.uint64), lengths) << _TAG_BITS
        | tags
    )
    starts, counts, keys = _anchor_runs(chunk, window_size, n_blocks)
    positions = np.searchsorted(shared_keys, keys)
    is_shared = np.append(shared_keys, ~np.uint64(0))[positions] == keys
    starts = starts[is_shared]
    counts = counts[is_shared]
    group_keys = group_keys[positions[is_shared]]

    run_starts, _ = find_equal_runs(group_keys, starts + counts - np.cumsum(counts))
    starts = starts[run_starts]
    counts = np.add.reduceat(counts, run_starts)
    group_keys = group_keys[run_starts]
    n_fragments = -(-counts // FRAGMENT_WINDOWS)
    fragment_starts = np.repeat(starts, n_fragments) + FRAGMENT_WINDOWS * concat_ranges(
        0, n_fragments
    )
    fragment_ends = (
        np.minimum(
            fragment_starts + FRAGMENT_WINDOWS, np.repeat(starts + counts, n_fragments)
        )
        + window_size
        - 1
    )
    data = chunk["data"].tobytes()
    return pa.table(
        {
            "chunk": np.full(len(fragment_starts), chunks["chunk"][0].as_py()),
            "start": fragment_starts,
            "doc_id": chunk["ids"][
                np.searchsorted(chunk["offsets"], fragment_starts, "right") - 1
            ],
            "home": np.repeat(group_keys, n_fragments).astype(np.int64),
            "text": pa.array(
                [
                    data[start:end]
                    for start, end in zip(
                        fragment_starts.tolist(), fragment_ends.tolist()
                    )
                ],
                pa.binary(),
            ),
        }
    )


def find_shared_fragments(
    chunks: DataFrame, window_size: int, n_blocks: int
) -> DataFrame:
    """Return fragments (chunk, start, doc_id, home, text) covering all ``window_size``-byte windows documents share."""

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_id, content in zip(batch["chunk"], batch["content"]):
                yield _partition_anchors(
                    chunk_id.as_py(),
                    deserialize_arrays(content.as_py()),
                    window_size,
                    n_blocks,
                )

    postings = chunks.mapInArrow(
        emit_postings, "chunk long, block long, tags binary, marks binary"
    )
    shared_anchors = postings.groupBy("block").applyInArrow(
        _resolve_shared_anchors, "chunk long, block long, tags binary, homes binary"
    )
    return (
        chunks.groupBy("chunk")
        .cogroup(shared_anchors.groupBy("chunk"))
        .applyInArrow(
            lambda chunk_rows, anchor_rows: _extract_fragments(
                chunk_rows, anchor_rows, window_size, n_blocks
            ),
            "chunk long, start long, doc_id long, home long, text binary",
        )
    )
