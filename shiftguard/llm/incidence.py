"""Build the sparse document-by-shingle incidence matrix, compressed for computing pairwise overlaps.

Two reductions preserve the overlap between every pair of documents. Shingles that occur in only one document are
dropped. Shingles that occur in exactly the same documents are merged into one column, weighted by their count.

Each corpus chunk first groups its shingles by the local documents that contain them, so a shingle is shuffled to its
column block once per chunk, regardless of its frequency. The blocks aggregate document frequencies across chunks and
return column statistics to each chunk, which then assembles its rows. Shingles and document sets are compared by
64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import greatest, length, lit

from shiftguard.llm.arrays import (
    ODD_MULTIPLIER,
    find_equal_runs,
    from_binary_array,
    hash_slices,
    splitmix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    serialize_arrays,
    concat_ranges,
    to_binary_array,
    to_list_array,
    to_struct_array,
    deserialize_arrays,
)
from shiftguard.llm.texts import TextBlock, estimate_num_partitions, map_chunks

ENTRY_DTYPE = np.dtype([("column", "<i8"), ("weight", "<i4")])

_ENTRIES_PER_ROW = 256
_COLUMN_STATS_DTYPE = np.dtype(
    [("group", "<u4"), ("weight", "<u4"), ("holders", "<i8"), ("column", "<i8")]
)
_LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_IS_WORD_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)])
_POSTINGS_SCHEMA = "chunk long, block long, shingles binary, groups binary, holders binary, roster binary"
_COLUMN_STATS_SCHEMA = "chunk long, answers binary, roster binary"
_MATRIX_ROW_SCHEMA = "doc_id long, size long, anchor long, entries binary, prefix array<struct<column: long, reach: long>>"


def row_load() -> Column:
    """Return a matrix row's weight for block sizing; a row with many entries counts as several rows."""
    return greatest(
        length("entries") / (ENTRY_DTYPE.itemsize * _ENTRIES_PER_ROW), lit(1.0)
    )


def _hash_shingles(
    block: TextBlock, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (shingle hash, document index) pairs, sorted by hash and then by document."""
    starts, ends, word_counts = block.runs(_IS_WORD_BYTE[block.data])
    word_hashes = np.append(
        hash_slices(_LOWER_CASE[block.data], starts, ends),
        np.zeros(shingle_size, np.uint64),
    )
    doc_idx = lengths_to_segment_ids(word_counts)
    word_pos = concat_ranges(0, word_counts)
    words_left = word_counts[doc_idx] - word_pos
    hashes = np.zeros(len(doc_idx), np.uint64)
    for offset in range(shingle_size):
        hashes = hashes * ODD_MULTIPLIER + word_hashes[
            offset : offset + len(doc_idx)
        ] * (words_left > offset)
    is_valid = (words_left >= shingle_size) | (word_pos == 0)
    hashes = splitmix64(hashes[is_valid])
    doc_idx = doc_idx[is_valid]
    order = np.argsort(hashes, kind="stable")
    distinct = order[find_equal_runs(hashes[order], doc_idx[order])[0]]
    return hashes[distinct], doc_idx[distinct]


def _partition_shingles(
    chunk_id: int, doc_ids: pa.Array, block: TextBlock, shingle_size: int, n_blocks: int
) -> Iterator[pa.RecordBatch]:
    """Partition a chunk's shingles by column block. The first row carries the document and group metadata (``roster``)."""
    hashes, doc_idx = _hash_shingles(block, shingle_size)
    sizes = np.bincount(doc_idx, minlength=len(doc_ids))
    is_null_id = doc_ids.is_null().to_numpy(zero_copy_only=False)
    hashes = hashes[~is_null_id[doc_idx]]
    doc_idx = doc_idx[~is_null_id[doc_idx]]
    starts, doc_freqs = find_equal_runs(hashes)
    _, representatives, groups = np.unique(
        np.add.reduceat(splitmix64(doc_idx), starts),
        return_index=True,
        return_inverse=True,
    )
    metadata = serialize_arrays(
        ids=doc_ids.fill_null(0).to_numpy(),
        unnamed=is_null_id,
        sizes=sizes,
        group_sizes=doc_freqs[representatives],
        members=doc_idx[
            concat_ranges(starts[representatives], doc_freqs[representatives])
        ],
    )
    # Rotate the block order per chunk to distribute the metadata across blocks and avoid skew.
    rotation = int(splitmix64(np.array([chunk_id]))[0]) % n_blocks
    slots = (
        (hashes[starts] % np.uint64(n_blocks)).astype(np.int64) - rotation
    ) % n_blocks
    order = np.argsort(slots << 32 | groups)
    used_slots, lengths = (
        np.unique(slots, return_counts=True)
        if len(slots)
        else np.zeros((2, 1), np.int64)
    )
    yield pa.record_batch(
        {
            "chunk": np.full(len(used_slots), chunk_id),
            "block": (used_slots + rotation) % n_blocks,
            "shingles": to_binary_array(hashes[starts[order]], lengths),
            "groups": to_binary_array(groups[order].astype(np.uint32), lengths),
            "holders": to_binary_array(doc_freqs[order].astype(np.uint32), lengths),
            "roster": pa.array(
                [metadata] + [None] * (len(used_slots) - 1), pa.binary()
            ),
        }
    )


def _resolve_columns(posts: pa.Table) -> pa.Table:
    """Map each chunk's groups to their columns in this block, with column weights and document frequencies."""
    hashes, lengths = from_binary_array(posts["shingles"], np.uint64)
    order = np.argsort(hashes)
    starts, chunk_counts = find_equal_runs(hashes[order])
    doc_freqs = np.add.reduceat(
        from_binary_array(posts["holders"], np.uint32)[0][order], starts, dtype=np.int64
    )
    is_shared = doc_freqs > 1
    order = order[np.repeat(is_shared, chunk_counts)]
    chunk_counts = chunk_counts[is_shared]
    doc_freqs = doc_freqs[is_shared]
    chunk_idx = lengths_to_segment_ids(lengths)[order]
    groups = from_binary_array(posts["groups"], np.uint32)[0][order]
    group_hashes = splitmix64(splitmix64(posts["chunk"].to_numpy())[chunk_idx] + groups)
    columns = np.repeat(
        np.add.reduceat(group_hashes, lengths_to_offsets(chunk_counts)[:-1]).view(
            np.int64
        ),
        chunk_counts,
    )

    order = np.lexsort((columns, chunk_idx))
    starts, weights = find_equal_runs(chunk_idx[order], columns[order])
    first = order[starts]
    column_stats = np.rec.fromarrays(
        [
            groups[first],
            weights,
            np.repeat(doc_freqs, chunk_counts)[first],
            columns[first],
        ],
        _COLUMN_STATS_DTYPE,
    )
    counts = np.bincount(chunk_idx[first], minlength=len(posts))
    table = pa.table(
        {
            "chunk": posts["chunk"],
            "answers": to_binary_array(column_stats, counts),
            "roster": posts["roster"],
        }
    )
    return table.filter((counts > 0) | posts["roster"].is_valid().to_numpy())


def _build_entries(
    metadata: dict[str, np.ndarray], column_stats: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the document index, column and weight of a chunk's entries, rarest column first within each document."""
    column_stats = column_stats[
        np.lexsort((column_stats["column"], column_stats["holders"]))
    ]
    starts, _ = find_equal_runs(column_stats["column"])
    weights = np.add.reduceat(column_stats["weight"], starts, dtype=np.int64)
    groups = column_stats["group"][starts]
    group_sizes = metadata["group_sizes"][groups]
    doc_idx = metadata["members"][
        concat_ranges(lengths_to_offsets(metadata["group_sizes"])[groups], group_sizes)
    ]
    order = np.argsort(doc_idx, kind="stable")
    return (
        doc_idx[order],
        np.repeat(column_stats["column"][starts], group_sizes)[order],
        np.repeat(weights, group_sizes)[order],
    )


def _assemble_rows(column_stats: pa.Table, threshold: Fraction) -> pa.Table:
    metadata = deserialize_arrays(column_stats["roster"].drop_null()[0].as_py())
    sizes, (numerator, denominator) = metadata["sizes"], threshold.as_integer_ratio()
    doc_idx, columns, weights = _build_entries(
        metadata, from_binary_array(column_stats["answers"], _COLUMN_STATS_DTYPE)[0]
    )
    is_candidate = (
        denominator * np.bincount(doc_idx, weights, len(sizes)).astype(np.int64)
        >= numerator * sizes
    )[doc_idx]
    doc_idx = doc_idx[is_candidate]
    columns = columns[is_candidate]
    weights = weights[is_candidate]

    counts = np.bincount(doc_idx, minlength=len(sizes))
    cum_weights = lengths_to_offsets(weights)
    remaining_weight = (
        cum_weights[lengths_to_offsets(counts)[doc_idx + 1]] - cum_weights[:-1]
    )
    in_prefix = denominator * remaining_weight >= numerator * sizes[doc_idx]
    max_match_size = (
        remaining_weight * (numerator + denominator) // numerator - sizes[doc_idx]
    )
    prefix = to_struct_array(column=columns[in_prefix], reach=max_match_size[in_prefix])

    # Compute a weighted MinHash over the rarer half of each row, so that boilerplate doesn't group unrelated rows.
    minhash_keys = -np.log((splitmix64(columns) + 1.0) / 2.0**64) / weights
    order = np.lexsort(
        (minhash_keys, ~in_prefix & (2 * remaining_weight < sizes[doc_idx]), doc_idx)
    )
    anchors = np.zeros(len(sizes), np.int64)
    anchors[counts > 0] = columns[order[find_equal_runs(doc_idx)[0]]]
    return pa.table(
        {
            "doc_id": pa.array(metadata["ids"], mask=metadata["unnamed"]),
            "size": sizes,
            "anchor": pa.array(anchors, mask=counts == 0),
            "entries": to_binary_array(
                np.rec.fromarrays([columns, weights], ENTRY_DTYPE), counts
            ),
            "prefix": to_list_array(
                prefix, np.bincount(doc_idx[in_prefix], minlength=len(sizes))
            ),
        }
    )


def build_incidence_matrix(
    texts_df: DataFrame, shingle_size: int, threshold: Fraction, chunk_bytes: int
) -> DataFrame:
    """Return one matrix row for each row of ``texts_df`` (doc_id, text).

    ``size`` is the number of distinct shingles. Rows with too few shared shingles to reach ``threshold`` with any
    other row have a null ``anchor`` and empty ``entries`` and ``prefix``. For the rest, ``entries`` holds packed
    :data:`ENTRY_DTYPE` values, and similar rows tend to have the same ``anchor``. ``prefix`` supports prefix filtering:
    the rarest column shared by two similar rows is in both prefixes, and its ``reach`` is an upper bound on the size
    of the other row.
    """
    n_blocks = estimate_num_partitions(texts_df, 2 * chunk_bytes)
    postings_df = map_chunks(
        texts_df,
        lambda *chunk: _partition_shingles(*chunk, shingle_size, n_blocks),
        _POSTINGS_SCHEMA,
        chunk_bytes,
    )
    column_stats_df = postings_df.groupBy("block").applyInArrow(
        _resolve_columns, _COLUMN_STATS_SCHEMA
    )
    return column_stats_df.groupBy("chunk").applyInArrow(
        lambda table: _assemble_rows(table, threshold), _MATRIX_ROW_SCHEMA
    )
