"""Build tiles for *skewed rows*: rows whose rarest columns are still shared by many others, such as templated pages.

However these rows are partitioned, any two blocks share a column, so they are grouped by column combinations instead.
Each row gets a posting for every *key* that could be the sequence of the rarest columns it shares with a similar row.
Columns that a key skips count as not shared, and the set sizes bound their total weight. Two similar rows therefore
share a key of every length, so a large group can be replaced by the groups of its extended keys.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from shiftguard.llm.arrays import from_binary_array, splitmix64, lengths_to_offsets
from shiftguard.llm.incidence import ENTRY_DTYPE, row_load
from shiftguard.operators.joins import salted_join
from shiftguard.runtime import materialize, materialize_with_stats

_SMALL_BLOCK_COUNT = 8
_BINS_PER_BLOCK = 4
# Split a group only if its cost drops to at most this fraction, which keeps the number of passes logarithmic.
_MAX_COST_RATIO = 0.75
_ROW_COLUMNS = ["doc_id", "size", "entries"]
# ``used`` counts a row's entries up to the key's last column; ``missed`` is the weight of those the key skips.
_POSTINGS_SCHEMA = "doc_id long, size long, entries binary, parent long, key long, used long, missed long, reach long"


def find_skewed_rows(blocked_rows: DataFrame, block_rows: int) -> DataFrame | None:
    """Return the ids of rows that need fewer tiles when grouped by prefix column than by ``block``, or None if none do."""
    postings = blocked_rows.select(
        "doc_id", "block", "size", row_load().alias("load"), inline("prefix")
    )
    column_stats = postings.groupBy("column").agg(
        count_distinct("block").alias("blocks"),
        F.min("size").alias("least"),
        ceil(F.sum("load") / block_rows).alias("slices"),
    )
    hot_columns = materialize(column_stats.filter(col("blocks") > _SMALL_BLOCK_COUNT))
    if hot_columns.isEmpty():
        return None
    n_tiles = when(col("reach") < col("least"), 0).otherwise(coalesce("slices", lit(1)))
    by_doc = salted_join(postings, hot_columns, ["column"], "left").groupBy("doc_id")
    skewed_rows = by_doc.agg((F.sum(n_tiles) < F.max("blocks")).alias("gains")).filter(
        "gains"
    )
    skewed_ids = materialize_with_stats(skewed_rows.select("doc_id"))
    return None if skewed_ids.isEmpty() else skewed_ids


def _extend_key_batches(
    postings: pa.RecordBatch, threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Yield the postings for every one-column extension of each key. Column 0 means no further shared columns."""
    entries, lengths = from_binary_array(postings["entries"], ENTRY_DTYPE)
    columns = np.append(entries["column"], 0)
    cum_weights = lengths_to_offsets(entries["weight"])
    offsets = lengths_to_offsets(lengths)
    size, min_size, key, used, missed = (
        postings[name].to_numpy() for name in ("size", "least", "key", "used", "missed")
    )
    numerator, denominator = threshold.as_integer_ratio()
    row_weights, row_idx = np.diff(cum_weights[offsets]), np.arange(len(postings))
    while True:
        max_overlap = row_weights[row_idx] - missed
        max_size = max_overlap * (numerator + denominator) // numerator - size[row_idx]
        can_match = (
            (used <= lengths[row_idx])
            & (denominator * max_overlap >= numerator * size[row_idx])
            & (max_size >= min_size[row_idx])
        )
        row_idx, used, missed, max_size = (
            values[can_match] for values in (row_idx, used, missed, max_size)
        )
        if not len(row_idx):
            return
        entry_idx = offsets[row_idx] + used
        is_entry = used < lengths[row_idx]
        child_key = splitmix64(
            splitmix64(key[row_idx]).view(np.int64) ^ columns[entry_idx] * is_entry
        ).view(np.int64)
        rows = {name: postings[name].take(row_idx) for name in _ROW_COLUMNS}
        yield pa.record_batch(
            rows
            | dict(
                parent=key[row_idx],
                key=child_key,
                used=used + 1,
                missed=missed,
                reach=max_size,
            )
        )
        used, missed = (
            used + 1,
            missed + cum_weights[entry_idx + is_entry] - cum_weights[entry_idx],
        )


def _extend_keys(postings: DataFrame, threshold: Fraction) -> DataFrame:
    def extend_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _extend_key_batches(batch, threshold)

    return postings.select(*_ROW_COLUMNS, "least", "key", "used", "missed").mapInArrow(
        extend_partition, _POSTINGS_SCHEMA
    )


def _compute_group_stats(postings: DataFrame, block_rows: int) -> DataFrame:
    """Compute each key's minimum set size (``least``), number of ``slices`` and total tile load (``cost``)."""
    load = F.sum(row_load())
    n_slices = ceil(load / block_rows)
    cost = when(count("*") > 1, load * n_slices).otherwise(0.0)
    aggregates = (
        F.min("size").alias("least"),
        n_slices.alias("slices"),
        cost.alias("cost"),
    )
    return materialize_with_stats(postings.groupBy("parent", "key").agg(*aggregates))


def _iter_final_postings(
    rows: DataFrame, threshold: Fraction, block_rows: int
) -> Iterator[DataFrame]:
    """Yield, for each key length, the postings of groups that fit in one block or are not worth splitting further."""
    empty_key = dict.fromkeys(("least", "key", "used", "missed"), lit(0).cast("long"))
    postings = _extend_keys(rows.withColumns(empty_key), threshold)
    group_stats = _compute_group_stats(postings, block_rows)
    while True:
        shared_keys = group_stats.filter(col("cost") > 0).select(
            "key", "least", "slices"
        )
        current = materialize(
            salted_join(postings, shared_keys, ["key"]).filter(
                col("reach") >= col("least")
            )
        )
        postings = _extend_keys(current.filter(col("slices") > 1), threshold)
        child_stats = _compute_group_stats(postings, block_rows)
        costs = (
            child_stats.groupBy(col("parent").alias("key"))
            .agg(F.sum("cost").alias("finer_cost"))
            .join(group_stats, "key")
        )
        split_keys = materialize(
            costs.filter(col("finer_cost") <= _MAX_COST_RATIO * col("cost")).select(
                "key"
            )
        )
        if split_keys.isEmpty():
            yield current
            return
        yield salted_join(current, split_keys, ["key"], "left_anti")
        group_stats = salted_join(
            child_stats, split_keys.toDF("parent"), ["parent"], "left_semi"
        )


def build_skew_tiles(
    rows: DataFrame, threshold: Fraction, block_rows: int
) -> DataFrame:
    """Build (left, right) tiles that cover every pair of similar matrix ``rows``. Small groups share a tile."""
    levels = (
        level.select(*_ROW_COLUMNS, "key", "slices")
        for level in _iter_final_postings(rows, threshold, block_rows)
    )
    postings = reduce(DataFrame.union, levels)
    is_small = col("slices") == 1
    n_bins = math.ceil(
        _BINS_PER_BLOCK
        * (postings.filter(is_small).agg(F.sum(row_load())).first()[0] or 1)
        / block_rows
    )
    replicated = postings.select(
        struct(*_ROW_COLUMNS).alias("row"),
        when(is_small, pmod("key", lit(n_bins))).otherwise(col("key")).alias("group"),
        pmod(xxhash64(*_ROW_COLUMNS), "slices").alias("slice"),
        explode(sequence(lit(0), col("slices") - 1)).alias("facing"),
    )
    row_slice = col("slice")
    other_slice = col("facing")
    return replicated.groupBy(
        "group", least(row_slice, other_slice), greatest(row_slice, other_slice)
    ).agg(
        collect_list(when(row_slice <= other_slice, col("row"))).alias("left"),
        collect_list(when(row_slice >= other_slice, col("row"))).alias("right"),
    )
