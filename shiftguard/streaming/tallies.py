"""Exact per-group streaming drift metrics, matching batch, computed from mergeable statistics in the state store.

The statistics are a fixed number of sums per numeric column, plus value counts (``cells``) by reference rank or
category. Tasks pre-aggregate their rows before the shuffle, and each group's value counts are split across state
shards. Each shard also tracks how many values fall in lower shards, so it can evaluate its range of the distribution
independently. A micro-batch emits one compact summary per shard of each updated group, and no row is reread.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    broadcast,
    col,
    format_string,
    from_json,
    inline,
    isnull,
    lit,
    nvl2,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from shiftguard.operators import numeric_drift
from shiftguard.operators.category_drift import compute_category_drift
from shiftguard.operators.drift import DriftReference
from shiftguard.operators.reshape import slot_to_feature_name
from shiftguard.runtime import create_local_df
from shiftguard.streaming.combining import iter_chunks, aggregate_row_numbers
from shiftguard.streaming.ladder import (
    DISTANCE_SCHEMA,
    MAX_QUANTILES,
    MOMENTS_SCHEMA,
    QuantileSummary,
    compute_exact_cdf_gaps,
    build_quantile_summaries,
)

_VALUE_COUNT_DTYPE = np.dtype([("slot", "<i2"), ("value", "<f8"), ("n", "<i8")])
_STATE_SCHEMA = "cells binary, sizes binary, sums binary, extremes binary"
_SUMMARY_SCHEMA = (
    "n_rows long, n_skipped long, categories array<struct<slot int, code long, n long>>, "
    f"numbers array<struct<slot int, {DISTANCE_SCHEMA}, moments struct<{MOMENTS_SCHEMA}>>>"
)


class ShardStats(NamedTuple):
    """Mergeable statistics for one shard of a group.

    ``sizes`` holds the included and skipped row counts, followed by each numeric column's number of values in lower
    shards. ``extremes`` holds each numeric column's minimum and negated maximum.
    """

    cells: np.ndarray
    sizes: np.ndarray
    sums: np.ndarray
    extremes: np.ndarray

    @classmethod
    def from_bytes(cls, buffers: Sequence[bytes]) -> ShardStats:
        """Deserialize the output of :meth:`to_bytes`."""
        return cls(
            *(
                np.frombuffer(buffer, dtype)
                for buffer, dtype in zip(
                    buffers, (_VALUE_COUNT_DTYPE, "<i8", "<f8", "<f8")
                )
            )
        )

    def to_bytes(self) -> tuple[bytes, ...]:
        """Serialize each field for the shuffle and the state store."""
        return tuple(array.tobytes() for array in self)

    @classmethod
    def merged(cls, partial_stats: Sequence[ShardStats]) -> ShardStats:
        """Merge partial statistics into a single aggregate."""
        value_counts, sizes, sums, extremes = zip(*partial_stats)
        value_counts = np.concatenate(value_counts)
        value_counts = value_counts[
            np.lexsort((value_counts["value"], value_counts["slot"]))
        ]
        is_first = np.ones(len(value_counts), bool)
        is_first[1:] = (value_counts["value"][1:] != value_counts["value"][:-1]) | (
            value_counts["slot"][1:] != value_counts["slot"][:-1]
        )
        merged_counts = value_counts[is_first]
        merged_counts["n"] = np.add.reduceat(
            value_counts["n"], np.flatnonzero(is_first)
        )
        return cls(merged_counts, sum(sizes), sum(sums), np.min(extremes, axis=0))


def compute_shard_stats(
    columns: np.ndarray,
    n_skipped: int,
    quantile_summaries: Sequence[QuantileSummary],
    n_shards: int,
) -> Iterator[ShardStats]:
    """Yield per-shard statistics for a (slots, rows) matrix: one numeric slot per summary, then category hashes."""
    finite = [column[np.isfinite(column)] for column in columns]
    quantized = [
        *(summary.snap(column) for summary, column in zip(quantile_summaries, finite)),
        *finite[len(quantile_summaries) :],
    ]
    values, counts = zip(*map(np.unique_counts, quantized))
    numeric_shard_ids = [
        summary.shard_of(slot_values, n_shards)
        for summary, slot_values in zip(quantile_summaries, values)
    ]
    shard_ids = np.concatenate(
        [
            *numeric_shard_ids,
            *(
                hashes.astype(np.int64) % n_shards
                for hashes in values[len(quantile_summaries) :]
            ),
        ]
    )
    slots = np.repeat(np.arange(len(values)), list(map(len, values)))
    value_counts = np.rec.fromarrays(
        [slots, np.concatenate(values), np.concatenate(counts)], _VALUE_COUNT_DTYPE
    ).view(_VALUE_COUNT_DTYPE, np.ndarray)

    sums = np.ravel(
        [summary.sums(column) for summary, column in zip(quantile_summaries, columns)]
    )
    extremes = np.ravel(
        [
            (column.min(initial=np.inf), -column.max(initial=-np.inf))
            for column in finite[: len(quantile_summaries)]
        ]
    )
    n_below = np.zeros(len(columns), np.int64)
    for shard_id in range(n_shards):
        shard_counts = value_counts[shard_ids == shard_id]
        yield ShardStats(
            shard_counts,
            np.array(
                [columns.shape[1], n_skipped, *n_below[: len(quantile_summaries)]]
            ),
            sums,
            extremes,
        )
        np.add.at(n_below, shard_counts["slot"], shard_counts["n"])


def summarize_shard_stats(
    stats: ShardStats, quantile_summaries: Sequence[QuantileSummary]
) -> dict[str, Any]:
    """Return a shard's moments and distances per numeric slot, along with its category counts."""
    (n_rows, n_skipped, *n_below), numeric_metrics = stats.sizes.tolist(), []
    *numeric_counts, category_counts = np.split(
        stats.cells,
        np.searchsorted(
            stats.cells["slot"], np.arange(len(quantile_summaries)), "right"
        ),
    )
    for slot, (summary, value_counts) in enumerate(
        zip(quantile_summaries, numeric_counts)
    ):
        min_value, negated_max = stats.extremes[2 * slot : 2 * slot + 2]
        is_constant = min_value == -negated_max
        moments = summary.moments(
            stats.sums.reshape(len(quantile_summaries), -1)[slot],
            n_rows,
            min_value if is_constant else None,
        )
        distance = summary.distance(
            value_counts["value"],
            value_counts["n"],
            n_below[slot],
            moments["n"],
            is_constant,
        )
        numeric_metrics.append({"slot": slot, "moments": moments, **distance})
    categories = [
        {"slot": slot - len(quantile_summaries), "code": int(code), "n": n}
        for slot, code, n in category_counts.tolist()
    ]
    return {
        "n_rows": n_rows,
        "n_skipped": n_skipped,
        "numbers": numeric_metrics,
        "categories": categories,
    }


def _hash_category(category: str) -> Column:
    """Hash a category to 53 bits (exact in a double), so state size doesn't depend on the length of unseen values."""
    return shiftrightunsigned(xxhash64(isnull(category), category), 11)


@dataclass(frozen=True)
class RunningDrift:
    """Computes drift from a reference for a stream grouped on ``by``, using ``n_shards`` state shards per group."""

    by: Sequence[str]
    reference: DriftReference
    n_shards: int
    max_rungs: int = MAX_QUANTILES

    @property
    def layout(self) -> dict[str, int]:
        """The settings that must not change for the lifetime of the state."""
        return {"n_shards": self.n_shards, "max_rungs": self.max_rungs}

    def summaries(
        self, stream: DataFrame, include_condition: Column | bool = True
    ) -> DataFrame:
        """Emit a cumulative summary for each shard of every group that receives new rows.

        Rows that fail ``include_condition`` only increment ``n_skipped``.
        """
        group_cols = list(self.by)
        n_shards = self.n_shards
        quantile_tuples = [
            tuple(summary)
            for summary in build_quantile_summaries(self.reference, self.max_rungs)
        ]
        broadcast_quantiles = stream.sparkSession.sparkContext.broadcast(
            quantile_tuples
        )
        feature_cols = [
            *map(col, self.reference.numeric),
            *map(_hash_category, self.reference.categories),
        ]
        slot_names = [f"slot{slot}" for slot in range(len(feature_cols))]

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            quantile_summaries = list(
                map(QuantileSummary._make, broadcast_quantiles.value)
            )
            for chunk in iter_chunks(batches):
                matrix = np.array([chunk[name].to_numpy() for name in slot_names])
                groups = aggregate_row_numbers(chunk, group_cols, "list")
                is_included = chunk["counted"].to_numpy()
                serialized_stats = []
                for row_indices in groups["row_list"].to_numpy():
                    included_indices = row_indices[is_included[row_indices]]
                    shard_stats = compute_shard_stats(
                        matrix[:, included_indices],
                        len(row_indices) - len(included_indices),
                        quantile_summaries,
                        n_shards,
                    )
                    serialized_stats += map(ShardStats.to_bytes, shard_stats)
                group_indices, shard_ids = np.divmod(
                    np.arange(len(serialized_stats)), n_shards
                )
                columns = [
                    *groups.select(group_cols).take(group_indices).columns,
                    shard_ids,
                    *map(list, zip(*serialized_stats)),
                ]
                yield from pa.table(
                    columns, [*group_cols, "shard", *ShardStats._fields]
                ).to_batches()

        def update_state(
            key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
        ) -> Iterator[pd.DataFrame]:
            stats = [ShardStats.from_bytes(state.get)] if state.exists else []
            for pdf in pdfs:
                stats = [
                    ShardStats.merged(
                        [
                            *stats,
                            *map(
                                ShardStats.from_bytes,
                                zip(*(pdf[name] for name in ShardStats._fields)),
                            ),
                        ]
                    )
                ]
            state.update(stats[0].to_bytes())
            summary = summarize_shard_stats(
                stats[0], list(map(QuantileSummary._make, broadcast_quantiles.value))
            )
            yield pd.DataFrame(
                [(*key[:-1], json.dumps(summary))], columns=[*group_cols, "summary"]
            )

        group_schema = (
            StructType([stream.schema[name] for name in group_cols])
            .toNullable()
            .toDDL()
        )
        return (
            stream.select(
                *group_cols,
                lit(include_condition),
                *(column.cast("double") for column in feature_cols),
            )
            .toDF(*group_cols, "counted", *slot_names)
            .mapInArrow(
                aggregate_partition, f"{group_schema}, shard long, {_STATE_SCHEMA}"
            )
            .groupBy(*group_cols, "shard")
            .applyInPandasWithState(
                update_state,
                f"{group_schema}, summary string",
                _STATE_SCHEMA,
                "update",
                GroupStateTimeout.NoTimeout,
            )
            .select(
                *group_cols,
                inline(
                    F.array(from_json("summary", _SUMMARY_SCHEMA, {"mode": "FAILFAST"}))
                ),
            )
        )

    def numeric_measures(self, summaries_df: DataFrame) -> DataFrame:
        """Compute metrics per group and numeric ``feature`` from micro-batch summaries, keeping ``n_skipped``."""
        group_cols = [*self.by, "n_skipped"]
        shards_df = summaries_df.select(*group_cols, "n_rows", inline("numbers"))
        if not (
            candidates_df := shards_df.select(*group_cols, "slot", inline("undecided"))
        ).isEmpty():
            shards_df = shards_df.unionByName(
                compute_exact_cdf_gaps(candidates_df, group_cols, self.reference),
                allowMissingColumns=True,
            )
        shard_invariant_cols = (
            any_value(name, ignoreNulls=True).alias(name)
            for name in ("n_rows", "moments")
        )
        merged_df = shards_df.groupBy(*group_cols, "slot").agg(
            F.max("gap").alias("ks_statistic"), *shard_invariant_cols
        )
        current_df = merged_df.select("*", "moments.*")
        metrics_df = numeric_drift.compute_binned_drift(
            current_df, self.reference.moments, [*group_cols, "ks_statistic"]
        )
        return metrics_df.withColumn(
            "feature", slot_to_feature_name(self.reference.numeric)
        )

    def category_measures(self, summaries_df: DataFrame) -> DataFrame:
        """Compute metrics per group and categorical ``feature`` from micro-batch summaries, keeping ``n_skipped``."""
        group_cols = [*self.by, "n_skipped"]
        frequencies = self.reference.categories
        names_df = create_local_df(
            summaries_df.sparkSession,
            zip({None}.union(*frequencies.values())),
            "name string",
        )
        lookup_df = names_df.select(
            _hash_category("name").alias("code"), struct("name").alias("known")
        )
        category = nvl2(
            "known", "known.name", format_string("unseen %d", "code")
        ).alias("category")
        counts_df = summaries_df.select(*group_cols, inline("categories")).join(
            broadcast(lookup_df), "code", "left"
        )
        return compute_category_drift(
            counts_df.select(
                *group_cols, slot_to_feature_name(list(frequencies)), category, "n"
            ),
            group_cols,
            frequencies,
        )

    def measures(self, summaries_df: DataFrame) -> DataFrame:
        """Union the numeric and categorical metrics into one DataFrame, as in batch monitoring."""
        return self.numeric_measures(summaries_df).unionByName(
            self.category_measures(summaries_df), allowMissingColumns=True
        )
