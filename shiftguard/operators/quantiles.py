"""Exact quantiles for groups of any size.

Spark's ``percentile`` collects a group's distinct values in one task. This module counts and ranks
them across tasks, keeping only the two values adjacent to each quantile position.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, percentile_approx

from shiftguard.functions.arrow_tables import iter_table_chunks
from shiftguard.functions.numeric import finite
from shiftguard.operators.ordering import MAX_TASK_ROWS, running_totals
from shiftguard.operators.sorted_runs import RUN_SCHEMA, SortedRun
from shiftguard.runtime import materialize

_SORT_CHUNK_ROWS = 250_000
_QUANTILE_SAMPLE_INTERVAL = 1000


def percentile_levels(pattern: str, *percentiles: int) -> dict[str, Fraction]:
    """Map formatted percentile names to quantile levels, e.g. ``percentile_levels("p{}", 50, 95)``."""
    return {
        pattern.format(percentile): Fraction(percentile, 100)
        for percentile in percentiles
    }


def value_counts(df: DataFrame, by: Sequence[str], value: str = "value") -> DataFrame:
    """Return each group's distinct finite values as ``value``, with their row counts as ``n``."""
    finite_df = df.select(*by, finite(value).alias("value")).filter(
        col("value").isNotNull()
    )
    return finite_df.groupBy(*by, "value").agg(count("*").alias("n"))


def _interpolate_quantile(level: Fraction) -> Column:
    # Use integer arithmetic for positions so a quantile that falls on a data point equals it exactly.
    index = f"(n_total - 1) * {level.numerator} div {level.denominator}"
    fraction = f"double((max(n_total) - 1) * {level.numerator} % {level.denominator}) / {level.denominator}"
    lower = f"min(IF(n_through > {index}, value, NULL))"
    upper = f"min(IF(n_through > least({index} + 1, n_total - 1), value, NULL))"
    return expr(f"{lower} + ({upper} - {lower}) * ({fraction})")


def summarize_counts(
    counts: DataFrame, by: Sequence[str], levels: Mapping[str, Fraction]
) -> DataFrame:
    """Aggregate :func:`value_counts` per group into ``n``, ``mean_value``, ``max_value`` and one column per level.

    The quantile at level q is linearly interpolated at position (n - 1) * q of the sorted values.
    """
    return (
        running_totals(counts, by, "value", ["n"])
        .groupBy(*by)
        .agg(
            F.max("n_total").alias("n"),
            (F.sum(col("value") * col("n")) / F.max("n_total")).alias("mean_value"),
            *(
                _interpolate_quantile(level).alias(name)
                for name, level in levels.items()
            ),
            F.max("value").alias("max_value"),
        )
    )


def summarize_column(
    df: DataFrame, by: Sequence[str], value: str, levels: Mapping[str, Fraction]
) -> DataFrame:
    """Compute the :func:`summarize_counts` statistics for the finite values of one column."""
    return summarize_counts(value_counts(df, by, value), by, levels)


def _build_sorted_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a sorted run of finite values per chunk and column, with evenly spaced samples in ``marks``."""
    for chunk in iter_table_chunks(batches, _SORT_CHUNK_ROWS):
        for slot, values in enumerate(column.to_numpy() for column in chunk.columns):
            if len((run := SortedRun.of(values, np.isfinite(values))).values):
                metadata = {
                    "slot": slot,
                    "n": run.counts.sum(),
                    "n_values": len(run.values),
                }
                yield pa.RecordBatch.from_pylist(
                    [
                        {
                            **metadata,
                            "marks": run.values[::_QUANTILE_SAMPLE_INTERVAL],
                            **run.record(),
                        }
                    ]
                )


def _compute_range_bounds(runs: DataFrame, n_ranges: int) -> dict[int, list[float]]:
    if n_ranges <= 1:
        return {}
    bounds = percentile_approx(
        "mark", [step / n_ranges for step in range(1, n_ranges)], 10 * n_ranges
    )
    return dict(
        runs.select("slot", explode("marks").alias("mark"))
        .groupBy("slot")
        .agg(bounds)
        .collect()
    )


def _get_values_at_positions(
    runs: DataFrame,
    positions: Mapping[int, Sequence[int]],
    bounds: Mapping[int, Sequence[float]],
) -> dict[tuple[int, int], float]:
    """Return the values at ``positions`` in each slot's merged sorted runs, keyed by (slot, position)."""

    def split_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in (record for batch in batches for record in batch.to_pylist()):
            segments = enumerate(
                SortedRun.from_record(run).pieces(
                    sorted({*bounds.get(run["slot"], ())})
                )
            )
            records = [
                {"slot": run["slot"], "range": range_id, **segment.record()}
                for range_id, segment in segments
            ]
            yield pa.RecordBatch.from_pylist(records)

    def select_values(segments: pa.Table) -> pa.Table:
        slot = segments["slot"][0].as_py()
        run = SortedRun.merged(segments.to_pylist())
        ranks = run.ranks()
        positions_in_range = np.array(
            [
                position
                for position in positions[slot]
                if ranks[0] <= position < ranks[-1]
            ],
            np.int64,
        )
        values = run.values[np.searchsorted(ranks, positions_in_range, "right") - 1]
        return pa.table(
            {
                "slot": np.full(len(positions_in_range), slot),
                "position": positions_in_range,
                "value": values,
            }
        )

    segments_df = runs.drop("marks").mapInArrow(
        split_runs, f"slot bigint, range bigint, {RUN_SCHEMA}"
    )
    selected_df = segments_df.groupBy("slot", "range").applyInArrow(
        select_values, "slot bigint, position bigint, value double"
    )
    return {(slot, position): value for slot, position, value in selected_df.collect()}


def compute_column_quantiles(
    df: DataFrame, columns: Sequence[Column], levels: Sequence[Fraction]
) -> list[list[float]]:
    """Return each column's quantiles at ``levels``, or an empty list for a column with no finite values.

    The results match :func:`summarize_column`. ``df`` is read once, and its values are shuffled as sorted arrays.
    """
    numeric_df = df.select(
        *(
            column.cast("double").alias(f"slot{slot}")
            for slot, column in enumerate(columns)
        )
    )
    schema = (
        f"slot bigint, n bigint, n_values bigint, marks array<double>, {RUN_SCHEMA}"
    )
    runs = materialize(numeric_df.mapInArrow(_build_sorted_runs, schema))
    slot_sizes = runs.groupBy("slot").agg(F.sum("n"), F.sum("n_values")).collect()
    fractional_positions = {
        slot: [(n - 1) * level for level in levels] for slot, n, _ in slot_sizes
    }
    positions = {
        slot: sorted(
            {*map(math.floor, slot_positions), *map(math.ceil, slot_positions)}
        )
        for slot, slot_positions in fractional_positions.items()
    }
    n_ranges = math.ceil(
        max((n_values for *_, n_values in slot_sizes), default=0) / MAX_TASK_ROWS
    )
    values = _get_values_at_positions(
        runs, positions, _compute_range_bounds(runs, n_ranges)
    )

    def interpolate(slot: int, position: Fraction) -> float:
        lower = values[slot, math.floor(position)]
        upper = values[slot, math.ceil(position)]
        return lower + (upper - lower) * float(position % 1)

    return [
        [interpolate(slot, position) for position in fractional_positions.get(slot, ())]
        for slot in range(len(columns))
    ]


def compute_medians(df: DataFrame, names: Sequence[str]) -> dict[str, float]:
    """Return the exact median of each named column, or 0 if the column is missing or has no finite values."""
    existing_cols = [name for name in names if name in df.columns]
    column_quantiles = (
        compute_column_quantiles(
            df, [finite(name) for name in existing_cols], [Fraction(1, 2)]
        )
        if existing_cols
        else []
    )
    return dict.fromkeys(names, 0.0) | {
        name: quantiles[0]
        for name, quantiles in zip(existing_cols, column_quantiles)
        if quantiles
    }
