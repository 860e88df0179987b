"""Skew-resistant running totals, row positions and lagged values within groups of any size.

A window partitioned by group sends the whole group to one task. This module first splits rows into
ordered *slices* of roughly equal size and partitions windows by group and slice. Each window partition
starts with an extra *carry* row that aggregates the group's preceding slices. The results match a
plain window, but no task processes more than a few slices, even if one group contains all the rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from operator import add

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    desc,
    lag,
    lit,
    max_by,
    shiftright,
    spark_partition_id,
    struct,
    xxhash64,
)

from shiftguard.runtime import create_local_df, materialize, get_shuffle_partitions

Order = Sequence[Column | str]

# A group known to have at most this many rows may be handled by a single task.
MAX_TASK_ROWS = 1_000_000

SLICE = "_slice"
_CARRY_MARKER = "_carry"
_SLICES_PER_TASK = 4
_MAX_VALUE_SLICES = 50_000
_SAMPLES_PER_RANGE = 1000


def slice_by_range(df: DataFrame, order: Order) -> DataFrame:
    """Assign slice IDs by range partitioning on ``order``.

    Spark resamples the range bounds on each evaluation, so the result is checkpointed.
    """
    return materialize(
        df.repartitionByRange(*order).withColumn(SLICE, spark_partition_id())
    )


def slice_by_hash(df: DataFrame, hash_col: Column) -> DataFrame:
    """Assign slice IDs from the leading bits of a uniform 64-bit hash, which balances slices without sampling."""
    leading_bits = get_shuffle_partitions(df.sparkSession).bit_length() + 1
    return df.withColumn(SLICE, shiftright(hash_col, 64 - leading_bits))


def sample_range_bounds(
    df: DataFrame, value_col: str, n_rows: int, n_ranges: int
) -> list[float]:
    """Return ascending bounds that split ``n_rows`` numeric values into about ``n_ranges`` equal-sized ranges.

    As in Spark's own sort, the bounds are sampled and only affect which task processes a row.
    """
    if n_ranges <= 1 or not n_rows:
        return []
    sample_df = df.select(value_col).sample(
        min(_SAMPLES_PER_RANGE * n_ranges / n_rows, 1.0), seed=0
    )
    return sorted(
        {
            *sample_df.approxQuantile(
                value_col,
                [step / n_ranges for step in range(1, n_ranges)],
                0.1 / n_ranges,
            )
        }
    )


def slice_by_bounds(
    df: DataFrame, value_col: str, bounds: Sequence[float]
) -> DataFrame:
    """Assign slice IDs by bucketizing the numeric ``value_col`` at ``bounds``."""
    splits = sorted({-math.inf, 0.0, math.inf, *bounds})
    sliced_df = Bucketizer(
        splits=splits, inputCol=value_col, outputCol=SLICE, handleInvalid="keep"
    ).transform(df)
    return sliced_df.withColumn(SLICE, col(SLICE).cast("int"))


def slice_by_value(df: DataFrame, value_col: str) -> DataFrame:
    """Assign roughly equal-sized slices from approximate quantiles of ``value_col``, without a shuffle."""
    n_slices = min(
        _SLICES_PER_TASK * get_shuffle_partitions(df.sparkSession), _MAX_VALUE_SLICES
    )
    bounds = df.approxQuantile(
        value_col, [step / n_slices for step in range(1, n_slices)], 0.5 / n_slices
    )
    return slice_by_bounds(df, value_col, bounds)


def add_carry_rows(sliced_df: DataFrame, carry_df: DataFrame) -> DataFrame:
    """Union ``sliced_df`` with the carry rows, flagged so that they sort first."""
    return sliced_df.unionByName(
        carry_df.withColumn(_CARRY_MARKER, lit(True)), allowMissingColumns=True
    )


def drop_carry_rows(df: DataFrame) -> DataFrame:
    """Remove the carry rows and their marker column."""
    return df.filter(col(_CARRY_MARKER).isNull()).drop(_CARRY_MARKER)


def _slice_window(by: Sequence[str], order: Order) -> WindowSpec:
    return Window.partitionBy(*by, SLICE).orderBy(asc_nulls_last(_CARRY_MARKER), *order)


def _compute_group_carry(
    slice_sums: DataFrame, by: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    """Compute the sum over preceding slices and the group total for each group and slice."""
    group_window = Window.partitionBy(*by).orderBy(SLICE)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return slice_sums.select(
        *by,
        SLICE,
        *(F.sum(name).over(preceding_window).alias(name) for name in count_cols),
        *(F.sum(name).over(full_window).alias(f"{name}_total") for name in count_cols),
    )


def _compute_global_carry(
    slice_sums: DataFrame, count_cols: Sequence[str]
) -> DataFrame:
    """Compute an ungrouped :func:`_compute_group_carry` on the driver, collecting only one row per slice."""
    running_sums, carry_rows = [0] * len(count_cols), []
    for slice_id, *slice_counts in sorted(slice_sums.fillna(0).collect()):
        carry_rows.append((slice_id, *running_sums))
        running_sums = list(map(add, running_sums, slice_counts))
    schema = ", ".join(
        f"{name} bigint"
        for name in (SLICE, *count_cols, *(f"{name}_total" for name in count_cols))
    )
    return create_local_df(
        slice_sums.sparkSession, [(*row, *running_sums) for row in carry_rows], schema
    )


def compute_carry_rows(
    sliced_df: DataFrame, by: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    """Compute one carry row per group and slice."""
    slice_sums = sliced_df.groupBy(*by, SLICE).agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    return (
        _compute_group_carry(slice_sums, by, count_cols)
        if by
        else _compute_global_carry(slice_sums, count_cols)
    )


def apply_running_total_windows(
    df_with_carry: DataFrame, by: Sequence[str], order: Order, count_cols: Sequence[str]
) -> DataFrame:
    """Apply the :func:`running_totals` windows. A coarser grouping followed by a finer one needs only one shuffle."""
    running_window = _slice_window(by, order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_sums = {
        f"{name}_through": F.sum(name).over(running_window) for name in count_cols
    }
    totals = {
        f"{name}_total": F.max(f"{name}_total").over(running_window)
        for name in count_cols
    }
    return df_with_carry.withColumns(running_sums | totals)


def sliced_running_totals(
    sliced_df: DataFrame, by: Sequence[str], order: Order, count_cols: Sequence[str]
) -> DataFrame:
    """Compute :func:`running_totals` for rows that already have slice IDs increasing with ``order``."""
    return drop_carry_rows(
        apply_running_total_windows(
            add_carry_rows(sliced_df, compute_carry_rows(sliced_df, by, count_cols)),
            by,
            order,
            count_cols,
        )
    )


def running_totals(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    count_cols: Sequence[str],
    descending: bool = False,
) -> DataFrame:
    """Add ``<count>_through``, the group's running sum including the current row, and ``<count>_total``.

    The numeric ``value_col`` is the sort key and must be unique within a group. Aggregate ties first, which also
    reduces skew from hot keys. Slice bounds are precomputed, so the rows are shuffled once.
    """
    sliced_df = slice_by_value(materialize(df), value_col)
    order = desc(value_col) if descending else asc(value_col)
    sliced_df = sliced_df.withColumn(SLICE, -col(SLICE)) if descending else sliced_df
    return sliced_running_totals(sliced_df, by, [order], count_cols).drop(SLICE)


def small_group_running_totals(
    df: DataFrame, by: Sequence[str], order: Order, count_cols: Sequence[str]
) -> DataFrame:
    """Compute :func:`running_totals` with a plain window, for groups of at most :data:`MAX_TASK_ROWS` rows."""
    group_window = Window.partitionBy(*by).orderBy(*order)
    frame_ends = {"through": Window.currentRow, "total": Window.unboundedFollowing}
    return df.withColumns(
        {
            f"{name}_{suffix}": F.sum(name).over(
                group_window.rowsBetween(Window.unboundedPreceding, end)
            )
            for name in count_cols
            for suffix, end in frame_ends.items()
        }
    )


def with_group_totals(
    df: DataFrame, by: Sequence[str], salt_col: str, count_cols: Sequence[str]
) -> DataFrame:
    """Add the group sum as ``<count>_total``, distributing each group across tasks by a hash of ``salt_col``."""
    sliced_df = materialize(slice_by_hash(df, xxhash64(salt_col)))
    return sliced_running_totals(sliced_df, by, [], count_cols).drop(
        SLICE, *(f"{name}_through" for name in count_cols)
    )


def _assign_positions(
    sliced_df: DataFrame, by: Sequence[str], order: Order
) -> DataFrame:
    running_counts = sliced_running_totals(
        sliced_df.withColumn("_row", lit(1)), by, order, ["_row"]
    )
    indexed_df = running_counts.withColumns(
        {"position": col("_row_through") - 1, "group_size": col("_row_total")}
    )
    return indexed_df.drop(SLICE, "_row", "_row_through", "_row_total")


def with_positions(df: DataFrame, by: Sequence[str], order: Order) -> DataFrame:
    """Add each row's zero-based ``position`` in its group and the ``group_size``. ``order`` must have no ties."""
    return _assign_positions(slice_by_range(df, [*by, *order]), by, order)


def with_shuffled_positions(
    df: DataFrame, by: Sequence[str], hash_col: Column, key_col: str
) -> DataFrame:
    """Compute :func:`with_positions` in pseudorandom hash order, breaking ties with the unique ``key_col``."""
    return _assign_positions(slice_by_hash(df, hash_col), by, [hash_col, key_col])


def with_previous_value(
    df: DataFrame, by: Sequence[str], order: Sequence[str], value_col: Column
) -> DataFrame:
    """Add ``previous``, the lag of ``value_col`` within each group. ``order`` is ascending and must have no ties."""
    sliced_df = slice_by_range(df.withColumn("previous", value_col), [*by, *order])
    carry_df = (
        sliced_df.groupBy(*by, SLICE)
        .agg(max_by("previous", struct(*order)).alias("previous"))
        .withColumn(
            "previous", lag("previous").over(Window.partitionBy(*by).orderBy(SLICE))
        )
    )
    lagged_value = lag("previous").over(_slice_window(by, order))
    return drop_carry_rows(
        add_carry_rows(sliced_df, carry_df).withColumn("previous", lagged_value)
    ).drop(SLICE)


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order: Order, n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a one-based row number in ``place``.

    Spark also applies the limit before the shuffle, so each task emits at most ``n`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("place", row_number).filter(col("place") <= n)
