"""Exact two-sided p-values for the two-sample Kolmogorov-Smirnov test (Hodges, 1958).

Under the null hypothesis of no drift, all interleavings of the two samples are equally likely. Each is a lattice path,
which reaches a given KS statistic if and only if it exits a band around the diagonal. Paths are counted at their first
exit, rather than by subtracting from 1, so tiny p-values keep their precision. When one sample is much smaller than the
other, paths are counted in integer arithmetic from the band's corners alone, at a cost nearly independent of the larger
sample's size.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf


def _count_bounded_paths(starts: list[int], ends: list[int]) -> int:
    """Count the lattice paths that stay within each row's ``[start, end)`` columns, using Steck's determinant (1969).

    A path is represented by the non-decreasing sequence of columns at which it steps to the next row.
    """
    counts = [1]
    for row in range(1, len(starts)):
        count = 0
        for length in range(1, row + 1):
            if (n_cols := ends[row - length] - starts[row]) < length:
                break
            count -= (-1) ** length * math.comb(n_cols, length) * counts[row - length]
        counts.append(count)
    return counts[-1]


def ks_exact_tail_probability(n1: int, n2: int, statistic: float) -> float:
    """Return P(D >= ``statistic``) for samples of sizes ``n1`` and ``n2`` from the same continuous distribution."""
    height, width = sorted((n1, n2))
    threshold = round(statistic * height * width)
    if not threshold:
        return 1.0
    rows = np.arange(height + 1)
    starts = np.maximum((rows * width - threshold) // height + 1, 0).tolist()
    ends = np.minimum((rows * width + threshold - 1) // height + 1, width + 1).tolist()
    if height**2 <= width:
        n_paths = math.comb(height + width, height)
        return (n_paths - _count_bounded_paths(starts, ends)) / n_paths

    # Counts within a row span more than a double's range. Rescale them whenever they grow large to avoid overflow.
    path_counts = np.zeros(width + 1, np.longdouble)
    log_scale = 0.0
    exits = []
    path_counts[0] = 1
    for row, start, end, next_start in zip(rows, starts, ends, [*starts[1:], 0]):
        if start >= end or not path_counts[start]:
            break
        band_counts = np.cumsum(path_counts[start:end], out=path_counts[start:end])
        if band_counts[-1] > 1e200:
            log_scale += float(np.log(band_counts[-1]))
            band_counts /= band_counts[-1]
        if end <= width:
            exits.append((row, np.array([end]), band_counts[-1:].copy(), log_scale))
        row_exit_cols = np.arange(start, min(next_start, end))
        exits.append((row + 1, row_exit_cols, path_counts[row_exit_cols], log_scale))

    exit_rows, exit_cols, exit_counts, log_scales = zip(*exits)
    exit_rows, log_scales = (
        np.repeat(values, list(map(len, exit_cols)))
        for values in (exit_rows, log_scales)
    )
    log_factorials = np.cumsum(
        np.log(np.arange(height + width + 1).clip(1)), dtype=path_counts.dtype
    )

    def log_path_count(
        n_rows: np.ndarray | int, n_cols: np.ndarray | int
    ) -> np.ndarray:
        return (
            log_factorials[n_rows + n_cols]
            - log_factorials[n_rows]
            - log_factorials[n_cols]
        )

    log_weights = log_path_count(
        height - exit_rows, width - np.concatenate(exit_cols)
    ) - log_path_count(height, width)
    return min(
        math.fsum(
            np.exp(np.log(np.concatenate(exit_counts)) + log_scales + log_weights)
        ),
        1.0,
    )


def ks_exact_pvalue(
    n1: Column | str, n2: Column | str, statistic: Column | str
) -> Column:
    """Apply :func:`ks_exact_tail_probability` to each row; return null where ``statistic`` is null."""

    @arrow_udf("double")
    def pvalue_udf(
        sizes1: pa.Array, sizes2: pa.Array, statistics: pa.Array
    ) -> pa.Array:
        rows = zip(sizes1.to_pylist(), sizes2.to_pylist(), statistics.to_pylist())
        return pa.array(
            [
                None if row[2] is None else ks_exact_tail_probability(*row)
                for row in rows
            ],
            pa.float64(),
        )

    return pvalue_udf(n1, n2, statistic)
