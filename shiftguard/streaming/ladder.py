"""A mergeable empirical CDF that gives the exact Kolmogorov-Smirnov (KS) distance from a fixed reference.

The KS distance depends only on how values rank relative to the reference values. All values between two adjacent
reference values can therefore share one count, and these counts are additive across micro-batches.

Tasks receive the reference as a bounded-size *quantile summary*, which omits values if the reference is large. Where
it does, streamed values are counted per distinct value. The few that could have the largest CDF gap are returned as
``undecided`` candidates, to be resolved against the full reference.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import Any, NamedTuple

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from shiftguard.operators.drift import DriftReference
from shiftguard.operators.ordering import running_totals

MAX_QUANTILES = 100_000

DISTANCE_SCHEMA = (
    "gap double, undecided array<struct<value double, before double, through double>>"
)
MOMENTS_SCHEMA = "n long, missing_rate double, mean double, variance double, bin_counts array<long>, n_in_range long"


class QuantileSummary(NamedTuple):
    """Quantile summary of one numeric reference column.

    ``rungs`` holds the quantile values, with an infinite sentinel at each end. ``before`` and ``through`` hold the
    exclusive (<) and inclusive (<=) CDF at each. The bin ``edges`` are padded with infinity, and sums of squares are
    computed around ``center``.
    """

    rungs: np.ndarray
    before: np.ndarray
    through: np.ndarray
    edges: np.ndarray
    center: float

    def _shares(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return lower bounds on the exclusive and inclusive reference CDF at each value, and their maximum error."""
        indices = np.searchsorted(self.rungs, values, "right") - 1
        is_between = self.rungs[indices] != values
        cdf = self.through[indices]
        return (
            np.where(is_between, cdf, self.before[indices]),
            cdf,
            is_between * (self.before[indices + 1] - cdf),
        )

    def snap(self, values: np.ndarray) -> np.ndarray:
        """Round each of the finite ``values`` down to the smallest number known to have the same reference rank."""
        quantiles = self.rungs[np.searchsorted(self.rungs, values, "right") - 1]
        return np.where(
            (quantiles == values) | (self._shares(values)[2] > 0),
            values,
            np.nextafter(quantiles, math.inf),
        )

    def shard_of(self, values: np.ndarray, n_shards: int) -> np.ndarray:
        """Range-partition ``values`` into ascending shards that cover equal numbers of quantiles."""
        return (
            (np.searchsorted(self.rungs, values, "right") - 1)
            * n_shards
            // len(self.rungs)
        )

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Compute the additive partial aggregates of ``values`` that :meth:`moments` needs."""
        finite = np.sort(values[np.isfinite(values)])
        edge_indices = np.searchsorted(finite, [self.rungs[1], *self.edges])
        tail_counts = np.maximum(
            np.searchsorted(finite, self.rungs[-2], "right") - edge_indices, 0
        )
        with np.errstate(over="ignore", invalid="ignore"):
            power_sums = (
                finite.sum(),
                (finite - self.center).sum(),
                ((finite - self.center) ** 2).sum(),
            )
        return np.array(
            [np.isnan(values).sum(), len(finite), *power_sums, *tail_counts]
        )

    @staticmethod
    def moments(
        sums: np.ndarray, n_rows: int, constant_value: float | None
    ) -> dict[str, Any]:
        """Compute the :data:`MOMENTS_SCHEMA` fields. ``constant_value`` is None unless the column is constant."""
        n_missing, n, total, centered_sum, sum_squares, n_in_range, *tail_counts = (
            sums.tolist()
        )
        mean, variance = constant_value, 0.0
        if constant_value is None:
            mean, variance = (
                (
                    total / n,
                    max(sum_squares - centered_sum * (centered_sum / n), 0.0) / (n - 1),
                )
                if n
                else (None, None)
            )
        return {
            "n": int(n),
            "missing_rate": n_missing / n_rows if n_rows else None,
            "mean": mean,
            "variance": variance,
            "bin_counts": [
                int(count - next_count)
                for count, next_count in zip(tail_counts, [*tail_counts[1:], 0])
            ],
            "n_in_range": int(n_in_range),
        }

    def distance(
        self,
        values: np.ndarray,
        counts: np.ndarray,
        n_below: int,
        n: int,
        is_constant: bool,
    ) -> dict[str, Any]:
        """Compute the :data:`DISTANCE_SCHEMA` fields for sorted ``values``, preceded by ``n_below`` of ``n`` values.

        ``gap`` is the largest exactly known CDF gap. As in batch, it is zero if both distributions are constant.
        """
        if not len(values) or len(self.rungs) == 2:
            return {}
        if is_constant and len(self.rungs) == 3:
            return {"gap": 0.0}
        cumulative_counts = n_below + np.cumsum(counts)
        exclusive_cdf = (cumulative_counts - counts) / n
        inclusive_cdf = cumulative_counts / n
        ref_exclusive_cdf, ref_inclusive_cdf, max_error = self._shares(values)
        d_plus = inclusive_cdf - ref_inclusive_cdf
        d_minus = ref_exclusive_cdf - exclusive_cdf
        gap = np.maximum(d_plus, d_minus).max(where=max_error == 0, initial=0.0)
        lower_bound = max(gap, np.maximum(d_plus - max_error, d_minus).max())
        candidate_indices = np.flatnonzero(
            (max_error > 0) & (np.maximum(d_plus, d_minus + max_error) >= lower_bound)
        )
        candidates = zip(
            values[candidate_indices],
            exclusive_cdf[candidate_indices],
            inclusive_cdf[candidate_indices],
        )
        return {
            "gap": gap,
            "undecided": [
                dict(zip(("value", "before", "through"), candidate))
                for candidate in candidates
            ],
        }


def _add_cumulative_shares(counts_df: DataFrame) -> DataFrame:
    cumulative_counts = {
        "reference_before": expr("n_through - n"),
        "reference_through": col("n_through"),
    }
    totals_df = running_totals(counts_df, ["slot"], "value", ["n"])
    return totals_df.withColumns(
        {name: count / col("n_total") for name, count in cumulative_counts.items()}
    )


def build_quantile_summaries(
    reference: DriftReference, max_quantiles: int = MAX_QUANTILES
) -> list[QuantileSummary]:
    """Summarize each reference slot by its minimum, maximum and up to ``max_quantiles`` evenly spaced quantiles."""
    if not reference.numeric:
        return []
    quantile_indices = (
        expr(f"{count_expr} * {max_quantiles} div n_total")
        for count_expr in ("(n_through - n)", "n_through")
    )
    is_quantile = (next(quantile_indices) < next(quantile_indices)) | (
        col("n_through") == col("n")
    )
    columns = ["value", "reference_before", "reference_through"]
    quantiles = (
        _add_cumulative_shares(reference.value_counts)
        .filter(is_quantile)
        .select("slot", *columns)
        .toArrow()
        .sort_by("value")
    )
    bins = {
        row.slot: (row.lower_edges, row.q50) for row in reference.quantiles.collect()
    }

    def build_summary(slot: int) -> QuantileSummary:
        slot_quantiles, (edges, center) = quantiles.filter(
            pc.field("slot") == slot
        ), bins.get(slot, ([], 0.0))
        paddings = ((-math.inf, math.inf), *[(0.0, float(len(slot_quantiles) > 0))] * 2)
        arrays = (
            np.pad(slot_quantiles[name].to_numpy(), 1, constant_values=padding)
            for name, padding in zip(columns, paddings)
        )
        return QuantileSummary(
            *arrays,
            np.array(edges + [math.inf] * (reference.bins - len(edges))),
            center,
        )

    return list(map(build_summary, range(len(reference.numeric))))


def compute_exact_cdf_gaps(
    candidates_df: DataFrame, group_cols: Sequence[str], reference: DriftReference
) -> DataFrame:
    """Compute the exact CDF ``gap`` at each candidate value per group and slot, using the full reference."""
    counts_df = (
        candidates_df.select("slot", "value", lit(0))
        .union(reference.value_counts)
        .toDF("slot", "value", "n")
    )
    cdf_df = _add_cumulative_shares(
        counts_df.groupBy("slot", "value").agg(F.sum("n").alias("n"))
    )
    gap = expr(
        "greatest(through - reference_through, reference_before - before) AS gap"
    )
    return candidates_df.join(cdf_df.hint("merge"), ["slot", "value"]).select(
        *group_cols, "slot", gap
    )
