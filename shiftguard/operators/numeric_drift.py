"""Drift metrics for numeric features: population stability index (PSI), mean shift and missing rate.

These metrics need only a fixed number of sums per batch and feature, so the same aggregation
works for the reference data, any number of batches, and a stream.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    broadcast,
    col,
    expr,
    greatest,
    lit,
    log,
    sqrt,
    struct,
    try_divide,
    var_samp,
    when,
    zeroifnull,
    zip_with,
)

from shiftguard.functions.numeric import finite, nan_to_null, sum_if
from shiftguard.operators.quantiles import percentile_levels, summarize_counts

PROFILE_QUANTILES = percentile_levels("q{}", 10, 25, 50, 75, 90)
MIN_PROPORTION = 1e-12
_ZERO_SPREAD_TOLERANCE = 1e-12


def compute_reference_quantiles(reference_counts: DataFrame, n_bins: int) -> DataFrame:
    """Compute min, max, :data:`PROFILE_QUANTILES` and bin ``lower_edges`` per slot from reference value counts.

    Bin edges are the distinct quantiles at ``n_bins`` equal steps. The last bin includes ``max``.
    """
    edge_levels = {f"edge{step}": Fraction(step, n_bins) for step in range(n_bins)}
    lower_edges = F.filter(
        array_distinct(array(*edge_levels)), lambda edge: edge < col("max_value")
    )
    return summarize_counts(
        reference_counts, ["slot"], edge_levels | PROFILE_QUANTILES
    ).select(
        "slot",
        col("edge0").alias("min"),
        *PROFILE_QUANTILES,
        col("max_value").alias("max"),
        lower_edges.alias("lower_edges"),
    )


def _moment_aggregates(weight: Column, variance: Column) -> list[Column]:
    value = finite("value")
    is_constant = F.min(value) == F.max(value)
    n = sum_if(value.isNotNull(), weight)
    return [
        F.sum(weight).alias("n_rows"),
        n.alias("n"),
        (sum_if(nan_to_null(col("value")).isNull(), weight) / F.sum(weight)).alias(
            "missing_rate"
        ),
        # Special-case constant columns so rounding error cannot cause a mean shift or nonzero variance.
        when(is_constant, F.min(value))
        .otherwise(try_divide(F.sum(value * weight), n))
        .alias("mean"),
        when(is_constant, 0.0).otherwise(variance).alias("variance"),
    ]


def moments(unpivoted_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the missing rate and the count, mean and variance of finite values per group and slot."""
    return unpivoted_df.groupBy(*by, "slot").agg(
        *_moment_aggregates(lit(1), var_samp(finite("value")))
    )


def compute_binned_moments(
    unpivoted_df: DataFrame, by: Sequence[str], quantiles: DataFrame, n_bins: int
) -> DataFrame:
    """Compute :func:`moments` and zero-padded ``bin_counts`` using the :func:`compute_reference_quantiles` bins.

    Rows are weighted by the ``copies`` column if it is present.
    """
    weight = col("copies") if "copies" in unpivoted_df.columns else lit(1)
    edge_conditions = (
        expr(f"value >= get(lower_edges, {bin_index}) AND value <= `max`")
        for bin_index in range(n_bins)
    )
    tail_counts = [sum_if(condition, weight) for condition in edge_conditions]
    # Center on the reference median to keep the sum of squares numerically stable.
    offset = finite("value") - zeroifnull("q50")
    n = sum_if(finite("value").isNotNull(), weight)
    offset_sum = F.sum(offset * weight)
    sum_of_squares = greatest(
        F.sum(offset * offset * weight) - offset_sum * try_divide(offset_sum, n),
        lit(0.0),
    )
    return (
        unpivoted_df.join(broadcast(quantiles), "slot", "left")
        .groupBy(*by, "slot")
        .agg(
            *_moment_aggregates(weight, when(n > 1, sum_of_squares / (n - 1))),
            array(
                *(
                    count - next_count
                    for count, next_count in pairwise([*tail_counts, 0])
                )
            ).alias("bin_counts"),
            sum_if(expr("value >= `min` AND value <= `max`"), weight).alias(
                "n_in_range"
            ),
        )
    )


def _join_reference(current_df: DataFrame, reference_df: DataFrame) -> DataFrame:
    nested_df = reference_df.select(
        "slot", struct(*reference_df.columns).alias("reference")
    )
    return current_df.join(broadcast(nested_df), "slot", "left")


def _mean_and_missing_metrics() -> list[Column]:
    abs_mean_diff = F.abs(col("mean") - col("reference.mean"))
    pooled_std = sqrt((col("variance") + col("reference.variance")) / 2)
    standardized_diff = (
        when(pooled_std > _ZERO_SPREAD_TOLERANCE, abs_mean_diff / pooled_std)
        .when(abs_mean_diff == 0, 0.0)
        .otherwise(math.inf)
    )
    has_variances = (col("n") >= 2) & (col("reference.n") >= 2)
    return [
        when(has_variances, nan_to_null(standardized_diff)).alias(
            "standardized_mean_difference"
        ),
        col("reference.missing_rate").alias("reference_missing_rate"),
        col("missing_rate").alias("current_missing_rate"),
        (col("missing_rate") - col("reference.missing_rate")).alias(
            "missing_rate_change"
        ),
    ]


def _population_stability_index() -> Column:
    def compute_bin_psi(current_count: Column, reference_count: Column) -> Column:
        current_proportion = greatest(
            current_count / col("n_in_range"), lit(MIN_PROPORTION)
        )
        reference_proportion = greatest(
            reference_count / col("reference.n"), lit(MIN_PROPORTION)
        )
        return (current_proportion - reference_proportion) * log(
            current_proportion / reference_proportion
        )

    psi = aggregate(
        zip_with("bin_counts", "reference.bin_counts", compute_bin_psi),
        lit(0.0),
        lambda acc, x: acc + x,
    )
    is_constant_reference = array_max("reference.bin_counts") == 0
    psi_or_null = when(is_constant_reference, 0.0).when(col("n_in_range") > 0, psi)
    return when((col("n") > 0) & (col("reference.n") > 0), psi_or_null)


def compute_mean_and_missing_drift(
    current_df: DataFrame, reference_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compute the standardized mean difference and missing rates from current and reference :func:`moments`."""
    return _join_reference(current_df, reference_df).select(
        *by, "slot", *_mean_and_missing_metrics()
    )


def compute_binned_drift(
    current_df: DataFrame, reference_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compute ``psi`` and the :func:`compute_mean_and_missing_drift` metrics.

    Both inputs come from :func:`compute_binned_moments`.
    PSI ignores values outside the reference range, so ``n_out_of_range`` is also reported.
    """
    return _join_reference(current_df, reference_df).select(
        *by,
        "slot",
        "n_rows",
        col("n").alias("n_current"),
        (col("n") - col("n_in_range")).alias("n_out_of_range"),
        _population_stability_index().alias("psi"),
        "mean",
        col("reference.mean").alias("reference_mean"),
        (col("mean") - col("reference.mean")).alias("mean_shift"),
        *_mean_and_missing_metrics(),
    )
