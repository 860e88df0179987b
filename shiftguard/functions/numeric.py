"""Numeric expressions with explicit handling of null, NaN, infinity and division by zero."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    covar_pop,
    exp,
    expr,
    lit,
    nanvl,
    sqrt,
    stddev_pop,
    try_divide,
    when,
)

WILSON_Z = 1.96


def total(terms: Iterable[Column]) -> Column:
    """Sum several columns from left to right."""
    return reduce(operator.add, terms)


def finite(column: str) -> Column:
    """Cast the named column to double, replacing NaN and infinity with null."""
    return expr(
        f"IF(abs(double(`{column}`)) < double('inf'), double(`{column}`), NULL)"
    )


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null. Use before comparisons, since Spark orders NaN above every number."""
    return nanvl(value, lit(None))


def clip(value: Column, low: float, high: float) -> Column:
    """Clip ``value`` to ``[low, high]``. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 when the denominator is 0."""
    return when(denominator == 0, 0.0).otherwise(try_divide(numerator, denominator))


def sigmoid(logit: Column) -> Column:
    """Apply the logistic function."""
    return 1.0 / (1.0 + exp(-logit))


def sum_if(condition: Column, value: Column) -> Column:
    """Aggregate function: sum ``value`` over the rows matching ``condition``, or return 0 if none match."""
    return coalesce(F.sum(when(condition, value)), lit(0))


def bucket_index(column: str, edges: Sequence[float]) -> Column:
    """Return the bucket index: the number of ``edges`` less than or equal to the value of ``column``."""
    return expr(
        " + ".join(f"int(`{column}` >= {float(edge)!r}D)" for edge in edges) or "0"
    )


def pearson(x: Column, y: Column) -> Column:
    """Aggregate function: Pearson correlation over rows where both values are non-null; null if either is constant."""
    x, y = when(y.isNotNull(), x), when(x.isNotNull(), y)
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return when(
        has_variance, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    )


def wilson_interval(
    successes: Column, trials: Column, z: float = WILSON_Z
) -> tuple[Column, Column]:
    """Return the lower and upper Wilson score bounds of a proportion; both are null when there are no trials."""
    center = successes + z * z / 2
    margin = z * sqrt(try_divide(successes, trials) * (trials - successes) + z * z / 4)
    low = when(successes == 0, 0.0).otherwise((center - margin) / (trials + z * z))
    high = when(successes == trials, 1.0).otherwise(
        (center + margin) / (trials + z * z)
    )
    return when(trials > 0, low), when(trials > 0, high)


def kolmogorov_tail(column: str) -> Column:
    """Evaluate the survival function of the limiting Kolmogorov distribution at the named column.

    Switches between the two standard series at 1.18; each reaches double precision in four terms over its range.
    """
    x = f"`{column}`"
    small_x_series = " + ".join(
        f"exp(-pow({k} * pi() / {x}, 2) / 8)" for k in (1, 3, 5, 7)
    )
    large_x_series = " + ".join(
        f"{(-1) ** (k - 1)} * exp(-2 * pow({k} * {x}, 2))" for k in (1, 2, 3, 4)
    )
    return expr(
        f"IF({x} < 0.1, 1, IF({x} < 1.18, 1 - sqrt(2 * pi()) / {x} * ({small_x_series}), 2 * ({large_x_series})))"
    )
