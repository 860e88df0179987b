"""Distribution drift and unseen values for categorical features. Null is treated as its own category.

The reference has low cardinality because valid rows are restricted to a vocabulary. Live data can contain
any number of other categories, so those are only counted and summed, never collected.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    greatest,
    lit,
    log,
    map_from_entries,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from shiftguard.functions.numeric import clip, safe_divide, sum_if
from shiftguard.operators.numeric_drift import MIN_PROPORTION
from shiftguard.operators.ordering import top_n_per_group
from shiftguard.operators.reshape import unpivot_categorical
from shiftguard.runtime import collect_bounded, create_local_df

# Feature name -> category -> row count.
Frequencies = Mapping[str, Mapping[str | None, int]]

MAX_KNOWN_CATEGORIES = 10_000


def count_categories(
    df: DataFrame, by: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Return the row count ``n`` per group, ``feature`` and ``category``."""
    return (
        unpivot_categorical(df, by, features)
        .groupBy(*by, "feature", "category")
        .agg(count("*").alias("n"))
    )


def collect_category_frequencies(
    valid_df: DataFrame, features: Sequence[str]
) -> Frequencies:
    """Collect category counts to the driver. Values in ``valid_df`` must be restricted to a vocabulary."""
    frequencies: dict[str, dict[str | None, int]] = {name: {} for name in features}
    if features:
        for row in collect_bounded(
            count_categories(valid_df, [], features), MAX_KNOWN_CATEGORIES, "categories"
        ):
            frequencies[row.feature][row.category] = row.n
    return frequencies


def _with_reference_index(counts_df: DataFrame, reference: Frequencies) -> DataFrame:
    """Add ``index``, the category's position in the reference, or null if it isn't in the reference."""
    entries = [
        ([feature, category], index)
        for feature, counts in reference.items()
        for index, category in enumerate(counts)
    ]
    lookup_df = create_local_df(
        counts_df.sparkSession, entries, "key array<string>, index int"
    )
    # Nulls inside arrays compare as equal, so an array join key makes the join null-safe.
    return counts_df.withColumn("key", array("feature", "category")).join(
        broadcast(lookup_df), "key", "left"
    )


def _is_unseen() -> Column:
    return col("index").isNull() & col("category").isNotNull()


def _sum_over_reference_categories(
    term_fn: Callable[[Column, Column], Column],
) -> Column:
    """Sum ``term_fn(current_share, reference_share)`` over the reference categories."""
    terms = transform(
        "reference_shares",
        lambda share, index: term_fn(
            zeroifnull(col("known")[index]) / col("n_rows"), share
        ),
    )
    return aggregate(terms, lit(0.0), lambda acc, x: acc + x)


def _jensen_shannon_divergence() -> Column:
    """Compute the divergence after flooring shares at ``MIN_PROPORTION`` and renormalizing both distributions."""
    n_other = col("other_categories")
    current_scale = 1 + MIN_PROPORTION * (size("reference_shares") - size("known"))
    reference_scale = 1 + MIN_PROPORTION * n_other

    def compute_known_term(current_share: Column, reference_share: Column) -> Column:
        p = greatest(current_share, lit(MIN_PROPORTION)) / current_scale
        q = reference_share / reference_scale
        return p * log(2 * p / (p + q)) + q * log(2 * q / (p + q))

    # Outside the reference q is the floor f, so the term becomes p ln 2 + f (ln 2f - 1 - ln p) and needs only two sums.
    sum_log_shares = col("other_log_counts") - n_other * log("n_rows")
    other_terms = math.log(2) * col("other_rows") / col(
        "n_rows"
    ) / current_scale + MIN_PROPORTION * (
        n_other * (math.log(2 * MIN_PROPORTION) - 1) - sum_log_shares
    )
    return clip(
        (_sum_over_reference_categories(compute_known_term) + other_terms) / 2,
        0.0,
        math.log(2),
    )


def compute_category_drift(
    counts_df: DataFrame, by: Sequence[str], reference: Frequencies
) -> DataFrame:
    """Compute drift metrics per group and feature from the output of :func:`count_categories`."""
    reference_rows = [
        (feature, [n / total for n in counts.values()], counts.get(None, 0) / total)
        for feature, counts in reference.items()
        if (total := sum(counts.values()))
    ]
    reference_df = create_local_df(
        counts_df.sparkSession,
        reference_rows,
        "feature string, reference_shares array<double>, reference_missing_rate double",
    )
    n = col("n")
    n_rows = col("n_rows")
    is_other = col("index").isNull()
    totals_df = (
        _with_reference_index(counts_df, reference)
        .groupBy(*by, "feature")
        .agg(
            F.sum(n).alias("n_rows"),
            sum_if(col("category").isNull(), n).alias("n_missing"),
            sum_if(_is_unseen(), n).alias("n_unseen"),
            map_from_entries(collect_list(when(~is_other, struct("index", n)))).alias(
                "known"
            ),
            count_if(is_other).alias("other_categories"),
            sum_if(is_other, n).alias("other_rows"),
            sum_if(is_other, log(n)).alias("other_log_counts"),
        )
    )
    l1_distance = (
        _sum_over_reference_categories(lambda p, q: F.abs(p - q))
        + col("other_rows") / n_rows
    )
    return totals_df.join(broadcast(reference_df), "feature", "left").select(
        *by,
        "feature",
        "n_rows",
        _jensen_shannon_divergence().alias("jensen_shannon_divergence"),
        (l1_distance / 2).alias("total_variation_distance"),
        safe_divide(col("n_unseen"), n_rows - col("n_missing")).alias(
            "unseen_category_rate"
        ),
        (col("n_missing") / n_rows - col("reference_missing_rate")).alias(
            "missing_rate_change"
        ),
    )


def unseen_categories(
    counts_df: DataFrame, by: Sequence[str], reference: Frequencies, limit: int = 20
) -> DataFrame:
    """Return the first ``limit`` categories missing from the reference, for each group and feature that has any."""
    unseen_df = _with_reference_index(counts_df, reference).filter(_is_unseen())
    return (
        top_n_per_group(unseen_df, [*by, "feature"], ["category"], limit)
        .groupBy(*by, "feature")
        .agg(sort_array(collect_list("category")).alias("unseen_categories"))
    )
