"""Reproducible dataset splits and samples. All of them expect one row per shipment id."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    lit,
    sequence,
    sign,
    when,
)

from shiftguard.errors import InvalidDataError
from shiftguard.functions.draws import KeyedRandom
from shiftguard.functions.numeric import total
from shiftguard.operators.ordering import with_positions, with_shuffled_positions
from shiftguard.operators.reshape import record, stack_records
from shiftguard.operators.validation import get_valid_shipments
from shiftguard.runtime import materialize
from shiftguard.schema import DATE, ID, LABEL, PERIOD, SHIPMENT_COLUMNS
from shiftguard.settings import DEFAULTS, SplitSettings

STRATEGIES = ("stratified", "time")


def select_period_fold(
    shipments: DataFrame,
    fold: str,
    columns: Sequence[str] = SHIPMENT_COLUMNS,
    settings: SplitSettings = DEFAULTS.split,
) -> DataFrame:
    """Return the valid rows of a raw shipment table that belong to one fold of the time split."""
    return get_valid_shipments(
        shipments.filter(col(PERIOD).isin(*settings.fold_periods[fold])), columns
    )


def time_split(
    shipments: DataFrame, settings: SplitSettings = DEFAULTS.split
) -> DataFrame:
    """Assign ``fold`` by period so that models are evaluated on later data. Unassigned periods are dropped."""
    fold_exprs = [
        when(col(PERIOD).isin(*periods), fold)
        for fold, periods in settings.fold_periods.items()
    ]
    return shipments.withColumn("fold", coalesce(*fold_exprs)).filter(
        col("fold").isNotNull()
    )


def _with_random_positions(
    shipments: DataFrame, group_cols: Sequence[str], seed: int, salt: str
) -> DataFrame:
    return with_shuffled_positions(
        shipments, group_cols, KeyedRandom(col(ID), seed).bits(salt), ID
    )


def stratified_holdout(
    shipments: DataFrame,
    fractions: Mapping[str, Fraction],
    remainder_fold: str,
    seed: int,
) -> DataFrame:
    """Assign ``fold`` at random, preserving the class balance in every fold.

    Each fold in ``fractions``, in order, takes its fraction of the unassigned rows, rounded up.
    The remaining rows go to ``remainder_fold``.
    """
    n_rows, n_positive = shipments.agg(count("*"), count_if(col(LABEL) == 1)).first()
    fold_exprs, n_assigned = [], lit(0)
    for fold, fraction in fractions.items():
        fold_size = math.ceil(fraction * n_rows)
        fold_positives = round(Fraction(fold_size * n_positive, max(n_rows, 1)))
        n_assigned += (
            when(col(LABEL) == 1, fold_positives)
            .otherwise(fold_size - fold_positives)
            .cast("bigint")
        )
        fold_exprs.append(when(col("position") < n_assigned, fold))
        n_rows = n_rows - fold_size
        n_positive = n_positive - fold_positives
    shuffled_df = _with_random_positions(
        shipments, [LABEL], seed, f"hold out from {remainder_fold}"
    )
    return shuffled_df.select(
        *shipments.columns, coalesce(*fold_exprs, lit(remainder_fold)).alias("fold")
    )


def stratified_split(
    shipments: DataFrame, seed: int, settings: SplitSettings = DEFAULTS.split
) -> DataFrame:
    """Assign ``fold`` (train, val or test) at random, stratified by label."""
    fractions = {
        "test": Fraction(settings.test_percent, 100),
        "val": Fraction(settings.val_percent, 100 - settings.test_percent),
    }
    return stratified_holdout(shipments, fractions, "train", seed)


def stratified_kfold(shipments: DataFrame, n_folds: int, seed: int) -> DataFrame:
    """Assign ``cv_fold`` round-robin over each label's randomly ordered rows."""
    cv_fold = (col("position") % n_folds).cast("int").alias("cv_fold")
    return _with_random_positions(shipments, [LABEL], seed, "cross-validation").select(
        *shipments.columns, cv_fold
    )


def assign_periods(
    shipments: DataFrame, settings: SplitSettings = DEFAULTS.split
) -> DataFrame:
    """Add ``row_index`` in date order and bucket it into ``assigned_period`` by the configured percentages."""
    index = col("position")
    period_sizes = [
        expr(f"group_size * {percent} div 100")
        for percent in settings.period_percents[:-1]
    ]
    period = total(
        [lit(0), *((index >= end).cast("int") for end in accumulate(period_sizes))]
    )
    return with_positions(shipments, [], [DATE, ID]).select(
        *shipments.columns, index.alias("row_index"), period.alias("assigned_period")
    )


def sample_exact_size(
    shipments: DataFrame, sample_size: int, population_size: int, seed: int
) -> DataFrame:
    """Sample ``sample_size`` out of ``population_size`` rows uniformly, without replacement.

    Selects the rows with the smallest random keys. Keys far too large to qualify are filtered out
    first, so that the final sort handles on the order of ``sample_size`` rows at any scale.
    """
    random_key = KeyedRandom(col(ID), seed).uniform("sample")
    cutoff = (2 * sample_size + 100) / max(population_size, 1)
    candidates_df = materialize(shipments.filter(random_key < cutoff))
    has_enough_rows = candidates_df.count() >= min(sample_size, population_size)
    return (
        (candidates_df if has_enough_rows else shipments)
        .orderBy(random_key, ID)
        .limit(sample_size)
    )


def resample(shipments: DataFrame, batches: DataFrame, sample_size: int) -> DataFrame:
    """Sample ``sample_size`` shipments with replacement for each row of ``batches``, using its ``seed`` column.

    ``draw_no`` numbers the rows within a batch, distinguishing shipments sampled more than once.
    """
    population_size = shipments.count()
    if not population_size:
        raise InvalidDataError("There are no shipments to draw from")
    draws_df = batches.withColumn(
        "draw_no", explode(sequence(lit(0), lit(sample_size - 1)))
    )
    position = floor(
        KeyedRandom(col("draw_no"), col("seed")).uniform("resample") * population_size
    )
    indexed_df = _with_random_positions(shipments, [], 0, "numbering").drop(
        "group_size"
    )
    return (
        draws_df.withColumn("position", position)
        .join(indexed_df, "position")
        .drop("position")
    )


def compute_class_weights(shipments: DataFrame) -> DataFrame:
    """Compute the balanced class weight and the negative-to-positive ratio weight for each label."""
    counts_df = shipments.agg(
        *(count_if(col(LABEL) == label).alias(f"n{label}") for label in (0, 1))
    )
    n_negative = col("n0")
    n_positive = col("n1")
    n = col("n")
    label_structs = [
        record(requires_review=0, n=n_negative),
        record(requires_review=1, n=n_positive),
    ]
    n_classes = sign(n_negative) + sign(n_positive)
    return (
        stack_records(counts_df, ["n0", "n1"], label_structs)
        .filter(n > 0)
        .select(
            LABEL,
            "n",
            ((n_negative + n_positive) / (n_classes * n)).alias("balanced_weight"),
            when(col(LABEL) == 1, n_negative / n).otherwise(1.0).alias("ratio_weight"),
        )
    )
