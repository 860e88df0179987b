"""Data leakage checks: ID overlap between folds, time-ordered IDs and label-correlated features."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lit,
    regexp_extract,
    regr_count,
    sort_array,
    sqrt,
    try_divide,
    when,
)

from shiftguard import schema
from shiftguard.errors import LeakageError
from shiftguard.functions.features import with_model_inputs
from shiftguard.functions.numeric import pearson
from shiftguard.functions.text import parse_date, translate
from shiftguard.operators.ordering import (
    top_n_per_group,
    running_totals,
    with_previous_value,
)
from shiftguard.operators.reshape import (
    unpivot_numeric,
    record,
    slot_to_feature_name,
    stack_records,
)
from shiftguard.runtime import create_local_df, materialize
from shiftguard.schema import DATE, FOLDS, ID, LABEL, NUMERIC_INPUTS, PERIOD
from shiftguard.settings import DEFAULTS, ValidationSettings

EXCLUSION_REASONS = {
    ID: "Its running number follows time, so it would tell a model which fold a row is in.",
    DATE: "Live shipments are always later than any date seen in training.",
    PERIOD: "It defines the time split.",
    LABEL: "It is the label.",
}

# Why each model input is safe from leakage: all are known before the review decision.
INPUT_REASONS = {
    **dict.fromkeys(
        (schema.VALUE, schema.WEIGHT, schema.EXPEDITED, *schema.CATEGORICAL_FEATURES),
        "The sender states it on the declaration.",
    ),
    **dict.fromkeys(
        (schema.RATIO, schema.LOG_VALUE, schema.OFF_HOURS),
        "It is computed from other inputs of the same shipment.",
    ),
    **dict.fromkeys(
        (schema.COMPLETENESS, schema.DOCUMENTS, schema.HOUR),
        "It describes the submission at the moment it arrives.",
    ),
    **dict.fromkeys(
        (schema.DISCREPANCIES, schema.HISTORY),
        "It counts only the sender's earlier shipments.",
    ),
    schema.RARITY: "It describes the route, whatever became of this shipment.",
    schema.DEVIATION: "It compares the declared value with an estimate that exists before any review.",
}

_ID_SEQUENCE_PATTERN = r"\A[^-]*-[^-]*-([0-9]{1,18})\z"
_MIN_ROWS_FOR_ID_CORRELATION = 21


def build_fold_manifest(folds: Mapping[str, DataFrame]) -> DataFrame:
    """Union the named DataFrames into a manifest of (``fold``, ``shipment_id``) rows."""
    return reduce(
        DataFrame.union,
        (df.select(lit(fold).alias("fold"), ID) for fold, df in folds.items()),
    )


def find_duplicate_ids(manifest: DataFrame) -> DataFrame:
    """Return the IDs that occur more than once in a manifest, within or across folds."""
    return (
        manifest.filter(col(ID).isNotNull())
        .groupBy(ID)
        .count()
        .filter(col("count") > 1)
    )


def require_disjoint_folds(manifest: DataFrame) -> None:
    """Raise :class:`LeakageError` if the manifest contains duplicate shipment IDs."""
    n_duplicate_ids = find_duplicate_ids(manifest).count()
    if n_duplicate_ids:
        raise LeakageError(
            f"{n_duplicate_ids} shipment ids occur more than once in the folds"
        )


def check_split_integrity(manifest: DataFrame, shipments: DataFrame) -> DataFrame:
    """Count the null, duplicate, shared and unknown IDs in each fold of a manifest."""
    # Union in the known IDs with a null fold, so one window per ID detects both shared and unknown IDs.
    combined_ids = manifest.select("fold", ID).unionByName(
        shipments.select(ID), allowMissingColumns=True
    )
    id_window = Window.partitionBy(ID)
    has_id = col(ID).isNotNull()
    memberships = (
        combined_ids.groupBy("fold", ID)
        .count()
        .withColumn("shared", count("fold").over(id_window) > 1)
        .withColumn("known", bool_or(col("fold").isNull()).over(id_window))
        .filter(col("fold").isNotNull())
    )
    fold_stats = memberships.groupBy("fold").agg(
        F.sum("count").alias("n_rows"),
        F.sum(when(has_id, 0).otherwise(col("count"))).alias("n_null_ids"),
        count(ID).alias("n_ids"),
        F.sum(when(has_id, col("count") - 1).otherwise(0)).alias("n_duplicates"),
        count_if(has_id & col("shared")).alias("n_shared_ids"),
        count_if(has_id & ~col("known")).alias("n_unknown_ids"),
    )
    return fold_stats.withColumn(
        "ok", col("n_null_ids") + col("n_duplicates") + col("n_shared_ids") == 0
    )


def compute_split_overlap(manifest: DataFrame, max_examples: int = 5) -> DataFrame:
    """Count the IDs shared by each pair of train, val and test, and list the smallest as examples."""
    pair_keys = ["fold_a", "fold_b"]
    fold_pairs = list(combinations(FOLDS, 2))
    memberships = (
        manifest.filter(col(ID).isNotNull())
        .groupBy(ID)
        .agg(*(bool_or(col("fold") == fold).alias(fold) for fold in FOLDS))
    )
    pair_records = [
        record(fold_a=a, fold_b=b, shared=col(a) & col(b)) for a, b in fold_pairs
    ]
    shared_ids = stack_records(memberships, [ID], pair_records).filter("shared")
    counts = shared_ids.groupBy(*pair_keys).count()
    example_ids = (
        top_n_per_group(shared_ids, pair_keys, [ID], max_examples)
        .groupBy(*pair_keys)
        .agg(collect_list(ID).alias("ids"))
    )
    return (
        create_local_df(
            manifest.sparkSession, fold_pairs, "fold_a string, fold_b string"
        )
        .join(broadcast(counts.join(example_ids, pair_keys)), pair_keys, "left")
        .select(
            *pair_keys,
            coalesce("count", lit(0)).alias("n_shared"),
            coalesce(sort_array("ids"), array()).alias("examples"),
        )
    )


def compute_manifest_overlap(
    evaluation_sets: Mapping[str, DataFrame], manifest: DataFrame, max_examples: int = 5
) -> DataFrame:
    """Count each evaluation set's distinct IDs that appear in the manifest's train or val fold.

    These IDs count as *seen* even if they also appear in test. A set with no seen IDs is ``held_out``.
    Empty sets are included in the result.
    """
    set_key = "evaluation_set"
    folds = ("train", "val")
    evaluation_ids = (
        build_fold_manifest(evaluation_sets).toDF(set_key, ID).dropna().distinct()
    )
    memberships = manifest.groupBy(ID).agg(
        *(bool_or(col("fold").eqNullSafe(fold)).alias(fold) for fold in folds)
    )
    flagged_ids = materialize(evaluation_ids.join(memberships, ID, "left"))
    is_seen = col("train") | col("val")
    conditions = {
        "n_ids": lit(True),
        **{f"n_in_{fold}": col(fold) for fold in folds},
        "n_seen": is_seen,
        "n_unlisted": col("train").isNull(),
    }
    counts = flagged_ids.groupBy(set_key).agg(
        *(count_if(condition).alias(metric) for metric, condition in conditions.items())
    )
    example_ids = (
        top_n_per_group(flagged_ids.filter(is_seen), [set_key], [ID], max_examples)
        .groupBy(set_key)
        .agg(collect_list(ID).alias("ids"))
    )
    return (
        create_local_df(
            manifest.sparkSession,
            [(set_name,) for set_name in evaluation_sets],
            f"{set_key} string",
        )
        .join(broadcast(counts.join(example_ids, set_key, "left")), set_key, "left")
        .fillna(0)
        .select(
            set_key, *conditions, coalesce(sort_array("ids"), array()).alias("examples")
        )
        .withColumn("held_out", col("n_seen") == 0)
    )


def audit_id_order(shipments: DataFrame) -> DataFrame:
    """Return a one-row summary of how strongly ID sequence numbers correlate with time."""
    sequence_number = regexp_extract(ID, _ID_SEQUENCE_PATTERN, 1).try_cast("bigint")
    ids = shipments.select(ID, parse_date(col(DATE)).alias(DATE), PERIOD).distinct()
    has_number_and_date = col("number").isNotNull() & col(DATE).isNotNull()
    lagged_df = with_previous_value(
        ids.withColumn("number", sequence_number).withColumn(
            "dated", has_number_and_date
        ),
        ["dated"],
        ["number", ID],
        col(DATE),
    )
    has_min_rows = regr_count("number", PERIOD) >= _MIN_ROWS_FOR_ID_CORRELATION
    return lagged_df.agg(
        count("*").alias("n_ids"),
        count_if(col("number").isNull()).alias("n_malformed_ids"),
        when(has_min_rows, pearson(col("number"), col(PERIOD))).alias(
            "number_period_correlation"
        ),
        count_if(col("dated") & (col(DATE) < col("previous"))).alias(
            "n_date_reversals"
        ),
    )


def _spearman_correlation(unpivoted_df: DataFrame) -> DataFrame:
    """Compute the absolute Spearman correlation with the label for each slot.

    The binary label needs no ranking because its ranks are a linear function of its values.
    """
    counts = unpivoted_df.groupBy("slot", "value").agg(
        count("*").alias("n"), F.sum(LABEL).alias("positives")
    )
    n = col("n")
    n_rows = F.sum("n")
    n_positives = F.sum("positives")
    centered_rank = col("n_through") - (n + col("n_total")) / 2
    denominator = sqrt(
        F.sum(centered_rank * centered_rank * n)
        * (n_positives / n_rows)
        * (n_rows - n_positives)
    )
    correlation = try_divide(F.sum(centered_rank * col("positives")), denominator)
    ranked_df = running_totals(counts, ["slot"], "value", ["n"])
    return ranked_df.groupBy("slot").agg(F.abs(correlation).alias("abs_spearman"))


def build_leakage_inventory(
    train_df: DataFrame, settings: ValidationSettings = DEFAULTS.validation
) -> DataFrame:
    """List every model input and excluded column, with label correlations for the numeric inputs."""
    unpivoted_df = unpivot_numeric(with_model_inputs(train_df), [LABEL], NUMERIC_INPUTS)
    pearson_stats = unpivoted_df.groupBy("slot").agg(
        count("value").alias("n_pairs"),
        F.abs(pearson(col("value"), col(LABEL))).alias("abs_pearson"),
        bool_and(col("value").eqNullSafe(col(LABEL))).alias("copies_label"),
    )
    correlations = pearson_stats.join(
        _spearman_correlation(unpivoted_df.dropna()), "slot", "left"
    ).select(slot_to_feature_name(NUMERIC_INPUTS), "*")
    feature_kinds = [
        *((name, "numeric") for name in NUMERIC_INPUTS),
        *((name, "categorical") for name in schema.CATEGORICAL_FEATURES),
        *((name, "excluded") for name in schema.EXCLUDED_COLUMNS),
    ]
    correlates_with_label = (col("n_pairs") >= settings.leakage_min_pairs) & (
        col("abs_pearson") >= settings.leakage_correlation
    )
    is_suspect = (col("feature") == LABEL) | col("copies_label") | correlates_with_label
    return (
        create_local_df(
            train_df.sparkSession, feature_kinds, "feature string, kind string"
        )
        .join(broadcast(correlations), "feature", "left")
        .select(
            "feature",
            "kind",
            when(col("kind") == "numeric", coalesce("n_pairs", lit(0))).alias(
                "n_pairs"
            ),
            "abs_pearson",
            "abs_spearman",
            is_suspect.eqNullSafe(True).alias("suspect"),
        )
    )


def with_reasons(inventory: DataFrame) -> DataFrame:
    """Add the ``reason`` each column is included or excluded to :func:`build_leakage_inventory` output."""
    return inventory.withColumn(
        "reason", translate(col("feature"), INPUT_REASONS | EXCLUSION_REASONS)
    )
