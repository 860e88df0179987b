"""Row-, column- and table-level validation of labelled shipments against the column rules."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_join,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    lower,
    try_divide,
    when,
)

from shiftguard import schema
from shiftguard.functions.numeric import finite, nan_to_null, pearson, safe_divide
from shiftguard.functions.rules import (
    is_valid,
    is_missing,
    is_violation,
    matching_condition_names,
)
from shiftguard.operators.reshape import record, stack_records, unpivot_as_text
from shiftguard.schema import ID, LABEL, RULES, SHIPMENT_COLUMNS, ColumnRule
from shiftguard.settings import DEFAULTS, ValidationSettings

WHOLE_TABLE = "*"


@cache
def keeps_every_rule(columns: tuple[str, ...] = SHIPMENT_COLUMNS) -> Column:
    """Return a predicate that is true if a row passes all rules for ``columns``, and false or null otherwise."""
    return reduce(
        operator.and_,
        (is_valid(rule) for name, rule in RULES.items() if name in columns),
    )


def _normalize_column(name: str) -> Column:
    return (
        nan_to_null(col(name))
        if RULES[name].dtype == "double"
        else col(name).cast(RULES[name].dtype)
    )


def get_valid_shipments(
    shipments: DataFrame, columns: Sequence[str] = SHIPMENT_COLUMNS
) -> DataFrame:
    """Return deduplicated valid shipments, cast to the declared types and with missing values as null.

    Rows that share an id are exact duplicates, so only the id and ``columns`` need to be shuffled.
    """
    projection = [
        _normalize_column(name).alias(name) for name in dict.fromkeys((ID, *columns))
    ]
    return (
        shipments.filter(keeps_every_rule(tuple(shipments.columns)))
        .select(*projection)
        .distinct()
    )


def rule_violation_columns(columns: Sequence[str] = SHIPMENT_COLUMNS) -> list[Column]:
    """Build per-row arrays listing which ``columns`` are required but missing, and which violate their rule."""
    required_cols = [name for name in columns if not RULES[name].optional]
    return [
        matching_condition_names(
            {name: is_missing(RULES[name]) for name in required_cols}
        ).alias("missing_columns"),
        matching_condition_names(
            {name: is_violation(RULES[name]) for name in columns}
        ).alias("bad_columns"),
    ]


def get_quarantined_shipments(shipments: DataFrame) -> DataFrame:
    """Return deduplicated invalid rows with their original values, failing columns and occurrence count."""
    return (
        shipments.filter(~keeps_every_rule().eqNullSafe(True))
        .groupBy(*SHIPMENT_COLUMNS)
        .agg(count("*").alias("n_copies"))
        .select(*SHIPMENT_COLUMNS, *rule_violation_columns(), "n_copies")
    )


def check_column_names(names: Column) -> dict[str, Column]:
    """Check an array of column names, returning sorted arrays of absent and forbidden names and protected fragments."""
    lowercase_names = lower(array_join(names, "\n"))
    return {
        "absent_columns": array_except(lit(sorted(SHIPMENT_COLUMNS)), names),
        "forbidden_columns": array_intersect(
            lit(sorted(schema.FORBIDDEN_COLUMNS)), names
        ),
        "protected_fragments": F.filter(
            lit(sorted(schema.PROTECTED_FRAGMENTS)),
            lambda fragment: lowercase_names.contains(fragment),
        ),
    }


def find_vocabulary_violations(shipments: DataFrame) -> DataFrame:
    """Return each feature's out-of-vocabulary categories with their row and distinct shipment counts."""
    invalid_values = {
        name: when(is_violation(RULES[name]), col(name))
        for name in schema.CATEGORICAL_FEATURES
    }
    return (
        unpivot_as_text(shipments, [ID], invalid_values, "feature", "category")
        .filter(col("category").isNotNull())
        .groupBy("feature", "category")
        .agg(count("*").alias("n_rows"), count_distinct(ID).alias("n_shipments"))
    )


def _numeric_value(rule: ColumnRule) -> Column:
    return col(rule.name).cast("double") if rule.bounds else lit(None).cast("double")


def _column_count_aggregates(rule: ColumnRule) -> dict[str, Column]:
    return {
        "column_name": lit(rule.name),
        "n_rows": count("*"),
        "n_missing": count_if(is_missing(rule)),
        "n_violations": count_if(is_violation(rule)),
    }


def _count_distinct_values(shipments: DataFrame) -> DataFrame:
    value_structs = [
        record(
            slot=slot,
            number=nan_to_null(_numeric_value(rule)),
            text=None if rule.bounds else col(rule.name),
        )
        for slot, rule in enumerate(RULES.values())
    ]
    return (
        stack_records(shipments, [], value_structs)
        .distinct()
        .groupBy(lit(list(RULES))[col("slot")].alias("column_name"))
        .agg((count("number") + count("text")).alias("n_distinct"))
    )


def profile_columns(shipments: DataFrame) -> DataFrame:
    """Return one row per column with missing values, exact distinct count, rule violations and finite min/max."""
    numeric_values = {
        rule: finite(rule.name) if rule.bounds else _numeric_value(rule)
        for rule in RULES.values()
    }
    column_stats = [
        record(
            **_column_count_aggregates(rule),
            min_value=F.min(value),
            max_value=F.max(value),
        )
        for rule, value in numeric_values.items()
    ]
    stats_df = shipments.agg(array(*column_stats).alias("columns")).select(
        inline("columns")
    )
    return stats_df.join(
        broadcast(_count_distinct_values(shipments)), "column_name", "left"
    ).select(
        "column_name",
        "n_rows",
        "n_missing",
        safe_divide(col("n_missing"), col("n_rows")).alias("missing_rate"),
        coalesce("n_distinct", lit(0)).alias("n_distinct"),
        "n_violations",
        "min_value",
        "max_value",
    )


def compute_column_statistics(shipments: DataFrame) -> DataFrame:
    """Compute the statistics needed by :func:`find_validation_issues`, one row per column."""
    column_stats = [record(**_column_count_aggregates(rule)) for rule in RULES.values()]
    any_optional_missing = reduce(
        operator.or_, (is_missing(RULES[name]) for name in schema.OPTIONAL_FEATURES)
    )
    stats_df = shipments.agg(
        array(*column_stats).alias("columns"),
        avg(finite(LABEL)).alias("positive_rate"),
        count_if(any_optional_missing).alias("n_incomplete_rows"),
    ).select(inline("columns"), "positive_rate", "n_incomplete_rows")

    numeric_df = shipments.select(
        *(finite(name).alias(name) for name in (LABEL, *schema.NUMERIC_FEATURES))
    )
    correlations_df = (
        numeric_df.unpivot(LABEL, list(schema.NUMERIC_FEATURES), "column_name", "value")
        .dropna()
        .groupBy("column_name")
        .agg(
            count("*").alias("n_pairs"),
            F.abs(pearson(col("value"), col(LABEL))).alias("correlation"),
        )
    )
    duplicate_count_df = shipments.agg(
        (count("*") - count_distinct(ID)).alias("n_repeats")
    )
    extra_stats_df = correlations_df.unionByName(
        duplicate_count_df.withColumn("column_name", lit(ID)), allowMissingColumns=True
    )
    return stats_df.join(broadcast(extra_stats_df), "column_name", "left")


def find_validation_issues(
    stats_df: DataFrame, settings: ValidationSettings = DEFAULTS.validation
) -> DataFrame:
    """Return one row per failed check and column of :func:`compute_column_statistics`, with the observed value."""
    name = col("column_name")
    n_rows = col("n_rows")
    n_missing = col("n_missing")
    n_violations = col("n_violations")
    n_duplicates = col("n_repeats")
    positive_rate = col("positive_rate")
    correlation = col("correlation")
    missing_rate = safe_divide(n_missing, n_rows)
    is_optional = name.isin(*schema.OPTIONAL_FEATURES)
    can_check_missing_rate = n_rows >= settings.missing_rate_min_rows
    violation_type = (
        when(name == schema.DATE, "bad_date")
        .when(name == LABEL, "bad_label")
        .when(name.isin(*schema.CATEGORICAL_FEATURES), "bad_category")
        .otherwise("out_of_range")
    )
    positive_rate_out_of_range = (
        n_rows >= settings.positive_rate_min_rows
    ) & ~positive_rate.between(*settings.positive_rate)
    missing_rate_out_of_range = (
        can_check_missing_rate
        & (n_missing > 0)
        & ~missing_rate.between(*settings.missing_rate)
    )
    has_no_missing_data = can_check_missing_rate & (col("n_incomplete_rows") == 0)
    has_label_leakage = (col("n_pairs") >= settings.leakage_min_pairs) & (
        nan_to_null(correlation) >= settings.leakage_correlation
    )

    def build_check(
        check_name: str | Column,
        failed: Column,
        observed: Column,
        column: str | Column = name,
    ) -> Column:
        return record(
            check_name=check_name,
            column_name=column,
            observed=observed.cast("double"),
            failed=failed,
        )

    checks = [
        build_check("missing_value", ~is_optional & (n_missing > 0), n_missing),
        build_check(violation_type, n_violations > 0, n_violations),
        build_check("duplicate_id", n_duplicates > 0, n_duplicates),
        build_check(
            "positive_rate", (name == LABEL) & positive_rate_out_of_range, positive_rate
        ),
        build_check(
            "missing_rate", is_optional & missing_rate_out_of_range, missing_rate
        ),
        build_check("label_leakage", has_label_leakage, correlation),
        build_check(
            "no_missing_data", (name == ID) & has_no_missing_data, lit(0), WHOLE_TABLE
        ),
        build_check("empty", (name == ID) & (n_rows == 0), lit(0), WHOLE_TABLE),
    ]
    return stack_records(stats_df, [], checks).filter("failed").drop("failed")


def compute_positive_rates(shipments: DataFrame) -> DataFrame:
    """Compute the positive rate per period, plus an overall row with ``period_label`` "all"."""
    n = count(LABEL)
    n_positive = count_if(col(LABEL) == 1)
    agg_exprs = [
        n.alias("n"),
        n_positive.alias("n_positive"),
        try_divide(n_positive, n).alias("positive_rate"),
    ]
    per_period_df = shipments.groupBy(
        col(schema.PERIOD).cast("string").alias("period_label")
    ).agg(*agg_exprs)
    return per_period_df.unionByName(
        shipments.agg(lit("all").alias("period_label"), *agg_exprs)
    )
