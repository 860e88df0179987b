"""Exact explanations for linear models: coefficients and per-row feature contributions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, astuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    inline,
    lit,
    raise_error,
    row_number,
    shiftright,
    sort_array,
    sqrt,
    transform,
    when,
    zeroifnull,
)

from shiftguard.errors import InvalidDataError
from shiftguard.functions.features import with_model_inputs
from shiftguard.functions.numeric import finite, sigmoid
from shiftguard.models.linear import LinearModel
from shiftguard.models.scorer import Scorer
from shiftguard.operators.ordering import with_positions
from shiftguard.operators.reshape import unpivot_numeric, record, stack_records
from shiftguard.runtime import create_local_df
from shiftguard.schema import ID, SCORE, TABLE_SCHEMAS

RECONSTRUCTION_TOLERANCE = 1e-8


def get_linear_model(scorer: Scorer) -> LinearModel:
    """Return the scorer's model, which must be linear for its scores to decompose exactly."""
    if not isinstance(scorer.model, LinearModel):
        raise InvalidDataError(f"{scorer.model_version} isn't a linear model")
    return scorer.model


def build_model_table(spark: SparkSession, scorer: Scorer) -> DataFrame:
    """Build a single-row ``linear_models`` table from a linear scorer, marked as the champion."""
    model = get_linear_model(scorer)
    numeric_terms, category_terms = (
        [
            {**asdict(term), "coefficient": model.coefficients[term.name]}
            for term in terms
        ]
        for terms in (model.preprocessor.numeric, model.preprocessor.categories)
    )
    metadata = (scorer.model_version, True, scorer.calibration_status, scorer.threshold)
    return create_local_df(
        spark,
        [(*metadata, model.intercept, numeric_terms, category_terms)],
        TABLE_SCHEMAS["linear_models"],
    )


def _explode_terms(models_df: DataFrame) -> DataFrame:
    numeric_df, category_df = (
        models_df.select("model_version", inline(name))
        for name in ("numeric_terms", "category_terms")
    )
    return numeric_df.unionByName(category_df, allowMissingColumns=True)


def coefficient_table(models_df: DataFrame) -> DataFrame:
    """Rank each model's terms by absolute coefficient, also reporting coefficients in original feature units."""
    coefficient = col("coefficient")
    rank_window = Window.partitionBy("model_version").orderBy(
        F.abs(coefficient).desc(), "term"
    )
    return (
        _explode_terms(models_df)
        .select(
            "model_version",
            concat_ws("_", "feature", "category").alias("term"),
            "feature",
            when(col("category").isNull(), "numeric")
            .otherwise("categorical")
            .alias("kind"),
            concat_ws(" = ", "feature", "category").alias("display_name"),
            coefficient,
            (coefficient / col("spread")).alias("coefficient_original_unit"),
            when(coefficient > 0, "higher_review_score")
            .otherwise("lower_review_score")
            .alias("direction"),
        )
        .withColumn("place", row_number().over(rank_window))
    )


def grouped_importance(models_df: DataFrame) -> DataFrame:
    """Aggregate coefficients per model and feature, so that one-hot and numeric features are comparable."""
    coefficient = col("coefficient")
    return (
        _explode_terms(models_df)
        .groupBy("model_version", "feature")
        .agg(
            count("*").cast("int").alias("n_terms"),
            sqrt(F.sum(coefficient * coefficient)).alias("coefficient_l2"),
            F.sum(coefficient).alias("signed_sum"),
        )
    )


def _numeric_contributions(
    features_df: DataFrame, model: LinearModel, keep_cols: Sequence[str]
) -> DataFrame:
    numeric_terms = model.preprocessor.numeric
    value = finite("value")
    terms_df = create_local_df(
        features_df.sparkSession,
        [
            (idx, *astuple(term), model.coefficients[term.name])
            for idx, term in enumerate(numeric_terms)
        ],
        "slot int, feature string, fill_value double, center double, spread double, coefficient double",
    )
    standardized = (coalesce(value, "fill_value") - col("center")) / col("spread")
    return (
        unpivot_numeric(
            features_df, keep_cols, [term.feature for term in numeric_terms]
        )
        .join(broadcast(terms_df), "slot")
        .select(
            *keep_cols,
            "feature",
            (standardized * col("coefficient")).alias("contribution"),
            value.isNull().alias("was_filled"),
            lit(False).alias("unseen_category"),
        )
    )


def _category_contributions(
    features_df: DataFrame, model: LinearModel, keep_cols: Sequence[str]
) -> DataFrame:
    structs = [
        record(
            feature=feature,
            contribution=zeroifnull(coefficient),
            was_filled=col(feature).isNull(),
            unseen_category=coefficient.isNull(),
        )
        for feature, coefficient in model.category_coefficients.items()
    ]
    return stack_records(features_df, keep_cols, structs)


def input_contributions(
    df: DataFrame, model: LinearModel, keep_cols: Sequence[str]
) -> DataFrame:
    """Return the logit contribution per input row and feature, flagging imputed values and unseen categories."""
    features_df = with_model_inputs(df)
    return _numeric_contributions(features_df, model, keep_cols).union(
        _category_contributions(features_df, model, keep_cols)
    )


def with_contributions(scored_df: DataFrame, model: LinearModel) -> DataFrame:
    """Add the per-term ``contributions`` array and ``logit``, their sum plus the intercept.

    Evaluating ``logit`` fails the job if a row's contributions don't reconstruct its score.
    """
    structs = [
        record(contribution=expr + 0.0, term=name)
        for name, expr in model.term_contributions.items()
    ]

    def validate_logit(logit: Column) -> Column:
        is_mismatch = F.abs(sigmoid(logit) - col(SCORE)) > RECONSTRUCTION_TOLERANCE
        error = raise_error("The contributions don't rebuild the model's score")
        return when(is_mismatch, error).otherwise(logit)

    logit = aggregate(
        "contributions.contribution",
        lit(model.intercept),
        lambda acc, x: acc + x,
        validate_logit,
    )
    return (
        with_model_inputs(scored_df)
        .withColumn("contributions", array(*structs))
        .withColumn("logit", logit)
    )


def top_contributions(n: int, largest: bool) -> Column:
    """Return the ``n`` largest or smallest of a row's ``contributions``, breaking ties by term name."""
    sign = -1 if largest else 1
    sortable = transform(
        "contributions",
        lambda x: record(key=sign * x["contribution"], term=x["term"], part=x),
    )
    return F.slice(sort_array(sortable), 1, n)["part"]


def select_representative_rows(scored_df: DataFrame) -> DataFrame:
    """Select the shipments with the lowest, median and highest score, labeled in the ``example`` column."""
    position = col("position")
    group_size = col("group_size")
    example = (
        when(position == 0, "lowest")
        .when(position == shiftright(group_size, 1), "middle")
        .when(position == group_size - 1, "highest")
    )
    examples_df = with_positions(scored_df.select(ID, SCORE), [], [SCORE, ID]).select(
        ID, example.alias("example")
    )
    return scored_df.join(broadcast(examples_df.dropna()), ID)
