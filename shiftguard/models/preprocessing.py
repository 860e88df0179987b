"""Imputation, scaling and one-hot encoding, fitted on training data and applied as column expressions.

MLlib's stages use an approximate median and the sample standard deviation. These terms use the exact median
and the population standard deviation, and can be stored as a few rows of plain numbers.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    expr,
    sort_array,
    when,
)

from shiftguard import schema
from shiftguard.errors import LeakageError
from shiftguard.functions.features import with_model_inputs
from shiftguard.operators.category_drift import collect_category_frequencies
from shiftguard.operators.numeric_drift import moments
from shiftguard.operators.quantiles import compute_medians
from shiftguard.operators.reshape import unpivot_numeric
from shiftguard.runtime import run_concurrently, create_local_df

TERM_SCHEMA = (
    "term string, feature string, category string, is_fill boolean, fill_value double, center double, "
    "spread double"
)


@dataclass(frozen=True)
class NumericTerm:
    """A numeric feature, standardised after imputing null and non-finite values."""

    feature: str
    fill_value: float
    center: float
    spread: float

    @property
    def name(self) -> str:
        """The term name, which is the same as the feature name."""
        return self.feature

    @cached_property
    def value(self) -> Column:
        """The imputed and standardised feature value."""
        value_sql = f"double(`{self.feature}`)"
        imputed_sql = f"IF(abs({value_sql}) < double('inf'), {value_sql}, {float(self.fill_value)}D)"
        return expr(f"({imputed_sql} - {float(self.center)}D) / {float(self.spread)}D")


@dataclass(frozen=True)
class CategoryTerm:
    """A one-hot indicator for one category. Nulls are imputed as the category with ``is_fill`` set."""

    feature: str
    category: str
    is_fill: bool

    @property
    def name(self) -> str:
        """The term name, formatted as ``<feature>_<category>``."""
        return f"{self.feature}_{self.category}"

    @cached_property
    def is_active(self) -> Column:
        """Whether a row has this category after imputation."""
        matches = col(self.feature).eqNullSafe(self.category)
        return matches | col(self.feature).isNull() if self.is_fill else matches

    @cached_property
    def value(self) -> Column:
        """The 0/1 indicator as a double."""
        return self.is_active.cast("double")


def _build_numeric_term(feature: str, median: float, stats: Row | None) -> NumericTerm:
    """Build a numeric term, deriving the post-imputation mean and standard deviation from pre-imputation moments."""
    if stats is None or not stats.variance:
        return NumericTerm(feature, median, median, 1.0)
    imputed_fraction = 1 - stats.n / stats.n_rows
    delta = median - stats.mean
    sum_of_squares = (
        stats.variance * (stats.n - 1) + delta * delta * stats.n * imputed_fraction
    )
    return NumericTerm(
        feature,
        median,
        stats.mean + delta * imputed_fraction,
        math.sqrt(sum_of_squares / stats.n_rows),
    )


def _build_category_terms(
    feature: str, counts: Mapping[str | None, int]
) -> list[CategoryTerm]:
    categories = sorted(counts.keys() - {None})
    most_frequent = max(categories, key=counts.get, default=None)
    return [
        CategoryTerm(feature, category, category == most_frequent)
        for category in categories
    ]


@dataclass(frozen=True)
class Preprocessor:
    """Fitted terms that transform input columns into model features."""

    numeric: tuple[NumericTerm, ...]
    categories: tuple[CategoryTerm, ...]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        numeric_cols: Sequence[str] = schema.NUMERIC_INPUTS,
        categorical_cols: Sequence[str] = schema.CATEGORICAL_FEATURES,
    ) -> Preprocessor:
        """Fit the terms on ``train_df``, which is scanned three times."""
        disallowed_cols = {*numeric_cols, *categorical_cols} & {
            *schema.EXCLUDED_COLUMNS,
            *schema.FORBIDDEN_COLUMNS,
        }
        if disallowed_cols:
            raise LeakageError(
                f"These columns must not be model inputs: {sorted(disallowed_cols)}"
            )
        inputs_df = with_model_inputs(train_df)
        medians, stats_by_slot, category_counts = run_concurrently(
            train_df.sparkSession,
            lambda: compute_medians(inputs_df, numeric_cols),
            lambda: {
                row.slot: row
                for row in moments(
                    unpivot_numeric(inputs_df, [], numeric_cols), []
                ).collect()
            },
            lambda: collect_category_frequencies(inputs_df, categorical_cols),
        )
        return cls(
            tuple(
                _build_numeric_term(name, medians[name], stats_by_slot.get(slot))
                for slot, name in enumerate(numeric_cols)
            ),
            tuple(
                term
                for name in categorical_cols
                for term in _build_category_terms(name, category_counts[name])
            ),
        )

    @classmethod
    def from_document(cls, document: Mapping[str, Any]) -> Preprocessor:
        """Deserialize a preprocessor from the output of ``dataclasses.asdict``."""
        return cls(
            tuple(NumericTerm(**term) for term in document["numeric"]),
            tuple(CategoryTerm(**term) for term in document["categories"]),
        )

    @property
    def terms(self) -> tuple[NumericTerm | CategoryTerm, ...]:
        """All terms, in feature vector order."""
        return (*self.numeric, *self.categories)

    @cached_property
    def values(self) -> Column:
        """The term values as an array column."""
        return array(*(term.value for term in self.terms))

    def vector(self) -> Column:
        """Return the term values as an MLlib vector column."""
        return array_to_vector(self.values)

    def per_category(
        self, value_fn: Callable[[CategoryTerm], float | str]
    ) -> dict[str, Column]:
        """Map each categorical feature to ``value_fn`` of the row's active term, or null for an unseen category."""
        cases_by_feature: dict[str, list[Column]] = {}
        for term in self.categories:
            cases_by_feature.setdefault(term.feature, []).append(
                when(term.is_active, value_fn(term))
            )
        return {
            feature: coalesce(*cases) for feature, cases in cases_by_feature.items()
        }

    def design(self, df: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
        """Build a readable design matrix with one column per numeric term and an array of active category term names."""
        active_term_names = self.per_category(lambda term: term.name).values()
        return with_model_inputs(df).select(
            *passthrough_cols,
            *(term.value.alias(term.name) for term in self.numeric),
            sort_array(
                array_compact(array(*active_term_names).cast("array<string>"))
            ).alias("active_terms"),
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the fitted parameters as a DataFrame with one row per term."""
        numeric_rows = [
            (t.name, t.feature, None, None, t.fill_value, t.center, t.spread)
            for t in self.numeric
        ]
        category_rows = [
            (t.name, t.feature, t.category, t.is_fill, None, None, None)
            for t in self.categories
        ]
        return create_local_df(spark, numeric_rows + category_rows, TERM_SCHEMA)
