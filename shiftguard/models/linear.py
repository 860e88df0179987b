"""Constant and linear models, which have few parameters and are scored with a single column expression."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass
from functools import cached_property
from typing import Any, ClassVar

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import lit, zeroifnull

from shiftguard.functions.features import with_model_inputs
from shiftguard.functions.numeric import sigmoid, total
from shiftguard.models.preprocessing import CategoryTerm, NumericTerm, Preprocessor
from shiftguard.schema import SCORE
from shiftguard.sources.location import Location


@dataclass(frozen=True)
class ConstantModel:
    """A baseline model that assigns the same score to every row."""

    kind: ClassVar[str] = "constant"

    constant: float

    def score(self, df: DataFrame) -> DataFrame:
        """Add the ``review_score`` column."""
        return df.withColumn(SCORE, lit(self.constant))

    def document(self) -> dict[str, Any]:
        """Serialize the model to a dict that :meth:`restore` can load."""
        return asdict(self)

    @classmethod
    def restore(cls, document: Mapping[str, Any], folder: Location) -> ConstantModel:
        """Deserialize a model from the output of :meth:`document`."""
        return cls(document["constant"])


@dataclass(frozen=True)
class LinearModel:
    """A logistic regression model with one coefficient per preprocessor term."""

    kind: ClassVar[str] = "linear"

    preprocessor: Preprocessor
    coefficients: Mapping[str, float]
    intercept: float

    def __post_init__(self) -> None:
        if set(self.coefficients) != {term.name for term in self.preprocessor.terms}:
            raise ValueError("A linear model needs exactly one coefficient per term")

    @classmethod
    def from_row(cls, row: Row) -> LinearModel:
        """Build a model from a row of the ``linear_models`` table."""
        numeric = {
            NumericTerm(t.feature, t.fill_value, t.center, t.spread): t
            for t in row.numeric_terms
        }
        categories = {
            CategoryTerm(t.feature, t.category, t.is_fill): t
            for t in row.category_terms
        }
        coefficients = {
            term.name: term_row.coefficient
            for term, term_row in (numeric | categories).items()
        }
        return cls(
            Preprocessor(tuple(numeric), tuple(categories)), coefficients, row.intercept
        )

    @cached_property
    def term_contributions(self) -> dict[str, Column]:
        """Each term's contribution to the logit, keyed by term name."""
        return {
            term.name: term.value * self.coefficients[term.name]
            for term in self.preprocessor.terms
        }

    @cached_property
    def category_coefficients(self) -> dict[str, Column]:
        """The coefficient of a row's category for each categorical feature, or null for an unseen category."""
        return self.preprocessor.per_category(lambda term: self.coefficients[term.name])

    @cached_property
    def logit(self) -> Column:
        """The log-odds expression. Requires all model input columns; unseen categories contribute zero."""
        numeric = (
            term.value * self.coefficients[term.name]
            for term in self.preprocessor.numeric
        )
        return total(
            [
                lit(self.intercept),
                *numeric,
                *map(zeroifnull, self.category_coefficients.values()),
            ]
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add the ``review_score`` column."""
        return with_model_inputs(df).select(
            *df.columns, sigmoid(self.logit).alias(SCORE)
        )

    def document(self) -> dict[str, Any]:
        """Serialize the model to a dict that :meth:`restore` can load."""
        return asdict(self)

    @classmethod
    def restore(cls, document: Mapping[str, Any], folder: Location) -> LinearModel:
        """Deserialize a model from the output of :meth:`document`."""
        preprocessor = Preprocessor.from_document(document["preprocessor"])
        return cls(preprocessor, document["coefficients"], document["intercept"])
