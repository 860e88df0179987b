"""Predicates for column validation rules."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, col, isnan, when

from shiftguard.functions.text import parse_date
from shiftguard.schema import ColumnRule


@cache
def is_missing(rule: ColumnRule) -> Column:
    """Check whether the rule's column is null or NaN. Empty strings don't count as missing."""
    value = col(rule.name)
    return value.isNull() | isnan(value) if rule.bounds else value.isNull()


def satisfies_rule(rule: ColumnRule, value: Column) -> Column:
    """Return true if ``value`` is present and satisfies the rule, and null or false otherwise."""
    if rule.dtype == "int":
        return value.between(*rule.bounds) & (value % 1 == 0)
    if rule.bounds:
        return value.between(*rule.bounds)
    if rule.vocabulary:
        return value.isin(*rule.vocabulary)
    return (parse_date(value) if rule.is_date else value).isNotNull()


def is_valid(rule: ColumnRule) -> Column:
    """Check whether the rule's column satisfies the rule, or is optional and missing."""
    is_satisfied = satisfies_rule(rule, col(rule.name))
    return is_missing(rule) | is_satisfied if rule.optional else is_satisfied


@cache
def is_violation(rule: ColumnRule) -> Column:
    """Check whether the rule's column has a non-missing value that violates the rule."""
    return ~is_missing(rule) & ~satisfies_rule(rule, col(rule.name))


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return a sorted array of the names whose condition is true."""
    names = array(*(when(conditions[name], name) for name in sorted(conditions)))
    return array_compact(names.cast("array<string>"))
