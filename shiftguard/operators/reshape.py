"""Unpivot columns into rows so that a single aggregation covers every feature."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    lit,
    posexplode,
    struct,
)


def record(**fields: Any) -> Column:
    """Build a struct from named columns or literals."""
    return struct(*(lit(value).alias(name) for name, value in fields.items()))


def stack_records(
    df: DataFrame, id_cols: Sequence[str], records: Iterable[Column]
) -> DataFrame:
    """Explode each input row into one row per :func:`record`, with ``id_cols`` and the struct's fields."""
    return df.select(*id_cols, inline(array(*records)))


def unpivot_numeric(
    df: DataFrame, id_cols: Sequence[str], feature_cols: Sequence[str]
) -> DataFrame:
    """Unpivot numeric columns into ``slot`` (the index in ``feature_cols``) and ``value``.

    A small integer is much cheaper to hash, sort and shuffle than the column name. Columns missing
    from ``df`` keep their slot but produce no rows.
    """
    missing_slots = [
        slot for slot, name in enumerate(feature_cols) if name not in df.columns
    ]
    values_sql = ", ".join(
        "NULL" if slot in missing_slots else f"double(`{name}`)"
        for slot, name in enumerate(feature_cols)
    )
    long_df = df.select(
        *id_cols,
        posexplode(expr(f"cast(array({values_sql}) AS array<double>)")).alias(
            "slot", "value"
        ),
    )
    return (
        long_df.filter(~col("slot").isin(missing_slots)) if missing_slots else long_df
    )


def count_numeric_values(
    df: DataFrame, group_cols: Sequence[str], feature_cols: Sequence[str]
) -> DataFrame:
    """Count each :func:`unpivot_numeric` value per group as ``copies``, including missing and infinite values."""
    return (
        unpivot_numeric(df, group_cols, feature_cols)
        .groupBy(*group_cols, "slot", "value")
        .agg(count("*").alias("copies"))
    )


def slot_to_feature_name(feature_cols: Sequence[str]) -> Column:
    """Map a ``slot`` from :func:`unpivot_numeric` back to its column name, aliased as ``feature``."""
    return lit(list(feature_cols))[col("slot")].alias("feature")


def unpivot_as_text(
    df: DataFrame,
    id_cols: Sequence[str],
    columns: Mapping[str, Column],
    variable_col: str,
    value_col: str,
) -> DataFrame:
    """Cast ``columns`` to strings and unpivot them into name/value rows."""
    string_df = df.select(
        *id_cols,
        *(column.cast("string").alias(name) for name, column in columns.items()),
    )
    return string_df.unpivot(list(id_cols), list(columns), variable_col, value_col)


def unpivot_categorical(
    df: DataFrame, id_cols: Sequence[str], feature_cols: Sequence[str]
) -> DataFrame:
    """Unpivot categorical columns into ``feature`` and ``category``."""
    return unpivot_as_text(
        df, id_cols, {name: col(name) for name in feature_cols}, "feature", "category"
    )
