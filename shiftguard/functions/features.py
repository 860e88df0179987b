"""Model inputs derived from the raw features. None of them uses the label."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log1p, when

from shiftguard import schema
from shiftguard.functions.numeric import nan_to_null

# Commodity types that get extra scrutiny when shipped by air.
SENSITIVE_COMMODITIES = ("electronics", "pharmaceuticals", "chemicals")
MIN_WEIGHT_KG = 0.1


def mark(condition: Column) -> Column:
    """Return a binary indicator: 1 where ``condition`` is true, 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def value_per_kg(value: Column, weight: Column) -> Column:
    """Compute euros per kilogram, clamping the weight to at least ``MIN_WEIGHT_KG``."""
    return value / when(weight < MIN_WEIGHT_KG, MIN_WEIGHT_KG).otherwise(weight)


def with_model_inputs(shipments_df: DataFrame) -> DataFrame:
    """Add the value-to-weight ratio, log value and off-hours indicator columns, skipping any that already exist."""
    value = col(schema.VALUE)
    hour = col(schema.HOUR)
    derived_cols = {
        schema.RATIO: value_per_kg(value, col(schema.WEIGHT)),
        schema.LOG_VALUE: log1p(value),
        schema.OFF_HOURS: mark((hour < 6) | (hour >= 22)),
    }
    existing_cols = set(shipments_df.columns)
    return shipments_df.withColumns(
        {name: expr for name, expr in derived_cols.items() if name not in existing_cols}
    )


def interaction_features() -> dict[str, Column]:
    """Return seven feature interactions that a linear model can't learn on its own."""
    completeness = nan_to_null(col(schema.COMPLETENESS))
    deviation = nan_to_null(col(schema.DEVIATION))
    expedited = col(schema.EXPEDITED)
    is_air = col(schema.MODE) == "air"
    return {
        "ix_incomplete_absdev": (1 - completeness) * F.abs(deviation),
        "ix_rarity_expedited": nan_to_null(col(schema.RARITY)) * expedited,
        "ix_high_value_air": when(is_air, col(schema.LOG_VALUE)).otherwise(0.0),
        "ix_discrep_new_sender": mark(
            (col(schema.DISCREPANCIES) >= 2) & (col(schema.HISTORY) < 8)
        ),
        "ix_underdeclare_incomplete": mark((deviation < -0.35) & (completeness < 0.7)),
        "ix_air_sensitive": mark(
            is_air & col(schema.COMMODITY).isin(*SENSITIVE_COMMODITIES)
        ),
        "ix_heavy_fast": mark((expedited == 1) & (col(schema.WEIGHT) > 600)),
    }
